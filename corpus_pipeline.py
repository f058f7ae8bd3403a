"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Its
output is written to shared scratch storage and read back as the next stage's ``docs``. All stages but the
last preserve their input columns, including extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.llm.decontamination import Benchmark
from playtrail.llm.inputs import read_table
from playtrail.llm.jaccard import JaccardJoin
from playtrail.llm.packing import pack_documents
from playtrail.llm.queries import END_ID, TOXICITY_THRESHOLD
from playtrail.llm.secret_scan import SecretScanner
from playtrail.llm.tokens import ByteBpe
from playtrail.llm.toxicity import ToxicityModel
from playtrail.operators.joins import lookup_join
from playtrail.sources.scratch import ScratchTable, spill


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on ``labels``. Null and empty texts are scored too."""
    model = ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates.

    Texts without words and rows without an id are not clustered and are kept. Rows with the same id and text
    are deduplicated, and an id with several texts is dropped only if all of them are duplicates.
    """
    is_duplicate = F.bool_and(F.col("component_id") != F.col("doc_id")).alias("is_copy")
    components = JaccardJoin(docs).components()
    id_stats = spill(
        components.groupBy("doc_id").agg(is_duplicate, F.count("*").alias("rows"))
    )
    deduplicated = lookup_join(
        docs, id_stats.filter("is_copy").select("doc_id"), ["doc_id"], "anti"
    )
    return (
        deduplicated
        if id_stats.filter("rows > 1").isEmpty()
        else deduplicated.dropDuplicates(["doc_id", "text"])
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a ``benchmark`` item. Null and empty texts are kept."""
    return Benchmark(read_table(spark, sf_dir, "benchmark")).decontaminate(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. Null text stays null."""
    redacted = docs.withColumn("text", SecretScanner.fit(docs).redact("text"))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a 2,048-token sequence.

    A null or empty text produces a chunk containing only the end token.
    """
    return pack_documents(docs, ByteBpe(), end_id=END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        previous_checkpoint = checkpoint
        checkpoint = ScratchTable(stage(spark, docs, sf_dir))
        docs = checkpoint.rows
        if previous_checkpoint:
            previous_checkpoint.remove()
    return docs
