"""Queries that run each operator with production settings on a data directory's ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.llm.decontamination import Benchmark
from playtrail.llm.inputs import read_table
from playtrail.llm.jaccard import JaccardJoin
from playtrail.llm.language_model import score_documents
from playtrail.llm.licenses import LicenseScanner
from playtrail.llm.packing import pack_documents
from playtrail.llm.passages import remove_repeated_passages
from playtrail.llm.secret_scan import PATTERNS, CRF_KIND, SecretScanner
from playtrail.llm.tokens import ByteBpe
from playtrail.llm.toxicity import ToxicityModel

END_ID = 1
TOKEN_LIMIT = 1024
TOXICITY_THRESHOLD = 0.3


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind, and a digest of the fixed patterns' full-match spans."""
    docs = read_table(spark, data_dir, "documents")
    fields = ("kind", "start", "end")
    pattern_spans = F.filter("found", lambda span: span.kind != CRF_KIND)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("found", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    spans = SecretScanner.fit(docs).spans("text", whole_matches=True)
    return docs.select("doc_id", spans.alias("found")).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        F.sha2(_format_struct_array(pattern_spans, *fields), 256).alias("base_sha256"),
        _format_struct_array("found", *fields).alias("spans"),
        count_spans(CRF_KIND),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), ByteBpe(), end_id=END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 1,024-token context limit."""
    counts = read_table(spark, data_dir, "documents").select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        ByteBpe().count("text").alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs with at least 50% item coverage, and the matching spans."""
    benchmark = Benchmark(read_table(spark, data_dir, "benchmark"))
    leaks = benchmark.find_leaks(read_table(spark, data_dir, "documents"))
    return leaks.select(
        "doc_id",
        "item_id",
        "coverage",
        _format_struct_array("tiles", "start", "end").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that also occur in a document with a lower id, and report duplication per document."""

    def count_chars(spans: str) -> Column:
        return F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        )

    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_chunks",
        (F.size("shared") > 0).alias("has_repeated_passage"),
        count_chars("shared").alias("repeated_chars"),
        count_chars("removed").alias("removed_chars"),
        _format_struct_array("removed", "start", "end").alias("removed_spans"),
        "text",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(one_in=4)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the lowest id in its connected component of exact and near duplicates."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model, holding out a seventh of the corpus from training."""
    return score_documents(
        read_table(spark, data_dir, "documents"), ~_is_held_out(one_in=7)
    ).select(
        "doc_id",
        (~F.col("is_training")).alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document references or quotes, with their spans."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", LicenseScanner().matches("text").alias("matches")
    ).select(
        "doc_id",
        F.size("matches").cast("long").alias("n_matches"),
        F.array_join(F.sort_array(F.array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        F.array_max("matches.containment").alias("best_containment"),
        _format_struct_array("matches", "license", "start", "end").alias("spans"),
    )


def _is_held_out(one_in: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % one_in == 2


def _format_struct_array(structs: Column | str, *fields: str) -> Column:
    """Format an array of structs as a string, joining fields with colons and elements with commas."""
    return F.array_join(
        F.transform(structs, lambda item: F.concat_ws(":", *(item[f] for f in fields))),
        ",",
    )
