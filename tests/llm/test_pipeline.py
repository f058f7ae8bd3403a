"""Test the pipeline stages on small tables. The insults and the password are synthetic test data."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playtrail.llm.inputs import SCHEMAS
from playtrail.sources.scratch import spill
from tests.builders import collect_multiset, make_df, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

CLEAN, TOXIC = range(60), range(100, 130)
COPY, NEAR_COPY, LEAK, SECRET = range(200, 204)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    labels = [(n, 1, int(n in TOXIC)) for n in (*CLEAN[10:], *TOXIC[5:])]
    for name, rows in {
        "labels": labels,
        "benchmark": [(0, generate_text(30, 999))],
        "documents": [],
    }.items():
        make_df(spark, SCHEMAS[name], rows).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    return str(tmp_path)


def test_each_stage_removes_only_targeted_content(spark, data_dir):
    rows = [
        *((n, generate_text(80, n)) for n in CLEAN),
        *((n, f"{generate_text(80, n)} you stupid idiot") for n in TOXIC),
        (COPY, generate_text(80, 1)),
        (NEAR_COPY, f"{generate_text(80, 2)} and more"),
        (LEAK, f"{generate_text(80, LEAK)} {generate_text(30, 999)}"),
        (SECRET, "log in with password=hunter2hunter2 please"),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows).withColumn("n_chars", F.lit(None).cast("long"))
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filters, (TOXIC, (COPY, NEAR_COPY, 9004, 9005), (LEAK,), ()), strict=True
    ):
        filtered_df = spill(stage(spark, docs, data_dir))
        assert filtered_df.dtypes == docs.dtypes and collect_multiset(
            filtered_df, "doc_id"
        ) + Counter(dropped_ids) == collect_multiset(docs, "doc_id")
        docs = filtered_df

    redacted = "log in with password=[SECRET] please"
    assert collect_tuples(
        docs.filter(F.col("doc_id") == SECRET), "text", "n_chars"
    ) == [(redacted, len(redacted))]
    assert collect_multiset(
        pack(spark, docs, data_dir).filter("start = 0"), "doc_id"
    ) == collect_multiset(docs, "doc_id")


def test_pipeline_handles_empty_corpus(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
