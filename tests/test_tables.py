"""Tests for table storage and row-level operations."""

from collections import Counter
from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playtrail.jobs.changes import backup_table, compact, delete_where, upsert
from playtrail.schemas import STRING, TIMESTAMP_NTZ, build_schema
from playtrail.sources.folders import Folder, escape_glob
from playtrail.sources.scratch import scratch_folder
from playtrail.sources.tables import Batch, Table, by_day
from tests.builders import (
    at,
    collect_multiset,
    fail_after,
    snapshot_files,
    make_df,
    collect_task_metrics,
    collect_tuples,
)

SCHEMA = build_schema(name=STRING, time=TIMESTAMP_NTZ)
MINUTES_PER_DAY = 1440


@pytest.fixture
def table(warehouse) -> Table:
    return warehouse.table("curated/visits", SCHEMA, by_day("time"))


def make_visits_df(spark, **minutes):
    return make_df(
        spark,
        SCHEMA,
        [
            (None if name == "nobody" else name, at(minute))
            for name, minute in minutes.items()
        ],
    )


def read_parquet_directly(table):
    return table.spark.read.parquet(escape_glob(table.path)).select(*SCHEMA.names)


def test_table_requires_explicit_replace_and_preserves_schema_when_empty(spark, table):
    assert table.read().dtypes == [("name", "string"), ("time", "timestamp_ntz")]
    table.create(make_visits_df(spark, ann=0).select("time", "name", F.lit(1)))
    with pytest.raises(FileExistsError):
        table.create(make_visits_df(spark, bob=0))

    table.create(make_visits_df(spark, bob=0, cy=None), replace=True)
    assert collect_multiset(read_parquet_directly(table), "name") == Counter(
        ["bob", "cy"]
    )
    replaced_files = {file.rpartition("/")[2] for file in table.files()}
    table.truncate()
    assert (
        read_parquet_directly(table).isEmpty()
        and read_parquet_directly(table).dtypes == table.read().dtypes
    )
    assert replaced_files <= {
        file.name for file in Path(table.retired_path.removeprefix("file:")).rglob("*")
    }


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(make_visits_df(spark, ann=0))
    files_before = snapshot_files(table)
    failing_df = spark.range(0, 8, numPartitions=4).selectExpr(
        "if(id = 7, raise_error('lost'), 'bob') AS name", "NULL AS time"
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    with pytest.raises(ValueError, match="outside the partitions"):
        table.overwrite(make_visits_df(spark, bob=0), ["day=2024-01-07"])
    assert snapshot_files(table) == files_before and collect_multiset(
        table.read(), "name"
    ) == Counter(["ann"])


@pytest.mark.parametrize("moves", range(1, 5))
@pytest.mark.parametrize("partitions", [None, ["day=2024-01-06", "day=2024-01-07"]])
def test_retry_completes_interrupted_overwrite(
    spark, table, monkeypatch, partitions, moves
):
    def overwrite_with_suffix():
        suffixed_df = (
            table.read()
            .filter("name != 'bob'")
            .withColumn("name", F.concat("name", F.lit("+")))
        )
        table.overwrite(suffixed_df, partitions, Batch("query", 0))

    table.append(make_visits_df(spark, ann=0, bob=MINUTES_PER_DAY))
    with monkeypatch.context() as patch, suppress(OSError):
        patch.setattr(Folder, "move", fail_after(moves, Folder.move))
        overwrite_with_suffix()
    overwrite_with_suffix()
    assert collect_multiset(read_parquet_directly(table), "name") == Counter(["ann+"])


@pytest.mark.parametrize("moves", range(1, 4))
def test_interrupted_append_to_existing_and_new_partitions_applies_exactly_once(
    spark, table, monkeypatch, moves
):
    table.append(make_visits_df(spark, ann=0))
    new_df = make_visits_df(spark, bob=1, cy=MINUTES_PER_DAY)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "move", fail_after(moves, Folder.move))
        table.append(new_df, Batch("query", 0))
    table.append(new_df, Batch("query", 0))
    assert collect_multiset(read_parquet_directly(table), "name") == Counter(
        ["ann", "bob", "cy"]
    )


def test_micro_batch_append_is_idempotent_across_restarts(spark, table):
    table.append(make_visits_df(spark, ann=0), Batch("query", 0))
    reopened_table = Table(spark, table.path, SCHEMA, by_day("time"))
    reopened_table.append(make_visits_df(spark, ann=0), Batch("query", 0))
    reopened_table.append(make_visits_df(spark, bob=0), Batch("another query", 0))
    assert collect_multiset(table.read(), "name") == Counter(["ann", "bob"])


def test_delete_keeps_rows_with_null_predicate_and_rewrites_only_affected_files(
    spark, table
):
    table.append(make_visits_df(spark, ann=0, nobody=1, bob=MINUTES_PER_DAY))
    table.append(make_visits_df(spark, ann=2))
    backup = backup_table(table, f"{table.path} backup")
    unaffected_files = {
        entry for entry in snapshot_files(table) if "day=2024-01-07" in entry[0].parts
    }

    delete_where(table, F.col("name") == "ann")
    changed_at = table.changed_at()
    delete_where(table, F.col("name") == "ann")
    assert table.changed_at() == changed_at and unaffected_files < snapshot_files(table)
    assert collect_multiset(read_parquet_directly(table), "name") == Counter(
        [None, "bob"]
    )
    assert backup.read().count() == 4


def test_delete_does_not_shuffle_retained_rows(spark, table):
    table.append(
        make_visits_df(spark, **{f"gamer{n}": n for n in range(2 * MINUTES_PER_DAY)})
    )
    metrics = collect_task_metrics(
        spark, lambda: delete_where(table, F.col("name").endswith("00"))
    )
    assert (
        metrics["shuffled_rows"] < 10
        and table.read().count() == 2 * MINUTES_PER_DAY - 28
    )


def test_file_rewritten_by_multiple_tasks_remains_one_sorted_file(spark, table):
    table.append(
        make_visits_df(
            spark, **{f"gamer{n}": n for n in range(50)}, late=MINUTES_PER_DAY
        )
    )
    files = table.files()
    file_groups = [[file] for file in files]
    table.rewrite_files(
        file_groups, lambda df: df.filter("name != 'gamer0'").repartition(3)
    )
    assert table.files() == files and table.read().count() == 50
    assert collect_tuples(table.read(files[:1]), "time") == [
        (at(n),) for n in range(1, 50)
    ]


def test_upsert_replaces_all_rows_for_key_and_is_idempotent(spark, table, either_join):
    table.append(
        make_visits_df(spark, ann=0, bob=0, nobody=0).union(
            make_visits_df(spark, ann=MINUTES_PER_DAY, bob=0)
        )
    )
    for _ in range(2):
        upsert(table, make_visits_df(spark, ann=5, cy=5, nobody=5), ["name"])
        expected = {
            ("ann", at(5)): 1,
            ("cy", at(5)): 1,
            (None, at(5)): 1,
            ("bob", at(0)): 2,
        }
        assert collect_multiset(read_parquet_directly(table)) == expected


def test_compaction_merges_small_files_per_partition_and_is_idempotent(spark, table):
    for minute in range(3):
        table.append(make_visits_df(spark, ann=minute, bob=MINUTES_PER_DAY, cy=None))
    rows_before = collect_multiset(table.read())
    files_before = table.files()
    compact(table, small_bytes=10)
    assert table.files() == files_before
    compact(table)
    changed_at = table.changed_at()
    compact(table)
    assert (
        len(table.files()) == 3
        and collect_multiset(read_parquet_directly(table)) == rows_before
        and table.changed_at() == changed_at
    )


def test_compaction_streams_unsorted_tables_and_preserves_order_of_sorted_tables(
    spark, warehouse, table
):
    unsorted_table = warehouse.table("raw/visits", SCHEMA)
    for minute in (2, 0, 1):
        for target in (unsorted_table, table):
            target.append(make_visits_df(spark, ann=minute, bob=minute + 3))
    assert collect_task_metrics(spark, lambda: compact(unsorted_table)) == {
        "shuffled_rows": 0,
        "writer_memory": 0,
    }
    assert len(unsorted_table.files()) == 1 and collect_multiset(
        unsorted_table.read()
    ) == collect_multiset(table.read())
    compact(table)
    assert collect_tuples(table.read(), "time") == [(at(n),) for n in range(6)]


def test_move_does_not_overwrite_existing_file(spark, tmp_path):
    for name in ("mine", "theirs"):
        (tmp_path / name).write_text(name)
    with pytest.raises(FileExistsError):
        Folder(spark, tmp_path).move("mine", "theirs")
    assert Folder(spark, tmp_path).read_text("theirs") == "theirs"


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_folder(configured_session, "x").startswith(
        "hdfs:///shared/playtrail-x-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_cluster_session({}), "x")
