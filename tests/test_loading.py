"""Test loading staged files into the raw and landing tables. The malformed files are synthetic."""

import json
import os
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from playtrail.jobs import periodic
from playtrail.jobs.loading import (
    InvalidInputError,
    inspect_stage,
    load_named_files,
    load_typed,
)
from playtrail.plans.files import LINEAGE, split_records
from playtrail.plans.operations import ON_SCHEDULE
from playtrail.sources.tables import Table
from playtrail.streaming.loaders import create_landing_loader, create_raw_loader
from tests.builders import (
    collect_multiset,
    make_event,
    fail_after,
    make_df,
    landed,
    put_files,
    ranges,
    record,
    collect_tuples,
    utc,
)

SPECIAL_CHARS_FILE_NAME = "a=1/deep/er/logs [2] (50%+é)*.json"


def test_listing_includes_all_files_and_preserves_names(stage):
    put_files(
        stage, {SPECIAL_CHARS_FILE_NAME: "é", "empty.json": "", "a=1/_hidden": "[]"}
    )
    os.utime(
        f"{stage.path.removeprefix('file:')}/{SPECIAL_CHARS_FILE_NAME}",
        (0, utc(0).timestamp() + 0.9),
    )
    file_metadata = {
        name: metadata for name, *metadata in collect_tuples(stage.list_files())
    }
    sizes = {name: size for name, (size, _) in file_metadata.items()}
    assert sizes == {SPECIAL_CHARS_FILE_NAME: 2, "empty.json": 0, "a=1/_hidden": 2}
    assert file_metadata[SPECIAL_CHARS_FILE_NAME][1] == utc(0)


def test_inspect_stage_returns_lineage_and_quarantines_malformed_files(
    stage, warehouse
):
    put_files(stage, {SPECIAL_CHARS_FILE_NAME: [1, 1], "lines.json": "{}\n{}"})
    assert collect_multiset(inspect_stage(stage, warehouse.quarantine), *LINEAGE) == {
        (SPECIAL_CHARS_FILE_NAME, 1): 1,
        (SPECIAL_CHARS_FILE_NAME, 2): 1,
    }
    assert collect_tuples(warehouse.quarantine.read()) == [
        ("lines.json", 0, "malformed_file", None)
    ]


def test_load_named_files_preserves_all_fields_and_appends_on_each_call(
    stage, warehouse
):
    full_record = {**record(), "unknown": {"nested": [1]}}
    put_files(
        stage,
        {
            SPECIAL_CHARS_FILE_NAME: [full_record],
            "feed/x/cut.json": "[{",
            "other.json": [record("bob")],
        },
    )
    load_named_files(stage, [SPECIAL_CHARS_FILE_NAME, "feed"], warehouse)
    load_named_files(stage, [SPECIAL_CHARS_FILE_NAME], warehouse)
    assert [
        json.loads(text) for (text,) in collect_tuples(warehouse.raw.read(), "raw_log")
    ] == [full_record, full_record]
    assert collect_tuples(warehouse.quarantine.read(), "log_file_name") == [
        ("feed/x/cut.json",)
    ]


def test_typed_load_quarantines_invalid_records_or_raises_in_strict_mode(
    stage, warehouse
):
    put_files(stage, {"f.json": [record(name="x" * 26), record("bob")]})
    with pytest.raises(InvalidInputError, match="f.json, record 1: long_event"):
        load_typed(stage.read(), warehouse, strict=True)
    assert not warehouse.landing.exists()

    load_typed(stage.read(), warehouse)
    ((row_id, login, loaded_at),) = collect_tuples(
        warehouse.landing.read(), "log_file_row_id", "user_login", "load_ltz"
    )
    assert (row_id, login, loaded_at.microsecond) == (2, "bob", 0)
    assert collect_tuples(warehouse.quarantine.read(), "reason") == [("long_event",)]


def test_loader_tracks_files_by_name_regardless_of_modification_time(stage, warehouse):
    put_files(stage, {"first.json": [1], "second.json": [2]})
    create_raw_loader(stage, warehouse).job.catch_up()
    put_files(stage, {"first.json": ["changed"], SPECIAL_CHARS_FILE_NAME: [1]})
    os.utime(f"{stage.path.removeprefix('file:')}/{SPECIAL_CHARS_FILE_NAME}", (0, 1))
    create_raw_loader(stage, warehouse).job.catch_up()
    files_before = warehouse.raw.files()
    create_raw_loader(stage, warehouse).job.catch_up()
    assert warehouse.raw.files() == files_before
    assert collect_multiset(
        warehouse.raw.read(), "log_file_name", "raw_log"
    ) == Counter(
        [("first.json", "1"), ("second.json", "2"), (SPECIAL_CHARS_FILE_NAME, "1")]
    )


def test_landed_files_are_skipped_until_table_is_truncated(spark, stage, warehouse):
    for name in ("partly.json", "gone.json"):
        warehouse.landing.append(landed(spark, [make_event()], name))
    put_files(stage, {"partly.json": [record()] * 3, "waiting.json": [record()] * 2})
    create_landing_loader(stage, warehouse, skip_landed=True).job.catch_up()
    assert collect_multiset(periodic.reload_landing(stage, warehouse)) == Counter(
        [("partly.json", 1, 3), ("waiting.json", 2, 2), ("gone.json", 1, 0)]
    )


def test_merge_runs_only_after_successful_load(spark, stage, warehouse, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    put_files(stage, {"f.json": [record()]})
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(warehouse.raw, "append", raise_disk_full)
        periodic.load_then_merge(stage, ranges(spark), warehouse, ON_SCHEDULE)
    assert not warehouse.enhanced.exists()

    periodic.load_then_merge(stage, ranges(spark), warehouse)
    assert collect_tuples(warehouse.enhanced.read(), "gamer_name") == [("ann",)]
    task_runs = warehouse.task_runs.read().orderBy("run_id")
    assert collect_tuples(
        task_runs, "parent_run_id", "task_name", "scheduled_from", "state"
    ) == [
        (None, "GET_NEW_FILES", "SCHEDULE", "FAILED"),
        (None, "GET_NEW_FILES", "EXECUTE TASK", "SUCCEEDED"),
        (
            collect_tuples(task_runs)[1][0],
            "LOAD_LOGS_ENHANCED",
            "EXECUTE TASK",
            "SUCCEEDED",
        ),
    ]


def test_files_load_exactly_once_regardless_of_name(stage, warehouse):
    names = [
        "live/ok.json",
        "live/_a.json",
        "live/.b.json",
        "_late/c.json",
        "2024-03-01T10:00.json",
        "a.gz",
    ]
    put_files(stage, dict.fromkeys(names, [record()]))
    load_named_files(stage, names, warehouse)
    for _ in range(2):
        create_landing_loader(stage, warehouse).job.catch_up()
    for table in (warehouse.raw, warehouse.landing):
        assert collect_multiset(table.read(), "log_file_name") == Counter(names)


def test_array_exceeding_variant_size_limit_loads_in_batch_and_streaming(
    stage, warehouse
):
    put_files(stage, {"huge.json": [{**record(), "padding": "x" * 10_000}] * 14_100})
    load_typed(stage.read(), warehouse)
    assert warehouse.landing.read().count() == 14_100
    create_landing_loader(stage, warehouse).job.catch_up()
    assert (
        warehouse.landing.read().count() == 2 * 14_100
        and warehouse.quarantine.read().isEmpty()
    )


def test_split_records_preserves_raw_text_and_requires_single_valid_array(spark):
    elements = [
        '{"b": 1e400,\n "a": "\\u00e9]"}',
        "1" * 43,
        "-0.10",
        "null",
        "[[], {}]",
    ]
    malformed = [
        "[1,]",
        "[,1]",
        "[1 2]",
        "[1[2]",
        "[[1]",
        "[1]]",
        "[][]",
        "[NaN]",
        '[{"a":1,"a":2}]',
        " ",
        "1",
    ]
    files = [
        ("sound", f" [{' , '.join(elements)}]\n"),
        ("none", "[ ]"),
        *zip(malformed, malformed),
    ]
    assert collect_multiset(
        split_records(make_df(spark, "file_name string, file_text string", files))
    ) == Counter(
        [
            *(("sound", *element) for element in enumerate(elements, 1)),
            *((name, 0, None) for name in malformed),
        ]
    )


@pytest.mark.parametrize("appends", [1, 2])
def test_interrupted_load_resumes_with_same_files(
    stage, warehouse, monkeypatch, appends
):
    put_files(stage, {"1.json": [record("ann"), record(time="soon")]})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "append", fail_after(appends, Table.append))
        create_landing_loader(stage, warehouse).job.catch_up()
    put_files(stage, {"2.json": [record("bob")]})
    create_landing_loader(stage, warehouse).job.catch_up()
    assert collect_multiset(warehouse.landing.read(), "user_login") == Counter(
        ["ann", "bob"]
    )
    assert warehouse.quarantine.read().count() == 1
