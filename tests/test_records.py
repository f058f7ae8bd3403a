"""Test parsing of JSON records and files. The malformed inputs are synthetic."""

import json
from collections import Counter

from pyspark.sql import functions as F

from playtrail.plans import files, records
from playtrail.plans.search import filter_by_login_substring, search_text
from tests.builders import (
    at,
    collect_multiset,
    make_event,
    make_df,
    landed,
    get_executed_plan,
    record,
    collect_tuples,
    utc,
)


def make_raw_df(spark, payloads):
    return make_df(
        spark,
        "raw_log string",
        [(p if isinstance(p, str) else json.dumps(p),) for p in payloads],
    )


def make_files_df(spark, contents_by_name):
    rows = [
        (name, c if isinstance(c, str) else json.dumps(c))
        for name, c in contents_by_name.items()
    ]
    return make_df(spark, "file_name string, file_text string", rows)


def test_field_extraction_requires_single_valid_json_object(spark):
    expected_logins = {
        '{ "user_login" : " a\\u00e9\\"b " }': ' aé"b ',
        '{"user_login": 42}': "42",
        '{"user_login": true}': "true",
        '{"user_login": [1, {"a": null}]}': '[1,{"a":null}]',
        '{"user_login": null}': None,
        '{"USER_LOGIN": "ann"}': None,
        '{"client": {"user_login": "ann"}}': None,
        '[{"user_login": "ann"}]': None,
        '{"user_login": "ann", "user_login": "bob"}': None,
        '{"user_login": "ann"} {"user_login": "bob"}': None,
        '{"user_login": "ann"}, 1': None,
        '{"user_login": "ann"}]': None,
        '{"user_login": "ann"': None,
        "": None,
    }
    view = records.project_logs(make_raw_df(spark, expected_logins))
    assert dict(collect_tuples(view, "raw_log", "user_login")) == expected_logins


def test_timestamp_parsing_ignores_offsets_and_returns_null_for_invalid_input(spark):
    expected_times = {
        "2024-02-29 23:59:59": "2024-02-29 23:59:59",
        "2024-03-10T02:30:00.5Z": "2024-03-10 02:30:00.500",
        "2024-01-06 10:00:00.123456999-07:00": "2024-01-06 10:00:00.123456",
        **dict.fromkeys(
            ["2023-02-29 10:00:00", "2024-01-06 24:00:00", "2024-01-06 23:59:60"]
        ),
        **dict.fromkeys(
            ["2024-01-06", "2024-1-6 10:00:00", "2024-01-06 10:00", "06/01/2024 10:00"]
        ),
        **dict.fromkeys(["2024-01-06 10:00:00.", "2024-01-06 10:00:00.1234567890"]),
        **dict.fromkeys(
            [
                " 2024-01-06 10:00:00",
                "2024-01-06 10:00:00\n",
                "2024-01-06 10:00:00+0200",
                "",
            ]
        ),
    }
    view = records.project_logs(
        make_raw_df(spark, [record(time=text) for text in expected_times])
    )
    assert collect_tuples(view, "datetime_iso8601") == [
        (at(time),) for time in expected_times.values()
    ]


def test_ip_view_keeps_null_ip_but_drops_records_missing_the_field(spark):
    payloads = [
        {"ip_address": None},
        {"ip_address": " x"},
        {"agent": "tv"},
        {"a": {"ip_address": "y"}},
        "7",
    ]
    assert collect_multiset(
        records.project_logs_with_ip(make_raw_df(spark, payloads)), "ip_address"
    ) == Counter([None, " x"])


def test_publish_view_replaces_existing_view_and_renames_columns(spark):
    raw_df = make_raw_df(spark, [record(), {"agent": "tv"}])
    records.publish_view(records.project_logs(raw_df), "feed")
    assert spark.sql("SELECT agent FROM feed").count() == 2
    records.publish_view(
        records.project_logs_with_ip(raw_df),
        "feed",
        ["ip", "time", "name", "who", "raw"],
    )
    assert collect_tuples(spark.sql("SELECT who FROM feed")) == [("ann",)]


def test_json_is_parsed_once_when_filtering_on_multiple_fields(spark):
    view = records.project_logs_with_ip(make_raw_df(spark, [record()]))
    assert (
        get_executed_plan(
            view.filter("user_login = 'ann' AND user_event = 'login'")
        ).count("parseJson")
        == 1
    )


def test_login_search_is_case_insensitive_decodes_escapes_and_ignores_other_fields(
    spark,
):
    payloads = [
        record("a_WYRM_b"),
        '{"ip_address": null, "user_login": "\\u0077yrm"}',
        record(None, "wyrm"),
    ]
    view = records.project_logs_with_ip(make_raw_df(spark, payloads))
    assert collect_multiset(
        filter_by_login_substring(view, "Wyrm"), "user_login"
    ) == Counter(["a_WYRM_b", "wyrm"])


def test_text_search_matches_across_lines(spark):
    texts = make_df(spark, "text string", [("x\na\nb\ny",), ("A b",), ("ab",), (None,)])
    assert collect_tuples(search_text(texts, "text", "%a_b%")) == [("x\na\nb\ny",)]


def test_split_records_preserves_array_elements(spark):
    elements = [
        {"b": [1, {"c": "é\n"}], "a": 1.5},
        {},
        [1, 2],
        "text",
        7,
        False,
        None,
        None,
    ]
    records_df = files.split_records(
        make_files_df(spark, {"f": json.dumps(elements, indent=2)})
    )
    descriptions = collect_tuples(files.describe_records(records_df))
    assert [json.loads(text) for *_, text in descriptions] == elements
    assert [row[1:4] for row in descriptions] == [
        *[(1, "object", 2), (2, "object", 0), (3, "array", None), (4, "string", None)],
        *[
            (5, "number", None),
            (6, "boolean", None),
            (7, "null", None),
            (8, "null", None),
        ],
    ]


def test_load_status_classifies_files_as_loaded_empty_malformed_or_pending(spark):
    texts_by_status = {
        "loaded": ["[1"],
        "empty": ["", " [ ]\n"],
        "malformed": [
            "[1][2]",
            "[1],[2]",
            "{}\n{}",
            "{}",
            "[{}",
            " ",
            '[{"a":1,"a":2}]',
            "[1]]",
            '"[1]"',
        ],
        "pending": ["[null]"],
    }
    staged_df = make_files_df(
        spark, {text: text for group in texts_by_status.values() for text in group}
    )
    status_df = files.load_status(
        staged_df, landed(spark, [make_event()], file_name="[1")
    )
    assert dict(collect_tuples(status_df, "file_name", "status")) == {
        text: status for status, group in texts_by_status.items() for text in group
    }


def test_typed_validation_reports_all_rejection_reasons_and_preserves_row_ids(spark):
    valid_records = [
        record(name="🎲" * 25, login="x" * 200, address="junk"),
        record(time=None),
        7,
    ]
    invalid_record = record(
        name="x" * 25 + " ", login="x" * 201, address="x" * 201, time="soon"
    )
    long_name = "n" * 201
    staged_df = make_files_df(
        spark,
        {"f": [invalid_record, *valid_records], long_name: [{}], "cut": "[", "nil": ""},
    )
    validated_df = files.validate_typed_files(staged_df)

    assert collect_multiset(
        files.get_valid_rows(validated_df), *files.LINEAGE
    ) == Counter([("f", 2), ("f", 3), ("f", 4)])
    rejected_df = files.get_rejected_rows(validated_df)
    assert collect_multiset(rejected_df.drop("raw_log")) == Counter(
        [
            ("f", 1, reason)
            for reason in (
                "unreadable_time",
                "long_event",
                "long_login",
                "long_address",
            )
        ]
        + [(long_name, 1, "long_file_name"), ("cut", 0, "malformed_file")]
    )
    assert (
        json.loads(rejected_df.filter(F.col("reason") == "long_event").first().raw_log)
        == invalid_record
    )


def test_find_duplicate_files_picks_original_by_modification_time_then_name(spark):
    rows = [
        ("c", utc(0), "é"),
        ("b", utc(0), "é"),
        ("a", utc(1), "é"),
        ("d", utc(0), "É"),
    ]
    staged_df = make_df(
        spark, "file_name string, last_modified timestamp, file_text string", rows
    )
    assert collect_multiset(
        files.find_duplicate_files(staged_df).drop("last_modified")
    ) == Counter([("c", "b", 2), ("a", "b", 2)])
