"""Tests for the IP address and date/time column functions."""

from datetime import date, timezone
from ipaddress import IPv4Address
from zoneinfo import ZoneInfo

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtrail.functions import clock
from playtrail.functions.addresses import (
    ip_block_key,
    ipv4_to_long,
    register_sql_functions,
)
from tests.builders import at, make_df, collect_tuples, utc

INVALID_ADDRESSES = [
    *(
        "256.1.1.1",
        "1.2.3",
        "1.2.3.4.5",
        "01.2.3.4",
        "::1",
        "",
        " 1.2.3.4",
        "1.2.3.4\n",
    ),
    *(
        "1.2.3.4:80",
        "+1.2.3.4",
        "1.2.3.７",
        "1..3.4",
        "99999999999999999999.1.1.1",
        None,
    ),
]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.ip_addresses(v=4), min_size=50, max_size=200))
def test_ipv4_conversion_matches_stdlib_in_dataframe_api_and_sql(spark, addresses):
    valid_ips = [IPv4Address(0), IPv4Address(2**32 - 1), *addresses]
    df = make_df(
        spark,
        "ip string",
        [(text,) for text in (*map(str, valid_ips), *INVALID_ADDRESSES)],
    )
    expected = [(int(ip), int(ip) // 65536) for ip in valid_ips] + [(None, None)] * len(
        INVALID_ADDRESSES
    )

    ip_int = ipv4_to_long(F.col("ip"))
    assert collect_tuples(df, ip_int, ip_block_key(ip_int)) == expected
    register_sql_functions(spark)
    assert collect_tuples(df.selectExpr("ip_to_int(ip)", "ip_join_key(ip)")) == expected


def test_local_time_handles_dst_transitions_and_date_line(spark):
    cases = [
        (
            "America/Denver",
            "2024-03-10 08:59:59",
            "2024-03-10 01:59:59",
            "Sun",
            "Late at night",
        ),
        (
            "America/Denver",
            "2024-03-10 09:00:00",
            "2024-03-10 03:00:00",
            "Sun",
            "Toward morning",
        ),
        (
            "America/Denver",
            "2024-11-03 07:30:00",
            "2024-11-03 01:30:00",
            "Sun",
            "Late at night",
        ),
        (
            "America/Denver",
            "2024-11-03 08:30:00",
            "2024-11-03 01:30:00",
            "Sun",
            "Late at night",
        ),
        (
            "Asia/Kathmandu",
            "2024-01-06 13:15:00",
            "2024-01-06 19:00:00",
            "Sat",
            "Early evening",
        ),
        (
            "Pacific/Funafuti",
            "2024-01-06 12:00:00",
            "2024-01-07 00:00:00",
            "Sun",
            "Late at night",
        ),
        ("UTC", None, None, None, None),
    ]
    df = make_df(
        spark,
        "zone string, utc timestamp_ntz",
        [(zone, at(time)) for zone, time, *_ in cases],
    )
    local_ts = clock.to_local_time(F.col("utc"), F.col("zone"))
    assert collect_tuples(
        df, local_ts, clock.day_name(local_ts), clock.time_of_day(local_ts)
    ) == [(at(expected_time), *labels) for _, _, expected_time, *labels in cases]


def test_known_zones_require_exact_names_and_convert_correctly(spark):
    known = [
        "UTC",
        "Europe/Warsaw",
        "Asia/Calcutta",
        "Etc/GMT+5",
        "EST",
        "GMT-0",
        "ROC",
    ]
    unknown = [
        "europe/warsaw",
        "Europe/Warsaw ",
        "PST",
        "+02:00",
        "Z",
        "SystemV/EST5",
        "",
        None,
    ]
    df = make_df(spark, "zone string", [(zone,) for zone in known + unknown])
    local_ts = clock.to_local_time(clock.wall_time(at(0)), F.col("zone"))
    assert collect_tuples(
        df.filter(clock.is_known_zone(spark, "zone")), "zone", local_ts
    ) == [
        (zone, utc(0).astimezone(ZoneInfo(zone)).replace(tzinfo=None)) for zone in known
    ]


def test_timestamps_in_session_zone_dst_gap_are_not_shifted(spark):
    gap_time = at("2024-03-10 02:30:00.000001")
    as_instant = gap_time.replace(tzinfo=timezone.utc)
    df = make_df(
        spark, "wall timestamp_ntz, moment timestamp", [(gap_time, as_instant)]
    )
    ntz_col, ltz_col = F.col("wall"), F.col("moment")
    assert collect_tuples(
        df,
        clock.to_utc_wall_time(ltz_col),
        clock.utc_date(ltz_col),
        clock.truncate_to_hour(ntz_col),
        clock.week_start(ntz_col),
        clock.seconds_between(ntz_col, clock.wall_time(at("2024-03-10 01:30:00"))),
        ltz_col == clock.timestamp_literal(gap_time),
    ) == [
        (
            gap_time,
            date(2024, 3, 10),
            at("2024-03-10 02:00:00"),
            date(2024, 3, 4),
            -3601,
            True,
        )
    ]
