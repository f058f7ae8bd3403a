"""Test built-in queries on the sample tables against reference SQL, error bounds and expected query plans."""

from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from inspect import getmodule

import pytest

from playtrail.cli import get_builtin_queries
from playtrail.queries import audience, enrichment, locations, operations, sessions
from playtrail.queries.common import enriched_logs
from tests.builders import collect_multiset, get_executed_plan, collect_tuples
from tests.comparison import assert_matches_sql, connect

QUERIES = get_builtin_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def fetch(data_dir, statement):
    with connect(data_dir) as connection:
        return connection.execute(statement).fetchall()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql_and_avoids_slow_operators(spark, sample_dir, name):
    result = QUERIES[name](spark, sample_dir)
    assert_matches_sql(result, STATEMENTS[name], sample_dir)
    assert not any(
        operator in get_executed_plan(result)
        for operator in ("NestedLoop", "Cartesian", "EvalPython")
    )


def test_acceptance_checks_match_reference_sql(spark, data_dir):
    report = operations.run_checks(spark, data_dir)
    assert_matches_sql(
        report.drop("description"), operations.CHECK_OUTCOMES_SQL, data_dir
    )


def test_preview_returns_subset_of_enriched_rows(spark, data_dir, either_join):
    preview_rows = collect_multiset(enrichment.preview_enhanced(spark, data_dir))
    assert preview_rows.total() == 10 and preview_rows <= Counter(
        fetch(data_dir, enrichment.ENRICH_LOGS_SQL)
    )


def test_approx_distinct_gamers_is_within_tolerance(spark, data_dir):
    gamers_by_group = defaultdict(list)
    for _, gamer, _, time, _, _, country, *_ in fetch(
        data_dir, enrichment.ENRICH_LOGS_SQL
    ):
        for week in (time.date() - timedelta(days=time.weekday()), None):
            gamers_by_group[country, week].append(gamer)

    estimates = collect_tuples(audience.approx_distinct_gamers(spark, data_dir))
    assert len(estimates) == len(gamers_by_group)
    for country, week, event_count, estimate in estimates:
        exact = len(set(gamers_by_group[country, week]) - {None})
        assert event_count == len(gamers_by_group[country, week]) and abs(
            estimate - exact
        ) <= max(2, 0.05 * exact)


def test_approx_session_quantiles_are_within_rank_tolerance(spark, data_dir):
    lengths_by_day = defaultdict(list)
    for _, login_time, _, minutes in fetch(data_dir, sessions.GAME_SESSIONS_SQL):
        lengths_by_day[login_time.date()].append(minutes)

    estimates = collect_tuples(sessions.approx_session_quantiles(spark, data_dir))
    assert len(estimates) == len(lengths_by_day)
    for day, count, *quantiles in estimates:
        assert count == len(lengths_by_day[day])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, minutes in enumerate(sorted(lengths_by_day[day]), 1)
                if minutes == estimate
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_enrichment_avoids_shuffles_and_prunes_unused_columns(spark, data_dir):
    plan = get_executed_plan(enriched_logs(spark, data_dir))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert "log_file_name" not in plan and plan.count("RLIKE") == 1
    assert "convert_timezone" not in get_executed_plan(
        audience.audience_by_place(spark, data_dir)
    )


def test_enrichment_matches_reference_sql_without_broadcasts(
    spark, data_dir, no_broadcasts
):
    enriched = enriched_logs(spark, data_dir)
    assert_matches_sql(enriched, enrichment.ENRICH_LOGS_SQL, data_dir)
    assert "Broadcast" not in get_executed_plan(enriched)


def test_filters_are_pushed_down_through_salted_enrichment(
    spark, data_dir, no_broadcasts, request
):
    # With this many shuffle partitions, the gateway's IP address counts as a hot key.
    config_key = "spark.sql.shuffle.partitions"
    request.addfinalizer(
        partial(spark.conf.set, config_key, spark.conf.get(config_key))
    )
    spark.conf.set(config_key, "200")
    plan = get_executed_plan(
        enriched_logs(spark, data_dir).filter("gamer_name = 'guest'")
    )
    assert "_salt" in plan and "EqualTo(user_login,guest)" in plan
    assert "StringEndsWith(user_login,wyrm)" in get_executed_plan(
        enrichment.filter_gamer_events(spark, data_dir)
    )
    assert "EqualTo(user_event,login)" in get_executed_plan(
        sessions.session_length_by_time_of_day(spark, data_dir)
    )


def test_ip_lookup_filter_is_pushed_down_to_scan(spark, data_dir):
    assert "LessThanOrEqual(start_ip_int,1)" in get_executed_plan(
        locations.lookup_ip(spark, data_dir, ["0.0.0.1"])
    )
