"""Test that models beat naive baselines on held-out data, avoid temporal leakage and handle minimal input."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playtrail.functions.clock import wall_time, seconds_between
from playtrail.models.automation import score_accounts
from playtrail.models.habits import cluster_habits
from playtrail.models.login_forecast import forecast_logins
from playtrail.models.returning import predict_return
from playtrail.models.session_length import predict_length
from playtrail.models.utc_offset import infer_offsets
from playtrail.plans.enrichment import enrich
from playtrail.plans.sessions import pair_sessions
from playtrail.queries import models
from playtrail.queries.common import enriched_logs, landed_logs
from playtrail.queries.models import PREDICTION_CUTOFF
from playtrail.sources.scratch import spill
from tests.builders import (
    IN_DENVER,
    IN_KATHMANDU,
    NOWHERE,
    at,
    collect_multiset,
    make_event,
    landed,
    ranges,
    collect_tuples,
)


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def enhanced(spark, data_dir):
    return spill(enriched_logs(spark, data_dir))


@pytest.fixture(scope="module")
def logins(enhanced) -> pd.DataFrame:
    return enhanced.where(
        "game_event_name = 'login' AND gamer_name IS NOT NULL"
    ).toPandas()


def test_habit_clusters_are_a_fixed_point_of_k_means(spark, data_dir, logins):
    result = (
        models.cluster_play_habits(spark, data_dir)
        .toPandas()
        .set_index("gamer_name")
        .sort_index()
    )
    shares = pd.crosstab(
        logins.gamer_name, logins.tod_name, normalize="index"
    ).sort_index()
    centroids = shares.groupby(result.cluster_id).mean()
    distances = np.linalg.norm(shares.values[:, None] - centroids.values, axis=2)

    assert list(centroids.index) == [0, 1, 2, 3] and result.logins.sum() == len(logins)
    assert np.allclose(
        distances[np.arange(len(result)), result.cluster_id], result.distance
    )
    assert np.mean(result.distance <= distances.min(axis=1) + 1e-9) >= 0.98


def test_cluster_count_does_not_exceed_distinct_habits(spark):
    logs = landed(
        spark,
        [
            make_event("ann"),
            make_event("bob"),
            make_event("bob"),
            make_event("cy", time=600),
        ],
    )
    clusters = dict(
        collect_tuples(
            cluster_habits(enrich(logs, ranges(spark))), "gamer_name", "cluster_id"
        )
    )
    assert clusters["ann"] == clusters["bob"] == 1 - clusters["cy"]


def test_return_probabilities_beat_base_rate_without_leakage(spark, data_dir):
    result = (
        models.predict_gamer_return(spark, data_dir)
        .toPandas()
        .sort_values("gamer_name")
    )
    labels = result.returned.astype(float)
    assert np.mean((result.return_probability - labels) ** 2) <= 0.6 * labels.var(
        ddof=0
    )

    pre_cutoff_logs = landed_logs(spark, data_dir).where(
        F.col("datetime_iso8601") < wall_time(PREDICTION_CUTOFF)
    )
    pre_cutoff_result = (
        predict_return(pre_cutoff_logs, PREDICTION_CUTOFF)
        .toPandas()
        .sort_values("gamer_name")
    )
    assert np.allclose(
        pre_cutoff_result.return_probability, result.return_probability, atol=1e-5
    )


def test_session_length_predictions_beat_median_baseline_without_leakage(
    spark, data_dir, enhanced
):
    predictions = models.predict_session_length(spark, data_dir)
    sessions = pair_sessions(landed_logs(spark, data_dir))
    ended_before_cutoff = F.col("logoff_utc") < wall_time(PREDICTION_CUTOFF)
    median = (
        sessions.where(ended_before_cutoff)
        .agg(F.median("game_session_length"))
        .first()[0]
    )
    actual, predicted = np.array(
        collect_tuples(predictions, "game_session_length", "predicted_minutes")
    ).T
    assert np.abs(predicted - actual).mean() <= 0.9 * np.abs(median - actual).mean()

    masked_length = F.when(ended_before_cutoff, F.col("game_session_length")).otherwise(
        0
    )
    masked_sessions = sessions.withColumn("game_session_length", masked_length)
    masked_predictions = predict_length(masked_sessions, enhanced, PREDICTION_CUTOFF)
    assert collect_multiset(
        masked_predictions.drop("game_session_length")
    ) == collect_multiset(predictions.drop("game_session_length"))


def test_login_forecast_beats_seasonal_naive_baseline(spark, data_dir, logins):
    result = models.forecast_hourly_logins(spark, data_dir).toPandas()
    distinct_logins = logins.drop_duplicates(
        ["country", "gamer_name", "game_event_utc"]
    )
    counts = distinct_logins.groupby(
        ["country", distinct_logins.game_event_utc.dt.floor("h")]
    ).size()

    def get_login_counts(hours):
        return counts.reindex(list(zip(result.country, hours)), fill_value=0).values

    assert len(result) == 168 * result.country.nunique()
    assert list(result.actual_logins) == list(get_login_counts(result.hour_utc))
    baseline = get_login_counts(result.hour_utc - timedelta(weeks=1))
    errors = [
        np.linalg.norm(predicted - result.actual_logins)
        for predicted in (result.predicted_logins, baseline)
    ]
    assert errors[0] <= 0.85 * errors[1]


def test_forecast_preserves_local_hours_across_dst_and_ignores_forecast_week_events(
    spark,
):
    times = ["2024-02-28 03:00:00", "2024-03-06 03:00:00", "2024-03-15 12:00:00"]
    logs = landed(spark, [make_event(time=time, address=IN_DENVER) for time in times])
    forecast = forecast_logins(enrich(logs, ranges(spark)), at("2024-03-11"))
    assert dict(
        collect_tuples(
            forecast.where("predicted_logins > 0"), "hour_utc", "predicted_logins"
        )
    ) == {
        at("2024-03-13 01:00:00"): 0.15,
        at("2024-03-13 02:00:00"): 0.7,
        at("2024-03-13 03:00:00"): 0.15,
    }


def test_inferred_offsets_beat_best_constant_baseline_on_held_out_gamers(
    spark, data_dir, enhanced
):
    is_held_out = F.pmod(F.xxhash64("gamer_name"), F.lit(4)) == 0
    offset = seconds_between(F.col("game_event_utc"), F.col("game_event_ltz")) / 60
    ground_truth = (
        enhanced.where(is_held_out)
        .groupBy("gamer_name")
        .agg(F.mode(offset, True).alias("truth"))
    )
    estimates = infer_offsets(
        landed_logs(spark, data_dir), enhanced.where(~is_held_out)
    )
    pairs = collect_tuples(
        estimates.join(ground_truth, "gamer_name"), "utc_offset_minutes", "truth"
    )
    predicted_offsets, true_offsets = np.array(pairs).T

    def compute_circular_mae(predicted):
        return np.abs((predicted - true_offsets + 720) % 1440 - 720).mean()

    assert compute_circular_mae(predicted_offsets) <= 0.9 * min(
        map(compute_circular_mae, set(true_offsets))
    )


def test_offsets_have_high_confidence_when_all_gamers_play_at_same_local_hour(spark):
    def make_evening_events(login, offset, address):
        return [
            make_event(login, time=day * 1440 + 20 * 60 - offset, address=address)
            for day in range(14)
        ]

    ip_by_offset = {345: IN_KATHMANDU, -420: IN_DENVER}
    located_events = [
        e
        for offset, ip in ip_by_offset.items()
        for n in range(5)
        for e in make_evening_events(f"{ip}/{n}", offset, ip)
    ]
    logs = landed(
        spark,
        located_events
        + make_evening_events("east", 345, NOWHERE)
        + make_evening_events("west", -420, None),
    )
    estimates = infer_offsets(logs, enrich(logs, ranges(spark))).where(
        "confidence > 0.95"
    )
    assert sorted(collect_tuples(estimates.drop("confidence"))) == [
        ("east", 14, 345),
        ("west", 14, -420),
    ]


def test_flags_bots_but_not_frequent_commuting_or_new_gamers(spark):
    rng = random.Random(7)

    def make_session_events(
        login, starts, sample_length=lambda: rng.lognormvariate(2.5, 0.7)
    ):
        return [
            e
            for t in starts
            for e in (
                make_event(login, "login", t),
                make_event(login, "logoff", t + sample_length()),
            )
        ]

    def sample_daily_starts(*hours):
        return [
            day * 1440 + rng.gauss(hour * 60, 60) for day in range(30) for hour in hours
        ]

    human_events = [
        e
        for n in range(20)
        for e in make_session_events(
            f"person{n}", rng.sample(sample_daily_starts(n), 15)
        )
    ]
    human_events += make_session_events(
        "keen", sample_daily_starts(18, 19, 20, 21)
    ) + make_session_events("commuter", rng.sample(sample_daily_starts(7, 19), 40))
    human_events += make_session_events("new", [0, 500, 1900])
    bot_events = make_session_events(
        "sleepless", [rng.uniform(0, 30 * 1440) for _ in range(200)]
    )
    bot_events += make_session_events("clockwork", range(0, 60 * 1440, 1440), lambda: 5)

    flagged = score_accounts(landed(spark, human_events + bot_events)).where(
        "is_automated"
    )
    signals = dict(collect_tuples(flagged, "gamer_name", "signs"))
    assert signals.keys() == {"sleepless", "clockwork"}
    assert (
        "never_sleeps" in signals["sleepless"]
        and "even_sessions" in signals["clockwork"]
    )


def test_models_return_defaults_without_training_data(spark):
    event_sequence = enumerate(["play", "login", "logoff"])
    logs = landed(
        spark,
        [
            make_event(name=name, time=minute, address=None)
            for minute, name in event_sequence
        ],
    )
    empty_enhanced = enrich(logs, ranges(spark))
    assert cluster_habits(empty_enhanced).isEmpty()
    assert collect_tuples(predict_return(logs, at(1))) == [("ann", at(0), True, 0.5)]
    assert collect_tuples(
        predict_length(pair_sessions(logs), empty_enhanced, at(1))
    ) == [("ann", at(1), 1, 0.0)]
    assert collect_tuples(infer_offsets(logs, empty_enhanced)) == [
        ("ann", 1, None, None)
    ]
    assert collect_tuples(score_accounts(logs), "automation_score") == [(0.0,)]
