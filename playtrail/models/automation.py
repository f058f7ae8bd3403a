"""Score accounts for bot-like behaviour."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions.clock import seconds_between
from playtrail.plans.enrichment import gamer_events
from playtrail.plans.sessions import link_events, session_events
from playtrail.sources.scratch import spill

# Maps each signal to (feature, whether low values are suspicious, weight). The weight is the
# maximum score the signal can produce on its own. Real gamers can also log in often or travel a lot,
# so the last two are only supporting signals.
AUTOMATION_SIGNALS = {
    "never_sleeps": ("daily_rhythm", True, 0.95),
    "even_pauses": ("pause_spread", True, 0.8),
    "even_sessions": ("length_spread", True, 0.8),
    "many_logins": ("logins_per_day", False, 0.3),
    "many_addresses": ("addresses", False, 0.2),
}

# Login count at which an account's features get 50% confidence and are included in the baseline medians.
MIN_LOGINS = 8


def compute_account_features(logs: DataFrame) -> DataFrame:
    """Return one row of bot detection features per account.

    ``daily_rhythm`` is near 1 if logins cluster at one, two or three times of day, and near 0 if they
    are spread over all hours. The spreads are standard deviations of log seconds, so 0 is perfectly regular.
    """
    utc = F.col("game_event_utc")
    angle = (F.hour(utc) * 60 + F.minute(utc)) * (math.tau / 1440)
    harmonics = (
        F.hypot(F.avg(F.sin(angle * n)), F.avg(F.cos(angle * n))) for n in (1, 2, 3)
    )
    pause_seconds = seconds_between(F.col("previous.game_event_utc"), utc)
    session_seconds = F.when(
        ~F.col("following.is_login"),
        seconds_between(utc, F.col("following.game_event_utc")),
    )
    timing_features = (
        link_events(session_events(logs))
        .filter("is_login")
        .groupBy("gamer_name")
        .agg(
            F.count("*").alias("logins"),
            F.greatest(*harmonics).alias("daily_rhythm"),
            F.stddev(F.log1p(pause_seconds)).alias("pause_spread"),
            F.stddev(F.log1p(session_seconds)).alias("length_spread"),
        )
    )
    activity_counts = (
        gamer_events(logs)
        .select("gamer_name", "ip_address", utc.cast("date").alias("day"))
        .distinct()
        .groupBy("gamer_name")
        .agg(
            F.countDistinct("ip_address").alias("addresses"),
            F.countDistinct("day").alias("active_days"),
        )
    )
    return (
        activity_counts.join(timing_features, "gamer_name", "left")
        .fillna({"logins": 0})
        .withColumn("logins_per_day", F.col("logins") / F.col("active_days"))
    )


def score_accounts(logs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return each account's features, an ``automation_score`` from 0 to 1, and its triggered signals (``signs``).

    There are no labels to train on, so a signal's strength is how far its feature deviates from the
    median. Signals are combined as independent probabilities (noisy-OR) and down-weighted for accounts
    with few logins. A shared account can also trigger ``never_sleeps``, but is not an individual gamer either.
    """
    features = spill(compute_account_features(logs))
    feature_names = [feature for feature, _, _ in AUTOMATION_SIGNALS.values()]
    baseline_accounts = features.filter(F.col("logins") >= MIN_LOGINS)
    medians = baseline_accounts.agg(
        *(F.percentile_approx(name, 0.5).alias(name) for name in feature_names)
    ).first()

    def score_signal(feature: str, low_is_suspect: bool) -> Column:
        value = F.col(feature)
        median = F.lit(medians[feature]).cast("double")
        ratio = (
            F.try_divide(value, median)
            if low_is_suspect
            else F.try_divide(median, value)
        )
        return F.greatest(1 - ratio, F.lit(0.0))

    human_prob = math.prod(
        1 - weight * F.col(name) ** 2
        for name, (_, _, weight) in AUTOMATION_SIGNALS.items()
    )
    confidence = F.col("logins") / (F.col("logins") + MIN_LOGINS)
    return (
        features.withColumns(
            {
                name: score_signal(feature, low)
                for name, (feature, low, _) in AUTOMATION_SIGNALS.items()
            }
        )
        .withColumn("automation_score", F.round(confidence * (1 - human_prob), 4))
        .select(
            "gamer_name",
            "logins",
            *(F.round(name, 4).alias(name) for name in feature_names),
            "automation_score",
            (F.col("automation_score") >= threshold).alias("is_automated"),
            F.concat_ws(
                ",",
                *(
                    F.when(F.col(name) * confidence >= 0.5, name)
                    for name in AUTOMATION_SIGNALS
                ),
            ).alias("signs"),
        )
    )
