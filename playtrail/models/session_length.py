"""Predict at login how long a session will last."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.clock import wall_time
from playtrail.operators.joins import salted_join
from playtrail.sources.scratch import spill

_UNKNOWN_HOUR = 24

# Prior strength: the session count at which an hour's or a gamer's own mean gets 50% weight.
HOUR_PRIOR_SESSIONS = 20
GAMER_PRIOR_SESSIONS = 1.5

# Clip log-scale residuals to this magnitude, since a forgotten logoff produces a multi-day session.
MAX_RESIDUAL = 2.5


def predict_length(
    sessions: DataFrame, enhanced: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the length in minutes of sessions from the cutoff on, using those that ended before it.

    On a log scale, each gamer's mean length is shrunk towards the mean for the local login hour, with
    less shrinkage the more sessions they have. New gamers and logins without a location therefore
    also get a prediction. Per-gamer statistics are joined in rather than collected to the driver, so
    the model scales with the number of gamers.
    """
    login_hours = (
        enhanced.filter(F.col("game_event_name") == "login")
        .groupBy("gamer_name", F.col("game_event_utc").alias("login_utc"))
        .agg(F.min(F.hour("game_event_ltz")).alias("local_hour"))
    )
    sessions_with_hour = spill(
        sessions.join(login_hours, ["gamer_name", "login_utc"], "left").fillna(
            {"local_hour": _UNKNOWN_HOUR}
        )
    )
    training_set = sessions_with_hour.filter(F.col("logoff_utc") < wall_time(cutoff))
    scoring_set = sessions_with_hour.filter(F.col("login_utc") >= wall_time(cutoff))

    hour_mean = F.lit(_mean_log_length_by_hour(training_set))[F.col("local_hour")]
    residual = F.log1p("game_session_length") - hour_mean
    clipped_residual = F.greatest(
        F.lit(-MAX_RESIDUAL), F.least(residual, F.lit(MAX_RESIDUAL))
    )
    gamer_stats = training_set.groupBy("gamer_name").agg(
        F.count("*").alias("played"),
        F.sum(hour_mean + clipped_residual).alias("log_lengths"),
    )
    sum_with_prior = F.zeroifnull("log_lengths") + GAMER_PRIOR_SESSIONS * hour_mean
    minutes = F.greatest(
        F.expm1(sum_with_prior / (F.zeroifnull("played") + GAMER_PRIOR_SESSIONS)),
        F.lit(0.0),
    )
    return salted_join(scoring_set, gamer_stats, ["gamer_name"], "left").select(
        "gamer_name",
        "login_utc",
        "game_session_length",
        F.round(minutes, 4).alias("predicted_minutes"),
    )


def _mean_log_length_by_hour(sessions: DataFrame) -> list[float]:
    """Return the smoothed mean log length per local hour. The last entry is for logins of unknown hour."""
    mean = F.avg(F.log1p("game_session_length"))
    rollup_rows = sessions.rollup("local_hour").agg(F.count("*"), mean).collect()
    stats_by_hour = {hour: (count, hour_mean) for hour, count, hour_mean in rollup_rows}
    _, global_mean = stats_by_hour.get(None, (0, 0.0))
    return [
        global_mean + (hour_mean - global_mean) * count / (count + HOUR_PRIOR_SESSIONS)
        for count, hour_mean in (
            stats_by_hour.get(hour, (0, global_mean))
            for hour in range(_UNKNOWN_HOUR + 1)
        )
    ]
