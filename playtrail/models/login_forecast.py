"""Forecast a week of logins per country and hour."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.clock import (
    HOUR,
    HOURS_PER_WEEK,
    interval_literal,
    from_local_time,
    wall_time,
    seconds_between,
)
from playtrail.sources.scratch import spill

# Exponential decay factor per week of age, applied when building the weekly seasonal profile.
WEEKLY_DECAY = 0.9
# Fraction of each login's weight assigned to each of its two adjacent hours.
SMOOTHING = 0.15
# Number of recent weeks averaged to forecast the weekly volume.
VOLUME_WEEKS = 3


def forecast_logins(enhanced: DataFrame, cutoff: datetime) -> DataFrame:
    """Return predicted and actual logins per country for each of the 168 hours from the cutoff.

    The forecast distributes a country's recent weekly volume over its weekly seasonal profile. Activity
    follows local time across DST changes, so each historical login is shifted to the same local
    time in the forecast week before being converted back to UTC.
    """

    def hours_since_cutoff(timestamp: Column) -> Column:
        return F.floor(
            seconds_between(wall_time(cutoff), timestamp) / HOUR.total_seconds()
        )

    weeks_back = F.col("weeks_back")
    hour = F.col("hour")
    logins = F.col("count")
    shifted_local = (
        F.col("local.game_event_ltz")
        + interval_literal(timedelta(weeks=1)) * weeks_back
    )
    shifted_utc = from_local_time(shifted_local, F.col("local.gamer_ltz_name"))
    aligned_utc = F.when(weeks_back == 0, F.col("game_event_utc")).otherwise(
        shifted_utc
    )
    counts = spill(
        enhanced.filter(
            "game_event_name = 'login' AND gamer_name IS NOT NULL AND country IS NOT NULL"
        )
        .groupBy("country", "gamer_name", "game_event_utc")
        .agg(F.min(F.struct("gamer_ltz_name", "game_event_ltz")).alias("local"))
        .withColumn(
            "weeks_back",
            -F.floor(hours_since_cutoff(F.col("game_event_utc")) / HOURS_PER_WEEK),
        )
        .filter(weeks_back >= 0)
        .groupBy(
            "country",
            weeks_back,
            _wrap_hour_of_week(hours_since_cutoff(aligned_utc)).alias("hour"),
        )
        .count()
    )

    history = counts.filter(weeks_back > 0)
    kernel_weight = F.when(F.col("step") == 0, 1 - 2 * SMOOTHING).otherwise(SMOOTHING)
    seasonal_profiles = (
        history.withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .groupBy("country", _wrap_hour_of_week(hour + F.col("step")).alias("hour"))
        .agg(
            F.sum(
                logins * kernel_weight * F.pow(F.lit(WEEKLY_DECAY), weeks_back)
            ).alias("weight")
        )
    )
    recent_logins = F.sum(F.when(weeks_back <= VOLUME_WEEKS, logins).otherwise(0))
    volumes = history.groupBy("country").agg(
        (recent_logins / F.least(F.max(weeks_back), F.lit(VOLUME_WEEKS))).alias(
            "volume"
        )
    )
    share = F.try_divide("weight", F.sum("weight").over(Window.partitionBy("country")))
    return (
        volumes.withColumn(
            "hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
        )
        .join(seasonal_profiles, ["country", "hour"], "left")
        .join(counts.filter(weeks_back == 0), ["country", "hour"], "left")
        .select(
            "country",
            (wall_time(cutoff) + interval_literal(HOUR) * hour).alias("hour_utc"),
            F.zeroifnull(logins).alias("actual_logins"),
            F.round(F.zeroifnull(F.col("volume") * share), 6).alias("predicted_logins"),
        )
    )


def _wrap_hour_of_week(hour: Column) -> Column:
    return F.pmod(hour, F.lit(HOURS_PER_WEEK)).cast("int")
