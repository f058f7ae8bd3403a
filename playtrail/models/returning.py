"""Predict which gamers will play again soon."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions.clock import DAY, wall_time, seconds_between
from playtrail.plans.enrichment import gamer_events
from playtrail.sources.scratch import spill

# A fixed lookback window keeps features consistent between training and inference.
LOOKBACK_DAYS = 28


def predict_return(
    logs: DataFrame, cutoff: datetime, horizon_days: int = 14
) -> DataFrame:
    """Predict the probability that each gamer seen before the cutoff has an event within the horizon.

    Trains a logistic regression on features as of one horizon earlier, whose labels are known at
    the cutoff. Later events only populate ``returned``, the ground truth for evaluation.
    """
    seconds_since_cutoff = seconds_between(wall_time(cutoff), F.col("game_event_utc"))
    day = F.col("day")
    gamers = spill(
        gamer_events(logs)
        .groupBy(
            "gamer_name",
            F.floor(seconds_since_cutoff / DAY.total_seconds()).alias("day"),
        )
        .agg(F.max("game_event_utc").alias("last_event"))
        .groupBy("gamer_name")
        .agg(
            F.max(F.when(day < 0, F.col("last_event"))).alias("last_seen"),
            F.bool_or(day.between(0, horizon_days - 1)).alias("returned"),
            _activity_features(0).alias("features_now"),
            F.bool_or(day < -horizon_days).alias("known_then"),
            F.bool_or(day.between(-horizon_days, -1)).cast("double").alias("label"),
            _activity_features(-horizon_days).alias("features_then"),
        )
        .filter(F.col("last_seen").isNotNull())
    )

    training_set = gamers.filter("known_then").withColumn(
        "features", array_to_vector(F.col("features_then"))
    )
    num_examples, num_positives = training_set.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < num_positives < num_examples:
        model = LogisticRegression(regParam=1 / num_examples, tol=1e-4).fit(
            training_set
        )
        gamers = model.transform(
            gamers.withColumn("features", array_to_vector(F.col("features_now")))
        )
        probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    else:
        probability = F.lit((num_positives + 1) / (num_examples + 2))
    return gamers.select(
        "gamer_name", "last_seen", "returned", probability.alias("return_probability")
    )


def _activity_features(as_of_day: int) -> Column:
    """Aggregate a gamer's active days before ``as_of_day`` into frequency and recency features."""
    days_ago = as_of_day - F.col("day")
    days_ago_in_window = F.when(days_ago.between(1, LOOKBACK_DAYS), days_ago)
    active_days = F.count(days_ago_in_window)
    days_since_last = F.coalesce(F.min(days_ago_in_window), F.lit(LOOKBACK_DAYS))
    days_since_first = F.coalesce(F.max(days_ago_in_window), F.lit(LOOKBACK_DAYS))
    # Inactivity is a stronger churn signal for gamers who used to play often.
    activity_rate = F.greatest(active_days, F.lit(1)) / (
        days_since_first - days_since_last + 7
    )
    return F.array(
        F.log1p(active_days),
        F.log1p(F.count_if(days_ago_in_window <= 7)),
        F.log(days_since_last),
        F.log1p((days_since_last - 1) * activity_rate),
    )
