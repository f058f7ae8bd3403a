"""Estimate the UTC offset of gamers who cannot be geolocated, from their activity times and session lengths."""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.clock import (
    HOURS_PER_WEEK,
    hour_of_week,
    truncate_to_hour,
    seconds_between,
)
from playtrail.plans.enrichment import gamer_events
from playtrail.plans.sessions import pair_sessions
from playtrail.sources.scratch import spill

# A gamer's activity profile (the ``rhythm`` column) is the circular mean of their active local hours.
NUM_ACTIVITY_PROFILES = 24

# A session often spans two clock hours, so an active hour counts as less than one independent observation.
EVIDENCE_PER_HOUR = 0.6
# Prior strength: the gamer count at which a profile's own mean session length gets 50% weight.
PRIOR_GAMERS = 5
# An estimate's utility decreases linearly with its error and reaches zero at this value.
MAX_ERROR_MINUTES = 240

_ESTIMATE_SCHEMA = (
    "gamer_name string, active_hours long, utc_offset_minutes int, confidence double"
)


@dataclass(frozen=True)
class ActivityProfileModel:
    """A mixture model over daily activity profiles and the UTC offsets seen among geolocated gamers."""

    offsets: np.ndarray
    # Indexed by offset and profile.
    log_prior: np.ndarray
    # Indexed by UTC hour of the week, offset and profile.
    log_activity: np.ndarray
    # Per-profile average of gamers' mean log session length, and the pooled variance.
    stamina: np.ndarray
    stamina_variance: float


def infer_offsets(logs: DataFrame, enhanced: DataFrame) -> DataFrame:
    """Estimate the UTC offset of each gamer who appears in ``logs`` but not in ``enhanced``.

    Morning activity in one time zone looks like evening activity in another. Profile and offset priors,
    session lengths and the start of the weekend only partly resolve this ambiguity, so ``confidence``
    gives the probability that the estimate is correct to within an hour. The estimate and confidence
    are null if there are no geolocated gamers to train on.
    """
    offset = (
        seconds_between(F.col("game_event_utc"), F.col("game_event_ltz")) / 60
    ).cast("int")
    mean_log_lengths = spill(
        pair_sessions(logs)
        .groupBy("gamer_name")
        .agg(F.avg(F.log1p("game_session_length")).alias("stamina"))
    )
    located = spill(
        _count_active_hours(enhanced.withColumn("offset", offset), "offset")
    )
    unlocated = (
        _count_active_hours(gamer_events(logs))
        .join(located.select("gamer_name").distinct(), "gamer_name", "anti")
        .groupBy("gamer_name")
        .agg(
            F.collect_list(F.struct("slot", "hours")).alias("week"),
            F.sum("hours").alias("active_hours"),
        )
        .join(mean_log_lengths, "gamer_name", "left")
        .select("gamer_name", "active_hours", "stamina", "week.slot", "week.hours")
    )
    model = _fit_profile_model(located.join(mean_log_lengths, "gamer_name", "left"))
    if model is None:
        null_columns = ("int(NULL) AS utc_offset_minutes", "double(NULL) AS confidence")
        return unlocated.selectExpr("gamer_name", "active_hours", *null_columns)
    return _estimate_offsets(unlocated, model)


def _count_active_hours(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Count the distinct ``hours`` with events per gamer and ``slot``, one of the week's 168 UTC hours."""
    return (
        events.where(F.col("gamer_name").isNotNull())
        .select(
            "gamer_name",
            *extra_keys,
            truncate_to_hour(F.col("game_event_utc")).alias("hour"),
        )
        .distinct()
        .groupBy("gamer_name", *extra_keys, hour_of_week(F.col("hour")).alias("slot"))
        .agg(F.count("*").alias("hours"))
    )


def _fit_profile_model(located: DataFrame) -> ActivityProfileModel | None:
    """Fit the model on geolocated gamers, weighted equally so that shared accounts do not dominate.

    The collected aggregates have one row per offset, and one per profile and local hour of the week.
    """
    gamer_window = Window.partitionBy("gamer_name")
    hours = F.col("hours")
    weight = F.col("weight")
    mean_log_length = F.col("stamina")
    local_slot = F.col("slot") + F.col("offset") / 60
    angle = local_slot * (math.tau / 24)
    mean_angle = F.atan2(
        *(
            F.sum(hours * trig_fn(angle)).over(gamer_window)
            for trig_fn in (F.sin, F.cos)
        )
    )
    aggregates = (
        located.select(
            "offset",
            mean_log_length,
            F.pmod(F.round(local_slot), F.lit(HOURS_PER_WEEK))
            .cast("int")
            .alias("slot"),
            F.pmod(
                F.round(mean_angle * (NUM_ACTIVITY_PROFILES / math.tau)),
                F.lit(NUM_ACTIVITY_PROFILES),
            )
            .cast("int")
            .alias("rhythm"),
            (hours / F.sum(hours).over(gamer_window)).alias("weight"),
        )
        .groupingSets([["offset"], ["rhythm", "slot"]], "offset", "rhythm", "slot")
        .agg(
            F.sum(weight),
            *(
                F.zeroifnull(F.sum(weight * mean_log_length**power))
                for power in range(3)
            ),
        )
        .collect()
    )
    if not aggregates:
        return None

    counts_by_offset = {}
    activity = np.zeros((NUM_ACTIVITY_PROFILES, 7, 24))
    moments = np.zeros((NUM_ACTIVITY_PROFILES, 3))
    for offset, profile, slot, weighted_count, *length_moments in aggregates:
        if offset is None:
            activity[profile, slot // 24, slot % 24] = weighted_count
            moments[profile] += length_moments
        else:
            counts_by_offset[offset] = weighted_count

    offsets = np.array(sorted(counts_by_offset))
    offset_log_prior = _log_shares(
        np.array([counts_by_offset[offset] for offset in offsets])
    )
    log_prior = offset_log_prior[:, None] + _log_shares(activity.sum(axis=(1, 2)))
    return ActivityProfileModel(
        offsets,
        log_prior,
        _log_activity(activity, offsets),
        *_estimate_mean_and_variance(*moments.T),
    )


def _log_shares(weights: np.ndarray) -> np.ndarray:
    """Return log probabilities along the last axis, smoothed so that one unseen hour cannot zero a likelihood."""
    smoothed = weights + 0.001 * (1 + weights.sum(axis=-1, keepdims=True))
    return np.log(smoothed / smoothed.sum(axis=-1, keepdims=True))


def _log_activity(activity: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Combine per-profile hourly and global day-of-week log probabilities, shifted to UTC for each offset."""
    by_weekday = _log_shares(activity.sum(axis=(0, 2)))
    by_hour = _log_shares(activity.sum(axis=1))
    profiles = (by_weekday[None, :, None] + by_hour[:, None, :]).reshape(
        NUM_ACTIVITY_PROFILES, HOURS_PER_WEEK
    )
    slots = np.arange(HOURS_PER_WEEK)
    local_slots = slots[:, None] + offsets / 60
    return np.stack(
        [
            np.interp(local_slots, slots, profile, period=HOURS_PER_WEEK)
            for profile in profiles
        ],
        -1,
    )


def _estimate_mean_and_variance(
    counts: np.ndarray, sums: np.ndarray, sum_squares: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return per-profile means shrunk towards the global mean, and the pooled variance around them."""
    global_mean = sums.sum() / max(counts.sum(), 1)
    means = (sums + PRIOR_GAMERS * global_mean) / (counts + PRIOR_GAMERS)
    residual_sum_squares = (sum_squares - 2 * means * sums + counts * means**2).sum()
    return means, (residual_sum_squares + 1) / (counts.sum() + 1)


def _estimate_offsets(gamers: DataFrame, model: ActivityProfileModel) -> DataFrame:
    """Pick each gamer's offset by expected utility, scoring all offsets and profiles in one matrix product per batch."""
    offsets, log_prior, log_activity, length_means, length_variance = astuple(model)
    minutes_apart = np.abs(offsets[:, None] - offsets)
    within_an_hour = minutes_apart <= 60
    utility = np.maximum(0, 1 - minutes_apart / MAX_ERROR_MINUTES)

    def predict_batches(batches):
        for batch in batches:
            hours = np.zeros((len(batch), HOURS_PER_WEEK))
            row_ids = np.repeat(np.arange(len(batch)), batch["slot"].map(len))
            hours[row_ids, np.concatenate(batch["slot"].values)] = np.concatenate(
                batch["hours"].values
            )
            squared_error = (
                np.nan_to_num(batch["stamina"].values[:, None, None] - length_means)
                ** 2
            )
            log_joint = (
                log_prior
                + EVIDENCE_PER_HOUR * np.tensordot(hours, log_activity, axes=1)
                - squared_error / (2 * length_variance)
            )
            posterior = np.exp(
                log_joint - log_joint.max(axis=(1, 2), keepdims=True)
            ).sum(axis=2)
            best = (posterior @ utility).argmax(axis=1)
            yield batch[["gamer_name", "active_hours"]].assign(
                utc_offset_minutes=offsets[best].astype("int32"),
                confidence=(
                    (posterior * within_an_hour[best]).sum(axis=1)
                    / posterior.sum(axis=1)
                ).round(4),
            )

    return gamers.mapInPandas(predict_batches, _ESTIMATE_SCHEMA)
