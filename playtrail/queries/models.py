"""Machine learning queries. These have no SQL equivalent; their tests measure held-out accuracy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playtrail.models.automation import score_accounts
from playtrail.models.habits import cluster_habits
from playtrail.models.login_forecast import forecast_logins
from playtrail.models.returning import predict_return
from playtrail.models.session_length import predict_length
from playtrail.models.utc_offset import infer_offsets
from playtrail.plans.sessions import pair_sessions
from playtrail.queries.common import enriched_logs, landed_logs

# Default training cutoffs (UTC). Models are trained on events before these timestamps.
PREDICTION_CUTOFF = datetime(2024, 4, 1)
FORECAST_CUTOFF = datetime(2024, 4, 8)


def cluster_play_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster gamers into four segments by the local time of day of their logins."""
    return cluster_habits(enriched_logs(spark, data_dir))


def predict_gamer_return(
    spark: SparkSession, data_dir: str, cutoff: datetime = PREDICTION_CUTOFF
) -> DataFrame:
    """Predict the probability that each gamer plays again within two weeks of the cutoff."""
    return predict_return(landed_logs(spark, data_dir), cutoff)


def predict_session_length(
    spark: SparkSession, data_dir: str, cutoff: datetime = PREDICTION_CUTOFF
) -> DataFrame:
    """Predict the length of each session from the cutoff onward, using features known at login."""
    sessions_df = pair_sessions(landed_logs(spark, data_dir))
    return predict_length(sessions_df, enriched_logs(spark, data_dir), cutoff)


def forecast_hourly_logins(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast hourly logins per country for the week starting at the cutoff, for capacity planning."""
    return forecast_logins(enriched_logs(spark, data_dir), cutoff)


def infer_gamer_utc_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the UTC offset of each gamer who has no geolocated events."""
    return infer_offsets(landed_logs(spark, data_dir), enriched_logs(spark, data_dir))


def detect_automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for automated behavior, so bots can be excluded from audience metrics."""
    return score_accounts(landed_logs(spark, data_dir))
