"""Data quality checks for the landing table and row count reconciliation between layers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions.clock import to_utc_wall_time, utc_date, seconds_between
from playtrail.operators.joins import lookup_join
from playtrail.operators.sequences import with_adjacent_rows, with_running_total
from playtrail.operators.summaries import count_by_key_per_table, frequent_values
from playtrail.sources.scratch import spill

RECORDS_PER_FILE = 10

# Delay after which an event counts as late and an idle loader as possibly stalled.
LOAD_DELAY_THRESHOLD = timedelta(minutes=10)


def find_duplicate_events(landed: DataFrame) -> DataFrame:
    """Find events that landed more than once, with their distinct file and address counts.

    Most events are unique, so a first pass shuffles only a hash of each key to find candidate
    duplicates. The expensive distinct counts then run only on those candidates.
    """
    key_columns = ("user_login", "user_event", "datetime_iso8601")
    hashed = landed.withColumn("key_hash", F.xxhash64(*key_columns))
    duplicate_hashes = spill(
        hashed.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )
    return (
        lookup_join(hashed, duplicate_hashes, ["key_hash"], "semi", selective=True)
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("copies"),
            F.countDistinct("log_file_name").alias("files"),
            F.countDistinct("ip_address").alias("addresses"),
            F.min("load_ltz").alias("first_loaded"),
            F.max("load_ltz").alias("last_loaded"),
        )
        .filter("copies > 1")
    )


def audit_landed_files(
    landed: DataFrame, records_per_file: int = RECORDS_PER_FILE
) -> DataFrame:
    """Find files that landed more than once or have an unexpected record count.

    Row IDs are packed into a bitmap of 64-bit words, reducing each file to one row per word and one
    per load before the shuffle. A distinct count would shuffle every row.
    """
    file_column = "log_file_name"
    bitmap = F.expr("bit_or(shiftleft(1L, int(log_file_row_id & 63)))")
    return (
        landed.withColumn("word", F.shiftright("log_file_row_id", 6))
        .groupingSets(
            [(file_column, "word"), (file_column, "load_ltz")],
            file_column,
            "word",
            "load_ltz",
        )
        .agg(F.count("*").alias("tally"), bitmap.alias("bits"))
        .groupBy(file_column)
        .agg(
            F.expr("sum(tally) FILTER (WHERE word IS NULL)").alias("landed_rows"),
            F.expr("sum(bit_count(bits)) FILTER (WHERE word IS NOT NULL)").alias(
                "records"
            ),
            F.count("load_ltz").alias("loads"),
            F.min("load_ltz").alias("first_loaded"),
            F.max("load_ltz").alias("last_loaded"),
        )
        .select(
            "*",
            (F.col("landed_rows") > F.col("records")).alias("repeated"),
            (F.col("records") != records_per_file).alias("wrong_size"),
        )
        .filter("repeated OR wrong_size")
    )


def load_lag_percentiles(
    landed: DataFrame, threshold: timedelta = LOAD_DELAY_THRESHOLD
) -> DataFrame:
    """Compute exact percentiles of event-to-load lag in seconds for each load date.

    Percentiles are derived from a running total of the counts per lag, so no single task holds a
    whole day's lag values.
    """
    load_time = F.col("load_ltz")
    lag = F.col("lag")
    row_count = F.col("count")
    lag_seconds = seconds_between(
        F.col("datetime_iso8601"), to_utc_wall_time(load_time)
    )
    lag_counts = spill(
        landed.filter(F.col("datetime_iso8601").isNotNull())
        .groupBy(utc_date(load_time).alias("load_date"), lag_seconds.alias("lag"))
        .count()
    )
    daily_totals = lag_counts.groupBy("load_date").agg(
        F.sum(row_count).alias("timed_rows")
    )
    ranked = with_running_total(
        lag_counts, ["load_date"], ["lag"], F.shiftright(lag, 16), "count", "rank"
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("rank") * 100 >= F.col("timed_rows") * percent, lag))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    return (
        lookup_join(ranked, daily_totals, ["load_date"])
        .groupBy("load_date", "timed_rows")
        .agg(
            percentile(50).alias("median_lag"),
            percentile(99).alias("p99_lag"),
            F.max(lag).alias("max_lag"),
            count_rows_where(lag > threshold.total_seconds()).alias("late_rows"),
            count_rows_where(lag < 0).alias("future_rows"),
        )
    )


def find_load_gaps(
    landed: DataFrame, threshold: timedelta = LOAD_DELAY_THRESHOLD
) -> DataFrame:
    """Find gaps longer than ``threshold`` between consecutive loads.

    No such gap fits within a time bucket of that length, so only each bucket's first and last load are needed.
    """
    threshold_micros = threshold // timedelta(microseconds=1)
    buckets = landed.groupBy(
        F.floor(F.unix_micros("load_ltz") / threshold_micros).alias("period")
    ).agg(F.min("load_ltz").alias("first_load"), F.max("load_ltz").alias("last_load"))
    gap_micros = F.unix_micros("following.first_load") - F.unix_micros("last_load")
    return (
        with_adjacent_rows(buckets, [], ["period"], F.shiftright("period", 10))
        .filter(gap_micros > threshold_micros)
        .select(
            F.col("last_load").alias("silent_from"),
            F.col("following.first_load").alias("silent_until"),
            F.floor(gap_micros / 1_000_000).alias("silent_seconds"),
        )
    )


def find_heavy_hitters(logs: DataFrame, inverse_support: int = 2000) -> DataFrame:
    """Find addresses that send at least ``1 / inverse_support`` of all events, such as gateways and flood sources."""
    return frequent_values(logs, "ip_address", inverse_support).withColumnsRenamed(
        {"count": "events_estimate", "total": "total_events"}
    )


def reconcile_layer_counts(
    files: DataFrame,
    raw: DataFrame,
    view: DataFrame,
    enhanced: DataFrame,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Compare each layer's row count with the count expected from the number of files, per stage folder.

    Every layer needs a ``log_file_name``. The enhanced layer may have fewer rows and still be
    ``balanced``, since not every address can be geolocated.
    """
    folder = F.regexp_extract("log_file_name", r"(?s)\A(.*)/", 1).alias("folder")
    return (
        count_by_key_per_table(
            [folder], files=files, raw_rows=raw, view_rows=view, enhanced_rows=enhanced
        )
        .withColumn("expected_rows", F.col("files") * records_per_file)
        .selectExpr(
            "folder",
            "files",
            "expected_rows",
            "raw_rows",
            "view_rows",
            "raw_rows - view_rows AS filtered_rows",
            "enhanced_rows",
            "raw_rows = expected_rows AND view_rows = expected_rows"
            " AND enhanced_rows <= expected_rows AS balanced",
        )
    )
