"""Keep the landing table small by moving old, consumed rows to an archive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.clock import timestamp_literal
from playtrail.jobs.changes import filter_new_rows
from playtrail.operators.joins import lookup_join, estimate_broadcast_bytes
from playtrail.plans.files import LINEAGE
from playtrail.plans.operations import find_pending_files
from playtrail.sources.scratch import spill
from playtrail.sources.warehouse import Warehouse
from playtrail.streaming.changes import CONSUMED, ChangeStream


def archive_consumed(warehouse: Warehouse, loaded_before: datetime) -> None:
    """Archive rows that were loaded before the cutoff and are marked as consumed in ``consumed_files``.

    Rows still pending in any change stream are retained. Rows are appended to the archive, skipping those
    already there, before they are deleted from the landing table, so an interrupted run is safe to retry.
    """
    landing = warehouse.landing
    landing.settle()
    # The consumed files log grows without bound, so join against the few old files that are still pending.
    is_old = (F.col("load_ltz") < timestamp_literal(loaded_before)) & F.col(
        "log_file_name"
    ).isNotNull()
    pending_files = find_pending_files(
        landing.read().filter(is_old), warehouse.consumed_files.read()
    )
    backlog = spill(pending_files.withColumn("is_behind", F.lit(True)))
    backlog_bytes = estimate_broadcast_bytes(backlog)
    is_archivable = is_old & (
        F.col("is_behind").isNull() | (F.col("load_ltz") <= F.col("consumed_at"))
    )

    def join_backlog(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, backlog, ["log_file_name"], "left", right_bytes=backlog_bytes
        )

    def filter_archivable(df: DataFrame) -> DataFrame:
        return join_backlog(df.filter(is_old)).filter(is_archivable).select(*df.columns)

    def filter_retained(df: DataFrame) -> DataFrame:
        return join_backlog(df).filter(~is_archivable.eqNullSafe(True))

    files = landing.files_holding(filter_archivable)
    for stream in ChangeStream.all_of(landing):
        files = [
            file for file, state in stream.progress(files).items() if state == CONSUMED
        ]
    if files:
        to_archive = filter_archivable(landing.read(files))
        warehouse.archive.append(
            filter_new_rows(warehouse.archive, to_archive, ["load_ltz", *LINEAGE])
        )
        landing.rewrite_files([[file] for file in files], filter_retained)
