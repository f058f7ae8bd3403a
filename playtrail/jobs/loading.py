"""Append staged files to the raw table or to the typed landing table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.clock import current_second
from playtrail.plans.files import (
    validate_raw_records,
    validate_records,
    describe_records,
    get_rejected_rows,
)
from playtrail.sources.scratch import ScratchTable
from playtrail.sources.stage import Stage
from playtrail.sources.tables import Batch, Table
from playtrail.sources.warehouse import Warehouse


class InvalidInputError(ValueError):
    """Raised when a strict load finds a malformed file or an invalid record. Nothing is loaded."""


def load_raw(
    records: DataFrame,
    warehouse: Warehouse,
    batch: Batch | None = None,
    *,
    strict: bool = False,
) -> None:
    """Append well-formed staged records to the raw table and quarantine malformed files.

    A ``strict`` load raises ``InvalidInputError`` instead of quarantining.
    """
    _load(
        validate_raw_records(records),
        warehouse.raw,
        warehouse.quarantine,
        batch,
        strict,
    )


def load_typed(
    records: DataFrame,
    warehouse: Warehouse,
    batch: Batch | None = None,
    *,
    strict: bool = False,
) -> None:
    """Append staged records to the landing table with typed columns and lineage.

    Malformed files, unparseable timestamps and oversized values are quarantined; nothing is truncated.
    A ``strict`` load raises ``InvalidInputError`` instead of quarantining.
    """
    _load(
        validate_records(records),
        warehouse.landing,
        warehouse.quarantine,
        batch,
        strict,
    )


def load_named_files(stage: Stage, names: Sequence[str], warehouse: Warehouse) -> None:
    """Load the named files or folders into the raw table, whether or not they were loaded before."""
    if names:
        load_raw(stage.read(names), warehouse)


def inspect_stage(stage: Stage, report_table: Table) -> DataFrame:
    """Return staged records without loading them, and overwrite ``report_table`` with the malformed files."""
    records = stage.read()
    report_table.create(
        get_rejected_rows(validate_raw_records(records)).hint("rebalance"), replace=True
    )
    return describe_records(records)


def _load(
    validated_df: DataFrame,
    target: Table,
    quarantine: Table,
    batch: Batch | None,
    strict: bool,
) -> None:
    # Opening small files dominates the cost, so materialise the rows for both tables in a single pass.
    is_rejected = F.col("is_refused") == 1
    flagged_df = validated_df.withColumn(
        "is_refused", (F.col("reasons") != "").cast("int")
    )
    with ScratchTable(flagged_df, "is_refused") as scratch_df:
        rejected_df = get_rejected_rows(scratch_df.filter(is_rejected))
        if not strict:
            quarantine.append(rejected_df.hint("rebalance"), batch)
        elif bad_row := rejected_df.first():
            raise InvalidInputError(
                f"{bad_row.log_file_name}, record {bad_row.log_file_row_id}: {bad_row.reason}"
            )
        target.append(
            scratch_df.filter(~is_rejected).withColumn("load_ltz", current_second()),
            batch,
        )
