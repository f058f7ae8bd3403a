"""Reprocess quarantined files and records for which corrected text has been submitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.clock import current_second
from playtrail.jobs.changes import filter_new_rows
from playtrail.plans.files import (
    LINEAGE,
    WHOLE_FILE,
    get_valid_rows,
    validate_records,
    get_rejected_rows,
    split_records,
)
from playtrail.sources.scratch import spill
from playtrail.sources.warehouse import Warehouse


def replay_quarantine(warehouse: Warehouse, repairs: DataFrame) -> DataFrame:
    """Retry each quarantined entry with its latest repair, and return the rows added to the landing table.

    ``repairs`` has the ``log_repairs`` schema; the latest repair has the highest ``repaired_at``, with ties
    broken by ``repair_id``. File repairs are applied first, so a record that is still invalid in a repaired
    file can be fixed in the same replay. Repairs are validated like any typed load, and an entry whose repair
    fails stays quarantined. Records already loaded are skipped, so an interrupted replay is safe to rerun.
    """
    join_keys = list(LINEAGE)
    is_file = F.col("log_file_row_id") == WHOLE_FILE
    warehouse.quarantine.settle()
    quarantined = warehouse.quarantine.read()
    latest_text = F.max_by("repaired_text", F.struct("repaired_at", "repair_id")).alias(
        "raw_log"
    )
    latest_repairs = spill(
        repairs.groupBy(*join_keys).agg(latest_text).filter(F.col("raw_log") != "")
    )

    file_repairs = latest_repairs.filter(is_file).join(quarantined, join_keys, "semi")
    file_texts = file_repairs.selectExpr(
        "log_file_name AS file_name", "raw_log AS file_text"
    )
    file_records = spill(validate_records(split_records(file_texts)))
    repaired_files = file_repairs.join(file_records.filter(is_file), join_keys, "anti")
    quarantined = quarantined.join(repaired_files, join_keys, "anti").unionByName(
        get_rejected_rows(file_records.filter(~is_file))
    )

    repaired_records = spill(
        get_valid_rows(
            validate_records(
                latest_repairs.filter(~is_file).join(quarantined, join_keys, "semi")
            )
        )
    )
    new_records = filter_new_rows(
        warehouse.landing,
        get_valid_rows(file_records).unionByName(repaired_records),
        join_keys,
    )
    appended = warehouse.landing.append(
        new_records.withColumn("load_ltz", current_second())
    )
    warehouse.quarantine.overwrite(
        quarantined.join(repaired_records, join_keys, "anti").distinct()
    )
    return warehouse.landing.read(appended)
