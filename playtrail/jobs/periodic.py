"""Jobs that process an entire stage through multiple layers. They can be run from any scheduler."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playtrail.jobs.enhancing import merge_raw
from playtrail.jobs.run_log import TaskRun
from playtrail.operators.summaries import count_before_and_after
from playtrail.plans.operations import BY_HAND, LOAD_TASK, MERGE_TASK
from playtrail.sources.stage import Stage
from playtrail.sources.warehouse import Warehouse
from playtrail.streaming.loaders import create_landing_loader, create_raw_loader


def load_then_merge(
    stage: Stage, ip_ranges: DataFrame, warehouse: Warehouse, trigger: str = BY_HAND
) -> None:
    """Load new files into the raw table and, if that succeeds, refresh the enhanced table.

    Both steps are logged in the warehouse's ``task_runs`` under the given trigger.
    """
    with TaskRun(warehouse, LOAD_TASK, trigger) as load_run:
        create_raw_loader(stage, warehouse).job.catch_up()
    with TaskRun(warehouse, MERGE_TASK, trigger, after=load_run):
        merge_raw(warehouse, ip_ranges)


def reload_landing(stage: Stage, warehouse: Warehouse) -> DataFrame:
    """Truncate and reload the landing table from the stage, returning per-file row counts before and after.

    This resets the table's change streams, so the live tables are rebuilt on their next run.
    """

    def truncate_and_reload() -> None:
        warehouse.landing.truncate()
        create_landing_loader(stage, warehouse).job.catch_up()

    return count_before_and_after(
        truncate_and_reload, warehouse.landing.read, ["log_file_name"]
    )
