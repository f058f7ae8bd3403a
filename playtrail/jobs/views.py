"""Expose warehouse tables as SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playtrail.functions.addresses import register_sql_functions
from playtrail.plans.local_time import time_of_day_lookup
from playtrail.plans.records import project_logs_with_ip, publish_view
from playtrail.sources.warehouse import Warehouse


def publish_warehouse(
    warehouse: Warehouse, ip_ranges: DataFrame | None = None
) -> list[str]:
    """Publish the tables as views, register the IP address SQL functions, and return the view names.

    Each view is a snapshot of its table, so republish after any change. Pass ``ip_ranges`` if the
    location table is stored outside the warehouse.
    """
    tables = (
        warehouse.raw,
        warehouse.landing,
        warehouse.archive,
        warehouse.quarantine,
        warehouse.locations,
        warehouse.enhanced,
        warehouse.unknown_zones,
        warehouse.sessions,
        warehouse.task_runs,
        warehouse.pipe_polls,
        warehouse.consumed_files,
    )
    views = {table.name: table.read() for table in tables}
    if ip_ranges is not None:
        views[warehouse.locations.name] = ip_ranges
    views["logs"] = project_logs_with_ip(views[warehouse.raw.name])
    views["time_of_day"] = warehouse.hours() or time_of_day_lookup(warehouse.spark)
    for name, df in views.items():
        publish_view(df, name)
    register_sql_functions(warehouse.spark)
    return sorted(views)
