"""Table definitions for a deployment, organized by layer under one root directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtrail import schemas
from playtrail.functions.clock import utc_date
from playtrail.sources.scratch import scratch_folder
from playtrail.sources.tables import Partitioning, Table, by_day


class Warehouse:
    """Catalog of the tables in the ``raw``, ``enhanced``, ``curated`` and ``operations`` layers."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.name = self.root.rpartition("/")[2]

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def table(
        self, name: str, schema: StructType, partitioning: Partitioning | None = None
    ) -> Table:
        """Return the table ``<layer>/<name>``."""
        return Table(self.spark, f"{self.root}/{name}", schema, partitioning)

    def store(self, name: str, df: DataFrame) -> Table:
        """Create or replace the table ``<layer>/<name>`` from a DataFrame."""
        table = self.table(name, df.schema)
        table.overwrite(df)
        return table

    def hours(self) -> DataFrame | None:
        """Read the ``time_of_day`` lookup table, or return None if it does not exist."""
        return self.time_of_day.read() if self.time_of_day.exists() else None

    @cached_property
    def raw(self) -> Table:
        """Unmodified JSON records from the source files."""
        return self.table("raw/game_logs", schemas.RAW)

    @cached_property
    def landing(self) -> Table:
        """Typed records with their source file, row position and load timestamp."""
        return self.table("raw/landed_logs", schemas.LANDING)

    @cached_property
    def archive(self) -> Table:
        """Old, consumed rows archived from the landing table."""
        return self.table(
            "raw/archived_logs",
            schemas.LANDING,
            Partitioning("day", "load_ltz", utc_date),
        )

    @cached_property
    def quarantine(self) -> Table:
        """Files and records rejected during loading, with the rejection reason."""
        return self.table("raw/quarantine", schemas.QUARANTINE)

    @cached_property
    def locations(self) -> Table:
        """Vendor-supplied IP address ranges and their geolocations."""
        return self.table("raw/ip_locations", schemas.LOCATIONS)

    @cached_property
    def time_of_day(self) -> Table:
        """Lookup from local ``hour`` to ``tod_name``. Default labels apply if the table does not exist."""
        return self.table("raw/time_of_day", schemas.TIME_OF_DAY)

    @cached_property
    def enhanced(self) -> Table:
        """Events enriched with geolocation and local time."""
        return self.table(
            "enhanced/logs_enhanced", schemas.ENHANCED, by_day("game_event_utc")
        )

    @cached_property
    def unknown_zones(self) -> Table:
        """IP ranges with unknown time zones, excluded from the last build of the enhanced table."""
        return self.table("enhanced/unknown_zone_ranges", schemas.LOCATIONS)

    @cached_property
    def sessions(self) -> Table:
        """Play sessions, from login to logoff."""
        return self.table(
            "curated/game_sessions", schemas.SESSIONS, by_day("login_utc")
        )

    @cached_property
    def task_runs(self) -> Table:
        """One row per task run, with its trigger and outcome."""
        return self.table("operations/task_runs", schemas.TASK_RUNS)

    @cached_property
    def pipe_polls(self) -> Table:
        """Status history of the continuous loader, with one row per poll."""
        return self.table("operations/pipe_polls", schemas.PIPE_POLLS)

    @cached_property
    def consumed_files(self) -> Table:
        """Audit log of when the change merge consumed each source file's landed rows."""
        return self.table("operations/consumed_files", schemas.CONSUMED_FILES)
