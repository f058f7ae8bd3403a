"""DataFrame builders and test helpers. All names, addresses and locations are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timedelta, timezone
from ipaddress import IPv4Address
from itertools import count
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtrail.schemas import LANDING, LOCATIONS
from playtrail.sources.scratch import scratch_folder
from playtrail.sources.stage import Stage

# A Saturday.
BASE_TIME = datetime(2024, 1, 6)

IN_KATHMANDU = "192.0.2.7"
IN_DENVER = "198.51.100.7"
NOWHERE = "203.0.113.7"


def at(value: str | float | None) -> datetime | None:
    """Return a wall-clock datetime from an ISO string or an offset in minutes from ``BASE_TIME``."""
    if value is None:
        return None
    return (
        datetime.fromisoformat(value)
        if isinstance(value, str)
        else BASE_TIME + timedelta(minutes=value)
    )


def utc(value: str | float) -> datetime:
    """Return ``at(value)`` with its time zone set to UTC."""
    return at(value).replace(tzinfo=timezone.utc)


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_event(
    login="ann", name="login", time=0, address=IN_KATHMANDU, loaded=0
) -> tuple:
    return utc(loaded), at(time), name, login, address


def landed(
    spark: SparkSession, events: Iterable[tuple], file_name: str = "logs.json"
) -> DataFrame:
    return make_df(
        spark,
        LANDING,
        [(file_name, row_id, *row) for row_id, row in enumerate(events, 1)],
    )


def make_ip_range(
    start_ip: str,
    end_ip: str,
    city: str | None,
    time_zone: str | None,
    country: str = "XA",
) -> tuple:
    start = int(IPv4Address(start_ip))
    return (
        start,
        int(IPv4Address(end_ip)),
        start >> 16,
        city,
        "Upland",
        country,
        time_zone,
    )


def ranges(spark: SparkSession, *extra_ranges: tuple) -> DataFrame:
    """Build an IP location table covering ``IN_KATHMANDU``, ``IN_DENVER`` and any extra ranges."""
    default_ranges = [
        make_ip_range("192.0.2.0", "192.0.2.255", "Highpass", "Asia/Kathmandu"),
        make_ip_range(
            "198.51.100.0", "198.51.100.255", "Milehigh", "America/Denver", "XB"
        ),
    ]
    return make_df(spark, LOCATIONS, [*default_ranges, *extra_ranges])


def record(
    login="ann", name="login", time="2024-01-06 13:15:00.000", address=IN_KATHMANDU
) -> dict:
    return {
        "datetime_iso8601": time,
        "ip_address": address,
        "user_event": name,
        "user_login": login,
    }


def put_files(stage: Stage, files: Mapping[str, str | list]) -> None:
    """Write each file to the stage atomically, serializing lists as JSON arrays."""
    for name, content in files.items():
        path = Path(stage.path.removeprefix("file:"), name)
        path.parent.mkdir(parents=True, exist_ok=True)
        temp_path = Path(stage.path.removeprefix("file:")).with_name("upload")
        temp_path.write_text(
            content if isinstance(content, str) else json.dumps(content),
            encoding="utf-8",
        )
        temp_path.replace(path)


def collect_tuples(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect rows as an ordered list of tuples, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(df: DataFrame, *columns: Column | str) -> Counter:
    """Collect rows into a Counter for order-independent comparison; single-column rows become scalars."""
    return Counter(
        row if len(row) > 1 else row[0] for row in collect_tuples(df, *columns)
    )


def snapshot_files(*sources) -> set[tuple[Path, int]]:
    """Return the path and modification time of every file under the given tables or stages."""
    paths = (
        file
        for source in sources
        for file in Path(source.path.removeprefix("file:")).rglob("*")
    )
    return {(file, file.stat().st_mtime_ns) for file in paths if file.is_file()}


def fail_after(max_calls: int, function: Callable) -> Callable:
    """Wrap ``function`` to raise ``OSError`` on every call after the first ``max_calls``."""
    call_counter = count()

    def wrapper(*args, **kwargs):
        if next(call_counter) >= max_calls:
            raise OSError("power cut")
        return function(*args, **kwargs)

    return wrapper


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_task_metrics(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Run ``action`` and aggregate its task metrics from the Spark event log.

    ``shuffled_rows`` is the number of shuffle records written. ``writer_memory`` is the sum of
    peak execution memory over tasks that wrote output.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(scratch_folder(spark, "events"))
    log_dir.mkdir()
    conf = context.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    totals = Counter()
    for line in (log_dir / "work").read_text(encoding="utf-8").splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            totals["shuffled_rows"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            if metrics["Output Metrics"]["Records Written"]:
                totals["writer_memory"] += metrics["Peak Execution Memory"]
    assert totals, "the work ran no task"
    return totals
