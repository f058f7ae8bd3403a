"""Erase an account from a warehouse, and smoke test the merge with a temporary account."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.jobs.changes import delete_where
from playtrail.jobs.enhancing import merge_raw
from playtrail.operators.summaries import count_by_key_per_table, count_before_and_after
from playtrail.plans.files import with_null_lineage
from playtrail.plans.records import project_logs
from playtrail.sources.scratch import spill
from playtrail.sources.warehouse import Warehouse
from playtrail.streaming.live_tables import ActivitySpells, GameSessions, LastSeen


def erase_account(warehouse: Warehouse, login: str) -> None:
    """Delete the raw records that contain the login as a substring, and the account's enhanced rows.

    The substring match also deletes mentions in other records and longer logins that contain this one.
    Raw records are deleted first, so a refresh after a failure cannot restore the account. Use
    ``forget_account`` for a warehouse that is loaded through its landing table.
    """
    if not login:
        raise ValueError("an empty login would match every raw record")
    delete_where(warehouse.raw, F.col("raw_log").contains(login))
    delete_where(warehouse.enhanced, F.col("gamer_name") == login)


def forget_account(warehouse: Warehouse, login: str) -> None:
    """Erase an account from every table that identifies gamers, so no stream or replay can restore it.

    Upstream tables are purged before derived tables, and streams keep their progress. The staged files
    and each table's ``retired_path`` still contain the account's data until their owner deletes them.
    """
    if not login:
        raise ValueError("an empty login would match every raw record")
    delete_where(warehouse.quarantine, F.col("raw_log").contains(login))
    for table in (warehouse.landing, warehouse.archive):
        delete_where(table, F.col("user_login") == login)
    erase_account(warehouse, login)
    for table_cls in (GameSessions, ActivitySpells, LastSeen):
        for table in table_cls(warehouse).tables:
            delete_where(table, F.col("gamer_name") == login)


def gamers_by_layer(warehouse: Warehouse, layers: Sequence[str]) -> DataFrame:
    """Return the ``layer`` and ``gamer_name`` of every row in ``layers``.

    Valid layers are 'raw', 'landing', 'enhanced' and 'sessions'.
    """
    names_by_layer = {
        "raw": project_logs(warehouse.raw.read()).select("user_login"),
        "landing": warehouse.landing.read().select("user_login"),
        "enhanced": warehouse.enhanced.read().select("gamer_name"),
        "sessions": warehouse.sessions.read().select("gamer_name"),
    }
    combined = reduce(
        DataFrame.union,
        (names_by_layer[layer].select(F.lit(layer), "*") for layer in layers),
    )
    return combined.toDF("layer", "gamer_name")


def erase_and_count(warehouse: Warehouse, login: str) -> DataFrame:
    """Erase an account and return before and after row counts per layer and gamer for auditing."""
    read_gamers = partial(gamers_by_layer, warehouse, ["raw", "enhanced"])
    return count_before_and_after(
        partial(erase_account, warehouse, login), read_gamers, ["layer", "gamer_name"]
    )


def smoke_test_merge(
    warehouse: Warehouse, ranges: DataFrame, record: Mapping[str, str]
) -> DataFrame:
    """Run one test record through the production raw and enhanced tables, then erase its account.

    Returns the row counts at the stages 'built', 'appended', 'merged' and 'cleaned', with the
    test account's enhanced row count as ``fake_rows``.
    """
    login = record["user_login"]
    record_json = json.dumps(record, ensure_ascii=False)

    def snapshot_counts(stage: str) -> DataFrame:
        raw = warehouse.raw.read()
        enhanced = warehouse.enhanced.read()
        account_rows = enhanced.filter(F.col("gamer_name") == login)
        counts = count_by_key_per_table(
            [], raw_rows=raw, enhanced_rows=enhanced, fake_rows=account_rows
        )
        return spill(counts.select(F.lit(stage).alias("stage"), "*"))

    snapshots = [snapshot_counts("built")]
    warehouse.raw.append(
        with_null_lineage(warehouse.spark.sql("SELECT ? AS raw_log", [record_json]))
    )
    snapshots.append(snapshot_counts("appended"))
    merge_raw(warehouse, ranges)
    snapshots.append(snapshot_counts("merged"))
    erase_account(warehouse, login)
    snapshots.append(snapshot_counts("cleaned"))
    return reduce(DataFrame.unionByName, snapshots)
