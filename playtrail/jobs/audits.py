"""Read-only audits that reconcile the warehouse layers with the stage and with each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.operators.joins import salted_join
from playtrail.operators.summaries import count_by_key_per_table, build_dimension_grid
from playtrail.plans.enrichment import (
    as_events,
    enrich,
    localize_events,
    build_timezone_index,
)
from playtrail.plans.files import get_valid_rows, validate_raw_records
from playtrail.plans.quality import RECORDS_PER_FILE, reconcile_layer_counts
from playtrail.plans.records import typed_records
from playtrail.schemas import ENHANCED, LOG_FIELDS
from playtrail.sources.scratch import spill
from playtrail.sources.stage import Stage
from playtrail.sources.warehouse import Warehouse

LAYERS = ("stage", "raw", "view", "enhanced")

_ENHANCED_FIELDS = ("ip_address", "game_event_utc", "game_event_name", "gamer_name")


def reconcile_stage(stage: Stage, ranges: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the file count and per-layer row counts for each stage folder.

    Enhanced rows do not record their source file. Their lineage is recovered by re-enriching the raw
    records and semi-joining them with the enhanced table.
    """
    raw = _parse_raw_records(warehouse.raw.read(), "log_file_name")
    view = raw.filter("has_address")
    enriched = spill(enrich(view, ranges, "log_file_name", hours=warehouse.hours()))
    matched = salted_join(
        enriched,
        warehouse.enhanced.read().distinct(),
        ENHANCED.names,
        "semi",
        null_safe=True,
    )
    files = stage.list_files().withColumnRenamed("file_name", "log_file_name")
    return reconcile_layer_counts(files, raw, view, matched)


def audit_layers(stage: Stage, ranges: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compare the actual rows in each of the ``LAYERS`` with those expected from its upstream layer.

    ``nominal_rows`` is the row count implied by the number of files. Rows are matched one to one on IP
    address, time, event and login; ``missing_rows`` and ``surplus_rows`` count the unmatched expected
    and actual rows, respectively.
    """
    files = spill(stage.list_files())
    staged = _parse_raw_records(
        get_valid_rows(validate_raw_records(stage.read_listed(files)))
    )
    raw = _parse_raw_records(warehouse.raw.read())
    view = raw.filter("has_address")
    enriched = localize_events(
        build_timezone_index(ranges).join(as_events(view)), hours=warehouse.hours()
    )

    def union_layers(**layers: DataFrame) -> DataFrame:
        labeled_dfs = (
            df.select(
                F.lit(layer), *(_ENHANCED_FIELDS if layer == "enhanced" else LOG_FIELDS)
            )
            for layer, df in layers.items()
        )
        return reduce(DataFrame.union, labeled_dfs).toDF("layer", *LOG_FIELDS)

    event_counts = count_by_key_per_table(
        ["layer", *LOG_FIELDS],
        actual=union_layers(
            stage=staged, raw=raw, view=view, enhanced=warehouse.enhanced.read()
        ),
        expected=union_layers(raw=staged, view=view, enhanced=enriched),
    )
    metrics = {
        "expected_rows": F.sum("expected"),
        "missing_rows": F.expr("sum(greatest(expected - actual, 0))"),
        "surplus_rows": F.expr("sum(greatest(actual - expected, 0))"),
    }
    has_upstream = F.col("layer") != LAYERS[0]
    return (
        event_counts.unionByName(
            build_dimension_grid(stage.spark, layer=LAYERS), allowMissingColumns=True
        )
        .groupBy("layer")
        .agg(
            F.zeroifnull(F.sum("actual")).alias("actual_rows"),
            F.lit(RECORDS_PER_FILE * files.count()).cast("long").alias("nominal_rows"),
            *(
                F.when(has_upstream, F.zeroifnull(metric)).alias(name)
                for name, metric in metrics.items()
            ),
        )
    )


def _parse_raw_records(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse raw records into columns and materialize the result for reuse."""
    return spill(typed_records(raw).select(*LOG_FIELDS, "has_address", *extra_columns))
