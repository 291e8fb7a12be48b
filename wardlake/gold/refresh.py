"""Incremental refresh of the hospital mart, using only the patients changed by a merge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.gold import totals
from wardlake.gold.marts import HOSPITAL_ANALYTICS
from wardlake.history.jobs import merge_changes
from wardlake.lake import Lake
from wardlake.session import run_concurrently
from wardlake.sources.scratch import materialize
from wardlake.sources.table import SourceProgress, VersionedTable


def merge_and_refresh(lake: Lake, changes: DataFrame) -> DataFrame:
    """Merge a change feed, incrementally refresh the hospital mart, and return its changed rows.

    The mart's unrounded totals are stored in `lake.hospital_totals`. Both tables track the patient
    table version they reflect and are rebuilt first if stale, e.g. because a run stopped between
    the merge and the refresh. Reruns are idempotent.
    """
    mart = lake.mart(HOSPITAL_ANALYTICS.name)
    totals_table = lake.hospital_totals

    def get_source_progress() -> SourceProgress:
        return SourceProgress("patient_scd", lake.patient_scd.version())

    def refresh_if_stale(table: VersionedTable) -> None:
        if not table.has_reached(get_source_progress()):
            table.overwrite(
                apply_mart_changes(table.read(), mart_changes, "hospital"),
                get_source_progress(),
            )

    if not totals_table.has_reached(get_source_progress()):
        rebuilt_totals = totals.aggregate_totals(lake.patient_scd.current(), "hospital")
        totals_table.overwrite(
            totals.with_metrics(rebuilt_totals), get_source_progress()
        )
    if not mart.has_reached(get_source_progress()):
        mart.overwrite(
            totals_table.read().select("hospital", *totals.METRICS),
            get_source_progress(),
        )
    merge_result = merge_changes(lake, changes)
    deltas = totals.compute_deltas(
        "hospital", joining=merge_result.opened, leaving=merge_result.closed()
    )
    mart_changes = materialize(
        compute_mart_changes(totals_table.read(), deltas, "hospital")
    )
    run_concurrently(
        lake.spark,
        lambda: refresh_if_stale(mart),
        lambda: refresh_if_stale(totals_table),
    )
    return mart_changes.where(F.isnotnull("action")).select(
        "hospital", "action", *totals.METRICS
    )


def compute_mart_changes(
    mart: DataFrame, deltas: DataFrame, group_key: str
) -> DataFrame:
    """Return the new mart row and `action` for each group in `deltas` (see `totals.compute_deltas`).

    The action is `insert`, `update` or `delete`, or null if the change in totals is too small to
    affect the rounded metrics. Deleted rows have null metrics.
    """
    existing = _null_safe_join(mart, deltas, group_key, "left_semi").withColumn(
        "old", F.struct(*totals.METRICS)
    )
    updated = totals.with_metrics(
        existing.unionByName(deltas, allowMissingColumns=True)
        .groupBy(group_key)
        .agg(
            *[F.sum(name).alias(name) for name in totals.TOTAL_COLUMNS],
            F.max("old").alias("old")
        )
        .withColumn("total_patients", F.nullif("total_patients", F.lit(0)))
    )
    action = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("total_patients"), "delete")
        .when(F.col("old") != F.struct(*totals.METRICS), "update")
    )
    return updated.select(*mart.columns, action.alias("action"))


def apply_mart_changes(
    mart: DataFrame, mart_changes: DataFrame, group_key: str
) -> DataFrame:
    """Apply the upserts and deletes from `compute_mart_changes` to the mart."""
    upserts = mart_changes.where(F.isnotnull("total_patients")).select(*mart.columns)
    return _null_safe_join(mart, mart_changes, group_key, "left_anti").unionByName(
        upserts
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join with null-safe equality, since null is a valid grouping key."""
    right_keys = right.select(F.col(join_key).alias("other_key"))
    return left.join(right_keys, F.col(join_key).eqNullSafe(F.col("other_key")), how)
