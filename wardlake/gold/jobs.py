"""Jobs that publish and validate the marts."""

import logging
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.gold import marts, totals
from wardlake.gold.marts import MART_NAMES, PATIENT_SUMMARY, GroupedMart
from wardlake.lake import Lake
from wardlake.operators import scd2
from wardlake.operators.rows import count_rows
from wardlake.schema import ValidationError
from wardlake.session import run_concurrently
from wardlake.sources.scratch import materialize

log = logging.getLogger(__name__)


def publish_marts(lake: Lake, history: DataFrame | None = None) -> dict[str, int]:
    """Rebuild and validate all marts from `history`, which defaults to the lake's patient table."""
    history = lake.patient_scd.read() if history is None else history
    write_marts(lake, scd2.current_versions(history))
    return validate_marts(lake, history)


def write_marts(
    lake: Lake,
    current: DataFrame,
    mart_names: Collection[str] = MART_NAMES,
    on_stored: Callable[[str], None] | None = None,
) -> None:
    """Build the named marts from the current patient rows and overwrite them concurrently.

    Each mart family is rolled up from one shared aggregate, so the seven marts take three scans of
    the patient table. `on_stored` is called with each mart's name as soon as it is committed.
    """

    def write_mart(name: str, df: DataFrame) -> None:
        lake.mart(name).overwrite(df)
        if on_stored:
            on_stored(name)

    def write_family(family: Sequence[GroupedMart]) -> None:
        group_keys = sorted({mart.key for mart in family})
        family_totals = materialize(marts.grouped_totals(current, *group_keys))

        def write_rollup(mart: GroupedMart) -> None:
            mart_totals = (
                family_totals
                if group_keys == [mart.key]
                else totals.sum_totals(family_totals, [mart.key])
            )
            write_mart(mart.name, mart.from_totals(mart_totals))

        run_concurrently(lake.spark, *[partial(write_rollup, mart) for mart in family])

    families = [
        [mart for mart in family if mart.name in mart_names]
        for family in marts.MART_FAMILIES
    ]
    write_tasks = [partial(write_family, family) for family in families if family]
    if PATIENT_SUMMARY in mart_names:
        write_tasks.append(
            partial(write_mart, PATIENT_SUMMARY, marts.patient_summary(current))
        )
    run_concurrently(lake.spark, *write_tasks)


def mart_counts(lake: Lake) -> DataFrame:
    """Return each stored mart's row count (`records`) and patient count (`patients`)."""
    stored_marts = {name: lake.mart(name).read() for name in MART_NAMES}
    count_columns = {mart.name: mart.count for mart in marts.GROUPED_MARTS}
    return count_rows(stored_marts, count_columns).toDF("mart", "records", "patients")


def validate_marts(lake: Lake, history: DataFrame) -> dict[str, int]:
    """Reconcile each stored mart's patient count with the number of current rows in `history`.

    Returns the row count of each mart, or raises `ValidationError` on a mismatch.
    """
    (version_count, current_count), counts = run_concurrently(
        lake.spark,
        history.agg(F.count("*"), F.count_if(scd2.CURRENT)).first,
        lambda: mart_counts(lake).collect(),
    )
    if mismatches := {
        row.mart: row.patients for row in counts if row.patients != current_count
    }:
        raise ValidationError(
            f"{current_count} patient rows are current, but marts count {mismatches}"
        )
    row_counts = {row.mart: row.records for row in counts}
    log.info(
        "%d of %d type-2 records are current; mart rows: %s",
        current_count,
        version_count,
        row_counts,
    )
    return row_counts
