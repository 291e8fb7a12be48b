"""Building, reading and repairing the timelines of an SCD2 table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.rows import first_per_group, latest
from wardlake.operators.scd2.dimension import CURRENT, END, OPEN_END, START, Dimension


def initial_versions(df: DataFrame, dimension: Dimension, date_col: str) -> DataFrame:
    """Build one open version per key from its latest record by `date_col`, valid from that date."""
    df = df.select(dimension.key, *dimension.attributes, F.col(date_col).alias(START))
    latest_df = first_per_group(df, [dimension.key], latest(START))
    return latest_df.withColumns({END: F.lit(OPEN_END), CURRENT: F.lit(True)})


def full_history(df: DataFrame, dimension: Dimension, date_col: str) -> DataFrame:
    """Build one version per key and distinct `date_col` value, each valid until the next starts."""
    df = df.select(dimension.key, *dimension.attributes, F.col(date_col).alias(START))
    return derive_end_dates(first_per_group(df, [dimension.key, START]), dimension)


def derive_end_dates(versions_df: DataFrame, dimension: Dimension) -> DataFrame:
    """End each version the day before its key's next one starts and leave the last one open."""
    next_start = F.lead(START).over(dimension.timeline)
    end_date = F.coalesce(F.date_sub(next_start, 1), F.lit(OPEN_END))
    return versions_df.withColumns({END: end_date, CURRENT: next_start.isNull()})


def current_versions(history: DataFrame) -> DataFrame:
    """Return the rows flagged as current, regardless of their effective dates."""
    return history.where(F.col(CURRENT))


def key_history(history: DataFrame, dimension: Dimension, key_value: str) -> DataFrame:
    """Return all stored rows for one key, ordered by start date.

    Ties are broken by input partition ID so that tied rows need not be sorted in a single task.
    """
    return history.where(F.col(dimension.key) == key_value).orderBy(
        START, END, F.spark_partition_id()
    )


def tiebreak_order() -> tuple[Column, ...]:
    """Return sort keys for rows sharing a key and start date: latest end first, then current."""
    return latest(END), ~F.col(CURRENT)


def preferred_versions(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate on key and start date, ranking by `tiebreak_order` and then by attributes."""
    versions_df = history.select(*dimension.columns)
    return first_per_group(versions_df, [dimension.key, START], *tiebreak_order())


def repair(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Rebuild each key's timeline without duplicates, overlaps, gaps or no-op versions."""
    is_unchanged = dimension.record.eqNullSafe(
        F.lag(dimension.record).over(dimension.timeline)
    )
    versions_df = preferred_versions(history, dimension).withColumn(
        "_repeats", is_unchanged
    )
    return derive_end_dates(
        versions_df.where("NOT _repeats").drop("_repeats"), dimension
    )
