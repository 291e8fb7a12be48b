"""Point-in-time queries on SCD2 tables.

Stored timelines may have overlaps or gaps. When several rows of a key cover a date, the effective
version is the one with the latest start date, with ties broken by `tiebreak_order`.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.operators.joins import skew_join
from wardlake.operators.rows import first_per_group, latest
from wardlake.operators.scd2.dimension import END, START, Dimension
from wardlake.operators.scd2.versions import tiebreak_order, preferred_versions
from wardlake.sources.scratch import materialize

# Each level uses blocks of 2**level days. The largest is longer than years 1 to 9999 combined.
_BLOCK_LEVELS = "explode(sequence(0, 22)) AS level"


def snapshot(history: DataFrame, dimension: Dimension, as_of_date: date) -> DataFrame:
    """Return the stored version effective on `as_of_date` for every key that has one."""
    return snapshots(history, dimension, [as_of_date]).drop("day")


def snapshots(
    history: DataFrame, dimension: Dimension, as_of_dates: Sequence[date]
) -> DataFrame:
    """Return a `snapshot` for each date in a single scan, identified by the `day` column."""
    candidates_df = (
        history.where(
            (F.col(START) <= max(as_of_dates)) & (F.col(END) >= min(as_of_dates))
        )
        .select(
            *dimension.columns, F.explode(F.lit(sorted(set(as_of_dates)))).alias("day")
        )
        .where(F.col("day").between(F.col(START), F.col(END)))
    )
    return first_per_group(
        candidates_df, [dimension.key, "day"], latest(START), *tiebreak_order()
    )


def validity_spans(
    history: DataFrame, dimension: Dimension, columns: Sequence[str]
) -> DataFrame:
    """Resolve each timeline into disjoint spans: key, `first_day`, `last_day` and `columns`.

    A version takes effect on its start date and may resume when a later version ends. In both cases
    it remains effective until it ends or is superseded.
    """
    key, timeline = dimension.key, dimension.timeline
    valid_df = history.where(F.col(START) <= F.col(END))
    deduplicated_df = preferred_versions(valid_df, dimension.up_to(*columns))
    versions_df = materialize(
        deduplicated_df.select(
            key,
            F.struct(START, END, F.struct(*columns).alias("held")).alias("version"),
            (F.col(END) > F.lead(END).over(timeline)).alias("outlasts"),
            (F.col(END) < F.max(END).over(timeline)).alias("is_outlasted"),
        )
    )
    starts_df = versions_df.selectExpr(
        key, f"version.{START} AS first_day", "version", "true AS starts"
    )
    span_window = Window.partitionBy(key).orderBy("first_day", F.desc("starts"))
    latest_version_end = F.last(
        F.expr(f"if(starts, version.{END}, NULL)"), ignorenulls=True
    ).over(span_window)
    last_day = F.least(
        F.col(f"version.{END}"), F.date_sub(F.lead("first_day").over(span_window), 1)
    )
    return (
        starts_df.unionByName(_find_resumed_versions(versions_df, key))
        .withColumn("newest_end", latest_version_end)
        .where("starts OR newest_end < first_day")
        .select(key, "first_day", last_day.alias("last_day"), "version.held.*")
    )


def _find_resumed_versions(versions_df: DataFrame, key: str) -> DataFrame:
    """Find the latest enclosing version that covers the day after each nested version ends.

    Joining these dates to all versions of their key would be quadratic, so this uses an equi-join
    on power-of-two blocks. Each version emits its first and last fully contained block per level,
    which together cover its period, and each date looks up its own block at every level.
    Well-formed timelines have no nested or enclosing versions.
    """
    first_block = f"shiftright(unix_date(version.{START}) - 1, level) + 1 AS first"
    last_block = f"shiftright(unix_date(version.{END}) + 1, level) - 1 AS last"
    block_index_df = (
        versions_df.where("outlasts")
        .selectExpr(key, "version", _BLOCK_LEVELS)
        .selectExpr("*", first_block, last_block)
        .where("first <= last")
        .withColumn("block", F.explode(F.array("first", "last")))
        .groupBy(key, "level", "block")
        .agg(F.max("version").alias("version"))
    )
    return (
        versions_df.where("is_outlasted")
        .selectExpr(key, f"date_add(version.{END}, 1) AS first_day", _BLOCK_LEVELS)
        .withColumn("block", F.expr("shiftright(unix_date(first_day), level)"))
        .join(block_index_df, [key, "level", "block"])
        .groupBy(key, "first_day")
        .agg(F.max("version").alias("version"), F.lit(False).alias("starts"))
    )


def as_of(
    fact_df: DataFrame,
    history: DataFrame,
    dimension: Dimension,
    date_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """As-of join each fact to the version effective on `date_col`, with nulls if there is none.

    `columns` maps history columns to their output names. No fact is duplicated or dropped. The
    distinct lookup dates are unioned with each key's spans and forward-filled from the preceding
    span, which avoids joining facts to all versions of their key.
    """
    key = dimension.key
    lookup_dates_df = fact_df.select(key, date_col).dropna().distinct()
    spans_df = validity_spans(history, dimension, list(columns)).select(
        key,
        F.col("first_day").alias(date_col),
        F.struct("last_day", *columns).alias("_span"),
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy(date_col, F.isnull("_span"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    lookup_df = (
        spans_df.unionByName(lookup_dates_df, allowMissingColumns=True)
        .withColumn("_found", F.last("_span", ignorenulls=True).over(fill_window))
        .where(F.isnull("_span") & (F.col(date_col) <= F.col("_found.last_day")))
        .select(
            key,
            date_col,
            *[F.col("_found")[old].alias(new) for old, new in columns.items()],
        )
    )
    return skew_join(fact_df, lookup_df, [key, date_col], "left").select(
        *fact_df.columns, *columns.values()
    )
