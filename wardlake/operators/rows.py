"""Row counts, deduplication and selection of one row per group.

All of these use partial aggregation before the shuffle, so a group of any size reaches its final
task as at most one row per upstream task.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.hashing import fingerprint
from wardlake.operators.compact import apply_with_packed_strings


def count_rows(
    tables: Mapping[str, DataFrame], weight_cols: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the `name`, row count (`rows`) and total `weight` of each table, even if empty.

    `weight_cols` maps table names to their weight columns; rows of other tables have weight 1.
    All tables are scanned in one stage.
    """
    spark = next(iter(tables.values())).sparkSession
    zero_counts_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(tables))).alias("name"),
        F.expr("0L AS rows"),
        F.expr("0L AS weight"),
    )
    tagged_dfs = [
        df.select(F.lit(name), F.lit(1), (weight_cols or {}).get(name, F.lit(1)))
        for name, df in tables.items()
    ]
    per_table = reduce(DataFrame.union, tagged_dfs, zero_counts_df).groupBy("name")
    return per_table.agg(F.sum("rows").alias("rows"), F.sum("weight").alias("weight"))


def count_by_label(column: str, labels: Iterable[str]) -> dict[str, Column]:
    """Build a count aggregate for each label in `column`. Labels must not need SQL escaping."""
    return {
        label: F.expr(f"count(if({column} = '{label}', 1, NULL))") for label in labels
    }


def deduplicate_with_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate rows and count occurrences in `copies`. Null equals null and NaN equals NaN.

    Pass `columns` to return only those columns of each distinct row; the rest are shuffled as a
    fingerprint. Grouping by a single struct bypasses Spark's small first-level hash map, which
    only helps when there are few groups.
    """
    output_cols = columns or df.columns
    other_cols = [name for name in df.columns if name not in output_cols]
    group_cols = (
        [*output_cols, fingerprint(other_cols).alias("_others")]
        if other_cols
        else output_cols
    )

    def count_occurrences(packed_df: DataFrame) -> DataFrame:
        counts_df = (
            packed_df.select(F.struct("*").alias("whole")).groupBy("whole").count()
        )
        return counts_df.selectExpr("whole.*", "count AS copies")

    return apply_with_packed_strings(
        df.select(*group_cols), (), count_occurrences
    ).drop("_others")


def distinct_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Return `df.distinct()` or, given `columns`, a cheaper `df.distinct().select(*columns)`."""
    return deduplicate_with_counts(df, *columns).drop("copies")


def first_per_group(df: DataFrame, keys: Sequence[str], *order_by: Column) -> DataFrame:
    """Return the first row of each group by `order_by`, ascending with nulls first.

    Ties are broken by the remaining columns, left to right, so the result is deterministic
    regardless of partitioning.
    """
    value_cols = [name for name in df.columns if name not in keys]
    sort_keys = [
        sort_key.alias(f"_order_{position}")
        for position, sort_key in enumerate(order_by)
    ]
    first_df = df.groupBy(*keys).agg(
        F.min(F.struct(*sort_keys, *value_cols)).alias("_first")
    )
    return first_df.select(*keys, "_first.*").select(*df.columns)


def latest(date_col: str) -> Column:
    """Return a descending sort key for `first_per_group` from a non-null date column."""
    return -F.unix_date(date_col)


def descending_key(int_col: str) -> Column:
    """Return a descending sort key for `first_per_group` from a non-null integer column."""
    return F.bitwise_not(int_col)
