"""Audit reports for SCD2 tables: integrity checks, change logs and reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.hashing import fingerprint
from wardlake.operators.rows import deduplicate_with_counts
from wardlake.operators.scd2.dimension import CURRENT, END, START, Dimension
from wardlake.operators.scd2.versions import preferred_versions

_VIOLATION_COUNT_COLUMNS = ("inverted_rows", "repeated_rows", "overlaps", "gaps")


def integrity_faults(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per key without exactly one current row, or with any of these violations:

    - `inverted_rows`: rows that end before they start;
    - `repeated_rows`: duplicates of another row;
    - `overlaps`: distinct periods that start before all earlier ones have ended;
    - `gaps`: distinct periods that start after a day that no earlier one covers.
    """
    is_valid_period = F.col(START) <= F.col(END)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    per_start_df = (
        deduplicate_with_counts(
            history.select(*dimension.columns), dimension.key, START, END, CURRENT
        )
        .groupBy(dimension.key, START)
        .agg(
            F.sum("copies").alias("versions"),
            count_rows_where(F.col(CURRENT)).alias("current_rows"),
            count_rows_where(~is_valid_period).alias("inverted_rows"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            F.count_distinct(F.when(is_valid_period, F.col(END))).alias("periods"),
            F.max(F.when(is_valid_period, F.col(END))).alias("reach"),
        )
    )
    preceding_window = dimension.timeline.rowsBetween(Window.unboundedPreceding, -1)
    days_since_end = F.when(
        F.col("periods") > 0, F.datediff(START, F.max("reach").over(preceding_window))
    )
    same_start_overlaps = F.greatest(F.col("periods") - 1, F.lit(0))
    checked_df = per_start_df.withColumns(
        {
            "overlaps": same_start_overlaps
            + F.when(days_since_end <= 0, 1).otherwise(0),
            "gaps": F.when(days_since_end > 1, 1).otherwise(0),
        }
    )
    totals = [
        F.sum(name).alias(name)
        for name in ("versions", "current_rows", *_VIOLATION_COUNT_COLUMNS)
    ]
    has_violations = (F.col("current_rows") != 1) | (
        F.greatest(*_VIOLATION_COUNT_COLUMNS) > 0
    )
    return checked_df.groupBy(dimension.key).agg(*totals).where(has_violations)


def change_log(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row for each attribute that changed between consecutive versions.

    The columns are the key, the newer version's start date, `column_name`, and `old_value` and
    `new_value` as strings. Doubles are compared unrounded and formatted to six decimal places.
    """
    dtypes = dict(history.dtypes)

    def to_string_sql(struct_col: str, name: str) -> str:
        value = f"{struct_col}.`{name}`"
        if dtypes[name] == "double":
            return f"if({value} IS NULL, NULL, format_string('%.6f', {value}))"
        return f"string({value})"

    def diff_attribute(name: str) -> Column:
        change_struct = (
            f"named_struct('column_name', '{name}',"
            f" 'old_value', {to_string_sql('_old', name)}, 'new_value', {to_string_sql('_new', name)})"
        )
        return F.expr(f"if(_old.`{name}` <=> _new.`{name}`, NULL, {change_struct})")

    version_pairs_df = preferred_versions(history, dimension).select(
        dimension.key,
        START,
        F.lag(dimension.record).over(dimension.timeline).alias("_old"),
        dimension.record.alias("_new"),
    )
    return (
        version_pairs_df.where(F.isnotnull("_old"))
        .select(
            dimension.key,
            START,
            F.inline(F.array(*map(diff_attribute, dimension.attributes))),
        )
        .where(F.isnotnull("column_name"))
    )


def differences(
    left_df: DataFrame, right_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return one row per key that differs between two tables, such as legacy and migrated ones.

    `only_left` and `only_right` count unmatched rows, where each row matches at most one identical
    row on the other side. `current_left` and `current_right` count the current rows.
    """

    def fingerprint_rows(df: DataFrame, *side_flags: str) -> DataFrame:
        row_hash = fingerprint(dimension.columns).alias("row")
        return df.select(dimension.key, CURRENT, row_hash, *map(F.expr, side_flags))

    return (
        fingerprint_rows(left_df, "1 AS lefts", "0 AS rights")
        .unionByName(fingerprint_rows(right_df, "0 AS lefts", "1 AS rights"))
        .groupBy(dimension.key, CURRENT, "row")
        .agg(F.sum("lefts").alias("lefts"), F.sum("rights").alias("rights"))
        .groupBy(dimension.key)
        .agg(
            F.expr("sum(greatest(lefts - rights, 0)) AS only_left"),
            F.expr("sum(greatest(rights - lefts, 0)) AS only_right"),
            F.expr(f"sum(if({CURRENT}, lefts, 0)) AS current_left"),
            F.expr(f"sum(if({CURRENT}, rights, 0)) AS current_right"),
        )
        .where("only_left + only_right > 0")
    )
