"""Data quality reports for bronze records.

Metrics aggregate the deduplicated typed rows, using their `copies` count and the flags from
`cleaning.with_validity_flags`. The cleaning job collects them all on write, without an extra scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.names import normalize_text
from wardlake.operators.joins import skew_join
from wardlake.operators.rows import (
    deduplicate_with_counts,
    first_per_group,
    descending_key,
)
from wardlake.schema import CATEGORY_COLUMNS, FIELDS, RECORD_COLUMNS, with_raw_names
from wardlake.silver import cleaning
from wardlake.sources.scratch import materialize

STAGES = ("raw", "deduplicated", "complete", "valid")


def stage_metrics() -> list[Column]:
    """Return aggregates counting the records remaining after each of the `STAGES`."""
    count_exprs = (
        "coalesce(sum(copies), 0)",
        "count(*)",
        "count(if(is_complete, 1, NULL))",
        "count(if(is_valid, 1, NULL))",
    )
    return [
        F.expr(f"{count_expr} AS {stage}")
        for stage, count_expr in zip(STAGES, count_exprs)
    ]


def null_metrics() -> list[Column]:
    """Return aggregates counting the nulls in each column."""
    return [F.expr(f"count(*) - count({name}) AS {name}") for name in RECORD_COLUMNS]


def range_metrics() -> list[Column]:
    """Return aggregates for the min, max and mean age and billing amount of complete records."""
    return [
        F.expr(f"{agg_func}(if(is_complete, {column}, NULL)) AS {statistic}_{label}")
        for column, label in (("age", "age"), ("billing_amount", "billing"))
        for statistic, agg_func in (
            ("minimum", "min"),
            ("maximum", "max"),
            ("average", "avg"),
        )
    ]


def invalid_dates_metric() -> Column:
    """Return an aggregate counting complete records with a discharge before admission."""
    return F.count(
        F.when(F.col("is_complete") & ~cleaning.has_valid_stay_dates(), 1)
    ).alias("invalid_dates")


def stage_counts(bronze_df: DataFrame) -> DataFrame:
    """Count the records retained and removed by each cleaning stage in a single scan."""
    stack_args = ", ".join(
        f"{stage_no}, '{stage}', {stage}, {previous_stage} - {stage}"
        for stage_no, (previous_stage, stage) in enumerate(
            zip((STAGES[0], *STAGES), STAGES), start=1
        )
    )
    totals_df = _records_with_completeness(bronze_df, "is_valid").agg(*stage_metrics())
    return totals_df.selectExpr(
        f"stack({len(STAGES)}, {stack_args}) AS (stage_no, stage, records, removed)"
    )


def numeric_profile(bronze_df: DataFrame) -> DataFrame:
    """Return one row of age and billing statistics, computed before dropping negative amounts."""
    complete_df = _records_with_completeness(bronze_df, "age", "billing_amount").where(
        "is_complete"
    )
    return complete_df.agg(F.count("*").alias("records"), *range_metrics())


def invalid_dates(bronze_df: DataFrame) -> DataFrame:
    """Return one row counting complete records and those with a discharge before admission."""
    complete_df = _records_with_completeness(
        bronze_df, "admission_date", "discharge_date"
    ).where("is_complete")
    return complete_df.agg(F.count("*").alias("records"), invalid_dates_metric())


def null_counts(bronze_df: DataFrame) -> DataFrame:
    """Count source nulls, cast failures and nulls after deduplication for each column.

    The first two counts include duplicates; `deduplicated_nulls` does not. Rows without nulls do
    not affect the counts and are filtered out before the shuffle.
    """
    has_null = " OR ".join(f"typed.{name} IS NULL" for name in RECORD_COLUMNS)
    per_record_df = (
        cleaning.with_parsed_values(with_raw_names(bronze_df))
        .withColumn("typed", F.struct(*cleaning.record_columns()))
        .where(has_null)
        .groupBy("typed")
        .agg(
            F.expr("count(*) AS copies"),
            *[F.expr(f"count({field.raw_name}) AS {field.name}") for field in FIELDS],
        )
    )
    stack_args = ", ".join(
        f"'{name}', typed.{name} IS NULL, {name}" for name in RECORD_COLUMNS
    )
    per_column_df = per_record_df.selectExpr(
        "copies",
        f"stack({len(FIELDS)}, {stack_args}) AS (column_name, is_null, filled)",
    ).where("is_null")
    all_columns_df = bronze_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(RECORD_COLUMNS))).alias("column_name")
    )
    return (
        per_column_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.expr("coalesce(sum(copies - filled), 0) AS raw_nulls"),
            F.expr("coalesce(sum(filled), 0) AS cast_failures"),
            F.expr("count(copies) AS deduplicated_nulls"),
        )
    )


def find_spelling_variants(admissions_df: DataFrame) -> DataFrame:
    """Find category values that differ from the most frequent spelling only in case or padding.

    Cleaning does not normalize text, so each variant gets its own row in the marts. Frequency ties
    for `usual_value` are broken by taking the first spelling in code point order.
    """
    group_keys = ["column_name", "meaning"]
    value_counts_df = materialize(
        admissions_df.unpivot([], list(CATEGORY_COLUMNS), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("records"))
        .withColumn("meaning", normalize_text("value"))
    )
    canonical_df = first_per_group(
        value_counts_df, group_keys, descending_key("records")
    ).withColumnsRenamed({"value": "usual_value", "records": "usual_records"})
    return (
        skew_join(value_counts_df, canonical_df, group_keys)
        .where("value <> usual_value")
        .select("column_name", "value", "records", "usual_value", "usual_records")
    )


def _records_with_completeness(bronze_df: DataFrame, *columns: str) -> DataFrame:
    """Return `is_complete`, the given `columns` and `copies` for each distinct typed record."""
    return deduplicate_with_counts(
        cleaning.with_validity_flags(cleaning.conform(bronze_df)),
        "is_complete",
        *columns,
    )
