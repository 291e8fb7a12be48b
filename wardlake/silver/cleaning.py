"""Parse and deduplicate bronze admissions, dropping incomplete and negatively billed records.

Implausible ages and discharges before admission are reported by `quality` but not filtered out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.names import normalize_text
from wardlake.functions.parsing import parse_column
from wardlake.operators.rows import distinct_rows
from wardlake.schema import (
    FIELDS,
    NORMALIZED_NAME,
    RAW_COLUMNS,
    RECORD_COLUMNS,
    Field,
    with_raw_names,
)

TYPED_FIELDS = tuple(field for field in FIELDS if field.type != "string")

# Rejection reasons in priority order. Only the first match is reported.
MISSING_VALUE = "missing_value"
UNREADABLE_VALUE = "unreadable_value"
NEGATIVE_BILLING = "negative_billing"
REJECTION_REASONS = (MISSING_VALUE, UNREADABLE_VALUE, NEGATIVE_BILLING)


def with_parsed_values(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Add a `parsed_<name>` column for each of the `TYPED_FIELDS`, keeping the raw columns.

    The single-element `inline` blocks predicate pushdown on the parsed columns. With a plain
    projection, pushed-down filters would parse every value a second time.
    """
    parsed_columns = [
        parse_column(field.raw_name, field.type, strict).alias(
            _parsed_column_name(field)
        )
        for field in TYPED_FIELDS
    ]
    return raw_df.select("*", F.inline(F.array(F.struct(*parsed_columns))))


def record_columns() -> list[Column | str]:
    """Return the typed record columns to select from the output of `with_parsed_values`."""
    return [
        (
            F.col(_parsed_column_name(field)).alias(field.name)
            if field in TYPED_FIELDS
            else field.name
        )
        for field in FIELDS
    ]


def conform(bronze_df: DataFrame, strict: bool = False) -> DataFrame:
    """Rename and cast bronze columns to match the record schema.

    Unparseable values become null, or fail the job if `strict` is set.
    """
    return with_parsed_values(with_raw_names(bronze_df), strict).select(
        *record_columns()
    )


def is_complete() -> Column:
    """Check that a typed record has no nulls or NaNs. Empty strings do not count as missing."""
    not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in RECORD_COLUMNS)
    return F.expr(f"{not_null_sql} AND NOT isnan(billing_amount)")


def is_valid() -> Column:
    """Check that a typed record is complete and has a non-negative billing amount."""
    return is_complete() & F.expr("billing_amount >= 0")


def has_valid_stay_dates() -> Column:
    """Check that the discharge date is on or after the admission date."""
    return F.expr("discharge_date >= admission_date")


def with_validity_flags(typed_df: DataFrame) -> DataFrame:
    """Add the boolean columns `is_complete` and `is_valid` to typed records."""
    return typed_df.withColumns({"is_complete": is_complete(), "is_valid": is_valid()})


def complete_records(bronze_df: DataFrame) -> DataFrame:
    """Return deduplicated complete records, including those with negative billing amounts."""
    return distinct_rows(conform(bronze_df).where(is_complete()))


def negative_billing(bronze_df: DataFrame) -> DataFrame:
    """Return deduplicated complete records with a negative billing amount.

    Only rows with a minus sign in the amount are parsed, and only matching rows are shuffled.
    """
    candidates_df = with_raw_names(bronze_df).where(
        F.col("billing_amount").contains("-")
    )
    return distinct_rows(
        conform(candidates_df).where(is_complete() & F.expr("billing_amount < 0"))
    )


def valid_records(bronze_df: DataFrame) -> DataFrame:
    """Return valid records without deduplicating, which avoids a shuffle.

    Prefer this to `clean_admissions` when duplicates cannot affect the result.
    """
    return conform(bronze_df).where(is_valid())


def clean_admissions(bronze_df: DataFrame, *columns: str) -> DataFrame:
    """Return valid records, deduplicated after parsing so that `12.10` equals `12.1`.

    Pass only the `columns` a report needs to reduce the shuffle size.
    """
    return distinct_rows(valid_records(bronze_df), *columns)


def with_normalized_name(df: DataFrame) -> DataFrame:
    """Add `normalized_name`, the natural key that identifies a patient."""
    return df.withColumn(NORMALIZED_NAME, normalize_text("name"))


def with_rejection_reason(raw_df: DataFrame) -> DataFrame:
    """Add `reason` and `bad_column` for each row's first failed check; both are null if valid."""
    checks = [(f"{name} IS NULL", MISSING_VALUE, name) for name in RAW_COLUMNS]
    checks += [
        (_is_unparseable_sql(field), UNREADABLE_VALUE, field.raw_name)
        for field in TYPED_FIELDS
    ]
    checks += [("parsed_billing_amount < 0", NEGATIVE_BILLING, "billing_amount")]
    when_clauses = " ".join(
        f"WHEN {condition} THEN named_struct('reason', '{reason}', 'bad_column', '{column}')"
        for condition, reason, column in checks
    )
    return with_parsed_values(raw_df).selectExpr(
        *raw_df.columns, f"inline(array(CASE {when_clauses} END))"
    )


def rejected_records(bronze_df: DataFrame) -> DataFrame:
    """Return all rejected bronze rows with their raw values and first rejection reason."""
    return with_rejection_reason(with_raw_names(bronze_df)).where(F.isnotnull("reason"))


def _parsed_column_name(field: Field) -> str:
    return f"parsed_{field.name}"


def _is_unparseable_sql(field: Field) -> str:
    column = _parsed_column_name(field)
    return (
        f"{column} IS NULL OR isnan({column})"
        if field.type == "double"
        else f"{column} IS NULL"
    )
