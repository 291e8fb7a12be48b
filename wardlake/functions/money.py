"""Deterministic sums and means that include every finite amount, regardless of row order.

The last digits of a floating-point sum vary with partitioning, which changes how means on a
half-cent boundary are rounded. Amounts are therefore summed as decimals and only the final result
is rounded.

No decimal type covers the full range of a double. Each amount is therefore taken to eight decimal
places and split into 25-digit parts, which are summed separately with headroom for ten trillion
rows. All but the lowest part are null for amounts below 1e17. Carry propagation between the sums
is deferred until the final result is computed.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT_DECIMAL_TYPE = "decimal(38,8)"

# Columns added by `with_sum_parts`: a count of 1, the low-order part and the high-order parts.
COUNT, LOW = "billing_count", "billing_sum"
_GROUP_DIGITS = 25
_LOW_DIGITS = 17
_ALL_DIGITS = 317
_HIGH_PART_EXPONENTS = {
    f"billing_sum_e{exponent}": exponent
    for exponent in range(_LOW_DIGITS, _ALL_DIGITS, _GROUP_DIGITS)
}
SUM_PART_COLUMNS = (COUNT, LOW, *_HIGH_PART_EXPONENTS)

_LOW_BASE = f"{10**_LOW_DIGITS}BD"
_BASE = f"{10**_GROUP_DIGITS}BD"
_LOW_PART_FORMAT = "0" * _LOW_DIGITS + ".00000000"
_HIGH_SUMS_SQL = f"array({', '.join(_HIGH_PART_EXPONENTS)})"

# Build the total as a signed digit string in units of 1e-8. Carries are propagated from the lowest
# part for both the sums and their negations; the result that ends without a borrow is used.
_CARRY_PROPAGATION_SQL = f"""
    get(filter(
        transform(
            array(
                named_struct('sign', '', 'low', {LOW}, 'high', {_HIGH_SUMS_SQL}),
                named_struct('sign', '-', 'low', -{LOW}, 'high', transform({_HIGH_SUMS_SQL}, x -> -x))),
            sums -> aggregate(
                transform(sums.high, x -> coalesce(x, 0)),
                named_struct(
                    'carry', (sums.low - pmod(sums.low, {_LOW_BASE})) div {_LOW_BASE},
                    'digits', translate(
                        to_char(pmod(sums.low, {_LOW_BASE}), '{_LOW_PART_FORMAT}'), '.', '')),
                (below, x) -> named_struct(
                    'carry', (x + below.carry - pmod(x + below.carry, {_BASE})) div {_BASE},
                    'digits', lpad(pmod(x + below.carry, {_BASE}), {_GROUP_DIGITS}, '0')
                        || below.digits),
                top -> if(
                    top.carry < 0, NULL, sums.sign || '0' || ltrim('0', top.carry || top.digits)))),
        digits -> digits IS NOT NULL), 0)
"""
_LEADING_DIGITS = 32


def with_sum_parts(df: DataFrame, amount_col: str) -> DataFrame:
    """Add the `SUM_PART_COLUMNS` for a double column.

    Their partial sums over any sets of rows can be added and subtracted. A null, NaN or infinite
    amount has a count of 0 and null parts.
    """
    is_finite = f"abs({amount_col}) < double('inf')"
    fits_low_part = f"abs({amount_col}) < 1e{_LOW_DIGITS}D"
    digits = f"lpad(format_string('%.0f', abs({amount_col})), {_ALL_DIGITS}, '0')"
    digits_df = df.selectExpr(
        "*", f"if({is_finite} AND NOT {fits_low_part}, {digits}, NULL) AS _digits"
    )

    def build_part_sql(exponent: int, width: int) -> str:
        signed_digits = f"if({amount_col} < 0, '-', '') || substr(_digits, {-exponent - width}, {width})"
        return f"cast({signed_digits} AS decimal(28,{0 if exponent else 8}))"

    return digits_df.selectExpr(
        *df.columns,
        f"if({is_finite}, 1L, 0L) AS {COUNT}",
        f"if({fits_low_part}, cast({amount_col} AS decimal(28,8)), {build_part_sql(0, _LOW_DIGITS)}) AS {LOW}",
        *[
            f"{build_part_sql(exponent, _GROUP_DIGITS)} AS {name}"
            for name, exponent in _HIGH_PART_EXPONENTS.items()
        ],
    )


def with_total_and_mean(sums_df: DataFrame, total_col: str, mean_col: str) -> DataFrame:
    """Add total and mean columns computed from the summed `SUM_PART_COLUMNS`.

    Both are doubles rounded to two decimal places, or null if there are no finite amounts.
    """
    has_high_parts = " OR ".join(f"{name} <> 0" for name in _HIGH_PART_EXPONENTS)
    digits_df = sums_df.withColumn(
        "_digits", F.expr(f"if({has_high_parts}, {_CARRY_PROPAGATION_SQL}, NULL)")
    )
    exact_total = (
        f"if(_digits IS NULL, {LOW}, try_cast(_digits || 'E-8' AS decimal(37,8)))"
    )
    # Beyond the decimal range, a double cannot represent cents, so only the leading digits matter.
    mantissa = f"cast(left(_digits, {_LEADING_DIGITS}) AS decimal({_LEADING_DIGITS}))"
    mantissa = f"try_divide({mantissa}, {COUNT})"
    overflow_mean = (
        f"double({mantissa} || 'E' || (length(_digits) - {_LEADING_DIGITS} - 8))"
    )
    total = F.coalesce(round_to_cents("_exact"), F.expr("double(_digits || 'E-8')"))
    metrics = {
        total_col: F.when(F.col(COUNT) > 0, total),
        mean_col: F.coalesce(mean_to_cents("_exact", COUNT), F.expr(overflow_mean)),
    }
    metrics_df = digits_df.withColumn("_exact", F.expr(exact_total)).withColumns(
        metrics
    )
    return metrics_df.drop("_digits", "_exact")


def round_to_cents(amount: Column | str) -> Column:
    """Round a decimal to two places (half away from zero) and cast it to double."""
    return F.round(amount, 2).cast("double")


def mean_to_cents(total_col: str, count_col: str) -> Column:
    """Return the mean rounded to two places (half away from zero), or null if the count is zero.

    Decimal division rounds its own result, so 0.004999999996 would be rounded twice: to 0.005 and
    then to 0.01. Subtracting the remainder first makes the quotient exact at three decimal places.
    """
    dividend = F.col(total_col).cast(EXACT_DECIMAL_TYPE)
    divisor = F.nullif(F.col(count_col), F.lit(0))
    remainder = dividend % (divisor * Decimal("0.001"))
    return round_to_cents((dividend - remainder) / divisor)
