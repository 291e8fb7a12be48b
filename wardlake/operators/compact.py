"""Pack the string columns of wide rows into a single value to reduce shuffle size."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEPARATOR = "\x1f"
_JOINED = "_joined_texts"
_LISTED = "_listed_texts"
_MIN_STRING_COLUMNS = 3


def apply_with_packed_strings(
    df: DataFrame,
    required_cols: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` to `df` with the pass-through string columns packed into one value.

    `transform` may read only the string columns in `required_cols` and must pass the rest through.
    Each string in a shuffled row has its own offset, length and padding, which compress poorly, so
    the rest are concatenated before the transform and split afterwards. Rows that cannot be split
    losslessly fall back to an array. Columns added by the transform come last.
    """
    string_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in required_cols
    ]
    if len(string_cols) < _MIN_STRING_COLUMNS or _JOINED in df.columns:
        result = transform(df)
    else:
        result = _unpack_strings(transform(_pack_strings(df, string_cols)), string_cols)
    input_cols = df.columns
    output_cols = result.columns
    ordered_cols = dict.fromkeys(
        name for name in (*input_cols, *output_cols) if name in output_cols
    )
    return result.selectExpr(*map(_quote_identifier, ordered_cols))


def _pack_strings(df: DataFrame, string_cols: list[str]) -> DataFrame:
    cols_sql = ", ".join(map(_quote_identifier, string_cols))
    concat_sql = f"concat_ws('{_SEPARATOR}', {cols_sql})"
    is_splittable = (
        f"instr(concat({cols_sql}), '{_SEPARATOR}') = 0 AND is_valid_utf8({concat_sql})"
    )
    packed = df.withColumn(_JOINED, F.expr(f"if({is_splittable}, {concat_sql}, NULL)"))
    fallback_array = F.expr(f"if({_JOINED} IS NULL, array({cols_sql}), NULL)")
    return packed.withColumn(_LISTED, fallback_array).drop(*string_cols)


def _unpack_strings(df: DataFrame, string_cols: list[str]) -> DataFrame:
    with_array = df.withColumn(
        _LISTED, F.coalesce(F.split(_JOINED, _SEPARATOR), _LISTED)
    )
    exprs = [
        f"{_LISTED}[{i}] AS {_quote_identifier(name)}"
        for i, name in enumerate(string_cols)
    ]
    return with_array.selectExpr("*", *exprs).drop(_JOINED, _LISTED)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
