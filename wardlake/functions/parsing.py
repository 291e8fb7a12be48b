"""Parse numbers and dates from strings, returning null for malformed values.

Spark's casts are too lenient on their own: they accept `12f` and `Infinity` as doubles, and
`2024-1-5` and `2024` as dates. Each value is therefore validated against a regex before the cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted format per SQL type. Numbers may have surrounding whitespace; dates are yyyy-MM-dd.
TYPE_PATTERNS = {
    "int": r"\A\s*+[+-]?[0-9]++\s*+\z",
    "double": r"\A\s*+(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN)\s*+\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def parse_column(column: str, sql_type: str, strict: bool = False) -> Column:
    """Parse a string column as `int`, `double` or `date`, regardless of the session's ANSI mode.

    Malformed values become null or, with `strict`, fail the job. The error includes the column name
    but not the value, to keep patient data out of logs.
    """
    raw = F.col(column)
    parsed = F.when(raw.rlike(TYPE_PATTERNS[sql_type]), raw.try_cast(sql_type))
    if not strict:
        return parsed
    parse_error = F.raise_error(f"column {column} holds text that is no {sql_type}")
    return F.when(raw.isNotNull(), F.coalesce(parsed, parse_error))
