"""Data profiling for raw string columns, before any casting or filtering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile string columns in a single scan, returning one row per column in schema order.

    `records` counts all rows, `filled` non-null values, `blank` empty or space-only values, and
    `padded` non-blank values with leading or trailing spaces. `longest` is the maximum length.
    """
    profiles = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("column_name"),
            F.expr("count(*) AS records"),
            F.expr(f"count(`{name}`) AS filled"),
            F.expr(f"count_if(trim(`{name}`) = '') AS blank"),
            F.expr(f"count_if(trim(`{name}`) NOT IN ('', `{name}`)) AS padded"),
            F.expr(f"max(length(`{name}`)) AS longest"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
