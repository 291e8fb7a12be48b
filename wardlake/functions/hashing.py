"""Hash expressions used in place of values that are expensive to shuffle or transfer."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash of `columns` that matches for equal rows, including nulls and NaN.

    The probability of any collision among a trillion distinct rows is about 1e-15. `xxhash64` skips
    nulls, so each value is paired with a null flag to distinguish (null, 1) from (1, null).
    """
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return F.expr(
        f"struct(xxhash64(1, {hash_inputs}) AS high, xxhash64(2, {hash_inputs}) AS low)"
    )


def hash_isin(columns: Sequence[str], hashes: Collection[int]) -> Column:
    """Return a predicate that checks whether the `xxhash64` of `columns` is in `hashes`.

    The list is sent as one expression; `Column.isin` would call the JVM once for each value.
    """
    if not hashes:
        return F.lit(False)
    quoted_columns = ", ".join(f"`{name}`" for name in columns)
    return F.expr(
        f"xxhash64({quoted_columns}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )
