"""Global row numbering and ranking without moving all data to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.sources.scratch import materialize

# `monotonically_increasing_id` stores the row index in these low bits and the partition ID above.
_INDEX_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive bigint row numbers starting at 1. Rows must be unique on `order_by`.

    Rows are globally sorted and materialized with their index within each partition. Only partition
    sizes are collected, to compute the offsets. Materializing freezes the sampled range boundaries,
    so row numbers are stable across task retries.
    """
    indexed_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _INDEX_BITS).cast("int")
    row_index = F.col(output_col).bitwiseAND(2**_INDEX_BITS - 1)

    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offsets_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return indexed_df.withColumn(
        output_col, F.get(offsets_array, partition_id) + row_index
    )


def dense_rank_by_count(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add a descending dense rank over a column of row counts: 5, 5, 3 rank as 1, 1, 2.

    Only the distinct counts are ranked and broadcast. For n rows there are fewer than sqrt(2n) + 1
    distinct counts, or about 1.4 million for a trillion rows.
    """
    ranks_df = (
        df.agg(F.sort_array(F.collect_set(count_col), asc=False).alias("counts"))
        .select(F.posexplode("counts").alias(output_col, count_col))
        .withColumn(output_col, F.col(output_col) + 1)
    )
    return df.join(F.broadcast(ranks_df), count_col).select(*df.columns, output_col)
