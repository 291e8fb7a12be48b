"""Many-to-one joins that handle data skew in the join key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.compact import apply_with_packed_strings
from wardlake.sources.scratch import materialize_counted

HOT_KEY_ROWS_SETTING = "spark.wardlake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
BROADCAST_ROWS_SETTING = "spark.wardlake.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_HASH = "_hot_key_hash"
_SPREAD = "_hot_key_spread"
_SALT = "_hot_key_salt"

_SIEVE_WORDS, _SIEVE_BITS_PER_KEY = 500_000, 2
_WORD = "_sieve_word"
_BITS = "_sieve_bits"
_MAY_MATCH = "_sieve_may_match"


@dataclass(frozen=True)
class HotKeys:
    """A materialized table of keys too frequent for one task, with a salt bucket count for each."""

    spreads: DataFrame
    count: int

    def with_spread(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Add a column with the number of salt buckets for each row's key."""
        spreads_df = self.spreads.toDF(_HASH, _SPREAD)
        spreads_df = (
            F.broadcast(spreads_df) if can_broadcast(df, self.count) else spreads_df
        )
        joined_df = df.join(spreads_df, F.xxhash64(*on) == F.col(_HASH), "left").drop(
            _HASH
        )
        return joined_df.withColumn(_SPREAD, F.coalesce(_SPREAD, F.lit(1)))

    def with_salt(self, df: DataFrame, on: Sequence[str], salt_col: str) -> DataFrame:
        """Add `salt_col` with each row's salt bucket, which is 0 unless the key is hot.

        The salt is derived from the input partition ID. This also distributes exact duplicates
        and, unlike a random salt, is stable across task retries.
        """
        if not self.count:
            return df.withColumn(salt_col, F.lit(0))
        salted_df = self.with_spread(
            df.withColumn(salt_col, F.spark_partition_id()), on
        )
        return salted_df.withColumn(salt_col, F.col(salt_col) % F.col(_SPREAD)).drop(
            _SPREAD
        )


def can_broadcast(df: DataFrame, row_count: int | None) -> bool:
    """Return whether `row_count` narrow rows fit the broadcast threshold of `df`'s session."""
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    return row_count is not None and row_count <= threshold


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> HotKeys:
    """Estimate from a sample which keys have more rows than `spark.wardlake.hotKeyRows`.

    The estimate only affects how a join is partitioned, never its result.
    """
    conf = df.sparkSession.conf
    threshold = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    num_salts = F.least(
        F.ceil(F.count("*") / fraction / threshold), F.lit(4 * num_partitions)
    ).cast("int")
    spreads_df = (
        df.select(F.xxhash64(*on).alias("hash"))
        .sample(fraction, seed=1)
        .groupBy("hash")
        .agg(num_salts.alias("spread"))
    )
    return HotKeys(*materialize_counted(spreads_df.where("spread > 1")))


def split_hot_keys(df: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with regular keys and rows with hot keys. It should be cheap to scan."""
    hot_keys = find_hot_keys(df, on)
    if not hot_keys.count:
        return df, df.limit(0)
    spread_df = hot_keys.with_spread(df, on)
    is_hot = F.col(_SPREAD) > 1
    return spread_df.where(~is_hot).drop(_SPREAD), spread_df.where(is_hot).drop(_SPREAD)


def apply_per_key(
    df: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform`, which must process each `key` independently, with a single shuffle.

    Rows are repartitioned by key first, so all aggregations, windows and joins in the transform
    reuse that partitioning. Hot keys go through the transform's own shuffles instead, where they
    benefit from partial aggregation.
    """
    regular_df, hot_df = split_hot_keys(df, [key])
    partitioned_df = apply_with_packed_strings(
        regular_df, [key], lambda packed_df: packed_df.repartition(key)
    )
    return transform(partitioned_df).unionByName(transform(hot_df))


def skew_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Join `fact_df`, whose keys may be skewed, to `lookup_df`, which has few rows per key.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. Join keys must have the same types on both
    sides. For a narrow lookup table, pass an upper bound on its row count as `at_most`; the table
    is broadcast if that is within `spark.wardlake.broadcastRows`. Otherwise, hot keys are salted,
    their lookup rows are replicated for each salt, and Spark chooses the join strategy.
    Detecting hot keys takes an extra pass over the join keys, so `fact_df` should be cheap to scan.
    Pass `hot` to reuse a previous `find_hot_keys` result.
    """
    if can_broadcast(lookup_df, at_most):
        return fact_df.join(F.broadcast(lookup_df), list(on), how)
    hot = hot or find_hot_keys(fact_df, on)
    if not hot.count:
        return fact_df.join(lookup_df, list(on), how)
    salts = F.explode(F.sequence(F.lit(0), F.col(_SPREAD) - 1))
    replicated_df = (
        hot.with_spread(lookup_df, on).withColumn(_SALT, salts).drop(_SPREAD)
    )
    return (
        hot.with_salt(fact_df, on, _SALT)
        .join(replicated_df, [*on, _SALT], how)
        .drop(_SALT)
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], at_most: int
) -> DataFrame:
    """Drop rows whose key is not in `keys_df`, if a broadcast semi join is possible.

    Use this before aggregating a large table that will only be joined to `keys_df`. `at_most` is an
    upper bound on the row count of `keys_df`; above the broadcast threshold, `df` is returned
    unfiltered. Only key hashes are broadcast, so the width of the key does not matter.
    """
    if not can_broadcast(keys_df, at_most):
        return df
    hashes_df = F.broadcast(keys_df.select(F.xxhash64(*on).alias(_HASH)))
    return df.join(hashes_df, F.xxhash64(*on) == F.col(_HASH), "left_semi")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches for `keys_df` without shuffling it.

    The keys are broadcast as a Bloom filter of bounded size. The false positive rate grows with the
    number of keys, so an exact join must follow. Join keys must have the same types on both sides,
    and `keys_df` should be cheap to scan.
    """
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
    word_index = F.expr(f"pmod({key_hash}, {_SIEVE_WORDS})")
    bit_positions = [
        f"int(xxhash64({key_hash}, {seed}) & 63)" for seed in range(_SIEVE_BITS_PER_KEY)
    ]
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_df = keys_df.groupBy(word_index.alias(_WORD)).agg(
        F.bit_or(bitmask).alias(_BITS)
    )
    flagged_df = (
        df.join(F.broadcast(bloom_df), word_index == F.col(_WORD), "left")
        .withColumn(_MAY_MATCH, F.col(_BITS).bitwiseAND(bitmask).eqNullSafe(bitmask))
        .drop(_WORD, _BITS)
    )
    may_match = F.col(_MAY_MATCH)
    return flagged_df.where(may_match).drop(_MAY_MATCH), flagged_df.where(
        ~may_match
    ).drop(_MAY_MATCH)


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the possible matches from `split_by_bloom_filter` on all columns of `keys_df`."""
    return split_by_bloom_filter(df, keys_df, keys_df.columns)[0]
