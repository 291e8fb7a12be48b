"""Tables hash-partitioned by key, so that an update rewrites only the affected partitions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.joins import skew_join
from wardlake.operators.scd2 import CURRENT
from wardlake.sources.location import Location
from wardlake.sources.table import SourceProgress, VersionedTable

BUCKETS_SETTING = "spark.wardlake.keyBuckets"

_CURRENT_PART, _CLOSED_PART = "current", "closed"


def bucket_sql(spark: SparkSession, key: str) -> str:
    """Build the SQL expression that assigns `key` to a hash bucket in a new table.

    `spark.wardlake.keyBuckets` sets the bucket count, which defaults to one per cluster core.
    """
    num_buckets = spark.conf.get(
        BUCKETS_SETTING, str(spark.sparkContext.defaultParallelism)
    )
    return f"pmod(xxhash64({key}), {int(num_buckets)})"


@dataclass(frozen=True)
class AffectedPartitions:
    """The table `partitions` for a set of distinct `keys`. `at_most` bounds the key count."""

    table: VersionedTable
    partitions: list[str]
    keys: DataFrame
    at_most: int

    def rows(self) -> DataFrame:
        """Return the existing rows that match `keys`."""
        return self._stored("left_semi")

    def replace_with(
        self, df: DataFrame, progress: SourceProgress | None = None
    ) -> None:
        """Atomically replace all existing rows that match `keys` with `df`."""
        updated_df = self._stored("left_anti").unionByName(df)
        self.table.replace_partitions(self.partitions, updated_df, progress)

    def _stored(self, how: str) -> DataFrame:
        existing_df = self.table.read(self.partitions)
        filtered_df = skew_join(
            existing_df, self.keys, self.keys.columns, how, at_most=self.at_most
        )
        return filtered_df.select(*existing_df.columns)


class BucketedTable(VersionedTable):
    """A table with one partition per hash bucket of `key`."""

    def __init__(self, location: Location, key: str):
        super().__init__(
            location, self._label(bucket_sql(location.spark, key)), sort_by=[key]
        )
        self.key = key

    def touched_by(self, df: DataFrame) -> AffectedPartitions:
        """Return the partitions affected by the non-null keys in `df`."""
        keys_df = df.select(self.key).dropna()
        counts = self.partitions_of(self._places(keys_df))
        return AffectedPartitions(
            self, list(counts), keys_df.distinct(), sum(counts.values())
        )

    def _label(self, bucket_expr: str) -> str:
        return bucket_expr

    def _places(self, keys_df: DataFrame) -> DataFrame:
        return keys_df


class HistoryTable(BucketedTable):
    """An SCD Type 2 table with separate partitions for each bucket's current and closed rows.

    This lets merges avoid rewriting closed rows and lets the marts avoid reading them.
    """

    def current(self) -> DataFrame:
        """Read the current rows."""
        return self.read(
            [label for label in self.partitions() if label.startswith(_CURRENT_PART)]
        )

    def current_partitions_of(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of `df` per target partition, treating every row as current."""
        return self.partitions_of(df.select(self.key, F.lit(True).alias(CURRENT)))

    def _label(self, bucket_expr: str) -> str:
        return f"concat(if({CURRENT}, '{_CURRENT_PART}', '{_CLOSED_PART}'), '-', {bucket_expr})"

    def _places(self, keys_df: DataFrame) -> DataFrame:
        return keys_df.withColumn(CURRENT, F.explode(F.lit([True, False])))
