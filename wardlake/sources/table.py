"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a directory that it is reading, and a failed overwrite leaves partial data.
Each write therefore goes to a new directory, then commits a small manifest listing the directories
that make up the table. Readers see either the old version or the new one:

    <table>/data/<write id>/[part=<label>/]*.parquet
    <table>/versions/<number>.json

A table supports one writer at a time. This module never deletes data files.
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import replace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake.operators.compact import apply_with_packed_strings
from wardlake.sources.location import Location
from wardlake.sources.scratch import parquet_codec
from wardlake.sources.versions import TableVersion, VersionLog

_PARTITION_COLUMN = "part"
_UNPARTITIONED = "all"


class SourceProgress(NamedTuple):
    """A table's offset in a source: a streaming batch ID or an upstream table version."""

    source: str
    position: int


class VersionedTable:
    """A versioned Parquet table. Each write returns a DataFrame of only the rows it wrote.

    `partition_by` is a SQL expression that yields a partition label of letters, digits, `-` and
    `_`. Reads and updates can be limited to specific partitions. The expression is stored with the
    first version and is fixed from then on. Rows are rebalanced by label before writing, which
    splits large partitions, and each file is sorted by `sort_by` to enable data skipping.
    """

    def __init__(
        self,
        location: Location,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.location = location
        self._versions = VersionLog(location)
        self._partition_by = partition_by
        self._sort_by = sort_by

    def version(self) -> int:
        """Return the latest version number, or 0 if there is none."""
        return self._latest().number

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() > 0

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally only `partitions`. Later writes do not affect it."""
        snapshot = self._latest()
        if not snapshot.number:
            raise FileNotFoundError(f"no table is stored at {self.location}")
        return self._scan(
            StructType.fromJson(snapshot.schema), snapshot.folders_of(partitions)
        )

    def partitions(self) -> list[str]:
        """Return the labels of the partitions that contain rows."""
        return list(self._latest().folders)

    def partitions_of(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of `df` per target partition label."""
        label = F.expr(self._latest().partition_by or f"'{_UNPARTITIONED}'").cast(
            "string"
        )
        return dict(df.groupBy(label).count().collect())

    def position(self, source: str) -> int:
        """Return the last committed offset for `source`, or -1 if there is none."""
        return self._latest().progress.get(source, -1)

    def has_reached(self, progress: SourceProgress) -> bool:
        """Return whether this source offset, or a later one, has been committed."""
        return self.position(progress.source) >= progress.position

    def create_if_missing(self, schema_ddl: str) -> None:
        """Create an empty table from DDL such as `"id bigint, name string"`, if none exists."""
        if not self.exists():
            schema = StructType.fromDDL(schema_ddl).jsonValue()
            self._versions.commit(TableVersion(1, self._partition_by, schema))

    def overwrite(
        self, df: DataFrame, progress: SourceProgress | None = None
    ) -> DataFrame:
        """Replace the whole table with `df`."""
        return self._add(replace(self._latest(), folders={}), df, progress)

    def append(
        self, df: DataFrame, progress: SourceProgress | None = None
    ) -> DataFrame:
        """Append `df` to the table."""
        return self.replace_partitions((), df, progress)

    def replace_partitions(
        self,
        partitions: Collection[str],
        df: DataFrame,
        progress: SourceProgress | None = None,
    ) -> DataFrame:
        """Atomically drop `partitions` and append `df`, whose rows may belong to any partition."""
        snapshot = self._latest()
        dropped = set(partitions)
        retained = {
            label: dirs
            for label, dirs in snapshot.folders.items()
            if label not in dropped
        }
        if (
            retained
            and StructType.fromJson(snapshot.schema).simpleString()
            != df.schema.simpleString()
        ):
            raise ValueError(
                f"the rows do not have the columns of the table at {self.location}"
            )
        return self._add(replace(snapshot, folders=retained), df, progress)

    def _latest(self) -> TableVersion:
        snapshot = self._versions.latest()
        return (
            snapshot
            if snapshot.number
            else TableVersion(partition_by=self._partition_by)
        )

    def _scan(self, schema: StructType, data_dirs: Iterable[str]) -> DataFrame:
        paths = [str(self.location / data_dir) for data_dir in sorted(data_dirs)]
        return self.location.spark.read.schema(schema).parquet(*paths)

    def _add(
        self, base: TableVersion, df: DataFrame, progress: SourceProgress | None
    ) -> DataFrame:
        new_dirs = self._write(df, base.partition_by)
        data_dirs = dict(base.folders)
        for label, data_dir in new_dirs.items():
            data_dirs[label] = [*data_dirs.get(label, ()), data_dir]
        offsets = base.progress | (
            {progress.source: progress.position} if progress else {}
        )
        schema = df.schema.jsonValue()
        self._versions.commit(
            TableVersion(base.number + 1, base.partition_by, schema, data_dirs, offsets)
        )
        return self._scan(df.schema, new_dirs.values())

    def _write(self, df: DataFrame, partition_by: str | None) -> dict[str, str]:
        data_dir = f"data/{uuid4().hex}"
        target = self.location / data_dir
        codec = parquet_codec(self.location.spark)
        if not partition_by:
            df.write.parquet(str(target), compression=codec)
            return {_UNPARTITIONED: data_dir}
        labeled_df = df.withColumn(
            _PARTITION_COLUMN, F.expr(partition_by).cast("string")
        )
        rebalanced_df = apply_with_packed_strings(
            labeled_df,
            [_PARTITION_COLUMN],
            lambda packed_df: packed_df.hint("rebalance", _PARTITION_COLUMN),
        )
        sorted_df = rebalanced_df.sortWithinPartitions(
            _PARTITION_COLUMN, *self._sort_by
        )
        sorted_df.write.parquet(
            str(target), partitionBy=_PARTITION_COLUMN, compression=codec
        )
        partition_dirs = target.names(f"{_PARTITION_COLUMN}=*")
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{data_dir}/{name}"
            for name in partition_dirs
        }
