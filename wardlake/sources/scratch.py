"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Thread
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardlake.sources.location import Location, TemporaryFolder

OBSERVATION_WAIT_SECONDS = 10

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_INTERMEDIATE_TABLES: ContextVar[list[DataFrame]] = ContextVar("side_tables")


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Make a fresh folder under `spark.checkpoint.dir`; it goes when the application ends.

    Only a local session may leave the setting out. On a cluster a machine's own temporary folder
    would scatter the files over the executors, so that is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    return TemporaryFolder(Location(spark, root), f"wardlake-{purpose}")


def parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec, defaulting to Zstandard for smaller files than Snappy."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and return a DataFrame backed by the written files.

    Unlike caching, this survives executor loss, truncates lineage, allows column pruning
    downstream, and gives the planner accurate size statistics.
    """
    scratch_dir = create_scratch_folder(rows.sparkSession, "step")
    rows.write.parquet(
        str(scratch_dir / "rows"), compression=parquet_codec(rows.sparkSession)
    )
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        str(scratch_dir / "rows")
    )
    _FOLDERS[materialized_df] = scratch_dir
    _INTERMEDIATE_TABLES.get([]).append(materialized_df)
    return materialized_df


def materialize_step(step: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialize `step(*args)`, then release the intermediate tables it created on this thread.

    An operator cannot release tables that its result still depends on. They are safe to delete
    once that result has been materialized or the step has failed.
    """
    intermediate_dfs, result_df = [], None
    token = _INTERMEDIATE_TABLES.set(intermediate_dfs)
    try:
        result_df = materialize(step(*args))
    finally:
        _INTERMEDIATE_TABLES.reset(token)
        release(
            *[df for df in intermediate_dfs if df is not result_df and df in _FOLDERS]
        )
    _INTERMEDIATE_TABLES.get([]).append(result_df)
    return result_df


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and return the result with its aggregate metrics."""
    materialized_df = materialize(rows)
    return materialized_df, compute_metrics(materialized_df, **metric_exprs)


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the result with its row count."""
    materialized_df, metrics = materialize_with_metrics(rows, count=F.count("*"))
    return materialized_df, metrics["count"]


def compute_metrics(rows: DataFrame, **metric_exprs: Column) -> dict:
    """Compute named aggregates over `rows`. On Parquet, only the referenced columns are read."""
    return (
        rows.agg(*[expr.alias(name) for name, expr in metric_exprs.items()])
        .collect()[0]
        .asDict()
    )


def observe_metrics(
    rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return `rows` with observed metrics, and a function to fetch them after the write.

    There must be no shuffle between this call and the write: Spark avoids double-counting retried
    tasks only in a job's final stage. Metrics arrive as a listener event, which Spark may drop
    under load. If they do not arrive before the timeout, they are computed in a separate pass.
    """
    observation = Observation()

    def get_metrics() -> dict:
        metrics = {}
        fetch_thread = Thread(
            target=lambda: metrics.update(observation.get), daemon=True
        )
        fetch_thread.start()
        fetch_thread.join(OBSERVATION_WAIT_SECONDS)
        return metrics or compute_metrics(rows, **metric_exprs)

    aliased_exprs = [expr.alias(name) for name, expr in metric_exprs.items()]
    return rows.observe(observation, *aliased_exprs), get_metrics


def release(*stored: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`. They must not be read afterwards."""
    for df in stored:
        _FOLDERS.pop(df).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a block. It must be deterministic, as lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
