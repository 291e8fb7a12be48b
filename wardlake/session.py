"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming and iterative jobs run the same plans repeatedly. These settings avoid recompiling
    # the plans and capturing the Python call site of every column expression.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark regenerates the plan description after each stage, even if it is never viewed.
    "spark.sql.ui.explainMode": "simple",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with `settings` overriding the defaults; `spark-submit` sets the rest."""
    builder = SparkSession.builder.appName("wardlake")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use otherwise idle cores.

    Results are returned in input order. If an action fails, the others finish before it raises.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
