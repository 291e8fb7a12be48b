import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.records import write_tables
from wardlake.catalog import QUERIES
from wardlake.lake import Lake
from wardlake.operators.joins import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from wardlake.session import start_session
from wardlake.sources.buckets import BUCKETS_SETTING

# Allow a second attempt so tests can inject a task failure and verify the retry.
TASK_ATTEMPTS = 2

# The tests run thousands of tiny stages. These settings reduce per-stage overhead.
SMALL_DATA_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return start_session(
        {
            "spark.master": f"local[*,{TASK_ATTEMPTS}]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            BUCKETS_SETTING: "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            **SMALL_DATA_SETTINGS,
        }
    )


@pytest.fixture(scope="session")
def spread_spark(spark) -> SparkSession:
    """Return a session with non-default settings that runs large-table code paths on small data."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        HOT_KEY_ROWS_SETTING: "5",
        BROADCAST_ROWS_SETTING: "10",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def query_result(request, started_queries):
    """Return the query result for the test's `name` and `tables` parameters."""
    return started_queries[request.node].result()


@pytest.fixture(scope="session", autouse=True)
def started_queries(request) -> Iterator[dict[pytest.Item, Future]]:
    """Precompute each `query_result` in the background, using cores left idle by other tests."""

    def submit_query(item: pytest.Item) -> Future:
        query_name = item.callspec.params["name"]
        dataset = item.callspec.params["tables"]
        session = request.getfixturevalue(
            "spread_spark" if dataset == "awkward" else "spark"
        )
        data_dir = request.getfixturevalue(f"{dataset}_dir")
        return pool.submit(lambda: QUERIES[query_name](session, data_dir).toArrow())

    pool = ThreadPoolExecutor(max_workers=3)
    yield {
        item: submit_query(item)
        for item in filter(_uses_query_result, request.session.items)
    }
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=_uses_query_result)


def _uses_query_result(item: pytest.Item) -> bool:
    return "query_result" in item.fixturenames
