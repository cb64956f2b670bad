"""Fixtures for a local Spark session and the built-in queries' results on each test dataset."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.support import datasets
from tests.support.frames import Result


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("rookery tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.default.parallelism", "3")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tiny_tasks(spark) -> SparkSession:
    """Return a session that splits even tiny inputs across tasks and treats small keys as hot."""
    return datasets.session_with_settings(spark, datasets.TINY_TASK_SETTINGS)


@pytest.fixture(scope="session")
def all_datasets(tmp_path_factory) -> dict[str, datasets.Dataset | None]:
    return {
        name: factory(tmp_path_factory.mktemp(name))
        for name, factory in datasets.DATASET_FACTORIES.items()
    }


@pytest.fixture(params=datasets.DATASET_FACTORIES)
def dataset(request, all_datasets) -> datasets.Dataset:
    return all_datasets[request.param] or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session")
def query_runs(request, spark, all_datasets):
    """Run the queries of all selected tests concurrently, since each uses about one core."""

    def run_query(query, data: datasets.Dataset) -> Result:
        return Result.of(
            query(datasets.session_with_settings(spark, data.settings), data.folder)
        )

    cases = dict.fromkeys(
        (item.callspec.params["query"], item.callspec.params["dataset"])
        for item in request.session.items
        if "result" in item.fixturenames
        and all_datasets[item.callspec.params["dataset"]]
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            (q, name): pool.submit(run_query, q, all_datasets[name])
            for q, name in cases
        }


@pytest.fixture
def result(query_runs, query, dataset) -> Result:
    """Return the result of running the test's `query` on `dataset`."""
    return query_runs[query, dataset.name].result()
