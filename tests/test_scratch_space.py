"""Iterative operators limit disk usage, and multi-pass execution does not change results."""

from pathlib import Path
from time import sleep
from urllib.parse import urlparse

import pytest
from pyspark import SparkFiles
from rookery.plans.checkpoints import IterationState, get_scratch_root
from rookery.plans.settings import MAX_PASS_ROWS
from tests.support.datasets import session_with_settings
from tests.support.frames import frame

EDGES = [(user, (user * step + 1) % 40) for user in range(40) for step in (2, 3, 11)]


def make_multi_pass_edges(spark, max_pass_rows: int):
    return frame(
        session_with_settings(spark, {MAX_PASS_ROWS: str(max_pass_rows)}),
        "follow_edges",
        EDGES,
    )


def checkpoints(spark) -> set[Path]:
    return set(Path(urlparse(get_scratch_root(spark)).path).glob("rdd-*"))


@pytest.fixture
def edges(spark):
    return frame(spark, "follow_edges", EDGES)


def test_each_iteration_cleans_up_shuffle_files(spark):
    local_dir = Path(SparkFiles.getRootDirectory()).parent.parent
    initial_files = set(local_dir.glob("blockmgr-*/*/shuffle_*.data"))
    state = IterationState(spark, 2)
    for _ in range(5):
        state.advance(spark.range(100).groupBy("id").count().repartition("count"))
    for _ in range(50):
        if not (
            remaining_files := set(local_dir.glob("blockmgr-*/*/shuffle_*.data"))
            - initial_files
        ):
            break
        sleep(0.1)
    assert not remaining_files and state.frame.count() == 100
