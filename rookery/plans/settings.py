"""Library config keys and the partition sizing derived from them."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MIN_TASK_ROWS = "spark.rookery.minTaskRows"
MAX_TASK_ROWS = "spark.rookery.maxTaskRows"
HOT_KEY_ROWS = "spark.rookery.hotKeyRows"
MAX_PASS_ROWS = "spark.rookery.maxPassRows"
PACKED_GRAPH_ROWS = "spark.rookery.packedGraphRows"

_DEFAULTS = {
    MIN_TASK_ROWS: 20_000,
    MAX_TASK_ROWS: 4_000_000,
    HOT_KEY_ROWS: 100_000,
    MAX_PASS_ROWS: 250_000_000,
    PACKED_GRAPH_ROWS: 2_000_000,
}
# Each pass rescans the input, so an unbounded number of passes would take quadratic time.
_MAX_PASSES = 8


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a library setting from the session config, falling back to its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def choose_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return a partition count: up to one per core, then more as needed to cap task size."""
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(num_rows / (cores * get_setting(spark, MAX_TASK_ROWS)))
    return max(
        1, min(cores * waves, math.ceil(num_rows / get_setting(spark, MIN_TASK_ROWS)))
    )


def build_pass_filters(spark: SparkSession, num_rows: int, key: str) -> list[str]:
    """Return predicates that split rows into passes by `key` hash, so one is on disk at a time."""
    num_passes = min(
        math.ceil(num_rows / get_setting(spark, MAX_PASS_ROWS)), _MAX_PASSES
    )
    if num_passes <= 1:
        return ["true"]
    return [
        f"pmod(xxhash64({key}, 'pass'), {num_passes}) = {i}" for i in range(num_passes)
    ]
