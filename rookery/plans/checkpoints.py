"""Lineage truncation in the shared checkpoint directory, so that results survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rookery.plans.sessions import (
    fixed_partition_settings,
    rebind_to_session,
    planned_with,
)
from rookery.sources.files import Files

# Spark estimates the size of a join as the product of its inputs, and checkpoints inherit that
# estimate. In a loop its digit count multiplies every iteration, until planning takes longer than
# execution. Above this limit the state is cached, which replaces the estimate with its actual size.
_MAX_SIZE_ESTIMATE_DIGITS = 5000
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MATERIALIZE_SETTINGS = {
    **_SHUFFLE_CLEANUP_SETTINGS,
    # Each Arrow batch is held off-heap by both the executor and its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "15m",
}

_scratch_scope: ContextVar[set[_ScratchDir] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out, and then gets a temporary folder that goes
    when Python ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not current_dir.startswith(
            Files(spark).qualified(configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="rookery-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


class _ScratchDir:
    """A directory allocated or written by this run. No other directories are ever deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self._context = spark.sparkContext
        self.path = path
        if (scope := _scratch_scope.get()) is not None:
            scope.add(self)

    def remove(self) -> None:
        hadoop_path = getattr(self._context._jvm, "org.apache.hadoop.fs.Path")(
            self.path
        )
        hadoop_path.getFileSystem(self._context._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return _ScratchDir(
        spark, f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    ).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the checkpoints and scratch tables created inside the `with` block on exit.

    Write results out inside the block: DataFrames computed in it cannot be read afterwards.
    """
    scratch_dirs: set[_ScratchDir] = set()
    token = _scratch_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared checkpoint directory and read it back.

    Its shuffle files are cleaned up immediately, since they are no longer needed.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    with planned_with(df, _MATERIALIZE_SETTINGS) as configured_df:
        configured_df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class IterationState:
    """The state DataFrame that an iterative algorithm rewrites on every iteration.

    Each iteration writes a reliable checkpoint that preserves partitioning. It replaces the
    previous checkpoint, so a long run stores at most two copies, unless `keep_rounds` is set. An
    iteration's shuffle files are cleaned up as soon as its checkpoint is written.
    """

    frame: DataFrame

    def __init__(
        self, spark: SparkSession, n_partitions: int, keep_rounds: bool = False
    ):
        get_scratch_root(spark)
        self.partitions = n_partitions
        self.rounds = 0
        self._spark = spark
        self._keep_rounds = keep_rounds
        self._checkpoints: list[_ScratchDir] = []

    def advance(self, df: DataFrame, *metrics: Column) -> dict[str, Any]:
        """Checkpoint `df` as the new state and return the named `metrics`, observed in the same pass."""
        observation = Observation()
        with planned_with(
            df, fixed_partition_settings(self.partitions) | _SHUFFLE_CLEANUP_SETTINGS
        ) as configured_df:
            checkpointed_df = (
                configured_df.observe(observation, *metrics)
                if metrics
                else configured_df
            ).checkpoint()
            observed = observation.get if metrics else {}
            checkpoint_dir, estimate_digits = _inspect_checkpoint(checkpointed_df)
            if estimate_digits > _MAX_SIZE_ESTIMATE_DIGITS:
                checkpointed_df = _reset_size_estimate(checkpointed_df)
                checkpoint_dir.remove()
                checkpoint_dir, _ = _inspect_checkpoint(checkpointed_df)
        if not self._keep_rounds:
            self.discard()
        self._checkpoints.append(checkpoint_dir)
        self.frame = rebind_to_session(checkpointed_df, self._spark)
        self.rounds += 1
        return observed

    def discard(self) -> None:
        """Delete all checkpoints written so far. Call only once nothing will read them again."""
        while self._checkpoints:
            self._checkpoints.pop().remove()


def _reset_size_estimate(checkpointed_df: DataFrame) -> DataFrame:
    try:
        return checkpointed_df.persist().selectExpr("*").checkpoint()
    finally:
        checkpointed_df.unpersist()


def _inspect_checkpoint(checkpointed_df: DataFrame) -> tuple[_ScratchDir, int]:
    """Return a new checkpoint's directory and the base-10 exponent of its size estimate.

    The exponent is 0 unless the estimate is huge. PySpark exposes neither value, so both are read
    from the JVM logical plan.
    """
    plan = checkpointed_df._jdf.queryExecution().logical()
    checkpoint_dir = _ScratchDir(
        checkpointed_df.sparkSession, plan.rdd().getCheckpointFile().get()
    )
    exponent_match = re.search(r"E\+(\d+)", plan.stats().simpleString())
    return checkpoint_dir, int(exponent_match[1]) if exponent_match else 0
