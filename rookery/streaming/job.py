"""Base class for streaming jobs: startup, checkpoint recovery and replay of a stored log."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rookery.plans.checkpoints import new_scratch_path, scratch_scope
from rookery.plans.settings import choose_num_partitions
from rookery.sources.archive import split_into_loads

# Defaults for settings the session does not define. RocksDB keeps large state off-heap. No job
# waits for the watermark to emit output, so no-data micro-batches would only add overhead.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its outputs and checkpoints under a single `path`.

    A new instance with the same path and source resumes from those checkpoints.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has published so far."""

    def start(
        self, stream: DataFrame, state_partitions: int | None = None, **trigger
    ) -> list[StreamingQuery]:
        """Start the job's queries, passing extra keyword arguments to `DataStreamWriter.trigger`.

        `state_partitions` is fixed on the first start and defaults to the shuffle partition count.
        """
        conf = self.spark.conf
        settings = {
            name: conf.get(name, default) for name, default in _STREAM_DEFAULTS.items()
        }
        if state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writers = self.writers(stream)
        queries = []
        with _override_settings(self.spark, settings), ExitStack() as on_failure:
            for name, writer in writers.items():
                writer = writer.trigger(**trigger) if trigger else writer
                queries.append(
                    writer.start(checkpointLocation=f"{self.path}/checkpoints/{name}")
                )
                on_failure.callback(queries[-1].stop)
            on_failure.pop_all()
        return queries

    def catch_up(self, stream: DataFrame, state_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        queries = self.start(stream, state_partitions, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def replay(
        self, log_df: DataFrame, arrival_col: Column, loads: int = 3
    ) -> DataFrame:
        """Backfill from a stored log, restarting the job for each load, and return the result."""
        input_dir = f"{self.path}/inbox"
        state_partitions = choose_num_partitions(self.spark, log_df.count())
        for i, load_df in enumerate(split_into_loads(log_df, arrival_col, loads)):
            self.deliver(load_df, f"{input_dir}/{i:05d}")
            self.catch_up(self.read_inbox(log_df, f"{input_dir}/*"), state_partitions)
        self.release()
        return self.result()

    def release(self) -> None:
        """Release data cached between batches. The job can still be restarted afterwards."""

    def deliver(self, load_df: DataFrame, path: str) -> None:
        load_df.write.parquet(path)

    def read_inbox(self, log_df: DataFrame, path_glob: str) -> DataFrame:
        return self.spark.readStream.schema(log_df.schema).parquet(path_glob)

    def append_to(self, stream: DataFrame, name: str) -> DataStreamWriter:
        """Return a writer that appends exactly once to a Parquet table under the job's path."""
        return stream.writeStream.format("parquet").option(
            "path", f"{self.path}/{name}"
        )

    def each_batch(
        self, stream: DataFrame, update_fn: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Return a writer that calls `update_fn(df, version)` on each batch's new or changed rows.

        Versions start at 1, and an interrupted batch is retried with the same version. An update
        that reads `VersionedTable`s at `version - 1` and writes them at `version` is therefore
        idempotent.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                # Materialize the batch so stateful operators run once, however often it is read.
                scratch_path = new_scratch_path(self.spark, "batch")
                batch_df.write.parquet(scratch_path)
                df = self.spark.read.schema(batch_df.schema.toDDL()).parquet(
                    scratch_path
                )
                update_fn(df, batch_id + 1)

        return stream.writeStream.outputMode("update").foreachBatch(process_batch)


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings while a streaming query clones the session at start."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
