"""Incremental ingestion of edge files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rookery.sources.archive import restore_text_files
from rookery.sources.readers import (
    select_invalid_lines,
    select_valid_edges,
    parse_typed_edge_lines,
    read_lines,
)
from rookery.sources.tables import SCHEMAS
from rookery.streaming.job import StreamJob


class EdgeIngest(StreamJob):
    """Appends deduplicated edges from a `read_lines` stream to a table and quarantines bad lines.

    Seen edges are kept in Spark's state store without expiry, so the cost of a batch is
    proportional to its own size and duplicates are dropped even if they arrive months later.
    """

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        parsed = parse_typed_edge_lines(stream)
        return {
            "edges": self.append_to(
                select_valid_edges(parsed).dropDuplicates(), "edges"
            ),
            "quarantine": self.append_to(select_invalid_lines(parsed), "quarantine"),
        }

    def result(self) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["follow_edges"]).parquet(
            f"{self.path}/edges"
        )

    def deliver(self, load_df: DataFrame, path: str) -> None:
        restore_text_files(load_df, path)

    def read_inbox(self, log_df: DataFrame, path_glob: str) -> DataFrame:
        return read_lines(self.spark, path_glob, streaming=True)
