"""Jobs that compute counts from raw edge files, treating ids as opaque strings."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rookery.model import LEADERBOARD_SIZE
from rookery.operators.structure import graph_counts, top_followed
from rookery.plans.checkpoints import materialize, scratch_scope
from rookery.sources import sinks
from rookery.sources.files import Files
from rookery.sources.readers import read_edges


def count_graph(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write the counts of distinct users and edges, overwriting any existing report.

    Lines with fewer than two tokens are ignored.
    """
    sinks.write_graph_counts(
        graph_counts(read_edges(spark, input_path, "drop")), output_path
    )


def top_followed_to_parquet(
    spark: SparkSession, input_path: str, output_path: str, k: int = LEADERBOARD_SIZE
) -> None:
    """Write the most followed accounts as Parquet.

    No lines are dropped: those without a second token count towards a null followee.
    """
    sinks.write_top_parquet(
        top_followed(read_edges(spark, input_path, "keep"), k), output_path
    )


def top_followed_to_text(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k: int = LEADERBOARD_SIZE,
    quarantine_path: str | None = None,
) -> None:
    """Write the most followed accounts as sorted, tab-separated text.

    Lines with fewer than two tokens are written to `quarantine_path` if it is set. Otherwise they
    fail the job before any output is created.
    """
    Files(spark).require_new(output_path, quarantine_path)
    malformed_policy = "fail" if quarantine_path is None else "drop"
    with scratch_scope():
        top_accounts = materialize(
            top_followed(
                read_edges(spark, input_path, malformed_policy, quarantine_path), k
            )
        )
        sinks.write_top_tsv(top_accounts, output_path)
