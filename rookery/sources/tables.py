"""Schemas and readers for the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_FREQUENCIES_DDL = "games double, movies double, music double"
_LINES_DDL = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "follow_edges": "follower bigint, followee bigint",
    "user_topics": f"user_id bigint, {_FREQUENCIES_DDL}",
    "edge_lines": _LINES_DDL,
    "topic_lines": _LINES_DDL,
    "follow_events": (
        "event_id bigint, follower bigint, followee bigint, event_type string,"
        " event_time timestamp_ltz, received_at timestamp_ltz"
    ),
    "topic_updates": (
        f"update_id bigint, user_id bigint, {_FREQUENCIES_DDL}, is_deleted boolean,"
        " updated_at timestamp_ltz"
    ),
    "posts": "post_id bigint, user_id bigint, topic string, posted_at timestamp_ltz",
    "account_reviews": "user_id bigint, is_spam boolean, reviewed_at timestamp_ltz",
    "watch_lists": "list_name string, user_id bigint",
    "community_runs": "user_id bigint, run_name string, community_id bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
