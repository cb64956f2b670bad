"""Weekly topic interests computed from the post stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from rookery.functions.utc import utc_week_start
from rookery.model import INTEREST_THRESHOLD, TOPICS
from rookery.operators.profiles import (
    to_profile_frequency,
    topic_count_aggregates,
    topic_posts,
)
from rookery.sources.versioned import VersionedTable
from rookery.streaming.job import StreamJob


class WeeklyInterests(StreamJob):
    """Maintains a `(user_id, week_start, topic, n_posts, freq)` row per user, week and interest.

    Each post is counted once however late it arrives, so post IDs are kept in the state store
    without expiry. An interest is deleted if later posts push its frequency below the threshold.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: float = INTEREST_THRESHOLD,
        topics: Sequence[str] = TOPICS,
    ):
        super().__init__(spark, path)
        self._threshold = threshold
        self._topics = list(topics)
        keys = ["user_id", "week_start", "topic"]
        self._interests = VersionedTable(spark, f"{path}/interests", keys)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        week_start = utc_week_start("posted_at").alias("week_start")
        by_week = topic_posts(stream, self._topics).groupBy("user_id", week_start)
        return {
            "posts": self.each_batch(
                by_week.agg(*topic_count_aggregates(self._topics)), self._update
            )
        }

    def _update(self, weekly_counts: DataFrame, version: int) -> None:
        counts = weekly_counts.unpivot(
            ["user_id", "week_start", "total"], self._topics, "topic", "n_posts"
        )
        frequencies = (
            counts.filter("n_posts > 0")
            .withColumn("freq", to_profile_frequency("n_posts"))
            .drop("total")
        )
        is_interest = col("freq") >= self._threshold
        below_threshold = frequencies.filter(~is_interest)
        self._interests.upsert(
            frequencies.filter(is_interest), version, delete=below_threshold
        )

    def result(self) -> DataFrame:
        return self._interests.read()
