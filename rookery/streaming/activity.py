"""Temporal patterns in the follow event stream: trending accounts, bursts and follow-backs.

These jobs read events in `received_at` order. They count an event only if it is complete and
arrived within `MAX_DELAY_HOURS`, which lets them evict older state without affecting results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from rookery.model import EDGE_KEY
from rookery.operators.history import sessionize_follows, is_complete_event
from rookery.plans.checkpoints import materialize
from rookery.plans.ordering import top_k_per_group
from rookery.sources.files import Files
from rookery.sources.versioned import VersionedTable
from rookery.streaming.job import StreamJob

MAX_DELAY_HOURS = 48
_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * _MICROS_PER_SECOND
_SLOTS_PER_WINDOW = 4


def is_within_max_delay() -> Column:
    delay = unix_micros("received_at") - unix_micros("event_time")
    return delay.between(0, MAX_DELAY_HOURS * _MICROS_PER_HOUR)


def filter_on_time_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Filter a stream to complete, on-time events of the given types and deduplicate them."""
    has_event_type = col("event_type").isin(*event_types)
    valid_events = events.filter(
        has_event_type & is_complete_event() & is_within_max_delay()
    )
    # Spark drops rows that fall exactly on the watermark, so add an hour to the watermark delay.
    watermarked = valid_events.withWatermark(
        "event_time", f"{MAX_DELAY_HOURS + 1} hours"
    )
    return watermarked.dropDuplicates(["event_id", "event_time"])


class TrendingAccounts(StreamJob):
    """Tracks the top `k` accounts by net follower gain in each sliding window.

    Windows are published while still open and updated as events arrive. Events that arrive too
    late, or whose `received_at` precedes their `event_time`, are written to the `untimely` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        k: int = 10,
        window: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(spark, path)
        self._k = k
        self._window = F.window("event_time", window, slide)
        self._gains = VersionedTable(
            spark, f"{path}/gains", ["window_start", "followee"]
        )
        self._trending = VersionedTable(
            spark, f"{path}/trending", ["window_start", "place"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        gains = (
            filter_on_time_events(stream, "follow", "unfollow")
            .groupBy(self._window, "followee")
            .agg(
                expr("count_if(event_type = 'follow') AS n_follows"),
                expr("count_if(event_type = 'unfollow') AS n_unfollows"),
            )
            .selectExpr(
                "window.start AS window_start", "followee", "n_follows", "n_unfollows"
            )
        )
        rejected_events = (
            stream.filter(~is_within_max_delay())
            .withWatermark("received_at", f"{MAX_DELAY_HOURS} hours")
            .dropDuplicates(["event_id", "received_at"])
        )
        return {
            "gains": self.each_batch(gains, self._update),
            "untimely": self.append_to(rejected_events, "untimely"),
        }

    def _update(self, gains: DataFrame, version: int) -> None:
        self._gains.upsert(gains, version)
        min_start = gains.agg(unix_micros(F.min("window_start"))).first()[0]
        is_affected = col("window_start") >= timestamp_micros(
            lit(min_start).cast("long")
        )
        net_gains = self._gains.read(version).selectExpr(
            "*", "n_follows - n_unfollows AS net"
        )
        candidates = net_gains.filter(is_affected & (col("net") > 0))
        top_k = top_k_per_group(
            candidates, ["window_start"], self._k, desc("net"), "followee"
        )
        stale_rows = (
            self._trending.read(version - 1).filter(is_affected)
            if version > 1
            else None
        )
        self._trending.upsert(top_k, version, delete=stale_rows)

    def result(self) -> DataFrame:
        return self._trending.read()


class FollowBursts(StreamJob):
    """Detects sessions in which a user sends at least `min_follows` follows in quick succession.

    State between batches is limited to the follows of sessions that a late event could still extend
    or merge. Open sessions are published too, and retracted if they merge into another session.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_follows: int = 10,
        gap_seconds: int = 300,
    ):
        super().__init__(spark, path)
        self._is_burst = f"n_follows >= {min_follows}"
        self._gap_seconds = gap_seconds
        self._open = VersionedTable(spark, f"{path}/open_sessions", ["event_id"])
        self._bursts = VersionedTable(spark, f"{path}/bursts", ["follower", "first_at"])

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        follows = filter_on_time_events(stream, "follow").drop("event_type")
        return {"follows": self.each_batch(follows, self._update)}

    def _update(self, follows: DataFrame, version: int) -> None:
        stale_keys = None
        if version > 1:
            open_sessions = self._open.read(version - 1)
            follows = follows.unionByName(open_sessions.select(*follows.columns))
            stale_keys = (
                open_sessions.filter(self._is_burst)
                .select(*self._bursts.keys)
                .distinct()
            )
        sessions = materialize(sessionize_follows(follows, self._gap_seconds))
        bursts = (
            sessions.filter(self._is_burst)
            .groupBy("follower", "first_at", "last_at", "n_follows")
            .agg(count_distinct("followee").alias("n_followees"))
        )
        self._bursts.upsert(bursts, version, delete=stale_keys)
        max_received_at = sessions.agg(unix_micros(F.max("received_at"))).scalar()
        cutoff = max_received_at - (
            MAX_DELAY_HOURS * _MICROS_PER_HOUR + self._gap_seconds * _MICROS_PER_SECOND
        )
        self._open.replace(sessions.filter(unix_micros("last_at") >= cutoff), version)

    def result(self) -> DataFrame:
        return self._bursts.read()


class FollowBacks(StreamJob):
    """Appends a row for each pair of a follow and a reciprocal follow within `hours` after it.

    The join key is the user pair plus a time bucket, which spreads a hot pair across many tasks.
    Each micro-batch is processed with a batch join, and only the follows that a late event could
    still match are kept as state.
    """

    _SCHEMA = (
        "event_id bigint, back_event_id bigint, follower bigint, followee bigint,"
        " delay_seconds bigint"
    )

    def __init__(self, spark: SparkSession, path: str, hours: int = 24):
        super().__init__(spark, path)
        self._window = hours * _MICROS_PER_HOUR
        self._files = Files(spark)
        self._recent = VersionedTable(spark, f"{path}/recent_follows", ["event_id"])

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        events = filter_on_time_events(stream.filter("follower != followee"), "follow")
        follows = events.selectExpr(
            "event_id", *EDGE_KEY, "unix_micros(event_time) AS at"
        )
        return {"matches": self.each_batch(follows, self._update)}

    def _update(self, follows: DataFrame, version: int) -> None:
        combined = follows.withColumn("is_new", lit(True))
        if version > 1:
            combined = combined.union(
                self._recent.read(version - 1).withColumn("is_new", lit(False))
            )
        if not self._files.exists(batch_path := f"{self.path}/matches/{version:012d}"):
            staging_path = self._files.draft_of(batch_path)
            self._new_matches(combined).write.parquet(staging_path)
            self._files.publish(staging_path, batch_path)
        max_event_time = combined.agg(F.max("at")).scalar()
        cutoff = max_event_time - (
            (MAX_DELAY_HOURS + 1) * _MICROS_PER_HOUR + self._window
        )
        self._recent.replace(
            combined.filter(col("at") >= cutoff).drop("is_new"), version
        )

    def _new_matches(self, follows: DataFrame) -> DataFrame:
        join_keys = [*EDGE_KEY, "slot"]
        slot = f"(at div {self._window // _SLOTS_PER_WINDOW})"
        exploded_slots = (
            f"explode(sequence({slot}, {slot} + {_SLOTS_PER_WINDOW})) AS slot"
        )
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        forward = follows.selectExpr("*", exploded_slots).repartition(
            num_partitions, *join_keys
        )
        reverse = follows.selectExpr("*", slot).toDF(
            "back_event_id", "followee", "follower", "back_at", "back_is_new", "slot"
        )
        is_new_match = (
            f"back_at - at BETWEEN 1 AND {self._window} AND (is_new OR back_is_new)"
        )
        return (
            forward.join(reverse, join_keys)
            .filter(is_new_match)
            .selectExpr(
                "event_id",
                "back_event_id",
                *EDGE_KEY,
                f"(back_at - at) div {_MICROS_PER_SECOND} AS delay_seconds",
            )
        )

    def result(self) -> DataFrame:
        reader = self.spark.read.schema(self._SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self.path}/matches")
