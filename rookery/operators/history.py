"""Graph and profile history, derived from the follow event and profile update logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lit,
    struct,
    unix_micros,
)

from rookery.functions.numeric import zero_if_missing
from rookery.functions.utc import utc_day
from rookery.model import EDGE_KEY, TOPICS
from rookery.operators.profiles import deduplicate_profiles
from rookery.operators.structure import distinct_edges
from rookery.plans.ordering import SortedGroups
from rookery.plans.skew import skew_join

EVENT_FIELDS = (
    "event_id",
    "follower",
    "followee",
    "event_type",
    "event_time",
    "received_at",
)


def is_complete_event() -> Column:
    return expr(" AND ".join(f"{field} IS NOT NULL" for field in EVENT_FIELDS))


def select_edge_events(events: DataFrame) -> DataFrame:
    """Select complete follow and unfollow events, with `present` as the edge's resulting state.

    Duplicate events are kept because they do not affect operators that rely on event order.
    """
    edge_events = events.filter(is_complete_event()).filter(
        "event_type IN ('follow', 'unfollow')"
    )
    return edge_events.selectExpr(
        *EDGE_KEY, "event_time", "event_id", "event_type = 'follow' AS present"
    )


def get_latest_edge_events(events: DataFrame) -> DataFrame:
    """Return the latest event for each edge, ordered by `event_time`, then `event_id`."""
    return _get_latest_per_key(
        select_edge_events(events), EDGE_KEY, ["event_time", "event_id"]
    )


def apply_follow_events(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert or delete edges according to their latest event, leaving other edges unchanged."""
    latest = get_latest_edge_events(events)
    unchanged = skew_join(
        edges.select(*EDGE_KEY), latest.select(*EDGE_KEY), EDGE_KEY, "left_anti"
    )
    return unchanged.unionByName(latest.filter("present").select(*EDGE_KEY))


def get_latest_profile_updates(
    updates: DataFrame, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Return the latest update for each user, ordered by `updated_at`, then `update_id`."""
    frequencies = [zero_if_missing(topic).alias(topic) for topic in topics]
    valid_updates = updates.filter("user_id IS NOT NULL").select(
        "user_id", *frequencies, "is_deleted", "updated_at", "update_id"
    )
    return _get_latest_per_key(valid_updates, ["user_id"], ["updated_at", "update_id"])


def apply_profile_updates(
    profiles: DataFrame, updates: DataFrame, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Apply updates as whole-profile upserts or deletes, returning one profile per user."""
    latest = get_latest_profile_updates(updates, topics)
    unchanged = deduplicate_profiles(profiles, topics).join(
        latest, "user_id", "left_anti"
    )
    return unchanged.unionByName(
        latest.filter("NOT is_deleted").select("user_id", *topics)
    )


def follow_periods(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return edge validity intervals as `(follower, followee, period_no, valid_from, valid_to)`.

    `edges` is the snapshot before all events, and its periods have a null `valid_from`. A period
    that is still open has a null `valid_to`. Redundant events have no effect.
    """
    edge_events = select_edge_events(events).distinct()
    initial_edges = distinct_edges(edges)
    event_edges = distinct_edges(edge_events)
    seed_events = initial_edges.join(event_edges, EDGE_KEY, "left_semi").withColumn(
        "present", lit(True)
    )
    timeline = edge_events.unionByName(seed_events, allowMissingColumns=True)

    was_present = "coalesce(before, false)"
    numbered = (
        SortedGroups.of(timeline, EDGE_KEY, "event_time", "event_id")
        .with_previous("before", "present")
        .with_running_sum("period_no", expr(f"int(present AND NOT {was_present})"))
    )
    periods = (
        numbered.rows.filter(f"present != {was_present}")
        .groupBy(*EDGE_KEY, expr("int(period_no) AS period_no"))
        .agg(
            expr("max(if(present, event_time, NULL)) AS valid_from"),
            expr("max(if(present, NULL, event_time)) AS valid_to"),
        )
    )
    unchanged = initial_edges.join(event_edges, EDGE_KEY, "left_anti").withColumn(
        "period_no", lit(1)
    )
    return periods.unionByName(unchanged, allowMissingColumns=True)


def edges_as_of(periods: DataFrame, timestamp: Column) -> DataFrame:
    """Return the edges of `follow_periods` that are active at `timestamp`, with `valid_from`.

    Events at exactly `timestamp` count as already applied.
    """
    started = isnull("valid_from") | (col("valid_from") <= timestamp)
    not_ended = isnull("valid_to") | (col("valid_to") > timestamp)
    return periods.filter(started & not_ended).select(*EDGE_KEY, "valid_from")


def follower_growth_daily(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return `gained`, `lost` and end-of-day `followers` per account and UTC day with an event.

    A follow that is undone on the same day is neither gained nor lost.
    """
    dated_events = select_edge_events(events).withColumn("day", utc_day("event_time"))
    latest_per_day = _get_latest_per_key(
        dated_events, [*EDGE_KEY, "day"], ["event_time", "event_id"]
    )
    initial_edges = distinct_edges(edges)
    initial_with_events = initial_edges.join(
        latest_per_day, EDGE_KEY, "left_semi"
    ).withColumn("stored", lit(True))
    # Both windows have at most one row per day, however many events the edge or account has.
    previous_state = lag("present").over(Window.partitionBy(*EDGE_KEY).orderBy("day"))
    cumulative_net = F.sum(expr("gained - lost")).over(
        Window.partitionBy("followee").orderBy("day")
    )
    daily_changes = (
        latest_per_day.join(initial_with_events, EDGE_KEY, "left")
        .withColumn("before", coalesce(previous_state, "stored", lit(False)))
        .groupBy("followee", "day")
        .agg(
            expr("count_if(present AND NOT before) AS gained"),
            expr("count_if(before AND NOT present) AS lost"),
        )
    )
    initial_counts = initial_edges.groupBy("followee").count()
    followers = coalesce("count", lit(0)) + cumulative_net
    return (
        daily_changes.join(initial_counts, "followee", "left")
        .withColumn("followers", followers)
        .drop("count")
    )


def sessionize_follows(follows: DataFrame, gap_seconds: int) -> DataFrame:
    """Add to each follow the `first_at`, `last_at` and `n_follows` of its follower's session.

    A gap of more than `gap_seconds` starts a new session. Follows are pre-aggregated into time
    buckets of that length, which cannot contain a session boundary. The windows therefore process
    one row per bucket, even when the log is heavily skewed towards one follower.
    """
    gap_micros = gap_seconds * 1_000_000
    event_micros = "unix_micros(event_time)"
    bucketed = follows.withColumn(
        "slot", expr(f"{event_micros} - pmod({event_micros}, {gap_micros})")
    )
    buckets = bucketed.groupBy("follower", "slot").agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        count("*").alias("n"),
    )
    follower_window = Window.partitionBy("follower").orderBy("slot")
    idle_micros = unix_micros("first") - unix_micros(lag("last").over(follower_window))
    numbered = buckets.withColumn("starts", idle_micros > gap_micros).withColumn(
        "session", count_if("starts").over(follower_window)
    )
    session_window = Window.partitionBy("follower", "session")
    sessions = numbered.select(
        "follower",
        "slot",
        F.min("first").over(session_window).alias("first_at"),
        F.max("last").over(session_window).alias("last_at"),
        F.sum("n").over(session_window).alias("n_follows"),
    )
    return skew_join(bucketed, sessions, ["follower", "slot"]).drop("slot")


def _get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_cols, *value_cols)).alias("last")
    )
    return latest.select(*keys, "last.*")
