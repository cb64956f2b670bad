"""Queries that apply the follow event and profile update change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from rookery.jobs import purging, refreshing
from rookery.jobs.merging import EdgeTable, ProfileTable
from rookery.operators import history, timelines
from rookery.operators.ranking import pagerank
from rookery.operators.recommendation import recommend
from rookery.plans.checkpoints import materialize, scratch_scope
from rookery.plans.graph import open_graph
from rookery.queries import sql_parts as sql
from rookery.sources.archive import split_into_loads
from rookery.sources.outputs import output_path
from rookery.sources.tables import read_table, read_tables

NUM_LOADS = 2
AS_OF_TIMESTAMP = "2025-09-12 19:32:00"
# Tables to purge, mapped to their user id columns.
PURGED_TABLES = {
    "follow_edges": "follower, followee",
    "follow_events": "follower, followee",
    "user_topics": "user_id",
    "topic_updates": "user_id",
    "posts": "user_id",
    "watch_lists": "user_id",
}

MERGE_FOLLOW_EVENTS_SQL = f"WITH {sql.MERGED_EDGES} SELECT * FROM merged_edges"


def merge_follow_events(spark: SparkSession, folder: str) -> DataFrame:
    """Merge follow events into the edge table in batches, by arrival time, and return the table."""
    edges, events = read_tables(spark, folder, "follow_edges", "follow_events")
    table = EdgeTable(spark, output_path(spark, "edges"))
    table.create(edges)
    for batch in split_into_loads(events, unix_micros("received_at"), NUM_LOADS):
        table.merge(batch)
    return table.edges()


UPSERT_PROFILES_SQL = f"""
WITH {sql.frequencies()}, {sql.MERGED_PROFILES} SELECT * FROM merged_profiles
"""


def upsert_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all upserts and deletes to the profile table in batches and return the table."""
    profiles, updates = read_tables(spark, folder, "user_topics", "topic_updates")
    table = ProfileTable(spark, output_path(spark, "profiles"))
    table.create(profiles)
    for batch in split_into_loads(updates, col("update_id"), NUM_LOADS):
        table.merge(batch)
    return table.profiles()


FOLLOW_PERIODS_SQL = f"""
WITH {sql.EVENTS},
timeline AS (
    SELECT follower, followee, event_time, event_id, present FROM events
    UNION ALL SELECT DISTINCT follower, followee, NULL, NULL, true FROM follow_edges),
turns AS (
    FROM timeline QUALIFY present <> lag(present, 1, false) OVER (
        PARTITION BY follower, followee ORDER BY event_time NULLS FIRST, event_id))
SELECT follower, followee, ((row_number() OVER pair + 1) // 2)::INT AS period_no,
       event_time AS valid_from, lead(event_time) OVER pair AS valid_to
FROM turns
WINDOW pair AS (PARTITION BY follower, followee ORDER BY event_time NULLS FIRST, event_id)
QUALIFY present
"""


def follow_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the history table (SCD type 2) of each follow's validity periods."""
    path = output_path(spark, "follow-periods")
    inputs = read_tables(spark, folder, "follow_edges", "follow_events")
    history.follow_periods(*inputs).write.parquet(path)
    return spark.read.parquet(path)


EDGES_AS_OF_SQL = f"""
SELECT follower, followee, valid_from FROM ({FOLLOW_PERIODS_SQL})
WHERE coalesce(valid_from <= '{AS_OF_TIMESTAMP}', true)
  AND coalesce(valid_to > '{AS_OF_TIMESTAMP}', true)
"""


def edges_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of the follow graph at `AS_OF_TIMESTAMP` (UTC) from the history table."""
    as_of = lit(f"{AS_OF_TIMESTAMP}Z").cast("timestamp_ltz")
    return history.edges_as_of(follow_periods(spark, folder), as_of)


HOME_TIMELINES_SQL = f"""
WITH written AS (
    SELECT DISTINCT post_id, user_id AS author, make_timestamp(epoch_us(posted_at)) AS posted_at
    FROM posts)
SELECT follower AS user_id,
       (row_number() OVER (PARTITION BY follower ORDER BY posted_at DESC, post_id DESC))::INT
           AS place,
       post_id, author, posted_at
FROM ({FOLLOW_PERIODS_SQL}) JOIN written ON author = followee
WHERE follower <> followee
  AND coalesce(valid_from <= posted_at, true) AND coalesce(valid_to > posted_at, true)
QUALIFY place <= 10
"""


def home_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's ten latest posts from accounts they followed at the time of posting."""
    edges, events, posts = read_tables(
        spark, folder, "follow_edges", "follow_events", "posts"
    )
    return timelines.home_timelines(history.follow_periods(edges, events), posts)


PURGE_SPAM_ACCOUNTS_JOB_SQL = " UNION ALL ".join(f"""(
WITH banned AS (SELECT coalesce(list(user_id), []) AS banned FROM account_reviews WHERE is_spam),
marked AS (SELECT [{id_columns}] AS ids, list_has_any([{id_columns}], (FROM banned)) AS goes FROM {table}),
named AS (
    SELECT list_contains((FROM banned), id) AS is_banned, bool_and(goes) AS is_gone
    FROM (SELECT unnest(ids) AS id, goes FROM marked) WHERE id IS NOT NULL GROUP BY id)
SELECT '{table}' AS table_name, count(*) FILTER (NOT goes) AS n_kept,
       count(*) FILTER (goes) AS n_removed,
       (SELECT count(*) FROM named WHERE is_banned) AS n_banned,
       (SELECT count(*) FROM named WHERE is_gone AND NOT is_banned) AS n_orphaned
FROM marked)""" for table, id_columns in PURGED_TABLES.items())


def purge_spam_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite each table without confirmed spam accounts and return per-table removal counts."""
    tables = {name: read_table(spark, folder, name) for name in PURGED_TABLES}
    reviews = read_table(spark, folder, "account_reviews")
    return purging.purge_spam_accounts(reviews, tables, output_path(spark, "purged"))


FOLLOWER_GROWTH_DAILY_SQL = f"""
WITH {sql.EVENTS},
stored AS (SELECT DISTINCT follower, followee, true AS was_stored FROM follow_edges),
day_ends AS (
    SELECT *, event_time::DATE AS day FROM events QUALIFY row_number() OVER (
        PARTITION BY follower, followee, day ORDER BY event_time DESC, event_id DESC) = 1),
steps AS (
    SELECT followee, day, present::INT - coalesce(
        lag(present) OVER (PARTITION BY follower, followee ORDER BY day), was_stored, false
    )::INT AS step
    FROM day_ends LEFT JOIN stored USING (follower, followee)),
days AS (
    SELECT followee, day, count(*) FILTER (step = 1) AS gained, count(*) FILTER (step = -1) AS lost
    FROM steps GROUP BY ALL)
SELECT days.*, (coalesce(n, 0) + sum(gained - lost) OVER account)::BIGINT AS followers
FROM days LEFT JOIN (SELECT followee, count(*) AS n FROM stored GROUP BY ALL) USING (followee)
WINDOW account AS (PARTITION BY followee ORDER BY day)
"""


def follower_growth_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's daily follower count, gains and losses."""
    inputs = read_tables(spark, folder, "follow_edges", "follow_events")
    return history.follower_growth_daily(*inputs)


REFRESH_RANKS_SQL = f"""
WITH {sql.RANKS}, {sql.MERGED_EDGES},
new_edges AS MATERIALIZED (
    FROM follow_edges ANTI JOIN last_events USING (follower, followee)
    UNION ALL SELECT follower, followee FROM last_events WHERE present),
{sql.users("new_users", "new_edges")}, {sql.ranks("new_ranks", "new_edges", "new_users")}
SELECT user_id, ranks.rank AS old_rank, new_ranks.rank AS new_rank
FROM ranks FULL JOIN new_ranks USING (user_id)
"""


def refresh_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's published PageRank before and after applying the follow events."""
    edges, events = read_tables(spark, folder, "follow_edges", "follow_events")
    published = refreshing.open_published_table(spark, output_path(spark, "ranks"))
    with scratch_scope():
        published.replace(pagerank(edges))
        new_edges = materialize(history.apply_follow_events(edges, events))
        return refreshing.refresh_ranks(published, pagerank(new_edges))


REFRESH_RECOMMENDATIONS_SQL = f"""
WITH {sql.PICKS}, {sql.MERGED_PROFILES}, {sql.interests("new_interests", "merged_profiles")},
{sql.candidates("new_candidates", "new_interests")}, {sql.picks("new_picks", "new_candidates")}
SELECT user_id, a.recommended_user AS old_user, a.post_frequency AS old_frequency,
       b.recommended_user AS new_user, b.post_frequency AS new_frequency
FROM picks a JOIN new_picks b USING (user_id)
WHERE old_user <> new_user OR old_frequency <> new_frequency
"""


def refresh_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return old and new values of the published recommendations changed by profile updates."""
    edges, profiles, updates = read_tables(
        spark, folder, "follow_edges", "user_topics", "topic_updates"
    )
    published = refreshing.open_published_table(
        spark, output_path(spark, "recommendations")
    )
    with scratch_scope(), open_graph(edges) as graph:
        updated_profiles = history.apply_profile_updates(profiles, updates)
        old_recommendations, new_recommendations = graph.side_by_side(
            lambda: recommend(graph, profiles),
            lambda: recommend(graph, updated_profiles),
        )
        published.replace(old_recommendations)
        return refreshing.refresh_recommendations(published, new_recommendations)
