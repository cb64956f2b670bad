"""Audience queries over the stored follow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery.operators import audiences, campaigns
from rookery.queries import sql_parts as sql
from rookery.sources.tables import read_table, read_tables

AUDIENCE_TOPIC_MIX_SQL = f"""
WITH {sql.FOLLOWS}, {sql.frequencies()}
SELECT followee AS user_id, topic, count(*) AS audience,
       count(*) FILTER (freq >= 3) AS n_interested,
       avg(coalesce(freq, 0)) AS mean_freq
FROM (SELECT followee, unnest(['games', 'movies', 'music']) AS topic,
             unnest([games, movies, music]) AS freq
      FROM follows LEFT JOIN frequencies ON user_id = follower)
GROUP BY followee, topic
"""


def audience_topic_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean follower post frequency and interested follower count per account and topic."""
    return audiences.audience_topic_mix(
        *read_tables(spark, folder, "follow_edges", "user_topics")
    )


TOPIC_HOMOPHILY_SQL = f"""
WITH {sql.FOLLOWS}, {sql.INTERESTS}, {sql.picks("main", "interests")},
cells AS (
    SELECT coalesce(a.topic, 'none') AS follower_topic, coalesce(b.topic, 'none') AS followee_topic,
           count(*) AS n_edges
    FROM follows LEFT JOIN main_winners a ON a.user_id = follower
    LEFT JOIN main_winners b ON b.user_id = followee GROUP BY ALL)
SELECT *, n_edges / sum(n_edges) OVER (PARTITION BY follower_topic) AS share,
       share * sum(n_edges) OVER () / sum(n_edges) OVER (PARTITION BY followee_topic) AS lift
FROM cells
"""


def topic_homophily(spark: SparkSession, folder: str) -> DataFrame:
    """Measure whether users follow accounts with the same main topic more often than by chance."""
    return audiences.topic_homophily(
        *read_tables(spark, folder, "follow_edges", "user_topics")
    )


AUDIENCE_OVERLAP_SQL = """
WITH leaders AS (
    SELECT followee, list(DISTINCT follower) AS audience FROM follow_edges
    GROUP BY followee ORDER BY count(*) DESC, followee LIMIT 100)
SELECT a.followee AS user_a, b.followee AS user_b,
       len(list_intersect(a.audience, b.audience)) AS n_shared,
       n_shared / (len(a.audience) + len(b.audience) - n_shared) AS jaccard
FROM leaders a JOIN leaders b ON a.followee < b.followee
"""


def audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pairwise audience overlap of the 100 most followed accounts."""
    return audiences.audience_overlap(read_table(spark, folder, "follow_edges"))


def campaign_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily select 50 accounts per topic to maximize coverage of interested followers."""
    return campaigns.campaign_accounts(
        *read_tables(spark, folder, "follow_edges", "user_topics")
    )
