"""PageRank and other influence queries on the stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery.operators import influence, ranking, settling
from rookery.operators.profiles import profile_interests
from rookery.queries import sql_parts as sql
from rookery.sources.outputs import output_path
from rookery.sources.sinks import write_report
from rookery.sources.tables import read_table, read_tables

UNIFORM_RANKS_SQL = (
    f"WITH {sql.USERS} SELECT user_id, 1 / count(*) OVER () AS rank FROM users"
)


def uniform_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the uniform ranks used to initialize PageRank."""
    return ranking.uniform_ranks(read_table(spark, folder, "follow_edges"))


RECEIVED_RANK_SQL = f"""
WITH {sql.DEGREES}
SELECT followee AS user_id, sum(1 / out_degree) / (SELECT count(*) FROM degrees) AS received
FROM follow_edges JOIN degrees ON follower = degrees.user_id GROUP BY followee
"""


def received_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the rank each account receives from its followers, given uniform initial ranks."""
    edges = read_table(spark, folder, "follow_edges")
    return ranking.received_rank(edges, ranking.uniform_ranks(edges))


DANGLING_MASS_SQL = f"""
WITH {sql.DEGREES} SELECT coalesce(avg((out_degree = 0)::INT), 0) AS mass FROM degrees
"""


def dangling_mass(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of the initial rank held by users with no outgoing edges."""
    edges = read_table(spark, folder, "follow_edges")
    return ranking.dangling_mass(edges, ranking.uniform_ranks(edges))


PAGERANK_SQL = f"WITH {sql.RANKS} SELECT * FROM ranks"


def pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's PageRank after ten iterations."""
    return ranking.pagerank(read_table(spark, folder, "follow_edges"))


PAGERANK_TRACE_SQL = f"""
WITH {sql.RANKS},
history AS ({" UNION ALL ".join(f"SELECT {i} AS round_no, * FROM ranks_{i}" for i in range(11))})
SELECT round_no, sum(if(n IS NULL, rank, 0)) AS dangling_mass, max(rank) AS max_rank,
       sum(rank) AS total_rank, sum(abs(change)) AS total_change
FROM (SELECT *, rank - lag(rank) OVER (PARTITION BY user_id ORDER BY round_no) AS change
      FROM history)
LEFT JOIN ranks_out USING (user_id) GROUP BY round_no
"""


def pagerank_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Return PageRank convergence metrics for each iteration."""
    return ranking.pagerank_trace(read_table(spark, folder, "follow_edges"))


def pagerank_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Return PageRank converged to within 0.1%, and report the iteration count and final delta."""
    result = settling.pagerank_converged(read_table(spark, folder, "follow_edges"))
    report = {"rounds": result.rounds, "last_change": result.last_change}
    write_report(spark, report, output_path(spark, "pagerank-convergence"))
    return result.ranks


REPEATED_EDGE_RANK_IMPACT_SQL = f"""
WITH {sql.RANKS}, {sql.FOLLOWS}, {sql.ranks("clean", "follows")}
SELECT user_id, ranks.rank AS raw_rank, clean.rank AS clean_rank, raw_rank / clean_rank AS inflation
FROM ranks JOIN clean USING (user_id)
"""


def repeated_edge_rank_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much duplicate edges and self-loops distort each user's PageRank."""
    return ranking.repeated_edge_rank_impact(read_table(spark, folder, "follow_edges"))


_SEED_WEIGHTS_CTE = """weights AS MATERIALIZED (
    SELECT label, user_id, coalesce(w, 0) AS w
    FROM (SELECT unnest((SELECT list(DISTINCT label) FROM seeds)) AS label, user_id FROM users)
    LEFT JOIN (SELECT *, 1 / count(*) OVER (PARTITION BY label) AS w FROM seeds)
    USING (label, user_id))"""

TOPIC_PAGERANK_SQL = f"""
WITH {sql.INTERESTS}, seeds AS (SELECT topic AS label, user_id FROM interests),
{_SEED_WEIGHTS_CTE}, {sql.seeded_ranks("ranks", "weights")}
SELECT user_id, label AS topic, rank FROM ranks_10
"""


def topic_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute topic-sensitive PageRank, seeded with the users interested in each topic."""
    return ranking.topic_pagerank(
        *read_tables(spark, folder, "follow_edges", "user_topics")
    )


PERSONALIZED_PAGERANK_SQL = f"""
WITH {sql.USERS},
seeds AS (
    SELECT DISTINCT list_name AS label, user_id FROM watch_lists SEMI JOIN users USING (user_id)),
{_SEED_WEIGHTS_CTE}, {sql.seeded_ranks("ranks", "weights")}
SELECT label AS list_name, user_id, rank FROM ranks_10 WHERE rank > 0
"""


def personalized_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute personalized PageRank, using each watch list as a seed set."""
    return ranking.personalized_pagerank(
        *read_tables(spark, folder, "follow_edges", "watch_lists")
    )


_HITS_ITERATION_TEMPLATE = """authorities_{next} AS MATERIALIZED (
    SELECT followee AS user_id, sum(hub) / sum(sum(hub)) OVER () AS authority
    FROM follow_edges JOIN hubs_{last} h ON h.user_id = follower GROUP BY followee),
hubs_{next} AS MATERIALIZED (
    SELECT follower AS user_id, sum(authority) / sum(sum(authority)) OVER () AS hub
    FROM follow_edges JOIN authorities_{next} a ON a.user_id = followee GROUP BY follower)"""

HUBS_AND_AUTHORITIES_SQL = f"""
WITH {sql.USERS}, hubs_0 AS (SELECT user_id, 1::DOUBLE AS hub FROM users),
{", ".join(_HITS_ITERATION_TEMPLATE.format(last=i, next=i + 1) for i in range(10))}
SELECT user_id, coalesce(hub, 0) AS hub, coalesce(authority, 0) AS authority
FROM users LEFT JOIN hubs_10 USING (user_id) LEFT JOIN authorities_10 USING (user_id)
"""


def hubs_and_authorities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's HITS hub and authority scores."""
    return ranking.hubs_and_authorities(read_table(spark, folder, "follow_edges"))


TOP_INFLUENCERS_SQL = f"""
WITH {sql.RANKS}, {sql.DEGREES}
SELECT (row_number() OVER (ORDER BY {sql.round_to_nine_digits("rank")} DESC, user_id))::INT AS place,
       user_id, rank, in_degree AS follower_count,
       rank() OVER (ORDER BY in_degree DESC) AS follower_place
FROM ranks JOIN degrees USING (user_id) QUALIFY place <= 100
"""


def top_influencers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 users by PageRank, with their position by follower count."""
    edges = read_table(spark, folder, "follow_edges")
    return influence.top_influencers(edges, ranking.pagerank(edges))


TOPIC_LEADERS_SQL = f"""
WITH {sql.INTERESTS}, {sql.ranks()}
SELECT topic, (row_number() OVER leaders)::INT AS place, user_id, rank, freq
FROM interests JOIN ranks USING (user_id)
WINDOW leaders AS (PARTITION BY topic ORDER BY {sql.round_to_nine_digits("rank")} DESC, user_id)
QUALIFY place <= 100
"""


def topic_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 users by PageRank among those interested in each topic."""
    edges, profiles = read_tables(spark, folder, "follow_edges", "user_topics")
    return influence.topic_leaders(ranking.pagerank(edges), profile_interests(profiles))


INFLUENCE_CONCENTRATION_SQL = f"""
WITH {sql.RANKS}, {sql.DEGREES},
measured AS (
    SELECT 'rank' AS measure, rank AS value FROM ranks
    UNION ALL SELECT 'followers', in_degree FROM degrees),
placed AS (
    SELECT *, value / sum(value) OVER (PARTITION BY measure) AS part,
           ceil(100 * row_number() OVER (PARTITION BY measure ORDER BY value DESC)
                / count(*) OVER (PARTITION BY measure))::INT AS percentile
    FROM measured)
SELECT measure, percentile, count(*) AS n_users, min(value) AS min_value, sum(part) AS share,
       sum(sum(part)) OVER (PARTITION BY measure ORDER BY percentile) AS cumulative_share
FROM placed GROUP BY measure, percentile
"""


def influence_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of total PageRank and followers held by each percentile of users."""
    edges = read_table(spark, folder, "follow_edges")
    return influence.influence_concentration(edges, ranking.pagerank(edges))


RANK_CONTRIBUTORS_SQL = f"""
WITH {sql.RANKS},
contributions AS (
    SELECT followee, follower, 0.85 * rank * count(*) / n AS contribution
    FROM follow_edges JOIN (ranks JOIN ranks_out USING (user_id)) ON user_id = follower
    GROUP BY followee, follower, rank, n)
SELECT followee AS user_id, (row_number() OVER largest)::INT AS place, follower, contribution,
       contribution / sum(contribution) OVER (PARTITION BY followee) AS share
FROM contributions
WINDOW largest AS (PARTITION BY followee ORDER BY {sql.round_to_nine_digits("contribution")} DESC, follower)
QUALIFY place <= 3
"""


def rank_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's top three followers by PageRank contribution."""
    edges = read_table(spark, folder, "follow_edges")
    return influence.rank_contributors(edges, ranking.pagerank(edges))
