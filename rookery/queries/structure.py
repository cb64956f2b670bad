"""Queries on the size and structure of the stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery.operators import (
    communities,
    connectivity,
    cores,
    cycles,
    neighbourhoods,
    structure,
)
from rookery.queries import sql_parts as sql
from rookery.sources.outputs import output_path
from rookery.sources.sinks import write_report
from rookery.sources.tables import read_table, read_tables

VERTICES_SQL = f"WITH {sql.USERS} SELECT * FROM users"


def vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct users in the graph."""
    return structure.vertices(read_table(spark, folder, "follow_edges"))


DISTINCT_EDGES_SQL = "SELECT DISTINCT follower, followee FROM follow_edges"


def distinct_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated edge list."""
    return structure.distinct_edges(read_table(spark, folder, "follow_edges"))


GRAPH_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM ({VERTICES_SQL})) AS num_vertices,
       (SELECT count(*) FROM ({DISTINCT_EDGES_SQL})) AS num_edges
"""


def graph_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct users and edges."""
    return structure.graph_counts(read_table(spark, folder, "follow_edges"))


FOLLOWER_COUNTS_SQL = (
    "SELECT followee, count(*) AS count FROM follow_edges GROUP BY followee"
)


def follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the follower count of every followed account."""
    return structure.follower_counts(read_table(spark, folder, "follow_edges"))


TOP_FOLLOWED_SQL = f"{FOLLOWER_COUNTS_SQL} ORDER BY count DESC, followee LIMIT 100"


def top_followed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most followed accounts."""
    return structure.top_followed(read_table(spark, folder, "follow_edges"))


ADJACENCY_SQL = """
SELECT follower, string_agg(followee::VARCHAR, ',' ORDER BY followee) AS followees,
       count(*) AS num_following
FROM follow_edges GROUP BY follower
"""


def adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each follower's full adjacency list and out-degree."""
    return structure.adjacency(read_table(spark, folder, "follow_edges"))


DANGLING_VERTICES_SQL = """
SELECT followee AS user_id FROM follow_edges EXCEPT SELECT follower FROM follow_edges
"""


def dangling_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the users with no outgoing edges."""
    return structure.dangling_vertices(read_table(spark, folder, "follow_edges"))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {sql.DEGREES}
SELECT direction, degree, count(*) AS n_users,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
           / sum(count(*)) OVER (PARTITION BY direction) AS tail_share
FROM (SELECT unnest(['in', 'out']) AS direction, unnest([in_degree, out_degree]) AS degree
      FROM degrees)
GROUP BY direction, degree
"""


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the in-degree and out-degree distributions."""
    return structure.degree_distribution(read_table(spark, folder, "follow_edges"))


RECIPROCITY_SQL = f"""
WITH {sql.USERS}, {sql.FOLLOWS},
mutual AS (FROM follows INTERSECT SELECT followee, follower FROM follows),
counts AS (
    SELECT user_id, (SELECT count(*) FROM follows WHERE follower = user_id) AS n_following,
           (SELECT count(*) FROM follows WHERE followee = user_id) AS n_followers,
           (SELECT count(*) FROM mutual WHERE follower = user_id) AS n_mutual
    FROM users)
SELECT *, n_mutual / nullif(n_following, 0) AS returned_share FROM counts
"""


def reciprocity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's mutual follow count and the fraction of their follows reciprocated."""
    return structure.reciprocity(read_table(spark, folder, "follow_edges"))


FRIEND_OF_FRIEND_SUGGESTIONS_SQL = f"""
WITH {sql.FOLLOWS},
paths AS (
    SELECT a.follower, b.followee, count(*) AS n_paths
    FROM follows a JOIN follows b ON a.followee = b.follower AND a.follower <> b.followee
    GROUP BY ALL)
SELECT follower AS user_id,
       (row_number() OVER (PARTITION BY follower ORDER BY n_paths DESC, followee))::INT AS place,
       followee AS suggested_user, n_paths
FROM paths ANTI JOIN follows USING (follower, followee) QUALIFY place <= 10
"""


def friend_of_friend_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the top ten accounts each user does not yet follow, ranked by two-hop path count."""
    return neighbourhoods.friend_of_friend_suggestions(
        read_table(spark, folder, "follow_edges")
    )


CLUSTERING_COEFFICIENTS_SQL = f"""
WITH {sql.USERS}, {sql.FOLLOWS},
links(a, b) AS (FROM follows UNION SELECT followee, follower FROM follows),
sizes AS MATERIALIZED (SELECT a AS user_id, count(*) AS n FROM links GROUP BY a),
up AS MATERIALIZED (
    SELECT a, b FROM links JOIN sizes x ON x.user_id = a JOIN sizes y ON y.user_id = b
    WHERE (x.n, a) < (y.n, b)),
wedges AS MATERIALIZED (SELECT x.a AS low, x.b AS a, y.b FROM up x JOIN up y USING (a)),
corners AS (SELECT unnest([low, a, b]) AS user_id FROM wedges SEMI JOIN up USING (a, b))
SELECT user_id, coalesce(n, 0) AS n_neighbours, coalesce(t, 0) AS n_triangles,
       coalesce(2 * t / (n * (n - 1)), 0) AS coefficient
FROM users LEFT JOIN sizes USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS t FROM corners GROUP BY user_id) USING (user_id)
"""


def clustering_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return neighbourhoods.clustering_coefficients(
        read_table(spark, folder, "follow_edges")
    )


def weak_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the weakly connected components of the graph."""
    return connectivity.weak_components(read_table(spark, folder, "follow_edges"))


def strong_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the strongly connected components and flag those that are rank sinks."""
    return cycles.strong_components(read_table(spark, folder, "follow_edges"))


HOPS_TO_WATCH_LISTS_SQL = f"""
WITH RECURSIVE {sql.USERS},
reached(list_name, user_id, hops, nearest_member) USING KEY (list_name, user_id) AS (
    SELECT DISTINCT list_name, user_id, 0, user_id FROM watch_lists SEMI JOIN users USING (user_id)
    UNION ALL
    SELECT r.list_name, follower, min(r.hops) + 1, min(r.nearest_member)
    FROM reached r JOIN follow_edges ON followee = r.user_id
    ANTI JOIN recurring.reached seen ON seen.list_name = r.list_name AND seen.user_id = follower
    GROUP BY r.list_name, follower)
SELECT * FROM reached
"""


def hops_to_watch_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hop distance from each user to the nearest account on each watch list."""
    inputs = read_tables(spark, folder, "follow_edges", "watch_lists")
    return connectivity.hops_to_watch_lists(*inputs)


def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's core number in the k-core decomposition of the graph."""
    return cores.core_numbers(read_table(spark, folder, "follow_edges"))


def follow_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities and report the modularity, level count and iteration count."""
    result = communities.follow_communities(read_table(spark, folder, "follow_edges"))
    report = {
        "modularity": result.modularity,
        "levels": result.levels,
        "rounds": result.rounds,
    }
    write_report(spark, report, output_path(spark, "community-convergence"))
    return result.rows


COMMUNITY_MODULARITY_SQL = f"""
WITH {sql.USERS}, {sql.FOLLOWS},
links AS MATERIALIZED (FROM follows UNION SELECT followee, follower FROM follows),
runs AS (SELECT DISTINCT run_name FROM community_runs),
members AS MATERIALIZED (
    SELECT run_name, user_id, min(community_id) AS label, if(label IS NULL, user_id, NULL) AS alone
    FROM (FROM runs, users) LEFT JOIN community_runs USING (run_name, user_id)
    GROUP BY run_name, user_id),
groups AS (
    SELECT a.run_name, a.label, a.alone, count(DISTINCT a.user_id) AS size,
           count(followee) AS volume, count(*) FILTER (a.label = b.label) AS inside
    FROM members a LEFT JOIN links ON follower = a.user_id
    LEFT JOIN members b ON b.run_name = a.run_name AND b.user_id = followee
    GROUP BY ALL)
SELECT run_name, count(alone) AS n_unassigned, count(size) AS n_communities,
       coalesce(max(size), 0) AS largest_size, (coalesce(sum(inside), 0) // 2)::BIGINT AS n_inside,
       (sum(inside) - sum(volume ** 2) / nullif(sum(volume), 0)) / sum(volume) AS modularity
FROM runs LEFT JOIN groups USING (run_name) GROUP BY run_name
"""


def community_modularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute modularity and summary statistics for each stored community detection run."""
    inputs = read_tables(spark, folder, "follow_edges", "community_runs")
    return communities.community_modularity(*inputs)
