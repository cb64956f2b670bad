"""Queries that read or write files. Archived lines are first restored to text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from rookery.jobs import counting, loading
from rookery.jobs.encoding import EdgeEncoder
from rookery.jobs.rank_and_recommend import (
    rank_and_recommend,
    read_outputs,
    resumable_rank_and_recommend,
)
from rookery.model import EDGE_KEY
from rookery.operators import profiles, ranking, recommendation, structure
from rookery.plans.checkpoints import materialize
from rookery.plans.skew import join_edge_endpoints
from rookery.queries import sql_parts as sql
from rookery.sources import readers, sinks
from rookery.sources.archive import split_into_loads, restore_text_files
from rookery.sources.outputs import output_path
from rookery.sources.tables import read_table, read_tables

GRAPH_COUNTS_JOB_SQL = f"""
WITH {sql.TOKEN_PAIRS}, {sql.users(edges="text_edges")}
SELECT (SELECT count(*) FROM users) AS num_vertices,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM text_edges)) AS num_edges
"""


def graph_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct users and edges in the raw edge files and return the report."""
    report_path = output_path(spark, "graph-counts")
    counting.count_graph(
        spark, _restore_text_table(spark, folder, "edge_lines"), report_path
    )
    return sinks.read_graph_counts(spark, report_path)


TOP_FOLLOWED_PARQUET_JOB_SQL = f"""
WITH {sql.TOKEN_PAIRS}
SELECT followee, count(*) AS count FROM token_pairs
GROUP BY followee ORDER BY count DESC, followee NULLS FIRST LIMIT 100
"""


def top_followed_parquet_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 100 most followed accounts in the raw edge files to Parquet and read them back."""
    path = output_path(spark, "top-followed")
    counting.top_followed_to_parquet(
        spark, _restore_text_table(spark, folder, "edge_lines"), path
    )
    return spark.read.parquet(path)


TOP_FOLLOWED_TEXT_JOB_SQL = f"""
WITH {sql.TOKEN_PAIRS}
SELECT (row_number() OVER (ORDER BY count(*) DESC, followee))::INT AS place, followee,
       count(*) AS count
FROM text_edges GROUP BY followee QUALIFY place <= 100
"""


def top_followed_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sorted text leaderboard from the raw edge files, quarantining short lines."""
    output_dir = output_path(spark, "top-followed")
    edges_path = _restore_text_table(spark, folder, "edge_lines")
    counting.top_followed_to_text(
        spark, edges_path, f"{output_dir}/top", quarantine_path=f"{output_dir}/bad"
    )
    return sinks.read_top_tsv(spark, f"{output_dir}/top")


RANK_AND_RECOMMEND_JOB_SQL = f"""
WITH {sql.TYPED_EDGES}, {sql.TOPIC_ROWS}, {sql.users(edges="typed_edges")},
{sql.ranks(edges="typed_edges")}, {sql.frequencies(profiles="topic_rows")}, {sql.interests()},
{sql.candidates(edges="typed_edges")}, {sql.picks()}
SELECT * FROM ranks JOIN picks USING (user_id)
"""


def rank_and_recommend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ranks and recommendations from the raw files, quarantining malformed edge lines."""
    output_dir = output_path(spark, "rank-and-recommend")
    input_paths = [
        _restore_text_table(spark, folder, table)
        for table in ("edge_lines", "topic_lines")
    ]
    rank_and_recommend(
        spark,
        *input_paths,
        *_output_paths(output_dir),
        quarantine_path=f"{output_dir}/bad",
    )
    return read_outputs(spark, *_output_paths(output_dir))


RANK_AND_RECOMMEND_RESTART_SQL = f"""
WITH {sql.PICKS}, {sql.ranks()}
SELECT * FROM ranks JOIN picks USING (user_id)
"""


def rank_and_recommend_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ranks and recommendations in a run that stops after iteration 4 and then resumes."""
    output_dir = output_path(spark, "rank-and-recommend")
    inputs = read_tables(spark, folder, "follow_edges", "user_topics")
    resumable_rank_and_recommend(
        *inputs, f"{output_dir}/state", *_output_paths(output_dir), stop_after=4
    )
    resumable_rank_and_recommend(
        *inputs, f"{output_dir}/state", *_output_paths(output_dir)
    )
    return read_outputs(spark, *_output_paths(output_dir))


READ_EDGES_SQL = f"""
WITH {sql.TOKEN_PAIRS}
SELECT 'drop' AS policy, follower, followee, count(*) AS n_lines FROM text_edges GROUP BY ALL
UNION ALL
SELECT 'keep', follower, followee, count(*) FROM token_pairs GROUP BY ALL
"""


def read_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Count lines per pair of string ids under the `drop` and `keep` policies for short lines."""
    edges_path = _restore_text_table(spark, folder, "edge_lines")
    drop_policy_df, keep_policy_df = (
        readers.read_edges(spark, edges_path, policy).withColumn("policy", lit(policy))
        for policy in ("drop", "keep")
    )
    return (
        drop_policy_df.union(keep_policy_df)
        .groupBy("policy", *EDGE_KEY)
        .agg(count("*").alias("n_lines"))
    )


READ_TYPED_EDGES_SQL = f"WITH {sql.TYPED_EDGES} SELECT * FROM typed_edges"


def read_typed_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw edge files into a table of 64-bit ids, quarantining malformed lines."""
    output_dir = output_path(spark, "typed-edges")
    edges_path = _restore_text_table(spark, folder, "edge_lines")
    loading.load_edges(
        spark, edges_path, f"{output_dir}/edges", quarantine_path=f"{output_dir}/bad"
    )
    return spark.read.parquet(f"{output_dir}/edges")


ENCODE_EDGE_IDS_JOB_SQL = f"""
WITH kept AS (
    SELECT line_id, tokens[1] AS follower, tokens[2] AS followee
    FROM (SELECT line_id, regexp_split_to_array(line, '{sql.WHITESPACE_PATTERN}+') AS tokens FROM edge_lines)
    WHERE followee <> ''),
dictionary AS (
    SELECT token, row_number() OVER (ORDER BY min(2 * line_id::HUGEINT + side)) AS number
    FROM (SELECT line_id, unnest([follower, followee]) AS token, unnest([0, 1]) AS side FROM kept)
    GROUP BY token)
SELECT a.number AS follower_id, b.number AS followee_id, follower, followee, count(*) AS n_lines
FROM kept JOIN dictionary a ON a.token = follower JOIN dictionary b ON b.token = followee
GROUP BY ALL
"""


def encode_edge_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary-encode raw edges incrementally and return the numeric ids with their tokens."""
    encoder = EdgeEncoder(spark, output_path(spark, "encoded"))
    loads = split_into_loads(read_table(spark, folder, "edge_lines"), col("line_id"), 2)
    for load_id, load in enumerate(loads):
        encoder.apply(load, load_id)
    edge_counts = materialize(
        readers.read_typed_edges(spark, encoder.edges_path).groupBy(*EDGE_KEY).count()
    )
    tokens = encoder.dictionary.read().selectExpr("number AS user_id", "token")
    return join_edge_endpoints(edge_counts, tokens).selectExpr(
        "follower AS follower_id",
        "followee AS followee_id",
        "follower_token AS follower",
        "followee_token AS followee",
        "count AS n_lines",
    )


READ_TOPICS_SQL = f"WITH {sql.TOPIC_ROWS} SELECT * FROM topic_rows"


def read_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Read profiles from the raw topic files, with or without a header."""
    return readers.read_topics(spark, _restore_text_table(spark, folder, "topic_lines"))


PROFILES_FROM_POSTS_SQL = f"""
WITH {sql.TOPIC_POSTS}
SELECT user_id, 10 * count(*) FILTER (topic = 'games') / count(*) AS games,
       10 * count(*) FILTER (topic = 'movies') / count(*) AS movies,
       10 * count(*) FILTER (topic = 'music') / count(*) AS music
FROM topic_posts GROUP BY user_id
"""


def profiles_from_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Build a topics file from raw posts and read it back as the recommendation job would."""
    path = output_path(spark, "topics")
    sinks.write_profiles(
        profiles.profiles_from_posts(read_table(spark, folder, "posts")), path
    )
    return readers.read_topics(spark, path)


EXPORT_TOP_PARQUET_SQL = """
SELECT followee::VARCHAR AS followee, count
FROM (SELECT followee, count(*) AS count FROM follow_edges
      GROUP BY followee ORDER BY count DESC, followee LIMIT 100)
"""


def export_top_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored graph's leaderboard as Parquet and read it back."""
    path = output_path(spark, "top-followed")
    sinks.write_top_parquet(
        structure.top_followed(read_table(spark, folder, "follow_edges")), path
    )
    return spark.read.parquet(path)


EXPORT_TOP_TSV_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, e.followee))::INT AS place,
       e.followee::VARCHAR AS followee, count(*) AS count
FROM follow_edges e GROUP BY e.followee QUALIFY place <= 100
"""


def export_top_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored graph's leaderboard as sorted TSV and read it back."""
    path = output_path(spark, "top-followed")
    sinks.write_top_tsv(
        structure.top_followed(read_table(spark, folder, "follow_edges")), path
    )
    return sinks.read_top_tsv(spark, path)


def export_graph_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored graph's vertex and edge counts as a two-line report and read it back."""
    path = output_path(spark, "graph-counts")
    counts = structure.graph_counts(read_table(spark, folder, "follow_edges"))
    sinks.write_graph_counts(counts, path)
    return sinks.read_graph_counts(spark, path)


def export_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored graph's PageRank scores as text and read them back."""
    path = output_path(spark, "ranks")
    sinks.write_ranks(ranking.pagerank(read_table(spark, folder, "follow_edges")), path)
    return sinks.read_ranks(spark, path)


def export_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored graph's recommendations as text and read them back."""
    path = output_path(spark, "recommendations")
    inputs = read_tables(spark, folder, "follow_edges", "user_topics")
    sinks.write_recommendations(recommendation.recommend(*inputs), path)
    return sinks.read_recommendations(spark, path)


def _restore_text_table(spark: SparkSession, folder: str, table: str) -> str:
    return restore_text_files(read_table(spark, folder, table))


def _output_paths(output_dir: str) -> tuple[str, str]:
    return f"{output_dir}/ranks", f"{output_dir}/recommendations"
