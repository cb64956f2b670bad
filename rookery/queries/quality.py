"""Data quality queries for raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery.jobs.loading import validate_profiles
from rookery.operators import quality
from rookery.queries import sql_parts as sql
from rookery.sources.readers import (
    select_valid_edges,
    parse_edge_lines,
    parse_typed_edge_lines,
)
from rookery.sources.outputs import output_path
from rookery.sources.tables import read_table, read_tables

EDGE_FILE_AUDIT_SQL = f"""
WITH {sql.TYPED_EDGES},
classified AS (
    SELECT *, CASE WHEN follower IS NOT NULL AND followee IS NOT NULL THEN 'good'
                   WHEN regexp_full_match(line, '{sql.WHITESPACE_PATTERN}*') THEN 'blank'
                   WHEN coalesce(regexp_split_to_array(line, '{sql.WHITESPACE_PATTERN}+')[2], '') = ''
                       THEN 'short'
                   ELSE 'text_only' END AS kind
    FROM typed_lines)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (kind = 'good') AS n_good,
       count(*) FILTER (kind = 'blank') AS n_blank, count(*) FILTER (kind = 'short') AS n_short,
       count(*) FILTER (kind = 'text_only') AS n_text_only,
       count(*) FILTER (follower = followee) AS n_self, max(length(line))::INT AS longest_line
FROM classified GROUP BY file_name
"""


def edge_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines in each raw edge file that each reader type would accept."""
    return quality.edge_file_audit(read_table(spark, folder, "edge_lines"))


ID_SPELLING_CONFLICTS_SQL = f"""
WITH {sql.TOKEN_PAIRS}
SELECT {sql.parse_bigint("token")} AS user_id, count(DISTINCT token) AS n_spellings,
       string_agg(DISTINCT token, ',' ORDER BY token) AS spellings, count(*) AS n_mentions
FROM (SELECT unnest([follower, followee]) AS token FROM text_edges)
WHERE user_id IS NOT NULL GROUP BY user_id HAVING n_spellings > 1
"""


def id_spelling_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find ids with multiple string representations, which counting jobs treat as separate users."""
    lines = read_table(spark, folder, "edge_lines")
    return quality.id_spelling_conflicts(select_valid_edges(parse_edge_lines(lines)))


PROFILE_VALIDATION_SQL = f"""
WITH {sql.USERS},
row_problems AS (
    SELECT user_id, CASE
        WHEN user_id IS NULL THEN 'null_id'
        WHEN (isnan(games) OR isnan(movies) OR isnan(music)) IS NOT FALSE THEN 'missing_value'
        WHEN least(games, movies, music) < 0 OR greatest(games, movies, music) > 10
            THEN 'out_of_range'
        WHEN abs(games + movies + music - 10) > 0.0015 THEN 'bad_sum' END AS problem
    FROM user_topics),
ids AS (SELECT user_id, count(*) AS n FROM user_topics WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, problem, count(*) AS n_rows FROM row_problems WHERE problem IS NOT NULL GROUP BY ALL
UNION ALL SELECT user_id, 'repeated_id', n FROM ids WHERE n > 1
UNION ALL SELECT user_id, 'not_in_graph', n FROM ids ANTI JOIN users USING (user_id)
UNION ALL SELECT user_id, 'no_profile', 0 FROM users ANTI JOIN ids USING (user_id)
"""


def profile_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Split profiles into clean and quarantine tables and return validation errors per user."""
    output_dir = output_path(spark, "profiles")
    profiles, edges = read_tables(spark, folder, "user_topics", "follow_edges")
    return validate_profiles(
        profiles, edges, f"{output_dir}/clean", f"{output_dir}/quarantine"
    )


CRAWL_DIFF_SQL = f"""
WITH {sql.TYPED_EDGES}
SELECT *, 'added' AS change FROM (FROM typed_edges EXCEPT FROM follow_edges)
UNION ALL
SELECT *, 'removed' FROM (FROM follow_edges EXCEPT FROM typed_edges)
WHERE follower IN (SELECT follower FROM typed_edges)
"""


def crawl_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return edges added and removed between the stored graph and the crawl in the raw files."""
    stored_edges, lines = read_tables(spark, folder, "follow_edges", "edge_lines")
    return quality.crawl_diff(
        stored_edges, select_valid_edges(parse_typed_edge_lines(lines))
    )
