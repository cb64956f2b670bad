"""Common table expressions (CTEs) shared by the `*_SQL` statements."""

from __future__ import annotations

# Regex character class matching ASCII whitespace.
WHITESPACE_PATTERN = r"[\t\n\x0B\f\r ]"


def parse_bigint(expr: str) -> str:
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS BIGINT), NULL)"


def parse_double(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return (
        f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS DOUBLE), NULL)"
    )


def zero_if_null_or_nan(expr: str) -> str:
    return f"if({expr} IS NULL OR {expr}::VARCHAR LIKE '%nan', 0, {expr})"


def round_to_nine_digits(expr: str) -> str:
    return f"printf('%.8e', {expr})::DOUBLE"


def users(name: str = "users", edges: str = "follow_edges") -> str:
    return f"""{name} AS MATERIALIZED (
    SELECT follower AS user_id FROM {edges} UNION SELECT followee FROM {edges})"""


def frequencies(name: str = "frequencies", profiles: str = "user_topics") -> str:
    return f"""{name} AS (
    SELECT user_id, max({zero_if_null_or_nan("games")}) AS games, max({zero_if_null_or_nan("movies")}) AS movies,
           max({zero_if_null_or_nan("music")}) AS music
    FROM {profiles} WHERE user_id IS NOT NULL GROUP BY user_id)"""


def interests(
    name: str = "interests", source: str = "frequencies", threshold: float = 3.0
) -> str:
    return f"""{name} AS MATERIALIZED (
    SELECT * FROM (SELECT user_id, unnest(['games', 'movies', 'music']) AS topic,
                          unnest([games, movies, music]) AS freq, user_id AS src
                   FROM {source} SEMI JOIN users USING (user_id))
    WHERE freq >= {threshold})"""


def seeded_ranks(name: str, weights: str, edges: str = "follow_edges") -> str:
    """Build personalized PageRank CTEs `<name>_0` to `<name>_10` as `(label, user_id, rank)`.

    `weights` names the table of teleport weights, with columns `(label, user_id, w)`.
    """
    initial_ctes = f"""{name}_out AS MATERIALIZED (
    SELECT follower AS user_id, count(*) AS n FROM {edges} GROUP BY follower),
{name}_0 AS MATERIALIZED (SELECT label, user_id, w AS rank FROM {weights})"""
    iteration_ctes = (f"""{name}_{i + 1} AS MATERIALIZED (
    SELECT label, user_id, 0.15 * w + 0.85 * (coalesce(received, 0) + coalesce(mass, 0) * w) AS rank
    FROM {weights}
    LEFT JOIN (SELECT label, followee AS user_id, sum(rank / n) AS received
               FROM {name}_{i} r JOIN {name}_out USING (user_id)
               JOIN {edges} ON r.user_id = follower
               GROUP BY label, followee) USING (label, user_id)
    LEFT JOIN (SELECT label, sum(rank) AS mass
               FROM {name}_{i} ANTI JOIN {name}_out USING (user_id)
               GROUP BY label) USING (label))""" for i in range(10))
    return ",\n".join([initial_ctes, *iteration_ctes])


def ranks(
    name: str = "ranks", edges: str = "follow_edges", vertices: str = "users"
) -> str:
    """Build the CTE `<name> (user_id, rank)` with the result of ten PageRank iterations."""
    return f"""{name}_weights AS MATERIALIZED (
    SELECT 0 AS label, user_id, 1::DOUBLE / count(*) OVER () AS w FROM {vertices}),
{seeded_ranks(name, f"{name}_weights", edges)},
{name} AS (SELECT user_id, rank FROM {name}_10)"""


def candidates(
    name: str = "candidates",
    source: str = "interests",
    edges: str = "follow_edges",
    top_k: int = 1,
) -> str:
    """Build the CTE `<name> (user_id, topic, freq, src, hops)`.

    It holds the `top_k` best candidates within ten hops for each user and topic.
    """
    iteration_ctes = (
        f"""{name}_{i + 1} AS MATERIALIZED (
    SELECT user_id, topic, freq, src, min(hops) AS hops
    FROM (FROM {name}_{i}
          UNION ALL
          SELECT followee, topic, freq, src, hops + 1
          FROM {name}_{i} JOIN {edges} ON user_id = follower)
    SEMI JOIN {source} USING (user_id, topic)
    GROUP BY user_id, topic, freq, src
    QUALIFY row_number() OVER (
        PARTITION BY user_id, topic ORDER BY freq DESC, src DESC) <= {top_k})"""
        for i in range(10)
    )
    initial_cte = f"{name}_0 AS (SELECT *, 0 AS hops FROM {source})"
    return ",\n".join([initial_cte, *iteration_ctes, f"{name} AS (FROM {name}_10)"])


def picks(name: str = "picks", source: str = "candidates") -> str:
    """Build CTEs `<name>_winners` (top candidate per user) and `<name>` (all recommendations)."""
    return f"""{name}_winners AS (
    FROM {source} QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY freq DESC, topic) = 1),
{name} AS (
    SELECT user_id, coalesce(src, 0) AS recommended_user, coalesce(freq, 0) AS post_frequency
    FROM users LEFT JOIN {name}_winners USING (user_id))"""


def best_followers(edges: str) -> str:
    return f"""best_followers AS (
    SELECT followee AS user_id, topic, freq, src
    FROM {edges} JOIN interests i ON i.user_id = follower
    QUALIFY row_number() OVER (PARTITION BY followee, topic ORDER BY freq DESC, src DESC) = 1)"""


USERS = users()
RANKS = f"{USERS},\n{ranks()}"
INTERESTS = f"{USERS},\n{frequencies()},\n{interests()}"
PICKS = f"{INTERESTS},\n{candidates()},\n{picks()}"

DEGREES = """degrees AS (
    SELECT user_id, count(*) FILTER (incoming) AS in_degree,
           count(*) FILTER (NOT incoming) AS out_degree
    FROM (SELECT unnest([follower, followee]) AS user_id, unnest([false, true]) AS incoming
          FROM follow_edges)
    GROUP BY user_id)"""

FOLLOWS = """follows AS MATERIALIZED (
    SELECT DISTINCT follower, followee FROM follow_edges WHERE follower <> followee)"""

TOKEN_PAIRS = f"""token_pairs AS (
    SELECT tokens[1] AS follower, tokens[2] AS followee
    FROM (SELECT regexp_split_to_array(line, '{WHITESPACE_PATTERN}+') AS tokens FROM edge_lines)),
text_edges AS (FROM token_pairs WHERE followee <> '')"""

TYPED_EDGES = f"""typed_lines AS (
    SELECT file_name, line, {parse_bigint("fields[1]")} AS follower, {parse_bigint("fields[2]")} AS followee
    FROM (SELECT *, string_split(line, chr(9)) AS fields FROM edge_lines)),
typed_edges AS MATERIALIZED (
    SELECT follower, followee FROM typed_lines
    WHERE follower IS NOT NULL AND followee IS NOT NULL)"""

TOPIC_ROWS = f"""topic_rows AS (
    SELECT {parse_bigint("fields[1]")} AS user_id, {parse_double("fields[2]")} AS games,
           {parse_double("fields[3]")} AS movies, {parse_double("fields[4]")} AS music
    FROM (SELECT string_split(line, chr(9)) AS fields FROM topic_lines)
    WHERE user_id IS NOT NULL)"""

EVENTS = """events AS MATERIALIZED (
    SELECT DISTINCT event_id, follower, followee, event_type = 'follow' AS present,
           make_timestamp(epoch_us(event_time)) AS event_time,
           epoch_us(received_at) - epoch_us(event_time) AS delay
    FROM follow_events
    WHERE COLUMNS(*) IS NOT NULL AND event_type IN ('follow', 'unfollow'))"""

MERGED_EDGES = f"""{EVENTS},
last_events AS (
    FROM events QUALIFY row_number() OVER (
        PARTITION BY follower, followee ORDER BY event_time DESC, event_id DESC) = 1),
merged_edges AS MATERIALIZED (
    SELECT DISTINCT follower, followee, NULL::TIMESTAMP AS last_followed_at
    FROM follow_edges ANTI JOIN last_events USING (follower, followee)
    UNION ALL
    SELECT follower, followee, event_time FROM last_events WHERE present)"""

MERGED_PROFILES = f"""last_updates AS (
    FROM topic_updates WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, update_id DESC) = 1),
merged_profiles AS (
    SELECT *, NULL::TIMESTAMP AS updated_at FROM frequencies ANTI JOIN last_updates USING (user_id)
    UNION ALL
    SELECT user_id, {zero_if_null_or_nan("games")}, {zero_if_null_or_nan("movies")}, {zero_if_null_or_nan("music")},
           make_timestamp(epoch_us(updated_at))
    FROM last_updates WHERE NOT is_deleted)"""

TOPIC_POSTS = """topic_posts AS (
    SELECT DISTINCT post_id, user_id, lower(trim(topic, ' ')) AS topic,
           make_timestamp(epoch_us(posted_at)) AS posted_at
    FROM posts
    WHERE user_id IS NOT NULL AND regexp_full_match(topic, '[ a-zA-Z]*')
      AND lower(trim(topic, ' ')) IN ('games', 'movies', 'music'))"""
