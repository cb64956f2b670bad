"""Data quality checks to run on raw inputs before starting a long job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    count,
    explode,
    expr,
    isnull,
    length,
    lit,
    when,
)

from rookery.functions import parsing
from rookery.model import EDGE_KEY, PROFILE_TOTAL, TOPICS
from rookery.operators.profiles import has_missing_value, has_wrong_total
from rookery.operators.structure import vertices
from rookery.plans.checkpoints import materialize
from rookery.plans.skew import skew_join
from rookery.sources.readers import parse_typed_edge_lines


def edge_file_audit(lines: DataFrame) -> DataFrame:
    """Count the `(file_name, line)` rows of each file by parse outcome.

    `n_good` lines are accepted by every reader, `n_text_only` lines only when ids are read as
    opaque strings, and `n_blank` and `n_short` lines contain no id pair. `n_self` counts valid
    lines that are self-follows.
    """
    line = col("line")
    kind = (
        when(isnull("reason"), "good")
        .when(parsing.is_blank(line), "blank")
        .when(~parsing.has_two_tokens(line), "short")
        .otherwise("text_only")
    )
    kinds = ("good", "blank", "short", "text_only")
    return (
        parse_typed_edge_lines(lines)
        .withColumn("kind", kind)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            *(expr(f"count_if(kind = '{name}') AS n_{name}") for name in kinds),
            expr("count_if(follower = followee) AS n_self"),
            F.max(length(line)).alias("longest_line"),
        )
    )


def id_spelling_conflicts(text_edges: DataFrame) -> DataFrame:
    """Find numeric ids with several string representations, such as 7, 007 and +7."""
    tokens = text_edges.selectExpr("explode(array(follower, followee)) AS spelling")
    token_counts = tokens.groupBy("spelling").count()
    numeric_ids = token_counts.withColumn(
        "user_id", parsing.parse_id(col("spelling"))
    ).dropna()
    # Representations differ only in sign and padding, so an id has at most three of each length.
    users = numeric_ids.groupBy("user_id").agg(
        count("*").alias("n_spellings"),
        expr("array_join(sort_array(collect_list(spelling)), ',') AS spellings"),
        F.sum("count").alias("n_mentions"),
    )
    return users.filter("n_spellings > 1")


def crawl_diff(stored: DataFrame, crawl: DataFrame) -> DataFrame:
    """Return `(follower, followee, change)` for the edges that a crawl `added` or `removed`.

    A crawl may be partial, so an edge only counts as removed if its follower appears in the crawl.
    """
    in_scope = skew_join(
        stored, crawl.select("follower").distinct(), "follower", "left_semi"
    )
    combined = in_scope.selectExpr(*EDGE_KEY, "false AS crawled").unionByName(
        crawl.selectExpr(*EDGE_KEY, "true AS crawled")
    )
    pairs = combined.groupBy(*EDGE_KEY).agg(
        expr("any(crawled) AS crawled"), expr("any(NOT crawled) AS stored")
    )
    changed = pairs.filter("crawled != stored")
    return changed.selectExpr(*EDGE_KEY, "if(crawled, 'added', 'removed') AS change")


@dataclass(frozen=True)
class ProfileValidationResult:
    """Valid (`clean`) and invalid (`faulty`) profile rows, and a `report` of problems per user."""

    clean: DataFrame
    faulty: DataFrame
    report: DataFrame


def check_profiles(
    profiles: DataFrame, edges: DataFrame, topics: Sequence[str] = TOPICS
) -> ProfileValidationResult:
    """Validate profile values and check profile ids against the graph.

    A row is flagged with the first match among `null_id`, `missing_value`, `out_of_range` and
    `bad_sum`. An id may also be flagged as `repeated_id`, `not_in_graph` or `no_profile`. Invalid
    rows list their `problems`, and the report counts the rows per user and problem.
    """
    rows_per_id = profiles.filter("user_id IS NOT NULL").groupBy("user_id").count()
    users = vertices(edges).withColumn("in_graph", lit(True))
    ids = materialize(rows_per_id.join(users, "user_id", "full"))

    values = array(*topics)
    problems = array(
        when(has_missing_value(topics), "missing_value")
        .when(
            (array_min(values) < 0) | (array_max(values) > PROFILE_TOTAL),
            "out_of_range",
        )
        .when(has_wrong_total(topics), "bad_sum"),
        when(col("count") > 1, "repeated_id"),
        when(isnull("in_graph"), "not_in_graph"),
    )
    rows_with_id = skew_join(
        profiles.filter("user_id IS NOT NULL"), ids, "user_id"
    ).select(*profiles.columns, array_compact(problems).alias("problems"))
    null_id_rows = profiles.filter("user_id IS NULL").withColumn(
        "problems", lit(["null_id"])
    )
    checked = materialize(rows_with_id.unionByName(null_id_rows))

    problem_rows = checked.select("user_id", explode("problems").alias("problem"))
    problem_counts = problem_rows.groupBy("user_id", "problem").agg(
        count("*").alias("n_rows")
    )
    missing_profiles = ids.filter("count IS NULL").selectExpr(
        "user_id", "'no_profile' AS problem", "0L AS n_rows"
    )
    return ProfileValidationResult(
        clean=checked.filter("size(problems) = 0").drop("problems"),
        faulty=checked.filter("size(problems) > 0"),
        report=problem_counts.unionByName(missing_profiles),
    )
