"""Readers for edge lists and topic profiles stored as text files.

Edge files come in two formats. `read_edges` splits on whitespace and keeps IDs as strings, so `007`
and `7` are different users. `read_typed_edges` splits on tabs and requires 64-bit integer IDs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    format_string,
    get,
    inline,
    isnull,
    raise_error,
    struct,
    when,
)

from rookery.functions import parsing
from rookery.model import EDGE_KEY, TOPICS

ShortLinePolicy = Literal["drop", "keep", "fail"]


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Recursively read text files as `(file_name, line)`, where `file_name` is the full path."""
    reader = spark.readStream if streaming else spark.read
    lines = reader.text(path, recursiveFileLookup=True)
    return lines.selectExpr("_metadata.file_path AS file_name", "value AS line")


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Parse the first two tokens as `follower` and `followee`; set `reason` if one is missing."""
    line = col("line")
    tokenized = _with_columns_evaluated_once(
        lines, tokens=parsing.split_leading_tokens(line)
    )
    id_cols = {name: get("tokens", i) for i, name in enumerate(EDGE_KEY)}
    edges = tokenized.withColumns(id_cols).drop("tokens")
    reason = when(parsing.is_blank(line), "blank_line").otherwise("short_line")
    return edges.withColumn("reason", when(expr("coalesce(followee, '') = ''"), reason))


def parse_typed_edge_lines(lines: DataFrame) -> DataFrame:
    """Parse the first two tab-separated fields as 64-bit IDs; set `reason` if either is invalid."""
    line = col("line")
    ids = {
        name: parsing.parse_id(parsing.tab_field(line, i))
        for i, name in enumerate(EDGE_KEY, 1)
    }
    reason = (
        when(parsing.is_blank(line), "blank_line")
        .when(~line.contains("\t"), "no_tab")
        .when(isnull("follower"), "bad_follower")
        .otherwise("bad_followee")
    )
    is_invalid = isnull("follower") | isnull("followee")
    return _with_columns_evaluated_once(lines, **ids).withColumn(
        "reason", when(is_invalid, reason)
    )


def select_valid_edges(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NULL").select(*EDGE_KEY)


def select_invalid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NOT NULL").select("file_name", "line", "reason")


def read_edges(
    spark: SparkSession,
    path: str,
    on_malformed: ShortLinePolicy = "drop",
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read string `(follower, followee)` from each line's first two whitespace-separated tokens.

    A line with fewer than two tokens is dropped (`drop`), kept with a null or empty followee
    (`keep`), or fails the query that reads it (`fail`). If `quarantine_path` is set, the lines
    rejected by `drop` are written there first.
    """
    if on_malformed not in ("drop", "keep", "fail"):
        raise ValueError(
            f"on_malformed must be drop, keep or fail, not {on_malformed!r}"
        )
    if quarantine_path is not None and on_malformed != "drop":
        raise ValueError("only the drop policy sets lines aside")
    parsed = parse_edge_lines(read_lines(spark, path))
    if on_malformed == "keep":
        return parsed.select(*EDGE_KEY)
    if on_malformed == "fail":
        return _select_edges_or_fail(parsed)
    if quarantine_path is not None:
        select_invalid_lines(parsed).write.parquet(quarantine_path)
    return select_valid_edges(parsed)


def read_typed_edges(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read `(follower, followee)` as 64-bit IDs from tab-separated lines, ignoring extra fields.

    A malformed line fails the query that reads it. If `quarantine_path` is set, malformed lines are
    instead written there unchanged, as Parquet rows `(file_name, line, reason)`.
    """
    parsed = parse_typed_edge_lines(read_lines(spark, path))
    if quarantine_path is None:
        return _select_edges_or_fail(parsed)
    select_invalid_lines(parsed).write.parquet(quarantine_path)
    return select_valid_edges(parsed)


def read_topics(
    spark: SparkSession, path: str, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Read `user_id` and one frequency per topic, by position, from tab-separated lines.

    Lines that do not start with an ID are dropped, which skips headers without losing the first
    line of a headerless file. Missing or non-numeric frequencies become null.
    """
    line = col("line")
    user_id = parsing.parse_id(parsing.tab_field(line, 1)).alias("user_id")
    frequencies = [
        parsing.parse_frequency(parsing.tab_field(line, position)).alias(topic)
        for position, topic in enumerate(topics, 2)
    ]
    return (
        read_lines(spark, path)
        .select(user_id, *frequencies)
        .filter("user_id IS NOT NULL")
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row.

    Spark inlines a projected column's expression into every filter that uses it, which would parse
    each line several times. Wrapping the columns in a generator prevents this.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(struct_col)))


def _select_edges_or_fail(parsed: DataFrame) -> DataFrame:
    # Validate in both ID columns and in a filter, so that neither column pruning nor predicate
    # pushdown can bypass the check.
    message = format_string(
        "bad edge line (%s) in %s: %s", "reason", "file_name", "line"
    )
    error = raise_error(message)
    is_valid = isnull("reason")
    id_cols = [
        when(is_valid, col(name)).otherwise(error).alias(name) for name in EDGE_KEY
    ]
    return parsed.select(*id_cols).filter("follower IS NOT NULL")
