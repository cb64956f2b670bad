"""Writers for published outputs, and the corresponding readers.

Writers fail if the output path already exists. The exception is the graph counts report, a single
small file that is overwritten on each write.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, desc, expr, posexplode, split

from rookery.model import EDGE_KEY, TOPICS
from rookery.sources.files import Files

logger = logging.getLogger(__name__)


def write_edges(edges: DataFrame, path: str) -> None:
    """Write edges as `follower<TAB>followee` lines."""
    _write_tab_separated(edges, EDGE_KEY, path)


def write_profiles(
    profiles: DataFrame, path: str, topics: Sequence[str] = TOPICS
) -> None:
    """Write `user_id<TAB>games<TAB>movies<TAB>music` lines, the format `read_topics` expects.

    Null, NaN and infinite frequencies are read back as null.
    """
    _write_tab_separated(profiles, ["user_id", *topics], path)


def write_ranks(ranks: DataFrame, path: str) -> None:
    """Write `user_id<TAB>rank` lines at full precision, so ranks round-trip exactly."""
    _write_tab_separated(ranks, ["user_id", "rank"], path)


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    return _read_tab_separated(spark, path, "user_id bigint, rank double")


def write_recommendations(recommendations: DataFrame, path: str) -> None:
    """Write recommendations as `user_id<TAB>recommended_user<TAB>post_frequency` lines."""
    _write_tab_separated(
        recommendations, ["user_id", "recommended_user", "post_frequency"], path
    )


def read_recommendations(spark: SparkSession, path: str) -> DataFrame:
    schema = "user_id bigint, recommended_user bigint, post_frequency double"
    return _read_tab_separated(spark, path, schema)


def write_top_parquet(leaderboard: DataFrame, path: str) -> None:
    """Write a leaderboard as Parquet with columns `followee` (cast to string) and `count`."""
    leaderboard.selectExpr("string(followee) AS followee", "count").write.parquet(path)


def write_top_tsv(leaderboard: DataFrame, path: str) -> None:
    """Write a leaderboard as a single file of `followee<TAB>count` lines, by descending count."""
    ordered = leaderboard.repartition(1).sortWithinPartitions(desc("count"), "followee")
    _write_tab_separated(ordered, ["followee", "count"], path)


def read_top_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a leaderboard as `(place, followee, count)`; `place` is the 1-based line number."""
    return (
        spark.read.text(path, wholetext=True)
        .select(posexplode(split("value", "\n")).alias("position", "line"))
        .filter("line != ''")
        .selectExpr(
            "position + 1 AS place",
            r"substring_index(line, '\t', 1) AS followee",
            r"bigint(substring_index(line, '\t', -1)) AS count",
        )
    )


def write_graph_counts(counts: DataFrame, path: str) -> None:
    """Atomically write or overwrite a file with the lines `num_vertices=V` and `num_edges=E`."""
    row = counts.first()
    report = f"num_vertices={row.num_vertices}\nnum_edges={row.num_edges}"
    Files(counts.sparkSession).write_text(path, report, replace=True)


def read_graph_counts(spark: SparkSession, path: str) -> DataFrame:
    entries = spark.read.text(path, wholetext=True).selectExpr(
        r"str_to_map(value, '\n', '=') AS n"
    )
    return entries.selectExpr(
        "bigint(n['num_vertices']) AS num_vertices",
        "bigint(n['num_edges']) AS num_edges",
    )


def write_report(spark: SparkSession, metrics: Mapping[str, object], path: str) -> None:
    """Write run metrics, such as model quality, to a JSON file and log them."""
    text = json.dumps(metrics)
    Files(spark).write_text(path, text)
    logger.info("%s: %s", path, text)


def _write_tab_separated(df: DataFrame, columns: Sequence[str], path: str) -> None:
    fields = [expr(f"coalesce(string(`{name}`), '')") for name in columns]
    df.select(concat_ws("\t", *fields)).write.text(path)


def _read_tab_separated(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.csv(path, schema=schema, sep="\t", mode="FAILFAST")
