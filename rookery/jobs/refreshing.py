"""Refresh the published rank and recommendation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery.sources.versioned import VersionedTable


def open_published_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open a versioned table keyed by `user_id`. Readers always see a consistent snapshot."""
    return VersionedTable(spark, path, ["user_id"])


def refresh_ranks(published: VersionedTable, ranks: DataFrame) -> DataFrame:
    """Overwrite the published ranks.

    Returns `(user_id, old_rank, new_rank)` for every user in either version.
    """
    old_ranks = published.read().selectExpr("user_id", "rank AS old_rank")
    published.replace(ranks)
    return old_ranks.join(
        published.read().selectExpr("user_id", "rank AS new_rank"), "user_id", "full"
    )


def refresh_recommendations(
    published: VersionedTable, recommendations: DataFrame
) -> DataFrame:
    """Sync the published recommendations by upserting new or changed rows and deleting stale ones.

    Returns `(user_id, old_user, old_frequency, new_user, new_frequency)` for the upserted rows.
    """
    previous = published.read()
    changed = recommendations.join(previous, recommendations.columns, "left_anti")
    published.upsert(
        changed, delete=previous.join(recommendations, "user_id", "left_anti")
    )

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(
            "user_id",
            f"recommended_user AS {prefix}_user",
            f"post_frequency AS {prefix}_frequency",
        )

    upserted = published.upserted(published.latest_version())
    return prefix_columns(previous, "old").join(
        prefix_columns(upserted, "new"), "user_id", "right"
    )
