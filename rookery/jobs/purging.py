"""Purge moderator-confirmed spam accounts from every table that references users."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import every, expr, lit

from rookery.plans.checkpoints import materialize
from rookery.plans.skew import skew_join
from rookery.sources.files import Files

_ID_COLUMNS = ("follower", "followee", "user_id")


def purge_spam_accounts(
    reviews: DataFrame, tables: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Write each table to `<name>.parquet`, excluding rows that reference a banned account.

    All other rows are preserved, including duplicates and nulls. Returns one row per `table_name`
    with row counts (`n_kept`, `n_removed`), the number of banned accounts referenced (`n_banned`),
    and the number of other users who appeared only in removed rows (`n_orphaned`).
    """
    paths = {name: f"{output_dir}/{name}.parquet" for name in tables}
    Files(reviews.sparkSession).require_new(*paths.values())
    banned = materialize(
        reviews.filter("is_spam").selectExpr("user_id", "true AS banned").distinct()
    )
    reports = (
        _purge_table(table, banned, paths[name]).select(
            lit(name).alias("table_name"), "*"
        )
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, reports)


def _purge_table(table: DataFrame, banned: DataFrame, path: str) -> DataFrame:
    id_columns = [name for name in _ID_COLUMNS if name in table.columns]
    flagged = table
    for name in id_columns:
        flagged = skew_join(
            flagged, banned.toDF(name, f"{name}_banned"), name, "left", table
        )
    purge_condition = " OR ".join(f"{name}_banned IS TRUE" for name in id_columns)
    flagged = materialize(flagged.withColumn("_goes", expr(purge_condition)))
    flagged.filter("NOT _goes").select(*table.columns).write.parquet(path)
    n_kept = table.sparkSession.read.schema(table.schema).parquet(path).count()

    stack_args = ", ".join(f"{name}, {name}_banned IS TRUE" for name in id_columns)
    users = (
        flagged.selectExpr(
            "_goes", f"stack({len(id_columns)}, {stack_args}) AS (id, banned)"
        )
        .filter("id IS NOT NULL")
        .groupBy("id", "banned")
        .agg(every("_goes").alias("is_gone"))
    )
    return users.selectExpr(
        f"{n_kept}L AS n_kept",
        f"{flagged.filter('_goes').count()}L AS n_removed",
        "count_if(banned) AS n_banned",
        "count_if(is_gone AND NOT banned) AS n_orphaned",
    )
