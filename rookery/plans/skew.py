"""Salted joins that stay balanced when the join key is skewed.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which is rare next to an aggregate or a cached table. Hot keys are therefore salted explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from rookery.plans.settings import HOT_KEY_ROWS, get_setting

# Caps the broadcast table of hot keys. Any omitted key holds under 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000
# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLED_ROWS_AT_THRESHOLD = 200
# Keep salt buckets well below the threshold, because several may hash to the same partition.
_SALT_BUCKETS_AT_THRESHOLD = 4
_MAX_SALT_BUCKETS = 1_000_000


@dataclass(frozen=True)
class HotKeys:
    """The keys with too many rows for one task, and the number of salt buckets for each.

    `parts` holds the bucket counts. It is None when no key is hot, in which case no salting is
    applied.
    """

    keys: tuple[str, ...]
    parts: DataFrame | None = None
    salt: str = "_salt"

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        salt: str = "_salt",
        largest: int | None = None,
    ) -> HotKeys:
        """Detect hot keys from a sample. Sampling affects only partitioning, never results."""
        threshold = get_setting(df.sparkSession, HOT_KEY_ROWS)
        fraction = min(1.0, _SAMPLED_ROWS_AT_THRESHOLD / threshold)
        sample = df.select(*keys).sample(fraction, seed=0)
        counts = sample.groupBy(*keys).agg(expr(f"count(*) / {fraction}D AS n_rows"))
        return cls.from_sizes(counts, keys, salt, largest)

    @classmethod
    def from_sizes(
        cls,
        counts: DataFrame,
        keys: Sequence[str],
        salt: str = "_salt",
        largest: int | None = None,
    ) -> HotKeys:
        """Select the hot keys from a table of `n_rows` per key.

        The scan is skipped if `largest`, an upper bound on `n_rows`, is within the threshold.
        """
        spark = counts.sparkSession
        threshold = get_setting(spark, HOT_KEY_ROWS)
        if largest is not None and largest <= threshold:
            return cls(tuple(keys), None, salt)
        num_buckets_expr = f"ceil(n_rows * {_SALT_BUCKETS_AT_THRESHOLD} / {threshold})"
        hot_keys = (
            counts.filter(f"n_rows > {threshold}")
            .selectExpr(
                *keys, f"int(least({num_buckets_expr}, {_MAX_SALT_BUCKETS})) AS _parts"
            )
            .orderBy(desc("_parts"))
            .limit(MAX_HOT_KEYS)
            .toArrow()
        )
        bucket_counts = (
            broadcast(spark.createDataFrame(hot_keys)) if hot_keys.num_rows else None
        )
        return cls(tuple(keys), bucket_counts, salt)

    def __bool__(self) -> bool:
        return self.parts is not None

    @property
    def salted_keys(self) -> list[str]:
        return [*self.keys, self.salt] if self else list(self.keys)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with non-hot keys and rows with hot keys."""
        if not self:
            return df, df.limit(0)
        keys = list(self.keys)
        return df.join(self.parts, keys, "left_anti"), df.join(
            self.parts, keys, "left_semi"
        )

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt is a hash of the row and its source partition id. This spreads even large numbers
        of duplicate rows and, unlike a random salt, is deterministic across task retries.
        """
        if not self:
            return df
        row_hash = xxhash64(*df.columns, spark_partition_id())
        salt = pmod(row_hash, coalesce("_parts", lit(1))).cast("int")
        return self._with_parts(df).withColumn(self.salt, salt).drop("_parts")

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        if not self:
            return df
        salt = expr("explode(sequence(0, coalesce(_parts, 1) - 1))")
        return self._with_parts(df).withColumn(self.salt, salt).drop("_parts")

    def join(
        self, skewed: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join `skewed`, in which these keys are hot, to a `lookup` with few rows per key."""
        joined = self.scatter(skewed).join(
            self.replicate(lookup), self.salted_keys, how
        )
        return joined.drop(self.salt) if self else joined

    def _with_parts(self, df: DataFrame) -> DataFrame:
        return df.join(self.parts, list(self.keys), "left")


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, which may have hot keys, to a `lookup` with few rows per key.

    Hot keys are detected eagerly. Pass `skewed_like` to detect them in a DataFrame with the same
    skew that is cheaper to scan than `df`. `how` must be inner or one of the left joins.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return HotKeys.find(df if skewed_like is None else skewed_like, keys).join(
        df, lookup, how
    )


def two_sided_skew_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Inner-join two tables when either side may have hot keys."""
    left_hot = HotKeys.find(left, [on], "_left_salt")
    right_hot = HotKeys.find(right, [on], "_right_salt")
    salt_columns = [hot_keys.salt for hot_keys in (left_hot, right_hot) if hot_keys]
    left = right_hot.replicate(left_hot.scatter(left))
    right = left_hot.replicate(right_hot.scatter(right))
    return left.join(right, [on, *salt_columns]).drop(*salt_columns)


def join_edge_endpoints(
    edges: DataFrame,
    users: DataFrame,
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join each column `x` of a per-user table to the edges as `follower_x` and `followee_x`."""
    skewed_like = edges if skewed_like is None else skewed_like
    value_columns = [name for name in users.columns if name != "user_id"]
    for side in ("follower", "followee"):
        lookup = users.selectExpr(
            f"user_id AS {side}", *(f"{c} AS {side}_{c}" for c in value_columns)
        )
        edges = skew_join(edges, lookup, side, how, skewed_like)
    return edges
