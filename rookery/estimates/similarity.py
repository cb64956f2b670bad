"""Find accounts with similar follower sets without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, lit, xxhash64

from rookery.operators.structure import distinct_edges
from rookery.plans.checkpoints import materialize
from rookery.plans.ordering import SortedGroups
from rookery.plans.skew import skew_join, two_sided_skew_join

_PAIR_COLUMNS = ["user_a", "size_a", "user_b", "size_b"]


def approx_similar_audiences(
    edges: DataFrame,
    min_jaccard: float = 0.5,
    min_followers: int = 10,
    bands: int = 32,
    hashes_per_band: int = 3,
    crowded_bucket: int = 64,
) -> DataFrame:
    """Return `(user_a, user_b, n_shared, jaccard)` for accounts with similar follower sets.

    MinHash LSH generates candidate pairs, which are verified exactly to rule out false positives.
    A pair with similarity j is missed with probability (1 - j ** hashes_per_band) ** bands: 1.4%
    at 0.5 and 0.04% at 0.6 with the defaults.

    A user who follows a large share of all accounts causes unrelated accounts to collide in one
    bucket. Buckets with more than `crowded_bucket` accounts are therefore never self-joined. Their
    accounts go through an exact prefix filter instead, which adds no false negatives.
    """
    follows = distinct_edges(edges).withColumnRenamed("followee", "account")
    minhashes = [
        expr(f"min(hash({i}, scrambled))") for i in range(bands * hashes_per_band)
    ]
    bucket_keys = [
        xxhash64(lit(band), *minhashes[band::bands]) for band in range(bands)
    ]
    sizes = follows.groupBy("account").agg(count("*").alias("size"))
    sizes = sizes.filter(col("size") >= min_followers)
    audiences = materialize(
        skew_join(
            follows,
            sizes,
            "account",
            skewed_like=edges.selectExpr("followee AS account"),
        )
    )
    signatures = (
        audiences.withColumn("scrambled", xxhash64("follower"))
        .groupBy("account", "size")
        .agg(array(*bucket_keys).alias("buckets"))
    )
    entries = materialize(signatures).selectExpr(
        "account", "size", "explode(buckets) AS key"
    )
    collisions = materialize(
        skew_join(entries, entries.groupBy("key").count().filter("count > 1"), "key")
    )

    candidates = _generate_candidate_pairs(
        collisions.filter(f"count <= {crowded_bucket}"), min_jaccard
    )
    hot_bucket_accounts = (
        collisions.filter(f"count > {crowded_bucket}").select("account").distinct()
    )
    if not hot_bucket_accounts.isEmpty():
        prefixes = _select_prefix_followers(
            materialize(skew_join(audiences, hot_bucket_accounts, "account")),
            min_jaccard,
        )
        candidates = candidates.unionByName(
            _generate_candidate_pairs(materialize(prefixes), min_jaccard)
        )
    return _compute_exact_jaccard(materialize(candidates.distinct()), audiences).filter(
        col("jaccard") >= min_jaccard
    )


def _generate_candidate_pairs(entries: DataFrame, min_jaccard: float) -> DataFrame:
    """Self-join on `key` to pair accounts of comparable size. `user_a` has the smaller audience."""
    left, right = (
        entries.selectExpr("key", f"account AS user_{side}", f"size AS size_{side}")
        for side in "ab"
    )
    return (
        two_sided_skew_join(left, right, "key")
        .filter("size_a < size_b OR (size_a = size_b AND user_a < user_b)")
        .filter(col("size_a") / col("size_b") >= min_jaccard)
        .select(*_PAIR_COLUMNS)
    )


def _select_prefix_followers(audiences: DataFrame, min_jaccard: float) -> DataFrame:
    """Select the audience prefix that any similar account must overlap (Bayardo et al., 2007).

    Followers are sorted by how many of these accounts they follow, in ascending order, which keeps
    high-degree followers out of the prefix.
    """
    with_counts = skew_join(
        audiences, audiences.groupBy("follower").count(), "follower"
    )
    ordered = SortedGroups.of(
        with_counts, ["account"], "count", "follower"
    ).with_position("position")
    prefix = ordered.rows.filter(expr("(size - position + 1) / size") >= min_jaccard)
    return prefix.withColumnRenamed("follower", "key")


def _compute_exact_jaccard(pairs: DataFrame, audiences: DataFrame) -> DataFrame:
    left, right = (
        audiences.selectExpr("follower", f"account AS user_{side}") for side in "ab"
    )
    shared_followers = two_sided_skew_join(pairs, left, "user_a").join(
        right, ["follower", "user_b"], "left_semi"
    )
    return (
        shared_followers.groupBy(*_PAIR_COLUMNS)
        .count()
        .selectExpr(
            "least(user_a, user_b) AS user_a",
            "greatest(user_a, user_b) AS user_b",
            "count AS n_shared",
            "count / (size_a + size_b - count) AS jaccard",
        )
    )
