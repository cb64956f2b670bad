"""Spam account scoring with a classifier trained on moderator labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit, when

from rookery.functions.numeric import deterministic_sum
from rookery.learning.features import LINK_FEATURES, PROFILE_FEATURES, user_features
from rookery.learning.models import Learned, fit_probability, ranking_quality
from rookery.operators.structure import distinct_non_loop_edges
from rookery.plans.checkpoints import materialize
from rookery.plans.skew import skew_join

_NEIGHBOUR_FEATURES = (
    "following",
    "followers",
    "is_returned",
    "returns",
    "known_spam",
    "known_good",
)


def spam_account_scores(
    edges: DataFrame, profiles: DataFrame, reviews: DataFrame, train_before: datetime
) -> Learned:
    """Compute `(user_id, split, spam_score)` for every user in the graph or in `reviews`.

    Reviews before `train_before` form the `train` split; later ones form the `test` split and are
    used only for the evaluation report. The model uses each user's own features, plus the mean
    features and training labels of their followers and of their followees.
    """
    is_train = col("reviewed_at") < lit(train_before)
    split = (
        when(isnull("is_spam"), "unlabelled").when(is_train, "train").otherwise("test")
    )
    labels = reviews.select("user_id", "is_spam", split.alias("split"))
    user_cols = ["in_graph", *LINK_FEATURES, *PROFILE_FEATURES]
    users = materialize(
        user_features(edges, profiles)
        .join(labels, "user_id", "full")
        .filter("in_graph = 1 OR split IS NOT NULL")
        .fillna({"split": "unlabelled", **dict.fromkeys(user_cols, 0.0)})
        .selectExpr(
            "*",
            "double(split = 'train' AND is_spam) AS known_spam",
            "double(split = 'train' AND NOT is_spam) AS known_good",
        )
    )
    follows = materialize(distinct_non_loop_edges(edges))
    features, neighbour_cols = users, []
    for user_key, neighbour_key in (("follower", "followee"), ("followee", "follower")):
        means = _aggregate_neighbour_features(follows, users, user_key, neighbour_key)
        features = features.join(means, "user_id", "left")
        neighbour_cols += means.columns[1:]
    features = materialize(features.fillna(0.0, neighbour_cols))
    model = fit_probability(
        features.filter("split = 'train'"), user_cols + neighbour_cols, "is_spam"
    )
    scored = features.withColumn("spam_score", model.probability)
    report = ranking_quality(scored.filter("split = 'test'"), "spam_score", "is_spam")
    report["iterations"] = model.iterations
    return Learned(scored.select("user_id", "split", "spam_score"), report)


def _aggregate_neighbour_features(
    follows: DataFrame, users: DataFrame, user_key: str, neighbour_key: str
) -> DataFrame:
    neighbours = users.select(col("user_id").alias(neighbour_key), *_NEIGHBOUR_FEATURES)
    means = [
        (deterministic_sum(x) / count("*")).alias(f"{neighbour_key}_{x}")
        for x in _NEIGHBOUR_FEATURES
    ]
    return (
        skew_join(follows, neighbours, neighbour_key)
        .groupBy(col(user_key).alias("user_id"))
        .agg(*means)
    )
