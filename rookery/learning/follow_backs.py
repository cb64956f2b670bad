"""Predict which one-way follows will be reciprocated."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rookery.learning.features import (
    LINK_FEATURES,
    PROFILE_FEATURES,
    logged_follows,
    user_features,
)
from rookery.learning.models import Learned, fit_probability, ranking_quality
from rookery.model import EDGE_KEY, TOPICS
from rookery.operators.structure import neighbour_relations
from rookery.plans.checkpoints import materialize
from rookery.plans.skew import join_edge_endpoints


def follow_back_prediction(
    edges: DataFrame, profiles: DataFrame, events: DataFrame, hold_out_every: int = 5
) -> Learned:
    """Score every one-way follow as `(follower, followee, held_out, returned, probability)`.

    The `returned` label is true if `events` contains the reverse follow. Features cover both users'
    link structure and topic similarity; none come from `events`. Pairs whose follower id is
    divisible by `hold_out_every` form the holdout set, which is used only for evaluation.
    """
    unreciprocated = neighbour_relations(edges).filter("follows AND NOT followed")
    one_way_edges = unreciprocated.selectExpr(
        "user_id AS follower", "other AS followee"
    )
    follow_backs = logged_follows(events).selectExpr(
        "followee AS follower", "follower AS followee", "true AS returned"
    )
    labelled = one_way_edges.join(follow_backs, EDGE_KEY, "left").selectExpr(
        *EDGE_KEY,
        f"follower % {hold_out_every} = 0 AS held_out",
        "returned IS NOT NULL AS returned",
    )
    pairs = materialize(
        join_edge_endpoints(
            labelled, materialize(user_features(edges, profiles)), skewed_like=edges
        )
    )
    features = [
        f"{endpoint}_{name}"
        for endpoint in EDGE_KEY
        for name in (*LINK_FEATURES, *PROFILE_FEATURES)
    ]
    features.append(
        " + ".join(f"follower_{topic} * followee_{topic}" for topic in TOPICS)
    )
    model = fit_probability(pairs.filter("NOT held_out"), features, "returned")
    scored = pairs.select(
        *EDGE_KEY, "held_out", "returned", model.probability.alias("probability")
    )
    metrics = ranking_quality(scored.filter("held_out"), "probability", "returned")
    return Learned(scored, metrics | {"iterations": model.iterations})
