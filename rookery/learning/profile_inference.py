"""Impute missing topic profiles from the profiles of neighbouring users."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from rookery.functions.numeric import deterministic_sum
from rookery.learning.models import MODEL_DECIMALS, Learned
from rookery.model import PROFILE_TOTAL, TOPICS
from rookery.operators.profiles import average_valid_profiles
from rookery.plans.graph import Graph, left_join_state, open_graph

# Smoothing pseudo-count: shrinks neighbour means towards the global mean when there are few samples.
_PRIOR_USERS = 2


def infer_profiles(
    edges: DataFrame | Graph,
    profiles: DataFrame,
    hold_out_every: int = 5,
    topics: Sequence[str] = TOPICS,
) -> Learned:
    """Predict `(user_id, held_out, <topics>)` for users whose profile is missing or held out.

    Each prediction is the mean profile plus a learned linear combination of the one-hop and two-hop
    neighbours' deviations from it. Profiles whose id is divisible by `hold_out_every` are held out
    from training. The report compares the holdout RMSE with a baseline that predicts the mean.
    """
    with open_graph(edges) as graph:
        user_state = graph.new_state()
        valid_profiles = average_valid_profiles(profiles, topics).withColumn(
            "has_profile", lit(True)
        )
        holdout_condition = f"user_id % {hold_out_every} = 0"
        flagged_users = left_join_state(
            graph.users.select("user_id"), valid_profiles
        ).selectExpr(
            "user_id",
            *topics,
            f"has_profile IS NOT NULL AND {holdout_condition} AS held_out",
            f"has_profile IS NOT NULL AND NOT {holdout_condition} AS known",
        )
        uniform_share = PROFILE_TOTAL / len(topics)
        mean_exprs = [
            f"round(coalesce(avg(if(known, {t}, NULL)), {uniform_share}D), {MODEL_DECIMALS})"
            for t in topics
        ]
        means = user_state.advance(
            flagged_users, *(expr(sql).alias(t) for sql, t in zip(mean_exprs, topics))
        )
        deviation_exprs = [
            f"if(known, {t} - {means[t]}D, 0D) AS own_{t}" for t in topics
        ]
        features = _add_neighbour_features(
            graph, user_state.frame.selectExpr("*", *deviation_exprs), topics
        )

    near_weight, far_weight = _fit_weights(features.filter("known"), topics)
    raw_scores = {
        t: f"greatest({means[t]}D + {near_weight}D * near_{t} + {far_weight}D * far_{t}, 1e-9)"
        for t in topics
    }
    scale = f"{PROFILE_TOTAL}D / ({' + '.join(raw_scores.values())})"
    predictions = features.filter("NOT known").selectExpr(
        "user_id",
        "held_out",
        *topics,
        *(f"{raw_scores[t]} * {scale} AS guess_{t}" for t in topics),
    )

    def build_rmse_sql(prediction_exprs: dict[str, str]) -> str:
        squared_error = " + ".join(
            f"pow({t} - {prediction_exprs[t]}, 2)" for t in topics
        )
        return f"sqrt(avg(({squared_error}) / {len(topics)}))"

    report = predictions.filter("held_out").selectExpr(
        "count(*) AS held_out",
        build_rmse_sql({t: f"guess_{t}" for t in topics}) + " AS rmse",
        build_rmse_sql({t: f"{means[t]}D" for t in topics}) + " AS rmse_of_mean",
    )
    inferred_profiles = predictions.selectExpr(
        "user_id", "held_out", *(f"guess_{t} AS {t}" for t in topics)
    )
    return Learned(inferred_profiles, report.first().asDict())


def _add_neighbour_features(
    graph: Graph, users: DataFrame, topics: Sequence[str]
) -> DataFrame:
    """Add the mean deviation of known one-hop (`near_`) and two-hop (`far_`) neighbours.

    The two-hop aggregate includes the user's own profile, which is subtracted to prevent target
    leakage. Otherwise the model would rely on a signal that users without a profile do not have.
    """
    state = graph.new_state()
    deviation_sums = [deterministic_sum(f"own_{t}").alias(f"sum_{t}") for t in topics]
    messages = graph.to_neighbours.send(users.filter("known"))
    one_hop = messages.groupBy("user_id").agg(
        *deviation_sums, count("*").alias("n_known")
    )
    state.advance(left_join_state(users, one_hop).fillna(0, one_hop.columns[1:]))

    smoothed_count = f"(n_known + {_PRIOR_USERS})"
    leave_one_out_count = f"(n_known + {_PRIOR_USERS - 1})"
    two_hop = (
        graph.to_neighbours.send(state.frame)
        .groupBy("user_id")
        .agg(
            *(
                deterministic_sum(f"sum_{t} / {smoothed_count}").alias(f"plain_{t}")
                for t in topics
            ),
            *(
                deterministic_sum(f"sum_{t} / {leave_one_out_count}").alias(
                    f"echoed_{t}"
                )
                for t in topics
            ),
            deterministic_sum(f"1 / {leave_one_out_count}").alias("echo"),
            count("*").alias("n_neighbours"),
        )
    )
    near_exprs = [f"sum_{t} / {smoothed_count} AS near_{t}" for t in topics]
    far_exprs = [
        f"coalesce(if(known, echoed_{t} - echo * own_{t}, plain_{t})"
        f" / (n_neighbours + {_PRIOR_USERS}), 0D) AS far_{t}"
        for t in topics
    ]
    state.advance(
        left_join_state(state.frame, two_hop).selectExpr(
            *users.columns, *near_exprs, *far_exprs
        )
    )
    return state.frame


def _fit_weights(training_data: DataFrame, topics: Sequence[str]) -> list[float]:
    """Fit the `near` and `far` weights, shared across all topics, using ridge regression."""
    moment_exprs = [
        f"coalesce(sum({' + '.join(f'{a}_{t} * {b}_{t}' for t in topics)}), 0D)"
        for a in ("near", "far")
        for b in ("near", "far", "own")
    ]
    moments = np.array(training_data.selectExpr(*moment_exprs).first()).reshape(2, 3)
    ridge = np.eye(2)
    return (
        np.linalg.solve(moments[:, :2] + ridge, moments[:, 2])
        .round(MODEL_DECIMALS)
        .tolist()
    )
