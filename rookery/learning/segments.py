"""Audience segmentation by k-means clustering of user topic profiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, col, lit, struct

from rookery.learning.models import MODEL_DECIMALS
from rookery.model import TOPICS
from rookery.operators.profiles import average_valid_profiles
from rookery.plans.checkpoints import materialize


def interest_segments(
    profiles: DataFrame,
    n_segments: int = 6,
    restarts: int = 2,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Return `(user_id, segment, centre_<topic>...)` for every user with a valid profile.

    Centres come from the lowest-cost of `restarts` k-means runs and are numbered in coordinate
    order. There are fewer than `n_segments` segments if there are fewer distinct profiles.
    """
    points = materialize(average_valid_profiles(profiles, topics))
    centres = _fit_centres(points, n_segments, restarts, topics)
    candidates = [
        struct(
            sum((col(topic) - x) ** 2 for topic, x in zip(topics, centre)).alias(
                "distance"
            ),
            lit(segment).alias("segment"),
            *(
                lit(value).alias(f"centre_{topic}")
                for topic, value in zip(topics, centre)
            ),
        )
        for segment, centre in enumerate(centres)
    ]
    nearest = points.select("user_id", array_min(array(*candidates)).alias("nearest"))
    return nearest.select("user_id", "nearest.*").drop("distance")


def _fit_centres(
    points: DataFrame, n_segments: int, restarts: int, topics: Sequence[str]
) -> list[tuple[float, ...]]:
    # k-means samples its initial centres per partition, so for reproducibility the partition count
    # depends only on the data: 10 for a million profiles, 1,000 for ten billion.
    n_partitions = math.ceil(math.sqrt(points.count()) / 100)
    if n_partitions == 0:
        return [(0.0,) * len(topics)]
    partitioned = points.repartition(n_partitions, "user_id").sortWithinPartitions(
        "user_id"
    )
    vectors = VectorAssembler(inputCols=list(topics), outputCol="features").transform(
        partitioned
    )
    # The block solver fails when there are fewer distinct points than centres.
    models = [
        KMeans(k=n_segments, seed=seed, initSteps=3, tol=0.01, solver="row").fit(
            vectors
        )
        for seed in range(restarts)
    ]
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.6g}")
    )
    centres = (
        centre.round(MODEL_DECIMALS).tolist() for centre in best_model.clusterCenters()
    )
    return sorted(set(map(tuple, centres)))
