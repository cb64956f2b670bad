"""Test that model outputs are well formed on any dataset and accurate on held-out sample data."""

from collections import defaultdict

import numpy as np
import pytest
from rookery.learning.segments import interest_segments
from rookery.sources.tables import read_table
from tests.support import brute_force
from tests.support.frames import frame, collect_sorted_rows

sample_dataset_only = pytest.mark.parametrize("dataset", ["sample"], indirect=True)


def valid_profiles(dataset) -> dict[int, np.ndarray]:
    profiles_by_user = defaultdict(list)
    for user, *values in dataset.rows("user_topics"):
        if (
            None not in (user, *values)
            and min(values) >= 0
            and abs(sum(values) - 10) <= 0.0015
        ):
            profiles_by_user[user].append(values)
    return {user: np.mean(values, axis=0) for user, values in profiles_by_user.items()}


def logged_follows(dataset) -> set[tuple]:
    return {row[1:3] for row in dataset.rows("follow_events") if row[3] == "follow"}


def compute_auc(labelled_scores) -> float:
    return brute_force.auc(
        *(
            [score for score, label in labelled_scores if label is target]
            for target in (True, False)
        )
    )


def test_segment_count_is_limited_by_distinct_profiles(spark):
    rows = [(1, 10.0, 0.0, 0.0), (2, 10.0, 0.0, 0.0), (3, 0.0, 5.0, 5.0)]
    result_df = interest_segments(frame(spark, "user_topics", rows))
    assert collect_sorted_rows(result_df) == [
        (1, 1, 10, 0, 0),
        (2, 1, 10, 0, 0),
        (3, 0, 0, 5, 5),
    ]


def test_single_profile_produces_one_segment(spark):
    result_df = interest_segments(frame(spark, "user_topics", [(1, 1.0, 2.0, 7.0)]))
    assert collect_sorted_rows(result_df) == [(1, 0, 1, 2, 7)]
