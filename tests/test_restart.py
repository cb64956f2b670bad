from itertools import pairwise

import pytest

from rookery.jobs.rank_and_recommend import resumable_rank_and_recommend
from rookery.operators.ranking import pagerank
from tests.support.frames import frame


@pytest.fixture
def inputs(spark):
    edges = frame(spark, "follow_edges", [*pairwise(range(7)), (0, 2), (3, 1)])
    profiles = [(user, 9.0 - user, 1.0, 0.0) for user in range(7)]
    return edges, frame(spark, "user_topics", profiles)


@pytest.fixture
def paths(tmp_path):
    return [str(tmp_path / name) for name in ("state", "ranks", "picks")]


def test_resume_rejects_checkpoint_from_different_input(inputs, paths):
    edges, profiles = inputs
    resumable_rank_and_recommend(edges, profiles, *paths, stop_after=1)
    with pytest.raises(ValueError, match="other edges or profiles"):
        resumable_rank_and_recommend(edges.filter("follower > 0"), profiles, *paths)
