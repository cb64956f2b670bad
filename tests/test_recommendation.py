from itertools import pairwise

import pytest

from rookery.operators.profiles import profile_interests
from tests.support.frames import frame

# Each case is a disjoint graph: edges, (games, movies, music) profiles, expected recommendations.
CASES = {
    "the earlier topic wins a tie": (
        [(11, 15), (19, 15)],
        {11: (8, 1, 1), 19: (1, 8, 1), 15: (4, 4, 2)},
        {15: (11, 8.0)},
    ),
    "the higher id wins a tie within a topic": (
        [(21, 25), (29, 25)],
        {21: (8, 1, 1), 29: (8, 1, 1), 25: (4, 4, 2)},
        {25: (29, 8.0), 21: (21, 8.0)},
    ),
    "no profile gives user 0 and no edge gives no row": (
        [(31, 32)],
        {31: (8, 1, 1), 37: (9, 1, 0)},
        {32: (0, 0.0), 37: None},
    ),
    "an uninterested user passes nothing on": (
        [(41, 42), (42, 43)],
        {41: (9, 1, 0), 42: (2.9, 7.1, 0), 43: (6, 2, 2)},
        {43: (43, 6.0)},
    ),
    "the threshold itself is an interest": (
        [(51, 52), (52, 53)],
        {51: (9, 1, 0), 52: (3, 7, 0), 53: (6, 2, 2)},
        {53: (51, 9.0)},
    ),
    "a candidate travels ten steps and no more": (
        list(pairwise(range(61, 73))),
        dict.fromkeys(range(62, 73), (6, 2, 2)) | {61: (9, 1, 0)},
        {71: (61, 9.0), 72: (72, 6.0)},
    ),
}


def test_threshold_must_be_positive(spark):
    with pytest.raises(ValueError, match="threshold"):
        profile_interests(frame(spark, "user_topics", []), threshold=0)
