"""Small synthetic edge-case tables with malformed rows, ties, boundary values and hot keys."""

from __future__ import annotations

from datetime import timedelta
from itertools import pairwise, product
from math import nan
from random import Random

from tests.support.frames import september_datetime

HUB = 7
LOWEST, HIGHEST = -(2**63), 2**63 - 1
USER_IDS = [0, HUB, -3, LOWEST, HIGHEST, 2**40, *range(10, 54)]
CHAIN = list(range(100, 113))
RING = [200, 201, 202, 203]

# Synthetic input lines, deliberately corrupted for testing.
IRREGULAR_EDGE_LINES = [
    *(
        "\ufeff10\t11",
        "follower\tfollowee",
        "# page 2",
        "",
        " ",
        "\t",
        "10",
        "10\t",
        "\t10",
    ),
    *(
        " 10\t11",
        "10\t11 ",
        "10 11",
        "10  \t 11",
        "10\x0b11",
        "10\x0c11",
        "10\xa011",
        "10,11",
    ),
    *(
        "10\t\t11",
        "10\t11\t",
        "10\t11\tnote",
        "010\t+11",
        "0\t-0",
        "+010\t0011",
        "10.0\t11",
    ),
    *(
        '"10"\t"11"',
        "10\tNULL",
        "10\t1e1",
        "10\t11\u2028",
        "10\t11\x85",
        "10\x1c11",
        "10\t\x0011",
    ),
    *(
        f"{HIGHEST}\t{LOWEST}",
        f"{HIGHEST + 1}\t10",
        f"{'0' * 30}12\t10",
        "\u0661\u0662\t10",
    ),
    *(
        "@Caf\xe9\t@cafe\u0301",
        "10\t\U0001f3b2",
        "10\t\uff5e",
        "10\t11\t" + "x " * 20_000,
    ),
]
IRREGULAR_TOPIC_LINES = [
    *(
        "user_id\tgames\tmovies\tmusic",
        "",
        "10",
        "11\t\t\t",
        "12\tn/a\t2,5\t1.0%",
        " 13\t1\t2\t7",
    ),
    *(
        "014\t1e0\t.5\t+8.5E+0",
        "15\tNaN\tInfinity\t5d",
        "16\t 3\t3 \t4.",
        "17 1 2 7",
        "\t1\t2\t7",
    ),
    *("18\t-1\t0x1p3\t9\textra", f"{HIGHEST + 1}\t1\t2\t7"),
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = Random(1)
    edges = _make_edges(rng)
    profiles = _make_profiles(rng)
    edge_lines = IRREGULAR_EDGE_LINES * 2 + [
        f"{a}\t{b}" for a, b in _make_edges(rng) if a % 3
    ]
    topic_lines = IRREGULAR_TOPIC_LINES + [
        "\t".join(map(str, row)) for row in _make_profiles(rng)
    ]
    review_labels = [True, False, False, None]
    return {
        "follow_edges": edges,
        "user_topics": profiles,
        "edge_lines": [
            (i, f"edges-{i % 3}.txt", line) for i, line in enumerate(edge_lines)
        ]
        + [(10**6, "only-blank.txt", "")],
        "topic_lines": [
            (i, f"topics-{i % 2}.txt", line) for i, line in enumerate(topic_lines)
        ],
        "follow_events": _make_events(rng, edges),
        "topic_updates": _make_updates(rng),
        "posts": _make_posts(rng),
        "account_reviews": [
            (user, rng.choice(review_labels), september_datetime(rng.randint(15, 25)))
            for user in [*USER_IDS, 999]
        ],
        "watch_lists": [("a", HUB), ("a", HUB), ("a", 0), ("A", CHAIN[-1]), ("A", None)]
        + [("it's", RING[0]), ("it's", RING[2]), ("it's", 999), ("gone", 999)],
        "community_runs": [
            (rng.choice(USER_IDS), "run", rng.choice([1, 2, None])) for _ in USER_IDS
        ]
        + [(user, "RUN", 1) for user in [*USER_IDS, *CHAIN, 300, 300, None]]
        + [(999, "outside", 1)],
    }


def _make_edges(rng: Random) -> list[tuple]:
    edges = [(rng.choice(USER_IDS), rng.choice(USER_IDS)) for _ in range(110)]
    edges += [(user, HUB) for user in USER_IDS] * 2 + [
        (HUB, user) for user in USER_IDS[:40]
    ]
    edges += [(user, 0) for user in USER_IDS[15:]] + [
        (0, user) for user in USER_IDS[20:]
    ]
    edges += [(10, 11)] * 40
    edges += [
        *pairwise(CHAIN),
        (CHAIN[-1], 12),
        (13, RING[0]),
        *pairwise([*RING, RING[0]]),
    ]
    edges += [
        (300, 300),
        (14, 301),
        (301, 301),
        (15, 302),
        (310, 311),
        (311, 310),
        (320, 321),
    ]
    edges += [*product(range(20, 32), (400, 401, 402)), *product(range(24, 36), (403,))]
    rng.shuffle(edges)
    return edges


def _make_profile(rng: Random) -> tuple:
    low, high = sorted(rng.choices(range(9), k=2))
    return float(low), float(high - low), float(10 - high)


def _make_profiles(rng: Random) -> list[tuple]:
    rows = [
        (user, *_make_profile(rng)) for user in [*USER_IDS[:-6], *RING, 999, 10, 11, 12]
    ]
    rows += [(user, 9.5 if user == CHAIN[0] else 3.0, 0.5, 0.0) for user in CHAIN]
    rows += [(13, nan, 5.0, 5.0), (50, None, 4.0, 6.0)]
    rows += [(51, -1.0, 70.0, 30.0), (52, nan, None, nan)]
    rows += [
        (300, 3.3335, 3.3335, 3.334),
        (301, 3.334, 3.334, 3.334),
        (None, None, None, None),
    ]
    return rows + [(None, 1.0, 2.0, 7.0)] * 20 + [(20, 2.0, 4.0, 4.0)] * 30


def _make_events(rng: Random, edges: list[tuple]) -> list[tuple]:
    second = timedelta(seconds=1)
    two_days = timedelta(hours=48)
    event_types = ["follow"] * 5 + ["unfollow"] * 3 + ["mute", "FOLLOW", None]
    delays = [second * 5] * 5 + [
        second * 0,
        -second,
        two_days,
        two_days + second / 10**6,
    ]
    pairs = (
        edges + [(b, a) for a, b in edges] + [(500, 501), (None, HUB), (10, None)] * 20
    )
    pairs = rng.choices(pairs, k=200) + [(10, 11), (11, 10)] * 50
    raw_events = [
        (
            *pair,
            rng.choice(event_types),
            september_datetime(rng.randint(4, 12), rng.choice([0, 6, 23])),
        )
        + (rng.choice([*delays, two_days * 3]),)
        for pair in pairs
    ]
    # Daylight saving time starts in the test time zone on the night of September 6-7.
    noon = september_datetime(6, 12)
    follow_back_delays = (0, 1, 86_400, 86_401)
    raw_events += [(600, 601, "follow", noon, two_days)]
    raw_events += [
        (601, 600, "follow", noon + second * delay, second)
        for delay in follow_back_delays
    ]
    # One session whose middle event arrives two days late, then a pause just over the session gap.
    offsets = [*range(0, 6300, 300), *range(6301, 6330)]
    raw_events += [
        (
            602,
            offset % 7,
            "follow",
            noon + second * offset,
            two_days if offset == 3000 else second,
        )
        for offset in offsets
    ]
    raw_events += [
        (320, 321, "unfollow", noon, second),
        (300, 300, "unfollow", noon, second),
    ]
    events_by_arrival = sorted(
        ((*row[:4], row[3] + row[4]) for row in raw_events), key=lambda row: row[4]
    )
    events_by_arrival.append((10, 12, "follow", None, september_datetime(20)))
    events = [(i, *row) for i, row in enumerate(events_by_arrival)]
    return events + rng.sample(events, 30) + [events[50]] * 30


def _make_updates(rng: Random) -> list[tuple]:
    users = [*USER_IDS[:25], *CHAIN[4:6], 998, None, *[HUB] * 12]
    rows = [
        (
            i,
            rng.choice(users),
            *_make_profile(rng),
            i % 4 == 0,
            september_datetime(rng.randint(1, 4)),
        )
        for i in range(70)
    ]
    return [*rows, *rows[:5], (70, 40, nan, None, 9.0, False, september_datetime(9))]


def _make_posts(rng: Random) -> list[tuple]:
    tags = [
        "games",
        " Games ",
        "MOVIES",
        "movies",
        "music",
        "\tmusic",
        "mu\u017fic",
        "",
        " ",
        None,
    ]
    sunday_night = september_datetime(7, 23, 59, 59)
    monday = september_datetime(8)
    authors = [*USER_IDS[:20], None, 999, *[HUB] * 10]
    posts = [(rng.choice(authors), rng.choice(tags)) for _ in range(200)]
    posts += [(user, f"CAF\xc9 {user % 19}") for user in USER_IDS[20:]]
    posts += [(user, "long " * 500) for user in CHAIN]
    rows = [
        (i, *post, rng.choice([sunday_night, monday])) for i, post in enumerate(posts)
    ]
    return rows + rows[:10] + [rows[3]] * 40
