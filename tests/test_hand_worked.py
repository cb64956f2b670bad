"""Small test cases with expected results computed by hand, independently of any SQL."""

from datetime import date, timedelta

from pyspark.sql.functions import col, unix_micros

from rookery.learning.backtest import recommendation_backtest
from rookery.operators import neighbourhoods, profiles, propagation, ranking, structure
from rookery.operators.history import follow_periods
from rookery.operators.timelines import home_timelines
from rookery.streaming.activity import FollowBacks
from rookery.streaming.interests import WeeklyInterests
from tests.support.frames import (
    assert_same_rows,
    frame,
    collect_sorted_rows,
    september_datetime,
)

# The edge (1, 2) is duplicated, and user 10 is a dangling vertex with no outgoing edges.
EDGES = [(1, 2), (1, 2), (1, 10), (2, 10), (3, 1)]
RANKS = [(1, 0.3), (2, 0.2), (3, 0.1), (10, 0.4)]
CANDIDATES_SCHEMA = "user_id bigint, topic string, freq double, src bigint"


def edges(spark, rows=EDGES):
    return frame(spark, "follow_edges", rows)


def test_adjacency_keeps_duplicates_in_numeric_order(spark):
    adjacency_df = structure.adjacency(edges(spark))
    assert collect_sorted_rows(adjacency_df) == [
        (1, "2,2,10", 3),
        (2, "10", 1),
        (3, "1", 1),
    ]


def test_pagerank_step_and_intermediate_terms(spark):
    ranks_df = frame(spark, "user_id bigint, rank double", RANKS)
    assert collect_sorted_rows(ranking.dangling_mass(edges(spark), ranks_df)) == [
        (0.4,)
    ]
    # Each user gets 0.15 / 4 + 0.85 * 0.4 / 4 = 0.1225, plus 0.85 of their incoming contributions.
    expected = [
        (1, 0.3, 0.1, 0.4, 0.2075),
        (2, 0.2, 0.2, 0.4, 0.2925),
        (3, 0.1, 0.0, 0.4, 0.1225),
        (10, 0.4, 0.3, 0.4, 0.3775),
    ]
    assert_same_rows(
        collect_sorted_rows(ranking.pagerank_step(edges(spark), ranks_df)), expected
    )


def test_every_vertex_gets_one_complete_profile(spark):
    rows = [(1, 1.0, None, 2.0), (1, 4.0, float("nan"), 1.0), (99, 9.0, 9.0, 9.0)]
    result_df = profiles.vertex_topics(
        edges(spark, [(1, 2)]), frame(spark, "user_topics", rows)
    )
    assert collect_sorted_rows(result_df) == [(1, 4.0, 0.0, 2.0), (2, 0.0, 0.0, 0.0)]


def test_candidates_propagate_to_followees_and_replace_only_lower_ranked_ones(spark):
    current_rows = [
        (1, "games", 5.0, 1),
        (2, "games", 5.0, 2),
        (3, "games", 5.0, 3),
        (3, "music", 4.0, 3),
    ]
    candidates_df = frame(spark, CANDIDATES_SCHEMA, current_rows)
    incoming_df = propagation.select_best_follower_candidates(
        edges(spark), candidates_df
    )
    assert collect_sorted_rows(incoming_df) == [
        (1, "games", 5.0, 3),
        (1, "music", 4.0, 3),
        (2, "games", 5.0, 1),
        (10, "games", 5.0, 2),
    ]
    expected = [
        (1, "games", 5.0, 3, True),
        *((*row, False) for row in current_rows[1:]),
    ]
    assert (
        collect_sorted_rows(propagation.merge_candidates(candidates_df, incoming_df))
        == expected
    )


def test_hubs_and_authorities_single_iteration(spark):
    # Authority scores are the in-degrees (1, 2, 0, 2) / 5.
    # Hub scores sum those in-degrees over outgoing edges: (6, 2, 1, 0) / 9.
    expected = [(1, 6 / 9, 0.2), (2, 2 / 9, 0.4), (3, 1 / 9, 0.0), (10, 0.0, 0.4)]
    assert_same_rows(
        collect_sorted_rows(ranking.hubs_and_authorities(edges(spark), iterations=1)),
        expected,
    )


def test_two_hop_neighbourhoods(spark):
    suggestions_df = neighbourhoods.friend_of_friend_suggestions(
        edges(spark, [*EDGES, (3, 2), (4, 1)])
    )
    assert collect_sorted_rows(suggestions_df) == [
        (3, 1, 10, 2),
        (4, 1, 2, 1),
        (4, 2, 10, 1),
    ]
    expected = [(1, 3, 1, 1 / 3), (2, 2, 1, 1.0), (3, 1, 0, 0.0), (10, 2, 1, 1.0)]
    assert_same_rows(
        collect_sorted_rows(neighbourhoods.clustering_coefficients(edges(spark))),
        expected,
    )


def test_timeline_includes_only_posts_within_follow_period(spark):
    events = [
        (1, 5, 1, "follow", september_datetime(2), september_datetime(9)),
        (2, 5, 1, "unfollow", september_datetime(5), september_datetime(9)),
    ]
    periods_df = follow_periods(
        edges(spark, [(1, 1)]), frame(spark, "follow_events", events)
    )
    posts_df = frame(
        spark,
        "posts",
        [(day, 1, None, september_datetime(day)) for day in (1, 2, 3, 3, 5)],
    )
    expected = [
        (5, 1, 3, 1, september_datetime(3)),
        (5, 2, 2, 1, september_datetime(2)),
    ]
    assert collect_sorted_rows(home_timelines(periods_df, posts_df)) == expected


def test_backtest_counts_only_new_recommendations(spark):
    topics_df = frame(spark, "user_topics", [(1, 3.0, 0.0, 0.0), (3, 9.0, 0.0, 0.0)])
    events_df = frame(
        spark, "follow_events", [(1, 1, 3, "follow", None, september_datetime(1))]
    )
    # The topic strategy recommends user 3 to both users. With the popularity strategy,
    # only user 3 has an account left that they do not already follow.
    result_df = recommendation_backtest(edges(spark), topics_df, events_df)
    assert collect_sorted_rows(result_df) == [
        ("popular", 1, 1, 0, 0.0),
        ("topic", 2, 1, 1, 1.0),
    ]


def test_follow_backs_match_only_within_one_day(spark, tmp_path):
    noon = september_datetime(1, 12)
    delays = (0, 1, 86_400, 86_401)
    events = [
        (i, 2, 1, "follow", *[noon + timedelta(seconds=delay)] * 2)
        for i, delay in enumerate(delays)
    ]
    events = frame(
        spark,
        "follow_events",
        [*events, *[(9, 1, 2, "follow", noon, september_datetime(3))] * 2],
    )
    result_df = FollowBacks(spark, str(tmp_path)).replay(
        events, unix_micros("received_at"), loads=2
    )
    assert collect_sorted_rows(result_df) == [(9, 1, 1, 2, 1), (9, 2, 1, 2, 86_400)]


def test_weekly_interest_is_retracted_when_other_topics_dominate(spark, tmp_path):
    tags = [" Games", "music", "music", "MUSIC", "music", "cooking"]
    posts = [(i, 1, tag, september_datetime(7)) for i, tag in enumerate(tags)]
    posts.append((9, 1, "games", september_datetime(8)))
    result_df = WeeklyInterests(spark, str(tmp_path)).replay(
        frame(spark, "posts", posts), col("post_id")
    )
    assert collect_sorted_rows(result_df) == [
        (1, date(2025, 9, 1), "music", 4, 8.0),
        (1, date(2025, 9, 8), "games", 1, 10.0),
    ]
