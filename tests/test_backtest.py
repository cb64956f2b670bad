"""Test that the most-followed new account is found exactly without scanning all users' follows."""

from collections import Counter

from rookery.learning import backtest
from tests.support.frames import frame, collect_sorted_rows


def test_ranking_is_scanned_only_for_users_following_all_top_accounts(
    spark, monkeypatch
):
    scanned_users = []
    original_count_up_to = backtest.count_up_to

    def spy_count_up_to(users_df, *args):
        scanned_users.extend(row.follower for row in users_df.collect())
        return original_count_up_to(users_df, *args)

    monkeypatch.setattr(backtest, "count_up_to", spy_count_up_to)
    followee_counts = {100: 70, 101: 63, 102: 62, 103: 61, 104: 1, 1: 1}
    edges = [
        (user, account) for user, n in followee_counts.items() for account in range(n)
    ] * 2
    users = [0, *followee_counts]
    in_degrees = Counter(account for _, account in edges)
    ranking = sorted(in_degrees, key=lambda account: (-in_degrees[account], account))
    candidates = {
        user: [x for x in ranking if x != user and (user, x) not in edges]
        for user in users
    }
    events = [
        (user, user, x[0], "follow", None, None) for user, x in candidates.items() if x
    ]
    result_df = backtest.recommendation_backtest(
        frame(spark, "follow_edges", edges),
        frame(spark, "user_topics", [(user, 5.0, 0.0, 0.0) for user in users]),
        frame(spark, "follow_events", events),
    )
    assert collect_sorted_rows(result_df) == [
        ("popular", 6, 6, 6, 1.0),
        ("topic", 7, 2, 0, 0.0),
    ]
    assert sorted(scanned_users) == [100, 101, 102]
