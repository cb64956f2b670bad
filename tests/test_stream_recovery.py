"""Streaming jobs recover from mid-batch failures and preserve their side outputs."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, unix_micros

from rookery.sources import buckets
from rookery.sources.files import Files
from rookery.streaming.activity import FollowBacks, FollowBursts, TrendingAccounts
from rookery.streaming.ingest import EdgeIngest
from rookery.streaming.interests import WeeklyInterests
from tests.support.frames import frame, collect_sorted_rows, september_datetime


def make_event(
    event_id, follower, followee, minute, event_type="follow", delay=timedelta(hours=1)
):
    event_time = september_datetime(1, 0, minute)
    return event_id, follower, followee, event_type, event_time, event_time + delay


def run_with_crash(
    spark, make_job, batches, table_name, monkeypatch, schema_name="follow_events"
):
    """Process two batches, failing the second just before `table_name` commits, then retrying."""
    for batch_id, rows in enumerate(batches):
        job = make_job()
        batch_df = frame(spark, schema_name, rows)
        job.deliver(batch_df, f"{job.path}/inbox/{batch_id}")
        stream = job.read_inbox(batch_df, f"{job.path}/inbox/*")
        if batch_id == 1:
            original_write_text = Files.write_text

            def fail_on_commit(fs, path, *args):
                if f"/{table_name}/commits/" in path:
                    raise OSError("lost the connection")
                original_write_text(fs, path, *args)

            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Files, "write_text", fail_on_commit)
                job.catch_up(stream)
        make_job().catch_up(stream)
    return collect_sorted_rows(make_job().result())


def test_late_follow_merges_two_published_bursts(spark, tmp_path, monkeypatch):
    burst_events = [make_event(minute, 1, minute, minute) for minute in (0, 1, 11, 12)]
    batches = [
        burst_events,
        [make_event(20, 1, 1, 6, delay=timedelta(hours=48)), burst_events[0]],
    ]

    def make_job():
        return FollowBursts(spark, str(tmp_path), min_follows=2)

    bursts = run_with_crash(spark, make_job, batches, "open_sessions", monkeypatch)
    assert bursts == [(1, september_datetime(1), september_datetime(1, 0, 12), 5, 4)]


def run_with_lost_commit(spark, job, batches, schema_name):
    """Process each batch twice, as Spark does if it stops before writing to the commit log."""
    for batch_id, rows in enumerate(batches):
        batch_df = frame(spark, schema_name, rows)
        job.deliver(batch_df, f"{job.path}/inbox/{batch_id}")
        stream = job.read_inbox(batch_df, f"{job.path}/inbox/*")
        job.catch_up(stream)
        for commit_file in Path(job.path).glob(f"checkpoints/*/commits/*{batch_id}*"):
            commit_file.unlink()
        job.catch_up(stream)
    return collect_sorted_rows(job.result())


INITIAL_EDGES = [(1, 8), (2, 8), (8, 3)]
EVENT_LOADS = [
    [make_event(1, 1, 9, 0)],
    [make_event(2, 2, 8, 1, "unfollow"), make_event(3, 9, 4, 1)],
]


def test_trending_accounts_recover_from_crash(spark, tmp_path, monkeypatch):
    batches = [
        [make_event(1, 1, 9, 0)],
        [make_event(1, 1, 9, 0), make_event(2, 2, 9, 1)],
    ]
    job = TrendingAccounts(spark, str(tmp_path))
    trending = run_with_crash(spark, lambda: job, batches, "trending", monkeypatch)
    assert [row[1:] for row in trending] == [(1, 9, 2, 0, 2)] * 4


def test_weekly_interests_recover_from_crash(spark, tmp_path, monkeypatch):
    posts = [(i, 1, "games", september_datetime(2)) for i in range(2)]
    job = WeeklyInterests(spark, str(tmp_path))
    actual = run_with_crash(
        spark, lambda: job, [posts[:1], posts], "interests", monkeypatch, "posts"
    )
    assert [row[2:] for row in actual] == [("games", 2, 10.0)]


def test_ingest_is_idempotent_on_batch_replay(spark, tmp_path):
    batches = [[(1, "a", "1\t2")], [(2, "b", "1\t2"), (3, "b", "3\t4")]]
    job = EdgeIngest(spark, str(tmp_path))
    assert run_with_lost_commit(spark, job, batches, "edge_lines") == [(1, 2), (3, 4)]


def test_hot_pair_is_matched_exactly_once_across_multiple_tasks(spark, tmp_path):
    events = [
        (
            2 * day + is_follow_back,
            1 + is_follow_back,
            2 - is_follow_back,
            "follow",
            *[september_datetime(day, is_follow_back)] * 2,
        )
        for day in range(1, 25, 3)
        for is_follow_back in (0, 1)
    ]
    job = FollowBacks(spark, str(tmp_path))
    actual = run_with_lost_commit(spark, job, [events], "follow_events")
    assert actual == [(2 * day, 2 * day + 1, 1, 2, 3600) for day in range(1, 25, 3)]
    assert job.result().select("_metadata.file_name").distinct().count() > 1


def test_late_and_future_dated_events_go_to_side_output(spark, tmp_path):
    delay_hours = (-1, 0, 48, 49)
    events = [
        make_event(i, i, 9, 0, delay=timedelta(hours=delay))
        for i, delay in enumerate(delay_hours)
    ]
    job = TrendingAccounts(spark, str(tmp_path))
    trending = job.replay(
        frame(spark, "follow_events", events * 2), unix_micros("received_at"), 1
    )
    assert [row[1:] for row in collect_sorted_rows(trending)] == [(1, 9, 2, 0, 2)] * 4
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "untimely"))) == [
        events[0],
        events[3],
    ]


def test_ingest_deduplicates_edges_and_quarantines_each_malformed_line_once(
    spark, tmp_path
):
    lines = [
        (i, "crawl.txt", line) for i, line in enumerate(["1\t2", "bad", "01\t2", "1 3"])
    ]
    job = EdgeIngest(spark, str(tmp_path))
    assert collect_sorted_rows(
        job.replay(frame(spark, "edge_lines", lines), col("line_id"), 2)
    ) == [(1, 2)]
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_rows(quarantine.select("line")) == [("1 3",), ("bad",)]


def test_follow_back_state_deduplicates_recent_follows_and_evicts_expired(
    spark, tmp_path
):
    events = [
        (1, 5, 6, "follow", *[september_datetime(1)] * 2),
        (2, 1, 2, "follow", *[september_datetime(10)] * 2),
        (3, 7, 8, "follow", *[september_datetime(13)] * 2),
    ]
    late_events = [(4, 2, 1, "follow", september_datetime(11), september_datetime(13))]
    job = FollowBacks(spark, str(tmp_path))
    assert run_with_lost_commit(spark, job, [events, late_events], "follow_events") == [
        (2, 4, 1, 2, 86400)
    ]
    state_df = spark.read.parquet(
        str(max((tmp_path / "recent_follows" / "data").iterdir()))
    )
    assert collect_sorted_rows(state_df.select("event_id")) == [(2,), (3,), (4,)]
