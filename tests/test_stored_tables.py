"""Tests for versioned tables and the merge and refresh jobs built on them."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from rookery.jobs import refreshing
from rookery.jobs.encoding import EdgeEncoder
from rookery.jobs.purging import purge_spam_accounts
from rookery.operators.history import edges_as_of, follow_periods
from rookery.sources.files import Files
from rookery.sources.readers import read_typed_edges
from rookery.sources.versioned import VersionedTable
from tests.support.frames import frame, collect_sorted_rows, september_datetime


def make_key_value_frame(spark, *rows):
    return frame(spark, "id bigint, value string", rows)


def make_event(event_id, follower, followee, event_type, day):
    return (
        event_id,
        follower,
        followee,
        event_type,
        september_datetime(day),
        september_datetime(30),
    )


@pytest.mark.parametrize(("changes_per_merge", "lookup"), [(2, ["id"]), (16, [])])
def test_all_versions_remain_readable(spark, tmp_path, changes_per_merge, lookup):
    table = VersionedTable(spark, str(tmp_path), ["id"], changes_per_merge, lookup)
    table.replace(make_key_value_frame(spark, (1, "a"), (2, "b")))
    table.upsert(
        make_key_value_frame(spark, (2, "B"), (3, "c")),
        delete=make_key_value_frame(spark, (1, None), (2, None)),
    )
    table.upsert(
        make_key_value_frame(spark, (1, "again")),
        delete=make_key_value_frame(spark, (3, None)),
    )
    table.upsert(make_key_value_frame(spark, (4, "d")))
    assert collect_sorted_rows(table.read(0)) == [(1, "a"), (2, "b")]
    assert collect_sorted_rows(table.read(1)) == [(2, "B"), (3, "c")]
    assert collect_sorted_rows(table.read()) == [(1, "again"), (2, "B"), (4, "d")]
    assert collect_sorted_rows(table.read(matching=spark.range(2, 4))) == [(2, "B")]
    assert collect_sorted_rows(table.upserted(2)) == [(1, "again")]


def test_lookup_shuffles_only_keys_and_prunes_buckets(tiny_tasks, tmp_path, capsys):
    table = VersionedTable(tiny_tasks, str(tmp_path), ["id"], lookup=["id"])
    table.replace(tiny_tasks.range(300).selectExpr("id", "string(id) AS value"))
    matched_df = table.read(matching=tiny_tasks.range(7, 8))
    matched_df.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.split("\n\n")[0].count("Exchange") == 1 and "Bucketed: true" in plan
    assert re.search(r"PushedFilters: \[In\(_bucket, \[-1,\d\]\)", plan)
    assert collect_sorted_rows(matched_df) == [(7, "7")]
    buckets_per_file = [
        set(pq.read_table(path)["_bucket"].to_pylist())
        for path in tmp_path.rglob("part-*.parquet")
    ]
    assert sorted(map(list, buckets_per_file)) == [[bucket] for bucket in range(10)]


def test_small_upserts_avoid_snapshot_rewrite_and_directory_listing(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), ["id"], changes_per_merge=2)
    table.replace(spark.range(100).selectExpr("id", "'old' AS value"))
    with monkeypatch.context() as patch:
        patch.delattr(Files, "names")
        for version in (1, 2, 3):
            table.upsert(
                make_key_value_frame(spark, (version, "new")),
                delete=make_key_value_frame(spark, (10 * version, None)),
            )
        assert collect_sorted_rows(table.read().groupBy("value").count()) == [
            ("new", 3),
            ("old", 94),
        ]
    assert [int(Path(folder).name[:12]) for folder in table.expired_folders(3)] == [
        1,
        2,
        2,
    ]


def test_encoding_is_idempotent_and_independent_of_batch_boundaries(spark, tmp_path):
    raw_lines = ["b a", "short", "007 7 extra", " a", "a b"]
    lines = frame(
        spark, "edge_lines", [(i, "file", text) for i, text in enumerate(raw_lines)]
    )
    encoder = EdgeEncoder(spark, str(tmp_path))
    for batch_id, predicate in [
        (0, "line_id < 2"),
        (1, "line_id >= 2"),
        (1, "line_id >= 2"),
        (0, "true"),
    ]:
        encoder.apply(lines.filter(predicate), batch_id)
    assert dict(collect_sorted_rows(encoder.dictionary.read())) == {
        "b": 1,
        "a": 2,
        "007": 3,
        "7": 4,
        "": 5,
    }
    assert collect_sorted_rows(read_typed_edges(spark, encoder.edges_path)) == [
        (1, 2),
        (2, 1),
        (3, 4),
        (5, 2),
    ]


def test_purge_preserves_duplicates_and_nulls(spark, tmp_path):
    reviews = frame(
        spark, "user_id bigint, is_spam boolean", [(1, True), (2, False), (3, None)]
    )
    edges = frame(
        spark, "follow_edges", [(1, 2), (4, 1), (None, 1), (None, 3), (2, 3), (2, 3)]
    )
    report = purge_spam_accounts(reviews, {"edges": edges}, str(tmp_path))
    assert collect_sorted_rows(report) == [("edges", 3, 3, 1, 1)]
    retained_edges = spark.read.parquet(str(tmp_path / "edges.parquet"))
    assert collect_sorted_rows(retained_edges) == [(None, 3), (2, 3), (2, 3)]


def test_upsert_of_existing_version_is_noop(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    table.upsert(make_key_value_frame(spark, (1, "first")), version=1)
    table.upsert(make_key_value_frame(spark, (1, "second")), version=1)
    assert collect_sorted_rows(table.read()) == [(1, "first")]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    table.replace(make_key_value_frame(spark, (1, "a")))
    with pytest.raises(PySparkException):
        failing_expr = expr("if(id < 8, 'x', raise_error('stop'))")
        table.replace(spark.range(9).withColumn("value", failing_expr))
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_refresh_writes_only_changed_recommendations(spark, tmp_path):
    schema = "user_id bigint, recommended_user bigint, post_frequency double"
    published = refreshing.open_published_table(spark, str(tmp_path))
    published.replace(frame(spark, schema, [(1, 1, 5.0), (2, 1, 5.0), (3, 3, 4.0)]))
    new_rows = [(1, 1, 5.0), (2, 2, 8.0), (4, 0, 0.0)]
    changes = refreshing.refresh_recommendations(
        published, frame(spark, schema, new_rows)
    )
    assert collect_sorted_rows(changes) == [
        (2, 1, 5.0, 2, 8.0),
        (4, None, None, 0, 0.0),
    ]
    assert collect_sorted_rows(published.read()) == new_rows


def test_follow_periods_reconstruct_point_in_time_snapshots(spark):
    event_rows = [
        make_event(1, 1, 2, "unfollow", 5),
        make_event(2, 3, 4, "follow", 5),
        make_event(3, 1, 2, "follow", 8),
    ]
    edges = frame(spark, "follow_edges", [(1, 2)])
    events = frame(spark, "follow_events", event_rows)
    periods = follow_periods(edges, events)
    timestamps = [expr(f"timestamp'2025-09-0{day}'") for day in (4, 5, 9)]
    snapshots = [
        collect_sorted_rows(edges_as_of(periods, timestamp)) for timestamp in timestamps
    ]
    added_edge = (3, 4, september_datetime(5))
    assert snapshots == [
        [(1, 2, None)],
        [added_edge],
        [(1, 2, september_datetime(8)), added_edge],
    ]
