"""Tests for operator scalability: few shuffles, short lineage and no skewed tasks."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit, spark_partition_id
from rookery.operators import propagation, ranking, structure
from rookery.plans import seeds, tiles
from rookery.plans.checkpoints import (
    IterationState,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from rookery.plans.graph import open_graph
from rookery.plans.ordering import SortedGroups, count_up_to, top_k_per_group
from rookery.plans.sessions import fixed_partition_settings, planned_with
from rookery.plans.settings import MAX_TASK_ROWS, choose_num_partitions, get_setting
from rookery.plans.skew import HotKeys, skew_join, two_sided_skew_join
from tests.support.frames import assert_same_rows, frame, collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def round_plans(monkeypatch, plan_of) -> list[str]:
    """Record the physical plan of each iteration in the test, excluding cached subplans."""
    plans = []
    original_advance = IterationState.advance

    def record_plan(state, df, *aggregates):
        with planned_with(df, fixed_partition_settings(state.partitions)) as planned_df:
            plans.append(strip_cached_subplans(plan_of(planned_df)))
        return original_advance(state, df, *aggregates)

    monkeypatch.setattr(IterationState, "advance", record_plan)
    return plans


def strip_cached_subplans(plan: str) -> str:
    uncached_lines, cache_scan_depth = [], None
    for line in plan.splitlines():
        depth = len(re.match(r"[ :+-]*", line).group())
        if cache_scan_depth is None or depth <= cache_scan_depth:
            cache_scan_depth = depth if "InMemoryTableScan" in line else None
            uncached_lines.append(line)
    return "\n".join(uncached_lines)


def make_ring(spark, size=60):
    return spark.range(size).selectExpr(
        "id AS follower", f"(id + 1) % {size} AS followee"
    )


def list_scratch_entries(spark) -> set[Path]:
    return set(Path(urlparse(get_scratch_root(spark)).path).iterdir())


def test_shortlist_messages_are_deduplicated_before_shuffle(tiny_tasks, round_plans):
    initial_candidates = tiny_tasks.range(60).selectExpr(
        "id AS user_id", "'games' AS topic", "3D AS freq", "id AS src"
    )
    propagation.propagate_shortlists(
        make_ring(tiny_tasks), initial_candidates, iterations=2
    )
    map_stage = round_plans[-1].split("InMemoryTableScan")[0].rsplit("Exchange", 1)[1]
    assert re.search(
        r"HashAggregate\(keys=\[user_id.*number.*functions=\[\]", map_stage
    )


def test_graph_counts_scans_edges_once(spark, plan_of):
    assert plan_of(structure.graph_counts(make_ring(spark))).count("Range") == 1


def test_top_k_limit_is_applied_before_shuffle(spark, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        structure.top_followed(make_ring(spark), k=5)
    )
    per_group = top_k_per_group(make_ring(spark), ["followee"], 3, "follower")
    assert re.search("WindowGroupLimit.*Partial", plan_of(per_group))


def test_hot_follower_edges_are_partitioned_evenly(tiny_tasks):
    edges = tiny_tasks.range(3000).selectExpr("0L AS follower", "id AS followee")
    with open_graph(edges) as graph:
        partition_sizes = (
            graph.to_followees.pairs.groupBy(spark_partition_id()).count().collect()
        )
    assert (
        len(partition_sizes) == 3
        and max(row["count"] for row in partition_sizes) < 1500
    )


def test_only_hot_keys_are_salted(tiny_tasks):
    df = tiny_tasks.range(900).selectExpr("if(id < 300, 0, id) AS key", "id")
    hot_keys = HotKeys.find(df, ["key"])
    assert (
        hot_keys.scatter(df)
        .groupBy(hot_keys.salted_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 40
    )
    assert hot_keys.replicate(df.filter("key > 0")).count() == 600
    assert not HotKeys.find(df, ["id"])


def test_duplicate_rows_are_spread_across_salts(tiny_tasks):
    duplicates = tiny_tasks.range(900, numPartitions=9).selectExpr("0 AS key")
    assert HotKeys.find(duplicates, ["key"]).scatter(duplicates).distinct().count() >= 8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(tiny_tasks, how):
    left = tiny_tasks.range(200).selectExpr(
        "nullif(least(id, id % 4 + 20), 23) AS key", "id"
    )
    right = tiny_tasks.range(22).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_rows(
        skew_join(left, right, "key", how)
    ) == collect_sorted_rows(left.join(right, "key", how))


def test_two_sided_skew_join_matches_regular_join(tiny_tasks):
    left = tiny_tasks.range(90).selectExpr("id div 40 AS key", "id AS a")
    right = tiny_tasks.range(90).selectExpr("2 - id div 40 AS key", "id AS b")
    assert collect_sorted_rows(
        two_sided_skew_join(left, right, "key")
    ) == collect_sorted_rows(left.join(right, "key"))


def test_lag_and_row_number_continue_across_slices(tiny_tasks):
    df = tiny_tasks.range(100).selectExpr("id div 90 AS key", "id")
    groups = (
        SortedGroups.of(df, ["key"], "id")
        .with_previous("before", "id")
        .with_position("n")
    )
    assert groups.sliced.filter("key = 0").select("_slice").distinct().count() > 1
    expected = [(i // 90, i, i - 1 if i % 90 else None, i % 90 + 1) for i in range(100)]
    assert collect_sorted_rows(groups.rows) == expected


def test_count_up_to_generates_full_sequence_across_blocks(spark):
    sequences = count_up_to(frame(spark, "n bigint", [(0,), (1,), (9000,)]), "n", "i")
    summary = sequences.groupBy("n").agg(
        count("*"), count_distinct("i"), F.min("i"), F.max("i")
    )
    assert collect_sorted_rows(summary) == [
        (1, 1, 1, 1, 1),
        (9000, 9000, 9000, 1, 9000),
    ]


def test_seed_sets_are_processed_in_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(seeds, "SETS_PER_PASS", 2)
    watch_lists = frame(spark, "watch_lists", [("a", 0), ("b", 1), ("c", 2)])
    ranks = ranking.personalized_pagerank(make_ring(spark), watch_lists, iterations=0)
    assert collect_sorted_rows(ranks) == [("a", 0, 1.0), ("b", 1, 1.0), ("c", 2, 1.0)]


def test_partition_count_respects_max_task_rows(spark):
    num_rows = 10**12
    assert choose_num_partitions(spark, 0) == choose_num_partitions(spark, 100) == 1
    assert num_rows / choose_num_partitions(spark, num_rows) <= get_setting(
        spark, MAX_TASK_ROWS
    )


def test_dense_graph_uses_fewer_partitions_without_changing_ranks(tiny_tasks):
    tiny_tasks.conf.set(MAX_TASK_ROWS, "100")
    edges = tiny_tasks.range(900).selectExpr(
        "id % 30 AS follower", "id div 30 AS followee"
    )
    with open_graph(edges) as graph:
        assert graph.partitions < choose_num_partitions(tiny_tasks, 900)
        ranks = dict(collect_sorted_rows(ranking.pagerank(graph, iterations=2)))
    assert ranks == pytest.approx(dict.fromkeys(range(30), 1 / 30))


def test_power_iteration_recovers_from_cache_eviction(spark):
    edges = make_ring(spark).union(frame(spark, "follow_edges", [(0, 7), (9, 99)]))
    with open_graph(edges) as graph:
        iteration = ranking.PowerIteration(graph)
        iteration.run(2)
        spark.catalog.clearCache()
        ranks = collect_sorted_rows(iteration.run(2).select("user_id", "rank"))
    assert_same_rows(ranks, collect_sorted_rows(ranking.pagerank(edges, iterations=4)))


def test_operators_do_not_modify_session_conf(tiny_tasks):
    original_conf = tiny_tasks.conf.getAll
    with open_graph(make_ring(tiny_tasks)) as graph:
        graph.side_by_side(*[lambda: ranking.pagerank(graph, iterations=2)] * 2)
    assert tiny_tasks.conf.getAll == original_conf


def test_isolated_session_inherits_conf_without_modifying_parent(tiny_tasks):
    original_conf = tiny_tasks.conf.getAll
    with planned_with(make_ring(tiny_tasks), fixed_partition_settings(2)) as planned_df:
        assert planned_df.sparkSession.conf.getAll == {
            **original_conf,
            **fixed_partition_settings(2),
        }
        assert tiny_tasks.conf.getAll == original_conf


def test_materialize_does_not_unpersist_input(spark):
    cached_df = make_ring(spark, 7).persist()
    assert materialize(cached_df).count() == 7 and cached_df.storageLevel.useMemory
    cached_df.unpersist()


def test_iterative_self_joins_truncate_lineage_and_keep_one_checkpoint(spark):
    initial_entries = list_scratch_entries(spark)
    state = IterationState(spark, 1)
    state.advance(spark.range(5).withColumn("n", lit(1).cast("long")))
    for _ in range(35):
        doubled = state.frame.join(state.frame.toDF("id", "m"), "id").selectExpr(
            "id", "n + m AS n"
        )
        aggregates = state.advance(doubled, expr("max(n) AS n"))
    assert aggregates == {"n": 2**35}
    assert len(list_scratch_entries(spark) - initial_entries) == 1


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    initial_entries = list_scratch_entries(spark)
    with scratch_scope():
        assert (
            materialize(ranking.pagerank(make_ring(spark), iterations=2)).count() == 60
        )
    assert list_scratch_entries(spark) == initial_entries and outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_shortlists_are_sent_only_to_interested_users(spark, monkeypatch):
    receivers = set()
    original_gathered = propagation.Graph.gathered

    def record_receivers(graph, messages, combine):
        receivers.update(collect_sorted_rows(messages.select("user_id", "topic")))
        return original_gathered(graph, messages, combine)

    monkeypatch.setattr(propagation.Graph, "gathered", record_receivers)
    initial_candidates = [
        (1, "games", 5.0, 1),
        (1, "music", 5.0, 1),
        (2, "games", 3.0, 2),
    ]
    actual = propagation.propagate_shortlists(
        frame(spark, "follow_edges", [(1, 2), (1, 2), (1, 3), (1, 1)]),
        frame(
            spark,
            "user_id bigint, topic string, freq double, src bigint",
            initial_candidates,
        ),
    )
    assert receivers == {(2, "games")}
    assert_same_rows(
        collect_sorted_rows(actual), [*initial_candidates, (2, "games", 5.0, 1)]
    )


def test_hot_follower_does_not_force_shuffle_of_all_users(tiny_tasks, round_plans):
    edges = tiny_tasks.range(90).selectExpr(
        "if(id < 40, 0, id) AS follower", "id % 30 AS followee"
    )
    with open_graph(edges) as graph:
        ranking.pagerank(graph, iterations=2)
        messages = graph.to_distinct_followees.send(
            graph.users.selectExpr("user_id", "-user_id AS x")
        )
        actual = collect_sorted_rows(messages.select("sender", "user_id", "x"))
    assert actual == collect_sorted_rows(edges.distinct().selectExpr("*", "-follower"))
    assert round_plans[-1].count("ENSURE_REQUIREMENTS") == 1


def test_short_adjacency_lists_are_not_split_in_sparse_graph(tiny_tasks):
    tiny_tasks.conf.set(MAX_TASK_ROWS, "100")
    edges = tiny_tasks.range(400).selectExpr(
        "id div 4 AS follower", "id % 100 AS followee"
    )
    min_sizes = tiles.TwoHopPaths.of(edges).tiles.agg(
        F.min(F.size("ends")).alias("shortest")
    )
    assert min_sizes.count() >= 40 and collect_sorted_rows(
        min_sizes.select("shortest").distinct()
    ) == [(4,)]


def test_unchanged_candidates_are_not_resent(spark, monkeypatch):
    initial_candidates = [
        (1, "games", 5.0, 1),
        (2, "games", 3.0, 2),
        (2, "music", 3.0, 2),
    ]
    initial_candidates = frame(
        spark,
        "user_id bigint, topic string, freq double, src bigint",
        initial_candidates,
    )
    with open_graph(frame(spark, "follow_edges", [(1, 2), (2, 3)])) as graph:
        senders = []
        original_send = graph.to_followees.send

        def record_senders(values):
            senders.append(
                collect_sorted_rows(
                    values.selectExpr("user_id", "best_0 >= 0", "best_1 >= 0")
                )
            )
            return original_send(values)

        monkeypatch.setattr(graph.to_followees, "send", record_senders)
        propagation.propagate_topics(graph, initial_candidates)
    assert senders[1:] == [[(2, True, None)]]


def test_graph_counts_repartitions_before_aggregating(tiny_tasks, plan_of):
    tiny_tasks.conf.set(MAX_TASK_ROWS, "20")
    counts = structure.graph_counts(make_ring(tiny_tasks))
    first_stage = plan_of(counts).rsplit("Exchange", 1)[1]
    assert "Aggregate" not in first_stage and ", 9)" in first_stage
    assert collect_sorted_rows(counts) == [(60, 60)]


def test_materialize_works_with_application_level_conf_in_session(spark):
    builder = type(spark).Builder()
    session = builder.config("spark.task.maxFailures", "7").getOrCreate()
    assert materialize(session.range(3)).count() == 3


def test_large_input_split_is_repartitioned_before_counting_degrees(
    tiny_tasks, round_plans
):
    tiny_tasks.conf.set(MAX_TASK_ROWS, "20")
    with open_graph(make_ring(tiny_tasks).coalesce(1), message_width=2) as graph:
        assert collect_sorted_rows(graph.users) == [(user, 1, 1) for user in range(60)]
    first_stage = round_plans[0].rsplit("Exchange", 1)[1]
    assert "Aggregate" not in first_stage and ", 6)" in first_stage
