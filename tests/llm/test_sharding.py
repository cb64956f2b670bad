import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from rookery.llm import queries
from rookery.llm.sharding import interleave_shards, write_shards
from tests.llm.support import check_and_collect, stored, with_conflicting_columns
from tests.support.frames import frame, collect_sorted_rows

DOCS_SCHEMA = "doc_id bigint, source string, text string"


def assert_evenly_mixed(assignments, n_shards):
    """Assert that `(source, shard, slot)` assignments are balanced and stratified by source."""
    shard_sizes = Counter(shard for _, shard, _ in assignments)
    assert set(shard_sizes) <= set(range(n_shards))
    assert (
        max(shard_sizes.values()) - min(shard_sizes[shard] for shard in range(n_shards))
        <= 1
    )
    expected_slots = sorted(
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    )
    assert sorted(row[1:] for row in assignments) == expected_slots
    source_shard_counts = Counter(row[:2] for row in assignments)
    for source, total in Counter(row[0] for row in assignments).items():
        assert all(
            abs(
                source_shard_counts[source, x]
                - total * shard_sizes[x] / len(assignments)
            )
            <= 2
            for x in shard_sizes
        )


@pytest.mark.parametrize("shards", [1, 7, 1000])
def test_shards_preserve_source_distribution(tiny_tasks, shards):
    sources = ["hot"] * 400 + ["b"] * 70 + [None] * 35 + ["null"] * 21 + ["rare"]
    rows = [(i, source, "text") for i, source in enumerate(sources)]
    rows += [
        rows[0],
        rows[0],
        (None, "b", None),
        (None, "b", ""),
        (0, "b", "x" * 10**6),
    ]
    result_df = interleave_shards(
        with_conflicting_columns(frame(tiny_tasks, DOCS_SCHEMA, rows)), shards
    )
    sharded_rows = list(
        check_and_collect(
            result_df, "doc_id", "source", "text", "shard", "slot"
        ).elements()
    )
    assert Counter(row[:3] for row in sharded_rows) == Counter(rows)
    assert_evenly_mixed([(row[1], *row[3:]) for row in sharded_rows], shards)


def test_order_depends_on_seed_but_not_input_order_or_partitioning(spark, tiny_tasks):
    rows = [(i, str(i % 3), "") for i in range(100)]
    baseline = collect_sorted_rows(
        interleave_shards(frame(spark, DOCS_SCHEMA, rows), 4)
    )
    assert baseline == collect_sorted_rows(
        interleave_shards(frame(tiny_tasks, DOCS_SCHEMA, rows[::-1]).repartition(5), 4)
    )
    assert baseline != collect_sorted_rows(
        interleave_shards(frame(spark, DOCS_SCHEMA, rows), 4, seed=1)
    )


def test_written_shards_are_in_slot_order(tiny_tasks, tmp_path):
    docs_df = frame(tiny_tasks, DOCS_SCHEMA, [(i, "web", "") for i in range(40)])
    write_shards(interleave_shards(docs_df, 2), str(tmp_path / "out"))
    for shard in range(2):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("part-*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(20))


def test_empty_input(spark):
    assert not interleave_shards(frame(spark, DOCS_SCHEMA, []), 3).collect()


def test_mixed_shards_query_distributes_all_documents_evenly(spark, corpus):
    rows = collect_sorted_rows(queries.mixed_shards(spark, corpus))
    texts = sorted(stored(corpus, "documents", "doc_id", "text"))
    expected = [
        (i, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for i, text in texts
    ]
    assert [row[:4] for row in rows] == expected and {row[6] for row in rows} == {None}
    assert_evenly_mixed([(row[7], *row[4:6]) for row in rows], 40)
