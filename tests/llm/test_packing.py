import random
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rookery.llm import queries
from rookery.llm.bin_packing import plan_bins
from rookery.llm.packing import chunk_documents, assemble_sequences, pack_chunks
from tests.llm.support import (
    check_and_collect,
    documents,
    random_words,
    stored,
    with_conflicting_columns,
)
from tests.support.frames import frame, collect_sorted_rows


def expected_pieces(tokenizer, rows, capacity):
    """Yield `(doc_id, piece, start, length, ids)` per chunk, splitting full chunks off the end."""
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 2], "<u4")
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def count_sequences(placements, capacity):
    """Count the sequences in `(sequence_id, offset, length)` placements, asserting no gaps."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 10**12)), st.integers(1, 40))
def test_plan_bins_assigns_each_item_exactly_once(histogram, n_groups):
    assigned_counts = Counter()
    for count, lengths in plan_bins(histogram, 60, n_groups):
        assert count > 0 and sum(lengths) <= 60
        for length in lengths:
            assigned_counts[length] += count
    assert assigned_counts == histogram


def test_plan_bins_uses_fewer_bins_than_greedy_packing():
    # Greedy longest-first packing would pair the length-40 items and need 3,500 bins.
    assert sum(count for count, _ in plan_bins({40: 3000, 30: 6000}, 100, 9)) == 3000


def test_documents_round_trip_through_packed_sequences(tiny_tasks, tokenizer):
    rng = random.Random(0)
    rows = [(i, " ".join(random_words(rng, rng.randrange(25)))) for i in range(80)]
    rows += [
        rows[0],
        (None, "x"),
        (0, None),
        (81, ""),
        (82, " a" * 31),
        (83, " a" * 32),
        (84, " é" * 9000),
    ]
    packed_df = pack_chunks(
        chunk_documents(documents(tiny_tasks, rows), 2, 32), 32, groups=8
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    unpacked_chunks = [
        (
            *row[:4],
            bytes(
                sequences[row.sequence_id][
                    4 * row.offset : 4 * (row.offset + row.length)
                ]
            ),
        )
        for row in packed_rows
    ]
    assert Counter(unpacked_chunks) == Counter(expected_pieces(tokenizer, rows, 32))
    count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 32
    )


def test_chunks_with_invalid_length_get_null_placement(spark):
    rows = [(1, 0, None), (2, 0, 0), (3, 0, 11), (4, 0, 10)]
    chunks_df = with_conflicting_columns(
        frame(spark, "doc_id bigint, piece bigint, length bigint", rows)
    )
    actual = check_and_collect(
        pack_chunks(chunks_df, 10), "doc_id", "sequence_id", "offset"
    )
    assert set(actual) == {(1, None, None), (2, None, None), (3, None, None), (4, 0, 0)}


def test_empty_input(spark, tokenizer):
    assert not queries.build_packing_manifest(documents(spark, [])).collect()


def test_packed_sequences_query_returns_expected_chunks_with_low_padding(
    spark, corpus, tokenizer
):
    chunks = list(
        expected_pieces(tokenizer, stored(corpus, "documents", "doc_id", "text"), 1024)
    )
    rows = collect_sorted_rows(queries.packed_sequences(spark, corpus))
    assert [row[:5] for row in rows] == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    )
    n_sequences = count_sequences([(*row[5:], row[3]) for row in rows], 1024)
    assert n_sequences <= 1.02 * sum(chunk[3] for chunk in chunks) / 1024
