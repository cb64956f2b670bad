import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rookery.llm import queries
from rookery.llm.repeats import remove_duplicate_substrings
from rookery.llm.suffix_arrays import MergedRuns, Shard, compute_lcp, build_suffix_array
from tests.llm.support import (
    check_and_collect,
    documents,
    frozen,
    random_words,
    runs,
    stored,
)
from tests.support.frames import collect_sorted_rows

BYTE_STRING_LISTS = st.lists(
    st.lists(st.sampled_from(b"\0a\xff"), max_size=90).map(bytes), min_size=1
)


def brute_force_repeats(rows, length):
    """Return `(doc_id, removed_spans, kept_bytes)` per row, removing previously seen byte windows."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data, removed_positions = (text or "").encode(), set()
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_positions.update(range(start, start + length))
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte for i, byte in enumerate(data) if i not in removed_positions
        )
        results[doc_id, text] = frozen([doc_id, runs(removed_positions), kept_bytes])
    return [results[row] for row in rows]


def collect_removed_spans(spark, rows, **options) -> Counter:
    result_df = remove_duplicate_substrings(documents(spark, rows), **options)
    return check_and_collect(result_df, "doc_id", "removed_spans", "kept_bytes")


@settings(deadline=None, database=None)
@given(BYTE_STRING_LISTS, st.integers(1, 40))
def test_suffix_array_and_lcp_match_brute_force(strings, max_lcp):
    shard = Shard.of(strings + strings[:2])
    suffixes = [
        shard.data[i : i + suffix_length].tobytes()
        for i, suffix_length in enumerate(shard.left)
    ]
    suffix_array = build_suffix_array(shard)
    assert suffix_array.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    adjacent_pairs = zip(suffix_array, suffix_array[1:])
    expected = [
        min(len(commonprefix([suffixes[a], suffixes[b]])), max_lcp)
        for a, b in adjacent_pairs
    ]
    assert compute_lcp(shard, suffix_array, max_lcp)[suffix_array].tolist() == [
        0,
        *expected,
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sets(st.sampled_from([bytes([a, b]) for a in b"\0x\xff" for b in b"\0 y"]))
    )
)
def test_merged_runs_flags_previously_seen_keys(key_sets):
    merged, seen = MergedRuns(), set()
    for run in map(sorted, key_sets):
        assert merged.add(np.array(run, "S2")).tolist() == [key in seen for key in run]
        seen.update(run)


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(100, 1 << 20), (100, 900), (12, 300)]
)
def test_matches_brute_force_regardless_of_shard_boundaries(
    tiny_tasks, length, shard_bytes
):
    rng = random.Random(length)
    passages = [" ".join(random_words(rng, n)) for n in (3, 15, 18, 40, 200)] + [
        "né 😀 " * 30,
        "\0" * 150,
    ]
    texts = [
        "".join(
            rng.choice([rng.choice(passages), " ".join(random_words(rng, 9))])
            for _ in range(4)
        )
        for _ in range(60)
    ]
    texts += [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "y" * 100,
        "y" * 101,
        "ab" * 40_000,
        *[texts[0]] * 25,
    ]
    texts += [
        (" ".join(random_words(rng, n)) * 100)[: length + 7 * n] for n in range(1, 20)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [rows[3], rows[3], (None, texts[1]), (2**40, texts[2])]
    actual = collect_removed_spans(
        tiny_tasks, rows, length=length, shard_bytes=shard_bytes
    )
    assert actual == Counter(brute_force_repeats(rows, length))


def test_deduplicates_substring_across_texts_with_same_doc_id(spark):
    actual = collect_removed_spans(
        spark, [(1, "0123456789a"), (1, "0123456789b")], length=10
    )
    assert sorted(len(kept_bytes) for _, _, kept_bytes in actual) == [1, 11]


def test_empty_input(spark):
    assert not collect_removed_spans(spark, [])


def test_repeated_passages_query_matches_brute_force(spark, corpus):
    expected = []
    for doc_id, spans, kept_bytes in brute_force_repeats(
        stored(corpus, "documents", "doc_id", "text"), 100
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                n_removed + len(kept_bytes),
                n_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert collect_sorted_rows(queries.repeated_passages(spark, corpus)) == sorted(
        expected
    )
