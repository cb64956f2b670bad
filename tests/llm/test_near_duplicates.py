import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from rookery.llm import queries
from rookery.llm.near_duplicates import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from rookery.llm.signatures import PartEnum
from tests.llm.support import check_and_collect, documents, random_words, stored
from tests.support.frames import collect_sorted_rows


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def brute_force_near_duplicates(rows, shingle_size, threshold_percent):
    """Return `(doc_id, n_shingles, component_id)` by comparing all pairs that share a shingle."""
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    inverted_index = {}
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index.setdefault(shingle, []).append(doc_id)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    for (a, b), n_shared in overlaps.items():
        if (
            100 * n_shared
            >= threshold_percent
            * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared)
            and b not in components[a]
        ):
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    )


def mutate_words(rng, words, n_changes):
    words = list(words)
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = random_words(rng, 1, 10**6)[0]
    return words


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "17/20", "19/20"])
def test_sets_at_threshold_share_required_signatures(threshold):
    rng = np.random.default_rng(0)
    scheme = PartEnum(Fraction(threshold))

    def compute_signatures(hashes):
        return {
            x
            for band in scheme.bands(len(hashes))
            for x in scheme.signatures(np.sort(hashes), band)
        }

    for union_size in [*range(2, 200), 1000, 5000]:
        values = rng.integers(0, 2**64, union_size, np.uint64)
        max_distance = int(union_size * (1 - scheme.threshold))
        for n_left_only in {0, max_distance // 2, max_distance} if max_distance else ():
            left = values[: union_size - max_distance + n_left_only]
            right = values[n_left_only:]
            min_shared = max(
                scheme.fewest_shared(len(left)), scheme.fewest_shared(len(right))
            )
            assert (
                len(compute_signatures(left) & compute_signatures(right))
                >= min_shared
                > 0
            )


@pytest.mark.parametrize(
    ("size", "percent", "block"), [(4, 85, 400_000), (1, 80, 2500)]
)
def test_matches_brute_force_when_clusters_exceed_tile_size(
    spark, size, percent, block
):
    rng = random.Random(size)
    original = random_words(rng, 120)
    boilerplate = random_words(rng, 60)
    chain = [random_words(rng, 150)]
    for _ in range(25):
        chain.append(mutate_words(rng, chain[-1], 12 // size))
    texts = chain + [
        mutate_words(rng, original, rng.randrange(24 // size)) for _ in range(70)
    ]
    texts += [boilerplate + random_words(rng, rng.randrange(1, 30)) for _ in range(50)]
    texts += [original[:n] for n in (1, 2, 3, 4, 5, 9, 10, 20, 23, 27)]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), map(" ".join, texts)))
    result = jaccard_join(documents(spark, rows), size, percent / 100, block)
    expected = brute_force_near_duplicates(rows, size, percent)
    assert (
        collect_sorted_rows(
            result.members.select("doc_id", "n_shingles", "component_id")
        )
        == expected
    )
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in rows}
    for a, b, similarity in collect_sorted_rows(result.links):
        assert (
            similarity
            == len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b])
            >= percent / 100
        )


def test_every_link_option_returns_all_edges_and_degrees(spark):
    rng = random.Random(7)
    original = random_words(rng, 100)
    texts = [
        " ".join(mutate_words(rng, original, rng.randrange(12))) for _ in range(40)
    ]
    rows = list(enumerate([*texts, *texts[:6], "alone", "twice", "Twice", "", None]))
    shingle_sets = {doc_id: shingles(text, 1) for doc_id, text in rows}
    representatives = {
        a: min(
            b
            for b in shingle_sets
            if b == a or shingle_sets[a] and shingle_sets[b] == shingle_sets[a]
        )
        for a in shingle_sets
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    degrees = Counter(doc_id for pair in edges for doc_id in pair)

    result = jaccard_join(
        documents(spark, rows), 1, 0.8, block_shingles=4000, every_link=True
    )
    representative_edges = [
        (a, b) for a, b in edges if (representatives[a], representatives[b]) == (a, b)
    ]
    assert len(texts) < len(representative_edges)
    assert (
        collect_sorted_rows(result.links.select("doc_id", "other_id"))
        == representative_edges
    )
    members = collect_sorted_rows(
        result.members.select("doc_id", "representative_id", "n_links")
    )
    assert members == [
        (doc_id, representatives[doc_id], degrees[doc_id]) for doc_id in shingle_sets
    ]


LONG_TEXT = " ".join(random_words(random.Random(0), 60_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, None),
    (3, " \t\n"),
    (4, "One two"),
    (5, "one\x0bTWO "),
    (5, "one\x0bTWO "),
    (5, "other"),
    (6, "É"),
    (7, "é"),
    (None, "OTHER"),
    (None, "alone"),
    (8, LONG_TEXT),
    (9, LONG_TEXT + " more"),
    (10, "twice"),
    (10, "twice"),
]


def test_groups_edge_case_rows(tiny_tasks):
    result_df = near_duplicate_groups(documents(tiny_tasks, EDGE_CASE_ROWS))
    component_ids = [1, 2, 3, 4, 4, 4, 5, 6, 7, 5, None, 8, 8, 10, 10]
    expected = [
        (i, len(shingles(text, 5)), component_id)
        for (i, text), component_id in zip(EDGE_CASE_ROWS, component_ids)
    ]
    assert check_and_collect(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated = check_and_collect(
        drop_near_duplicates(documents(spark, EDGE_CASE_ROWS)), "doc_id", "text"
    )
    assert deduplicated == Counter(
        EDGE_CASE_ROWS[i] for i in (0, 1, 2, 3, 6, 7, 8, 10, 11, 13)
    )


def test_empty_input(spark):
    assert not near_duplicate_groups(documents(spark, [])).collect()


def test_similar_documents_query_matches_brute_force(spark, corpus):
    expected = brute_force_near_duplicates(
        stored(corpus, "documents", "doc_id", "text"), 4, 85
    )
    assert collect_sorted_rows(queries.similar_documents(spark, corpus)) == expected
