import hashlib
import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rookery.llm import queries
from rookery.llm.automaton import WindowMatcher
from rookery.llm.decontamination import find_contamination, remove_contamination
from tests.llm.support import (
    check_and_collect,
    documents,
    frozen,
    random_words,
    runs,
    stored,
)
from tests.support.frames import frame, collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(rows, items, coverage=1.0):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        size = min(10, math.ceil(coverage * len(words)))
        for start in range(len(words) - size + 1 if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + size], set()).add(
                item_id
            )
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ids
        yield frozen(
            [
                doc_id,
                len(words),
                len(hit_positions),
                runs(hit_positions),
                sorted(map(str, matched_ids - {None})),
            ]
        )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(st.text("abc", min_size=1), st.integers(1, 5))), st.text("abcd")
)
def test_window_matcher_finds_all_matches(items, text):
    items = [
        (str(i), item, min(size, len(item))) for i, (item, size) in enumerate(items)
    ]
    expected = {
        (name, start, start + size)
        for name, item, size in items
        for start in range(len(text) - size + 1)
        if text[start : start + size] in item
    }
    spans, names = WindowMatcher(items).find(text)
    assert set(spans) == {match[1:] for match in expected}
    assert names == {match[0] for match in expected}


@pytest.mark.parametrize(
    ("coverage", "words_per_pass"), [(1.0, 10**6), (1.0, 50), (0.5, 10**6)]
)
def test_matches_brute_force_regardless_of_pass_count(spark, coverage, words_per_pass):
    rng = random.Random(1)
    texts = [" ".join(random_words(rng, n, 40)) for n in (2, 4, 9, 10, 11, 30, 30)] + [
        "Ça VA, Ça"
    ]
    items = [
        *enumerate(texts, 7),
        (100, texts[5]),
        (7, texts[0]),
        (None, "no id"),
        (1, None),
        (2, "?"),
    ]
    fragments = [
        *texts,
        texts[5].upper(),
        texts[6][:60],
        texts[6].replace(" ", "_\n"),
        "ça va ça",
    ]
    rows = [
        (i, " ".join([*random_words(rng, 9, 40), *rng.sample(fragments, 2)]))
        for i in range(40)
    ]
    rows += [rows[0], (None, "no id"), (0, None), (41, ""), (42, " ".join(texts * 800))]
    result_df = find_contamination(
        documents(spark, rows),
        frame(spark, ITEMS_SCHEMA, items),
        10,
        coverage,
        words_per_pass,
    )
    actual = check_and_collect(
        result_df, "doc_id", "n_words", "n_hit", "hit_spans", "item_ids"
    )
    assert actual == Counter(brute_force_contamination(rows, items, coverage))


def test_removes_contaminated_spans_and_drops_mostly_contaminated_documents(spark):
    benchmark_df = frame(spark, ITEMS_SCHEMA, [(1, "red fox")])
    rows = [
        (1, "Oh, é red RED-fox fox is here!"),
        (2, "a red fox"),
        (3, "red  hen"),
        (4, None),
        (5, ""),
    ]
    actual = check_and_collect(
        remove_contamination(documents(spark, rows), benchmark_df), "doc_id", "text"
    )
    assert actual == Counter([(1, "Oh, é red … fox is here!"), *rows[2:]])


def test_empty_inputs(spark):
    assert not find_contamination(
        documents(spark, []), frame(spark, ITEMS_SCHEMA, [(1, "a")])
    ).collect()
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), frame(spark, ITEMS_SCHEMA, [])
    )
    assert check_and_collect(result_df, "n_words", "n_hit", "item_ids") == {
        (2, 0, ()): 1
    }


def test_benchmark_overlap_query_matches_brute_force(spark, corpus):
    rows = stored(corpus, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, _, ids in brute_force_contamination(
            rows, stored(corpus, "benchmark", "item_id", "text")
        )
    ]
    assert collect_sorted_rows(queries.benchmark_overlap(spark, corpus)) == sorted(
        expected
    )
