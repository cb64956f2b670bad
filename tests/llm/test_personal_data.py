"""Tests for PII detection and masking. All addresses, numbers and account names are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest

from rookery.llm import queries
from rookery.llm.personal_data import (
    find_personal_data,
    learn_patterns,
    mask_personal_data,
)
from tests.llm.support import check_and_collect, documents, frozen, random_words, stored
from tests.support.frames import collect_sorted_rows

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit * (i % 2 + 1), 10)) for i, digit in enumerate(digits)
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_seed_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"  ..-+@(\n😀éa_07",
        "a@b.cd",
        "1.2.3.4",
        "256",
        "000000000000",
        "4242 4242 4242 4242",
    ]
    fragments += ["+1 (555) 010-0199"]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(25)))) for i in range(1500)
    ]
    rows += [
        rows[5],
        (5, "a@b.c+d@e.f"),
        (None, "9.9.9.9"),
        (-1, None),
        (-2, "1.2.3.4, " * 5000),
    ]
    detections = check_and_collect(
        find_personal_data(documents(spark, rows)), "doc_id", "spans"
    ).elements()
    seed_spans = [
        (i, tuple(span for span in spans if span[0] != "learned"))
        for i, spans in detections
    ]
    assert Counter(seed_spans) == Counter(
        frozen([i, find_seed_spans(text)]) for i, text in rows
    )


def test_long_repetitive_input_does_not_hang_or_overflow(spark):
    rows = [
        (1, "7" * 300_000),
        (2, "a" * 300_000 + " @"),
        (3, "1 " * 100_000),
        (4, "x@" + "y." * 50_000),
    ]
    detections = check_and_collect(
        find_personal_data(documents(spark, rows)), "doc_id", "spans"
    )
    assert set(detections) == {(1, ()), (2, ()), (3, ()), (4, (("email", 0, 100_001),))}


@pytest.mark.parametrize(
    "options", [{"min_confidence": 0.7}, {}], ids=["lenient", "default"]
)
def test_bootstraps_new_patterns_from_learned_identifiers(tiny_tasks, options):
    rng = random.Random(0)
    mentions = [f"reach me at user{i}@example.org" for i in range(200)]
    mentions += [f"reach me at KX-{i:05d}" for i in range(30)]
    mentions += [f"member number KX-{i:05d}" for i in range(30)]
    mentions += [f"order total {i:06d}" for i in range(30)] + [
        "order total a@example.org"
    ] * 500
    texts = [
        " ".join([*random_words(rng, 3), mention, *random_words(rng, 3)])
        for mention in mentions
    ]
    sample_text = "😀 Member number: 555 0142, order total 123456, reach me at home"
    docs_df = documents(tiny_tasks, [*enumerate(texts), (-1, sample_text)])
    round_by_pattern = {
        row.pattern: row.round for row in learn_patterns(docs_df, **options).collect()
    }
    assert round_by_pattern == {
        "at _": 1,
        "me at _": 1,
        "number _": 2,
        "member number _": 2,
    }
    masked_texts = dict(
        check_and_collect(
            mask_personal_data(docs_df, **options), "doc_id", "text"
        ).keys()
    )
    assert masked_texts[-1] == sample_text.replace("555 0142", "<LEARNED>")


@pytest.mark.parametrize("unknown, orders", [(49, 0), (1000, 300)])
def test_predictive_pattern_is_learned_despite_unknown_identifiers(
    spark, unknown, orders
):
    unknown_id_texts = [f"reach me at KX-{i:05d}" for i in range(unknown)]
    texts = unknown_id_texts + [f"reach me at user{i}@example.org" for i in range(200)]
    texts += [f"order total {i:06d}" for i in range(orders)]
    texts += [f"order total shop{i}@example.org" for i in range(orders // 20)]
    detections = check_and_collect(
        find_personal_data(documents(spark, enumerate(texts))), "text", "spans"
    )
    learned_matches = [
        text
        for text, spans in detections
        if any(span[0] == "learned" for span in spans)
    ]
    assert sorted(learned_matches) == unknown_id_texts


def test_masking_merges_overlapping_spans_and_preserves_clean_text(spark):
    expected_by_text = {
        "é😀 a@b.cd, 1.2.3.4\n+4242 4242 4242 42!": "é😀 <EMAIL>, <IP>\n<PHONE>!",
        "x@1.2.3.4.org": "<EMAIL>",
        "version 2.0": "version 2.0",
        "": "",
        None: None,
    }
    masked_df = mask_personal_data(documents(spark, enumerate(expected_by_text)))
    assert check_and_collect(masked_df, "doc_id", "text") == Counter(
        enumerate(expected_by_text.values())
    )


def test_empty_input(spark):
    assert not find_personal_data(documents(spark, [])).collect()


def test_personal_data_spans_query_matches_reference_regexes(spark, corpus):
    texts = dict(stored(corpus, "documents", "doc_id", "text"))
    rows = collect_sorted_rows(queries.personal_data_spans(spark, corpus))
    assert [row[0] for row in rows] == sorted(texts)
    for doc_id, *counts, digest, spans in rows:
        seed_spans = find_seed_spans(texts[doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in seed_spans)
        assert counts == [
            sum(span[0] == kind for span in seed_spans) for kind in PII_PATTERNS
        ]
        assert digest == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert (
            ",".join(x for x in spans.split(",") if not x.startswith("learned"))
            == serialized_spans
        )
