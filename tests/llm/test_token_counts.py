import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rookery.llm import tokenizing
from rookery.llm.token_counts import TokenLedger, count_tokens
from rookery.sources.versioned import VersionedTable
from tests.llm.support import check_and_collect, documents, with_conflicting_columns
from tests.support.frames import frame, sort_rows, collect_sorted_rows

KEYS_SCHEMA = "doc_id bigint, tokenizer string"
COUNTS_SCHEMA = (
    f"{KEYS_SCHEMA}, source string, lang string, n_tokens bigint, n_bytes bigint"
)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(tokenizer_dir, file, monkeypatch):
    monkeypatch.setattr(tokenizing, "_ENCODED_BYTES", 5000)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 2000)
    rng = random.Random(0)
    # Adversarial input: all kinds of whitespace next to letters, digits and contractions.
    fragments = [
        *"   \n\n\t\r\x0b\x1c\x7f\0\x85\xa0\u2003\u3000'.<|é€中😀19",
        "'s",
        "ll",
        "the",
        "A",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4000)]
    texts += ["a \n <|endoftext|> b", "x" * 20_000]
    encoder = tokenizing.Encoder(tokenizing.read_tokenizer(tokenizer_dir / file))
    batches = encoder.encode(pa.array(texts))
    ids = [
        x.tolist()
        for flat_ids, counts in batches
        for x in np.split(flat_ids, np.cumsum(counts)[:-1])
    ]
    reference = Tokenizer.from_file(str(tokenizer_dir / file))
    assert ids == [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]


def test_counts_tokens_for_edge_case_rows(spark, tokenizer):
    rows = [
        (1, None),
        (None, ""),
        (2, "héllo world"),
        (2, "héllo world"),
        (3, "long " * 100_000),
    ]
    expected = [
        (i, len(tokenizer.encode(text or "")), len((text or "").encode()))
        for i, text in rows
    ]
    counts_df = count_tokens(documents(spark, rows), "v1")
    assert check_and_collect(counts_df, "doc_id", "n_tokens", "n_bytes") == Counter(
        expected
    )
    assert not count_tokens(documents(spark, []), "v1").collect()


def test_totals_reflect_upserts_and_deletes(spark, tmp_path):
    rng, ledger, expected_state = (
        random.Random(0),
        TokenLedger(spark, str(tmp_path)),
        {},
    )
    keys = [(doc_id, version) for doc_id in range(12) for version in ("v1", "v2")]
    for batch_id in range(4):
        deletes = rng.sample(keys, 7)
        upserts = {
            key: (
                rng.choice(["web", None]),
                rng.choice(["en", None]),
                rng.randrange(99),
                7,
            )
            for key in rng.sample(keys, 10)
        }
        upserts_df = with_conflicting_columns(
            frame(spark, COUNTS_SCHEMA, [key + row for key, row in upserts.items()] * 2)
        )
        assert ledger.commit(batch_id, upserts_df, frame(spark, KEYS_SCHEMA, deletes))
        expected_state = {
            key: row for key, row in expected_state.items() if key not in deletes
        } | upserts
        expected_totals = Counter()
        for (_, version), (source, lang, *sizes) in expected_state.items():
            expected_totals[version, source, lang] += np.array([1, *sizes])
        assert collect_sorted_rows(ledger.totals()) == sort_rows(
            (*key, *sums.tolist()) for key, sums in expected_totals.items()
        )


def test_commit_applies_batch_exactly_once_after_crash(spark, tmp_path, monkeypatch):
    def make_counts_df(n_tokens):
        return frame(spark, COUNTS_SCHEMA, [(1, "v1", "web", "en", n_tokens, 9)])

    def simulate_crash(*_):
        raise OSError("stopped")

    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit(0, make_counts_df(5))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "replace", simulate_crash)
        ledger.commit(1, make_counts_df(3))
    assert collect_sorted_rows(ledger.totals()) == [("v1", "web", "en", 1, 5, 9)]
    assert ledger.commit(1, make_counts_df(3))
    assert not ledger.commit(1, make_counts_df(3)) and not ledger.commit(
        0, make_counts_df(5)
    )
    assert collect_sorted_rows(ledger.totals()) == [("v1", "web", "en", 1, 3, 9)]
    with pytest.raises(ValueError, match="batch 2 must be committed"):
        ledger.commit(3)


def test_rollups_handle_empty_batches_duplicate_keys_and_nulls(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit(0)
    assert not ledger.rollups().collect()
    rows = [
        (1, "v", "web", "en", 2, 1),
        (1, "v", "web", "en", 4, 1),
        (2, "v", "web", None, None, None),
        (None, "v", "web", "en", 8, 1),
        (3, None, "web", "en", 8, 1),
    ]
    ledger.commit(1, frame(spark, COUNTS_SCHEMA, rows))
    assert set(collect_sorted_rows(ledger.rollups())) == {
        ("v", "web", "en", "source_lang", 1, 4, 1),
        ("v", "web", None, "source_lang", 1, 0, 0),
        ("v", "web", None, "source", 2, 4, 1),
        ("v", None, "en", "lang", 1, 4, 1),
        ("v", None, None, "lang", 1, 0, 0),
        ("v", None, None, "all", 2, 4, 1),
    }
