"""Detection and removal of benchmark contamination in training text.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lower-cased.
Each document is streamed through a suffix automaton of the benchmark items, which tracks the
longest matching passage ending at each word. Matching runs map-side, without shuffling documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    inline,
    lit,
)

from rookery.llm.automaton import WindowMatcher
from rookery.llm.batches import release_memory
from rookery.llm.frames import (
    DOC_KEY,
    doc_key_columns,
    temp_column_name,
    text_bytes,
    flatten_struct,
    join_doc_results,
)
from rookery.llm.spans import SPANS_TYPE, SPANS_DDL, Span, merge_spans, replace_spans
from rookery.plans.checkpoints import materialize

_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALISATION_TABLE = bytes(
    b if _WORD_PATTERN.match(bytes([b])) else ord(" ") for b in range(256)
).lower()
# Tokenised as a word, so the text on either side of a redaction cannot combine into a new match.
_ELLIPSIS = "…".encode()
_MATCHES_DDL = f"hit_spans: {SPANS_DDL}, item_ids: array<string>"
_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "hit_spans": SPANS_TYPE,
        "item_ids": pa.list_(pa.string()),
        "cut_text": pa.binary(),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    words_per_pass: int = 250_000,
) -> DataFrame:
    """Flag the words of each document that match a passage of the `(item_id, text)` benchmark.

    A passage matches if it has at least `min_words` words or covers at least the fraction
    `min_coverage` of its item. Adds `n_words`, `n_hit`, `hit_spans` (maximal word index ranges,
    end-exclusive) and `item_ids` (distinct, as sorted strings).

    Each automaton holds items totalling up to `words_per_pass` words; a larger benchmark requires
    multiple passes.

    Null or empty text has no words, in both documents and items. An item with a null id still flags
    words but is omitted from `item_ids`. Rows are evaluated independently, so null ids and
    duplicate rows do not affect the result. An empty benchmark matches nothing, and empty input
    returns no rows.
    """
    result_name = temp_column_name()
    matchers = _build_matchers(benchmark, min_words, min_coverage, words_per_pass)
    matched = _with_matches(docs, matchers, result_name)
    return flatten_struct(
        matched.withColumn(result_name, col(result_name).dropFields("cut_text")),
        result_name,
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_hit_ratio: float = 0.5,
    min_words: int = 10,
    min_coverage: float = 1.0,
    words_per_pass: int = 250_000,
) -> DataFrame:
    """Replace the passages flagged by `find_contamination` with an ellipsis. Adds no columns.

    A document is dropped if more than `max_hit_ratio` of its words match. Documents with no match,
    including those with null text, are returned unchanged.
    """
    result_name = temp_column_name()
    result = col(result_name)
    matchers = _build_matchers(benchmark, min_words, min_coverage, words_per_pass)
    # Filter via explode: a row filter would be pushed below the matching UDF and evaluate it twice.
    within_limit = F.filter(
        array(result), lambda x: x["n_hit"] <= max_hit_ratio * x["n_words"]
    )
    return (
        _with_matches(docs, matchers, result_name)
        .withColumn(result_name, explode(within_limit))
        .withColumn("text", coalesce(result["cut_text"].cast("string"), col("text")))
        .drop(result_name)
    )


def _words(data: bytes) -> list[bytes]:
    return data.translate(_NORMALISATION_TABLE).split()


def _build_matchers(
    benchmark: DataFrame, min_words: int, min_coverage: float, words_per_pass: int
) -> Iterator[tuple[WindowMatcher, bool]]:
    """Yield `(matcher, is_last)` for each size-bounded chunk of the benchmark."""
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )
    items, total_words = [], 0
    rows = benchmark.select(col("item_id").cast("string"), text_bytes())
    for item_id, data in rows.toLocalIterator():
        if words := _words(bytes(data)):
            if items and total_words + len(words) > words_per_pass:
                yield WindowMatcher(items), False
                items, total_words = [], 0
            items.append(
                (item_id, words, min(min_words, math.ceil(min_coverage * len(words))))
            )
            total_words += len(words)
    yield WindowMatcher(items), True


def _with_matches(
    docs: DataFrame, matchers: Iterator[tuple[WindowMatcher, bool]], result_name: str
) -> DataFrame:
    """Add the match results as the struct column `result_name`.

    Earlier passes materialise only their matches; the final pass merges those with its own.
    """
    null_matches = lit(None).cast(f"struct<{_MATCHES_DDL}>")
    pass_results = []
    for matcher, is_last in matchers:
        if not is_last:
            matches = docs.select(
                *doc_key_columns(), inline(array(_match_text(matcher, null_matches)))
            )
            pass_results.append(
                materialize(matches.filter("n_hit > 0").drop("cut_text"))
            )
    if not pass_results:
        return docs.withColumn(result_name, _match_text(matcher, null_matches))
    agg_exprs = (flatten(collect_set(x)).alias(x) for x in ("hit_spans", "item_ids"))
    prior_matches = (
        reduce(DataFrame.unionByName, pass_results).groupBy(*DOC_KEY).agg(*agg_exprs)
    )
    return join_doc_results(docs, prior_matches, result_name).withColumn(
        result_name, _match_text(matcher, col(result_name))
    )


def _match_text(matcher: WindowMatcher, prior_matches: Column) -> Column:
    """Return a struct of each text's matches, with the redacted `cut_text` if there are any.

    Matching and redaction share a single UDF so that each task needs only one Python worker.
    """

    @arrow_udf(f"struct<n_words: long, n_hit: long, {_MATCHES_DDL}, cut_text: binary>")
    def match(texts: pa.Array, prior_spans: pa.Array, prior_ids: pa.Array) -> pa.Array:
        rows = []
        for data, spans, ids in zip(texts, prior_spans, prior_ids.to_pylist()):
            words = _words(data.as_py())
            new_spans, item_ids = matcher.find(words)
            hit_spans = merge_spans(spans, new_spans)
            sorted_ids = sorted(item_ids.union(ids or ()) - {None})
            n_hit = sum(end - start for start, end in hit_spans)
            redacted_text = (
                _redact_word_runs(data.as_py(), hit_spans) if hit_spans else None
            )
            rows.append((len(words), n_hit, hit_spans, sorted_ids, redacted_text))
        release_memory()
        return pa.array(rows, _RESULT_TYPE)

    return match(text_bytes(), prior_matches["hit_spans"], prior_matches["item_ids"])


def _redact_word_runs(data: bytes, word_spans: list[Span]) -> bytes:
    word_offsets = [word.span() for word in _WORD_PATTERN.finditer(data)]
    byte_spans = [
        (word_offsets[start][0], word_offsets[end - 1][1]) for start, end in word_spans
    ]
    return replace_spans(data, byte_spans, _ELLIPSIS)
