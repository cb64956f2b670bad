"""Utilities for half-open `[start, end)` spans within a text."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa

Span = tuple[int, int]

SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
SPANS_DDL = "array<struct<start: long, end: long>>"


def merge_spans(
    arrow_spans: pa.ListScalar, extra_spans: Iterable[Span] = ()
) -> list[Span]:
    """Merge overlapping or adjacent spans from a nullable `SPANS_TYPE` value and `extra_spans`."""
    spans = list(extra_spans)
    if arrow_spans.is_valid:
        spans += zip(
            *(bounds.to_numpy().tolist() for bounds in arrow_spans.values.flatten())
        )
    merged: list[Span] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = merged[-1][0], end
    return merged


def replace_spans(data: bytes, spans: list[Span], replacement: bytes = b"") -> bytes:
    """Replace each span of `data` with `replacement`. Spans must be sorted and disjoint."""
    bounds = [0, *(bound for span in spans for bound in span), len(data)]
    return replacement.join(
        data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
