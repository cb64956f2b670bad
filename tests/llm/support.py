"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support.frames import frame, table_rows

# Column names the operators use internally, in mixed case, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "Data",
    "text_hash",
    "start",
    "END",
    "key",
    "count",
    "row",
    "rank",
    "first",
    "draw",
    "node",
    "words",
    "tokens",
    "seeds",
    "_slice",
    "_salt",
    "a.b",
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition `(doc_id, text)` DataFrame with `CONFLICTING_COLUMNS` added."""
    return with_conflicting_columns(
        frame(spark, "doc_id bigint, text string", rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMNS}
    )


def check_and_collect(df: DataFrame, *columns: str) -> Counter:
    """Assert that `CONFLICTING_COLUMNS` are unchanged and collect `columns` as a multiset of rows."""
    rows = df.collect()
    assert all(row[name] == {name: 1} for row in rows for name in CONFLICTING_COLUMNS)
    return Counter(frozen([row[name] for name in columns]) for row in rows)


def frozen(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(frozen, value))
    return bytes(value) if isinstance(value, bytearray) else value


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return table_rows(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


def random_words(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate random nonsense words that contain only letters."""
    digits_to_letters = str.maketrans("0123456789", "aeioubdkmr")
    return [
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(n_words)
    ]


def runs(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open `(start, end)` ranges."""
    positions = set(positions)
    starts = sorted(i for i in positions if i - 1 not in positions)
    return list(zip(starts, sorted(i + 1 for i in positions if i + 1 not in positions)))
