"""Incrementally maintained token totals by source, language and tokenizer version."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, length, lit, struct

from rookery.llm.frames import text_bytes
from rookery.llm.tokenizing import Encoder, sanitized_text, read_tokenizer
from rookery.sources.versioned import VersionedTable

_ENTRY_KEY = ["doc_id", "tokenizer"]
_DIMENSIONS = ["tokenizer", "source", "lang"]
_MEASURES = ["n_docs", "n_tokens", "n_bytes"]
_ENTRY_DDL = "doc_id long, tokenizer string, source string, lang string, n_tokens long, n_bytes long"


def count_tokens(
    docs: DataFrame, tokenizer: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Add `n_tokens` and `n_bytes` for each full text, and the version label `tokenizer`.

    No special tokens are added. Null text is treated as empty. Rows are counted independently.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)

    @arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer_definition)
        for texts in batches:
            counts = [chunk_counts for _, chunk_counts in encoder.encode(texts)]
            yield pa.array(np.concatenate([np.empty(0, np.int64), *counts]))

    return docs.withColumns(
        {
            "tokenizer": lit(tokenizer),
            "n_tokens": n_tokens(sanitized_text()),
            "n_bytes": length(text_bytes()).cast("long"),
        }
    )


class TokenLedger:
    """Store per-document counts and their totals by tokenizer, source and language under `path`.

    Each batch is applied as signed deltas: the previous counts of its documents are retracted and
    the new counts are added. Totals are updated from these deltas without recounting the corpus,
    and a document whose source or language changes moves to the corresponding total.

    Batch IDs start at 0, as in Structured Streaming. A batch takes effect once its totals are
    committed. Commits are idempotent: replaying a committed batch is a no-op, and retrying after a
    crash completes the batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._entries = VersionedTable(
            spark, f"{path}/entries", _ENTRY_KEY, lookup=_ENTRY_KEY
        )
        self._totals = VersionedTable(spark, f"{path}/totals", _DIMENSIONS)

    def commit(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Delete the `(doc_id, tokenizer)` keys in `deletes`, then upsert the rows in `counts`.

        `counts` needs `doc_id`, `source`, `lang` and the columns added by `count_tokens`. Returns
        True if the batch was applied, or False if it was already committed.

        Rows with a null `doc_id` or `tokenizer` are ignored because they could never be updated.
        Null counts are treated as 0, and a null source or language forms its own group. Duplicate
        keys are resolved by keeping the row with the most tokens. Deletes of unknown documents and
        empty batches leave the counts unchanged.
        """
        latest_version = self._totals.latest_version()
        next_batch_id = 0 if latest_version is None else latest_version + 1
        if batch_id < next_batch_id:
            return False
        if batch_id > next_batch_id:
            raise ValueError(
                f"batch {next_batch_id} must be committed before batch {batch_id}"
            )
        self._entries.upsert(self._changes(counts, deletes), batch_id)
        # Read back the upserted rows so totals match storage even if a retry has different input.
        changes = self._entries.upserted(batch_id)
        deltas = changes.select(*_DIMENSIONS, *_MEASURES)
        if batch_id:
            previous_entries = self._entries.read(
                batch_id - 1, matching=changes.select(*_ENTRY_KEY)
            )
            retractions = previous_entries.selectExpr(
                *_DIMENSIONS, *(f"-{x} AS {x}" for x in _MEASURES)
            )
            deltas = deltas.unionByName(retractions).unionByName(
                self._totals.read(batch_id - 1)
            )
        totals = deltas.groupBy(*_DIMENSIONS).agg(
            *(F.sum(x).alias(x) for x in _MEASURES)
        )
        self._totals.replace(totals.filter("n_docs > 0"), batch_id)
        return True

    def totals(self, batch_id: int | None = None) -> DataFrame:
        """Return the totals as of `batch_id`, or the latest totals by default.

        The output columns are `(tokenizer, source, lang, n_docs, n_tokens, n_bytes)`.
        """
        return self._totals.read(batch_id)

    def rollups(self, batch_id: int | None = None) -> DataFrame:
        """Return `totals` plus per-tokenizer subtotals over all sources, all languages and both.

        `level` is `source_lang`, `source`, `lang` or `all`, and distinguishes subtotal rows from
        rows with a null source or language.
        """
        grouping_sets = [
            _DIMENSIONS,
            ["tokenizer", "source"],
            ["tokenizer", "lang"],
            ["tokenizer"],
        ]
        level = expr(
            "elt(int(grouping_id()) + 1, 'source_lang', 'source', 'lang', 'all')"
        )
        sums = (F.sum(x).alias(x) for x in _MEASURES)
        return (
            self.totals(batch_id)
            .groupingSets(grouping_sets, *_DIMENSIONS)
            .agg(level.alias("level"), *sums)
        )

    def _changes(
        self, counts: DataFrame | None, deletes: DataFrame | None
    ) -> DataFrame:
        """Return one entry per key in the batch. Deletes are tombstones with `n_docs` set to 0."""
        empty_df = self._spark.createDataFrame([], _ENTRY_DDL)
        typed_cols = [col(field.name).cast(field.dataType) for field in empty_df.schema]
        changes = (empty_df if counts is None else counts).select(
            *typed_cols, lit(1).alias("n_docs")
        )
        if deletes is not None:
            changes = changes.unionByName(
                deletes.select(*typed_cols[:2]), allowMissingColumns=True
            )
        measures = (coalesce(x, lit(0)).cast("long").alias(x) for x in _MEASURES)
        max_entry = F.max(struct(*measures, "source", "lang")).alias("entry")
        deduplicated = (
            changes.dropna(subset=_ENTRY_KEY).groupBy(*_ENTRY_KEY).agg(max_entry)
        )
        return deduplicated.select(*_ENTRY_KEY, "entry.*")
