"""Find fingerprints that occur more than once in a corpus.

Most text is unique. One shuffle of narrow rows filters it out, so later stages only shuffle the
duplicate candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count

from rookery.llm.batches import rebatch_by_bytes, scrambled
from rookery.llm.frames import DOC_KEY

_COMBINE_BATCH_BYTES = 4 << 20


def find_duplicate_fingerprints(
    texts: DataFrame,
    fingerprint_fn: Callable[[bytes], Sequence[np.ndarray]],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return `(doc_id, *extra_cols)` for each occurrence of a duplicated fingerprint.

    `fingerprint_fn` returns a text's unsigned 64-bit fingerprints, followed by one integer array
    per extra column. Duplicates within a batch are flagged before the shuffle. One occurrence keeps
    its key to match other batches and the rest are salted, so a hot key sends only one row per
    batch to its partition.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "data", _COMBINE_BATCH_BYTES):
            results = [fingerprint_fn(data) for data in batch["data"].to_pylist()]
            keys, *columns = map(np.concatenate, zip(*results))
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), [len(result[0]) for result in results]
            )
            is_duplicate = _salt_duplicate_keys(keys)
            yield pa.record_batch(
                [
                    keys.view(np.int64),
                    is_duplicate,
                    doc_ids,
                    *(x.astype(np.int32) for x in columns),
                ],
                ["key", "repeated", "doc_id", *extra_cols],
            )

    schema = ", ".join(
        ["key long, repeated boolean, doc_id long", *(f"{x} int" for x in extra_cols)]
    )
    # Sort so that a retried task forms the same batches and emits the same rows.
    sorted_texts = texts.sortWithinPartitions(*DOC_KEY).select("doc_id", "data")
    return (
        sorted_texts.mapInArrow(compute_fingerprints, schema)
        .withColumn("copies", count("*").over(Window.partitionBy("key")))
        .filter("repeated OR copies > 1")
        .select("doc_id", *extra_cols)
    )


def _salt_duplicate_keys(keys: np.ndarray) -> np.ndarray:
    """Salt all but one occurrence of each key in place, and return a mask of duplicated keys."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    matches = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    salt_indices = order[matches + 1]
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[matches]] = is_duplicate[salt_indices] = True
    keys[salt_indices] = scrambled(keys[salt_indices] + salt_indices.astype(np.uint64))
    return is_duplicate
