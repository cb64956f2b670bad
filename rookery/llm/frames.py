"""DataFrame helpers for adding results to input rows without column name collisions."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# Sentinel for a null doc_id, so null ids sort after all others.
MAX_DOC_ID = 2**63 - 1
# Composite key, since ids may not be unique. Rows with the same id and text are one document.
DOC_KEY = ["doc_id", "text_hash"]


def temp_column_name() -> str:
    """Return a unique column name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def doc_key_columns() -> list[Column]:
    """Return the aliased column expressions that make up `DOC_KEY`."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
    return [doc_id.alias("doc_id"), xxhash64(text_bytes()).alias("text_hash")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's key and text bytes as `(doc_id, text_hash, data)`, all non-null."""
    return docs.select(*doc_key_columns(), text_bytes().alias("data"))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    temp_name = temp_column_name()
    return flatten_struct(df.withColumn(temp_name, struct_col), temp_name)


def flatten_struct(df: DataFrame, struct_name: str) -> DataFrame:
    """Replace the struct column `struct_name` with its fields."""
    fields = {
        field: col(struct_name)[field]
        for field in df.schema[struct_name].dataType.names
    }
    return df.withColumns(fields).drop(struct_name)


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    result_name: str,
    how: str = "left",
    once: bool = False,
) -> DataFrame:
    """Join `results`, which has one row per `DOC_KEY`, to `docs` as the struct `result_name`.

    If `once` is true, documents are deduplicated by id and text before the join.
    """
    join_keys = [temp_column_name() for _ in DOC_KEY]
    result_struct = struct(
        *(column for column in results.columns if column not in DOC_KEY)
    )
    keyed_docs = docs.withColumns(dict(zip(join_keys, doc_key_columns())))
    if once:
        keyed_docs = keyed_docs.dropDuplicates(join_keys)
    return keyed_docs.join(
        results.select(*DOC_KEY, result_struct).toDF(*join_keys, result_name),
        join_keys,
        how,
    ).drop(*join_keys)
