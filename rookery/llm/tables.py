"""Read the Parquet tables in a corpus directory. The following tables and columns are used:

documents   doc_id, text, lang, source, n_chars
benchmark   item_id, text
labels      doc_id, quality (0 or 1), toxic (0 or 1)
embeddings  vec_id, embedding
pages       page_id, url
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `<corpus_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")
