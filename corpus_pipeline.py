"""Pipeline that cleans a corpus and packs it into training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus> <output>

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve the `documents` schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from rookery.llm.decontamination import remove_contamination
from rookery.llm.near_duplicates import drop_near_duplicates
from rookery.llm.personal_data import mask_personal_data
from rookery.llm.queries import (
    TOXICITY_THRESHOLD,
    build_packing_manifest,
    toxicity_model,
)
from rookery.llm.tables import read_table
from rookery.llm.toxicity import drop_toxic
from rookery.plans.checkpoints import materialize, scratch_scope


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them."""
    return _recompute_n_chars(
        remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data (PII) with placeholders that identify its type."""
    return _recompute_n_chars(mask_personal_data(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from `text`. Rows with null text keep their existing value."""
    return docs.withColumn("n_chars", coalesce(length("text").cast("long"), "n_chars"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument("corpus")
    parser.add_argument("output")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    with scratch_scope():
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
