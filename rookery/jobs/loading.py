"""Ingestion jobs that convert raw inputs into tables and files for downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery.operators.quality import check_profiles
from rookery.sources.files import Files
from rookery.sources.readers import read_typed_edges


def load_edges(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    quarantine_path: str | None = None,
) -> None:
    """Load tab-separated edge files into a Parquet table of 64-bit ids.

    Malformed lines are written to `quarantine_path` if it is set. Otherwise they fail the job
    before the table is created.
    """
    Files(spark).require_new(table_path, quarantine_path)
    edges = read_typed_edges(spark, input_path, quarantine_path)
    if quarantine_path is None:
        edges.count()
    edges.write.parquet(table_path)


def validate_profiles(
    profiles: DataFrame, edges: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid and invalid profile rows to separate tables and return the issues per user."""
    Files(profiles.sparkSession).require_new(clean_path, quarantine_path)
    validation = check_profiles(profiles, edges)
    validation.clean.write.parquet(clean_path)
    validation.faulty.write.parquet(quarantine_path)
    return validation.report
