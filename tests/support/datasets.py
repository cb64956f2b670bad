"""Datasets that every query is tested against, each with its Spark session settings."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from rookery.plans.settings import HOT_KEY_ROWS, MIN_TASK_ROWS
from rookery.sources.tables import SCHEMAS
from tests.support.awkward import make_edge_case_tables
from tests.support.frames import Result, arrow_table, table_rows

TINY_TASK_SETTINGS = {
    MIN_TASK_ROWS: "4",
    HOT_KEY_ROWS: "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Maps DuckDB type names to their Spark equivalents where they differ.
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "BIGINT[]": "array<bigint>"}


@dataclass(frozen=True)
class Dataset:
    name: str
    folder: str
    settings: Mapping[str, str]

    def rows(self, table: str) -> list[tuple]:
        return table_rows(pq.read_table(f"{self.folder}/{table}.parquet"))

    def sql(self, statement: str) -> Result:
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{self.folder}/{table}.parquet'"
                )
            relation = connection.sql(statement)
            types = [
                _SPARK_TYPES.get(str(dtype), str(dtype).lower())
                for dtype in relation.types
            ]
            return Result(relation.columns, types, relation.fetchall())


def session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def _write(folder: Path, tables: Mapping[str, list[tuple]]) -> str:
    for table_name in SCHEMAS:
        table = arrow_table(table_name, tables.get(table_name, []))
        pq.write_table(table, folder / f"{table_name}.parquet")
    return str(folder)


def _make_sample_dataset(_: Path) -> Dataset | None:
    root = os.environ.get("TEST_DATA_DIR")
    return Dataset("sample", os.path.join(root, "sf0.001"), {}) if root else None


def _make_edge_case_dataset(folder: Path) -> Dataset:
    settings = {**TINY_TASK_SETTINGS, "spark.sql.session.timeZone": "America/Santiago"}
    return Dataset("awkward", _write(folder, make_edge_case_tables()), settings)


def _make_empty_dataset(folder: Path) -> Dataset:
    return Dataset("empty", _write(folder, {}), {})


DATASET_FACTORIES = {
    "sample": _make_sample_dataset,
    "awkward": _make_edge_case_dataset,
    "empty": _make_empty_dataset,
}
