"""Helpers for building small DataFrames and comparing results."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from math import isclose
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from rookery.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a schema, given as a DDL string or a table name.

    Naive timestamps are interpreted as UTC.
    """
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    rows = list(rows)
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def table_rows(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to tuples, with timestamps as naive UTC datetimes."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so rounding errors cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (2, 0) if isinstance(v, float) else (0, 0) if v is None else (1, v)
            for v in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(table_rows(df.toArrow()))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            (
                isclose(a, b, rel_tol=1e-9, abs_tol=1e-14)
                if type(a) is type(b) is float
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@dataclass(frozen=True)
class Result:
    columns: list[str]
    types: list[str]
    rows: list[tuple]

    @classmethod
    def of(cls, df: DataFrame) -> Result:
        return cls(
            df.columns, [dtype for _, dtype in df.dtypes], collect_sorted_rows(df)
        )


def checks_query(query):
    """Parametrize a test so its `result` fixture holds the output of a predefined query."""
    return pytest.mark.parametrize("query", [query], ids=[query.__name__])


def write_text_file(path: Path, *lines: str) -> str:
    path.write_text("\n".join(lines), encoding="utf-8")
    return str(path)


def read_output_lines(output_dir: Path | str) -> list[str]:
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def september_datetime(
    day: int, hour: int = 0, minute: int = 0, second: int = 0
) -> datetime:
    return datetime(2025, 9, day, hour, minute, second)
