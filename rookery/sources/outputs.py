"""Output paths for the tables, quarantined records and reports that built-in queries write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from rookery.plans.checkpoints import new_scratch_path
from rookery.sources.files import Files

_folder: ContextVar[str | None] = ContextVar("output_folder", default=None)


@contextmanager
def outputs_in(folder: str) -> Iterator[None]:
    """Set the output directory for queries run in this context. Outputs are kept on exit."""
    token = _folder.set(folder)
    try:
        yield
    finally:
        _folder.reset(token)


def output_path(spark: SparkSession, name: str) -> str:
    """Return an unused path under the `outputs_in` directory, or a scratch path if none is set."""
    if (folder := _folder.get()) is None:
        return new_scratch_path(spark, name)
    Files(spark).require_new(f"{folder}/{name}")
    return f"{folder}/{name}"
