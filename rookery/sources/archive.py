"""Restore archived tables to their original input form: text files or incremental loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    percentile_approx,
    row_number,
    when,
)

from rookery.plans.checkpoints import new_scratch_path

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def restore_text_files(lines: DataFrame, path: str | None = None) -> str:
    """Write `(line_id, file_name, line)` rows as text files and return the output path.

    `path` defaults to a scratch directory. Each source file becomes a partition directory
    `file=<name>`, with each part file sorted by `line_id`.
    """
    path = path or new_scratch_path(lines.sparkSession, "lines")
    sanitized_name = expr(
        "right(regexp_replace(file_name, '[^A-Za-z0-9._-]', '_'), 200)"
    )
    file_lines = lines.withColumn("file", sanitized_name)
    has_bom = col("line").startswith(_BYTE_ORDER_MARK)
    # Text readers strip a byte order mark (BOM) at the start of a file. To preserve it, lines that
    # start with a BOM go to a separate part file, which is prefixed with an extra BOM.
    is_first = row_number().over(Window.partitionBy("file").orderBy("line_id")) == 1
    extra_bom = when(is_first, _BYTE_ORDER_MARK)
    bom_lines = file_lines.filter(has_bom).withColumn(
        "line", concat_ws("", extra_bom, "line")
    )
    sorted_lines = (
        file_lines.filter(~has_bom)
        .union(bom_lines)
        .sortWithinPartitions("file", "line_id")
    )
    sorted_lines.select("file", "line").write.partitionBy("file").text(path)
    return path


def split_into_loads(
    df: DataFrame, arrival_order: Column, num_loads: int
) -> list[DataFrame]:
    """Split a log into consecutive loads of roughly equal size.

    Rows are split on quantiles of `arrival_order`, which must be a non-null integer column.
    """
    if num_loads < 1:
        raise ValueError("a log needs at least one load")
    if num_loads == 1:
        return [df]
    quantiles = [i / num_loads for i in range(1, num_loads)]
    bounds = df.agg(percentile_approx(arrival_order, quantiles)).first()[0]
    if bounds is None:
        return [df]
    inner_ranges = [
        (arrival_order > low) & (arrival_order <= high)
        for low, high in zip(bounds, bounds[1:])
    ]
    return [
        df.filter(predicate)
        for predicate in (
            arrival_order <= bounds[0],
            *inner_ranges,
            arrival_order > bounds[-1],
        )
    ]
