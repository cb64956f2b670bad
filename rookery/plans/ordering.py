"""Rankings and running totals that avoid shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from rookery.plans.checkpoints import materialize

_COUNTING_BLOCK = 4096


def top_k(frame: DataFrame, k: int, *order: Column | str) -> DataFrame:
    """Return the top `k` rows with a 1-based `place`. Each task emits at most `k` rows."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return frame.orderBy(*order).limit(k).select(row_number.alias("place"), "*")


def top_k_per_group(
    frame: DataFrame, keys: Sequence[str], k: int, *order: Column | str
) -> DataFrame:
    """Return the top `k` rows of each group with a 1-based `place`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark also applies the limit
    before the shuffle, so a skewed group contributes at most `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return frame.withColumn("place", row_number).filter(f"place <= {k}")


def count_up_to(frame: DataFrame, last: str, name: str) -> DataFrame:
    """Explode each row with `name` from 1 to column `last`, splitting long ranges across tasks."""
    block_size = _COUNTING_BLOCK
    return (
        frame.filter(f"{last} >= 1")
        .selectExpr(
            "*", f"explode(sequence(1L, bigint({last}), {block_size}L)) AS _first"
        )
        .repartition(*frame.columns, "_first")
        .selectExpr(
            "*",
            f"explode(sequence(_first, least(_first + {block_size - 1}, {last}))) AS {name}",
        )
        .drop("_first")
    )


@dataclass(frozen=True)
class SortedGroups:
    """Ordered window functions over groups of any size.

    Rows are range-partitioned by `(keys, order)` into even slices, so a large group spans many.
    The window is evaluated within each slice, and a per-slice summary row carries its result over
    to the next. Only the first group in a slice can receive a carry-over, so there is at most one
    per slice. Keys must be non-null, and `order` must have no ties.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls, frame: DataFrame, keys: Sequence[str], *order: Column | str
    ) -> SortedGroups:
        sliced = frame.repartitionByRange(*keys, *order)
        return cls(
            materialize(sliced.withColumn("_slice", spark_partition_id())), keys, order
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def with_position(self, name: str) -> SortedGroups:
        """Add a 1-based row number within each group."""
        return self.with_running_sum(name, lit(1))

    def with_running_sum(self, name: str, value: Column) -> SortedGroups:
        """Add the cumulative sum of `value` within each group, including the current row."""
        prior_slices = self._across_slices().rowsBetween(Window.unboundedPreceding, -1)
        cumulative = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        total = F.sum(value).over(cumulative) + coalesce("_carry", lit(0))
        return self._with_carry(
            name, total, F.sum(value), F.sum("_summary").over(prior_slices)
        )

    def with_previous(self, name: str, column: str) -> SortedGroups:
        """Add the previous row's `column` (lag), or null for the first row of a group.

        `column` must be non-null, and `order` must consist of ascending columns.
        """
        previous = coalesce(lag(column).over(self._within_slice()), "_carry")
        last = max_by(column, struct(*self.order))
        return self._with_carry(
            name, previous, last, lag("_summary").over(self._across_slices())
        )

    def _within_slice(self):
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)

    def _across_slices(self):
        return Window.partitionBy(*self.keys).orderBy("_slice")

    def _with_carry(
        self, name: str, value: Column, summary: Column, carry: Column
    ) -> SortedGroups:
        slice_keys = [*self.keys, "_slice"]
        carry_overs = (
            self.sliced.groupBy(*slice_keys)
            .agg(summary.alias("_summary"))
            .select(*slice_keys, carry.alias("_carry"))
            .filter("_carry IS NOT NULL")
        )
        joined = self.sliced.join(broadcast(carry_overs), slice_keys, "left")
        return replace(self, sliced=joined.withColumn(name, value).drop("_carry"))
