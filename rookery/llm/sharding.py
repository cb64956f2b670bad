"""Shuffling a corpus into shards that each have the mixture of the whole. Only SQL functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from rookery.llm.frames import temp_column_name, flatten_struct
from rookery.plans.checkpoints import materialize
from rookery.plans.ordering import SortedGroups
from rookery.plans.skew import HotKeys, skew_join


def interleave_shards(
    docs: DataFrame, shards: int, stratum: str | Column = "source", seed: int = 0
) -> DataFrame:
    """Add `shard` (0 to `shards - 1`) and `slot` (gapless from 0 in each shard).

    The rows of each stratum are shuffled by `seed`, and the i-th of n gets the fractional rank
    (i - 1/2) / n. Sorted by that, every stratum is spread evenly, and the order is cut into shards
    whose row counts differ by one at most. So each shard, and each stretch of one, has the mixture
    of the whole. Ranks are computed in slices, so a dominant stratum is shared by many tasks.

    The result depends on the rows and the seed, not on their order or partitioning. A null stratum
    is one of its own, and ties between strata go by a draw. Null ids and repeated rows each get a
    slot. Texts are carried along whole. With fewer rows than shards, some shards stay empty.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    stratum = col(stratum) if isinstance(stratum, str) else stratum
    rows = docs.select(
        to_json(array(stratum)).alias("stratum"),
        xxhash64(lit(seed), "doc_id").alias("draw"),
        xxhash64(to_json(struct("*"))).alias("digest"),
        struct("*").alias("row"),
    )
    # Only these narrow tickets are sorted. The rows travel once, to fetch their place.
    ticket = ["stratum", "draw", "digest"]
    tickets = materialize(
        rows.select(*ticket, monotonically_increasing_id().alias("copy"))
    )
    name = temp_column_name()
    placed = skew_join(
        _assign_shard_slots(tickets, shards),
        rows.dropDuplicates(ticket),
        ticket,
        skewed_like=tickets,
    )
    return flatten_struct(
        placed.select("row.*", struct("shard", "slot").alias(name)), name
    )


def _assign_shard_slots(tickets: DataFrame, shards: int) -> DataFrame:
    """`copy` only parts equal rows, so that even a flood of them is spread over many slices."""
    total = tickets.count()
    shuffled = ["draw", "digest", "copy"]
    sizes = materialize(tickets.groupBy("stratum").agg(count("*").alias("n_rows")))
    ranked = SortedGroups.of(tickets, ["stratum"], *shuffled).with_position("rank").rows
    spread = HotKeys.from_sizes(sizes, ["stratum"], largest=total).join(ranked, sizes)
    spread = materialize(
        spread.selectExpr(*tickets.columns, "(rank - 0.5D) / n_rows AS fraction")
    )
    ordered = SortedGroups.of(spread, [], "fraction", *shuffled).with_position(
        "position"
    )
    # Shard s starts at row ceil(s * total / shards).
    return ordered.rows.selectExpr(
        *tickets.columns,
        f"int((position - 1) * {shards} div {max(total, 1)}) AS shard",
        f"position - 1 - (shard * {total}L + {shards - 1}) div {shards} AS slot",
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one Parquet folder per shard. Read by name, its files give the slots in order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
