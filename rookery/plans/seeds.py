"""Labelled seed sets of users, such as watch lists, for running several searches at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, col, inline, lit, struct

from rookery.plans.checkpoints import materialize
from rookery.plans.graph import Graph, left_join_state

# Seed sets batched into one pass over the edges, each with its own columns. More need extra passes.
SETS_PER_PASS = 16


@dataclass(frozen=True)
class SeedSets:
    """A batch of seed sets. `users` holds the graph's users with an `in_set_<i>` flag per set."""

    label: str
    names: Sequence[str]
    sizes: Sequence[int]
    users: DataFrame

    @property
    def lanes(self) -> range:
        return range(len(self.names))

    def one_row_each(self, users: DataFrame, *columns: str) -> DataFrame:
        """Unpivot the `<column>_<i>` columns into rows of `(user_id, <label>, <column>...)`."""
        structs = [
            struct(
                lit(name).alias(self.label),
                *(col(f"{c}_{i}").alias(c) for c in columns),
            )
            for i, name in enumerate(self.names)
        ]
        return users.select("user_id", inline(array(*structs)))


def iter_seed_sets(graph: Graph, seeds: DataFrame, label: str) -> Iterator[SeedSets]:
    """Yield the sets in `(user_id, <label>)`, one batch per pass, ignoring ids not in the graph."""
    members = seeds.select("user_id", label).dropna().distinct()
    members = materialize(members.join(graph.users, "user_id", "left_semi"))
    set_sizes = members.groupBy(label).count().toLocalIterator()
    while batch := dict(islice(set_sizes, SETS_PER_PASS)):
        flags = {
            f"in_set_{i}": bool_or(col(label) == name) for i, name in enumerate(batch)
        }
        membership = members.groupBy("user_id").agg(
            *(flag.alias(c) for c, flag in flags.items())
        )
        user_state = graph.new_state()
        user_state.advance(
            left_join_state(graph.users, membership).fillna(False, list(flags))
        )
        yield SeedSets(label, list(batch), list(batch.values()), user_state.frame)
