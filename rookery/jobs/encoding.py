"""Dictionary-encode the opaque ids in edge files as the numeric ids that the ranking job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rookery.model import EDGE_KEY
from rookery.plans.checkpoints import materialize, scratch_scope
from rookery.plans.ordering import SortedGroups
from rookery.plans.skew import join_edge_endpoints
from rookery.sources import sinks
from rookery.sources.files import Files
from rookery.sources.readers import parse_edge_lines
from rookery.sources.versioned import VersionedTable


class EdgeEncoder:
    """Incremental dictionary encoder for edge files.

    Maintains an append-only `dictionary` of `(token, number)` under `path` and writes encoded edges
    to `edges_path`. Tokens are matched exactly and numbered from 1 in order of first appearance.
    Assigned numbers never change, so the encoding does not depend on batch boundaries.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.dictionary = VersionedTable(
            spark, f"{path}/dictionary", ["token"], lookup=["token"]
        )
        self.edges_path = f"{path}/edges"
        self._files = Files(spark)

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Encode a batch of `(line_id, line)` rows. Batch ids start at 0, in `line_id` order.

        Lines with fewer than two tokens are dropped. This method is idempotent: reapplying a batch
        completes it if it was interrupted and is otherwise a no-op.
        """
        if self._files.exists(self._folder(batch_id)):
            return
        if batch_id and not self._files.exists(self._folder(batch_id - 1)):
            raise ValueError(
                f"load {batch_id - 1} must be applied before load {batch_id}"
            )
        n_existing = (
            int(self._files.read_text(f"{self._folder(batch_id - 1)}/_tokens"))
            if batch_id
            else 0
        )
        with scratch_scope():
            edges = materialize(
                parse_edge_lines(lines)
                .filter("reason IS NULL")
                .select("line_id", *EDGE_KEY)
            )
            endpoints = edges.selectExpr(
                "line_id", "posexplode(array(follower, followee)) AS (side, token)"
            )
            tokens = materialize(
                endpoints.groupBy("token").agg(
                    expr("min(struct(line_id, side)) AS first")
                )
            )
            new_tokens = tokens
            if batch_id:
                existing_tokens = self.dictionary.read(
                    batch_id - 1, tokens.select("token")
                )
                new_tokens = tokens.join(existing_tokens, "token", "left_anti")
            new_tokens = (
                SortedGroups.of(materialize(new_tokens), [], "first")
                .with_position("position")
                .rows
            )
            self.dictionary.upsert(
                new_tokens.selectExpr("token", f"position + {n_existing} AS number"),
                batch_id,
            )

            id_mapping = materialize(
                self.dictionary.read(batch_id, tokens.select("token"))
            )
            id_mapping = id_mapping.withColumnRenamed("token", "user_id")
            encoded = join_edge_endpoints(edges, id_mapping).select(
                "follower_number", "followee_number"
            )
            staging_path = self._files.draft_of(self._folder(batch_id))
            sinks.write_edges(encoded.toDF(*EDGE_KEY), staging_path)
        self._files.write_text(
            f"{staging_path}/_tokens",
            str(n_existing + self.dictionary.upserted(batch_id).count()),
        )
        self._files.publish(staging_path, self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self.edges_path}/{batch_id:08d}"
