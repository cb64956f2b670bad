"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Sets that share too few PartEnum signatures with the rest of the corpus are filtered out.
3. Prefix filtering keeps each remaining set's rarest signatures, just enough that similar sets
   still share one. This prevents boilerplate from making unrelated documents candidates.
4. Each signature's most typical set is its *pivot*, and the sets assigned to a pivot are compared
   in tiles of bounded size. Each tile emits only a spanning forest of its links.
5. When a pivot's sets exceed one tile, only those that still share a signature with another
   component are compared across tiles, so a large cluster of near duplicates takes linear work.

No candidate is dropped, and all matching pairs are enumerated only when `every_link` is set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    row_number,
    struct,
)
from xxhash import xxh3_128_digest

from rookery.llm.batches import rebatch_by_bytes
from rookery.llm.frames import (
    DOC_KEY,
    MAX_DOC_ID,
    select_keyed_texts,
    temp_column_name,
    flatten_struct,
    join_doc_results,
)
from rookery.llm.screening import find_duplicate_fingerprints
from rookery.llm.signatures import NUM_PARTS, PartEnum, hash_shingles
from rookery.operators.connectivity import component_labels
from rookery.plans.checkpoints import materialize
from rookery.plans.skew import HotKeys, skew_join

_BATCH_BYTES = 4 << 20
_MATRIX_COLUMNS = 4096
# Fixed weight added to each set's shingle count, so a block also limits the number of small sets.
_SET_OVERHEAD = 500


@dataclass(frozen=True)
class JaccardJoinResult:
    """The result of `jaccard_join`.

    `members` has `n_shingles`, `component_id` and `is_first` for each distinct id and text. `links`
    has `(doc_id, other_id, similarity)` edges between representatives, enough to connect every
    group. With `every_link`, it has each matching pair of representatives once, and `members` also
    has the `representative_id` of the document's set and `n_links`, the number of other documents
    it matches.
    """

    members: DataFrame
    links: DataFrame


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest `doc_id` in the row's connected component.

    See `jaccard_join` for the matching criteria and edge cases.
    """
    members = jaccard_join(docs, words, threshold).members.drop("is_first")
    temp_col = temp_column_name()
    return flatten_struct(join_doc_results(docs, members, temp_col), temp_col)


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per `jaccard_join` group: the one with the smallest `doc_id`."""
    canonical_docs = jaccard_join(docs, words, threshold).members.filter("is_first")
    temp_col = temp_column_name()
    return join_doc_results(docs, canonical_docs, temp_col, "left_semi", once=True)


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 400_000,
    every_link: bool = False,
) -> JaccardJoinResult:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is `words` consecutive words,
    or the entire text if it is shorter, and is identified by a 64-bit hash. The threshold is
    inclusive. A tile holds about twice `block_shingles` shingles and never splits a text.
    `every_link` does not affect the groups, but n near duplicates then yield up to n(n-1)/2 links.

    A text that is null or has no words has an empty set and matches nothing. A null `doc_id` sorts
    last, so it becomes the group id only if all ids in the group are null. Rows with the same id
    and text count as one document; different texts with the same id are separate documents. Empty
    input returns no rows.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError("words must be positive, and threshold above 0 and at most 1")
    join = _SimilarityJoin(
        words, PartEnum(Fraction(threshold).limit_denominator(10**6)), block_shingles
    )
    texts = select_keyed_texts(docs)
    profiles = materialize(join.profiles(texts))
    min_doc_key = F.min(struct(*DOC_KEY)).alias("first")
    sets = (
        profiles.filter("n_shingles > 0")
        .groupBy("set_key", "fewest_shared")
        .agg(min_doc_key)
    )
    sets = materialize(sets)
    nodes = join.candidates(texts, sets)
    links, components = join.link_all(nodes) if every_link else join.connect(nodes)
    members = _build_members(profiles, sets, nodes, components)
    if every_link:
        members = _with_link_counts(materialize(members), sets, nodes, links)
    return JaccardJoinResult(
        members.drop("set_key"), _resolve_link_doc_ids(links, nodes)
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    words: int
    scheme: PartEnum
    block_shingles: int

    def profiles(self, texts: DataFrame) -> DataFrame:
        """Return each document's set size, set digest and minimum signature overlap for a match."""
        words, scheme = self.words, self.scheme
        fields = {
            "n_shingles": pa.int64(),
            "set_key": pa.binary(),
            "fewest_shared": pa.int64(),
        }

        @arrow_udf("n_shingles long, set_key binary, fewest_shared long")
        def compute_profile(data: pa.Array) -> pa.Array:
            sets = (hash_shingles(text.as_py(), words) for text in data)
            rows = [
                (len(x), xxh3_128_digest(x), scheme.fewest_shared(len(x))) for x in sets
            ]
            return pa.array(rows, pa.struct(fields))

        return flatten_struct(
            texts.withColumn("data", compute_profile("data")), "data"
        ).distinct()

    def candidates(self, texts: DataFrame, sets: DataFrame) -> DataFrame:
        """Return `(node, set_key, first, data)` for each distinct set that may have a match."""
        words, scheme = self.words, self.scheme

        def compute_signatures(data: bytes) -> list[np.ndarray]:
            shingles = hash_shingles(data, words)
            per_band = [
                scheme.signatures(shingles, band)
                for band in scheme.bands(len(shingles))
            ]
            return [np.concatenate([shingles[:0], *per_band])]

        shared_counts = (
            find_duplicate_fingerprints(texts, compute_signatures)
            .groupBy("doc_id")
            .count()
        )
        candidate_sets = sets.select("*", "first.*").join(shared_counts, "doc_id")
        candidate_sets = materialize(candidate_sets.filter("count >= fewest_shared"))
        node_id = monotonically_increasing_id().alias("node")
        with_texts = texts.join(candidate_sets, DOC_KEY).dropDuplicates(DOC_KEY)
        return materialize(with_texts.select(node_id, "set_key", "first", "data"))

    def connect(self, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return verified `(node, other, similarity)` links and `(node, component)` labels."""
        buckets = self._buckets(nodes)
        members = materialize(buckets.select("pivot", "node", "weight").distinct())
        block_counts = materialize(
            members.groupBy("pivot").agg(self._blocks("weight").alias("blocks"))
        )
        # Blocks overlap so that a large cluster stays connected even if its pivot is not part of it.
        node_blocks = (
            "array(pmod(hash(node, pivot), blocks), pmod(hash(pivot, node, 1), blocks))"
        )
        tile_ids = (
            f"if(node = pivot, sequence(0, blocks - 1), array_distinct({node_blocks}))"
        )
        tiled = skew_join(members, block_counts, "pivot").selectExpr(
            "node", "pivot", f"explode({tile_ids}) AS tile"
        )
        links = self._verify(tiled, nodes)
        components = _find_connected_components(links)
        oversized_pivots = block_counts.filter("blocks > 1")
        if oversized_pivots.isEmpty():
            return links, components
        unresolved = _find_unresolved_buckets(
            skew_join(buckets, oversized_pivots, "pivot", "left_semi"), components
        )
        cross_block_links = self._verify(self._across_blocks(unresolved), nodes)
        if cross_block_links.isEmpty():
            return links, components
        links = links.unionByName(cross_block_links)
        return links, _find_connected_components(links)

    def link_all(self, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Like `connect`, but also return the links that are redundant for connectivity."""
        members = self._buckets(nodes).selectExpr(
            "pivot", "node", "weight", "node AS component"
        )
        links = self._verify(
            self._across_blocks(materialize(members.distinct())), nodes, spanning=False
        )
        return links, _find_connected_components(links)

    def _signatures(self, nodes: DataFrame) -> DataFrame:
        words, scheme = self.words, self.scheme

        def generate_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            column_names = ["node", "weight", "band", "allowance", "signatures"]
            for batch in rebatch_by_bytes(batches, "data", _BATCH_BYTES):
                rows = []
                for node, data in zip(
                    batch["node"].to_pylist(), batch["data"].to_pylist()
                ):
                    shingles = hash_shingles(data, words)
                    weight = len(shingles) + _SET_OVERHEAD
                    for band in scheme.bands(len(shingles)):
                        signatures = scheme.signatures(shingles, band).view(np.int64)
                        rows.append(
                            (node, weight, band.top, band.allowance, signatures)
                        )
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*rows)], column_names
                )

        schema = (
            "node long, weight long, band long, allowance long, signatures array<long>"
        )
        per_band = nodes.select("node", "data").mapInArrow(generate_signatures, schema)
        return per_band.selectExpr(
            "* EXCEPT (signatures)", "posexplode(signatures) (slot, signature)"
        )

    def _buckets(self, nodes: DataFrame) -> DataFrame:
        """Return `(signature, node, weight, pivot)` for signatures in several sets' prefixes.

        A set's prefix takes signatures in ascending order of frequency, until changing all of them
        would require more differences than a match allows. The rarest signature shared by two
        matching sets is therefore in both prefixes. The first signature of a group costs one
        difference, and the last costs another.
        """
        signatures = self._signatures(nodes)
        shared_counts = signatures.groupBy("signature").agg(count("*").alias("n_rows"))
        shared_counts = materialize(shared_counts.filter("n_rows > 1"))
        hot_keys = HotKeys.from_sizes(shared_counts, ["signature"])
        rarest_first = Window.orderBy(asc_nulls_first("n_rows"), "signature")
        band_window = rarest_first.partitionBy("node", "band")
        group_window = rarest_first.partitionBy(
            "node", "band", expr(f"slot div {NUM_PARTS}")
        )
        cost = row_number().over(group_window).isin(1, NUM_PARTS).cast("int")
        unique_ratio = avg(isnull("n_rows").cast("int")).over(
            Window.partitionBy("node", "band")
        )
        prefixes = materialize(
            hot_keys.join(signatures, shared_counts, "left")
            .repartition("node")
            .withColumn("cost", cost)
            .withColumns(
                {"spent": F.sum("cost").over(band_window), "own_share": unique_ratio}
            )
            .filter("spent - cost <= allowance AND n_rows > 1")
            .select("signature", "node", "weight", "own_share")
        )
        pivots = prefixes.groupBy("signature").agg(
            expr("min(struct(own_share, node)).node AS pivot"),
            count("*").alias("n_rows"),
        )
        pivots = materialize(pivots.filter("n_rows > 1").drop("n_rows"))
        return materialize(hot_keys.join(prefixes.drop("own_share"), pivots))

    def _blocks(self, weight_col: str):
        return expr(f"ceil(sum({weight_col}) / {self.block_shingles})")

    def _across_blocks(self, members: DataFrame) -> DataFrame:
        """Assign tiles covering all of a pivot's pairs, except within its largest component."""
        component_weights = members.groupBy("pivot", "component").agg(
            F.sum("weight").alias("weight")
        )
        layout = component_weights.groupBy("pivot").agg(
            expr("max(struct(weight, component)).component AS largest"),
            expr(f"ceil(max(weight) / {self.block_shingles}) AS settled"),
            expr(f"ceil((sum(weight) - max(weight)) / {self.block_shingles}) AS loose"),
        )
        block_id = "if(component = largest, loose + pmod(hash(node), settled), pmod(hash(node), loose))"
        last_paired_block = "if(block < loose, loose + settled, loose) - 1"
        return (
            skew_join(members, materialize(layout), "pivot")
            .selectExpr("*", f"{block_id} AS block")
            .selectExpr("*", f"explode(sequence(0, {last_paired_block})) AS partner")
            .selectExpr(
                "node",
                "component",
                "pivot",
                "greatest(block, partner) * loose + least(block, partner) AS tile",
            )
        )

    def _verify(
        self, tiled: DataFrame, nodes: DataFrame, spanning: bool = True
    ) -> DataFrame:
        """Compute exact similarities within each tile and return the links that meet the threshold.

        If `spanning`, return only a spanning forest, treating sets with the same `component` as
        already connected.
        """
        words = self.words
        threshold = self.scheme.threshold

        def verify_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("node")
            ids = tile["node"].to_numpy()
            labels = (
                tile["component"].to_numpy()
                if "component" in tile.column_names
                else ids
            )
            intersection = _compute_intersection_sizes(
                [hash_shingles(x, words) for x in tile["data"].to_pylist()]
            )
            union = (
                np.add.outer(intersection.diagonal(), intersection.diagonal())
                - intersection
            )
            is_match = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            pairs = (
                _build_spanning_forest(is_match, labels)
                if spanning
                else np.triu(is_match, 1).nonzero()
            )
            similarity = intersection[pairs] / union[pairs]
            return pa.table(
                {
                    "node": ids[pairs[0]],
                    "other": ids[pairs[1]],
                    "similarity": similarity,
                }
            )

        tiled = materialize(tiled)
        tiles = skew_join(tiled, nodes.select("node", "data"), "node").groupBy(
            "pivot", "tile"
        )
        return materialize(
            tiles.applyInArrow(
                verify_tile, "node long, other long, similarity double"
            ).distinct()
        )


def _compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, using only the non-unique shingles."""
    sizes = [len(shingle_set) for shingle_set in sets]
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    equals_previous = np.append(
        np.diff(shingles[order], prepend=~shingles[order[:1]]) == 0, False
    )
    is_shared = equals_previous[:-1] | equals_previous[1:]
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    intersection = np.zeros((len(sets), len(sets)), np.int64)
    for first_column in range(0, columns.max(initial=-1) + 1, _MATRIX_COLUMNS):
        start, end = columns.searchsorted(
            [first_column, first_column + _MATRIX_COLUMNS]
        )
        matrix = np.zeros((len(sets), columns[end - 1] - first_column + 1), np.float32)
        matrix[rows[start:end], columns[start:end] - first_column] = 1
        intersection += (matrix @ matrix.T).astype(np.int64)
    np.fill_diagonal(intersection, sizes)
    return intersection


def _build_spanning_forest(
    adjacency: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return spanning forest edges of `adjacency`, treating equal `labels` as already connected."""
    unvisited = np.ones(len(labels), bool)
    neighbours = adjacency | (labels[:, None] == labels)
    edges = []
    for root in range(len(labels)):
        queue = [root] if unvisited[root] else []
        unvisited[root] = False
        for node in queue:
            children = np.flatnonzero(neighbours[node] & unvisited)
            unvisited[children] = False
            queue += children.tolist()
            edges += [
                sorted((node, child))
                for child in children[labels[children] != labels[node]].tolist()
            ]
    return tuple(np.array(edges, np.int64).reshape(-1, 2).T)


def _find_connected_components(links: DataFrame) -> DataFrame:
    labels = component_labels(links.selectExpr("node AS follower", "other AS followee"))
    return materialize(labels.toDF("node", "component"))


def _find_unresolved_buckets(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Return `(pivot, node, weight, component)` for signatures that span multiple components."""
    labelled = buckets.join(components, "node", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    signature_flags = labelled.groupBy("signature").agg(
        expr("min(component) < max(component) AS several")
    )
    unresolved = skew_join(
        labelled,
        materialize(signature_flags.filter("several")),
        "signature",
        "left_semi",
    )
    return materialize(unresolved.drop("signature").distinct())


def _build_members(
    profiles: DataFrame, sets: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    linked = nodes.select("node", "set_key", "first").join(components, "node")
    component_leaders = materialize(
        linked.groupBy("component").agg(F.min("first").alias("leader"))
    )
    node_leaders = skew_join(
        linked, component_leaders, "component", skewed_like=components
    )
    set_leaders = sets.join(node_leaders.select("set_key", "leader"), "set_key", "left")
    set_leaders = materialize(
        set_leaders.selectExpr("set_key", "coalesce(leader, first) AS leader")
    )
    doc_key = struct(*DOC_KEY)
    leader_key = coalesce("leader", doc_key)
    return skew_join(profiles, set_leaders, "set_key", "left").select(
        *DOC_KEY,
        "set_key",
        "n_shingles",
        nullif(leader_key["doc_id"], lit(MAX_DOC_ID)).alias("component_id"),
        (leader_key == doc_key).alias("is_first"),
    )


def _with_link_counts(
    members: DataFrame, sets: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Add `representative_id` and `n_links`, the other documents in the same or a linked set."""
    doc_counts = members.groupBy("set_key").agg(count("*").alias("n_rows"))
    set_stats = sets.join(doc_counts, "set_key").join(
        nodes.select("set_key", "node"), "set_key", "left"
    )
    set_stats = materialize(set_stats)
    symmetric_links = links.select("node", "other").union(links.select("other", "node"))
    candidates = set_stats.filter("node IS NOT NULL")
    neighbours = skew_join(
        symmetric_links, candidates.selectExpr("node AS other", "n_rows"), "other"
    )
    neighbours = neighbours.groupBy("node").agg(F.sum("n_rows").alias("n_partners"))
    neighbours = neighbours.join(candidates.select("node", "set_key"), "node").drop(
        "node"
    )
    link_counts = set_stats.join(neighbours, "set_key", "left").selectExpr(
        "set_key",
        "first.doc_id AS representative_id",
        "n_rows - 1 + coalesce(n_partners, 0) AS n_links",
    )
    representative = nullif(coalesce("representative_id", "doc_id"), lit(MAX_DOC_ID))
    return skew_join(members, materialize(link_counts), "set_key", "left").withColumns(
        {"representative_id": representative, "n_links": coalesce("n_links", lit(0))}
    )


def _resolve_link_doc_ids(links: DataFrame, nodes: DataFrame) -> DataFrame:
    doc_ids = nodes.select("node", nullif(col("first.doc_id"), lit(MAX_DOC_ID)))
    resolved = links.join(doc_ids.toDF("node", "doc_id"), "node")
    resolved = resolved.join(doc_ids.toDF("other", "other_id"), "other")
    return resolved.select("doc_id", "other_id", "similarity")
