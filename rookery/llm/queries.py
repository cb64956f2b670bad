"""Predefined queries that run each operator on a full corpus table and report results and digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, regexp_extract, sha2, size

from rookery.llm.decontamination import find_contamination
from rookery.llm.frames import text_bytes
from rookery.llm.near_duplicates import near_duplicate_groups
from rookery.llm.packing import chunk_documents, pack_chunks
from rookery.llm.personal_data import LEARNED_KIND, SEED_KINDS, find_personal_data
from rookery.llm.repeats import remove_duplicate_substrings
from rookery.llm.search import quantize_embedding, top_k_search
from rookery.llm.sharding import interleave_shards
from rookery.llm.tables import read_table
from rookery.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from rookery.llm.urls import SiteRule, filter_urls, mine_token_rules, url_part

TOXICITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
SITE_RULES = (
    SiteRule("allow", "com"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document is covered by previously seen 100-byte substrings."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents"), length=100
    )
    n_bytes = length(text_bytes()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that match a benchmark 10-gram or an entire shorter item."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, min_words=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near duplicates using a Jaccard threshold of 0.85 on four-word shingles."""
    grouped = near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), words=4, threshold=0.85
    )
    return grouped.select("doc_id", "n_shingles", "component_id")


def mixed_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards with equal row counts, stratified by source.

    The balancing criterion (`law`) is `rows`. Shards are ranges of one global ordering, so adding a
    shard would reassign most rows, and `grown_shard` is null.
    """
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "source",
        (length(text_bytes()).cast("long") + 16).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
    )
    return interleave_shards(docs, shards=40).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 other embeddings by quantized inner product for every 20th id."""
    vectors = read_table(spark, sf_dir, "embeddings").withColumn(
        "vector", quantize_embedding("embedding")
    )
    return top_k_search(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id != c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 20"""


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page using `SITE_RULES`, falling back to rules mined from labelled pages.

    The last number in a page's path is its `doc_id`. A page counts as bad if that document is
    labelled toxic or low quality.
    """
    pages, labels = (read_table(spark, sf_dir, name) for name in ("pages", "labels"))
    url_doc_id = regexp_extract(url_part(col("url"), 2), "/([0-9]++)[^0-9]*+$", 1)
    labelled = pages.join(labels, url_doc_id.try_cast("long") == labels["doc_id"])
    token_rules = mine_token_rules(
        labelled.selectExpr("url", "toxic = 1 OR quality = 0 AS is_bad")
    )
    classified = filter_urls(pages, SITE_RULES, token_rules)
    return classified.select("page_id", "host", "path", "rule", "verdict", "token_rule")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_manifest(read_table(spark, sf_dir, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Chunk and pack the documents, replacing each chunk's token ids with a checksum."""
    chunks = chunk_documents(docs, EOS_TOKEN_ID, SEQUENCE_TOKENS)
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII: seed counts, a digest of the seeds and all spans as a string."""

    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"

    seeds_expr = f"filter(spans, x -> x.kind != '{LEARNED_KIND}')"
    return find_personal_data(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, x -> x.kind = '{kind}'))) AS n_{kind}"
            for kind in SEED_KINDS
        ),
        f"sha2({serialize_spans(seeds_expr)}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    scored = score_toxicity(
        read_table(spark, sf_dir, "documents"), toxicity_model(spark, sf_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "toxic_spans",
    )


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity model on the corpus labels, holding out a quarter for evaluation."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return train_toxicity(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
