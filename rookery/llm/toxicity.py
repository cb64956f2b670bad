"""Document toxicity scoring and toxic span detection.

A conditional random field (CRF) tags words. Its marginals give the toxic spans, and a small
logistic regression maps their summary statistics to a document score. The CRF trains on word-level
tags. When only document labels are available, `tag_words` derives the tags from the features that
distinguish toxic documents.
"""

from __future__ import annotations

import math
import pickle
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    exists,
    exp,
    explode,
    expr,
    get,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from rookery.llm.batches import release_memory, slice_by_bytes
from rookery.llm.crf import (
    STEM_LENGTHS,
    TrainingShard,
    ShardStats,
    CrfTagger,
    TokenSequences,
    minimise_lbfgs,
)
from rookery.llm.frames import with_struct_fields
from rookery.llm.spans import SPANS_TYPE, SPANS_DDL, Span
from rookery.plans.checkpoints import materialize
from rookery.plans.settings import MAX_TASK_ROWS, get_setting

# A word is a run of letters and digits, given in both Python and Java regex syntax.
_WORD_PATTERN = re.compile(r"[^\W_]+")
_JAVA_WORD_PATTERN = r"[\p{L}\p{N}]+"
_TAGGING_BATCH_BYTES = 2 << 20
_PASSAGE_WORDS = 16
_SHARD_WORDS = 400_000
# Number of words in a packed shard that use as much memory as one row.
_WORDS_PER_ROW = 4
_N_SIGNALS = 3
# A cue must be at least this many times as frequent in toxic documents as in non-toxic ones.
_MIN_LIFT = 10
_TAGGER_OUTPUT_TYPE = pa.struct(
    {"signals": pa.list_(pa.float64()), "toxic_spans": SPANS_TYPE}
)


@dataclass(frozen=True)
class ToxicityModel:
    """A word tagger and the logistic regression weights for document signals (intercept last)."""

    tagger: CrfTagger
    weights: tuple[float, ...]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 and `toxic_spans`, the runs of words with probability above 0.5.

    Only the full `text` column is read. Offsets are in code points and end-exclusive. Null text or
    text without words scores as non-toxic. Rows are scored independently without a shuffle, so null
    ids, duplicate rows and empty input need no special handling.
    """
    return with_struct_fields(docs, _predict_toxicity(model))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep rows whose `score_toxicity` score is below `threshold`. The schema is unchanged."""
    return docs.filter(_predict_toxicity(model)["score"] < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_toxic: int = 1000,
    max_harmless: int = 4000,
    max_passages: int | None = None,
    max_cues: int | None = None,
) -> ToxicityModel:
    """Train a model from `(doc_id, toxic)` labels, using a capped sample of each class.

    By default, all cues and passages in the sample are used. To speed up training at the cost of
    missing rare cues, set `max_passages` (see `fit_tagger`) or `max_cues` (see `tag_words`).

    Labels that contain a null or match no document are ignored, and conflicting labels resolve to
    toxic. Without toxic examples, no word is tagged and all scores are low.
    """
    sample = _sample_labelled_docs(docs, labels, max_toxic, max_harmless)
    tagger = fit_tagger(tag_words(sample, max_cues), max_passages)
    signals_col = _apply_tagger(tagger, col("text"))["signals"]
    rows = sorted(sample.select(signals_col, "toxic").collect())
    # Add a synthetic non-toxic example with all-zero signals to anchor the intercept.
    signals = np.array([[0.0] * _N_SIGNALS, *(row[0] for row in rows)])
    return ToxicityModel(
        tagger,
        _fit_logistic_regression(signals, np.array([0, *(row[1] for row in rows)])),
    )


def tag_words(sample: DataFrame, max_cues: int | None = None) -> DataFrame:
    """Split `(doc_id, text, toxic)` rows into short tagged passages, `(words, tags, has_cue)`.

    A word is tagged if its document is toxic and it matches a *cue*: a whole word or stem that is
    far more frequent in toxic documents, to a statistically significant degree. If `max_cues` is
    set, only that many of the strongest cues are used.
    """
    tokenized = sample.select("doc_id", "toxic", _words(col("text")).alias("words"))
    cues = _select_cues(tokenized, max_cues)
    starts_sql = f"sequence(1, size(words), {_PASSAGE_WORDS})"
    passages = tokenized.filter("size(words) > 0").selectExpr(
        "toxic",
        f"explode(transform({starts_sql}, i -> slice(words, i, {_PASSAGE_WORDS}))) AS words",
    )
    cue_mask = transform(
        "words",
        lambda word: exists(_extract_word_features(word), lambda x: x.isin(cues)),
    )
    return passages.withColumn("cued", cue_mask).selectExpr(
        "words",
        "transform(cued, x -> x AND toxic) AS tags",
        "array_max(cued) AS has_cue",
    )


def fit_tagger(passages: DataFrame, max_passages: int | None = None) -> CrfTagger:
    """Fit the CRF to `words` and their boolean `tags`.

    Trains on all passages by default. If `max_passages` is set, samples by hash up to that many
    passages with a tag (or with `has_cue`, if the column exists) and up to that many without.

    The passages stay on the executors, packed into shards. Small shards are cheaper to move than
    the weights, so the optimizer runs in a single task and the driver receives only the fitted
    tagger. For larger inputs, each iteration broadcasts the weights and collects per-word sums, so
    driver memory grows only with the vocabulary. Both strategies produce the same tagger.
    """
    is_positive = col("has_cue") if "has_cue" in passages.columns else array_max("tags")
    train_df = passages.filter("size(words) = size(tags)")
    train_df = materialize(
        train_df.select("words", "tags", is_positive.alias("telling"))
    )
    passage_hash = xxhash64("words", "tags")
    if max_passages is not None:
        positives, negatives = (
            train_df.filter(condition).orderBy(passage_hash).limit(max_passages)
            for condition in ("telling", "NOT telling")
        )
        train_df = materialize(positives.union(negatives))
    train_df = train_df.filter("telling IS NOT NULL AND size(words) > 0").select(
        "words", "tags"
    )
    n_words, has_tags = train_df.selectExpr(
        "sum(size(words))", "max(array_max(tags))"
    ).first()
    if not has_tags:
        return CrfTagger({}, {}, {}, -math.inf, 0.0)

    vocabulary = passages.sparkSession.sparkContext.broadcast(
        _build_vocabulary(train_df)
    )
    # Sharding depends only on the passages, so floating-point sums are reproducible across runs.
    n_shards = math.ceil(n_words / _SHARD_WORDS)
    partitioned = (
        train_df.repartition(n_shards, passage_hash)
        .sortWithinPartitions(passage_hash)
        .coalesce(n_shards)
    )
    shards = partitioned.mapInArrow(
        lambda batches: _packed(batches, vocabulary.value), "arrays binary"
    )
    if n_words <= _WORDS_PER_ROW * get_setting(passages.sparkSession, MAX_TASK_ROWS):
        return _fit_beside_shards(shards, vocabulary)
    return _fit_across_shards(shards, vocabulary)


def _fit_beside_shards(shards: DataFrame, vocabulary: Broadcast[pa.Array]) -> CrfTagger:
    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_shards = list(_deserialize_shards(batches))
        tagger = CrfTagger.fit(
            vocabulary.value, lambda stats_fn: map(stats_fn, local_shards)
        )
        local_shards.clear()
        release_memory()
        yield pa.record_batch({"tagger": [pickle.dumps(vars(tagger))]})

    indexed_shards = shards.withColumn("shard", spark_partition_id())
    single_partition = indexed_shards.repartition(1).sortWithinPartitions("shard")
    (row,) = single_partition.mapInArrow(fit_partition, "tagger binary").collect()
    return CrfTagger(**pickle.loads(row.tagger))


def _fit_across_shards(shards: DataFrame, vocabulary: Broadcast[pa.Array]) -> CrfTagger:
    sc, shards = shards.sparkSession.sparkContext, shards.cache()

    def map_shards(
        stats_fn: Callable[[TrainingShard], ShardStats],
    ) -> Iterator[ShardStats]:
        broadcast_fn = sc.broadcast(stats_fn)

        def compute_stats(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_arrays(broadcast_fn.value(shard))
                for shard in _deserialize_shards(batches)
            )

        try:
            rows = shards.mapInArrow(compute_stats, "arrays binary").collect()
            return (pickle.loads(rows.pop(0).arrays) for _ in range(len(rows)))
        finally:
            broadcast_fn.destroy()

    try:
        return CrfTagger.fit(vocabulary.value, map_shards)
    finally:
        shards.unpersist()
        release_memory()


def _build_vocabulary(passages: DataFrame) -> pa.Array:
    words = passages.selectExpr("explode(words) AS word").distinct().toArrow()["word"]
    lowercased = [
        pa.array([(x or "").lower() for x in chunk.to_pylist()], pa.string())
        for chunk in words.chunks
    ]
    return pa.chunked_array(lowercased, pa.string()).unique().sort()


def _packed(
    batches: Iterable[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Serialize a partition's passages into one row holding the arrays of a `TrainingShard`."""
    words, tags = [], bytearray()
    for batch in batches:
        for passage, passage_tags in zip(batch["words"], batch["tags"]):
            words.append([sys.intern(x or "") for x in passage.as_py()])
            tags.extend(map(bool, passage_tags.as_py()))
    if words:
        tokens = TokenSequences.of(words)
        vocab_indices = pc.index_in(tokens.vocabulary, vocabulary).to_numpy()
        token_arrays = tokens.codes, tokens.lengths, tokens.opens
        yield _serialize_arrays(
            (*token_arrays, np.frombuffer(tags, bool), vocab_indices)
        )
    release_memory()


def _deserialize_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[TrainingShard]:
    for batch in batches:
        for arrays in batch["arrays"]:
            *token_arrays, tags, vocab_indices = pickle.loads(arrays.as_buffer())
            yield TrainingShard(TokenSequences([], *token_arrays), tags, vocab_indices)


def _serialize_arrays(arrays: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    return pa.record_batch({"arrays": [pickle.dumps(arrays)]})


def _apply_optional_limit(df: DataFrame, limit: int | None) -> DataFrame:
    return df if limit is None else df.limit(limit)


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_JAVA_WORD_PATTERN), 0)


def _extract_word_features(word: Column) -> Column:
    stems = (when(length(word) >= n, substring(word, 1, n)) for n in STEM_LENGTHS)
    return array_compact(array(concat(word, lit(" ")), *stems))


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_toxic: int, max_harmless: int
) -> DataFrame:
    """Sample `(doc_id, text, toxic)` rows from each class.

    Near-duplicates are dropped, because their rare words would all be mistaken for cues.
    """
    toxic = F.max(col("toxic").cast("boolean")).alias("toxic")
    doc_labels = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(toxic)
    doc_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    toxic_ids, harmless_ids = (
        doc_labels.filter(condition).orderBy(xxhash64("doc_id")).limit(limit)
        for condition, limit in (("toxic", max_toxic), ("NOT toxic", max_harmless))
    )
    sampled_ids = broadcast(materialize(toxic_ids.union(harmless_ids)))
    sample = docs.select("doc_id", "text").dropna().join(sampled_ids, "doc_id")
    n_partitions = docs.sparkSession.sparkContext.defaultParallelism
    sample = sample.repartition(n_partitions, "doc_id").groupBy("doc_id", "toxic")
    sample = sample.agg(F.max("text").alias("text"))

    # Bottom-k MinHash: near-duplicates share most word trigrams, so a pair of their hashes matches.
    words = col("words")
    trigram_hashes = transform(
        words, lambda x, i: xxhash64(x, get(words, i + 1), get(words, i + 2))
    )
    min_hashes = F.slice(sort_array(array_distinct(trigram_hashes)), 1, 8)
    tokenized = sample.withColumn("words", explode(array(split("text", r"\s+"))))
    sample = materialize(
        tokenized.select("doc_id", "text", "toxic", min_hashes.alias("lowest"))
    )
    bands_sql = "transform(lowest, (x, i) -> xxhash64(x, lowest[(i + 1) % size(lowest)], toxic))"
    bands = sample.selectExpr("doc_id", f"explode({bands_sql}) AS mark")
    canonical_ids = broadcast(bands.groupBy("mark").agg(F.min("doc_id").alias("first")))
    duplicates = (
        bands.join(canonical_ids, "mark").filter("doc_id != first").select("doc_id")
    )
    return materialize(
        sample.drop("lowest").join(broadcast(duplicates), "doc_id", "left_anti")
    )


def _select_cues(tokenized: DataFrame, max_cues: int | None) -> list[str]:
    """Select the word features that predict toxicity, counting each word once per document."""
    toxic_id = when(col("toxic"), col("doc_id"))
    word_stats = materialize(
        tokenized.select(
            "doc_id", "toxic", explode(array_distinct("words")).alias("word")
        )
        .groupBy("word")
        .agg(
            count_if("toxic").alias("hits"),
            count_if(~col("toxic")).alias("misses"),
            F.min(toxic_id).alias("first"),
            F.max(toxic_id).alias("last"),
        )
    )
    total_hits, total_misses, n_words = word_stats.agg(
        F.sum("hits"), F.sum("misses"), count("*")
    ).first()
    if not total_hits or not total_misses:
        return []
    base_rate = total_hits / (total_hits + total_misses)
    # Correct for multiple testing: the log-likelihood ratio must reach log(number of words tested).
    llr_sql = (
        f"hits * ln(hits / (hits + misses) / {base_rate}D)"
        f" + coalesce(misses * ln(misses / (hits + misses) / {1 - base_rate}D), 0)"
    )
    cues = (
        word_stats.withColumn("cue", explode(_extract_word_features(col("word"))))
        .groupBy("cue")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("misses").alias("misses"),
            expr("min(first) < max(last) AS in_several"),
        )
        .withColumn("surprise", expr(llr_sql))
        .filter(
            f"in_several AND hits / {total_hits} >= {_MIN_LIFT} * misses / {total_misses}"
        )
        .filter(col("surprise") >= math.log(n_words))
    )
    top_cues = _apply_optional_limit(cues.orderBy(desc("surprise"), "cue"), max_cues)
    return [row.cue for row in top_cues.collect()]


def _fit_logistic_regression(
    signals: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.3
) -> tuple[float, ...]:
    features = np.column_stack([signals, np.ones(len(signals))])

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        softplus = np.logaddexp(0, logits)
        loss = softplus.sum() - logits @ labels + l2_penalty / 2 * weights @ weights
        return (
            loss,
            (np.exp(logits - softplus) - labels) @ features + l2_penalty * weights,
        )

    return tuple(
        minimise_lbfgs(loss_and_gradient, features.shape[1], tolerance=1e-9).tolist()
    )


def _predict_toxicity(model: ToxicityModel) -> Column:
    *weights, intercept = model.weights

    def build_prediction(tagged: Column) -> Column:
        logit = sum(
            (tagged["signals"][i] * w for i, w in enumerate(weights)), lit(intercept)
        )
        score = 1 / (1 + exp(-logit))
        return struct(score.alias("score"), tagged["toxic_spans"].alias("toxic_spans"))

    return build_prediction(_apply_tagger(model.tagger, col("text")))


def _apply_tagger(tagger: CrfTagger, text: Column) -> Column:
    @arrow_udf(f"signals array<double>, toxic_spans {SPANS_DDL}")
    def tag(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[chunk].to_pylist()
            for chunk in slice_by_bytes(texts, _TAGGING_BATCH_BYTES)
        )
        return pa.array(
            [row for chunk in chunks for row in _tag_texts(tagger, chunk)],
            _TAGGER_OUTPUT_TYPE,
        )

    return tag(make_valid_utf8(coalesce(text, lit(""))))


def _tag_texts(
    tagger: CrfTagger, texts: list[str]
) -> Iterator[tuple[list[float], list[Span]]]:
    """Yield each text's signals (max, sum of squares and density of the marginals) and spans.

    Squaring keeps small per-word probabilities from accumulating over a long text.
    """
    tokens = TokenSequences.of([_WORD_PATTERN.findall(text) for text in texts])
    marginals_per_text = np.split(
        tagger.marginals(tokens), np.cumsum(tokens.lengths)[:-1]
    )
    for text, marginals in zip(texts, marginals_per_text):
        max_prob = marginals.max(initial=0)
        sum_squares = marginals @ marginals
        per_hundred_words = 100 * sum_squares / (len(marginals) + 20)
        spans = _extract_toxic_spans(text, marginals > 0.5) if max_prob > 0.5 else []
        yield [max_prob, math.log1p(sum_squares), math.log1p(per_hundred_words)], spans


def _extract_toxic_spans(text: str, is_toxic: np.ndarray) -> list[Span]:
    word_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    bounds = np.flatnonzero(np.diff(is_toxic, prepend=False, append=False)).tolist()
    return [
        (word_spans[start][0], word_spans[end - 1][1])
        for start, end in zip(bounds[::2], bounds[1::2])
    ]
