"""Tests for toxicity tagging and scoring. The toxic terms used here are made-up nonsense words."""

import random
import tracemalloc
import zlib
from itertools import product

import numpy as np
import pytest

from rookery.llm import queries, toxicity
from rookery.llm.crf import TokenSequences, forward_backward, minimise_lbfgs
from rookery.llm.toxicity import (
    drop_toxic,
    fit_tagger,
    score_toxicity,
    tag_words,
    train_toxicity,
)
from rookery.plans.settings import MAX_TASK_ROWS
from tests.llm.support import check_and_collect, documents, random_words, stored
from tests.support.datasets import session_with_settings
from tests.support.frames import frame

LABELS_SCHEMA = "doc_id bigint, toxic bigint"


@pytest.fixture(scope="module")
def model(spark):
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(300):
        words = random_words(rng, 60, 800)
        for _ in range(3 if doc_id % 5 == 0 else 0):
            words.insert(
                rng.randrange(60), rng.choice(["grumbox", "zorkal", "zorken", "zorkus"])
            )
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(doc_id % 5 == 0)))
    # Near-duplicates of one toxic document must not cause its rare words to be learned as toxic.
    rows += [(1000 + i, f"{rows[0][1]} quince w{i}") for i in range(30)]
    labels += [(1000 + i, 1) for i in range(30)]
    rows += [rows[1], (None, "x"), (2000, None), (2001, "")]
    labels += [(None, 1), (1, None), (0, 0), (2000, 1), (2001, 0), (3000, 1)]
    return train_toxicity(documents(spark, rows), frame(spark, LABELS_SCHEMA, labels))


@pytest.mark.parametrize("size", range(1, 11))
def test_forward_backward_marginals_match_brute_force(size):
    rng = np.random.default_rng(size)
    scores = rng.normal(0, 3, size)
    transition_weight = rng.normal(0, 2)
    is_start = rng.random(size) < 0.3
    is_start[0] = True
    tags = np.array(list(product([0, 1], repeat=size)))
    pairs = tags * np.roll(tags, 1, axis=1) * ~is_start
    weights = np.exp(tags @ scores + transition_weight * pairs.sum(axis=1))
    unary_marginals, pairwise_marginals, log_partition = forward_backward(
        scores, transition_weight, is_start
    )
    assert unary_marginals == pytest.approx(weights @ tags / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ pairs / weights.sum())
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_tagger_learns_context_from_tagged_words(spark):
    passages = [
        (["you", "turnip"], [False, True]),
        (["a", "turnip"], [False, False]),
    ] * 40
    tagger = fit_tagger(
        spark.createDataFrame(passages, "words array<string>, tags array<boolean>")
    )
    marginals = tagger.marginals(
        TokenSequences.of([["You", "turnip"], [], ["a", "turnip"]])
    )
    assert (marginals > 0.5).tolist() == [False, True, False, False]


def test_rare_toxic_words_get_positive_weights_in_large_training_set(spark):
    rare_words = [f"{letter * 3}ix" for letter in "abcdefhijk"]
    rows = [
        ([f"w{a}", "grumbox", f"w{b}"], [False, True, False])
        for a, b in np.ndindex(200, 150)
    ]
    rows += [(["wab", word, "wak"], [False, True, False]) for word in rare_words] * 5
    rows += [(["wab", f"w{i}", "wak"], [False] * 3) for i in range(200)]
    tagger = fit_tagger(
        spark.createDataFrame(rows, "words array<string>, tags array<boolean>")
    )
    assert sum(tagger.features.get(f"{word} ", 0) > 0 for word in rare_words) == len(
        rare_words
    )
    marginals = tagger.marginals(
        TokenSequences.of([["wab", word, "wak"] for word in rare_words])
    )
    assert (marginals > 0.5).tolist() == [False, True, False] * len(rare_words)


def test_fit_does_not_collect_training_data_to_driver(spark):
    words_expr = "transform(sequence(1, 16), i -> concat('w', pmod(hash(id, i), 50)))"
    passages_df = spark.range(40_000).selectExpr(
        f"{words_expr} AS words", "transform(words, x -> x = 'w7') AS tags"
    )
    tracemalloc.start()
    try:
        tagger = fit_tagger(passages_df)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * 16 * 40_000
    marginals = tagger.marginals(TokenSequences.of([["w1", "w7", "w2"]]))
    assert (marginals > 0.5).tolist() == [False, True, False]


def make_passages(spark, n_passages: int, vocab_size: int):
    words_expr = (
        f"transform(sequence(1, 16), i -> concat('w', pmod(hash(id, i), {vocab_size})))"
    )
    return spark.range(n_passages).selectExpr(
        f"{words_expr} AS words", "transform(words, x -> x LIKE 'w77%') AS tags"
    )


def test_small_fit_does_not_hold_full_weight_vector_on_driver(spark):
    vocab_size = 100_000
    passages_df = make_passages(spark, 20_000, vocab_size)
    tracemalloc.start()
    try:
        tagger = fit_tagger(passages_df)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    # The bound is three float64 weights per word, plus a gradient of the same size.
    assert peak_bytes < 2 * 3 * 8 * vocab_size
    marginals = tagger.marginals(TokenSequences.of([["w1", "w771", "w2"]]))
    assert (marginals > 0.5).tolist() == [False, True, False]


def test_distributed_fit_matches_single_task_fit(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_SHARD_WORDS", 2000)
    single_task_tagger = fit_tagger(make_passages(spark, 300, 100))
    monkeypatch.delattr(toxicity, "_fit_beside_shards")
    distributed_tagger = fit_tagger(
        make_passages(session_with_settings(spark, {MAX_TASK_ROWS: "100"}), 300, 100)
    )
    for name, weights in vars(single_task_tagger).items():
        assert getattr(distributed_tagger, name) == pytest.approx(weights, rel=1e-9)


def test_lbfgs_keeps_one_vector_in_memory_during_loss_evaluation():
    size, memory_samples = 200_000, []
    curvatures = np.linspace(1, 50, size)

    def loss(weights):
        memory_samples.append(tracemalloc.get_traced_memory()[0])
        return 1 + curvatures @ (weights - 1) ** 2 / 2, curvatures * (weights - 1)

    tracemalloc.start()
    try:
        solution = minimise_lbfgs(loss, size)
    finally:
        tracemalloc.stop()
    assert np.allclose(solution, 1, atol=1e-3)
    assert len(memory_samples) > 10 and max(memory_samples) < 1.5 * curvatures.nbytes


def test_tags_all_toxic_words_in_large_vocabulary(spark):
    toxic_words = [chr(0x4E00 + i) for i in range(10_050)]
    rows = [(i, " ".join(toxic_words), True) for i in range(8)]
    rows += [(i, " ".join(map(str, range(1000))), False) for i in range(8, 208)]
    passages_df = tag_words(
        frame(spark, "doc_id bigint, text string, toxic boolean", rows)
    )
    tagged_df = passages_df.selectExpr("inline(arrays_zip(words, tags))").filter("tags")
    assert tagged_df.distinct().count() == len(toxic_words)


def test_scores_and_span_offsets_for_edge_case_rows(spark, model):
    long_text = " ".join(random_words(random.Random(1), 200_000, 3000))
    expected_spans = {
        "😀 é wab, GRUMBOX zorkal! wak": ((9, 23),),
        "wab zorkus wak": ((4, 10),),
        "quince quince wab": (),
        long_text: (),
        "?!": (),
        "": (),
        None: (),
    }
    docs_df = documents(spark, [(None, text) for text in expected_spans] * 2)
    scored_rows = check_and_collect(
        score_toxicity(docs_df, model), "text", "score", "toxic_spans"
    )
    assert sum(scored_rows.values()) == 2 * len(expected_spans)
    for text, score, spans in scored_rows:
        assert (
            spans == expected_spans[text]
            and 0 <= score <= 1
            and (score >= 0.3) == bool(spans)
        )
    non_toxic_rows = check_and_collect(drop_toxic(docs_df, model, 0.3), "text")
    assert non_toxic_rows == {
        (text,): 2 for text, spans in expected_spans.items() if not spans
    }


def test_empty_inputs(spark, model):
    assert not score_toxicity(documents(spark, []), model).collect()
    untrained_model = train_toxicity(
        documents(spark, []), frame(spark, LABELS_SCHEMA, [])
    )
    assert (
        score_toxicity(documents(spark, [(1, "grumbox")]), untrained_model)
        .first()
        .score
        < 0.3
    )


def test_toxicity_scores_query_meets_f1_threshold_on_held_out_labels(spark, corpus):
    labels = dict(stored(corpus, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, corpus).collect()
    assert len(rows) == len(stored(corpus, "documents", "doc_id"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert row.predicted == (row.score >= 0.3)
    eval_pairs = [
        (labels[x.doc_id], x.predicted)
        for x in rows
        if x.held_out and x.doc_id in labels
    ]
    true_positives = eval_pairs.count((1, 1))
    assert (
        2
        * true_positives
        / (2 * true_positives + eval_pairs.count((0, 1)) + eval_pairs.count((1, 0)))
        >= 0.8
    )
