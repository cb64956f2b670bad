"""A linear-chain conditional random field with two tags (Lafferty, McCallum and Pereira, 2001).

The sequences of a batch are concatenated into flat arrays; `opens` marks the first token of each.
"""

from __future__ import annotations

import tempfile
from collections import deque
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, cycle, repeat
from operator import methodcaller
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rookery.llm.batches import release_memory, find_run_starts

# Lengths of the word prefixes used as features, so the model generalises to unseen inflections.
STEM_LENGTHS = range(3, 9)
# Scores are clipped to this magnitude to keep the odds within floating-point range.
_MAX_SCORE = 30.0
_LBFGS_HISTORY_SIZE = 8
# Training runs forward-backward on blocks of whole sequences, small enough to fit in the CPU cache.
_BLOCK_TOKENS = 1 << 15
_BLOCK_WORDS = 1 << 12
# Approximate residual variance per tagged token. Affects step sizes only, not the optimum.
_NEIGHBOUR_PRIOR_VARIANCE = 0.01

# Global word ids, per-word sums as the current, previous and next word, and totals over all tokens.
ShardStats = tuple[np.ndarray, np.ndarray, np.ndarray]


def word_features(word: str) -> list[str]:
    """Return the whole-word feature (the word plus a trailing space) and the prefix features."""
    return [f"{word} ", *(word[:n] for n in STEM_LENGTHS if n <= len(word))]


@dataclass(frozen=True)
class TokenSequences:
    """Word sequences, encoded as indices into their lower-cased `vocabulary`."""

    vocabulary: list[str]
    codes: np.ndarray
    lengths: np.ndarray
    opens: np.ndarray

    @classmethod
    def of(cls, sequences: Sequence[Sequence[str]]) -> TokenSequences:
        lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
        codes, words = pd.factorize(np.fromiter(chain.from_iterable(sequences), object))
        is_start = np.zeros(len(codes), bool)
        is_start[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
        return cls([word.lower() for word in words], codes, lengths, is_start)

    def scores(
        self,
        word_weights: np.ndarray,
        prev_weights: np.ndarray,
        next_weights: np.ndarray,
    ) -> np.ndarray:
        """Return each token's tag 1 score: the sum of its word's and both neighbours' weights."""
        scores = word_weights[self.codes]
        same_sequence = ~self.opens[1:]
        scores[1:] += prev_weights[self.codes[:-1]] * same_sequence
        scores[:-1] += next_weights[self.codes[1:]] * same_sequence
        return scores


@dataclass(frozen=True)
class TrainingShard:
    """A shard of tagged tokens. `numbers` maps its words to their ids in the global vocabulary."""

    tokens: TokenSequences
    tags: np.ndarray
    numbers: np.ndarray

    def uses(self) -> ShardStats:
        """Return word frequencies and the counts of tokens, tag 1 tokens and 1 -> 1 transitions."""
        return self._summed(np.ones(len(self.tags)), self.tags.sum(), self._adjacent())

    def errors(
        self,
        weights_by_word: Sequence[np.ndarray],
        bias: float,
        transition_weight: float,
    ) -> ShardStats:
        """Return the gradient of the loss with respect to each argument, followed by the loss."""
        is_start = self.tokens.opens
        scores = (
            self.tokens.scores(*(weights[self.numbers] for weights in weights_by_word))
            + bias
        )
        starts = np.flatnonzero(is_start)
        starts = starts[np.diff(starts // _BLOCK_TOKENS, prepend=-1) > 0].tolist()
        marginals = np.empty(len(scores))
        expected_pairs = 0.0
        log_partition = 0.0
        for block in map(slice, starts, [*starts[1:], None]):
            marginals[block], pair_marginals, block_log_z = forward_backward(
                scores[block], transition_weight, is_start[block]
            )
            expected_pairs = expected_pairs + pair_marginals.sum()
            log_partition = log_partition + block_log_z
        observed_pairs = self._adjacent()
        observed_score = (
            scores[self.tags].clip(max=_MAX_SCORE).sum()
            + transition_weight * observed_pairs
        )
        return self._summed(
            marginals - self.tags,
            expected_pairs - observed_pairs,
            log_partition - observed_score,
        )

    def _adjacent(self) -> int:
        return np.sum(self.tags[1:] & self.tags[:-1] & ~self.tokens.opens[1:])

    def _summed(self, per_token: np.ndarray, *totals: float) -> ShardStats:
        codes = self.tokens.codes
        same_sequence = ~self.tokens.opens[1:]
        n_words = len(self.numbers)
        word_sums = [
            np.bincount(codes, per_token, n_words),
            np.bincount(codes[:-1], per_token[1:] * same_sequence, n_words),
            np.bincount(codes[1:], per_token[:-1] * same_sequence, n_words),
        ]
        return self.numbers, np.array(word_sums), np.array([per_token.sum(), *totals])


# Maps a function over all shards, regardless of where they are stored.
ShardMapper = Callable[[Callable[[TrainingShard], ShardStats]], Iterable[ShardStats]]


@dataclass(frozen=True)
class CrfTagger:
    """A CRF model, stored as tag 1 weights for word features, neighbouring words and the bias.

    `cohesion` is the weight of the 1 -> 1 transition. With two tags, these parameters can express
    any transition matrix.
    """

    features: dict[str, float]
    as_previous: dict[str, float]
    as_next: dict[str, float]
    bias: float
    cohesion: float

    def marginals(self, tokens: TokenSequences) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given its whole sequence."""
        words, zeros = tokens.vocabulary, repeat(0.0)
        word_weights = [
            sum(map(self.features.get, word_features(word), zeros)) for word in words
        ]
        context_weights = (
            np.fromiter(map(x.get, words, zeros), float)
            for x in (self.as_previous, self.as_next)
        )
        scores = (
            tokens.scores(np.array(word_weights, float), *context_weights) + self.bias
        )
        return forward_backward(scores, self.cohesion, tokens.opens)[0]

    @classmethod
    def fit(
        cls, vocabulary: pa.Array, map_shards: ShardMapper, l2_penalty: float = 0.3
    ) -> CrfTagger:
        """Fit the model by maximising the L2-regularised conditional log-likelihood of the tags.

        Only the weights are held in this process. Each shard aggregates its tokens into per-word
        sums over the sorted `vocabulary`.
        """
        feature_index = _FeatureIndex.of(vocabulary)
        n_words = len(vocabulary)
        offsets = np.cumsum([feature_index.n_weights, n_words, n_words, 1])

        def aggregate_shards(
            stats_fn: Callable[[TrainingShard], ShardStats],
        ) -> tuple[np.ndarray, float]:
            """Return per-weight sums (ending with the first two totals) and the last total."""
            release_memory()
            shard_stats = map_shards(stats_fn)
            weight_sums = np.zeros(offsets[-1] + 1)
            totals = np.zeros(3)
            feature_sums, *context_sums, _, _ = np.split(weight_sums, offsets)
            for word_ids, shard_sums, shard_totals in shard_stats:
                for acc, partial_sums in zip((feature_sums, *context_sums), shard_sums):
                    np.add.at(acc, word_ids, partial_sums)
                totals += shard_totals
            feature_sums[:], weight_sums[-2:] = (
                feature_index.by_weight(feature_sums[:n_words]),
                totals[:2],
            )
            return weight_sums, totals[2]

        # Precondition weights by their curvature so common words do not slow convergence of rare ones.
        counts, n_pairs = aggregate_shards(methodcaller("uses"))
        n_tokens, n_tagged = counts[-2:]
        counts[:n_words] /= feature_index.private_factors.clip(min=1)
        counts *= n_tagged / n_tokens
        counts[-2:] = n_tagged, n_pairs
        preconditioner = np.reciprocal(
            np.sqrt(l2_penalty + _NEIGHBOUR_PRIOR_VARIANCE * (counts + 1)), out=counts
        )

        def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            weights *= preconditioner
            l2_loss = l2_penalty / 2 * weights @ weights
            feature_weights, *context_weights, (bias,), (transition_weight,) = np.split(
                weights, offsets
            )
            weights_by_word = feature_index.by_word(feature_weights), *context_weights
            gradient, data_loss = aggregate_shards(
                methodcaller("errors", weights_by_word, bias, transition_weight)
            )
            gradient += np.multiply(weights, l2_penalty, out=weights)
            gradient *= preconditioner
            return data_loss + l2_loss, gradient

        feature_weights, prev_weights, next_weights, bias, transition_weight = np.split(
            preconditioner * minimise_lbfgs(compute_loss_and_gradient, offsets[-1] + 1),
            offsets,
        )
        context_weights = (
            _select_significant_weights(vocabulary, weights)
            for weights in (prev_weights, next_weights)
        )
        return cls(
            feature_index.by_name(feature_weights),
            *context_weights,
            bias.item(),
            transition_weight.item(),
        )


@dataclass(frozen=True)
class _FeatureIndex:
    """Maps each word to the feature weights that sum to its score.

    The n features unique to a word always get equal weights, so they are collapsed into one weight
    per word, scaled by `sqrt(n)` to keep the L2 penalty unchanged. Weights for shared features are
    stored after the per-word weights.
    """

    names: pa.Array
    weight_of_name: np.ndarray
    private_factors: np.ndarray
    sharing_words: np.ndarray
    shared_weights: np.ndarray
    n_weights: int

    @classmethod
    def of(cls, vocabulary: pa.Array) -> _FeatureIndex:
        names = []
        feature_ids = []
        counts = []
        n_names = 0
        n_words = len(vocabulary)
        for words in _split_vocabulary_by_prefix(vocabulary):
            features_per_word = pa.array(map(word_features, words.to_pylist()))
            encoded = features_per_word.flatten().dictionary_encode()
            names.append(encoded.dictionary)
            feature_ids.append(encoded.indices.to_numpy() + n_names)
            counts.append(features_per_word.value_lengths().to_numpy())
            n_names += len(encoded.dictionary)
        names = pa.concat_arrays(names)
        feature_ids = np.concatenate(feature_ids)
        release_memory()
        is_shared = np.bincount(feature_ids) > 1
        word_ids = np.arange(n_words, dtype=np.int32).repeat(np.concatenate(counts))
        weight_ids = n_words + np.cumsum(is_shared, dtype=np.int32) - 1
        shared_mask = is_shared[feature_ids]
        weight_ids[feature_ids[~shared_mask]] = word_ids[~shared_mask]
        factors = np.sqrt(np.bincount(word_ids[~shared_mask], minlength=n_words))
        n_weights = n_words + int(is_shared.sum())
        shared_indices = word_ids[shared_mask], weight_ids[feature_ids[shared_mask]]
        return cls(names, weight_ids, factors, *shared_indices, n_weights)

    def by_word(self, weights: np.ndarray) -> np.ndarray:
        n_words = len(self.private_factors)
        shared = np.bincount(self.sharing_words, weights[self.shared_weights], n_words)
        return shared + weights[:n_words] * self.private_factors

    def by_weight(self, per_word: np.ndarray) -> np.ndarray:
        shared = np.bincount(
            self.shared_weights, per_word[self.sharing_words], self.n_weights
        )
        return np.append(per_word * self.private_factors, shared[len(per_word) :])

    def by_name(self, weights: np.ndarray) -> dict[str, float]:
        private, shared = np.split(weights, [len(self.private_factors)])
        unscaled_weights = np.append(private / self.private_factors.clip(min=1), shared)
        return _select_significant_weights(
            self.names, unscaled_weights[self.weight_of_name]
        )


def _split_vocabulary_by_prefix(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Split a sorted vocabulary at prefix boundaries so that no two blocks share a feature."""
    prefixes = pc.utf8_slice_codeunits(
        vocabulary, 0, STEM_LENGTHS[0] - 1
    ).dictionary_encode()
    starts = find_run_starts(prefixes.indices.to_numpy())
    starts = starts[find_run_starts(starts // _BLOCK_WORDS)].tolist()
    return (vocabulary[block] for block in map(slice, starts, [*starts[1:], None]))


def _select_significant_weights(
    names: pa.Array, weights: np.ndarray
) -> dict[str, float]:
    indices = np.flatnonzero(np.abs(weights) > 0.01)
    return dict(zip(names.take(indices).to_pylist(), weights[indices].tolist()))


def forward_backward(
    scores: np.ndarray, transition_weight: float, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return per-token P(y[t] = 1) and P(y[t-1] = y[t] = 1), and the total log partition function.

    Forward and backward messages are represented as the odds of tag 1 against tag 0.
    """
    odds = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
    transition_odds = np.exp(np.clip(transition_weight, -_MAX_SCORE, _MAX_SCORE))
    prev_odds = _compute_forward_messages(odds, transition_odds, ~is_start)
    next_odds = _compute_forward_messages(
        odds[::-1], transition_odds, ~np.roll(is_start, -1)[::-1]
    )[::-1]
    forward_odds = odds * (1 + transition_odds * prev_odds) / (1 + prev_odds)
    posterior_odds = forward_odds * (1 + transition_odds * next_odds) / (1 + next_odds)
    marginals = posterior_odds / (1 + posterior_odds)
    return (
        marginals,
        marginals * transition_odds * prev_odds / (1 + transition_odds * prev_odds),
        np.log1p(forward_odds).sum(),
    )


def _compute_forward_messages(
    odds: np.ndarray, transition_odds: float, has_previous: np.ndarray
) -> np.ndarray:
    """Return the forward odds of each token's predecessor, or 0 at the start of a sequence."""
    mask = has_previous.astype(float)
    return (
        np.roll(_solve_recurrence(odds * transition_odds * mask, odds, mask), 1) * mask
    )


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1) from x = 0 with a vectorised scan.

    Two consecutive steps compose into one of the same form, so each recursion halves the problem.
    """
    if len(a) <= 1:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    x = np.empty(len(a))
    x[odd] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    previous = x[1:-1:2]
    x[0], x[2::2] = b[0], (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return x


class _DiskVectorStore:
    """Named vectors of equal size, spilled to disk because together they far exceed the model."""

    def __init__(self, file: BinaryIO, size: int):
        self._file = file
        self._size = size
        self._offsets: dict[Hashable, int] = {}

    def __setitem__(self, name: Hashable, vector: np.ndarray) -> None:
        self._file.seek(
            self._offsets.setdefault(name, len(self._offsets) * vector.nbytes)
        )
        self._file.write(vector)

    def __getitem__(self, name: Hashable) -> np.ndarray:
        return self.read(name, np.empty(self._size))

    def read(self, name: Hashable, out: np.ndarray) -> np.ndarray:
        self._file.seek(self._offsets[name])
        self._file.readinto(out)
        return out


def minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a strictly convex loss with L-BFGS, starting from zero.

    Stops once the relative improvement of a step falls below `tolerance`. While `loss_fn` runs, the
    only vector held in memory is its argument, which it may overwrite.
    """
    history: deque[tuple[int, float]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    with tempfile.TemporaryFile() as file:
        store = _DiskVectorStore(file, size)
        store["weights"] = np.zeros(size)
        loss, store["gradient"] = loss_fn(store["weights"])
        scale = 1 / (1 + np.linalg.norm(store["gradient"]))
        for slot in cycle(range(_LBFGS_HISTORY_SIZE)):
            step_key, grad_diff_key = ("step", slot), ("change", slot)
            store[step_key] = _compute_search_direction(store, history, scale)
            new_loss, store["new gradient"] = loss_fn(
                store["weights"] + store[step_key]
            )
            while new_loss > loss + 1e-4 * store["gradient"] @ store[step_key] + 1e-12:
                store[step_key] /= 2
                new_loss, store["new gradient"] = loss_fn(
                    store["weights"] + store[step_key]
                )
            store["weights"] += store[step_key]
            store[grad_diff_key] = store["new gradient"] - store["gradient"]
            curvature = store[step_key] @ store[grad_diff_key]
            if loss - new_loss <= tolerance * abs(new_loss) or curvature <= 0:
                break
            history.append((slot, curvature))
            loss, store["gradient"] = new_loss, store["new gradient"]
            scale = curvature / (store[grad_diff_key] @ store[grad_diff_key])
        return store["weights"]


def _compute_search_direction(
    store: _DiskVectorStore, history: Sequence[tuple[int, float]], scale: float
) -> np.ndarray:
    """Compute the descent direction by two-loop recursion over past steps and gradient changes."""
    direction, alphas = -store["gradient"], []
    buffer = np.empty_like(direction)
    for slot, curvature in reversed(history):
        alphas.append(store.read(("step", slot), buffer) @ direction / curvature)
        direction -= np.multiply(
            store.read(("change", slot), buffer), alphas[-1], out=buffer
        )
    direction *= scale
    for slot, curvature in history:
        coefficient = (
            alphas.pop() - store.read(("change", slot), buffer) @ direction / curvature
        )
        direction += np.multiply(
            store.read(("step", slot), buffer), coefficient, out=buffer
        )
    return direction
