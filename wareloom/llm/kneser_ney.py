"""Character-level interpolated Kneser-Ney models for multiple classes that share one n-gram count table.

Each class multiplies the shared count ``n`` of a character n-gram by a class-specific weight ``e``:

    P(w | h) = (e(hw) * (n(hw) - D) + (D * sum e(h.) + STRENGTH) * P(w | h')) / (sum e(h.) * n(h.) + STRENGTH)

``h'`` is ``h`` without its first character. Below the highest order, ``n`` is the continuation count: the number of
distinct characters that precede an n-gram (Chen and Goodman, 1998). Setting every weight to 1 gives the model of the
pooled corpus.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wareloom.llm.arrays import segment_sum
from wareloom.llm.texts import WORD_START, to_code_points, lookup_indices

DISCOUNT = 0.75
# Lets a class back off fully to the lower order when it has almost no counts for a context.
STRENGTH = 1.0

_NUM_CODE_POINTS = 0x110000
_WORD_START_CODE_POINT = ord(WORD_START)


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts for one order. Each key encodes the context's index in the order below and the last character."""

    keys: np.ndarray
    occurrences: np.ndarray
    shared: np.ndarray


def count_ngrams(
    words: pa.Array, word_counts: np.ndarray, order: int
) -> list[NgramCounts]:
    """Count the character n-grams in distinct words, with one occurrence column per column of ``word_counts``."""
    code_points, offsets = to_code_points(words)
    word_idx = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
    positions, contexts = np.arange(len(code_points)), np.zeros(
        len(code_points), np.int64
    )
    ngram_by_end_position = np.zeros(len(code_points), np.int64)
    levels = []
    for _ in range(order):
        keys, first_idx, ngrams = np.unique(
            contexts * _NUM_CODE_POINTS + code_points[positions], True, True
        )
        columns = [
            np.bincount(ngrams, column[word_idx[positions]], len(keys))
            for column in word_counts.T
        ]
        occurrences = np.stack(columns, axis=1, dtype=np.float32)
        if levels:
            # Word-initial n-grams have no preceding character, so they keep their raw counts.
            suffixes, continuation_counts = np.unique(
                ngram_by_end_position[positions[first_idx]], return_counts=True
            )
            levels[-1].shared[suffixes] = continuation_counts
        levels.append(NgramCounts(keys, occurrences, occurrences.sum(axis=1)))
        ngram_by_end_position[positions] = ngrams
        positions, contexts = _advance_positions(code_points, positions, ngrams)
    return levels


@dataclass(frozen=True)
class SpellingModels:
    """Models over the same n-grams. Each order stores keys, discounted probabilities and context backoff weights."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def estimate(
        cls, counts: list[NgramCounts], weight_fn: Callable[[np.ndarray], np.ndarray]
    ) -> "SpellingModels":
        """Estimate one model per column of the weights that ``weight_fn`` computes from each order's occurrences."""
        levels, num_contexts = [], 1
        for level in counts:
            contexts, code_points = np.divmod(level.keys, _NUM_CODE_POINTS)
            offsets = np.searchsorted(contexts, np.arange(num_contexts + 1))
            weights = (
                weight_fn(level.occurrences).astype(np.float32)
                * (code_points != _WORD_START_CODE_POINT)[:, None]
            )
            totals = (
                segment_sum(weights * level.shared[:, None], offsets, np.float32)
                + STRENGTH
            )
            discounted = weights * (level.shared[:, None] - DISCOUNT) / totals[contexts]
            levels.append(
                (
                    level.keys,
                    discounted,
                    (DISCOUNT * segment_sum(weights, offsets, np.float32) + STRENGTH)
                    / totals,
                )
            )
            num_contexts = len(level.keys)
        return cls(levels)

    @property
    def count(self) -> int:
        """The number of models."""
        return self.levels[0][1].shape[1]

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the log-probability of each word, including its end-of-word marker, under each model."""
        code_points, offsets = to_code_points(words)
        probs = np.full((len(code_points), self.count), 1 / _NUM_CODE_POINTS)
        positions = np.arange(len(code_points))
        contexts = np.zeros(len(code_points), np.int64)
        for keys, discounted, backoff in self.levels:
            ngrams = lookup_indices(
                keys, contexts * _NUM_CODE_POINTS + code_points[positions]
            )
            # Append a row of zeros so that unseen n-grams (index -1) contribute nothing.
            terms = np.pad(discounted, ((0, 1), (0, 0))).take(ngrams, axis=0)
            probs[positions] = terms + backoff.take(contexts, axis=0) * probs.take(
                positions, axis=0
            )
            positions, contexts = _advance_positions(
                code_points, positions[ngrams >= 0], ngrams[ngrams >= 0]
            )
        probs[offsets[:-1]] = 1
        return segment_sum(np.log(probs), offsets)


def _advance_positions(
    code_points: np.ndarray, positions: np.ndarray, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Advance each position to the next character in the same word, using the current n-gram as its context."""
    has_next = code_points.take(positions + 1, mode="wrap") != _WORD_START_CODE_POINT
    return positions[has_next] + 1, ngrams[has_next].astype(np.int64)
