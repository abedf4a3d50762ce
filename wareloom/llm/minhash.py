"""Shingle sets, MinHash signatures, and task-local pruning and verification of candidate pairs."""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from math import ceil, comb, log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wareloom.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
    mix64,
    iter_chunk_bounds,
    segment_sum,
)
from wareloom.llm.texts import Words, distinct

BATCH_HASHES = 64
_SHINGLES_IN_CACHE = 1 << 15


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings, including the Jaccard threshold and the false negative rate at that threshold.

    ``miss_probability`` is split evenly between LSH banding and pruning. Both error rates drop sharply for pairs
    above the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6
    band_hashes: int = 6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1"
            )
        if min(self.shingle_words, self.band_hashes) < 1:
            raise ValueError(
                "Shingles need at least one word and bands at least one hash"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold still match."""
        return Fraction(self.threshold).limit_denominator()

    @property
    def bands(self) -> int:
        """The number of LSH bands needed for a pair at the threshold to collide with the required probability."""
        if self.threshold == 1:
            return 1
        return ceil(
            log(self.miss_probability / 2) / log1p(-(self.threshold**self.band_hashes))
        )

    @property
    def hashes(self) -> int:
        """The signature length: enough full batches to cover the bands, plus one unbiased by band selection."""
        return (ceil(self.bands * self.band_hashes / BATCH_HASHES) + 1) * BATCH_HASHES

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative hash matches a pair needs after each batch to avoid being pruned.

        Under a uniform prior, the similarity after ``m`` matches out of ``n`` has posterior Beta(m + 1, n - m + 1),
        whose mass above the threshold ``t`` is P(Binomial(n + 1, t) <= m) (Satuluri and Parthasarathy, "Bayesian
        Locality Sensitive Hashing for Fast Similarity Search", 2012). A pair is pruned if that is below the bound.
        The factor ``1 - t`` makes the bound hold for each individual pair, not just on average over the prior.
        """
        p, q = self.ratio, 1 - self.ratio
        bound = Fraction(self.miss_probability) / 2 / (self.hashes // BATCH_HASHES) * q

        def find_min_matches(trials: int) -> int:
            cdf = accumulate(
                comb(trials, m) * p**m * q ** (trials - m) for m in range(trials)
            )
            return next(
                (matches for matches, prob in enumerate(cdf) if prob > bound),
                trials - 1,
            )

        return [
            find_min_matches(num_hashes + 1)
            for num_hashes in range(BATCH_HASHES, self.hashes + 1, BATCH_HASHES)
        ]


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text, stored as a ragged array sorted within each text.

    ASCII letters are lowercased. A text shorter than the shingle width yields one shingle, or none if it has no words.
    """

    members: np.ndarray
    offsets: np.ndarray

    @classmethod
    def hashed(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Encode shingles as 64-bit hashes that are consistent across tasks."""
        words = Words.between_spaces(pc.ascii_lower(texts))
        word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return cls._of(
            hashes[words.codes],
            words.offsets,
            width,
            lambda prefix, word: mix64(prefix) + word,
        )

    @classmethod
    def numbered(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Encode shingles as small, collision-free integer ids that are only valid within this batch of texts."""
        words = Words.between_spaces(pc.ascii_lower(texts))
        base = np.int64(len(words.vocabulary) + 1)
        return cls._of(
            words.codes + 1,
            words.offsets,
            width,
            lambda prefix, word: distinct(prefix * base + word)[1],
        )

    @classmethod
    def _of(
        cls, words: np.ndarray, offsets: np.ndarray, width: int, combine_fn: Callable
    ) -> "ShingleSets":
        # Right-pad each text with zeros so that a short text still produces one full shingle.
        padded = np.insert(words, np.repeat(offsets[1:], width - 1), 0)
        lengths = np.diff(offsets)
        counts = np.maximum(lengths - width + 1, lengths > 0)
        starts = concat_ranges(
            offsets[:-1] + np.arange(len(lengths)) * (width - 1), counts
        )
        shingles = padded[starts]
        offsets = sizes_to_offsets(counts)
        for step in range(1, width):
            shingles = combine_fn(shingles, padded[step:][starts])
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return cls(
            shingles[is_first[:-1]],
            sizes_to_offsets(segment_sum(is_first[:-1], offsets, np.int64)),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each hashed shingle set. Equal sets have equal digests."""
        return [
            xxhash.xxh3_128_digest(self.members[start:end])
            for start, end in pairwise(self.offsets.tolist())
        ]

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Return the MinHash signature of each hashed set, keeping one byte for each of ``num_hashes`` permutations.

        Bytes from different shingles collide with probability 1/256, which can add false positives but never false
        negatives.
        """
        multipliers = (
            mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        nonempty_idx = np.flatnonzero(self.sizes)
        offsets = np.append(self.offsets[nonempty_idx], self.offsets[-1])
        min_hashes = np.zeros((num_hashes, len(nonempty_idx)), np.uint32)
        for start, end in iter_chunk_bounds(offsets, _SHINGLES_IN_CACHE):
            shingles = (
                mix64(self.members[offsets[start] : offsets[end]]).astype(np.uint32) | 1
            )
            set_starts = offsets[start:end] - offsets[start]
            permuted = np.empty_like(shingles)
            for row, multiplier in zip(min_hashes, multipliers, strict=True):
                np.minimum.reduceat(
                    np.multiply(shingles, multiplier, out=permuted),
                    set_starts,
                    out=row[start:end],
                )
        signatures = np.zeros((len(self.sizes), num_hashes), np.uint8)
        signatures[nonempty_idx] = (min_hashes >> 1).astype(np.uint8).T
        return signatures


class BayesianPruner:
    """Prunes candidate pairs that are unlikely to be similar by comparing their signatures batch by batch."""

    def __init__(
        self,
        signatures: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
        min_matches: list[int],
    ):
        self.batches = [
            np.ascontiguousarray(batch)
            for batch in np.hsplit(signatures, len(min_matches))
        ]
        self.sizes = sizes
        self.ratio = threshold
        self.least_matches = min_matches

    def __call__(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        left_sizes = self.sizes[left]
        right_sizes = self.sizes[right]
        mask = _meets_threshold(
            np.minimum(left_sizes, right_sizes),
            np.maximum(left_sizes, right_sizes),
            self.ratio,
        )
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in zip(self.batches, self.least_matches, strict=True):
            left = left[mask]
            right = right[mask]
            matches = matches[mask]
            if not len(left):
                return left, right
            is_equal = batch.take(left, axis=0) == batch.take(right, axis=0)
            matches += np.bitwise_count(np.packbits(is_equal).view(np.uint64))
            mask = matches >= min_matches
        return left[mask], right[mask]


class ExactVerifier:
    """Filters pairs of id-encoded sets by exact Jaccard similarity. Fastest when pairs are grouped by left index."""

    def __init__(self, sets: ShingleSets, threshold: Fraction):
        self.sets = sets
        self.sizes = sets.sizes
        self.ratio = threshold
        self.is_member = np.zeros(sets.members.max(initial=0) + 1, bool)

    def __call__(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        shingles = self.sets.members
        offsets = self.sets.offsets
        intersection = np.zeros(len(left), np.int64)
        for start, end in pairwise(find_run_offsets(left).tolist()):
            left_set = shingles[offsets[left[start]] : offsets[left[start] + 1]]
            sizes = self.sizes[right[start:end]]
            self.is_member[left_set] = True
            is_shared = self.is_member[
                shingles[concat_ranges(offsets[right[start:end]], sizes)]
            ]
            intersection[start:end] = segment_sum(
                is_shared, sizes_to_offsets(sizes), np.int64
            )
            self.is_member[left_set] = False
        is_similar = _meets_threshold(
            intersection,
            self.sizes[left] + self.sizes[right] - intersection,
            self.ratio,
        )
        return left[is_similar], right[is_similar]


def _meets_threshold(
    intersection: np.ndarray, union: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (intersection > 0) & (
        intersection * threshold.denominator >= union * threshold.numerator
    )
