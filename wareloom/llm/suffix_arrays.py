"""Suffix array search for all occurrences of many short patterns in a sequence of positive integer symbols."""

import numpy as np

from wareloom.llm.arrays import concat_ranges

_MAX_SYMBOL = 0x10FFFF


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` symbols.

    Uses a variant of prefix doubling that packs as many ranks as fit in 63 bits into each sort key.
    """
    ranks = np.cumsum(np.bincount(symbols) > 0)[symbols]
    prefix_len = 1
    while True:
        bits_per_rank = int(ranks.max(initial=1)).bit_length()
        ranks_per_key = min(63 // bits_per_rank, -(-depth // prefix_len))
        padded = np.pad(ranks, (0, ranks_per_key * prefix_len))
        keys = np.zeros(len(ranks), np.int64)
        for i in range(ranks_per_key):
            keys <<= bits_per_rank
            keys |= padded[i * prefix_len :][: len(ranks)]
        order = np.argsort(keys)
        prefix_len = prefix_len * ranks_per_key
        if prefix_len >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)


class Patterns:
    """A multi-pattern matcher built from a zero-padded matrix with one pattern per row."""

    def __init__(self, matrix: np.ndarray):
        self.depth = matrix.shape[1]
        self.text_type = np.dtype(f"<U{self.depth}")
        # Sort the patterns so that each binary search can start from the previous result.
        self.order = np.argsort(self._as_texts(matrix)).astype(np.int32)
        self.least = self._as_texts(matrix[self.order])
        self.greatest = self._as_texts(
            np.where(matrix == 0, _MAX_SYMBOL, matrix)[self.order]
        )
        self.matrix = matrix[self.order]

    def occurrences(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match. Zeros in ``symbols`` never match.

        Suffixes that start with a pattern form a contiguous range of the suffix array, found by two binary searches.
        """
        suffix_array = build_suffix_array(symbols, self.depth)
        padded = np.pad(symbols.astype("<u4"), (0, self.depth))
        # A sliding window view lets NumPy compare each suffix as a fixed-width string.
        windows = np.ndarray(
            len(symbols), self.text_type, padded, strides=padded.strides
        )
        candidates = np.flatnonzero(
            np.isin(self.matrix, padded, kind="table").all(axis=1)
        )
        range_starts = np.searchsorted(
            windows, self.least[candidates], "left", suffix_array
        )
        counts = (
            np.searchsorted(windows, self.greatest[candidates], "right", suffix_array)
            - range_starts
        )
        return suffix_array.astype(np.int32)[
            concat_ranges(range_starts, counts)
        ], np.repeat(self.order[candidates], counts)

    def _as_texts(self, matrix: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(matrix, "<u4").view(self.text_type).ravel()
