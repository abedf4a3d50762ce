"""Edge relaxation rules for the SentencePiece segmentation lattice.

Edges are processed in order of end position. Each rule fills ``backpointers`` with the last piece in the encoding of
the prefix ending at each position. Piece indices start at 0, and one past the last index is the "no piece" sentinel.
"""

from collections.abc import Sequence

import numpy as np

from wareloom.llm.arrays import find_sorted_indices

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_INFINITE_RANK = np.iinfo(np.int32).max
_MEMO_SLOTS = 1_048_573


class ViterbiRule:
    """Viterbi rule for unigram models: keep the highest-scoring path, breaking ties by the longest last piece."""

    def __init__(self, scores: Sequence[float]):
        self.scores = np.array([*scores, min(scores) - _UNKNOWN_PENALTY])
        self.usable = np.arange(len(scores))

    def new_state(self, num_positions: int) -> np.ndarray:
        """Return a zero-initialised array for the best path score at each position."""
        return np.zeros(num_positions)

    def relax(
        self,
        best_scores: np.ndarray,
        backpointers: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
    ) -> None:
        """Select the best edge for each end position. All edges ending at those positions must be included."""
        path_scores = best_scores[starts] + self.scores[pieces]
        order = np.lexsort((starts, -path_scores, ends))
        best_edges = order[np.diff(ends[order], prepend=-1) != 0]
        best_scores[ends[best_edges]], backpointers[ends[best_edges]] = (
            path_scores[best_edges],
            pieces[best_edges],
        )


class BpeMergeRule:
    """Relaxation rule for byte-pair encoding (BPE), where scores are merge priorities and cannot be summed.

    A piece sequence is a valid BPE encoding if and only if encoding the text of each adjacent pair returns that
    pair (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Of the edges ending at a position, only
    one can therefore follow the last piece at its start position.
    """

    def __init__(self, texts: Sequence[str], scores: Sequence[float]):
        self.count = len(texts) + 1
        piece_indices = {text: index for index, text in enumerate(texts)}
        ranks = dict(
            zip(
                texts,
                np.unique(np.negative(scores), return_inverse=True)[1].tolist(),
                strict=True,
            )
        )
        merges = sorted(
            (
                piece_indices[text[:split]] * self.count + piece_indices[text[split:]],
                ranks[text],
            )
            for text in texts
            for split in range(1, len(text))
            if text[:split] in piece_indices and text[split:] in piece_indices
        )
        self.merge_keys = np.array([key for key, _ in merges], np.int64)
        self.merge_turns = np.array([*(rank for _, rank in merges), _INFINITE_RANK])

        # Run BPE on each piece's characters. Each state holds the first part, the last part and the next merge rank.
        states = []
        first_states = []
        reachable_pieces = []
        for index, text in enumerate(texts):
            first_states.append(len(states))
            parts, rank = list(text), None
            while rank != _INFINITE_RANK:
                pairs = (
                    (ranks.get(parts[pos] + parts[pos + 1], _INFINITE_RANK), pos)
                    for pos in range(len(parts) - 1)
                )
                rank, pos = min(pairs, default=(_INFINITE_RANK, 0))
                states.append(
                    (
                        piece_indices.get(parts[0], len(texts)),
                        piece_indices.get(parts[-1], len(texts)),
                        rank,
                    )
                )
                if rank != _INFINITE_RANK:
                    parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            if len(parts) == 1:
                reachable_pieces.append(index)
        self.first_states = np.array([*first_states, len(states)])
        self.usable = np.array(reachable_pieces)
        self.heads, self.tails, self.turns = np.array(
            [*states, (len(texts), len(texts), _INFINITE_RANK)]
        ).T.copy()

    def new_state(self, num_positions: int) -> np.ndarray:
        """Return an empty cache of piece pairs. Each entry is ``2 * key``, plus 1 if the pieces can be adjacent."""
        return np.full(min(_MEMO_SLOTS, 4 * num_positions + 1), -1)

    def relax(
        self,
        cache: np.ndarray,
        backpointers: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
    ) -> None:
        """Select the valid edge for each end position. All edges ending at those positions must be included."""
        keys = backpointers[starts] * np.int64(self.count) + pieces
        entries = cache[keys % len(cache)]
        misses = np.flatnonzero(entries >> 1 != keys)
        if misses.size:
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            new_entries = 2 * new_keys + self._stay_apart(
                *np.divmod(new_keys, self.count)
            )
            cache[new_keys % len(cache)], entries[misses] = (
                new_entries,
                new_entries[inverse],
            )
        valid_edges = np.flatnonzero(entries & 1)
        backpointers[ends[valid_edges]] = pieces[valid_edges]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the merges of each pair of pieces and return True where no cross-boundary merge takes priority."""
        is_valid = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        left = self.first_states[left]
        right = self.first_states[right]
        while pairs.size:
            cross_ranks = self.merge_turns[
                find_sorted_indices(
                    self.merge_keys, self.tails[left] * self.count + self.heads[right]
                )
            ]
            left_ranks = self.turns[left]
            right_ranks = self.turns[right]
            # On equal ranks, the leftmost merge takes priority.
            merge_across = (cross_ranks < left_ranks) & (cross_ranks <= right_ranks)
            merge_left = left_ranks <= right_ranks
            is_valid[pairs[merge_across]] = False
            is_active = ~merge_across & (
                np.minimum(left_ranks, right_ranks) < _INFINITE_RANK
            )
            pairs = pairs[is_active]
            left = (left + merge_left)[is_active]
            right = (right + ~merge_left)[is_active]
        return is_valid
