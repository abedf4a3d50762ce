"""SentencePiece encoding and decoding, using a suffix array to match pieces.

The distinct words in a batch are concatenated and indexed with a suffix array. Binary search finds the occurrences
of each piece, which form the edges of a lattice. The edges are sorted by position and relaxed for all words at
once, then backtracking recovers the pieces. The ``sentencepiece`` library is used only to normalise the text.
"""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wareloom.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
    iter_chunk_bounds,
)
from wareloom.llm.piece_lattice import ViterbiRule, BpeMergeRule
from wareloom.llm.piece_models import SPACE, PieceModel
from wareloom.llm.suffix_arrays import Patterns
from wareloom.llm.texts import (
    MIB,
    Words,
    to_binary_array,
    to_ragged_bytes,
    to_code_points,
    to_list_array,
    map_texts,
    slice_by_bytes,
)

_SLICE_BYTES = 16 * MIB
_LATTICE_BYTES = MIB // 2
_IDS_PER_BATCH = 1 << 20
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(
    documents: DataFrame, model: PieceModel, text: str = "text"
) -> DataFrame:
    """Add each full text's token ``ids`` and a ``round_trip`` flag for whether they decode to the original text.

    Null or empty texts produce no ids. Out-of-vocabulary characters fall back to byte pieces or, if the model has
    none, to one unknown id per run. Texts that are changed by normalisation or contain U+2581 do not round-trip.
    """
    encoder = PieceEncoder(model)
    decoder = PieceDecoder(model)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(decoder.decode(ids), texts)], ["ids", "round_trip"]
        )

    encoded = map_texts(
        text, encode_batch, "ids array<int>, round_trip boolean", _SLICE_BYTES
    )
    return documents.withColumns(
        {"ids": encoded["ids"], "round_trip": encoded["round_trip"]}
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode each list of token ids into the ``text`` column.

    Null or empty lists decode to an empty string, and control ids produce no output. Null or out-of-vocabulary ids
    decode as the unknown piece, and each byte piece that is not part of a valid UTF-8 sequence becomes U+FFFD.
    """
    decoder = PieceDecoder(model)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return decoder.decode(id_lists)

    return df.withColumn(text, F.arrow_udf(decode_batch, "string")(ids))


class PieceEncoder:
    """Encodes Arrow string arrays into lists of token ids."""

    def __init__(self, model: PieceModel):
        # A character can take part in BPE merges even if it is not in the vocabulary itself.
        merge_only_chars = (
            sorted(set("".join(model.pieces)) - model.pieces.keys())
            if model.is_bpe
            else []
        )
        texts = [*model.pieces, *merge_only_chars]
        ids, scores = zip(
            *model.pieces.values(),
            *[(model.unknown_id, 0.0)] * len(merge_only_chars),
            strict=True
        )
        self.serialized = model.serialized
        self.unknown_id = model.unknown_id
        self.ids = np.array([*ids, model.unknown_id], np.int32)
        self.byte_ids = np.array(model.byte_ids, np.int32)
        self.lengths = np.array([*map(len, texts), 1], np.int32)
        self.no_piece = len(texts)
        self.rule = BpeMergeRule(texts, scores) if model.is_bpe else ViterbiRule(scores)
        self.has_word_borders = not any(SPACE in text.lstrip(SPACE) for text in texts)

        # Symbols are code points plus one, reserving zero as the word separator.
        code_points, offsets = to_code_points(pa.array(texts), "", "")
        matrix = np.zeros((len(texts), self.lengths.max()), np.uint32)
        matrix[np.arange(matrix.shape[1]) < np.diff(offsets)[:, None]] = code_points + 1
        self.patterns = Patterns(matrix[self.rule.usable])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token ids for each text."""
        words = self._words(texts)
        encoded_words = [
            self._encode_words(batch)
            for batch in slice_by_bytes(words.vocabulary, _LATTICE_BYTES)
        ]
        id_lists = words.gather(
            pa.chunked_array(encoded_words, pa.list_(pa.int32())).combine_chunks()
        )
        return id_lists if self.byte_ids.size else self._fuse_unknown(id_lists)

    def _words(self, texts: pa.Array) -> Words:
        """Normalise the texts and split before each run of spaces, unless a piece can span a word boundary."""
        normalize = SentencePieceProcessor(model_proto=self.serialized).normalize
        chunks = [
            pa.array(normalize(batch.to_pylist()), pa.string())
            for batch in slice_by_bytes(texts, MIB)
        ]
        data, offsets = to_ragged_bytes(
            pa.chunked_array(chunks, pa.string()).combine_chunks()
        )
        is_word_start = np.zeros(len(data), bool)
        if self.has_word_borders:
            lead_byte, *continuation_bytes = SPACE.encode()
            space_offsets = np.flatnonzero(data == lead_byte)
            for i, byte in enumerate(continuation_bytes, 1):
                space_offsets = space_offsets[data[space_offsets + i] == byte]
            is_word_start[
                space_offsets[np.diff(space_offsets, prepend=0) != len(SPACE.encode())]
            ] = True
        return Words.cut_before(data, offsets, is_word_start)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        code_points, offsets = to_code_points(words, "", " ")
        symbols = code_points + 1
        symbols[offsets[1:] - 1] = 0
        ends, pieces = self._segment(symbols)
        ids = self.ids[pieces]
        offsets = np.searchsorted(ends, offsets)
        unknown_indices = np.flatnonzero(ids == self.unknown_id)
        if not (unknown_indices.size and self.byte_ids.size):
            return to_list_array(ids, offsets)
        data, byte_offsets = to_ragged_bytes(
            pa.array(
                map(chr, code_points[ends[unknown_indices] - 1].tolist()), pa.string()
            )
        )
        sizes = np.ones(len(ids), np.int64)
        sizes[unknown_indices] = np.diff(byte_offsets)
        ids = np.repeat(ids, sizes)
        expanded_offsets = sizes_to_offsets(sizes)
        ids[
            concat_ranges(expanded_offsets[unknown_indices], sizes[unknown_indices])
        ] = self.byte_ids[data]
        return to_list_array(ids, expanded_offsets[offsets])

    def _segment(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and index of each piece in the segmentation, in order."""
        starts, pieces = self._edges(symbols)
        ends = starts + self.lengths[pieces]
        # Positions that no edge crosses split the lattice into independent segments, which are relaxed together.
        max_ends = np.arange(len(symbols) + 1, dtype=np.int32)
        np.maximum.at(max_ends[1:], starts, ends)
        is_boundary = np.maximum.accumulate(max_ends) == np.arange(len(max_ends))
        boundaries = np.flatnonzero(is_boundary)
        depths = np.append(
            0,
            concat_ranges(np.ones(len(boundaries) - 1, np.int64), np.diff(boundaries)),
        )
        edge_depths = depths.astype(np.min_scalar_type(depths.max()))[ends]
        order = np.argsort(edge_depths, kind="stable")
        # Start every segment from position 0, which has no incoming edges.
        starts[is_boundary[starts]] = 0

        backpointers = np.full(len(max_ends), self.no_piece, np.int32)
        state = self.rule.new_state(len(max_ends))
        for start, end in pairwise(find_run_offsets(edge_depths[order]).tolist()):
            edges = order[start:end]
            self.rule.relax(
                state, backpointers, starts[edges], ends[edges], pieces[edges]
            )

        is_end = np.zeros(len(max_ends), bool)
        positions = boundaries[1:][symbols[boundaries[1:] - 1] > 0]
        while positions.size:
            is_end[positions] = True
            positions = positions - self.lengths[backpointers[positions]]
            positions = positions[~is_boundary[positions]]
        return np.flatnonzero(is_end), backpointers[is_end]

    def _edges(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each edge's start position and piece index, adding a fallback edge for each unknown character."""
        starts, pattern_indices = self.patterns.occurrences(symbols)
        pieces = self.rule.usable.astype(np.int32)[pattern_indices]
        is_unknown = symbols > 0
        is_unknown[starts[self.lengths[pieces] == 1]] = False
        unknown_starts = np.flatnonzero(is_unknown).astype(np.int32)
        return np.append(starts, unknown_starts), np.append(
            pieces, np.full_like(unknown_starts, self.no_piece)
        )

    def _fuse_unknown(self, id_lists: pa.ListArray) -> pa.ListArray:
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self.unknown_id) | (ids[:-1] != self.unknown_id)
        keep_mask[offsets] = True
        return to_list_array(
            ids[keep_mask[:-1]], sizes_to_offsets(keep_mask[:-1])[offsets]
        )


class PieceDecoder:
    """Decodes Arrow arrays of token id lists into strings."""

    def __init__(self, model: PieceModel):
        self.surfaces = pa.array(model.surfaces, pa.binary())
        self.unknown_id = model.unknown_id
        self.has_added_space = np.array(
            [model.adds_space and surface[:1] == b" " for surface in model.surfaces]
        )
        self.has_added_space[[model.unknown_id, *model.byte_ids]] = False
        # A control id ends a run of byte pieces, so map a continuation byte that follows it to 0xFF (invalid UTF-8).
        self.is_control = np.array([not surface for surface in model.surfaces])
        self.behind_control = np.arange(len(model.surfaces))
        self.behind_control[model.byte_ids[0x80:0xC0]] = model.byte_ids[-1:]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Return the decoded text for each list of token ids."""
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        chunk_bounds = iter_chunk_bounds(sizes_to_offsets(sizes), _IDS_PER_BATCH)
        chunks = (
            self._decode(id_lists[start:end], sizes[start:end])
            for start, end in chunk_bounds
        )
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    def _decode(self, id_lists: pa.ListArray, sizes: np.ndarray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        after_control = np.flatnonzero(self.is_control[ids[:-1]]) + 1
        ids[after_control] = self.behind_control[ids[after_control]]
        data, piece_offsets = to_ragged_bytes(self.surfaces.take(ids))
        offsets = piece_offsets[sizes_to_offsets(sizes)]
        starts = offsets[:-1][np.diff(offsets) > 0]
        prefix_offsets = starts[
            self.has_added_space[
                ids[np.searchsorted(piece_offsets, starts, "right") - 1]
            ]
        ]
        texts = to_binary_array(
            np.delete(data, prefix_offsets),
            offsets - np.searchsorted(prefix_offsets, offsets),
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [_ESCAPED_BYTE_PATTERN.sub("\ufffd", text) for text in escaped],
                pa.string(),
            )
