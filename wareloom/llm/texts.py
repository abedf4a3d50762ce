"""Utilities for processing Arrow text arrays in size-bounded slices.

Most words in a slice are duplicates, so operators compute results once per distinct word and gather them
instead of scanning every byte.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from wareloom.llm.arrays import sizes_to_offsets, iter_chunk_bounds

MIB = 1 << 20
WORD_START, WORD_END = "<", ">"


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int,
) -> Column:
    """Compute one value per text, applying ``func`` to slices of about ``max_bytes``. Only the text leaves the JVM."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_and_release_memory(batches):
            yield from map(func, slice_by_bytes(batch, max_bytes))

    return F.arrow_udf(map_slices, return_type)(sanitize_text(text))


def iter_and_release_memory[Batch](batches: Iterator[Batch]) -> Iterator[Batch]:
    """Yield a task's batches, then release unused Arrow memory that the idle worker would otherwise retain."""
    yield from batches
    pa.default_memory_pool().release_unused()


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches up to ``max_bytes``. Oversized batches are not split."""
    pending, pending_bytes = [], 0
    for batch in batches:
        if pending and pending_bytes + batch.nbytes > max_bytes:
            merged = pa.concat_batches(pending)
            pending = []
            pending_bytes = 0
            yield merged
        pending.append(batch)
        pending_bytes += batch.nbytes
    if pending:
        yield pa.concat_batches(pending)


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Split an array at text boundaries into slices of at most ``max_bytes``. A longer text gets its own slice."""
    return (
        texts[start:end]
        for start, end in iter_chunk_bounds(to_ragged_bytes(texts)[1], max_bytes)
    )


def to_ragged_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View strings or binary values as a ragged array of bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View a ragged array of bytes as an Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """View a ragged array as an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and the inverse indices. Hashing is faster than NumPy's sort."""
    encoded = pa.array(values).dictionary_encode()
    return np.array(encoded.dictionary), np.array(encoded.indices)


def lookup_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in the unique ``keys``, or -1 if missing. Faster than a search for many values."""
    return pc.index_in(pa.array(values), pa.array(keys)).fill_null(-1).to_numpy()


def to_code_points(
    words: pa.Array, prefix: str = WORD_START, suffix: str = WORD_END
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each word in boundary markers and return a ragged array of code points."""
    wrapped = pc.binary_join_element_wise(prefix, words.cast(pa.string()), suffix, "")
    code_points = np.frombuffer(
        to_ragged_bytes(wrapped)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, sizes_to_offsets(pc.utf8_length(wrapped).to_numpy())


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` consists of ``vocabulary[codes[offsets[i] : offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace (space and U+0009 to U+000D)."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        word_counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sizes_to_offsets(word_counts),
        )

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Tokenize texts into lowercase runs of letters, keeping their combining marks."""
        tokens = cls.between_spaces(texts)
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(tokens.vocabulary), r"^\pM+|[^\pL\pM]\pM*", " "
        )
        subtokens = cls.between_spaces(normalized)
        code_lists = tokens.gather(to_list_array(subtokens.codes, subtokens.offsets))
        return cls(
            subtokens.vocabulary,
            code_lists.values.to_numpy(),
            code_lists.offsets.to_numpy().astype(np.int64),
        )

    @classmethod
    def cut_before(
        cls, data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
    ) -> "Words":
        """Split a ragged array of bytes before each byte flagged in ``is_start``, without dropping any bytes."""
        is_start = np.append(is_start, True)
        is_start[offsets] = True
        bounds = np.flatnonzero(is_start)
        encoded = to_binary_array(data, bounds).dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()),
            encoded.indices.to_numpy(),
            np.searchsorted(bounds, offsets),
        )

    def gather(self, values_by_word: pa.ListArray) -> pa.ListArray:
        """Given one list per vocabulary word, return the concatenated lists of each text's words."""
        gathered = values_by_word.take(self.codes)
        return to_list_array(gathered.values, gathered.offsets.to_numpy()[self.offsets])
