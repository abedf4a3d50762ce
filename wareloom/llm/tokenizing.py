"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from wareloom.llm.arrays import sizes_to_offsets, iter_chunk_bounds
from wareloom.llm.texts import Words, to_binary_array, to_ragged_bytes, to_list_array

_BYTES_PER_CALL = 1 << 12
# Possible lead bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


class TextEncoder:
    """Produces the same ids as running ``tokenizers`` on each full text, without special tokens.

    Special token strings are encoded as plain text, so a document cannot inject one. A byte-level tokenizer
    never merges across a space followed by a visible character, so with such a tokenizer each distinct word
    in a slice is encoded only once.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.id_count = max(vocabulary.values()) + 1
        self.token_bytes = None
        if self._encodes_words_apart(vocabulary):
            self.token_bytes = np.zeros(self.id_count, np.int64)
            self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token ids for each text."""
        if self.token_bytes is None:
            return to_list_array(*self._through_library(texts))
        data, offsets = to_ragged_bytes(texts)
        words = Words.cut_before(data, offsets, _mark_word_starts(data, offsets))
        data, offsets = to_ragged_bytes(words.vocabulary)
        # Tokenize words in concatenated chunks. A text's first word must start a new chunk if it has no leading space.
        starts_chunk = ~_mark_word_starts(data, offsets)[offsets[:-1]]
        starts_chunk[
            [start for start, _ in iter_chunk_bounds(offsets, _BYTES_PER_CALL)]
        ] = True
        ids, _ = self._through_library(
            to_binary_array(data, offsets[np.append(starts_chunk, True)]).cast(
                pa.string()
            )
        )
        return words.gather(
            to_list_array(
                ids, np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), offsets)
            )
        )

    def _through_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_arrays = [
            np.array(
                self.tokenizer.encode_batch_fast(
                    [text.as_py()], add_special_tokens=False
                )[0].ids,
                np.uint32,
            )
            for text in texts
        ]
        return np.concatenate([np.zeros(0, np.uint32), *id_arrays]), sizes_to_offsets(
            [len(ids) for ids in id_arrays]
        )

    def _encodes_words_apart(self, vocabulary: dict[str, int]) -> bool:
        pre_tokenizer = self.tokenizer.pre_tokenizer
        return (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self.tokenizer.normalizer is None
            and not getattr(self.tokenizer.model, "continuing_subword_prefix", None)
            and not getattr(self.tokenizer.model, "end_of_word_suffix", None)
            and all(byte in vocabulary for byte in pre_tokenizer.alphabet())
            and all(
                token.special
                for token in self.tokenizer.get_added_tokens_decoder().values()
            )
        )


def _mark_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that are followed by a visible character in the same text."""
    is_visible = ~np.isin(np.arange(256), _WHITESPACE_LEAD_BYTES)
    is_start = data == ord(" ")
    is_start[:-1] &= is_visible[data[1:]]
    is_start[offsets[offsets > 0] - 1] = False
    return is_start
