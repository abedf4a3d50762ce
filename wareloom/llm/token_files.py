"""Store token ids as Arrow stream files of fixed-length sequences that a trainer can memory-map.

Documents are concatenated, each followed by an EOS token, and packed into sequences. Each row is one sequence:

==================  ==========================  =====================================================
``input_ids``       fixed-size list of uint16   uint32 if the ids do not fit in uint16
``attention_mask``  fixed-size list of bool     false on the padding in a file's last sequence
``end_mask``        fixed-size list of bool     true on the last token of each document
``doc_ids``         list of int64               the documents that end in this sequence
==================  ==========================  =====================================================

No document spans two files, and every batch in a file except the last has the same number of rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareloom import files
from wareloom.llm.part_files import (
    get_data_folder,
    open_file,
    read_manifest,
    write_part_files,
)
from wareloom.llm.texts import (
    MIB,
    to_binary_array,
    coalesce_batches,
    to_list_array,
    slice_by_bytes,
    sanitize_text,
)
from wareloom.llm.tokenizing import TextEncoder

SEQUENCE_LENGTH = 2048
BATCH_TOKENS = 1 << 19
_SLICE_BYTES = 16 * MIB


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    key: str = "doc_id",
    text: str = "text",
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Tokenize full texts into a new ``folder``, one file per partition, in ascending order of the integer ``key``.

    Returns the manifest, with ``documents``, ``tokens`` and ``sequences`` counts per ``file``. A null or empty
    text produces only ``eos_id``, which is also the padding id. Null keys sort first, ties are broken by a hash of
    the text, and duplicate rows are kept. Empty input produces no token files.
    """
    if sequence_length < 1 or not 0 <= eos_id < 1 << 32:
        raise ValueError(
            "Sequences need at least one id, and the end id must be an unsigned 32-bit integer"
        )
    tokenizer_json = files.read_text(documents.sparkSession, tokenizer_path)
    batch_size = max(1, batch_tokens // sequence_length) * sequence_length

    def write_partition(
        batches: Iterator[pa.RecordBatch], sink: pa.NativeFile
    ) -> dict[str, int]:
        encoder = TextEncoder(tokenizer_json)
        buffer = _Tokens.none(
            np.uint16 if max(encoder.id_count - 1, eos_id) < 1 << 16 else np.uint32
        )
        counts = {"documents": 0, "tokens": 0}
        with pa.ipc.new_stream(
            sink, buffer.as_batch(sequence_length, eos_id).schema
        ) as stream:
            for doc_ids, token_lists in _encode_batches(batches, encoder):
                counts["documents"] += len(token_lists)
                counts["tokens"] += len(token_lists.values) + len(token_lists)
                buffer = buffer.followed_by(doc_ids, token_lists, eos_id)
                while len(buffer.ids) >= batch_size:
                    chunk, buffer = buffer.split(batch_size)
                    stream.write_batch(chunk.as_batch(sequence_length, eos_id))
            if len(buffer.ids):
                stream.write_batch(buffer.as_batch(sequence_length, eos_id))
        return counts | {"sequences": -(-counts["tokens"] // sequence_length)}

    texts_df = documents.select(
        F.col(key).cast("bigint").alias("id"), sanitize_text(text).alias("text")
    )
    # Salt with the source partition id to spread even identical rows. Unlike a random salt, it is stable on retry.
    salted_df = texts_df.select(
        "*", F.xxhash64("text").alias("content"), F.spark_partition_id().alias("origin")
    )
    sorted_df = salted_df.repartitionByRange(
        "id", "content", "origin"
    ).sortWithinPartitions("id", "content")
    counts_schema = "documents bigint, tokens bigint, sequences bigint"
    return write_part_files(
        sorted_df.select("id", "text"),
        folder,
        ".arrows",
        write_partition,
        counts_schema,
    )


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, excluding padding. ``ids`` is a binary column of little-endian
    uint32 token ids, ending with the EOS token.
    """
    manifest = read_manifest(spark, folder)
    data_folder = files.qualify_path(spark, get_data_folder(folder))
    # The unpartitioned window is small: one row per file.
    token_offset = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, start in zip(*batch.to_pydict().values(), strict=True):
                with open_file(f"{data_folder}/{file_name}") as source:
                    yield from _reassemble_documents(pa.ipc.open_stream(source), start)

    files_df = manifest.select("file", token_offset.alias("start")).repartition(
        max(1, manifest.count())
    )
    return files_df.mapInArrow(
        read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenSequence(NamedTuple):
    """One row of a token file. All fields are zero-copy views of the file."""

    input_ids: np.ndarray
    attention_mask: pa.BooleanArray
    end_mask: pa.BooleanArray
    doc_ids: pa.Int64Array


class TokenFile:
    """Random access to the sequences of a local or mounted file. Opening it reads only the batch headers."""

    def __init__(self, path: str):
        with pa.memory_map(path) as source:
            self.batches = list(pa.ipc.open_stream(source))
        self.sequences = sum(batch.num_rows for batch in self.batches)

    def __len__(self) -> int:
        return self.sequences

    def __getitem__(self, index: int) -> TokenSequence:
        batch_index, row_index = divmod(
            range(self.sequences)[index], self.batches[0].num_rows
        )
        ids, *other_fields = (
            column[row_index].values for column in self.batches[batch_index].columns
        )
        return TokenSequence(ids.to_numpy(zero_copy_only=True), *other_fields)


@dataclass(frozen=True)
class _Tokens:
    """A token buffer, with the ids and exclusive end offsets of the documents that end in it."""

    ids: np.ndarray
    ends: np.ndarray
    doc_ids: pa.Array

    @classmethod
    def none(cls, dtype: type) -> "_Tokens":
        return cls(np.zeros(0, dtype), np.zeros(0, np.int64), pa.array([], pa.int64()))

    def followed_by(
        self, doc_ids: pa.Array, token_lists: pa.ListArray, eos_id: int
    ) -> "_Tokens":
        text_ends = token_lists.offsets.to_numpy()[1:]
        ids = np.insert(
            token_lists.values.to_numpy().astype(self.ids.dtype), text_ends, eos_id
        )
        ends = len(self.ids) + text_ends + np.arange(1, len(token_lists) + 1)
        return _Tokens(
            np.append(self.ids, ids),
            np.append(self.ends, ends),
            pa.concat_arrays([self.doc_ids, doc_ids]),
        )

    def split(self, size: int) -> tuple["_Tokens", "_Tokens"]:
        num_docs = np.searchsorted(self.ends, size, "right")
        head = _Tokens(self.ids[:size], self.ends[:num_docs], self.doc_ids[:num_docs])
        return head, _Tokens(
            self.ids[size:], self.ends[num_docs:] - size, self.doc_ids[num_docs:]
        )

    def as_batch(self, seq_len: int, pad_id: int) -> pa.RecordBatch:
        ids = np.pad(self.ids, (0, -len(self.ids) % seq_len), constant_values=pad_id)
        is_end = np.zeros(len(ids), bool)
        is_end[self.ends - 1] = True
        flat_columns = {
            "input_ids": ids,
            "attention_mask": np.arange(len(ids)) < len(self.ids),
            "end_mask": is_end,
        }
        columns = {
            name: pa.FixedSizeListArray.from_arrays(values, seq_len)
            for name, values in flat_columns.items()
        }
        doc_offsets = np.searchsorted(
            self.ends, np.arange(0, len(ids) + 1, seq_len), "right"
        )
        return pa.record_batch(
            columns | {"doc_ids": to_list_array(self.doc_ids, doc_offsets)}
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    # Tokenization dominates the cost, and larger slices have fewer distinct words per byte.
    for batch in coalesce_batches(batches, _SLICE_BYTES):
        doc_ids = batch["id"]
        for texts in slice_by_bytes(batch["text"], _SLICE_BYTES):
            yield doc_ids[: len(texts)], encoder.encode(texts)
            doc_ids = doc_ids[len(texts) :]


def _reassemble_documents(
    batches: Iterator[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    remainder = np.zeros(0, "<u4")
    for batch in batches:
        ends = (
            len(remainder)
            + np.flatnonzero(batch["end_mask"].flatten().to_numpy(zero_copy_only=False))
            + 1
        )
        ids = np.concatenate(
            [remainder, batch["input_ids"].flatten().to_numpy()], dtype="<u4"
        )
        offsets = np.append(0, ends)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids.view(np.uint8), offsets * ids.itemsize),
            }
        )
        start = start + offsets[-1]
        remainder = ids[offsets[-1] :]
