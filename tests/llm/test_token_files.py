import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, settings
from wareloom.llm.corpus import get_vocabulary_path
from wareloom.llm.queries import BYTE_VOCABULARY, token_file_contents
from wareloom.llm.texts import coalesce_batches
from wareloom.llm.token_files import TokenFile, read_token_documents, write_token_files
from wareloom.llm.tokenizing import TextEncoder


def read_tokenizer_definition(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def load_reference_encoder(name=BYTE_VOCABULARY):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    encoder = TextEncoder(read_tokenizer_definition(name))
    reference_encode = load_reference_encoder(name)
    fragments = st.sampled_from(
        [*"   \n\t\x1c\x85\xa0\u2003\u3000aZ9.'é漢🙂«", "'s", " the", "<|endoftext|>"]
    )

    @examples(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=6)
    )
    def assert_matches_reference(texts):
        assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()


@pytest.mark.parametrize(("end_id", "id_type"), [(2, np.uint16), (70_000, np.uint32)])
def test_round_trip_preserves_document_and_sequence_order(spark, out, end_id, id_type):
    rng = random.Random(1)
    reference_encode = load_reference_encoder()
    texts = [
        *EDGE_CASE_TEXTS,
        "# ends with #",
        generate_text(rng, 30_000),
        *(generate_text(rng, size) for size in range(90)),
    ]
    rows = rng.sample(list(enumerate(texts)), len(texts))
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    small_task_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
    }

    with settings(spark, small_task_conf):
        manifest_df = write_token_files(
            documents_df,
            str(out),
            get_vocabulary_path(BYTE_VOCABULARY),
            end_id,
            16,
            batch_tokens=50,
        )

    expected = [[*reference_encode(text), end_id] for text in texts]
    offsets = accumulate(map(len, expected), initial=0)
    stored_rows = read_token_documents(spark, str(out)).collect()
    actual = [(*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows]
    assert sorted(actual) == [
        (i, offset, len(ids), ids)
        for i, (ids, offset) in enumerate(zip(expected, offsets))
    ]

    token_files = {
        row: TokenFile(str(out / "data" / row.file))
        for row in sorted(manifest_df.collect())
    }
    sequences = [
        sequence for token_file in token_files.values() for sequence in token_file
    ]
    assert len(token_files) > 1 and all(
        len(token_file) == row.sequences for row, token_file in token_files.items()
    )
    assert all(
        len(s.input_ids) == 16 and s.input_ids.dtype == id_type for s in sequences
    )
    unpadded_ids = [s.input_ids[s.attention_mask.to_pylist()] for s in sequences]
    assert np.array_equal(np.concatenate(unpadded_ids), np.concatenate(expected))
    assert [doc_id for s in sequences for doc_id in s.doc_ids.to_pylist()] == list(
        range(len(texts))
    )
    assert all(s.end_mask.true_count == len(s.doc_ids) for s in sequences)


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [([], []), ([1, 2, 1, 1], [4, 1]), ([9, 1, 0, 2, 5], [9, 3, 5])],
)
def test_coalesces_small_batches_in_order(sizes, expected):
    values = np.arange(sum(sizes), dtype=np.int8)
    batches = [
        pa.record_batch({"n": chunk})
        for chunk in np.split(values, list(accumulate(sizes)))[:-1]
    ]

    result = list(coalesce_batches(iter(batches), 4))

    assert [batch.num_rows for batch in result] == expected
    assert [
        value for batch in result for value in batch["n"].to_pylist()
    ] == values.tolist()


def test_token_file_spans_multiple_text_slices(spark, out):
    word, repeats = " international", 500_000
    documents_df = spark.range(3).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit(word), repeats).alias("text")
    )
    ids = np.array([*load_reference_encoder()(word) * repeats, 2], "<u4")

    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        write_token_files(
            documents_df, str(out), get_vocabulary_path(BYTE_VOCABULARY), 2
        )

    stored_df = read_token_documents(spark, str(out)).select(
        "doc_id", "start", F.crc32("ids")
    )
    assert_rows_equal(
        stored_df, [(doc_id, doc_id * len(ids), zlib.crc32(ids)) for doc_id in range(3)]
    )


def test_random_access_is_zero_copy(spark, out):
    write_token_files(
        create_documents_df(spark, [(1, "a b " * 400_000)]),
        str(out),
        get_vocabulary_path(BYTE_VOCABULARY),
        2,
    )
    baseline_bytes = pa.total_allocated_bytes()

    token_file = TokenFile(str(next((out / "data").glob("part-*"))))
    middle, last = token_file[300], token_file[-1]

    assert (
        len(token_file.batches) > 1
        and pa.total_allocated_bytes() <= baseline_bytes
        and not middle.input_ids.flags.owndata
    )
    assert (
        middle.attention_mask.false_count == 0
        and last.attention_mask.true_count == 800_002 % 2048
    )


def test_writes_documents_with_null_and_duplicate_ids(spark, out):
    rows = [(3, "a"), (None, "b c"), (3, "a"), (3, None)]
    write_token_files(
        create_documents_df(spark, rows),
        str(out),
        get_vocabulary_path(BYTE_VOCABULARY),
        2,
    )

    documents = (
        read_token_documents(spark, str(out))
        .orderBy("start")
        .select("doc_id", "n_tokens")
        .collect()
    )

    assert documents[0] == (None, 3) and sorted(documents[1:]) == [
        (3, 1),
        (3, 2),
        (3, 2),
    ]


def test_empty_input_produces_empty_output(spark, out):
    manifest_df = write_token_files(
        create_documents_df(spark, []),
        str(out),
        get_vocabulary_path(BYTE_VOCABULARY),
        2,
    )
    assert (
        manifest_df.collect() == read_token_documents(spark, str(out)).collect() == []
    )


def test_token_file_contents_matches_reference_tokenizer(spark, data_root):
    source_dir = data_root / "sf0.001"
    reference_encode = load_reference_encoder()
    expected, offset = [], 0
    for row in (
        spark.read.parquet(str(source_dir / "documents.parquet"))
        .orderBy("doc_id")
        .collect()
    ):
        ids = np.array([*reference_encode(row.text), 2], "<u4")
        expected.append((row.doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows_equal(token_file_contents(spark, str(source_dir)), expected)
