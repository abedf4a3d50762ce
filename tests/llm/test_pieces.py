import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from wareloom.llm import pieces
from wareloom.llm.piece_models import PieceModel
from wareloom.llm.pieces import PieceDecoder, PieceEncoder, decode_pieces, encode_pieces
from wareloom.llm.queries import PIECE_VOCABULARY, document_pieces
from wareloom.llm.suffix_arrays import Patterns
from wareloom.sources.tables import create_literal_table

UNIGRAM, BPE, WORD = 1, 2, 3


@pytest.fixture(scope="module")
def model():
    return PieceModel.parse(
        Path(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY).read_bytes()
    )


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.serialized)


def build_serialized_model(scores, model_type):
    """Serialize a SentencePiece model with ``<unk>``, the given pieces and whitespace-only normalization."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [encode_field(1, b"<unk>") + b"\x18\x02"]
    entries += [
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in scores.items()
    ]
    specs = encode_field(2, bytes([0x18, model_type])) + encode_field(
        3, encode_field(1, b"identity") + b"\x20\x00"
    )
    return b"".join(encode_field(1, entry) for entry in entries) + specs


@pytest.mark.parametrize("alphabet", [2, 300])
def test_suffix_array_finds_all_occurrences(alphabet):
    rng = random.Random(alphabet)
    text = [rng.choice([1, 1, 1, rng.randint(0, alphabet)]) for _ in range(3000)]
    substrings = {tuple(text[i : i + rng.randint(1, 40)]) for i in range(0, 3000, 7)}
    patterns = [
        *(pattern for pattern in substrings if 0 not in pattern),
        (alphabet + 1,),
        tuple(text[-2:] + [1]),
    ]
    patterns = [pattern for pattern in patterns if 0 not in pattern]

    starts, pattern_ids = Patterns(
        np.array([[*p, *[0] * (40 - len(p))] for p in patterns])
    ).occurrences(np.array(text))

    expected = [
        (i, n)
        for n, p in enumerate(patterns)
        for i in range(3000)
        if tuple(text[i : i + len(p)]) == p
    ]
    assert sorted(zip(starts, pattern_ids, strict=True)) == sorted(expected)


def test_encoding_matches_sentencepiece(model, library, monkeypatch):
    monkeypatch.setattr(pieces, "_LATTICE_BYTES", 20_000)
    rng = random.Random(1)
    fragments = [piece.replace("▁", " ") for piece in model.pieces]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["a▁b", "=" * 777, "a" * 999]
    texts += [" " * size + "a" for size in range(40)]
    texts += [
        "".join(rng.choices(fragments[:size], k=30))
        for size in (300, 3000, None)
        for _ in range(300)
    ]

    assert PieceEncoder(model).encode(pa.array(texts)).to_pylist() == library.encode(
        texts
    )


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
@pytest.mark.parametrize("seed", range(12))
def test_synthetic_models_with_tied_scores_unknown_chars_and_cross_word_pieces(
    model_type, seed
):
    rng = random.Random(seed)
    multi_char_pieces = [
        "".join(rng.choices("aabc▁" if seed % 2 else "aabc", k=rng.randint(2, 4)))
        for _ in range(40)
    ]
    scores = {
        piece: -rng.randint(1, 6)
        for piece in [*("ab▁" if seed % 3 else "abc▁"), "▁a", *multi_char_pieces]
    }
    serialized = build_serialized_model(scores, model_type)
    model = PieceModel.parse(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    texts = ["".join(rng.choices("aaabbc ?", k=rng.randrange(30))) for _ in range(200)]

    ids = PieceEncoder(model).encode(pa.array(texts))

    assert ids.to_pylist() == reference.encode(texts)
    assert PieceDecoder(model).decode(ids).to_pylist() == list(
        map(reference.decode, ids.to_pylist())
    )


def test_decoding_random_ids_matches_sentencepiece(model, library):
    rng = random.Random(2)
    token_ids = [0, 1, 2, 35, 259, 272, 28705, 28706, 198, 172, 229, 153, 243, 162]
    sequences = [rng.choices(token_ids, k=rng.randrange(6)) for _ in range(3000)]
    decoded = PieceDecoder(model).decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == list(map(library.decode, sequences))


def test_edge_case_rows_round_trip(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(3), 100_000),
        "漢字" * 50_000,
    ] * 2
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in [*texts, "a▁b"]])
    )

    encoded_df = encode_pieces(docs_df, model)

    expected = [(library.encode(text or ""), True, text or "") for text in texts]
    expected.append((library.encode("a b"), False, "a b"))
    assert_rows_equal(
        decode_pieces(encoded_df, model).select("ids", "round_trip", "text"), expected
    )
    assert_columns_preserved(encoded_df, "ids")
    assert encode_pieces(docs_df.limit(0), model).collect() == []


def test_decodes_null_and_out_of_range_ids(spark, model):
    df = create_literal_table(
        spark, [(None,), ([],), ([272, None, -1, 10**6],)], "ids array<bigint>"
    )
    assert [row.text for row in decode_pieces(df, model).collect()] == [
        "",
        "",
        "the" + " ⁇ " * 3,
    ]


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="Only unigram and BPE"):
        PieceModel.parse(build_serialized_model({"a": -1}, WORD))


def test_query_matches_sentencepiece(spark, data_root, library):
    sf_dir = data_root / "sf0.01"
    texts = dict(
        spark.read.parquet(str(sf_dir / "documents.parquet"))
        .select("doc_id", "text")
        .collect()
    )
    encoded = {
        row.doc_id: row[1:] for row in document_pieces(spark, str(sf_dir)).collect()
    }
    assert encoded == {
        i: (len(ids), ids, True)
        for i, ids in zip(texts, library.encode(list(texts.values())))
    }
