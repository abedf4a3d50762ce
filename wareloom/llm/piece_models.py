"""Load and parse SentencePiece model files."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

SPACE = "▁"

# Field numbers and enum values from the model's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _NORMAL, _UNKNOWN, _CONTROL, _BYTE = 3, 1, 2, 3, 6
_MODEL_TYPE, _UNIGRAM, _BPE = 3, 1, 2
_SPACE_AS_SUFFIX_FIELD = 24
_ADD_DUMMY_PREFIX_FIELD = 3
_VARINT, _FIXED_WIDTHS = 0, {1: 8, 5: 4}


@dataclass(frozen=True)
class PieceModel:
    """A BPE or unigram vocabulary. ``pieces`` maps the text of each matchable piece to its id and score."""

    serialized: bytes
    is_bpe: bool
    adds_space: bool
    pieces: dict[str, tuple[int, float]]
    unknown_id: int
    byte_ids: list[int]
    surfaces: list[bytes]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PieceModel":
        """Load a ``.model`` file from any file system accessible to Spark."""
        return cls.parse(
            bytes(spark.read.format("binaryFile").load(path).first().content)
        )

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a serialized model, rejecting word and character models and user-defined or unused pieces."""
        processor = SentencePieceProcessor(model_proto=serialized)
        model_fields = dict(_fields(serialized))
        trainer_spec, normalizer_spec = (
            dict(_fields(model_fields.get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        entries = (
            dict(_fields(entry))
            for field_number, entry in _fields(serialized)
            if field_number == _PIECES
        )
        piece_types = [entry.get(_PIECE_TYPE, _NORMAL) for entry in entries]
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or trainer_spec.get(
            _SPACE_AS_SUFFIX_FIELD
        ):
            raise ValueError(
                "Only unigram and BPE models that put the space before a word are supported"
            )
        if not set(piece_types) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
            raise ValueError(
                "Models with user-defined or unused pieces are not supported"
            )

        pieces, byte_ids, surfaces = {}, {}, []
        for piece_id, piece_type in enumerate(piece_types):
            piece = processor.id_to_piece(piece_id)
            if piece_type == _NORMAL:
                pieces[piece] = piece_id, processor.get_score(piece_id)
                surfaces.append(piece.replace(SPACE, " ").encode())
            elif piece_type == _BYTE:
                surfaces.append(
                    bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
                )
                byte_ids[surfaces[-1]] = piece_id
            else:
                surfaces.append(processor.decode([piece_id]).encode())
        adds_space = bool(normalizer_spec.get(_ADD_DUMMY_PREFIX_FIELD, True))
        ordered_byte_ids = [byte_ids[byte] for byte in sorted(byte_ids)]
        return cls(
            serialized,
            model_type == _BPE,
            adds_space,
            pieces,
            processor.unk_id(),
            ordered_byte_ids,
            surfaces,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each protobuf field's number and raw value, to read settings that ``sentencepiece`` does not expose."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == _VARINT:
            yield field_number, read_varint()
        else:
            size = _FIXED_WIDTHS.get(wire_type) or read_varint()
            yield field_number, message[offset : offset + size]
            offset += size
