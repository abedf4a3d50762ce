"""Load target schemas from Avro record schema files or Spark JSON schema files."""

import json

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wareloom import files

# Field metadata key for an enum's allowed values.
ENUM_SYMBOLS_KEY = "symbols"

_AVRO_PRIMITIVES = {
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "string": StringType(),
}
_AVRO_TIMESTAMPS = (
    "timestamp-millis",
    "timestamp-micros",
    "local-timestamp-millis",
    "local-timestamp-micros",
)


def read_schema_file(spark: SparkSession, path: str) -> StructType:
    """Read a schema from any file system accessible to Spark."""
    return schema_from_json(files.read_text(spark, path))


def schema_from_json(schema_json: str) -> StructType:
    """Parse an Avro or Spark JSON schema. An Avro field is nullable if it is a union with ``null``.

    Top-level enums map to strings, with their symbols in the field metadata under ``ENUM_SYMBOLS_KEY``. Timestamps
    map to ``TimestampNTZType``. Unsupported types and logical types raise ``ValueError``.
    """
    match json.loads(schema_json):
        case {"type": "struct"} as schema:
            return StructType.fromJson(schema)
        case {"type": "record", "fields": fields}:
            return StructType(
                [_top_level_field(field["name"], field["type"]) for field in fields]
            )
        case _:
            raise ValueError("A schema file must hold an Avro record or a Spark struct")


def _top_level_field(
    name: str, avro_type: str | list | dict, nullable: bool = False
) -> StructField:
    match avro_type:
        case ["null", inner_type] | [inner_type, "null"]:
            return _top_level_field(name, inner_type, nullable=True)
        case {"type": "enum", "symbols": symbols}:
            return StructField(
                name, StringType(), nullable, {ENUM_SYMBOLS_KEY: symbols}
            )
        case _:
            return StructField(name, _from_avro(avro_type), nullable)


def _from_avro(avro_type: str | list | dict) -> DataType:
    match avro_type:
        case {"type": "int", "logicalType": "date"}:
            return DateType()
        case {"type": "long", "logicalType": name} if name in _AVRO_TIMESTAMPS:
            return TimestampNTZType()
        case {
            "type": "bytes" | "fixed",
            "logicalType": "decimal",
            "precision": precision,
        } if (
            precision <= 38
        ):
            return DecimalType(precision, avro_type.get("scale", 0))
        case {"logicalType": _}:
            raise ValueError(f"Unsupported Avro logical type: {avro_type}")
        case str(name) | {"type": str(name)} if name in _AVRO_PRIMITIVES:
            return _AVRO_PRIMITIVES[name]
        case ["null", inner_type] | [inner_type, "null"]:
            return _from_avro(inner_type)
        case {"type": "array", "items": item_type}:
            return ArrayType(_from_avro(item_type))
        case {"type": "map", "values": value_type}:
            return MapType(StringType(), _from_avro(value_type))
        case {"type": "record", "fields": fields}:
            struct_type = StructType()
            for field in fields:
                struct_type.add(
                    field["name"],
                    _from_avro(field["type"]),
                    isinstance(field["type"], list),
                )
            return struct_type
        case _:
            raise ValueError(f"Unsupported Avro type: {avro_type}")
