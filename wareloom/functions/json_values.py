"""Strictly typed expressions over JSON values stored as variants, which distinguish ``"7"`` from ``7``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

# Maps Spark variant type names to JSON types. All unlisted type names are numeric.
_JSON_TYPE_BY_VARIANT_TYPE = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}
# Patterns for values that need no decoding: strings without escapes, and short numbers without an exponent.
_SIMPLE_VALUE_PATTERNS = {
    StringType(): r'"([^"\\\x00-\x1f]*+)"',
    DoubleType(): r"(-?(?:0|[1-9][0-9]{0,17})(?:\.[0-9]{1,18})?)",
}


def get_json_type(value: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, array or object."""
    type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPE_BY_VARIANT_TYPE.items() for name in pair)
    )
    type_name = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.when(
        value.isNotNull(),
        F.coalesce(F.try_element_at(type_map, type_name), F.lit("number")),
    )


def is_missing_or_null(value: Column) -> Column:
    """Return whether a field is missing or a JSON null."""
    return value.isNull() | F.is_variant_null(value)


def try_cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null if its JSON type does not match or the value does not fit.

    Values nested in an array or object are cast without checking their JSON type.
    """
    cast_value = F.try_variant_get(value, "$", data_type.simpleString())
    is_compatible = get_json_type(value) == _get_expected_json_type(data_type)
    if isinstance(data_type, IntegralType):
        is_compatible &= F.try_variant_get(value, "$", "double") % 1 == 0
    return F.when(is_compatible, cast_value)


def extract_simple_values(text: Column, schema: StructType) -> Column:
    """Extract values as strings if a record has exactly the schema's fields, in order, with simple values; else null.

    This is a fast path: nearly all feed records have this form, and a regex match is much cheaper than JSON parsing.
    """
    if not schema or not all(map(_is_simple_field, schema)):
        return F.lit(None).cast("array<string>")
    pattern = (
        r"\A\{"
        + ", ?".join(
            f'"{field.name}": ?{_SIMPLE_VALUE_PATTERNS[field.dataType]}'
            for field in schema
        )
        + r"\}\z"
    )
    replacement = '"'.join(
        f"${group_index}" for group_index in range(1, len(schema) + 1)
    )
    return F.when(
        text.rlike(pattern), F.split(F.regexp_replace(text, pattern, replacement), '"')
    )


def _is_simple_field(field: StructField) -> bool:
    return (
        field.dataType in _SIMPLE_VALUE_PATTERNS
        and field.name.isidentifier()
        and not field.metadata
    )


def _get_expected_json_type(data_type: DataType) -> str:
    match data_type:
        case NumericType():
            return "number"
        case BooleanType():
            return "boolean"
        case ArrayType():
            return "array"
        case StructType() | MapType():
            return "object"
        case _:
            return "string"
