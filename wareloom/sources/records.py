"""Parse schemaless JSON records into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StructField, StructType

from wareloom.functions.json_values import (
    is_missing_or_null,
    get_json_type,
    extract_simple_values,
    try_cast_variant,
)
from wareloom.operators.columns import add_columns_without_inlining
from wareloom.sinks.tables import write_quarantine
from wareloom.sources.schema_files import ENUM_SYMBOLS_KEY
from wareloom.workspace import materialize

UNREADABLE = "unreadable"
INCOMPLETE = "incomplete"
MISTYPED = "mistyped"


def conform_records(
    records_df: DataFrame, schema: StructType, json_column: str = "record_json"
) -> DataFrame:
    """Add the schema's fields, matched by exact name, and a ``problem`` column that is null for valid records.

    ``problem`` holds the first validation error that applies:

    - ``unreadable``: the text is not a single well-formed JSON object;
    - ``incomplete``: a non-nullable field is missing or null;
    - ``mistyped``: a value has the wrong JSON type or cannot be represented in the field's type.
    """
    if conflicts := {name.lower() for name in schema.names} & {
        name.lower() for name in (*records_df.columns, "problem")
    }:
        raise ValueError(
            f"The schema's fields {sorted(conflicts)} clash with other columns"
        )
    json_text = F.col(json_column)
    simple_values = F.col("_plain")
    record = F.col("_record")
    raw_values = {
        field.name: F.try_element_at(record, F.lit(field.name)) for field in schema
    }
    values = {
        field.name: F.coalesce(
            _cast_atomic_value(simple_values, position, field.dataType),
            try_cast_variant(raw_values[field.name], field.dataType),
        )
        for position, field in enumerate(schema)
    }
    values = {
        field.name: nullify_invalid_enum(values[field.name], field) for field in schema
    }
    df = add_columns_without_inlining(
        records_df, {"_plain": extract_simple_values(json_text, schema)}
    )
    df = add_columns_without_inlining(
        with_parsed_record(df, F.when(simple_values.isNull(), json_text)), values
    )

    problem = F.when(record.isNull(), UNREADABLE)
    for field in schema:
        if not field.nullable:
            problem = problem.when(
                is_missing_or_null(raw_values[field.name]), INCOMPLETE
            )
    for name, value in raw_values.items():
        problem = problem.when(
            F.col(f"`{name}`").isNull() & ~is_missing_or_null(value), MISTYPED
        )
    return df.withColumn("problem", F.when(simple_values.isNull(), problem)).drop(
        "_plain", "_record"
    )


def quarantine_invalid_records(
    conformed_df: DataFrame, path: str, json_column: str = "record_json"
) -> DataFrame:
    """Write invalid records to ``path`` and return the valid ones without their raw JSON.

    Parsing costs far more than storing its result, so both outputs are read from one materialized copy.
    """
    is_invalid = F.col("problem").isNotNull()
    materialized_df = materialize(
        conformed_df.withColumn(json_column, F.when(is_invalid, F.col(json_column)))
    )
    write_quarantine(materialized_df.filter(is_invalid), path)
    return materialized_df.filter(~is_invalid).drop(json_column, "problem")


def profile_fields(
    records_df: DataFrame, json_column: str = "record_json"
) -> DataFrame:
    """Count records by top-level field name and JSON type. Malformed records are counted under a null name."""
    record = F.col("_record")
    fields_df = (
        with_parsed_record(records_df, F.col(json_column))
        .filter(record.isNull() | (F.size(record) > 0))
        .select(F.explode_outer(record).alias("field_name", "value"))
    )
    value_kind = F.coalesce(get_json_type(F.col("value")), F.lit(UNREADABLE)).alias(
        "value_kind"
    )
    return fields_df.groupBy("field_name", value_kind).agg(
        F.count("*").alias("row_count")
    )


def with_parsed_record(records_df: DataFrame, json_text: Column) -> DataFrame:
    """Add ``_record``, a map from field name to variant that is null unless the text is a single JSON object."""
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the text in an array with
    # its own hash as a sentinel, which is the second element only if the text holds exactly one value.
    sentinel = F.xxhash64(json_text).cast("string")
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), json_text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    record = F.when(
        F.try_variant_get("_sealed", "$[1]", "string") == sentinel,
        F.try_variant_get("_sealed", "$[0]", "map<string,variant>"),
    )
    return add_columns_without_inlining(
        add_columns_without_inlining(records_df, {"_sealed": wrapped_json}),
        {"_record": record},
    ).drop("_sealed")


def nullify_invalid_enum(value: Column, field: StructField) -> Column:
    """Replace values outside an enum field's symbols with null. Non-enum fields are unchanged."""
    return (
        F.when(value.isin(field.metadata[ENUM_SYMBOLS_KEY]), value)
        if ENUM_SYMBOLS_KEY in field.metadata
        else value
    )


def _cast_atomic_value(
    simple_values: Column, position: int, data_type: DataType
) -> Column:
    return (
        simple_values[position].cast(data_type)
        if isinstance(data_type, AtomicType)
        else F.lit(None)
    )
