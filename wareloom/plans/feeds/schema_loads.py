"""Load any JSON feed into a typed table using only a schema file.

Feeds encode values as follows:

- integers as strings of 1 to 18 digits, to avoid precision loss in JSON libraries;
- dates as ``"2024-12-27"`` and timestamps as ``"2024-12-27 00:00:00 UTC"``, loaded without time zone conversion;
- decimals as JSON numbers, rounded half away from zero from their exact literal value;
- strings, enum symbols, floating-point numbers and booleans as native JSON values.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wareloom.functions.json_values import is_missing_or_null, try_cast_variant
from wareloom.operators.bags import union_all
from wareloom.operators.columns import add_columns_without_inlining
from wareloom.session import run_concurrently
from wareloom.sinks.tables import write_table
from wareloom.sources.records import (
    UNREADABLE,
    nullify_invalid_enum,
    with_parsed_record,
)
from wareloom.sources.schema_files import schema_from_json
from wareloom.sources.tables import load_table
from wareloom.workspace import new_shared_path

_DIGITS = r"\A[0-9]{1,18}\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_UTC_TIME = _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2} UTC\z"
# Maps each feed to its id column and the output column for its converted records.
_FEEDS = {
    "price_records": ("record_id", "price_record"),
    "vote_records": ("delivery_id", "vote_record"),
}


def parse_feed_text(text: Column, data_type: DataType) -> Column:
    """Cast a feed string to ``data_type``, returning null if it does not match the expected format."""
    match data_type:
        case StringType():
            return text
        case IntegralType():
            return F.when(text.rlike(_DIGITS), text.try_cast(data_type))
        case DateType():
            return F.when(text.rlike(_DATE + r"\z"), text.try_cast(data_type))
        case TimestampNTZType():
            return F.when(
                text.rlike(_UTC_TIME), F.substring(text, 1, 19).try_cast(data_type)
            )
        case _:
            raise ValueError(
                f"A feed cannot hold a field of type {data_type.simpleString()}"
            )


def convert_feed(
    df: DataFrame, schema: StructType, json_col: str = "record_json"
) -> DataFrame:
    """Parse JSON records into the columns of ``schema`` and add a ``fault`` column.

    ``fault`` is ``unreadable``, the name of the first invalid field, or null for a valid record. Only nullable
    fields may be missing or null. The raw JSON is retained only for invalid records.
    """
    reserved_names = {name.lower() for name in (*df.columns, "fault", "output")}
    if conflicts := {name.lower() for name in schema.names} & reserved_names:
        raise ValueError(
            f"The schema's fields {sorted(conflicts)} clash with other columns"
        )
    raw_json = F.col(json_col)
    record = F.col("_record")
    values = F.col("_values")
    variants = {
        field.name: F.try_element_at(record, F.lit(field.name)) for field in schema
    }
    converted = F.struct(
        *(
            _convert_field(variants[field.name], raw_json, field).alias(field.name)
            for field in schema
        )
    )

    fault = F.when(record.isNull(), UNREADABLE)
    for field in schema:
        is_allowed_null = is_missing_or_null(variants[field.name]) & F.lit(
            field.nullable
        )
        fault = fault.when(values[field.name].isNull() & ~is_allowed_null, field.name)
    validated_df = add_columns_without_inlining(
        with_parsed_record(df, raw_json), {"_values": converted}
    ).withColumn("fault", fault)
    is_valid = F.col("fault").isNull()
    return validated_df.withColumn(json_col, F.when(~is_valid, raw_json)).select(
        *df.columns,
        *(F.when(is_valid, values[name]).alias(name) for name in schema.names),
        "fault",
    )


def load_feed(
    df: DataFrame, schema: StructType, path: str, json_col: str = "record_json"
) -> DataFrame:
    """Overwrite the typed table ``path/output=table`` and ``path/output=quarantine``, and return both partitions."""
    partition = F.when(F.col("fault").isNull(), "table").otherwise("quarantine")
    return write_table(
        convert_feed(df, schema, json_col).withColumn("output", partition),
        path,
        "output",
    )


def feed_schema_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load both feeds using the bundled schema files, and return the conversion result for each record."""
    output_dir = new_shared_path(spark, "feed_schema_load")

    def load_named_feed(name: str) -> DataFrame:
        id_col, record_col = _FEEDS[name]
        schema = schema_from_json(
            files(__package__)
            .joinpath(f"typed_{name}.avsc")
            .read_text(encoding="utf-8")
        )
        record = F.when(F.col("fault").isNull(), F.struct(*schema.names))
        return load_feed(
            load_table(spark, sf_dir, name), schema, f"{output_dir}/{name}"
        ).select(
            F.lit(name).alias("table_name"),
            F.col(id_col).alias("source_id"),
            "fault",
            record.alias(record_col),
        )

    return union_all(
        run_concurrently(spark, load_named_feed, _FEEDS), fill_missing=True
    )


def _convert_field(value: Column, raw_json: Column, field: StructField) -> Column:
    match field.dataType:
        case DecimalType():
            return _parse_exact_decimal(value, raw_json, field)
        case BooleanType() | FloatType() | DoubleType():
            return try_cast_variant(value, field.dataType)
        case _:
            return nullify_invalid_enum(
                parse_feed_text(try_cast_variant(value, StringType()), field.dataType),
                field,
            )


def _parse_exact_decimal(value: Column, raw_json: Column, field: StructField) -> Column:
    """Convert a JSON number to a decimal with exact rounding.

    Numbers with an exponent or more than 38 digits were parsed as doubles, so they are reparsed from the raw JSON.
    """
    magnitude = F.abs(try_cast_variant(value, DoubleType()))
    is_inexact = (F.schema_of_variant(value) == "DOUBLE") & magnitude.between(
        1e-40, 1e40
    )
    exact_value = F.from_json(raw_json, StructType().add(field.name, field.dataType))[
        field.name
    ]
    return F.when(is_inexact, exact_value).otherwise(
        try_cast_variant(value, field.dataType)
    )
