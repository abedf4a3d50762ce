"""Input tables and their declared schemas. Each table is stored at ``<folder>/<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_LINE = "source_file string, line_no bigint, line string"
_PRODUCT = "product_id bigint, product_name string, product_type_id bigint, price int"
_DELIVERY = "snapshot_date date, arrived_at timestamp_ntz"

SCHEMAS = {
    "product_lines": _LINE,
    "product_type_lines": _LINE,
    "snapshot_lines": f"{_LINE}, {_DELIVERY}",
    "products": _PRODUCT,
    "product_types": "product_type_id bigint, product_type string",
    "product_snapshots": f"{_PRODUCT}, {_DELIVERY}",
    "price_records": "record_id bigint, recorded_at timestamp_ntz, record_json string",
    "vote_records": "delivery_id bigint, received_at timestamp_ntz, record_json string",
}

MAX_FILES_PER_BATCH = 10_000


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder."""
    return f"{folder}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream, processing each file exactly once, oldest first."""
    # The file stream source rejects a single file path but accepts a glob matching either a file or a folder.
    pattern = table_path(folder, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_batch
    )
    return reader.parquet(pattern)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a typed DataFrame from literal rows. Using Arrow embeds them in the plan with size statistics."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def scan_folders(spark: SparkSession, folders: Sequence[str], schema: str) -> DataFrame:
    """Read Parquet folders as one DataFrame, which is empty if no folders are given."""
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_literal_table(spark, [], schema)
    )
