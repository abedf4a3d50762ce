"""Writers for partitioned and unpartitioned Parquet tables."""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wareloom import files
from wareloom.operators.joins import filter_matching_rows

logger = logging.getLogger(__name__)


def write_table(
    table: DataFrame, path: str, partition_by: str | None = None, cluster: bool = False
) -> DataFrame:
    """Overwrite the table at ``path``, including partitions absent from the new data, and read it back.

    Each task writes one file per ``partition_by`` value it holds. For high-cardinality columns, set ``cluster``
    to rebalance first: small partitions share a task and skewed ones are split across several.
    """
    path = files.validate_overwrite_path(table.sparkSession, path)
    writer = (table.hint("rebalance", partition_by) if cluster else table).write
    writer.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return (
        table.sparkSession.read.schema(table.schema)
        .parquet(path)
        .select(*table.columns)
    )


def append_new_rows(rows: DataFrame, path: str, key: str) -> None:
    """Append only the rows whose key is not already in the table, making the write idempotent."""
    spark = rows.sparkSession
    if files.exists(spark, path):
        existing_keys_df = spark.read.schema(rows.schema).parquet(path).select(key)
        rows = rows.join(
            filter_matching_rows(existing_keys_df, rows.select(key)), key, "left_anti"
        )
    rows.write.parquet(path, mode="append")


def replace_days(
    table: DataFrame, path: str, column: str, days: Iterable[date]
) -> None:
    """Overwrite the given date partitions, leaving the others unchanged.

    Dates with no rows in ``table`` are truncated, which Spark's dynamic partition overwrite would not do.
    """
    observation = Observation()
    writer = table.observe(
        observation, F.collect_set(F.col(column).cast("string")).alias("days")
    ).write
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=column
    )
    written_days = set(observation.get["days"])
    truncate_date_partitions(
        table,
        path,
        column,
        [day for day in days if day.isoformat() not in written_days],
    )


def truncate_date_partitions(
    template_df: DataFrame, path: str, column: str, days: Iterable[date]
) -> None:
    """Truncate the given date partitions of a table with the same schema as ``template_df``."""
    for folder in (f"{path}/{column}={day}" for day in days):
        if files.exists(template_df.sparkSession, folder):
            template_df.drop(column).limit(0).write.parquet(
                files.validate_overwrite_path(template_df.sparkSession, folder),
                mode="overwrite",
            )


def write_quarantine(rows: DataFrame, path: str) -> int:
    """Overwrite a quarantine table with rejected rows and return the row count, logging it if nonzero."""
    observation = Observation()
    path = files.validate_overwrite_path(rows.sparkSession, path)
    rows.observe(observation, F.count("*").alias("rows")).write.parquet(
        path, mode="overwrite"
    )
    if count := observation.get["rows"]:
        logger.info("Set aside %d row(s) in %s", count, path)
    return count
