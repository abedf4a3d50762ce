"""Streaming ingestion and enrichment of snapshot files."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.operators.joins import lookup_join
from wareloom.plans.ingest.loads import load_valid_lines, parse_line_table
from wareloom.plans.policies import get_type_labels
from wareloom.sources.delimited import PRODUCT_FORMAT, SKIPPED, parse_lines
from wareloom.sources.tables import SCHEMAS
from wareloom.sources.text_files import add_line_numbers
from wareloom.streaming.base import AppendJob


class SnapshotIngest(AppendJob):
    """Appends valid lines to ``valid`` as typed rows, and malformed or undated lines to ``quarantine``."""

    source = "snapshot_lines"
    schema = f"{SCHEMAS['snapshot_lines']}, {PRODUCT_FORMAT.ddl}, bad_field string"

    def route(self, batch_df: DataFrame) -> DataFrame:
        return _validate_lines(batch_df)

    def read(self) -> DataFrame:
        return self.output("valid").select(
            "source_file", "line_no", "snapshot_date", *PRODUCT_FORMAT.schema.names
        )


@dataclass(frozen=True)
class CatalogLookup(AppendJob):
    """Enriches products with type labels from the static ``types`` lookup table.

    Appends products to ``labelled`` or ``unlabelled``, and invalid lines to ``quarantine``.
    """

    source = "snapshot_lines"
    schema = f"{SnapshotIngest.schema}, product_type string"

    types: DataFrame

    def route(self, batch_df: DataFrame) -> DataFrame:
        enriched_df = lookup_join(
            _validate_lines(batch_df),
            get_type_labels(self.types),
            "product_type_id",
            keep_misses=True,
        )
        label_output = F.when(F.col("product_type").isNull(), "unlabelled").otherwise(
            "labelled"
        )
        return enriched_df.withColumn(
            "output",
            F.when(F.col("output") == "valid", label_output).otherwise(F.col("output")),
        )

    def read(self) -> DataFrame:
        return self.output("labelled").select(
            "product_id", "product_name", "price", "product_type", "snapshot_date"
        )

    @classmethod
    def _for_source(cls, spark: SparkSession, sf_dir: str, folder: str) -> Self:
        types_df = load_valid_lines(
            parse_line_table(spark, sf_dir, "product_type_lines"), f"{folder}/types"
        )
        return cls(spark, folder, types_df)


def stream_snapshot_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load incoming snapshot lines into a typed table with exactly-once semantics."""
    return SnapshotIngest.run_on_folder(spark, sf_dir)


def stream_catalog_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich incoming products with type labels, routing unlabelled products to a separate output."""
    return CatalogLookup.run_on_folder(spark, sf_dir)


def _validate_lines(lines_df: DataFrame) -> DataFrame:
    parsed_df = parse_lines(add_line_numbers(lines_df), PRODUCT_FORMAT).table.filter(
        F.col("status") != SKIPPED
    )
    missing_date_field = F.when(F.col("snapshot_date").isNull(), "snapshot_date")
    is_invalid = F.col("bad_field").isNotNull()
    return (
        parsed_df.withColumn("bad_field", F.coalesce("bad_field", missing_date_field))
        .withColumns(
            {
                "line": F.when(is_invalid, F.col("line")),
                "output": F.when(is_invalid, "quarantine").otherwise("valid"),
            }
        )
        .drop("status")
    )
