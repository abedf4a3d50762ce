"""Ingestion jobs that handle a bad line by rejecting the line, rejecting its file or, in strict mode, failing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.functions.numbers import zero_if_null
from wareloom.operators.aggregates import count_values
from wareloom.operators.bags import union_tagged
from wareloom.operators.joins import join_by_size
from wareloom.sinks.tables import write_table
from wareloom.sources.delimited import (
    BAD,
    PRODUCT_FORMAT,
    SKIPPED,
    TYPE_FORMAT,
    VALID,
    ParsedLines,
    parse_lines,
)
from wareloom.sources.tables import load_table
from wareloom.workspace import new_shared_path

LINE_TABLES = {
    "product_lines": PRODUCT_FORMAT,
    "snapshot_lines": PRODUCT_FORMAT,
    "product_type_lines": TYPE_FORMAT,
}


def load_valid_lines(
    parsed: ParsedLines, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write bad lines to ``quarantine`` and valid rows to ``table``, and return the loaded table.

    With ``strict``, any bad line fails the load before the table is written.
    """
    parsed.quarantine(f"{output_dir}/quarantine", strict)
    return write_table(parsed.valid(), f"{output_dir}/table")


def load_clean_files(parsed: ParsedLines, output_dir: str) -> DataFrame:
    """Load only the files with no bad lines, and return a per-file load report.

    Writes validation results to ``files``, rejected files to ``rejected_files`` and rows from accepted files
    to ``table``. Line counts are pre-aggregated within each partition, so large files do not cause skew.
    """
    counts = [
        F.count_if(F.col("status") == status).alias(f"{status}_lines")
        for status in (SKIPPED, BAD, VALID)
    ]
    file_stats = (
        parsed.table.groupBy("source_file")
        .agg(*counts)
        .withColumn("accepted", F.col("bad_lines") == 0)
    )
    file_stats = write_table(file_stats, f"{output_dir}/files")
    rejected_files = write_table(
        file_stats.filter(~F.col("accepted")).drop("accepted"),
        f"{output_dir}/rejected_files",
    )

    valid_rows = parsed.valid(
        *(
            name
            for name in ("source_file", "snapshot_date")
            if name in parsed.table.columns
        )
    )
    accepted_rows = join_by_size(
        valid_rows, rejected_files.select("source_file"), "source_file", "left_anti"
    )
    row_counts = count_values(
        write_table(accepted_rows, f"{output_dir}/table"), "source_file", "loaded_rows"
    )
    return file_stats.join(row_counts, "source_file", "left").withColumn(
        "loaded_rows", zero_if_null("loaded_rows")
    )


def report_bad_lines(inputs: Mapping[str, ParsedLines], path: str) -> DataFrame:
    """Write and return the bad lines of line-numbered inputs, tagged by table name, for correction upstream."""
    columns = ("source_file", "line_no", "line", "bad_field")
    bad_lines_by_table = {
        name: parsed.bad().select(*columns) for name, parsed in inputs.items()
    }
    return write_table(union_tagged(bad_lines_by_table, "table_name"), path)


def parse_line_table(spark: SparkSession, sf_dir: str, table_name: str) -> ParsedLines:
    """Load a table of raw lines and parse it using its format in ``LINE_TABLES``."""
    return parse_lines(load_table(spark, sf_dir, table_name), LINE_TABLES[table_name])


def product_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the product files into a typed table."""
    return load_valid_lines(
        parse_line_table(spark, sf_dir, "product_lines"),
        new_shared_path(spark, "product_ingest"),
    )


def product_type_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the product types into a typed table."""
    parsed = parse_line_table(spark, sf_dir, "product_type_lines")
    return load_valid_lines(parsed, new_shared_path(spark, "product_type_ingest"))


def strict_file_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the snapshot files, rejecting any file that contains a bad line."""
    return load_clean_files(
        parse_line_table(spark, sf_dir, "snapshot_lines"),
        new_shared_path(spark, "strict_file_load"),
    )


def bad_line_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every line that would fail a strict load, with its source file, line number and invalid field."""
    inputs = {name: parse_line_table(spark, sf_dir, name) for name in LINE_TABLES}
    return report_bad_lines(
        inputs, f"{new_shared_path(spark, 'bad_line_report')}/quarantine"
    )
