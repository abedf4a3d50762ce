"""Query wrappers that run a catalog job on a source directory and read back its output files.

The join queries return the materialized rows used to write the files instead, because those files omit type ids
and cannot distinguish a null value from the string ``null``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wareloom.operators.bags import union_tagged
from wareloom.plans.catalog.inputs import InputPaths
from wareloom.plans.catalog.jobs import JobOptions
from wareloom.plans.catalog.nightly import refresh_catalog
from wareloom.plans.catalog.runner import (
    inner_join_lines,
    prepare_job,
    run_jobs,
    write_outputs,
)
from wareloom.sinks.delimited import read_output
from wareloom.workspace import new_shared_path

# Pin the run date so that query results are reproducible.
QUERY_OPTIONS = JobOptions(run_date=date(2024, 12, 30))


def catalog_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the catalog as a price list with upper-case names and the load date."""
    return _run_job_and_read_outputs(spark, sf_dir, "catalog_export")["main"]


def catalog_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export a price list of the products whose name starts with "rice" (case-insensitive)."""
    return _run_job_and_read_outputs(spark, sf_dir, "catalog_search")["main"]


def catalog_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join products to their type labels, keeping unmatched products."""
    return _run_job_and_read_outputs(spark, sf_dir, "catalog_join", read_back=False)[
        "main"
    ]


def catalog_four_joins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the inner, left, right and full joins of types and products, and union them tagged with ``join_kind``."""
    return union_tagged(
        _run_job_and_read_outputs(spark, sf_dir, "catalog_four_joins", read_back=False),
        "join_kind",
    )


def catalog_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the labelled products clustered by type."""
    return _run_job_and_read_outputs(spark, sf_dir, "catalog_by_type", read_back=False)[
        "main"
    ]


def type_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum product prices for each type in the types table."""
    return _run_job_and_read_outputs(spark, sf_dir, "type_totals")["main"]


def above_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the products priced at or above the mean."""
    return _run_job_and_read_outputs(spark, sf_dir, "above_average")["main"]


def catalog_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up each product's unique type label, dropping products without one."""
    return _run_job_and_read_outputs(spark, sf_dir, "catalog_lookup")["main"]


def snapshot_union(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union all snapshots, tagging each row with its source file."""
    return _run_job_and_read_outputs(spark, sf_dir, "snapshot_union")["main"]


def snapshot_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all snapshots, keeping the latest version of each product."""
    return _run_job_and_read_outputs(spark, sf_dir, "snapshot_merge")["main"]


def price_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the latest snapshot at the price limit, and union the outputs tagged with ``output_no``."""
    outputs = _run_job_and_read_outputs(spark, sf_dir, "price_split")
    return union_tagged(
        {int(number): df for number, df in outputs.items()}, "output_no"
    )


def catalog_inner_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner join products and types, formatting each row as a single ``line`` column."""
    return inner_join_lines(
        spark,
        InputPaths.in_folder(sf_dir),
        new_shared_path(spark, "catalog_inner_join"),
    )


def catalog_jobs_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all eleven jobs and return the row count of each output."""
    output_dir = new_shared_path(spark, "catalog_jobs_run")
    return run_jobs(
        spark, InputPaths.in_folder(sf_dir), output_dir, options=QUERY_OPTIONS
    ).drop("path")


def nightly_catalog_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the merged, labelled and split catalog, and return its summary by type."""
    return refresh_catalog(
        spark,
        InputPaths.in_folder(sf_dir),
        new_shared_path(spark, "nightly_catalog_refresh"),
    )


def _run_job_and_read_outputs(
    spark: SparkSession, sf_dir: str, job_name: str, read_back: bool = True
) -> dict[str, DataFrame]:
    job_dir = new_shared_path(spark, job_name)
    outputs = prepare_job(
        spark,
        job_name,
        InputPaths.in_folder(sf_dir),
        job_dir,
        QUERY_OPTIONS,
        f"{job_dir}/work",
    )
    written_files = write_outputs(spark, outputs, job_dir, QUERY_OPTIONS)
    if not read_back:
        return {output.name: output.rows for output in outputs}
    return {
        output.name: read_output(
            spark, written_files[output.name].path, output.rows.schema, output.quoted
        )
        for output in outputs
    }
