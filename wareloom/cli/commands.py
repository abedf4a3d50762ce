"""CLI command handlers. Each returns a DataFrame whose first rows are printed."""

from argparse import Namespace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.files import validate_overwrite_path
from wareloom.models.product_type import predict_product_types
from wareloom.models.usual_price import suggest_prices
from wareloom.operators.bags import bag_difference
from wareloom.plans.catalog.inputs import InputPaths
from wareloom.plans.catalog.jobs import JOBS, JobOptions
from wareloom.plans.catalog.nightly import refresh_catalog
from wareloom.plans.catalog.runner import inner_join_lines, run_job, run_jobs
from wareloom.plans.feeds.schema_loads import load_feed
from wareloom.plans.feeds.user_prices import extract_prices
from wareloom.plans.feeds.votes import conform_feed, load_votes, open_votes_table
from wareloom.plans.history.current import (
    apply_new_files,
    get_catalog_as_of,
    open_catalog_table,
)
from wareloom.plans.ingest.archive import SnapshotArchive
from wareloom.plans.ingest.loads import (
    load_clean_files,
    load_valid_lines,
    report_bad_lines,
)
from wareloom.plans.ingest.repairs import DEFAULT_REPAIRS, RepairableLoad
from wareloom.plans.products.exports import export_balanced, export_by_type
from wareloom.registry import STREAM_JOBS, discover_queries
from wareloom.sinks.delimited import write_delimited
from wareloom.sinks.tables import write_table
from wareloom.sources.delimited import (
    PRODUCT_FORMAT,
    TYPE_FORMAT,
    LineFormat,
    parse_lines,
)
from wareloom.sources.schema_files import read_schema_file
from wareloom.sources.tables import create_literal_table, load_table
from wareloom.sources.text_files import (
    read_lines,
    read_snapshot_lines,
    list_snapshot_dates,
    stream_snapshot_lines,
)
from wareloom.streaming.lines import CatalogLookup, SnapshotIngest

LINE_FORMATS = {"product": PRODUCT_FORMAT, "type": TYPE_FORMAT}


def job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one catalog job, overwriting its previous output."""
    return run_job(
        spark, args.job, _build_input_paths(args), args.output, _build_job_options(args)
    )


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run catalog jobs as atomic releases, skipping those that are up to date."""
    return run_jobs(
        spark,
        _build_input_paths(args),
        args.output,
        args.jobs or tuple(JOBS),
        _build_job_options(args),
    )


def nightly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge, label, split and summarize the snapshots, and publish the results together."""
    paths = InputPaths(types=args.types, snapshots=args.snapshots)
    return refresh_catalog(spark, paths, args.output, args.price_limit, args.strict)


def join_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Inner join products with product types and write each result row as a line of text."""
    lines_df = inner_join_lines(
        spark, InputPaths(args.products, args.types), args.output, args.strict
    )
    lines_df.write.mode("overwrite").text(
        validate_overwrite_path(spark, f"{args.output}/lines")
    )
    return spark.read.schema(lines_df.schema).text(f"{args.output}/lines")


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load delimited files into a typed table."""
    return load_valid_lines(
        parse_lines(read_lines(spark, args.input), _build_line_format(args)),
        args.output,
        args.strict,
    )


def load_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load snapshot files, accepting or rejecting each file as a whole."""
    return load_clean_files(
        parse_lines(read_snapshot_lines(spark, args.input), PRODUCT_FORMAT), args.output
    )


def bad_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the malformed lines in delimited files, with their line numbers."""
    parsed_df = parse_lines(
        read_lines(spark, args.input, numbered=True), _build_line_format(args)
    )
    return report_bad_lines({args.kind: parsed_df}, f"{args.output}/quarantine")


def replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Repair the quarantined lines of a snapshot load and add those that now parse. Any input is loaded first."""
    repairable_load = RepairableLoad(spark, args.output)
    if args.snapshots:
        repairable_load.load(read_snapshot_lines(spark, args.snapshots, numbered=True))
    repairs = [
        partial(F.regexp_replace, pattern=pattern, replacement=text)
        for pattern, text in args.replace
    ]
    repairable_load.replay(repairs or DEFAULT_REPAIRS)
    return repairable_load.table(recovered_only=True)


def archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill missing snapshot dates into an archive, or reload the given dates."""
    snapshot_archive = SnapshotArchive(spark, args.output)
    lines_df = read_snapshot_lines(spark, args.input)
    if args.reload:
        snapshot_archive.load(lines_df, args.reload)
    else:
        snapshot_archive.backfill(lines_df, list_snapshot_dates(spark, args.input))
    return snapshot_archive.report()


def upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert files that have not been applied yet into the catalog table."""
    catalog = open_catalog_table(spark, args.output)
    apply_new_files(catalog, args.source)
    return catalog.read()


def as_of(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the merged catalog as of a past date, using only data delivered by the cutoff time."""
    catalog_df = get_catalog_as_of(
        load_table(spark, args.source, "product_snapshots"), args.date, args.cutoff
    )
    return write_table(catalog_df, f"{args.output}/table")


def diff(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the missing and extra rows of a Parquet table compared with an expected table, counting duplicates."""
    diff_df = bag_difference(
        spark.read.parquet(*args.expected), spark.read.parquet(*args.input)
    )
    return write_table(diff_df, f"{args.output}/differences")


def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export a Parquet table as unquoted CSV. The header defaults to the column names."""
    df = spark.read.parquet(*args.input)
    result = write_delimited(
        df,
        f"{args.output}/export",
        args.header or ", ".join(df.columns),
        suffix=args.suffix,
        null_token=args.null_token,
        single_file=args.single_file,
        quarantine=f"{args.output}/quarantine",
    )
    return create_literal_table(
        spark, [(result.row_count, result.path)], "row_count bigint, path string"
    )


def split_by_type(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the typed catalog with one folder per listed product type."""
    products_df, types_df = (
        load_table(spark, args.source, name) for name in ("products", "product_types")
    )
    return export_by_type(products_df, types_df, f"{args.output}/outputs")


def split_evenly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the typed catalog, range-partitioned by price into parts of nearly equal size."""
    return export_balanced(
        load_table(spark, args.source, "products"), args.output, args.parts
    )


def conform(spark: SparkSession, args: Namespace) -> DataFrame:
    """Conform JSON Lines files to a target schema."""
    records_df = read_lines(spark, args.input).withColumnRenamed("line", "record_json")
    conformed_df = conform_feed(
        records_df,
        read_schema_file(spark, args.schema_file),
        f"{args.output}/quarantine",
    )
    return write_table(conformed_df, f"{args.output}/table")


def feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a Parquet table of JSON records into a typed table using a schema file."""
    schema = read_schema_file(spark, args.schema_file)
    return load_feed(spark.read.parquet(*args.input), schema, f"{args.output}/records")


def prices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the price records into a typed table of users and prices."""
    prices_df = extract_prices(
        load_table(spark, args.source, "price_records"), f"{args.output}/quarantine"
    )
    return write_table(prices_df, f"{args.output}/table")


def votes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge vote records into a typed table with one current row per vote."""
    load_votes(load_table(spark, args.source, "vote_records"), args.output)
    return open_votes_table(spark, args.output).read()


def suggest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Suggest a type or price for every product, and write an evaluation report for the holdout set."""
    products_df = load_table(spark, args.source, "products")
    report_path = f"{args.output}/evaluation"
    if args.target == "types":
        suggestions_df = predict_product_types(
            products_df, load_table(spark, args.source, "product_types"), report_path
        )
    else:
        suggestions_df = suggest_prices(products_df, report_path)
    return write_table(suggestions_df, f"{args.output}/table")


def watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream snapshot files from the landing folder, enriching products with their types if type files are given."""
    lines_df = stream_snapshot_lines(spark, args.landing)
    if not args.types:
        return SnapshotIngest(spark, args.output).run(lines_df, args.every)
    types_df = load_valid_lines(
        parse_lines(read_lines(spark, args.types), TYPE_FORMAT), f"{args.output}/types"
    )
    return CatalogLookup(spark, args.output, types_df).run(lines_df, args.every)


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job until all available data is processed, or indefinitely."""
    return STREAM_JOBS[args.stream].run_on_folder(
        spark, args.source, args.output, args.every
    )


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query and write its result to a Parquet table of the same name."""
    return write_table(
        discover_queries()[args.query](spark, args.source),
        f"{args.output}/{args.query}",
    )


def _build_input_paths(args: Namespace) -> InputPaths:
    return InputPaths(args.products, args.types, args.snapshots)


def _build_job_options(args: Namespace) -> JobOptions:
    return JobOptions(
        args.run_date or date.today(),
        args.prefix,
        args.price_limit,
        args.strict,
        args.single_file,
    )


def _build_line_format(args: Namespace) -> LineFormat:
    default_format = LINE_FORMATS[args.kind]
    return LineFormat(
        args.header or default_format.header, args.fields or default_format.ddl
    )
