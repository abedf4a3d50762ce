"""Run catalog jobs, either individually in place or as a resumable batch that publishes releases."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.functions.text import join_fields
from wareloom.operators.joins import join_by_size
from wareloom.plans.catalog.inputs import PRODUCTS, TYPES, Input, InputPaths
from wareloom.plans.catalog.jobs import JOBS, LABELLED_COLUMNS, Job, JobOptions, Output
from wareloom.session import run_concurrently, run_actions_concurrently
from wareloom.sinks.delimited import WrittenFiles, write_delimited, write_quoted
from wareloom.sinks.releases import get_latest_release, publish
from wareloom.sinks.tables import write_quarantine
from wareloom.sources.delimited import BAD_LINE, BadInputError
from wareloom.sources.tables import create_literal_table
from wareloom.sources.text_files import fingerprint_files
from wareloom.workspace import scratch_folder

logger = logging.getLogger(__name__)

REPORT_SCHEMA = "job_name string, output_name string, row_count bigint, path string"


def run_job(
    spark: SparkSession,
    name: str,
    paths: InputPaths,
    output_dir: str,
    options: JobOptions | None = None,
) -> DataFrame:
    """Run one job, overwriting its previous files in ``output_dir``, and return a report of its outputs."""
    options = options or JobOptions()
    with scratch_folder(spark) as scratch_dir:
        outputs = prepare_job(spark, name, paths, output_dir, options, scratch_dir)
        written_files = write_outputs(spark, outputs, output_dir, options)
    report_rows = [
        (name, output_name, files.row_count, files.path)
        for output_name, files in written_files.items()
    ]
    return create_literal_table(spark, report_rows, REPORT_SCHEMA)


def run_jobs(
    spark: SparkSession,
    paths: InputPaths,
    output_dir: str,
    names: Sequence[str] = tuple(JOBS),
    options: JobOptions | None = None,
) -> DataFrame:
    """Run the named jobs (all by default) and return a report of their current outputs.

    Each job publishes its outputs as a single release in ``<output_dir>/<job>``. A job is skipped if its latest
    release was built from the same files and options, so rerunning resumes an interrupted run.
    """
    options = options or JobOptions()
    jobs = {name: _get_job(name) for name in names}
    fingerprints = _build_job_fingerprints(spark, jobs, paths, options)
    releases = {
        name: get_latest_release(spark, f"{output_dir}/{name}") for name in jobs
    }
    pending_names = [
        name
        for name, release in releases.items()
        if not release or release.manifest["recipe"] != fingerprints[name]
    ]
    logger.info(
        "%d of %d job(s) are due: %s",
        len(pending_names),
        len(jobs),
        ", ".join(pending_names) or "none",
    )

    with scratch_folder(spark) as scratch_dir:
        inputs = _materialize_shared_inputs(
            spark,
            [jobs[name] for name in pending_names],
            paths,
            output_dir,
            options,
            scratch_dir,
        )

        def publish_job(name: str) -> None:
            with publish(spark, f"{output_dir}/{name}", after=releases[name]) as draft:
                written_files = write_outputs(
                    spark,
                    _build_from_shared_inputs(jobs[name], inputs, options),
                    draft.path,
                    options,
                )
                draft.manifest["recipe"] = fingerprints[name]
                draft.manifest["outputs"] = {
                    output_name: {
                        "rows": files.row_count,
                        "file": files.path.removeprefix(f"{draft.path}/"),
                    }
                    for output_name, files in written_files.items()
                }

        run_concurrently(spark, publish_job, pending_names)
    return _build_report(spark, output_dir, jobs)


def prepare_job(
    spark: SparkSession,
    name: str,
    paths: InputPaths,
    output_dir: str,
    options: JobOptions,
    work_dir: str,
) -> list[Output]:
    """Validate a job's inputs and return its unwritten outputs, which may read from ``work_dir``.

    The large input is materialized there only as far as needed, and not at all if it feeds one output directly.
    """
    job = _get_job(name)
    large_input, *side_inputs = (
        Input.open(spark, paths, input_name, output_dir, options.strict)
        for input_name in job.inputs
    )
    option_values = _get_option_values(job, options)

    def load_large_input() -> DataFrame:
        if job.condense:
            side_dfs = [side_input.parsed.valid() for side_input in side_inputs]
            return large_input.stored(
                work_dir, lambda df: job.condense(df, *side_dfs, *option_values)
            )
        return large_input.stored(work_dir) if job.rereads else large_input.unstored()

    input_dfs = run_actions_concurrently(
        spark, load_large_input, *(side_input.unstored for side_input in side_inputs)
    )
    if job.needs_unique_types:
        _report_duplicate_types(
            input_dfs[job.inputs.index(TYPES)], output_dir, options.strict
        )
    return job.build(*input_dfs, *option_values)


def inner_join_lines(
    spark: SparkSession, paths: InputPaths, output_dir: str, strict: bool = False
) -> DataFrame:
    """Inner join products to types and format each row as a ``line``. Invalid lines go to ``output_dir/quarantine``."""
    inputs = [
        Input.open(spark, paths, name, output_dir, strict) for name in (PRODUCTS, TYPES)
    ]
    products, types = run_concurrently(spark, Input.unstored, inputs)
    return join_by_size(products, types, "product_type_id").select(
        join_fields(LABELLED_COLUMNS).alias("line")
    )


def write_outputs(
    spark: SparkSession, outputs: Iterable[Output], output_dir: str, options: JobOptions
) -> dict[str, WrittenFiles]:
    """Write each output under its own file name and return the results keyed by output name."""

    def write_output(output: Output) -> tuple[str, WrittenFiles]:
        sink = (
            write_quoted
            if output.quoted
            else partial(write_delimited, grouped_by=output.grouped_by)
        )
        path = f"{output_dir}/{output.file_name}"
        return output.name, sink(
            output.rows, path, output.header, single_file=options.single_file
        )

    return dict(run_concurrently(spark, write_output, outputs))


def _get_job(name: str) -> Job:
    if name not in JOBS:
        raise ValueError(f"Unknown job {name!r}; expected one of {list(JOBS)}")
    return JOBS[name]


def _get_option_values(job: Job, options: JobOptions) -> list:
    return [getattr(options, name) for name in job.options]


def _materialize_shared_inputs(
    spark: SparkSession,
    jobs: Sequence[Job],
    paths: InputPaths,
    output_dir: str,
    options: JobOptions,
    work_dir: str,
) -> dict[str, DataFrame]:
    """Parse each input once and materialize a typed copy shared by all the jobs."""

    def load_input(name: str) -> tuple[str, DataFrame]:
        return name, Input.open(spark, paths, name, output_dir, options.strict).stored(
            work_dir
        )

    inputs = dict(
        run_concurrently(
            spark, load_input, sorted({name for job in jobs for name in job.inputs})
        )
    )
    if any(job.needs_unique_types for job in jobs):
        _report_duplicate_types(inputs[TYPES], output_dir, options.strict)
    return inputs


def _build_from_shared_inputs(
    job: Job, inputs: Mapping[str, DataFrame], options: JobOptions
) -> list[Output]:
    large_df, *other_args = *(inputs[name] for name in job.inputs), *_get_option_values(
        job, options
    )
    if job.condense:
        large_df = job.condense(
            large_df.withColumn(BAD_LINE, F.lit(None)), *other_args
        ).drop(BAD_LINE)
    return job.build(large_df, *other_args)


def _report_duplicate_types(types: DataFrame, output_dir: str, strict: bool) -> None:
    path = f"{output_dir}/quarantine/repeated_type_ids"
    type_counts_df = types.groupBy("product_type_id").agg(
        F.count("*").alias("line_count"),
        (F.min("product_type") != F.max("product_type")).alias("ambiguous"),
    )
    if (
        count := write_quarantine(type_counts_df.filter(F.col("line_count") > 1), path)
    ) and strict:
        raise BadInputError(f"{count} repeated type id(s), listed in {path}")


def _build_job_fingerprints(
    spark: SparkSession, jobs: Mapping[str, Job], paths: InputPaths, options: JobOptions
) -> dict[str, dict[str, str]]:
    """Return the input file fingerprints and option values that determine each job's outputs."""
    sources = list(
        {tuple(paths.of(name)) for job in jobs.values() for name in job.inputs}
    )
    fingerprints = dict(
        run_concurrently(
            spark, lambda source: (source, fingerprint_files(spark, source)), sources
        )
    )
    return {
        job_name: {name: fingerprints[tuple(paths.of(name))] for name in job.inputs}
        | {
            name: str(getattr(options, name))
            for name in (*job.options, "strict", "single_file")
        }
        for job_name, job in jobs.items()
    }


def _build_report(
    spark: SparkSession, output_dir: str, names: Iterable[str]
) -> DataFrame:
    releases = {
        name: get_latest_release(spark, f"{output_dir}/{name}") for name in names
    }
    report_rows = [
        (name, output_name, metadata["rows"], f"{release.path}/{metadata['file']}")
        for name, release in releases.items()
        for output_name, metadata in release.manifest["outputs"].items()
    ]
    return create_literal_table(spark, report_rows, REPORT_SCHEMA)
