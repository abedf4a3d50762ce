"""Tests that each streaming job matches its SQL definition regardless of input order, batching and restarts."""

import random
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_rows_equal,
    write_input_parquet,
)
from wareloom.plans.feeds.votes import get_invalid_records, parse_votes
from wareloom.plans.ingest.loads import parse_line_table
from wareloom.registry import STREAM_JOBS, discover_queries
from wareloom.sinks.keyed_table import KeyedTable
from wareloom.sources.tables import load_table, stream_table
from wareloom.streaming.base import AppendJob, UpsertJob
from wareloom.streaming.feeds import VoteCounts
from wareloom.streaming.lines import CatalogLookup, SnapshotIngest
from wareloom.streaming.snapshots import PriceSplit

FILE_COUNT = 3


class FileStreamSource:
    """Simulate a streaming source by writing a job's shuffled input to a folder one file at a time."""

    def __init__(self, folder, table_name):
        tables = generate_edge_case_tables(seed=4)
        self.folder = folder
        self.table = table_name
        self.rows = tables[table_name]
        random.Random(1).shuffle(self.rows)
        write_input_parquet(
            folder / "product_type_lines.parquet",
            "product_type_lines",
            tables["product_type_lines"],
        )

    def deliver(self, *file_indices):
        for file_index in file_indices:
            path = self.folder / f"{self.table}.parquet" / f"{file_index}.parquet"
            write_input_parquet(path, self.table, self.rows[file_index::FILE_COUNT])
        return str(self.folder)


def get_job_names_by_type(job_type):
    return [name for name, job in STREAM_JOBS.items() if issubclass(job, job_type)]


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, tmp_path, out, name
):
    job = STREAM_JOBS[name]
    source = FileStreamSource(tmp_path, job.source)

    for batch_id in range(FILE_COUNT):
        result = job.run_on_folder(spark, source.deliver(batch_id), str(out))
        assert_matches_sql(result, discover_queries()[f"stream_{name}"], str(tmp_path))
        for commit_file in (f"{batch_id}", f".{batch_id}.crc"):
            (out / "checkpoint" / "commits" / commit_file).unlink(missing_ok=True)


@pytest.mark.parametrize("name", get_job_names_by_type(UpsertJob))
def test_recovers_from_failure_after_each_upsert_without_data_loss(
    spark, tmp_path, out, monkeypatch, name
):
    job = STREAM_JOBS[name](spark, str(out))
    folder = FileStreamSource(tmp_path, job.source).deliver(0, 1)
    original_upsert, failures = KeyedTable.upsert, []

    def fail_after_each_new_upsert(table, rows, source, position, **options):
        is_new = not table.has_applied(source, position)
        original_upsert(table, rows, source, position, **options)
        if is_new and position == 1:
            raise Stop

    monkeypatch.setattr(KeyedTable, "upsert", fail_after_each_new_upsert)
    for _ in range(4):
        try:
            job.run(stream_table(spark, folder, job.source, max_files_per_batch=1))
        except StreamingQueryException as error:
            failures.append(error)

    assert 1 <= len(failures) <= 3 and all(
        "Stop" in str(failure) for failure in failures
    )
    assert_matches_sql(job.read(), discover_queries()[f"stream_{name}"], folder)


@pytest.mark.parametrize("name", get_job_names_by_type(AppendJob))
def test_orphaned_staging_files_are_ignored(spark, tmp_path, out, name):
    job = STREAM_JOBS[name]
    source = FileStreamSource(tmp_path, job.source)
    job.run_on_folder(spark, source.deliver(0), str(out))
    shutil.copytree(out / "rows" / "batch=0", out / "rows" / "_staging-orphan" / "rows")

    result = job.run_on_folder(spark, source.deliver(1), str(out))

    assert_matches_sql(result, discover_queries()[f"stream_{name}"], str(tmp_path))


def test_invalid_lines_are_quarantined_and_unmatched_rows_are_retained(
    spark, tmp_path, out
):
    folder = FileStreamSource(tmp_path, "snapshot_lines").deliver(0, 1, 2)
    parsed_snapshots, parsed_types = (
        parse_line_table(spark, folder, name)
        for name in ("snapshot_lines", "product_type_lines")
    )
    ingest_job = SnapshotIngest(spark, str(out / "a"))
    lookup_job = CatalogLookup(spark, str(out / "b"), parsed_types.valid())

    for job in (ingest_job, lookup_job):
        job.run(stream_table(spark, folder, job.source, max_files_per_batch=1))
        assert_rows_equal(
            job.output("quarantine").select(*parsed_snapshots.bad().columns),
            parsed_snapshots.bad(),
        )

    assert not lookup_job.output("unlabelled").isEmpty()
    routed_df = lookup_job.output("labelled").union(lookup_job.output("unlabelled"))
    assert_rows_equal(routed_df.select(*ingest_job.read().columns), ingest_job.read())


def test_null_price_rows_are_quarantined(spark, tmp_path, out):
    folder = FileStreamSource(tmp_path, "product_snapshots").deliver(0, 1)
    PriceSplit.run_on_folder(spark, folder, str(out))
    null_price_df = (
        load_table(spark, folder, "product_snapshots")
        .filter("price is null")
        .drop("arrived_at")
    )
    assert_rows_equal(PriceSplit(spark, str(out)).output("quarantine"), null_price_df)


def test_invalid_votes_are_quarantined(spark, tmp_path, out):
    folder = FileStreamSource(tmp_path, "vote_records").deliver(0, 1)
    job = VoteCounts(spark, str(out))
    job.run(stream_table(spark, folder, job.source, max_files_per_batch=1))
    assert_rows_equal(
        job.quarantine.read(),
        get_invalid_records(parse_votes(load_table(spark, folder, job.source))),
    )
