"""End-to-end tests for the catalog jobs, from text input files to text output files."""

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.shop import (
    UPDATED_PRODUCTS,
    PRODUCT_HEADER,
    PRODUCTS,
    TYPE_HEADER,
    TYPES,
    write_delimited_file,
)
from tests.support import Stop, assert_rows_equal, read_file_lines, get_final_plan
from wareloom.plans.catalog import inputs, nightly, runner
from wareloom.plans.catalog.inputs import InputPaths
from wareloom.plans.catalog.jobs import JOBS, JobOptions
from wareloom.plans.catalog.runner import (
    inner_join_lines,
    prepare_job,
    run_job,
    run_jobs,
)
from wareloom.sinks.releases import get_latest_release
from wareloom.sources.delimited import BadInputError

OPTIONS = JobOptions(run_date=date(2021, 12, 26))
PRICE_LIST_HEADER = "ProductId, ProductName, Price, InsertedDate"
LABELLED_HEADER = "ProductId, ProductName, Price, ProductType"


def to_csv_lines(rows):
    return [",".join(map(str, row)) for row in rows]


LABELLED_LINES = to_csv_lines(
    (product_id, name, price, dict(TYPES)[type_id])
    for product_id, name, type_id, price in PRODUCTS
)
UNUSED_TYPE_LINE = "null,null,null,oral hygiene tool"
PRICE_LIST_LINES = to_csv_lines(
    (product_id, name.upper(), price, "20211226")
    for product_id, name, _, price in PRODUCTS
)
TYPE_TOTAL_LINES = [
    "1,furniture,300.0",
    "2,fish tank,250.0",
    "3,electric,1780.0",
    "4,oral hygiene tool,0.0",
]
EXPECTED_FILES = {
    "catalog_export": {"select_products": (PRICE_LIST_HEADER, PRICE_LIST_LINES)},
    "catalog_search": {
        "where_products": (PRICE_LIST_HEADER, ["6,RICE COOKER,220,20211226"])
    },
    "catalog_join": {"join_products": (LABELLED_HEADER, LABELLED_LINES)},
    "catalog_four_joins": {
        "group_inner_join_products": (LABELLED_HEADER, LABELLED_LINES),
        "group_left_join_products": (
            LABELLED_HEADER,
            [*LABELLED_LINES, UNUSED_TYPE_LINE],
        ),
        "group_right_join_products": (LABELLED_HEADER, LABELLED_LINES),
        "group_full_join_products": (
            LABELLED_HEADER,
            [*LABELLED_LINES, UNUSED_TYPE_LINE],
        ),
    },
    "catalog_by_type": {"group_products": (LABELLED_HEADER, LABELLED_LINES)},
    "type_totals": {
        "type_totals": ("ProductTypeId, ProductTypeName, Sum", TYPE_TOTAL_LINES)
    },
    "above_average": {
        "above_average_products": (PRODUCT_HEADER, ["5,Washing machine,3,1000"])
    },
    "catalog_lookup": {"lookup_products": (LABELLED_HEADER, LABELLED_LINES)},
    "snapshot_merge": {
        "merged_products": (PRODUCT_HEADER, to_csv_lines(UPDATED_PRODUCTS))
    },
    "price_split": {
        "partition_products-1": (
            PRODUCT_HEADER,
            to_csv_lines(row for row in UPDATED_PRODUCTS if row[0] in (5, 8, 12)),
        ),
        "partition_products-2": (
            PRODUCT_HEADER,
            to_csv_lines(row for row in UPDATED_PRODUCTS if row[0] not in (5, 8, 12)),
        ),
    },
}


def read_data_lines(path):
    return sorted(line for lines in read_file_lines(path) for line in lines[1:])


@pytest.mark.parametrize("single_file", [False, True])
@pytest.mark.parametrize("job", EXPECTED_FILES)
def test_job_writes_expected_files(spark, shop, out, job, single_file):
    report_df = run_job(
        spark, job, shop, str(out), replace(OPTIONS, single_file=single_file)
    )

    row_counts = {Path(row.path): row.row_count for row in report_df.collect()}
    assert len(row_counts) == len(EXPECTED_FILES[job])
    for name, (header, expected) in EXPECTED_FILES[job].items():
        path = out / (f"{name}.csv" if single_file else name)
        assert {lines[0] for lines in read_file_lines(path)} == {header}
        assert read_data_lines(path) == sorted(expected)
        assert row_counts[path] == len(expected)


def test_union_keeps_duplicates_and_tags_source_file(spark, shop, out):
    run_job(spark, "snapshot_union", shop, str(out))

    output_rows = [
        line.rpartition(",") for line in read_data_lines(out / "union_products")
    ]
    older_rows = [(line, "snapshot-20241230.csv") for line in to_csv_lines(PRODUCTS)]
    newer_rows = [
        (line, "snapshot-20241231.csv") for line in to_csv_lines(UPDATED_PRODUCTS)
    ]
    assert_rows_equal(
        [(row, source) for row, _, source in output_rows], older_rows + newer_rows
    )


@pytest.mark.parametrize(
    "name", ["20241230,again.csv", 'new "prices"+tax 100% é 20241230.csv']
)
def test_union_tags_rows_with_source_file_basename(spark, tmp_path, out, name):
    path = write_delimited_file(tmp_path / "in dir" / name, PRODUCT_HEADER, PRODUCTS)

    report_row = run_job(
        spark, "snapshot_union", InputPaths(snapshots=[path]), str(out)
    ).first()

    sources = [row[-1] for row in csv.reader(read_data_lines(report_row.path))]
    assert sources == [name] * len(PRODUCTS) and report_row.row_count == len(PRODUCTS)


def test_inner_join_lines_returns_matches_and_quarantines_invalid_lines(
    spark, tmp_path, out
):
    products = [
        (1, "chair", "+01", 100),
        (3, "fish tank (small)", 2, 250),
        (4, "stray", 9, 5),
        (5, "lamp", 1, "12.50"),
    ]
    paths = InputPaths(
        [write_delimited_file(tmp_path / "p.csv", PRODUCT_HEADER, products)],
        [write_delimited_file(tmp_path / "t.csv", TYPE_HEADER, TYPES)],
    )

    joined_df = inner_join_lines(spark, paths, str(out))

    assert_rows_equal(
        joined_df, [("1,chair,100,furniture",), ("3,fish tank (small),250,fish tank",)]
    )
    assert_rows_equal(
        spark.read.parquet(str(out / "quarantine" / "products")).select("line"),
        [("5, lamp, 1, 12.50",)],
    )
    with pytest.raises(BadInputError, match="1 bad line"):
        inner_join_lines(spark, paths, str(out), strict=True)


def test_rerun_with_different_file_mode_removes_stale_rows(spark, shop, out):
    output_dir = out / "select_products"
    output_file = out / "select_products.csv"
    run_job(spark, "catalog_export", shop, str(out), OPTIONS)

    for single_file, current_path, stale_path in (
        (True, output_file, output_dir),
        (False, output_dir, output_file),
    ):
        run_job(
            spark,
            "catalog_export",
            shop,
            str(out),
            replace(OPTIONS, single_file=single_file),
        )
        assert (read_data_lines(current_path), read_data_lines(stale_path)) == (
            sorted(PRICE_LIST_LINES),
            [],
        )


def test_job_preserves_unrelated_files(spark, shop, out):
    unrelated_files = {
        out / "a/select_products.csv": "Notes",
        out / "b/select_products/mine.csv": PRICE_LIST_HEADER,
    }
    for path, header in unrelated_files.items():
        write_delimited_file(path, header, [("keep",)])

    run_job(spark, "catalog_export", shop, str(out / "a"), OPTIONS)
    run_job(
        spark,
        "catalog_export",
        shop,
        str(out / "b"),
        replace(OPTIONS, single_file=True),
    )

    assert all(
        path.read_text() == f"{header}\nkeep"
        for path, header in unrelated_files.items()
    )


@pytest.mark.parametrize(
    ("job", "stored_rows"),
    [
        ("catalog_export", []),
        ("catalog_search", [1 + 2]),
        ("type_totals", [3 + 2]),
        ("catalog_four_joins", [7 + 2]),
    ],
)
def test_job_materializes_only_invalid_lines_and_required_rows(
    spark, shop, tmp_path, out, job, stored_rows
):
    write_delimited_file(
        Path(shop.products[0]),
        PRODUCT_HEADER,
        [*PRODUCTS, (8, "rice", 1, "x"), (8, "rice", 1, "x")],
    )

    prepare_job(spark, job, shop, str(out), OPTIONS, str(tmp_path / "work"))

    assert (
        sorted(
            spark.read.parquet(str(path)).count() for path in tmp_path.glob("work/*")
        )
        == stored_rows
    )
    assert spark.read.parquet(str(out / "quarantine" / "products")).count() == 2


def test_nightly_run_reads_snapshots_once(spark, shop, out, monkeypatch):
    lines_read = spark.sparkContext.accumulator(0)
    original_read = inputs.read_named_snapshot_lines

    def count_batch_rows(batches):
        for batch in batches:
            lines_read.add(batch.num_rows)
            yield batch

    def read_and_count(spark, paths):
        lines_df = original_read(spark, paths)
        return lines_df.mapInArrow(count_batch_rows, lines_df.schema)

    monkeypatch.setattr(inputs, "read_named_snapshot_lines", read_and_count)
    nightly.refresh_catalog(spark, shop, str(out))

    assert lines_read.value == 2 + len(PRODUCTS) + len(UPDATED_PRODUCTS)


def test_merge_uses_explicit_dates_and_keeps_products_missing_from_latest_snapshot(
    spark, tmp_path, out
):
    newer_path = write_delimited_file(
        tmp_path / "a.csv",
        PRODUCT_HEADER,
        [(1, "stool", 1, 5), (2, "table", 1, "soon")],
    )
    older_path = write_delimited_file(tmp_path / "b.csv", PRODUCT_HEADER, PRODUCTS[:3])

    run_job(
        spark,
        "snapshot_merge",
        InputPaths(snapshots=[f"2025-01-02={newer_path}", f"2024-12-31={older_path}"]),
        str(out),
    )

    assert read_data_lines(out / "merged_products") == [
        "1,stool,1,5",
        *to_csv_lines(PRODUCTS[1:3]),
    ]


def test_rerun_overwrites_output_and_writes_header_when_empty(spark, shop, out):
    run_job(spark, "price_split", shop, str(out))
    run_job(spark, "price_split", shop, str(out), JobOptions(price_limit=1800))

    assert read_file_lines(out / "partition_products-1") == [[PRODUCT_HEADER]]
    assert read_data_lines(out / "partition_products-2") == sorted(
        to_csv_lines(UPDATED_PRODUCTS)
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_rows_are_grouped_by_type_within_each_file(
    spark, shop, tmp_path, out, single_file
):
    interleaved_rows = [(i, "thing", i % 4 + 1, 1) for i in range(200)]
    paths = replace(
        shop,
        products=[
            write_delimited_file(
                tmp_path / f"{name}.csv", PRODUCT_HEADER, interleaved_rows
            )
            for name in "abc"
        ],
    )

    report_df = run_job(
        spark, "catalog_by_type", paths, str(out), JobOptions(single_file=single_file)
    )

    for lines in read_file_lines(report_df.first().path):
        labels = [line.rpartition(",")[2] for line in lines[1:]]
        assert labels == sorted(labels, key=labels.index) and len(set(labels)) == 4


def test_invalid_lines_are_quarantined_and_raise_only_in_strict_mode(spark, shop, out):
    write_delimited_file(
        Path(shop.products[0]),
        PRODUCT_HEADER,
        [(1, "chair", 1, 100), (2, "table", 1, "12.50")],
    )
    run_job(spark, "catalog_export", shop, str(out), OPTIONS)

    with pytest.raises(BadInputError, match="1 bad line"):
        run_job(spark, "catalog_export", shop, str(out), JobOptions(strict=True))

    assert read_data_lines(out / "select_products") == ["1,CHAIR,100,20211226"]
    quarantine_df = spark.read.parquet(str(out / "quarantine" / "products"))
    assert_rows_equal(
        quarantine_df.select("line", "bad_field"), [("2, table, 1, 12.50", "price")]
    )


def test_lookup_reports_duplicate_type_ids(spark, shop, out):
    write_delimited_file(
        Path(shop.types[0]), TYPE_HEADER, [*TYPES, (2, "fish tank"), (3, "Electric")]
    )
    run_job(spark, "catalog_lookup", shop, str(out))

    assert read_data_lines(out / "lookup_products") == LABELLED_LINES[:3]
    assert_rows_equal(
        spark.read.parquet(str(out / "quarantine" / "repeated_type_ids")),
        [(2, 2, False), (3, 2, True)],
    )
    with pytest.raises(BadInputError, match="2 repeated type id"):
        run_job(spark, "catalog_lookup", shop, str(out), JobOptions(strict=True))


def test_missing_input_or_unknown_job_raises_descriptive_error(spark, shop, out):
    with pytest.raises(ValueError, match="No paths were given for the types"):
        run_job(spark, "catalog_join", replace(shop, types=[]), str(out))
    with pytest.raises(ValueError, match="Unknown job"):
        run_jobs(spark, shop, str(out), ["catalog_exprot"])


def count_releases(out):
    return {job: len(list((out / job).glob("release-*"))) for job in JOBS}


def test_failed_run_publishes_no_partial_output_and_resumes(
    spark, shop, out, monkeypatch
):
    original_write = runner.write_delimited

    def fail_on_second_output(df, path, header, **options):
        if path.endswith("partition_products-2"):
            raise Stop
        return original_write(df, path, header, **options)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(runner, "write_delimited", fail_on_second_output)
        run_jobs(spark, shop, str(out), options=OPTIONS)
    assert not list((out / "price_split").iterdir())

    report_rows = run_jobs(spark, shop, str(out), options=OPTIONS).collect()

    assert count_releases(out) == dict.fromkeys(JOBS, 1)
    assert len({row.path for row in report_rows}) == 15
    assert all(row.row_count == len(read_data_lines(row.path)) for row in report_rows)


def test_reruns_only_jobs_with_changed_inputs_or_options(spark, shop, out):
    jobs = ["catalog_export", "catalog_search", "type_totals"]
    run_jobs(spark, shop, str(out), jobs, OPTIONS)
    write_delimited_file(Path(shop.types[0]), TYPE_HEADER, TYPES[:1])

    report_df = run_jobs(spark, shop, str(out), jobs, replace(OPTIONS, prefix="Zither"))

    assert [count_releases(out)[job] for job in jobs] == [1, 2, 2]
    assert [row.row_count for row in report_df.collect()] == [7, 0, 1]


def test_job_reruns_when_snapshot_dates_change(spark, shop, out):
    for days, expected in (
        (("01", "02"), UPDATED_PRODUCTS),
        (("02", "01"), PRODUCTS + UPDATED_PRODUCTS[7:]),
    ):
        dated_paths = [
            f"2025-01-{day}={path}"
            for day, path in zip(days, shop.snapshots, strict=True)
        ]
        report_df = run_jobs(
            spark, InputPaths(snapshots=dated_paths), str(out), ["snapshot_merge"]
        )
        assert read_data_lines(report_df.first().path) == sorted(to_csv_lines(expected))


def test_nightly_run_publishes_outputs_atomically(spark, shop, out, monkeypatch):
    summary_df = nightly.refresh_catalog(spark, shop, str(out))
    first_release = get_latest_release(spark, str(out))
    original_write = nightly.write_table

    def fail_on_summary(df, path):
        if path.endswith("summary"):
            raise Stop
        return original_write(df, path)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(nightly, "write_table", fail_on_summary)
        nightly.refresh_catalog(spark, shop, str(out), price_limit=0)

    assert get_latest_release(spark, str(out)) == first_release
    row_counts = {
        name: spark.read.parquet(f"{first_release.path}/{name}").count()
        for name in first_release.manifest["tables"]
    }
    assert row_counts == {
        "catalog": 12,
        "high_priced": 3,
        "low_priced": 9,
        "summary": 4,
    }
    assert (3, "electric", 7, 4680, 3, 3) in summary_df.collect()
    assert_rows_equal(nightly.refresh_catalog(spark, shop, str(out)), summary_df)


def test_nightly_summary_scans_catalog_once(spark, shop, out, monkeypatch):
    original_write, plans = nightly.write_table, []

    def capture_plan_and_write(df, path):
        if path.endswith("summary"):
            plans.append(get_final_plan(df))
        return original_write(df, path)

    monkeypatch.setattr(nightly, "write_table", capture_plan_and_write)
    nightly.refresh_catalog(spark, shop, str(out))

    assert [plan.count("FileScan") for plan in plans] == [1]


def test_nightly_run_without_products_publishes_empty_summary(
    spark, shop, tmp_path, out
):
    empty_snapshot = write_delimited_file(
        tmp_path / "snapshot-20250101.csv", PRODUCT_HEADER, []
    )
    assert (
        nightly.refresh_catalog(
            spark, InputPaths(types=shop.types, snapshots=[empty_snapshot]), str(out)
        ).collect()
        == []
    )
