"""Tests for tables persisted across runs: releases, upserts, the snapshot archive and loads."""

from datetime import date, datetime
from functools import partial

import pytest
from py4j.protocol import Py4JJavaError

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    Stop,
    assert_rows_equal,
    count_scanned_rows,
    settings,
    create_input_df,
    write_input_parquet,
)
from wareloom import files
from wareloom.operators.aggregates import sum_per_key
from wareloom.plans.history import current
from wareloom.plans.history.current import (
    apply_deliveries,
    apply_new_files,
    open_catalog_table,
)
from wareloom.plans.ingest import archive as archive_module
from wareloom.plans.ingest.archive import SnapshotArchive
from wareloom.plans.ingest.file_audits import find_resent_files
from wareloom.plans.ingest.loads import load_clean_files, load_valid_lines
from wareloom.plans.products.exports import export_by_type
from wareloom.sinks import keyed_table, releases
from wareloom.sinks.delimited import write_delimited
from wareloom.sinks.keyed_table import KeyedTable
from wareloom.sinks.releases import (
    RETENTION_SETTING,
    get_latest_release,
    publish,
    list_unused_releases,
)
from wareloom.sinks.tables import write_quarantine, write_table
from wareloom.sources.delimited import PRODUCT_FORMAT, BadInputError, parse_lines
from wareloom.sources.tables import create_literal_table

MONDAY = date(2024, 12, 30)
TUESDAY = date(2024, 12, 31)
SUMS_SCHEMA = "key bigint, amount bigint"


@pytest.fixture
def sums(spark, out):
    return KeyedTable(spark, str(out), SUMS_SCHEMA, ["key"], sum_per_key)


def snapshot_lines(spark, file_specs):
    rows = [
        (file_name, line_number, line, snapshot_date, datetime(2025, 1, 1, hour))
        for hour, (file_name, snapshot_date, lines) in enumerate(file_specs)
        for line_number, line in enumerate(lines, 1)
    ]
    return create_input_df(spark, "snapshot_lines", rows)


def test_concurrent_publish_fails_on_second_commit(spark, out):
    with pytest.raises(Py4JJavaError, match="already exists"), publish(
        spark, str(out), after=None
    ) as slow_draft:
        slow_draft.manifest["by"] = "slow"
        with publish(spark, str(out), after=None) as quick_draft:
            quick_draft.manifest["by"] = "quick"

    assert get_latest_release(spark, str(out)).manifest == {"by": "quick"}
    assert {path.name for path in out.iterdir()} == {"release-000000001", "_bookmark"}


def test_publish_supports_connector_without_abstract_file_system(spark, out, request):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    conf_key = "fs.AbstractFileSystem.file.impl"
    request.addfinalizer(partial(hadoop_conf.set, conf_key, hadoop_conf.get(conf_key)))
    hadoop_conf.unset(conf_key)

    with publish(spark, str(out), after=None) as first_draft:
        first_draft.manifest["by"] = "first"
    with pytest.raises(FileExistsError), publish(
        spark, str(out), after=None
    ) as second_draft:
        second_draft.manifest["by"] = "second"

    assert get_latest_release(spark, str(out)).manifest == {"by": "first"}


def test_latest_release_is_highest_numbered_with_special_characters_in_path(
    spark, tmp_path
):
    folder = str(tmp_path / "shop [a] 10:30")
    for number in range(12):
        with publish(spark, folder, after=get_latest_release(spark, folder)) as draft:
            draft.manifest["number"] = number
        assert get_latest_release(spark, folder).manifest == {"number": number}


def publish_releases(spark, folder, count):
    for _ in range(count):
        with publish(spark, folder, after=get_latest_release(spark, folder)):
            pass


def test_publish_and_read_do_not_list_releases(spark, out, monkeypatch):
    publish_releases(spark, str(out), 1)
    original_list_names = files.list_names
    listed_folders = set()

    def spy_list_names(spark, folder, prefix):
        listed_folders.add(folder)
        return original_list_names(spark, folder, prefix)

    monkeypatch.setattr(files, "list_names", spy_list_names)
    publish_releases(spark, str(out), 4)

    assert get_latest_release(spark, str(out)).name == "release-000000005"
    assert listed_folders == {str(out / "_bookmark")}
    assert original_list_names(spark, str(out / "_bookmark")) == ["release-000000005"]


def test_stale_bookmark_resolves_to_latest_release(spark, out, monkeypatch):
    publish_releases(spark, str(out), 2)
    monkeypatch.setattr(releases, "_move_bookmark", lambda *_: None)
    publish_releases(spark, str(out), 3)

    assert get_latest_release(spark, str(out)).name == "release-000000005"
    assert list_unused_releases(spark, str(out)) == [str(out / "release-000000001")]


def test_release_can_be_rolled_back_manually(spark, out, tmp_path):
    publish_releases(spark, str(out), 3)
    (out / "release-000000003").rename(tmp_path / "withdrawn")
    assert get_latest_release(spark, str(out)).name == "release-000000002"


def test_stale_publisher_cannot_reuse_expired_release_name(spark, out):
    with pytest.raises(FileExistsError), publish(spark, str(out), after=None), settings(
        spark, {RETENTION_SETTING: 0}
    ):
        publish_releases(spark, str(out), 3)
    assert files.list_names(spark, str(out), "release-") == ["release-000000003"]


@pytest.mark.parametrize(
    "write", [write_table, write_quarantine, partial(write_delimited, header="id")]
)
@pytest.mark.parametrize(
    ("name", "target"),
    [("notes.txt", ""), ("notes.txt", "notes.txt"), (".profile", "")],
)
def test_sink_refuses_to_overwrite_unrelated_files(
    spark, tmp_path, write, name, target
):
    (tmp_path / name).write_text("precious")
    with pytest.raises(FileExistsError, match=name):
        write(spark.range(3), str(tmp_path / target))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["precious"]


def test_upsert_is_idempotent_and_preserves_snapshot_isolation(spark, sums):
    assert sums.read().isEmpty()
    sums.upsert(
        create_literal_table(spark, [(1, 1), (1, 2), (None, 5)], SUMS_SCHEMA), "feed", 0
    )
    initial_df = sums.read()

    for position in (1, 1, 0):
        sums.upsert(
            create_literal_table(spark, [(1, 10), (2, 20), (3, 30)], SUMS_SCHEMA),
            "feed",
            position,
        )
    sums.compact()

    assert_rows_equal(initial_df, [(1, 3), (None, 5)])
    assert_rows_equal(sums.read(), [(1, 13), (2, 20), (3, 30), (None, 5)])
    assert_rows_equal(
        sums.lookup(
            create_literal_table(spark, [(1,), (1,), (3,), (9,)], "key bigint")
        ),
        [(1, 13), (3, 30)],
    )
    assert sums.lookup(create_literal_table(spark, [], "key bigint")).isEmpty()


def test_compaction_merges_small_parts_without_rewriting_large_part(
    spark, sums, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PARTS", 3)
    sums.upsert(spark.range(50_000).selectExpr("id as key", "id as amount"), "base")
    base_release = get_latest_release(spark, sums.folder)

    for position in range(6):
        sums.upsert(
            create_literal_table(spark, [(7, 1)], SUMS_SCHEMA), "feed", position
        )

    parts = get_latest_release(spark, sums.folder).manifest["parts"]
    assert base_release.name in parts and len(parts) <= 3
    assert_rows_equal(sums.read().filter("key in (7, 8)"), [(7, 13), (8, 8)])
    unused_releases = {
        path.rpartition("/")[2] for path in list_unused_releases(spark, sums.folder)
    }
    assert unused_releases == set(files.list_names(spark, sums.folder)) - {
        *parts,
        "_bookmark",
    }


def test_lookup_of_clustered_keys_with_outlier_avoids_full_scan(spark, sums):
    shuffled_df = spark.range(10**6, numPartitions=1).selectExpr(
        "id * 7919 % 1000000 as key", "1L as amount"
    )
    sums.upsert(shuffled_df, "base", unique=True)
    lookup_keys = [3, *range(999_000, 1_000_100, 2), None]

    matched_df = sums.lookup(
        create_literal_table(spark, [(key,) for key in lookup_keys], "key bigint")
    )

    assert count_scanned_rows(matched_df) <= 50_000
    assert_rows_equal(matched_df.select("key"), [(key,) for key in lookup_keys[:501]])


def test_lookup_finds_min_and_max_bigint_keys(spark, sums):
    df = create_literal_table(
        spark, [(-(2**63), 1), (0, 2), (2**63 - 1, 3)], SUMS_SCHEMA
    )
    sums.upsert(df, "base")
    assert_rows_equal(sums.lookup(df.select("key")), df)


def test_retention_deletes_only_releases_from_current_run(spark, sums, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_PARTS", 2)
    sums.upsert(create_literal_table(spark, [(7, 1)], SUMS_SCHEMA), "earlier run")
    monkeypatch.setattr(files, "_published", set())

    with settings(spark, {RETENTION_SETTING: 1}):
        for position in range(8):
            sums.upsert(
                create_literal_table(spark, [(7, 1)], SUMS_SCHEMA), "feed", position
            )

    oldest_release, _ = list_unused_releases(spark, sums.folder)
    assert oldest_release.endswith("release-000000001")
    assert_rows_equal(sums.read(), [(7, 9)])


def test_incremental_load_reads_only_new_and_modified_files_without_rewriting_base(
    spark, tmp_path, out, monkeypatch
):
    catalog = open_catalog_table(spark, str(out))
    row_counts = []
    arrived_at = datetime(2025, 1, 2, 8)

    def spy_apply_deliveries(catalog, base, snapshots):
        row_counts.append((base.count(), snapshots.count()))
        apply_deliveries(catalog, base, snapshots)

    def write_and_apply_snapshot(file_name, product_id, price):
        rows = [(product_id, "new", 1, price, TUESDAY, arrived_at)]
        write_input_parquet(
            tmp_path / "product_snapshots.parquet" / file_name,
            "product_snapshots",
            rows,
        )
        apply_new_files(catalog, str(tmp_path))

    monkeypatch.setattr(current, "apply_deliveries", spy_apply_deliveries)
    write_input_parquet(tmp_path / "products.parquet", "products", [(1, "base", 1, 5)])
    write_and_apply_snapshot("a", 1, 10)
    write_and_apply_snapshot("b", 2, 20)
    write_input_parquet(
        tmp_path / "products.parquet",
        "products",
        [(1, "base", 1, 5), (3, "added", 1, 6)],
    )
    write_and_apply_snapshot("b", 2, 99)
    apply_new_files(catalog, str(tmp_path))

    assert row_counts == [(1, 1), (0, 1), (2, 1)]
    assert_rows_equal(
        catalog.read().select("product_id", "price"), [(1, 10), (2, 99), (3, 6)]
    )
    assert "release-000000001" in get_latest_release(spark, str(out)).manifest["parts"]


def test_apply_deliveries_resumes_from_first_unapplied_delivery(
    spark, tmp_path, monkeypatch
):
    tables = generate_edge_case_tables(seed=3)
    base, snapshots = (
        create_input_df(spark, name, tables[name])
        for name in ("products", "product_snapshots")
    )
    arrival_dates = sorted({row[-1].date() for row in tables["product_snapshots"]})
    interrupted, expected_partial, expected_full = (
        open_catalog_table(spark, str(tmp_path / name)) for name in ("a", "b", "c")
    )
    original_rename = files.rename

    def fail_on_third_delivery(spark, source, target):
        if target.endswith("release-000000004"):
            raise Stop
        original_rename(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(files, "rename", fail_on_third_delivery)
        apply_deliveries(interrupted, base, snapshots)
    apply_deliveries(
        expected_partial,
        base,
        snapshots.filter(snapshots.arrived_at.cast("date") <= arrival_dates[1]),
    )
    assert_rows_equal(interrupted.read(), expected_partial.read())

    apply_deliveries(interrupted, base, snapshots)
    apply_deliveries(expected_full, base, snapshots)
    apply_deliveries(expected_full, base, snapshots)
    assert_rows_equal(interrupted.read(), expected_full.read())
    assert (
        get_latest_release(spark, interrupted.folder).name
        == get_latest_release(spark, expected_full.folder).name
    )


def test_late_rows_insert_new_products_without_overwriting_newer_data(spark, out):
    catalog = open_catalog_table(spark, str(out))
    base = create_input_df(spark, "products", [(1, "base", 1, 900)])
    morning = datetime(2025, 1, 2, 8)
    evening = datetime(2025, 1, 2, 20)
    initial_rows = [(1, "new", None, None, TUESDAY, morning)]
    late_rows = [(1, "old", 1, 5, MONDAY, evening), (2, "old", 1, 5, MONDAY, evening)]

    for rows in (initial_rows, initial_rows + late_rows):
        apply_deliveries(
            catalog, base, create_input_df(spark, "product_snapshots", rows)
        )

    assert_rows_equal(
        catalog.read(),
        [(1, "new", None, None, TUESDAY, True), (2, "old", 1, 5, MONDAY, False)],
    )


def test_smaller_second_delivery_on_same_day_is_applied(spark, out):
    catalog = open_catalog_table(spark, str(out))
    base = create_input_df(spark, "products", [])

    for hour, product_ids in ((8, [1, 2]), (20, [3])):
        rows = [
            (product_id, "new", 1, 5, TUESDAY, datetime(2025, 1, 2, hour))
            for product_id in product_ids
        ]
        apply_deliveries(
            catalog, base, create_input_df(spark, "product_snapshots", rows)
        )

    assert_rows_equal(catalog.read().select("product_id"), [(1,), (2,), (3,)])


def test_reload_overwrites_date_partition_even_with_no_rows(spark, out):
    archive = SnapshotArchive(spark, str(out))
    archive.backfill(
        snapshot_lines(
            spark,
            [("a", MONDAY, ["1,a,1,5", "bad"]), ("b", TUESDAY, ["1,a,1,7", "bad"])],
        )
    )

    archive.load(
        snapshot_lines(spark, [("a", MONDAY, ["9,z,9,9"]), ("c", TUESDAY, [""])]),
        [TUESDAY],
    )

    assert_rows_equal(archive.report(), [(MONDAY, 1, 1, 1, 5), (TUESDAY, 1, 0, 0, 0)])
    assert_rows_equal(archive.read(), [(1, "a", 1, 5, "a", MONDAY)])


def test_interrupted_backfill_resumes_without_data_loss_or_duplicates(
    spark, out, monkeypatch
):
    archive = SnapshotArchive(spark, str(out))
    lines = snapshot_lines(
        spark, [("a", MONDAY, ["1,a,1,5"] * 2), ("b", TUESDAY, ["1,a,1,7", "bad"])]
    )
    archive.load(lines, [MONDAY])
    original_replace_days = archive_module.replace_days

    def fail_on_loads_table(table, path, column, days):
        if path.endswith("loads"):
            raise Stop
        original_replace_days(table, path, column, days)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(archive_module, "replace_days", fail_on_loads_table)
        archive.backfill(lines)

    assert archive.backfill(lines) == [TUESDAY]
    assert archive.backfill(lines) == []
    assert_rows_equal(archive.report(), [(MONDAY, 1, 0, 2, 10), (TUESDAY, 1, 1, 1, 7)])


def test_backfill_treats_date_with_interrupted_reload_as_missing(
    spark, out, monkeypatch
):
    archive = SnapshotArchive(spark, str(out))
    archive.backfill(snapshot_lines(spark, [("a", MONDAY, ["1,a,1,5", "bad"])]))
    corrected_lines = snapshot_lines(spark, [("a", MONDAY, ["1,a,1,5", "2,b,1,7"])])
    original_replace_days = archive_module.replace_days

    def fail_on_history_table(table, path, column, days):
        if path.endswith("history"):
            raise Stop
        original_replace_days(table, path, column, days)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(archive_module, "replace_days", fail_on_history_table)
        archive.load(corrected_lines, [MONDAY])

    assert archive.backfill(corrected_lines) == [MONDAY]
    assert_rows_equal(archive.report(), [(MONDAY, 1, 0, 2, 12)])


def test_invalid_line_rejects_only_its_source_file(spark, out):
    lines = snapshot_lines(
        spark, [("a", MONDAY, ["1,a,1,5", ""]), ("b", MONDAY, ["2,b,1,5", "bad"])]
    )

    report = load_clean_files(parse_lines(lines, PRODUCT_FORMAT), str(out))

    assert_rows_equal(report, [("a", 1, 0, 1, True, 1), ("b", 0, 1, 1, False, 0)])
    assert_rows_equal(
        spark.read.parquet(str(out / "table")).select("product_id", "source_file"),
        [(1, "a")],
    )
    assert_rows_equal(
        spark.read.parquet(str(out / "rejected_files")).select("source_file"), [("b",)]
    )


def test_strict_load_writes_only_quarantine_on_invalid_input(spark, out):
    parsed = parse_lines(
        snapshot_lines(spark, [("a", MONDAY, ["1,a,1,5", "bad"])]), PRODUCT_FORMAT
    )
    with pytest.raises(BadInputError):
        load_valid_lines(parsed, str(out), strict=True)
    assert [path.name for path in out.iterdir()] == ["quarantine"]


def test_find_resent_files_requires_same_date_and_line_sequence(spark):
    file_specs = [
        ("z", MONDAY, "aab"),
        ("y", MONDAY, "aab"),
        ("x", MONDAY, "aba"),
        ("w", TUESDAY, "aab"),
    ]
    assert_rows_equal(
        find_resent_files(snapshot_lines(spark, file_specs)), [(MONDAY, "y", "z", 3)]
    )


def test_export_by_type_removes_stale_partitions(spark, out):
    types = create_input_df(
        spark,
        "product_types",
        [(1, "a"), (1, "b"), (2, None), (3, "unused"), (None, "c")],
    )
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for type_ids in ([1, 2], [2, None, 9]):
            export_by_type(
                create_input_df(
                    spark, "products", [(1, "a", type_id, 5) for type_id in type_ids]
                ),
                types,
                str(out),
            )
    assert {path.name for path in out.glob("output_name=*")} == {
        "output_name=type-2",
        "output_name=unmatched",
    }
