"""A date-partitioned archive of snapshot files that supports backfills and per-date reloads."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom import files
from wareloom.functions.numbers import zero_if_null
from wareloom.operators.calendar import collect_distinct_dates
from wareloom.session import run_concurrently
from wareloom.sinks.tables import truncate_date_partitions, replace_days
from wareloom.sources.delimited import PRODUCT_FORMAT, parse_lines
from wareloom.sources.tables import load_table, scan_folders
from wareloom.workspace import new_shared_path

_SCHEMAS = {
    "history": f"{PRODUCT_FORMAT.ddl}, source_file string, snapshot_date date",
    "quarantine": "source_file string, line_no bigint, line string, bad_field string, snapshot_date date",
    "loads": "file_count bigint, snapshot_date date",
}


@dataclass(frozen=True)
class SnapshotArchive:
    """Three Parquet tables in a folder, each partitioned by ``snapshot_date``.

    ``history`` holds the valid rows and ``quarantine`` the invalid lines. ``loads`` acts as a commit log: a date is
    removed from it before a load and written back last, so any date it lists is fully loaded.
    """

    spark: SparkSession
    folder: str

    def read(self, table: str = "history") -> DataFrame:
        """Read one of the three tables. Filtering on ``snapshot_date`` prunes partitions."""
        path = f"{self.folder}/{table}"
        return scan_folders(
            self.spark,
            [path] if files.exists(self.spark, path) else [],
            _SCHEMAS[table],
        )

    def backfill(
        self, lines: DataFrame, days: Collection[date] | None = None
    ) -> list[date]:
        """Load and return the dates missing from the archive. Rerun to resume after an interruption.

        Pass the ``days`` that ``lines`` covers to avoid an extra scan.
        """
        days = collect_distinct_dates(lines, "snapshot_date") if days is None else days
        missing_days = sorted(
            set(days) - set(collect_distinct_dates(self.read("loads"), "snapshot_date"))
        )
        self.load(lines, missing_days)
        return missing_days

    def load(self, lines: DataFrame, days: Collection[date]) -> None:
        """Overwrite the partitions for ``days`` with data from ``lines``, leaving other partitions unchanged."""
        if not days:
            return
        lines = lines.filter(F.col("snapshot_date").isin(list(days)))
        parsed = parse_lines(lines, PRODUCT_FORMAT)
        tables = {
            "history": parsed.valid("source_file", "snapshot_date"),
            "quarantine": parsed.bad(),
            "loads": lines.groupBy("snapshot_date").agg(
                F.count_distinct("source_file").alias("file_count")
            ),
        }

        def overwrite_partitions(name: str) -> None:
            replace_days(tables[name], f"{self.folder}/{name}", "snapshot_date", days)

        truncate_date_partitions(
            tables["loads"], f"{self.folder}/loads", "snapshot_date", days
        )
        run_concurrently(self.spark, overwrite_partitions, ("history", "quarantine"))
        overwrite_partitions("loads")

    def report(self) -> DataFrame:
        """Report the file, invalid line and stored row counts and the total price for each loaded date."""
        quarantine_counts = (
            self.read("quarantine")
            .groupBy("snapshot_date")
            .agg(F.count("*").alias("bad_lines"))
        )
        history_totals = (
            self.read()
            .groupBy("snapshot_date")
            .agg(F.count("*").alias("stored_rows"), F.sum("price").alias("total_price"))
        )
        metrics = (
            zero_if_null(name).alias(name)
            for name in ("bad_lines", "stored_rows", "total_price")
        )
        return (
            self.read("loads")
            .join(quarantine_counts, "snapshot_date", "left")
            .join(history_totals, "snapshot_date", "left")
            .select("snapshot_date", "file_count", *metrics)
        )


def snapshot_archive_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill an archive, reload its latest date to simulate a redelivery, and return the load report."""
    lines = load_table(spark, sf_dir, "snapshot_lines").drop("arrived_at")
    archive = SnapshotArchive(spark, new_shared_path(spark, "snapshot_archive_load"))
    days = archive.backfill(lines)
    archive.load(lines, days[-1:])
    return archive.report()
