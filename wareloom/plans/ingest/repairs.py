"""Reprocess quarantined snapshot lines using caller-supplied repair rules."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom import files
from wareloom.sinks.releases import Release, get_latest_release, publish
from wareloom.sources.delimited import BAD, PRODUCT_FORMAT, SKIPPED, VALID, parse_lines
from wareloom.sources.tables import load_table, scan_folders
from wareloom.workspace import new_shared_path

Repair = Callable[[Column], Column]

_LINE_KEY_COLUMNS = ["source_file", "line_no", "snapshot_date"]
_LINE_KEY_SCHEMA = "source_file string, line_no bigint, snapshot_date date"


def plain_spaces(line: Column) -> Column:
    """Replace non-breaking spaces with regular spaces."""
    return F.translate(line, "\u00a0", " ")


def semicolons_to_commas(line: Column) -> Column:
    """Replace semicolons with commas if the line contains no commas."""
    return F.when(line.contains(","), line).otherwise(F.translate(line, ";", ","))


def drop_quoted_commas(line: Column) -> Column:
    """Remove commas inside double quotes, pairing the quotes from left to right."""

    def strip_commas_if_quoted(segment: Column, index: Column) -> Column:
        return F.when(
            (index % 2 == 1) & segment.endswith('"'), F.translate(segment, ",", "")
        ).otherwise(segment)

    segments = F.regexp_extract_all(line, F.lit('[^"]*+"?'), 0)
    return F.array_join(F.transform(segments, strip_commas_if_quoted), "")


DEFAULT_REPAIRS = (plain_spaces, semicolons_to_commas, drop_quoted_commas)


@dataclass(frozen=True)
class RepairableLoad:
    """A typed table of snapshot lines and its quarantine.

    Each release stores the newly added rows and the full remaining quarantine. Lines therefore move from the
    quarantine to the table atomically, and a replay neither reads nor rewrites the table.
    """

    spark: SparkSession
    folder: str

    def load(self, lines: DataFrame) -> None:
        """Overwrite the table and the quarantine from raw lines with line numbers and snapshot dates."""
        self._publish(lines, (), get_latest_release(self.spark, self.folder), kept=[])

    def replay(self, repairs: Iterable[Repair] = DEFAULT_REPAIRS) -> None:
        """Apply the repairs to the quarantined lines in order, and move lines that become valid to the table.

        Lines that are still invalid keep their original text. Lines that become blank or a header are dropped.
        """
        current = self._current()
        self._publish(
            self._quarantine(current), repairs, current, current.manifest["parts"]
        )

    def table(self, recovered_only: bool = False) -> DataFrame:
        """Return the loaded products with their source file and line number, optionally only the recovered ones."""
        parts = self._current().manifest["parts"]
        return self._scan(
            parts[1:] if recovered_only else parts, VALID, PRODUCT_FORMAT.ddl
        )

    def quarantine(self) -> DataFrame:
        """Return the currently quarantined lines."""
        return self._quarantine(self._current())

    def _publish(
        self,
        lines: DataFrame,
        repairs: Iterable[Repair],
        previous: Release | None,
        kept: list[str],
    ) -> None:
        repaired = reduce(lambda line, repair: repair(line), repairs, F.col("line"))
        repaired_lines = lines.select(
            *_LINE_KEY_COLUMNS, F.col("line").alias("original"), repaired.alias("line")
        )
        parsed = parse_lines(repaired_lines, PRODUCT_FORMAT)
        quarantined_line = F.when(F.col("status") == BAD, F.col("original")).alias(
            "line"
        )
        rows = parsed.table.select(
            *_LINE_KEY_COLUMNS, *PRODUCT_FORMAT.schema.names, quarantined_line, "status"
        )
        with publish(self.spark, self.folder, previous) as draft:
            rows.filter(F.col("status") != SKIPPED).write.parquet(
                f"{draft.path}/rows", partitionBy="status"
            )
            draft.manifest["parts"] = [*kept, draft.name]

    def _current(self) -> Release:
        if (current := get_latest_release(self.spark, self.folder)) is None:
            raise FileNotFoundError(f"Nothing has been loaded into {self.folder}")
        return current

    def _quarantine(self, release: Release) -> DataFrame:
        return self._scan([release.name], BAD, "line string")

    def _scan(self, parts: Sequence[str], status: str, ddl: str) -> DataFrame:
        partition_paths = (
            f"{self.folder}/{name}/rows/status={status}" for name in parts
        )
        existing_paths = [
            path for path in partition_paths if files.exists(self.spark, path)
        ]
        return scan_folders(self.spark, existing_paths, f"{_LINE_KEY_SCHEMA}, {ddl}")


def quarantine_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the snapshot lines, replay the quarantine with the default repairs, and report each bad line's outcome."""
    snapshot_load = RepairableLoad(spark, new_shared_path(spark, "quarantine_replay"))
    snapshot_load.load(load_table(spark, sf_dir, "snapshot_lines"))
    quarantined_keys = snapshot_load.quarantine().select(*_LINE_KEY_COLUMNS)
    snapshot_load.replay()
    is_loaded = F.col("product_id").isNotNull()
    is_quarantined = F.col("line").isNotNull()
    outcome = (
        F.when(is_loaded, "recovered").when(is_quarantined, BAD).otherwise(SKIPPED)
    )
    return (
        quarantined_keys.join(
            snapshot_load.table(recovered_only=True), _LINE_KEY_COLUMNS, "left"
        )
        .join(snapshot_load.quarantine(), _LINE_KEY_COLUMNS, "left")
        .select(
            *_LINE_KEY_COLUMNS, outcome.alias("outcome"), *PRODUCT_FORMAT.schema.names
        )
    )
