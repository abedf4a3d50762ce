"""Catalog job inputs, each validated once regardless of how many jobs read it."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.sources.delimited import (
    PRODUCT_FORMAT,
    TYPE_FORMAT,
    ParsedLines,
    parse_lines,
    quarantine_tagged,
)
from wareloom.sources.tables import table_path
from wareloom.sources.text_files import (
    read_lines,
    read_named_snapshot_lines,
    read_snapshot_lines,
    list_snapshot_dates,
)
from wareloom.workspace import materialize

PRODUCTS = "products"
TYPES = "types"
SNAPSHOTS = "snapshots"
NEWEST_SNAPSHOT = "newest_snapshot"


@dataclass(frozen=True)
class InputPaths:
    """Input locations: text files, directories, glob patterns, or Parquet tables of raw lines."""

    products: Sequence[str] = ()
    types: Sequence[str] = ()
    snapshots: Sequence[str] = ()

    @classmethod
    def in_folder(cls, folder: str) -> "InputPaths":
        """Build the paths to the three raw line tables in a source directory."""
        table_names = ("product_lines", "product_type_lines", "snapshot_lines")
        return cls(*([table_path(folder, table_name)] for table_name in table_names))

    def of(self, name: str) -> list[str]:
        """Return the paths configured for the named input."""
        field_name = SNAPSHOTS if name == NEWEST_SNAPSHOT else name
        if not (paths := getattr(self, field_name)):
            raise ValueError(f"No paths were given for the {field_name}")
        return list(paths)


@dataclass(frozen=True)
class Input:
    """A lazily parsed input and the quarantine path for its malformed lines."""

    parsed: ParsedLines
    extra_columns: tuple[str, ...]
    quarantine: str
    strict: bool

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        paths: InputPaths,
        name: str,
        output_dir: str,
        strict: bool = False,
    ) -> "Input":
        """Open the named input. With ``strict``, malformed lines fail the read after they are quarantined."""
        files = paths.of(name)
        if name == SNAPSHOTS:
            lines = read_named_snapshot_lines(spark, files)
        elif name == NEWEST_SNAPSHOT:
            # Filter on a literal date so that the scan can prune the other snapshots.
            latest_date = max(list_snapshot_dates(spark, files), default=None)
            lines = read_snapshot_lines(spark, files).filter(
                F.col("snapshot_date") == F.lit(latest_date)
            )
        else:
            lines = read_lines(spark, files)
        parsed = parse_lines(lines, TYPE_FORMAT if name == TYPES else PRODUCT_FORMAT)
        extra_columns = ("file_name", "snapshot_date") if name == SNAPSHOTS else ()
        return cls(parsed, extra_columns, f"{output_dir}/quarantine/{name}", strict)

    def unstored(self) -> DataFrame:
        """Quarantine malformed lines and return the valid rows unmaterialized, so every action reparses them."""
        self.parsed.quarantine(self.quarantine, self.strict)
        return self.parsed.valid(*self.extra_columns)

    def stored(
        self, work_dir: str, condense: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Parse once, materializing only the malformed lines and the tagged valid rows after applying ``condense``."""
        tagged_df = materialize(
            condense(self.parsed.tagged(*self.extra_columns)), work_dir
        )
        return quarantine_tagged(tagged_df, self.quarantine, self.strict)
