"""Read text files as line tables: one row per line, with ``source_file``, ``line`` and, if known, ``line_no``.

A path ending in ``.parquet`` is treated as an existing line table, as stored in a landing zone.

A snapshot's date is parsed from the eight digits in its file name, as in ``products-20241230.csv``, unless the
path has an explicit date prefix, as in ``2024-12-30=path``.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.functions.times import to_utc_timestamp_ntz
from wareloom.operators.bags import union_all
from wareloom.operators.calendar import collect_distinct_dates
from wareloom.operators.numbering import add_row_numbers_by_block
from wareloom.sources.tables import MAX_FILES_PER_BATCH, SCHEMAS

_DATED_PATH = re.compile(r"(?:(\d{4}-\d{2}-\d{2})=)?(.+)")
# Match the first run of exactly eight digits. Spark reports paths as URLs, so skip escapes such as %20.
_DATE_IN_FILE_NAME = r"\A(?:[^%0-9]++|%..|[0-9]{1,7}+(?![0-9])|[0-9]{9,}+)*+([0-9]{8})"


def read_lines(
    spark: SparkSession, paths: Sequence[str], numbered: bool = False
) -> DataFrame:
    """Read files, folders or glob patterns line by line.

    Spark reads large files in independent splits, so ``numbered`` requires materializing the lines of text
    files once.
    """
    if _are_line_tables(paths):
        return spark.read.schema(SCHEMAS["product_lines"]).parquet(*paths)
    lines_df = spark.read.text(list(paths)).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )
    return (
        add_row_numbers_by_block(lines_df, "source_file", "block", "line_no")
        if numbered
        else lines_df.drop("block")
    )


def read_snapshot_lines(
    spark: SparkSession, paths: Sequence[str], numbered: bool = False
) -> DataFrame:
    """Read snapshot files line by line, adding ``snapshot_date``. Filtering on the date prunes whole files."""
    return _read_with_dates(
        spark, paths, lambda path_group: read_lines(spark, path_group, numbered)
    )


def read_named_snapshot_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read snapshot files, adding the base name as ``file_name``. For text files, ``source_file`` is the full URL."""
    snapshot_dfs = (
        read_snapshot_lines(
            spark, [f"{day}={path}" if day else path for path in path_group]
        ).withColumn(
            "file_name",
            (
                F.col("source_file")
                if _are_line_tables(path_group)
                else _extract_file_name(F.col("source_file"))
            ),
        )
        for day, path_group in _group_paths_by_date(paths).items()
    )
    return union_all(snapshot_dfs, fill_missing=True)


def list_snapshot_dates(spark: SparkSession, paths: Sequence[str]) -> list[date]:
    """Return the snapshot dates in ascending order, without reading the contents of text files."""

    def list_source_files(path_group: list[str]) -> DataFrame:
        return (
            spark.read.format("binaryFile")
            .load(path_group)
            .select(F.col("_metadata.file_path").alias("source_file"))
        )

    return collect_distinct_dates(
        _read_with_dates(spark, paths, list_source_files), "snapshot_date"
    )


def stream_snapshot_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from text files arriving in a folder. Use ``add_line_numbers`` to number each micro-batch.

    Files must appear atomically, e.g. via a rename. ``snapshot_date`` is null if the file name has no date.
    """
    path = F.col("_metadata.file_path")
    modified_at = F.col("_metadata.file_modification_time")
    return (
        spark.readStream.option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
        .text(folder)
        .select(
            _extract_file_name(path).alias("source_file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").alias("line"),
            _parse_file_name_date(path).alias("snapshot_date"),
            to_utc_timestamp_ntz(modified_at).alias("arrived_at"),
        )
    )


def add_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``line_no`` to a micro-batch of lines, unless it comes from a line table that already has the column."""
    return (
        df
        if "line_no" in df.columns
        else add_row_numbers_by_block(df, "source_file", "block", "line_no")
    )


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a metadata-only fingerprint that changes when a file is added, removed, rewritten or given a new date."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = union_all(
        reader.load(path_group).withColumn("day", F.lit(day))
        for day, path_group in _group_paths_by_date(paths).items()
    )
    file_hash = F.xxhash64("path", "length", "modificationTime", "day")
    count, digest = files_df.agg(F.count("*"), F.bit_xor(file_hash)).first()
    return f"{count} files, digest {digest}"


def _read_with_dates(
    spark: SparkSession, paths: Sequence[str], read: Callable[[list[str]], DataFrame]
) -> DataFrame:
    def read_date_group(day: str, path_group: list[str]) -> DataFrame:
        if not day and _are_line_tables(path_group):
            return (
                spark.read.schema(SCHEMAS["snapshot_lines"])
                .parquet(*path_group)
                .drop("arrived_at")
            )
        missing_date_error = F.raise_error(
            F.concat(F.lit("No snapshot date in the file name: "), "source_file")
        )
        file_name_date = F.coalesce(
            _parse_file_name_date(F.col("source_file")), missing_date_error
        )
        snapshot_date = F.lit(date.fromisoformat(day)) if day else file_name_date
        return read(path_group).withColumn("snapshot_date", snapshot_date)

    return union_all(
        [
            read_date_group(day, path_group)
            for day, path_group in _group_paths_by_date(paths).items()
        ],
        fill_missing=True,
    )


def _group_paths_by_date(paths: Sequence[str]) -> dict[str, list[str]]:
    """Group paths by date prefix, using an empty string for paths without one."""
    paths_by_date = defaultdict(list)
    for dated_path in paths:
        day, path = _DATED_PATH.fullmatch(dated_path).groups(default="")
        paths_by_date[day].append(path)
    return paths_by_date


def _are_line_tables(paths: Sequence[str]) -> bool:
    parquet_flags = {path.rstrip("/").endswith(".parquet") for path in paths}
    if len(parquet_flags) != 1:
        raise ValueError(
            f"Expected either text files or line tables, got {list(paths)}"
        )
    return parquet_flags.pop()


def _parse_file_name_date(path: Column) -> Column:
    digits = F.regexp_extract(F.substring_index(path, "/", -1), _DATE_IN_FILE_NAME, 1)
    # This runs for every line, and casting is much faster than parsing with a date format.
    iso_date = F.overlay(F.overlay(digits, F.lit("-"), 7, 0), F.lit("-"), 5, 0)
    return iso_date.try_cast("date")


def _extract_file_name(path: Column) -> Column:
    name = F.substring_index(path, "/", -1)
    # Escape "+" first: it is literal in a path, but url_decode would turn it into a space.
    return F.when(
        name.contains("%"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    ).otherwise(name)
