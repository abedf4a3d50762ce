"""Write CSV files with a caller-supplied header line."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_
from posixpath import basename, dirname

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from wareloom import files
from wareloom.functions.text import NULL_TOKEN, join_fields
from wareloom.sources.tables import create_literal_table

_CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Unquoted output also uses Spark's CSV writer, because it writes the header to every file. Lines are preformatted,
# and the separator and quote are set to a character that cannot occur in them, so they are written verbatim.
_VERBATIM_OPTIONS = {"sep": "\r", "quote": "\r", "escape": "\r", "comment": "\r"}
_QUOTING_OPTIONS = {"escape": '"', "emptyValue": ""}


@dataclass(frozen=True)
class WrittenFiles:
    """The output path and number of rows written, excluding headers."""

    path: str
    row_count: int


def write_delimited(
    table: DataFrame,
    path: str,
    header: str,
    *,
    suffix: str = ".csv",
    null_token: str = NULL_TOKEN,
    single_file: bool = False,
    grouped_by: str | None = None,
    quarantine: str | None = None,
) -> WrittenFiles:
    """Write a table as unquoted UTF-8 CSV, overwriting any previous output. An empty table still gets a header.

    By default, each task writes one file to the directory ``path``. ``single_file`` instead writes ``path`` +
    ``suffix`` from a single task, which is only suitable for small outputs. Any previous output in the other layout
    is overwritten with a header-only output.

    ``grouped_by`` names a column used to keep rows with equal values adjacent in each file. It is not written.

    Values containing a comma or line break cannot be written unquoted. Their rows go to a Parquet table at
    ``quarantine``, or fail the write if no quarantine path is set.
    """
    output_df = table.drop(grouped_by) if grouped_by else table
    is_unwritable = _is_unwritable(output_df)
    lines = table.select(
        join_fields(output_df.columns, null_token).alias("line"),
        is_unwritable.alias("unwritable"),
        *([F.col(grouped_by).alias("group")] if grouped_by else []),
    )
    if single_file:
        lines = lines.repartition(1)
    if grouped_by:
        lines = lines.sortWithinPartitions("group")

    metrics = Observation()
    lines = lines.observe(
        metrics, F.count("*").alias("rows"), F.count_if("unwritable").alias("rejected")
    )
    drop_or_fail = (
        F.lit(False)
        if quarantine
        else F.raise_error(F.concat(F.lit("Cannot write unquoted: "), "line"))
    )
    lines = (
        lines.filter(F.when(F.col("unwritable"), drop_or_fail).otherwise(True))
        .select("line")
        .toDF(header)
    )
    output_path = _save(lines, _VERBATIM_OPTIONS, path, suffix, single_file)

    row_count = metrics.get["rows"]
    rejected_count = metrics.get["rejected"]
    if quarantine:
        # If no rows were rejected, clear any previous quarantine without rescanning the input.
        rejected_df = table.filter(is_unwritable if rejected_count else F.lit(False))
        rejected_df.write.parquet(
            files.validate_overwrite_path(table.sparkSession, quarantine),
            mode="overwrite",
        )
    return WrittenFiles(output_path, row_count - rejected_count)


def write_quoted(
    table: DataFrame,
    path: str,
    header: str,
    *,
    suffix: str = ".csv",
    null_token: str = NULL_TOKEN,
    single_file: bool = False,
) -> WrittenFiles:
    """Write files like ``write_delimited``, but with RFC 4180 quoting so that no rows are rejected."""
    metrics = Observation()
    output_df = (table.repartition(1) if single_file else table).observe(
        metrics, F.count("*").alias("rows")
    )
    options = {**_QUOTING_OPTIONS, "nullValue": null_token}
    output_path = _save(
        output_df.toDF(*header.split(",")), options, path, suffix, single_file
    )
    return WrittenFiles(output_path, metrics.get["rows"])


def read_output(
    spark: SparkSession, path: str, schema: StructType, quoted: bool = False
) -> DataFrame:
    """Read back an output that contains no nulls. Nulls are indistinguishable from strings equal to the null token."""
    if quoted:
        return spark.read.csv(
            path, schema, header=True, escape='"', multiLine=True
        ).fillna("")
    fields = F.split("line", ",")
    lines = spark.read.options(**_CSV_OPTIONS, **_VERBATIM_OPTIONS).csv(
        path, "line string"
    )
    return lines.select(
        *(
            fields[index].cast(field.dataType).alias(field.name)
            for index, field in enumerate(schema)
        )
    )


def _is_unwritable(df: DataFrame) -> Column:
    string_columns = [
        F.col(field.name).cast("string")
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    conditions = [
        column.contains(character) for column in string_columns for character in ",\r\n"
    ]
    if len(df.columns) == 1:
        conditions += [column == "" for column in string_columns]
    return reduce(or_, conditions, F.lit(False)).eqNullSafe(True)


def _save(
    df: DataFrame, options: Mapping[str, str], path: str, suffix: str, single_file: bool
) -> str:
    spark = df.sparkSession
    output_path = _save_as(df, options, path, suffix, single_file)
    if _is_previous_output(
        spark, path if single_file else path + suffix, ",".join(df.columns), output_path
    ):
        _save_as(
            create_literal_table(spark, [], df.schema),
            options,
            path,
            suffix,
            not single_file,
        )
    return output_path


def _is_previous_output(
    spark: SparkSession, path: str, header: str, current_output_path: str
) -> bool:
    """Check whether a path contains only previous output from this sink with the same header."""
    if path == current_output_path or not files.exists(spark, path):
        return False
    other_files = [
        name
        for name in files.list_names(spark, path)
        if not name.startswith(("part-", "_", "."))
    ]
    return other_files in ([], [basename(path)]) and spark.read.text(path).first() == (
        header,
    )


def _save_as(
    df: DataFrame, options: Mapping[str, str], path: str, suffix: str, single_file: bool
) -> str:
    spark = df.sparkSession
    writer = df.write.options(**_CSV_OPTIONS, **options)
    if not single_file:
        writer.option("extension", suffix.lstrip(".")).csv(
            files.validate_overwrite_path(spark, path), mode="overwrite"
        )
        return path
    with files.staging_folder(spark, dirname(path) or ".") as staging_dir:
        writer.option("maxRecordsPerFile", 0).csv(f"{staging_dir}/lines")
        (part_file,) = files.list_names(spark, f"{staging_dir}/lines", "part-")
        files.rename(
            spark, f"{staging_dir}/lines/{part_file}", path + suffix, replace=True
        )
    return path + suffix
