"""Parse comma-separated lines into typed rows.

The format is simpler than CSV, and Spark's CSV reader misparses it: there is no quoting or escaping, fields
are trimmed, extra fields are ignored, and a header may appear anywhere in a file. Each line is classified as

- *skipped* if it is blank or contains the header text,
- *bad* if a field is missing or fails to parse (trailing commas do not add fields),
- *valid* otherwise.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from wareloom.functions.text import is_blank, parse_as, trim
from wareloom.operators.columns import add_columns_without_inlining
from wareloom.sinks.tables import write_quarantine
from wareloom.sources.tables import SCHEMAS
from wareloom.sources.text_files import read_lines

VALID, BAD, SKIPPED = "valid", "bad", "skipped"
BAD_LINE = "bad_line"

_TRAILING_COMMAS = r"(?<!,),++\z"


@dataclass(frozen=True)
class LineFormat:
    """A file format's header text and its fields in order as DDL, such as ``"id bigint, name string"``."""

    header: str
    ddl: str

    @cached_property
    def schema(self) -> StructType:
        """The schema parsed from the DDL string."""
        return StructType.fromDDL(self.ddl)


PRODUCT_FORMAT = LineFormat(
    "ProductId, ProductName, ProductTypeId, Price", SCHEMAS["products"]
)
TYPE_FORMAT = LineFormat("ProductTypeId, ProductType", SCHEMAS["product_types"])


class BadInputError(ValueError):
    """Raised when a job encounters invalid input in strict mode."""


@dataclass(frozen=True)
class ParsedLines:
    """A line table with the parsed fields, a ``status`` and ``bad_field`` (the first invalid field) added."""

    table: DataFrame
    line_format: LineFormat

    def valid(self, *extra_columns: str, strict: bool = False) -> DataFrame:
        """Return the typed fields of the valid lines, followed by ``extra_columns``.

        With ``strict``, any action on the result fails on the first bad line, regardless of the columns it uses.
        """
        columns = [*self.line_format.schema.names, *extra_columns]
        if not strict:
            return self.table.filter(F.col("status") == VALID).select(*columns)
        # Generate rows from the validation expression so Spark cannot prune it or push a filter below it.
        error = F.raise_error(
            F.format_string("Bad %s in %s: %s", "bad_field", "source_file", "line")
        )
        validated = F.when(F.col("status") == VALID, F.array(F.struct(*columns))).when(
            F.col("status") == BAD, error
        )
        return self.table.select(F.inline(validated))

    def bad(self) -> DataFrame:
        """Return the raw bad lines, each with its ``bad_field``."""
        return self.table.filter(F.col("status") == BAD).drop(
            "status", *self.line_format.schema.names
        )

    def tagged(self, *extra_columns: str) -> DataFrame:
        """Return valid and bad lines in one DataFrame so both can be processed in a single scan.

        Valid lines have the same values as in ``valid``. Bad lines populate only ``bad_line``, a struct unique to
        each row, so they are preserved by outer joins and by aggregations that also group by that column.
        """
        is_bad = F.col("status") == BAD
        bad_line = F.struct(
            F.monotonically_increasing_id().alias("place"),
            F.struct(*self.bad().columns).alias("row"),
        )
        values = (
            F.when(~is_bad, F.col(name)).alias(name)
            for name in (*self.line_format.schema.names, *extra_columns)
        )
        return self.table.filter(F.col("status") != SKIPPED).select(
            *values, F.when(is_bad, bad_line).alias(BAD_LINE)
        )

    def quarantine(self, path: str, strict: bool = False) -> None:
        """Write the bad lines to ``path``. In strict mode, raise ``BadInputError`` afterwards if there are any."""
        _quarantine_bad_lines(self.bad(), path, strict)


def quarantine_tagged(
    tagged_df: DataFrame, path: str, strict: bool = False
) -> DataFrame:
    """Write the bad lines in ``tagged_df`` to ``path``, like ``ParsedLines.quarantine``, and return the valid rows."""
    bad_line = F.col(BAD_LINE)
    _quarantine_bad_lines(
        tagged_df.filter(bad_line.isNotNull()).select(f"{BAD_LINE}.row.*"), path, strict
    )
    return tagged_df.filter(bad_line.isNull()).drop(BAD_LINE)


def parse_lines(lines_df: DataFrame, line_format: LineFormat) -> ParsedLines:
    """Classify and parse a batch or streaming line table without dropping rows or shuffling."""
    fields = line_format.schema.fields
    line = F.col("line")
    raw_values = {
        field.name: F.get("_fields", position) for position, field in enumerate(fields)
    }
    values = {
        field.name: parse_as(raw_values[field.name], field.dataType) for field in fields
    }
    string_fields = [
        field.name for field in fields if isinstance(field.dataType, StringType)
    ]

    df = add_columns_without_inlining(
        lines_df,
        {
            "_fields": _split_fields(line, len(fields)),
            "_skipped": _is_skipped(line, line_format.header),
        },
    )
    df = add_columns_without_inlining(
        df, {name: value for name, value in values.items() if name not in string_fields}
    )

    # String fields cannot fail to parse, so they are only trimmed if read downstream.
    failures = [
        F.when(
            (raw_values[name] if name in string_fields else F.col(name)).isNull(), name
        )
        for name in values
    ]
    bad_field = F.coalesce(*failures)
    is_skipped = F.col("_skipped")
    parsed_df = df.select(
        *lines_df.columns,
        *(
            value.alias(name) if name in string_fields else name
            for name, value in values.items()
        ),
        F.when(is_skipped, SKIPPED)
        .when(bad_field.isNull(), VALID)
        .otherwise(BAD)
        .alias("status"),
        F.when(~is_skipped, bad_field).alias("bad_field"),
    )
    return ParsedLines(parsed_df, line_format)


def read_delimited(
    spark: SparkSession,
    paths: Sequence[str],
    line_format: LineFormat,
    strict: bool = True,
) -> DataFrame:
    """Read files into a typed DataFrame. Bad lines raise an error in strict mode and are dropped otherwise."""
    return parse_lines(read_lines(spark, paths), line_format).valid(strict=strict)


def drop_skipped_lines(lines_df: DataFrame, header: str) -> DataFrame:
    """Remove blank lines and every line that contains the header text."""
    return lines_df.filter(~_is_skipped(F.col("line"), header))


def pick_fields(lines_df: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Add the fields at the given zero-based positions as trimmed strings, or null if a line has too few fields."""
    fields = _split_fields(F.col("line"), max(positions.values()) + 1)
    return lines_df.withColumns(
        {name: trim(F.get(fields, position)) for name, position in positions.items()}
    )


def _quarantine_bad_lines(bad_lines_df: DataFrame, path: str, strict: bool) -> None:
    if (count := write_quarantine(bad_lines_df, path)) and strict:
        raise BadInputError(f"{count} bad line(s), listed in {path}")


def _is_skipped(line: Column, header: str) -> Column:
    return is_blank(line) | line.contains(header)


def _split_fields(line: Column, field_count: int) -> Column:
    stripped_line = F.when(
        line.endswith(","), F.regexp_replace(line, _TRAILING_COMMAS, "")
    ).otherwise(line)
    return F.split(stripped_line, ",", field_count + 1)
