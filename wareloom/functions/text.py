"""String expressions. Any character up to U+0020 counts as blank; a non-breaking space does not."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

BLANK_PATTERN = r"[\x00-\x20]"
NON_BLANK_PATTERN = r"[^\x00-\x20]"
NULL_TOKEN = "null"

_MIN_NON_BLANK_CHAR = "!"
_PADDED_INTEGER_PATTERN = rf"\A{BLANK_PATTERN}*+[+-]?[0-9]++{BLANK_PATTERN}*+\z"


def trim(text: Column) -> Column:
    """Remove leading and trailing blank characters. Spark's built-in ``trim`` only removes spaces."""
    # Fast path: trimming spaces is nearly always enough, and checking for that is much cheaper than the regex.
    trimmed = F.trim(text)
    is_fully_trimmed = (trimmed >= _MIN_NON_BLANK_CHAR) & (
        F.substring(trimmed, -1, 1) >= _MIN_NON_BLANK_CHAR
    )
    return F.when(is_fully_trimmed, trimmed).otherwise(
        F.regexp_extract(text, rf"(?s){NON_BLANK_PATTERN}(?:.*{NON_BLANK_PATTERN})?", 0)
    )


def is_blank(text: Column) -> Column:
    """Return whether the text is empty after trimming."""
    return (text < _MIN_NON_BLANK_CHAR) & ~text.rlike(NON_BLANK_PATTERN)


def words(text: Column) -> Column:
    """Tokenize the text into runs of non-blank characters, in order."""
    return F.regexp_extract_all(text, F.lit(f"{NON_BLANK_PATTERN}+"), 0)


def starts_with_ignoring_case(text: Column, prefix: str) -> Column:
    """Return whether the text starts with a literal prefix after lowercasing both."""
    return F.lower(text).startswith(F.lower(F.lit(prefix)))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Trim the text and cast it to ``data_type``, returning null if it is invalid for that type.

    Integers must consist of an optional sign and ASCII digits, and be within the range of the type.
    """
    if isinstance(data_type, StringType):
        return trim(text)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_PADDED_INTEGER_PATTERN), text.try_cast(data_type))
    return trim(text).try_cast(data_type)


def join_fields(col_names: Iterable[str], null_token: str = NULL_TOKEN) -> Column:
    """Concatenate the given columns into a comma-separated line, replacing nulls with ``null_token``."""
    return F.concat_ws(
        ",",
        *(
            F.coalesce(F.col(name).cast("string"), F.lit(null_token))
            for name in col_names
        ),
    )
