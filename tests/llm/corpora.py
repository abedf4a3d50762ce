"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.sources.tables import create_literal_table

SYLLABLES = {
    "ka": ["ka", "ri", "mo", "to", "shi", "na", "ku"],
    "ol": ["öl", "är", "sch", "ung", "ein", "ber", "tz"],
    "ru": ["да", "ни", "ко", "стр", "ов", "ый"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\twords ",
    "12 34 !?",
    "no\u00a0break\u2003em  space \u00a0x \n\n y\x1c z ",
    "nul\x00byte, 漢字かな and 🙂🙂 é e\u0301",
    "it's we'll 'd  'll ##  <|endoftext|> <s> <unk> <0x41>",
]
# Names of the operators' intermediate and output columns, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_no id key size lot group tile name draw slot shard source_no score ids kept _block _shift _key a.b `c"
).split()


def generate_text(rng: random.Random, num_words: int, language: str = "ka") -> str:
    """Generate random text from the syllables of a language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns in the ``extra_schema`` DDL string."""
    return create_literal_table(
        spark,
        rows,
        ", ".join(filter(None, ["doc_id bigint, text string", extra_schema])),
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add map columns, which cannot be sorted or hashed, with names that collide with the operators' own."""
    return df.select(
        "*",
        *(
            F.create_map(F.lit(name), F.lit(1)).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        )
    )


def assert_columns_preserved(df: DataFrame, *replaced_cols: str) -> None:
    """Assert that ``replaced_cols`` were overwritten and all other conflicting columns are unchanged."""
    rows = df.collect()
    assert rows and len(set(df.columns)) == len(df.columns)
    assert all(
        (row[name] == {name: 1}) != (name in replaced_cols)
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
    )
