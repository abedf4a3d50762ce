"""Audits of delivered files that identify data quality issues to raise with the provider."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.plans.ingest.loads import parse_line_table
from wareloom.sources.delimited import ParsedLines, pick_fields
from wareloom.sources.tables import load_table
from wareloom.workspace import materialize


def profile_bad_values(parsed: ParsedLines) -> DataFrame:
    """Group invalid lines by the failing field and its value pattern (``shape``), which is null for missing values.

    In a pattern, ``9`` stands for a run of digits and ``a`` for a run of words. Millions of invalid lines usually
    reduce to a few patterns, such as ``9.9`` for decimal prices.
    """
    field_names = parsed.line_format.schema.names
    invalid_rows = pick_fields(
        parsed.bad(), {name: position for position, name in enumerate(field_names)}
    )
    invalid_value = F.coalesce(
        *(F.when(F.col("bad_field") == name, F.col(name)) for name in field_names)
    )
    pattern = F.regexp_replace(
        F.regexp_replace(invalid_value, "[0-9]+", "9"), r"\pL[\pL9 ]*", "a"
    )
    return invalid_rows.groupBy("bad_field", pattern.alias("shape")).agg(
        F.count("*").alias("line_count"), F.min(invalid_value).alias("example")
    )


def find_resent_files(lines: DataFrame) -> DataFrame:
    """List files that exactly duplicate an earlier delivery for the same date, along with that ``original_file``.

    Each file's digest is aggregated map-side from two independent 64-bit hashes of each line and its line
    number, which avoids shuffling file contents or comparing files pairwise.
    """
    content_keys = ["snapshot_date", "line_count", "digest"]
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line")) for seed in (1, 2))
    )
    deliveries = materialize(
        lines.groupBy("snapshot_date", "source_file").agg(
            F.count("*").alias("line_count"),
            digest.alias("digest"),
            F.min("arrived_at").alias("arrived_at"),
        )
    )
    earliest_file = F.min(F.struct("arrived_at", "source_file"))["source_file"]
    originals = deliveries.groupBy(*content_keys).agg(
        earliest_file.alias("original_file")
    )
    return (
        deliveries.join(originals, content_keys)
        .filter(F.col("source_file") != F.col("original_file"))
        .select("snapshot_date", "source_file", "original_file", "line_count")
    )


def bad_value_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the invalid lines in the snapshot files by error pattern."""
    return profile_bad_values(parse_line_table(spark, sf_dir, "snapshot_lines"))


def resent_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find snapshot files that were resent under a different name, which would duplicate rows in a union."""
    return find_resent_files(load_table(spark, sf_dir, "snapshot_lines"))
