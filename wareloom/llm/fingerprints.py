"""Bottom-k sketches of word shingles, as column expressions that run entirely in the JVM.

A sketch is the ascending array of the ``k`` smallest distinct shingle hashes of a text (Broder, "On the Resemblance
and Containment of Documents", 1997). A sketch with fewer hashes holds the complete set, so estimates from such
sketches are exact. Sketches can be compared or merged only if they were built with the same parameters.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wareloom.operators.columns import ColumnNames, as_list

SKETCH_SIZE = 64
SHINGLE_WORDS = 5

_MAX_HASH = (1 << 63) - 1
_HEX_DIGITS = 16


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_size: int = SHINGLE_WORDS
) -> Column:
    """Build a bottom-k sketch from all ``shingle_size``-word shingles of a text, normalizing case and whitespace.

    A text with fewer words forms a single shingle. Null, empty or blank text produces an empty sketch.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            # Indices past the end of a short text return null, which xxhash64 ignores.
            next_words = (
                F.get(words, start + offset) for offset in range(1, shingle_size)
            )
            return F.shiftrightunsigned(F.xxhash64(F.get(words, start), *next_words), 1)

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_size, F.lit(0))
        )
        return F.when(
            F.size(words) > 0, F.transform(starts, hash_shingle_at)
        ).otherwise(_empty_sketch())

    def select_bottom_k(hashes: Column) -> Column:
        # Prefilter to avoid sorting every hash: at least k of them nearly always fall below this threshold.
        threshold = F.lit(2.0 * k * _MAX_HASH) / F.greatest(F.size(hashes), F.lit(1))
        candidates = _evaluate_once(
            threshold,
            lambda limit: _bottom_k(F.filter(hashes, lambda x: x <= limit), k),
        )
        return _evaluate_once(
            candidates,
            lambda arr: F.when(F.size(arr) == k, arr).otherwise(_bottom_k(hashes, k)),
        )

    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")
    return _evaluate_once(_evaluate_once(words, hash_shingles), select_bottom_k)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two sets. A null sketch is treated as empty.

    Merging the sketches of chunks that overlap by ``shingle_size - 1`` words gives the sketch of the full text.
    """
    return _bottom_k(
        F.concat(F.coalesce(left, _empty_sketch()), F.coalesce(right, _empty_sketch())),
        k,
    )


def merge_sketches_by_key(
    df: DataFrame, keys: ColumnNames, sketch_col: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge all sketches for each key, including null keys. Each task emits at most ``k`` hashes per key."""
    key = F.struct(*as_list(keys)).alias("key")
    hashes_df = df.select(key, F.explode_outer(sketch_col).alias("hash")).distinct()
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k_df = hashes_df.withColumn("rank", rank).filter(F.col("rank") <= k)
    merged_df = bottom_k_df.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("hashes")
    )
    return merged_df.select("key.*", F.col("hashes").alias(sketch_col))


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two sets. Returns 1 for two empty sketches and null if either is null."""
    return _overlap_fraction(F.array_union(left, right), left, right, k)


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``. Returns 1 for an empty query.

    Returns null if either sketch is null, or if the query set is so much smaller that none of its hashes fall in
    the range covered by the reference sketch.
    """
    return _overlap_fraction(query, query, reference, k)


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased cardinality estimate with a relative standard error of ``1 / sqrt(k - 2)``."""
    estimate = F.try_divide(F.lit((k - 1.0) * _MAX_HASH), F.get(hashes, k - 1))
    return F.coalesce(estimate, F.array_size(hashes).cast("double"))


def to_hex(hashes: Column) -> Column:
    """Serialize a sketch to a hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda x: F.lpad(F.hex(x), _HEX_DIGITS, "0")), ""
        )
    )


def from_hex(fingerprint: Column) -> Column:
    """Deserialize a sketch from a string produced by ``to_hex``."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(hex_hashes, lambda x: F.conv(x, 16, 10).cast("bigint"))


def _overlap_fraction(sample: Column, left: Column, right: Column, k: int) -> Column:
    """Return the fraction of ``sample`` present in both sets, counting only hashes in the range both sketches cover."""
    upper_bound = F.least(F.get(left, k - 1), F.get(right, k - 1), F.lit(_MAX_HASH))
    sample_size = _evaluate_once(
        upper_bound, lambda limit: F.array_size(F.filter(sample, lambda x: x <= limit))
    )
    overlap = F.array_size(F.array_intersect(left, right))
    return F.when((F.array_size(sample) == 0) & right.isNotNull(), 1.0).otherwise(
        F.try_divide(overlap, sample_size)
    )


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``. Inside a lambda, Spark would evaluate it per element."""
    return F.transform(F.array(value), func)[0]


def _empty_sketch() -> Column:
    return F.array().cast("array<bigint>")
