"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

1. Compute a MinHash signature for each text in one pass, and deduplicate texts with identical shingle sets.
2. Treat signatures that share an LSH band as candidates. Compare their hashes in batches, and prune a pair as
   soon as the posterior probability that it meets the threshold is negligible.
3. Cluster the documents connected by the remaining pairs. Colocate the texts of each cluster and verify its
   candidate pairs against their full shingle sets.
4. Compute the connected components of the verified pairs to get the duplicate groups.

Bucket and cluster sizes are not capped; ``group_linking`` distributes large ones across many tasks.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareloom.llm.group_linking import link_within_groups
from wareloom.llm.minhash import (
    BayesianPruner,
    ExactVerifier,
    ShingleSets,
    SimilarityConfig,
)
from wareloom.llm.rows import content_hash, pack_rows, unpack_rows
from wareloom.llm.texts import (
    MIB,
    to_binary_array,
    to_ragged_bytes,
    map_texts,
    sanitize_text,
)
from wareloom.operators.components import connected_components
from wareloom.operators.hot_keys import split_hot_keys
from wareloom.operators.joins import join_by_size
from wareloom.workspace import materialize, scratch_folder

BLOCK_BYTES = 2 * MIB
_SLICE_BYTES = 4 * MIB
# Per-row overhead in a task, excluding the payload.
_ROW_BYTES = 256


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the integer ``key``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    The component id is the minimum id in the connected component, and the document with that id is kept. Null,
    empty or blank texts have no shingles and never match. Rows that share an id are treated as one document with
    multiple texts. Rows with a null id never match, have a null component id and are kept.
    """
    texts = documents.select(
        F.col(key).cast("bigint").alias("id"), sanitize_text(text).alias("text")
    )
    least_matches = similarity.least_matches()
    with scratch_folder(documents.sparkSession) as scratch_dir:
        sketches = materialize(_compute_sketches(texts, similarity), scratch_dir)
        valid_sketches = sketches.filter(F.col("id").isNotNull() & (F.col("size") > 0))
        exact_duplicates = materialize(
            _find_exact_duplicates(valid_sketches, scratch_dir), scratch_dir
        )
        deduplicated = valid_sketches.join(
            exact_duplicates, ["id", "digest"], "left_anti"
        ).dropDuplicates(["id", "digest"])

        candidates = _find_lsh_candidates(
            materialize(deduplicated, scratch_dir), similarity, scratch_dir
        )
        candidate_pairs = link_within_groups(
            candidates,
            partial(_build_pruner, similarity, least_matches),
            block_bytes,
            scratch_dir,
        )
        clustered_texts = _materialize_clustered_texts(
            texts,
            connected_components(candidate_pairs, folder=scratch_dir),
            scratch_dir,
        )
        verified_pairs = link_within_groups(
            clustered_texts,
            partial(_verify, similarity, least_matches),
            block_bytes,
            scratch_dir,
        )

        components = connected_components(
            verified_pairs.union(exact_duplicates.select("id", "original")),
            folder=scratch_dir,
        )
        groups = sketches.join(
            components.withColumnRenamed("node", "id"), "id", "left"
        ).select(
            F.col("id").alias(key),
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "id").alias("component_id"),
            F.col("component").isNull().alias("kept"),
        )
        return materialize(groups)


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, deduplicated by id and text."""
    groups = find_near_duplicate_groups(documents, similarity, key, text)
    # Most ids are kept and occur once. Joining on only the rest avoids shuffling the texts when that set is small.
    duplicate_ids = materialize(
        groups.dropna(subset=key)
        .groupBy(F.col(key).alias("id"), "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
        .drop("count")
    )
    packed_df = pack_rows(documents, id=F.col(key).cast("bigint"))
    unique_df = unpack_rows(
        join_by_size(packed_df, duplicate_ids.select("id"), "id", "left_anti")
    )
    repeated_ids = duplicate_ids.filter("kept").select("id")
    if repeated_ids.isEmpty():
        return unique_df
    repeated_groups = join_by_size(packed_df, repeated_ids, "id", "left_semi").groupBy(
        "id", F.col("row")[text]
    )
    return unique_df.union(
        unpack_rows(repeated_groups.agg(F.min_by("row", content_hash()).alias("row")))
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingles = ShingleSets.hashed(batch, similarity.shingle_words)
        offsets = np.arange(len(batch) + 1) * similarity.hashes
        signatures = to_binary_array(
            shingles.signatures(similarity.hashes).ravel(), offsets
        )
        return pa.StructArray.from_arrays(
            [shingles.sizes, shingles.digests(), signatures],
            ["size", "digest", "signature"],
        )

    sketch = map_texts(
        "text",
        sketch_batch,
        "size bigint, digest binary, signature binary",
        _SLICE_BYTES,
    )
    return texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")


def _find_exact_duplicates(sketches: DataFrame, scratch_dir: str) -> DataFrame:
    """Return documents with the same shingle set as a lower-id document, with the minimum id as ``original``."""
    duplicate_digests = (
        sketches.groupBy("digest")
        .agg(F.min("id").alias("original"), F.max("id").alias("last"))
        .filter(F.col("original") != F.col("last"))
        .drop("last")
    )
    members = join_by_size(
        sketches.select("id", "digest"),
        materialize(duplicate_digests, scratch_dir),
        "digest",
    )
    return members.filter(F.col("id") != F.col("original"))


def _find_lsh_candidates(
    sketches: DataFrame, similarity: SimilarityConfig, scratch_dir: str
) -> DataFrame:
    """Return the members of non-singleton LSH buckets, joining signatures to those rows only."""
    band = F.col("band")
    band_width = similarity.band_hashes
    bands = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    ).select(
        "id",
        F.xxhash64(
            band, F.substring("signature", band * band_width + 1, band_width)
        ).alias("group"),
    )
    non_hot_df, hot_df = split_hot_keys(bands, "group")
    bucket_size = F.count("*").over(Window.partitionBy("group"))
    collisions = (
        non_hot_df.withColumn("members", bucket_size)
        .filter(F.col("members") > 1)
        .drop("members")
    )
    if hot_df is not None:
        collisions = collisions.unionByName(hot_df)
    buckets = collisions.groupBy("id").agg(F.collect_set("group").alias("groups"))
    candidates = materialize(
        sketches.select("id", "size", "signature").join(buckets, "id"), scratch_dir
    )
    return candidates.select(
        F.explode("groups").alias("group"),
        "id",
        F.lit(similarity.hashes + _ROW_BYTES).alias("bytes"),
        F.struct("size", "signature").alias("payload"),
    )


def _materialize_clustered_texts(
    texts: DataFrame, clusters: DataFrame, scratch_dir: str
) -> DataFrame:
    roots = clusters.select(F.col("component").alias("node"), "component").distinct()
    members = materialize(clusters.union(roots).toDF("id", "group"), scratch_dir)
    clustered_texts = join_by_size(texts, members, "id").select(
        "group",
        "id",
        (F.octet_length("text") + _ROW_BYTES).alias("bytes"),
        F.col("text").alias("payload"),
    )
    return materialize(clustered_texts, scratch_dir)


def _build_pruner(
    similarity: SimilarityConfig, least_matches: list[int], sketches: pa.StructArray
) -> Callable:
    signatures = to_ragged_bytes(sketches.field("signature"))[0].reshape(
        len(sketches), -1
    )
    return BayesianPruner(
        signatures, sketches.field("size").to_numpy(), similarity.ratio, least_matches
    )


def _verify(
    similarity: SimilarityConfig, least_matches: list[int], texts: pa.Array
) -> Callable:
    """Build a pair verifier for a cluster. It reruns pruning, which is cheaper than shuffling the candidate pairs."""
    shingles = ShingleSets.hashed(texts, similarity.shingle_words)
    pruner = BayesianPruner(
        shingles.signatures(similarity.hashes),
        shingles.sizes,
        similarity.ratio,
        least_matches,
    )
    verifier = ExactVerifier(
        ShingleSets.numbered(texts, similarity.shingle_words), similarity.ratio
    )

    def verify_pairs(
        left_indices: np.ndarray, right_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return verifier(*pruner(left_indices, right_indices))

    return verify_pairs
