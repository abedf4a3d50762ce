"""Exact nearest neighbour search over binary codes using multi-index hashing.

The method is from Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing" (2014).
Codes are split into ``m`` segments, each with a hash table. Step ``s`` probes segment ``s % m`` at radius ``s // m``.
Any code not found by step ``s`` differs from the query in more than ``s`` bits, so a query can stop as soon as its
k-th verified distance is at most ``s``.

Spark partitions the codes into shards and the queries into blocks of bounded size, then merges the per-shard results.
"""

from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wareloom.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
    iter_chunk_bounds,
)
from wareloom.llm.texts import to_ragged_bytes
from wareloom.workspace import materialize

SHARD_BYTES = 16 << 20
BLOCK_QUERIES = 1 << 16
_ID_BYTES = 8
_CANDIDATES_AT_ONCE = 1 << 18
_NEIGHBORS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "query": pa.binary(),
        "id": pa.int64(),
        "distance": pa.int32(),
    }
)


def binary_quantize(vector: Column) -> Column:
    """Quantise a vector to one bit per element, set if the element is positive, and pad to whole bytes.

    Null and NaN elements map to a zero bit. Returns null for a null or empty vector.
    """

    def encode_hex_byte(start: Column) -> Column:
        elements = (F.nanvl(F.get(vector, start + bit), F.lit(0.0)) for bit in range(8))
        byte = sum(
            F.when(element > 0, 128 >> bit).otherwise(0)
            for bit, element in enumerate(elements)
        )
        return F.lpad(F.hex(byte), 2, "0")

    hex_bytes = F.transform(
        F.sequence(F.lit(0), F.size(vector) - 1, F.lit(8)), encode_hex_byte
    )
    return F.when(F.size(vector) > 0, F.unhex(F.array_join(hex_bytes, "")))


def find_nearest_neighbors(
    codes_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    code: str = "code",
    shard_bytes: int = SHARD_BYTES,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``neighbor_id`` and Hamming ``distance`` for each query's top ``k``.

    Both inputs need an integer ``key`` column and a binary ``code`` column. Ties are broken by lowest id, and a query
    that is also in ``codes_df`` matches itself. Only codes of equal length are compared; if there are fewer than
    ``k``, all are returned. Rows with a null id or a null or empty code are dropped from both inputs. Rows are
    deduplicated on id and code, so an id with several codes counts once per code.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Only the k lowest ids per code can appear in a result. Spark applies this limit before the shuffle.
    rank_within_code = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    numbered_df = _select_valid_codes(codes_df, key, code).withColumn(
        "nth", rank_within_code
    )
    index_df = materialize(numbered_df.filter(F.col("nth") <= k).drop("nth"))
    valid_queries_df = materialize(_select_valid_codes(queries_df, key, code))

    (index_bytes,) = index_df.agg(F.sum(F.length("code") + _ID_BYTES)).first()
    min_partitions = isqrt(codes_df.sparkSession.sparkContext.defaultParallelism) + 1
    num_shards = max(min_partitions, ceil((index_bytes or 0) / shard_bytes))
    num_blocks = max(min_partitions, ceil(valid_queries_df.count() / block_queries))

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, k)

    group_keys = ("length", "shard", "block")
    candidates_df = (
        _partition_and_replicate(index_df, "shard", num_shards, "block", num_blocks)
        .groupBy(*group_keys)
        .cogroup(
            _partition_and_replicate(
                valid_queries_df, "block", num_blocks, "shard", num_shards
            ).groupBy(*group_keys)
        )
        .applyInArrow(search, "query_id bigint, query binary, id bigint, distance int")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "query").orderBy("distance", "id")
    )
    ranked_df = candidates_df.select(
        "query_id", rank.alias("rank"), F.col("id").alias("neighbor_id"), "distance"
    )
    return ranked_df.filter(F.col("rank") <= k)


def _select_valid_codes(df: DataFrame, key: str, code: str) -> DataFrame:
    codes_df = df.select(
        F.col(key).cast("bigint").alias("id"), F.col(code).alias("code")
    )
    return codes_df.filter(F.col("id").isNotNull() & (F.length("code") > 0)).distinct()


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition the rows and replicate each one for every partition on the other side of the cogroup."""
    return df.select(
        "*",
        F.length("code").alias("length"),
        F.pmod(F.xxhash64("id", "code"), F.lit(num_partitions))
        .cast("int")
        .alias(partition_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
    )


def _search_shard(shard: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    if not shard.num_rows or not query_block.num_rows:
        return _NEIGHBORS_SCHEMA.empty_table()
    shard = shard.sort_by("id")
    distances, rows = MultiIndex(_to_code_matrix(shard)).search(
        _to_code_matrix(query_block), min(k, shard.num_rows)
    )
    repeated_queries = query_block.take(
        np.repeat(np.arange(query_block.num_rows), rows.shape[1])
    )
    columns = [
        repeated_queries["id"],
        repeated_queries["code"],
        shard["id"].take(rows.ravel()),
        distances.ravel(),
    ]
    return pa.table(columns, schema=_NEIGHBORS_SCHEMA)


def _to_code_matrix(table: pa.Table) -> np.ndarray:
    return to_ragged_bytes(table["code"].combine_chunks())[0].reshape(
        table.num_rows, -1
    )


@dataclass(frozen=True)
class _Segment:
    """Hash table keyed on bits ``[first, end)``, stored as row indices sorted by key and an offset per bucket."""

    first: int
    end: int
    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, start: int, end: int) -> "_Segment":
        buckets = _extract_bit_field(codes, start, end)
        bucket_sizes = np.bincount(buckets, minlength=1 << (end - start))
        return cls(
            start,
            end,
            np.argsort(buckets).astype(np.int32),
            sizes_to_offsets(bucket_sizes),
        )

    def flips(self, radius: int) -> np.ndarray:
        """Return every mask of this segment's width that has ``radius`` bits set."""
        return np.flatnonzero(
            np.bitwise_count(np.arange(len(self.offsets) - 1)) == radius
        )


class MultiIndex:
    """Hash tables over a matrix of code bytes, with the segment width chosen to give about one code per bucket."""

    def __init__(self, codes: np.ndarray):
        bits = 8 * codes.shape[1]
        num_tables = ceil(bits / max(4, len(codes).bit_length() - 1))
        self.words = _to_uint64_words(codes)
        self.segments = [
            _Segment.of(codes, bits * i // num_tables, bits * (i + 1) // num_tables)
            for i in range(num_tables)
        ]

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and row indices of each query's ``k`` nearest codes, sorted by distance, then row."""
        num_codes = len(self.words)
        query_words = _to_uint64_words(queries)
        bits = 8 * queries.shape[1]
        # Encode each neighbour as distance * num_codes + row, which sorts the same way as (distance, row).
        top_k = np.full((len(queries), k), (bits + 1) * num_codes)
        active = np.arange(len(queries))
        for step in range(bits + 1):
            radius, segment_idx = divmod(step, len(self.segments))
            segment = self.segments[segment_idx]
            masks = segment.flips(radius)
            for batch in np.array_split(
                active, max(1, ceil(len(active) * len(masks) / _CANDIDATES_AT_ONCE))
            ):
                buckets = (
                    _extract_bit_field(queries[batch], segment.first, segment.end)[
                        :, None
                    ]
                    ^ masks
                ).ravel()
                self._verify(
                    segment, buckets, np.repeat(batch, len(masks)), query_words, top_k
                )
            active = active[top_k[active, -1] // num_codes > step]
            if not active.size:
                break
        return np.divmod(top_k, num_codes)

    def _verify(
        self,
        segment: _Segment,
        buckets: np.ndarray,
        query_idx: np.ndarray,
        query_words: np.ndarray,
        top_k: np.ndarray,
    ) -> None:
        """Compute the full Hamming distance from each query to the codes in its bucket and update ``top_k``."""
        starts = segment.offsets[buckets]
        sizes = segment.offsets[buckets + 1] - starts
        for start, end in iter_chunk_bounds(
            sizes_to_offsets(sizes), _CANDIDATES_AT_ONCE
        ):
            rows = segment.rows[concat_ranges(starts[start:end], sizes[start:end])]
            query_rows = np.repeat(query_idx[start:end], sizes[start:end])
            distances = np.bitwise_count(
                self.words[rows] ^ query_words[query_rows]
            ).sum(axis=1, dtype=np.int64)
            candidates = distances * len(self.words) + rows
            is_better = candidates < top_k[query_rows, -1]
            if is_better.any():
                _merge_top_k(top_k, query_rows[is_better], candidates[is_better])


def _merge_top_k(
    top_k: np.ndarray, query_idx: np.ndarray, candidates: np.ndarray
) -> None:
    """Merge candidates into the sorted rows of ``top_k``, deduplicating codes found through multiple segments."""
    affected_queries = np.unique(query_idx)
    k = top_k.shape[1]
    stride = top_k[affected_queries, -1].max() + 1
    existing = (affected_queries[:, None] * stride + top_k[affected_queries]).ravel()
    query_idx, candidates = np.divmod(
        np.unique(np.concatenate([existing, query_idx * stride + candidates])), stride
    )
    offsets = find_run_offsets(query_idx)
    ranks = np.arange(len(query_idx)) - np.repeat(offsets[:-1], np.diff(offsets))
    top_k[query_idx[ranks < k], ranks[ranks < k]] = candidates[ranks < k]


def _extract_bit_field(codes: np.ndarray, start: int, end: int) -> np.ndarray:
    values = np.zeros(len(codes), np.int64)
    for byte_idx in range(start // 8, ceil(end / 8)):
        values = values << 8 | codes[:, byte_idx]
    return values >> (-end % 8) & ((1 << (end - start)) - 1)


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)
