"""Link matching records within groups of any size, without materializing all candidate pairs.

Each group is split into blocks of bounded size, and a task processes a *tile* of one or two blocks at a time. It
compares only pairs that it has not already connected, and emits at most one edge per member.

A group that spans several blocks is first hashed into small buckets twice, with different salts, and each bucket is
matched independently. This connects a large group of duplicates in linear time. All blocks of the group are then
compared pairwise, except where both belong to its largest component. No connection is missed, and only members that
remain disconnected require quadratic work, which is distributed across many tasks.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareloom.llm.arrays import sizes_to_offsets, find_run_offsets, iter_chunk_bounds
from wareloom.llm.texts import iter_and_release_memory
from wareloom.operators.components import connected_components, find_component_roots
from wareloom.operators.joins import join_by_size
from wareloom.workspace import materialize

# Takes member payloads and returns a function that filters pairs of row indices down to those that match.
PairMatcherFactory = Callable[
    [pa.Array], Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
]

# A two-block tile compares the first side with the second. A single-block tile compares all members with each other.
_FIRST_SIDE, _BOTH_SIDES, _SECOND_SIDE = -1, 0, 1
_SMALL_GROUP_SIZE = 32


def link_within_groups(
    members_df: DataFrame, test: PairMatcherFactory, block_bytes: int, scratch_dir: str
) -> DataFrame:
    """Return ``(node, parent)`` edges that form the same connected components as all matching pairs in each group.

    ``members_df`` must have the columns ``group``, ``id``, ``bytes`` and ``payload``. It is scanned several times,
    and the result depends on tables materialized in ``scratch_dir``.
    """

    def count_blocks(size_bytes: Column) -> Column:
        return F.ceil(size_bytes / block_bytes).cast("int")

    def assign_block(num_blocks: Column, salt: Column) -> Column:
        return F.pmod(F.xxhash64("group", "id", salt), num_blocks).cast("int")

    sizes_df = members_df.groupBy("group").agg(
        count_blocks(F.sum("bytes")).alias("blocks"), F.count("*").alias("members")
    )
    required_buckets = F.greatest(
        "blocks", F.ceil(F.col("members") / _SMALL_GROUP_SIZE).cast("int")
    )
    large_groups_df = materialize(
        sizes_df.filter(F.col("blocks") > 1).select(
            "group", required_buckets.alias("handfuls")
        ),
        scratch_dir,
    )
    num_buckets = F.coalesce("handfuls", F.lit(1))
    salt = F.col("cut")
    bucketed_df = (
        join_by_size(members_df, large_groups_df, "group", "left")
        .withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.least(num_buckets, F.lit(2))))
        )
        .withColumns(
            {
                "tile": F.xxhash64("group", salt, assign_block(num_buckets, salt)),
                "side": F.lit(_BOTH_SIDES),
            }
        )
    )
    edges_df = _link_tiles(bucketed_df, "id", test, block_bytes)
    if large_groups_df.isEmpty():
        return edges_df

    components_df = connected_components(edges_df, folder=scratch_dir)
    labeled_df = (
        join_by_size(members_df, large_groups_df, "group", "left_semi")
        .join(components_df.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    labeled_df = materialize(labeled_df, scratch_dir)
    block_counts_df = (
        labeled_df.groupBy("group", "component")
        .agg(F.sum("bytes").alias("bytes"))
        .groupBy("group")
        .agg(
            F.max(F.struct("bytes", "component"))["component"].alias("largest"),
            count_blocks(F.max("bytes")).alias("largest_blocks"),
            count_blocks(F.sum("bytes") - F.max("bytes")).alias("other_blocks"),
        )
    )
    block_counts_df = materialize(
        block_counts_df.filter(F.col("other_blocks") > 0), scratch_dir
    )
    is_largest = F.col("component") == F.col("largest")
    other_blocks = F.col("other_blocks")
    largest_blocks = F.col("largest_blocks")
    block_id = F.when(
        is_largest, other_blocks + assign_block(largest_blocks, F.lit(0))
    ).otherwise(assign_block(other_blocks, F.lit(0)))
    block_pairs_df = (
        join_by_size(labeled_df, block_counts_df, "group")
        .withColumn("own", block_id)
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0),
                    other_blocks + F.when(is_largest, 0).otherwise(largest_blocks) - 1,
                )
            ),
        )
        .withColumn(
            "tile",
            F.xxhash64(
                "group", F.least("own", "partner"), F.greatest("own", "partner")
            ),
        )
        .withColumn("side", F.signum(F.col("own") - F.col("partner")).cast("int"))
    )
    return components_df.union(
        _link_tiles(block_pairs_df, "component", test, block_bytes)
    )


def _link_tiles(
    tiled_df: DataFrame, label_col: str, test: PairMatcherFactory, block_bytes: int
) -> DataFrame:
    """Return edges between values of ``label_col``. Members with the same label are already connected."""
    rows_df = tiled_df.select(
        "tile", "side", F.col(label_col).alias("label"), "bytes", "payload"
    )
    sorted_df = rows_df.repartition("tile").sortWithinPartitions(
        "tile", "side", "label"
    )
    return sorted_df.mapInArrow(
        partial(_link_partition, test, block_bytes), "node bigint, parent bigint"
    )


def _link_partition(
    test: PairMatcherFactory, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Process small tiles in chunks of up to ``limit`` bytes. A batch's last tile may continue in the next batch."""
    carryover = []
    for batch in iter_and_release_memory(batches):
        rows = pa.concat_batches([*carryover, batch])
        tile_starts = find_run_offsets(rows["tile"].to_numpy())[:-1]
        for start, end in iter_chunk_bounds(
            sizes_to_offsets(rows["bytes"].to_numpy())[tile_starts], limit
        ):
            yield _link_batch(rows[tile_starts[start] : tile_starts[end]], test)
        carryover = [rows[tile_starts[-1] :]]
    for rows in carryover:
        yield _link_batch(rows, test)


def _link_batch(batch: pa.RecordBatch, test: PairMatcherFactory) -> pa.RecordBatch:
    """Link matching members. Step ``n`` compares each tile's n-th member with its later, unconnected candidates."""
    filter_matches = test(batch["payload"])
    sides = batch["side"].to_numpy()
    tile_offsets = find_run_offsets(batch["tile"].to_numpy())
    tile_starts = np.repeat(tile_offsets[:-1], np.diff(tile_offsets))
    pivot_offsets = sizes_to_offsets(sides != _SECOND_SIDE)
    pivot_counts = np.where(
        sides == _FIRST_SIDE, 0, pivot_offsets[:-1] - pivot_offsets[tile_starts]
    )
    labels, nodes = np.unique(batch["label"].to_numpy(), return_inverse=True)

    roots, candidates = nodes, np.arange(len(batch))
    for step in range(pivot_counts.max()):
        candidates = candidates[pivot_counts[candidates] > step]
        pivots = tile_starts[candidates] + step
        is_disconnected = roots[pivots] != roots[candidates]
        if (
            is_disconnected.any()
            and (
                pairs := np.stack(
                    filter_matches(pivots[is_disconnected], candidates[is_disconnected])
                )
            ).size
        ):
            roots = find_component_roots(len(labels), roots[pairs])[roots]
    nodes, first_indices = np.unique(nodes, return_index=True)
    has_parent = roots[first_indices] != nodes
    return pa.record_batch(
        {"node": labels[has_parent], "parent": labels[roots[first_indices[has_parent]]]}
    )
