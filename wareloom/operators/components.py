"""Connected components of a graph with integer node IDs.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014). It never increases the edge count and shortens paths geometrically.
Before each iteration, every task also contracts its partition's edges locally, which eliminates most iterations.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareloom.operators.skew import salted_join
from wareloom.workspace import materialize, scratch_folder

CHUNK_EDGES = 1 << 19

_EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(
    pairs_df: DataFrame, chunk_edges: int = CHUNK_EDGES, folder: str | None = None
) -> DataFrame:
    """Map each ``node`` to its ``component``, the minimum node ID in its connected component.

    ``pairs_df`` has two ID columns. Component roots are omitted from the output. A task contracts at most
    ``chunk_edges`` edges at a time. The result is materialized in ``folder``, which defaults to the shared folder.
    """
    src, dst = pairs_df.columns
    edges_df = pairs_df.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).cast("bigint").alias("node"),
        F.least(src, dst).cast("bigint").alias("parent"),
    )
    contract = partial(_contract_chunks, chunk_edges)
    with scratch_folder(pairs_df.sparkSession) as scratch_dir:
        while True:
            edges_df = materialize(edges_df.distinct(), scratch_dir)
            # Use as few chunks as possible, since fuller chunks contract more of the graph.
            num_chunks = max(1, ceil(edges_df.count() / chunk_edges))
            edges_df = edges_df.coalesce(num_chunks).mapInArrow(contract, _EDGE_SCHEMA)
            if num_chunks == 1 or _is_star_forest(
                edges_df := materialize(edges_df, scratch_dir)
            ):
                return materialize(edges_df.toDF("node", "component"), folder)
            edges_df = _small_star(materialize(_large_star(edges_df), scratch_dir))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every child node has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "id")
    )
    nodes_df = endpoints_df.groupBy("id").agg(
        ((F.max("is_child") == 1) & (F.count("*") > 1)).alias("tangled")
    )
    return nodes_df.filter("tangled").isEmpty()


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Attach each node to its parent's minimum parent."""
    grandparents_df = _get_min_parents(edges_df).withColumnRenamed("node", "parent")
    return salted_join(edges_df, grandparents_df, "parent", "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Attach each node and its other parents to the node's minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return salted_join(edges_df, _get_min_parents(edges_df), "node").select(
        child.alias("node"), F.col("least").alias("parent")
    )


def _contract_chunks(
    chunk_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of edges into stars rooted at the minimum ID of each local component."""
    for edges in _iter_chunks(batches, chunk_edges):
        ids, endpoints = np.unique(
            np.concatenate([edges["node"], edges["parent"]]), return_inverse=True
        )
        roots = find_component_roots(len(ids), endpoints.reshape(2, -1))
        is_child = ids[roots] != ids
        yield pa.record_batch({"node": ids[is_child], "parent": ids[roots[is_child]]})


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        remainder_start = table.num_rows - table.num_rows % chunk_size
        yield from (
            table.slice(offset, chunk_size)
            for offset in range(0, remainder_start, chunk_size)
        )
        buffer = table.slice(remainder_start).to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def find_component_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the minimum node index in each node's component. ``edges`` has shape ``(2, num_edges)``."""
    roots = np.arange(num_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    return roots
