"""Deterministic global shuffle into shards balanced by row count.

Rows are numbered, and the row numbers are permuted by a Feistel network with cycle walking (Black and Rogaway,
"Ciphers with Arbitrary Finite Domains", 2002). No lookup table is needed: the row count, shard count and seed
determine the mapping between rows and slots in both directions.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareloom.llm.arrays import mix64
from wareloom.llm.rows import add_row_numbers, pack_rows, unpack_rows

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class ShardLayout:
    """A permutation of the row numbers 0 to ``rows`` - 1, assigned to shards round-robin."""

    rows: int
    shards: int
    seed: int = 0

    def locate(self, row_numbers: ArrayLike) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot for each row number."""
        slots, shards = np.divmod(self._walk(row_numbers, self._forward), self.shards)
        return shards, slots

    def row_numbers(self, shards: ArrayLike, slots: ArrayLike) -> np.ndarray:
        """Return the row number for each (shard, slot) pair."""
        return self._walk(np.asarray(slots) * self.shards + shards, self._backward)

    def _walk(
        self, indices: ArrayLike, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Cycle-walk each index until it is back in range. The Feistel domain is at most four times the row count."""
        indices = np.array(indices, np.int64, ndmin=1).astype(np.uint64)
        if (indices >= self.rows).any():
            raise IndexError(f"The layout has only {self.rows} rows")
        pending = np.arange(len(indices))
        while pending.size:
            indices[pending] = permute(indices[pending])
            pending = pending[indices[pending] >= self.rows]
        return indices.astype(np.int64)

    def _forward(self, indices: np.ndarray) -> np.ndarray:
        left, right = np.divmod(indices, self._half_size)
        for round_key in self._keys:
            left, right = right, left ^ mix64(right ^ round_key) % self._half_size
        return left * self._half_size + right

    def _backward(self, indices: np.ndarray) -> np.ndarray:
        left, right = np.divmod(indices, self._half_size)
        for round_key in self._keys[::-1]:
            left, right = right ^ mix64(left ^ round_key) % self._half_size, left
        return left * self._half_size + right

    @property
    def _half_size(self) -> np.uint64:
        return np.uint64(1 << ((self.rows - 1).bit_length() + 1) // 2)

    @property
    def _keys(self) -> np.ndarray:
        seeds = mix64(np.full(_FEISTEL_ROUNDS, self.seed % (1 << 64), np.uint64))
        return mix64(seeds + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64))


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add a zero-based ``row_no`` ordered by ``key``, and each row's shuffled ``shard`` and ``slot``.

    Shard sizes differ by at most one row, and each shard's slots are contiguous from 0. The result is independent
    of input order and partitioning. Null keys sort first, ties are broken by content hash, and duplicate rows
    each get their own slot. Empty input produces an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    numbered_df = add_row_numbers(pack_rows(df, key=F.col(key)), ["key"])
    layout = ShardLayout(numbered_df.count(), num_shards, seed)

    def locate_rows(row_numbers: pa.Array) -> pa.Array:
        shard, slot = layout.locate(row_numbers.to_numpy())
        return pa.StructArray.from_arrays(
            [shard.astype(np.int32), slot], ["shard", "slot"]
        )

    assignment = F.arrow_udf(locate_rows, "shard int, slot bigint")("row_no")
    return unpack_rows(
        numbered_df,
        row_no=F.col("row_no"),
        shard=assignment["shard"],
        slot=assignment["slot"],
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new folder, partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
