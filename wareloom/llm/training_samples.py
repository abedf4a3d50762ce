"""Draw size-bounded samples of labelled rows for classifier training, and release memory after fitting."""

import ctypes
import gc
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wareloom.sources.tables import create_literal_table

MAX_CLASSES = 4096
_SAMPLING_HASH_RANGE = 1 << 53


def sample_by_class(examples: DataFrame, size: Column, budget: int) -> DataFrame:
    """Return a deterministic stratified sample of distinct (``label``, ``item``) rows, selected by item hash.

    ``budget`` is split equally across classes. A class's total size exceeds its quota by less than one row, and
    classes below their quota are kept in full. Rows containing nulls are dropped.
    """
    hashed_df = examples.dropna().select(
        "label",
        "item",
        size.alias("size"),
        F.pmod(F.xxhash64("item"), _SAMPLING_HASH_RANGE).alias("lot"),
    )
    totals_df = (
        hashed_df.drop("item")
        .distinct()
        .groupBy("label")
        .agg(F.sum("size").alias("total"))
    )
    totals = totals_df.take(MAX_CLASSES + 1)
    if len(totals) > MAX_CLASSES:
        raise ValueError(f"Cannot learn more than {MAX_CLASSES} classes")
    quota = budget / max(1, len(totals))
    # Prefilter each class to about twice its quota before the shuffle, so the window stays small for any class size.
    candidates_df = (
        hashed_df.join(
            F.broadcast(
                create_literal_table(examples.sparkSession, totals, totals_df.schema)
            ),
            "label",
        )
        .filter(F.col("lot") / _SAMPLING_HASH_RANGE * F.col("total") < 2 * quota)
        .distinct()
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("label").orderBy("lot")
    ) - F.col("size")
    return (
        candidates_df.withColumn("before", preceding_size)
        .filter(F.col("before") < quota)
        .select("label", "item")
    )


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Release unused memory to the OS before and after a fit, so peak usage does not accumulate across fits."""
    _release_unused_memory()
    yield
    _release_unused_memory()


def _release_unused_memory() -> None:
    gc.collect()
    pa.default_memory_pool().release_unused()
    # glibc retains freed allocations of up to 32 MiB for the life of the process unless malloc_trim is called.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
