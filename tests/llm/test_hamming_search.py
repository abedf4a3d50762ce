import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal
from wareloom.llm import hamming_search
from wareloom.llm.hamming_search import (
    MultiIndex,
    find_nearest_neighbors,
    binary_quantize,
)
from wareloom.llm.queries import nearest_embeddings
from wareloom.sources.tables import create_literal_table


def create_codes_df(spark, rows):
    return create_literal_table(spark, rows, "vec_id bigint, code binary")


def brute_force_knn(codes, queries, k):
    for query_id, query in queries:
        candidates = (row for row in codes if len(row[1]) == len(query))
        ranked = sorted(
            ((int.from_bytes(query) ^ int.from_bytes(code)).bit_count(), i)
            for i, code in candidates
        )
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    ("count", "length", "k"),
    [(1, 1, 1), (300, 1, 40), (3000, 8, 10), (500, 3, 500), (900, 21, 3)],
)
def test_index_search_matches_brute_force(monkeypatch, count, length, k):
    monkeypatch.setattr(hamming_search, "_CANDIDATES_AT_ONCE", 500)
    rng = np.random.default_rng(count)
    codes, queries = (
        rng.integers(256, size=(size, length), dtype=np.uint8) for size in (count, 30)
    )
    all_distances = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)

    distances, indices = MultiIndex(codes).search(queries, k)

    assert (indices == np.argsort(all_distances, kind="stable")[:, :k]).all()
    assert (distances == np.sort(all_distances)[:, :k]).all()


def test_search_stops_when_radius_reaches_kth_distance(monkeypatch):
    codes = np.random.default_rng(0).integers(256, size=(5000, 8), dtype=np.uint8)
    verify_calls = []
    original_verify = MultiIndex._verify
    monkeypatch.setattr(
        MultiIndex, "_verify", lambda *args: verify_calls.append(original_verify(*args))
    )

    distances, _ = MultiIndex(codes).search(
        codes[:1] ^ np.uint8([1, 0, 0, 6, 0, 0, 0, 0]), 1
    )

    assert distances.item() == 3 and len(verify_calls) == 4


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 2000, "block_queries": 7}])
def test_sharded_search_is_exact_with_ties_skew_and_invalid_rows(spark, limits):
    rng = random.Random(2)
    codes = [
        (vec_id, b"hot!" if vec_id % 3 == 0 else rng.randbytes(4))
        for vec_id in range(-300, 900)
    ]
    codes += [(1000, b"a"), (1001, b"b"), (1001, b"c")]
    queries = [*codes[::40], (2000, b"hot?"), (2001, b"a"), (2002, b"no such length")]
    invalid_rows = [(None, b"hot!"), (3000, None), (3001, b"")]

    input_dfs = (
        with_conflicting_columns(
            create_codes_df(spark, rows + rows[:50] + invalid_rows)
        )
        for rows in (codes, queries)
    )

    assert_rows_equal(
        find_nearest_neighbors(*input_dfs, k=5, **limits),
        brute_force_knn(codes, queries, 5),
    )


def test_empty_inputs(spark):
    codes_df = create_codes_df(spark, [(1, b"a")])
    empty_df = create_codes_df(spark, [])
    assert (
        find_nearest_neighbors(codes_df, empty_df).collect()
        == find_nearest_neighbors(empty_df, codes_df).collect()
        == []
    )


def test_binary_quantize_sets_bits_for_positive_values(spark):
    vectors = [
        [1.0, -1.0, 0.0, None, float("nan"), 2.0, float("inf"), -0.0, 3.0],
        [],
        None,
    ]
    df = create_literal_table(
        spark, [(vector,) for vector in vectors], "embedding array<float>"
    )
    assert_rows_equal(
        df.select(binary_quantize(F.col("embedding"))),
        [(bytes([0b10000110, 0b10000000]),), (None,), (None,)],
    )


def test_query_has_full_recall(spark, data_root):
    sf_dir = data_root / "sf0.1"
    embeddings = spark.read.parquet(str(sf_dir / "embeddings.parquet")).collect()
    codes = [
        (row.vec_id, np.packbits(np.array(row.embedding) > 0).tobytes())
        for row in embeddings
    ]
    expected = brute_force_knn(codes, [row for row in codes if row[0] % 50 == 0], 10)
    assert_rows_equal(nearest_embeddings(spark, str(sf_dir)), expected)
