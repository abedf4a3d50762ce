import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, max_partition_fraction, settings
from wareloom.llm.queries import document_shards
from wareloom.llm.sharding import ShardLayout, assign_shards, write_shards


def assert_shards_balanced_and_contiguous(rows, num_shards):
    assert sorted(row.slot * num_shards + row.shard for row in rows) == list(
        range(len(rows))
    )
    assert all(0 <= row.shard < num_shards for row in rows)


@pytest.mark.parametrize("rows", [1, 2, 3, 16, 17, 1000, 4097])
def test_layout_is_invertible_permutation(rows):
    layout = ShardLayout(rows, 7, seed=-3)
    shards, slots = layout.locate(range(rows))
    assert (
        sorted(slots * 7 + shards)
        == list(layout.row_numbers(shards, slots))
        == list(range(rows))
    )
    with pytest.raises(IndexError):
        layout.locate(rows)


def test_layout_locates_rows_in_very_large_table():
    layout = ShardLayout(10**18, 4096)
    row_numbers = [0, 10**12, 10**18 - 1]
    assert list(layout.row_numbers(*layout.locate(row_numbers))) == row_numbers


def test_assignments_are_uncorrelated_across_adjacent_rows_and_seeds():
    (shards, slots), (other_shards, _) = (
        ShardLayout(40_000, 4, seed).locate(range(40_000)) for seed in (0, 1)
    )
    assert abs(np.corrcoef(slots, np.arange(40_000))[0, 1]) < 0.02
    for pairs in (zip(shards, shards[1:]), zip(shards, other_shards)):
        assert all(
            count == pytest.approx(2500, rel=0.08) for count in Counter(pairs).values()
        )


def test_assignment_of_edge_case_rows_is_independent_of_partitioning(spark):
    rows = [
        (doc_id, text)
        for doc_id in (None, 5, 5, -(2**63), 2**63 - 1)
        for text in [*EDGE_CASE_TEXTS, "long " * 50_000]
    ]
    docs_df = create_documents_df(spark, rows)

    assigned_rows = assign_shards(docs_df, 4).collect()

    assert_shards_balanced_and_contiguous(assigned_rows, 4)
    assert_rows_equal([row[:2] for row in assigned_rows], rows)
    assert_rows_equal(
        assign_shards(create_documents_df(spark, rows[::-1]).repartition(3), 4),
        assigned_rows,
    )
    assert_columns_preserved(
        assign_shards(with_conflicting_columns(docs_df), 4), "row_no", "shard", "slot"
    )
    assert assign_shards(docs_df.limit(0), 4).collect() == []


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    duplicates_df = spark.range(2000, numPartitions=16).selectExpr("7L as doc_id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert max_partition_fraction(assign_shards(duplicates_df, 3)) < 0.5


def test_written_shards_are_sorted_by_slot(spark, out):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_shards(
            assign_shards(spark.range(500).toDF("doc_id"), 3, seed=2), str(out)
        )

    for shard in range(3):
        part_files = sorted((out / f"shard={shard}").glob("part-*"))
        ids = [
            doc_id
            for part_file in part_files
            for doc_id in pq.read_table(part_file)["doc_id"].to_pylist()
        ]
        assert len(part_files) > 1 and ids == list(
            ShardLayout(500, 3, 2).row_numbers(shard, range(len(ids)))
        )


def test_query_reports_text_length_in_bytes(spark, tmp_path):
    create_documents_df(spark, enumerate(EDGE_CASE_TEXTS * 4)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    rows = document_shards(spark, str(tmp_path)).collect()

    encoded_texts = [(text or "").encode() for text in EDGE_CASE_TEXTS * 4]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows")
        for doc_id, data in enumerate(encoded_texts)
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert_shards_balanced_and_contiguous(rows, 16)
