from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_final_plan
from wareloom.llm.fingerprints import (
    estimate_containment,
    estimate_distinct_shingles,
    from_hex,
    merge,
    merge_sketches_by_key,
    estimate_jaccard,
    sketch,
    to_hex,
)
from wareloom.sources.tables import create_literal_table


def make_numbered_text(start, end, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def compute_sketch_estimates(spark, pairs):
    pairs_df = create_literal_table(spark, pairs, "one string, other string")
    sketches_df = pairs_df.select(
        sketch("one").alias("one"), sketch("other").alias("other")
    )
    left, right = F.col("one"), F.col("other")
    return sketches_df.select(
        estimate_jaccard(left, right),
        estimate_containment(left, right),
        estimate_distinct_shingles(left),
    )


def test_estimates_are_exact_for_small_and_edge_case_texts(spark):
    cases = {
        (make_numbered_text(0, 14), make_numbered_text(5, 24)): (5 / 20, 5 / 10, 10.0),
        ("Two\n WORDS ", "two words"): (1.0, 1.0, 1.0),
        ("ab c", "a bc"): (0.0, 0.0, 1.0),
        ("la " * 200_000, "la la la la la"): (1.0, 1.0, 1.0),
        (None, " \t"): (1.0, 1.0, 0.0),
        ("", "word"): (0.0, 1.0, 0.0),
        ("word", None): (0.0, 0.0, 1.0),
    }
    assert [
        tuple(row) for row in compute_sketch_estimates(spark, cases).collect()
    ] == list(cases.values())


def test_estimates_for_large_sets_are_unbiased(spark):
    pairs = [
        (
            make_numbered_text(0, 1004, f"{pair_id}-"),
            make_numbered_text(400, 2004, f"{pair_id}-"),
        )
        for pair_id in range(100)
    ]
    means = [
        fmean(column)
        for column in zip(*compute_sketch_estimates(spark, pairs).collect())
    ]
    assert means == pytest.approx([600 / 2000, 600 / 1000, 1000], rel=0.05)


def test_sketch_contains_sorted_bottom_k_hashes(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_numbered_text(0, size) for size in range(0, 400, 7)),
        f"{make_numbered_text(0, 80)} " * 50,
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    sketch_col = sketch("text", 8)
    for bottom_k, all_hashes, restored in docs_df.select(
        sketch_col, sketch("text", 1000), from_hex(to_hex(sketch_col))
    ).collect():
        assert bottom_k == restored == sorted(set(all_hashes))[:8]


def test_merged_partial_sketches_match_full_sketch(spark):
    chunk_rows = [
        (None, make_numbered_text(start, start + 104)) for start in range(0, 3000, 100)
    ] * 2 + [(1, "short"), (2, None)]
    full_rows = [(None, make_numbered_text(0, 3004)), (1, "short"), (2, "")]
    partial_sketches_df, full_sketches_df = (
        create_documents_df(spark, rows).select(
            "doc_id", sketch("text").alias("sketch")
        )
        for rows in (chunk_rows, full_rows)
    )
    merged_halves = merge(
        sketch(F.lit(make_numbered_text(0, 1504))),
        sketch(F.lit(make_numbered_text(1500, 3004))),
    )

    merged_df = merge_sketches_by_key(
        with_conflicting_columns(partial_sketches_df), "doc_id"
    )

    assert_rows_equal(merged_df, full_sketches_df)
    assert_rows_equal(
        full_sketches_df.filter(F.col("sketch") == merged_halves).select("doc_id"),
        [(None,)],
    )
    assert merge_sketches_by_key(partial_sketches_df.limit(0), "doc_id").collect() == []
    assert "Partial" in get_final_plan(merged_df) and "Python" not in get_final_plan(
        merged_df
    )


def test_null_sketches(spark):
    word_sketch = sketch(F.lit("word"))
    null_sketch = F.lit(None).cast("array<bigint>")
    exprs = (
        estimate_jaccard(word_sketch, null_sketch),
        estimate_containment(word_sketch, null_sketch),
        estimate_distinct_shingles(null_sketch),
        merge(null_sketch, word_sketch) == word_sketch,
    )
    assert_rows_equal(spark.range(1).select(*exprs), [(None, None, None, True)])
