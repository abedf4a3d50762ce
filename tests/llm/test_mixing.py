from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from wareloom.llm import mixing
from wareloom.llm.mixing import (
    mix_sources,
    schedule_pfair_period,
    compute_temperature_weights,
)
from wareloom.llm.queries import source_mixture

SOURCE_SIZES = {"web": 900, "books": 100, "code": 36, None: 4}
SOURCE_WEIGHTS = {"web": 0.5, "books": 0.3, "code": 0.13, None: 0.07}


@pytest.fixture(scope="module")
def documents(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return create_documents_df(
        spark,
        [(doc_id, "text", source) for doc_id, source in enumerate(sources)],
        "source string",
    )


def max_deviation(source_order, weights):
    total_weight = sum(Fraction(str(weight)) for weight in weights.values())
    counts = Counter()
    max_lag = 0
    for step, source in enumerate(source_order, 1):
        counts[source] += 1
        max_lag = max(
            max_lag,
            *(
                abs(counts[name] - step * Fraction(str(weights[name])) / total_weight)
                for name in weights
            ),
        )
    return max_lag


@given(st.lists(st.integers(1, 12), min_size=1, max_size=6))
def test_pfair_schedule_respects_windows_and_keeps_lag_below_one_block(quotas):
    schedule = list(schedule_pfair_period(quotas))
    assert all(block.release <= block.slot < block.deadline for block in schedule)
    assert (
        max_deviation(
            [block.source_no for block in schedule] * 2, dict(enumerate(quotas))
        )
        < 1
    )


@pytest.mark.parametrize(("length", "block_rows"), [(None, 1), (2501, 8), (3, 2)])
def test_every_prefix_matches_target_weights(
    documents, monkeypatch, length, block_rows
):
    monkeypatch.setattr(mixing, "_EPOCHS_AT_ONCE", 3)

    rows = (
        mix_sources(documents, SOURCE_WEIGHTS, length, block_rows)
        .orderBy("position")
        .collect()
    )

    assert [row.position for row in rows] == list(
        range(length or sum(SOURCE_SIZES.values()))
    )
    assert all(
        row.release <= row.slot == row.position // block_rows < row.deadline
        for row in rows
    )
    assert all(row.source == rows[row.slot * block_rows].source for row in rows)
    assert max_deviation([row.source for row in rows[::block_rows]], SOURCE_WEIGHTS) < 1
    for source, size in SOURCE_SIZES.items():
        sampled_rows = [row for row in rows if row.source == source]
        assert [row.epoch for row in sampled_rows] == [
            i // size for i in range(len(sampled_rows))
        ]
        assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(
            sampled_rows
        )


def test_sampling_depends_on_seed_but_not_partitioning_or_weight_order(documents):
    baseline_rows = mix_sources(documents, SOURCE_WEIGHTS).collect()
    assert_rows_equal(
        mix_sources(documents.repartition(5), dict(reversed(SOURCE_WEIGHTS.items()))),
        baseline_rows,
    )
    assert set(mix_sources(documents, SOURCE_WEIGHTS, seed=1).collect()) != set(
        baseline_rows
    )


def test_excludes_sources_without_weight_or_rows(documents):
    mixture_df = mix_sources(documents, {"books": 1, "code": 3, "web": 0, "absent": 9})
    assert_rows_equal(
        mixture_df.groupBy("source", "target_share").count(),
        [("books", 0.25, 34), ("code", 0.75, 102)],
    )


def test_temperature_flattens_source_distribution(documents):
    assert compute_temperature_weights(documents, 0.5, parts=48) == {
        "web": 30,
        "books": 10,
        "code": 6,
        None: 2,
    }
    assert compute_temperature_weights(documents, 1, parts=10) == {
        "web": 9,
        "books": 1,
        "code": 1,
        None: 1,
    }


def test_sampling_preserves_edge_case_rows(spark):
    rows = [
        (doc_id, text, None)
        for doc_id in (None, 1, 1)
        for text in [*EDGE_CASE_TEXTS, "long " * 100_000]
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows, "source string")
    )

    mixture_df = mix_sources(docs_df, compute_temperature_weights(docs_df))

    assert_rows_equal(mixture_df.select("doc_id", "text", "source"), rows)
    assert_columns_preserved(mixture_df, "slot")


def test_empty_input(documents):
    empty_df = documents.limit(0)
    assert mix_sources(empty_df, compute_temperature_weights(empty_df)).collect() == []
    assert mix_sources(empty_df, SOURCE_WEIGHTS, 9).collect() == []


@pytest.mark.parametrize("weights", [{"web": -1}, {"web": 0.1234567891, "code": 0.5}])
def test_rejects_invalid_weights(documents, weights):
    with pytest.raises(ValueError, match="weights"):
        mix_sources(documents, weights)


def test_query_interleaves_equal_sources_evenly(spark, data_root):
    source_order = [
        row.source
        for row in source_mixture(spark, str(data_root / "sf0.001"))
        .orderBy("position")
        .collect()
    ]
    assert (
        len(source_order) == 200
        and max_deviation(source_order, dict.fromkeys(source_order, 1)) < 1
    )
