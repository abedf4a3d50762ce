"""Tests that compare iterative operators with brute-force results. Low per-task limits force distributed execution."""

import random
import statistics
from fractions import Fraction

import pytest

from tests.support import assert_rows_equal
from wareloom.operators.components import connected_components
from wareloom.operators.distributions import fit_split_thresholds, summarize
from wareloom.plans.products.prices import cut_at_high_mean, cut_between_means
from wareloom.sources.tables import create_literal_table

seeded_rng = random.Random(5)
GROUPS = {
    None: [7, 7, 7],
    1: [-(2**31), 2**31 - 1, 2**31 - 1, 2**31 - 2],
    2: [65535, 65536],
    3: [round(seeded_rng.lognormvariate(10, 1.5)) for _ in range(300)],
    4: [-round(seeded_rng.lognormvariate(10, 1.5)) for _ in range(301)],
    5: [0, 1, 2, 3, 4],
}


@pytest.fixture(scope="module")
def values(spark):
    rows = [(key, value) for key, group in GROUPS.items() for value in [*group, None]]
    return create_literal_table(spark, [*rows, (6, None)], "key int, value int")


def mean(group):
    return Fraction(sum(group), len(group))


def test_summary_statistics_are_exact(values):
    expected = [
        (
            key,
            len(group) + 1,
            len(group),
            min(group),
            max(group),
            float(mean(group)),
            float(statistics.median(group)),
        )
        for key, group in GROUPS.items()
    ]
    assert_rows_equal(
        summarize(values, "key", "value"),
        [*expected, (6, 1, 0, None, None, None, None)],
    )


@pytest.mark.parametrize("segment_values", [1, 1000])
def test_tiers_match_iterative_filtering_by_mean(values, segment_values):
    expected = []
    for key, tier in GROUPS.items():
        tiers = [tier]
        while len(set(tier)) > 1:
            threshold = mean(tier)
            tiers.append(tier := [value for value in tier if value >= threshold])
        expected += [
            (key, step, min(tier), len(tier), sum(tier))
            for step, tier in enumerate(tiers, 1)
        ]

    steps_df = fit_split_thresholds(
        values, "key", "value", cut_at_high_mean, segment_values
    )

    assert_rows_equal(
        steps_df.select("key", "step", "boundary", "high_count", "high_sum"), expected
    )


@pytest.mark.parametrize("segment_values", [1, 1000])
def test_two_means_threshold_converges_in_either_direction(values, segment_values):
    expected = []
    for key, group in GROUPS.items():
        threshold, high_counts = mean(group), [len(group)]
        while (high_values := [value for value in group if value > threshold]) and len(
            high_values
        ) != high_counts[-1]:
            high_counts.append(len(high_values))
            threshold = (
                mean(high_values)
                + mean([value for value in group if value <= threshold])
            ) / 2
        expected += [(key, step, count) for step, count in enumerate(high_counts, 1)]

    steps_df = fit_split_thresholds(
        values, "key", "value", cut_between_means, segment_values
    )

    assert_rows_equal(steps_df.select("key", "step", "high_count"), expected)


def reference_connected_components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]


@pytest.mark.parametrize("edges_per_task", [1, 40, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(8)
    chain = rng.sample(range(-100, 100), 200)
    edges = list(zip(chain, chain[1:]))
    edges += [(2**62, leaf) for leaf in range(1000, 1200)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    edges += [(5000, 5000), (6001, 6000), (6000, 6001)]

    components_df = connected_components(
        create_literal_table(spark, [*edges, (7000, None)], "a bigint, b bigint"),
        edges_per_task,
    )

    assert_rows_equal(components_df, reference_connected_components(edges))
