import random
import re
import string
from fractions import Fraction
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, settings
from wareloom.llm.group_linking import link_within_groups
from wareloom.llm.minhash import (
    BATCH_HASHES,
    BayesianPruner,
    ShingleSets,
    SimilarityConfig,
)
from wareloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from wareloom.llm.queries import NEAR_DUPLICATE_CONFIG, near_duplicate_components
from wareloom.operators import joins, skew
from wareloom.operators.components import connected_components

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text, shingle_size):
    words = re.findall(
        "[^\x20\x09-\x0d]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_duplicate_groups(rows, config):
    shingles = {
        doc_id: get_shingles(text, config.shingle_words) for doc_id, text in rows
    }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and len(
            shingles[left] & shingles[right]
        ) >= config.ratio * len(shingles[left] | shingles[right]):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def make_numbered_text(prefix, start, end):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus with borderline and transitive matches, a skewed duplicate group, shared text and long texts."""
    rng = random.Random(1)
    base_text = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 80)
    long_text = generate_text(rng, 30_000)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = (
        [apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(80)]
        + edit_chain
        + [generate_text(rng, 30)] * 120
    )
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(3, 30))}" for _ in range(60)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        long_text[:100_000] + generate_text(rng, 15_000),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two WORDS",
        "Ä b c",
        "ä b c",
        "one one",
        "one one one",
        "one one one one",
    ]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    "similarity", [NEAR_DUPLICATE_CONFIG, SimilarityConfig(), SimilarityConfig(1, 1)]
)
def test_groups_match_brute_force(spark, corpus, similarity):
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, corpus), similarity
    )
    assert_rows_equal(groups_df, brute_force_duplicate_groups(corpus, similarity))


def test_multi_block_groups_match_brute_force_without_broadcast(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(skew, "LEAST_HOT_ROWS", 20)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        groups_df = find_near_duplicate_groups(
            create_documents_df(spark, corpus),
            NEAR_DUPLICATE_CONFIG,
            block_bytes=12_000,
        )
    assert_rows_equal(
        groups_df, brute_force_duplicate_groups(corpus, NEAR_DUPLICATE_CONFIG)
    )


def test_similarity_threshold_is_inclusive_lower_bound(spark):
    texts = [
        make_numbered_text("a", 0, 102),
        make_numbered_text("a", 0, 87),
        make_numbered_text("b", 0, 1002),
        make_numbered_text("b", 0, 851),
    ]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, enumerate(texts)), NEAR_DUPLICATE_CONFIG
    )
    assert_rows_equal(
        groups_df,
        [(0, 100, 0, True), (1, 85, 0, False), (2, 1000, 2, True), (3, 849, 3, True)],
    )


def test_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (2, "c d"),
        (3, "c d"),
        (4, None),
        (4, None),
        (4, "e"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))

    groups_df = find_near_duplicate_groups(docs_df)
    deduplicated_df = drop_near_duplicates(docs_df)

    component_rows = [(1, 1, 1, True)] * 2 + [(2, 1, 1, False)] * 2 + [(3, 1, 1, False)]
    assert_rows_equal(
        groups_df,
        [
            (None, 1, None, True),
            *component_rows,
            (4, 0, 4, True),
            (4, 0, 4, True),
            (4, 1, 4, True),
        ],
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(None, "a b"), (1, "a b"), (4, None), (4, "e")],
    )
    assert_columns_preserved(deduplicated_df)


def test_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_comparison_count_is_linear_for_large_connected_group(spark, tmp_path):
    comparison_count = spark.sparkContext.accumulator(0)

    def build_accept_all_matcher(payloads):
        return lambda left, right: comparison_count.add(len(left)) or (left, right)

    members_df = spark.range(5000).selectExpr(
        "0L as group", "id", "1 as bytes", "id as payload"
    )
    components_df = connected_components(
        link_within_groups(members_df, build_accept_all_matcher, 100, str(tmp_path))
    )

    assert_rows_equal(components_df, [(node, 0) for node in range(1, 5000)])
    assert comparison_count.value < 2 * 5000


@pytest.mark.parametrize(
    "similarity",
    [
        NEAR_DUPLICATE_CONFIG,
        SimilarityConfig(),
        SimilarityConfig(0.9, miss_probability=0.01),
    ],
)
def test_false_negative_rate_at_threshold_is_within_miss_probability(similarity):
    p_match = similarity.ratio
    p_miss = (1 - p_match**similarity.band_hashes) ** similarity.bands
    for num_batches, min_matches in enumerate(similarity.least_matches(), 1):
        num_hashes = num_batches * BATCH_HASHES
        p_miss += sum(
            comb(num_hashes, k) * p_match**k * (1 - p_match) ** (num_hashes - k)
            for k in range(min_matches)
        )
    assert p_miss <= similarity.miss_probability


def test_minhash_matches_are_binomial_and_pruning_keeps_only_similar_pairs():
    def simulate_pruning(num_shared_words):
        texts = [
            make_numbered_text(f"{pair_id}-", 0, end)
            for pair_id in range(2000)
            for end in (100, num_shared_words)
        ]
        signatures = ShingleSets.hashed(pa.array(texts), 1).signatures(
            NEAR_DUPLICATE_CONFIG.hashes
        )
        prune = BayesianPruner(
            signatures,
            np.ones(len(texts), int),
            Fraction(17, 20),
            NEAR_DUPLICATE_CONFIG.least_matches(),
        )
        retained, _ = prune(np.arange(0, 4000, 2), np.arange(1, 4000, 2))
        return (signatures[0::2] == signatures[1::2]).sum(axis=1), len(retained)

    match_counts, num_retained = simulate_pruning(85)

    assert match_counts.mean() == pytest.approx(
        0.85 * NEAR_DUPLICATE_CONFIG.hashes, rel=0.005
    )
    assert match_counts.var() == pytest.approx(
        0.85 * 0.15 * NEAR_DUPLICATE_CONFIG.hashes, rel=0.1
    )
    assert num_retained == 2000 and simulate_pruning(55)[1] == 0


@pytest.mark.parametrize(
    "wrong", [{"threshold": 0}, {"miss_probability": 0}, {"shingle_words": 0}]
)
def test_rejects_invalid_similarity_config(wrong):
    with pytest.raises(ValueError):
        SimilarityConfig(**wrong)


def test_query_matches_reference_sql(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        near_duplicate_components(spark, sf_dir), near_duplicate_components, sf_dir
    )
