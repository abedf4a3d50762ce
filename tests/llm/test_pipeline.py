import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from wareloom.llm.corpus import SCHEMAS, load_corpus_table
from wareloom.sources.tables import create_literal_table
from wareloom.workspace import materialize

CLEAN = range(200)
TOXIC = range(200, 260)
LETTERLESS = range(260, 263)
COPIES = range(263, 283)


def write_corpus(spark, corpus_dir, documents, labels):
    for name, rows in (("documents", documents), ("labels", labels)):
        create_literal_table(spark, rows, SCHEMAS[name]).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    languages = [
        ("ka", "ol")[doc_id % 2]
        for doc_id in (*CLEAN, *TOXIC, *LETTERLESS, *CLEAN[: len(COPIES)])
    ]
    texts = [generate_text(rng, 100, languages[doc_id]) for doc_id in CLEAN]
    # Synthetic words stand in for real toxic terms.
    texts += [
        f"{generate_text(rng, 100, languages[doc_id])} grubvix zwelpa grubven"
        for doc_id in TOXIC
    ]
    texts += [None, "", "1 2 3"] + [
        text + " ka" * (i % 2) for i, text in enumerate(texts[: len(COPIES)])
    ]
    documents = [
        (i, text, languages[i], "web" if i % 10 else None, None)
        for i, text in enumerate(texts)
    ]
    labels = [(doc_id, None, int(doc_id in TOXIC)) for doc_id in range(100, 240)]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), documents, labels)


def test_each_stage_produces_expected_output(spark, folder):
    docs_df = load_corpus_table(spark, folder, "documents")
    results = {}
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        result_df = stage(spark, docs_df, folder)
        results[name], docs_df = result_df.collect(), materialize(result_df)
    ids_by_stage = {
        name: sorted(row.doc_id for row in rows) for name, rows in results.items()
    }

    assert ids_by_stage["toxicity"] == [*CLEAN, *LETTERLESS, *COPIES]
    assert ids_by_stage["language_id"] == [*CLEAN, *COPIES]
    assert ids_by_stage["near_dedup"] == list(CLEAN)
    for length in (4, 100, 200):
        assert Counter(row.source for row in results["mixing"][:length]) == {
            "web": length * 3 // 4,
            None: length // 4,
        }
    assert ids_by_stage["sentencepiece"] == ids_by_stage["mixing"]
    assert all(
        row.round_trip and row.n_tokens == len(row.ids) > 0
        for row in results["sentencepiece"]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, folder, name, stage):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(2), 50_000)]
    rows = [
        (doc_id, text, None, None, None)
        for i, text in enumerate(texts)
        for doc_id in (None, i, i)
    ]

    result_df = stage(
        spark,
        with_conflicting_columns(
            create_literal_table(spark, rows, SCHEMAS["documents"])
        ),
        folder,
    )

    assert_columns_preserved(result_df, *(["ids"] if name == "sentencepiece" else []))


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
