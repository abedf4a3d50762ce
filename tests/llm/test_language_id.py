import random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from wareloom.llm.corpus import is_held_out
from wareloom.llm.language_id import fit_languages, identify_languages
from wareloom.llm.queries import document_languages


def labelled(spark, rows):
    return create_documents_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], "lang string"
    )


def generate_multilingual_texts(seed, texts_per_language, num_words):
    rng = random.Random(seed)
    return [
        (generate_text(rng, num_words, language), language)
        for language in SYLLABLES
        for _ in range(texts_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_multilingual_texts(1, 40, 50) * 2 + [
        ("unlabelled", None),
        (None, "xx"),
        ("123", "xx"),
    ]
    return fit_languages(with_conflicting_columns(labelled(spark, rows)), steps=200)


@pytest.mark.parametrize("dimensions", [2, 16])
def test_model_trained_on_small_sample_classifies_unseen_texts(spark, dimensions):
    train_df = labelled(spark, generate_multilingual_texts(1, 100, 50))
    model = fit_languages(
        train_df, max_sample_bytes=20_000, dimensions=dimensions, steps=200
    )
    rows = [
        (text.upper(), language)
        for text, language in generate_multilingual_texts(2, 50, 4)
    ]
    predictions = identify_languages(labelled(spark, rows), model).collect()
    assert all(row.lang_pred == row.lang and not row.rejected for row in predictions)


def test_prediction_uses_full_text_of_long_document(spark, model):
    rng = random.Random(3)
    text = f"{generate_text(rng, 20_000, 'ol')} {generate_text(rng, 100_000, 'ru')}"
    assert (
        identify_languages(labelled(spark, [(text, None)]), model).first().lang_pred
        == "ru"
    )


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    texts = [*EDGE_CASE_TEXTS, "\u0301", "γειά σου κόσμε"] * 2
    docs_df = with_conflicting_columns(
        labelled(spark, [(text, None) for text in texts])
    )

    identified_df = identify_languages(docs_df, model)

    results = {
        row.text: (row.lang_pred, row.score, row.rejected)
        for row in identified_df.collect()
    }
    undetermined = {
        text for text, result in results.items() if result == ("und", 0, True)
    }
    assert undetermined == {None, "", " \t\r\n\x0b\x0c", "12 34 !?", "\u0301"}
    assert all(results[text][0] in SYLLABLES for text in results.keys() - undetermined)
    assert results["γειά σου κόσμε"][2] and model.languages == sorted(SYLLABLES)
    assert_columns_preserved(identified_df, "score")


def test_scores_are_calibrated_for_overlapping_languages(spark):
    rng = random.Random(4)

    def generate_mixed_texts(num_texts, num_words):
        for _ in range(num_texts):
            language = rng.choice(["ka", "ol"])
            word_languages = rng.choices([language, "ka", "ol"], k=num_words)
            yield " ".join(
                generate_text(rng, 1, word_language) for word_language in word_languages
            ), language

    model = fit_languages(labelled(spark, generate_mixed_texts(600, 130)))

    for num_words in (2, 12):
        rows = identify_languages(
            labelled(spark, generate_mixed_texts(2000, num_words)),
            model,
            least_score=0.7,
        ).collect()
        accuracy = fmean(row.lang == row.lang_pred for row in rows)
        assert fmean(row.score for row in rows) == pytest.approx(accuracy, abs=0.05)
        assert fmean(
            row.lang == row.lang_pred for row in rows if not row.rejected
        ) > max(0.7, accuracy)


def test_single_language_and_empty_training_sets(spark):
    docs_df = labelled(spark, [("some words", "en")])
    for train_df, expected in (
        (docs_df, ("en", 1.0, False)),
        (docs_df.limit(0), ("und", 0.0, True)),
    ):
        model = fit_languages(train_df, steps=5)
        assert_rows_equal(
            identify_languages(docs_df, model).select("lang_pred", "score", "rejected"),
            [expected],
        )
        assert identify_languages(docs_df.limit(0), model).collect() == []


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    docs_df = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    masked_df = docs_df.withColumn(
        "lang", F.when(is_held_out(), "xx").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))

    rows = (
        document_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(docs_df, "doc_id")
        .collect()
    )

    assert fmean(row.lang_pred == row.lang and not row.rejected for row in rows) > 0.98
    assert "xx" not in {row.lang_pred for row in rows}
