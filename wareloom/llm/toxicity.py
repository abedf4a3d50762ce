"""Score toxicity by comparing toxic and non-toxic character-level Kneser-Ney models.

Toxic texts consist mostly of non-toxic words, so independently fitted models would differ mainly by sampling noise.
Instead, both use pooled counts, and an n-gram's class-specific counts are weighted by the evidence that it is
overrepresented in toxic texts. Rare expressions keep the pooled counts and cancel out, while toxic stems generalize
to unseen inflections. The per-word log-likelihood ratio is calibrated to a probability by logistic regression on
out-of-fold scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareloom.llm.arrays import find_run_offsets, segment_sum
from wareloom.llm.kneser_ney import SpellingModels, count_ngrams
from wareloom.llm.texts import (
    MIB,
    Words,
    iter_and_release_memory,
    to_list_array,
    map_texts,
    slice_by_bytes,
    sanitize_text,
)
from wareloom.llm.training_samples import releasing_memory, sample_by_class
from wareloom.workspace import materialize, scratch_folder

THRESHOLD = 0.7

_NUM_FOLDS = 3
# Topic and language alone can shift an n-gram's odds of appearing in a toxic text by up to this factor.
_TOLERATED_ODDS = 3.0
# Evidence against that null hypothesis, in nats, at which an n-gram's class-specific counts get a weight of 0.5.
_EVIDENCE = 7.0
# Pseudo-count added to each text's word count, so that one unusual word cannot flag a very short text as toxic.
_NEUTRAL_WORDS = 50
# Non-toxic texts fall within about this many nats per word of zero. Toxic texts reach multiples of it, so larger
# ratios are log-scaled before calibration.
_ORDINARY_RATIO = 0.03
# A very small sample can produce a negative calibration slope. A higher ratio must still give a higher score.
_MIN_SLOPE = 0.1
_SLICE_BYTES = 8 * MIB
_VOCABULARY_BYTES = MIB


@dataclass(frozen=True)
class ToxicityModel:
    """The non-toxic and toxic models, and the calibration from their per-word log-likelihood ratio to log-odds."""

    spelling: SpellingModels
    slope: float
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null texts and texts without letters score 0."""

        def score_batch(texts: pa.Array) -> pa.Array:
            words = Words.of_letters(texts)
            probs = _sigmoid(
                self.slope
                * _normalized_log_likelihood_ratios(self.spelling, words)[:, 0]
                + self.intercept
            )
            return pa.array(np.where(np.diff(words.offsets) > 0, probs, 0.0))

        return map_texts(text, score_batch, "double", _SLICE_BYTES)


@releasing_memory()
def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    order: int = 8,
    max_examples: int = 20_000,
    max_words: int = 120_000,
    longest_word: int = 48,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the documents labelled 1 or 0 in ``labels``, using character n-grams up to ``order``.

    Three parameters bound the model size. Training uses the full texts of at most ``max_examples`` ids, up to half
    from each class. The vocabulary is the top ``max_words`` words by document frequency among those with at most
    ``longest_word`` letters. Scoring has no such limits.

    Null ids and labels are ignored, ids or texts with conflicting labels count as toxic, and texts are deduplicated.
    If either class has no examples, all texts with letters get the same score, which is 0.5 if both are empty.
    """
    is_toxic = (F.max(F.col(label).cast("int")) > 0).cast("int").alias("label")
    doc_labels = labels.groupBy(F.col(key).alias("item")).agg(is_toxic).dropna()
    sample_df = sample_by_class(doc_labels, F.lit(1), max_examples)
    texts_df = documents.select(
        F.col(key).alias("item"), sanitize_text(text).alias("text")
    ).join(F.broadcast(sample_df), "item")
    fold = F.pmod(F.xxhash64("text"), _NUM_FOLDS).cast("int")
    deduplicated_df = (
        texts_df.groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("fold", fold)
    )
    with scratch_folder(documents.sparkSession) as scratch:
        examples = materialize(deduplicated_df, scratch)
        counts = count_ngrams(
            *_compute_document_frequencies(examples, max_words, longest_word), order
        )
        ratios, y_true = _score_out_of_fold(
            examples, SpellingModels.estimate(counts, _class_lift_out_of_fold)
        )
    class_sizes = dict(doc_labels.groupBy("label").count().collect())
    calibration = _fit_platt_scaling(
        ratios, y_true, np.array([class_sizes.get(class_id, 0) for class_id in (0, 1)])
    )
    return ToxicityModel(
        SpellingModels.estimate(counts, _class_lift_all_folds), *calibration
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add a ``score`` column in [0, 1] and a ``predicted`` column that is 1 if ``score >= threshold``, else 0."""
    scored_df = documents.withColumn("score", model.score(text))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _compute_document_frequencies(
    examples: DataFrame, max_words: int, longest_word: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary and its document frequencies, with one column per (fold, class) pair."""
    cells = [f"cell_{index}" for index in range(2 * _NUM_FOLDS)]
    partial_counts = examples.select(
        "text", (2 * F.col("fold") + F.col("label")).alias("cell")
    ).mapInArrow(
        partial(_count_words, cells),
        ", ".join(["word string", *(f"{cell} bigint" for cell in cells)]),
    )
    top_words = (
        partial_counts.filter(F.length("word") <= longest_word)
        .groupBy("word")
        .agg(*(F.sum(cell).alias(cell) for cell in cells))
        .orderBy(sum(map(F.col, cells)).desc(), F.xxhash64("word"))
        .limit(max_words)
        .toArrow()
    )
    return top_words["word"].combine_chunks(), np.stack(
        [top_words[cell].to_numpy() for cell in cells], axis=1
    )


def _count_words(
    cells: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_and_release_memory(batches):
        cell_ids = batch["cell"].to_numpy()
        for texts in slice_by_bytes(batch["text"], _SLICE_BYTES):
            words = Words.of_letters(texts)
            size = len(words.vocabulary)
            doc_word_keys = np.sort(
                np.repeat(np.arange(len(texts)) * size, np.diff(words.offsets))
                + words.codes
            )
            docs, codes = np.divmod(
                doc_word_keys[find_run_offsets(doc_word_keys)[:-1]], max(1, size)
            )
            counts = np.bincount(
                cell_ids[docs] * size + codes, minlength=len(cells) * size
            ).reshape(len(cells), size)
            yield pa.record_batch([words.vocabulary, *counts], ["word", *cells])
            cell_ids = cell_ids[len(texts) :]


def _class_lift(class_counts: np.ndarray) -> np.ndarray:
    """Return each n-gram's lift in the non-toxic and toxic classes, relative to the pooled corpus."""
    prior = (class_counts.sum(axis=0, dtype=np.float64) + 1) / (
        class_counts.sum(dtype=np.float64) + 2
    )
    baseline = prior * [1, _TOLERATED_ODDS] / (prior @ [1, _TOLERATED_ODDS])
    posterior = (class_counts + prior / 2) / (
        class_counts.sum(axis=1, keepdims=True) + 1 / 2
    )
    evidence = (class_counts * np.log(posterior / baseline)).sum(axis=1)
    weight = np.where(posterior[:, 1] > baseline[1], _sigmoid(evidence - _EVIDENCE), 0)[
        :, None
    ]
    return (weight * posterior / prior + (1 - weight)).astype(np.float32)


def _class_lift_all_folds(occurrences: np.ndarray) -> np.ndarray:
    return _class_lift(occurrences.reshape(-1, _NUM_FOLDS, 2).sum(axis=1))


def _class_lift_out_of_fold(occurrences: np.ndarray) -> np.ndarray:
    fold_counts = occurrences.reshape(-1, _NUM_FOLDS, 2)
    return np.hstack(
        [
            _class_lift(np.delete(fold_counts, fold, axis=1).sum(axis=1))
            for fold in range(_NUM_FOLDS)
        ]
    )


def _normalized_log_likelihood_ratios(
    models: SpellingModels, words: Words
) -> np.ndarray:
    """Return each text's length-normalized, arcsinh-scaled log-likelihood ratio under each pair of models."""
    chunks = map(
        models.log_likelihoods,
        slice_by_bytes(words.vocabulary, _VOCABULARY_BYTES // models.count),
    )
    log_likelihoods = np.vstack([np.zeros((0, models.count)), *chunks])
    ratios = (log_likelihoods[:, 1::2] - log_likelihoods[:, 0::2]).astype(np.float32)
    lengths = np.diff(words.offsets)[:, None] + _NEUTRAL_WORDS
    totals = np.column_stack(
        [segment_sum(column[words.codes], words.offsets) for column in ratios.T]
    )
    return np.arcsinh(totals / lengths / _ORDINARY_RATIO)


def _score_out_of_fold(
    examples: DataFrame, models: SpellingModels
) -> tuple[np.ndarray, np.ndarray]:
    def compute_fold_ratios(texts: pa.Array) -> pa.Array:
        ratios = _normalized_log_likelihood_ratios(models, Words.of_letters(texts))
        return to_list_array(ratios.ravel(), np.arange(len(texts) + 1) * _NUM_FOLDS)

    ratio = map_texts("text", compute_fold_ratios, "array<double>", _SLICE_BYTES)[
        F.col("fold")
    ]
    scored = examples.select(ratio.alias("ratio"), "label").toArrow()
    return tuple(
        column.to_numpy()
        for column in scored.sort_by(
            [(name, "ascending") for name in scored.column_names]
        )
    )


def _fit_platt_scaling(
    ratios: np.ndarray, y_true: np.ndarray, class_sizes: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method, reweighting the classes to match the full label distribution."""
    sample_sizes = np.bincount(y_true, minlength=2)
    prior_log_odds = np.log((sample_sizes[1] + 1) / (sample_sizes[0] + 1))
    if not sample_sizes.all() or ratios.std() < 1e-9:
        return 0.0, float(prior_log_odds)
    targets = np.where(
        y_true, (sample_sizes[1] + 1) / (sample_sizes[1] + 2), 1 / (sample_sizes[0] + 2)
    )
    weights = (class_sizes / sample_sizes * sample_sizes.sum() / class_sizes.sum())[
        y_true
    ]
    features = np.stack([ratios / ratios.std(), np.ones(len(ratios))], axis=1)
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = _sigmoid(features @ coefficients)
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + 1e-3 * np.eye(2)
        coefficients += np.clip(
            np.linalg.solve(hessian, features.T @ (weights * (targets - probs))), -1, 1
        )
    return max(float(coefficients[0] / ratios.std()), _MIN_SLOPE), float(
        coefficients[1]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
