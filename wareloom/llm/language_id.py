"""Language identification using averaged embeddings of hashed subwords and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017), and is trained with
stochastic gradient descent. Averaging discards the text length, so the logits are scaled by a temperature that
depends on the number of subwords. The temperature is fitted on a holdout set, so a score estimates the probability
that the prediction is correct and can be thresholded to reject low-confidence predictions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareloom.llm.arrays import sizes_to_offsets, concat_ranges, segment_sum
from wareloom.llm.texts import (
    MIB,
    Words,
    to_code_points,
    distinct,
    map_texts,
    slice_by_bytes,
    sanitize_text,
)
from wareloom.llm.training_samples import releasing_memory, sample_by_class

UNDETERMINED = "und"
# By default, reject predictions that are more likely to be wrong than right.
MIN_SCORE = 0.5

_MAX_SUBWORD_LENGTH = 4
# The 64-bit golden ratio constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BATCH_PASSAGES = 64
_MAX_TRAINING_PASSAGE_WORDS = 32
_MAX_CALIBRATION_PASSAGE_WORDS = 128
_CALIBRATION_BATCHES = 60
_HOLDOUT_INTERVAL = 5
_SLICE_BYTES = 16 * MIB
_VOCABULARY_BYTES = MIB // 4


@dataclass(frozen=True)
class LanguageModel:
    """Classifier with logits ``mean embedding @ output * sharpness * n / (n + half_length)`` for ``n`` subwords."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0

    def predict(self, text: Column | str) -> Column:
        """Return a struct with the most likely ``language`` of the full text and its calibrated ``score``.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model had no training data.
        Ties are broken alphabetically by language.
        """
        return map_texts(
            text, self._predict, "language string, score double", _SLICE_BYTES
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            logits, lengths = self._summed_logits(Words.of_letters(texts))
            has_subwords = lengths > 0
            probs = _softmax(
                logits[has_subwords]
                * self.sharpness
                / (lengths[has_subwords, None] + self.half_length)
            )
            predictions[has_subwords], scores[has_subwords] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        languages = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays([languages, scores], ["language", "score"])

    def _summed_logits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return summed logits and subword counts per text, projecting first if that reduces the dimensionality."""
        dimensions, num_languages = self.output.shape
        project_first = num_languages < dimensions
        lookup_table = (
            self.embeddings @ self.output if project_first else self.embeddings
        )
        word_sums = [np.zeros((0, lookup_table.shape[1] + 1), np.float32)]
        for chunk in slice_by_bytes(words.vocabulary, _VOCABULARY_BYTES):
            buckets, offsets = _hash_subwords(chunk, len(lookup_table))
            vectors = segment_sum(
                lookup_table.take(buckets, axis=0), offsets, np.float32
            )
            word_sums.append(
                np.column_stack([vectors, np.diff(offsets).astype(np.float32)])
            )
        *totals, lengths = (
            segment_sum(col[words.codes], words.offsets)
            for col in np.vstack(word_sums).T.copy()
        )
        totals = np.column_stack(totals)
        return totals if project_first else totals @ self.output, lengths


@releasing_memory()
def fit_languages(
    documents: DataFrame,
    max_sample_bytes: int = 8 * MIB,
    bucket_bits: int = 18,
    dimensions: int = 16,
    steps: int = 1000,
    learning_rate: float = 0.5,
    text: str = "text",
    language: str = "lang",
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier for ``language`` on a sample of full texts, capped at roughly ``max_sample_bytes``.

    The sample budget is split evenly across languages, and the class prior is uniform. Rows with a null language or
    no letters in the text are ignored, and duplicate rows count once.
    """
    labeled_df = documents.select(
        F.col(language).cast("string").alias("label"), sanitize_text(text).alias("item")
    )
    sample = sample_by_class(
        labeled_df.filter(F.col("item").rlike(r"\p{L}")),
        F.octet_length("item"),
        max_sample_bytes,
    )
    sample = sample.withColumn("lot", F.xxhash64("item")).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("lot", "ascending")])
    labels = sample["label"].combine_chunks().dictionary_encode()
    rng = np.random.default_rng(seed)
    # Initialise embeddings to zero so that unseen subwords do not favour any language.
    embeddings = np.zeros((1 << bucket_bits, dimensions), np.float32)
    output = rng.standard_normal((dimensions, len(labels.dictionary)), np.float32)
    if not sample.num_rows:
        return LanguageModel([], embeddings, output)

    sampler = _PassageSampler(
        Words.of_letters(sample["item"].combine_chunks()),
        labels.indices.to_numpy(),
        len(embeddings),
    )
    is_holdout = sampler.rank_in_language % _HOLDOUT_INTERVAL == _HOLDOUT_INTERVAL - 1
    train_batches = sampler.batches(
        ~is_holdout, _MAX_TRAINING_PASSAGE_WORDS, steps, rng
    )
    for step, batch in enumerate(train_batches):
        _apply_gradient_step(
            embeddings, output, batch, learning_rate * (1 - step / steps)
        )
    holdout = sampler.batches(
        is_holdout, _MAX_CALIBRATION_PASSAGE_WORDS, _CALIBRATION_BATCHES, rng
    )
    return LanguageModel(
        labels.dictionary.to_pylist(),
        embeddings,
        output,
        *_calibrate(embeddings @ output, holdout)
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    least_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and a ``rejected`` flag that is set for ``und`` or a score below ``least_score``."""
    prediction = model.predict(text)
    language = prediction["language"]
    score = prediction["score"]
    is_rejected = (language == UNDETERMINED) | (score < least_score)
    return documents.withColumns(
        {"lang_pred": language, "score": score, "rejected": is_rejected}
    )


@dataclass(frozen=True)
class _PassageBatch:
    """A mini-batch of passages: the hash buckets used and the fraction of each passage's subwords in each bucket."""

    buckets: np.ndarray
    shares: np.ndarray
    lengths: np.ndarray
    labels: np.ndarray


class _PassageSampler:
    """Samples passages from texts sorted by language, varying the length since short texts are hardest to classify."""

    def __init__(self, words: Words, labels: np.ndarray, num_buckets: int):
        self.words, self.labels = words, labels
        # Hash the vocabulary in chunks, since peak memory is many times the size of the result.
        hashed = [
            _hash_subwords(chunk, num_buckets)
            for chunk in slice_by_bytes(words.vocabulary, _VOCABULARY_BYTES)
        ]
        self.buckets = np.concatenate(
            [np.zeros(0, np.int32), *(buckets for buckets, _ in hashed)]
        )
        sizes = np.concatenate(
            [np.zeros(0, np.int64), *(np.diff(offsets) for _, offsets in hashed)]
        )
        self.bucket_offsets = sizes_to_offsets(sizes)
        self.rank_in_language = np.arange(len(labels)) - np.searchsorted(labels, labels)

    def batches(
        self,
        mask: np.ndarray,
        max_words: int,
        num_batches: int,
        rng: np.random.Generator,
    ) -> Iterator[_PassageBatch]:
        text_sizes = np.diff(self.words.offsets)
        word_sizes = np.diff(self.bucket_offsets)
        weights = np.sqrt(text_sizes) * mask
        if not weights.any():
            return
        weights /= np.maximum(np.bincount(self.labels, weights), 1)[self.labels]
        for text_idx in rng.choice(
            len(weights), (num_batches, _BATCH_PASSAGES), p=weights / weights.sum()
        ):
            sizes = np.minimum(
                text_sizes[text_idx],
                (max_words ** rng.random(len(text_idx))).astype(np.int64),
            )
            starts = self.words.offsets[text_idx] + rng.integers(
                text_sizes[text_idx] - sizes + 1
            )
            codes = self.words.codes[concat_ranges(starts, sizes)]
            buckets, columns = distinct(
                self.buckets[
                    concat_ranges(self.bucket_offsets[codes], word_sizes[codes])
                ]
            )
            lengths = segment_sum(word_sizes[codes], sizes_to_offsets(sizes), np.int64)
            frequencies = np.zeros((len(text_idx), len(buckets)), np.float32)
            flat_idx = (
                np.repeat(np.arange(len(text_idx)) * len(buckets), lengths) + columns
            )
            np.add.at(
                frequencies.ravel(),
                flat_idx,
                np.repeat(1 / lengths.astype(np.float32), lengths),
            )
            yield _PassageBatch(buckets, frequencies, lengths, self.labels[text_idx])


def _apply_gradient_step(
    embeddings: np.ndarray, output: np.ndarray, batch: _PassageBatch, lr: float
) -> None:
    """Apply one SGD step on the cross-entropy loss. The matrix products are too small to benefit from BLAS threads."""
    hidden = np.einsum("pb,bd->pd", batch.shares, embeddings[batch.buckets])
    logit_grads = _softmax(hidden @ output)
    logit_grads[np.arange(len(logit_grads)), batch.labels] -= 1
    embeddings[batch.buckets] -= np.einsum(
        "pb,pd->bd", batch.shares, lr * logit_grads @ output.T
    )
    output -= lr / len(logit_grads) * hidden.T @ logit_grads


def _calibrate(
    logit_table: np.ndarray, batches: Iterator[_PassageBatch]
) -> tuple[float, float]:
    """Grid-search ``(sharpness, half_length)`` to minimise cross-entropy. Defaults to no scaling without batches."""
    scored = [
        (batch.shares @ logit_table[batch.buckets], batch.lengths, batch.labels)
        for batch in batches
    ]
    if not scored:
        return 1.0, 0.0
    logits, lengths, labels = map(np.concatenate, zip(*scored, strict=True))

    def loss(params: tuple[float, float]) -> float:
        sharpness, half_length = params
        probs = _softmax(
            logits * (sharpness * lengths / (lengths + half_length))[:, None]
        )
        return -np.log(probs[np.arange(len(labels)), labels] + 1e-12).mean()

    return min(
        product(
            np.geomspace(1 / 8, 32, 33).tolist(),
            [0.0, *np.geomspace(4, 4096, 11).tolist()],
        ),
        key=loss,
    )


def _hash_subwords(words: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's character n-grams, including boundary markers, into a ragged array of bucket indices."""
    code_points, offsets = to_code_points(words)
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(code_points)
    )
    is_valid = remaining_chars[:, None] > np.arange(_MAX_SUBWORD_LENGTH)
    # Skip boundary-marker unigrams, which occur in every word of every language.
    is_valid[offsets[:-1], 0] = is_valid[offsets[1:] - 1, 0] = False
    buckets = np.empty(is_valid.shape, np.int32)
    hashes = np.zeros(len(code_points), np.uint64)
    for step in range(_MAX_SUBWORD_LENGTH):
        hashes = (hashes + np.roll(code_points, -step)) * _HASH_MULTIPLIER
        buckets[:, step] = (hashes >> np.uint64(32)) * np.uint64(
            num_buckets
        ) >> np.uint64(32)
    return buckets[is_valid], sizes_to_offsets(
        segment_sum(is_valid.ravel(), offsets * _MAX_SUBWORD_LENGTH, np.int64)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)
