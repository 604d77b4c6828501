"""Language identification with error-correcting output codes.

Each language is assigned a codeword. For each bit, a naive Bayes classifier over hashed byte
n-grams separates the languages that have the bit set from those that do not. A text is assigned the
language whose codeword is closest to its margins under loss-weighted decoding (Escalera, Pujol and
Radeva, 2010), which weights each bit by its classifier's accuracy on that language.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.errors import DataError
from marketbars.llm.frames import apply_kernel
from marketbars.llm.kernels import ngrams
from marketbars.sources.scratch import materialize

UNDETERMINED = "und"
# Together with `ngrams.BUCKETS`, bounds the size of the collected counts and the broadcast model.
MAX_LANGUAGES = 256
_MAX_EXHAUSTIVE_LANGUAGES = 6
_SMOOTHING = 0.1 / ngrams.BUCKETS


class LanguageModel(NamedTuple):
    """Trained language classifier whose matrices have one column per codeword bit.

    `codewords` and `trust` (the decoding weights) have one row per language, and `weights` has one
    row per n-gram bucket.
    """

    languages: Sequence[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def make_codewords(n_languages: int) -> np.ndarray:
    """Build the code matrix, with one codeword per language.

    For a small number of languages the code is exhaustive. Otherwise it is the random candidate
    with the largest minimum Hamming distance.
    """
    if n_languages < 2:
        return np.zeros((n_languages, 0), bool)
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** (n_languages - 1))
        return (splits >> np.arange(n_languages)[:, None] & 1).astype(bool)
    n_bits = math.ceil(10 * math.log2(n_languages))
    rng = np.random.default_rng(0)
    balanced_code = np.tile(np.arange(n_languages)[:, None] % 2 == 0, n_bits)
    pairs = np.triu_indices(n_languages, 1)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(50))
    return max(
        candidates, key=lambda code: (code[:, None] != code).sum(axis=2)[pairs].min()
    )


def train(documents: DataFrame, sample_per_language: int = 4000) -> LanguageModel:
    """Train a model on the rows that have both `lang` and `text`.

    Samples about `sample_per_language` full texts per language (all of them if there are fewer) by
    hashing `doc_id` and `text`, then deduplicates the sample. If there are no usable rows, the
    model has no languages.
    """
    labelled = documents.filter("lang IS NOT NULL")
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise DataError(
            f"the documents are labelled with over {MAX_LANGUAGES} languages"
        )
    labels = sorted(doc_counts)
    label_index = (
        F.array_position(_string_array_literal(labels), F.col("lang")).cast("int") - 1
    )
    doc_count = F.get(
        F.lit([doc_counts[label] for label in labels]).cast("array<bigint>"),
        label_index,
    )
    candidates = labelled.filter(
        F.pmod(F.xxhash64("doc_id", "text"), doc_count) < sample_per_language
    )
    with_letters = candidates.filter(F.col("text").rlike(r"\p{L}"))
    sample = materialize(
        with_letters.select(label_index.alias("language"), _valid_text()).distinct()
    )

    ngram_counts = _count_ngrams(sample, len(labels))
    observed_indices = np.flatnonzero(ngram_counts.any(axis=1))
    codewords = make_codewords(len(observed_indices))
    weights = _fit_bit_classifiers(ngram_counts[observed_indices], codewords)
    positive_rates = _share_of_set_bits(sample, weights, len(labels))[observed_indices]
    # Clamp the accuracy to avoid dividing by zero for a language that no classifier gets right.
    accuracy = np.maximum(np.where(codewords, positive_rates, 1 - positive_rates), 0.01)
    decoding_weights = accuracy / accuracy.sum(axis=1, keepdims=True)
    return LanguageModel(
        [labels[i] for i in observed_indices], codewords, weights, decoding_weights
    )


def with_language(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.05
) -> DataFrame:
    """Add `lang_pred`, `score` and `ambiguous` columns, using the full `text` as the only input.

    The score, from 0 to 1, is the relative gap between the losses of the best and second-best
    codewords. Texts scoring below `min_score` are ambiguous, and ties are broken by language name.
    A text that is null or has no letters is labelled `und`, scores 0 and is ambiguous. Other texts
    are never ambiguous if the model has one language or none; with none, they are also `und`.
    Rows are classified independently without a shuffle. Empty input gives an empty result.
    """
    return documents.withColumns(_build_prediction_columns(documents, model, min_score))


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.05
) -> DataFrame:
    """Filter out the rows that `with_language` flags as ambiguous, leaving the rest unchanged."""
    return documents.filter(
        ~_build_prediction_columns(documents, model, min_score)["ambiguous"]
    )


def _build_prediction_columns(
    documents: DataFrame, model: LanguageModel, min_score: float
) -> dict[str, Column]:
    sc = documents.sparkSession.sparkContext
    broadcast_model = sc.broadcast((model.weights, model.codewords, model.trust))
    prediction = apply_kernel(
        _valid_text(),
        lambda batches: ngrams.predict_languages(batches, *broadcast_model.value),
        "struct<language: int, score: double>",
    )
    label = F.get(_string_array_literal(model.languages), prediction["language"])
    is_low_confidence = (prediction["score"] < min_score) & F.lit(
        len(model.languages) > 1
    )
    return {
        "lang_pred": F.coalesce(label, F.lit(UNDETERMINED)),
        "score": prediction["score"],
        "ambiguous": prediction["language"].isNull() | is_low_confidence,
    }


def _count_ngrams(sample: DataFrame, n_languages: int) -> np.ndarray:
    partial_counts = sample.mapInArrow(
        ngrams.count_by_language, "language int, bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("language", "bucket").agg(F.sum("n"))
    return _as_matrix(totals, n_languages, ngrams.BUCKETS)


def _fit_bit_classifiers(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Compute the log odds of each bit being set per bucket, weighting all languages equally."""
    frequencies = (counts / counts.sum(axis=1, keepdims=True)).T
    p_set, p_unset = (
        frequencies @ (mask / mask.sum(axis=0)) for mask in (codewords, ~codewords)
    )
    return np.log((p_set + _SMOOTHING) / (p_unset + _SMOOTHING)).astype(
        np.float32, order="C"
    )


def _share_of_set_bits(
    sample: DataFrame, weights: np.ndarray, n_languages: int
) -> np.ndarray:
    broadcast_weights = sample.sparkSession.sparkContext.broadcast(weights)
    bits = apply_kernel(
        "text",
        lambda batches: ngrams.predict_bits(batches, broadcast_weights.value),
        "array<boolean>",
    )
    predictions = sample.select("language", F.posexplode(bits).alias("bit", "is_set"))
    positive_rates = predictions.groupBy("language", "bit").agg(
        F.avg(F.col("is_set").cast("int"))
    )
    return _as_matrix(positive_rates, n_languages, weights.shape[1])


def _as_matrix(entries: DataFrame, n_rows: int, n_columns: int) -> np.ndarray:
    row_indices, col_indices, values = (
        column.to_numpy() for column in entries.toArrow().columns
    )
    matrix = np.zeros((n_rows, n_columns))
    matrix[row_indices, col_indices] = values
    return matrix


def _valid_text() -> Column:
    return F.make_valid_utf8("text").alias("text")


def _string_array_literal(values: Sequence[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")
