"""Count hashed byte n-grams of whole texts and use them to score and decode language codewords."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketbars.llm.kernels import ragged

_HASH_BITS = 17
BUCKETS = 1 << _HASH_BITS
_NGRAM_SIZES = (2, 3, 4)
_SLICE_BYTES = 4 << 20
_BLOCK_BYTES = 1 << 16
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_TWO_SPACES = 0x2020
# Smoothing: add this many zero-weight n-grams so that very short texts cannot get a large margin.
_NEUTRAL_NGRAMS = 10

_BYTE_NORMALIZATION_TABLE = np.array(
    [n if n > 127 or chr(n).isalpha() else 32 for n in range(256)], np.uint8
)


def _blocks(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, list[np.ndarray]]]:
    """Yield the row slice, text start offsets and buckets per n-gram size for each block of bytes.

    Non-letter ASCII is treated as a space. N-grams that start with two spaces go to bucket zero,
    including those that would cross a text boundary.
    """
    space = pa.scalar(" ", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, space)
    data, offsets = ragged.to_utf8_buffers(padded)
    normalized = np.append(_BYTE_NORMALIZATION_TABLE[data], np.full(3, 32, np.uint8))
    four_grams = np.ndarray(len(data), "<u4", normalized, strides=(1,))
    for row_slice in ragged.chunk_by_size(np.diff(offsets), _BLOCK_BYTES):
        end = offsets[row_slice.stop]
        for start in range(offsets[row_slice.start], end, _BLOCK_BYTES):
            ngrams = four_grams[start : min(start + _BLOCK_BYTES, end)].copy()
            ngrams[ngrams & 0xFFFF == _TWO_SPACES] = 0
            masked = (ngrams & np.uint32(256**size - 1) for size in _NGRAM_SIZES)
            buckets = [ngram * _GOLDEN_RATIO >> 32 - _HASH_BITS for ngram in masked]
            yield row_slice, np.maximum(offsets[row_slice] - start, 0), buckets


def count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts `n` per `language` and `bucket` from rows of `language` and `text`."""
    for batch in batches:
        for language in batch["language"].unique():
            counts = np.zeros(BUCKETS, np.int64)
            language_texts = batch["text"].filter(pc.equal(batch["language"], language))
            for texts in ragged.split_text_batches([language_texts], _SLICE_BYTES):
                for _, _, buckets in _blocks(texts):
                    counts += np.bincount(np.concatenate(buckets), minlength=BUCKETS)
            used_buckets = np.flatnonzero(counts[1:]) + 1
            columns = [
                pa.repeat(language, len(used_buckets)),
                used_buckets,
                counts[used_buckets],
            ]
            yield pa.record_batch(columns, ["language", "bucket", "n"])


def compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return the smoothed mean n-gram weight per text and bit. Positive predicts a set bit."""
    sums = np.zeros((len(texts), weights.shape[1]))
    ngram_counts = np.zeros(len(texts))
    for row_slice, starts, buckets in _blocks(texts):
        position_weights = weights.take(buckets[0], axis=0)
        for ngram_buckets in buckets[1:]:
            position_weights += weights.take(ngram_buckets, axis=0)
        sums[row_slice] += np.add.reduceat(position_weights, starts)
        ngram_counts[row_slice] += len(buckets) * np.add.reduceat(
            buckets[0] != 0, starts, dtype=np.int32
        )
    return sums / (ngram_counts[:, None] + _NEUTRAL_NGRAMS)


def predict_bits(
    batches: Iterator[pa.Array], weights: np.ndarray
) -> Iterator[pa.Array]:
    for texts in ragged.split_text_batches(batches, _SLICE_BYTES):
        yield pa.array(list(compute_margins(texts, weights) > 0), pa.list_(pa.bool_()))


def decode(
    bit_margins: np.ndarray, codewords: np.ndarray, loss_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the codeword with the lowest weighted exponential loss, and its score.

    The score is the relative loss reduction compared with the second-best codeword.
    """
    losses = np.exp(-bit_margins) @ (loss_weights * codewords).T
    losses += np.exp(bit_margins) @ (loss_weights * ~codewords).T
    best_loss, second_loss = np.partition(losses, 1, axis=1)[:, :2].T
    return losses.argmin(axis=1), np.round(1 - best_loss / second_loss, 9)


def predict_languages(
    batches: Iterator[pa.Array],
    weights: np.ndarray,
    codewords: np.ndarray,
    loss_weights: np.ndarray,
) -> Iterator[pa.Array]:
    """Yield each text's `language` index and `score`, or null and zero if it has no letters."""
    for texts in ragged.split_text_batches(batches, _SLICE_BYTES):
        if len(codewords) > 1:
            language, score = decode(
                compute_margins(texts, weights), codewords, loss_weights
            )
        else:
            language = np.zeros(len(texts), np.int64)
            score = np.ones(len(texts)) * len(codewords)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        columns = [
            pa.array(language, pa.int32(), mask=~has_letter),
            pa.array(score * has_letter),
        ]
        yield pa.StructArray.from_arrays(columns, ["language", "score"])
