"""Word splitting and caching, so that a task tokenizes each distinct word only once."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from marketbars.llm.kernels import ragged

SLICE_BYTES = 4 << 20
_MEMO_BYTES = 16 << 20
_WORD_BATCH_SIZE = 1 << 15

WORD_ENDS = "\n,."
ADDED_TOKEN_STARTS = "<["
# Bytes that can start a UTF-8 whitespace character or an added token.
_IS_INVALID_WORD_START = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3, *ADDED_TOKEN_STARTS.encode()]
)
_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the flat word array and each text's offset into it.

    Splits occur before a space and on both sides of a newline when a visible character follows, and
    between a letter and one of `WORD_ENDS`. No pre-token spans a boundary, so tokenizing the words
    gives the same result as tokenizing the full text.
    """
    data, offsets = ragged.to_utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    delimiter_positions = (
        np.flatnonzero(data[:-1] == delimiter) for delimiter in b" \n"
    )
    spaces, newlines = (
        pos[~(_IS_INVALID_WORD_START[data[pos + 1]] | is_boundary[pos + 1])]
        for pos in delimiter_positions
    )
    is_boundary[spaces] = is_boundary[newlines] = is_boundary[newlines + 1] = True
    word_ends = np.flatnonzero(np.isin(data[1:], list(WORD_ENDS.encode()), kind="sort"))
    is_boundary[word_ends[_IS_ASCII_LETTER[data[word_ends]]] + 1] = True
    word_offsets = np.flatnonzero(is_boundary)
    return ragged.to_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, offsets
    )


class WordCache:
    """Per-word cache of `compute` results that is cleared when it exceeds its size limit."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = compute
        self._words = pa.array([], pa.large_binary())
        self._results = compute(pa.array([], pa.large_string()))

    def look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes > _MEMO_BYTES:
            self._words, self._results = self._words[:0], self._results[:0]
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = encoded.dictionary
        new_words = self._words[n_cached:].cast(pa.large_string())
        new_results = [
            self._compute(new_words[start : start + _WORD_BATCH_SIZE])
            for start in range(0, len(new_words), _WORD_BATCH_SIZE)
        ]
        self._results = pa.concat_arrays([self._results, *new_results])
        return self._results.take(encoded.indices[n_cached:])
