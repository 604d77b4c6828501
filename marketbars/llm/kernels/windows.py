"""Index the sliding word windows of benchmark items by hash and scan texts for matches."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketbars.llm.kernels import ragged

_SLICE_BYTES = 4 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Lowercases A-Z and maps non-alphanumeric ASCII to zero, which marks a word separator.
_BYTE_NORMALIZATION_TABLE = np.array(
    [n if n > 127 else ord(chr(n).lower()) * chr(n).isalnum() for n in range(256)],
    np.uint8,
)


class Words(NamedTuple):
    """Normalized words of a text batch, their byte spans and each text's first word index."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class WindowSet(NamedTuple):
    """Distinct windows sorted by hash, each mapped to the items that contain it.

    A window is a row of 1-based indices into `vocabulary`, padded with zeros.
    """

    vocabulary: pa.Array
    widths: list[int]
    hashes: np.ndarray
    windows: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def split(texts: pa.Array) -> Words:
    data, offsets = ragged.to_utf8_buffers(texts)
    data = _BYTE_NORMALIZATION_TABLE[data]
    in_word = data != 0
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    values = ragged.to_binary_array(
        data[in_word], ragged.lengths_to_offsets(ends - starts)
    )
    return Words(values, starts, ends, np.searchsorted(starts, offsets))


def build_window_set(item_ids: pa.Array, texts: pa.Array, width: int) -> WindowSet:
    """Index all `width`-word windows in the items. A shorter item forms a single window."""
    words = split(texts.fill_null(""))
    ids = item_ids.dictionary_encode(null_encoding="encode")
    encoded = words.values.dictionary_encode()
    n_words = np.diff(words.offsets)
    widths = np.minimum(n_words, width)
    n_windows = (n_words - widths + 1) * (n_words > 0)
    starts = ragged.expand_ranges(words.offsets[:-1], n_windows)
    item_idx = np.repeat(np.arange(len(texts)), n_windows)
    windows = _windows_at(
        encoded.indices.to_numpy() + 1, starts, widths[item_idx], width
    )
    distinct_windows, window_idx = np.unique(windows, axis=0, return_inverse=True)
    hashes = hash_windows(distinct_windows)
    order = np.argsort(hashes)
    window_idx, item_idx = _distinct_pairs(
        np.argsort(order)[window_idx], ids.indices.to_numpy()[item_idx]
    )
    return WindowSet(
        vocabulary=encoded.dictionary,
        widths=np.unique(widths[widths > 0]).tolist(),
        hashes=hashes[order],
        windows=distinct_windows[order],
        item_offsets=np.searchsorted(window_idx, np.arange(len(order) + 1)),
        items=item_idx,
        item_ids=ids.dictionary,
    )


def hash_windows(windows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(windows), np.uint64)
    for column in windows.T:
        hashes = (hashes + column.astype(np.uint64)) * _HASH_MULTIPLIER
    return hashes


def scan_batches(
    batches: Iterator[pa.Array], window_set: WindowSet
) -> Iterator[pa.Array]:
    """Yield each text's `n_words`, the `spans` covered by matching windows and their `item_ids`."""
    for texts in ragged.split_text_batches(batches, _SLICE_BYTES):
        words = split(texts)
        starts, window_idx = _find_occurrences(words, window_set)
        columns = [
            pa.array(np.diff(words.offsets)),
            _merge_spans(
                texts,
                words,
                starts,
                starts + np.count_nonzero(window_set.windows[window_idx], axis=1),
            ),
            _item_ids(
                ragged.positions_to_rows(starts, words.offsets),
                window_idx,
                window_set,
                len(texts),
            ),
        ]
        yield pa.StructArray.from_arrays(columns, ["n_words", "spans", "item_ids"])


def _find_occurrences(words: Words, window_set: WindowSet) -> np.ndarray:
    """Return the start word and window index of each match, sorted by position.

    Hash matches are verified word by word to rule out collisions.
    """
    word_ids = (
        pc.index_in(words.values, window_set.vocabulary).fill_null(-1).to_numpy() + 1
    )
    position = np.arange(len(word_ids))
    text_end = np.repeat(words.offsets[1:], np.diff(words.offsets))
    # A window cannot extend past the end of its text or include an out-of-vocabulary word.
    max_widths = (
        np.minimum.accumulate(np.where(word_ids, text_end, position)[::-1])[::-1]
        - position
    )
    matches = [np.empty((2, 0), np.int64)]
    for width in window_set.widths:
        starts = np.flatnonzero(max_widths >= width)
        candidates = _windows_at(word_ids, starts, width, window_set.windows.shape[1])
        hashes = hash_windows(candidates)
        first_idx = np.searchsorted(window_set.hashes, hashes)
        hits = np.flatnonzero(window_set.hashes.take(first_idx, mode="clip") == hashes)
        n_equal = (
            np.searchsorted(window_set.hashes, hashes[hits], "right") - first_idx[hits]
        )
        window_idx = ragged.expand_ranges(first_idx[hits], n_equal)
        hits = np.repeat(hits, n_equal)
        is_match = (window_set.windows[window_idx] == candidates[hits]).all(axis=1)
        matches.append(np.stack([starts[hits], window_idx])[:, is_match])
    matches = np.hstack(matches)
    return matches[:, np.argsort(matches[0])]


def _windows_at(
    word_ids: np.ndarray,
    starts: np.ndarray,
    widths: np.ndarray | int,
    padded_width: int,
) -> np.ndarray:
    windows = np.zeros((len(starts), padded_width), np.int32, order="F")
    for column in range(padded_width):
        windows[:, column] = word_ids.take(starts + column, mode="clip") * (
            column < widths
        )
    return windows


def _merge_spans(
    texts: pa.Array, words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge overlapping word ranges into spans with word and code point offsets."""
    ends = np.maximum.accumulate(ends)
    is_span_start = starts >= np.append(0, ends)[:-1]
    starts, ends = starts[is_span_start], ends[np.roll(is_span_start, -1)]
    row = ragged.positions_to_rows(starts, words.offsets)
    data, offsets = ragged.to_utf8_buffers(texts)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    text_start, char_start, char_end = (
        byte_offset - np.searchsorted(continuations, byte_offset)
        for byte_offset in (offsets[row], words.starts[starts], words.ends[ends - 1])
    )
    columns = [
        starts - words.offsets[row],
        ends - words.offsets[row],
        char_start - text_start,
        char_end - text_start,
    ]
    spans = pa.StructArray.from_arrays(
        [column.astype(np.int32) for column in columns],
        ["first_word", "end_word", "start", "end"],
    )
    return ragged.to_list_array(spans, row, len(texts))


def _item_ids(
    row: np.ndarray, window_idx: np.ndarray, window_set: WindowSet, n_rows: int
) -> pa.Array:
    row, window_idx = _distinct_pairs(row, window_idx)
    starts = window_set.item_offsets[window_idx]
    n_items = window_set.item_offsets[window_idx + 1] - starts
    row, item_idx = _distinct_pairs(
        np.repeat(row, n_items), window_set.items[ragged.expand_ranges(starts, n_items)]
    )
    return ragged.to_list_array(window_set.item_ids.take(item_idx), row, n_rows)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first.astype(np.int64) << 32 | second), 1 << 32)
