"""Build suffix arrays over token streams and find substrings shared across streams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from marketbars.llm.kernels import ragged


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic suffix order, using prefix doubling.

    Each round sorts only the suffixes whose ranks are still tied.
    """
    order = np.argsort(tokens)
    slots = np.arange(len(tokens))
    keys = tokens[order]
    rank = np.zeros(len(tokens) + 1, np.int64)
    step = 1
    while len(slots):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[order[slots]] = np.maximum.accumulate(slots * is_group_start) + 1
        slots = slots[~(is_group_start & np.append(is_group_start[1:], True))]
        tied = order[slots]
        keys = rank[tied] << 32 | rank.take(tied + step, mode="clip")
        sort_idx = np.argsort(keys)
        order[slots], keys, step = tied[sort_idx], keys[sort_idx], 2 * step
    return order


def find_shared_substrings(
    streams: list[np.ndarray], width: int, min_streams: int
) -> np.ndarray:
    """Return one row per distinct `width`-token substring found in at least `min_streams` streams.

    Together they cover exactly the substrings of `width` or more tokens that meet this threshold.
    Each is a suffix array interval in which adjacent suffixes share a prefix of `width` tokens.
    """
    encoded = pa.array(np.concatenate(streams)).dictionary_encode()
    vocab = encoded.dictionary.to_numpy()
    token_ids = encoded.indices.to_numpy()
    ends = ragged.lengths_to_offsets([len(stream) for stream in streams])[1:]
    # End each stream with a unique sentinel so that no common prefix crosses a stream boundary.
    tokens = np.insert(token_ids, ends, len(vocab) + np.arange(len(streams)))
    offsets = np.append(0, ends + np.arange(len(streams)) + 1)
    suffix_array = build_suffix_array(tokens)

    matches = np.arange(1, len(tokens))
    for step in range(width):
        matches = matches[
            tokens[suffix_array[matches] + step]
            == tokens[suffix_array[matches - 1] + step]
        ]
    interval_starts = np.delete(np.arange(len(tokens)), matches)
    sizes = np.diff(interval_starts, append=len(tokens))
    interval_starts = interval_starts[sizes >= min_streams]
    sizes = sizes[sizes >= min_streams]

    interval_idx = np.repeat(np.arange(len(interval_starts)), sizes)
    stream_idx = ragged.positions_to_rows(
        suffix_array[ragged.expand_ranges(interval_starts, sizes)], offsets
    )
    n_streams = np.bincount(
        np.unique(interval_idx << 32 | stream_idx) >> 32, minlength=len(interval_starts)
    )
    starts = suffix_array[interval_starts[n_streams >= min_streams]]
    starts = starts[
        starts + width < offsets[ragged.positions_to_rows(starts, offsets) + 1]
    ]
    return vocab[tokens[starts[:, None] + np.arange(width)]]
