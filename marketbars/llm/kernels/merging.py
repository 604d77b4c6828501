"""Vectorized byte-pair encoding (BPE) of pre-tokens, merged in rounds over one ragged array."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from marketbars.llm.kernels import ragged, words

_NO_MERGE = np.iinfo(np.int32).max
_SLOT_BITS = 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Byte-level BPE maps visible bytes to themselves and all others to code points above 255.
_IS_VISIBLE_BYTE = np.array(
    [chr(byte).isprintable() and byte != 32 for byte in range(256)]
)
_BYTE_TO_CODE_POINT = np.where(
    _IS_VISIBLE_BYTE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE_BYTE)
)


class MergeTable:
    """The base alphabet and ranked merges of a byte-level BPE model."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        # Most pairs need a single hash lookup. Only collisions fall back to binary search.
        slots = _hash_to_slots(pairs[order])
        self._places = np.full(1 << _SLOT_BITS, len(pairs), np.int32)
        self._places[slots] = np.where(
            np.bincount(slots)[slots] > 1, -1, np.arange(len(pairs))
        )

        alphabet = [token for token in vocab if len(token) == 1]
        code_points = [ord(char) for char in alphabet]
        self._inner, self._final = np.zeros((2, max(code_points) + 1), np.int32)
        self._inner[code_points] = [vocab[char] for char in alphabet]
        self._final[code_points] = [vocab[char + word_suffix] for char in alphabet]

    def count_symbols(self, pre_tokens: list[str]) -> np.ndarray:
        """Count the symbols left after merging each pre-token, given in the model's alphabet."""
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        return self._survivors(code_points, lengths).value_lengths().to_numpy()

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token, given as raw bytes."""
        data, offsets = ragged.to_utf8_buffers(pre_tokens)
        return self._survivors(_BYTE_TO_CODE_POINT[data], np.diff(offsets))

    def _survivors(self, code_points: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Apply BPE merges to each code point sequence and return the resulting symbols.

        In every round, each sequence merges all occurrences of its lowest-ranked pair. Sequences
        with no mergeable pair left are removed from the working arrays.
        """
        active_rows = np.arange(len(lengths))
        last_idx = np.cumsum(lengths) - 1
        symbols = self._inner[code_points]
        symbols[last_idx] = self._final[code_points[last_idx]]
        ranks = self._ranks_at(symbols, np.arange(len(symbols)))
        finished = [(active_rows[:0], lengths[:0], symbols[:0])]
        while len(active_rows):
            offsets = ragged.lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks != _NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            finished.append(
                (active_rows[~can_merge], lengths[~can_merge], symbols[~keep_mask])
            )
            merge_idx = _drop_overlapping_merges(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            keep_mask[merge_idx + 1] = False
            lengths = lengths - np.diff(np.searchsorted(merge_idx, offsets))
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active_rows = active_rows[can_merge]
            lengths = lengths[can_merge]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks_at(symbols, stale_idx)
        rows, lengths, symbols = map(np.concatenate, zip(*finished))
        offsets = ragged.lengths_to_offsets(lengths).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, symbols.view(np.uint32)).take(
            np.argsort(rows)
        )

    def _ranks_at(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        pairs = symbols[positions].astype(np.int64) << 32 | symbols.take(
            positions + 1, mode="clip"
        )
        pair_idx = self._places[_hash_to_slots(pairs)]
        collisions = np.flatnonzero(pair_idx < 0)
        pair_idx[collisions] = np.searchsorted(self._pairs, pairs[collisions])
        return np.where(
            self._pairs[pair_idx] == pairs, self._ranks[pair_idx], _NO_MERGE
        )


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * _HASH_MULTIPLIER >> 64 - _SLOT_BITS).view(np.int64)


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so only the first pair in `aaa` merges."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


class TokenCounter:
    """Counts tokens per text, using the tokenizer library only to normalize and pre-tokenize."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._table = MergeTable(config["model"])
        self._normalize = (
            tokenizer.normalizer.normalize_str if config["normalizer"] else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        pre_tokens, offsets, n_added = [], [0], []
        for text in texts.to_pylist():
            parts = self._added.split(text)
            for part in parts:
                pre_tokens += [
                    token for token, _ in self._pre_tokenize(self._normalize(part))
                ]
            offsets.append(len(pre_tokens))
            n_added.append(len(parts) - 1)
        cumulative_counts = ragged.lengths_to_offsets(
            self._table.count_symbols(pre_tokens)
        )
        return pa.array(
            np.diff(cumulative_counts[offsets]) + np.array(n_added, np.int64)
        )


def count_tokens_in_batches(
    batches: Iterator[pa.Array], tokenizer_json: str
) -> Iterator[pa.Array]:
    cache = None
    for texts in ragged.split_text_batches(batches, words.SLICE_BYTES):
        cache = cache or words.WordCache(TokenCounter(tokenizer_json))
        flat_words, offsets = words.split_words(texts)
        yield pa.array(
            np.diff(
                ragged.lengths_to_offsets(cache.look_up(flat_words).to_numpy())[offsets]
            )
        )
