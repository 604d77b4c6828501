"""Pack pieces of tokenized documents into context windows with the minimum bin slack heuristic."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketbars.llm.kernels import encoding, ragged, words

_POOL_PIECES = 4096
_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, index: int) -> tuple[Piece, Piece]:
        head = self._replace(ids=self.ids[:index])
        return head, self._replace(start=self.start + index, ids=self.ids[index:])


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], target: int
) -> dict[int, int]:
    """Choose a count for each (length, available) pair to maximise the sum without exceeding `target`.

    Bit n of `reachable` is set if some subset of the items seen so far sums to n. Counts are recovered
    by backtracking through the earlier bitsets, using as few of the later lengths as possible.
    """
    reachable = 1
    mask = (2 << target) - 1
    history = []
    for length, available in length_counts:
        if reachable >> target:
            break
        history.append((length, reachable))
        remaining = min(available, target // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            reachable |= (reachable << group_size * length) & mask
            remaining = remaining - group_size
            group_size = 2 * group_size
    total, selected = reachable.bit_length() - 1, {}
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            total -= length
            selected[length] = selected.get(length, 0) + 1
    return selected


class PiecePool:
    """A buffer of pieces not yet packed into a window, indexed by length."""

    def __init__(self, capacity: int, max_slack: int) -> None:
        self._capacity = capacity
        self._max_slack = max_slack
        self._pieces: dict[int, list[Piece]] = {}
        self._lengths: list[int] = []
        self.size = 0

    def add(self, piece: Piece) -> None:
        if len(piece.ids) not in self._pieces:
            insort(self._lengths, len(piece.ids))
        self._pieces.setdefault(len(piece.ids), []).append(piece)
        self.size += 1

    def take_window(self) -> list[Piece]:
        """Remove and return the longest piece plus the pieces that minimise the window's slack.

        If the slack still exceeds `max_slack`, split another piece to fill it and return the
        remainder to the pool.
        """
        window = [self._take(self._lengths[-1])]
        slack = self._capacity - len(window[0].ids)
        candidate_lengths = self._lengths[: bisect_right(self._lengths, slack)]
        length_counts = (
            (length, len(self._pieces[length]))
            for length in reversed(candidate_lengths)
        )
        for length, n_pieces in solve_subset_sum(length_counts, slack).items():
            window += [self._take(length) for _ in range(n_pieces)]
            slack -= length * n_pieces
        if slack > self._max_slack and self.size:
            head, tail = self._take(self._lengths[-1]).cut(slack)
            window.append(head)
            self.add(tail)
        return window

    def _take(self, length: int) -> Piece:
        piece = self._pieces[length].pop()
        if not self._pieces[length]:
            del (
                self._pieces[length],
                self._lengths[bisect_right(self._lengths, length) - 1],
            )
        self.size -= 1
        return piece


def pack_partition(
    batches: Iterator[pa.RecordBatch],
    tokenizer_definition: str,
    capacity: int,
    eos_id: int,
    max_slack: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition of (`doc_id`, `text`, `first_sequence`) rows and yield the packed pieces."""
    batches = (batch for batch in batches if batch.num_rows)
    first_batch = next(batches, None)
    if first_batch is None:
        return
    sequence_ids = count(first_batch["first_sequence"][0].as_py())
    pool = PiecePool(capacity, max_slack)
    for documents in _tokenize_batches(
        chain([first_batch], batches), tokenizer_definition, eos_id
    ):
        windows = []
        for remainder in documents:
            while len(remainder.ids) > capacity:
                head, remainder = remainder.cut(capacity)
                windows.append([head])
            # Copy the slice so that the buffered remainder does not keep a long document in memory.
            pool.add(remainder._replace(ids=remainder.ids.copy()))
        while pool.size > max(_POOL_PIECES, capacity):
            windows.append(pool.take_window())
        yield _to_record_batch(windows, sequence_ids)
    windows = []
    while pool.size:
        windows.append(pool.take_window())
    yield _to_record_batch(windows, sequence_ids)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_definition: str, eos_id: int
) -> Iterator[list[Piece]]:
    cache = words.WordCache(encoding.WordEncoder(tokenizer_definition))
    eos = np.array([eos_id], np.uint32)
    for batch in batches:
        texts = batch["text"].fill_null("")
        for chunk in ragged.chunk_by_size(
            pc.binary_length(texts).to_numpy(), words.SLICE_BYTES
        ):
            chunk_words, offsets = words.split_words(texts[chunk])
            encoded = cache.look_up(chunk_words)
            ids_per_doc = np.split(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[offsets[1:-1]]
            )
            yield [
                Piece(doc_id, len(ids) + 1, 0, np.concatenate([ids, eos], dtype="<u4"))
                for doc_id, ids in zip(batch["doc_id"][chunk].to_pylist(), ids_per_doc)
            ]


def _to_record_batch(
    windows: list[list[Piece]], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for doc_id, doc_tokens, start, ids in window:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(PIECE_SCHEMA)))
