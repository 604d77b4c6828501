"""SimHash fingerprinting and exact Hamming distance comparison between tiles of fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash

_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 16
_EDGE_BATCH_SIZE = 1 << 20


def compute_simhash(text: bytes, shingle_words: int, seed: int) -> int:
    """Return the bits set in over half of the text's shingle hashes, as a signed 64-bit integer."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(seed))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def fingerprint_batches(
    batches: Iterator[pa.Array], shingle_words: int, seed: int
) -> Iterator[pa.Array]:
    for batch in batches:
        texts = (text.as_py() or b"" for text in batch.cast(pa.large_binary()))
        yield pa.array(
            [compute_simhash(text, shingle_words, seed) for text in texts], pa.int64()
        )


def link_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges with the same connected components as all matches within `radius` in tile pairs.

    Matches are reduced to a forest incrementally, so a dense cluster never emits all its pairs.
    """
    for batch in batches:
        edges, n_pending = [np.empty((2, 0), np.int64)], 0
        for left, right in zip(batch["left"], batch["right"]):
            for pairs in _find_pairs_within_radius(
                left.values.to_numpy(), right.values.to_numpy(), radius
            ):
                edges.append(pairs)
                n_pending += pairs.shape[1]
                if n_pending > _EDGE_BATCH_SIZE:
                    edges = [star_forest(np.hstack(edges))]
                    n_pending = 0
        yield pa.record_batch(list(star_forest(np.hstack(edges))), ["one", "other"])


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    chunk_size = max(1, _PAIR_BATCH_SIZE // len(right))
    for start in range(0, len(left), chunk_size):
        chunk = left[start : start + chunk_size]
        distances = np.bitwise_count((chunk[:, None] ^ right).view(np.uint64))
        rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
        if len(rows):
            yield np.stack([chunk[rows], right[columns]])


def star_forest(edges: np.ndarray) -> np.ndarray:
    """Link all other nodes of each connected component of `edges` (2 x n) to its smallest node."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return np.stack([nodes[leaves], nodes[root[leaves]]])
