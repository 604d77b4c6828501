"""Kernels for tokenizing pages, detecting per-host boilerplate phrases and extracting main text."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import xxhash

from marketbars.llm.kernels import markup, ragged, suffixes

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Drop a whole block when template phrases cover at least this share of its words.
_COVERAGE_THRESHOLD = 0.6
_MIN_TEXT_SHARE = 0.25

# Maps each container that starts with a template block to whether that block is its title.
Boxes = dict[markup.Element, bool]


def token_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize rows of `host` and `html`, replacing the HTML with a `stream` of tags and words.

    Pages with the same text `digest` are duplicates. Each batch is deduplicated, keeping the
    lexicographically smallest stream, so that duplicates do not skew the downstream shuffle.
    """
    row_type = pa.struct(
        {"host": pa.string(), "digest": pa.binary(), "stream": pa.string()}
    )
    for batch in batches:
        min_streams: dict[tuple[str, bytes], str] = {}
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            page = markup.parse(html.as_py() or "")
            if page.blocks:
                key, stream = (
                    host,
                    xxhash.xxh3_128_digest(_join_block_text(page.blocks)),
                ), _to_token_stream(page)
                min_streams[key] = min(stream, min_streams.get(key, stream))
        rows = [(*key, stream) for key, stream in min_streams.items()]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def repeated_phrases(
    batches: Iterator[pa.RecordBatch], width: int, min_share: float
) -> Iterator[pa.RecordBatch]:
    """Yield the `phrases` found in at least `min_share` of each (`host`, `part`) group's streams.

    The rows of each group must be contiguous.
    """
    rows = chain.from_iterable(
        zip(
            *(batch[name].to_pylist() for name in ("host", "parts", "part")),
            batch["stream"],
        )
        for batch in batches
    )
    for (host, n_parts, _), group in groupby(rows, key=lambda row: row[:-1]):
        streams = [_token_hashes(row[-1].as_py()) for row in group]
        # A phrase found on a single page can be a candidate only when the host is split into parts.
        min_pages = max(
            math.ceil(min_share * len(streams) - 1e-9), 1 if n_parts > 1 else 2
        )
        if min_pages <= len(streams):
            substrings = suffixes.find_shared_substrings(streams, width, min_pages)
            phrases = (substrings @ _hash_weights(width)).view(np.int64)
            yield pa.record_batch(
                {"host": [host], "parts": [n_parts], "phrases": [phrases]}
            )


def phrases_present(
    batches: Iterator[pa.StructArray], width: int
) -> Iterator[pa.Array]:
    """Yield the `candidates` that occur in each row's `stream`."""
    for batch in batches:
        phrases = (
            _phrase_hashes(stream.as_py(), width) for stream in batch.field("stream")
        )
        candidates = map(_phrases_to_numpy, batch.field("candidates"))
        matches = (
            hashes[_fast_isin(hashes, page_hashes)]
            for hashes, page_hashes in zip(candidates, phrases)
        )
        yield pa.array(matches, pa.list_(pa.int64()))


def main_texts(batches: Iterator[pa.StructArray], width: int) -> Iterator[pa.Array]:
    """Yield the main text of each row's `html`, using its host's `usual` and `constant` phrases."""
    for batch in batches:
        rows = zip(batch.field("html"), batch.field("usual"), batch.field("constant"))
        texts = (
            extract_main_text(
                html.as_py() or "",
                _phrases_to_numpy(usual),
                _phrases_to_numpy(constant),
                width,
            )
            for html, usual, constant in rows
        )
        yield pa.array(texts, pa.string())


def extract_main_text(
    html: str, usual: np.ndarray, constant: np.ndarray, width: int
) -> str:
    """Return the page's article text with template blocks removed.

    If the `usual` phrases remove every block, the page may be a widely duplicated article, so fall
    back to removing only blocks covered by the `constant` phrases.
    """
    page = markup.parse(html)
    if page.is_marked:
        blocks = _drop_template_blocks(page, constant, width) or page.blocks
    else:
        unique_blocks = _drop_template_blocks(
            page, usual, width
        ) or _drop_template_blocks(page, constant, width)
        blocks = _select_article_blocks(
            unique_blocks, _find_boxes(page.blocks, unique_blocks)
        )
    return _join_block_text(blocks)


def _drop_template_blocks(
    page: markup.Page, template: np.ndarray, width: int
) -> list[markup.Block]:
    if not len(template) or not page.blocks:
        return page.blocks
    matches = _fast_isin(_phrase_hashes(_to_token_stream(page), width), template)
    if not matches.any():
        return page.blocks
    covered_cumsum = ragged.lengths_to_offsets(
        np.convolve(matches, np.ones(width, bool))
    )
    n_words = np.array([block.text.count(" ") + 1 for block in page.blocks])
    ends = np.cumsum(n_words + [len(block.tags) for block in page.blocks])
    is_unique = (
        covered_cumsum[ends] - covered_cumsum[ends - n_words]
        < _COVERAGE_THRESHOLD * n_words
    )
    return markup.keep(page.blocks, is_unique.tolist())


def _find_boxes(blocks: list[markup.Block], unique_blocks: list[markup.Block]) -> Boxes:
    first_block, first_unique = (
        {b.element.container: b for b in seq[::-1]} for seq in (blocks, unique_blocks)
    )
    boxes = (
        box
        for box, block in first_unique.items()
        if block.text != first_block[box].text
    )
    return {box: first_block[box].element.heading > 1 for box in boxes}


def _select_article_blocks(
    blocks: list[markup.Block], boxes: Boxes
) -> list[markup.Block]:
    """Select the article's blocks, excluding other unique content such as comments and teasers.

    Such content lies outside the element enclosing the headline and body. The body is the container
    with the most text, unless that is a titled box (see `Boxes`) and the headline's container also
    has enough text. Later containers continue the body if they are not boxes, use the same layout
    (direct text or child blocks), and either share its path or are siblings with at least
    `_MIN_TEXT_SHARE` of its text length.
    """
    sizes: Counter[markup.Element] = Counter()
    for block in blocks:
        sizes[block.element.container] += (
            0 if block.element.heading else len(block.text)
        )
    if not sizes.total():
        return blocks
    [(body, _)] = sizes.most_common(1)
    headline_container = next(
        (block.element.container for block in blocks if block.element.heading == 1),
        body,
    )
    if boxes.get(body) and sizes[headline_container] >= markup.MIN_ARTICLE_CHARS:
        body = headline_container
    layouts = {(b.element.container, b.element is b.element.container) for b in blocks}
    candidates = {
        other
        for other, is_direct in layouts
        if (body, is_direct) in layouts and other not in boxes
    }
    continuations = {
        other
        for other in candidates
        if other.path == body.path
        or (
            other.parent is body.parent
            and sizes[other] >= _MIN_TEXT_SHARE * sizes[body]
        )
    }
    article_slice = _find_article_slice(blocks, body)
    return blocks[article_slice] + [
        b for b in blocks[article_slice.stop :] if b.element.container in continuations
    ]


def _find_article_slice(blocks: list[markup.Block], body: markup.Element) -> slice:
    """Return the slice of blocks under the lowest common ancestor of the headline and body.

    If there is no headline, the slice covers all blocks.
    """
    last = max(n for n, block in enumerate(blocks) if block.element.container is body)
    heading_levels = [block.element.heading for block in blocks[:last]]
    if 1 not in heading_levels and not any(heading_levels[:1]):
        return slice(0, len(blocks))
    first = heading_levels.index(1) if 1 in heading_levels else 0
    depth = min(
        body.depth, *(block.shared_depth for block in blocks[first + 1 : last + 1])
    )
    while first and blocks[first].shared_depth >= depth:
        first -= 1
    while last + 1 < len(blocks) and blocks[last + 1].shared_depth >= depth:
        last += 1
    return slice(first, last + 1)


def _join_block_text(blocks: list[markup.Block]) -> str:
    return "\n".join(block.text for block in blocks)


def _to_token_stream(page: markup.Page) -> str:
    return " ".join(
        chain(*((*block.tags, block.text) for block in page.blocks), page.tags)
    )


def _token_hashes(stream: str) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, stream.encode().split(b" ")), np.uint64
    )


def _phrase_hashes(stream: str, width: int) -> np.ndarray:
    """Hash each sliding window of `width` tokens in `stream`."""
    tokens = _token_hashes(stream)
    if len(tokens) < width:
        return np.empty(0, np.int64)
    return np.correlate(tokens, _hash_weights(width)).view(np.int64)


def _hash_weights(width: int) -> np.ndarray:
    """Return the polynomial hash weights. A phrase hash is the weighted sum of its token hashes."""
    return _HASH_MULTIPLIER ** np.arange(width, dtype=np.uint64)


def _fast_isin(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    """Test membership by binary search, several times faster than `np.isin` on page-sized arrays."""
    lookup = np.sort(lookup)
    return lookup.searchsorted(values) < lookup.searchsorted(values, "right")


def _phrases_to_numpy(phrases: pa.ListScalar) -> np.ndarray:
    return phrases.values.to_numpy() if phrases.is_valid else np.empty(0, np.int64)
