"""Detect and remove benchmark contamination in training documents.

The benchmark's normalised word windows (n-grams) are broadcast as a hash set. Every document window
is looked up in it, and matches are verified word by word to rule out hash collisions. The corpus is
read once and never shuffled.
"""

from __future__ import annotations

import math

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.frames import unique_column_name, apply_kernel
from marketbars.llm.kernels import windows
from marketbars.sources.scratch import materialize

_SPANS_SCHEMA = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
_SCAN_RESULT_SCHEMA = (
    f"struct<n_words: bigint, spans: {_SPANS_SCHEMA}, item_ids: array<string>>"
)
# The hash set is about ten times the size of the benchmark text it is built from.
_BROADCAST_TEXT_BYTES = 8 << 20


def with_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    broadcast_text_bytes: int = _BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Annotate `documents` with overlaps between their full `text` and the benchmark items.

    Benchmark items have `item_id` and `text` columns. A word is a run of digits, letters and
    non-ASCII characters, with A to Z lower-cased. A window is `window_words` consecutive words of an
    item, or the whole item if it is shorter. The added columns are:

    - `n_words`: the document's word count.
    - `n_hit`: the number of words covered by a matching window.
    - `spans`: the matched ranges in words (`first_word`, `end_word`) and code points (`start`,
      `end`), zero-based and end-exclusive.
    - `item_ids`: the distinct matching item ids, as sorted strings.

    A benchmark larger than `broadcast_text_bytes` is broadcast in parts of about that size, with one
    pass over the corpus per part. This does not affect the result.

    Null text has no words, on either side. Items with a null id still match but are not listed, and
    items that share an id count as one. Rows are scanned independently and are not deduplicated. An
    empty benchmark matches nothing, and empty `documents` return an empty DataFrame.
    """
    scanned_df, result_col = _scan_documents(
        documents, benchmark, window_words, broadcast_text_bytes
    )
    result = F.col(result_col)
    n_hit = F.aggregate(
        result["spans"],
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end_word"] - span["first_word"],
    )
    return scanned_df.withColumns(
        {
            "n_words": result["n_words"],
            "n_hit": n_hit,
            "spans": result["spans"],
            "item_ids": F.sort_array(F.array_compact(result["item_ids"])),
        }
    ).drop(result_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    broadcast_text_bytes: int = _BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Drop documents that overlap the benchmark (see `with_overlaps`), leaving the rest unchanged."""
    scanned_df, result_col = _scan_documents(
        documents, benchmark, window_words, broadcast_text_bytes
    )
    return scanned_df.filter(F.size(F.col(result_col)["spans"]) == 0).drop(result_col)


def cut_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    broadcast_text_bytes: int = _BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Remove the `with_overlaps` spans from `text`, keeping every row. Null text stays null."""
    scanned_df, result_col = _scan_documents(
        documents, benchmark, window_words, broadcast_text_bytes
    )
    spans = F.col(result_col)["spans"]
    clean_segments = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.length("text")),
        lambda start, end: F.substring("text", start + 1, end - start),
    )
    text = F.when(F.size(spans) == 0, F.col("text")).otherwise(
        F.array_join(clean_segments, "")
    )
    return scanned_df.withColumn("text", text).drop(result_col)


def _scan_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    broadcast_text_bytes: int,
) -> tuple[DataFrame, str]:
    """Add a scan result column to `documents` and return the DataFrame and the column's name."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    result_col = unique_column_name(documents, "found")
    items_df = benchmark.filter("text != ''").selectExpr(
        "CAST(item_id AS string) AS item_id", "text"
    )
    total_bytes = items_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_parts = math.ceil((total_bytes or 1) / broadcast_text_bytes)

    def broadcast_part(part: int) -> Broadcast:
        part_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)) == part
        ).distinct()
        item_ids, texts = (
            column.combine_chunks() for column in part_df.toArrow().columns
        )
        window_set = windows.build_window_set(item_ids, texts, window_words)
        return documents.sparkSession.sparkContext.broadcast(tuple(window_set))

    broadcast_windows = broadcast_part(0)
    scanned_df = documents.withColumn(result_col, _build_scan_column(broadcast_windows))
    for part in range(1, n_parts):
        scanned_df = materialize(scanned_df)
        broadcast_windows.destroy()
        broadcast_windows = broadcast_part(part)
        scanned_df = _merge_scan_results(
            scanned_df, result_col, _build_scan_column(broadcast_windows)
        )
    return scanned_df, result_col


def _build_scan_column(broadcast_windows: Broadcast) -> Column:
    return apply_kernel(
        "text",
        lambda batches: windows.scan_batches(
            batches, windows.WindowSet(*broadcast_windows.value)
        ),
        _SCAN_RESULT_SCHEMA,
    )


def _merge_scan_results(
    scanned_df: DataFrame, result_col: str, scan: Column
) -> DataFrame:
    """Merge the matches from another benchmark part into `result_col`."""
    temp_col = unique_column_name(scanned_df, "more")
    existing = F.col(result_col)
    incoming = F.col(temp_col)
    sorted_spans = F.sort_array(F.concat(existing["spans"], incoming["spans"]))
    merged = existing.withField(
        "spans", F.aggregate(sorted_spans, F.array().cast(_SPANS_SCHEMA), _append_span)
    )
    merged = merged.withField(
        "item_ids", F.array_union(existing["item_ids"], incoming["item_ids"])
    )
    return (
        scanned_df.withColumn(temp_col, scan)
        .withColumn(result_col, merged)
        .drop(temp_col)
    )


def _append_span(spans: Column, span: Column) -> Column:
    last = F.try_element_at(spans, F.lit(-1))
    merged = last.withField("end_word", F.greatest(last["end_word"], span["end_word"]))
    merged = merged.withField("end", F.greatest(last["end"], span["end"]))
    return F.when(
        span["first_word"] < last["end_word"],
        F.array_append(F.slice(spans, 1, F.size(spans) - 1), merged),
    ).otherwise(F.array_append(spans, span))
