"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from marketbars.llm import decontamination
from marketbars.llm.kernels import windows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    get_executed_plan,
    random_text,
    table,
    with_extra_columns,
)
from tests.support import collect_sorted

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_overlap(text, items, width):
    words = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = reference_tokenize(item)
        size = min(width, len(item_words))
        item_ngrams = [
            item_words[n : n + size]
            for n in range(len(item_words) - size + 1)
            if item_words
        ]
        for start in range(len(words) - size + 1):
            if words[start : start + size] in item_ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


def random_delimited_text(rng, n_words):
    words = rng.choices(["a", "B", "b", "é", "É", "7"], k=n_words)
    return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words).strip()


@pytest.mark.parametrize("broadcast_text_bytes", [10_000, 80])
def test_overlaps_match_reference_for_any_broadcast_size(spark, broadcast_text_bytes):
    rng = random.Random(1)
    items = [(n % 12, random_delimited_text(rng, rng.randint(2, 7))) for n in range(14)]
    items += [(None, "a a a"), (20, None), (21, "!?"), items[0]]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(random_delimited_text(rng, rng.randrange(40)) for _ in range(200)),
            ]
        )
    )
    result = decontamination.with_overlaps(
        make_documents_df(spark, rows),
        table(spark, ITEMS_SCHEMA, items),
        4,
        broadcast_text_bytes,
    )
    actual = collect_sorted(
        result, "doc_id", "n_words", "n_hit", "item_ids", "text", "spans"
    )
    assert [row[:4] for row in actual] == [
        (n, *reference_overlap(text, items, 4)) for n, text in rows
    ]
    for *_, text, spans in actual:
        for word_start, word_end, char_start, char_end in spans:
            assert (
                reference_tokenize(text[char_start:char_end])
                == reference_tokenize(text)[word_start:word_end]
            )


def test_hash_collisions_cause_no_false_positives(monkeypatch):
    monkeypatch.setattr(
        windows, "hash_windows", lambda rows: np.zeros(len(rows), np.uint64)
    )
    window_set = windows.build_window_set(
        pa.array(["1", "2"]), pa.array(["a b c", "c a"]), 3
    )
    [overlaps] = windows.scan_batches(
        [pa.array(["b a c", "a b", "c a b c"])], window_set
    )
    assert overlaps.field("item_ids").to_pylist() == [[], [], ["1", "2"]]


def test_removes_contaminated_spans_or_documents(spark):
    item = random_text(1, 12)
    long_text = random_text(2, 150_000)
    nine_words = " ".join(item.split()[:9])
    rows = [
        (1, f"Été 😀: {item.upper()}! End"),
        (2, nine_words),
        (3, f"{long_text} {item}"),
    ]
    input_df = with_extra_columns(
        make_documents_df(spark, [*rows, rows[1], (None, None)]), "found", "spans"
    )
    benchmark_df = table(spark, ITEMS_SCHEMA, [(1, item)])

    cut_df = decontamination.cut_contaminated_spans(input_df, benchmark_df)
    clean_rows = [(None, None), (2, nine_words), (2, nine_words)]
    expected = [
        clean_rows[0],
        (1, "Été 😀: ! End"),
        *clean_rows[1:],
        (3, f"{long_text} "),
    ]
    assert collect_sorted(cut_df, "doc_id", "text") == expected
    filtered_df = decontamination.drop_contaminated(input_df, benchmark_df)
    assert collect_sorted(filtered_df, "doc_id", "text") == clean_rows
    assert (
        cut_df.columns == filtered_df.columns == input_df.columns
        and "Exchange" not in get_executed_plan(filtered_df)
    )
    assert_extra_columns_preserved(filtered_df, "found", "spans")
    assert (
        decontamination.drop_contaminated(input_df, benchmark_df.limit(0)).count() == 5
    )
