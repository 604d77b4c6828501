"""Compare token counts and packed sequences with the reference tokenizer run on full texts."""

from __future__ import annotations

import json
import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketbars.errors import SettingError
from marketbars.llm import packing, plans, tables, token_counts
from marketbars.llm.kernels import bin_slack, encoding, merging, words
from marketbars.llm.plans import COUNTING_TOKENIZER, PACKING_TOKENIZER
from marketbars.llm.vocabulary import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    get_executed_plan,
    random_text,
    with_extra_columns,
)
from tests.support import collect_sorted

LONG_TEXT = random_text(1, 60_000)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def library_ids(text: str | None, name: str = PACKING_TOKENIZER) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def pack(spark, rows, **options):
    input_df = with_extra_columns(
        make_documents_df(spark, rows).coalesce(1), "ids", "start", "first_sequence"
    )
    return packing.pack_documents(
        input_df, tokenizer_path(PACKING_TOKENIZER), **options
    )


def sequence_lengths(pieces) -> list[int]:
    """Return the sorted sequence lengths, asserting that each sequence's pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return sorted(lengths.values())


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_counts_and_ids_match_reference_on_edge_case_characters(monkeypatch, name):
    monkeypatch.setattr(words, "SLICE_BYTES", 5000)
    monkeypatch.setattr(words, "_MEMO_BYTES", 20_000)
    rng = random.Random(0)
    parts = [*"aaab  \n\t'sltd1.É́ \u0085 ᠎ ​　﻿\x1cΣİ€😀"]
    parts += ["<|endoftext|>", "'ll", "</w>", ",", "\0", " !", "\n\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(6000)]
    texts += [
        "a  {0} x{0}  b\n\n{0}".format(chr(codepoint)) for codepoint in range(0x3100)
    ]
    texts += [f"\n\n{chr(codepoint)}a\n\n" for codepoint in range(0x3100)] + [
        "a\n\n",
        "b",
    ]
    tokenizer_json = Path(tokenizer_path(name)).read_text()
    expected = [library_ids(text, name) for text in texts]
    counts = merging.count_tokens_in_batches([pa.array(texts)], tokenizer_json)
    assert pa.chunked_array(counts).to_pylist() == list(map(len, expected))

    doc_ids = range(len(texts))
    batch = pa.record_batch(
        {"doc_id": doc_ids, "text": texts, "first_sequence": doc_ids}
    )
    pieces = pa.Table.from_batches(
        bin_slack.pack_partition([batch], tokenizer_json, 256, 7, 256)
    )
    packed_ids = [
        np.frombuffer(ids, "<u4") for ids in pieces.sort_by("doc_id")["ids"].to_pylist()
    ]
    assert [ids.tolist() for ids in packed_ids] == [[*ids, 7] for ids in expected]


def test_fast_path_word_ids_match_reference():
    rng = random.Random(0)
    tokenizer = library(PACKING_TOKENIZER)
    vocab = [
        tokenizer.decode([token_id]) for token_id in range(tokenizer.get_vocab_size())
    ]
    suffixes = [text for text in vocab if text.isalpha()]
    stems = [text for text in vocab if text.removeprefix(" ").isalpha()]
    texts = [
        *stems,
        *(stem + rng.choice(suffixes) for stem in stems),
        "a" * 32,
        " a1",
        "é×é",
    ]
    encode = encoding.WordEncoder(Path(tokenizer_path(PACKING_TOKENIZER)).read_text())
    assert encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_token_counts_for_edge_case_long_and_duplicate_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT, LONG_TEXT[:30_000].replace(" ", "")]),
        (4, "one"),
    ]
    input_df = with_extra_columns(make_documents_df(spark, rows), "n_tokens", "other")
    counts_df = token_counts.with_token_counts(
        input_df, tokenizer_path(COUNTING_TOKENIZER)
    )
    assert collect_sorted(counts_df, "doc_id", "n_bytes", "n_tokens") == sorted(
        (doc_id, len((text or "").encode()), len(library_ids(text, COUNTING_TOKENIZER)))
        for doc_id, text in rows
    )
    assert_extra_columns_preserved(counts_df, "other")
    assert "Exchange" not in get_executed_plan(counts_df)


def test_token_counts_match_reference_on_sample_data(spark, sample_dir):
    documents = collect_sorted(
        tables.read(spark, sample_dir, "documents"), "doc_id", "text"
    )
    counts = [
        (doc_id, len(library_ids(text, COUNTING_TOKENIZER)))
        for doc_id, text in documents
    ]
    result_df = plans.document_token_counts(spark, sample_dir)
    expected = [(doc_id, count, count > 2048) for doc_id, count in counts]
    assert collect_sorted(result_df, "doc_id", "n_tokens", "over_limit") == expected


def test_rejects_tokenizer_that_merges_across_spaces(spark, tmp_path):
    config = json.loads(Path(tokenizer_path(PACKING_TOKENIZER)).read_text())
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "whole.json").write_text(json.dumps(config))
    with pytest.raises(SettingError, match="splits at spaces"):
        token_counts.with_token_counts(
            make_documents_df(spark, []), str(tmp_path / "whole.json")
        )


@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 5), max_size=4),
    st.integers(0, 70),
)
@settings(deadline=None, max_examples=300)
def test_subset_sum_minimizes_slack(length_counts, capacity):
    selected = bin_slack.solve_subset_sum(length_counts.items(), capacity)
    candidates = product(
        *(range(0, length * n + 1, length) for length, n in length_counts.items())
    )
    assert all(n <= length_counts[length] for length, n in selected.items())
    assert sum(length * n for length, n in selected.items()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


def test_every_token_is_packed_exactly_once(spark):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, *(" a" * n for n in (62, 63, 64, 127))]
    pieces = pack(spark, enumerate(texts), capacity=64).collect()
    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(ids_by_doc[piece.doc_id])
            and len(piece.ids) == 4 * piece.length
        )
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids_by_doc == {
        doc_id: [*library_ids(text), 0] for doc_id, text in enumerate(texts)
    }
    assert all(piece.doc_tokens == len(ids_by_doc[piece.doc_id]) for piece in pieces)
    assert all(60 <= length <= 64 for length in sequence_lengths(pieces)[1:])


def test_fills_sequences_without_splitting_where_greedy_packing_fails(spark):
    rows = [(None, " a" * (n_tokens - 1)) for n_tokens in (5, 4, 4, 3, 2, 2)]
    pieces = pack(spark, rows, capacity=10, max_slack=10).collect()
    assert len(pieces) == 6 and sequence_lengths(pieces) == [10, 10]


def test_duplicate_documents_are_split_only_when_max_slack_is_exceeded(spark):
    rows = [(1, " a" * 5)] * 5000
    assert (
        sequence_lengths(pack(spark, rows, capacity=10, max_slack=10).collect())
        == [6] * 5000
    )
    assert (
        sequence_lengths(pack(spark, rows, capacity=10, max_slack=0).collect())
        == [10] * 3000
    )


def test_packing_is_order_independent_and_handles_empty_input(spark):
    rows = [(n % 20, random_text(n, n)) for n in range(60)]
    assert collect_sorted(pack(spark, rows, capacity=32)) == collect_sorted(
        pack(spark, rows[::-1], capacity=32)
    )
    assert pack(spark, []).collect() == []


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    pieces_df = pack(
        spark, [(1, " a" * 7), (2, " b" * 10), (3, " c")], capacity=16, max_slack=16
    )
    a, b, c = library_ids(" a b c")
    sequences = collect_sorted(
        packing.assemble_sequences(pieces_df, 16, pad_id=9).drop("sequence_id")
    )
    assert [
        (n, offsets, np.frombuffer(ids, "<u4").tolist())
        for n, offsets, ids in sequences
    ] == [
        (8, [0], [a] * 7 + [0]),
        (13, [0, 11], [b] * 10 + [0, c, 0, 9, 9, 9]),
    ]


def test_packs_sample_data_with_under_two_percent_padding(spark, sample_dir):
    documents = collect_sorted(
        tables.read(spark, sample_dir, "documents"), "doc_id", "text"
    )
    ids_by_doc = {
        doc_id: np.array([*library_ids(text), 0], "<u4") for doc_id, text in documents
    }
    pieces = plans.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    lengths = sequence_lengths(pieces)
    assert (
        sum(lengths) == sum(map(len, ids_by_doc.values())) > 0.98 * 1024 * len(lengths)
    )
    assert lengths[-1] == 1024
