"""Tests for language identification: held-out accuracy, error-correcting codes and edge cases."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from marketbars.llm import language, plans, tables
from marketbars.llm.kernels import ngrams
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents_df,
    get_executed_plan,
    random_text,
    table,
    with_extra_columns,
)
from tests.support import collect_sorted

# Synthetic languages with disjoint alphabets.
LETTERS = {"aa": "abcdef", "gg": "ghijkl", "яя": "абвгде"}


def make_labelled_df(spark, letters):
    rows = [
        (n, random_text(n, 60, chars), lang)
        for lang, chars in letters.items()
        for n in range(20)
    ]
    edge_cases = [
        (None, None, "none"),
        (1, "123", "digits"),
        (2, "unlabelled", None),
        *rows[:1],
    ]
    return table(spark, "doc_id bigint, text string, lang string", [*rows, *edge_cases])


@pytest.fixture(scope="module")
def model(spark):
    return language.train(
        with_extra_columns(make_labelled_df(spark, LETTERS), "language", "count")
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels_df = tables.read(spark, sample_dir, "documents").select("doc_id", "lang")
    held_out_df = (
        plans.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    is_correct = [row.lang == row.lang_pred for row in held_out_df.collect()]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.98


@pytest.mark.parametrize("n_languages", [2, 4, 6, 7, 40])
def test_decoding_corrects_bit_errors(n_languages):
    codewords = language.make_codewords(n_languages)
    min_distance = min((a != b).sum() for a, b in combinations(codewords, 2))
    assert (
        min_distance >= codewords.shape[1] / 4
        and codewords.any(axis=0).all()
        and not codewords.all(axis=0).any()
    )
    margins = np.where(codewords, 1.0, -1.0)
    margins[:, : (min_distance - 1) // 2] *= -1
    assert ngrams.decode(margins, codewords, np.ones(codewords.shape))[
        0
    ].tolist() == list(range(n_languages))


def test_decoding_downweights_unreliable_bits_per_language():
    codewords = language.make_codewords(3)
    margins = np.array([[0.5, 1.0, 1.0]])
    uniform = np.full((3, 3), 1 / 3)
    reweighted = np.array([[0.5, 0.0, 0.5], *uniform[1:]])
    assert [
        ngrams.decode(margins, codewords, weights)[0][0]
        for weights in (uniform, reweighted)
    ] == [1, 0]


def test_learns_many_languages_from_small_sample(spark):
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    letters = {
        f"l{n}": "".join(random.Random(n).sample(alphabet, 9)) for n in range(12)
    }
    trained_model = language.train(
        make_labelled_df(spark, letters), sample_per_language=10
    )
    unseen_df = make_documents_df(
        spark, enumerate(random_text(99, 40, chars) for chars in letters.values())
    )
    assert collect_sorted(
        language.with_language(unseen_df, trained_model), "doc_id", "lang_pred"
    ) == list(enumerate(letters))


def test_handles_edge_case_texts(spark, model):
    mixed_text = (
        random_text(1, 20_000, LETTERS["aa"])
        + " "
        + random_text(2, 40_000, LETTERS["gg"])
    )
    texts = [None, "", "12 + 3 — €", "z", random_text(50, 9, "АБВГДЕ"), mixed_text]
    input_df = with_extra_columns(
        make_documents_df(spark, [*enumerate(texts), (4, texts[4])]), "score", "lang"
    )
    result = language.with_language(input_df, model)
    assert model.languages == list(LETTERS)
    assert (
        collect_sorted(result.filter("doc_id < 3"), "lang_pred", "score")
        == [("und", 0.0)] * 3
    )
    assert collect_sorted(
        result.filter("NOT ambiguous AND score <= 1"), "doc_id", "lang_pred"
    ) == [
        (4, "яя"),
        (4, "яя"),
        (5, "gg"),
    ]
    assert get_executed_plan(result).count(
        "apply("
    ) == 1 and "Exchange" not in get_executed_plan(result)
    identified_df = language.drop_unidentified(input_df, model)
    assert identified_df.columns == input_df.columns and collect_sorted(
        identified_df, "doc_id"
    ) == [(4,), (4,), (5,)]
    assert_extra_columns_preserved(identified_df, "score", "lang")


def test_margins_are_independent_of_batching(model):
    texts = ["ab", "", "gh ij", random_text(1, 30_000, "abcghi"), "k"]
    unbatched = [
        ngrams.compute_margins(pa.array([text]), model.weights)[0] for text in texts
    ]
    assert np.array_equal(
        ngrams.compute_margins(pa.array(texts), model.weights), unbatched
    )


@pytest.mark.parametrize(
    ("letters", "expected"), [({}, ("und", 0.0)), ({"aa": "ab"}, ("aa", 1.0))]
)
def test_fewer_than_two_languages(spark, letters, expected):
    trained_model = language.train(make_labelled_df(spark, letters))
    result = language.with_language(
        make_documents_df(spark, [(1, "xyz"), (2, "1")]), trained_model
    )
    assert collect_sorted(result.drop("text")) == [
        (1, *expected, False),
        (2, "und", 0.0, True),
    ]
