"""Fixtures for edge-case and empty corpus directories. All rows are synthetic."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import SparkSession

from marketbars.llm.tables import COLUMNS
from tests.llm.support import EDGE_CASE_TEXTS, random_text, table


def _write(spark: SparkSession, output_dir: str, tables: dict[str, list[tuple]]) -> str:
    for name in COLUMNS:
        df = table(spark, name, tables.get(name, [])).coalesce(1)
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return output_dir


@pytest.fixture(scope="session")
def odd_corpus_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    benchmark_text = random_text(1, 14)
    texts = EDGE_CASE_TEXTS + [
        f"{random_text(n, 30)}\n A LINE\r\n\n{benchmark_text[: n * 9]}"
        for n in range(2, 14)
    ]
    rows = [
        (n, text, ("en", "xx", None)[n % 3], None, None) for n, text in enumerate(texts)
    ]
    vectors = [
        [1, 0.5],
        [1, 0.5],
        None,
        [None, 1],
        [math.nan, 1],
        [-math.inf, 0],
        [-0.3, 0],
    ]
    tables = {
        "documents": [*rows, rows[-1], (None, "no id", None, None, None)],
        "benchmark": [
            ("10", benchmark_text),
            ("9", benchmark_text.upper()),
            ("3", "two WORDS"),
            ("4", None),
        ],
        "pages": [
            (1, None, None),
            (None, "http://a.example/", "<p>a &amp; b"),
            (2, "?", "<"),
        ],
        "embeddings": [(25 * n, vector) for n, vector in enumerate(vectors)],
        "conversations": [
            *(
                (n % 3 or None, n // 2 or None, "assistant", text)
                for n, text in enumerate(texts)
            ),
            (1, 2, None, "<s>[INST]"),
            (1, 2, "tool", "</s>"),
        ],
    }
    return _write(spark, str(tmp_path_factory.mktemp("odd-corpus")), tables)


@pytest.fixture(scope="session")
def empty_corpus_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return _write(spark, str(tmp_path_factory.mktemp("empty-corpus")), {})


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
