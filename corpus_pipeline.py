"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one and is checkpointed as Parquet in the session's
shared directory, so losing an executor only reruns that executor's tasks. Every stage except the
last preserves its input schema, including any extra columns. An empty input passes through all
stages and produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm import (
    decontamination,
    language,
    line_dedup,
    packing,
    plans,
    simhash,
    tables,
)
from marketbars.llm.frames import unique_column_name
from marketbars.llm.vocabulary import tokenizer_path
from marketbars.operators.balance import repartition_if_small
from marketbars.sources.scratch import IterationCheckpointer


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified by a model trained on `lang`.

    Texts that are null, contain no letters or tie between two languages are dropped. A null or
    incorrect label does not cause a drop. If the labels cover fewer than two languages, every text
    containing a letter is kept. Duplicate rows are kept or dropped together.
    """
    return language.drop_unidentified(repartition_if_small(docs), language.train(docs))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more rows and recompute `n_chars` for modified texts.

    Documents left blank by the removal are dropped. Documents with no removed lines are kept
    unchanged, even if their text is null or empty.
    """
    extras_col_name = unique_column_name(docs, "others")
    extra_cols = [
        name for name in docs.columns if name not in ("doc_id", "text", "n_chars")
    ]
    extras_struct = F.struct(*(docs[_quoted(name)] for name in extra_cols)).alias(
        extras_col_name
    )
    input_df = repartition_if_small(
        docs.select("doc_id", "text", "n_chars", extras_struct)
    )
    deduped_df = line_dedup.drop_common_lines(input_df, min_documents=10)
    is_unchanged = F.col("n_dropped") == 0
    return (
        deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .select(
            *(
                F.col(extras_col_name)[c].alias(c) if c in extra_cols else c
                for c in docs.columns
            )
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash within Hamming distance 2, keeping the smallest id in each cluster.

    Duplicate rows form one cluster, as do all texts that are null or contain no words.
    """
    return simhash.drop_near_duplicates(
        repartition_if_small(docs), shingle_words=3, radius=2
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or a whole shorter item.

    Null and empty texts never match and are kept. Duplicate rows are kept or dropped together.
    """
    benchmark_df = tables.read(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        repartition_if_small(docs), benchmark_df, window_words=10
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1024-token sequences. A null or empty text becomes a single end token."""
    path = tokenizer_path(plans.PACKING_TOKENIZER)
    return plans.with_checksums(
        packing.pack_documents(repartition_if_small(docs), path, capacity=1024)
    )


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed document chunks."""
    docs = tables.read(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.materialize(stage(spark, docs, sf_dir))
    return docs


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
