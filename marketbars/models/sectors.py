"""Predict a company's sector from its description using multinomial naive Bayes.

The model is a table of word counts per sector and scoring is a join, so the vocabulary needs no
size limit and never has to fit on a single machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.balance import join_aggregate
from marketbars.operators.companies import parse_responses
from marketbars.operators.responses import FETCH_ORDER
from marketbars.operators.rows import last_per_key
from marketbars.sources.scratch import materialize

_DATASET_SPLIT = """CASE WHEN sector IS NULL THEN 'unlabelled'
                WHEN crc32(CAST(symbol AS binary)) % 5 = 0 THEN 'test'
                ELSE 'train' END"""


def get_company_descriptions(responses: DataFrame) -> DataFrame:
    """Return each symbol's latest description and sector, with its dataset split in `role`.

    Companies without a sector are `unlabelled`. A hash-based 20% of the rest is held out as `test`.
    """
    descriptions_df = (
        parse_responses(responses)
        .filter("symbol IS NOT NULL AND description != ''")
        .selectExpr(
            "symbol",
            *FETCH_ORDER,
            "if(sector IN ('', 'None'), NULL, sector) AS sector",
            "description",
        )
    )
    latest_df = last_per_key(descriptions_df, ["symbol"], FETCH_ORDER)
    return latest_df.selectExpr(
        "symbol", f"{_DATASET_SPLIT} AS role", "sector", "description"
    )


def suggest_sectors(responses: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Fit on the `train` split and return a `predicted_sector` for each company with a description.

    Descriptions with only out-of-vocabulary words fall back to the most common sector.
    """
    companies_df = materialize(get_company_descriptions(responses))
    term_weights_df = _compute_term_weights(companies_df)
    priors_df = (
        companies_df.filter("role = 'train'")
        .groupBy("sector")
        .agg(F.count("*").alias("members"))
    )
    counts_df = (
        term_weights_df.filter("role = 'train'")
        .groupBy("sector", "word")
        .agg(F.sum("weight").alias("n"))
    )
    counts_df = materialize(counts_df)
    vocab_size = counts_df.agg(F.count_distinct("word")).scalar()
    sector_stats_df = (
        counts_df.groupBy("sector")
        .agg(F.sum("n").alias("total"))
        .join(priors_df, "sector")
    )

    # log P(word | sector) is log(1 + n / smoothing) plus a per-sector constant, so only the
    # (word, sector) pairs seen in training need to be joined.
    base_log_prob = F.log(smoothing / (F.col("total") + smoothing * vocab_size))
    terms_df = term_weights_df.select("symbol", "word", "weight")
    in_vocab_df = join_aggregate(
        terms_df, counts_df.select("word").distinct(), ["word"], "inner"
    )
    doc_lengths_df = in_vocab_df.groupBy("symbol").agg(F.sum("weight").alias("length"))
    evidence_df = (
        terms_df.join(counts_df, "word")
        .groupBy("symbol", "sector")
        .agg(F.sum(F.col("weight") * F.log1p(F.col("n") / smoothing)).alias("evidence"))
    )
    predictions_df = (
        join_aggregate(evidence_df, sector_stats_df, ["sector"], "inner")
        .join(doc_lengths_df, "symbol")
        .withColumn(
            "score",
            F.log("members") + F.col("evidence") + F.col("length") * base_log_prob,
        )
        .groupBy("symbol")
        .agg(F.expr("max(struct(round(score, 9), sector)).sector AS best"))
    )
    most_common_sector = priors_df.agg(
        F.expr("max(struct(members, sector)).sector")
    ).scalar()
    return companies_df.join(predictions_df, "symbol", "left").select(
        "symbol",
        "role",
        "sector",
        F.coalesce("best", most_common_sector).alias("predicted_sector"),
    )


def _compute_term_weights(companies_df: DataFrame) -> DataFrame:
    """Compute sublinear term frequency per company and word, so long texts do not dominate."""
    # Uppercase first so that letters with two lowercase forms fold to the same one.
    words = F.regexp_extract_all(
        F.lower(F.upper("description")), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return (
        companies_df.select("symbol", "role", "sector", F.explode(words).alias("word"))
        .groupBy("symbol", "role", "sector", "word")
        .agg(F.expr("1 + ln(count(*)) AS weight"))
    )
