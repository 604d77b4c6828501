"""Check price responses for a daily series and select the latest one per run and symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.json_text import object_keys
from marketbars.functions.price_document import SERIES_KEY, holds_series, series_dates
from marketbars.operators.balance import repartition_documents_if_small
from marketbars.operators.rows import last_per_key, with_computed

# Responses are ordered by fetch time, with the id as a tiebreaker.
FETCH_ORDER = ("fetched_at", "response_id")


def with_status(responses: DataFrame) -> DataFrame:
    """Add `status`, `accepted` and, for an object without a series, its sorted `top_keys`.

    The status is `accepted` for a JSON object with the series key, whatever its value, `no_series`
    for any other JSON object, and `invalid_json` for everything else.
    """
    # Bodies with a series object are parsed once; only the rest are parsed again for their keys.
    keys = F.when(holds_series("body"), F.lit([SERIES_KEY])).otherwise(
        F.expr(object_keys("body"))
    )
    has_series = f"array_contains(keys, '{SERIES_KEY}')"
    return with_computed(
        repartition_documents_if_small(responses), keys=keys
    ).selectExpr(
        "* EXCEPT (keys)",
        f"if(keys IS NULL, 'invalid_json', if({has_series}, 'accepted', 'no_series')) AS status",
        f"{has_series} IS TRUE AS accepted",
        f"if({has_series}, NULL, sort_array(array_distinct(keys))) AS top_keys",
    )


def response_statuses(validated: DataFrame) -> DataFrame:
    """Return one row per response from the output of `with_status`, without the body."""
    return validated.selectExpr(
        "response_id", "run_date", "symbol", "status", "top_keys"
    ).distinct()


def accepted_documents(validated: DataFrame) -> DataFrame:
    """Return the latest accepted response for each run and symbol as a raw zone document."""
    accepted = validated.filter("accepted").selectExpr(
        "run_date", "symbol", *FETCH_ORDER, "body"
    )
    return last_per_key(accepted, ["run_date", "symbol"], FETCH_ORDER).selectExpr(
        "run_date",
        "symbol",
        "concat('raw/', CAST(run_date AS string), '/', symbol, '.json') AS path",
        "fetched_at AS modified_at",
        r"btrim(body, ' \t\r\n') AS body",
    )


def extract_summary(responses: DataFrame) -> DataFrame:
    """Count each run's requested and saved symbols, and the trading days in the saved documents.

    Days are counted before the aggregation, so response bodies are not shuffled after parsing.
    """
    day_count = F.when(
        F.col("accepted"), F.array_size(F.array_distinct(series_dates("body")))
    )
    attempts = with_status(responses).select(
        "run_date", "symbol", *FETCH_ORDER, "accepted", day_count.alias("days")
    )
    per_symbol = (
        attempts.distinct()
        .groupBy("run_date", "symbol")
        .agg(
            F.count("*").alias("attempts"),
            F.max(F.struct("accepted", *FETCH_ORDER, "days")).alias("best"),
        )
    )
    return per_symbol.groupBy("run_date").agg(
        F.sum("attempts").alias("responses"),
        F.count("*").alias("symbols_requested"),
        F.count_if("best.accepted").alias("symbols_saved"),
        F.zeroifnull(F.sum("best.days")).alias("trading_days"),
        F.zeroifnull(F.max("best.days")).alias("max_trading_days"),
    )
