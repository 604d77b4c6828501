"""Transform price documents into clean daily bars.

    documents -> flatten -> validate_entries -> valid_bars -> with_measures

Every step is a row-level transformation. Only deduplicating to one bar per day requires a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.json_text import object_keys
from marketbars.functions.money import nan_to_null, rounded_difference
from marketbars.functions.parsing import (
    parse_date,
    parse_price,
    parse_volume,
    run_date_from_path,
    symbol_from_path,
)
from marketbars.functions.price_document import ENTRY_FIELDS, series_entries
from marketbars.operators.balance import (
    repartition_if_small,
    repartition_documents_if_small,
)
from marketbars.operators.rows import first_per_key, with_computed
from marketbars.schemas import RAW_TEXT_COLUMNS, PRICE_COLUMNS, QUARANTINED_BARS

BAR_VALUES = (*PRICE_COLUMNS, "volume")
RUN_BAR_KEY = ("run_date", "symbol", "sale_date")

# Holidays are not rejected, and high and low only need to be well-formed. Spark orders NaN above
# every number, so the NaN check must come before the sign checks.
_REJECTION_REASON = """
    CASE WHEN NOT parsed THEN 'malformed'
         WHEN sale_date IS NULL THEN 'bad_date'
         WHEN weekday(sale_date) >= 5 THEN 'weekend'
         WHEN isnan(open_price) OR isnan(close_price) THEN 'missing'
         WHEN open_price <= 0 OR close_price <= 0 OR volume <= 0 THEN 'non_positive'
    END
"""


def as_documents(files_df: DataFrame) -> DataFrame:
    """Add `run_date` and `symbol` from each file's path. The symbol never comes from the body."""
    return files_df.withColumns(
        {"run_date": run_date_from_path("path"), "symbol": symbol_from_path("path")}
    )


def flatten(documents_df: DataFrame) -> DataFrame:
    """Explode each document into one row per date key, replacing `body` with six raw text columns.

    A document without entries produces a single row with the cause in `file_fault`. `opens_file`
    is true for exactly one row per document.
    """
    file_fault_expr = f"""CASE WHEN size(entries) > 0 THEN NULL
                     WHEN entries IS NOT NULL THEN 'empty_series'
                     WHEN {object_keys("body")} IS NOT NULL THEN 'no_series'
                     ELSE 'invalid_json' END"""
    passthrough_cols = [name for name in documents_df.columns if name != "body"]
    return (
        with_computed(
            repartition_documents_if_small(documents_df), entries=series_entries("body")
        )
        .withColumn("file_fault", F.expr(file_fault_expr))
        .selectExpr(
            *passthrough_cols,
            "file_fault",
            "posexplode_outer(entries) AS (place, entry)",
        )
        .selectExpr(
            *passthrough_cols,
            "file_fault",
            "zeroifnull(place) = 0 AS opens_file",
            "entry.key AS date_text",
            *(
                f"entry.value.`{field}` AS {raw_col}"
                for field, raw_col in zip(ENTRY_FIELDS, RAW_TEXT_COLUMNS)
            ),
        )
    )


def parse_entries(entries: DataFrame) -> DataFrame:
    """Parse `sale_date` and OHLCV (null if malformed); `parsed` marks rows with complete OHLCV."""
    typed_df = with_computed(
        entries,
        sale_date=parse_date("date_text"),
        **{
            name: parse_price(raw_col)
            for name, raw_col in zip(PRICE_COLUMNS, RAW_TEXT_COLUMNS)
        },
        volume=parse_volume("volume_text"),
    )
    parsed_expr = " AND ".join(f"{name} IS NOT NULL" for name in BAR_VALUES)
    return typed_df.withColumn("parsed", F.expr(parsed_expr))


def validate_entries(entries: DataFrame) -> DataFrame:
    """Parse entries and add the first matching rejection `reason`, or null for valid entries."""
    return parse_entries(repartition_if_small(entries)).withColumn(
        "reason", F.expr(_REJECTION_REASON)
    )


def validate_documents(documents_df: DataFrame) -> DataFrame:
    """Flatten and validate documents. A document without entries yields one row with a `reason`."""
    reason = F.coalesce("file_fault", F.expr(_REJECTION_REASON))
    return (
        parse_entries(flatten(documents_df))
        .withColumn("reason", reason)
        .drop("file_fault")
    )


def clear_valid_entry_texts(validated_df: DataFrame) -> DataFrame:
    """Null out the raw text columns of valid entries, which greatly reduces the data size."""
    raw_cols = ("date_text", *RAW_TEXT_COLUMNS)
    return validated_df.withColumns(
        {name: F.expr(f"nvl2(reason, {name}, NULL)") for name in raw_cols}
    )


def valid_bars(validated_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the symbol, date, OHLCV values and any `extra_cols` from the valid entries."""
    return validated_df.filter("reason IS NULL").selectExpr(
        "symbol", "sale_date", *extra_cols, *BAR_VALUES
    )


def with_measures(bars_df: DataFrame) -> DataFrame:
    """Add `price_change` (close - open) and `daily_range` (high - low), and convert NaN to null."""
    return bars_df.withColumns(
        {
            "high_price": nan_to_null("high_price"),
            "low_price": nan_to_null("low_price"),
            "price_change": rounded_difference("close_price", "open_price"),
            "daily_range": rounded_difference("high_price", "low_price"),
        }
    )


def clean_bars(validated_df: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate valid entries by run, symbol and date, keeping the lowest `order_col`."""
    bars_df = valid_bars(validated_df, "run_date", order_col)
    return with_measures(
        first_per_key(bars_df, RUN_BAR_KEY, [order_col], few_repeats=True)
    )


def parse_daily_series(files_df: DataFrame) -> DataFrame:
    """Parse every entry in the raw files into typed values, without any cleaning."""
    entries = parse_entries(
        flatten(as_documents(files_df)).filter("date_text IS NOT NULL")
    )
    prices = (nan_to_null(name).alias(name) for name in PRICE_COLUMNS)
    return entries.select(
        "path", "symbol", "date_text", "sale_date", *prices, "volume", "parsed"
    )


def dropped_entries(entries: DataFrame) -> DataFrame:
    """Return the distinct archived entries that `clean_bars` drops, with their raw text and reason.

    Entries are parsed once into a compact status row for each invalid or retained entry; an entry
    without a status is a duplicate. Statuses are joined back to the raw text on `entry_id` rather
    than on symbol and date, which would skew a hot symbol's entries into one task.
    """
    invalid_id = F.expr("if(reason IS NULL, NULL, entry_id) AS invalid_id")
    status_df = (
        validate_entries(entries)
        .groupBy(*RUN_BAR_KEY, "reason", invalid_id)
        .agg(F.min("entry_id").alias("entry_id"))
        .selectExpr("entry_id", "reason", "reason IS NULL AS survives")
    )
    return (
        entries.dropDuplicates(["entry_id"])
        .join(status_df, "entry_id", "left")
        .filter("survives IS NOT TRUE")
        .withColumn("reason", F.expr("coalesce(reason, 'duplicate')"))
        .selectExpr(*QUARANTINED_BARS.columns)
    )


def cleaning_summary(validated_df: DataFrame) -> DataFrame:
    """Count the input `files`, `parsed_rows` and resulting `clean_rows` for each run."""
    bar_keys = [
        F.expr(f"if(reason IS NULL, {key}, NULL) AS {key}")
        for key in ("symbol", "sale_date")
    ]
    return (
        validated_df.filter("run_date IS NOT NULL")
        .groupBy("run_date", *bar_keys)
        .agg(
            F.count_if("opens_file").alias("files"),
            F.count_if("parsed").alias("parsed_rows"),
        )
        .groupBy("run_date")
        .agg(
            *(F.sum(name).alias(name) for name in ("files", "parsed_rows")),
            F.count("sale_date").alias("clean_rows"),
        )
    )
