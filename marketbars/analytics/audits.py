"""Data quality audits of the feed and loads: late, missing, revised and inconsistent data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators import facts
from marketbars.operators.balance import is_hot_key
from marketbars.operators.bars import BAR_VALUES, validate_entries, valid_bars
from marketbars.operators.changes import count_changes
from marketbars.operators.constraints import count_violations
from marketbars.operators.keys import filter_new_bars
from marketbars.operators.responses import with_status
from marketbars.operators.rows import last_per_key, union_all
from marketbars.operators.series import company_window
from marketbars.operators.star import StarSchema, broadcast_days
from marketbars.schemas import DIM_COMPANY, DIM_DATE, FACTS, MEASURES

# Change and range are computed before rounding, so allow a one-cent tolerance against stored prices.
_CONSISTENCY_RULES = {
    "missing_value": " OR ".join(f"{name} IS NULL" for name in MEASURES),
    "non_positive": " OR ".join(f"{name} <= 0" for name in BAR_VALUES),
    "high_below_low": "high_price < low_price",
    "outside_range": (
        "greatest(open_price, close_price) > high_price"
        " OR least(open_price, close_price) < low_price"
    ),
    "change_mismatch": "abs(price_change - (close_price - open_price)) > 0.01BD",
    "range_mismatch": "abs(daily_range - (high_price - low_price)) > 0.01BD",
}


def load_preview(staged: DataFrame, star: StarSchema) -> DataFrame:
    """Count the bars passing the watermark and key lookups, for each pending run independently."""
    watermark = facts.high_water_mark(star).scalar()
    is_loadable = F.col("due") & F.expr(facts.HAS_KEYS)
    return (
        facts.look_up_keys(staged, star.dates, star.companies)
        .withColumn("last_date", watermark)
        .withColumn("due", facts.is_after(F.col("last_date")))
        .groupBy("run_date", "last_date")
        .agg(
            F.count("*").alias("available"),
            F.count_if("due").alias("after_watermark"),
            F.count_if(is_loadable).alias("loadable"),
            F.max(F.when(is_loadable, F.col("sale_date"))).alias("current_up_to"),
        )
    )


def unmatched_keys(staged: DataFrame, star: StarSchema) -> DataFrame:
    """Report bars dropped by dimension key lookups per run and symbol, and which lookup failed."""
    return (
        facts.look_up_keys(staged, star.dates, star.companies)
        .groupBy("run_date", "symbol")
        .agg(
            F.count("*").alias("rows_before"),
            F.expr(f"count_if({facts.HAS_KEYS}) AS rows_after"),
            F.expr(f"count_if(NOT ({facts.HAS_KEYS})) AS rows_dropped"),
            F.expr("any(company_id IS NULL) AS unknown_symbol"),
            F.expr("count_if(date_id IS NULL) AS unknown_date_rows"),
        )
        .filter("rows_dropped > 0")
    )


def lost_bars(staged: DataFrame, star: StarSchema) -> DataFrame:
    """Return unloaded staged bars at or before the watermark, which incremental loads always skip.

    `kind` classifies each bar relative to its company's stored history.
    """
    late_df = (
        staged.filter(F.col("sale_date") <= facts.high_water_mark(star).scalar())
        .groupBy("symbol", "sale_date")
        .agg(F.count("*").alias("runs"), F.min("run_date").alias("first_run_date"))
    )
    keyed_df = facts.look_up_keys(late_df, star.dates, star.companies).filter(
        facts.HAS_KEYS
    )
    date_ranges_df = (
        star.dated_facts()
        .groupBy("company_id")
        .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    )
    kind_sql = """CASE WHEN first_day IS NULL THEN 'no_history'
                   WHEN sale_date < first_day THEN 'before_history'
                   WHEN sale_date > last_day THEN 'after_history'
                   ELSE 'gap' END AS kind"""
    return (
        filter_new_bars(keyed_df, star.dated_facts("date AS sale_date"), "company_id")
        .join(date_ranges_df, "company_id", "left")
        .selectExpr("symbol", "sale_date", "runs", "first_run_date", kind_sql)
    )


def revised_bars(entries: DataFrame) -> DataFrame:
    """Return bars that the feed revised between fetches, with their first and last values."""
    order_cols = ["fetched_at", "entry_id"]
    valid_df = valid_bars(validate_entries(entries), "date_text", *order_cols)
    # A valid date has only one string representation, so hot keys can be detected without parsing.
    is_hot = is_hot_key(entries, ["symbol", "date_text"])
    return (
        count_changes(valid_df, ["symbol", "sale_date"], order_cols, BAR_VALUES, is_hot)
        .filter("changes > 0")
        .selectExpr(
            "symbol",
            "sale_date",
            "observations AS fetches",
            "changes AS revisions",
            "first.close_price AS first_close",
            "last.close_price AS last_close",
            "first.volume AS first_volume",
            "last.volume AS last_volume",
            "last_changed_at AS last_revised_at",
        )
    )


def reconcile(staged: DataFrame, star: StarSchema) -> DataFrame:
    """Count matching, differing and unmatched bars per day, using each symbol's latest staged bar.

    Facts are compared only on dates that have staged bars; on other dates they are just counted.
    """
    latest_df = last_per_key(staged, ["symbol", "sale_date"], ["run_date"])
    keyed_df = facts.look_up_keys(latest_df, star.dates, star.companies)
    source_df = facts.round_to_cents(
        keyed_df.withColumn("oversized", facts.is_out_of_range())
    ).selectExpr(
        # Hash unknown symbols to avoid skew: null join keys would send a whole day's to one task.
        "coalesce(company_id, xxhash64(symbol)) AS join_id",
        "company_id IS NOT NULL AS is_known",
        "sale_date",
        "oversized",
        f"{facts.MEASURES_STRUCT} AS offered",
    )
    staged_dates_df = broadcast_days(staged.selectExpr("sale_date AS date").distinct())
    target_df = star.dated_facts().join(staged_dates_df, "date")
    join_condition = F.expr("join_id = company_id AND sale_date = date AND is_known")
    mismatch_sql = f"oversized OR offered != {facts.MEASURES_STRUCT}"
    comparison_df = (
        source_df.join(target_df, join_condition, "left")
        .groupBy(F.col("sale_date").alias("date"))
        .agg(
            F.count("*").alias("staged"),
            F.count("company_id").alias("on_both"),
            F.expr(f"count(company_id) FILTER (WHERE {mismatch_sql}) AS different"),
        )
    )
    stored_counts_df = (
        star.dated_facts().groupBy("date").agg(F.count("*").alias("stored"))
    )
    daily_counts_df = comparison_df.join(stored_counts_df, "date", "full").fillna(0)
    return daily_counts_df.selectExpr(
        "date",
        "on_both - different AS equal_bars",
        "different AS different_bars",
        "staged - on_both AS staged_only",
        "stored - on_both AS stored_only",
    )


def trading_day_gaps(star: StarSchema) -> DataFrame:
    """Return the ranges of missing trading days between each company's consecutive facts."""
    trading_days_df = star.trading_days()

    def build_date_lookup(offset_col: str, date_col: str) -> DataFrame:
        return broadcast_days(trading_days_df.toDF(offset_col, date_col))

    gaps_df = (
        _find_trading_day_gaps(star, trading_days_df)
        .filter("missing_days > 0 AND last_missing > 0")
        .join(build_date_lookup("first_missing", "gap_start"), "first_missing")
        .join(build_date_lookup("last_missing", "gap_end"), "last_missing")
    )
    enriched_df = star.with_company(gaps_df, "symbol")
    return enriched_df.select("symbol", "gap_start", "gap_end", "missing_days")


def backfill_requests(star: StarSchema, recent_days: int = 100) -> DataFrame:
    """Return companies to backfill: those with no facts or missing a trading day since their first.

    `history` is `recent` if the feed's short response, which holds the latest `recent_days` trading
    days, covers everything from `missing_since` onward. Otherwise it is `full`.
    """
    trading_days_df = star.trading_days()
    missing_df = (
        _find_trading_day_gaps(star, trading_days_df)
        .groupBy("company_id")
        .agg(
            F.sum("missing_days").cast("int").alias("missing_days"),
            F.expr("max(first_missing) FILTER (WHERE missing_days > 0) AS days_after"),
        )
        .join(broadcast_days(trading_days_df), "days_after", "left")
    )
    return (
        star.companies.join(missing_df, "company_id", "left")
        .filter("missing_days IS DISTINCT FROM 0")
        .selectExpr(
            "symbol",
            "missing_days",
            "date AS missing_since",
            f"if(days_after < {recent_days}, 'recent', 'full') AS history",
        )
    )


def _find_trading_day_gaps(star: StarSchema, trading_days_df: DataFrame) -> DataFrame:
    """Count `missing_days` after each fact, up to the company's next fact or the last trading day.

    `first_missing` and `last_missing` are offsets back from the market's last trading day (0).
    """
    next_offset = F.lead("days_after", default=-1).over(company_window())
    return (
        star.dated_facts()
        .join(broadcast_days(trading_days_df), "date")
        .withColumns(
            {"first_missing": F.col("days_after") - 1, "last_missing": next_offset + 1}
        )
        .select("company_id", "first_missing", "last_missing")
        .withColumn("missing_days", F.expr("first_missing - last_missing + 1"))
    )


def freshness(responses: DataFrame, star: StarSchema) -> DataFrame:
    """Return each company's lag in trading days and its failed runs since the last success."""
    latest_dates_df = (
        star.dated_facts()
        .groupBy("company_id")
        .agg(F.max("date").alias("date"))
        .join(broadcast_days(star.trading_days()), "date")
    )
    fetch_runs_df = (
        with_status(responses)
        .groupBy("symbol")
        .agg(
            F.expr("max(run_date) FILTER (WHERE accepted) AS last_good_run"),
            F.collect_set("run_date").alias("runs"),
        )
    )
    failed_runs_sql = (
        "array_size(filter(runs, run -> last_good_run IS NULL OR run > last_good_run))"
    )
    return (
        star.companies.join(latest_dates_df, "company_id", "left")
        .join(fetch_runs_df, "symbol", "left")
        .selectExpr(
            "symbol",
            "date AS last_trading_day",
            "days_after AS days_behind",
            "last_good_run",
            f"zeroifnull({failed_runs_sql}) AS failed_runs_since",
        )
    )


def inconsistent_bars(star: StarSchema) -> DataFrame:
    """Return one row per stored bar and violated consistency `rule`."""
    rule_exprs = (
        f"if({condition}, '{rule}', NULL)"
        for rule, condition in _CONSISTENCY_RULES.items()
    )
    violations_df = (
        star.dated_facts()
        .selectExpr(
            "company_id", "date", f"explode(array({', '.join(rule_exprs)})) AS rule"
        )
        .filter("rule IS NOT NULL")
    )
    return star.with_company(violations_df, "symbol").select("symbol", "date", "rule")


def count_constraint_violations(star: StarSchema) -> DataFrame:
    """Count the rows violating each declared constraint of the fact and dimension tables."""
    tables = {
        DIM_DATE.name: star.dates,
        DIM_COMPANY.name: star.companies,
        FACTS.name: star.facts,
    }
    return union_all(
        count_violations(spec, tables) for spec in (DIM_DATE, DIM_COMPANY, FACTS)
    )


def control_totals(star: StarSchema) -> DataFrame:
    """Return control totals per trading day, with three counts that differ if duplicates exist."""
    return (
        star.dated_facts()
        .groupBy("date")
        .agg(
            F.count("*").alias("facts"),
            F.count_distinct("company_id").alias("companies"),
            F.count_distinct("price_id").alias("price_ids"),
            F.sum("volume").alias("total_volume"),
            F.sum("close_price").alias("total_close"),
        )
    )
