"""DuckDB SQL reference queries for the data quality plans."""

from collections.abc import Iterator

from marketbars.plans.common_sql import (
    AMOUNTS,
    HAS_SERIES,
    ROUNDED_COLUMNS,
    MEASURES,
    IS_OUT_OF_RANGE,
    STAR,
    cleaning_ctes,
    too_large,
)
from marketbars.schemas import DIM_COMPANY, DIM_DATE, FACTS, TableSpec

_KEY_LOOKUP = """looked_up AS (
    SELECT run_date, symbol, sale_date, date_id, company_id,
           date_id IS NOT NULL AND company_id IS NOT NULL AS matched,
           (SELECT max(date) FROM dim_date SEMI JOIN fact_stock_prices USING (date_id)) AS last_date
    FROM staged_bars LEFT JOIN dim_date ON date = sale_date LEFT JOIN dim_company USING (symbol)
)"""

CHECK_UNIQUE_KEYS = """
SELECT date_id, company_id, count(*) AS pending_rows, count(DISTINCT price_id) AS stored_rows,
       count(DISTINCT batch_id) AS batches, min(pending_id) AS first_pending_id
FROM pending_facts LEFT JOIN fact_stock_prices USING (date_id, company_id)
WHERE date_id IS NOT NULL AND company_id IS NOT NULL
GROUP BY ALL HAVING pending_rows + stored_rows > 1
"""

CHECK_FOREIGN_KEYS = """
SELECT pending_id, batch_id, 'date_id' AS column_name, date_id AS missing_id
FROM pending_facts ANTI JOIN dim_date USING (date_id) WHERE date_id IS NOT NULL
UNION ALL
SELECT pending_id, batch_id, 'company_id', company_id
FROM pending_facts ANTI JOIN dim_company USING (company_id) WHERE company_id IS NOT NULL
"""

CHECK_FACT_COLUMNS = " UNION ALL ".join(
    f"""SELECT pending_id, batch_id, '{name}' AS column_name, '{violation}' AS violation
        FROM pending_facts WHERE {predicate}"""
    for name, violation, predicate in (
        *((name, "null", f"{name} IS NULL") for name in ("date_id", "company_id")),
        *((name, "out_of_range", too_large(name)) for name in AMOUNTS),
    )
)


def _constraint_checks(spec: TableSpec) -> Iterator[tuple[str, str, str]]:
    """Yield each constraint's rule, its columns and a SQL clause selecting the violating rows."""
    for name in spec.required:
        yield "required", name, f"WHERE {name} IS NULL"
    for name, max_length in spec.max_lengths.items():
        yield "max_length", name, f"WHERE length({name}) > {max_length}"
    for key in spec.unique:
        columns = ", ".join(key)
        not_null = " AND ".join(f"{name} IS NOT NULL" for name in key)
        yield "unique", columns, f"QUALIFY {not_null} AND row_number() OVER (PARTITION BY {columns}) > 1"
    for name, table in spec.foreign_keys.items():
        yield "foreign_key", name, f"ANTI JOIN {table} USING ({name}) WHERE {name} IS NOT NULL"


STAR_INTEGRITY_AUDIT = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, '{rule}' AS rule, '{columns}' AS column_names,
               count(*) AS violations FROM (FROM {spec.name} {violation_clause})"""
    for spec in (DIM_DATE, DIM_COMPANY, FACTS)
    for rule, columns, violation_clause in _constraint_checks(spec)
)

HIGH_WATER_MARK = """
SELECT max(date) AS last_date FROM dim_date SEMI JOIN fact_stock_prices USING (date_id)
"""

LOAD_SUMMARY = f"""
WITH {_KEY_LOOKUP}
SELECT run_date, last_date, count(*) AS available, count(*) FILTER (due) AS after_watermark,
       count(*) FILTER (due AND matched) AS loadable,
       max(sale_date) FILTER (due AND matched) AS current_up_to
FROM (SELECT *, last_date IS NULL OR sale_date > last_date AS due FROM looked_up) GROUP BY ALL
"""

UNMATCHED_KEY_AUDIT = f"""
WITH {_KEY_LOOKUP}
SELECT run_date, symbol, count(*) AS rows_before, count(*) FILTER (matched) AS rows_after,
       count(*) FILTER (NOT matched) AS rows_dropped, count(company_id) = 0 AS unknown_symbol,
       count(*) - count(date_id) AS unknown_date_rows
FROM looked_up GROUP BY ALL HAVING rows_dropped > 0
"""

WATERMARK_LOSS_AUDIT = f"""
WITH {STAR}, {_KEY_LOOKUP},
lost AS (
    SELECT symbol, sale_date, count(DISTINCT run_date) AS runs, min(run_date) AS first_run_date
    FROM looked_up ANTI JOIN fact_stock_prices USING (date_id, company_id)
    WHERE matched AND sale_date <= last_date GROUP BY ALL
)
SELECT lost.*, CASE WHEN count(date) = 0 THEN 'no_history'
                    WHEN bool_and(date > sale_date) THEN 'before_history'
                    WHEN bool_and(date < sale_date) THEN 'after_history' ELSE 'gap' END AS kind
FROM lost LEFT JOIN star USING (symbol) GROUP BY ALL
"""

RECONCILE_STAGED_BARS = f"""
WITH {STAR},
latest AS (
    SELECT {ROUNDED_COLUMNS}, {IS_OUT_OF_RANGE} AS oversized FROM staged_bars
    QUALIFY run_date = max(run_date) OVER (PARTITION BY symbol, sale_date)
),
compared AS (
    SELECT date, CASE WHEN stored IS NULL THEN 'staged' WHEN staged IS NULL THEN 'stored'
                      WHEN oversized OR staged IS DISTINCT FROM stored THEN 'different'
                      ELSE 'equal' END AS outcome
    FROM (SELECT symbol, sale_date AS date, oversized, [{MEASURES}] AS staged FROM latest)
    FULL JOIN (SELECT symbol, date, [{MEASURES}] AS stored FROM star) USING (symbol, date)
)
SELECT date, count(*) FILTER (outcome = 'equal') AS equal_bars,
       count(*) FILTER (outcome = 'different') AS different_bars,
       count(*) FILTER (outcome = 'staged') AS staged_only,
       count(*) FILTER (outcome = 'stored') AS stored_only
FROM compared GROUP BY date
"""

BAR_REVISIONS = f"""
WITH {cleaning_ctes("(SELECT DISTINCT * FROM raw_bars)")},
ordered AS (
    SELECT *, row_number() OVER fetches AS n,
           n > 1 AND bar IS DISTINCT FROM lag(bar) OVER fetches AS revised
    FROM (SELECT *, (open_price, high_price, low_price, close_price, volume) AS bar FROM valid)
    WINDOW fetches AS (PARTITION BY symbol, sale_date ORDER BY fetched_at, entry_id)
)
SELECT symbol, sale_date, count(*) AS fetches, count(*) FILTER (revised) AS revisions,
       arg_min(close_price, n) AS first_close, arg_max(close_price, n) AS last_close,
       arg_min(volume, n) AS first_volume, arg_max(volume, n) AS last_volume,
       max(fetched_at) FILTER (revised) AS last_revised_at
FROM ordered GROUP BY ALL HAVING revisions > 0
"""

TRADING_DAY_GAPS = f"""
WITH {STAR},
steps AS (
    SELECT symbol, date AS before, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS after
    FROM star
)
SELECT symbol, min(date) AS gap_start, max(date) AS gap_end,
       CAST(count(*) AS INTEGER) AS missing_days
FROM steps JOIN (SELECT DISTINCT date FROM star) ON date > before AND date < after
GROUP BY symbol, before
"""

BACKFILL_REQUESTS = f"""
WITH {STAR},
days AS (SELECT date, row_number() OVER (ORDER BY date DESC) AS age FROM star GROUP BY date),
starts AS (SELECT symbol, min(date) AS first_day FROM star GROUP BY symbol)
SELECT symbol, CAST(count(*) AS INTEGER) AS missing_days, min(date) AS missing_since,
       CASE WHEN max(age) <= 100 THEN 'recent' ELSE 'full' END AS history
FROM (FROM starts JOIN days ON date > first_day) ANTI JOIN star USING (symbol, date) GROUP BY symbol
UNION ALL SELECT symbol, NULL, NULL, 'full' FROM dim_company ANTI JOIN starts USING (symbol)
"""

SYMBOL_FRESHNESS = f"""
WITH {STAR},
latest AS (
    SELECT symbol, (SELECT max(date) FROM star s WHERE s.symbol = c.symbol) AS last_trading_day,
           (SELECT max(run_date) FROM price_responses r
            WHERE r.symbol = c.symbol AND {HAS_SERIES}) AS last_good_run
    FROM dim_company c
)
SELECT symbol, last_trading_day,
       CASE WHEN last_trading_day IS NOT NULL THEN
           (SELECT CAST(count(DISTINCT date) AS INTEGER) FROM star WHERE date > last_trading_day)
       END AS days_behind,
       last_good_run,
       (SELECT CAST(count(DISTINCT run_date) AS INTEGER) FROM price_responses r
        WHERE r.symbol = latest.symbol AND coalesce(run_date > last_good_run, true))
           AS failed_runs_since
FROM latest
"""

BAR_CONSISTENCY_AUDIT = f"WITH {STAR} " + " UNION ALL ".join(
    f"SELECT symbol, date, '{rule}' AS rule FROM star WHERE {predicate}"
    for rule, predicate in {
        "missing_value": f"list_count([{MEASURES}]) < 7",
        "non_positive": "least(open_price, high_price, low_price, close_price, volume) <= 0",
        "high_below_low": "high_price < low_price",
        "outside_range": """open_price > high_price OR open_price < low_price
                            OR close_price > high_price OR close_price < low_price""",
        "change_mismatch": "abs(close_price - open_price - price_change) > 0.01",
        "range_mismatch": "abs(high_price - low_price - daily_range) > 0.01",
    }.items()
)

DAILY_LOAD_COVERAGE = f"""
WITH {STAR},
days AS (SELECT exchange, date, count(*) AS stored FROM star GROUP BY ALL),
spans AS (SELECT symbol, exchange, min(date) AS since, max(date) AS until FROM star GROUP BY ALL)
SELECT d.exchange, date, count(*) AS expected, stored, count(*) - stored AS missing
FROM days d
JOIN spans s ON s.exchange IS NOT DISTINCT FROM d.exchange AND date BETWEEN since AND until
GROUP BY d.exchange, date, stored
"""

LOAD_TIMELINESS = """
SELECT date, count(*) FILTER (loaded_at < date + 2) AS on_time,
       count(*) FILTER (loaded_at >= date + 2) AS late, count(*) - count(loaded_at) AS unstamped,
       CAST(CAST(max(loaded_at) AS DATE) - date AS INTEGER) AS longest_delay_days,
       max(loaded_at) AS completed_at
FROM fact_stock_prices JOIN dim_date USING (date_id) GROUP BY date
"""

FUTURE_DATED_BARS = f"""
WITH {_KEY_LOOKUP}
SELECT run_date, symbol, sale_date, CAST(sale_date - run_date AS INTEGER) AS days_ahead,
       matched AND coalesce(sale_date > last_date, true) AS moves_mark
FROM looked_up WHERE sale_date > run_date
"""

FROZEN_PRICE_STRETCHES = f"""
WITH {STAR},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) - row_number() OVER (
               PARTITION BY symbol, open_price, high_price, low_price, close_price ORDER BY date
           ) AS stretch
    FROM star
)
SELECT symbol, min(date) AS start_date, max(date) AS end_date,
       CAST(count(*) AS INTEGER) AS bars, close_price
FROM numbered WHERE close_price IS NOT NULL
GROUP BY symbol, stretch, open_price, high_price, low_price, close_price HAVING count(*) >= 3
"""

EXACT_DISTINCT_BARS = """
SELECT run_date, count(*) AS entries, count(DISTINCT symbol) AS symbols,
       count(DISTINCT (symbol, date_text)) AS bars
FROM raw_bars GROUP BY ROLLUP (run_date)
"""

EXACT_SYMBOL_COUNTS = "SELECT symbol, count(*) AS entries FROM raw_bars GROUP BY symbol"
