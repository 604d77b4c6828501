"""DuckDB SQL reference queries for the reporting plans."""

from marketbars.plans.common import REPORT_DATE
from marketbars.plans.common_sql import (
    ATTRIBUTES,
    MEASURES,
    VOLUME_MILLIONS,
    STAR,
    mean,
)
from marketbars.plans.loading_sql import CORRECTED_FACTS

_TODAY = f"DATE '{REPORT_DATE}'"
_HISTORY_COLUMNS = "date, symbol, close_price, volume, price_change, daily_range"
_SELECTED_SYMBOLS = "picks AS (SELECT DISTINCT selection_id, unnest(symbols) AS symbol FROM symbol_selections)"

BEST_PERFORMERS_MONTH = f"""
WITH {STAR}
SELECT symbol, company_name, sector, {mean("price_change", 2)} AS avg_daily_change,
       CAST(sum(price_change) AS DECIMAL(20,2)) AS total_month_change
FROM star WHERE date_trunc('month', date) = date_trunc('month', {_TODAY})
GROUP BY ALL ORDER BY total_month_change DESC NULLS FIRST, symbol
"""

MOST_VOLATILE = f"""
SELECT symbol, sector, {mean("daily_range", 2)} AS avg_daily_range,
       max(daily_range) AS max_single_day_range
FROM fact_stock_prices JOIN dim_company USING (company_id)
GROUP BY ALL ORDER BY avg_daily_range DESC NULLS FIRST, symbol
"""

SECTOR_PERFORMANCE = f"""
WITH {STAR}
SELECT sector, {mean("price_change", 4)} AS avg_daily_price_change,
       {VOLUME_MILLIONS} AS total_volume_millions
FROM star WHERE year = year({_TODAY})
GROUP BY ALL ORDER BY avg_daily_price_change DESC NULLS FIRST, sector NULLS LAST
"""

QUARTERLY_VOLUME = f"""
WITH {STAR}
SELECT year, quarter_name, symbol, {VOLUME_MILLIONS} AS total_volume_millions
FROM star GROUP BY ALL ORDER BY ALL
"""

TOP_CLOSING_PRICES = f"""
WITH {STAR}
SELECT symbol, company_name, date, close_price FROM star
ORDER BY close_price DESC NULLS FIRST, symbol, date LIMIT 5
"""

ANALYSIS_REPORT_RUN = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, (SELECT count(*) FROM ({query})) AS row_count,
               (SELECT {label_column} FROM ({query}) LIMIT 1) AS first_label"""
    for name, query, label_column in (
        ("best_performers_month", BEST_PERFORMERS_MONTH, "symbol"),
        ("most_volatile", MOST_VOLATILE, "symbol"),
        ("sector_performance", SECTOR_PERFORMANCE, "sector"),
        ("quarterly_volume", QUARTERLY_VOLUME, "symbol"),
        ("top_closing_prices", TOP_CLOSING_PRICES, "symbol"),
    )
)

COMPANY_DIRECTORY = "SELECT symbol, company_name, sector FROM dim_company ORDER BY ALL"

DEFAULT_SYMBOLS = "SELECT symbol FROM dim_company ORDER BY ALL LIMIT 5"

DASHBOARD_DEFAULT_VIEW = f"""
WITH {STAR}
SELECT {_HISTORY_COLUMNS} FROM star WHERE symbol IN ({DEFAULT_SYMBOLS}) ORDER BY ALL
"""

DASHBOARD_SECTOR_PERFORMANCE = f"""
SELECT * RENAME (avg_daily_price_change AS avg_daily_change) FROM ({SECTOR_PERFORMANCE})
"""

DASHBOARD_VOLATILITY = f"""
SELECT * RENAME (max_single_day_range AS max_daily_range) FROM ({MOST_VOLATILE})
"""

SELECTION_PRICE_HISTORY = f"""
WITH {STAR}, {_SELECTED_SYMBOLS}
SELECT selection_id, {_HISTORY_COLUMNS} FROM picks JOIN star USING (symbol) ORDER BY ALL
"""

SELECTION_KPIS = f"""
WITH {STAR}, {_SELECTED_SYMBOLS}
SELECT selection_id, CAST(count(DISTINCT symbol) AS INTEGER) AS symbols_selected,
       count(date) AS rows_loaded, max(date) AS latest_trading_day
FROM picks LEFT JOIN star USING (symbol) WHERE symbol IS NOT NULL GROUP BY selection_id
"""

CLOSING_PRICE_SERIES = f"""
WITH {STAR}, {_SELECTED_SYMBOLS}
SELECT symbol, list(date ORDER BY date) AS dates, list(close_price ORDER BY date) AS closes
FROM star SEMI JOIN picks USING (symbol) GROUP BY symbol
"""

REFRESH_SERVING_TABLES = f"""
SELECT 'companies' AS dataset, * FROM ({COMPANY_DIRECTORY})
UNION ALL BY NAME SELECT 'sector_performance' AS dataset, * FROM ({DASHBOARD_SECTOR_PERFORMANCE})
UNION ALL BY NAME SELECT 'volatility' AS dataset, * FROM ({DASHBOARD_VOLATILITY})
"""

EXPORT_STAR_TABLE = f"""
WITH {STAR}
SELECT price_id, symbol, {ATTRIBUTES}, date, year, month, month_name, quarter, quarter_name,
       day_of_week, day_of_week_name, is_weekend, {MEASURES}
FROM star
"""

DATABASE_ROUND_TRIP = f"""
SELECT price_id, date, company_id, {MEASURES}, loaded_at
FROM fact_stock_prices JOIN dim_date USING (date_id)
"""

_CORRECTED = f"""changes AS ({CORRECTED_FACTS}),
corrected AS (
    SELECT date_id, company_id, action, {MEASURES} FROM changes
    UNION ALL
    SELECT date_id, company_id, 'keep', {MEASURES}
    FROM fact_stock_prices ANTI JOIN changes USING (date_id, company_id)
)"""

METRICS_BEFORE_AND_AFTER_CORRECTIONS = f"""
WITH {_CORRECTED},
states AS (
    SELECT 'before' AS state, date_id, company_id, close_price, volume FROM fact_stock_prices
    UNION ALL SELECT 'after', date_id, company_id, close_price, volume FROM corrected
)
SELECT state, symbol, count(date) AS facts, max(date) AS last_date,
       CAST(sum(close_price) AS DECIMAL(20,2)) AS total_close,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM (SELECT unnest(['before', 'after']) AS state, * FROM dim_company)
LEFT JOIN (FROM states JOIN dim_date USING (date_id)) USING (state, company_id)
GROUP BY state, symbol
"""

MIRRORED_PRICES = f"""
WITH {_CORRECTED}
SELECT symbol, company_name, date, action, {MEASURES}
FROM corrected JOIN dim_company USING (company_id) JOIN dim_date USING (date_id)
"""
