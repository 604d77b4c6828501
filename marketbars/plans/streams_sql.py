"""DuckDB SQL batch reference queries for the final output of the streaming plans."""

from marketbars.plans.common_sql import (
    FILES,
    HAS_SERIES,
    IS_OBJECT,
    MEASURES,
    VOLUME_MILLIONS,
    STAR,
    cleaning_ctes,
    entries_cte,
    keyed_cte,
    mean,
)

_RESPONSES = f"""responses AS (
    SELECT DISTINCT response_id, symbol, fetched_at, {IS_OBJECT} AS is_object, {HAS_SERIES} AS ok
    FROM price_responses
)"""

STREAM_INGEST_RAW_FILES = f"""
WITH {FILES}, {entries_cte("files")}, {cleaning_ctes("entries")}, {keyed_cte("valid")}
SELECT symbol, sale_date, path, {MEASURES}
FROM keyed ANTI JOIN fact_stock_prices USING (date_id, company_id) WHERE NOT oversized
QUALIFY row_number() OVER (PARTITION BY symbol, sale_date ORDER BY modified_at, path) = 1
"""

STREAM_FIRST_VALID_BARS = f"""
WITH {cleaning_ctes("raw_bars")}
SELECT symbol, sale_date, entry_id, {MEASURES} FROM valid
QUALIFY row_number() OVER (PARTITION BY symbol, sale_date ORDER BY entry_id) = 1
"""

STREAM_LATEST_QUOTES = f"""
WITH {cleaning_ctes("raw_bars")},
days AS (
    SELECT * FROM valid WHERE sale_date <= run_date
    QUALIFY row_number() OVER (
        PARTITION BY symbol, sale_date ORDER BY fetched_at DESC, entry_id DESC) = 1
)
SELECT symbol, sale_date, close_price, volume, fetched_at,
       lag(sale_date) OVER history AS previous_date, lag(close_price) OVER history AS previous_close
FROM days WINDOW history AS (PARTITION BY symbol ORDER BY sale_date)
QUALIFY lead(sale_date) OVER history IS NULL
"""

STREAM_FETCH_HEALTH = f"""
WITH {_RESPONSES}
SELECT time_bucket(INTERVAL 15 MINUTES, fetched_at) AS window_start, count(*) AS responses,
       count(*) FILTER (ok) AS accepted, count(*) FILTER (is_object AND NOT ok) AS no_series,
       count(*) FILTER (NOT is_object) AS invalid_json
FROM responses GROUP BY ALL
"""

STREAM_RETRY_SESSIONS = f"""
WITH {_RESPONSES},
starts AS (
    SELECT symbol, fetched_at AS first_at FROM responses
    QUALIFY coalesce(fetched_at - INTERVAL 5 MINUTES
                     > lag(fetched_at) OVER (PARTITION BY symbol ORDER BY fetched_at), true)
)
SELECT r.symbol, first_at, max(fetched_at) AS last_at, count(*) AS attempts,
       count(*) FILTER (ok) AS accepted, last(ok ORDER BY fetched_at, response_id) AS ended_ok
FROM responses r ASOF JOIN starts s ON s.symbol = r.symbol AND fetched_at >= first_at
GROUP BY ALL
"""

STREAM_SECTOR_TOTALS = f"""
WITH {STAR}
SELECT sector, year, month, count(*) AS bars, {mean("price_change", 4)} AS avg_daily_change,
       {VOLUME_MILLIONS} AS total_volume_millions
FROM star GROUP BY ALL
"""
