"""DuckDB reference queries for the ingestion plans."""

from marketbars.plans.common_sql import (
    AMOUNTS,
    FILES,
    HAS_SERIES,
    IS_OBJECT,
    LANDED,
    MEASURES,
    PRICES,
    SERIES,
    cleaning_ctes,
    entries_cte,
    nan_to_null,
    processed_ctes,
)

VALIDATE_PAYLOADS = f"""
SELECT DISTINCT response_id, run_date, symbol,
       CASE WHEN {HAS_SERIES} THEN 'accepted' WHEN {IS_OBJECT} THEN 'no_series'
            ELSE 'invalid_json' END AS status,
       CASE WHEN status = 'no_series' THEN list_sort(list_distinct(json_keys(body))) END AS top_keys
FROM price_responses
"""

EXTRACT_SUMMARY = f"""
WITH {LANDED},
saved AS (
    SELECT run_date, count(*) AS symbols,
           sum(len(list_distinct(json_keys(body, {SERIES})))) AS days,
           max(len(list_distinct(json_keys(body, {SERIES})))) AS most
    FROM landed GROUP BY run_date
),
asked AS (
    SELECT run_date, count(DISTINCT response_id) AS responses,
           count(DISTINCT symbol) AS symbols_requested
    FROM price_responses GROUP BY run_date
)
SELECT asked.*, coalesce(symbols, 0) AS symbols_saved,
       CAST(coalesce(days, 0) AS BIGINT) AS trading_days,
       CAST(coalesce(most, 0) AS INTEGER) AS max_trading_days
FROM asked LEFT JOIN saved USING (run_date)
"""

EXTRACT_LAND_RAW = f"""
WITH {LANDED}
SELECT run_date, symbol, trim(body, ' ' || chr(9) || chr(10) || chr(13)) AS body FROM landed
"""

COMPACT_RAW_ZONE = f"""
WITH {FILES}
SELECT run_date, path, modified_at, strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM files
"""

FLATTEN_DAILY_SERIES = f"""
WITH {FILES}, {entries_cte("files")}, {cleaning_ctes("entries")}
SELECT path, symbol, date_text, sale_date,
       {", ".join(f"{nan_to_null(name)} AS {name}" for name in PRICES)}, volume, parsed
FROM typed
"""

CLEANING_SUMMARY = f"""
WITH {FILES}, {processed_ctes("files")}
SELECT run_date, count(*) AS files,
       (SELECT count(*) FROM typed t WHERE parsed AND t.run_date = f.run_date) AS parsed_rows,
       (SELECT count(*) FROM processed p WHERE p.run_date = f.run_date) AS clean_rows
FROM files f WHERE run_date IS NOT NULL GROUP BY run_date
"""

TRANSFORM_RAW_FILES = f"""
WITH {FILES}, {processed_ctes("files")}
SELECT * FROM processed
"""

CLEAN_BARS = f"""
WITH {cleaning_ctes("raw_bars")}
SELECT run_date, symbol, sale_date, entry_id, {MEASURES} FROM valid
QUALIFY row_number() OVER (PARTITION BY run_date, symbol, sale_date ORDER BY entry_id) = 1
"""

QUARANTINE_BAD_BARS = f"""
WITH {cleaning_ctes("raw_bars")}
SELECT DISTINCT entry_id, run_date, symbol, date_text,
       CASE WHEN NOT parsed THEN 'malformed'
            WHEN sale_date IS NULL THEN 'bad_date'
            WHEN isodow(sale_date) > 5 THEN 'weekend'
            WHEN isnan(open_price) OR isnan(close_price) THEN 'missing'
            WHEN least(open_price, close_price, volume) <= 0 THEN 'non_positive'
            ELSE 'duplicate' END AS reason
FROM typed
WHERE entry_id NOT IN (SELECT min(entry_id) FROM valid GROUP BY run_date, symbol, sale_date)
"""

PROCESSED_CSV_ROUND_TRIP = f"""
SELECT * REPLACE ({", ".join(f"{nan_to_null(name)} AS {name}" for name in AMOUNTS)}) FROM staged_bars
"""
