"""DuckDB reference queries for the loading plans. New IDs and load timestamps are excluded."""

from marketbars.plans.common_sql import (
    FILES,
    ROUNDED_COLUMNS,
    LANDED,
    MEASURES,
    IS_OUT_OF_RANGE,
    STAR,
    keyed_cte,
    processed_ctes,
)


def _watermark_load_ctes(bars_table: str) -> str:
    """Build CTEs that load runs in date order using a high-water mark.

    `added` holds the inserted bars and `refused` holds the rejected runs.
    """
    return f"""{keyed_cte(bars_table)},
runs AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS n FROM keyed GROUP BY run_date),
marks(n, mark) AS (
    SELECT 1, coalesce(max(date), DATE '0001-01-01')
    FROM fact_stock_prices JOIN dim_date USING (date_id)
    UNION ALL
    SELECT n + 1, (SELECT coalesce(CASE WHEN NOT bool_or(oversized) THEN max(sale_date) END, mark)
                   FROM keyed k WHERE k.run_date = runs.run_date AND sale_date > mark)
    FROM marks JOIN runs USING (n)
),
due AS (SELECT keyed.* FROM keyed JOIN runs USING (run_date) JOIN marks USING (n)
        WHERE sale_date > mark),
refused AS (SELECT run_date FROM due WHERE oversized),
added AS (SELECT * FROM due WHERE run_date NOT IN (SELECT run_date FROM refused))"""


_DAILY_RUNS = (
    f"{LANDED}, {processed_ctes('landed')}, {_watermark_load_ctes('processed')}"
)

FACTS_AFTER_WATERMARK = f"""
WITH RECURSIVE {_watermark_load_ctes("staged_bars")}
SELECT run_date, date_id, company_id, {MEASURES} FROM added
"""

FACTS_FOR_MISSING_KEYS = f"""
WITH RECURSIVE {keyed_cte("staged_bars")},
absent AS (SELECT * FROM keyed ANTI JOIN fact_stock_prices USING (date_id, company_id)),
runs AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS n FROM absent GROUP BY run_date),
obstacles AS (
    SELECT run_date, list(run_date) OVER (PARTITION BY date_id, company_id) AS offered_by
    FROM absent QUALIFY oversized
),
progress(n, taken) AS (
    SELECT 1, CAST([] AS DATE[])
    UNION ALL
    SELECT n + 1, CASE WHEN EXISTS (SELECT 1 FROM obstacles o WHERE o.run_date = runs.run_date
                                    AND NOT list_has_any(offered_by, taken))
                       THEN taken ELSE list_append(taken, run_date) END
    FROM progress JOIN runs USING (n)
)
SELECT run_date, date_id, company_id, {MEASURES} FROM absent
WHERE run_date IN (SELECT unnest(taken) FROM progress)
QUALIFY run_date = min(run_date) OVER (PARTITION BY date_id, company_id)
"""

LOAD_FULL_HISTORY = f"""
WITH RECURSIVE fact_stock_prices AS (SELECT date_id FROM dim_date WHERE false),
{FILES}, {processed_ctes("files")}, {_watermark_load_ctes("processed")}
SELECT run_date, symbol, sale_date, {MEASURES} FROM added
"""

CONTROL_TOTALS_AFTER_LOAD = f"""
WITH RECURSIVE {_watermark_load_ctes("staged_bars")}
SELECT date, count(*) AS facts, count(*) AS companies, count(*) AS price_ids,
       CAST(sum(volume) AS BIGINT) AS total_volume,
       CAST(sum(close_price) AS DECIMAL(20,2)) AS total_close
FROM (SELECT date_id, volume, close_price FROM fact_stock_prices
      UNION ALL SELECT date_id, volume, close_price FROM added)
JOIN dim_date USING (date_id) GROUP BY date
"""

DAILY_ETL_RUN = f"""
WITH RECURSIVE {_DAILY_RUNS}
SELECT run_date, symbol, sale_date, {MEASURES} FROM added
"""

DAILY_ETL_STAGE_LOG = f"""
WITH RECURSIVE {_DAILY_RUNS},
counts AS (
    SELECT run_date, run_date IN (SELECT run_date FROM refused) AS is_refused,
           (SELECT count(*) FROM landed x WHERE x.run_date = r.run_date) AS saved,
           (SELECT count(*) FROM processed x WHERE x.run_date = r.run_date) AS clean,
           (SELECT count(*) FROM added x WHERE x.run_date = r.run_date) AS loaded
    FROM (SELECT DISTINCT run_date FROM price_responses) r
),
stages(run_date, stage, status, counted) AS (
    SELECT run_date, 'extract', 'ok', saved FROM counts
    UNION ALL
    SELECT run_date, 'transform', CASE WHEN saved = 0 THEN 'failed' ELSE 'ok' END, clean FROM counts
    UNION ALL
    SELECT run_date, 'load',
           CASE WHEN saved = 0 THEN 'skipped' WHEN is_refused THEN 'failed' ELSE 'ok' END, loaded
    FROM counts
)
SELECT run_date, stage, status,
       CASE status WHEN 'ok' THEN 1 WHEN 'failed' THEN 3 ELSE 0 END AS attempts,
       CASE WHEN status = 'ok' THEN counted END AS row_count
FROM stages
"""

FACTS_FROM_VALID_BATCHES = f"""
WITH judged AS (
    SELECT {ROUNDED_COLUMNS},
           {IS_OUT_OF_RANGE}
           OR NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = p.date_id)
           OR NOT EXISTS (SELECT 1 FROM dim_company c WHERE c.company_id = p.company_id)
           OR EXISTS (SELECT 1 FROM fact_stock_prices f
                      WHERE f.date_id = p.date_id AND f.company_id = p.company_id)
           OR count(*) OVER (PARTITION BY date_id, company_id) > 1 AS violates
    FROM pending_facts p
)
SELECT batch_id, date_id, company_id, {MEASURES} FROM judged
QUALIFY NOT bool_or(violates) OVER (PARTITION BY batch_id)
"""

CORRECTED_FACTS = f"""
WITH {keyed_cte("staged_bars")},
latest AS (
    SELECT * FROM keyed WHERE NOT oversized
    QUALIFY run_date = max(run_date) OVER (PARTITION BY date_id, company_id)
),
known AS (SELECT date_id, company_id, price_id, [{MEASURES}] AS stored FROM fact_stock_prices)
SELECT date_id, company_id, CASE WHEN price_id IS NULL THEN 'insert' ELSE 'update' END AS action,
       run_date, {MEASURES}
FROM latest LEFT JOIN known USING (date_id, company_id)
WHERE stored IS DISTINCT FROM [{MEASURES}]
"""

FACTS_AFTER_ROLLBACK = f"""
WITH {STAR},
judged AS (
    SELECT *, coalesce(loaded_at, CAST(date AS TIMESTAMP)) < TIMESTAMP '2026-05-08' AS stays
    FROM star
)
SELECT symbol, count(*) FILTER (stays) AS kept, count(*) FILTER (NOT stays) AS removed,
       max(date) FILTER (stays) AS last_date,
       CAST(sum(close_price) FILTER (stays) AS DECIMAL(20,2)) AS total_close,
       CAST(sum(volume) FILTER (stays) AS BIGINT) AS total_volume,
       (SELECT max(date) FROM judged WHERE stays) AS mark
FROM dim_company LEFT JOIN judged USING (symbol) GROUP BY symbol
"""

INCREMENTAL_MONTHLY_SUMMARY = f"""
WITH {STAR}, {keyed_cte("staged_bars")},
everything AS (
    SELECT symbol, date, false AS is_new, price_change, volume, daily_range FROM star
    UNION ALL
    SELECT symbol, sale_date, true, price_change, volume, daily_range
    FROM keyed ANTI JOIN fact_stock_prices USING (date_id, company_id) WHERE NOT oversized
    QUALIFY run_date = min(run_date) OVER (PARTITION BY date_id, company_id)
)
SELECT symbol, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS bars, count(*) FILTER (is_new) AS new_bars,
       CAST(sum(price_change) AS DECIMAL(20,2)) AS total_change,
       CAST(sum(volume) AS BIGINT) AS total_volume, max(daily_range) AS max_range
FROM everything GROUP BY ALL
"""
