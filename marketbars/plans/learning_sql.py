"""DuckDB reference queries for the examples and features used by the machine learning plans."""

from marketbars.plans.common_sql import STAR

RANGE_EXAMPLES = f"""
WITH {STAR}
SELECT symbol, date, daily_range / close_price AS swing, lag(swing) OVER history AS mean_1,
       avg(swing) OVER (history ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS mean_5,
       avg(swing) OVER (history ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS mean_20
FROM star WHERE close_price > 0 AND daily_range BETWEEN 0 AND close_price
WINDOW history AS (PARTITION BY symbol ORDER BY date)
QUALIFY row_number() OVER history > 20
"""

DIRECTION_EXAMPLES = f"""
WITH {STAR},
moves AS (
    SELECT *, least(greatest(100 * price_change / open_price, -10), 10) AS move
    FROM star WHERE open_price > 0 AND price_change IS NOT NULL
)
SELECT symbol, date, price_change > 0 AS went_up, lag(move) OVER history AS mean_1,
       avg(move) OVER (history ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS mean_5
FROM moves WINDOW history AS (PARTITION BY symbol ORDER BY date)
QUALIFY row_number() OVER history > 5
"""

COMPANY_PROFILES = """
SELECT symbol, ln(avg(close_price)) AS log_price, ln(avg(volume)) AS log_volume,
       median(daily_range / close_price) AS swing
FROM fact_stock_prices JOIN dim_company USING (company_id)
WHERE close_price > 0 AND volume > 0 AND daily_range >= 0
GROUP BY symbol HAVING count(*) >= 20
"""
