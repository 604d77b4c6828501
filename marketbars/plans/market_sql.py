"""DuckDB reference queries for the market plans. Pairs are found with brute-force self-joins."""

from marketbars.plans.common_sql import BARS, VOLUME_MILLIONS, STAR, mean
from marketbars.plans.dimensions_sql import COMPANY_ATTRIBUTE_HISTORY

_PEERS = f"""{BARS},
peers AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, industry, exchange,
           CAST(count(*) AS INTEGER) AS common_days,
           corr(a.daily_return, b.daily_return) AS correlation
    FROM bars a JOIN bars b USING (industry, exchange, date)
    WHERE a.symbol < b.symbol AND a.n > 1 AND b.n > 1
    GROUP BY ALL
    HAVING common_days >= 30 AND correlation >= 0.7
       AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
)"""

SECTOR_TOP_MOVERS = f"""
WITH {STAR},
moves AS (
    SELECT *, CAST(open_price * 100 AS HUGEINT) AS cents,
           (2 * CAST(abs(price_change) * 100 AS HUGEINT) * 1000000 + cents) // (2 * cents) AS size
    FROM star WHERE open_price > 0
)
SELECT date, sector, CASE WHEN price_change > 0 THEN 'gainer' ELSE 'loser' END AS side,
       CAST(row_number() OVER (PARTITION BY date, sector, side ORDER BY size DESC, symbol)
            AS INTEGER) AS place,
       symbol, CAST(sign(price_change) * size * 0.0001 AS DECIMAL(18,4)) AS change_pct
FROM moves WHERE size > 0 QUALIFY place <= 3
"""

MARKET_BREADTH = f"""
WITH {STAR},
days AS (
    SELECT exchange, date, count(*) FILTER (price_change > 0) AS advancers,
           count(*) FILTER (price_change < 0) AS decliners,
           count(*) FILTER (price_change = 0) AS unchanged,
           CAST(coalesce(sum(volume) FILTER (price_change > 0), 0) AS BIGINT) AS up_volume,
           CAST(coalesce(sum(volume) FILTER (price_change < 0), 0) AS BIGINT) AS down_volume
    FROM star WHERE price_change IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(advancers - decliners) OVER (PARTITION BY exchange ORDER BY date) AS BIGINT)
              AS advance_decline_line
FROM days
"""

SECTOR_INDUSTRY_ROLLUP = f"""
WITH {STAR}
SELECT year, ['industry', 'sector', NULL, 'market'][1 + grouping(sector, industry)] AS level,
       sector, industry, count(DISTINCT company_id) AS companies, count(*) AS bars,
       {mean("price_change", 4)} AS avg_daily_change, {VOLUME_MILLIONS} AS total_volume_millions
FROM star GROUP BY year, ROLLUP (sector, industry)
"""

SECTOR_PERFORMANCE_AS_CLASSIFIED = f"""
WITH {STAR}, versions AS ({COMPANY_ATTRIBUTE_HISTORY}),
classified AS (
    SELECT s.* REPLACE (CASE WHEN version IS NULL THEN s.sector ELSE v.sector END AS sector),
           s.sector AS todays
    FROM star s LEFT JOIN versions v ON v.symbol = s.symbol AND CAST(valid_from AS DATE) <= date
                                    AND (is_current OR CAST(valid_to AS DATE) > date)
)
SELECT year, month, sector, count(*) AS bars,
       count(*) FILTER (sector IS DISTINCT FROM todays) AS reclassified_bars,
       {mean("price_change", 4)} AS avg_daily_change, {VOLUME_MILLIONS} AS total_volume_millions
FROM classified GROUP BY ALL
"""

WEEKDAY_SEASONALITY = f"""
WITH {STAR}
SELECT sector, count(*) AS bars,
       {mean("price_change", 4, "FILTER (day_of_week = 1)")} AS monday,
       {mean("price_change", 4, "FILTER (day_of_week = 2)")} AS tuesday,
       {mean("price_change", 4, "FILTER (day_of_week = 3)")} AS wednesday,
       {mean("price_change", 4, "FILTER (day_of_week = 4)")} AS thursday,
       {mean("price_change", 4, "FILTER (day_of_week = 5)")} AS friday
FROM star WHERE day_of_week <= 5 GROUP BY sector
"""

SECTOR_INDEX = f"""
WITH {BARS}
SELECT sector, date, count(*) AS companies, 1 + avg(daily_return) AS growth,
       100 * product(1 + avg(daily_return)) OVER (PARTITION BY sector ORDER BY date) AS index_level
FROM bars WHERE n > 1 GROUP BY sector, date
"""

MARKET_BETA = f"""
WITH {BARS},
paired AS (
    SELECT symbol, daily_return AS own, avg(daily_return) OVER (PARTITION BY date) AS market
    FROM bars WHERE n > 1
)
SELECT symbol, CAST(count(*) AS INTEGER) AS return_days,
       CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END
           AS correlation
FROM paired GROUP BY symbol HAVING return_days >= 30
"""

SORTED_RANGES = f"""
WITH {STAR}
SELECT sector, year, list(daily_range ORDER BY daily_range) AS ranges
FROM star WHERE daily_range IS NOT NULL GROUP BY ALL
"""

CORRELATED_PEERS = f"WITH {_PEERS} SELECT * FROM peers"

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE {_PEERS},
links(one, other) AS MATERIALIZED (
    SELECT symbol_a, symbol_b FROM peers UNION ALL SELECT symbol_b, symbol_a FROM peers
),
reach(symbol, member) AS (
    SELECT symbol, symbol FROM dim_company
    UNION
    SELECT symbol, other FROM reach JOIN links ON one = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reach GROUP BY symbol
"""

ALL_SIMILAR_MOVERS = f"""
WITH {STAR},
moves AS (
    SELECT symbol, date, price_change / open_price AS move,
           sqrt(sum(move * move) OVER (PARTITION BY symbol)) AS norm
    FROM star
    WHERE open_price > 0 AND price_change IS NOT NULL
      AND date IN (SELECT DISTINCT date FROM star ORDER BY date DESC LIMIT 60)
    QUALIFY count(*) OVER (PARTITION BY symbol) >= 40 AND norm > 0
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b,
       sum(a.move * b.move / a.norm / b.norm) AS similarity
FROM moves a JOIN moves b USING (date) WHERE a.symbol < b.symbol
GROUP BY ALL HAVING similarity >= 0.85
"""

MOMENTUM_BACKTEST = f"""
WITH {STAR},
closes AS (
    SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month_start,
           CAST(arg_max(close_price, date) * 100 AS HUGEINT) AS cents
    FROM star WHERE close_price > 0 GROUP BY ALL
),
members AS (
    SELECT latest.symbol, traded.month_start, coalesce(own.cents / latest.cents, 1) AS growth,
           1 + 5 * (row_number() OVER (rivals ORDER BY
               latest.cents * {10**21} // earlier.cents, latest.symbol) - 1) // count(*) OVER rivals
               AS quintile
    FROM (SELECT DISTINCT month_start FROM closes) traded
    JOIN closes latest ON latest.month_start = traded.month_start - INTERVAL 1 MONTH
    JOIN closes earlier ON earlier.month_start = traded.month_start - INTERVAL 4 MONTH
                       AND earlier.symbol = latest.symbol
    LEFT JOIN closes own ON own.month_start = traded.month_start AND own.symbol = latest.symbol
    WINDOW rivals AS (PARTITION BY traded.month_start)
    QUALIFY count(*) OVER rivals >= 5
)
SELECT m.month_start, CAST(m.quintile AS INTEGER) AS quintile, count(*) AS companies,
       count(*) - count(stayed.symbol) AS entered, avg(m.growth) AS growth,
       product(avg(m.growth)) OVER (PARTITION BY m.quintile ORDER BY m.month_start) AS wealth
FROM members m
LEFT JOIN members stayed ON stayed.month_start = m.month_start - INTERVAL 1 MONTH
                        AND stayed.symbol = m.symbol AND stayed.quintile = m.quintile
GROUP BY m.month_start, m.quintile
"""
