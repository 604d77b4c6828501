"""DuckDB SQL reference queries for the trend plans."""

from marketbars.plans.common_sql import BARS, STAR, mean

DAILY_RETURNS = f"""
WITH {BARS}
SELECT symbol, date, close_price, previous_date, previous_close, daily_return,
       close_price / arg_min(close_price, date) OVER (PARTITION BY symbol) - 1 AS cumulative_return
FROM bars
"""

MOVING_AVERAGE_TREND = f"""
WITH {BARS},
averages AS (
    SELECT symbol, date, close_price,
           CASE WHEN n >= 20 THEN {mean("close_price", 4, "OVER last_20")} END AS avg_20,
           CASE WHEN n >= 50 THEN {mean("close_price", 4, "OVER last_50")} END AS avg_50
    FROM bars
    WINDOW last_20 AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING),
           last_50 AS (PARTITION BY symbol ORDER BY date ROWS 49 PRECEDING)
)
SELECT *, CASE WHEN avg_20 > avg_50 AND lag(avg_20 <= avg_50) OVER history THEN 'up'
               WHEN avg_20 < avg_50 AND lag(avg_20 >= avg_50) OVER history THEN 'down'
          END AS crossing
FROM averages WINDOW history AS (PARTITION BY symbol ORDER BY date)
"""

ROLLING_VOLATILITY = f"""
WITH {BARS}
SELECT symbol, date, stddev_samp(daily_return) OVER last_20 * sqrt(252) AS volatility,
       {mean("daily_range", 4, "OVER last_20")} AS avg_range
FROM bars WINDOW last_20 AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
QUALIFY n > 20
"""

PERIOD_BARS = f"WITH {STAR} " + " UNION ALL ".join(
    f"""SELECT symbol, '{period}' AS period,
               CAST(date_trunc('{period}', date) AS DATE) AS period_start,
               arg_min(open_price, date) AS open_price, max(high_price) AS high_price,
               min(low_price) AS low_price, arg_max(close_price, date) AS close_price,
               CAST(sum(volume) AS BIGINT) AS volume, CAST(count(*) AS INTEGER) AS bars
        FROM star GROUP BY ALL""" for period in ("week", "month", "quarter")
)

MAX_DRAWDOWN = f"""
WITH {BARS},
peaks AS (SELECT *, max(close_price) OVER (PARTITION BY symbol ORDER BY date) AS peak FROM bars),
troughs AS (
    SELECT symbol, peak, 1 - close_price / peak AS fall,
           CASE WHEN close_price < peak THEN date END AS trough_date
    FROM peaks
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY
        CAST(close_price * 100 AS HUGEINT) * {10**24} // CAST(peak * 100 AS HUGEINT), date) = 1
)
SELECT symbol, fall AS max_drawdown,
       min(date) FILTER (date < trough_date AND close_price = peak) AS peak_date, trough_date,
       min(date) FILTER (date > trough_date AND close_price >= peak) AS recovery_date
FROM troughs JOIN bars USING (symbol) GROUP BY ALL
"""

YEARLY_HIGH_BREAKOUTS = f"""
WITH {BARS},
judged AS (
    SELECT b.symbol, b.date, b.close_price, max(w.close_price) AS highest,
           min(w.close_price) AS lowest, CAST(count(*) AS INTEGER) AS window_bars
    FROM bars b JOIN bars w ON w.symbol = b.symbol AND b.date - w.date BETWEEN 1 AND 364
    GROUP BY ALL
)
SELECT symbol, date,
       CASE WHEN close_price > highest THEN 'high' WHEN close_price < lowest THEN 'low' END AS kind,
       close_price, CASE kind WHEN 'high' THEN highest ELSE lowest END AS previous_extreme,
       window_bars
FROM judged WHERE window_bars >= 20 AND kind IS NOT NULL
"""

VOLUME_SPIKES = f"""
WITH {STAR}
SELECT symbol, date, volume, median(volume) OVER before AS usual_volume,
       volume / usual_volume AS ratio
FROM star WHERE volume > 0
WINDOW before AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER before = 20 AND volume > 3 * usual_volume
"""

PRICE_STREAKS = f"""
WITH {STAR},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date)
              - row_number() OVER (PARTITION BY symbol, sign(price_change) ORDER BY date) AS island
    FROM star
),
streaks AS (
    SELECT symbol, CASE WHEN price_change > 0 THEN 'up' ELSE 'down' END AS direction,
           CAST(count(*) AS INTEGER) AS bars, min(date) AS start_date, max(date) AS end_date,
           CAST(sum(price_change) AS DECIMAL(20,2)) AS total_change
    FROM islands WHERE price_change <> 0 GROUP BY symbol, direction, island
)
SELECT * FROM streaks
QUALIFY row_number() OVER (PARTITION BY symbol, direction ORDER BY bars DESC, start_date) = 1
"""

FILLED_DAILY_CLOSES = f"""
WITH {STAR},
closes AS (SELECT symbol, date AS source_date, close_price FROM star WHERE close_price IS NOT NULL),
wanted AS (
    SELECT symbol, date
    FROM (SELECT symbol, min(source_date) AS first_day FROM closes GROUP BY symbol)
    JOIN dim_date ON date >= first_day
    WHERE NOT is_weekend AND date <= (SELECT max(source_date) FROM closes)
)
SELECT w.symbol, date, close_price, source_date, CAST(date - source_date AS INTEGER) AS age_days
FROM wanted w ASOF JOIN closes c ON c.symbol = w.symbol AND date >= source_date
"""

SPLIT_ADJUSTED_CLOSES = f"""
WITH {BARS},
ratios AS (
    SELECT *, greatest(open_price, previous_close) AS larger,
           least(open_price, previous_close) AS smaller,
           CASE WHEN open_price >= 1 AND previous_close >= 1 THEN CAST(floor(
               CAST(larger * 100 AS DOUBLE) / CAST(smaller * 100 AS DOUBLE) + 0.5) AS BIGINT)
           END AS k
    FROM bars
),
factors AS (
    SELECT symbol, date, close_price,
           CASE WHEN k BETWEEN 2 AND 20 AND abs(larger - k * smaller) <= 0.03 * k * smaller
                THEN CASE WHEN open_price < previous_close THEN k ELSE 1 / k END
                ELSE 1 END AS split_factor
    FROM ratios
)
SELECT *, close_price / coalesce(product(split_factor) OVER later, 1) AS adjusted_close
FROM factors
WINDOW later AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
"""

EXPONENTIAL_TREND = f"""
WITH RECURSIVE {BARS},
closes AS MATERIALIZED (SELECT symbol, n, date, CAST(close_price AS DOUBLE) AS price FROM bars),
steps(symbol, n, date, ema_12, ema_26, trend, signal) AS (
    SELECT symbol, n, date, price, price, price / price, price / price FROM closes WHERE n = 1
    UNION ALL
    SELECT c.symbol, c.n, c.date, ema_12 + 2 / 13 * (price - ema_12) AS fast,
           ema_26 + 2 / 27 * (price - ema_26) AS slow, fast / slow,
           signal + 2 / 10 * (fast / slow - signal)
    FROM steps s JOIN closes c ON c.symbol = s.symbol AND c.n = s.n + 1
)
SELECT * EXCLUDE (n) FROM steps
"""

RELATIVE_STRENGTH = f"""
WITH RECURSIVE {BARS},
moves AS MATERIALIZED (
    SELECT symbol, n, date, greatest(close_price - previous_close, 0) AS gain,
           greatest(previous_close - close_price, 0) AS loss
    FROM bars WHERE n > 1
),
steps(symbol, n, date, avg_gain, avg_loss) AS (
    SELECT symbol, max(n), max(date), avg(gain), avg(loss) FROM moves WHERE n <= 15
    GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT m.symbol, m.n, m.date, (13 * avg_gain + gain) / 14, (13 * avg_loss + loss) / 14
    FROM steps s JOIN moves m ON m.symbol = s.symbol AND m.n = s.n + 1
)
SELECT * EXCLUDE (n), 100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS strength FROM steps
"""
