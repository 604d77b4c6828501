"""DuckDB SQL fragments shared by the plans. `STAR`, `BARS`, `LANDED` and `FILES` are CTEs."""

SERIES = """'$."Time Series (Daily)"'"""
IS_OBJECT = (
    "coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)"
)
HAS_SERIES = f"CASE WHEN {IS_OBJECT} THEN json_exists(body, {SERIES}) ELSE false END"

PRICES = ("open_price", "high_price", "low_price", "close_price")
AMOUNTS = (*PRICES, "price_change", "daily_range")
MEASURES = (
    "open_price, high_price, low_price, close_price, volume, price_change, daily_range"
)
ATTRIBUTES = "company_name, sector, industry, exchange, country, currency"


def nan_to_null(value: str) -> str:
    """Build SQL that replaces NaN with null.

    Compares as a string because DuckDB evaluates `isnan` from Parquet statistics, which omit NaN.
    """
    return f"CASE WHEN CAST({value} AS VARCHAR) NOT LIKE '%nan' THEN {value} END"


def iso_date(text: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DATE) END"


def round_money(value: str) -> str:
    """Build SQL that rounds a double to cents via its decimal string representation."""
    return f"try_cast(CAST({value} AS VARCHAR) AS DECIMAL(10,2))"


def too_large(value: str) -> str:
    return f"({nan_to_null(value)} IS NOT NULL AND {round_money(value)} IS NULL)"


def mean(amount: str, scale: int, over_clause: str = "") -> str:
    """Build SQL for a money column's mean, rounded half away from zero in integer arithmetic."""
    total = f"sum({amount}) {over_clause}"
    count = f"count({amount}) {over_clause}"
    unscaled = (
        f"(2 * CAST(abs({total}) * {10**scale} AS HUGEINT) + {count}) // (2 * {count})"
    )
    return f"CAST(sign({total}) * ({unscaled}) * {10**-scale:f} AS DECIMAL({8 + scale},{scale}))"


VOLUME_MILLIONS = """CAST(sign(sum(volume)) * ((abs(sum(volume)) + 5000) // 10000) * 0.01
                   AS DECIMAL(22,2))"""

ROUNDED_COLUMNS = (
    "* REPLACE ("
    + ", ".join(f"{round_money(name)} AS {name}" for name in AMOUNTS)
    + ")"
)
IS_OUT_OF_RANGE = " OR ".join(map(too_large, AMOUNTS))

STAR = """star AS (
    SELECT * FROM fact_stock_prices
    JOIN dim_company USING (company_id) JOIN dim_date USING (date_id)
)"""

BARS = f"""{STAR},
bars AS (
    SELECT *, row_number() OVER history AS n,
           lag(date) OVER history AS previous_date,
           lag(close_price) OVER history AS previous_close,
           CAST(close_price * 100 AS DOUBLE) / CAST(previous_close * 100 AS DOUBLE) - 1
               AS daily_return
    FROM star WHERE close_price > 0
    WINDOW history AS (PARTITION BY symbol ORDER BY date)
)"""

LANDED = f"""landed AS (
    SELECT run_date, symbol, symbol AS path, fetched_at AS modified_at, body
    FROM price_responses WHERE {HAS_SERIES}
    QUALIFY row_number() OVER (
        PARTITION BY run_date, symbol ORDER BY fetched_at DESC, response_id DESC) = 1
)"""

FILES = f"""files AS (
    SELECT {iso_date("split_part(path, '/', 2)")} AS run_date,
           replace(string_split(path, '/')[-1], '.json', '') AS symbol, path, modified_at, body
    FROM raw_files
)"""


def entries_cte(documents_table: str) -> str:
    """Build the `entries` CTE, keeping the last entry for each date key in each document."""
    return f"""entries AS (
    SELECT run_date, symbol, d.path, modified_at, e.key AS date_text,
           e.value ->> '$."1. open"' AS open_text, e.value ->> '$."2. high"' AS high_text,
           e.value ->> '$."3. low"' AS low_text, e.value ->> '$."4. close"' AS close_text,
           e.value ->> '$."5. volume"' AS volume_text
    FROM (SELECT *, CASE WHEN {IS_OBJECT} THEN json_extract(body, {SERIES}) END AS series
          FROM {documents_table}) d,
         json_each(CASE WHEN json_type(series) = 'OBJECT' THEN series END) e
    QUALIFY row_number() OVER (PARTITION BY run_date, d.path, e.key ORDER BY e.id DESC) = 1
)"""


def cleaning_ctes(entries_table: str) -> str:
    """Build the CTEs `typed` (each entry's parsed values) and `valid` (bars that pass cleaning)."""
    number_pattern = (
        "(?i) *[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity) *"
    )
    prices = ", ".join(
        f"CASE WHEN regexp_full_match({name}_text, '{number_pattern}')"
        f" THEN try_cast({name}_text AS DOUBLE) END AS {name}_price"
        for name in ("open", "high", "low", "close")
    )
    return f"""typed AS (
    SELECT *, {iso_date("date_text")} AS sale_date, {prices},
           CASE WHEN regexp_full_match(volume_text, ' *[+-]?[0-9]+ *')
                THEN try_cast(volume_text AS BIGINT) END AS volume,
           open_price + high_price + low_price + close_price + volume IS NOT NULL AS parsed
    FROM {entries_table}
),
valid AS (
    SELECT * REPLACE ({nan_to_null("high_price")} AS high_price, {nan_to_null("low_price")} AS low_price),
           {nan_to_null("round_even((close_price - open_price) * 100, 0) / 100")} AS price_change,
           {nan_to_null("round_even((high_price - low_price) * 100, 0) / 100")} AS daily_range
    FROM typed
    WHERE parsed AND isodow(sale_date) <= 5 AND volume > 0
      AND {nan_to_null("open_price")} > 0 AND {nan_to_null("close_price")} > 0
)"""


def processed_ctes(documents_table: str) -> str:
    """Build the `processed` CTE (one bar per run, symbol and date) and its upstream CTEs."""
    return f"""{entries_cte(documents_table)}, {cleaning_ctes("entries")},
processed AS (
    SELECT run_date, symbol, sale_date, {MEASURES} FROM valid WHERE run_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, symbol, sale_date ORDER BY path) = 1
)"""


def keyed_cte(bars_table: str) -> str:
    """Build the `keyed` CTE of bars that match both dimensions.

    Amounts are rounded to cents, and `oversized` flags bars that overflow the money type.
    """
    return f"""keyed AS (
    SELECT b.{ROUNDED_COLUMNS}, {IS_OUT_OF_RANGE} AS oversized, date_id, company_id
    FROM {bars_table} b JOIN dim_date ON date = sale_date JOIN dim_company USING (symbol)
)"""
