"""DuckDB reference queries for the dimension plans. Generated surrogate keys are excluded."""

from marketbars.plans.common_sql import ATTRIBUTES, IS_OBJECT

_COMPANIES = f"""companies AS (
    SELECT *, list_filter([
               CASE WHEN symbol IS NULL OR length(symbol) > 10 THEN 'symbol' END,
               CASE WHEN length(company_name) > 200 THEN 'company_name' END,
               CASE WHEN length(sector) > 100 THEN 'sector' END,
               CASE WHEN length(industry) > 100 THEN 'industry' END,
               CASE WHEN length(exchange) > 50 THEN 'exchange' END,
               CASE WHEN length(country) > 50 THEN 'country' END,
               CASE WHEN length(currency) > 10 THEN 'currency' END
           ], lambda name: name IS NOT NULL) AS violations
    FROM (
        SELECT DISTINCT response_id, run_date, fetched_at, r.symbol AS requested,
               doc ->> 'Symbol' AS symbol, doc ->> 'Name' AS company_name,
               doc ->> 'Sector' AS sector, doc ->> 'Industry' AS industry,
               doc ->> 'Exchange' AS exchange, doc ->> 'Country' AS country,
               doc ->> 'Currency' AS currency
        FROM (SELECT *, CASE WHEN {IS_OBJECT} THEN body END AS doc FROM company_responses) r
        WHERE json_exists(doc, '$.Symbol')
    )
)"""

_EARLIEST = f"""{_COMPANIES},
earliest AS (
    SELECT * FROM companies
    WHERE run_date NOT IN (SELECT run_date FROM companies WHERE len(violations) > 0)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY run_date, fetched_at, response_id) = 1
)"""

_DAYS = """days AS (
    SELECT CAST(day AS DATE) AS date
    FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2031-01-01', INTERVAL 1 DAY) spine(day)
)"""


def _describe_columns_sql(table: str, required_expr: str) -> str:
    return f"""
SELECT '{table}' AS table_name, column_name, CAST(position AS INTEGER) AS position,
       {required_expr} AS required, (SELECT count(*) FROM {table}) AS row_count,
       (SELECT count(*) FROM {table}) - filled AS null_count
FROM (SELECT column_name, row_number() OVER () AS position FROM (DESCRIBE {table}))
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table})
      ON COLUMNS(*) INTO NAME column_name VALUE filled) USING (column_name)
"""


CREATE_STAR_SCHEMA = "UNION ALL".join(
    [
        _describe_columns_sql("dim_date", "true"),
        _describe_columns_sql("dim_company", "column_name IN ('company_id', 'symbol')"),
        _describe_columns_sql(
            "fact_stock_prices", "column_name IN ('price_id', 'date_id', 'company_id')"
        ),
    ]
)

BOOTSTRAPPED_DIMENSIONS = f"""
WITH {_DAYS}, {_EARLIEST}
SELECT 'dim_date' AS table_name, CAST(date AS VARCHAR) AS natural_key,
       rpad(dayname(date), 9, ' ') AS label
FROM days
UNION ALL SELECT 'dim_company', symbol, company_name FROM earliest
"""

COMPLETED_CALENDAR = f"""
WITH {_DAYS}
SELECT * EXCLUDE (date_id), false AS is_new FROM dim_date
UNION ALL
SELECT date, CAST(year(date) AS INTEGER), CAST(month(date) AS INTEGER),
       rpad(monthname(date), 9, ' '), CAST(quarter(date) AS INTEGER), concat('Q', quarter(date)),
       CAST(isodow(date) AS INTEGER), rpad(dayname(date), 9, ' '), isodow(date) > 5, true
FROM days ANTI JOIN dim_date USING (date)
"""

COMPLETED_COMPANIES = f"""
WITH {_EARLIEST}
SELECT symbol, {ATTRIBUTES}, false AS is_new FROM dim_company
UNION ALL SELECT symbol, {ATTRIBUTES}, true FROM earliest ANTI JOIN dim_company USING (symbol)
"""

REFRESHED_COMPANIES = f"""
WITH {_COMPANIES},
latest AS (
    SELECT symbol, {ATTRIBUTES} FROM companies WHERE len(violations) = 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT latest.*, CASE WHEN stored IS NULL THEN 'insert'
                      WHEN stored IS DISTINCT FROM [{ATTRIBUTES}] THEN 'update'
                      ELSE 'keep' END AS action
FROM latest LEFT JOIN (SELECT symbol, [{ATTRIBUTES}] AS stored FROM dim_company) USING (symbol)
UNION ALL SELECT symbol, {ATTRIBUTES}, 'keep' FROM dim_company ANTI JOIN latest USING (symbol)
"""

COMPANY_ATTRIBUTE_HISTORY = f"""
WITH {_COMPANIES},
starts AS (
    SELECT * FROM companies WHERE len(violations) = 0
    QUALIFY [{ATTRIBUTES}] IS DISTINCT FROM
            lag([{ATTRIBUTES}]) OVER (PARTITION BY symbol ORDER BY fetched_at, response_id)
)
SELECT symbol, CAST(row_number() OVER history AS INTEGER) AS version, {ATTRIBUTES},
       fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to,
       valid_to IS NULL AS is_current
FROM starts WINDOW history AS (PARTITION BY symbol ORDER BY fetched_at, response_id)
"""

PARSE_COMPANY_OVERVIEWS = f"""
WITH {_COMPANIES}
SELECT response_id, symbol, {ATTRIBUTES}, violations FROM companies
"""

RESOLVE_RENAMED_SYMBOLS = f"""
WITH RECURSIVE {_COMPANIES},
renames AS (
    SELECT requested AS former, symbol AS successor FROM companies WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY requested ORDER BY fetched_at DESC, response_id DESC) = 1
        AND symbol <> requested
),
walks(origin, reached, visited) AS (
    SELECT former, successor, [former] FROM renames
    UNION ALL
    SELECT origin, successor, list_append(visited, reached)
    FROM walks JOIN renames ON former = reached WHERE NOT list_contains(visited, reached)
),
ends AS (SELECT * FROM walks WHERE reached NOT IN (SELECT former FROM renames))
SELECT former AS symbol, reached AS current_symbol, CAST(len(visited) AS INTEGER) AS hops,
       company_id, reached IS NULL AS in_ring
FROM renames LEFT JOIN ends ON origin = former LEFT JOIN dim_company c ON c.symbol = reached
"""


def _import_outcome_cte(
    table: str, primary_key: str, unique_key: str, *violations: str
) -> str:
    """Build a `<table>` CTE that assigns an import `outcome` to each unvalidated row.

    `violations` holds three SQL predicates that detect NOT NULL, length and foreign key
    violations, in that order.
    """
    is_first_row = "row_id = min(row_id) OVER (PARTITION BY fault, {})".format
    return f"""{table} AS (
    SELECT 'unchecked_{table}' AS table_name, row_id, {primary_key} AS record_id,
           coalesce(fault, if({is_first_row(primary_key)} AND {is_first_row(unique_key)}, 'imported', 'unique'))
               AS outcome
    FROM (SELECT *, CASE WHEN {violations[0]} THEN 'required' WHEN {violations[1]} THEN 'length'
                         WHEN {violations[2]} THEN 'foreign_key' END AS fault
          FROM unchecked_{table})
)"""


_VALIDATED_DATES = _import_outcome_cte(
    "dates",
    "date_id",
    "date",
    """date_id || date || year || month || month_name || quarter || quarter_name || day_of_week
       || day_of_week_name || is_weekend IS NULL""",
    "greatest(length(month_name), length(quarter_name), length(day_of_week_name)) > 20",
    "false",
)
_VALIDATED_COMPANIES = _import_outcome_cte(
    "companies",
    "company_id",
    "symbol",
    "company_id || symbol IS NULL",
    """length(symbol) > 10 OR length(company_name) > 200 OR length(currency) > 10
       OR greatest(length(sector), length(industry)) > 100
       OR greatest(length(exchange), length(country)) > 50""",
    "false",
)
_VALIDATED_FACTS = _import_outcome_cte(
    "facts",
    "price_id",
    "date_id, company_id",
    "price_id || date_id || company_id IS NULL",
    "false",
    """date_id NOT IN (SELECT record_id FROM dates WHERE outcome = 'imported')
       OR company_id NOT IN (SELECT record_id FROM companies WHERE outcome = 'imported')""",
)

IMPORT_OUTCOMES = f"""
WITH {_VALIDATED_DATES}, {_VALIDATED_COMPANIES}, {_VALIDATED_FACTS}
FROM dates UNION ALL FROM companies UNION ALL FROM facts
"""
