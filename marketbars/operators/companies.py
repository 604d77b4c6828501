"""Transform company API responses into company dimension rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.json_text import parse_fields_as_strings, object_keys
from marketbars.operators.balance import repartition_documents_if_small
from marketbars.operators.changes import build_version_history
from marketbars.operators.constraints import column_faults
from marketbars.operators.graph import resolve_chains
from marketbars.operators.keys import absent_from, assign_ids, max_id
from marketbars.operators.responses import FETCH_ORDER
from marketbars.operators.rows import first_per_key, last_per_key, with_computed
from marketbars.operators.star import broadcast_days
from marketbars.schemas import COMPANY_ATTRIBUTES, DIM_COMPANY

# Maps the JSON keys of a company document to dimension columns.
_COLUMN_OF_KEY = {
    "Symbol": "symbol",
    "Name": "company_name",
    "Sector": "sector",
    "Industry": "industry",
    "Exchange": "exchange",
    "Country": "country",
    "Currency": "currency",
    "Description": "description",
}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response body into string columns and list those that violate a constraint.

    `is_company` is true for a JSON object with a `Symbol` key, even if its value is null. `symbol`
    comes from the body; the symbol in the request is renamed to `requested_symbol`.
    """
    document = F.expr(parse_fields_as_strings("body", _COLUMN_OF_KEY))
    parsed = with_computed(
        repartition_documents_if_small(responses), document=document
    ).selectExpr(
        "run_date",
        *FETCH_ORDER,
        "symbol AS requested_symbol",
        f"""document IS NOT NULL AND (
               document.Symbol IS NOT NULL OR array_contains({object_keys("body")}, 'Symbol')
           ) AS is_company""",
        *(f"document.{key} AS {column}" for key, column in _COLUMN_OF_KEY.items()),
    )
    violations = column_faults(DIM_COMPANY, ["symbol", *COMPANY_ATTRIBUTES])
    return parsed.withColumn("violations", violations["column_name"])


def overviews(parsed: DataFrame) -> DataFrame:
    """Return one row per response that describes a company, including its `violations`."""
    columns = ("response_id", "symbol", *COMPANY_ATTRIBUTES, "violations")
    return parsed.filter("is_company").selectExpr(*columns).distinct()


def valid_responses(parsed: DataFrame) -> DataFrame:
    """Return the responses that describe a company and satisfy the dimension's constraints."""
    columns = ("run_date", *FETCH_ORDER, "symbol", *COMPANY_ATTRIBUTES)
    return parsed.filter("size(violations) = 0").selectExpr(*columns)


def rejected_responses(parsed: DataFrame) -> DataFrame:
    """Return the invalid responses, deduplicated, with their rejection `reason`."""
    rejected = parsed.filter("size(violations) > 0").selectExpr(
        "response_id",
        "run_date",
        "requested_symbol",
        "if(is_company, 'constraint', 'no_company') AS reason",
        "if(is_company, violations, NULL) AS violations",
    )
    return rejected.distinct()


def new_companies(parsed: DataFrame, existing: DataFrame) -> DataFrame:
    """Build a dimension row for each new symbol from its earliest response.

    A run is skipped entirely if any of its companies violates a constraint.
    """
    rejected_runs = (
        parsed.filter("is_company AND size(violations) > 0")
        .select("run_date")
        .distinct()
    )
    candidates = valid_responses(parsed).join(
        broadcast_days(rejected_runs), "run_date", "left_anti"
    )
    earliest = first_per_key(candidates, ["symbol"], ["run_date", *FETCH_ORDER])
    return _with_new_ids(absent_from(earliest, existing, ["symbol"]), existing)


def merge_latest(parsed: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the dimension with each company's latest attributes upserted (SCD Type 1).

    The `action` column is `insert`, `update` or `keep`. Existing companies keep their ids.
    """
    latest = last_per_key(valid_responses(parsed), ["symbol"], FETCH_ORDER)
    attributes = f"struct({', '.join(COMPANY_ATTRIBUTES)})"
    merged = (
        existing.join(
            latest.selectExpr("symbol", f"{attributes} AS offered"), "symbol", "left"
        )
        .selectExpr(
            "company_id",
            "symbol",
            f"coalesce(offered, {attributes}) AS merged",
            f"if(offered != {attributes}, 'update', 'keep') AS action",
        )
        .selectExpr("company_id", "symbol", "merged.*", "action")
    )
    inserts = _with_new_ids(absent_from(latest, existing, ["symbol"]), existing)
    return merged.unionByName(inserts.withColumn("action", F.lit("insert")))


def attribute_history(parsed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per symbol and period of unchanged attributes."""
    history = build_version_history(
        valid_responses(parsed), ["symbol"], FETCH_ORDER, COMPANY_ATTRIBUTES
    )
    return history.withColumn("is_current", F.isnull("valid_to"))


def resolve_renames(parsed: DataFrame, existing: DataFrame) -> DataFrame:
    """Resolve each renamed symbol to its current symbol and company id, counting the `hops`.

    A symbol is considered renamed if its latest response contains a different symbol. `in_ring`
    flags symbols that cannot be resolved because of a cycle.
    """
    responses = parsed.filter("symbol IS NOT NULL").select(
        "requested_symbol", *FETCH_ORDER, "symbol"
    )
    renames = (
        last_per_key(responses, ["requested_symbol"], FETCH_ORDER)
        .filter("symbol != requested_symbol")
        .selectExpr("requested_symbol AS node", "symbol AS next")
    )
    resolved = resolve_chains(renames).selectExpr(
        "node AS symbol", "last AS current_symbol", "hops"
    )
    company_ids = existing.selectExpr("symbol AS current_symbol", "company_id")
    return resolved.join(company_ids, "current_symbol", "left").selectExpr(
        "symbol", "current_symbol", "hops", "company_id", "hops IS NULL AS in_ring"
    )


def _with_new_ids(companies: DataFrame, existing: DataFrame) -> DataFrame:
    with_ids = assign_ids(
        companies, "company_id", ["symbol"], max_id(existing, "company_id")
    )
    return with_ids.selectExpr(*DIM_COMPANY.columns)
