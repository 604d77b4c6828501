"""Keep the company dimension and its history in sync with the company responses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketbars.concurrency import run_concurrently
from marketbars.operators import companies
from marketbars.schemas import COMPANY_ATTRIBUTES, REJECTED_COMPANIES, TableSpec
from marketbars.sources.scratch import cached, materialize
from marketbars.sources.warehouse import Warehouse

COMPANY_HISTORY = TableSpec(
    "company_history",
    {
        "symbol": "string",
        "version": "int",
        **dict.fromkeys(COMPANY_ATTRIBUTES, "string"),
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
    sort_by=("symbol", "version"),
)


def load_companies(warehouse: Warehouse, responses: DataFrame) -> None:
    """Insert new companies. Existing companies keep their ids and attributes.

    If any company violates a constraint, the run inserts nothing. `rejected_companies` lists those
    companies and any responses that do not describe a company.
    """
    with cached(_parse(responses)) as parsed:
        new_companies = companies.new_companies(parsed, warehouse.companies.read())
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.companies.append(new_companies, "new-companies"),
            lambda: _write_rejected_companies(warehouse, parsed),
        )


def refresh_companies(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Upsert each company with the attributes from its latest valid response.

    Returns the `action` taken for each `symbol`: `insert`, `update` or `keep`.
    """
    with cached(_parse(responses)) as parsed:
        merged, _ = run_concurrently(
            warehouse.spark,
            lambda: materialize(
                companies.merge_latest(parsed, warehouse.companies.read())
            ),
            lambda: _write_rejected_companies(warehouse, parsed),
        )
    if not merged.filter("action != 'keep'").isEmpty():
        warehouse.companies.replace(merged, "latest-attributes")
    return merged.select("symbol", "action")


def rebuild_history(warehouse: Warehouse, responses: DataFrame) -> None:
    """Rebuild `company_history`, the SCD Type 2 history of each symbol's name, sector and listing."""
    history = companies.attribute_history(_parse(responses))
    warehouse.table(COMPANY_HISTORY).replace(history, "rebuild")


def _parse(responses: DataFrame) -> DataFrame:
    return companies.parse_responses(responses).drop("description")


def _write_rejected_companies(warehouse: Warehouse, parsed: DataFrame) -> None:
    warehouse.table(REJECTED_COMPANIES).replace(
        companies.rejected_responses(parsed), "responses"
    )
