"""Tests for star schema setup and dimension maintenance."""

from __future__ import annotations

from marketbars.analytics import audits
from marketbars.jobs import companies, setup
from marketbars.operators.star import StarSchema
from marketbars.schemas import (
    COMPANY_RESPONSES,
    DIM_COMPANY,
    DIM_DATE,
    FACTS,
    REJECTED_COMPANIES,
)
from tests.support import (
    make_company_response,
    day,
    make_df,
    parse_timestamp,
    collect_sorted,
)


def make_company_responses_df(spark, *responses: tuple[str, dict]):
    rows = [
        make_company_response(i, fetched_at, **payload)
        for i, (fetched_at, payload) in enumerate(responses)
    ]
    return make_df(spark, COMPANY_RESPONSES, rows)


def test_bootstrap_is_idempotent(spark, warehouse):
    responses_df = make_company_responses_df(
        spark, ("2026-06-01", {"Symbol": "A"}), ("2026-06-01", {"Symbol": "B"})
    )
    setup.bootstrap(warehouse, responses_df)
    rows_before = [collect_sorted(table.read()) for table in warehouse.star_tables]
    setup.bootstrap(warehouse, responses_df)
    assert [
        collect_sorted(table.read()) for table in warehouse.star_tables
    ] == rows_before
    assert list(map(len, rows_before)) == [4018, 2, 0]

    actual_specs = {name: table.spec for name, table in warehouse.tables().items()}
    expected_specs = (DIM_DATE, DIM_COMPANY, FACTS, REJECTED_COMPANIES)
    assert actual_specs == {spec.name: spec for spec in expected_specs}
    assert actual_specs[FACTS.name].unique == (("price_id",), ("date_id", "company_id"))
    assert actual_specs[FACTS.name].foreign_keys == {
        "date_id": "dim_date",
        "company_id": "dim_company",
    }
    assert actual_specs[DIM_COMPANY.name].max_lengths["symbol"] == 10


def test_date_dimension_extends_at_both_ends_and_preserves_ids(warehouse):
    sunday = day("2024-05-05")
    setup.load_dates(warehouse, sunday, sunday)
    setup.load_dates(warehouse, day("2024-05-04"), day("2024-05-06"))
    original_row, *new_rows = collect_sorted(warehouse.dates.read())
    assert original_row == (
        1,
        sunday,
        2024,
        5,
        "May      ",
        2,
        "Q2",
        7,
        "Sunday   ",
        True,
    )
    assert [(row[1].day, row[-1]) for row in new_rows] == [(4, True), (6, False)]


def test_company_constraint_violation_rejects_entire_run(spark, stocked):
    responses_df = make_company_responses_df(
        spark,
        ("2026-06-01", {"Symbol": "NEW", "Name": "From the refused run"}),
        ("2026-06-01", {"Symbol": "ELEVENCHARS"}),
        ("2026-06-02", {"Note": "slow down"}),
        ("2026-06-02", {"Symbol": "NEW", "Name": "Earliest"}),
        ("2026-06-02", {"Symbol": "AAA", "Name": "Stored already"}),
        ("2026-06-03", {"Symbol": "NEW", "Name": "Later"}),
    )
    companies.load_companies(stocked, responses_df)
    named_companies_df = stocked.companies.read().filter("company_name IS NOT NULL")
    assert collect_sorted(named_companies_df, "symbol", "company_name") == [
        ("NEW", "Earliest")
    ]
    assert collect_sorted(
        stocked.table(REJECTED_COMPANIES).read(), "reason", "violations"
    ) == [
        ("constraint", ["symbol"]),
        ("no_company", None),
    ]


def test_refresh_preserves_ids_and_skips_write_when_unchanged(spark, stocked):
    ids_before = collect_sorted(stocked.companies.read(), "symbol", "company_id")
    responses_df = make_company_responses_df(
        spark,
        ("2026-06-02", {"Symbol": "AAA", "Sector": "Food"}),
        ("2026-06-01", {"Symbol": "AAA", "Sector": "Late but older"}),
        ("2026-06-03", {"Symbol": "AAA", "Sector": "x" * 101}),
        ("2026-06-01", {"Symbol": "BBB"}),
        ("2026-06-01", {"Symbol": "NEW"}),
    )
    actions = dict(companies.refresh_companies(stocked, responses_df).collect())
    assert actions == {"AAA": "update", "BBB": "keep", "CCC": "keep", "NEW": "insert"}
    assert (
        collect_sorted(stocked.companies.read(), "symbol", "company_id")[:3]
        == ids_before
    )
    assert collect_sorted(stocked.companies.read(), "symbol", "sector")[0] == (
        "AAA",
        "Food",
    )

    writes_before = stocked.companies.writes()
    companies.refresh_companies(stocked, responses_df)
    assert stocked.companies.writes() == writes_before


def test_reverted_attribute_creates_new_scd2_version(spark, warehouse):
    names_by_date = {
        "2026-06-04": "Old",
        "2026-06-01": "Old",
        "2026-06-03": "New",
        "2026-06-02": "Old",
    }
    responses_df = make_company_responses_df(
        spark,
        *(
            (date, {"Symbol": "A", "Name": name})
            for date, name in names_by_date.items()
        ),
    )
    companies.rebuild_history(warehouse, responses_df)
    history_df = warehouse.table(companies.COMPANY_HISTORY).read()
    assert collect_sorted(
        history_df, "version", "company_name", "valid_to", "is_current"
    ) == [
        (1, "Old", parse_timestamp("2026-06-03"), False),
        (2, "New", parse_timestamp("2026-06-04"), False),
        (3, "Old", None, True),
    ]


def test_integrity_audit_detects_each_violation_type(stocked):
    star = stocked.star()
    invalid_star = StarSchema(
        facts=star.facts.union(star.facts.filter("close_price = 10")),
        companies=star.companies.filter("symbol != 'BBB'").replace(
            {"AAA": None, "CCC": "C" * 11}
        ),
        dates=star.dates,
    )
    assert collect_sorted(
        audits.count_constraint_violations(invalid_star).filter("violations > 0")
    ) == [
        ("dim_company", "max_length", "symbol", 1),
        ("dim_company", "required", "symbol", 1),
        ("fact_stock_prices", "foreign_key", "company_id", 2),
        ("fact_stock_prices", "unique", "date_id, company_id", 1),
        ("fact_stock_prices", "unique", "price_id", 1),
    ]
