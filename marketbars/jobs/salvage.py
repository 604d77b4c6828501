"""Import a star schema that had no enforced constraints, quarantining the rows that violate them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from marketbars.concurrency import run_concurrently
from marketbars.errors import ConstraintError
from marketbars.jobs.setup import IMPORT_LABEL, import_star
from marketbars.operators.constraints import (
    faultless,
    with_repeats_faulted,
    with_row_fault,
)
from marketbars.operators.rows import union_all
from marketbars.operators.star import StarSchema, broadcast_days
from marketbars.schemas import (
    DIM_COMPANY,
    DIM_DATE,
    FACTS,
    UNCHECKED_COMPANIES,
    UNCHECKED_DATES,
    UNCHECKED_FACTS,
    TableSpec,
)
from marketbars.sources.scratch import materialize
from marketbars.sources.table import Table
from marketbars.sources.warehouse import Warehouse

# Same order as `Warehouse.star_tables`.
_SOURCES = (UNCHECKED_DATES, UNCHECKED_COMPANIES, UNCHECKED_FACTS)
QUARANTINES = tuple(
    TableSpec(f"quarantine_of_{spec.name}", {**spec.columns, "fault": "string"})
    for spec in _SOURCES
)


def salvage_star(warehouse: Warehouse, source_star: StarSchema) -> None:
    """Import valid rows unchanged into a new warehouse and quarantine invalid rows in full.

    A row is invalid if it has a null in a required column, an overlong string, a foreign key that
    matches no imported row, or the same key as an otherwise valid row with a lower `row_id`. An
    interrupted import is rerun; a completed one is only verified.

    Raises:
        ConstraintError: The warehouse contains other data, or its row counts do not match the input.
    """
    labels = [
        {write.label for write in table.writes()} for table in warehouse.star_tables
    ]
    if any(table_labels - {IMPORT_LABEL} for table_labels in labels):
        raise ConstraintError(f"{warehouse.root} has been written to since it was new")
    if not all(labels):
        _import_and_quarantine(warehouse, source_star)
    checks = zip(
        _tables(source_star), warehouse.star_tables, map(warehouse.table, QUARANTINES)
    )
    run_concurrently(
        warehouse.spark, *(partial(_reconcile_row_counts, *check) for check in checks)
    )


def get_salvage_outcomes(warehouse: Warehouse, source_star: StarSchema) -> DataFrame:
    """Return each input row's table, ids and outcome: its quarantine reason or `imported`."""

    def get_table_outcomes(
        rows: DataFrame, source: TableSpec, stored: Table, quarantine: TableSpec
    ) -> DataFrame:
        violations = warehouse.table(quarantine).read().select("row_id", "fault")
        return rows.join(violations, "row_id", "left").selectExpr(
            f"'{source.name}' AS table_name",
            "row_id",
            f"{stored.spec.id_column} AS record_id",
            "coalesce(fault, 'imported') AS outcome",
        )

    return union_all(
        map(
            get_table_outcomes,
            _tables(source_star),
            _SOURCES,
            warehouse.star_tables,
            QUARANTINES,
        )
    )


def _import_and_quarantine(warehouse: Warehouse, source_star: StarSchema) -> None:
    spark = warehouse.spark
    dates, companies = run_concurrently(
        spark,
        lambda: _validate_rows(source_star.dates, DIM_DATE, {}),
        lambda: _validate_rows(source_star.companies, DIM_COMPANY, {}),
    )
    valid_dates = broadcast_days(faultless(dates))
    parent_tables = {DIM_DATE.name: valid_dates, DIM_COMPANY.name: faultless(companies)}
    facts = _validate_rows(source_star.facts, FACTS, parent_tables)
    writes = (
        partial(
            warehouse.table(quarantine).replace,
            validated.filter("fault IS NOT NULL"),
            IMPORT_LABEL,
        )
        for quarantine, validated in zip(QUARANTINES, (dates, companies, facts))
    )
    run_concurrently(spark, *writes)
    import_star(warehouse, StarSchema(*map(faultless, (facts, companies, dates))))


def _validate_rows(
    rows: DataFrame, spec: TableSpec, parent_tables: Mapping[str, DataFrame]
) -> DataFrame:
    return materialize(
        with_repeats_faulted(with_row_fault(rows, spec, parent_tables), spec, "row_id")
    )


def _reconcile_row_counts(rows: DataFrame, stored: Table, quarantine: Table) -> None:
    expected = rows.count()
    actual = stored.read().count() + quarantine.read().count()
    if expected != actual:
        raise ConstraintError(
            f"{stored.spec.name} and its quarantine hold {actual} of {expected} rows"
        )


def _tables(star: StarSchema) -> tuple[DataFrame, DataFrame, DataFrame]:
    return star.dates, star.companies, star.facts
