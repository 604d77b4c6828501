"""Plans that set up the star schema and maintain its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.jobs import salvage, setup
from marketbars.jobs.companies import (
    COMPANY_HISTORY,
    load_companies,
    rebuild_history,
    refresh_companies,
)
from marketbars.operators import companies
from marketbars.operators.keys import max_id
from marketbars.plans.common import (
    create_empty_warehouse,
    read_stored_table,
    copy_warehouse,
)
from marketbars.schemas import COMPANY_RESPONSES, DIM_COMPANY, DIM_DATE, TableSpec
from marketbars.sources.inputs import read_input, read_unchecked_star
from marketbars.sources.warehouse import Warehouse


def create_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun schema creation on a populated warehouse and return its column metadata."""
    warehouse = copy_warehouse(spark, data_dir)
    setup.create_star_schema(warehouse)
    return setup.describe_star(warehouse)


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a new warehouse twice to exercise idempotency and return all dimension rows."""
    warehouse = create_empty_warehouse(spark)
    responses = read_input(spark, data_dir, COMPANY_RESPONSES)
    setup.bootstrap(warehouse, responses)
    setup.bootstrap(warehouse, responses)
    dates_df = warehouse.dates.read().selectExpr(
        f"'{DIM_DATE.name}'", "CAST(date AS string)", "day_of_week_name", "date_id"
    )
    companies_df = warehouse.companies.read().selectExpr(
        f"'{DIM_COMPANY.name}'", "symbol", "company_name", "company_id"
    )
    return dates_df.union(companies_df).toDF(
        "table_name", "natural_key", "label", "row_id"
    )


def import_star_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the unvalidated star schema twice and return the import outcome of each row."""
    warehouse = create_empty_warehouse(spark)
    unchecked_star = read_unchecked_star(spark, data_dir)
    salvage.salvage_star(warehouse, unchecked_star)
    salvage.salvage_star(warehouse, unchecked_star)
    return salvage.get_salvage_outcomes(warehouse, unchecked_star)


def load_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing dates from 2020 to 2030 into the date dimension and flag the new rows."""
    warehouse, existing_df = _create_warehouse_with_table(spark, data_dir, DIM_DATE)
    setup.load_dates(warehouse)
    return _flag_new_rows(warehouse.dates.read(), existing_df, "date_id")


def load_company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new companies from the responses into the dimension and flag the new rows."""
    warehouse, existing_df = _create_warehouse_with_table(spark, data_dir, DIM_COMPANY)
    load_companies(warehouse, read_input(spark, data_dir, COMPANY_RESPONSES))
    return _flag_new_rows(warehouse.companies.read(), existing_df, "company_id")


def upsert_company_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert companies from their latest responses and return each row with its merge action."""
    warehouse, _ = _create_warehouse_with_table(spark, data_dir, DIM_COMPANY)
    actions = refresh_companies(
        warehouse, read_input(spark, data_dir, COMPANY_RESPONSES)
    )
    merged_df = warehouse.companies.read().join(actions, "symbol")
    return merged_df.selectExpr(*DIM_COMPANY.columns, "action")


def company_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 company dimension from all company responses."""
    warehouse = create_empty_warehouse(spark)
    rebuild_history(warehouse, read_input(spark, data_dir, COMPANY_RESPONSES))
    return read_stored_table(warehouse, COMPANY_HISTORY)


def parse_company_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each company response and list the columns that violate dimension constraints."""
    responses = read_input(spark, data_dir, COMPANY_RESPONSES)
    return companies.overviews(companies.parse_responses(responses))


def resolve_renamed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each renamed symbol to its current symbol and company."""
    parsed_df = companies.parse_responses(
        read_input(spark, data_dir, COMPANY_RESPONSES)
    )
    return companies.resolve_renames(
        parsed_df, read_input(spark, data_dir, DIM_COMPANY)
    )


def _create_warehouse_with_table(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> tuple[Warehouse, DataFrame]:
    warehouse = create_empty_warehouse(spark)
    input_df = read_input(spark, data_dir, spec)
    warehouse.table(spec).replace(input_df, "import")
    return warehouse, input_df


def _flag_new_rows(
    updated_df: DataFrame, existing_df: DataFrame, id_column: str
) -> DataFrame:
    return updated_df.withColumn(
        "is_new", F.col(id_column) > max_id(existing_df, id_column)
    )
