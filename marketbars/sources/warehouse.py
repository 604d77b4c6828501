"""The warehouse: the raw zone, the processed zone, the star schema and tables derived from them."""

from __future__ import annotations

import re
from collections.abc import Container
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketbars.errors import DataError, SettingError
from marketbars.functions.calendar import Period
from marketbars.operators.star import StarSchema
from marketbars.schemas import DIM_COMPANY, DIM_DATE, TableSpec
from marketbars.sources import catalog
from marketbars.sources.fact_table import FactTable
from marketbars.sources.folders import Folder
from marketbars.sources.table import Table, discover_tables
from marketbars.sources.zones import ProcessedZone, RawZone


class Warehouse:
    """All tables under one root folder, which must be accessible to every executor.

    A new warehouse partitions its fact table by `period`. A correction rewrites a whole partition.
    """

    def __init__(
        self, spark: SparkSession, root: str, period: Period = Period.MONTH
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._period = period

    def table(self, spec: TableSpec) -> Table:
        """Return the table described by `spec`. It reads as empty until its first write."""
        return Table(self.spark, self.root, spec)

    def tables(self) -> dict[str, Table]:
        """Return all existing tables, keyed by name."""
        return discover_tables(self.spark, self.root)

    @cached_property
    def raw(self) -> RawZone:
        return RawZone(self.spark, self.root)

    @cached_property
    def processed(self) -> ProcessedZone:
        return ProcessedZone(self.spark, self.root)

    @cached_property
    def dates(self) -> Table:
        return Table(self.spark, self.root, DIM_DATE, self._publish_table)

    @cached_property
    def companies(self) -> Table:
        return Table(self.spark, self.root, DIM_COMPANY, self._publish_table)

    @cached_property
    def facts(self) -> FactTable:
        return FactTable(self.spark, self.root, self._period, self._publish_table)

    @property
    def star_tables(self) -> tuple[Table, Table, Table]:
        return self.dates, self.companies, self.facts

    def dimensions(self) -> tuple[DataFrame, DataFrame]:
        """Return the current snapshots of the date and company dimensions.

        Raises:
            DataError: The warehouse has not been initialized, so a load would drop every bar.
        """
        date_parts = self.dates.parts()
        company_parts = self.companies.parts()
        if not (date_parts and company_parts and self.facts.exists()):
            raise DataError(
                f"{self.root} holds no star schema with both dimensions; set it up"
            )
        return self.dates.read_parts(date_parts), self.companies.read_parts(
            company_parts
        )

    def star(self) -> StarSchema:
        """Return a snapshot of the star schema, unaffected by later writes."""
        # Read facts first: dimension keys are never removed, so every foreign key will resolve.
        facts_df = self.facts.read()
        dates_df, companies_df = self.dimensions()
        return StarSchema(facts_df, companies_df, dates_df)

    def register_views(self, names: Container[str] | None = None) -> None:
        """Register current snapshots of all tables, or the named ones, as temporary views."""
        # Reverse name order reads the fact table before its dimensions, as in `star`.
        for name, table in sorted(self.tables().items(), reverse=True):
            if names is None or name in names:
                table.read().createOrReplaceTempView(name)

    def publish(self, namespace: str) -> None:
        """Publish the star schema as `namespace.<table>` to all sessions that share the catalog.

        The namespace is stored in the warehouse, and each later write refreshes its views.

        Raises:
            SettingError: The name is invalid, or the namespace is used by something else.
        """
        if not re.fullmatch("[a-z][a-z0-9_]*", namespace):
            raise SettingError(
                f"{namespace!r} must be lower-case letters, digits and underscores"
            )
        if not self._namespaces.exists(namespace) and self.spark.catalog.databaseExists(
            namespace
        ):
            raise SettingError(f"the namespace {namespace} is in use")
        for table in self.star_tables:
            table.create()
        self._namespaces.make(namespace)
        for table in self.star_tables:
            self._publish_table(table)

    @cached_property
    def _namespaces(self) -> Folder:
        return Folder(self.spark, f"{self.root}/_catalog")

    def _publish_table(self, table: Table) -> None:
        for namespace in self._namespaces.glob("*"):
            catalog.register_table(
                table, namespace, f"{self._namespaces.uri()}/{namespace}"
            )
