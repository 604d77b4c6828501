"""Tests for sharing the star schema through the Spark catalog and a database mirror."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from marketbars.jobs.rollback import roll_back
from marketbars.schemas import DIM_COMPANY, FACTS, STAGED_BARS
from marketbars.sources import database
from marketbars.sources.warehouse import Warehouse
from tests.support import day, collect_sorted

FRIDAY, MONDAY = "2026-05-22", "2026-05-25"


@pytest.fixture
def embedded(spark):
    with database.open_database(spark) as db:
        yield db


def assert_mirrored(db: database.Database, warehouse: Warehouse) -> None:
    for table in warehouse.star_tables:
        source_df = table.read().select(*table.spec.columns)
        mirror_df = db.read(table.spec)
        assert mirror_df.dtypes == source_df.dtypes and collect_sorted(
            mirror_df
        ) == collect_sorted(source_df)


def test_jdbc_task_retry_does_not_duplicate_committed_rows(spark, monkeypatch):
    original_jdbc, attempts = DataFrameWriter.jdbc, []

    def jdbc_with_task_retry(writer, *args):
        attempts.append(args)
        if len(attempts) == 1:
            original_jdbc(spark.range(10).coalesce(1).write, *args)
            original_jdbc(spark.range(10).coalesce(1).write, *args)
        original_jdbc(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", jdbc_with_task_retry)
    with database.open_database(spark) as db:
        db.append(spark.range(100), "numbers", key="id")
        stored_df = db.query('SELECT * FROM "numbers"', "numbers", split_on="id")
        assert collect_sorted(stored_df) == list(zip(range(100)))
    assert len(attempts) == 2
