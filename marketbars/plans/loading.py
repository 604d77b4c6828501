"""Plans that load or correct the fact table, each on a copy of the warehouse."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.analytics import audits
from marketbars.concurrency import submit, run_concurrently
from marketbars.functions.calendar import Period
from marketbars.functions.money import amount_sum
from marketbars.jobs import daily, drill, load, rollback
from marketbars.jobs.compaction import compact_table
from marketbars.jobs.corrections import merge_corrections
from marketbars.jobs.extract import pack_files
from marketbars.jobs.monthly_summary import MONTHLY_SUMMARY, refresh_monthly_summary
from marketbars.jobs.setup import import_dimensions, import_star
from marketbars.jobs.transform import transform_runs
from marketbars.operators.facts import is_out_of_range
from marketbars.operators.rows import distinct_dates
from marketbars.plans.common import (
    ROLLBACK_CUTOFF,
    SOURCE_RUN_DATE,
    appended_bars,
    create_empty_warehouse,
    read_stored_table,
    copy_warehouse_with_staged_bars,
    copy_warehouse,
    written_facts,
)
from marketbars.schemas import (
    FACT_KEY,
    MEASURES,
    PENDING_FACTS,
    PRICE_RESPONSES,
    RAW_FILES,
    STAGED_BARS,
)
from marketbars.sources.inputs import read_input, read_star
from marketbars.sources.warehouse import Warehouse

_FACT_COLUMNS = ("price_id", *FACT_KEY, *MEASURES)


def load_after_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each staged run's bars after the high-water mark and return the inserted facts."""
    return _load_staged(spark, data_dir, load.IncrementalStrategy.AFTER_MARK)


def load_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each staged run's missing bars, including late arrivals; return the inserted facts."""
    return _load_staged(spark, data_dir, load.IncrementalStrategy.MISSING_KEYS)


def load_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from scratch by replaying the raw files of every run."""
    warehouse = create_empty_warehouse(spark)
    raw_files = read_input(spark, data_dir, RAW_FILES)
    run_concurrently(
        spark,
        lambda: import_dimensions(warehouse, read_star(spark, data_dir)),
        lambda: transform_runs(warehouse, pack_files(warehouse, raw_files)),
    )
    load.load_pending_runs(warehouse)
    return appended_bars(warehouse, SOURCE_RUN_DATE, "symbol", "sale_date")


def load_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load mid-write, restart it from storage and return daily control totals."""
    interrupted_warehouse = copy_warehouse_with_staged_bars(spark, data_dir)
    drill.simulate_interrupted_load(interrupted_warehouse)
    restarted_warehouse = Warehouse(spark, interrupted_warehouse.root)
    load.load_pending_runs(restarted_warehouse)
    return audits.control_totals(restarted_warehouse.star())


def daily_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for each run date in the price responses; return the inserted facts."""
    warehouse = _run_daily_backlog(spark, data_dir, daily.RetryPolicy(count=0))
    return appended_bars(warehouse, SOURCE_RUN_DATE, "symbol", "sale_date")


def daily_etl_stage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job with two immediate retries per stage and return the stage log."""
    warehouse = _run_daily_backlog(
        spark, data_dir, daily.RetryPolicy(count=2, pause=dt.timedelta(0))
    )
    return read_stored_table(warehouse, daily.STAGE_LOG)


def append_fact_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending batches that satisfy all constraints and return the inserted facts."""
    warehouse = copy_warehouse(spark, data_dir)
    load.append_batches(warehouse, read_input(spark, data_dir, PENDING_FACTS))
    batch_id_expr = "CAST(source AS bigint) AS batch_id"
    return written_facts(warehouse).selectExpr(
        batch_id_expr, *_FACT_COLUMNS, "loaded_at"
    )


def upsert_price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each staged bar from its latest run and return the inserted or updated facts."""
    warehouse = copy_warehouse(spark, data_dir, Period.DAY)
    actions = merge_corrections(warehouse, read_input(spark, data_dir, STAGED_BARS))
    upserted_facts = written_facts(warehouse).join(actions, list(FACT_KEY))
    return upserted_facts.selectExpr(
        *FACT_KEY, "action", SOURCE_RUN_DATE, "price_id", *MEASURES
    )


def roll_back_loads(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = ROLLBACK_CUTOFF
) -> DataFrame:
    """Roll back loads since the cutoff and summarise retained and removed facts per company.

    The rollback runs twice to exercise idempotency.
    """
    warehouse = copy_warehouse(spark, data_dir)
    rollback.roll_back(warehouse, cutoff)
    watermark = rollback.roll_back(warehouse, cutoff)
    star = warehouse.star()
    removed_facts = replace(
        star, facts=warehouse.table(rollback.REMOVED_FACTS).read()
    ).dated_facts()
    removed_counts = removed_facts.groupBy("company_id").agg(
        F.count("*").alias("removed")
    )
    retained_totals = (
        star.dated_facts()
        .groupBy("company_id")
        .agg(
            F.count("*").alias("kept"),
            F.max("date").alias("last_date"),
            amount_sum("close_price").alias("total_close"),
            F.sum("volume").alias("total_volume"),
        )
    )
    return (
        star.companies.join(retained_totals, "company_id", "left")
        .join(removed_counts, "company_id", "left")
        .fillna(0, ["kept", "removed"])
        .select("symbol", "kept", "removed", "last_date", "total_close", "total_volume")
        .withColumn("mark", F.lit(watermark).cast("date"))
    )


def incremental_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate facts by company and month, refreshing incrementally for each staged run."""
    warehouse = copy_warehouse(spark, data_dir)
    in_range_bars = read_input(spark, data_dir, STAGED_BARS).filter(~is_out_of_range())
    for run_date in distinct_dates(in_range_bars, "run_date"):
        run_bars = in_range_bars.filter(F.col("run_date") == run_date)
        # Refresh the summary up to the latest committed write while the next run loads.
        run_concurrently(
            spark,
            partial(
                refresh_monthly_summary, warehouse, up_to=warehouse.facts.writes()[-1]
            ),
            partial(
                load.load_bars,
                warehouse,
                run_bars,
                run_date,
                load.IncrementalStrategy.MISSING_KEYS,
            ),
        )
    refresh_monthly_summary(warehouse)
    return read_stored_table(warehouse, MONTHLY_SUMMARY)


def compact_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged runs, compact fragmented quarter partitions and return daily control totals."""
    warehouse = copy_warehouse_with_staged_bars(spark, data_dir)
    load.load_pending_runs(warehouse)
    compact_table(warehouse.facts)
    return audits.control_totals(warehouse.star())


def _load_staged(
    spark: SparkSession, data_dir: str, strategy: load.IncrementalStrategy
) -> DataFrame:
    warehouse = copy_warehouse_with_staged_bars(spark, data_dir)
    load.load_pending_runs(warehouse, strategy)
    return written_facts(warehouse).selectExpr(SOURCE_RUN_DATE, *_FACT_COLUMNS)


def _run_daily_backlog(
    spark: SparkSession, data_dir: str, retry_policy: daily.RetryPolicy
) -> Warehouse:
    warehouse = create_empty_warehouse(spark)
    responses = read_input(spark, data_dir, PRICE_RESPONSES)
    with ThreadPoolExecutor(1) as pool:
        import_future = submit(
            spark, pool, partial(import_star, warehouse, read_star(spark, data_dir))
        )
        daily.run_backlog(
            warehouse,
            responses,
            retries=retry_policy,
            before_loads=import_future.result,
        )
    import_future.result()
    return warehouse
