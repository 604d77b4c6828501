"""CLI commands. Each takes the warehouse and its options; docstrings are used as help text."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketbars.analytics import audits
from marketbars.cli.views import run_input_query, open_view
from marketbars.errors import ConstraintError, DataError
from marketbars.jobs import companies, publish, rollback
from marketbars.jobs.compaction import compact_table
from marketbars.jobs.corrections import merge_corrections
from marketbars.jobs.daily import RetryPolicy, run_backlog, run_day
from marketbars.jobs.extract import land_responses, pack_files, verify_packed
from marketbars.jobs.load import (
    IncrementalStrategy,
    append_batches,
    load_run,
    load_pending_runs,
)
from marketbars.jobs.mirror import check_enforcement, database_star, sync_mirror
from marketbars.jobs.monthly_summary import refresh_monthly_summary
from marketbars.jobs.salvage import get_salvage_outcomes, salvage_star
from marketbars.jobs.setup import bootstrap, import_star
from marketbars.jobs.transform import transform_runs
from marketbars.operators.star import StarSchema
from marketbars.schemas import (
    COMPANY_RESPONSES,
    FACTS,
    PENDING_FACTS,
    PRICE_RESPONSES,
    RAW_BARS,
    REJECTED_FACTS,
)
from marketbars.sources.database import get_configured_database
from marketbars.sources.inputs import read_star, read_table, read_unchecked_star
from marketbars.sources.json_files import JsonFileSource
from marketbars.sources.warehouse import Warehouse
from marketbars.streaming import feed_health, ingest, quotes, sector_totals
from marketbars.streaming.runner import read_inbox


def setup(
    warehouse: Warehouse, responses: str, first_day: dt.date, last_day: dt.date
) -> None:
    """Create the star schema and insert any missing dates and companies."""
    responses_df = read_table(warehouse.spark, responses, COMPANY_RESPONSES)
    bootstrap(warehouse, responses_df, first_day, last_day)


def adopt(warehouse: Warehouse, tables: str | None) -> None:
    """Import an existing star schema into a new warehouse, preserving its IDs."""
    spark = warehouse.spark
    if any(table.writes() for table in warehouse.star_tables):
        raise ConstraintError(f"{warehouse.root} holds a star schema already")
    star = (
        read_star(spark, tables)
        if tables
        else database_star(get_configured_database(spark))
    )
    _require_integrity(audits.count_constraint_violations(star))
    import_star(warehouse, star)


def salvage(warehouse: Warehouse, unchecked: str) -> None:
    """Import an unvalidated star schema into a new warehouse, quarantining invalid rows."""
    star = read_unchecked_star(warehouse.spark, unchecked)
    salvage_star(warehouse, star)
    get_salvage_outcomes(warehouse, star).groupBy(
        "table_name", "outcome"
    ).count().show()


def daily(
    warehouse: Warehouse,
    responses: str,
    run_date: dt.date,
    rule: IncrementalStrategy,
    retries: int,
    pause: float,
) -> None:
    """Extract, transform and load one run, stopping if a stage exhausts its retries."""
    responses_df = read_table(warehouse.spark, responses, PRICE_RESPONSES)
    policy = RetryPolicy(retries, dt.timedelta(seconds=pause))
    for outcome in run_day(warehouse, responses_df, run_date, rule, policy):
        if outcome.error:
            raise outcome.error


def backlog(
    warehouse: Warehouse,
    responses: str,
    rule: IncrementalStrategy,
    retries: int,
    pause: float,
) -> None:
    """Run the daily job for every run in the responses, oldest first, continuing past failures."""
    responses_df = read_table(warehouse.spark, responses, PRICE_RESPONSES)
    runs = run_backlog(
        warehouse, responses_df, rule, RetryPolicy(retries, dt.timedelta(seconds=pause))
    )
    failures = [
        f"{outcome.stage} of {run_date} failed: {outcome.error}"
        for run_date, outcomes in runs.items()
        for outcome in outcomes
        if outcome.error
    ]
    if failures:
        raise DataError("; ".join(failures))


def extract(warehouse: Warehouse, responses: str, run_date: dt.date) -> None:
    """Land one run's accepted price responses in the raw zone."""
    responses_df = read_table(warehouse.spark, responses, PRICE_RESPONSES)
    land_responses(warehouse, responses_df, run_date)


def pack(warehouse: Warehouse, raw_folder: str, run_date: dt.date) -> None:
    """Land one run's per-symbol JSON files in the raw zone and verify the copy."""
    source = JsonFileSource(warehouse.spark, raw_folder, run_date)
    files = source.read()
    pack_files(warehouse, files)
    verify_packed(warehouse, files, source)


def transform(warehouse: Warehouse, run_date: dt.date) -> None:
    """Clean one run from the raw zone and write it to the processed zone."""
    transform_runs(warehouse, [run_date])


def load(warehouse: Warehouse, run_date: dt.date, rule: IncrementalStrategy) -> None:
    """Append one processed run's new bars to the fact table."""
    load_run(warehouse, run_date, rule)


def catch_up(warehouse: Warehouse, rule: IncrementalStrategy) -> None:
    """Transform and load all new or changed runs, for example after an outage."""
    transform_runs(warehouse, warehouse.processed.outdated_runs(warehouse.raw))
    load_pending_runs(warehouse, rule)


def append(warehouse: Warehouse, pending: str) -> None:
    """Append batches of rows with preassigned keys, rejecting batches that violate a constraint."""
    append_batches(warehouse, read_table(warehouse.spark, pending, PENDING_FACTS))
    warehouse.table(REJECTED_FACTS).read().groupBy("violation").count().show()


def correct(warehouse: Warehouse, run_date: dt.date) -> None:
    """Upsert one processed run's revised and late-arriving bars into the fact table."""
    actions = merge_corrections(warehouse, warehouse.processed.read([run_date]))
    actions.groupBy("action").count().show()


def roll_back(warehouse: Warehouse, cutoff: dt.datetime) -> None:
    """Move facts loaded since the cutoff to `removed_facts` so they can be reloaded."""
    rollback.roll_back(warehouse, cutoff)


def refresh_companies(warehouse: Warehouse, responses: str) -> None:
    """Update the companies' attributes and rebuild their history from all company responses."""
    responses_df = read_table(warehouse.spark, responses, COMPANY_RESPONSES)
    companies.refresh_companies(warehouse, responses_df).groupBy(
        "action"
    ).count().show()
    companies.rebuild_history(warehouse, responses_df)


def report(warehouse: Warehouse, today: dt.date, rows: int) -> None:
    """Publish the five standard reports and print the top rows of each."""
    publish.publish_reports(warehouse, warehouse.star(), today)
    for spec in publish.REPORTS:
        print(spec.name)
        warehouse.table(spec).read().orderBy("position").drop("position").show(
            rows, False
        )


def refresh_tables(warehouse: Warehouse, today: dt.date) -> None:
    """Refresh the dashboard's serving tables and the monthly summary."""
    publish.refresh_serving_tables(warehouse, warehouse.star(), today)
    refresh_monthly_summary(warehouse)


def export(warehouse: Warehouse) -> None:
    """Export the facts and their dimension attributes as one wide table and print its path."""
    print(publish.export_wide(warehouse, warehouse.star()))


def register(warehouse: Warehouse, namespace: str) -> None:
    """Register the star schema in the Spark catalog and keep it in sync with future writes."""
    warehouse.publish(namespace)


def mirror(warehouse: Warehouse, since: dt.date | None) -> None:
    """Sync the star schema to the configured database."""
    database = get_configured_database(warehouse.spark)
    sync_mirror(database, warehouse, since)
    check_enforcement(database)


def show(
    warehouse: Warehouse,
    view: str,
    today: dt.date,
    symbols: Sequence[str] | None,
    rows: int,
    output: str | None,
) -> None:
    """Query a built-in view. Forecasts are fitted on data before --today."""
    _write_or_show(open_view(view, warehouse, today, symbols), rows, output)


def examine(
    warehouse: Warehouse, question: str, table: str, rows: int, output: str | None
) -> None:
    """Run a built-in query on responses, entries, pending facts or selections."""
    _write_or_show(run_input_query(question, warehouse, table), rows, output)


def sql(warehouse: Warehouse, statement: str, rows: int, output: str | None) -> None:
    """Run an ad hoc Spark SQL query against the warehouse."""
    warehouse.register_views(re.findall(r"\w+", statement.lower()))
    _write_or_show(warehouse.spark.sql(statement), rows, output)


def verify(warehouse: Warehouse) -> None:
    """Fail if any stored row violates a star schema constraint."""
    _require_integrity(audits.count_constraint_violations(warehouse.star()))


def compact(warehouse: Warehouse) -> None:
    """Compact every table's small files and print the obsolete folders."""
    for table in warehouse.tables().values():
        compact_table(table)
        for folder in table.obsolete_folders():
            print(folder)


def watch_files(warehouse: Warehouse, raw_folder: str, every: str | None) -> None:
    """Stream JSON files into the fact table as they arrive."""
    _await_streams(
        ingest.ingest_folder(
            warehouse, JsonFileSource(warehouse.spark, raw_folder), every
        )
    )


def watch_responses(warehouse: Warehouse, inbox: str, every: str | None) -> None:
    """Track feed health and retry bursts as price responses arrive."""
    responses = read_inbox(warehouse.spark, inbox, PRICE_RESPONSES)
    _await_streams(feed_health.watch_feed(warehouse, responses, every))


def watch_entries(warehouse: Warehouse, inbox: str, every: str | None) -> None:
    """Maintain each day's first bar and the latest quotes as raw entries arrive."""
    entries = read_inbox(warehouse.spark, inbox, RAW_BARS)
    _await_streams(
        quotes.keep_first_bars(warehouse, entries, every),
        quotes.keep_quotes(warehouse, entries, every),
    )


def watch_facts(warehouse: Warehouse, inbox: str, every: str | None) -> None:
    """Update monthly sector performance as new fact files arrive."""
    date_dim, company_dim = warehouse.dimensions()
    star = StarSchema(read_inbox(warehouse.spark, inbox, FACTS), company_dim, date_dim)
    _await_streams(sector_totals.start_sector_totals_stream(warehouse, star, every))


COMMANDS = (
    setup,
    adopt,
    salvage,
    daily,
    backlog,
    extract,
    pack,
    transform,
    load,
    catch_up,
    append,
    correct,
    roll_back,
    refresh_companies,
    report,
    refresh_tables,
    export,
    register,
    mirror,
    show,
    examine,
    sql,
    verify,
    compact,
    watch_files,
    watch_responses,
    watch_entries,
    watch_facts,
)


def _write_or_show(df: DataFrame, rows: int, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(rows, truncate=False)


def _require_integrity(violation_counts: DataFrame) -> None:
    errors = [
        f"{row.violations} rows of {row.table_name} break {row.rule} ({row.column_names})"
        for row in violation_counts.filter("violations > 0").collect()
    ]
    if errors:
        raise ConstraintError("; ".join(errors))
    print("All constraints hold.")


def _await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
