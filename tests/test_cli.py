"""End-to-end CLI tests covering operator workflows on a new warehouse."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from marketbars import schemas
from marketbars.cli import build_parser, main
from marketbars.cli.views import INPUT_SPEC_BY_QUERY
from marketbars.session import get_spark_session, settings
from marketbars.sources.database import URL_CONFIG_KEY, open_database
from marketbars.sources.warehouse import Warehouse
from marketbars.streaming import feed_health, ingest, quotes, sector_totals
from tests.support import (
    make_arrow_table,
    make_company_response,
    date_id,
    day,
    make_price_document,
    make_price_entry,
    make_price_history,
    make_raw_entry,
    make_response,
    collect_sorted,
    make_star_rows,
    write_inputs,
)

MONDAY = "2026-06-01"
TUESDAY = "2026-06-02"
WEDNESDAY = "2026-06-03"


@pytest.fixture
def run(warehouse, capsys):
    """Provide a helper that runs a command, checks its exit status and returns its stdout."""

    def run_command(*args: object, status: int = 0) -> str:
        argv = ["--warehouse", warehouse.root, *map(str, args)]
        assert main(argv, warehouse.spark) == status
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def table(tmp_path):
    """Provide a helper that writes rows to a Parquet directory and returns its path."""

    def write_table(spec: schemas.TableSpec, *rows: dict):
        (tmp_path / spec.name).mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(spec, rows), tmp_path / spec.name / "rows.parquet"
        )
        return tmp_path / spec.name

    return write_table


def test_end_to_end_from_responses_to_reports(spark, warehouse, run, table, tmp_path):
    companies_dir = table(
        schemas.COMPANY_RESPONSES, make_company_response(1, MONDAY, Symbol="AAA")
    )
    revised_body = make_price_document(
        (MONDAY, make_price_entry(close_text="11.5")),
        (TUESDAY, make_price_entry(close_text="12")),
    )
    prices_dir = table(
        schemas.PRICE_RESPONSES,
        make_response(
            1, "AAA", MONDAY, make_price_document((MONDAY, make_price_entry()))
        ),
        make_response(2, "AAA", TUESDAY, revised_body),
    )
    run("setup", "--responses", companies_dir)
    run("daily", "--responses", prices_dir, "--run-date", MONDAY)
    run(
        "daily",
        "--responses",
        prices_dir,
        "--run-date",
        WEDNESDAY,
        "--pause",
        0,
        status=1,
    )
    run("extract", "--responses", prices_dir, "--run-date", TUESDAY)
    run("load", "--run-date", TUESDAY, status=1)
    run("transform", "--run-date", TUESDAY)
    assert TUESDAY in run("show", "load-preview", "--symbols", "AAA")
    run("load", "--run-date", TUESDAY, "--rule", "missing-keys")
    assert "update" in run("correct", "--run-date", TUESDAY)
    assert f"append-run-{MONDAY}" in run("compact")
    assert "keep" in run("refresh-companies", "--responses", companies_dir)
    run("verify")
    run("refresh-tables", "--today", TUESDAY)

    assert "|1.75 " in run("report", "--today", TUESDAY)
    assert "23.50" in run("sql", "SELECT sum(close_price) FROM fact_stock_prices")
    assert "transform" in run(
        "sql", "SELECT stage FROM stage_log WHERE status = 'failed'"
    )
    assert "extract" in run("sql", "SELECT stage FROM stage_log WHERE seconds > 0")
    assert TUESDAY in run("show", "headline-figures")
    assert "AAA" not in run(
        "show", "best-performers", "--today", TUESDAY, "--symbols", "BBB"
    )
    run("show", "daily-returns", "--output", tmp_path / "returns")
    assert spark.read.parquet(str(tmp_path / "returns")).count() == 2
    assert pq.read_table(run("export").strip()).num_rows == 2


def test_imports_existing_star_schema_and_ingests_raw_files(warehouse, run, tmp_path):
    def write_raw_file(date: str) -> None:
        (tmp_path / "raw" / date).mkdir(parents=True)
        (tmp_path / "raw" / date / "AAA.json").write_text(
            make_price_document((date, make_price_entry()))
        )

    star_rows = make_star_rows({"AAA": make_price_history([10])})
    rows_with_duplicates = {
        **star_rows,
        schemas.FACTS.name: star_rows[schemas.FACTS.name] * 2,
    }
    run("adopt", "--tables", write_inputs(tmp_path, rows_with_duplicates), status=1)
    run("adopt", "--tables", write_inputs(tmp_path, star_rows))
    run("adopt", "--tables", tmp_path, status=1)

    write_raw_file(MONDAY)
    run("pack", "--raw-folder", tmp_path / "raw", "--run-date", MONDAY)
    run("catch-up")
    write_raw_file(TUESDAY)
    run("watch-files", "--raw-folder", tmp_path / "raw")
    sources = collect_sorted(warehouse.facts.read(), "source")
    assert sources == [(None,), (MONDAY,), (f"raw/{TUESDAY}/AAA.json",)]


def test_catch_up_loads_symbol_from_same_day_rerun(stocked, run, table):
    for response_id, symbol in enumerate(["AAA", "BBB"]):
        response = make_response(
            response_id,
            symbol,
            MONDAY,
            make_price_document((MONDAY, make_price_entry())),
        )
        run(
            "extract",
            "--responses",
            table(schemas.PRICE_RESPONSES, response),
            "--run-date",
            MONDAY,
        )
        run("catch-up", "--rule", "missing-keys")
    assert stocked.facts.read().filter("loaded_at IS NOT NULL").count() == 2
    writes_before = stocked.processed.table.writes(), stocked.facts.writes()
    run("catch-up", "--rule", "missing-keys")
    assert (stocked.processed.table.writes(), stocked.facts.writes()) == writes_before

    run("register", "--namespace", "operators")
    run("roll-back", "--cutoff", "2026-05-23 00:00")
    assert "|5 " in run("sql", "SELECT count(*) FROM operators.fact_stock_prices")


def test_watch_files_ingests_hidden_and_empty_files_exactly_once(
    spark, warehouse, run, tmp_path
):
    run(
        "adopt",
        "--tables",
        write_inputs(tmp_path, make_star_rows({"_B": {}, ".INX": {}})),
    )
    run_dir = tmp_path / "raw" / MONDAY
    body = make_price_document((MONDAY, make_price_entry()))
    run_dir.mkdir(parents=True)
    for files in ({"_B.json": body, "E.json": ""}, {".INX.json": body}):
        for name, text in files.items():
            (run_dir / name).write_text(text)
        run("watch-files", "--raw-folder", run_dir.parent)
    assert collect_sorted(warehouse.star().wide(), "symbol") == [(".INX",), ("_B",)]
    quarantined = collect_sorted(
        warehouse.table(ingest.QUARANTINED_ENTRIES).read(), "path", "reason"
    )
    assert quarantined == [(f"raw/{MONDAY}/E.json", "invalid_json")]


def test_salvage_builds_valid_star_schema_and_never_overwrites_existing(
    warehouse, run, awkward_dir
):
    assert "foreign_key" in run(
        "--period", "quarter", "salvage", "--unchecked", awkward_dir
    )
    run("verify")
    assert warehouse.facts.spec.partition == "trade_quarter"
    run("roll-back", "--cutoff", "2026-05-01")
    run("salvage", "--unchecked", awkward_dir, status=1)


def test_warehouse_round_trips_through_database(spark, stocked, run, tmp_path):
    run("mirror", status=1)
    replica = Warehouse(spark, str(tmp_path / "copy"))
    with open_database(spark) as database, settings(
        spark, {URL_CONFIG_KEY: database.url}
    ):
        run("mirror")
        assert main(["--warehouse", replica.root, "adopt"], spark) == 0
    assert collect_sorted(replica.star().wide()) == collect_sorted(
        stocked.star().wide()
    )


def test_watch_commands_populate_feed_tables(warehouse, run, table):
    responses_dir = table(
        schemas.PRICE_RESPONSES, make_response(1, "AAA", MONDAY, None)
    )
    entries_dir = table(schemas.RAW_BARS, make_raw_entry(1, "AAA", MONDAY, MONDAY))
    run("watch-responses", "--inbox", responses_dir)
    run("watch-entries", "--inbox", entries_dir)
    for spec in (
        feed_health.FETCH_HEALTH,
        feed_health.RETRY_SESSIONS,
        quotes.FIRST_BARS,
    ):
        assert warehouse.table(spec).read().count() == 1
    assert quotes.get_latest_quotes(warehouse).count() == 1


def test_facts_with_valid_keys_are_appended_and_aggregated(stocked, run, table):
    key = {
        "date_id": date_id(day(MONDAY)),
        "company_id": stocked.companies.read().first()[0],
    }
    valid_row = {"pending_id": 1, "batch_id": 1, **key}
    null_key_row = {"pending_id": 2, "batch_id": 2}
    assert "null" in run(
        "append", "--pending", table(schemas.PENDING_FACTS, valid_row, null_key_row)
    )
    assert stocked.facts.read().count() == 6
    run("watch-facts", "--inbox", table(schemas.FACTS, {"price_id": 1, **key}))
    assert collect_sorted(
        stocked.table(sector_totals.SECTOR_TOTALS).read(), "month", "bars"
    ) == [(6, 1)]


def test_backlog_logs_failed_run_and_loads_next_run(stocked, run, table, caplog):
    prices_dir = table(
        schemas.PRICE_RESPONSES,
        make_response(1, "AAA", MONDAY, None),
        make_response(
            2, "AAA", TUESDAY, make_price_document((TUESDAY, make_price_entry()))
        ),
    )
    run("backlog", "--responses", prices_dir, "--retries", 0, status=1)
    assert f"transform of {MONDAY} failed" in caplog.text
    assert collect_sorted(
        stocked.facts.read().filter("loaded_at IS NOT NULL"), "source"
    ) == [(TUESDAY,)]


@pytest.mark.parametrize("question", INPUT_SPEC_BY_QUERY)
def test_each_examine_query_returns_rows(stocked, run, sample_dir, tmp_path, question):
    spec = INPUT_SPEC_BY_QUERY[question]
    output_dir = tmp_path / "answer"
    if spec is schemas.SYMBOL_SELECTIONS:
        sample_dir = write_inputs(
            tmp_path, {spec.name: [{"selection_id": 1, "symbols": ["AAA"]}]}
        )
    run(
        "examine", question, f"{sample_dir}/{spec.name}.parquet", "--output", output_dir
    )
    assert pq.read_table(output_dir).num_rows > 0


def test_run_date_defaults_to_today():
    assert (
        build_parser().parse_args(["--warehouse", "w", "load"]).run_date
        == dt.date.today()
    )


def test_deployment_config_overrides_session_defaults(spark, monkeypatch):
    deployed_session = spark.newSession()
    deployed_session.conf.set("spark.sql.parquet.compression.codec", "gzip")
    monkeypatch.setattr(
        type(spark.builder), "getOrCreate", lambda builder: deployed_session
    )
    session = get_spark_session("test")
    assert session.conf.get("spark.sql.parquet.compression.codec") == "gzip"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
