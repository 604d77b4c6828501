"""Tests for tables, storage zones, raw JSON files and scratch storage."""

from __future__ import annotations

import math
import shutil
import threading
from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from marketbars.concurrency import run_concurrently
from marketbars.errors import DataError, MissingRunError, SettingError
from marketbars.jobs.compaction import compact_table
from marketbars.schemas import STAGED_BARS, TableSpec
from marketbars.session import settings
from marketbars.sources import database, scratch
from marketbars.sources.json_files import JsonFileSource
from marketbars.sources.table import Table
from tests.support import day, make_df, collect_sorted, make_staged_bar

NOTES = TableSpec("notes", {"day": "date", "text": "string"}, partition="day")
FIRST = day("2026-06-01")
SECOND = day("2026-06-02")


@pytest.fixture
def table(warehouse) -> Table:
    return warehouse.table(NOTES)


def make_notes_df(spark, *rows):
    return make_df(spark, NOTES, [{"day": date, "text": text} for date, text in rows])


def test_table_supports_append_partition_overwrite_and_full_overwrite(spark, table):
    assert table.read().dtypes == list(NOTES.columns.items())
    table.append(make_notes_df(spark, (FIRST, "a"), (SECOND, "b"), (None, "c")), "one")
    table.append(make_notes_df(spark, (SECOND, "d")), "two")
    assert collect_sorted(table.read([SECOND]), "text") == [("b",), ("d",)]
    table.rewrite(make_notes_df(spark, (SECOND, "e")), "three")
    assert collect_sorted(table.read()) == [(None, "c"), (FIRST, "a"), (SECOND, "e")]
    table.rewrite(make_notes_df(spark), "four", [FIRST])
    assert collect_sorted(table.read()) == [(None, "c"), (SECOND, "e")]
    table.replace(make_notes_df(spark, (FIRST, "f")), "five")
    assert collect_sorted(table.read()) == [(FIRST, "f")]


def test_create_can_run_concurrently_with_first_write(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Table, "_write", lambda table, df, write: write)
    barrier = threading.Barrier(2)
    for attempt in range(60):
        creator, writer = (
            Table(spark, str(tmp_path / str(attempt)), NOTES) for _ in range(2)
        )
        run_concurrently(
            spark,
            lambda: (barrier.wait(), creator.create()),
            lambda: (barrier.wait(), writer.append(None, "first")),
        )
        assert creator.definition() == NOTES


def test_append_rejects_schema_mismatch(spark, warehouse, table):
    warehouse.table(replace(NOTES, columns={"day": "date"})).create()
    with pytest.raises(DataError, match="other columns"):
        table.append(make_notes_df(spark, (FIRST, "a")), "one")


def test_reads_are_snapshot_isolated(spark, table):
    table.append(make_notes_df(spark, (FIRST, "a")), "one")
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("day", "upper(text) AS text"), "two")
    assert (
        collect_sorted(snapshot_df, "text"),
        collect_sorted(table.read(), "text"),
    ) == ([("a",)], [("A",)])


def test_failed_write_leaves_table_unchanged_and_becomes_obsolete(spark, table):
    superseded_write = table.append(make_notes_df(spark, (FIRST, "a")), "one")
    table.append(make_notes_df(spark, (SECOND, "b")), "two")
    failing_df = table.read().selectExpr(
        "day", "if(text = 'b', raise_error('no'), text) AS text"
    )
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.rewrite(failing_df, "failed", [FIRST, SECOND])
    assert collect_sorted(table.read(), "text") == [("a",), ("b",)]
    assert not table.has_write("failed") and not table.obsolete_folders()

    table.rewrite(make_notes_df(spark, (FIRST, "c")), "three")
    obsolete_names = [Path(folder).name for folder in table.obsolete_folders()]
    assert obsolete_names == [superseded_write.name, "write=000003-rewrite-failed"]


@pytest.mark.parametrize("spec", [NOTES, replace(NOTES, partition=None)])
def test_deleting_obsolete_folders_after_compaction_preserves_rows(
    spark, warehouse, spec
):
    table = warehouse.table(spec)
    table.append(make_notes_df(spark, (FIRST, "a"), (None, "b")), "one")
    table.append(make_notes_df(spark, (FIRST, "c"), (None, "d"), (SECOND, "e")), "two")
    expected = collect_sorted(table.read())
    assert compact_table(table) and table.obsolete_folders()
    for folder in table.obsolete_folders():
        shutil.rmtree(folder)
    assert collect_sorted(table.read()) == expected


def test_processed_csv_round_trips_symbols_and_doubles(spark, warehouse):
    symbols = [
        "0700",
        "NULL",
        " pad ",
        "A,B",
        'Q"T',
        "L\nF",
        "C\rR",
        "%0A%25",
        "#1",
        "A\\",
        "",
    ]
    prices = {"open_price": 0.1 + 0.2, "high_price": math.inf, "low_price": None}
    bars = [
        make_staged_bar("2026-06-01", symbol, "2026-05-29", **prices)
        for symbol in symbols
    ]
    warehouse.processed.write(make_df(spark, STAGED_BARS, bars))
    assert collect_sorted(warehouse.processed.read([FIRST])) == collect_sorted(
        make_df(spark, STAGED_BARS, bars)
    )
    header = next(Path(warehouse.root).rglob("*.csv")).read_text().splitlines()[0]
    assert header.split(",") == list(STAGED_BARS.columns)[1:]


def test_processed_csv_is_splittable(spark, warehouse):
    bars = [make_staged_bar("2026-06-01", f"S\n{n}", "2026-05-29") for n in range(1000)]
    warehouse.processed.write(make_df(spark, STAGED_BARS, bars).coalesce(1))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        stored_df = warehouse.processed.read()
        assert stored_df.selectExpr("spark_partition_id()").distinct().count() > 4
        assert collect_sorted(stored_df) == collect_sorted(
            make_df(spark, STAGED_BARS, bars)
        )


def test_read_fails_on_missing_run_or_malformed_record(spark, warehouse):
    warehouse.processed.write(make_df(spark, STAGED_BARS, []), [FIRST])
    assert warehouse.processed.read([FIRST]).isEmpty()
    with pytest.raises(MissingRunError, match="2026-06-02"):
        warehouse.processed.read([FIRST, SECOND])

    # Deliberately malformed record: "ten" is not a valid price.
    lines = [
        ",".join(list(STAGED_BARS.columns)[1:]),
        "A,2026-05-29,ten,12,9,11,1000,1,3",
    ]
    (next(Path(warehouse.root).rglob("run_date=*")) / "edited.csv").write_text(
        "\n".join(lines)
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="MALFORMED"):
        warehouse.processed.read([FIRST]).collect()


def test_json_source_reads_whole_files_and_preserves_unusual_paths(spark, tmp_path):
    bodies = {
        "BRK.B.json": "{\r\n}\n",
        "retry/A b%20#.json": "é",
        "_B.json": "b",
        ".INX.json": "i",
    }
    bodies |= {"E.json": "", "_late/deep/C.json": "c"}
    folder = tmp_path / "loose [files]"
    for name, body in {**bodies, "../2026-06-03/_C.json": "{}"}.items():
        (folder / str(FIRST) / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / str(FIRST) / name).write_bytes(body.encode())
    (folder / str(SECOND) / "empty").mkdir(parents=True)

    files_df = JsonFileSource(spark, str(folder), FIRST).read()
    expected = sorted((f"raw/{FIRST}/{name}", body) for name, body in bodies.items())
    assert collect_sorted(files_df, "path", "body") == expected
    assert (
        files_df.selectExpr("max(modified_at) - min(modified_at)").first()[0].seconds
        < 60
    )
    assert JsonFileSource(spark, str(folder), day("2026-06-03")).read().count() == 1
    assert JsonFileSource(spark, str(folder)).read().count() == 7
    for run_date in (SECOND, day("2026-06-04")):
        with pytest.raises(MissingRunError):
            JsonFileSource(spark, str(folder), run_date).read()


def test_materialize_writes_to_session_checkpoint_folder(spark):
    materialized_df = scratch.materialize(spark.range(10))
    assert materialized_df.count() == 10
    assert all(
        scratch.get_checkpoint_folder(spark) in path
        for path in materialized_df.inputFiles()
    )


def test_scoped_and_superseded_checkpoints_are_deleted(spark):
    def checkpoint_exists(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    checkpointer = scratch.IterationCheckpointer()
    with scratch.materialized(spark.range(3)) as first_df:
        second_df = checkpointer.materialize(first_df)
    third_df = checkpointer.materialize(second_df.filter("id > 0"))
    assert list(map(checkpoint_exists, (first_df, second_df, third_df))) == [
        False,
        False,
        True,
    ]
    assert third_df.count() == 2


def test_cluster_requires_explicit_checkpoint_dir_and_database_url(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, name, default: default)
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(spark)
    with pytest.raises(
        SettingError, match=database.URL_CONFIG_KEY
    ), database.open_database(spark):
        pass
