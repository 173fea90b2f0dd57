"""End-to-end CLI tests, from arguments to output files. The uploaded lines are synthetic."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallywake import cli
from tallywake.catalog import JOBS
from tallywake.sources.tables import (
    ACTIVITY_LOG,
    LINEITEM,
    ORDERS,
    PROFILE_CHANGES,
    UPLOAD_LINES,
)
from tests.support import add_file, assert_rows_equal, at, make_event, collect_tuples


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def store(tmp_path):
    return tmp_path / "store"


@pytest.fixture
def export(spark, run, store, tmp_path):
    def export_and_read(table, *columns):
        run("read", table, "--store", store, "--out", tmp_path / table)
        return spark.read.parquet(str(tmp_path / table)).select(*columns)

    return export_and_read


@pytest.fixture
def report(run, tmp_path):
    add_file(tmp_path, ORDERS, [(7, None, ' "F", ', 1.5, at(150, microseconds=1), "1")])
    add_file(tmp_path, LINEITEM, [])
    return lambda *options: run(
        "run", "orders_without_lines", "--data", tmp_path, *options
    )


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS)


def test_result_is_printed_when_no_output_dir_is_given(report, capsys):
    report()
    assert "2024-03-10 02:30:00.000001" in capsys.readouterr().out


def test_csv_preserves_whitespace_quotes_and_microseconds(report, tmp_path):
    report("--out", tmp_path / "out", "--format", "csv")
    files = (tmp_path / "out").glob("*.csv")
    (row,) = (
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    )
    assert list(row.values()) == [
        "7",
        "",
        ' "F", ',
        "2024-03-10T02:30:00.000001",
        "1.5",
    ]


def test_existing_output_dir_is_not_overwritten(report, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        report("--out", tmp_path)


def test_read_fails_when_store_is_missing(export):
    with pytest.raises(SystemExit, match="no store at"):
        export("profiles")


def test_uploads_are_loaded_and_exported(run, export, store, tmp_path):
    valid_line = '{"event_id":5,"ts":"2024-03-10T00:00:00Z"}'
    uploads_path = add_file(
        tmp_path, UPLOAD_LINES, [(1, "a", at(0), valid_line), (2, "a", at(0), "{")]
    )
    run("load-uploads", "--input", uploads_path, "--store", store)
    assert_rows_equal(export("uploaded-events", "event_id", "ts"), [(5, at(0))])
    assert_rows_equal(
        export("quarantine", "file_name", "raw_line", "status"),
        [("a", "{", "malformed")],
    )


def test_profiles_are_merged_and_compacted(run, export, store, tmp_path, capsys):
    for n, segment in enumerate(["free", "plus"]):
        change = (n, 1, at(n), at(n), False, None, segment, None)
        batch_path = add_file(tmp_path / segment, PROFILE_CHANGES, [change])
        run("merge-profiles", "--input", batch_path, "--store", store)
    written_dirs = set((store / "profiles").iterdir())
    run("compact", "--store", store)
    assert set(map(Path, capsys.readouterr().out.splitlines())) == written_dirs
    assert_rows_equal(export("profiles", "user_id", "segment"), [(1, "plus")])


def test_erase_users_prints_dirs_still_containing_user_data(
    run, export, store, tmp_path, capsys
):
    activity_path = add_file(tmp_path, ACTIVITY_LOG, [make_event(1, at(0))])
    deletes_path = add_file(
        tmp_path, PROFILE_CHANGES, [(1, 1, at(5), at(5), True, None, None, None)]
    )
    run("store-events", "--input", activity_path, "--store", store)
    written_dirs = set((store / "erasable_events").iterdir())
    run("erase-users", "--input", deletes_path, "--store", store)
    assert set(map(Path, capsys.readouterr().out.splitlines())) == written_dirs
    assert_rows_equal(export("erasable-events", "user_id", "is_erased"), [(None, True)])


def test_load_sales_loads_only_requested_months(run, export, store, data_root):
    run(
        "load-sales",
        "--data",
        data_root / "sf0.001",
        "--store",
        store,
        "--months",
        "1996-02",
    )
    assert set(collect_tuples(export("sales", "order_month"))) == {(date(1996, 2, 1),)}


def test_stream_processes_available_data_and_terminates(run, export, store, tmp_path):
    activity_path = add_file(
        tmp_path, ACTIVITY_LOG, [make_event(1, at(0)), make_event(2, at(5))]
    )
    run("stream", "sessions", "--input", activity_path, "--store", store)
    assert_rows_equal(export("sessions", "session_end", "n_events"), [(at(5), 2)])
