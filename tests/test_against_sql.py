"""Check that every job expressible in plain SQL matches its reference query run in DuckDB."""

import pytest

from tallywake.catalog import JOBS
from tallywake.sources import tables
from tallywake.sql_checks import load_reference_sql
from tests.messy_tables import write_messy_tables
from tests.support import add_file, assert_matches_sql

JOBS_WITH_REFERENCE_SQL = [
    name for name, job in JOBS.items() if load_reference_sql(job)
]


@pytest.fixture(scope="module")
def messy_dir(tmp_path_factory):
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for source in vars(tables).values():
        if isinstance(source, tables.Source):
            add_file(data_dir, source, [])
    return data_dir


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_sample_tables(spark, data_root, name):
    assert_matches_sql(spark, JOBS[name], data_root / "sf0.01")


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_messy_tables(spark, messy_dir, name):
    assert_matches_sql(spark, JOBS[name], messy_dir)


@pytest.mark.parametrize("name", JOBS)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, str(empty_dir)).collect() == []
