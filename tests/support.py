"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from datetime import datetime, timedelta
from itertools import takewhile
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallywake.sources.tables import Source
from tallywake.sql_checks import load_reference_sql

# Two hours before the spring-forward DST transition in the test session's time zone.
BASE_TIME = datetime(2024, 3, 10)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(minutes: float = 0, **more: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes, **more)


def make_event(event_id: int, ts: datetime | None, **overrides) -> dict:
    """Build an activity row, defaulting to user 1, app 1 and no ingestion delay."""
    defaults = {"received_at": ts or BASE_TIME, "user_id": 1, "app_id": 1}
    return {"event_id": event_id, "ts": ts} | defaults | overrides


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    records = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def add_file(data_dir: Path, source: Source, rows) -> str:
    """Append a Parquet file with a later mtime than the table's existing files. Return the table path."""
    table_dir = Path(source.path_in(data_dir))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    staging_path = table_dir / "_unfinished"
    pq.write_table(create_arrow_table(source.schema, rows), staging_path)
    os.utime(staging_path, (0, 1_700_000_000 + file_index))
    staging_path.rename(table_dir / f"{file_index:04d}.parquet")
    return str(table_dir)


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows_equal(result: DataFrame | pa.Table, expected) -> None:
    """Assert that rows match in any order. Floats use a tolerance because summation order can vary."""
    actual = sorted(collect_tuples(result), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert list(map(_exact_comparison_key, actual)) == list(
        map(_exact_comparison_key, expected)
    )
    assert _extract_floats(actual) == pytest.approx(
        _extract_floats(expected), rel=1e-9, abs=1e-6, nan_ok=True
    )


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(spark: SparkSession, job, data_dir: Path) -> None:
    actual = job(spark, str(data_dir)).toArrow()
    expected = run_sql(data_dir, load_reference_sql(job))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_input_dirs(df: DataFrame) -> set[Path]:
    return {Path(unquote(urlparse(uri).path)).parent for uri in df.inputFiles()}


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows tasks read from files and caches while ``action`` runs."""
    return sum(stage.inputRecords() for stage in _capture_stages(spark, action))


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle bytes tasks write while ``action`` runs."""
    return sum(stage.shuffleWriteBytes() for stage in _capture_stages(spark, action))


def _capture_stages(spark: SparkSession, action: Callable[[], object]):
    context = spark.sparkContext._jsc.sc()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def get_stages_newest_first():
        context.listenerBus().waitUntilEmpty()
        stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
        return map(stages.apply, range(stages.size()))

    spark.range(1).count()
    baseline_stage_id = next(get_stages_newest_first()).stageId()
    action()
    return takewhile(
        lambda stage: stage.stageId() > baseline_stage_id, get_stages_newest_first()
    )


def _sort_key(row: tuple) -> tuple:
    return _exact_comparison_key(row), [
        math.inf if math.isnan(value) else value for value in _extract_floats([row])
    ]


def _exact_comparison_key(row: tuple) -> str:
    return repr([math.inf if isinstance(value, float) else value for value in row])


def _extract_floats(rows: list[tuple]) -> list[float]:
    return [value for row in rows for value in row if isinstance(value, float)]
