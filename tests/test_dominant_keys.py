"""Test jobs on skewed tables: one hot key has a third of the rows, half with the same timestamp."""

import pyarrow.parquet as pq
import pytest

from tallywake.catalog import JOBS
from tallywake.operators import running
from tallywake.operators.slices import find_cuts
from tallywake.sources.tables import ACTIVITY_LOG
from tallywake.streaming.live_sessions import start_sessions
from tests.support import assert_matches_sql, at, run_sql


def build_skewed_table_sql(table, id_col, key_cols, time_cols):
    noon = "TIMESTAMP '2024-01-15 12:00:00'"
    replacements = [
        f"if(hash({id_col}) % 6 < 2, 5, {column}) AS {column}" for column in key_cols
    ]
    replacements += [
        f"if(hash({id_col}) % 6 = 0, {noon}, {column}) AS {column}"
        for column in time_cols
    ]
    return f"SELECT * REPLACE ({', '.join(replacements)}) FROM {table}"


@pytest.fixture(scope="module")
def crowded_dir(data_root, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("crowded")
    for table, sql in {
        "activity_log": build_skewed_table_sql(
            "activity_log", "event_id", ["user_id", "app_id"], ["ts", "received_at"]
        ),
        "profile_changes": build_skewed_table_sql(
            "profile_changes", "change_id", ["user_id"], ["changed_at"]
        ),
        "orders": build_skewed_table_sql(
            "orders", "o_orderkey", ["o_custkey"], ["o_orderdate"]
        ),
        "apps": "FROM apps",
    }.items():
        pq.write_table(
            run_sql(data_root / "sf0.01", sql), data_dir / f"{table}.parquet"
        )
    return data_dir


@pytest.fixture
def close_cuts(monkeypatch):
    """Lower the minimum slice size so small keys can be split, and record the cut points used."""
    recorded_cuts = []

    def find_and_record_cuts(df, key_cols, order_cols, n_rows, _min_slice_rows):
        recorded_cuts.append(
            find_cuts(df, key_cols, order_cols, n_rows, min_slice_rows=50)
        )
        return recorded_cuts[-1]

    monkeypatch.setattr(running, "find_cuts", find_and_record_cuts)
    return recorded_cuts


@pytest.mark.parametrize(
    "name",
    [
        "customer_running_totals",
        "activity_by_segment",
        "activity_page_flows",
        "activity_funnel",
        "purchase_attribution",
        "profile_history",
    ],
)
def test_hot_key_is_split_without_changing_result(spark, crowded_dir, close_cuts, name):
    assert_matches_sql(spark, JOBS[name], crowded_dir)
    assert close_cuts and all(cuts.count >= 2 for cuts in close_cuts)


def test_skewed_week_partition_is_written_by_multiple_tasks(
    spark, crowded_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    start_sessions(
        session, ACTIVITY_LOG.path_in(crowded_dir), str(tmp_path)
    ).awaitTermination()
    assert len(list(tmp_path.glob("session_events/*/part=2024-01-15/*.parquet"))) > 2
    assert len(list(tmp_path.glob("sessions/*/part=2819_2819/*.parquet"))) > 1
