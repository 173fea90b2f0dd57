"""Tests for the streaming queries, using one file per micro-batch and restarting between runs."""

import math
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallywake.sources.tables import ACTIVITY_LOG, EVENTS
from tallywake.sql_checks import load_reference_sql
from tallywake.streaming import closed_days, live_sessions, sliding_windows
from tallywake.streaming.runner import await_termination
from tests.messy_tables import write_messy_tables
from tests.support import (
    add_file,
    assert_rows_equal,
    at,
    make_event,
    run_sql,
    collect_tuples,
)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def feeder(spark, tmp_path, out):
    """Return a factory for functions that add input files, run a stream and read its output."""

    def make_feed(source, start_query, read_output):
        def feed(*batches):
            for rows in batches:
                add_file(tmp_path, source, rows)
            start_query(
                spark, source.path_in(tmp_path), out, files_per_batch=1
            ).awaitTermination()
            return read_output(spark, out)

        return feed

    return make_feed


@pytest.fixture
def feed_days(feeder):
    return feeder(EVENTS, closed_days.start_closed_days, closed_days.read_closed_days)


@pytest.fixture
def feed_windows(feeder):
    return feeder(
        ACTIVITY_LOG,
        sliding_windows.start_sliding_windows,
        sliding_windows.read_windows,
    )


@pytest.fixture
def feed_sessions(feeder):
    return feeder(
        ACTIVITY_LOG, live_sessions.start_sessions, live_sessions.read_sessions
    )


@pytest.fixture(scope="module")
def messy_dir(tmp_path_factory):
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=2)


@pytest.fixture(params=["10m", "-1"], ids=["keys broadcast", "too many keys"])
def either_lookup(request, spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def make_shuffled_batches(data_dir, num_batches):
    rows = collect_tuples(run_sql(data_dir, "FROM activity_log"))
    return [rows[i::num_batches] for i in range(num_batches)]


def make_value_event(ts, value=None, event_type="view"):
    return {"event_id": 1, "ts": ts, "event_type": event_type, "value": value}


def test_daily_window_is_emitted_once_exactly_one_hour_after_window_end(feed_days):
    assert_rows_equal(
        feed_days(
            [
                make_value_event(at(0), 1.0),
                make_value_event(at(150), None, None),
                make_value_event(None),
            ]
        ),
        [],
    )
    assert_rows_equal(
        feed_days([make_value_event(at(60, days=1, microseconds=-1), math.nan)]), []
    )

    first_day = [
        (at(0), at(days=1), "view", 2, 3.0),
        (at(0), at(days=1), None, 1, None),
    ]
    on_time_event = make_value_event(at(days=1, microseconds=-1), 2.0)
    assert_rows_equal(
        feed_days([on_time_event], [make_value_event(at(60, days=1), 5.0)]), first_day
    )
    assert_rows_equal(feed_days(), first_day)

    late_event = make_value_event(at(5), 100.0)
    second_day = (at(days=1), at(days=2), "view", 2, math.nan)
    assert_rows_equal(
        feed_days([late_event, make_value_event(at(days=9))]), [*first_day, second_day]
    )


def test_pre_epoch_events_are_not_dropped_as_late(feed_days):
    days_df = feed_days(
        [make_value_event(datetime(1969, 12, 31, 23), 1.0)], [make_value_event(at(0))]
    )
    assert_rows_equal(
        days_df, [(datetime(1969, 12, 31), datetime(1970, 1, 1), "view", 1, 1.0)]
    )


def test_daily_output_is_idempotent_on_batch_replay(tmp_path, feed_days):
    expected = [(at(0), at(days=1), "view", 1, 1.0)]
    assert_rows_equal(
        feed_days([make_value_event(at(0), 1.0), make_value_event(at(days=3))]),
        expected,
    )
    # Simulate a crash after batch 1 wrote its output but before Spark checkpointed the commit.
    for name in ("1", ".1.crc"):
        (tmp_path / "out" / "_checkpoint" / "commits" / name).unlink()
    assert_rows_equal(feed_days(), expected)


def test_dropped_late_events_are_logged(spark, tmp_path, out, feed_days, caplog):
    feed_days([make_value_event(at(days=400))])
    path = add_file(
        tmp_path,
        EVENTS,
        [make_value_event(at(0)), make_value_event(at(0), event_type="click")],
    )
    await_termination(closed_days.start_closed_days(spark, path, out))
    assert "discarded 2 groups of late events" in caplog.text


def test_daily_state_uses_fixed_partition_count(spark, tmp_path, out):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 5000)
    path = add_file(tmp_path, EVENTS, [make_value_event(at(0))])
    query = closed_days.start_closed_days(session, path, out)
    assert session.conf.get("spark.sql.shuffle.partitions") == "5000"
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == closed_days.STATE_PARTITIONS


def make_window_rows(start_minutes, n_events, sum_cents, app_id=1):
    return [
        (at(start), at(start + 60), app_id, n_events, sum_cents)
        for start in start_minutes
    ]


def test_windows_aggregate_and_deduplicate_across_batches(feed_windows):
    first_event = make_event(1, at(150), amount_cents=5, app_id=None)
    assert_rows_equal(
        feed_windows([first_event, first_event]),
        make_window_rows([105, 120, 135, 150], 1, 5, None),
    )

    much_later_event = make_event(2, at(60_000))
    earlier_event = make_event(
        3, at(150, microseconds=-1), amount_cents=-7, app_id=None
    )
    assert_rows_equal(
        feed_windows([much_later_event], [first_event, earlier_event], [first_event]),
        make_window_rows([90], 1, -7, None)
        + make_window_rows([105, 120, 135], 2, -2, None)
        + make_window_rows([150], 1, 5, None)
        + make_window_rows(range(59_955, 60_001, 15), 1, 0),
    )


def test_untimely_events_are_deduplicated_and_quarantined_unchanged(
    spark, out, feed_windows
):
    timely = [
        make_event(1, at(0), received_at=at(60)),
        make_event(2, at(0), received_at=at(-60)),
    ]
    untimely = [
        (3, 9, 1, "view", at(0), at(60, microseconds=1), 5, '{"late":true}'),
        (4, 9, 1, "view", at(0), at(-60, microseconds=-1), 5, '{"ahead":true}'),
        (5, None, None, None, None, at(0), None, None),
    ]
    assert_rows_equal(
        feed_windows(timely + untimely * 2, untimely),
        make_window_rows([-45, -30, -15, 0], 2, 0),
    )
    assert_rows_equal(sliding_windows.read_untimely_events(spark, out), untimely)


def test_windows_recover_after_crash(spark, out, feed_windows, crash_at_next_commit):
    feed_windows([make_event(1, at(0))])
    crash_at_next_commit()
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        feed_windows([make_event(2, at(1)), make_event(3, None)])
    assert_rows_equal(
        feed_windows([make_event(4, at(2))]), make_window_rows([-45, -30, -15, 0], 3, 0)
    )
    assert_rows_equal(
        sliding_windows.read_untimely_events(spark, out).select("event_id"), [(3,)]
    )


def test_null_event_id_fails_entire_batch(spark, out, feed_windows):
    with pytest.raises(StreamingQueryException, match="event_id is null"):
        feed_windows([make_event(1, at(0)), make_event(None, at(1))])
    assert_rows_equal(sliding_windows.read_windows(spark, out), [])


@pytest.mark.usefixtures("either_lookup")
def test_windows_match_reference_sql_for_out_of_order_batches(messy_dir, feed_windows):
    expected = run_sql(
        messy_dir, load_reference_sql(sliding_windows.stream_sliding_windows)
    )
    assert_rows_equal(
        feed_windows(*make_shuffled_batches(messy_dir, 4)), collect_tuples(expected)
    )


def test_late_events_extend_and_merge_stored_sessions(feed_sessions):
    after_gap_ts = at(230, microseconds=1)
    last_session = (1, after_gap_ts, after_gap_ts, 1, 0)
    assert_rows_equal(
        feed_sessions(
            [
                make_event(1, at(140), amount_cents=5),
                make_event(2, at(200)),
                make_event(3, after_gap_ts),
            ]
        ),
        [(1, at(140), at(140), 1, 5), (1, at(200), at(200), 1, 0), last_session],
    )
    merging_event = make_event(4, at(170), amount_cents=2)
    assert_rows_equal(
        feed_sessions([merging_event]), [(1, at(140), at(200), 3, 7), last_session]
    )
    assert_rows_equal(
        feed_sessions([make_event(5, at(110)), merging_event]),
        [(1, at(110), at(200), 4, 7), last_session],
    )

    invalid_events = [make_event(7, None), make_event(8, at(215), user_id=None)]
    assert_rows_equal(
        feed_sessions([make_event(6, at(110)), *invalid_events]),
        [(1, at(110), at(200), 5, 7), last_session],
    )


@pytest.mark.parametrize("minutes", [(-10, 20), (20, -10)])
def test_sessions_merge_across_date_partition_boundary(out, feed_sessions, minutes):
    batches = [
        [make_event(event_id, at(minute, days=4))]
        for event_id, minute in enumerate(minutes)
    ]
    assert_rows_equal(
        feed_sessions(*batches), [(1, at(-10, days=4), at(20, days=4), 2, 0)]
    )
    assert list(Path(out).glob("sessions/*/part=2827_2828"))


def test_late_event_merges_into_middle_of_multi_week_session(feed_sessions):
    session_events = [make_event(i, at(30 * i), received_at=at(0)) for i in range(1441)]
    sessions_df = feed_sessions(
        session_events[:600], session_events[600:], [make_event(9999, at(700, days=15))]
    )
    assert_rows_equal(sessions_df, [(1, at(0), at(days=30), 1442, 0)])


def test_outlier_timestamps_form_separate_sessions_in_one_partition(out, feed_sessions):
    starts = [datetime(year, 6, 1) for year in range(1, 9999, 10)]
    ends = [start.replace(minute=30) for start in starts]
    batches = [
        [
            make_event(2 * n + batch_id, ts, received_at=at(batch_id))
            for n, ts in enumerate(timestamps)
        ]
        for batch_id, timestamps in enumerate([starts, ends])
    ]
    expected = [(1, start, end, 2, 0) for start, end in zip(starts, ends, strict=True)]
    assert_rows_equal(feed_sessions(*batches), expected)
    assert {folder.name for folder in Path(out).glob("sessions/*/part=*")} == {
        "part=stray"
    }


def test_sessions_recover_after_crash(feed_sessions, crash_at_next_commit):
    feed_sessions([make_event(1, at(0)), make_event(2, at(60))])
    crash_at_next_commit()
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        feed_sessions([make_event(3, at(30))])
    assert_rows_equal(
        feed_sessions([make_event(4, at(70))]), [(1, at(0), at(70), 4, 0)]
    )


def test_running_query_processes_new_files(spark, tmp_path, out):
    path = add_file(tmp_path, ACTIVITY_LOG, [make_event(1, at(0))])
    query = live_sessions.start_sessions(spark, path, out, every="100 milliseconds")
    try:
        query.processAllAvailable()
        add_file(tmp_path, ACTIVITY_LOG, [make_event(2, at(5))])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        live_sessions.read_sessions(spark, out), [(1, at(0), at(5), 2, 0)]
    )
