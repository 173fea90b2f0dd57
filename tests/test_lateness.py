"""Test the lateness report's counts and approximate percentiles against exact counts and ranks."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction

from tallywake.functions.clock import to_micros
from tallywake.plans.activity.delivery import activity_lateness
from tallywake.sources.tables import ACTIVITY_LOG
from tests.messy_tables import write_messy_tables
from tests.support import (
    add_file,
    assert_rows_equal,
    at,
    make_event,
    run_sql,
    collect_tuples,
)

HOUR_MICROS = to_micros(timedelta(hours=1))
RANK_ERROR = Fraction(1, 1000)


def get_allowed_quantile_values(delays, quantile):
    min_rank = max(math.floor((quantile - RANK_ERROR) * len(delays)), 1)
    max_rank = math.ceil((quantile + RANK_ERROR) * len(delays))
    return delays[min_rank - 1 : max_rank] or [None]


def assert_within_bounds(spark, data_dir):
    delays_by_app = defaultdict(list)
    events_sql = "SELECT DISTINCT event_id, app_id, ts, received_at FROM activity_log"
    for _, app_id, ts, received_at in collect_tuples(run_sql(data_dir, events_sql)):
        delays_by_app[app_id].append(ts and to_micros(received_at - ts))

    report = activity_lateness(spark, str(data_dir)).collect()
    assert sorted((row.app_id for row in report), key=str) == sorted(
        delays_by_app, key=str
    )
    for row in report:
        delays = sorted(
            delay for delay in delays_by_app[row.app_id] if delay is not None
        )
        assert row.n_events == len(delays_by_app[row.app_id])
        assert row.n_no_time == row.n_events - len(delays)
        assert row.n_ahead == sum(delay < 0 for delay in delays)
        assert row.n_late == sum(delay > HOUR_MICROS for delay in delays)
        assert row.p50_delay_us in get_allowed_quantile_values(delays, Fraction(1, 2))
        assert row.p99_delay_us in get_allowed_quantile_values(
            delays, Fraction(99, 100)
        )


def test_within_error_bounds_on_sample_tables(spark, data_root):
    assert_within_bounds(spark, data_root / "sf0.01")


def test_within_error_bounds_on_messy_tables(spark, tmp_path):
    assert_within_bounds(spark, write_messy_tables(tmp_path, seed=3))


def test_within_error_bounds_when_input_exceeds_sketch_capacity(spark, tmp_path):
    rng = random.Random(4)
    for ids in (range(150_000), range(150_000, 300_000)):
        rows = [
            make_event(n, at(0), received_at=at(rng.lognormvariate(0, 3) - 1))
            for n in ids
        ]
        add_file(tmp_path, ACTIVITY_LOG, rows)
    assert_within_bounds(spark, tmp_path)


def test_one_hour_delay_is_not_late_and_null_event_time_gives_null_percentiles(
    spark, tmp_path
):
    rows = [
        make_event(1, at(100), app_id=1, received_at=at(160)),
        make_event(2, at(100), app_id=2, received_at=at(160, microseconds=1)),
        make_event(3, at(100), app_id=3, received_at=at(100, microseconds=-1)),
        make_event(4, None, app_id=None),
    ]
    add_file(tmp_path, ACTIVITY_LOG, rows * 2)
    assert_rows_equal(
        activity_lateness(spark, str(tmp_path)),
        [
            (1, 1, 0, 0, 0, HOUR_MICROS, HOUR_MICROS),
            (2, 1, 0, 0, 1, HOUR_MICROS + 1, HOUR_MICROS + 1),
            (3, 1, 0, 1, 0, -1, -1),
            (None, 1, 1, 0, 0, None, None),
        ],
    )
