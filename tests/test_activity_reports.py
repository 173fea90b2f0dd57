"""Test the activity reports against hand-computed results. The malformed JSON is synthetic."""

import json
from datetime import datetime

import pytest

from tallywake.plans.activity import (
    delivery,
    errors,
    properties,
    sessions,
    traffic,
    users,
)
from tallywake.sources.tables import APPS, PROFILE_CHANGES
from tests.support import add_file, assert_rows_equal, at, make_event


@pytest.fixture(autouse=True)
def apps_and_profiles(tmp_path):
    def make_change(change_id, minute, segment, is_deleted=False):
        return change_id, 1, at(minute), at(-change_id), is_deleted, None, segment, None

    changes = [
        make_change(1, 10, "lost"),
        make_change(2, 10, "free"),
        make_change(3, 150, "free", True),
    ]
    add_file(tmp_path, PROFILE_CHANGES, [*changes, make_change(0, 200, "plus")] * 2)
    add_file(tmp_path, APPS, [(1, "shop", "web")])


def test_event_type_normalization_only_lowercases_and_trims_spaces(on_activity):
    event_types = [" ÉVALUÉ ", "évalué", "view\t", "  ", None]
    rows = [
        make_event(n, at(150), event_type=event_type)
        for n, event_type in enumerate(event_types)
    ]
    counts = {"évalué": 2, "view\t": 1, "unknown": 2}
    assert_rows_equal(
        on_activity(traffic.activity_hourly_windows, rows * 2),
        [
            (at(120), at(180), event_type, count, 1, 0)
            for event_type, count in counts.items()
        ],
    )


def test_events_join_to_segment_as_of_event_time(on_activity):
    rows = [
        make_event(n, at(minute)) for n, minute in enumerate([9, 10, 149, 150, 200])
    ]
    day = at(0).date()
    assert_rows_equal(
        on_activity(
            traffic.activity_by_segment,
            [*rows, make_event(9, at(10), user_id=None, app_id=5)],
        ),
        [
            (day, "web", None, 2, 1, 0),
            (day, "web", "free", 2, 1, 0),
            (day, "web", "plus", 1, 1, 0),
            (day, None, None, 1, 0, 0),
        ],
    )


def test_delete_leaves_gap_in_profile_history(on_activity):
    history_df = on_activity(users.profile_history, []).select(
        "valid_from", "valid_to", "segment"
    )
    assert_rows_equal(history_df, [(at(10), at(150), "free"), (at(200), None, "plus")])


def test_inactivity_equal_to_session_gap_continues_session(on_activity):
    event_times = {
        5: at(-10),
        -(2**63): at(-10),
        9: at(20),
        2: at(20),
        1: at(50, microseconds=1),
    }
    rows = [
        make_event(event_id, ts, amount_cents=3) for event_id, ts in event_times.items()
    ]
    assert_rows_equal(
        on_activity(sessions.activity_sessions, rows * 2),
        [
            (1, at(-10), at(20), -(2**63), 9, 4, 12),
            (1, event_times[1], event_times[1], 1, 1, 1, 3),
        ],
    )


def test_invalid_cart_items_are_skipped_and_overflow_nulls_only_affected_product_total(
    on_activity,
):
    def make_purchase(event_id, *items):
        cart = [
            dict(zip(("sku", "qty", "price_cents"), item, strict=False))
            for item in items
        ]
        return make_event(
            event_id,
            None,
            event_type="PURCHASE ",
            props=json.dumps({"cart": [*cart, 7]}),
        )

    rows = [
        make_purchase(
            1, ("a", 2, 10), ("a", -1, 10), ("a", "2", 10), ("a", 2.0, 10), ("a", 1)
        ),
        make_purchase(2, ("a", 1, 5), (7, 1, 1), ("7", 1, 1), ("huge", 2**62, 2**62)),
    ]
    assert_rows_equal(
        on_activity(properties.activity_cart_totals, rows * 2),
        [("a", 3, 2, 2, 15), ("7", 1, 1, 1, 1), ("huge", 1, 1, 2**62, None)],
    )


def test_client_clock_reset_does_not_change_user_cohort(on_activity):
    rows = [
        make_event(1, at(0)),
        make_event(2, at(0), user_id=2),
        make_event(3, datetime(1970, 1, 1), received_at=at(days=2)),
        make_event(4, at(days=1), user_id=None),
    ]
    day = at(0).date()
    assert_rows_equal(
        on_activity(users.activity_retention, rows),
        [(day, 0, 2, 1.0), (day, 2, 1, 0.5)],
    )


def test_late_arriving_event_does_not_count_as_return_visit(on_activity):
    rows = [make_event(1, at(0)), make_event(2, at(1), received_at=at(days=3))]
    assert_rows_equal(
        on_activity(users.activity_retention, rows), [(at(0).date(), 0, 1, 1.0)]
    )


def test_cohort_falls_back_to_received_at_for_implausible_event_times(on_activity):
    event_times = [
        datetime(1970, 1, 1),
        None,
        at(days=2),
        at(days=-30, microseconds=-1),
        at(days=-30),
    ]
    rows = [
        make_event(n, ts, user_id=n, received_at=at(0))
        for n, ts in enumerate(event_times)
    ]
    cohorts = [(at(0).date(), 0, 4, 1.0), (at(days=-30).date(), 0, 1, 1.0)]
    assert_rows_equal(on_activity(users.activity_retention, rows), cohorts)


def test_error_spike_requires_higher_error_rate_not_just_more_traffic(on_activity):
    counts_by_hour = {-30: (8, 8), 0: (8, 2), 1: (80, 20), 24: (8, 5)}
    events = [
        (at(hours=hour), "error" if n < n_errors else None)
        for hour, (n_events, n_errors) in counts_by_hour.items()
        for n in range(n_events)
    ]
    rows = [
        make_event(n, ts, event_type=event_type)
        for n, (ts, event_type) in enumerate(events)
    ]
    assert_rows_equal(
        on_activity(errors.activity_error_spikes, rows),
        [
            (1, at(hours=-30), 8, 8, None, False),
            (1, at(hours=0), 8, 2, None, False),
            (1, at(hours=1), 80, 20, 20.0, False),
            (1, at(hours=24), 8, 5, 2.0, True),
        ],
    )


def test_feed_quality_counts_issues_once_per_event_and_duplicates_separately(
    on_activity,
):
    invalid_event = make_event(1, None, user_id=None, app_id=5, props="{")
    rows = [
        *[invalid_event] * 3,
        make_event(2, at(0)),
        make_event(3, at(0), props='{"load_ms":"slow"}'),
    ]
    expected = [(at(0).date(), 3, 2, 1, 1, 1, 1)]
    assert_rows_equal(on_activity(delivery.activity_feed_quality, rows), expected)
