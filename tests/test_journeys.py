"""Test edge cases in page flows, attribution and funnels. All URLs are synthetic."""

import json
import random
from collections import defaultdict
from datetime import timedelta
from itertools import product

import pytest

from tallywake.plans.activity import journeys
from tests.support import assert_rows_equal, at, make_event


def view(event_id, ts, user_id=1, **page):
    return make_event(
        event_id,
        ts,
        user_id=user_id,
        event_type="view",
        props=json.dumps({"page": page}),
    )


def make_purchase(event_id, ts, amount_cents, user_id=1, **kwargs):
    return make_event(
        event_id,
        ts,
        user_id=user_id,
        event_type=" Purchase",
        amount_cents=amount_cents,
        **kwargs
    )


def test_first_view_after_session_timeout_is_landing_page(on_activity):
    rows = [
        view(2, at(130), path="/b"),
        view(1, at(130), path="/a"),
        view(3, at(140), path=7),
        view(4, at(160), path="/a"),
        view(5, at(190, microseconds=1), path="/a"),
        view(6, at(131), path="/a", user_id=2),
        view(7, at(131), path="/anonymous", user_id=None),
    ]
    assert_rows_equal(
        on_activity(journeys.activity_page_flows, rows * 2),
        [
            (True, None, "/a", 3, 2),
            (False, "/a", "/b", 1, 1),
            (False, "/b", None, 1, 1),
            (False, None, "/a", 1, 1),
        ],
    )


@pytest.mark.parametrize("minutes", [1, 20])
def test_view_without_path_creates_no_false_landing_or_transition(on_activity, minutes):
    rows = [
        view(1, at(0), path="/a"),
        view(2, at(minutes)),
        view(3, at(2 * minutes), path="/b"),
    ]
    assert_rows_equal(
        on_activity(journeys.activity_page_flows, rows),
        [
            (True, None, "/a", 1, 1),
            (False, "/a", None, 1, 1),
            (False, None, "/b", 1, 1),
        ],
    )


def test_purchases_are_attributed_to_last_referrer_or_left_unattributed(on_activity):
    rows = [
        make_purchase(1, at(-1), 1),
        view(3, at(0), ref="https://second.example"),
        view(2, at(0), ref="https://first.example"),
        view(4, at(5), ref=""),
        make_purchase(5, at(days=7), 10),
        make_purchase(6, at(days=7, microseconds=1), 100),
        make_purchase(7, None, 1000),
        make_purchase(8, at(1), None, user_id=None),
        make_purchase(
            9, at(1), 5, user_id=2, props=r'{"page":{"r\u0065f":"https://own.example"}}'
        ),
    ]
    assert_rows_equal(
        on_activity(journeys.purchase_attribution, rows * 2).drop(
            "n_refunds", "refund_cents"
        ),
        [(None, 4, 1, 1101), ("second.example", 1, 1, 10), ("own.example", 1, 1, 5)],
    )


def test_attribution_groups_by_referrer_host_and_counts_refunds_separately(on_activity):
    rows = [
        view(1, at(0), ref="https://a.example/x?q=1 2"),
        view(2, at(1), ref="the newsletter"),
        make_purchase(3, at(2), 10),
        view(4, at(0), user_id=2, ref="http://me@A.Example:8080/y"),
        make_purchase(5, at(1), 0, user_id=2),
        view(6, at(0), user_id=3, ref="https://a.example"),
        make_purchase(7, at(1), -4, user_id=3),
    ]
    assert_rows_equal(
        on_activity(journeys.purchase_attribution, rows),
        [("a.example", 2, 2, 10, 1, -4)],
    )


def test_funnel_matches_brute_force(on_activity):
    rng = random.Random(6)
    conversion_window = timedelta(minutes=40)
    steps = ["signup", "view", "click", "purchase"]
    rows = [
        make_event(
            n,
            at(10 * rng.randrange(18)),
            user_id=rng.randrange(80),
            app_id=rng.randrange(2),
        )
        | {"event_type": rng.choice([*steps, "error", None])}
        for n in range(3000)
    ]
    event_times = defaultdict(list)
    for row in rows:
        event_times[row["app_id"], row["user_id"], row["event_type"]].append(row["ts"])

    def reaches_step(app, user, step):
        sequences = product(
            *(event_times[app, user, event_type] for event_type in steps[:step])
        )
        return any(
            list(seq) == sorted(seq) and seq[-1] - seq[0] <= conversion_window
            for seq in sequences
        )

    expected = []
    for app in range(2):
        counts = [
            sum(reaches_step(app, user, step) for user in range(80))
            for step in range(1, 5)
        ]
        assert counts[0] > counts[1] > counts[2] > counts[3] > 0
        expected += [
            (app, n + 1, steps[n], counts[n], counts[n] / counts[0]) for n in range(4)
        ]
    assert_rows_equal(
        on_activity(
            journeys.activity_funnel, rows, steps=steps, period=conversion_window
        ),
        expected,
    )


def test_funnel_includes_steps_with_zero_users(on_activity):
    assert_rows_equal(
        on_activity(
            journeys.activity_funnel, [view(1, at(0)), make_purchase(2, at(1), 5)]
        ),
        [(1, 1, "view", 1, 1.0), (1, 2, "click", 0, 0.0), (1, 3, "purchase", 0, 0.0)],
    )


@pytest.mark.parametrize("steps", [[], ["view", "View"]])
def test_funnel_rejects_empty_or_duplicate_steps(on_activity, steps):
    with pytest.raises(ValueError, match="different event types"):
        on_activity(journeys.activity_funnel, [], steps=steps)
