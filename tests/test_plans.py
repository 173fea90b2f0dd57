"""Test the physical plan properties that determine whether the reports scale."""

import re

import pytest

from tallywake.catalog import JOBS
from tests.support import get_physical_plan

REPORTS = [
    name for name, job in JOBS.items() if job.__module__.startswith("tallywake.plans")
]
UNSCALABLE_OPERATOR_PATTERN = (
    "CartesianProduct|NestedLoop|SinglePartition|Broadcast|Python|Pandas|InArrow"
)


@pytest.fixture
def plan_of(spark, data_root):
    """Build physical plans with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return lambda name: get_physical_plan(
        JOBS[name](session, str(data_root / "sf0.001"))
    )


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", scan))
        for scan in re.findall(r"ReadSchema: (\S+)", plan)
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_unscalable_operators(plan_of, name):
    assert re.findall(UNSCALABLE_OPERATOR_PATTERN, plan_of(name)) == []


def test_pricing_summary_pushes_down_filter_and_shuffles_once(plan_of):
    plan = plan_of("pricing_summary")
    assert "LessThanOrEqual(l_shipdate,1998-09-02T00:00)" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("activity_hourly_windows", "event_id user_id event_type ts amount_cents"),
        ("activity_sliding_users", "event_id user_id app_id ts"),
        ("activity_sessions", "event_id user_id ts amount_cents"),
        ("activity_lateness", "event_id app_id ts received_at"),
        ("activity_props_extract", "event_id props"),
        ("activity_retention", "user_id ts received_at"),
        (
            "order_value_cube",
            "o_custkey o_orderstatus o_totalprice o_orderdate o_orderpriority",
        ),
    ],
)
def test_table_is_scanned_once_with_column_pruning(plan_of, name, columns):
    assert get_scanned_columns(plan_of(name)) == [set(columns.split())]


def test_hourly_windows_shuffle_rows_once_then_only_aggregates(plan_of):
    assert plan_of("activity_hourly_windows").count("Exchange") == 2


def test_cube_does_not_shuffle_exploded_rows(plan_of):
    after_explode, _ = plan_of("order_value_cube").split("Generate explode")
    (shuffle_key,) = re.findall(r"Exchange hashpartitioning\((.*?)\)", after_explode)
    assert "_word" not in shuffle_key


def test_top_orders_apply_window_group_limit_before_shuffle(plan_of):
    _, before_shuffle = plan_of("top_orders_per_customer").split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_funnel_steps_share_one_shuffle_and_one_sort(plan_of):
    plan = plan_of("activity_funnel")
    assert plan.count("Window ") == 2 and plan.count("Sort ") == 1
    assert (
        len(re.findall(r"hashpartitioning\(user_id#\w+, app_id#\w+, \d+\)", plan)) == 1
    )


@pytest.mark.parametrize("name", ["activity_cart_totals", "activity_props_extract"])
def test_raw_json_is_never_shuffled(plan_of, name):
    after_first_shuffle, _ = plan_of(name).rsplit("Exchange", 1)
    assert "props#" not in after_first_shuffle and "Sort " not in plan_of(name)
