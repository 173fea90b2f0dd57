"""Tests for the sales reports' business rules, using hand-calculated expected results."""

import math
from datetime import datetime

import pytest

from tallywake.plans.sales import orders, revenue
from tallywake.sources.tables import CUSTOMER, LINEITEM, NATION, ORDERS, REGION
from tests.support import add_file, assert_rows_equal

CUTOFF_DATE = datetime(1998, 9, 2)
NEW_YEAR = datetime(1996, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    add_file(tmp_path, REGION, [(0, "EAST")])
    add_file(tmp_path, NATION, [(0, "A", 0), (1, "A", 0), (2, "Adrift", 9)])
    customers = [
        (1, 0, "auto"),
        (2, 0, None),
        (3, 1, "AUTO"),
        (4, 2, "auto"),
        (5, None, "auto"),
    ]
    add_file(
        tmp_path,
        CUSTOMER,
        [(key, "", nation, 0.0, segment) for key, nation, segment in customers],
    )

    def run_job(job, order_rows=(), line_rows=()):
        add_file(tmp_path, ORDERS, order_rows)
        add_file(tmp_path, LINEITEM, line_rows)
        return job(spark, str(tmp_path))

    return run_job


def order(order_key, customer_key=1, price=None, day=None):
    return {
        "o_orderkey": order_key,
        "o_custkey": customer_key,
        "o_totalprice": price,
        "o_orderdate": day,
    }


def line(
    order_key=1,
    price=None,
    discount=None,
    quantity=None,
    flag=None,
    status=None,
    shipped=CUTOFF_DATE,
):
    return order_key, 1, 1, 1, quantity, price, discount, 0.0, flag, status, shipped


def test_pricing_summary_cutoff_is_inclusive(run):
    lines = [line(1, 100.0, 0.25, 2.0)] * 2
    lines += [
        line(1, 7.0, 0.0, 7.0, shipped=day)
        for day in (CUTOFF_DATE.replace(microsecond=1), None)
    ]
    assert_rows_equal(
        run(revenue.pricing_summary, [], lines), [(None, None, 4.0, 150.0, 0.25, 2)]
    )


def test_pricing_summary_skips_nulls_propagates_nan_and_groups_by_exact_strings(run):
    lines = [
        line(1, 10.0, None, 1.0, "R", "F"),
        line(1, 8.0, 0.5, None, "R", "F"),
        line(flag="r", status="F"),
        line(1, math.nan, 0.0, 1.0, "R", "F "),
        line(1, 5.0, 0.5, math.nan, "R", "F "),
    ]
    assert_rows_equal(
        run(revenue.pricing_summary, [], lines),
        [
            ("R", "F", 1.0, 4.0, 0.5, 2),
            ("r", "F", None, None, None, 1),
            ("R", "F ", math.nan, math.nan, 0.25, 2),
        ],
    )


def test_revenue_groups_by_nation_key_and_order_year_and_drops_unmatched_rows(run):
    prior_year_end = datetime(1995, 12, 31, 23, 59, 59, 999_999)
    order_specs = [
        (1, NEW_YEAR),
        (2, NEW_YEAR),
        (1, prior_year_end),
        (1, None),
        (3, NEW_YEAR),
    ]
    order_specs += [(customer, NEW_YEAR) for customer in (4, 5, 99, None)]
    order_rows = [
        order(key, customer, day=day) for key, (customer, day) in enumerate(order_specs)
    ]
    lines = [line(0, 10.0, 0.5, shipped=None)] * 2 + [
        line(1, 3.0, None),
        line(2, None, 0.0),
    ]
    lines += [line(3, math.nan, 0.0), *(line(key, 1.0, 0.0) for key in range(3, 10))]
    assert_rows_equal(
        run(
            revenue.revenue_by_nation_year,
            [*order_rows, order(50, day=CUTOFF_DATE)],
            lines,
        ),
        [
            (0, "A", "EAST", 1996, 3, 2, 10.0),
            (0, "A", "EAST", 1995, 1, 1, None),
            (0, "A", "EAST", None, 2, 1, math.nan),
            (1, "A", "EAST", 1996, 1, 1, 1.0),
        ],
    )


def test_rollup_distinguishes_null_groups_from_subtotals(run):
    order_rows = [
        order(1, 1, 1.0),
        order(2, 2, 2.0),
        order(3, 3),
        order(4, 4, math.nan),
    ]
    assert_rows_equal(
        run(
            revenue.order_value_rollup, [*order_rows, order(5, 99, 8.0), order(6, None)]
        ),
        [
            (3, "EAST", "A", "auto", 1, 1.0),
            (3, "EAST", "A", "AUTO", 1, None),
            (3, "EAST", "A", None, 1, 2.0),
            (3, None, "Adrift", "auto", 1, math.nan),
            (3, None, None, None, 2, 8.0),
            (2, "EAST", "A", None, 3, 3.0),
            (2, None, "Adrift", None, 1, math.nan),
            (2, None, None, None, 2, 8.0),
            (1, "EAST", None, None, 3, 3.0),
            (1, None, None, None, 3, math.nan),
            (0, None, None, None, 6, math.nan),
        ],
    )


def test_orders_with_returns_matches_exact_flag_without_duplicates(run):
    lines = [line(1, flag="R")] * 2 + [line(1, flag="N"), line(9, flag="R")]
    lines += [line(2, flag=flag) for flag in ("r", "R ", None)]
    order_rows = [order(1, None), order(2), order(3)]
    assert_rows_equal(
        run(orders.orders_with_returns, order_rows, lines), [(1, None, None, None)]
    )


def test_orders_without_lines_excludes_orders_with_any_line_item(run):
    order_rows = [order(1), order(2, None, 5.0, NEW_YEAR)]
    result_df = run(
        orders.orders_without_lines, order_rows, [{"l_orderkey": 1}] * 2 + [line(9)]
    )
    assert_rows_equal(result_df, [(2, None, None, NEW_YEAR, 5.0)])


def test_top_orders_break_ties_by_key_and_skip_null_and_nan_prices(run):
    prices = [5.0, math.nan, 9.0, 5.0, None, 5.0]
    order_rows = [order(key, 99, price) for key, price in enumerate(prices)]
    order_rows += [
        order(10, 1, -1.0),
        order(11, 1, 0.0),
        order(12, None, 7.0),
        order(13, 2),
    ]
    assert_rows_equal(
        run(orders.top_orders_per_customer, order_rows[::-1]),
        [
            (99, 1, 2, 9.0),
            (99, 2, 0, 5.0),
            (99, 3, 3, 5.0),
            (1, 1, 11, 0.0),
            (1, 2, 10, -1.0),
        ],
    )
