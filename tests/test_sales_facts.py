import math
from datetime import date, datetime
from itertools import count

import pytest

from tallywake.ingest.sales_facts import load_sales, read_sales, read_sales_quarantine
from tallywake.sources.tables import CUSTOMER, LINEITEM, ORDERS, PART, SUPPLIER
from tests.support import add_file, assert_rows_equal

JANUARY = date(1995, 1, 1)
FEBRUARY = date(1995, 2, 1)


def line(order, quantity=1.0, part=1, supplier=1, discount=0.5):
    return order, part, supplier, 1, quantity, -10.0, discount, None, "N", None, None


@pytest.fixture
def load(spark, tmp_path):
    """Return a function that loads line items and reads back the sales and quarantine tables.

    Order 1 is in January, 2 is in February, 3 has a null date, and 4 has an unknown customer.
    """
    data_dirs = (tmp_path / str(n) for n in count())
    store_dir = tmp_path / "store"
    orders = [
        (1, 1, datetime(1995, 1, 31, 23, 59)),
        (2, 1, datetime(1995, 2, 1)),
        (3, 9, None),
    ]
    orders += [(4, 9, datetime(1995, 1, 5))]

    def load_and_read(line_items, months=None):
        data_dir = next(data_dirs)
        add_file(data_dir, LINEITEM, line_items)
        add_file(
            data_dir,
            ORDERS,
            [(key, cust_key, None, None, day, None) for key, cust_key, day in orders],
        )
        add_file(data_dir, CUSTOMER, [{"c_custkey": 1, "c_mktsegment": "auto"}])
        add_file(data_dir, PART, [{"p_partkey": 1}])
        add_file(data_dir, SUPPLIER, [{"s_suppkey": 1, "s_name": "S"}])
        load_sales(spark, data_dir, store_dir, months)
        return read_sales(spark, store_dir), read_sales_quarantine(spark, store_dir)

    return load_and_read


def test_each_line_item_is_loaded_or_quarantined_with_first_validation_error(load):
    invalid_lines = {
        line(9, None, part=9): ("no_order", None),
        line(3, None, part=9): ("no_date", None),
        line(4, None, part=9): ("no_customer", JANUARY),
        line(1, None, part=None, supplier=9): ("no_part", JANUARY),
        line(2, None, supplier=9): ("no_supplier", FEBRUARY),
        line(1, None): ("bad_amount", JANUARY),
        line(1, math.nan): ("bad_amount", JANUARY),
        line(2, discount=-math.inf): ("bad_amount", FEBRUARY),
    }
    sales_df, quarantine_df = load([*invalid_lines, line(1), line(1)])
    assert_rows_equal(
        sales_df, [(*line(1), "loaded", JANUARY, 1, "auto", None, "S", -5.0)] * 2
    )
    assert_rows_equal(
        quarantine_df,
        [row + status_and_month for row, status_and_month in invalid_lines.items()],
    )


def test_reload_overwrites_only_requested_month_even_when_empty(load):
    load([line(1), line(4), line(2), line(2, None), line(9)])
    sales_df, quarantine_df = load([line(2, 5.0), line(9)], [date(1995, 1, 17)])
    assert_rows_equal(sales_df["l_orderkey", "l_quantity"], [(2, 1.0)])
    assert_rows_equal(
        quarantine_df["l_orderkey", "status"], [(2, "bad_amount"), (9, "no_order")]
    )


def test_rerun_after_crash_does_not_lose_or_duplicate_rows(load, crash_at_next_commit):
    load([line(1), line(2)])
    corrected_lines = [line(1, 7.0), line(2), line(4)]
    crash_at_next_commit()
    with pytest.raises(OSError, match="simulated crash"):
        load(corrected_lines, [JANUARY])
    sales_df, quarantine_df = load(corrected_lines, [JANUARY])
    assert_rows_equal(sales_df["l_orderkey", "l_quantity"], [(1, 7.0), (2, 1.0)])
    assert_rows_equal(quarantine_df.select("l_orderkey"), [(4,)])
