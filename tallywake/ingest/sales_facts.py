"""Load order lines, joined to order, customer, part and supplier, into a monthly fact table.

Each month has two partitions, e.g. ``loaded_1995-01`` and ``quarantine_1995-01``. Both are written
in one pass and replaced in one commit, so every line is always in exactly one of them.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc, when

from tallywake.sources.files import new_work_folder
from tallywake.sources.store import Store, Table
from tallywake.sources.tables import CUSTOMER, LINEITEM, ORDERS, PART, SUPPLIER

_LOADED = "loaded"
_QUARANTINE = "quarantine"
_UNDATED = "undated"
_DETAIL_COLUMNS = ("o_custkey", "c_mktsegment", "p_brand", "s_name", "net_revenue")

SALES = Table(
    "sales",
    f"{LINEITEM.schema}, status string, order_month date, o_custkey bigint, c_mktsegment string,"
    " p_brand string, s_name string, net_revenue double",
    key=(),
    partition=f"if(status = '{_LOADED}', status, '{_QUARANTINE}') || '_'"
    f" || nvl(left(string(order_month), 7), '{_UNDATED}')",
)
TABLES = (SALES,)


def load_sales(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    months: Collection[date] | None = None,
) -> None:
    """Overwrite the loaded and quarantine partitions of ``months`` (default all) from ``data_dir``.

    A month with no remaining lines ends up empty, and other months are unchanged. Lines without an
    order or order date have no month, so every load overwrites the undated quarantine partition.
    """
    store = Store(spark, store_dir)
    lines = LINEITEM.read(spark, data_dir)
    month = trunc(col("o_orderdate").cast("date"), "month").alias("order_month")
    orders = ORDERS.read(spark, data_dir).select("o_orderkey", "o_custkey", month)
    lines = lines.join(orders, col("l_orderkey") == col("o_orderkey"), "left")
    target_partitions = store.partitions(SALES)
    if months is not None:
        month_starts = [day.replace(day=1) for day in months]
        lines = lines.filter(
            col("order_month").isNull() | col("order_month").isin(month_starts)
        )
        suffixes = (_UNDATED, *(day.isoformat()[:7] for day in month_starts))
        target_partitions = {
            label for label in target_partitions if label.endswith(suffixes)
        }
    store.replace(SALES, target_partitions, _enrich_and_validate_lines(lines, data_dir))
    store.commit()


def read_sales(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the loaded lines with their customer, segment, brand, supplier and net revenue."""
    return _read_sales_partitions(spark, store_dir, _LOADED)


def read_sales_quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the quarantined lines as received, each with its first validation failure."""
    return _read_sales_partitions(spark, store_dir, _QUARANTINE).drop(*_DETAIL_COLUMNS)


def sales_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all order lines into a new sales table and return each line with its load status."""
    store_dir = new_work_folder(spark, "sales")
    load_sales(spark, data_dir, store_dir)
    quarantine = read_sales_quarantine(spark, store_dir)
    line_columns = (
        "l_orderkey",
        "l_linenumber",
        "l_partkey",
        "l_suppkey",
        "l_quantity",
    )
    lines = read_sales(spark, store_dir).unionByName(
        quarantine, allowMissingColumns=True
    )
    return lines.select(*line_columns, "status", "order_month", *_DETAIL_COLUMNS)


def _enrich_and_validate_lines(lines: DataFrame, data_dir: str) -> DataFrame:
    """Join the dimension tables and add each line's validation status and net revenue.

    The right side of every join is a plain table, so Spark can split skewed or null join keys.
    """
    for source, foreign_key, primary_key in (
        (CUSTOMER, "o_custkey", "c_custkey"),
        (PART, "l_partkey", "p_partkey"),
        (SUPPLIER, "l_suppkey", "s_suppkey"),
    ):
        dimension = source.read(lines.sparkSession, data_dir)
        lines = lines.join(dimension, col(foreign_key) == col(primary_key), "left")

    has_valid_amounts = (
        _is_finite("l_quantity")
        & _is_finite("l_extendedprice")
        & _is_finite("l_discount")
    )
    status = (
        when(col("o_orderkey").isNull(), "no_order")
        .when(col("order_month").isNull(), "no_date")
        .when(col("c_custkey").isNull(), "no_customer")
        .when(col("p_partkey").isNull(), "no_part")
        .when(col("s_suppkey").isNull(), "no_supplier")
        .when(has_valid_amounts, _LOADED)
        .otherwise("bad_amount")
    )
    revenue = col("l_extendedprice") * (1 - col("l_discount"))
    return lines.withColumns({"status": status, "net_revenue": revenue}).withColumns(
        {name: when(col("status") == _LOADED, col(name)) for name in _DETAIL_COLUMNS}
    )


def _is_finite(column: str) -> Column:
    """Check that the value is finite. This also excludes NaN, which Spark orders above infinity."""
    return F.abs(column) < float("inf")


def _read_sales_partitions(spark: SparkSession, store_dir: str, kind: str) -> DataFrame:
    store = Store(spark, store_dir)
    return store.read(
        SALES, {label for label in store.partitions(SALES) if label.startswith(kind)}
    )
