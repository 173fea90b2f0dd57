"""Order-level reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, isnan, lit

from tallywake.operators.ranking import top_per_group
from tallywake.operators.running import with_running_aggregates
from tallywake.sources.tables import LINEITEM, ORDERS


def orders_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with at least one returned line item (return flag exactly ``R``)."""
    returned_items = LINEITEM.read(spark, data_dir).filter(col("l_returnflag") == "R")
    return (
        ORDERS.read(spark, data_dir)
        .join(_distinct_order_keys(returned_items), "o_orderkey", "left_semi")
        .select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
    )


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with no line items, a sign of an incomplete load."""
    return (
        ORDERS.read(spark, data_dir)
        .join(
            _distinct_order_keys(LINEITEM.read(spark, data_dir)),
            "o_orderkey",
            "left_anti",
        )
        .select(
            "o_orderkey", "o_custkey", "o_orderstatus", "o_orderdate", "o_totalprice"
        )
    )


def top_orders_per_customer(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return each customer's top orders by total price, breaking ties by order key.

    Orders with a null customer key or a null or NaN price cannot be ranked and are excluded.
    """
    has_price = col("o_totalprice").isNotNull() & ~isnan("o_totalprice")
    valid_orders = ORDERS.read(spark, data_dir).filter(
        col("o_custkey").isNotNull() & has_price
    )
    order_by = [desc("o_totalprice"), asc("o_orderkey")]
    return top_per_group(
        valid_orders, ["o_custkey"], order_by, count, rank="price_rank"
    ).select("o_custkey", "price_rank", "o_orderkey", "o_totalprice")


def customer_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's sequence number and inclusive running total per customer.

    Orders are sorted by date (nulls last), then by order key. Orders without a customer are
    excluded. The total is null until the first non-null price, and NaN from the first NaN price on.
    """
    orders = ORDERS.read(spark, data_dir)
    customer_orders = orders.filter(col("o_custkey").isNotNull()).select(
        "o_orderkey",
        "o_custkey",
        "o_orderdate",
        col("o_orderdate").isNull().alias("is_undated"),
        lit(1).alias("order_number"),
        col("o_totalprice").alias("running_total"),
    )
    return with_running_aggregates(
        customer_orders,
        key=["o_custkey"],
        order=["is_undated", "o_orderdate", "o_orderkey"],
        aggregates={"order_number": F.sum, "running_total": F.sum},
        n_rows=orders.count(),
    ).drop("is_undated")


def _distinct_order_keys(line_items: DataFrame) -> DataFrame:
    """Return distinct order keys, so an order with many line items cannot skew a join."""
    return line_items.select(col("l_orderkey").alias("o_orderkey")).distinct()
