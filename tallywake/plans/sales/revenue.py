"""Revenue and order value aggregates.

Line items have no primary key, so they are not deduplicated. Values are not rounded. Sums ignore
nulls, are null if all inputs are null, and are NaN if any input is NaN. Null grouping keys form
their own group.

Large tables are pre-aggregated by join key before each join, which reduces a skewed order or
customer key to one or a few rows. Join strategies are left to Spark, which broadcasts by size.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_count, col, count, grouping_id, lit, year

from tallywake.functions.clock import time_literal
from tallywake.functions.measures import sum_columns
from tallywake.operators.cube import cube_with_distinct
from tallywake.sources.tables import CUSTOMER, LINEITEM, NATION, ORDERS, REGION

SHIP_DATE_CUTOFF = datetime(1998, 9, 2)


def pricing_summary(
    spark: SparkSession, data_dir: str, shipped_by: datetime = SHIP_DATE_CUTOFF
) -> DataFrame:
    """Aggregate quantity, discounted revenue and mean discount by return flag and line status.

    Only line items with a ship date at or before the ``shipped_by`` timestamp are included.
    """
    return (
        LINEITEM.read(spark, data_dir)
        .filter(col("l_shipdate") <= time_literal(shipped_by))
        .groupBy("l_returnflag", "l_linestatus")
        .agg(
            F.sum("l_quantity").alias("sum_qty"),
            F.sum(_discounted_price()).alias("sum_disc_price"),
            avg("l_discount").alias("avg_disc"),
            count("*").alias("n_lines"),
        )
    )


def revenue_by_nation_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate discounted revenue by customer nation and order year.

    Line items with no matching order, customer, nation or region are excluded. ``n_orders`` counts
    only orders that have line items.
    """
    per_order = (
        LINEITEM.read(spark, data_dir)
        .groupBy(col("l_orderkey").alias("o_orderkey"))
        .agg(count("*").alias("n_lines"), F.sum(_discounted_price()).alias("revenue"))
        .withColumn("n_orders", lit(1))
    )
    totals = sum_columns("n_lines", "n_orders", "revenue")
    per_customer = (
        per_order.join(ORDERS.read(spark, data_dir), "o_orderkey")
        .groupBy(
            col("o_custkey").alias("c_custkey"), year("o_orderdate").alias("order_year")
        )
        .agg(*totals)
    )
    per_nation = (
        per_customer.join(CUSTOMER.read(spark, data_dir), "c_custkey")
        .groupBy(col("c_nationkey").alias("n_nationkey"), "order_year")
        .agg(*totals)
    )
    return per_nation.join(
        _read_nations_with_regions(spark, data_dir, "inner"), "n_nationkey"
    ).select(
        "n_nationkey",
        "n_name",
        "r_name",
        "order_year",
        "n_lines",
        "n_orders",
        "revenue",
    )


def order_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up order count and value by region, nation and market segment, with subtotals.

    ``depth`` is the number of grouping columns, 0 for the grand total. It distinguishes a subtotal
    from the null group of orders whose customer, nation or region is unknown.
    """
    per_customer = (
        ORDERS.read(spark, data_dir)
        .groupBy(col("o_custkey").alias("c_custkey"))
        .agg(count("*").alias("n_orders"), F.sum("o_totalprice").alias("total_price"))
    )
    totals = sum_columns("n_orders", "total_price")
    per_segment = (
        per_customer.join(CUSTOMER.read(spark, data_dir), "c_custkey", "left")
        .groupBy(col("c_nationkey").alias("n_nationkey"), "c_mktsegment")
        .agg(*totals)
    )
    levels = ["r_name", "n_name", "c_mktsegment"]
    return (
        per_segment.join(
            _read_nations_with_regions(spark, data_dir, "left"), "n_nationkey", "left"
        )
        .rollup(*levels)
        .agg((len(levels) - bit_count(grouping_id())).alias("depth"), *totals)
        .select("depth", *levels, "n_orders", "total_price")
    )


def order_value_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of order count, distinct customers and value by status, priority and year.

    ``rolled_up`` is a bitmask of the aggregated dimensions (4 for status, 2 for priority, 1 for
    year), which distinguishes a subtotal from a null in the data.
    """
    dimensions = ["o_orderstatus", "o_orderpriority", "order_year"]
    orders = ORDERS.read(spark, data_dir).withColumn("order_year", year("o_orderdate"))
    cube = cube_with_distinct(
        orders, dimensions, member="o_custkey", amounts=["o_totalprice"]
    )
    return cube.withColumnsRenamed(
        {
            "n_rows": "n_orders",
            "n_members": "n_customers",
            "o_totalprice": "total_price",
        }
    )


def _discounted_price() -> Column:
    return col("l_extendedprice") * (1 - col("l_discount"))


def _read_nations_with_regions(
    spark: SparkSession, data_dir: str, how: str
) -> DataFrame:
    join_condition = col("n_regionkey") == col("r_regionkey")
    return NATION.read(spark, data_dir).join(
        REGION.read(spark, data_dir), join_condition, how
    )
