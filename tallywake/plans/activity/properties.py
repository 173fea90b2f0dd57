"""Typed columns and aggregates extracted from JSON event properties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    get,
    posexplode,
    sort_array,
    try_divide,
    try_sum,
    when,
)

from tallywake.functions.event_types import is_event_type
from tallywake.functions.measures import widened
from tallywake.functions.strict_json import with_json_object
from tallywake.operators.dedupe import deduplicate_events
from tallywake.sources.tables import ACTIVITY_LOG, EVENTS

_PROPS_SCHEMA = (
    "page struct<path: string>, device struct<os: string>, load_ms bigint,"
    " error struct<code: bigint>, cart array<variant>"
)
_CART_SCHEMA = "cart array<struct<sku: string, qty: bigint, price_cents: bigint>>"


def event_props_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and mean of the integer property ``k`` per event type.

    Rows in ``events`` are not deduplicated. ``k`` is treated as missing if the JSON is malformed
    or the value has another type, such as a numeric string.
    """
    return (
        with_json_object(EVENTS.read(spark, data_dir), "json", col("props"), "k bigint")
        .select("event_type", "json.k")
        .groupBy("event_type")
        .agg(
            count("*").alias("n_events"),
            count("k").alias("n_with_k"),
            F.min("k").alias("min_k"),
            F.max("k").alias("max_k"),
            try_divide(F.sum(widened(col("k"))).cast("double"), count("k")).alias(
                "avg_k"
            ),
        )
    )


def activity_props_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each event's nested properties into typed columns.

    ``props_status`` is ``missing`` for null, ``ok`` for exactly one standard JSON object and
    ``malformed`` otherwise. A JSON type mismatch nulls only the affected column.
    Events are deduplicated after parsing to avoid shuffling the raw JSON.
    """
    parsed = with_json_object(
        ACTIVITY_LOG.read(spark, data_dir), "json", col("props"), _PROPS_SCHEMA
    )
    status = (
        when(col("props").isNull(), "missing")
        .when(col("json").isNull(), "malformed")
        .otherwise("ok")
    )
    return deduplicate_events(
        parsed,
        status.alias("props_status"),
        col("json.page.path").alias("page_path"),
        col("json.device.os").alias("device_os"),
        col("json.load_ms").alias("load_ms"),
        col("json.error.code").alias("error_code"),
        array_size("json.cart").alias("cart_size"),
    )


def activity_cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cart entries, purchases, units and revenue per product from purchase events.

    An entry is valid if it has a string ``sku`` and integer ``qty`` and ``price_cents``. A total
    that overflows 64 bits is null, so one outlier cart cannot fail the whole report.
    """
    raw_purchases = ACTIVITY_LOG.read(spark, data_dir).filter(is_event_type("purchase"))
    valid_entries = F.filter(
        "json.cart",
        lambda entry: entry.sku.isNotNull()
        & entry.qty.isNotNull()
        & entry.price_cents.isNotNull(),
    )
    parsed = with_json_object(raw_purchases, "json", col("props"), _CART_SCHEMA)
    carts = deduplicate_events(parsed, sort_array(valid_entries).alias("cart"))
    # Flag each SKU's first entry in the sorted cart, so a purchase counts once per product.
    is_first = ~col("col.sku").eqNullSafe(get("cart", col("pos") - 1)["sku"])
    entries = carts.select("cart", posexplode("cart")).select(
        "col.*", is_first.alias("is_first")
    )
    qty = widened(col("qty"))
    price = widened(col("price_cents"))
    return entries.groupBy("sku").agg(
        count("*").alias("n_entries"),
        count_if("is_first").alias("n_purchases"),
        try_sum(qty).try_cast("bigint").alias("units"),
        try_sum(qty * price).try_cast("bigint").alias("revenue_cents"),
    )
