"""Market basket analysis: products frequently bought together."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    desc,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from tallywake.functions.event_types import is_event_type
from tallywake.functions.strict_json import may_have_key, with_json_object
from tallywake.operators.dedupe import deduplicate_events
from tallywake.operators.ranking import top_per_group
from tallywake.sources.files import materialize
from tallywake.sources.tables import ACTIVITY_LOG

MAX_RELATED_ITEMS = 10
TILE_PRODUCTS = 128


def products_bought_together(
    spark: SparkSession, data_dir: str, partners: int = MAX_RELATED_ITEMS
) -> DataFrame:
    """Return the top co-purchased products for each product, with confidence and lift.

    A basket is the set of string ``sku`` values in a purchase's cart. Related products are ranked
    by co-occurrence count, with ties broken by SKU in code point order. ``confidence`` is the
    fraction of the product's baskets that contain the related product, and ``lift`` divides that
    by the related product's support across all non-empty baskets.
    """
    raw_events = ACTIVITY_LOG.read(spark, data_dir)
    carts = raw_events.filter(
        is_event_type("purchase") & may_have_key(col("props"), "cart")
    )
    parsed = with_json_object(
        carts, "json", col("props"), "cart array<struct<sku: string>>"
    )
    basket = sort_array(array_distinct(array_compact("json.cart.sku"))).alias("basket")
    purchases = deduplicate_events(parsed, basket).filter(size("basket") > 0)
    observation = Observation()
    basket_counts = (
        purchases.groupBy("basket")
        .count()
        .observe(observation, F.sum("count").alias("n_baskets"))
    )
    baskets = materialize(basket_counts, "baskets")

    pairs = (
        _generate_item_pairs(baskets)
        .groupBy("sku", "other_sku")
        .agg(F.sum("count").alias("n_together"))
    )
    order_by = [desc("n_together"), col("other_sku")]
    top_pairs = top_per_group(pairs, ["sku"], order_by, partners, "pair_rank")
    # Materialize so Spark can split the skewed join when one SKU pairs with nearly all products.
    products = baskets.select(explode("basket").alias("sku"), "count").groupBy("sku")
    products = materialize(products.agg(F.sum("count").alias("n_sku")), "products")
    confidence = col("n_together") / col("n_sku")
    return (
        top_pairs.join(products, "sku")
        .join(products.toDF("other_sku", "n_other"), "other_sku")
        .select(
            "sku",
            "pair_rank",
            "other_sku",
            "n_together",
            confidence.alias("confidence"),
            (confidence * (observation.get["n_baskets"] or 0) / col("n_other")).alias(
                "lift"
            ),
        )
    )


def _generate_item_pairs(baskets: DataFrame) -> DataFrame:
    """Generate each basket's ordered item pairs, tiling large baskets across tasks."""
    starts = sequence(lit(1), size("basket"), lit(TILE_PRODUCTS))
    chunks = transform(starts, lambda start: F.slice("basket", start, TILE_PRODUCTS))
    tiles = (
        baskets.withColumn("sides", chunks)
        .withColumn("across", explode("sides"))
        .select("count", "across", explode("sides").alias("down"))
    )
    # Use an explicit partition count; tiles are small until exploded, so AQE would coalesce them.
    n_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiles.repartition(n_partitions)
        .withColumn("sku", explode("across"))
        .withColumn("other_sku", explode("down"))
        .filter(col("sku") != col("other_sku"))
    )
