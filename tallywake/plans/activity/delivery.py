"""Latency and data quality of event delivery from devices to the collector."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    when,
)

from tallywake.functions.clock import to_micros, micros_between
from tallywake.functions.measures import sum_columns
from tallywake.functions.strict_json import with_json_object
from tallywake.operators.dedupe import deduplicate_events
from tallywake.sources.tables import ACTIVITY_LOG, APPS

LATENESS_THRESHOLD = timedelta(hours=1)

# A KLL sketch of this size has a normalized rank error below 0.02% at 99% confidence,
# a fifth of the report's 0.1% tolerance.
_SKETCH_SIZE = 16_384
_SKETCH_MERGE_BUCKETS = 256

# A variant accepts any value and keys are optional, so this schema only validates syntax.
_ANY_OBJECT_SCHEMA = "anything variant"


def activity_lateness(
    spark: SparkSession, data_dir: str, late_after: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Summarize event arrival delays per app, to help choose streaming watermarks.

    An event's delay is ``received_at`` minus ``ts``. The event is *ahead* if the delay is negative
    and *late* if it exceeds ``late_after``. The delay is null when ``ts`` is null.

    Counts are exact. The median and 99th percentile are approximate: they are observed delays with
    a rank error within 0.1% of the app's events, and may differ between runs.
    """
    events = deduplicate_events(
        ACTIVITY_LOG.read(spark, data_dir),
        "app_id",
        micros_between(col("ts"), col("received_at")).alias("delay"),
    )
    delay = col("delay")
    counts = {
        "n_events": F.count("*"),
        "n_no_time": count_if(delay.isNull()),
        "n_ahead": count_if(delay < 0),
        "n_late": count_if(delay > to_micros(late_after)),
    }
    # Each task emits one sketch per app. A two-stage merge keeps each app's final task small.
    bucketed = events.withColumn("lane", spark_partition_id() % _SKETCH_MERGE_BUCKETS)
    per_bucket = bucketed.groupBy("app_id", "lane").agg(
        *(count.alias(name) for name, count in counts.items()),
        kll_sketch_agg_bigint(delay, _SKETCH_SIZE).alias("delays"),
    )
    per_app = per_bucket.groupBy("app_id").agg(
        *sum_columns(*counts),
        kll_merge_agg_bigint("delays", _SKETCH_SIZE).alias("delays"),
    )
    percentiles = {
        "p50_delay_us": _delay_quantile(0.5),
        "p99_delay_us": _delay_quantile(0.99),
    }
    return per_app.withColumns(percentiles).drop("delays")


def activity_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate deliveries and events with data quality issues per arrival date.

    A spike in duplicates points to the queue; a spike in any other issue points to an app release.
    An app is unknown if the event's ``app_id`` is null or not registered.
    """
    quality_flags = {
        "n_no_user": col("user_id").isNull(),
        "n_no_time": col("ts").isNull(),
        "n_malformed_props": col("props").isNotNull() & col("json").isNull(),
    }
    received_on = col("received_at").cast("date").alias("received_on")
    events = (
        with_json_object(
            ACTIVITY_LOG.read(spark, data_dir), "json", col("props"), _ANY_OBJECT_SCHEMA
        )
        .withColumns(quality_flags)
        .groupBy("event_id", received_on, "app_id", *quality_flags)
        .agg((F.count("*") - 1).alias("n_copies"))
    )
    per_app = events.groupBy("received_on", "app_id").agg(
        F.count("*").alias("n_events"),
        *sum_columns("n_copies"),
        *(count_if(name).alias(name) for name in quality_flags),
    )
    registered_apps = APPS.read(spark, data_dir).select(
        "app_id", lit(True).alias("is_registered")
    )
    return (
        per_app.join(registered_apps, "app_id", "left")
        .withColumn(
            "n_unknown_app", when(col("is_registered"), 0).otherwise(col("n_events"))
        )
        .groupBy("received_on")
        .agg(*sum_columns("n_events", "n_copies", *quality_flags, "n_unknown_app"))
    )


def _delay_quantile(rank: float) -> Column:
    has_delays = col("n_events") > col("n_no_time")
    return when(has_delays, kll_sketch_get_quantile_bigint("delays", lit(rank)))
