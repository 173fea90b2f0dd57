"""Error spike detection per app."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from tallywake.functions.clock import to_micros, to_epoch_micros
from tallywake.functions.event_types import is_event_type
from tallywake.operators.dedupe import deduplicate_events
from tallywake.sources.tables import ACTIVITY_LOG

BASELINE_PERIOD = timedelta(hours=24)


def activity_error_spikes(
    spark: SparkSession,
    data_dir: str,
    baseline: timedelta = BASELINE_PERIOD,
    factor: float = 2.0,
    min_errors: int = 5,
) -> DataFrame:
    """Compare each app's hourly error count with its trailing error rate and flag spikes.

    ``expected_errors`` is the error rate over the preceding ``baseline`` times this hour's event
    count, so higher traffic alone is not flagged. It is null if the app had no baseline events.
    A spike has at least ``min_errors`` errors and more than ``factor`` times the expected count.
    """
    events = deduplicate_events(
        ACTIVITY_LOG.read(spark, data_dir).filter(col("ts").isNotNull()),
        "app_id",
        window("ts", "1 hour").start.alias("window_start"),
        is_event_type("error").alias("is_error"),
    )
    hourly_counts = events.groupBy("app_id", "window_start").agg(
        count("*").alias("n_events"), count_if("is_error").alias("n_errors")
    )
    baseline_window = (
        Window.partitionBy("app_id")
        .orderBy(to_epoch_micros(col("window_start")))
        .rangeBetween(-to_micros(baseline), -1)
    )
    baseline_rate = F.sum("n_errors").over(baseline_window) / F.sum("n_events").over(
        baseline_window
    )
    n_errors = col("n_errors")
    is_spike = (n_errors >= min_errors) & (n_errors > factor * col("expected_errors"))
    with_expected = hourly_counts.withColumn(
        "expected_errors", baseline_rate * col("n_events")
    )
    return with_expected.withColumn("is_spike", is_spike.eqNullSafe(True))
