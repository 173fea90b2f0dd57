"""User profile history and cohort retention."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, when

from tallywake.functions.clock import to_epoch_micros
from tallywake.operators.dedupe import latest_per_key
from tallywake.operators.running import with_running_aggregates
from tallywake.sources.tables import ACTIVITY_LOG, PROFILE_CHANGES

MAX_DELAY = timedelta(days=30)


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of user profiles, with each version's validity period.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is the
    time of the user's next change, or null if there is none. A delete only closes the previous
    version. For changes with the same timestamp, the highest ``change_id`` is kept.
    """
    changes = PROFILE_CHANGES.read(spark, data_dir).withColumnRenamed(
        "changed_at", "valid_from"
    )
    versions = latest_per_key(
        changes.drop("received_at"), ["user_id", "valid_from"], ["change_id"]
    )
    valid_from = col("valid_from")
    history = with_running_aggregates(
        versions.withColumns(
            {"newest_first": -to_epoch_micros(valid_from), "valid_to": valid_from}
        ),
        key=["user_id"],
        order=["newest_first"],
        aggregates={"valid_to": F.min},
        inclusive=False,
        n_rows=changes.count(),
    )
    return history.filter(~col("is_deleted")).select(
        "user_id",
        "valid_from",
        "valid_to",
        "change_id",
        "display_name",
        "segment",
        "market",
    )


def activity_retention(
    spark: SparkSession, data_dir: str, longest_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Compute day-N retention for user cohorts defined by first-seen date.

    Events are dated by ``ts``, so a late arrival does not count as a return visit. The arrival date
    is used only when the device timestamp is implausible: ``ts`` is null, after the arrival, or
    more than ``longest_delay`` before it. Days on which a cohort has no active users are omitted.
    """
    received_at = col("received_at")
    is_plausible = col("ts").between(received_at - longest_delay, received_at)
    event_time = when(is_plausible, col("ts")).otherwise(received_at)
    user_days = (
        ACTIVITY_LOG.read(spark, data_dir)
        .filter(col("user_id").isNotNull())
        .select("user_id", event_time.cast("date").alias("day"))
        .distinct()
    )
    # In both windows, each partition has at most one row per calendar day.
    first_day = F.min("day").over(Window.partitionBy("user_id"))
    cohort_size = F.max("n_users").over(Window.partitionBy("cohort_date"))
    return (
        user_days.withColumn("cohort_date", first_day)
        .groupBy("cohort_date", datediff("day", "cohort_date").alias("days_later"))
        .agg(count("*").alias("n_users"))
        .withColumn("share_of_cohort", col("n_users") / cohort_size)
    )
