"""Daily totals per event type, emitted once when the watermark closes each day's window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_micros, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from tallywake.functions.clock import from_epoch_micros, to_micros, to_epoch_micros
from tallywake.sources.files import new_work_folder
from tallywake.sources.tables import EVENTS
from tallywake.streaming.runner import start_stream, await_termination

WATERMARK_DELAY = timedelta(hours=1)
STATE_PARTITIONS = 16

_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, event_type string, n_events bigint,"
    " sum_value double"
)

# The watermark starts at 1970 and would drop earlier days as late data, so event time is shifted
# forward by exactly 2,000 years. Query progress therefore shows 4024-01-30 for 2024-01-30.
_EVENT_TIME_OFFSET_MICROS = to_micros(timedelta(days=730_485))


def start_closed_days(
    spark: SparkSession,
    events_path: str,
    output_dir: str,
    *,
    wait: timedelta = WATERMARK_DELAY,
    state_partitions: int = STATE_PARTITIONS,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each day's totals to ``output_dir`` once the watermark reaches the end of the day.

    ``wait`` is the watermark delay. State for open days is checkpointed and survives a restart.
    Late events for a day already emitted are dropped, so files should arrive in event-time order,
    to within ``wait``. ``runner.await_termination`` logs a warning for each batch that drops any.
    """
    daily_totals_df = (
        EVENTS.stream_from(
            _create_streaming_session(spark, state_partitions),
            events_path,
            files_per_batch,
        )
        .filter(col("ts").isNotNull())
        .select(_to_shifted_timestamp(col("ts")).alias("clock"), "event_type", "value")
        .withWatermark("clock", f"{to_micros(wait)} microseconds")
        .groupBy(window("clock", "1 day"), "event_type")
        .agg(count("*").alias("n_events"), F.sum("value").alias("sum_value"))
        .select(
            _from_shifted_timestamp(col("window.start")).alias("window_start"),
            _from_shifted_timestamp(col("window.end")).alias("window_end"),
            "event_type",
            "n_events",
            "sum_value",
        )
    )
    writer = (
        daily_totals_df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_dir)
    )
    return start_stream(writer, output_dir, every)


def read_closed_days(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the finalized daily totals. The file sink's metadata log hides uncommitted batches."""
    return spark.read.schema(_SCHEMA).parquet(output_dir)


def stream_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events into a new directory and return the finalized daily totals."""
    output_dir = new_work_folder(spark, "closed-days")
    await_termination(start_closed_days(spark, EVENTS.path_in(data_dir), output_dir))
    return read_closed_days(spark, output_dir)


def _create_streaming_session(
    spark: SparkSession, state_partitions: int
) -> SparkSession:
    """Copy the caller's config to a new session, capping shuffle partitions at ``state_partitions``.

    Each shuffle partition has its own state store. State here is one row per open day and event
    type, so a setting tuned for large batch jobs would write thousands of empty files per batch.
    """
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.set(conf_key, min(int(spark.conf.get(conf_key)), state_partitions))
    return session


def _to_shifted_timestamp(event_time: Column) -> Column:
    return timestamp_micros(to_epoch_micros(event_time) + _EVENT_TIME_OFFSET_MICROS)


def _from_shifted_timestamp(shifted_time: Column) -> Column:
    return from_epoch_micros(unix_micros(shifted_time) - _EVENT_TIME_OFFSET_MICROS)
