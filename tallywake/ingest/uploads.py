"""Load JSON lines uploaded by offline devices into a typed event table.

Each load updates three tables in a single commit:

- ``events``: the latest version of every event;
- ``quarantine``: the lines that failed validation, with their file name and raw text;
- ``lines``: every ingested line and its parsed fields. Reruns skip these lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallywake.functions.clock import parse_utc_time
from tallywake.functions.strict_json import with_json_object
from tallywake.sources.files import new_work_folder
from tallywake.sources.ledger import define_ledger_table, filter_new_rows
from tallywake.sources.store import Store, Table
from tallywake.sources.tables import UPLOAD_LINES

# Expected schema of a line. Only event_id and ts (ISO 8601 with a time zone) are required.
EVENT_SCHEMA = (
    "event_id bigint, ts string, user_id bigint, event_type string, amount_cents bigint"
)
EVENT_FIELDS = ("event_id", "ts", "user_id", "event_type", "amount_cents")

_LINEAGE_SCHEMA = "line_id bigint, file_name string, received_at timestamp_ntz"
_PARSED_EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, amount_cents bigint"

EVENTS = Table(
    "events",
    f"{_PARSED_EVENT_SCHEMA}, {_LINEAGE_SCHEMA}",
    key=("event_id",),
    version=("received_at", "line_id"),
    time="received_at",
)
QUARANTINE = Table(
    "quarantine", f"{_LINEAGE_SCHEMA}, status string, raw_line string", key=("line_id",)
)
LINES = define_ledger_table(
    "lines",
    "line_id",
    f"file_name string, status string, {_PARSED_EVENT_SCHEMA}, raw_line string",
)
TABLES = (EVENTS, QUARANTINE, LINES)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and the event's typed fields to uploaded lines.

    The status is the first match among ``malformed`` (not exactly one JSON object), ``bad_id``,
    ``bad_time`` and ``valid``. Valid lines get a null ``raw_line``; others get null event fields.
    """
    parsed = with_json_object(lines, "event", col("raw_line"), EVENT_SCHEMA)
    typed = parsed.select("*", "event.*").withColumn("ts", parse_utc_time(col("ts")))
    status = (
        when(col("event").isNull(), "malformed")
        .when(col("event_id").isNull(), "bad_id")
        .when(col("ts").isNull(), "bad_time")
        .otherwise("valid")
    )
    is_valid = col("status") == "valid"
    return typed.withColumn("status", status).select(
        "line_id",
        "file_name",
        "received_at",
        "status",
        *(when(is_valid, col(name)).alias(name) for name in EVENT_FIELDS),
        when(~is_valid, col("raw_line")).alias("raw_line"),
    )


def load_uploads(spark: SparkSession, lines_path: str, store_dir: str) -> None:
    """Load the uploaded lines at ``lines_path``, skipping those already ingested.

    Each event keeps its latest valid line by ``received_at``, with ties going to the highest
    ``line_id``. Files may be loaded or reloaded in any order, but lines must be unique per load.
    """
    store = Store(spark, store_dir)
    new_lines = filter_new_rows(store, LINES, UPLOAD_LINES.read_from(spark, lines_path))
    validated_lines = store.insert(LINES, validate_lines(new_lines))
    if not store.has_writes:
        return
    is_valid = col("status") == "valid"
    store.upsert(EVENTS, validated_lines.filter(is_valid))
    store.insert(QUARANTINE, validated_lines.filter(~is_valid))
    store.commit()


def read_events(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the latest version of every event, with its lineage columns."""
    return Store(spark, store_dir).read(EVENTS)


def read_quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the lines that failed validation."""
    return Store(spark, store_dir).read(QUARANTINE)


def read_line_outcomes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return every ingested line with its load status.

    A valid line is ``loaded`` if it is the latest version of its event, otherwise ``superseded``.
    """
    store = Store(spark, store_dir)
    latest_lines = store.read(EVENTS).select("line_id", lit(True).alias("stands"))
    status = (
        when(col("stands"), "loaded")
        .when(col("status") == "valid", "superseded")
        .otherwise(col("status"))
    )
    lines = store.read(LINES).join(latest_lines, "line_id", "left")
    return lines.withColumn("status", status).drop("stands")


def upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploads into a new store and return each line with its load status."""
    store_dir = new_work_folder(spark, "uploads")
    load_uploads(spark, UPLOAD_LINES.path_in(data_dir), store_dir)
    return read_line_outcomes(spark, store_dir).select(
        "line_id", "status", *EVENT_FIELDS
    )
