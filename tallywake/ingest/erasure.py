"""Event table that erases deleted users' data while retaining their events for aggregation.

An event is erased if its user's profile was deleted at or after the time the event was received.
Erasure nulls ``user_id`` and ``props``. The table is hash-partitioned by user, so a batch of
deletes rewrites only the partitions that contain events to erase. Deletes are kept as tombstones,
so late-arriving events are erased before they are written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tallywake.sources.files import WorkFolder
from tallywake.sources.store import Store, Table
from tallywake.sources.tables import ACTIVITY_LOG, PROFILE_CHANGES

_USER_PARTITIONS = 32

EVENTS = Table(
    "erasable_events",
    f"{ACTIVITY_LOG.schema}, is_erased boolean",
    key=("event_id",),
    partition=f"nvl2(user_id, string(pmod(xxhash64(user_id), {_USER_PARTITIONS})), 'nobody')",
)
DELETES = Table(
    "user_deletes",
    "user_id bigint not null, changed_at timestamp_ntz not null",
    key=("user_id",),
    version=("changed_at",),
)
TABLES = (EVENTS, DELETES)


def store_events(events: DataFrame, store_dir: str) -> None:
    """Deduplicate events and insert those not already in the table."""
    store = Store(events.sparkSession, store_dir)
    new_events = events.distinct().join(store.read(EVENTS), "event_id", "anti")
    store.insert(
        EVENTS, _apply_erasures(new_events.withColumn("is_erased", lit(False)), store)
    )
    store.commit()


def erase_users(
    changes: DataFrame, store_dir: str, cleanup: Callable[[str], None]
) -> None:
    """Apply the deletes in a batch of profile changes. Restoring a user does not undo an erasure.

    ``cleanup`` is then called for every unreferenced directory, including those left by an
    interrupted run. These hold pre-erasure data, so erasure is complete only once ``cleanup`` has
    removed them; the library itself never deletes from a caller's store. Rerunning is always safe.
    """
    store = Store(changes.sparkSession, store_dir)
    deletes = changes.filter("is_deleted")
    store.upsert(DELETES, deletes)
    candidates = store.read(EVENTS, _get_partition_labels(deletes)).join(
        store.read(DELETES), "user_id"
    )
    if affected_partitions := _get_partition_labels(
        candidates.filter("received_at <= changed_at")
    ):
        store.replace(
            EVENTS,
            affected_partitions,
            _apply_erasures(store.read(EVENTS, affected_partitions), store),
        )
    store.commit()
    for folder in store.unused_folders(EVENTS):
        cleanup(folder)


def read_erasable_events(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return all stored events, including erased ones."""
    return Store(spark, store_dir).read(EVENTS)


def activity_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all events in a new table, erase the deleted users from its files and read it back."""
    folder = WorkFolder(spark, "erasure")
    store_events(ACTIVITY_LOG.read(spark, data_dir), folder.path)
    erase_users(PROFILE_CHANGES.read(spark, data_dir), folder.path, folder.remove)
    return read_erasable_events(spark, folder.path)


def _get_partition_labels(df: DataFrame) -> set[str]:
    return {label for (label,) in df.select(EVENTS.label()).distinct().collect()}


def _apply_erasures(events: DataFrame, store: Store) -> DataFrame:
    should_erase = coalesce(col("received_at") <= col("changed_at"), col("is_erased"))
    flagged_events = events.join(store.read(DELETES), "user_id", "left").withColumn(
        "is_erased", should_erase
    )
    return flagged_events.withColumns(
        {name: when(~col("is_erased"), col(name)) for name in ("user_id", "props")}
    )
