"""Maintain a table of current user profiles from a CDC feed of inserts, updates and deletes.

The table holds each user's latest change. Deletes are kept as tombstones so that an older,
late-arriving change cannot restore the user. Because only the latest change applies, merges are
idempotent and order-independent.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallywake.functions.clock import from_epoch_micros, to_epoch_micros
from tallywake.sources.files import new_work_folder
from tallywake.sources.store import Store, Table
from tallywake.sources.tables import PROFILE_CHANGES

PROFILES = Table(
    "profiles",
    "user_id bigint not null, change_id bigint not null, changed_at timestamp_ntz not null,"
    " display_name string, segment string, market string, is_deleted boolean not null",
    key=("user_id",),
    version=("changed_at", "change_id"),
    time="changed_at",
)
TABLES = (PROFILES,)


def merge_profile_changes(changes: DataFrame, store_dir: str) -> None:
    """Atomically upsert one batch of changes into the profile table.

    Only changes newer than the stored version are written, so a replay adds no rows or commits.
    """
    store = Store(changes.sparkSession, store_dir)
    store.upsert(PROFILES, changes)
    store.commit()


def read_profiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the current profiles, excluding deleted users."""
    return (
        Store(spark, store_dir)
        .read(PROFILES)
        .filter(~col("is_deleted"))
        .drop("is_deleted")
    )


def profile_merge(spark: SparkSession, data_dir: str, n_batches: int = 3) -> DataFrame:
    """Rebuild the profile table from the full feed, batched by arrival time, and read it back."""
    store_dir = new_work_folder(spark, "profiles")
    for batch in _split_by_arrival_time(
        PROFILE_CHANGES.read(spark, data_dir), n_batches
    ):
        merge_profile_changes(batch, store_dir)
    return read_profiles(spark, store_dir)


def _split_by_arrival_time(changes: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Split the feed into ``n_batches`` equal-length intervals of ``received_at``."""
    received_at = col("received_at")
    time_range = changes.agg(
        to_epoch_micros(F.min(received_at)), to_epoch_micros(F.max(received_at))
    )
    min_micros, max_micros = time_range.first()
    if min_micros is None:
        return
    bounds = [
        min_micros + (max_micros + 1 - min_micros) * i // n_batches
        for i in range(n_batches + 1)
    ]
    for start, end in pairwise(from_epoch_micros(lit(bound)) for bound in bounds):
        yield changes.filter((received_at >= start) & (received_at < end))
