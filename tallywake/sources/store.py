"""Parquet tables with atomic multi-table commits.

Every write goes to a new directory, and a small commit file then lists the directories that make up
the tables. Readers use the latest commit, so partial writes from a failed job are never visible::

    <store>/_commits/000000000042.json
    <store>/<table>/<write id>/part=<label>/*.parquet

Write cost scales with the rows written, not with table size: a new version of a key is appended and
supersedes the old one at read time (merge-on-read), and small directories are compacted as they
accumulate. Files are never deleted.

A store supports a single writer at a time, which the caller must enforce. A stale writer gets
``FileExistsError``, but only HDFS also rejects one of two simultaneous commits.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, raise_error, struct
from pyspark.sql.types import StructType

from tallywake.functions.clock import from_epoch_micros, to_epoch_micros
from tallywake.operators.dedupe import latest_per_key
from tallywake.sources.files import HadoopPath
from tallywake.sources.periods import Periods, compute_covering_periods

MAX_FOLDERS_PER_PARTITION = 8

_COMMITS_DIR = "_commits"
_GLOB_CHARACTERS = frozenset("*?[]{}\\")
_PARTITION_COLUMN = "part"
_SMALL_FOLDER_BYTES = 128 * 2**20
# Spark can skip Parquet pages on numeric columns but not on timestamp_ntz, so time bounds are also
# stored as epoch microseconds. Pages are kept small because a lookup reads whole pages.
_SINCE, _UNTIL = "_since_us", "_until_us"
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 128}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    If ``version`` columns are set, the row with the highest version is the current record for its
    ``key``. Otherwise each key is written only once. ``partition`` is a SQL expression for a
    non-null partition value of letters, digits, ``-`` and ``_``, which must be equal for equal
    keys. Files are sorted by the ``time`` column, if set. For rows that represent an interval,
    ``time`` is the end and ``since`` is the start.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    version: tuple[str, ...] = ()
    partition: str | None = None
    time: str | None = None
    since: str | None = None

    def label(self) -> Column:
        """Return each row's partition value as a string column."""
        return expr(self.partition).cast("string")

    def conform(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the table schema; a null in a ``not null`` column fails the write."""
        schema = StructType.fromDDL(self.schema)
        not_null_checks = {
            field.name: coalesce(
                field.name, raise_error(f"{self.name}: {field.name} is null")
            )
            for field in schema
            if not field.nullable
        }
        return (
            rows.select(*schema.names)
            .to(schema.toNullable())
            .withColumns(not_null_checks)
        )


class _DataDirectory(NamedTuple):
    table: str
    partition: str
    path: str
    size: int
    latest: int | None


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class Store:
    """A snapshot of the tables under ``root`` at the latest commit, plus this instance's writes."""

    def __init__(self, spark: SparkSession, root: str):
        if _GLOB_CHARACTERS.intersection(str(root)):
            raise ValueError(f"Spark would read the store's path {root} as a pattern")
        self._spark = spark
        self._root = HadoopPath(spark, root)
        self._written: set[Table] = set()
        self._folders: list[_DataDirectory] = []
        self.commit_number = self._newest_commit()
        if self.commit_number:
            manifest = json.loads(
                self._root.read_text(_get_commit_path(self.commit_number))
            )
            self._folders = [_DataDirectory(**entry) for entry in manifest]

    @property
    def has_writes(self) -> bool:
        """Whether there are uncommitted changes. Empty writes do not count."""
        return bool(self._written)

    def partitions(self, table: Table) -> set[str]:
        """Return the values of the table's non-empty partitions."""
        return {folder.partition for folder in self._folders_of(table)}

    def read(
        self,
        table: Table,
        partitions: Collection[str] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = _identity,
        periods: Periods | None = None,
    ) -> DataFrame:
        """Return the latest row per key, optionally restricted to ``partitions`` and ``periods``.

        ``key_filter`` drops all versions of unneeded keys before any shuffle.
        """
        folders = [
            folder
            for folder in self._folders_of(table)
            if partitions is None or folder.partition in partitions
        ]
        return self._current_rows(table, folders, key_filter, periods)

    def matching(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the stored rows that match ``rows`` on key, and therefore on ``time``.

        Only pages around those timestamps are read, and none for rows newer than all stored data.
        """
        if not self.partitions(table):
            return self.read(table)
        lookup_df = rows.filter(
            col(table.time) <= from_epoch_micros(lit(self._latest(table)))
        )
        periods = compute_covering_periods(lookup_df, table.time, table.label())
        key_filter = partial(_join_on_key, table, others=lookup_df, how="semi")
        return self.read(table, periods.labels, key_filter, periods)

    def insert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows with unique keys. Each must be new or newer than its stored version.

        Returns the inserted rows, read back from the written files.
        """
        return self._scan(table, self._write(table, table.conform(rows)))

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Write the latest incoming row per key, unless an equal or higher version is stored."""
        rows = table.conform(rows)
        keys_df = rows.select(*table.key).distinct()
        stored_df = _join_on_key(table, self._rivals(table, rows), keys_df, "semi")
        latest_df = latest_per_key(rows, table.key, table.version)
        is_stale = struct(*table.version) <= col("_version")
        self._write(table, _join_on_key(table, latest_df, stored_df, "anti", is_stale))

    def replace(
        self, table: Table, partitions: Collection[str], rows: DataFrame
    ) -> None:
        """Overwrite ``partitions`` with ``rows``."""
        if old := {
            folder
            for folder in self._folders_of(table)
            if folder.partition in partitions
        }:
            self._folders = [folder for folder in self._folders if folder not in old]
            self._written.add(table)
        self._write(table, table.conform(rows))

    def compact(self, table: Table) -> None:
        """Compact each partition into one directory, so it can be read without a shuffle."""
        self._merge_folders(table, self._by_partition(table))

    def commit(self) -> None:
        """Atomically publish all writes since the last commit."""
        if not self.has_writes:
            return
        for table in list(self._written):
            groups = [
                _select_dirs_to_compact(table, dirs)
                for dirs in self._by_partition(table)
            ]
            self._merge_folders(table, groups)
        manifest = json.dumps([folder._asdict() for folder in self._folders], indent=1)
        self._root.publish_text(_get_commit_path(self.commit_number + 1), manifest)
        self.commit_number += 1
        table_names = ", ".join(sorted(table.name for table in self._written))
        _log.info(
            "%s: commit %d changed %s", self._root.path, self.commit_number, table_names
        )
        self._written.clear()

    def unused_folders(self, table: Table) -> list[str]:
        """List unreferenced directories, such as those already compacted or never committed.

        They are safe to delete while no job is reading or writing the store.
        """
        in_use, unused = {folder.path for folder in self._folders_of(table)}, set()
        for write_id in self._root.names_like(f"{table.name}/*"):
            write_path = f"{table.name}/{write_id}"
            paths = set(self._paths_by_label(table, write_path).values())
            unused |= paths - in_use if paths & in_use else {write_path}
        return [f"{self._root.path}/{path}" for path in sorted(unused)]

    def _newest_commit(self) -> int:
        """Find the latest commit number by exponential search.

        Commit numbers are contiguous, so no directory listing is needed.
        """
        latest, step = 0, 1
        while step:
            if self._root.exists(_get_commit_path(latest + step)):
                latest, step = latest + step, 2 * step
            else:
                step //= 2
        return latest

    def _latest(self, table: Table) -> int:
        return max(folder.latest for folder in self._folders_of(table))

    def _rivals(self, table: Table, rows: DataFrame) -> DataFrame:
        """Scan the stored rows an upsert must compare against, including superseded versions.

        If the table is versioned by time, data older than all of ``rows`` cannot supersede them
        and is skipped.
        """
        folders = self._folders_of(table)
        if not folders or table.time != table.version[0]:
            return self._scan(table, folders)
        (min_ts,) = rows.agg(to_epoch_micros(F.min(table.time))).first()
        folders = [
            folder
            for folder in folders
            if min_ts is not None and min_ts <= folder.latest
        ]
        return self._scan(table, folders, Periods([(min_ts, self._latest(table))]))

    def _folders_of(self, table: Table) -> list[_DataDirectory]:
        return [folder for folder in self._folders if folder.table == table.name]

    def _by_partition(self, table: Table) -> list[list[_DataDirectory]]:
        groups = defaultdict(list)
        for folder in self._folders_of(table):
            groups[folder.partition].append(folder)
        return list(groups.values())

    def _scan(
        self,
        table: Table,
        folders: list[_DataDirectory],
        periods: Periods | None = None,
    ) -> DataFrame:
        if not folders:
            # limit(0) lets the optimizer detect the empty relation and prune it from query plans.
            return self._spark.createDataFrame([], table.schema).limit(0)
        reader = self._spark.read.schema(
            f"{table.schema}, {_SINCE} bigint, {_UNTIL} bigint"
        )
        paths = (f"{self._root.path}/{folder.path}" for folder in folders)
        rows = reader.parquet(*paths, recursiveFileLookup=True)
        if periods is not None:
            rows = rows.filter(periods.touched_by(_SINCE, _UNTIL))
        return rows.drop(_SINCE, _UNTIL)

    def _current_rows(
        self,
        table: Table,
        folders: list[_DataDirectory],
        key_filter: Callable = _identity,
        periods: Periods | None = None,
    ) -> DataFrame:
        """Return the latest row per key by merging deltas into each partition's base directory.

        Keys are unique within a directory and newer directories take precedence, so the base
        (oldest) directory only needs an anti join against the deltas.
        """
        bases = list(
            {folder.partition: folder for folder in reversed(folders)}.values()
        )
        deltas = sorted(set(folders) - set(bases))
        if not table.version or not deltas:
            return key_filter(self._scan(table, folders, periods))
        base_df, delta_df = (
            key_filter(self._scan(table, dirs, periods)) for dirs in (bases, deltas)
        )
        unchanged_df = _join_on_key(table, base_df, delta_df, "anti")
        if len(deltas) > len({folder.partition for folder in deltas}):
            delta_df = latest_per_key(delta_df, table.key, table.version)
        return unchanged_df.unionByName(delta_df)

    def _write(
        self, table: Table, rows: DataFrame, regroup: bool = False
    ) -> list[_DataDirectory]:
        path = f"{table.name}/{uuid.uuid4().hex}"
        observation = Observation()
        part_cols = (
            {}
            if table.partition is None
            else {_PARTITION_COLUMN: expr(table.partition)}
        )
        rows = rows.withColumns(part_cols)
        if part_cols or regroup:
            # Coalesce each small partition into one file and split large ones across tasks.
            rows = rows.hint("rebalance", *part_cols)
        metric_exprs = [count("*").alias("n_rows")]
        options = {}
        if table.time:
            bounds = {_SINCE: table.since or table.time, _UNTIL: table.time}
            rows = rows.withColumns(
                {name: to_epoch_micros(col(t)) for name, t in bounds.items()}
            )
            rows = rows.sortWithinPartitions(*part_cols, _UNTIL)
            options = _SMALL_PAGE_OPTIONS
            metric_exprs.append(F.max(_UNTIL).alias("latest"))
        writer = rows.observe(observation, *metric_exprs).write.options(**options)
        writer.partitionBy(*part_cols).parquet(f"{self._root.path}/{path}")
        if not (metrics := observation.get)["n_rows"]:
            return []
        folders = [
            _DataDirectory(
                table.name,
                partition,
                folder,
                self._root.bytes_in(folder),
                metrics.get("latest"),
            )
            for partition, folder in self._paths_by_label(table, path).items()
        ]
        self._folders += folders
        self._written.add(table)
        return folders

    def _paths_by_label(self, table: Table, path: str) -> dict[str, str]:
        if table.partition is None:
            return {"": path}
        names = self._root.names_like(f"{path}/{_PARTITION_COLUMN}=*")
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{path}/{name}"
            for name in names
        }

    def _merge_folders(self, table: Table, groups: list[list[_DataDirectory]]) -> None:
        """Compact each group of directories from the same partition into a single directory."""
        if merged := {folder for group in groups if len(group) > 1 for folder in group}:
            oldest_first = [folder for folder in self._folders if folder in merged]
            self._write(table, self._current_rows(table, oldest_first), regroup=True)
            self._folders = [folder for folder in self._folders if folder not in merged]


def _get_commit_path(commit_number: int) -> str:
    return f"{_COMMITS_DIR}/{commit_number:012d}.json"


def _join_on_key(
    table: Table, rows: DataFrame, others: DataFrame, how: str, *more
) -> DataFrame:
    """Join on the table key using null-safe equality.

    Extra join conditions in ``more`` can reference the right side's version as ``_version``.
    """
    join_keys = (col(name).alias(f"_{name}") for name in table.key)
    others = others.select(
        *join_keys, struct(*table.version if more else ()).alias("_version")
    )
    key_conditions = (col(name).eqNullSafe(col(f"_{name}")) for name in table.key)
    return rows.join(others, [*key_conditions, *more], how)


def _select_dirs_to_compact(
    table: Table, folders: list[_DataDirectory]
) -> list[_DataDirectory]:
    """Return the newest directories of a partition if they are due for compaction.

    A directory larger than all newer ones combined is skipped, so a row is rewritten only when the
    data around it has doubled. Unversioned tables have no superseded rows to drop, so only their
    small directories are candidates.
    """
    candidates = [d for d in folders if table.version or d.size < _SMALL_FOLDER_BYTES]
    if len(candidates) <= MAX_FOLDERS_PER_PARTITION:
        return []
    while candidates and candidates[0].size > sum(d.size for d in candidates[1:]):
        del candidates[0]
    return candidates
