"""Incremental, reversible line deduplication: removes lines that occur in many documents.

The index has three tables, updated in a single commit: the line keys of each document, the exact
document frequency of each key, and one cuckoo filter per shard of the keys common enough to be
dropped. A key is added to its filter when its count reaches the threshold and removed when the
count falls below it, so deleting documents can restore lines.

The filters rule out nearly all other lines map-side, where a bounded list of the most frequent keys
also confirms filter hits. Only documents with a hit that the list cannot resolve are shuffled and
checked against the exact counts. Filters too large to broadcast stay on the executors; the line
keys are then shuffled to them, and all documents are joined to the result.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    get,
    length,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    substring,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from tallywake.llm.arrays import find_run_bounds
from tallywake.llm.corpus import (
    ascii_lower,
    repartition_if_small,
    deduplicate_by_doc_id,
    text_or_empty,
)
from tallywake.llm.cuckoo import CuckooFilter
from tallywake.llm.groups import MAX_BROADCAST_GROUPS, join_groups
from tallywake.llm.tables import DOCUMENTS
from tallywake.sources.files import HadoopPath, materialize, new_work_folder
from tallywake.sources.store import Store, Table

MIN_DOCS = 10
MIN_CHARS = 1
N_SHARDS = 256
MAX_BROADCAST_BYTES = 2**27
MAX_BROADCAST_KEYS = MAX_BROADCAST_GROUPS
LINES_PER_TASK = 2**21

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SETTINGS_FILE = "settings.json"
_FILTER_SCHEMA = "shard bigint, slots binary"
_FLAGGED_LINES_SCHEMA = "lines array<string>, keys array<binary>, listed array<boolean>"


def _define_index_table(name: str, key_ddl: str, value_ddl: str) -> Table:
    return Table(
        name,
        f"{key_ddl}, {value_ddl}, revision bigint",
        (key_ddl.split()[0],),
        ("revision",),
    )


_DOCUMENTS = _define_index_table("documents", "doc_id bigint", "keys array<binary>")
_COUNTS = _define_index_table(
    "counts", "key binary", "n_docs bigint, was_common boolean"
)
_FILTERS = _define_index_table("filters", "shard bigint", "slots binary")


class LineIndex:
    """An incremental index of the common lines in a set of documents, stored in ``folder``.

    Text is split on ``\\n``; null or empty text is one empty line. A line's key is the first 128
    bits of its SHA-256 after trimming ASCII whitespace and lowercasing A-Z. A line is common if it
    has at least ``min_chars`` code points once trimmed and occurs in at least ``min_docs`` distinct
    documents. Rows with a null id are dropped, rows are deduplicated by id, and other columns are
    ignored.

    Settings are fixed when the index is created. Each shard's common keys must fit in one task.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_docs: int = MIN_DOCS,
        min_chars: int = MIN_CHARS,
        shards: int = N_SHARDS,
    ):
        if min_docs < 1:
            raise ValueError("min_docs must be at least 1")
        self._spark, self._folder = spark, folder
        self._min_docs = min_docs
        self._min_chars = min_chars
        self._shards = shards
        settings = json.dumps(
            {"min_docs": min_docs, "min_chars": min_chars, "shards": shards}
        )
        if not HadoopPath(spark, f"{folder}/{_SETTINGS_FILE}").exists():
            HadoopPath(spark, folder).publish_text(_SETTINGS_FILE, settings)
        elif (
            stored := HadoopPath(spark, folder).read_text(_SETTINGS_FILE)
        ) != settings:
            raise ValueError(f"the index in {folder} was made with {stored}")

    def insert(self, docs: DataFrame) -> None:
        """Upsert ``docs(doc_id, text)`` into the index by id. Replaying a batch is idempotent."""
        keys = sort_array(array_compact(self._keys())).alias("keys")
        # Spark's built-in array_distinct takes quadratic time on binary values.
        distinct_keys = F.filter(
            "keys", lambda key, i: ~key.eqNullSafe(get("keys", i - 1))
        )
        self._replace(
            _split_lines(docs).select("doc_id", keys).withColumn("keys", distinct_keys)
        )

    def delete(self, doc_ids: DataFrame) -> None:
        """Remove documents from the index by ``doc_id``. Unknown ids are ignored."""
        ids = doc_ids.select("doc_id").dropna().distinct()
        self._replace(ids.withColumn("keys", array().cast("array<binary>")))

    def clean(self, docs: DataFrame) -> DataFrame:
        """Drop common lines from any documents, returning ``doc_id, n_lines, n_dropped, text``."""
        store = Store(self._spark, self._folder)
        common_keys = materialize(self._common(store), "common-lines")

        dropped_indices = coalesce("dropped", array().cast("array<int>"))
        retained_indices = array_except(_line_numbers(), dropped_indices)
        return self._in_filters(store, _split_lines(docs), common_keys).select(
            "doc_id",
            size("lines").cast("long").alias("n_lines"),
            size(dropped_indices).cast("long").alias("n_dropped"),
            concat_ws(
                "\n", transform(retained_indices, lambda line: get("lines", line))
            ).alias("text"),
        )

    def _keys(self) -> Column:
        """Return the key of each element of ``lines``, or null for lines that are too short."""
        return transform(transform("lines", _strip_whitespace), self._key)

    def _key(self, stripped: Column) -> Column:
        digest = unhex(substring(sha2(ascii_lower(stripped), 256), 1, 32))
        return when(length(stripped) >= self._min_chars, digest)

    def _sharded(self, keys: DataFrame) -> DataFrame:
        shard = pmod(xxhash64(lit("shard"), "key"), self._shards)
        return keys.withColumns({"shard": shard, "hash": xxhash64("key")})

    def _common(self, store: Store) -> DataFrame:
        return (
            store.read(_COUNTS)
            .filter(col("n_docs") >= self._min_docs)
            .select("key", "n_docs")
        )

    def _replace(self, documents: DataFrame) -> None:
        store = Store(self._spark, self._folder)
        old_documents, old_counts, old_filters = map(
            store.read, (_DOCUMENTS, _COUNTS, _FILTERS)
        )

        def write(table: Table, df: DataFrame) -> DataFrame:
            return store.insert(
                table, df.withColumn("revision", lit(store.commit_number + 1))
            )

        def to_count_deltas(df: DataFrame, sign: int) -> DataFrame:
            return df.select(explode("keys").alias("key"), lit(sign).alias("change"))

        documents = write(_DOCUMENTS, documents)
        replaced = old_documents.join(documents, "doc_id", "semi")
        deltas = to_count_deltas(documents, 1).union(to_count_deltas(replaced, -1))
        deltas = (
            deltas.groupBy("key")
            .agg(F.sum("change").alias("change"))
            .filter("change != 0")
        )
        previous_count = coalesce("n_docs", lit(0))
        counts = deltas.join(
            old_counts.join(deltas, "key", "semi"), "key", "left"
        ).withColumns(
            {
                "n_docs": previous_count + col("change"),
                "was_common": previous_count >= self._min_docs,
            }
        )
        counts = write(_COUNTS, counts)

        threshold_crossings = counts.filter(
            col("was_common") != (col("n_docs") >= self._min_docs)
        )
        by_shard = (
            self._sharded(threshold_crossings)
            .groupBy("shard")
            .cogroup(old_filters.groupBy("shard"))
        )
        filters = materialize(
            by_shard.applyInArrow(_update_filter, _FILTER_SCHEMA), "line-filters"
        )
        if full_shards := [
            row.shard
            for row in filters.filter("slots is null").select("shard").collect()
        ]:
            members = self._sharded(self._common(store)).filter(
                col("shard").isin(full_shards)
            )
            rebuilt = members.groupBy("shard").applyInArrow(
                _build_filter, _FILTER_SCHEMA
            )
            filters = filters.filter("slots is not null").union(rebuilt)
        write(_FILTERS, filters)
        store.commit()

    def _in_filters(
        self, store: Store, docs: DataFrame, common_keys: DataFrame
    ) -> DataFrame:
        """Return ``doc_id, lines, dropped``, marking filter hits confirmed by ``common_keys``.

        The filters are broadcast only if their total size is at most ``MAX_BROADCAST_BYTES``.
        """
        filters = store.read(_FILTERS).select("shard", "slots")
        n_bytes = filters.agg(F.sum(octet_length("slots"))).first()[0] or 0
        if n_bytes <= MAX_BROADCAST_BYTES:
            lines = docs.select(
                "doc_id", posexplode_outer("lines").alias("line", "text")
            )
            lines = lines.withColumn("stripped", _strip_whitespace(col("text")))
            lines = lines.withColumn("key", self._key(col("stripped"))).drop("stripped")
            return _confirm_hits_by_broadcast(
                self._sharded(lines), filters, common_keys
            )
        lines = self._sharded(_explode_line_keys(docs, self._keys()))
        candidates = _probe_filters_by_shard(lines, filters).select(
            "doc_id", "line", "key"
        )
        return _confirm_hits_by_join(
            docs, materialize(candidates, "suspect-lines"), common_keys
        )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents and report line counts and cleaned-text hashes."""
    docs = DOCUMENTS.read(spark, data_dir)
    index = LineIndex(spark, new_work_folder(spark, "lines"))
    index.insert(docs)
    return index.clean(docs).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def _split_lines(docs: DataFrame) -> DataFrame:
    docs = repartition_if_small(deduplicate_by_doc_id(docs.select("doc_id", "text")))
    return docs.select("doc_id", split(text_or_empty(), "\n").alias("lines"))


def _strip_whitespace(line: Column) -> Column:
    return trim(line, lit(_WHITE_SPACE))


def _line_numbers() -> Column:
    return sequence(lit(0), size("lines") - 1)


def _explode_line_keys(docs: DataFrame, keys: Column) -> DataFrame:
    lines = docs.select("doc_id", posexplode_outer(keys).alias("line", "key"))
    return lines.filter(col("key").isNotNull())


def _confirm_hits_by_broadcast(
    lines: DataFrame, filters: DataFrame, common_keys: DataFrame
) -> DataFrame:
    """Confirm filter hits against the ``MAX_BROADCAST_KEYS`` most frequent keys.

    If there are more common keys than that, a first pass materializes the documents with an
    unconfirmed hit, and only those are joined to ``common_keys``.
    """
    top_keys = (
        common_keys.orderBy(desc("n_docs"), "key")
        .limit(MAX_BROADCAST_KEYS)
        .toArrow()["key"]
    )
    dropped = F.filter(_line_numbers(), lambda line: get("listed", line))
    docs = _flag_common_lines(lines, filters, top_keys).withColumn("dropped", dropped)
    is_truncated = lit(len(top_keys) == MAX_BROADCAST_KEYS)
    needs_join = is_truncated & (size(array_compact("keys")) > size("dropped"))
    unresolved = materialize(
        docs.filter(needs_join).select("doc_id", "lines", "keys"), "suspect-texts"
    )
    joined = _confirm_hits_by_join(
        unresolved, _explode_line_keys(unresolved, col("keys")), common_keys
    )
    return (
        docs.filter(~needs_join)
        .select("doc_id", "lines", "dropped")
        .unionByName(joined)
    )


def _confirm_hits_by_join(
    docs: DataFrame, candidates: DataFrame, common_keys: DataFrame
) -> DataFrame:
    dropped = join_groups(candidates, common_keys, "key", "n_docs")
    dropped = dropped.groupBy("doc_id").agg(collect_list("line").alias("dropped"))
    return docs.select("doc_id", "lines").join(dropped, "doc_id", "left")


def _build_filter_row(keys: pa.Table, slots: bytes | None) -> pa.Table:
    shard = keys["shard"][:1]
    return pa.table(
        {"shard": shard, "slots": pa.array([slots] * len(shard), pa.binary())}
    )


def _build_filter(members: pa.Table) -> pa.Table:
    return _build_filter_row(
        members, CuckooFilter.holding(members["hash"].to_numpy()).to_bytes()
    )


def _update_filter(crossing: pa.Table, stored: pa.Table) -> pa.Table:
    """Update a shard's filter. Return no row if it is unchanged, or null slots if it overflows."""
    if not len(stored):
        return _build_filter(crossing)
    shard_filter = CuckooFilter(bytearray(stored["slots"][0].as_py()))
    hashes = crossing["hash"].to_numpy()
    is_removal = crossing["was_common"].to_numpy()
    shard_filter.remove(hashes[is_removal])
    return _build_filter_row(
        crossing,
        shard_filter.to_bytes() if shard_filter.add(hashes[~is_removal]) else None,
    )


def _flag_common_lines(
    lines: DataFrame, filters: DataFrame, top_keys: pa.ChunkedArray
) -> DataFrame:
    """Flag filter hits and regroup ``lines`` into one row per document.

    ``lines`` must not have been shuffled since being exploded. ``keys`` holds the filter hits, and
    ``listed`` marks those in ``top_keys``. Text is streamed in batches of lines because Spark would
    otherwise buffer all of a task's texts while waiting for a UDF.
    """
    slots_by_shard = {row.shard: bytes(row.slots) for row in filters.collect()}
    broadcast_lookups = lines.sparkSession.sparkContext.broadcast(
        (slots_by_shard, top_keys)
    )

    def flag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots_by_shard, top_keys = broadcast_lookups.value
        for batch in _rebatch_by_document(batches):
            keys = _probe_filters(batch, slots_by_shard)["key"]
            starts = _find_document_starts(batch)
            offsets = pa.array(np.append(starts, len(batch)), pa.int32())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(starts),
                    "lines": pa.ListArray.from_arrays(offsets, batch["text"]),
                    "keys": pa.ListArray.from_arrays(offsets, keys),
                    "listed": pa.ListArray.from_arrays(
                        offsets, pc.is_in(keys, top_keys)
                    ),
                }
            )

    return lines.mapInArrow(
        flag_batches,
        f"{lines.select('doc_id').schema.toDDL()}, {_FLAGGED_LINES_SCHEMA}",
    )


def _find_document_starts(lines: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(lines["line"].to_numpy() == 0)


def _rebatch_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch lines so that no document is split across batches."""
    pending = []
    for batch in batches:
        if pending and len(starts := _find_document_starts(batch)):
            yield pa.concat_batches([*pending, batch[: starts[0]]])
            pending = [batch[starts[0] :]]
        else:
            pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def _probe_filters(lines: pa.RecordBatch, filters: dict[int, bytes]) -> pa.RecordBatch:
    """Return each line's ``key``, or null if it is not in its shard's filter."""
    shards = lines["shard"].to_numpy()
    hashes = lines["hash"].to_numpy()
    order = np.argsort(shards)
    is_hit = np.zeros(len(shards), bool)
    for start, end in pairwise(find_run_bounds(shards[order])):
        rows = order[start:end]
        if slots := filters.get(shards[rows[0]]):
            is_hit[rows] = CuckooFilter(slots).contains(hashes[rows])
    return pa.record_batch({"key": pc.if_else(is_hit, lines["key"], None)})


def _probe_filters_by_shard(lines: DataFrame, filters: DataFrame) -> DataFrame:
    """Return filter hits, salting each shard by line position to avoid skew from hot keys."""
    salt_counts = lines.groupBy("shard").agg(
        ceil(count("*") / LINES_PER_TASK).alias("n_parts")
    )
    salt_counts = materialize(salt_counts, "line-parts")
    n_salts = col("n_parts")
    salted_lines = join_groups(lines, salt_counts, "shard", "n_parts")
    salted_lines = salted_lines.withColumn(
        "part", pmod(xxhash64("doc_id", "line"), n_salts)
    )
    salted_filters = filters.join(salt_counts.toDF(*salt_counts.columns), "shard")
    salted_filters = salted_filters.withColumn(
        "part", explode(sequence(lit(0), n_salts - 1))
    )

    def probe_group(group: pa.Table, stored: pa.Table) -> pa.Table:
        if not len(stored):
            return group[:0]
        shard_filter = CuckooFilter(stored["slots"][0].as_py())
        return group.filter(shard_filter.contains(group["hash"].to_numpy()))

    cogrouped = salted_lines.groupBy("shard", "part").cogroup(
        salted_filters.groupBy("shard", "part")
    )
    return cogrouped.applyInArrow(probe_group, salted_lines.schema)
