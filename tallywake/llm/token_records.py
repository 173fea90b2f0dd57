"""Store token ids as length-delimited binary records, with a separate index for shuffled reads.

::

    <folder>/records/00000.rec    records in ascending doc_id order across shard files
    <folder>/index/*.parquet      doc_id, shard, offset, n_bytes, n_tokens of every record

    record  = length (u64), checksum of length (u32), payload, checksum of payload (u32)
    payload = doc_id (i64), doc_id non-null flag (u8), bytes per id (u8: 2 or 4), ids

Numbers are little-endian. Checksums are masked CRC-32 values (rotated right by 15 bits, plus a
constant), so data with embedded checksums does not validate by accident. Each shard is renamed to
its final path only once fully written, and the index is committed last, so the presence of the
index marks the dataset as complete.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, expr, lit, xxhash64

from tallywake.llm.arrays import chunk_slices, chunk_texts
from tallywake.llm.corpus import estimate_partition_count
from tallywake.llm.encoder import Encoder
from tallywake.llm.tables import DOCUMENTS
from tallywake.sources.files import new_work_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SHARD_TEXT_BYTES = 2**26

_INDEX_SCHEMA = (
    "doc_id bigint, shard bigint, offset bigint, n_bytes bigint, n_tokens bigint"
)
_LENGTH, _CHECKSUM, _HEADER = "<Q", "<I", "<q?B"
_CRC_MASK_DELTA = 0xA282EAD8
_READ_BYTES = 2**22


def write_token_records(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    by_word: bool = False,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize ``docs(doc_id, text)`` in full, append ``end_id`` and write one record per row.

    ``output_dir`` must be new and accessible to the executors through ``pyarrow.fs``. See
    ``Encoder`` for ``by_word``. Null or empty text produces only the end id. Rows are not
    deduplicated, because a data mix repeats documents on purpose. Rows with the same ``doc_id`` are
    ordered by text, and null ids sort first. Other columns are ignored. Empty input produces an
    empty index.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    output_dir = _to_absolute_path(output_dir)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = Encoder(tokenizer_broadcast.value, end_id, by_word)
        shard = TaskContext.get().partitionId()
        fs, path = _resolve_shard_file(output_dir, shard)
        fs.create_dir(path.rpartition("/")[0])
        # Every attempt of this task writes identical bytes, so any of them can commit the file.
        tmp_path = f"{path}.{uuid.uuid4().hex}.draft"
        offset = 0
        with fs.open_output_stream(
            tmp_path, compression=None, buffer_size=_READ_BYTES
        ) as out:
            for batch in chain([first_batch], batches):
                sequences = chain.from_iterable(
                    map(encoder.encode, chunk_texts(batch["text"]))
                )
                entries = []
                for doc_id, ids in zip(
                    batch["doc_id"].to_pylist(), sequences, strict=True
                ):
                    header = struct.pack(
                        _HEADER, doc_id or 0, doc_id is not None, encoder.width
                    )
                    n_bytes = out.write(_frame_record(header + ids))
                    entries.append((shard, offset, n_bytes, len(ids) // encoder.width))
                    offset += n_bytes
                index_columns = ["doc_id", "shard", "offset", "n_bytes", "n_tokens"]
                yield pa.record_batch(
                    [batch["doc_id"], *np.array(entries).T], index_columns
                )
        fs.move(tmp_path, path)

    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    shards = texts.repartitionByRange(
        estimate_partition_count(texts, shard_text_bytes), "doc_id"
    )
    index = shards.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_shard, _INDEX_SCHEMA
    )
    index.write.parquet(f"{output_dir}/index")


def read_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the index that holds each record's shard, offset and size."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        f"{_to_absolute_path(input_dir)}/index"
    )


def read_token_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scan each shard sequentially and return ``doc_id, start, ids`` for every record.

    ``start`` is the number of tokens in all preceding records, and ``ids`` holds little-endian
    unsigned 32-bit integers. A corrupt or truncated file fails the read.
    """
    input_dir = _to_absolute_path(input_dir)

    def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = _resolve_shard_file(input_dir, shard["shard"])
            start = shard["start"]
            remaining = shard["n_records"]
            with fs.open_input_stream(
                path, compression=None, buffer_size=_READ_BYTES
            ) as file:
                while remaining:
                    rows, stop = [], start + _READ_BYTES // 4
                    while remaining and start < stop:
                        doc_id, ids = _read_record(file, path)
                        rows.append((doc_id, start, ids))
                        start, remaining = start + len(ids) // 4, remaining - 1
                    yield _build_sequence_batch(rows, "start")

    by_shard = read_index(spark, input_dir).groupBy("shard")
    shards = by_shard.agg(
        count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens")
    )
    # The unpartitioned window is safe because it only sees one row per shard.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    tasks = shards.withColumn("start", start).repartition(max(1, shards.count()))
    return tasks.mapInArrow(scan_shards, "doc_id bigint, start bigint, ids binary")


def read_shuffled(spark: SparkSession, input_dir: str, seed: int) -> DataFrame:
    """Return ``doc_id, draw, ids`` for every record, sorted by the seeded hash ``draw``.

    Only the index is shuffled; each record is then fetched by its offset.
    """
    input_dir = _to_absolute_path(input_dir)

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["n_bytes"].to_numpy(), _READ_BYTES):
                shards, offsets, sort_keys = (
                    batch[name][chunk].to_numpy()
                    for name in ("shard", "offset", "draw")
                )
                rows = [None] * len(shards)
                for shard in np.unique(shards):
                    fs, path = _resolve_shard_file(input_dir, shard)
                    with fs.open_input_file(path) as file:
                        for row in np.flatnonzero(shards == shard):
                            file.seek(offsets[row])
                            doc_id, ids = _read_record(file, path)
                            rows[row] = (doc_id, sort_keys[row], ids)
                yield _build_sequence_batch(rows, "draw")

    index = read_index(spark, input_dir).withColumn(
        "draw", xxhash64(lit(seed), "shard", "offset")
    )
    return index.orderBy("draw").mapInArrow(
        fetch_records, "doc_id bigint, draw bigint, ids binary"
    )


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token records with the word tokenizer, then read them back and summarize them.

    Returns ``doc_id, start, n_tokens, ids_crc32``. ``output_dir`` defaults to a new work directory
    and ``tokenizer_dir`` to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    output_dir = output_dir or new_work_folder(spark, "token-records")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_records(docs, output_dir, tokenizer_path, by_word=True)
    return read_token_records(spark, output_dir).select(
        "doc_id",
        "start",
        expr("octet_length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def token_record_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export token records and return each document's token offset, token count and checksum."""
    return export_tokens(DOCUMENTS.read(spark, data_dir))


def _to_absolute_path(path: str) -> str:
    path = str(path)
    return path.rstrip("/") if re.match(r"\w+:/", path) else os.path.abspath(path)


def _resolve_shard_file(base_dir: str, shard: int) -> tuple[FileSystem, str]:
    # Convert Hadoop URIs for PyArrow: local paths are unescaped and S3 uses the s3a scheme.
    fs, root = FileSystem.from_uri(
        re.sub("^file:/+", "/", re.sub("^s3a:", "s3:", base_dir))
    )
    return fs, f"{root}/records/{shard:05d}.rec"


def _masked_crc(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack(
        _CHECKSUM, ((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF
    )


def _frame_record(payload: bytes) -> bytes:
    length = struct.pack(_LENGTH, len(payload))
    return b"".join((length, _masked_crc(length), payload, _masked_crc(payload)))


def _read_record(file: pa.NativeFile, path: str) -> tuple[int | None, bytes]:
    def read_and_verify(size: int) -> bytes:
        data = file.read(size)
        if file.read(struct.calcsize(_CHECKSUM)) != _masked_crc(data):
            raise OSError(f"{path} is damaged: a record does not match its checksum")
        return data

    payload = read_and_verify(
        *struct.unpack(_LENGTH, read_and_verify(struct.calcsize(_LENGTH)))
    )
    doc_id, has_id, width = struct.unpack_from(_HEADER, payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(_HEADER))
    return doc_id if has_id else None, ids.astype("<u4").tobytes()


def _build_sequence_batch(rows: list[tuple], order_column: str) -> pa.RecordBatch:
    schema = pa.schema(
        {"doc_id": pa.int64(), order_column: pa.int64(), "ids": pa.binary()}
    )
    return pa.record_batch(list(map(list, zip(*rows))), schema=schema)
