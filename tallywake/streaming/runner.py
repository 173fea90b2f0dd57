"""Helpers for running streaming queries and writing at-least-once input to a store exactly once."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallywake.sources.ledger import filter_new_rows
from tallywake.sources.store import Store, Table

# Process a large backlog in batches of this size, so an interruption loses little work.
FILES_PER_BATCH = 10_000

_POLL_SECONDS = 5

_log = logging.getLogger(__name__)


def start_stream(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query that checkpoints under ``output_dir``.

    With a trigger ``interval``, such as ``"15 minutes"``, the query runs until stopped. Otherwise
    it processes all available input and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = f"{output_dir}/_checkpoint"
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def await_termination(query: StreamingQuery) -> None:
    """Wait for the query to terminate, warning about each batch where the watermark drops rows."""
    terminated, last_reported_id = False, -1
    while not terminated:
        terminated = query.awaitTermination(_POLL_SECONDS)
        for batch in query.recentProgress:
            dropped = sum(
                operator.numRowsDroppedByWatermark for operator in batch.stateOperators
            )
            if dropped and batch.batchId > last_reported_id:
                _log.warning(
                    "batch %d discarded %d groups of late events",
                    batch.batchId,
                    dropped,
                )
                last_reported_id = batch.batchId


def create_deduplicating_writer(
    stream_df: DataFrame,
    store_dir: str,
    ledger: Table,
    update_fn: Callable[[Store, DataFrame], None],
) -> DataStreamWriter:
    """Create a writer that deduplicates each micro-batch and passes new events to ``update_fn``.

    Processed events are recorded in ``ledger``, which is committed atomically with the writes from
    ``update_fn``. Duplicates are therefore detected however late they arrive, and a batch replayed
    after a restart was either fully committed or not committed at all. Executors hold no state.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store = Store(batch_df.sparkSession, store_dir)
        events = batch_df.distinct()
        if store.partitions(ledger):
            # Cache for the multi-pass ledger lookup. The first batch, often the largest, is only
            # read once.
            events.persist()
        try:
            new_events = store.insert(ledger, filter_new_rows(store, ledger, events))
        finally:
            events.unpersist()
        if store.has_writes:
            update_fn(store, new_events)
            store.commit()

    return stream_df.writeStream.foreachBatch(process_batch)
