"""Idempotent ingestion of a feed, regardless of how often or how late rows are redelivered.

A *ledger* is a stored table of all rows ingested so far, ordered by arrival time. A redelivered row
keeps its original ``received_at``, so only the Parquet pages around that timestamp are scanned,
and a row newer than everything in the ledger needs no lookup.
"""

from pyspark.sql import DataFrame

from tallywake.sources.store import Store, Table


def define_ledger_table(name: str, key: str, other_columns: str) -> Table:
    """Define a ledger table with the ``key`` column, ``received_at`` and ``other_columns``."""
    schema = (
        f"{key} bigint not null, received_at timestamp_ntz not null, {other_columns}"
    )
    week_partition = "trunc(date(received_at), 'week')"
    return Table(name, schema, key=(key,), partition=week_partition, time="received_at")


def filter_new_rows(store: Store, ledger: Table, df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that are not already in the ledger."""
    return df.join(store.matching(ledger, df), list(ledger.key), "anti")
