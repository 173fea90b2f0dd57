"""Command-line interface for running reports, loads and streams and maintaining stored tables."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywake.catalog import JOBS, READERS, STORED_TABLES, STREAMS
from tallywake.ingest.erasure import erase_users, store_events
from tallywake.ingest.profiles import merge_profile_changes
from tallywake.ingest.sales_facts import load_sales
from tallywake.ingest.uploads import load_uploads
from tallywake.sources.files import HadoopPath
from tallywake.sources.store import Store
from tallywake.sources.tables import ACTIVITY_LOG, PROFILE_CHANGES
from tallywake.streaming.runner import await_termination

# By default, Spark's text formats truncate timestamps to milliseconds and trim CSV values.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_OUTPUT_FORMATS = {
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        "header": True,
        "escape": '"',
        **_TIMESTAMP_OPTIONS,
        **_PRESERVE_WHITESPACE_OPTIONS,
    },
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallywake").setLevel(logging.INFO)
    args.command(args)


def _list_jobs(args: Namespace) -> None:
    """List the jobs that `run` accepts."""
    for name, job in args.jobs.items():
        print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: Namespace) -> None:
    """Run one job on a directory of input tables."""
    _output_result(args.jobs[args.job](get_spark_session(), args.data), args)


def _load_uploads(args: Namespace) -> None:
    """Incrementally load new uploaded lines into a store."""
    load_uploads(get_spark_session(), args.input, args.store)


def _merge_profiles(args: Namespace) -> None:
    """Merge one batch of profile changes into a store."""
    merge_profile_changes(
        PROFILE_CHANGES.read_from(get_spark_session(), args.input), args.store
    )


def _store_events(args: Namespace) -> None:
    """Insert activity events into a table that supports user erasure."""
    store_events(ACTIVITY_LOG.read_from(get_spark_session(), args.input), args.store)


def _erase_users(args: Namespace) -> None:
    """Erase users deleted in a batch of profile changes and print stale directories to remove."""
    erase_users(
        PROFILE_CHANGES.read_from(get_spark_session(), args.input),
        _validate_store_dir(args.store),
        print,
    )


def _load_sales(args: Namespace) -> None:
    """Load or reload order lines into a sales table."""
    load_sales(get_spark_session(), args.data, args.store, args.months)


def _start_stream(args: Namespace) -> None:
    """Start or resume a stream."""
    trigger_options = {"files_per_batch": args.files_per_batch, "every": args.every}
    overrides = {
        name: value for name, value in trigger_options.items() if value is not None
    }
    await_termination(
        STREAMS[args.stream](get_spark_session(), args.input, args.store, **overrides)
    )


def _read_store(args: Namespace) -> None:
    """Show or export a table written by a batch load or stream."""
    _output_result(
        READERS[args.table](get_spark_session(), _validate_store_dir(args.store)), args
    )


def _compact_store(args: Namespace) -> None:
    """Compact a store by dropping old row versions and print its unreferenced directories."""
    store = Store(get_spark_session(), _validate_store_dir(args.store))
    for table in STORED_TABLES:
        store.compact(table)
    store.commit()
    for table in STORED_TABLES:
        for folder in store.unused_folders(table):
            print(folder)


def get_spark_session() -> SparkSession:
    """Return the active session, or create one with the Spark UI disabled."""
    builder = SparkSession.builder.appName("tallywake").config(
        "spark.ui.enabled", "false"
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def _validate_store_dir(store_dir: str) -> str:
    """Exit if ``store_dir`` does not exist, so a mistyped path is not read as an empty store."""
    if not HadoopPath(get_spark_session(), store_dir).exists():
        raise SystemExit(f"there is no store at {store_dir}")
    return store_dir


def _output_result(df: DataFrame, args: Namespace) -> None:
    if args.out is None:
        df.show(truncate=False)
    else:
        df.write.format(args.format).options(**_OUTPUT_FORMATS[args.format]).save(
            args.out
        )


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser(jobs: Mapping[str, Callable]) -> ArgumentParser:
    data_opts, input_opts, store_opts, output_opts = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    data_opts.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    input_opts.add_argument(
        "--input", required=True, help="a Parquet file or a folder of them"
    )
    store_opts.add_argument(
        "--store", required=True, help="the folder that keeps the job's tables"
    )
    output_opts.add_argument(
        "--out", help="a new folder for the result; without it, show a few rows"
    )
    output_opts.add_argument("--format", choices=_OUTPUT_FORMATS, default="parquet")

    parser = ArgumentParser(prog="tallywake", description=__doc__)
    parser.set_defaults(jobs=jobs)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", _list_jobs)
    add_command("run", _run_job, data_opts, output_opts).add_argument(
        "job", choices=jobs, metavar="JOB"
    )
    add_command("load-uploads", _load_uploads, input_opts, store_opts)
    add_command("merge-profiles", _merge_profiles, input_opts, store_opts)
    add_command("store-events", _store_events, input_opts, store_opts)
    add_command("erase-users", _erase_users, input_opts, store_opts)
    sales_parser = add_command("load-sales", _load_sales, data_opts, store_opts)
    sales_parser.add_argument(
        "--months", nargs="+", type=_parse_month, help="such as 1995-01; by default all"
    )
    stream_parser = add_command("stream", _start_stream, input_opts, store_opts)
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="such as '15 minutes'; without it, catch up and end"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files that one batch takes"
    )
    add_command("read", _read_store, store_opts, output_opts).add_argument(
        "table", choices=READERS
    )
    add_command("compact", _compact_store, store_opts)
    return parser
