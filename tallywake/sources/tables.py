"""Source tables and their schemas.

Each table is stored as ``<name>.parquet`` in a data directory, either as a single file or as a
directory of files. Timestamps have no time zone and are interpreted as UTC.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallywake.sources.files import HadoopPath

# By default, a file stream ignores files modified more than a week before the newest one.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Source:
    """A Parquet source that supports batch and streaming reads."""

    name: str
    schema: str

    def path_in(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its default path under ``data_dir``."""
        return self.read_from(spark, self.path_in(data_dir))

    def read_from(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the file or directory at ``path`` with the table's schema."""
        return spark.read.schema(self.schema).parquet(path)

    def stream_from(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the files at ``path``, oldest first. Micro-batch size is unlimited by default."""
        reader = spark.readStream.schema(self.schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if HadoopPath(spark, path).is_file():
            # Disable partition discovery, which only accepts directories.
            reader = reader.option("recursiveFileLookup", True)
        return reader.parquet(path)


ACTIVITY_LOG = Source(
    "activity_log",
    "event_id bigint, user_id bigint, app_id bigint, event_type string, ts timestamp_ntz,"
    " received_at timestamp_ntz, amount_cents bigint, props string",
)
APPS = Source("apps", "app_id bigint, app_name string, platform string")
EVENTS = Source(
    "events",
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,"
    " props string",
)
PROFILE_CHANGES = Source(
    "profile_changes",
    "change_id bigint, user_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz,"
    " is_deleted boolean, display_name string, segment string, market string",
)
UPLOAD_LINES = Source(
    "upload_lines",
    "line_id bigint, file_name string, received_at timestamp_ntz, raw_line string",
)

REGION = Source("region", "r_regionkey int, r_name string")
NATION = Source("nation", "n_nationkey int, n_name string, n_regionkey int")
CUSTOMER = Source(
    "customer",
    "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
)
PART = Source(
    "part",
    "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,"
    " p_retailprice double",
)
SUPPLIER = Source(
    "supplier", "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double"
)
ORDERS = Source(
    "orders",
    "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,"
    " o_orderdate timestamp_ntz, o_orderpriority string",
)
LINEITEM = Source(
    "lineitem",
    "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,"
    " l_extendedprice double, l_discount double, l_tax double, l_returnflag string,"
    " l_linestatus string, l_shipdate timestamp_ntz",
)
