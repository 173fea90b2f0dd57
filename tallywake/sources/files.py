"""Path utilities for any file system Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession


class HadoopPath:
    """A file or folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _at(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self) -> bool:
        return self._fs.isFile(self._at(""))

    def names_like(self, pattern: str) -> list[str]:
        """Return the names of files and folders matching a relative glob pattern."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._at(pattern))
        ]

    def bytes_in(self, folder: str) -> int:
        return self._fs.getContentSummary(self._at(folder)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists.

        A race between two writers is only detected where rename refuses to overwrite, as on HDFS.
        On S3 and local disks, both writes may succeed.
        """
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._at(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")


def new_work_folder(spark: SparkSession, job: str) -> str:
    """An unused path for one run of a job, in the shared folder ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = _local_work_root()
    return f"{checkpoint_dir.rstrip('/')}/{job}-{uuid.uuid4().hex}"


class WorkFolder(HadoopPath):
    """A new work folder owned by the current run, which can safely delete its contents."""

    def __init__(self, spark: SparkSession, job: str):
        super().__init__(spark, new_work_folder(spark, job))

    def remove(self, subfolder: str) -> None:
        relative_path = subfolder.removeprefix(f"{self.path}/")
        if relative_path == subfolder or ".." in relative_path.split("/"):
            raise ValueError(f"{subfolder} does not lie in {self.path}")
        if not self._fs.delete(self._at(relative_path), True):
            raise OSError(f"could not remove {subfolder}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    The result is computed once and survives executor loss.
    """
    folder = new_work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@cache
def _local_work_root() -> str:
    return tempfile.mkdtemp(prefix="tallywake-")
