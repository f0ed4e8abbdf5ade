"""Utilities for folders and small files on the cluster's configured file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from reelgate.session import override_conf


class Folder:
    """A path on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def is_file(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.isFile(path)

    def create(self) -> "Folder":
        filesystem, path = self._resolve()
        filesystem.mkdirs(path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        filesystem, path = self._resolve()
        if not filesystem.exists(path):
            return []
        names = (status.getPath().getName() for status in filesystem.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: "Folder") -> None:
        filesystem, path = self._resolve()
        if not filesystem.rename(path, target._resolve()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file in this folder, or None if it does not exist."""
        filesystem, path = (self / name)._resolve()
        if not filesystem.exists(path):
            return None
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> "OwnFolder":
        """Write a new file atomically, so that readers never see partial contents."""
        temp_file = self / f".{name}.{uuid.uuid4().hex}"
        filesystem, path = temp_file._resolve()
        stream = filesystem.create(path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_file = OwnFolder(self.spark, (self / name).path)
        temp_file.move_to(target_file)
        return target_file

    def new_child(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subfolder that no other run uses."""
        return OwnFolder(self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")


class OwnFolder(Folder):
    """A folder or file created by this run. Only these paths can be deleted."""

    def remove(self) -> None:
        filesystem, path = self._resolve()
        filesystem.delete(path, True)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelgate-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def create_workspace(spark: SparkSession, prefix: str) -> OwnFolder:
    """Return a unique working folder on shared storage."""
    return get_shared_folder(spark).new_child(prefix)


def table_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer without dictionary encoding: values rarely repeat, so it doubles write time and saves no space."""
    return rows.write.format("parquet").option("parquet.enable.dictionary", "false")


def materialize(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write ``rows`` to a new table on shared storage, which survives executor loss, and read it back.

    This truncates the lineage and, unlike a checkpoint, gives the planner accurate size statistics.
    """
    table_folder = folder or create_workspace(rows.sparkSession, "table")
    table_writer(rows).save(table_folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(table_folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    # By default Spark does not coalesce small shuffle partitions in a cached plan.
    with override_conf(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
