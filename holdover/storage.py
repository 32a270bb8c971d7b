"""Parquet table storage on any file system that Spark is configured for."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from holdover.session import temporary_settings

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Compression codec for tables that only this library reads.
INTERNAL_CODEC = "zstd"
_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "scoped_folders", default=None
)


class Folder:
    """A folder on a Hadoop-compatible file system: local, HDFS or an object store.

    Each instance tracks the entries it created and can delete only those.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(
            spark.sparkContext._jvm, "org.apache.hadoop.fs.Path"
        )
        self._files = self._at("").getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._created: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def is_file(self) -> bool:
        return self._files.isFile(self._at(""))

    def stored_bytes(self, name: str = "") -> int:
        return self._files.getContentSummary(self._at(name)).getLength()

    def parquet_rows(self) -> int:
        """Return the row count of the Parquet file at this path, reading only its footer."""
        sc = self.spark.sparkContext
        open_file = getattr(sc._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open
        reader = open_file(sc._jsc.hadoopConfiguration(), self._at(""))
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self.has(""):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(""))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make(self) -> None:
        self._files.mkdirs(self._at(""))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a hidden temporary file and renaming it."""
        temp_path = self._at(f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(
                f"{self / name} was written by another run of the same job"
            )
        self._created.add(name)

    def create_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a new table in this folder and return a DataFrame that reads from it."""
        return self._write(name, rows, "errorifexists", compression=INTERNAL_CODEC)

    def create_partitions(
        self,
        name: str,
        rows: DataFrame,
        column: str,
        partitioned_df: DataFrame | None = None,
    ) -> None:
        """Write ``rows`` to a new table partitioned by ``column``. A small partition is written as a single file.

        Args:
            partitioned_df: Additional rows from files already partitioned by ``column``. They are not shuffled.
        """
        rows = rows.hint("rebalance", column)
        rows = rows if partitioned_df is None else partitioned_df.unionByName(rows)
        rows.write.partitionBy(column).parquet(self / name)
        self._created.add(name)

    def write_table(self, name: str, rows: DataFrame, **options: str) -> DataFrame:
        """Write a table like ``create_table``, but overwrite any earlier attempt so the write is safe to retry."""
        return self._write(name, rows, "overwrite", **options)

    def create_temporary(self, prefix: str) -> str:
        """Create a subfolder that is deleted when the application exits, and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._at(name))
        self._files.deleteOnExit(self._at(name))
        self._created.add(name)
        return self / name

    def remove_created(self, keep: Collection[str] = ()) -> None:
        """Delete the files and tables that this instance created, except those named in ``keep``."""
        for name in self._created - set(keep):
            self._files.delete(self._at(name), True)
            self._files.cancelDeleteOnExit(self._at(name))
            self._created.remove(name)

    def _write(
        self, name: str, rows: DataFrame, mode: str, **options: str
    ) -> DataFrame:
        writer = rows.write.mode(mode).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.options(**options).parquet(self / name)
        self._created.add(name)
        return self.spark.read.schema(rows.schema).parquet(self / name)

    def _at(self, name: str):
        return self._hadoop_path(self / name)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is not None:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="holdover-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> Folder:
    """Create a scratch folder inside the shared folder. It is deleted when the application exits."""
    return Folder(
        spark, Folder(spark, get_shared_folder(spark)).create_temporary("holdover")
    )


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to a scratch table, which truncates their lineage and survives executor loss.

    The table is deleted when the innermost ``scratch_scope`` exits or, outside any scope, when the application exits.
    """
    return _create_scoped_folder(rows.sparkSession).create_table("rows", rows)


def materialise_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``compute``, then immediately delete its intermediate scratch tables."""
    folder = _create_scoped_folder(spark)
    with scratch_scope():
        return folder.create_table("rows", compute())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that this thread created with ``materialise`` inside the scope."""
    folders: list[Folder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove_created()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions. Lineage is preserved, so lost blocks are recomputed."""
    # Without this, Spark does not coalesce the small partitions of a cached plan, and each would become a file.
    with temporary_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_scoped_folder(spark: SparkSession) -> Folder:
    shared_folder = Folder(spark, get_shared_folder(spark))
    if (scope_folders := _scoped_folders.get()) is not None:
        scope_folders.append(shared_folder)
    return Folder(spark, shared_folder.create_temporary("holdover"))
