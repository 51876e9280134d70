"""Stored tables: replace-in-full writes and versioned snapshots.

``replace_table`` publishes a result as the newest version of a stored table
and reads it back, which is how the report jobs publish tables
that later jobs read.  Nothing is overwritten or deleted: each publication is
a new complete folder, and readers take the newest complete one.

``current_table`` keeps what is computed from the files of a data folder for as long
as these files stay the same.

``SnapshotTable`` keeps numbered, complete Parquet snapshots of a table in one
folder.  A writer produces version ``n + 1`` next to version ``n`` and the
version becomes visible only when Spark has written its ``_SUCCESS`` marker, so
a reader never sees a half-written table and an interrupted writer leaves the
previous version intact.  Incremental jobs (merges, streams) use it to update a
table in place without a transactional table format.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.config import store_path

_VERSION = re.compile(r"^v(\d{8})$")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, jpath, _ = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] | None = None, mode: str = "errorifexists"
) -> None:
    """Write Parquet to a new path; an existing path is an error unless the caller chooses a mode."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(
    spark: SparkSession, df: DataFrame, name: str, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Publish ``df`` as the newest version of the stored table ``name`` and return the stored rows."""
    table = SnapshotTable(spark, store_path(spark, name))
    version = table.commit(df, partition_by=partition_by)
    return table.read(version)


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """A mark that changes when any file below ``paths`` is added, removed, moved or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    found = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)").alias("file")).agg(
        F.count("file").alias("n"), F.coalesce(F.sum("file"), F.lit(0)).alias("total")).first()
    return f"{found.n}_{int(found.total) % (1 << 64):016x}"


def current_table(spark: SparkSession, name: str, inputs: Sequence[str], build: Callable[[], DataFrame],
                  rebuild: bool = False) -> DataFrame:
    """The stored rows of ``build()``, computed anew only if the files ``inputs`` have changed since.

    Every state of the inputs has a folder of its own, so data folders never share a table.
    """
    table = SnapshotTable(spark, store_path(spark, "current", name, fingerprint(spark, inputs)))
    version = 0 if rebuild else table.latest_version()
    return table.read(version or table.commit(build()))


class SnapshotTable:
    """A table kept as numbered complete snapshots under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def all_folders(self) -> list[int]:
        """Numbers of every version folder, complete or not."""
        return sorted(int(m.group(1)) for n in list_children(self.spark, self.path) if (m := _VERSION.match(n)))

    def versions(self) -> list[int]:
        found = []
        for name in list_children(self.spark, self.path):
            m = _VERSION.match(name)
            if m and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                found.append(int(m.group(1)))
        return sorted(found)

    def latest_version(self) -> int:
        v = self.versions()
        return v[-1] if v else 0

    def version_path(self, version: int) -> str:
        return f"{self.path}/v{version:08d}"

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        if v == 0:
            return None
        return self.spark.read.parquet(self.version_path(v))

    def next_version(self) -> int:
        """A version number above every folder present, so no earlier folder is ever written again."""
        folders = self.all_folders()
        return (folders[-1] if folders else 0) + 1

    def commit(self, df: DataFrame, version: int | None = None, partition_by: Sequence[str] | None = None) -> int:
        """Write ``df`` as a new version folder and return its number."""
        v = self.next_version() if version is None else version
        write_table(df, self.version_path(v), partition_by)
        return v
