"""A folder of tracker tables with versioned and partition-replaced writes.

No table format (Delta, Iceberg) is assumed, and Spark cannot safely
overwrite a path it is reading.  So:

* a *versioned* table is written to ``<root>/<name>/v=<key>/n=<number>``, a new
  folder for every write; readers take the newest completed one (Spark's
  ``_SUCCESS`` marker) of the latest version.  Nothing readable is removed or
  overwritten, so a write that fails, also one of a version that exists, leaves
  the table as it was.  Replaced folders stay until someone deletes them;
* an *appended* table is partitioned (by date, or by batch) and written with
  dynamic partition overwrite, so re-running a date or replaying a batch
  replaces its partitions instead of adding rows twice.  Every partition
  written holds one blank row, which readers skip: a date whose rerun has no
  rows is thereby replaced as well, and a table without rows has a schema.

Listing goes through the Hadoop FileSystem of the path, so the same code
works on local disk, HDFS or an object store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS = "_SUCCESS"
BLANK = "_blank"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- filesystem helpers -------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    # -- versioned tables ---------------------------------------------------
    def _writes(self, name: str) -> list[tuple[int, str, str, str]]:
        """All writes of a versioned table as (number, key, since, path), in the order they began."""
        writes = []
        for version in self._children(self.path(name)):
            for folder in self._children(f"{self.path(name)}/{version}"):
                number, _, since = folder.removeprefix("n=").partition(",since=")
                writes.append((int(number), version[2:], since or version[2:], f"{self.path(name)}/{version}/{folder}"))
        return sorted(writes)

    def _current(self, name: str) -> dict[str, str]:
        """Path of every version that holds: its last completed write, unless a later one replaced its period."""
        current: dict[str, str] = {}
        for _, key, since, path in self._writes(name):
            if self.exists(f"{path}/{SUCCESS}"):
                current = {k: p for k, p in current.items() if not since <= k < key} | {key: path}
        return current

    def versions(self, name: str) -> list[str]:
        """Keys of the versions that hold, in key order."""
        return sorted(self._current(name))

    def latest_version(self, name: str, before: str | None = None) -> str | None:
        """The newest version that holds, or the newest one with a key below ``before``."""
        keys = [k for k in self.versions(name) if before is None or k < before]
        return keys[-1] if keys else None

    def write_version(self, df: DataFrame, name: str, key: str, since: str | None = None) -> str:
        """Write ``df`` as version ``key``; it replaces the one of that key once it is complete.

        ``since`` says that versions from that key on are out of date after this write:
        readers then pass over those before ``key``.  One writer at a time.
        """
        number = 1 + max((w[0] for w in self._writes(name)), default=0)
        target = f"{self.path(name)}/v={key}/n={number:06d}" + (f",since={since}" if since else "")
        df.write.parquet(target)
        return target

    def read_version(self, name: str, key: str) -> DataFrame:
        return self.spark.read.parquet(self._current(name)[key])

    # -- partition-replaced tables ------------------------------------------
    def write_partitions(self, df: DataFrame, name: str, partition_cols: Sequence[str], covered: DataFrame) -> None:
        """Replace the partitions that ``covered`` lists by the rows of ``df``; all others stay.

        ``covered`` has the partition columns and no null, and lists every partition in
        ``df``.  Rows are gathered by partition before the write, and Spark splits large ones.
        """
        blank = covered.select(*partition_cols).distinct().withColumn(BLANK, F.lit(True))
        rows = df.withColumn(BLANK, F.lit(None).cast("boolean")).unionByName(blank, allowMissingColumns=True)
        (rows.hint("rebalance", *partition_cols).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(self.path(name)))

    def covered(self, name: str, partition_cols: Sequence[str]) -> DataFrame:
        """The partitions that a written table holds, those without rows included."""
        return self.spark.read.parquet(self.path(name)).where(F.col(BLANK)).select(*partition_cols)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name)).where(F.col(BLANK).isNull()).drop(BLANK)

    def has(self, name: str) -> bool:
        return self.exists(self.path(name))
