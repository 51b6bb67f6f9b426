"""Read the tracker's tables with their declared schemas.

A table lives at ``<base>/<name>.parquet`` (a file or a folder of files).
Reading with the declared schema skips inference and lets Catalyst push
filters and column pruning into the parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfwatch import schemas


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one table by name."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table's parquet files, new files becoming new micro-batches.

    A table stored as a single file is watched through its folder, limited
    to that file name.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base, name)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def watchlist(spark, base):
    return read_table(spark, base, "watchlist")


def watchlist_edits(spark, base):
    return read_table(spark, base, "watchlist_edits")


def page_responses(spark, base):
    return read_table(spark, base, "page_responses")


def listing_snapshot(spark, base):
    return read_table(spark, base, "listing_snapshot")


def product_catalog(spark, base):
    return read_table(spark, base, "product_catalog")


def product_changes(spark, base):
    return read_table(spark, base, "product_changes")
