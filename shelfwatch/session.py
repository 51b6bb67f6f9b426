"""Session settings the jobs are written for, and where they cut lineage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC dates, adaptive execution (runtime
# coalescing, skew-join splitting, broadcast only after measuring a side).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Of a repeated key in a response body the last value counts, as most JSON readers have it.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Item-day series are narrow rows that compress to little shuffle data
    # but carry heavy per-row window work; do not let adaptive coalescing
    # merge them into a handful of tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(master: str = "local[*]", app: str = "shelfwatch",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings above and the web UI off."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder lineage cuts go to: ``spark.checkpoint.dir``.

    When the session names none, a local-mode session gets a fresh temporary
    folder (everything runs on one machine); on a cluster this is an error,
    because a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwatch-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir()


class StoredCopy:
    """``df`` written once as Parquet in the shared checkpoint folder and read back.

    This cuts the lineage like ``DataFrame.checkpoint`` does, but the copy is
    columnar: later reads prune columns and push filters into it.  ``drop``
    removes the copy when nothing reads it any more.
    """

    def __init__(self, df: DataFrame, purpose: str = "cut"):
        self.spark = df.sparkSession
        self.path = work_dir(self.spark, purpose)
        df.write.parquet(self.path)
        self.df = self.spark.read.schema(df.schema).parquet(self.path)

    def drop(self) -> None:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def settled(df: DataFrame, *copies: StoredCopy) -> DataFrame:
    """``df`` computed now into a Spark checkpoint, after which its ``copies`` are removed.

    For narrow results.  Spark deletes the checkpoint itself once nothing refers
    to it, if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    out = df.checkpoint()
    for copy in copies:
        copy.drop()
    return out


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of a ``StoredCopy`` that stays for as long as the application runs."""
    return StoredCopy(df).df


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    Streaming checkpoints, versioned tables written by a query and lineage cuts
    all live under ``spark.checkpoint.dir`` (the folder every executor can
    reach).  A new sub-folder is taken per call, so runs never collide.
    """
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
