"""Continuous ingest: landed responses become typed listings as they arrive.

The stream reads new response files, and each micro-batch runs the same
triage, extraction and cleaning as the batch job.  Outputs are written per
batch (``batch_id=<n>`` partitions, replaced on replay), so a restart from
the checkpoint neither loses nor repeats rows, while a response stored twice
is still ingested twice, as in the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import listings as ls
from shelfwatch.session import StoredCopy, work_dir
from shelfwatch.streaming.control import run_to_end
from shelfwatch.sources import responses as rs
from shelfwatch.sources import tables
from shelfwatch.sources.store import TableStore

SNAPSHOT = "snapshot"
REJECTS = "rejects"


def ingest_batch(store: TableStore, legacy_sold: bool = False):
    """foreachBatch function writing one micro-batch's listings and rejects."""
    def run(batch: DataFrame, batch_id: int) -> None:
        # the parsed items feed two sinks: store them for the second write
        copy = StoredCopy(ls.typed_items(rs.item_elements(batch), legacy_sold=legacy_sold).drop("_e"), "items")
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        dates = batch.select(F.col("run_date").alias("date"), tag)
        parts = ["batch_id", "date"]
        store.write_partitions(ls.listings(copy.df).select(*ls.LISTING_COLUMNS, tag), SNAPSHOT, parts, dates)
        store.write_partitions(ls.rejects(copy.df).select("*", tag), REJECTS, parts, dates)
        copy.drop()
    return run


def start(responses_stream: DataFrame, store: TableStore, checkpoint: str,
          available_now: bool = True, processing_time: str | None = None):
    """Start the ingest stream; returns the StreamingQuery."""
    writer = (responses_stream.writeStream.foreachBatch(ingest_batch(store))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def ingest_pages_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the ingest stream over the landed responses until caught up; the typed rows."""
    root = work_dir(spark, "ingest-stream")
    store = TableStore(spark, f"{root}/store")
    query = start(tables.stream_table(spark, base, "page_responses"), store, f"{root}/checkpoint")
    run_to_end(query)
    if not store.has(SNAPSHOT):
        return spark.createDataFrame([], ls.LISTING_SCHEMA)
    return store.read(SNAPSHOT).select(*ls.LISTING_COLUMNS)
