"""Incremental change capture over a stream of landed snapshot rows.

Rows are grouped into batches by the calendar day of ``loaded_at`` and
applied in day order; within a batch, per item in (date, seq) order.  The
catalog state carried between micro-batches is a catalog version keyed by
batch id.  A micro-batch may hold several load days: ordering its rows by
(load day, date, seq) applies them exactly as separate daily batches would,
and dates are never compared across batches (a late row meets newer state).

Replaying micro-batch ``n`` reads the catalog version from before ``n`` and
replaces its own change partition and catalog version, so it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import changes as ch
from shelfwatch.schemas import CATALOG_COLUMNS, CHANGE_COLUMNS, PRODUCT_CHANGES
from shelfwatch.session import work_dir
from shelfwatch.streaming.control import run_to_end
from shelfwatch.sources import tables
from shelfwatch.sources.store import TableStore

CATALOG = "catalog"
CHANGES = "changes"
LOAD_DAY = "_load_day"


def batch_key(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _batch(store: TableStore, batch_id: int) -> DataFrame:
    return store.spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"))


def capture_batch(store: TableStore, base_catalog: DataFrame):
    """foreachBatch function: diff one micro-batch and carry the catalog forward."""
    def run(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(batch_id)
        prior = store.latest_version(CATALOG, before=key)
        catalog = base_catalog if prior is None else store.read_version(CATALOG, prior).select(*CATALOG_COLUMNS)
        rows = batch.withColumn(LOAD_DAY, F.to_date("loaded_at"))
        changes = ch.capture_snapshot(rows, catalog, batch_col=LOAD_DAY)
        store.write_partitions(changes.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                               CHANGES, ["batch_id"], _batch(store, batch_id))
        written = store.read(CHANGES).filter(F.col("batch_id") == batch_id)
        store.write_version(ch.refresh_catalog(catalog, written, order=(LOAD_DAY, "date", "seq")),
                            CATALOG, key)
    return run


def start(snapshot_stream: DataFrame, base_catalog: DataFrame, store: TableStore, checkpoint: str,
          available_now: bool = True, processing_time: str | None = None):
    """Start incremental change capture; returns the StreamingQuery."""
    writer = (snapshot_stream.writeStream.foreachBatch(capture_batch(store, base_catalog))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def track_changes_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run incremental change capture over the snapshot until caught up; all change rows."""
    root = work_dir(spark, "change-stream")
    store = TableStore(spark, f"{root}/store")
    query = start(tables.stream_table(spark, base, "listing_snapshot"),
                  tables.product_catalog(spark, base), store, f"{root}/checkpoint")
    run_to_end(query)
    if not store.has(CHANGES):
        return spark.createDataFrame([], PRODUCT_CHANGES)
    return store.read(CHANGES).select(*CHANGE_COLUMNS)


# The same result in SQL: change capture with rows applied in (load day, date, seq) order.
TRACK_CHANGES_STREAM_SQL = """
WITH seed AS (
  SELECT itemid, price AS seed_price, itemsoldcntshow AS seed_sold FROM (
    SELECT *, row_number() OVER (PARTITION BY itemid ORDER BY catalog_seq) AS rn FROM product_catalog)
  WHERE rn = 1),
ordered AS (
  SELECT s.*, lag(price) OVER w AS lag_price, lag(itemsoldcntshow) OVER w AS lag_sold,
         row_number() OVER w AS rn
  FROM listing_snapshot s
  WINDOW w AS (PARTITION BY itemid ORDER BY CAST(loaded_at AS DATE), date, seq)),
cmp AS (
  SELECT o.*, CASE WHEN o.rn = 1 THEN c.seed_price ELSE o.lag_price END AS prev_price,
         CASE WHEN o.rn = 1 THEN c.seed_sold ELSE o.lag_sold END AS prev_sold
  FROM ordered o JOIN seed c USING (itemid))
SELECT itemid, date, itemsoldcntshow, price, prev_price AS previous_price, prev_sold AS previous_sold, seq
FROM cmp WHERE price IS DISTINCT FROM prev_price OR itemsoldcntshow IS DISTINCT FROM prev_sold"""
