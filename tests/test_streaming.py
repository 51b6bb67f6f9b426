"""Streaming ingest and change capture: restart and replay give the batch result."""

import os
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfwatch.operators import listings as ls
from shelfwatch.schemas import CHANGE_COLUMNS, PRODUCT_CATALOG
from shelfwatch.sources import responses as rs
from shelfwatch.sources.store import TableStore
from shelfwatch.streaming import changes as change_stream
from shelfwatch.streaming import ingest as ingest_stream
from shelfwatch.streaming.changes import TRACK_CHANGES_STREAM_SQL
from tests.builders import CATALOG_ROWS, catalog, day, snapshot
from tests.compare import assert_same_rows
from shelfwatch import schemas
from shelfwatch.streaming.control import run_to_end


def _split(table, key_values, folder, name, key):
    """Write one file per key value into ``folder``, oldest first."""
    os.makedirs(folder, exist_ok=True)
    now = time.time() - 10_000
    paths = []
    for i, value in enumerate(key_values):
        part = table.filter(pc.equal(table[key], value))
        path = os.path.join(folder, f"{name}-{i:04d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (now + i, now + i))
        paths.append(path)
    return paths


def _forget_commit(commits, batch_id):
    """Drop the commit record of one batch (and its checksum) so a restart replays it."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.unlink(path)


def _listing_rows(df):
    return sorted((tuple(r) for r in df.select(*ls.LISTING_COLUMNS).collect()), key=repr)


def test_ingest_stream_restart_and_replay(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    table = pq.read_table(os.path.join(base, "page_responses.parquet"))
    days = sorted(set(table["run_date"].to_pylist()))
    source = os.path.join(scratch, "source")
    store = TableStore(spark, os.path.join(scratch, "store"))
    checkpoint = os.path.join(scratch, "checkpoint")
    half = len(days) // 2
    _split(table, days[:half], source, "responses", "run_date")

    def run():
        stream = (spark.readStream.schema(schemas.PAGE_RESPONSES)
                  .option("maxFilesPerTrigger", "1").parquet(source))
        run_to_end(ingest_stream.start(stream, store, checkpoint))

    run()
    # a later restart picks up only the new files
    _split(table.filter(pc.greater_equal(table["run_date"], days[half])), days[half:],
           source + "-late", "late", "run_date")
    for name in sorted(os.listdir(source + "-late")):
        os.link(os.path.join(source + "-late", name), os.path.join(source, name))
    run()
    # replay the last batch as after a crash before its commit was recorded
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    _forget_commit(commits, last)
    run()

    batch = ls.listings(ls.typed_items(rs.item_elements(spark.read.parquet(
        os.path.join(base, "page_responses.parquet")))))
    assert _listing_rows(store.read("snapshot")) == _listing_rows(batch)


def test_change_stream_by_load_day(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    table = pq.read_table(os.path.join(base, "listing_snapshot.parquet"))
    load_day = pc.cast(pc.floor_temporal(table["loaded_at"], unit="day"), "date32")
    days = sorted(set(load_day.to_pylist()))
    # four files of consecutive load days: one micro-batch may hold several days
    quarter = {d: i * 4 // len(days) for i, d in enumerate(days)}
    table = table.append_column("_part", pa.array([quarter[d] for d in load_day.to_pylist()]))
    source = os.path.join(scratch, "source")
    paths = _split(table, sorted(set(quarter.values())), source, "snapshot", "_part")
    for i, p in enumerate(paths):
        pq.write_table(pq.read_table(p).drop(["_part"]), p)
        os.utime(p, (time.time() - 10_000 + i,) * 2)

    store = TableStore(spark, os.path.join(scratch, "store"))
    checkpoint = os.path.join(scratch, "checkpoint")
    catalog = spark.read.schema(PRODUCT_CATALOG).parquet(os.path.join(base, "product_catalog.parquet"))

    def run():
        stream = (spark.readStream.schema(schemas.LISTING_SNAPSHOT)
                  .option("maxFilesPerTrigger", "1").parquet(source))
        run_to_end(change_stream.start(stream, catalog, store, checkpoint))

    run()
    versions = store.versions("catalog")
    assert len(versions) == len(paths)
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    _forget_commit(commits, last)
    run()
    assert store.versions("catalog") == versions
    assert_same_rows(store.read("changes").select(*CHANGE_COLUMNS), TRACK_CHANGES_STREAM_SQL, base)
    assert store.read("changes").filter(F.col("batch_id").isNull()).count() == 0


def test_streams_with_nothing_to_write(spark, scratch):
    """Unusable responses and a first batch without changes give empty tables, and later batches work."""
    responses = spark.createDataFrame([(1, day(2), None, 1, "books", 1, "u", 500, None, None, None)], schemas.PAGE_RESPONSES)
    store = TableStore(spark, os.path.join(scratch, "ingest"))
    ingest_stream.ingest_batch(store)(responses, 0)
    assert store.read("snapshot").select(*ls.LISTING_COLUMNS).count() == 0

    store = TableStore(spark, os.path.join(scratch, "changes"))
    run = change_stream.capture_batch(store, catalog(spark, CATALOG_ROWS))
    run(snapshot(spark, [(1, day(2), 1, 100.0, 10)]), 0)
    assert store.read("changes").select(*CHANGE_COLUMNS).count() == 0
    run(snapshot(spark, [(2, day(3), 1, 95.0, 10)]), 1)
    assert store.read("changes").count() == 1
