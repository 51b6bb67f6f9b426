"""Write-side jobs: reruns are idempotent and daily runs add up to one multi-day run."""

import os

import pytest
from pyspark.sql import functions as F

from shelfwatch.plans import runs
from shelfwatch.plans.tracking import capture_listing_changes, daily_tracking_run
from shelfwatch.schemas import CATALOG_COLUMNS, CHANGE_COLUMNS, PAGE_RESPONSES
from shelfwatch.sources import tables
from shelfwatch.sources.store import TableStore
from tests.builders import CATALOG_ROWS, catalog, day, snapshot


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_capture_rerun_and_split_days(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    snap = tables.listing_snapshot(spark, base)
    cat = tables.product_catalog(spark, base)
    whole = _rows(capture_listing_changes(spark, base), CHANGE_COLUMNS)

    store = TableStore(spark, os.path.join(scratch, "once"))
    first = _rows(runs.run_change_capture(snap, cat, store), CHANGE_COLUMNS)
    again = _rows(runs.run_change_capture(snap, cat, store), CHANGE_COLUMNS)
    assert first == whole
    assert again == whole
    assert _rows(store.read("changes"), CHANGE_COLUMNS) == whole
    assert len(store.versions("catalog")) == 1

    split = TableStore(spark, os.path.join(scratch, "split"))
    cut = "2024-04-15"
    runs.run_change_capture(snap.filter(F.col("date") <= cut), cat, split)
    runs.run_change_capture(snap.filter(F.col("date") > cut), cat, split)
    assert _rows(split.read("changes"), CHANGE_COLUMNS) == whole
    latest = split.read_version("catalog", split.latest_version("catalog"))
    once = store.read_version("catalog", store.latest_version("catalog"))
    assert _rows(latest, CATALOG_COLUMNS) == _rows(once, CATALOG_COLUMNS)


def test_insert_new_adds_catalog_rows(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    snap = tables.listing_snapshot(spark, base)
    cat = tables.product_catalog(spark, base)
    store = TableStore(spark, scratch)
    runs.run_change_capture(snap, cat, store, insert_new=True)
    new_cat = store.read_version("catalog", store.latest_version("catalog"))
    missing = snap.select("itemid").distinct().join(cat.select("itemid").distinct(), "itemid", "left_anti")
    assert new_cat.count() == cat.count() + missing.count()
    assert new_cat.select("catalog_seq").distinct().count() == new_cat.count()


def test_daily_run_idempotent(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    responses = tables.page_responses(spark, base)
    cat = tables.product_catalog(spark, base)
    want = _rows(daily_tracking_run(spark, base), ["itemid", "date", "response_id", "slot", "price"])
    store = TableStore(spark, scratch)
    for _ in range(2):
        got = runs.run_daily(responses, cat, store)
        assert _rows(got, ["itemid", "date", "response_id", "slot", "price"]) == want
    assert store.has("snapshot") and store.has("rejects") and store.has("triage")
    assert len(store.versions("catalog")) == 1


def test_versioned_writes(spark, scratch):
    store = TableStore(spark, scratch)
    df = spark.createDataFrame([(1, "a")], "position int, category string")
    store.write_version(df, "watchlist", "0001")
    store.write_version(df.union(df), "watchlist", "0002")
    assert store.versions("watchlist") == ["0001", "0002"]
    assert store.latest_version("watchlist", before="0002") == "0001"
    store.write_version(df, "watchlist", "0002")
    assert store.read_version("watchlist", "0002").count() == 1
    failing = df.withColumn("category", F.raise_error(F.lit("stopped for the test")).cast("string"))
    with pytest.raises(Exception, match="stopped for the test"):
        store.write_version(failing, "watchlist", "0002")
    assert store.read_version("watchlist", "0002").count() == 1
    store.write_version(df, "watchlist", "0003", since="0002")
    assert store.versions("watchlist") == ["0001", "0003"]


def test_dedup_and_watchlist_versions(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    store = TableStore(spark, scratch)
    log = tables.product_changes(spark, base)
    cleaned = runs.run_dedup_change_log(log, store, "0001")
    assert cleaned.count() == log.distinct().count()
    assert cleaned.select("seq").distinct().count() == cleaned.count()
    assert store.versions("change_log") == ["0001"]

    from shelfwatch.operators.watchlist import apply_edits
    watch, edits = tables.watchlist(spark, base), tables.watchlist_edits(spark, base)
    saved = runs.run_watchlist_edits(watch, edits, store, "0001")
    assert _rows(saved, ["position", "category"]) == _rows(apply_edits(watch, edits), ["position", "category"])


def _latest(store):
    return _rows(store.read_version("catalog", store.latest_version("catalog")), CATALOG_COLUMNS)


def test_rerun_of_any_single_day_changes_nothing(spark, scratch):
    rows = [(1, day(2), 1, 90.0, 10), (2, day(2), 9, 5.0, 1), (3, day(3), 1, 80.0, 12), (4, day(3), 9, 6.0, 2),
            (5, day(4), 2, 50.0, 5), (6, day(5), 1, 70.0, 12), (7, day(5), 9, 7.0, 3), (8, day(4), 10, 8.0, 1)]
    snap, cat = snapshot(spark, rows), catalog(spark, CATALOG_ROWS)
    for insert_new in (False, True):
        store = TableStore(spark, os.path.join(scratch, str(insert_new)))
        runs.run_change_capture(snap, cat, store, insert_new)
        log, newest = _rows(store.read("changes"), CHANGE_COLUMNS), _latest(store)
        for n in (2, 3, 4, 5):
            runs.run_change_capture(snap.filter(F.col("date") == day(n)), cat, store, insert_new)
            assert _rows(store.read("changes"), CHANGE_COLUMNS) == log
            assert _latest(store) == newest


def test_rerun_of_an_old_day_writes_one_version(spark, scratch):
    snap = snapshot(spark, [(n, day(n), 1, 100.0 - n, 10) for n in range(2, 8)])
    cat, store = catalog(spark, CATALOG_ROWS), TableStore(spark, scratch)
    for n in range(2, 8):
        runs.run_change_capture(snap.filter(F.col("date") == day(n)), cat, store)
    before, newest = len(store._writes("catalog")), _latest(store)
    runs.run_change_capture(snap.filter(F.col("date") == day(3)), cat, store)
    assert len(store._writes("catalog")) == before + 1
    assert _latest(store) == newest
    # the versions in between are out of date, and days after them still start from the right state
    assert store.versions("catalog") == ["2024-01-02", "2024-01-07"]
    corrected = snapshot(spark, [(3, day(3), 1, 55.0, 10)])
    runs.run_change_capture(corrected, cat, store)
    again = runs.run_change_capture(snap.filter(F.col("date") == day(4)), cat, store).collect()
    assert [r.previous_price for r in again] == [55.0]


def test_corrected_day_leaves_no_old_rows(spark, scratch):
    cat, store = catalog(spark, CATALOG_ROWS), TableStore(spark, scratch)
    assert runs.run_change_capture(snapshot(spark, [(1, day(2), 1, 90.0, 11)]), cat, store).count() == 1
    assert runs.run_change_capture(snapshot(spark, [(1, day(2), 1, 100.0, 10)]), cat, store).count() == 0
    assert store.read("changes").count() == 0


def test_jobs_store_what_they_return(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    root = lambda name: os.path.join(scratch, name)
    held = lambda name: TableStore(spark, root(name))

    rows = runs.ingest_listing_pages(spark, base, root("ingest"))
    assert rows.count() == held("ingest").read("snapshot").count()
    assert held("ingest").read("triage").count() == tables.page_responses(spark, base).count()
    assert held("ingest").read("rejects").count() > 0
    files = [f for f in rows.inputFiles()]
    assert len(files) <= 2 * rows.select("date").distinct().count()
    assert runs.ingest_listing_pages_legacy(spark, base, root("legacy")).count() == held("legacy").read("snapshot").count()

    for name in ("capture_listing_changes", "capture_changes_insert_new", "daily_tracking_run"):
        changes = getattr(runs, name)(spark, base, root(name))
        assert changes.count() == held(name).read("changes").count() > 0
        assert held(name).latest_version("catalog")
    assert _rows(runs.refresh_catalog(spark, base, root("refresh")), CATALOG_COLUMNS) == _latest(held("refresh"))
    assert runs.dedup_change_log(spark, base, root("dedup")).count() == held("dedup").read_version("change_log", "0001").count()
    assert runs.apply_watchlist_edits(spark, base, root("edits")).count() == held("edits").read_version("watchlist", "0001").count()


def test_run_without_usable_responses(spark, scratch):
    response = (1, day(2), None, 1, "books", 1, "u", 200, "text/html", "<html>", None)
    responses = spark.createDataFrame([response], PAGE_RESPONSES)
    changes = runs.run_daily(responses, catalog(spark, CATALOG_ROWS), TableStore(spark, scratch))
    assert changes.count() == 0 and "previous_price" in changes.columns
    assert runs.run_daily(responses.limit(0), catalog(spark, CATALOG_ROWS), TableStore(spark, scratch)).count() == 0
