"""Forecast upkeep, tracker start and relisted items against day-by-day runs, SQL and plain loops."""

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators.relisting import match_keys, relisted_items
from shelfwatch.plans import forecasting, market, runs, tracking
from shelfwatch.schemas import PRODUCT_CATALOG
from shelfwatch.sources import tables
from shelfwatch.sources.store import TableStore
from shelfwatch.streaming import forecasts
from tests.builders import catalog, changes, day, snapshot
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upkeep_ends_with_the_forecasts_of_the_whole_log(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    found = forecasts.forecast_upkeep(spark, base)
    last = found.agg(F.max("issued_on")).first()[0]
    for measure, sql in (("itemsoldcntshow", forecasting.CATEGORY_SOLD_FORECAST_SQL), ("price", forecasting.CATEGORY_PRICE_FORECAST_SQL)):
        rows = found.filter((F.col("issued_on") == last) & (F.col("measure") == measure))
        assert_same_rows(rows.select("category", "step", "date", "forecast"), sql, base)


def _key(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


def test_upkeep_by_batches_equals_forecasts_of_cut_logs(spark, data_root, scratch):
    rng = random.Random(4)
    # a made-up log with items that appear late, prices that become known late, and days without changes
    rows = [(seq, item, day(n), rng.randrange(50), None if item > 3 and n < 9 else float(rng.randrange(1, 9)), 1.0, 0)
            for seq, (item, n) in enumerate((i, n) for n in (1, 2, 3, 5, 6, 7, 9, 10, 14, 15) for i in range(1, 6) if n >= i and rng.random() < 0.6)]
    rows += [(1000, 4, day(7), 9, None, 1.0, 0), (1001, 4, day(7), 8, None, 1.0, 0), (1002, 5, day(14), 3, 2.0, 1.0, 0)]
    log = changes(spark, rows)
    cat = catalog(spark, [(i, "books" if i % 2 else "toys", "n", 1.0, 0) for i in range(1, 6)])
    store = TableStore(spark, scratch)
    run = forecasts.forecast_batch(store, cat)
    batches = [(1, 3), (4, 6), (7, 7), (8, 14), (15, 15), (15, 15)]
    for n, (first, last) in enumerate(batches):
        run(log.filter(F.col("date").between(day(first), day(last))), min(n, 4))  # the last batch is replayed
    found = store.read(forecasts.FORECASTS).select(*forecasts.FORECAST_COLUMNS).collect()

    folder = os.path.join(scratch, "cut")
    cat.write.parquet(os.path.join(folder, "product_catalog.parquet"))
    for last in sorted({r.date for r in log.select("date").collect()})[4::2]:
        log.filter(F.col("date") <= last).write.mode("overwrite").parquet(os.path.join(folder, "product_changes.parquet"))
        for measure, query in (("itemsoldcntshow", forecasting.category_sold_forecast), ("price", forecasting.category_price_forecast)):
            want = [(r.category, r.step, r.date, r.forecast) for r in query(spark, folder).collect()]
            got = [(r.category, r.step, r.date, r.forecast) for r in found if (r.issued_on, r.measure) == (last, measure)]
            assert _key(got) == _key(want)
    assert len(found) == len({(r.issued_on, r.category, r.measure, r.step) for r in found})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tracker_start_matches_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_same_rows(runs.bootstrap_tracking(spark, base), tracking.BOOTSTRAP_TRACKING_SQL, base)


def test_tracker_start_day_by_day(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    pages, empty = tables.page_responses(spark, base), spark.createDataFrame([], PRODUCT_CATALOG)
    days = sorted(r.run_date for r in pages.select("run_date").distinct().collect())
    columns = [c for c in PRODUCT_CATALOG.names if c != "catalog_seq"]
    found = []
    for name, cuts in (("once", [days]), ("halves", [days[:len(days) // 2], days[len(days) // 2:]])):
        store = TableStore(spark, os.path.join(scratch, name))
        for part in cuts:
            runs.run_daily(pages.filter(F.col("run_date").isin(part)), empty, store, insert_new=True)
        found.append(_key(store.read_version("catalog", store.latest_version("catalog")).select(*columns).collect()))
    assert found[0] == found[1] and found[0]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_relisted_items_match_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_same_rows(market.relisted_items(spark, base), market.RELISTED_ITEMS_SQL, base)


def test_relisted_items_match_all_pairs(spark):
    rng = random.Random(6)
    words = lambda: " ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(0, 9)))
    old = [(i, "books", words(), 1.0, 0) for i in range(1, 120)]
    new = [(i, words()) for i in range(500, 620)]
    snap = snapshot(spark, [(i, day(2), i, 1.0, 1) for i, _ in new]).drop("name").join(
        spark.createDataFrame(new, "itemid long, name string"), "itemid")
    want = {}
    for i, name in new:
        scored = [(len(set(name.split()) & set(o[2].split())) / len(set(name.split()) | set(o[2].split())), -o[0])
                  for o in old if name.split() or o[2].split()]
        scored = [s for s in scored if s[0] >= 0.75]
        if scored:
            want[i] = (-max(scored)[1], max(scored)[0], len(scored))
    found = {r.itemid: (r.matched_itemid, r.similarity, r.candidates) for r in relisted_items(snap, catalog(spark, old)).collect()}
    assert found == want and want


def test_relisted_items_with_long_names_match_all_pairs(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)]
    names = []  # made-up names of 9 to 50 words, in families that differ by a few words
    for size in (9, 10, 11, 12, 13, 14, 16, 20, 30, 50):
        base = rng.sample(vocabulary, size)
        names += [" ".join(rng.sample(kept := rng.sample(base, size - rng.randrange(size // 4 + 1)), len(kept))) for _ in range(12)]
    old = [(i, "books", name, 1.0, 0) for i, name in enumerate(names, 1) if i % 2]
    new = [(1000 + i, name) for i, name in enumerate(names) if i % 2]
    snap = snapshot(spark, [(i, day(2), i, 1.0, 1) for i, _ in new]).drop("name").join(
        spark.createDataFrame(new, "itemid long, name string"), "itemid")
    want = {}
    for i, name in new:
        scored = [len(set(name.split()) & set(o[2].split())) / len(set(name.split()) | set(o[2].split())) for o in old]
        if max(scored) >= 0.75:
            want[i] = (max(scored), sum(s >= 0.75 for s in scored))
    assert {r.itemid: (r.similarity, r.candidates) for r in relisted_items(snap, catalog(spark, old)).collect()} == want and want


def test_unlike_names_of_common_words_never_meet(spark):
    names = [sorted(set(name)) for name in itertools.combinations("abcdefghijk", 6)]  # all words are common
    rows = spark.createDataFrame(list(enumerate(names)), "id long, words array<string>")
    common = spark.createDataFrame([({w: 1 for w in "abcdefghijk"},)], "_common map<string, long>")
    met = match_keys(rows, 75, common, True).join(match_keys(rows, 75, common, False).withColumnRenamed("id", "other"), "key")
    assert {(r.id, r.other) for r in met.collect()} == {(i, i) for i in range(len(names))}
