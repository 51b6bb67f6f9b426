"""Histories and repairs against plain loops over small made-up logs, and against SQL on larger tables."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.operators import changes as ch
from shelfwatch.operators import facts as fx
from shelfwatch.operators import forecast as fc
from shelfwatch.operators import history as hs
from shelfwatch.operators import panel as pn
from shelfwatch.operators import reports as rp
from shelfwatch.plans import history, runs, tracking
from shelfwatch.schemas import CHANGE_COLUMNS
from shelfwatch.sources import tables
from shelfwatch.sources.store import TableStore
from tests.builders import catalog, changes, day, snapshot
from tests.compare import assert_same_rows

JOBS = ["price_periods", "price_change_effect", "change_log_breaks", "listing_turnover", "forecast_backtest", "tracker_history"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_history_matches_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    assert_same_rows(getattr(history, name)(spark, base), getattr(history, f"{name.upper()}_SQL"), base)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["nightly_refresh", "late_load_corrections"])
def test_storing_job_matches_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    assert_same_rows(getattr(runs, name)(spark, base), getattr(tracking, f"{name.upper()}_SQL"), base)


def _random_log(spark, rng, n=120):
    """A made-up log with hot items, returns to old prices, null prices, copies and counter drops."""
    rows = []
    for seq in range(1, n):
        item, sold = rng.choice([1, 1, 1, 2, 3]), rng.randrange(0, 30)
        rows.append((seq, item, day(rng.randrange(1, 9)), sold, rng.choice([None, 1.0, 2.0, 2.0, 3.0]), 1.0, rng.randrange(0, 30)))
    return rows + rows[:10], changes(spark, rows + rows[:10])


def test_price_periods_match_a_loop(spark):
    rows, log = _random_log(spark, random.Random(5))
    want = []
    for item in (1, 2, 3):
        own = sorted({r for r in rows if r[1] == item}, key=lambda r: (r[2], r[0]))
        current = next((r[4] for r in own if r[4] is not None), None)
        periods, days = [[current, own[0][2], 0, 0]], set()
        for _, _, date, sold, price, _, before in own:
            if price is not None and price != periods[-1][0]:
                periods.append([price, date, 0, 0])
            periods[-1][2] += 1
            if date not in days:
                days.add(date)
                periods[-1][3] += max(sold - before, 0)
        for i, (price, start, n, units) in enumerate(periods):
            want.append((item, i + 1, price, start, periods[i + 1][1] if i + 1 < len(periods) else None, n, units))
    for width in (3, 1 << 20):
        assert sorted(map(tuple, hs.price_periods(log, width).collect())) == want
    facts = fx.sales_facts(log, None).groupBy("itemid").agg(F.sum("diff_sales")).collect()
    units = hs.price_periods(log).groupBy("itemid").agg(F.sum("units")).collect()
    assert sorted(map(tuple, units)) == sorted(map(tuple, facts))


def test_price_periods_without_any_price(spark):
    log = changes(spark, [(1, 1, day(1), 5, None, None, 3), (2, 1, day(2), 6, None, None, 5)])
    assert [tuple(r) for r in hs.price_periods(log).collect()] == [(1, 1, None, day(1), None, 2, 3)]
    assert hs.price_periods(log.limit(0)).count() == 0


@pytest.mark.parametrize("start,counters,want", [
    (10, [12, 0, 15], [(2, False), (0, False), (3, False)]),
    (100, [60, 101], [(0, False), (1, False)]),
    (100, [3, 5], [(0, True), (2, False)]),
    (100, [3, 5, 1, 2], [(0, True), (2, False), (0, True), (1, False)]),
    (0, [0, 4, 4], [(0, False), (4, False), (0, False)]),
    (7, [0, 0], [(0, False), (0, False)]),
])
def test_sales_across_resets(spark, start, counters, want):
    rows = [(i, 1, day(i), sold, 1.0, 1.0, start if i == 1 else 0) for i, sold in enumerate(counters, 1)]
    found = hs.reset_safe_sales(changes(spark, rows + rows), catalog(spark, [])).orderBy("date").collect()
    assert [(r.units, r.is_reset) for r in found] == want
    assert all(r.category is None for r in found)


def test_backtest_repeats_the_forecast_of_each_day(spark):
    rng = random.Random(3)
    rows = [(10 * item + n, item, day(1 + 2 * n), 5 * n + rng.randrange(4), 1.0, 1.0, 0) for item in (1, 2) for n in range(8)]
    log, cat = changes(spark, rows), catalog(spark, [(1, "books", "A", 1.0, 0), (2, "books", "B", 1.0, 0)])
    errors, naive, actual = [], [], []
    whole = {(r.itemid, r.date): r.itemsoldcntshow for r in pn.fill_item_days(pn.observed_item_days(log, cat), day(1), day(15)).collect()}
    for end in range(5, 11):
        observed = pn.observed_item_days(log.filter(F.col("date") <= day(end)), cat)
        history_ = fc.item_sma_history(pn.fill_item_days(observed, day(1), day(end)).select("itemid", "category", "date", "itemsoldcntshow"))
        for r in fc.item_forecast(fc.item_distinct_trend(history_)).collect():
            later = sum(whole[r.itemid, day(end + i)] for i in range(1, 6))
            actual.append(later)
            errors.append(r.forecast_total - later)
            naive.append(abs(5 * whole[r.itemid, day(end)] - later))
    found = fc.forecast_backtest(pn.fill_item_days(pn.observed_item_days(log, cat), None, day(15))).collect()
    assert len(found) == 1 and tuple(found[0])[:3] == ("books", 2, len(errors))
    n = len(errors)
    want = (sum(actual) / n, sum(errors) / n, sum(map(abs, errors)) / n, sum(naive) / n)
    assert tuple(found[0])[3:] == pytest.approx(want)


def test_tracker_history_equals_the_tracker_of_each_day(spark, data_root):
    base = os.path.join(data_root, "odd")
    log, cat = tables.product_changes(spark, base), tables.product_catalog(spark, base)
    found = history.tracker_history(spark, base)
    dates = sorted(r.date for r in log.select("date").distinct().collect())
    for as_of in (dates[0], dates[1], dates[2], dates[len(dates) // 2]):
        known = log.filter(F.col("date") <= as_of)
        want = rp.category_kpis(fx.sales_facts(known, cat, ["category"]), rp.latest_dates(known, as_of))
        rows = found.filter(F.col("as_of") == as_of).drop("as_of")
        got = {r[0]: tuple(r)[1:] for r in rows.collect()}
        expected = {r[0]: tuple(r)[1:] for r in want.collect()}
        assert got.keys() == expected.keys() and got
        for category, figures in expected.items():
            assert got[category] == pytest.approx(figures)


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_late_load_repair(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    snap, cat = tables.listing_snapshot(spark, base), tables.product_catalog(spark, base)
    found = runs.late_load_corrections(spark, base, scratch)
    assert {r.action for r in found.select("action").distinct().collect()} == {"add", "withdraw", "correct"}
    store = TableStore(spark, scratch)
    corrected, corrections = store.read_version("change_log", "0001"), store.read_version("corrections", "0001")
    right = _rows(ch.capture_snapshot(snap, cat), CHANGE_COLUMNS)
    assert _rows(corrected, CHANGE_COLUMNS) == right
    assert _rows(ch.apply_corrections(corrected, corrections), CHANGE_COLUMNS) == right
    punctual = snap.withColumn("loaded_at", F.col("date").cast("timestamp"))
    assert ch.late_load_corrections(punctual, cat).count() == 0


def _page(response_id, date, sold, item=1):
    """A made-up landed page listing one item."""
    body = f'{{"mods":{{"listItems":[{{"itemId":"{item}","price":"10","itemSoldCntShow":"{sold} sold","review":"1"}}]}}}}'
    return (response_id, date, dt.datetime.combine(date, dt.time(8)), 1, "books", 1, "u", 200, "application/json", body, None)


def test_nightly_report_is_kept_up(spark, scratch):
    cat = catalog(spark, [(1, "books", "A", 10.0, 5), (2, "toys", "B", 10.0, 5)])
    log = changes(spark, [(1, 2, day(1), 9, 10.0, 10.0, 5), (2, 1, day(3), 5, 10.0, 10.0, 3)])
    pages = spark.createDataFrame([_page(1, day(2), 7), _page(2, day(3), 9), _page(3, day(4), 10), _page(4, day(4), 8, 2)],
                                  schemas.PAGE_RESPONSES)
    columns = ["date", "category", "diff_sales", "revenue", "price"]
    whole = _rows(runs.run_nightly(pages, cat, log, TableStore(spark, os.path.join(scratch, "once"))), columns)
    # day 3 keeps the fact that was logged before the run
    assert whole == sorted([(day(1), "toys", 4, 40.0, 10.0), (day(2), "books", 2, 20.0, 10.0), (day(3), "books", 2, 20.0, 10.0),
                            (day(4), "books", 1, 10.0, 10.0), (day(4), "toys", 3, 30.0, 10.0)], key=repr)
    store = TableStore(spark, os.path.join(scratch, "nightly"))
    for night in (2, 3, 4, 3, 4):
        found = runs.run_nightly(pages.filter(F.col("run_date") == day(night)), cat, log, store)
    assert _rows(found, columns) == whole


def test_tasks_grow_with_the_days_they_generate(spark, monkeypatch):
    monkeypatch.setattr(pn, "TASK_ROWS", 200)
    log = changes(spark, [(item, item, day(1 + item % 2 * 29), 1, 1.0, 1.0, 0) for item in range(200)])  # 200 items, 30 days
    lo, hi, tasks = pn.panel_size(log)
    daily = pn.fill_item_days(pn.observed_item_days(log, catalog(spark, []), tasks=tasks), lo, hi, tasks)
    held = [r["count"] for r in daily.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 6000 and len(held) > 20 and max(held) < 600
