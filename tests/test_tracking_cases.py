"""Hand-worked change capture, report, panel and forecast cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import changes as ch
from shelfwatch.operators import facts as fx
from shelfwatch.operators import forecast as fc
from shelfwatch.operators import panel as pn
from shelfwatch.operators import reports as rp
from tests.builders import CATALOG_ROWS, CHANGE_ROWS, catalog, changes, day, snapshot


@pytest.fixture()
def cat(spark):
    return catalog(spark, CATALOG_ROWS)


@pytest.fixture()
def log(spark):
    return changes(spark, CHANGE_ROWS)


def test_capture_chains_repeats_and_skips_unknown_items(spark, cat):
    snap = snapshot(spark, [(1, day(2), 1, 100.0, 12), (2, day(2), 2, 50.0, 5), (3, day(2), 3, 180.0, 0),
                            (4, day(2), 1, 100.0, 15), (5, day(2), 9, 10.0, 1)])
    got = sorted(tuple(r) for r in ch.capture_snapshot(snap, cat).select(
        "seq", "itemid", "itemsoldcntshow", "price", "previous_price", "previous_sold").collect())
    assert got == [(1, 1, 12, 100.0, 100.0, 10), (3, 3, 0, 180.0, 200.0, 0), (4, 1, 15, 100.0, 100.0, 12)]
    refreshed = {r.itemid: (r.price, r.itemsoldcntshow)
                 for r in ch.refresh_catalog(cat, ch.capture_snapshot(snap, cat)).collect()}
    assert refreshed == {1: (100.0, 15), 2: (50.0, 5), 3: (180.0, 0), 4: (80.0, 7)}


def test_capture_null_prices(spark):
    cat = catalog(spark, [(1, "books", "A", None, 5)])
    snap = snapshot(spark, [(1, day(2), 1, None, 5), (2, day(2), 1, None, 5), (3, day(3), 1, 7.0, 5),
                            (4, day(4), 1, None, 5)])
    safe = [r.seq for r in ch.capture_snapshot(snap, cat).orderBy("seq").collect()]
    legacy = [r.seq for r in ch.capture_snapshot(snap, cat, legacy_nan=True).orderBy("seq").collect()]
    assert safe == [3, 4]
    assert legacy == [1, 2, 3, 4]


def test_capture_identical_copies_change_once(spark, cat):
    row = (1, day(2), 1, 90.0, 10)
    snap = snapshot(spark, [row, row, row])
    assert ch.capture_snapshot(snap, cat).count() == 1


def test_capture_insert_new_seeds_from_first_sighting(spark, cat):
    snap = snapshot(spark, [(1, day(2), 9, 10.0, 1), (2, day(3), 9, 10.0, 1), (3, day(4), 9, 12.0, 1)])
    assert ch.capture_snapshot(snap, cat).count() == 0
    got = [(r.seq, r.previous_price) for r in ch.capture_snapshot(snap, cat, insert_new=True).collect()]
    assert got == [(3, 10.0)]
    new = ch.new_catalog_items(snap, cat, ["date", "seq"], 5).collect()
    assert [(r.itemid, r.price, r.catalog_seq) for r in new] == [(9, 10.0, 5)]


def test_duplicate_catalog_rows_all_updated_first_read(spark):
    cat = catalog(spark, [(1, "books", "A", 10.0, 1, 2), (1, "toys", "A", 99.0, 1, 1)])
    snap = snapshot(spark, [(1, day(2), 1, 99.0, 1), (2, day(3), 1, 50.0, 2)])
    got = [tuple(r) for r in ch.capture_snapshot(snap, cat).select("seq", "previous_price").collect()]
    assert got == [(2, 99.0)]
    refreshed = sorted((r.catalog_seq, r.price, r.category) for r in ch.refresh_catalog(
        cat, ch.capture_snapshot(snap, cat)).collect())
    assert refreshed == [(1, 50.0, "toys"), (2, 50.0, "books")]


def test_sales_reports(spark, cat, log):
    facts = fx.sales_facts(log, cat)
    by_day = {r.date: r.diff_sales for r in rp.sales_by_day(facts).collect()}
    assert by_day == {day(2): 2, day(3): 9, day(4): 3, day(5): 3}
    top = [(r.itemid, r.sales, r.price, r.rank) for r in rp.top_products(facts).orderBy("rank").collect()]
    assert top == [(3, 6, 170.0, 1), (1, 5, 90.0, 2), (2, 4, 50.0, 3), (8, 2, 10.0, 4)]
    recent = rp.latest_dates(log, day(5))
    assert [r.date for r in recent.orderBy("rank").collect()] == [day(5), day(4)]
    kpis = {r.category: r for r in rp.category_kpis(facts, recent).collect()}
    books, watches = kpis["books"], kpis["watches"]
    assert (books.total_units, books.total_revenue, books.avg_price) == (9, 670.0, 80.0)
    assert books.units_change_pct == pytest.approx(50.0)
    assert books.revenue_change_pct == pytest.approx(32.5)
    assert books.price_change == pytest.approx(-15.0)
    assert (watches.total_units, watches.total_revenue) == (6, 1070.0)
    assert watches.avg_price == pytest.approx(176.6666667)
    assert watches.units_change_pct == pytest.approx(80.0)
    assert watches.revenue_change_pct == pytest.approx(81.1111111)
    assert watches.price_change == pytest.approx(10.0)
    legacy = {r.category: r.price_change for r in rp.category_kpis(facts, recent, True).collect()}
    assert legacy == {"books": 0.0, "watches": 0.0}
    chosen = rp.select_category(rp.category_kpis(facts, recent), "BOOKS")
    assert [r.category for r in chosen.collect()] == ["books"]


def test_period_without_recent_facts_is_null(spark, cat, log):
    facts = fx.sales_facts(log, cat)
    recent = rp.latest_dates(log, day(3))  # 01-03 and 01-02
    periods = {r.category: r for r in rp.period_totals(facts, recent).collect()}
    assert periods["books"].earlier_units == 3  # 01-04 counts as earlier
    assert periods["watches"].recent_units == 5
    assert periods["watches"].earlier_units == 1


def test_panel(spark, cat, log):
    panel = pn.build_panel(log, cat)
    assert panel.count() == 21
    sold = {}
    for r in panel.collect():
        sold.setdefault((r.itemid, r.date), []).append(r.itemsoldcntshow)
    assert sorted(sold[(1, day(2))]) == [12, 15]
    assert [sold[(1, day(d))] for d in (3, 4, 5)] == [[15], [18], [18]]
    assert [sold[(2, day(d))] for d in (2, 3, 4, 5)] == [[9]] * 4
    assert [sold[(3, day(d))] for d in (2, 3, 4, 5)] == [[0], [5], [5], [6]]
    assert [sold[(8, day(d))] for d in (2, 3, 4, 5)] == [[3]] * 4
    books = {r.date: r.itemsoldcntshow for r in pn.daily_totals(panel, "category").collect()
             if r.category == "books"}
    assert [books[day(d)] for d in (2, 3, 4, 5)] == [36, 24, 27, 27]


def test_panel_hot_item_split_into_many_groups(spark, cat, log):
    wide = pn.build_panel(log, cat).collect()
    narrow = pn.build_panel(log, cat, bucket_width=2).collect()
    assert sorted(map(tuple, wide), key=repr) == sorted(map(tuple, narrow), key=repr)


SERIES = {
    "ramp": ([10, 12, 14, 16, 18, 20, 22], [20, 22, 24, 26, 28], 120),
    "plateau": ([10] * 5 + [20] * 6, [20] * 5, 130),
    "revisit": ([1, 1, 1, 1, 1, 11, 0, 0, 0, 4, 1], [-1, -3, -5, -7, -9], 9),
    "constant": ([7] * 6, [7] * 5, 35),
    "cancel": ([5, 4, 4, 4, 3, 0], [2, 1, 0, -1, -2], 0),
    "exact": ([1, 2, 3, 4, 5], [None] * 5, 15),
    "short": ([1, 2, 3], [None] * 5, 0),
}


@pytest.mark.parametrize("name", sorted(SERIES))
def test_forecasts(spark, name):
    values, expected_forecast, expected_total = SERIES[name]
    series = spark.createDataFrame(
        [(1, name, day(1) + dt.timedelta(days=i), v) for i, v in enumerate(values)],
        "itemid bigint, category string, date date, itemsoldcntshow bigint")
    history = fc.moving_average(series.withColumn("value", F.col("itemsoldcntshow").cast("double")),
                                ["category"], 5)
    forecast = fc.linear_forecast(fc.sma_trend(history, ["category"]), ["category"], 5)
    got = [r.forecast for r in forecast.orderBy("step").collect()]
    assert got == [None if e is None else pytest.approx(e) for e in expected_forecast]
    dates = [r.date for r in forecast.orderBy("step").collect()]
    assert dates[0] == day(1) + dt.timedelta(days=len(values))
    distinct = fc.item_distinct_trend(fc.item_sma_history(series, 5), 5)
    cats = spark.createDataFrame([(1, name)], "itemid bigint, category string")
    total = fc.item_forecast(distinct, cats, 5, 5).first().forecast_total
    assert total == pytest.approx(expected_total)


def test_top_five_skips_zero_forecasts_and_refills(spark):
    rows, seq = [], 0
    cancel = [5, 4, 4, 4, 3, 0]
    for item in range(1, 8):
        price = 80.0 - 10 * item
        for d in range(6):
            seq += 1
            sold = cancel[d] if item == 2 else 7
            rows.append((seq, item, day(1 + d), sold, price, price, sold))
    log = changes(spark, rows)
    cat = catalog(spark, [(i, "kit", f"i{i}", 1.0, 0) for i in range(1, 8)])
    panel = pn.build_panel(log, cat)
    distinct = fc.item_distinct_trend(fc.item_sma_history(pn.daily_totals(panel, "itemid"), 5), 5)
    forecasts = fc.item_forecast(distinct, fx.first_catalog_row(cat, ["category"]), 5, 5)
    top = fc.top_forecast_items(pn.item_totals(panel), forecasts, "total_price", 5)
    got = [(r.rank, r.itemid, r.forecasted_value) for r in top.orderBy("rank").collect()]
    assert got == [(1, 1, 35.0), (2, 3, 35.0), (3, 4, 35.0), (4, 5, 35.0), (5, 6, 35.0)]
