"""The all-in-one refresh jobs hold the same numbers as the single reports."""

import os

import pytest
from pyspark.sql import functions as F

from shelfwatch.plans import forecasting, reporting


def _pairs(df, key_cols, value_col):
    return {tuple(r[c] for c in key_cols): r[value_col] for r in df.collect()}


def test_dashboard_refresh_series(spark, data_root):
    base = os.path.join(data_root, "odd")
    out = reporting.dashboard_refresh(spark, base)
    series = {r.series for r in out.select("series").distinct().collect()}
    assert series == {"daily_units", "daily_counter", "daily_mean_price", "category_units",
                      "category_revenue", "category_mean_price", "top_products"}
    units = _pairs(out.filter("series = 'category_units'"), ["category"], "value")
    assert units == {k: float(v) for k, v in _pairs(reporting.sales_by_category(spark, base),
                                                    ["category"], "diff_sales").items()}
    top = _pairs(out.filter("series = 'top_products'"), ["itemid"], "rank")
    assert top == _pairs(reporting.top_products(spark, base), ["itemid"], "rank")
    singles = {
        "daily_units": (reporting.sales_by_day, ["date"], "diff_sales"),
        "daily_counter": (reporting.sold_counter_by_day_category, ["date", "category"], "itemsoldcntshow"),
        "daily_mean_price": (reporting.avg_price_by_day_category, ["date", "category"], "price"),
        "category_revenue": (reporting.revenue_by_category, ["category"], "revenue"),
        "category_mean_price": (reporting.avg_price_by_category, ["category"], "price"),
    }
    for series, (report, keys, value) in singles.items():
        want = _pairs(report(spark, base), keys, value)
        assert want and _pairs(out.filter(F.col("series") == series), keys, "value") == pytest.approx(want), series


def test_forecast_page_refresh_series(spark, data_root):
    base = os.path.join(data_root, "odd")
    out = forecasting.forecast_page_refresh(spark, base)
    sold = _pairs(out.filter("series = 'forecast_itemsoldcntshow'"), ["category", "step"], "value")
    want = _pairs(forecasting.category_sold_forecast(spark, base), ["category", "step"], "forecast")
    assert sold.keys() == want.keys()
    for k in want:
        assert (sold[k] is None and want[k] is None) or abs(sold[k] - want[k]) < 1e-6
    mean = _pairs(out.filter("series = 'forecast_mean_price'"), ["category", "step"], "value")
    want_mean = _pairs(forecasting.category_avg_price_forecast(spark, base), ["category", "step"], "forecast")
    assert mean.keys() == want_mean.keys()
    for k in want_mean:
        assert (mean[k] is None and want_mean[k] is None) or abs(mean[k] - want_mean[k]) < 1e-6
    top = _pairs(out.filter("series = 'top_items_by_total_price'"), ["category", "rank"], "itemid")
    assert top == _pairs(forecasting.top_forecast_items_by_price(spark, base), ["category", "rank"], "itemid")
