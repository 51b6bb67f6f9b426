"""Plan shape: no Python in the hot path, pruned scans, pushed filters, bounded top-k."""

import os

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import changes as ch
from shelfwatch.operators.ranking import global_row_number
from shelfwatch.plans import forecasting, ingest, reporting, tracking, watchlist
from shelfwatch.sources import tables

JOBS = [
    (reporting, "sales_facts"), (reporting, "category_kpis"), (reporting, "top_products"),
    (reporting, "dashboard_refresh"), (forecasting, "filled_item_panel"),
    (forecasting, "top_forecast_items_by_price"), (forecasting, "category_sold_forecast"),
    (ingest, "ingest_listing_pages"), (ingest, "listing_rejects"), (tracking, "capture_listing_changes"),
    (tracking, "daily_tracking_run"), (watchlist, "apply_watchlist_edits"),
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_udfs(spark, data_root, mod, name):
    plan = _plan(getattr(mod, name)(spark, os.path.join(data_root, "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = reporting.sales_by_day(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<itemid:bigint,date:date,itemsoldcntshow:bigint,previous_sold:bigint,seq:bigint>" in plan


def test_report_day_filter_reaches_the_scan(spark, data_root):
    plan = _plan(reporting.latest_dates(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(date), LessThanOrEqual(date," in plan


def test_top_k_keeps_k_rows_per_task(spark, data_root):
    df = forecasting.top_items_by_total(spark, os.path.join(data_root, "sf0.001"))
    df._jdf.queryExecution().executedPlan()
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_capture_independent_of_group_width(spark, data_root):
    base = os.path.join(data_root, "odd")
    snap, cat = tables.listing_snapshot(spark, base), tables.product_catalog(spark, base)
    wide = ch.capture_snapshot(snap, cat).collect()
    narrow = ch.capture_snapshot(snap, cat, bucket_width=3).collect()
    assert sorted(map(tuple, wide), key=repr) == sorted(map(tuple, narrow), key=repr)


def test_global_row_number_over_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 97).alias("k"), F.col("id").alias("tie"))
    ranked = global_row_number(df, [F.col("k").desc(), F.col("tie").asc()]).collect()
    got = [r.tie for r in sorted(ranked, key=lambda r: r["rank"])]
    want = [r.tie for r in sorted(df.collect(), key=lambda r: (-r.k, r.tie))]
    assert got == want
    assert sorted(r["rank"] for r in ranked) == list(range(1, 5001))


def _ancestors(plan_text, marker):
    """Lines on the path from the plan's root down to the first line containing ``marker``."""
    lines = plan_text.splitlines()
    idx = next(i for i, line in enumerate(lines) if marker in line)

    def depth(line):
        return len(line) - len(line.lstrip(" :+-|"))

    path, level = [], depth(lines[idx])
    for line in reversed(lines[:idx]):
        if depth(line) < level:
            path.append(line)
            level = depth(line)
    return path


def test_panel_filler_days_are_never_shuffled(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = forecasting.filled_item_panel(spark, os.path.join(data_root, "sf0.001"))
        plan = df._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    above = _ancestors(plan, "Generate explode")
    assert above and not any("Exchange" in line or "Sort" in line for line in above)


@pytest.mark.parametrize("name", ["item_sma_history", "item_forecast", "item_distinct_sma_trend"])
def test_item_forecasts_do_not_shuffle_filler_days(spark, data_root, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(getattr(forecasting, name)(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    above = _ancestors(plan, "Generate explode")
    assert above and not any("Exchange" in line for line in above)
