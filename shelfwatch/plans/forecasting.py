"""Forecast page jobs: the filled daily panel, moving averages and forecasts.

Each job reads ``product_changes`` and ``product_catalog`` under ``base``.
The ``*_SQL`` constants state the same results in plain SQL over tables of
the same names; the test-suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import forecast as fc
from shelfwatch.operators import panel as pn
from shelfwatch.operators.ranking import top_k_per_group
from shelfwatch.plans import settings
from shelfwatch.session import checkpointed
from shelfwatch.sources import tables

W = settings.SMA_WINDOW
H = settings.HORIZON
K = settings.TOP_ITEMS


def _panel(spark: SparkSession, base: str) -> DataFrame:
    return pn.build_panel(tables.product_changes(spark, base), tables.product_catalog(spark, base))


def _daily(spark: SparkSession, base: str) -> DataFrame:
    """Per-item daily series of the panel, distributed by item before its filler days exist."""
    changes = tables.product_changes(spark, base)
    lo, hi, tasks = pn.panel_size(changes)
    observed = pn.observed_item_days(changes, tables.product_catalog(spark, base), tasks=tasks)
    return pn.fill_item_days(observed, lo, hi, tasks)


def filled_item_panel(spark, base):
    """Every logged item on every day of the log's range, gaps filled."""
    return _panel(spark, base)


def panel_daily_totals_by_category(spark, base):
    """Daily summed counter and summed price per category over the panel."""
    return pn.daily_totals(_panel(spark, base), "category").select(
        "category", "date", "itemsoldcntshow", "price")


def panel_daily_totals_by_item(spark, base):
    """Daily summed counter and price per item over the panel."""
    return _daily(spark, base).select(
        "itemid", "date", "itemsoldcntshow",
        F.coalesce(F.col("_price_sum").cast("double"), F.lit(0.0)).alias("price"))


def panel_item_totals(spark, base):
    """Per category and item: counter and price totals over the whole panel."""
    return pn.item_totals(_daily(spark, base)).select(
        "category", "itemid", "total_sold", "total_price", "mean_price")


def top_items_by_total(spark, base):
    """Per category, the items with the largest summed counter."""
    totals = pn.item_totals(_daily(spark, base))
    ranked = top_k_per_group(totals, ["category"],
                             [F.col("total_sold").desc_nulls_last(), F.col("itemid").asc()], K)
    return ranked.select("category", "itemid", "total_sold", F.col("rank").cast("int").alias("rank"))


def _item_history(daily: DataFrame) -> DataFrame:
    return fc.item_sma_history(daily.select("itemid", "date", "itemsoldcntshow"), W)


def item_sma_history(spark, base):
    """Per item and day: summed counter and its moving average."""
    return _item_history(_daily(spark, base)).select("itemid", "date", "value", "sma")


def item_distinct_sma_trend(spark, base):
    """Per item: last distinct moving averages (first-seen order) and their trend."""
    d = fc.item_distinct_trend(_item_history(_daily(spark, base)), W)
    return d.select("itemid", "smas",
                    (F.col("_last_sum") / F.lit(W)).cast("double").alias("last_sma"),
                    ((F.col("_last_sum") - F.col("_prev_sum")) / F.lit(W)).cast("double").alias("trend"))


def _item_forecast(daily: DataFrame) -> DataFrame:
    """Item forecasts from the per-item daily series (category rides along per item)."""
    history = fc.item_sma_history(daily.select("itemid", "category", "date", "itemsoldcntshow"), W)
    return fc.item_forecast(fc.item_distinct_trend(history, W), None, W, H)


def item_forecast(spark, base):
    """Per item: total of the next days' projected counter values."""
    return _item_forecast(_daily(spark, base)).select("itemid", "category", "forecast_total")


def _top_forecast(spark, base, rank_by):
    outlook = fc.item_outlook(_daily(spark, base), W, H)
    return fc.top_forecast_items(outlook, None, rank_by, K)


def top_forecast_items_by_price(spark, base):
    """Per category: items to watch, ranked by summed panel price."""
    return _top_forecast(spark, base, "total_price")


def top_forecast_items_by_sold(spark, base):
    """Per category: items to watch, ranked by summed panel counter."""
    return _top_forecast(spark, base, "total_sold")


def _category_history(panel: DataFrame, measures=("itemsoldcntshow", "price")) -> DataFrame:
    series = fc.category_series(pn.daily_totals(panel, "category"), measures)
    return fc.moving_average(series, ["category", "measure"], W)


def category_sma_history(spark, base):
    """Per category and measure: daily totals and their moving average."""
    return _category_history(_panel(spark, base)).select("category", "measure", "date", "value", "sma")


def category_sma_trend(spark, base):
    """Per category and measure: last moving average and its trend."""
    return fc.sma_trend(_category_history(_panel(spark, base)), ["category", "measure"])


def _category_forecast(spark, base, measure):
    trends = fc.sma_trend(_category_history(_panel(spark, base), (measure,)), ["category", "measure"])
    return fc.linear_forecast(trends, ["category"], H)


def category_sold_forecast(spark, base):
    """Linear forecast of the summed counter per category."""
    return _category_forecast(spark, base, "itemsoldcntshow")


def category_price_forecast(spark, base):
    """Linear forecast of the daily summed price per category."""
    return _category_forecast(spark, base, "price")


def category_avg_price_forecast(spark, base):
    """Linear forecast of the daily mean panel price per category."""
    history = fc.moving_average(pn.daily_mean_price(_panel(spark, base)), ["category"], W, exact=False)
    return fc.linear_forecast(fc.sma_trend(history, ["category"]), ["category"], H)


def forecast_page_refresh(spark, base):
    """Everything the forecast page shows, as (series, category, itemid, date, step, value, rank).

    The log is reduced once to one row per item and logged day, which is
    stored; the days between are generated on reading.  Category series (sums
    of item sums; mean price as summed prices over known prices) and item
    forecasts and rankings all come from it.
    """
    changes = tables.product_changes(spark, base)
    lo, hi, tasks = pn.panel_size(changes)
    observed = checkpointed(pn.observed_item_days(changes, tables.product_catalog(spark, base), tasks=tasks))
    daily = pn.fill_item_days(observed, lo, hi, tasks)
    by_category = pn.category_daily_from_items(daily)
    history = fc.moving_average(fc.category_series(by_category), ["category", "measure"], W)
    forecasts = fc.linear_forecast(fc.sma_trend(history, ["category", "measure"]), ["category", "measure"], H)
    mean_history = fc.moving_average(by_category.select(
        "category", "date", F.col("mean_price").alias("value")).filter(F.col("value").isNotNull()),
        ["category"], W, exact=False)
    mean_forecast = fc.linear_forecast(fc.sma_trend(mean_history, ["category"]), ["category"], H)
    outlook = fc.item_outlook(daily, W, H)
    null_int = F.lit(None).cast("int")
    null_item = F.lit(None).cast("bigint")
    null_date = F.lit(None).cast("date")
    lines = F.explode(F.array(*[
        F.struct(F.concat(F.lit(f"{name}_"), F.col("measure")).alias("series"), F.col(c).alias("value"))
        for name, c in (("history", "value"), ("sma", "sma"))])).alias("_line")
    top = fc.top_forecast_rankings(outlook, ["total_price", "total_sold"], K)
    parts = [
        history.select("category", "date", lines).select(
            "_line.series", "category", null_item.alias("itemid"), "date", null_int.alias("step"),
            "_line.value", null_int.alias("rank")),
        forecasts.select(F.concat(F.lit("forecast_"), F.col("measure")).alias("series"), "category",
                         null_item.alias("itemid"), "date", "step",
                         F.col("forecast").alias("value"), null_int.alias("rank")),
        mean_forecast.select(F.lit("forecast_mean_price").alias("series"), "category",
                             null_item.alias("itemid"), "date", "step",
                             F.col("forecast").alias("value"), null_int.alias("rank")),
        top.select(F.concat(F.lit("top_items_by_"), F.col("rank_by")).alias("series"), "category", "itemid",
                   null_date.alias("date"), null_int.alias("step"),
                   F.col("forecasted_value").alias("value"), "rank"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- the same results in SQL

_PANEL_CTE = """
WITH cat AS (
  SELECT itemid, category FROM (
    SELECT *, row_number() OVER (PARTITION BY itemid ORDER BY catalog_seq) AS rn
    FROM product_catalog) WHERE rn = 1),
bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM product_changes),
items AS (SELECT DISTINCT itemid FROM product_changes),
cal AS (
  SELECT i.itemid, CAST(unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP),
                                               INTERVAL 1 DAY)) AS DATE) AS date
  FROM items i, bounds b),
raw_rows AS (
  SELECT itemid, date, itemsoldcntshow, price, previous_price, previous_sold, seq FROM product_changes
  UNION ALL
  SELECT c.itemid, c.date, NULL, NULL, NULL, NULL, NULL FROM cal c
  WHERE NOT EXISTS (SELECT 1 FROM product_changes p WHERE p.itemid = c.itemid AND p.date = c.date)),
panel AS (
  SELECT r.itemid, r.date, c.category,
    COALESCE(last_value(itemsoldcntshow IGNORE NULLS) OVER fwd, first_value(itemsoldcntshow IGNORE NULLS) OVER allrows) AS itemsoldcntshow,
    COALESCE(last_value(price IGNORE NULLS) OVER fwd, first_value(price IGNORE NULLS) OVER allrows) AS price,
    COALESCE(last_value(previous_price IGNORE NULLS) OVER fwd, first_value(previous_price IGNORE NULLS) OVER allrows) AS previous_price,
    COALESCE(last_value(previous_sold IGNORE NULLS) OVER fwd, first_value(previous_sold IGNORE NULLS) OVER allrows) AS previous_sold,
    r.seq
  FROM raw_rows r LEFT JOIN cat c USING (itemid)
  WINDOW fwd AS (PARTITION BY r.itemid ORDER BY r.date, r.seq NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         allrows AS (PARTITION BY r.itemid ORDER BY r.date, r.seq NULLS FIRST
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
by_category AS (
  SELECT category, date, SUM(itemsoldcntshow) AS itemsoldcntshow,
         COALESCE(CAST(SUM(CAST(price AS DECIMAL(38,6))) AS DOUBLE), 0) AS price
  FROM panel WHERE category IS NOT NULL GROUP BY category, date),
by_item AS (
  SELECT itemid, date, SUM(itemsoldcntshow) AS itemsoldcntshow,
         COALESCE(CAST(SUM(CAST(price AS DECIMAL(38,6))) AS DOUBLE), 0) AS price
  FROM panel GROUP BY itemid, date),
item_totals AS (
  SELECT category, itemid, SUM(itemsoldcntshow) AS total_sold,
         COALESCE(CAST(SUM(CAST(price AS DECIMAL(38,6))) AS DOUBLE), 0) AS total_price,
         AVG(price) AS mean_price
  FROM panel WHERE category IS NOT NULL GROUP BY category, itemid),
item_history AS (
  SELECT itemid, date, itemsoldcntshow AS value,
         CASE WHEN count(*) OVER w = 5 THEN SUM(itemsoldcntshow) OVER w END AS wsum
  FROM by_item WINDOW w AS (PARTITION BY itemid ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)),
distinct_smas AS (
  SELECT itemid, wsum, min(date) AS seen FROM item_history WHERE wsum IS NOT NULL GROUP BY itemid, wsum),
last_smas AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY itemid ORDER BY seen DESC) AS r FROM distinct_smas)
  WHERE r <= 5),
item_trend AS (
  SELECT i.itemid,
         COALESCE(l.smas, []) AS smas,
         COALESCE(l.last_sum, 0) AS last_sum,
         COALESCE(l.prev_sum, l.last_sum, 0) AS prev_sum
  FROM (SELECT DISTINCT itemid FROM by_item) i
  LEFT JOIN (SELECT itemid, list(wsum / 5.0 ORDER BY seen) AS smas,
                    max(wsum) FILTER (WHERE r = 1) AS last_sum,
                    max(wsum) FILTER (WHERE r = 2) AS prev_sum
             FROM last_smas GROUP BY itemid) l USING (itemid)),
item_forecast AS (
  SELECT t.itemid, c.category, 5 * t.last_sum + 15 * (t.last_sum - t.prev_sum) AS units,
         (5 * t.last_sum + 15 * (t.last_sum - t.prev_sum)) / 5.0 AS forecast_total
  FROM item_trend t LEFT JOIN cat c USING (itemid)),
cat_series AS (
  SELECT category, 'itemsoldcntshow' AS measure, date, CAST(itemsoldcntshow AS DOUBLE) AS value FROM by_category
  UNION ALL
  SELECT category, 'price' AS measure, date, price AS value FROM by_category),
cat_history AS (
  SELECT category, measure, date, value,
         CASE WHEN count(*) OVER w = 5 THEN CAST(SUM(CAST(value AS DECIMAL(38,6))) OVER w / 5 AS DOUBLE) END AS sma
  FROM cat_series WINDOW w AS (PARTITION BY category, measure ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)),
cat_trend AS (
  SELECT category, measure, max(date) AS last_date,
         arg_max(sma, date) AS last_sma,
         CASE WHEN count(*) = 1 AND arg_max(sma, date) IS NOT NULL THEN 0.0
              ELSE arg_max(sma, date) - arg_max(prev_sma, date) END AS trend
  FROM (SELECT *, lag(sma) OVER (PARTITION BY category, measure ORDER BY date) AS prev_sma FROM cat_history)
  GROUP BY category, measure),
avg_series AS (
  SELECT category, date, AVG(price) AS value FROM panel
  WHERE category IS NOT NULL AND price IS NOT NULL GROUP BY category, date),
avg_history AS (
  SELECT category, date, value,
         CASE WHEN count(*) OVER w = 5 THEN AVG(value) OVER w END AS sma
  FROM avg_series WINDOW w AS (PARTITION BY category ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)),
avg_trend AS (
  SELECT category, max(date) AS last_date, arg_max(sma, date) AS last_sma,
         CASE WHEN count(*) = 1 AND arg_max(sma, date) IS NOT NULL THEN 0.0
              ELSE arg_max(sma, date) - arg_max(prev_sma, date) END AS trend
  FROM (SELECT *, lag(sma) OVER (PARTITION BY category ORDER BY date) AS prev_sma FROM avg_history)
  GROUP BY category),
steps AS (SELECT CAST(unnest(range(1, 6)) AS INTEGER) AS step)
"""

FILLED_ITEM_PANEL_SQL = _PANEL_CTE + """
SELECT itemid, date, category, itemsoldcntshow, price, previous_price, previous_sold, seq FROM panel"""

PANEL_DAILY_TOTALS_BY_CATEGORY_SQL = _PANEL_CTE + "SELECT * FROM by_category"

PANEL_DAILY_TOTALS_BY_ITEM_SQL = _PANEL_CTE + "SELECT * FROM by_item"

PANEL_ITEM_TOTALS_SQL = _PANEL_CTE + "SELECT * FROM item_totals"

TOP_ITEMS_BY_TOTAL_SQL = _PANEL_CTE + """
SELECT category, itemid, total_sold, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_sold DESC, itemid) AS rank
  FROM item_totals) WHERE rank <= 5"""

ITEM_SMA_HISTORY_SQL = _PANEL_CTE + """
SELECT itemid, date, value, wsum / 5.0 AS sma FROM item_history"""

ITEM_DISTINCT_SMA_TREND_SQL = _PANEL_CTE + """
SELECT itemid, smas, last_sum / 5.0 AS last_sma, (last_sum - prev_sum) / 5.0 AS trend FROM item_trend"""

ITEM_FORECAST_SQL = _PANEL_CTE + "SELECT itemid, category, forecast_total FROM item_forecast"

_TOP_FORECAST_SQL = _PANEL_CTE + """
SELECT category, CAST(rank AS INTEGER) AS rank, itemid, forecasted_value, price FROM (
  SELECT t.category, t.itemid, f.forecast_total AS forecasted_value, t.mean_price AS price,
         row_number() OVER (PARTITION BY t.category ORDER BY t.{order} DESC, t.itemid) AS rank
  FROM item_totals t JOIN item_forecast f USING (itemid) WHERE f.units <> 0) WHERE rank <= 5"""

TOP_FORECAST_ITEMS_BY_PRICE_SQL = _TOP_FORECAST_SQL.replace("{order}", "total_price")

TOP_FORECAST_ITEMS_BY_SOLD_SQL = _TOP_FORECAST_SQL.replace("{order}", "total_sold")

CATEGORY_SMA_HISTORY_SQL = _PANEL_CTE + "SELECT * FROM cat_history"

CATEGORY_SMA_TREND_SQL = _PANEL_CTE + "SELECT * FROM cat_trend"

_CATEGORY_FORECAST_SQL = _PANEL_CTE + """
SELECT category, s.step, CAST(last_date + s.step AS DATE) AS date, last_sma + s.step * trend AS forecast
FROM cat_trend, steps s WHERE measure = '{measure}'"""

CATEGORY_SOLD_FORECAST_SQL = _CATEGORY_FORECAST_SQL.replace("{measure}", "itemsoldcntshow")

CATEGORY_PRICE_FORECAST_SQL = _CATEGORY_FORECAST_SQL.replace("{measure}", "price")

CATEGORY_AVG_PRICE_FORECAST_SQL = _PANEL_CTE + """
SELECT category, s.step, CAST(last_date + s.step AS DATE) AS date, last_sma + s.step * trend AS forecast
FROM avg_trend, steps s"""
