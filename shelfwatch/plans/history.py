"""Jobs over the past: price history, counter resets, log breaks, forecast quality, tracker history.

Each job reads the tables it names under ``base``.  The ``*_SQL`` constants state the same
results in plain SQL over tables of the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import forecast as fc
from shelfwatch.operators import history as hs
from shelfwatch.operators import panel as pn
from shelfwatch.operators import reports as rp
from shelfwatch.operators.facts import sales_facts
from shelfwatch.plans import settings
from shelfwatch.plans.forecasting import _PANEL_CTE
from shelfwatch.plans.reporting import _FACTS_CTE
from shelfwatch.sources import tables


def price_periods(spark: SparkSession, base: str) -> DataFrame:
    """Each stretch in which an item kept one price, with the units sold in it."""
    return hs.price_periods(tables.product_changes(spark, base))


def price_change_effect(spark: SparkSession, base: str) -> DataFrame:
    """Units sold a day before and after price cuts and rises, per category."""
    changes = tables.product_changes(spark, base)
    return hs.price_change_effect(hs.price_periods(changes), pn.date_bounds(changes)[1], tables.product_catalog(spark, base))


def change_log_breaks(spark: SparkSession, base: str) -> DataFrame:
    """Change rows that do not continue the state their item's row before them left."""
    return hs.change_log_breaks(tables.product_changes(spark, base))


def reset_safe_sales(spark: SparkSession, base: str) -> DataFrame:
    """Units sold per item and logged day, right across counters that drop."""
    return hs.reset_safe_sales(tables.product_changes(spark, base), tables.product_catalog(spark, base))


def listing_turnover(spark: SparkSession, base: str) -> DataFrame:
    """Items new, back and gone per crawl day and keyword."""
    return hs.listing_turnover(tables.listing_snapshot(spark, base))


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Errors of the item forecasts on every past day, per category, beside those of repeating the last value."""
    changes = tables.product_changes(spark, base)
    _, last, tasks = pn.panel_size(changes)
    observed = pn.observed_item_days(changes, tables.product_catalog(spark, base), tasks=tasks)
    daily = pn.fill_item_days(observed, None, last, tasks)
    return fc.forecast_backtest(daily, settings.SMA_WINDOW, settings.HORIZON)


def tracker_history(spark: SparkSession, base: str) -> DataFrame:
    """The category tracker's figures as they stood on every change date."""
    changes = tables.product_changes(spark, base)
    facts = sales_facts(changes, tables.product_catalog(spark, base), ["category"])
    return rp.tracker_history(facts, changes, settings.RECENT_DATES).select(
        "as_of", "category", "total_revenue", "total_units", "avg_price", "units_change_pct", "revenue_change_pct", "price_change")


# ---------------------------------------------------------------- the same results in SQL

_PERIODS_CTE = """
WITH log AS (SELECT DISTINCT * FROM product_changes),
filled AS (
  SELECT *, coalesce(last_value(price IGNORE NULLS) OVER (PARTITION BY itemid ORDER BY date, seq ROWS UNBOUNDED PRECEDING),
                     first_value(price IGNORE NULLS) OVER (PARTITION BY itemid ORDER BY date, seq
                                                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS p,
         row_number() OVER (PARTITION BY itemid, date ORDER BY seq) AS nth
  FROM log),
turns AS (
  SELECT *, CASE WHEN p IS DISTINCT FROM lag(p) OVER w AND row_number() OVER w > 1 THEN 1 ELSE 0 END AS turn
  FROM filled WINDOW w AS (PARTITION BY itemid ORDER BY date, seq)),
numbered AS (SELECT *, 1 + sum(turn) OVER (PARTITION BY itemid ORDER BY date, seq ROWS UNBOUNDED PRECEDING) AS period FROM turns),
periods AS (
  SELECT itemid, CAST(period AS INTEGER) AS period, any_value(p) AS price, min(date) AS start_date, count(*) AS changes,
         coalesce(sum(itemsoldcntshow - previous_sold) FILTER (nth = 1 AND itemsoldcntshow >= previous_sold), 0) AS units
  FROM numbered GROUP BY itemid, period),
history AS (
  SELECT *, lead(start_date) OVER (PARTITION BY itemid ORDER BY period) AS next_start_date FROM periods)
"""

PRICE_PERIODS_SQL = _PERIODS_CTE + "SELECT itemid, period, price, start_date, next_start_date, changes, units FROM history"

PRICE_CHANGE_EFFECT_SQL = _PERIODS_CTE + """,
lasting AS (
  SELECT *, coalesce(next_start_date, (SELECT max(date) + 1 FROM product_changes)) - start_date AS days FROM history),
pairs AS (
  SELECT c.category, a.itemid, CASE WHEN b.price < a.price THEN 'cut' ELSE 'rise' END AS direction,
         a.units AS u0, a.days AS d0, b.units AS u1, b.days AS d1
  FROM lasting a JOIN lasting b ON b.itemid = a.itemid AND b.period = a.period + 1
  JOIN (SELECT itemid, arg_min(category, catalog_seq) AS category FROM product_catalog GROUP BY itemid) c ON c.itemid = a.itemid
  WHERE a.days > 0 AND b.days > 0)
SELECT category, direction, count(*) AS price_changes, count(DISTINCT itemid) AS items,
       sum(u0) / sum(d0) AS units_per_day_before, sum(u1) / sum(d1) AS units_per_day_after,
       (sum(u1) / sum(d1) - sum(u0) / sum(d0)) / nullif(sum(u0) / sum(d0), 0) * 100 AS effect_pct
FROM pairs WHERE category IS NOT NULL GROUP BY category, direction"""

CHANGE_LOG_BREAKS_SQL = """
WITH log AS (
  SELECT *, lag(seq) OVER w AS expected_seq, lag(price) OVER w AS expected_price, lag(itemsoldcntshow) OVER w AS expected_sold
  FROM (SELECT DISTINCT * FROM product_changes) WINDOW w AS (PARTITION BY itemid ORDER BY seq))
SELECT seq, itemid, date, previous_price, previous_sold, expected_seq, expected_price, expected_sold,
       previous_sold - expected_sold AS unlogged_units
FROM log WHERE expected_seq IS NOT NULL
  AND (previous_price IS DISTINCT FROM expected_price OR previous_sold IS DISTINCT FROM expected_sold)"""

LISTING_TURNOVER_SQL = """
WITH days AS (
  SELECT category, date, lag(date) OVER (PARTITION BY category ORDER BY date) AS previous_date
  FROM (SELECT DISTINCT category, date FROM listing_snapshot)),
listed AS (SELECT DISTINCT category, date, itemid FROM listing_snapshot),
marked AS (
  SELECT d.*, l.itemid,
         EXISTS (SELECT 1 FROM listed p WHERE p.category = l.category AND p.itemid = l.itemid AND p.date < l.date) AS known,
         EXISTS (SELECT 1 FROM listed p WHERE p.category = l.category AND p.itemid = l.itemid AND p.date = d.previous_date) AS stayed
  FROM days d JOIN listed l ON l.category = d.category AND l.date = d.date),
counts AS (
  SELECT date, category, previous_date, count(*) AS listed, count(*) FILTER (NOT known) AS new_items,
         count(*) FILTER (known AND NOT stayed) AS returned_items, count(*) FILTER (stayed) AS stayed
  FROM marked GROUP BY ALL)
SELECT date, category, previous_date, listed, new_items, returned_items,
       coalesce(lag(listed) OVER (PARTITION BY category ORDER BY date), 0) - stayed AS gone_items
FROM counts"""

FORECAST_BACKTEST_SQL = _PANEL_CTE + """,
series AS (
  SELECT b.itemid, c.category, b.date, b.itemsoldcntshow AS value,
         row_number() OVER (PARTITION BY b.itemid ORDER BY b.date) AS n
  FROM by_item b JOIN cat c USING (itemid)
  WHERE c.category IS NOT NULL AND b.date >= (SELECT min(date) FROM product_changes p WHERE p.itemid = b.itemid)),
averages AS (
  SELECT *, CASE WHEN n >= 5 THEN sum(value) OVER (PARTITION BY itemid ORDER BY n ROWS 4 PRECEDING) END AS wsum,
         sum(value) OVER (PARTITION BY itemid ORDER BY n ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS ahead,
         count(*) OVER (PARTITION BY itemid ORDER BY n ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS days_ahead
  FROM series),
kept AS (SELECT itemid, wsum, min(n) AS seen FROM averages WHERE wsum IS NOT NULL GROUP BY itemid, wsum),
made AS (
  SELECT a.category, a.itemid, a.n, any_value(a.value) AS value, any_value(a.ahead) AS ahead,
         list(k.wsum ORDER BY k.seen DESC) AS sums
  FROM averages a JOIN kept k ON k.itemid = a.itemid AND k.seen <= a.n
  WHERE a.wsum IS NOT NULL AND a.days_ahead = 5 GROUP BY a.category, a.itemid, a.n),
errors AS (
  SELECT *, (5 * sums[1] + 15 * (sums[1] - coalesce(sums[2], sums[1]))) / 5.0 - ahead AS error FROM made)
SELECT category, count(DISTINCT itemid) AS items, count(*) AS forecasts, avg(ahead) AS mean_actual, avg(error) AS mean_error,
       avg(abs(error)) AS mean_abs_error, avg(abs(5 * value - ahead)) AS naive_abs_error
FROM errors GROUP BY category"""

TRACKER_HISTORY_SQL = _FACTS_CTE + """,
dates AS (SELECT date AS as_of, lag(date) OVER (ORDER BY date) AS before FROM (SELECT DISTINCT date FROM product_changes)),
daily AS (
  SELECT date, category, sum(diff_sales) AS units, coalesce(sum(CAST(revenue AS DECIMAL(38,6))), 0) AS revenue,
         sum(price) AS prices, count(price) AS n, avg(price) AS price
  FROM facts WHERE category IS NOT NULL GROUP BY ALL),
sums AS (
  SELECT d.as_of, f.category, CAST(sum(revenue) AS DOUBLE) AS total_revenue, sum(units) AS total_units,
         sum(prices) / nullif(sum(n), 0) AS avg_price,
         sum(units) FILTER (date < coalesce(before, as_of)) AS u0, sum(units) FILTER (date >= coalesce(before, as_of)) AS u1,
         CAST(sum(revenue) FILTER (date < coalesce(before, as_of)) AS DOUBLE) AS r0,
         CAST(sum(revenue) FILTER (date >= coalesce(before, as_of)) AS DOUBLE) AS r1,
         avg(price) FILTER (date < coalesce(before, as_of)) AS p0, avg(price) FILTER (date >= coalesce(before, as_of)) AS p1
  FROM dates d JOIN daily f ON f.date <= d.as_of GROUP BY ALL)
SELECT as_of, category, total_revenue, total_units, avg_price, (u0 - u1) / nullif(u0, 0) * 100 AS units_change_pct,
       (r0 - r1) / nullif(r0, 0) * 100 AS revenue_change_pct, p0 - p1 AS price_change
FROM sums"""
