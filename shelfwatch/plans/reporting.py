"""Dashboard and category tracker jobs over the change log and the catalog.

Each job reads ``product_changes`` and ``product_catalog`` under ``base`` and
returns one report.  The ``*_SQL`` constants state the same reports in plain
SQL over tables of the same names; the test-suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import facts as fx
from shelfwatch.operators import reports as rp
from shelfwatch.plans import settings
from shelfwatch.session import checkpointed
from shelfwatch.sources import tables


def _facts(spark: SparkSession, base: str) -> DataFrame:
    return fx.sales_facts(tables.product_changes(spark, base), tables.product_catalog(spark, base))


def _recent(spark: SparkSession, base: str) -> DataFrame:
    return rp.latest_dates(tables.product_changes(spark, base), settings.REPORT_DAY,
                           settings.RECENT_DATES)


def sales_facts(spark: SparkSession, base: str) -> DataFrame:
    """One fact per item and day: first change, category, units sold and revenue."""
    return _facts(spark, base).select("date", "itemid", "category", "name", "itemsoldcntshow",
                                      "price", "previous_price", "previous_sold", "diff_sales",
                                      "revenue", "seq")


def first_change_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Each item's first logged change per day, all columns as stored."""
    return fx.first_change_per_day(tables.product_changes(spark, base)).select(*fx.CHANGE_COLUMNS)


def enrich_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every change-log row with the category and name of its item."""
    return fx.enrich_changes(tables.product_changes(spark, base),
                             tables.product_catalog(spark, base)).select(
        *fx.CHANGE_COLUMNS, "category", "name")


def sold_counter_by_day_category(spark, base):
    """Daily sum of the cumulative sold counter per category."""
    return rp.sold_counter_by_day_category(_facts(spark, base))


def avg_price_by_day_category(spark, base):
    """Daily unweighted mean price per category."""
    return rp.avg_price_by_day_category(_facts(spark, base))


def sales_by_day(spark, base):
    """Units sold per day over all items (no catalog needed)."""
    return rp.sales_by_day(fx.sales_facts(tables.product_changes(spark, base), None))


def sales_by_category(spark, base):
    """Units sold per category."""
    return rp.sales_by_category(_facts(spark, base))


def revenue_by_category(spark, base):
    """Revenue per category: units times the new price."""
    return rp.revenue_by_category(_facts(spark, base))


def avg_price_by_category(spark, base):
    """Mean fact price per category, not weighted by units."""
    return rp.avg_price_by_category(_facts(spark, base))


def sales_revenue_by_day_category(spark, base):
    """Daily units and revenue per category."""
    return rp.sales_revenue_by_day_category(_facts(spark, base))


def category_daily_sales(spark, base, category: str = settings.TRACKED_CATEGORY):
    """Daily units of the tracked category."""
    return rp.category_daily_sales(_facts(spark, base), category)


def latest_dates(spark, base):
    """The recent dates: the latest change dates on or before the report day."""
    return _recent(spark, base).select("date", F.col("rank").cast("int").alias("rank"))


def period_totals(spark, base):
    """Per category: recent period vs earlier days."""
    return rp.period_totals(_facts(spark, base), _recent(spark, base))


def category_kpis(spark, base):
    """The category tracker's figures for every category."""
    return rp.category_kpis(_facts(spark, base), _recent(spark, base))


def category_kpis_selected(spark, base, choice: str = settings.CHOSEN_CATEGORY):
    """The tracker's figures for the user's choice, ignoring case."""
    return rp.select_category(category_kpis(spark, base), choice, ignore_case=True)


def category_kpi_cards(spark, base):
    """Display text of the tracker cards."""
    return rp.kpi_cards(category_kpis(spark, base))


def top_products(spark, base):
    """Best-selling items overall, ranked by units."""
    return rp.top_products(_facts(spark, base))


def category_top_rows(spark, base, category: str = settings.TRACKED_CATEGORY):
    """Item-day sales rows of the tracked category, largest first."""
    return rp.category_top_rows(_facts(spark, base), category)


def negative_sales_audit(spark, base):
    """First changes of the day whose counter went down (excluded from sales)."""
    return fx.negative_sales(tables.product_changes(spark, base),
                             tables.product_catalog(spark, base)).select(
        "date", "itemid", "category", "itemsoldcntshow", "previous_sold", "diff_sales", "seq")


def dashboard_refresh(spark, base):
    """All dashboard series in one plan, as (series, date, category, itemid, value, rank).

    The facts feed seven reports that each need other columns, so Spark
    would build them seven times; they are built once and checkpointed,
    and every series reads that copy.
    """
    facts = checkpointed(_facts(spark, base))
    null_date = F.lit(None).cast("date")
    null_cat = F.lit(None).cast("string")
    null_item = F.lit(None).cast("bigint")
    null_rank = F.lit(None).cast("int")

    def shape(df, series, date, category, itemid, value, rank=null_rank):
        return df.select(F.lit(series).alias("series"), date.alias("date"), category.alias("category"),
                         itemid.alias("itemid"), value.cast("double").alias("value"), rank.alias("rank"))

    parts = [
        shape(rp.sales_by_day(facts), "daily_units", F.col("date"), null_cat, null_item, F.col("diff_sales")),
        shape(rp.sold_counter_by_day_category(facts), "daily_counter", F.col("date"), F.col("category"),
              null_item, F.col("itemsoldcntshow")),
        shape(rp.avg_price_by_day_category(facts), "daily_mean_price", F.col("date"), F.col("category"),
              null_item, F.col("price")),
        shape(rp.sales_by_category(facts), "category_units", null_date, F.col("category"), null_item,
              F.col("diff_sales")),
        shape(rp.revenue_by_category(facts), "category_revenue", null_date, F.col("category"), null_item,
              F.col("revenue")),
        shape(rp.avg_price_by_category(facts), "category_mean_price", null_date, F.col("category"),
              null_item, F.col("price")),
        shape(rp.top_products(facts), "top_products", null_date, F.col("category"), F.col("itemid"),
              F.col("sales"), F.col("rank")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- the same reports in SQL

_FACTS_CTE = """
WITH cat AS (
  SELECT itemid, category, name FROM (
    SELECT *, row_number() OVER (PARTITION BY itemid ORDER BY catalog_seq) AS rn
    FROM product_catalog) WHERE rn = 1),
first_changes AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY date, itemid ORDER BY seq) AS rn
    FROM product_changes) WHERE rn = 1),
facts AS (
  SELECT f.date, f.itemid, c.category, c.name, f.itemsoldcntshow, f.price, f.previous_price,
         f.previous_sold, f.itemsoldcntshow - f.previous_sold AS diff_sales,
         CAST(CAST(f.price AS DECIMAL(38,6)) * (f.itemsoldcntshow - f.previous_sold) AS DOUBLE) AS revenue,
         f.seq
  FROM first_changes f LEFT JOIN cat c USING (itemid)
  WHERE f.itemsoldcntshow - f.previous_sold >= 0 OR f.itemsoldcntshow - f.previous_sold IS NULL),
recent AS (
  SELECT date, row_number() OVER (ORDER BY date DESC) AS rank FROM (
    SELECT DISTINCT date FROM product_changes WHERE date <= DATE '2024-03-30')
  ORDER BY date DESC LIMIT 2)
"""

SALES_FACTS_SQL = _FACTS_CTE + "SELECT * FROM facts"

FIRST_CHANGE_PER_DAY_SQL = _FACTS_CTE + """
SELECT itemid, date, itemsoldcntshow, price, previous_price, previous_sold, seq FROM first_changes"""

ENRICH_CHANGES_SQL = _FACTS_CTE + """
SELECT p.*, c.category, c.name FROM product_changes p LEFT JOIN cat c USING (itemid)"""

SOLD_COUNTER_BY_DAY_CATEGORY_SQL = _FACTS_CTE + """
SELECT date, category, SUM(itemsoldcntshow) AS itemsoldcntshow
FROM facts WHERE category IS NOT NULL GROUP BY date, category"""

AVG_PRICE_BY_DAY_CATEGORY_SQL = _FACTS_CTE + """
SELECT date, category, AVG(price) AS price FROM facts WHERE category IS NOT NULL GROUP BY date, category"""

SALES_BY_DAY_SQL = _FACTS_CTE + "SELECT date, SUM(diff_sales) AS diff_sales FROM facts GROUP BY date"

SALES_BY_CATEGORY_SQL = _FACTS_CTE + """
SELECT category, SUM(diff_sales) AS diff_sales FROM facts WHERE category IS NOT NULL GROUP BY category"""

REVENUE_BY_CATEGORY_SQL = _FACTS_CTE + """
SELECT category, COALESCE(CAST(SUM(CAST(revenue AS DECIMAL(38,6))) AS DOUBLE), 0) AS revenue
FROM facts WHERE category IS NOT NULL GROUP BY category"""

AVG_PRICE_BY_CATEGORY_SQL = _FACTS_CTE + """
SELECT category, AVG(price) AS price FROM facts WHERE category IS NOT NULL GROUP BY category"""

SALES_REVENUE_BY_DAY_CATEGORY_SQL = _FACTS_CTE + """
SELECT date, category, SUM(diff_sales) AS diff_sales,
       COALESCE(CAST(SUM(CAST(revenue AS DECIMAL(38,6))) AS DOUBLE), 0) AS revenue
FROM facts WHERE category IS NOT NULL GROUP BY date, category"""

CATEGORY_DAILY_SALES_SQL = _FACTS_CTE + """
SELECT date, SUM(diff_sales) AS diff_sales FROM facts WHERE category = 'wireless earbuds' GROUP BY date"""

LATEST_DATES_SQL = _FACTS_CTE + "SELECT date, CAST(rank AS INTEGER) AS rank FROM recent"

_PERIODS_CTE = _FACTS_CTE + """,
daily AS (
  SELECT date, category, (date IN (SELECT date FROM recent)) AS is_recent,
         SUM(diff_sales) AS units,
         COALESCE(SUM(CAST(revenue AS DECIMAL(38,6))), 0) AS revenue,
         AVG(price) AS price
  FROM facts WHERE category IS NOT NULL GROUP BY date, category),
periods AS (
  SELECT category,
         SUM(units) FILTER (WHERE NOT is_recent) AS earlier_units,
         SUM(units) FILTER (WHERE is_recent) AS recent_units,
         CAST(SUM(revenue) FILTER (WHERE NOT is_recent) AS DOUBLE) AS earlier_revenue,
         CAST(SUM(revenue) FILTER (WHERE is_recent) AS DOUBLE) AS recent_revenue,
         AVG(price) FILTER (WHERE NOT is_recent) AS earlier_price,
         AVG(price) FILTER (WHERE is_recent) AS recent_price
  FROM daily GROUP BY category),
kpis AS (
  SELECT t.category, t.total_revenue, t.total_units, t.avg_price,
         CASE WHEN p.earlier_units <> 0 AND p.recent_units IS NOT NULL
              THEN (p.earlier_units - p.recent_units) / CAST(p.earlier_units AS DOUBLE) * 100 END
           AS units_change_pct,
         CASE WHEN p.earlier_revenue <> 0 AND p.recent_revenue IS NOT NULL
              THEN (p.earlier_revenue - p.recent_revenue) / p.earlier_revenue * 100 END
           AS revenue_change_pct,
         p.earlier_price - p.recent_price AS price_change
  FROM (SELECT category,
               COALESCE(CAST(SUM(CAST(revenue AS DECIMAL(38,6))) AS DOUBLE), 0) AS total_revenue,
               SUM(diff_sales) AS total_units, AVG(price) AS avg_price
        FROM facts WHERE category IS NOT NULL GROUP BY category) t
  LEFT JOIN periods p USING (category))
"""

PERIOD_TOTALS_SQL = _PERIODS_CTE + "SELECT * FROM periods"

CATEGORY_KPIS_SQL = _PERIODS_CTE + "SELECT * FROM kpis"

CATEGORY_KPIS_SELECTED_SQL = _PERIODS_CTE + """
SELECT * FROM kpis WHERE lower(category) = lower('Wireless Earbuds')"""

TOP_PRODUCTS_SQL = _FACTS_CTE + """
SELECT itemid, SUM(diff_sales) AS sales,
       arg_max(category, date) FILTER (WHERE category IS NOT NULL) AS category,
       arg_max(price, date) FILTER (WHERE price IS NOT NULL) AS price,
       arg_max(name, date) FILTER (WHERE name IS NOT NULL) AS name,
       CAST(row_number() OVER (ORDER BY SUM(diff_sales) DESC NULLS LAST, itemid) AS INTEGER) AS rank
FROM facts GROUP BY itemid"""

CATEGORY_TOP_ROWS_SQL = _FACTS_CTE + """
SELECT date, itemid, name, diff_sales AS sales, price,
       CAST(row_number() OVER (ORDER BY diff_sales DESC NULLS LAST, itemid, date) AS INTEGER) AS rank
FROM facts WHERE category = 'wireless earbuds'"""

NEGATIVE_SALES_AUDIT_SQL = _FACTS_CTE + """
SELECT f.date, f.itemid, c.category, f.itemsoldcntshow, f.previous_sold,
       f.itemsoldcntshow - f.previous_sold AS diff_sales, f.seq
FROM first_changes f LEFT JOIN cat c USING (itemid)
WHERE f.itemsoldcntshow < f.previous_sold"""

CATEGORY_KPI_CARDS_SQL = _PERIODS_CTE + """
SELECT category,
       COALESCE(format('{:,.2f}', total_revenue), 'Not Available') AS revenue_text,
       COALESCE(format('{:,.2f}', CAST(total_units AS DOUBLE)), 'Not Available') AS units_text,
       COALESCE(format('{:,.2f}', avg_price), 'Not Available') AS price_text,
       COALESCE(format('{:,.2f}', units_change_pct), 'Not Available') AS units_change_text,
       COALESCE(format('{:,.2f}', revenue_change_pct), 'Not Available') AS revenue_change_text,
       COALESCE(format('{:,.2f}', price_change), 'Not Available') AS price_change_text
FROM kpis"""
