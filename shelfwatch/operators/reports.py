"""Sales, revenue and price reports over the sales facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.cleaning import money, money_mean, money_sum
from shelfwatch.functions.text import figure_text
from shelfwatch.operators.ranking import global_row_number


def _categorised(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("category").isNotNull())


def sold_counter_by_day_category(facts: DataFrame) -> DataFrame:
    """Daily sum of the cumulative counter per category, over items that changed that day."""
    return (_categorised(facts).groupBy("date", "category")
            .agg(F.sum("itemsoldcntshow").alias("itemsoldcntshow")))


def avg_price_by_day_category(facts: DataFrame) -> DataFrame:
    """Daily unweighted mean price per category."""
    return (_categorised(facts).groupBy("date", "category")
            .agg(money_mean("price").alias("price")))


def sales_by_day(facts: DataFrame) -> DataFrame:
    """Units sold per day, over every item whether or not it has a category."""
    return facts.groupBy("date").agg(F.sum("diff_sales").alias("diff_sales"))


def sales_by_category(facts: DataFrame) -> DataFrame:
    return _categorised(facts).groupBy("category").agg(F.sum("diff_sales").alias("diff_sales"))


def revenue_by_category(facts: DataFrame) -> DataFrame:
    return (_categorised(facts).groupBy("category")
            .agg(F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("revenue")))


def avg_price_by_category(facts: DataFrame) -> DataFrame:
    return _categorised(facts).groupBy("category").agg(money_mean("price").alias("price"))


def sales_revenue_by_day_category(facts: DataFrame) -> DataFrame:
    return (_categorised(facts).groupBy("date", "category")
            .agg(F.sum("diff_sales").alias("diff_sales"),
                 F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("revenue")))


def category_daily_sales(facts: DataFrame, category: str) -> DataFrame:
    """Daily units of one category, matched exactly."""
    return (facts.filter(F.col("category") == F.lit(category))
            .groupBy("date").agg(F.sum("diff_sales").alias("diff_sales")))


def latest_dates(changes: DataFrame, as_of: dt.date, n: int = 2) -> DataFrame:
    """The ``n`` latest distinct change dates on or before ``as_of``, rank 1 the latest.

    Planned as a distinct followed by a top-n (TakeOrderedAndProject), so at
    most n rows per task reach the final step.
    """
    dates = (changes.filter(F.col("date") <= F.lit(as_of)).select("date").distinct()
             .orderBy(F.col("date").desc()).limit(n))
    return dates.withColumn("rank", F.row_number().over(Window.orderBy(F.col("date").desc())))


def _daily_with_periods(facts: DataFrame, recent: DataFrame) -> DataFrame:
    """Per (date, category): units, revenue, price sum and count, and whether the date is recent.

    ``recent`` holds the recent dates (at most n rows, so it is broadcast).
    Everything per category is then one more aggregate over this table.
    """
    daily = (_categorised(facts).groupBy("date", "category")
             .agg(F.sum("diff_sales").alias("_units"),
                  F.sum(money("revenue")).alias("_revenue"),
                  F.sum(money("price")).alias("_price_sum"),
                  F.count("price").alias("_price_n")))
    return (daily.join(F.broadcast(recent.select("date").withColumn("_recent", F.lit(True))),
                       "date", "left")
            .withColumn("_recent", F.coalesce(F.col("_recent"), F.lit(False)))
            .withColumn("_price", F.try_divide(F.col("_price_sum").cast("double"), F.col("_price_n"))))


def _period_aggregates():
    """Per-period sums; a period without facts gives nulls.

    Revenue of a period with facts but no known revenue is 0; the price of
    a period is the mean over its (date, category) groups of the group's
    mean price.
    """
    def part(flag: bool, col):
        return F.when(F.col("_recent") == F.lit(flag), col)

    revenue = F.coalesce(F.col("_revenue"), F.lit(0))
    return [
        F.sum(part(False, F.col("_units"))).alias("earlier_units"),
        F.sum(part(True, F.col("_units"))).alias("recent_units"),
        F.sum(part(False, revenue)).cast("double").alias("earlier_revenue"),
        F.sum(part(True, revenue)).cast("double").alias("recent_revenue"),
        F.avg(part(False, F.col("_price"))).alias("earlier_price"),
        F.avg(part(True, F.col("_price"))).alias("recent_price"),
    ]


def period_totals(facts: DataFrame, recent: DataFrame) -> DataFrame:
    """Per category: units, revenue and mean daily price, recent period vs earlier days.

    A fact is recent when its date is one of the ``recent`` dates and
    earlier otherwise, later dates included.
    """
    return _daily_with_periods(facts, recent).groupBy("category").agg(*_period_aggregates())


def change_pct(earlier, recent):
    """(earlier - recent) / earlier x 100; null when either is null or earlier is 0."""
    e = earlier.cast("double")
    r = recent.cast("double")
    return F.when(e.isNotNull() & r.isNotNull() & (e != 0), (e - r) / e * F.lit(100.0))


def category_kpis(facts: DataFrame, recent: DataFrame, legacy_price_change: bool = False) -> DataFrame:
    """The category tracker's figures, one row per category with facts.

    Totals and period figures come from one aggregate over the per-day
    table, so the facts are read once.  ``price_change`` is the earlier
    period's mean daily price minus the recent one; ``legacy_price_change``
    reproduces the older card, which took both means from the earlier
    period (so it shows 0, or nothing when there are no earlier facts).
    """
    per_category = _daily_with_periods(facts, recent).groupBy("category").agg(
        F.coalesce(F.sum("_revenue").cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.sum("_units").alias("total_units"),
        F.try_divide(F.sum("_price_sum").cast("double"), F.sum("_price_n")).alias("avg_price"),
        *_period_aggregates())
    recent_price = F.col("earlier_price") if legacy_price_change else F.col("recent_price")
    return per_category.select(
        "category", "total_revenue", "total_units", "avg_price",
        change_pct(F.col("earlier_units"), F.col("recent_units")).alias("units_change_pct"),
        change_pct(F.col("earlier_revenue"), F.col("recent_revenue")).alias("revenue_change_pct"),
        (F.col("earlier_price") - recent_price).alias("price_change"))


def tracker_history(facts: DataFrame, changes: DataFrame, recent: int = 2) -> DataFrame:
    """:func:`category_kpis` as it stood on every change date (``as_of``), in one pass.

    Change dates are numbered, and each category gets a row on every one from its first fact
    on.  As of a date, the recent period is that row and the ``recent`` - 1 before it, and the
    earlier period all rows before those: two frames of one ordered window per category.
    """
    dates = changes.select("date").distinct().withColumn("_n", F.row_number().over(Window.orderBy("date")).cast("int"))
    last = dates.agg(F.max("_n").alias("_end"))
    daily = (_categorised(facts).groupBy("date", "category")
             .agg(F.sum("diff_sales").alias("_units"), F.coalesce(F.sum(money("revenue")), F.lit(0)).alias("_revenue"),
                  F.sum(money("price")).alias("_price_sum"), F.count("price").alias("_price_n"))
             .withColumn("_price", F.try_divide(F.col("_price_sum").cast("double"), F.col("_price_n")))
             .join(F.broadcast(dates), "date").crossJoin(F.broadcast(last)))  # last is a single row
    figures = ["_units", "_revenue", "_price_sum", "_price_n", "_price"]
    by_date = Window.partitionBy("category").orderBy("_n")
    until = F.coalesce(F.lead("_n").over(by_date) - 1, F.col("_end"))
    every = (daily.withColumn("_until", until).withColumn("_as_of", F.explode(F.sequence("_n", "_until")))
             .select("category", F.col("_as_of"), *[F.when(F.col("_as_of") == F.col("_n"), F.col(c)).alias(c) for c in figures]))

    by_as_of = Window.partitionBy("category").orderBy("_as_of")
    total = by_as_of.rowsBetween(Window.unboundedPreceding, 0)
    earlier = by_as_of.rowsBetween(Window.unboundedPreceding, -recent)
    late = by_as_of.rowsBetween(1 - recent, 0)

    def change(column: str) -> Column:
        return change_pct(F.sum(column).over(earlier), F.sum(column).over(late))

    return every.select(
        "category", F.col("_as_of").alias("_n"),
        F.sum("_revenue").over(total).cast("double").alias("total_revenue"),
        F.sum("_units").over(total).alias("total_units"),
        F.try_divide(F.sum("_price_sum").over(total).cast("double"), F.sum("_price_n").over(total)).alias("avg_price"),
        change("_units").alias("units_change_pct"), change("_revenue").alias("revenue_change_pct"),
        (F.avg("_price").over(earlier) - F.avg("_price").over(late)).alias("price_change"),
    ).join(F.broadcast(dates), "_n").withColumnRenamed("date", "as_of").drop("_n")


def daily_report(facts: DataFrame) -> DataFrame:
    """Units, revenue and mean price per day and category."""
    return (_categorised(facts).groupBy("date", "category")
            .agg(F.sum("diff_sales").alias("diff_sales"), F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("revenue"),
                 money_mean("price").alias("price")))


def select_category(df: DataFrame, choice: str, ignore_case: bool = True) -> DataFrame:
    """Rows of one category; with ``ignore_case`` both sides are lower-cased."""
    if ignore_case:
        return df.filter(F.lower(F.col("category")) == F.lower(F.lit(choice)))
    return df.filter(F.col("category") == F.lit(choice))


def kpi_cards(kpis: DataFrame) -> DataFrame:
    """Display text of the tracker cards."""
    return kpis.select(
        "category",
        figure_text(F.col("total_revenue")).alias("revenue_text"),
        figure_text(F.col("total_units")).alias("units_text"),
        figure_text(F.col("avg_price")).alias("price_text"),
        figure_text(F.col("units_change_pct")).alias("units_change_text"),
        figure_text(F.col("revenue_change_pct")).alias("revenue_change_text"),
        figure_text(F.col("price_change")).alias("price_change_text"),
    )


def top_products(facts: DataFrame) -> DataFrame:
    """Units per item with its latest known category, price and name, ranked by units."""
    def latest(col: str):
        return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col("date"))).alias(col)

    per_item = facts.groupBy("itemid").agg(F.sum("diff_sales").alias("sales"),
                                           latest("category"), latest("price"), latest("name"))
    ranked = global_row_number(per_item, [F.col("sales").desc_nulls_last(), F.col("itemid").asc()])
    return ranked.select("itemid", "sales", "category", "price", "name", "rank")


def category_top_rows(facts: DataFrame, category: str) -> DataFrame:
    """Item-day facts of one category, largest sales first (items may repeat)."""
    rows = (facts.filter(F.col("category") == F.lit(category))
            .select("date", "itemid", "name", F.col("diff_sales").alias("sales"), "price"))
    ranked = global_row_number(rows, [F.col("sales").desc_nulls_last(), F.col("itemid").asc(),
                                      F.col("date").asc()])
    return ranked.select("date", "itemid", "name", "sales", "price", "rank")
