"""Moving-average trends and linear forecasts over panel series.

A series is one value per date for a key (a category, an item).  The simple
moving average covers the current row and the window-1 rows before it and is
null until the window is full.  The trend is the change of the average from
one row to the next; a forecast extends the last average by the trend.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.cleaning import money
from shelfwatch.operators.ranking import top_k_per_group


def moving_average(series: DataFrame, keys: list[str], window: int = 5,
                   value: str = "value", out: str = "sma", exact: bool = True) -> DataFrame:
    """Trailing mean over ``window`` rows of each key's series, null until the window is full.

    With ``exact`` the values (money totals with at most six decimals) are
    added as decimals, so the average does not depend on summation order.
    """
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(-(window - 1), 0)
    full = F.count(F.lit(1)).over(w) == F.lit(window)
    if exact:
        mean = (F.sum(money(value)).over(w) / F.lit(window)).cast("double")
    else:
        mean = F.avg(F.col(value)).over(w)
    return series.withColumn(out, F.when(full, mean))


def sma_trend(history: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: last date, last average, and its change from the row before.

    The trend is null when either average is null; a one-row series has
    trend 0 when its average exists.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    with_prev = history.withColumn("_prev", F.lag("sma").over(w))
    last = F.max_by(F.struct("date", "sma", "_prev"), F.col("date"))
    return (with_prev.groupBy(*keys).agg(last.alias("_last"), F.count(F.lit(1)).alias("_n"))
            .select(*keys, F.col("_last.date").alias("last_date"),
                    F.col("_last.sma").alias("last_sma"),
                    F.when((F.col("_n") == 1) & F.col("_last.sma").isNotNull(), F.lit(0.0))
                    .otherwise(F.col("_last.sma") - F.col("_last._prev")).alias("trend")))


def linear_forecast(trends: DataFrame, keys: list[str], horizon: int = 5) -> DataFrame:
    """One row per key and step 1..horizon: last average + step x trend, unclamped."""
    step = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    return (trends.select(*keys, "last_date", "last_sma", "trend", step)
            .select(*keys, F.col("step").cast("int").alias("step"),
                    F.date_add(F.col("last_date"), F.col("step")).alias("date"),
                    (F.col("last_sma") + F.col("step") * F.col("trend")).alias("forecast")))


def category_series(daily_by_category: DataFrame,
                    measures: tuple[str, ...] = ("itemsoldcntshow", "price")) -> DataFrame:
    """Daily category totals as (category, measure, date, value), one series per measure.

    All measures come out of one pass (an explode), not a union of several
    reads of the same totals; asking for one measure lets the other be
    pruned all the way down to the scan.
    """
    measures = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
    return (daily_by_category.select("category", "date", measures.alias("_m"))
            .select("category", F.col("_m.measure").alias("measure"), "date",
                    F.col("_m.value").alias("value")))


def item_sma_history(daily_by_item: DataFrame, window: int = 5) -> DataFrame:
    """Per item and date: the summed counter (``value``) and its moving average.

    Also keeps ``_wsum``, the integer sum over the window, null until full:
    the average is ``_wsum / window`` and equal averages are equal sums.  A
    ``category`` column of the input is carried along.
    """
    w = Window.partitionBy("itemid").orderBy("date").rowsBetween(-(window - 1), 0)
    full = F.count(F.lit(1)).over(w) == F.lit(window)
    extra = [c for c in daily_by_item.columns if c not in ("itemid", "date", "itemsoldcntshow")
             and not c.startswith("_price")]
    return (daily_by_item.select("itemid", *extra, "date", F.col("itemsoldcntshow").alias("value"))
            .withColumn("_wsum", F.when(full, F.sum("value").over(w)))
            .withColumn("sma", (F.col("_wsum") / F.lit(window)).cast("double")))


def item_distinct_trend(history: DataFrame, window: int = 5, keep: int = 5,
                        extra_keys: list[str] | None = None) -> DataFrame:
    """Per item: the last ``keep`` distinct averages in first-seen order and their trend.

    Distinct averages are found on the integer window sums (exact), each at
    the first date it appears.  ``_last_sum`` and ``_prev_sum`` hold the last
    two sums (equal when only one exists, 0 when none).  One chain of
    aggregations: the group of rows without a full window stays as a marker,
    so items without any average still get a row.
    """
    keys = ["itemid", *(["category"] if "category" in history.columns else []), *(extra_keys or [])]
    firsts = history.groupBy(*keys, "_wsum").agg(F.min("date").alias("_seen"))
    recent = top_k_per_group(firsts, ["itemid"],
                             [F.col("_wsum").isNull().asc(), F.col("_seen").desc()], keep, "_r")
    arrays = recent.groupBy(*keys).agg(F.sort_array(F.collect_list(
        F.when(F.col("_wsum").isNotNull(), F.struct("_seen", "_wsum")))).alias("_arr"))
    n = F.size("_arr")
    last = F.when(n >= 1, F.element_at("_arr", -1)["_wsum"]).otherwise(F.lit(0).cast("bigint"))
    prev = F.when(n >= 2, F.element_at("_arr", -2)["_wsum"]).otherwise(last)
    return arrays.select(*keys,
                         F.transform("_arr", lambda x: (x["_wsum"] / F.lit(window)).cast("double")).alias("smas"),
                         last.alias("_last_sum"), prev.alias("_prev_sum"))


def forecast_total_units(last_sum: Column, prev_sum: Column, horizon: int) -> Column:
    """window x (sum of the next ``horizon`` forecasts), an exact integer.

    sum_{i=1..h} (last + i * trend) = h * last + h(h+1)/2 * trend, with
    last = last_sum / window and trend = (last_sum - prev_sum) / window.
    """
    return (F.lit(horizon) * last_sum
            + F.lit(horizon * (horizon + 1) // 2) * (last_sum - prev_sum))


def item_forecast(distinct: DataFrame, item_categories: DataFrame | None = None, window: int = 5,
                  horizon: int = 5) -> DataFrame:
    """Per item: total of the next ``horizon`` projected counter values.

    The category comes from ``distinct`` when it carries one, else from
    ``item_categories`` (itemid, category).
    """
    units = forecast_total_units(F.col("_last_sum"), F.col("_prev_sum"), horizon)
    if "category" not in distinct.columns:
        distinct = distinct.join(item_categories, "itemid", "left")
    return distinct.select("itemid", "category", units.alias("_total_units"),
                           (units / F.lit(window)).cast("double").alias("forecast_total"))


def item_outlook(daily: DataFrame, window: int = 5, horizon: int = 5) -> DataFrame:
    """Per categorised item: panel totals and the forecast total, in one per-item chain.

    ``daily`` is the per-item daily series (itemid, category, date,
    itemsoldcntshow, _price_sum, _price_n).  The totals are window sums over
    the item's whole series, computed in the same per-item partitioning as
    the moving average, so no second pass and no join are needed.
    """
    whole = Window.partitionBy("itemid")
    history = (item_sma_history(daily.filter(F.col("category").isNotNull())
                                .withColumn("_ps", F.col("_price_sum")).withColumn("_pn", F.col("_price_n")),
                                window)
               .withColumn("total_sold", F.sum("value").over(whole))
               .withColumn("_total_price", F.coalesce(F.sum("_ps").over(whole), F.lit(0)))
               .withColumn("_price_count", F.sum("_pn").over(whole)))
    distinct = item_distinct_trend(history, window, extra_keys=["total_sold", "_total_price", "_price_count"])
    units = forecast_total_units(F.col("_last_sum"), F.col("_prev_sum"), horizon)
    return distinct.select(
        "itemid", "category", "total_sold",
        F.col("_total_price").cast("double").alias("total_price"), "_total_price",
        F.try_divide(F.col("_total_price").cast("double"), F.col("_price_count")).alias("mean_price"),
        units.alias("_total_units"), (units / F.lit(window)).cast("double").alias("forecast_total"))


def forecast_backtest(daily: DataFrame, window: int = 5, horizon: int = 5) -> DataFrame:
    """Per category, how far item forecasts made on every past day would have been off.

    ``daily`` is the per-item daily series (itemid, category, date, itemsoldcntshow).  As of a
    day, the last two distinct averages in first-seen order are known from the days up to it,
    so one ordered pass per item makes all of its forecasts.  A day counts if its average is
    full and ``horizon`` days follow.  Errors are compared with repeating the day's value.
    All sums are over integers, ``window`` times the values, and divided last.
    """
    history = item_sma_history(daily.filter("category is not null").select("itemid", "category", "date", "itemsoldcntshow"), window)
    first = F.row_number().over(Window.partitionBy("itemid", "_wsum").orderBy("date")) == 1
    by_date = Window.partitionBy("itemid").orderBy("date")
    earlier = by_date.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_date.rowsBetween(Window.unboundedPreceding, 0)
    ahead = by_date.rowsBetween(1, horizon)
    kept = history.withColumn("_kept", F.when(F.col("_wsum").isNotNull() & first, F.col("_wsum")))
    pair = F.struct(F.col("_kept").alias("last"), F.coalesce(F.last("_kept", ignorenulls=True).over(earlier), "_kept").alias("prev"))
    known = (kept.withColumn("_pair", F.when(F.col("_kept").isNotNull(), pair))
             .withColumn("_pair", F.last("_pair", ignorenulls=True).over(upto))
             .withColumn("_ahead", F.when(F.count("value").over(ahead) == horizon, F.sum("value").over(ahead)))
             .filter("_wsum is not null and _ahead is not null"))
    forecast = forecast_total_units(F.col("_pair.last"), F.col("_pair.prev"), horizon)
    error = forecast - window * F.col("_ahead")
    per_item = known.groupBy("category", "itemid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_ahead").alias("actual"), F.sum(error).alias("error"),
        F.sum(F.abs(error)).alias("abs_error"), F.sum(F.abs(horizon * F.col("value") - F.col("_ahead"))).alias("naive"))

    def mean(total: str, scale: int = 1) -> Column:
        return F.sum(total).cast("double") / (F.sum("n") * scale)

    return per_item.groupBy("category").agg(
        F.count(F.lit(1)).alias("items"), F.sum("n").alias("forecasts"), mean("actual").alias("mean_actual"),
        mean("error", window).alias("mean_error"), mean("abs_error", window).alias("mean_abs_error"),
        mean("naive").alias("naive_abs_error"))


def top_forecast_items(totals: DataFrame, forecasts: DataFrame | None, rank_by: str,
                       k: int = 5) -> DataFrame:
    """Per category, the first ``k`` items by ``rank_by`` whose forecast total is not 0.

    ``totals`` holds total_sold/_total_price/mean_price per item; with
    ``forecasts`` None it also holds the forecast (see :func:`item_outlook`).
    """
    joined = totals if forecasts is None else totals.join(
        forecasts.select("itemid", "_total_units", "forecast_total"), "itemid")
    return top_forecast_rankings(joined, [rank_by], k).drop("rank_by")


def top_forecast_rankings(outlook: DataFrame, measures: list[str], k: int = 5) -> DataFrame:
    """:func:`top_forecast_items` for each of ``measures`` (column ``rank_by``), in one pass over the items."""
    orders = F.explode(F.array(*[
        F.struct(F.lit(m).alias("rank_by"), money("_total_price" if m == "total_price" else m).alias("value"))
        for m in measures])).alias("_order")
    items = (outlook.filter(F.col("_total_units") != 0)
             .select("category", "itemid", "forecast_total", "mean_price", orders)
             .select("*", "_order.rank_by", "_order.value"))
    ranked = top_k_per_group(items, ["rank_by", "category"],
                             [F.col("value").desc_nulls_last(), F.col("itemid").asc()], k)
    return ranked.select("rank_by", "category", F.col("rank").cast("int").alias("rank"), "itemid",
                         F.col("forecast_total").alias("forecasted_value"),
                         F.col("mean_price").alias("price"))
