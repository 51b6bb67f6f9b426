"""The dense daily panel behind forecasts.

Every item in the change log gets a row on every day of the log's date range.
Days without a log row are filled from the item's neighbouring observations:
the last known value before, else the first known value after.  Log rows are
all kept (no deduplication), and nulls inside them are filled the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.cleaning import money, money_mean, money_sum
from shelfwatch.operators.facts import first_catalog_row
from shelfwatch.operators.sequence import (DEFAULT_BUCKET_WIDTH, carry_across_groups,
                                           fill_within_groups, group_fill_summary, seq_bucket)

PANEL_VALUES = ["itemsoldcntshow", "price", "previous_price", "previous_sold"]
#: Log rows or generated item-days that one task sorts, about: it bounds the memory of a task.
TASK_ROWS = 1 << 20
PANEL_COLUMNS = ["itemid", "date", "category", *PANEL_VALUES, "seq"]


def date_bounds(changes: DataFrame):
    """Smallest and largest change date: one aggregate row, two scalars to the driver."""
    row = changes.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    return row["lo"], row["hi"]


def panel_size(changes: DataFrame):
    """:func:`date_bounds`, and the number of tasks among which to deal the log and every item's days."""
    row = changes.agg(F.min("date").alias("lo"), F.max("date").alias("hi"), F.count(F.lit(1)).alias("rows"),
                      F.approx_count_distinct("itemid").alias("items")).first()
    days = (row["hi"] - row["lo"]).days + 1 if row["lo"] else 0
    tasks = -(-max(row["rows"], row["items"] * days) // TASK_ROWS)
    return row["lo"], row["hi"], max(changes.sparkSession.sparkContext.defaultParallelism, tasks)


_GROUP_ORDER = ["date", "_b"]


def _filled_log(changes: DataFrame, catalog: DataFrame, values: list[str],
                bucket_width: int, tasks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Log rows with category and filled ``values``, and the per-group summary they were filled from."""
    log = changes.select("itemid", "date", *values, "seq").withColumn("_b", seq_bucket("seq", bucket_width))
    if tasks:
        log = log.repartition(tasks, "itemid", *_GROUP_ORDER)
    summary = (group_fill_summary(log, "itemid", _GROUP_ORDER, ["seq"], values)
               .join(first_catalog_row(catalog, ["category"]), "itemid", "left"))
    carried = carry_across_groups(summary, "itemid", _GROUP_ORDER, values)
    real = fill_within_groups(log, carried, "itemid", _GROUP_ORDER, ["seq"], values, extra=["category"])
    return real.select("itemid", "date", "category", *values, "seq"), carried


def panel_parts(changes: DataFrame, catalog: DataFrame,
                bucket_width: int = DEFAULT_BUCKET_WIDTH) -> tuple[DataFrame, DataFrame]:
    """The panel as (log rows filled, filler rows for days without a log row).

    Plan: a per-(item, day, seq range) summary of last/first known values
    (aggregated map-side) gets the item's category and, in one per-item
    window over the summary (one row per observed group, so bounded per
    item however hot the item is), the values carried from earlier groups,
    the item's first known values, and the neighbouring observed dates.
    Log rows are filled inside their groups (the log is shuffled once).
    Filler rows are generated last, in a narrow step: each group that ends
    its day emits the days up to the next observed day (and the item's
    first group the days before it), so the item-by-day table is never
    shuffled, sorted or joined.
    """
    lo, hi, tasks = panel_size(changes)
    real, carried = _filled_log(changes, catalog, PANEL_VALUES, bucket_width, tasks)
    ordered = Window.partitionBy("itemid").orderBy(*_GROUP_ORDER)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in PANEL_VALUES:
        carried = carried.withColumn(f"_upto_{c}", F.last(f"_last_{c}", ignorenulls=True).over(upto))
    carried = (carried.withColumn("_next", F.lead("date").over(ordered))
               .withColumn("_prev", F.lag("date").over(ordered)))

    first_day = F.lit(lo).cast("date")
    end_day = F.coalesce(F.date_sub(F.col("_next"), 1), F.lit(hi).cast("date"))
    no_days = F.array().cast("array<date>")
    leading = F.when(F.col("_prev").isNull() & (F.col("date") > first_day),
                     F.sequence(first_day, F.date_sub("date", 1))).otherwise(no_days)
    ends_day = F.col("_next").isNull() | (F.col("_next") > F.col("date"))
    trailing = F.when(ends_day & (F.date_add("date", 1) <= end_day),
                      F.sequence(F.date_add("date", 1), end_day)).otherwise(no_days)
    # days before the item's first observation take its first known values;
    # days after a group take the last known value up to that group
    before_first = F.col("_day") < F.col("date")
    filler = (carried.select("itemid", "category", "date",
                             *[F.col(f"_head_{c}") for c in PANEL_VALUES],
                             *[F.col(f"_upto_{c}") for c in PANEL_VALUES],
                             F.explode(F.concat(leading, trailing)).alias("_day"))
              .select("itemid", F.col("_day").alias("date"), "category",
                      *[F.when(before_first, F.col(f"_head_{c}"))
                        .otherwise(F.coalesce(F.col(f"_upto_{c}"), F.col(f"_head_{c}"))).alias(c)
                        for c in PANEL_VALUES],
                      F.lit(None).cast("bigint").alias("seq")))
    return real, filler


def build_panel(changes: DataFrame, catalog: DataFrame,
                bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Log rows plus one filled row (null seq) per missing (item, day); see :func:`panel_parts`."""
    real, filler = panel_parts(changes, catalog, bucket_width)
    return real.unionByName(filler)


def daily_totals(panel: DataFrame, key: str) -> DataFrame:
    """Per key (category or itemid) and date: summed counter and summed non-null prices (0 if none)."""
    rows = panel.filter(F.col(key).isNotNull()) if key == "category" else panel
    return rows.groupBy(key, "date").agg(
        F.sum("itemsoldcntshow").alias("itemsoldcntshow"),
        F.coalesce(money_sum("price"), F.lit(0.0)).alias("price"))


def daily_mean_price(panel: DataFrame) -> DataFrame:
    """Per category and date: mean of non-null panel prices; dates with none left out."""
    return (panel.filter(F.col("category").isNotNull() & F.col("price").isNotNull())
            .groupBy("category", "date").agg(money_mean("price").alias("value")))


def daily_item_series(panel: DataFrame) -> DataFrame:
    """Per item and date: summed counter, exact price sum and count of known prices.

    One table from which both the item forecasts (the counter series) and
    the item totals (sums over all dates) are derived.
    """
    return panel.groupBy("itemid", "category", "date").agg(
        F.sum("itemsoldcntshow").alias("itemsoldcntshow"),
        F.sum(money("price")).alias("_price_sum"),
        F.count("price").alias("_price_n"))


def observed_item_days(changes: DataFrame, catalog: DataFrame,
                       bucket_width: int = DEFAULT_BUCKET_WIDTH, tasks: int | None = None) -> DataFrame:
    """:func:`daily_item_series` of the days with log rows, plus the day's first and last filled values."""
    real, _ = _filled_log(changes, catalog, ["itemsoldcntshow", "price"], bucket_width, tasks)
    return real.groupBy("itemid", "category", "date").agg(
        F.sum("itemsoldcntshow").alias("itemsoldcntshow"),
        F.sum(money("price")).alias("_price_sum"),
        F.count("price").alias("_price_n"),
        *[pick(c, "seq").alias(f"_{name}_{c}") for name, pick in (("first", F.min_by), ("last", F.max_by))
          for c in ("itemsoldcntshow", "price")])


def fill_item_days(observed: DataFrame, lo, hi, tasks: int | None = None) -> DataFrame:
    """:func:`daily_item_series` on every day from ``lo`` to ``hi``, from :func:`observed_item_days`.

    With ``lo`` None each item's days begin with its first observed one.

    Observed days are distributed by item; each then emits itself and the
    days up to the next one (an item's first day also those before it).  The
    result is still distributed by item, so per-item windows and aggregates
    on it need no shuffle of the much larger item-by-day table.  Its size does not show in
    the observed days, so these are dealt to ``tasks`` (see :func:`panel_size`) if given.
    """
    if tasks:
        observed = observed.repartition(tasks, "itemid")
    ordered = Window.partitionBy("itemid").orderBy("date")
    start = F.when(F.lag("date").over(ordered).isNull(), F.coalesce(F.lit(lo).cast("date"), "date")).otherwise(F.col("date"))
    end = F.coalesce(F.date_sub(F.lead("date").over(ordered), 1), F.lit(hi).cast("date"))
    days = (observed.withColumn("_start", start).withColumn("_end", end)
            .withColumn("_day", F.explode(F.sequence("_start", "_end"))))
    seen = F.col("_day") == F.col("date")

    def filler(c: str) -> Column:
        return F.when(F.col("_day") < F.col("date"), F.col(f"_first_{c}")).otherwise(F.col(f"_last_{c}"))

    return days.select(
        "itemid", "category", F.col("_day").alias("date"),
        F.when(seen, F.col("itemsoldcntshow")).otherwise(filler("itemsoldcntshow")).alias("itemsoldcntshow"),
        F.when(seen, F.col("_price_sum")).otherwise(money(filler("price"))).alias("_price_sum"),
        F.when(seen, F.col("_price_n")).otherwise(filler("price").isNotNull().cast("bigint")).alias("_price_n"))


def category_daily_from_items(daily: DataFrame) -> DataFrame:
    """Per category and date from the per-item daily series: summed counter, summed
    price (0 if none) and mean of known prices (null if none)."""
    return (daily.filter(F.col("category").isNotNull())
            .groupBy("category", "date")
            .agg(F.sum("itemsoldcntshow").alias("itemsoldcntshow"),
                 F.coalesce(F.sum("_price_sum").cast("double"), F.lit(0.0)).alias("price"),
                 F.try_divide(F.sum("_price_sum").cast("double"), F.sum("_price_n")).alias("mean_price")))


def item_totals(panel_or_daily: DataFrame) -> DataFrame:
    """Per category and item over the whole panel: summed counter, summed and mean price.

    Accepts the panel itself or its :func:`daily_item_series`.
    """
    daily = (panel_or_daily if "_price_sum" in panel_or_daily.columns
             else daily_item_series(panel_or_daily))
    return (daily.filter(F.col("category").isNotNull())
            .groupBy("category", "itemid")
            .agg(F.sum("itemsoldcntshow").alias("total_sold"),
                 F.coalesce(F.sum("_price_sum"), F.lit(0)).alias("_total_price"),
                 F.try_divide(F.sum("_price_sum").cast("double"), F.sum("_price_n")).alias("mean_price"))
            .withColumn("total_price", F.col("_total_price").cast("double")))
