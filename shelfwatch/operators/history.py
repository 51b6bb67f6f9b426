"""Histories read off the change log: price periods, broken chains, and sales across counter resets.

Rows of one item are worked on in groups (item, date and a range of ``seq``), so that an item
with a large share of the log stays spread over many tasks; see
:mod:`shelfwatch.operators.sequence`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.facts import first_catalog_row
from shelfwatch.operators.sequence import DEFAULT_BUCKET_WIDTH, chain_previous, seq_bucket


def number_price_runs(changes: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Change rows with the ``period`` of equal price they fall into, numbered 1, 2, ... per item.

    A row without a price belongs to the period before it, or to the first one.  Copies of a
    row (equal ``seq``) are dropped.  ``units`` holds what the row sold if it is its item's
    first of the day and its counter did not fall, else 0.

    Turns of the price are counted inside each group; the groups' own counts and border
    prices, one row per group, are what is added up per item.
    """
    group = ["itemid", "date", "_b"]
    rows = changes.select("itemid", "date", "seq", "price", (F.col("itemsoldcntshow") - F.col("previous_sold")).alias("sold"),
                          seq_bucket("seq", bucket_width).alias("_b"))
    ordered = Window.partitionBy(*group).orderBy("seq")
    rows = rows.withColumn("_copy", F.lag("seq").over(ordered).eqNullSafe(F.col("seq"))).filter("not _copy").drop("_copy")
    before = F.last("price", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    rows = (rows.withColumn("_before", before)
            .withColumn("_turns", F.count_if(F.col("price") != F.col("_before"))
                        .over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_priced", F.coalesce("price", "_before").isNotNull())
            .withColumn("_leads", F.row_number().over(ordered) == 1))

    priced = F.when(F.col("price").isNotNull(), F.col("seq"))
    groups = rows.groupBy(*group).agg(F.min_by("price", priced).alias("_first"), F.max_by("price", priced).alias("_last"),
                                      F.max("_turns").alias("_n"))
    by_item = Window.partitionBy("itemid").orderBy("date", "_b")
    earlier = by_item.rowsBetween(Window.unboundedPreceding, -1)
    groups = (groups.withColumn("_border", F.coalesce(
                  (F.col("_first") != F.last("_last", ignorenulls=True).over(earlier)).cast("int"), F.lit(0)))
              .withColumn("_opens_day", ~F.lag("date").over(by_item).eqNullSafe(F.col("date")))
              .withColumn("_start", F.coalesce(F.sum(F.col("_n") + F.col("_border")).over(earlier), F.lit(0))))

    period = 1 + F.col("_start") + F.col("_turns") + F.when(F.col("_priced"), F.col("_border")).otherwise(0)
    fact = F.col("_leads") & F.col("_opens_day") & (F.col("sold") >= 0)
    return rows.join(groups.select(*group, "_start", "_border", "_opens_day"), group).select(
        "itemid", period.cast("int").alias("period"), "date", "seq", "price",
        F.when(fact, F.col("sold")).otherwise(0).alias("units"))


def with_next_period(periods: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``next``: these columns of the item's next period, null for the last.

    Each period hands its values to the one before it, keyed by item and number, so no item's
    periods have to meet in one task.
    """
    row = F.struct(*[c for c in periods.columns if c not in ("itemid", "period")])
    kept, handed = F.struct(*columns), F.lit(None)
    both = F.explode(F.array(
        F.struct(F.col("period"), row.alias("row"), F.when(F.lit(False), kept).alias("next")),
        F.struct((F.col("period") - 1).alias("period"), F.when(F.lit(False), row).otherwise(handed).alias("row"),
                 kept.alias("next")))).alias("_p")
    met = (periods.select("itemid", both).groupBy("itemid", F.col("_p.period").alias("period"))
           .agg(F.first("_p.row", ignorenulls=True).alias("row"), F.first("_p.next", ignorenulls=True).alias("next")))
    return met.filter("row is not null").select("itemid", "period", "row.*", "next")


def price_periods(changes: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Each stretch in which an item kept one price, with its first day and the units sold in it."""
    periods = number_price_runs(changes, bucket_width).groupBy("itemid", "period").agg(
        F.max("price").alias("price"), F.min("date").alias("start_date"),
        F.count(F.lit(1)).alias("changes"), F.sum("units").alias("units"))
    return with_next_period(periods, ["start_date"]).select(
        "itemid", "period", "price", "start_date", F.col("next.start_date").alias("next_start_date"), "changes", "units")


def price_change_effect(periods: DataFrame, last_date, catalog: DataFrame) -> DataFrame:
    """Units sold a day before and after price cuts and rises, per category.

    ``periods`` comes from :func:`price_periods`; an item's last one runs up to and including
    ``last_date``.  A pair of successive periods counts if both last a day or more.
    """
    end = F.coalesce(F.col("next_start_date"), F.date_add(F.lit(last_date).cast("date"), 1))
    lasting = periods.select("itemid", "period", "price", "units", F.date_diff(end, F.col("start_date")).alias("days"))
    pairs = (with_next_period(lasting, ["price", "units", "days"]).filter("days > 0 and next.days > 0")
             .withColumn("direction", F.when(F.col("next.price") < F.col("price"), "cut").otherwise("rise")))
    named = pairs.join(first_catalog_row(catalog, ["category"]).filter("category is not null"), "itemid")
    per_item = named.groupBy("category", "direction", "itemid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("units").alias("u0"), F.sum("days").alias("d0"),
        F.sum("next.units").alias("u1"), F.sum("next.days").alias("d1"))
    before, after = F.col("units_per_day_before"), F.col("units_per_day_after")
    return per_item.groupBy("category", "direction").agg(
        F.sum("n").alias("price_changes"), F.count(F.lit(1)).alias("items"),
        (F.sum("u0") / F.sum("d0")).alias("units_per_day_before"),
        (F.sum("u1") / F.sum("d1")).alias("units_per_day_after")).withColumn(
        "effect_pct", F.try_divide(after - before, before) * 100)


def change_log_breaks(changes: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Change rows that do not continue the state their item's row before them left, in append order.

    ``unlogged_units`` is positive if changes are missing from the log and negative if units
    were logged twice.  An item's first row has nothing to continue.
    """
    rows = changes.withColumn("_b", seq_bucket("seq", bucket_width))
    chained = chain_previous(rows, "itemid", ["_b"], ["seq"], ["price", "itemsoldcntshow", "seq"])
    continues = (F.col("previous_price").eqNullSafe(F.col("_prev.price"))
                 & F.col("previous_sold").eqNullSafe(F.col("_prev.itemsoldcntshow")))
    return chained.filter((F.col("_prev.seq") < F.col("seq")) & ~continues).select(
        "seq", "itemid", "date", "previous_price", "previous_sold", F.col("_prev.seq").alias("expected_seq"),
        F.col("_prev.price").alias("expected_price"), F.col("_prev.itemsoldcntshow").alias("expected_sold"),
        (F.col("previous_sold") - F.col("_prev.itemsoldcntshow")).alias("unlogged_units"))


def reset_safe_sales(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units sold per item and logged day, right across counters that drop.

    A day's reading is its highest counter; before the first one stands what was stored then.
    A reading of 0 after a positive one shows no counter and is passed over.  A reading above
    all later ones ends a run: the next one is a reset, from which counting starts anew.
    Within a run only what exceeds the highest reading so far was sold, so a misread counter
    adds nothing.  An item has one reading a day, which bounds the windows per item.
    """
    days = changes.groupBy("itemid", "date").agg(
        F.max("itemsoldcntshow").alias("reading"), F.min_by("previous_sold", "seq").alias("start"))
    by_date = Window.partitionBy("itemid").orderBy("date")
    own = F.struct(F.col("date").alias("day"), F.col("reading"))
    start = F.struct(F.lit(None).cast("date").alias("day"), F.col("start").alias("reading"))
    readings = (days.withColumn("_n", F.row_number().over(by_date))
                .select("itemid", F.inline(F.when(F.col("_n") == 1, F.array(start, own)).otherwise(F.array(own)))))
    forward, backward = Window.partitionBy("itemid").orderBy("day"), Window.partitionBy("itemid").orderBy(F.desc("day"))
    earlier = forward.rowsBetween(Window.unboundedPreceding, -1)
    seen = readings.withColumn("_blank", (F.col("reading") == 0) & F.coalesce(F.max("reading").over(earlier) > 0, F.lit(False)))
    shown = seen.withColumn("_shown", F.when(~F.col("_blank"), F.col("reading")))
    shown = (shown.withColumn("_last", F.last("_shown", ignorenulls=True).over(earlier))
             .withColumn("_rest", F.max("_shown").over(backward.rowsBetween(Window.unboundedPreceding, 0))))
    reset = F.coalesce(F.col("_shown").isNotNull() & (F.col("_last") > F.col("_rest")), F.lit(False))
    runs = shown.withColumn("is_reset", reset).withColumn(
        "_run", F.count_if("is_reset").over(forward.rowsBetween(Window.unboundedPreceding, 0)))
    in_run = Window.partitionBy("itemid", "_run").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sold = F.greatest(F.col("_shown") - F.max("_shown").over(in_run), F.lit(0))
    counted = runs.withColumn("units", F.coalesce(sold, F.lit(0)).cast("bigint")).filter("day is not null")
    return counted.join(first_catalog_row(catalog, ["category"]), "itemid", "left").select(
        "itemid", F.col("day").alias("date"), "category", "units", "is_reset")


def listing_turnover(snapshot: DataFrame) -> DataFrame:
    """Per crawl day and keyword: items listed, new, back again, and gone since the keyword's last crawl."""
    listed = snapshot.select("category", "itemid", "date").distinct()
    last_seen = F.lag("date").over(Window.partitionBy("category", "itemid").orderBy("date"))
    counts = (listed.withColumn("last_seen", last_seen).groupBy("category", "date", "last_seen")
              .agg(F.count(F.lit(1)).alias("n")))
    by_date = Window.partitionBy("category").orderBy("date")
    days = counts.groupBy("category", "date").agg(F.sum("n").alias("listed"))
    days = (days.withColumn("previous_date", F.lag("date").over(by_date))
            .withColumn("_before", F.coalesce(F.lag("listed").over(by_date), F.lit(0))))
    new, stayed = F.col("last_seen").isNull(), F.col("last_seen") == F.col("previous_date")

    def total(which):
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))

    return days.join(counts, ["category", "date"]).groupBy("date", "category", "previous_date", "listed", "_before").agg(
        total(new).alias("new_items"), total(~new & ~stayed).alias("returned_items"), total(stayed).alias("_stayed")).select(
        "date", "category", "previous_date", "listed", "new_items", "returned_items",
        (F.col("_before") - F.col("_stayed")).alias("gone_items"))
