"""Category forecasts issued anew after every day of changes, from stored state.

A forecast needs the panel's last days only.  So the state carried from batch to batch is the
change log cut short: the rows of those days, and for each item one row with the last values
known before them.  A batch joins the state, the forecasts as of each of its dates come out of
one plan, and the log is cut short again.  A batch may hold several dates; the result is that
of running them one by one, and replaying a batch replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import panel as pn
from shelfwatch.session import StoredCopy, work_dir
from shelfwatch.sources import tables
from shelfwatch.sources.store import TableStore
from shelfwatch.streaming.changes import batch_key
from shelfwatch.streaming.control import run_to_end

STATE = "log_state"
FORECASTS = "forecasts"
LOG = ["itemid", "date", "itemsoldcntshow", "price", "seq"]
FORECAST_COLUMNS = ["issued_on", "category", "measure", "step", "date", "forecast"]
FORECAST_SCHEMA = "issued_on date, category string, measure string, step int, date date, forecast double"


def forecasts_as_of(log: DataFrame, catalog: DataFrame, dates: DataFrame, window: int = 5, horizon: int = 5) -> DataFrame:
    """Category forecasts of both measures as if ``log`` ended on each of ``dates`` (column ``issued_on``).

    A value filled back from a later observation counts only from that observation on.  So each
    day's totals are kept apart by the date they became known, and every issuing date adds up
    what was known of its last ``window`` days and of those one day earlier.
    """
    lo, hi, tasks = pn.panel_size(log)
    observed = pn.observed_item_days(log, catalog, tasks=tasks).filter("category is not null")
    priced = F.when(F.col("price").isNotNull(), F.col("date"))
    known = log.groupBy("itemid").agg(F.min("date").alias("_seen"), F.min(priced).alias("_priced"))
    daily = pn.fill_item_days(observed, lo, hi, tasks).join(known, "itemid")
    per_day = daily.groupBy("category", "date", F.greatest("date", "_seen").alias("_from"),
                            F.greatest("date", F.coalesce("_priced", "date")).alias("_price_from")).agg(
        F.sum("itemsoldcntshow").cast("decimal(38,6)").alias("sold"), F.coalesce(F.sum("_price_sum"), F.lit(0)).alias("price"))
    reach = F.date_add("date", window)
    counted = (per_day.filter(F.col("_from") <= reach)
               .withColumn("issued_on", F.explode(F.sequence("_from", reach)))
               .join(F.broadcast(dates), "issued_on"))  # the dates of a batch
    back = F.date_diff("issued_on", "date")
    price = F.when(F.col("issued_on") >= F.col("_price_from"), F.col("price"))
    sums = counted.groupBy("issued_on", "category").agg(*[
        F.coalesce(F.sum(F.when(days, value)), F.lit(0)).alias(f"{name}_{when}")
        for name, value in (("sold", F.col("sold")), ("price", price))
        for when, days in (("last", back < window), ("before", back > 0))])
    measures = F.explode(F.array(*[
        F.struct(F.lit(measure).alias("measure"), (F.col(f"{name}_last") / window).cast("double").alias("sma"),
                 (F.col(f"{name}_before") / window).cast("double").alias("before"))
        for measure, name in (("itemsoldcntshow", "sold"), ("price", "price"))])).alias("_m")
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    full = F.date_diff("issued_on", F.lit(lo).cast("date")) >= window
    return sums.select("issued_on", "category", measures).select("issued_on", "category", "_m.*", steps).select(
        "issued_on", "category", "measure", F.col("step").cast("int").alias("step"), F.date_add("issued_on", F.col("step")).alias("date"),
        F.when(full, F.col("sma") + F.col("step") * (F.col("sma") - F.col("before"))).alias("forecast"))


def cut_short(log: DataFrame, last_date, window: int = 5) -> DataFrame:
    """What later forecasts need of a log up to ``last_date``: its last days, and one row per item for all before."""
    first = F.date_sub(F.lit(last_date).cast("date"), window - 1)
    order = F.struct("date", "seq")
    old = log.filter(F.col("date") < first).groupBy("itemid").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in ("itemsoldcntshow", "price")], F.max("seq").alias("seq"))
    return log.filter(F.col("date") >= first).select(*LOG).unionByName(old.withColumn("date", F.date_sub(first, 1)).select(*LOG))


def forecast_batch(store: TableStore, catalog: DataFrame, window: int = 5, horizon: int = 5):
    """foreachBatch function: issue the forecasts of a batch's dates and carry the log's state forward."""
    def run(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(batch_id)
        prior = store.latest_version(STATE, before=key)
        rows = batch.select(*LOG)
        copy = StoredCopy(rows if prior is None else rows.unionByName(store.read_version(STATE, prior)), "log")
        dates = batch.select(F.col("date").alias("issued_on")).distinct()
        last = pn.date_bounds(copy.df)[1]
        if last is not None:
            store.write_partitions(forecasts_as_of(copy.df, catalog, dates, window, horizon), FORECASTS, ["issued_on"], dates)
            store.write_version(cut_short(copy.df, last, window), STATE, key)
        copy.drop()
    return run


def start(changes_stream: DataFrame, catalog: DataFrame, store: TableStore, checkpoint: str):
    """Issue forecasts for all changes that have landed; returns the StreamingQuery.

    Changes are to land in date order.  Started again with the same store and checkpoint, it
    goes on with those that landed since.
    """
    return (changes_stream.writeStream.foreachBatch(forecast_batch(store, catalog))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def forecast_upkeep(spark: SparkSession, base: str) -> DataFrame:
    """Run the change log through the stream until caught up; the forecasts of all its dates."""
    root = work_dir(spark, "forecast-stream")
    store = TableStore(spark, f"{root}/store")
    run_to_end(start(tables.stream_table(spark, base, "product_changes"), tables.product_catalog(spark, base), store, f"{root}/checkpoint"))
    if not store.has(FORECASTS):
        return spark.createDataFrame([], FORECAST_SCHEMA)
    return store.read(FORECASTS).select(*FORECAST_COLUMNS)
