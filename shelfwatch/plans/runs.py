"""Jobs that write: ingest to the snapshot, change capture to the log and catalog.

Each job takes its inputs as DataFrames and a :class:`TableStore`.  Every
write either replaces whole partitions (by date or batch) or adds a new
catalog version, so re-running the same days gives the same store.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import audits as au
from shelfwatch.operators import changes as ch
from shelfwatch.operators import facts as fx
from shelfwatch.operators import listings as ls
from shelfwatch.operators import reports as rp
from shelfwatch.operators import watchlist as wl
from shelfwatch.plans.tracking import DAILY_CHANGE_COLUMNS, DAILY_RUN_GROUP, DAILY_RUN_WITHIN, daily_changes
from shelfwatch.schemas import CATALOG_COLUMNS, CHANGE_COLUMNS, PRODUCT_CATALOG, PRODUCT_CHANGES
from shelfwatch.session import StoredCopy, work_dir
from shelfwatch.sources import responses as rs
from shelfwatch.sources import tables
from shelfwatch.sources.store import TableStore

CATALOG = "catalog"
CHANGES = "changes"
SNAPSHOT = "snapshot"
REJECTS = "rejects"
TRIAGE = "triage"
WATCHLIST = "watchlist"
CHANGE_LOG = "change_log"
CORRECTIONS = "corrections"
DAILY_REPORT = "daily_report"

DAILY_CHANGES = ("itemid bigint, date date, itemsoldcntshow bigint, price double, previous_price double, "
                 "previous_sold bigint, response_id bigint, slot int, position int, page int, fetched_at timestamp")


def _date_range(df: DataFrame, col: str = "date"):
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return row["lo"], row["hi"]


def catalog_before(store: TableStore, base_catalog: DataFrame, day: dt.date, order: Sequence[str]) -> DataFrame:
    """The catalog as it stood before ``day``, whatever days were run since.

    The newest version from before ``day`` (else the base catalog) takes the changes logged
    between the two.  Items that a later version added before ``day`` come from there, with
    what was logged for them from ``day`` on undone.
    """
    key = store.latest_version(CATALOG, before=day.isoformat())
    catalog = base_catalog if key is None else store.read_version(CATALOG, key)
    catalog = catalog.select(*CATALOG_COLUMNS)
    if not store.has(CHANGES):
        return catalog
    log = store.read(CHANGES)
    between = log.filter((F.col("date") < day) & (F.col("date") > key if key else F.lit(True)))
    newest = store.latest_version(CATALOG)
    if newest is None or newest == key:
        return ch.refresh_catalog(catalog, between, order)
    added = (store.read_version(CATALOG, newest).select(*CATALOG_COLUMNS).filter(F.col("date") < day)
             .join(catalog.select("itemid").distinct(), "itemid", "left_anti"))
    state = F.struct(F.col("previous_price").alias("price"), F.col("previous_sold").alias("itemsoldcntshow"))
    undone = log.filter(F.col("date") >= day).groupBy("itemid").agg(F.min_by(state, F.struct(*order)).alias("_new"))
    return ch.refresh_catalog(catalog, between, order).unionByName(ch.apply_to_catalog(added, undone))


def _record(changes: DataFrame, catalog: DataFrame, days: DataFrame, store: TableStore, order: Sequence[str]) -> DataFrame:
    """Log the changes of ``days`` and write the catalog after them; returns the rows logged.

    If later days were run before, the one version written is that of the last of them: it
    takes their changes from the log, and the items that they added.
    """
    lo, hi = _date_range(days)
    store.write_partitions(changes, CHANGES, ["date"], days)
    log, newest = store.read(CHANGES), store.latest_version(CATALOG)
    key = max(hi.isoformat(), newest or "")
    if newest == key:
        later = store.read_version(CATALOG, newest).select(*CATALOG_COLUMNS).filter(F.col("date") > hi)
        catalog = catalog.unionByName(later.join(catalog.select("itemid").distinct(), "itemid", "left_anti"))
    after = ch.refresh_catalog(catalog, log.filter(F.col("date").between(lo, key)), order)
    store.write_version(after, CATALOG, key, since=lo.isoformat())
    return log.join(F.broadcast(days.select("date").distinct()), "date", "left_semi")


def run_ingest(responses: DataFrame, store: TableStore, legacy_sold: bool = False) -> DataFrame:
    """Classify responses, write typed listings by date and quarantine rejects.

    Each body is parsed once.  Returns the typed listing rows of the responses' days, read back.
    """
    keep = ["response_id", "run_date", "fetched_at", "position", "category", "page"]
    items = rs.item_elements(responses, keep, every=True)
    copy = StoredCopy(ls.typed_items(items, legacy_sold=legacy_sold).drop("_e"), "items")
    dates = StoredCopy(responses.select("run_date", F.col("run_date").alias("date")).distinct(), "dates")
    days = dates.df
    first = copy.df.filter(F.coalesce("slot", F.lit(0)) == 0)
    typed = copy.df.filter("slot is not null")
    listed = ls.listings(typed).select(*ls.LISTING_COLUMNS, "position", "page", "fetched_at")
    writes = [(first.select(*keep, "outcome", "n_items"), TRIAGE, ["run_date"]), (listed, SNAPSHOT, ["date"]),
              (ls.rejects(typed), REJECTS, ["date"])]
    with ThreadPool(len(writes)) as pool:  # three tables from one copy: Spark runs the writes side by side
        pool.starmap(lambda df, name, by: store.write_partitions(df, name, by, days), writes)
    copy.drop()
    return store.read(SNAPSHOT).join(F.broadcast(days.select("date")), "date", "left_semi")


def _with_new_items(catalog: DataFrame, rows: DataFrame, store: TableStore, order: Sequence[str]) -> DataFrame:
    """The catalog with a row for every item of ``rows`` that it lacks, from its first sighting.

    New items are numbered after the largest stored catalog_seq; those of a day that is run
    again keep their numbers.
    """
    newest = store.latest_version(CATALOG)
    known = catalog if newest is None else store.read_version(CATALOG, newest)
    top = known.agg(F.max("catalog_seq")).first()[0] or 0
    added = ch.new_catalog_items(rows, catalog, order, top + 1)
    if newest is not None:
        kept = known.groupBy("itemid").agg(F.min("catalog_seq").alias("_kept"))
        added = (added.join(kept, "itemid", "left").withColumn("catalog_seq", F.coalesce("_kept", "catalog_seq"))
                 .select(*CATALOG_COLUMNS))
    return catalog.unionByName(added)


def run_daily(responses: DataFrame, base_catalog: DataFrame, store: TableStore, insert_new: bool = False) -> DataFrame:
    """The daily job: ingest, diff against the catalog, append changes, new catalog version.

    The catalog read is the one from before the first run date, so running a date
    again finds the same changes and replaces them.  A day whose responses were
    corrected can end in another state; run the days after it again as well.
    With ``insert_new`` items missing from the catalog get a row from their first
    sighting, so that a tracker can start from an empty catalog.
    """
    rows = run_ingest(responses, store)
    days = responses.select(F.col("run_date").alias("date")).distinct()
    lo, _ = _date_range(days)
    if lo is None:
        return responses.sparkSession.createDataFrame([], DAILY_CHANGES)
    order = (*DAILY_RUN_GROUP, *DAILY_RUN_WITHIN)
    before = StoredCopy(catalog_before(store, base_catalog, lo, order), "catalog")
    catalog = _with_new_items(before.df, rows, store, order) if insert_new else before.df
    out = _record(daily_changes(rows, before.df, insert_new), catalog, days, store, order)
    before.drop()
    return out


def run_change_capture(snapshot: DataFrame, base_catalog: DataFrame, store: TableStore,
                       insert_new: bool = False) -> DataFrame:
    """Diff snapshot days against the catalog, append the changes, write a catalog version.

    With ``insert_new`` items missing from the catalog get a catalog row
    from their first sighting (numbered after the largest catalog_seq).
    """
    days = snapshot.select("date").distinct()
    lo, _ = _date_range(days)
    if lo is None:
        return snapshot.sparkSession.createDataFrame([], PRODUCT_CHANGES)
    before = StoredCopy(catalog_before(store, base_catalog, lo, ("date", "seq")), "catalog")
    catalog = before.df
    changes = ch.capture_snapshot(snapshot, catalog, insert_new=insert_new).select(*CHANGE_COLUMNS)
    if insert_new:
        catalog = _with_new_items(catalog, snapshot, store, ("date", "seq"))
    out = _record(changes, catalog, days, store, ("date", "seq")).select(*CHANGE_COLUMNS)
    before.drop()
    return out


def grown_log(change_log: DataFrame, store: TableStore) -> DataFrame:
    """The stored change log followed by what the daily runs appended.

    ``seq`` becomes a struct that sorts every appended row after all stored ones, in the order
    of the run; reports compare it, so the rows need no numbers of their own.
    """
    run_order = (*DAILY_RUN_GROUP, *DAILY_RUN_WITHIN)
    added = store.read(CHANGES)
    types = dict(added.dtypes)
    stored = F.struct(F.lit(0).alias("appended"), "seq", *[F.lit(None).cast(types[c]).alias(c) for c in run_order])
    appended = F.struct(F.lit(1).alias("appended"), F.lit(None).cast("bigint").alias("seq"), *run_order)
    rows = [c for c in CHANGE_COLUMNS if c != "seq"]
    return (change_log.select(*rows, stored.alias("seq"))
            .unionByName(added.select(*rows, appended.alias("seq"))))


def run_nightly(responses: DataFrame, base_catalog: DataFrame, change_log: DataFrame, store: TableStore) -> DataFrame:
    """The daily job, then the sales report of the grown change log; returns the report.

    The report is stored by date.  A fact depends on the changes of its own date only, so a
    night reports anew the dates it ran and those that the stored report lacks (at first all).
    """
    run_daily(responses, base_catalog, store)
    log = grown_log(change_log, store) if store.has(CHANGES) else change_log
    stale = log.select("date").distinct()
    if store.has(DAILY_REPORT):
        days = responses.select(F.col("run_date").alias("date"))
        stale = stale.join(store.covered(DAILY_REPORT, ["date"]), "date", "left_anti").union(days).distinct()
    copy = StoredCopy(stale, "stale")  # dates only
    facts = fx.sales_facts(log.join(F.broadcast(copy.df), "date", "left_semi"), base_catalog, ["category"])
    store.write_partitions(rp.daily_report(facts), DAILY_REPORT, ["date"], copy.df)
    copy.drop()
    return store.read(DAILY_REPORT)


def run_late_load_repair(snapshot: DataFrame, catalog: DataFrame, log: DataFrame, store: TableStore, key: str) -> DataFrame:
    """Correct a change log for rows that were loaded late, as a new version; returns the corrections."""
    store.write_version(ch.late_load_corrections(snapshot, catalog), CORRECTIONS, key)
    corrections = store.read_version(CORRECTIONS, key)
    store.write_version(ch.apply_corrections(log, corrections), CHANGE_LOG, key)
    return corrections


def run_dedup_change_log(change_log: DataFrame, store: TableStore, key: str) -> DataFrame:
    """Write the change log without replayed copies as a new version."""
    store.write_version(au.dedup_change_log(change_log), CHANGE_LOG, key)
    return store.read_version(CHANGE_LOG, key)


def run_watchlist_edits(watchlist: DataFrame, edits: DataFrame, store: TableStore, key: str) -> DataFrame:
    """Apply keyword edits and save the watchlist as a new version."""
    store.write_version(wl.apply_edits(watchlist, edits), WATCHLIST, key)
    return store.read_version(WATCHLIST, key)


# ---------------------------------------------------------------- whole jobs over the tables of a folder
# Each writes its tables under ``root``, by default a new folder in the shared checkpoint folder.

def _store(spark: SparkSession, root: str | None) -> TableStore:
    return TableStore(spark, root or work_dir(spark, "tracker"))


def ingest_listing_pages(spark: SparkSession, base: str, root: str | None = None, legacy_sold: bool = False) -> DataFrame:
    """Landed responses into the typed snapshot, with triage and quarantine; the snapshot rows."""
    return run_ingest(tables.page_responses(spark, base), _store(spark, root), legacy_sold).select(*ls.LISTING_COLUMNS)


def ingest_listing_pages_legacy(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The same with the legacy sold-counter reading."""
    return ingest_listing_pages(spark, base, root, legacy_sold=True)


def capture_listing_changes(spark: SparkSession, base: str, root: str | None = None, insert_new: bool = False) -> DataFrame:
    """Snapshot changes appended to the log, and the catalog after them; the change rows."""
    return run_change_capture(tables.listing_snapshot(spark, base), tables.product_catalog(spark, base),
                              _store(spark, root), insert_new)


def capture_changes_insert_new(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The same, with a catalog row for every item that had none."""
    return capture_listing_changes(spark, base, root, insert_new=True)


def refresh_catalog(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The new catalog version after the snapshot's changes."""
    store = _store(spark, root)
    run_change_capture(tables.listing_snapshot(spark, base), tables.product_catalog(spark, base), store)
    key = store.latest_version(CATALOG)
    return (tables.product_catalog(spark, base) if key is None else store.read_version(CATALOG, key)).select(*CATALOG_COLUMNS)


def daily_tracking_run(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Landed responses into snapshot, change log and catalog; the change rows."""
    return run_daily(tables.page_responses(spark, base), tables.product_catalog(spark, base),
                     _store(spark, root)).select(*DAILY_CHANGE_COLUMNS)


def dedup_change_log(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The change log without replayed copies, saved as its first version."""
    return run_dedup_change_log(tables.product_changes(spark, base), _store(spark, root), "0001").select(*CHANGE_COLUMNS)


def apply_watchlist_edits(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The watchlist after all edits, saved as its first version."""
    return run_watchlist_edits(tables.watchlist(spark, base), tables.watchlist_edits(spark, base), _store(spark, root), "0001")


def bootstrap_tracking(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """A new tracker from landed responses alone: its first catalog, with the number of changes per item."""
    store = _store(spark, root)
    run_daily(tables.page_responses(spark, base), spark.createDataFrame([], PRODUCT_CATALOG), store, insert_new=True)
    columns = [c for c in CATALOG_COLUMNS if c != "catalog_seq"]
    key = store.latest_version(CATALOG)
    if key is None:
        return spark.createDataFrame([], PRODUCT_CATALOG).select(*columns, F.lit(0).cast("bigint").alias("changes"))
    counts = store.read(CHANGES).groupBy("itemid").agg(F.count(F.lit(1)).alias("changes"))
    return (store.read_version(CATALOG, key).join(counts, "itemid", "left")
            .select(*columns, F.coalesce("changes", F.lit(0)).alias("changes")))


def nightly_refresh(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Landed responses into snapshot, change log and catalog, and the daily sales report after them."""
    return run_nightly(tables.page_responses(spark, base), tables.product_catalog(spark, base),
                       tables.product_changes(spark, base), _store(spark, root)).select(
        "date", "category", "diff_sales", "revenue", "price")


def late_load_corrections(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Corrections to the change log that daily runs made of the snapshot as it was loaded."""
    snapshot, catalog = tables.listing_snapshot(spark, base), tables.product_catalog(spark, base)
    log = ch.capture_snapshot(snapshot.withColumn("_load_day", F.to_date("loaded_at")), catalog, batch_col="_load_day")
    return run_late_load_repair(snapshot, catalog, log, _store(spark, root), "0001").select(
        "seq", "itemid", "date", "action", "previous_price", "previous_sold", "logged_previous_price", "logged_previous_sold")
