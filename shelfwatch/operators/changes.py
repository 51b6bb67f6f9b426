"""Change capture: listing rows diffed against the catalog into change-log rows.

Per item, rows are taken in order and each is compared with the state left
by the row before it (the first with the item's catalog state).  After every
row the state equals that row's values, changed or not -- so the compared
state is simply the previous row, and a whole multi-day snapshot is diffed in
one plan, without a sequential pass.  The previous row is found with
:func:`shelfwatch.operators.sequence.chain_previous`, which keeps a hot item
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.facts import first_catalog_row
from shelfwatch.operators.ranking import global_row_number
from shelfwatch.operators.sequence import DEFAULT_BUCKET_WIDTH, chain_previous, seq_bucket
from shelfwatch.schemas import CATALOG_COLUMNS

STATE = ["price", "itemsoldcntshow"]
CHANGE_OUTPUT = ["itemid", "date", "itemsoldcntshow", "price", "previous_price", "previous_sold"]


def catalog_state(catalog: DataFrame) -> DataFrame:
    """Starting state per item: price and counter of its first catalog row, as ``_seed``."""
    first = first_catalog_row(catalog, STATE)
    return first.select("itemid", F.struct(*STATE).alias("_seed"))


def changed(prev: Column, legacy_nan: bool = False) -> Column:
    """Whether a row differs from the compared state.

    Null-safe by default: two missing prices are equal.  ``legacy_nan``
    reproduces the old comparison in which a missing price never equals
    anything, so a price that stays missing logs a change on every row.
    """
    sold_differs = ~F.col("itemsoldcntshow").eqNullSafe(prev["itemsoldcntshow"])
    if legacy_nan:
        price_differs = (F.col("price").isNull() | prev["price"].isNull()
                         | (F.col("price") != prev["price"]))
    else:
        price_differs = ~F.col("price").eqNullSafe(prev["price"])
    return sold_differs | price_differs


def capture(rows: DataFrame, catalog: DataFrame, group_order: Sequence[str],
            within_order: Sequence[str], insert_new: bool = False,
            legacy_nan: bool = False) -> DataFrame:
    """Rows that change their item's state, with ``previous_price``/``previous_sold``.

    ``rows`` carry itemid, price and itemsoldcntshow plus the order columns.
    Items absent from the catalog are ignored, unless ``insert_new``: then
    their first row is their starting state (and is not itself a change).
    """
    chained = chain_previous(rows, "itemid", group_order, within_order, STATE,
                             seed=catalog_state(catalog), keep_unseeded=insert_new)
    prev = F.col("_prev")
    return (chained.filter(prev.isNotNull() & changed(prev, legacy_nan))
            .withColumn("previous_price", prev["price"])
            .withColumn("previous_sold", prev["itemsoldcntshow"])
            .drop("_prev"))


def capture_snapshot(snapshot: DataFrame, catalog: DataFrame, insert_new: bool = False,
                     legacy_nan: bool = False, batch_col: str | None = None,
                     bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Change rows of a listing snapshot, in (date, seq) order per item.

    With ``batch_col`` rows are ordered by that column first: batches are
    applied one after another and dates are never compared across them.
    """
    rows = snapshot.select(*([batch_col] if batch_col else []), "itemid", "date", "seq", *STATE)
    rows = rows.withColumn("_b", seq_bucket("seq", bucket_width))
    group_order = [*([batch_col] if batch_col else []), "date", "_b"]
    out = capture(rows, catalog, group_order, ["seq"], insert_new, legacy_nan)
    return out.select(*CHANGE_OUTPUT, "seq", *([batch_col] if batch_col else []))


def late_load_corrections(snapshot: DataFrame, catalog: DataFrame, load_day: str = "_load_day") -> DataFrame:
    """What to add to, withdraw from or correct in a change log because rows were loaded late.

    Daily runs took the rows as they were loaded; the true log takes them by date.  One row per
    ``seq`` on which the two differ, with its snapshot row's price and counter for the repair
    (see :func:`apply_corrections`).
    """
    rows = snapshot.withColumn(load_day, F.to_date("loaded_at"))
    true = capture_snapshot(rows, catalog).select("seq", F.struct(*CHANGE_OUTPUT).alias("_true"))
    logged = capture_snapshot(rows, catalog, batch_col=load_day).select("seq", F.struct(*CHANGE_OUTPUT).alias("_logged"))
    action = (F.when(F.col("_logged").isNull(), "add").when(F.col("_true").isNull(), "withdraw")
              .when(~F.col("_true").eqNullSafe(F.col("_logged")), "correct"))
    both = true.join(logged, "seq", "full").withColumn("action", action).filter("action is not null")
    seen = F.coalesce("_true", "_logged")
    return both.select(
        "seq", seen["itemid"].alias("itemid"), seen["date"].alias("date"), "action",
        F.col("_true.previous_price"), F.col("_true.previous_sold"),
        F.col("_logged.previous_price").alias("logged_previous_price"),
        F.col("_logged.previous_sold").alias("logged_previous_sold"),
        *[seen[c].alias(c) for c in STATE])


def apply_corrections(log: DataFrame, corrections: DataFrame) -> DataFrame:
    """The change log after :func:`late_load_corrections`; applying them again changes nothing."""
    right = corrections.filter("action != 'withdraw'").select(*CHANGE_OUTPUT, "seq")
    return log.select(*CHANGE_OUTPUT, "seq").join(corrections.select("seq"), "seq", "left_anti").unionByName(right)


def last_values(changes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Per item: price and counter of its last change in ``order`` (as ``_new``)."""
    last = F.max_by(F.struct(*STATE), F.struct(*[F.col(c) for c in order]))
    return changes.groupBy("itemid").agg(last.alias("_new"))


def apply_to_catalog(catalog: DataFrame, latest: DataFrame) -> DataFrame:
    """Every catalog row of an item with a change takes its new price and counter.

    Nothing is inserted or deleted; a null new price stays null (so this is
    a matched/unmatched choice, not a coalesce).
    """
    joined = catalog.join(latest, "itemid", "left")
    matched = F.col("_new").isNotNull()
    return joined.select(*[
        F.when(matched, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in STATE else F.col(c)
        for c in CATALOG_COLUMNS])


def refresh_catalog(catalog: DataFrame, changes: DataFrame,
                    order: Sequence[str] = ("date", "seq")) -> DataFrame:
    """The catalog after the detected changes: last change per item, applied to all its rows."""
    return apply_to_catalog(catalog, last_values(changes, order))


def replay_change_log(catalog: DataFrame, change_log: DataFrame) -> DataFrame:
    """The catalog rebuilt from the change log: each item's change with the largest seq."""
    return apply_to_catalog(catalog, last_values(change_log, ["seq"]))


def new_catalog_items(rows: DataFrame, catalog: DataFrame, order: Sequence[str],
                      first_seq: Column | int = 1) -> DataFrame:
    """One catalog row per item missing from the catalog, from its first row in ``order``.

    ``catalog_seq`` continues after ``first_seq`` in order of first sighting.
    """
    cols = [c for c in CATALOG_COLUMNS if c not in ("itemid", "catalog_seq")]
    key = F.struct(*[F.col(c) for c in order])
    first = (rows.join(catalog.select("itemid").distinct(), "itemid", "left_anti")
             .groupBy("itemid").agg(F.min_by(F.struct(*cols), key).alias("_row"),
                                    F.min(key).alias("_first")))
    numbered = global_row_number(first, [F.col("_first").asc(), F.col("itemid").asc()], "_n")
    return numbered.select("itemid", *[F.col(f"_row.{c}").alias(c) for c in cols],
                           (F.lit(first_seq) + F.col("_n") - 1).cast("bigint").alias("catalog_seq")
                           ).select(*CATALOG_COLUMNS)
