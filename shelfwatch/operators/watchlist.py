"""The watchlist of search keywords: crawl requests and keyword edits.

A keyword is also the category of what its searches find.  Edits are
add/remove requests in time order.  Because each request only touches its
own keyword, replaying them needs no sequential pass over all edits: per
keyword, the last remove and the first add after it decide whether the
keyword is tracked and where it sits in the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.text import fill_url_template
from shelfwatch.operators.ranking import global_row_number

ADD = "add"
REMOVE = "remove"


def page_requests(watchlist: DataFrame, pages: int, url_template: str) -> DataFrame:
    """One request per keyword and result page 1..pages, with its URL."""
    return (watchlist.select("position", "category",
                             F.explode(F.sequence(F.lit(1), F.lit(pages))).alias("page"))
            .withColumn("page", F.col("page").cast("int"))
            .withColumn("url", fill_url_template(url_template, F.col("page"), F.col("category"))))


def requests(edits: DataFrame, action: str) -> DataFrame:
    """Edits of one action (matched after trimming and ignoring case) with a usable keyword."""
    act = F.lower(F.trim(F.col("action")))
    usable = F.col("keyword").isNotNull() & (F.col("keyword") != F.lit(""))
    return edits.filter((act == F.lit(action)) & usable).select(
        "keyword", F.struct("edited_at", "edit_id").alias("_at"))


def _numbered(entries: DataFrame) -> DataFrame:
    """Number list entries 1, 2, ... by (_group, _order) and return (position, category)."""
    ranked = global_row_number(entries, [F.col("_group").asc(), F.col("_order").asc()], "position")
    return ranked.select(F.col("position").cast("int").alias("position"), "category")


def _initial(watchlist: DataFrame) -> DataFrame:
    return watchlist.select("category", F.lit(0).alias("_group"),
                            F.struct(F.col("position").cast("long").alias("p"),
                                     F.lit(None).cast("timestamp").alias("t"),
                                     F.lit(None).cast("long").alias("e")).alias("_order"))


def _appended(keywords: DataFrame) -> DataFrame:
    """Keywords appended at time ``_at`` (edited_at, edit_id)."""
    return keywords.select(F.col("keyword").alias("category"), F.lit(1).alias("_group"),
                           F.struct(F.lit(None).cast("long").alias("p"),
                                    F.col("_at.edited_at").alias("t"),
                                    F.col("_at.edit_id").alias("e")).alias("_order"))


def add_keywords(watchlist: DataFrame, edits: DataFrame) -> DataFrame:
    """Append requested keywords not yet tracked, in request order; removes play no part."""
    adds = requests(edits, ADD).groupBy("keyword").agg(F.min("_at").alias("_at"))
    new = adds.join(watchlist.select(F.col("category").alias("keyword")), "keyword", "left_anti")
    return _numbered(_initial(watchlist).unionByName(_appended(new)))


def remove_keywords(watchlist: DataFrame, edits: DataFrame) -> DataFrame:
    """Drop tracked keywords that some remove request names exactly; renumber the rest."""
    removed = requests(edits, REMOVE).select(F.col("keyword").alias("category")).distinct()
    kept = watchlist.join(removed, "category", "left_anti")
    return _numbered(_initial(kept))


def apply_edits(watchlist: DataFrame, edits: DataFrame) -> DataFrame:
    """Replay add and remove requests in (edited_at, edit_id) order onto the watchlist.

    Per keyword: the last remove (if any) empties it; it is tracked at the
    end when the first add after that remove exists (placed at that add),
    or -- when nothing removed it -- at its original position if it was on
    the list, else at its first add.
    """
    adds = requests(edits, ADD)
    removes = requests(edits, REMOVE).groupBy("keyword").agg(F.max("_at").alias("_last_remove"))
    initial = watchlist.select(F.col("category").alias("keyword"), "position")
    after = (adds.join(removes, "keyword", "left")
             .filter(F.col("_last_remove").isNull() | (F.col("_at") > F.col("_last_remove")))
             .groupBy("keyword").agg(F.min("_at").alias("_first_add")))
    state = (initial.join(removes, "keyword", "full")
             .join(after, "keyword", "full"))
    kept_in_place = state.filter(F.col("position").isNotNull() & F.col("_last_remove").isNull())
    appended = state.filter(F.col("_first_add").isNotNull()
                            & ~(F.col("position").isNotNull() & F.col("_last_remove").isNull()))
    entries = (_initial(kept_in_place.select(F.col("keyword").alias("category"), "position"))
               .unionByName(_appended(appended.select("keyword", F.col("_first_add").alias("_at")))))
    return _numbered(entries)
