"""Data-quality audits of the catalog, the change log and the snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_catalog_items(catalog: DataFrame) -> DataFrame:
    """Items stored more than once, which row is read first and how the copies differ."""
    first = F.min_by(F.struct("catalog_seq", "category", "price"), F.col("catalog_seq"))
    return (catalog.groupBy("itemid")
            .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"),
                 F.count_distinct("category").alias("categories"),
                 F.count_distinct("price").alias("prices"))
            .filter(F.col("copies") >= 2)
            .select("itemid", "copies", F.col("_first.catalog_seq").alias("first_catalog_seq"),
                    F.col("_first.category").alias("first_category"),
                    F.col("_first.price").alias("first_price"), "categories", "prices"))


def unmatched_change_items(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Items in the change log without a catalog row (aggregated before the anti-join)."""
    per_item = changes.groupBy("itemid").agg(F.count(F.lit(1)).alias("change_rows"),
                                             F.min("date").alias("first_date"),
                                             F.max("date").alias("last_date"))
    return per_item.join(catalog.select("itemid").distinct(), "itemid", "left_anti")


def uncatalogued_snapshot_items(snapshot: DataFrame, catalog: DataFrame) -> DataFrame:
    """Items seen in snapshots but absent from the catalog."""
    per_item = snapshot.groupBy("itemid").agg(F.count(F.lit(1)).alias("rows"),
                                              F.min("date").alias("first_date"),
                                              F.max("date").alias("last_date"),
                                              F.count_distinct("category").alias("categories"))
    return per_item.join(catalog.select("itemid").distinct(), "itemid", "left_anti")


def snapshot_item_repeats(snapshot: DataFrame) -> DataFrame:
    """Items listed more than once on the same crawl day.

    A plain count, combined before it is shuffled, finds these item-days; the distinct counts,
    for which every row is multiplied, see only their rows.
    """
    repeated = (snapshot.groupBy("date", "itemid").agg(F.count(F.lit(1)).alias("rows"))
                .filter(F.col("rows") > 1))
    return (snapshot.join(repeated, ["date", "itemid"]).groupBy("date", "itemid", "rows")
            .agg(F.count_distinct("seq").alias("distinct_rows"),
                 F.count_distinct("category").alias("categories"),
                 F.count_distinct("price").alias("prices"),
                 F.count_distinct("itemsoldcntshow").alias("counters")))


def dedup_change_log(changes: DataFrame) -> DataFrame:
    """The change log with rows repeated by replayed appends collapsed to one copy."""
    return changes.dropDuplicates()
