"""The change log as sales facts.

A change row carries an item's new cumulative sold counter and price next to
the previous ones.  Reports read one change per item and day (the first one
logged), the units sold since the previous observation, and the revenue of
those units at the new price.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.cleaning import money

CHANGE_COLUMNS = ["itemid", "date", "itemsoldcntshow", "price", "previous_price",
                  "previous_sold", "seq"]


def first_catalog_row(catalog: DataFrame, columns: Sequence[str] = ("category", "name")) -> DataFrame:
    """One row per item: the given columns of its catalog row with the smallest catalog_seq.

    An aggregate, not a window: it is combined map-side, so an item stored
    many times never gathers its rows in one task.  One min_by per column
    (rows equal in catalog_seq are identical copies) lets unused columns be
    pruned from the scan.
    """
    return catalog.groupBy("itemid").agg(
        *[F.min_by(F.col(c), F.col("catalog_seq")).alias(c) for c in columns])


def enrich_changes(changes: DataFrame, catalog: DataFrame,
                   columns: Sequence[str] = ("category", "name")) -> DataFrame:
    """Every change row with category and name of the item's first catalog row (null if none)."""
    return changes.join(first_catalog_row(catalog, columns), "itemid", "left")


def first_change_per_day(changes: DataFrame) -> DataFrame:
    """Per (date, itemid) the change row with the smallest seq, all columns as stored.

    Rows equal in seq are identical copies, so taking each column's value
    at the smallest seq gives that row; columns a report does not use are
    pruned from the aggregate and the scan.
    """
    cols = [c for c in changes.columns if c not in ("date", "itemid", "seq")]
    return changes.groupBy("date", "itemid").agg(
        *[F.min_by(F.col(c), F.col("seq")).alias(c) for c in cols], F.min("seq").alias("seq"))


def with_sales(changes: DataFrame) -> DataFrame:
    """Add diff_sales (units since the previous observation) and revenue (at the new price)."""
    diff = F.col("itemsoldcntshow") - F.col("previous_sold")
    return (changes.withColumn("diff_sales", diff)
            .withColumn("revenue", (money("price") * F.col("diff_sales")).cast("double")))


def drop_negative_sales(facts: DataFrame) -> DataFrame:
    """Drop rows whose counter went down; price-only changes (zero) stay."""
    return facts.filter(F.col("diff_sales").isNull() | (F.col("diff_sales") >= 0))


def sales_facts(changes: DataFrame, catalog: DataFrame | None,
                columns: Sequence[str] = ("category", "name")) -> DataFrame:
    """One fact per item and day: first change of the day, units sold, revenue.

    Deduplication comes before the negative filter, and the catalog join
    after both, so the join sees one row per item and day.  With no catalog
    the facts carry no category or name.
    """
    facts = drop_negative_sales(with_sales(first_change_per_day(changes)))
    if catalog is not None:
        facts = facts.join(first_catalog_row(catalog, columns), "itemid", "left")
    return facts


def negative_sales(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """First changes of the day whose counter went down, with the item's category."""
    rows = with_sales(first_change_per_day(changes)).filter(F.col("diff_sales") < 0)
    return rows.join(first_catalog_row(catalog, ["category"]), "itemid", "left")
