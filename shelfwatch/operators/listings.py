"""Typed listing rows from raw list-item text, and the quarantine of bad items.

Cleaning rules: the sold counter 'N sold' / 'xK sold' / 'xM sold' reads as
N / x*1000 / x*1000000 (an absent counter is 0); discount 'N% Off' reads as N
(absent is 0); an empty rating or review reads as 0.  An item is rejected
when its id is missing or not an integer, its price is not a number, its
counter or discount text is present but malformed, or its review is absent.
The legacy counter rule (see :func:`shelfwatch.functions.cleaning.sold_count_legacy`)
can replace the corrected one to match numbers stored under the old rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import cleaning as cl
from shelfwatch.sources.responses import TEXT_FIELDS, field_is_string, field_json, field_text

LISTING_COLUMNS = ["response_id", "slot", "date", "category", "itemid", "price", "itemsoldcntshow",
                   "name", "instock", "discount", "ratingscore", "review"]

LISTING_SCHEMA = ("response_id bigint, slot int, date date, category string, itemid bigint, "
                  "price double, itemsoldcntshow bigint, name string, instock boolean, discount int, "
                  "ratingscore double, review bigint")

MISSING_ITEMID = "missing_itemid"
BAD_PRICE = "bad_price"
BAD_SOLD = "bad_sold"
BAD_DISCOUNT = "bad_discount"
MISSING_REVIEW = "missing_review"


def _sold(text: Column, legacy: bool) -> Column:
    return cl.sold_count_legacy(text) if legacy else cl.sold_count(text)


def typed_items(elements: DataFrame, legacy_sold: bool = False) -> DataFrame:
    """Parsed values of every list item, plus ``reason`` (null for a clean item) and ``raw``.

    ``elements`` comes from :func:`shelfwatch.sources.responses.item_elements`.  Field texts,
    parsed values and the reason are columns of successive selects, so each is computed once.
    """
    texts = elements.select("*", *[field_text(field).alias(f"_t_{field}") for field, _ in TEXT_FIELDS])
    text = {field: F.col(f"_t_{field}") for field, _ in TEXT_FIELDS}
    price, sold, disc = text["price"], text["itemSoldCntShow"], text["discount"]
    rating, review = text["ratingScore"], text["review"]
    values = texts.select(
        "*",
        cl.integer(text["itemId"]).alias("itemid"),
        cl.number(price).alias("price"),
        _sold(sold, legacy_sold).alias("_sold"),
        cl.discount_pct(disc).alias("_discount"))
    reason = (F.when(F.col("itemid").isNull(), F.lit(MISSING_ITEMID))
              .when(price.isNotNull() & F.col("price").isNull(), F.lit(BAD_PRICE))
              .when(sold.isNotNull() & F.col("_sold").isNull(), F.lit(BAD_SOLD))
              .when(disc.isNotNull() & F.col("_discount").isNull(), F.lit(BAD_DISCOUNT))
              .when(review.isNull(), F.lit(MISSING_REVIEW)))
    judged = values.withColumn("reason", reason)
    raw = (F.when(F.col("reason") == MISSING_ITEMID, field_json("itemId"))
           .when(F.col("reason") == BAD_PRICE, field_json("price"))
           .when(F.col("reason") == BAD_SOLD, field_json("itemSoldCntShow"))
           .when(F.col("reason") == BAD_DISCOUNT, field_json("discount"))
           .when(F.col("reason") == MISSING_REVIEW, field_json("review")))
    return judged.select(
        *elements.columns,
        "itemid", "price",
        F.coalesce("_sold", F.when(sold.isNull(), F.lit(0).cast("bigint"))).alias("itemsoldcntshow"),
        text["name"].alias("name"),
        F.try_variant_get(F.col("_e"), "$.inStock", "boolean").alias("instock"),
        F.coalesce("_discount", F.when(disc.isNull(), F.lit(0))).cast("int").alias("discount"),
        cl.empty_as_zero(rating, cl.number(rating)).cast("double").alias("ratingscore"),
        cl.empty_as_zero(review, cl.integer(review)).cast("bigint").alias("review"),
        "reason",
        raw.alias("raw"),
    ).withColumn("date", F.col("run_date"))


def listings(typed: DataFrame) -> DataFrame:
    """Clean typed listing rows."""
    return typed.filter(F.col("reason").isNull())


def rejects(typed: DataFrame) -> DataFrame:
    """Rejected list items with the first reason found and the field's JSON text."""
    return typed.filter(F.col("reason").isNotNull()).select(
        "response_id", "slot", "date", "category", "itemid", "reason", "raw")


def sold_text_audit(elements: DataFrame) -> DataFrame:
    """Each distinct counter text with its count, corrected value and legacy value."""
    text = field_text("itemSoldCntShow")
    return (elements.filter(field_is_string("itemSoldCntShow"))
            .groupBy(text.alias("sold_text"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select("sold_text", "occurrences",
                    cl.sold_count(F.col("sold_text")).alias("sold"),
                    cl.sold_count_legacy(F.col("sold_text")).alias("sold_legacy")))
