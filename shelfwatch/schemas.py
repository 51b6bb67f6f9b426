"""Explicit schemas of the tracker's tables (no inference on read)."""

from pyspark.sql import types as T

WATCHLIST = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("category", T.StringType()),
])

WATCHLIST_EDITS = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("edited_at", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("keyword", T.StringType()),
])

PAGE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

LISTING_SNAPSHOT = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("itemid", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("itemsoldcntshow", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("instock", T.BooleanType()),
    T.StructField("discount", T.IntegerType()),
    T.StructField("ratingscore", T.DoubleType()),
    T.StructField("review", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

PRODUCT_CATALOG = T.StructType([
    T.StructField("itemid", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("itemsoldcntshow", T.LongType()),
    T.StructField("instock", T.BooleanType()),
    T.StructField("discount", T.IntegerType()),
    T.StructField("ratingscore", T.DoubleType()),
    T.StructField("review", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("catalog_seq", T.LongType()),
])

PRODUCT_CHANGES = T.StructType([
    T.StructField("itemid", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("itemsoldcntshow", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("previous_price", T.DoubleType()),
    T.StructField("previous_sold", T.LongType()),
    T.StructField("seq", T.LongType()),
])

TABLES = {
    "watchlist": WATCHLIST,
    "watchlist_edits": WATCHLIST_EDITS,
    "page_responses": PAGE_RESPONSES,
    "listing_snapshot": LISTING_SNAPSHOT,
    "product_catalog": PRODUCT_CATALOG,
    "product_changes": PRODUCT_CHANGES,
}

CATALOG_COLUMNS = [f.name for f in PRODUCT_CATALOG.fields]
CHANGE_COLUMNS = [f.name for f in PRODUCT_CHANGES.fields]
