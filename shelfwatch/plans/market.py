"""Market views: price drops, stock shares, competing offers and pages to crawl again.

The ``*_SQL`` constants state the same results in plain SQL over tables of the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import relisting as rl
from shelfwatch.operators.facts import first_catalog_row
from shelfwatch.plans.ingest import _RESPONSES_CTE, page_requests
from shelfwatch.sources import responses as rs
from shelfwatch.sources import tables


def price_drop_events(spark: SparkSession, base: str) -> DataFrame:
    """Deal alerts: the lowest reduced price per day of each item of a tracked keyword."""
    drop = F.struct("previous_price", "price", "seq")
    drops = (tables.product_changes(spark, base).filter("price < previous_price and previous_price > 0")
             .groupBy("date", "itemid").agg(F.min_by(drop, F.struct("price", "seq")).alias("drop")))
    items = first_catalog_row(tables.product_catalog(spark, base), ["category", "name"]).join(
        tables.watchlist(spark, base).select("category"), "category", "left_semi")
    percent = (F.col("drop.previous_price") - F.col("drop.price")) / F.col("drop.previous_price") * 100
    return drops.join(items, "itemid").select(
        "date", "itemid", "category", "name", "drop.previous_price", "drop.price", percent.alias("drop_pct"), "drop.seq")


def stock_share_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Share of the items listed under a keyword on a day that any listing shows in stock."""
    items = (tables.listing_snapshot(spark, base).groupBy("date", "category", "itemid")
             .agg(F.max("instock").alias("instock")))
    return items.groupBy("date", "category").agg(
        F.count(F.lit(1)).alias("listed"), F.count_if(F.col("instock")).alias("in_stock"),
        F.count_if(F.col("instock").isNull()).alias("unknown_stock")).withColumn(
        "stock_share", F.try_divide(F.col("in_stock").cast("double"), F.col("listed") - F.col("unknown_stock")))


def recrawl_plan(spark: SparkSession, base: str) -> DataFrame:
    """Requests for every page of a crawl day that never came back usable."""
    triaged = rs.triage(tables.page_responses(spark, base))
    tried = triaged.groupBy("run_date", "category", "page").agg(
        F.count_distinct("response_id").alias("attempts"),
        F.max_by("outcome", F.struct("fetched_at", "response_id")).alias("last_outcome"),
        F.max(F.col("outcome") == rs.OK).alias("done"))
    days = tables.page_responses(spark, base).select("run_date").distinct()
    wanted = days.crossJoin(page_requests(spark, base))  # a few crawl days by the fixed pages per keyword
    return (wanted.join(tried, ["run_date", "category", "page"], "left").filter("done is null or not done")
            .select("run_date", "position", "category", "page", "url",
                    F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_outcome"))


def same_product_offers(spark: SparkSession, base: str) -> DataFrame:
    """Products that several items of a keyword offer, told by the set of words in their names."""
    items = first_catalog_row(tables.product_catalog(spark, base), ["category", "name", "price"])
    words = F.array_sort(F.array_distinct(F.array_remove(F.split(F.lower("name"), " "), "")))
    return (items.filter("name is not null and price is not null").withColumn("words", words)
            .filter(F.size("words") > 0).groupBy("category", "words")
            .agg(F.count(F.lit(1)).alias("offers"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.min_by(F.struct("itemid", "name"), F.struct("price", "itemid")).alias("best"))
            .filter("offers >= 2")
            .select("category", F.col("best.itemid").alias("cheapest_itemid"), "best.name", "offers", "min_price", "max_price"))


def relisted_items(spark: SparkSession, base: str) -> DataFrame:
    """Listed items that the catalog lacks, with the catalogued product of the most similar name."""
    return rl.relisted_items(tables.listing_snapshot(spark, base), tables.product_catalog(spark, base))


_FIRST_ITEMS = "(SELECT * FROM product_catalog QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY catalog_seq) = 1)"

PRICE_DROP_EVENTS_SQL = f"""
SELECT c.date, c.itemid, i.category, i.name, c.previous_price, c.price,
       (c.previous_price - c.price) / c.previous_price * 100 AS drop_pct, c.seq
FROM (SELECT DISTINCT * FROM product_changes WHERE price < previous_price AND previous_price > 0) c
JOIN {_FIRST_ITEMS} i USING (itemid) WHERE i.category IN (SELECT category FROM watchlist)
QUALIFY row_number() OVER (PARTITION BY c.date, c.itemid ORDER BY c.price, c.seq) = 1"""

STOCK_SHARE_BY_CATEGORY_SQL = """
WITH items AS (SELECT date, category, itemid, bool_or(instock) AS s FROM listing_snapshot GROUP BY ALL)
SELECT date, category, count(*) AS listed, count(*) FILTER (s) AS in_stock, count(*) FILTER (s IS NULL) AS unknown_stock,
       count(*) FILTER (s) / nullif(count(s), 0) AS stock_share FROM items GROUP BY ALL"""

RECRAWL_PLAN_SQL = _RESPONSES_CTE + """,
days AS (SELECT DISTINCT run_date FROM page_responses),
tried AS (SELECT run_date, category, page, count(DISTINCT response_id) AS attempts,
                 arg_max(outcome, (fetched_at, response_id)) AS last_outcome, bool_or(outcome = 'ok') AS done
          FROM t GROUP BY ALL)
SELECT d.run_date, w.position, w.category, CAST(p.page AS INTEGER) AS page, coalesce(x.attempts, 0) AS attempts, x.last_outcome
FROM days d, watchlist w, range(1, 51) p(page)
LEFT JOIN tried x ON x.run_date = d.run_date AND x.category = w.category AND x.page = p.page
WHERE x.done IS NOT TRUE"""

SAME_PRODUCT_OFFERS_SQL = f"""
WITH items AS (SELECT *, list_sort(list_distinct(list_filter(string_split(lower(name), ' '), lambda x: x <> ''))) AS words
               FROM {_FIRST_ITEMS} WHERE name IS NOT NULL AND price IS NOT NULL)
SELECT category, arg_min(itemid, (price, itemid)) AS cheapest_itemid, arg_min(name, (price, itemid)) AS name,
       count(*) AS offers, min(price) AS min_price, max(price) AS max_price
FROM items WHERE len(words) > 0 GROUP BY category, words HAVING count(*) >= 2"""


_NAME_WORDS = "list_distinct(list_filter(string_split(lower(name), ' '), lambda x: x <> ''))"

RELISTED_ITEMS_SQL = f"""
WITH old AS (SELECT itemid, name, category, {_NAME_WORDS} AS words FROM {_FIRST_ITEMS} WHERE name IS NOT NULL),
new AS (
  SELECT itemid, name, {_NAME_WORDS} AS words
  FROM (SELECT itemid, arg_min(name, seq) FILTER (name IS NOT NULL) AS name FROM listing_snapshot
        WHERE itemid NOT IN (SELECT itemid FROM product_catalog) GROUP BY itemid) WHERE name IS NOT NULL),
pairs AS (
  SELECT n.itemid, n.name, o.itemid AS matched_itemid, o.name AS matched_name, o.category,
         len(list_intersect(n.words, o.words)) AS both_, len(n.words) + len(o.words) - len(list_intersect(n.words, o.words)) AS all_
  FROM new n, old o WHERE len(n.words) > 0 AND len(o.words) > 0)
SELECT itemid, name, matched_itemid, matched_name, category, both_ / all_ AS similarity, count(*) OVER (PARTITION BY itemid) AS candidates
FROM pairs WHERE 4 * both_ >= 3 * all_
QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY both_ / all_ DESC, matched_itemid) = 1"""
