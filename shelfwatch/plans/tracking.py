"""Change tracking jobs: snapshots diffed against the catalog, catalog upkeep, audits.

Query jobs read tables under ``base`` and return DataFrames; the ``run_*``
jobs also write their results to a store folder (see
:mod:`shelfwatch.sources.store`).  The ``*_SQL`` constants state the same
results in plain SQL over tables of the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import audits as au
from shelfwatch.operators import changes as ch
from shelfwatch.operators import listings as ls
from shelfwatch.schemas import CATALOG_COLUMNS, CHANGE_COLUMNS
from shelfwatch.sources import responses as rs
from shelfwatch.sources import tables
from shelfwatch.plans.ingest import _RESPONSES_CTE

DAILY_RUN_GROUP = ["date", "position", "page"]
DAILY_RUN_WITHIN = ["fetched_at", "response_id", "slot"]


def _snapshot_and_catalog(spark, base):
    return tables.listing_snapshot(spark, base), tables.product_catalog(spark, base)


def capture_listing_changes(spark: SparkSession, base: str) -> DataFrame:
    """Price and counter changes of catalogued items across the snapshot."""
    snapshot, catalog = _snapshot_and_catalog(spark, base)
    return ch.capture_snapshot(snapshot, catalog).select(*CHANGE_COLUMNS)


def capture_changes_insert_new(spark, base):
    """Change capture that also admits new items, seeded from their first sighting."""
    snapshot, catalog = _snapshot_and_catalog(spark, base)
    return ch.capture_snapshot(snapshot, catalog, insert_new=True).select(*CHANGE_COLUMNS)


def capture_changes_legacy_nan(spark, base):
    """Change capture with the legacy comparison (a missing price never equals anything)."""
    snapshot, catalog = _snapshot_and_catalog(spark, base)
    return ch.capture_snapshot(snapshot, catalog, legacy_nan=True).select(*CHANGE_COLUMNS)


def refresh_catalog(spark, base):
    """The catalog after applying the snapshot's detected changes."""
    snapshot, catalog = _snapshot_and_catalog(spark, base)
    changes = ch.capture_snapshot(snapshot, catalog)
    return ch.refresh_catalog(catalog, changes).select(*CATALOG_COLUMNS)


def catalog_from_change_log(spark, base):
    """The catalog rebuilt by replaying the change log onto the stored rows."""
    return ch.replay_change_log(tables.product_catalog(spark, base),
                                tables.product_changes(spark, base)).select(*CATALOG_COLUMNS)


def daily_rows(responses: DataFrame) -> DataFrame:
    """Typed listing rows of landed responses, with the columns that order them."""
    typed = ls.typed_items(rs.item_elements(responses))
    return ls.listings(typed).select(*ls.LISTING_COLUMNS, "position", "page", "fetched_at")


DAILY_CHANGE_COLUMNS = ["itemid", "date", "itemsoldcntshow", "price", "previous_price",
                        "previous_sold", "response_id", "slot"]


def daily_changes(rows: DataFrame, catalog: DataFrame, insert_new: bool = False) -> DataFrame:
    """Changes of typed rows in (date, position, page, fetched_at, response_id, slot) order.

    The order columns are kept next to the change columns.
    """
    out = ch.capture(rows, catalog, DAILY_RUN_GROUP, DAILY_RUN_WITHIN, insert_new)
    return out.select(*DAILY_CHANGE_COLUMNS, "position", "page", "fetched_at")


def daily_tracking_run(spark, base):
    """Landed responses to typed listings to change-log rows, end to end."""
    rows = daily_rows(tables.page_responses(spark, base))
    return daily_changes(rows, tables.product_catalog(spark, base)).select(*DAILY_CHANGE_COLUMNS)


def duplicate_catalog_items(spark, base):
    """Items stored more than once in the catalog."""
    return au.duplicate_catalog_items(tables.product_catalog(spark, base))


def unmatched_change_items(spark, base):
    """Change-log items without a catalog row."""
    return au.unmatched_change_items(tables.product_changes(spark, base),
                                     tables.product_catalog(spark, base))


def uncatalogued_snapshot_items(spark, base):
    """Snapshot items without a catalog row."""
    snapshot, catalog = _snapshot_and_catalog(spark, base)
    return au.uncatalogued_snapshot_items(snapshot, catalog)


def snapshot_item_repeats(spark, base):
    """Items listed more than once on one crawl day."""
    return au.snapshot_item_repeats(tables.listing_snapshot(spark, base))


def dedup_change_log(spark, base):
    """The change log without replayed copies."""
    return au.dedup_change_log(tables.product_changes(spark, base)).select(*CHANGE_COLUMNS)


# ---------------------------------------------------------------- the same results in SQL

_SEED_CTE = """
WITH seed AS (
  SELECT itemid, price AS seed_price, itemsoldcntshow AS seed_sold FROM (
    SELECT *, row_number() OVER (PARTITION BY itemid ORDER BY catalog_seq) AS rn FROM product_catalog)
  WHERE rn = 1),
ordered AS (
  SELECT s.*, lag(price) OVER w AS lag_price, lag(itemsoldcntshow) OVER w AS lag_sold,
         row_number() OVER w AS rn
  FROM listing_snapshot s WINDOW w AS (PARTITION BY itemid ORDER BY date, seq)),
cmp AS (
  SELECT o.*, c.itemid IS NOT NULL AS catalogued,
         CASE WHEN o.rn = 1 THEN c.seed_price ELSE o.lag_price END AS prev_price,
         CASE WHEN o.rn = 1 THEN c.seed_sold ELSE o.lag_sold END AS prev_sold
  FROM ordered o LEFT JOIN seed c USING (itemid))
"""

CAPTURE_LISTING_CHANGES_SQL = _SEED_CTE + """
SELECT itemid, date, itemsoldcntshow, price, prev_price AS previous_price, prev_sold AS previous_sold, seq
FROM cmp WHERE catalogued
  AND (price IS DISTINCT FROM prev_price OR itemsoldcntshow IS DISTINCT FROM prev_sold)"""

CAPTURE_CHANGES_INSERT_NEW_SQL = _SEED_CTE + """
SELECT itemid, date, itemsoldcntshow, price, prev_price AS previous_price, prev_sold AS previous_sold, seq
FROM cmp WHERE (catalogued OR rn > 1)
  AND (price IS DISTINCT FROM prev_price OR itemsoldcntshow IS DISTINCT FROM prev_sold)"""

CAPTURE_CHANGES_LEGACY_NAN_SQL = _SEED_CTE + """
SELECT itemid, date, itemsoldcntshow, price, prev_price AS previous_price, prev_sold AS previous_sold, seq
FROM cmp WHERE catalogued
  AND (itemsoldcntshow IS DISTINCT FROM prev_sold OR price IS NULL OR prev_price IS NULL
       OR price <> prev_price)"""

REFRESH_CATALOG_SQL = _SEED_CTE + """,
changes AS (
  SELECT * FROM cmp WHERE catalogued
    AND (price IS DISTINCT FROM prev_price OR itemsoldcntshow IS DISTINCT FROM prev_sold)),
latest AS (
  SELECT itemid, price AS new_price, itemsoldcntshow AS new_sold FROM (
    SELECT *, row_number() OVER (PARTITION BY itemid ORDER BY date DESC, seq DESC) AS r FROM changes)
  WHERE r = 1)
SELECT c.itemid, c.category, c.name,
       CASE WHEN l.itemid IS NOT NULL THEN l.new_price ELSE c.price END AS price,
       CASE WHEN l.itemid IS NOT NULL THEN l.new_sold ELSE c.itemsoldcntshow END AS itemsoldcntshow,
       c.instock, c.discount, c.ratingscore, c.review, c.date, c.catalog_seq
FROM product_catalog c LEFT JOIN latest l USING (itemid)"""

CATALOG_FROM_CHANGE_LOG_SQL = """
WITH latest AS (
  SELECT itemid, price AS new_price, itemsoldcntshow AS new_sold FROM (
    SELECT *, row_number() OVER (PARTITION BY itemid ORDER BY seq DESC) AS r FROM product_changes)
  WHERE r = 1)
SELECT c.itemid, c.category, c.name,
       CASE WHEN l.itemid IS NOT NULL THEN l.new_price ELSE c.price END AS price,
       CASE WHEN l.itemid IS NOT NULL THEN l.new_sold ELSE c.itemsoldcntshow END AS itemsoldcntshow,
       c.instock, c.discount, c.ratingscore, c.review, c.date, c.catalog_seq
FROM product_catalog c LEFT JOIN latest l USING (itemid)"""

DUPLICATE_CATALOG_ITEMS_SQL = """
SELECT itemid, COUNT(*) AS copies, min(catalog_seq) AS first_catalog_seq,
       arg_min(category, catalog_seq) AS first_category,
       (SELECT price FROM product_catalog p2 WHERE p2.itemid = p.itemid ORDER BY catalog_seq LIMIT 1) AS first_price,
       COUNT(DISTINCT category) AS categories, COUNT(DISTINCT price) AS prices
FROM product_catalog p GROUP BY itemid HAVING COUNT(*) >= 2"""

UNMATCHED_CHANGE_ITEMS_SQL = """
SELECT itemid, COUNT(*) AS change_rows, min(date) AS first_date, max(date) AS last_date
FROM product_changes WHERE itemid NOT IN (SELECT itemid FROM product_catalog) GROUP BY itemid"""

UNCATALOGUED_SNAPSHOT_ITEMS_SQL = """
SELECT itemid, COUNT(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       COUNT(DISTINCT category) AS categories
FROM listing_snapshot WHERE itemid NOT IN (SELECT itemid FROM product_catalog) GROUP BY itemid"""

SNAPSHOT_ITEM_REPEATS_SQL = """
SELECT date, itemid, COUNT(*) AS rows, COUNT(DISTINCT seq) AS distinct_rows,
       COUNT(DISTINCT category) AS categories, COUNT(DISTINCT price) AS prices,
       COUNT(DISTINCT itemsoldcntshow) AS counters
FROM listing_snapshot GROUP BY date, itemid HAVING COUNT(*) > 1"""

DEDUP_CHANGE_LOG_SQL = "SELECT DISTINCT * FROM product_changes"

DAILY_TRACKING_RUN_SQL = _RESPONSES_CTE + """,
seed AS (
  SELECT itemid, price AS seed_price, itemsoldcntshow AS seed_sold FROM (
    SELECT *, row_number() OVER (PARTITION BY itemid ORDER BY catalog_seq) AS rn FROM product_catalog)
  WHERE rn = 1),
rows_ AS (
  SELECT itemid_v AS itemid, date, position, page, fetched_at, response_id, slot,
         price_v AS price, sold_out AS itemsoldcntshow
  FROM typed WHERE reason IS NULL),
ordered AS (
  SELECT r.*, lag(price) OVER w AS lag_price, lag(itemsoldcntshow) OVER w AS lag_sold,
         row_number() OVER w AS rn
  FROM rows_ r
  WINDOW w AS (PARTITION BY itemid ORDER BY date, position, page, fetched_at, response_id, slot)),
cmp AS (
  SELECT o.*, CASE WHEN o.rn = 1 THEN c.seed_price ELSE o.lag_price END AS prev_price,
         CASE WHEN o.rn = 1 THEN c.seed_sold ELSE o.lag_sold END AS prev_sold
  FROM ordered o JOIN seed c USING (itemid))
SELECT itemid, date, itemsoldcntshow, price, prev_price AS previous_price, prev_sold AS previous_sold,
       response_id, slot
FROM cmp WHERE price IS DISTINCT FROM prev_price OR itemsoldcntshow IS DISTINCT FROM prev_sold"""


NIGHTLY_REFRESH_SQL = f"""
WITH changes AS ({DAILY_TRACKING_RUN_SQL}),
grown AS (
  SELECT date, itemid, itemsoldcntshow, price, previous_sold, 0 AS appended, seq, NULL AS place FROM product_changes
  UNION ALL
  SELECT c.date, itemid, itemsoldcntshow, price, previous_sold, 1, 0, (r.position, r.page, r.fetched_at, response_id, slot)
  FROM changes c JOIN (SELECT DISTINCT response_id, position, page, fetched_at FROM page_responses) r USING (response_id)),
facts AS (
  SELECT *, itemsoldcntshow - previous_sold AS sold FROM grown
  QUALIFY row_number() OVER (PARTITION BY date, itemid ORDER BY appended, seq, place) = 1),
cat AS (SELECT itemid, arg_min(category, catalog_seq) AS category FROM product_catalog GROUP BY itemid)
SELECT date, category, sum(sold) AS diff_sales, coalesce(sum(price * sold), 0) AS revenue, avg(price) AS price
FROM facts JOIN cat USING (itemid) WHERE sold >= 0 AND category IS NOT NULL GROUP BY date, category"""

LATE_LOAD_CORRECTIONS_SQL = """
WITH seed AS (
  SELECT itemid, price AS seed_price, itemsoldcntshow AS seed_sold FROM product_catalog
  QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY catalog_seq) = 1),
snap AS (SELECT DISTINCT s.*, seed_price, seed_sold FROM listing_snapshot s JOIN seed USING (itemid)),
compared AS (
  SELECT seq, itemid, date, price, itemsoldcntshow,
         CASE WHEN row_number() OVER t = 1 THEN seed_price ELSE lag(price) OVER t END AS tp,
         CASE WHEN row_number() OVER t = 1 THEN seed_sold ELSE lag(itemsoldcntshow) OVER t END AS ts,
         CASE WHEN row_number() OVER l = 1 THEN seed_price ELSE lag(price) OVER l END AS lp,
         CASE WHEN row_number() OVER l = 1 THEN seed_sold ELSE lag(itemsoldcntshow) OVER l END AS ls
  FROM snap WINDOW t AS (PARTITION BY itemid ORDER BY date, seq),
                   l AS (PARTITION BY itemid ORDER BY CAST(loaded_at AS DATE), date, seq)),
judged AS (
  SELECT *, price IS DISTINCT FROM tp OR itemsoldcntshow IS DISTINCT FROM ts AS is_true,
         price IS DISTINCT FROM lp OR itemsoldcntshow IS DISTINCT FROM ls AS is_logged FROM compared)
SELECT seq, itemid, date, CASE WHEN NOT is_logged THEN 'add' WHEN NOT is_true THEN 'withdraw' ELSE 'correct' END AS action,
       CASE WHEN is_true THEN tp END AS previous_price, CASE WHEN is_true THEN ts END AS previous_sold,
       CASE WHEN is_logged THEN lp END AS logged_previous_price, CASE WHEN is_logged THEN ls END AS logged_previous_sold
FROM judged WHERE is_true <> is_logged OR (is_true AND (tp IS DISTINCT FROM lp OR ts IS DISTINCT FROM ls))"""

BOOTSTRAP_TRACKING_SQL = _RESPONSES_CTE + """,
ordered AS (
  SELECT *, row_number() OVER w AS rn, lag(price_v) OVER w AS lag_price, lag(sold_out) OVER w AS lag_sold,
         row_number() OVER (PARTITION BY itemid_v ORDER BY date DESC, position DESC, page DESC, fetched_at DESC, response_id DESC, slot DESC) AS back
  FROM typed WHERE reason IS NULL
  WINDOW w AS (PARTITION BY itemid_v ORDER BY date, position, page, fetched_at, response_id, slot))
SELECT f.itemid_v AS itemid, f.category, f.name, l.price_v AS price, l.sold_out AS itemsoldcntshow, f.instock, f.discount_out AS discount,
       f.rating_out AS ratingscore, f.review_out AS review, f.date, c.changes
FROM ordered f JOIN ordered l ON l.itemid_v = f.itemid_v AND f.rn = 1 AND l.back = 1
JOIN (SELECT itemid_v, count(*) FILTER (rn > 1 AND (price_v IS DISTINCT FROM lag_price OR sold_out IS DISTINCT FROM lag_sold)) AS changes
      FROM ordered GROUP BY itemid_v) c ON c.itemid_v = f.itemid_v"""
