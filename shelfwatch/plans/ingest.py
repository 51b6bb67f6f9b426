"""Crawl and ingest jobs: requests to make, landed responses to typed listings.

Jobs read ``watchlist`` or ``page_responses`` under ``base``.  The ``*_SQL``
constants state the same results in plain SQL over tables of the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.functions.text import DEFAULT_URL_TEMPLATE
from shelfwatch.operators import listings as ls
from shelfwatch.operators import watchlist as wl
from shelfwatch.plans import settings
from shelfwatch.sources import responses as rs
from shelfwatch.sources import tables


def page_requests(spark: SparkSession, base: str, pages: int = settings.PAGES_PER_KEYWORD,
                  url_template: str = DEFAULT_URL_TEMPLATE) -> DataFrame:
    """One crawl request per watched keyword and result page."""
    return wl.page_requests(tables.watchlist(spark, base), pages, url_template).select(
        "position", "category", "page", "url")


def triage_responses(spark, base):
    """Every landed response classified by whether and why it yields listings."""
    return rs.triage(tables.page_responses(spark, base)).select(
        "response_id", "run_date", "category", "page", "outcome", "n_items")


def crawl_outcomes_by_day(spark, base):
    """Crawl health: responses and list items per day, keyword and outcome."""
    return rs.outcomes_by_day(rs.triage(tables.page_responses(spark, base)))


def extract_listings(spark, base):
    """List items of usable responses as raw text fields."""
    return rs.raw_fields(rs.item_elements(tables.page_responses(spark, base)))


def _typed(spark, base, legacy=False):
    return ls.typed_items(rs.item_elements(tables.page_responses(spark, base)), legacy_sold=legacy)


def ingest_listing_pages(spark, base):
    """Typed listing rows, one per clean list item of every usable response."""
    return ls.listings(_typed(spark, base)).select(*ls.LISTING_COLUMNS)


def ingest_listing_pages_legacy(spark, base):
    """Typed listing rows with the legacy sold-counter reading."""
    return ls.listings(_typed(spark, base, legacy=True)).select(*ls.LISTING_COLUMNS)


def listing_rejects(spark, base):
    """Quarantine: list items that cannot become typed listings, with the first reason."""
    return ls.rejects(_typed(spark, base))


def sold_count_parse(spark, base):
    """Each distinct sold-counter text with its count, corrected and legacy values."""
    return ls.sold_text_audit(rs.item_elements(tables.page_responses(spark, base)))


# ---------------------------------------------------------------- the same results in SQL

_RESPONSES_CTE = r"""
WITH r AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.mods.listItems') END AS arr
  FROM page_responses),
t AS (
  SELECT *,
    CASE WHEN status IS NULL OR error IS NOT NULL THEN 'request_error'
         WHEN status <> 200 THEN 'http_error'
         WHEN content_type IS NULL THEN 'no_content_type'
         WHEN starts_with(content_type, 'text/html') THEN 'rate_limited'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
         WHEN arr IS NULL OR json_type(arr) <> 'ARRAY' THEN 'bad_shape'
         ELSE 'ok' END AS outcome
  FROM r),
it AS (
  SELECT t.response_id, t.run_date, t.category, t.position, t.page, t.fetched_at, s.slot,
         json_extract(t.arr, '$[' || s.slot || ']') AS e
  FROM t, LATERAL (SELECT CAST(unnest(range(CAST(json_array_length(t.arr) AS BIGINT))) AS INTEGER) AS slot) s
  WHERE t.outcome = 'ok'),
raw AS (
  SELECT response_id, slot, run_date AS date, category, position, page, fetched_at,
         json_extract_string(e, '$.itemId') AS item_id,
         json_extract_string(e, '$.price') AS price,
         json_extract_string(e, '$.itemSoldCntShow') AS sold_text,
         json_extract_string(e, '$.name') AS name,
         TRY_CAST(json_extract(e, '$.inStock') AS BOOLEAN) AS instock,
         json_extract_string(e, '$.discount') AS discount_text,
         json_extract_string(e, '$.ratingScore') AS rating_text,
         json_extract_string(e, '$.review') AS review_text,
         json_type(e, '$.itemSoldCntShow') AS sold_type,
         e
  FROM it),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(item_id, '-?[0-9]+') THEN TRY_CAST(item_id AS BIGINT) END AS itemid_v,
    CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(price) AS DOUBLE) END AS price_v,
    CASE WHEN regexp_full_match(sold_text, '([0-9]+(?:\.[0-9]+)?)([KM]?) sold')
         THEN CAST(round(CAST(regexp_extract(sold_text, '([0-9]+(?:\.[0-9]+)?)([KM]?) sold', 1) AS DECIMAL(30,6))
                         * CASE regexp_extract(sold_text, '([0-9]+(?:\.[0-9]+)?)([KM]?) sold', 2)
                             WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END, 0) AS BIGINT) END AS sold_v,
    CASE WHEN regexp_full_match(trim(replace(replace(replace(sold_text, '.', ''), 'K sold', '00'), ' sold', '')), '-?[0-9]+')
         THEN TRY_CAST(trim(replace(replace(replace(sold_text, '.', ''), 'K sold', '00'), ' sold', '')) AS BIGINT) END AS sold_legacy_v,
    CASE WHEN regexp_full_match(discount_text, '([0-9]+)% Off')
         THEN TRY_CAST(regexp_extract(discount_text, '([0-9]+)% Off', 1) AS INTEGER) END AS discount_v
  FROM raw),
typed AS (
  SELECT *,
    CASE WHEN itemid_v IS NULL THEN 'missing_itemid'
         WHEN price IS NOT NULL AND price_v IS NULL THEN 'bad_price'
         WHEN sold_text IS NOT NULL AND sold_v IS NULL THEN 'bad_sold'
         WHEN discount_text IS NOT NULL AND discount_v IS NULL THEN 'bad_discount'
         WHEN review_text IS NULL THEN 'missing_review' END AS reason,
    CASE WHEN sold_text IS NULL THEN 0 ELSE sold_v END AS sold_out,
    CASE WHEN sold_text IS NULL THEN 0 ELSE sold_legacy_v END AS sold_legacy_out,
    CASE WHEN discount_text IS NULL THEN 0 ELSE discount_v END AS discount_out,
    CASE WHEN rating_text = '' THEN 0.0
         WHEN regexp_full_match(rating_text, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(rating_text) AS DOUBLE) END AS rating_out,
    CASE WHEN review_text = '' THEN 0
         WHEN regexp_full_match(review_text, '-?[0-9]+') THEN TRY_CAST(review_text AS BIGINT) END AS review_out
  FROM parsed)
"""

TRIAGE_RESPONSES_SQL = _RESPONSES_CTE + """
SELECT response_id, run_date, category, page, outcome,
       CASE WHEN outcome = 'ok' THEN CAST(json_array_length(arr) AS INTEGER) END AS n_items
FROM t"""

CRAWL_OUTCOMES_BY_DAY_SQL = _RESPONSES_CTE + """
SELECT run_date, category, outcome, COUNT(*) AS responses,
       CAST(COALESCE(SUM(CASE WHEN outcome = 'ok' THEN json_array_length(arr) END), 0) AS BIGINT) AS items
FROM t GROUP BY run_date, category, outcome"""

EXTRACT_LISTINGS_SQL = _RESPONSES_CTE + """
SELECT response_id, slot, date, category, item_id, price, sold_text, name, instock,
       discount_text, rating_text, review_text FROM raw"""

INGEST_LISTING_PAGES_SQL = _RESPONSES_CTE + """
SELECT response_id, slot, date, category, itemid_v AS itemid, price_v AS price,
       sold_out AS itemsoldcntshow, name, instock, discount_out AS discount,
       rating_out AS ratingscore, review_out AS review
FROM typed WHERE reason IS NULL"""

INGEST_LISTING_PAGES_LEGACY_SQL = _RESPONSES_CTE + """
SELECT response_id, slot, date, category, itemid_v AS itemid, price_v AS price,
       sold_legacy_out AS itemsoldcntshow, name, instock, discount_out AS discount,
       rating_out AS ratingscore, review_out AS review
FROM (SELECT * REPLACE (
        CASE WHEN itemid_v IS NULL THEN 'missing_itemid'
             WHEN price IS NOT NULL AND price_v IS NULL THEN 'bad_price'
             WHEN sold_text IS NOT NULL AND sold_legacy_v IS NULL THEN 'bad_sold'
             WHEN discount_text IS NOT NULL AND discount_v IS NULL THEN 'bad_discount'
             WHEN review_text IS NULL THEN 'missing_review' END AS reason)
      FROM typed)
WHERE reason IS NULL"""

LISTING_REJECTS_SQL = _RESPONSES_CTE + """
SELECT response_id, slot, date, category, itemid_v AS itemid, reason,
       CAST(json_extract(e, '$.' || CASE reason WHEN 'missing_itemid' THEN 'itemId'
                                                WHEN 'bad_price' THEN 'price'
                                                WHEN 'bad_sold' THEN 'itemSoldCntShow'
                                                WHEN 'bad_discount' THEN 'discount'
                                                ELSE 'review' END) AS VARCHAR) AS raw
FROM typed WHERE reason IS NOT NULL"""

SOLD_COUNT_PARSE_SQL = _RESPONSES_CTE + """
SELECT sold_text, COUNT(*) AS occurrences, any_value(sold_v) AS sold, any_value(sold_legacy_v) AS sold_legacy
FROM typed WHERE sold_type = 'VARCHAR' GROUP BY sold_text"""
