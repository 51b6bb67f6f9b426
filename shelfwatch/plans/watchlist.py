"""Watchlist jobs: keyword add/remove requests applied to the tracked keywords.

Jobs read ``watchlist`` and ``watchlist_edits`` under ``base``.
"""

from __future__ import annotations

from shelfwatch.operators import watchlist as wl
from shelfwatch.sources import tables


def watchlist_add(spark, base):
    """Tracked keywords after appending every requested new keyword."""
    return wl.add_keywords(tables.watchlist(spark, base), tables.watchlist_edits(spark, base))


def watchlist_remove(spark, base):
    """Tracked keywords after dropping every keyword a remove request names."""
    return wl.remove_keywords(tables.watchlist(spark, base), tables.watchlist_edits(spark, base))


def apply_watchlist_edits(spark, base):
    """Tracked keywords after replaying add and remove requests in time order."""
    return wl.apply_edits(tables.watchlist(spark, base), tables.watchlist_edits(spark, base))


WATCHLIST_ADD_SQL = """
WITH adds AS (
  SELECT keyword, edited_at, edit_id FROM (
    SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY edited_at, edit_id) AS rn
    FROM watchlist_edits
    WHERE lower(trim(action)) = 'add' AND keyword IS NOT NULL AND keyword <> '') WHERE rn = 1),
entries AS (
  SELECT category, 0 AS grp, position AS p, NULL::TIMESTAMP AS t, NULL::BIGINT AS e FROM watchlist
  UNION ALL
  SELECT keyword, 1, NULL, edited_at, edit_id FROM adds WHERE keyword NOT IN (SELECT category FROM watchlist))
SELECT CAST(row_number() OVER (ORDER BY grp, p, t, e) AS INTEGER) AS position, category FROM entries"""

WATCHLIST_REMOVE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY position) AS INTEGER) AS position, category FROM watchlist
WHERE category NOT IN (
  SELECT keyword FROM watchlist_edits
  WHERE lower(trim(action)) = 'remove' AND keyword IS NOT NULL AND keyword <> '')"""
