"""Small in-memory tables for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from shelfwatch import schemas


def day(n: int) -> dt.date:
    """January n, 2024."""
    return dt.date(2024, 1, n)


def catalog(spark, rows):
    """rows: (itemid, category, name, price, sold[, catalog_seq])"""
    out = []
    for i, r in enumerate(rows, start=1):
        itemid, category, name, price, sold = r[:5]
        seq = r[5] if len(r) > 5 else i
        out.append((itemid, category, name, price, sold, True, 0, 4.5, 10, day(1), seq))
    return spark.createDataFrame(out, schemas.PRODUCT_CATALOG)


def changes(spark, rows):
    """rows: (seq, itemid, date, sold, price, previous_price, previous_sold)"""
    return spark.createDataFrame(
        [(itemid, date, sold, price, pp, ps, seq) for seq, itemid, date, sold, price, pp, ps in rows],
        schemas.PRODUCT_CHANGES)


def snapshot(spark, rows):
    """rows: (seq, date, itemid, price, sold[, category])"""
    out = []
    for r in rows:
        seq, date, itemid, price, sold = r[:5]
        category = r[5] if len(r) > 5 else "books"
        out.append((date, category, itemid, price, sold, "n", True, 0, 0.0, 1, seq,
                    dt.datetime.combine(date, dt.time(12))))
    return spark.createDataFrame(out, schemas.LISTING_SNAPSHOT)


# A catalog and change log whose reports were worked out by hand.
CATALOG_ROWS = [
    (1, "books", "Atlas", 100.0, 10),
    (2, "books", "Novel", 50.0, 5),
    (3, "watches", "Diver", 200.0, 0),
    (4, "watches", "Field", 80.0, 7),
]

CHANGE_ROWS = [
    (1, 1, day(2), 12, 100.0, 100.0, 10),
    (2, 3, day(2), 0, 180.0, 200.0, 0),
    (3, 1, day(2), 15, 100.0, 100.0, 12),
    (4, 2, day(3), 9, 50.0, 50.0, 5),
    (5, 3, day(3), 5, 180.0, 180.0, 0),
    (6, 1, day(4), 18, 90.0, 100.0, 15),
    (7, 4, day(4), 6, 80.0, 80.0, 7),
    (8, 3, day(5), 6, 170.0, 180.0, 5),
    (9, 8, day(5), 3, 10.0, 10.0, 1),
]
