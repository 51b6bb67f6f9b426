"""Watchlist jobs against a plain replay of the edits, one request at a time."""

import datetime as dt
import os
import urllib.parse

import pytest

from shelfwatch import schemas
from shelfwatch.functions.text import DEFAULT_URL_TEMPLATE
from shelfwatch.operators import watchlist as wl


def replay(watch, edits, use_add=True, use_remove=True):
    tracked = [c for _, c in sorted(watch)]
    for _, _, action, keyword in sorted(edits, key=lambda e: (e[1], e[0])):
        act = (action or "").strip().lower()
        if keyword is None or keyword == "":
            continue
        if act == "add" and use_add and keyword not in tracked:
            tracked.append(keyword)
        elif act == "remove" and use_remove and keyword in tracked:
            tracked.remove(keyword)
    return [(i, c) for i, c in enumerate(tracked, start=1)]


def _rows(df):
    return [tuple(r) for r in df.orderBy("position").collect()]


def _tables(spark, base):
    w = spark.read.parquet(os.path.join(base, "watchlist.parquet"))
    e = spark.read.parquet(os.path.join(base, "watchlist_edits.parquet"))
    return w, e


@pytest.mark.parametrize("dataset", ["odd", "sf0.01", "sf0.1"])
def test_edits_match_replay(spark, data_root, dataset):
    w, e = _tables(spark, os.path.join(data_root, dataset))
    watch = [tuple(r) for r in w.collect()]
    edits = [tuple(r) for r in e.collect()]
    assert _rows(wl.apply_edits(w, e)) == replay(watch, edits)
    assert _rows(wl.add_keywords(w, e)) == replay(watch, edits, use_remove=False)
    assert _rows(wl.remove_keywords(w, e)) == replay(watch, edits, use_add=False)


def test_edits_odd_sequences(spark):
    # Made-up keyword edits: re-adds after removes, case and blank variants, nulls.
    t = dt.datetime(2024, 1, 1)
    watch = [(1, "a"), (2, "b"), (3, "c")]
    edits = [(1, t, "remove", "a"), (2, t, "ADD ", "a"), (3, t, "add", "d"), (4, t, None, "e"),
             (5, t + dt.timedelta(1), "remove", "d"), (6, t + dt.timedelta(2), "add", "d"),
             (7, t + dt.timedelta(2), "add", "B"), (8, t, "add", ""), (9, t, "add", None),
             (10, t, "remove", "zz"), (11, t + dt.timedelta(3), "add", "b"), (12, t, "add", "  ")]
    w = spark.createDataFrame(watch, schemas.WATCHLIST)
    e = spark.createDataFrame(edits, schemas.WATCHLIST_EDITS)
    assert _rows(wl.apply_edits(w, e)) == replay(watch, edits)


def test_page_requests(spark, data_root):
    w = spark.read.parquet(os.path.join(data_root, "sf0.01", "watchlist.parquet"))
    got = wl.page_requests(w, 50, DEFAULT_URL_TEMPLATE).collect()
    assert len(got) == 50 * w.count()
    for r in got:
        want = DEFAULT_URL_TEMPLATE.replace("{page}", str(r.page)).replace(
            "{keyword}", urllib.parse.quote_plus(r.category, safe="-_.~"))
        assert r.url == want
    assert sorted({r.page for r in got}) == list(range(1, 51))
