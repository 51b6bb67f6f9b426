"""Random small inputs against plain sequential versions of the same rules."""

import datetime as dt
import random

import pandas as pd
import pytest

from shelfwatch.operators import changes as ch
from shelfwatch.operators import panel as pn
from tests.builders import catalog, changes, snapshot


def sequential_capture(snap_rows, cat_rows):
    """Row-by-row change capture: compare with the running state, then take the row's values."""
    state = {}
    for itemid, _, _, price, sold, seq in sorted(cat_rows, key=lambda r: r[5]):
        state.setdefault(itemid, (price, sold))
    out = []
    for seq, date, itemid, price, sold in sorted(snap_rows, key=lambda r: (r[1], r[0])):
        if itemid not in state:
            continue
        prev_price, prev_sold = state[itemid]
        if price != prev_price or sold != prev_sold:
            out.append((itemid, seq, price, sold, prev_price, prev_sold))
        state[itemid] = (price, sold)
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", range(4))
def test_capture_matches_sequential(spark, seed):
    rnd = random.Random(seed)
    snap_rows, seq = [], 0
    for d in range(1, 6):
        for _ in range(rnd.randint(3, 12)):
            seq += 1
            row = (seq, dt.date(2024, 4, d), rnd.choice([1, 1, 1, 2, 3, 9]),
                   rnd.choice([10.0, 12.0, None]), rnd.choice([5, 6]))
            snap_rows.append(row)
            if rnd.random() < 0.2:
                snap_rows.append(row)  # identical copy, same seq
    rnd.shuffle(snap_rows)
    cat_rows = [(1, "a", "x", 10.0, 5, 2), (1, "b", "x", 99.0, 1, 1), (2, "a", "y", None, 6, 3),
                (3, "b", "z", 12.0, 5, 4)]
    cat = catalog(spark, cat_rows)
    snap = snapshot(spark, snap_rows)
    want = sequential_capture(snap_rows, cat_rows)
    for width in (1, 4, 1 << 20):
        got = ch.capture_snapshot(snap, cat, bucket_width=width).select(
            "itemid", "seq", "price", "itemsoldcntshow", "previous_price", "previous_sold").collect()
        assert sorted(map(tuple, got), key=repr) == want


def pandas_panel(log_rows):
    """Per item: every calendar day, left-joined to the log, forward- then back-filled."""
    df = pd.DataFrame(log_rows, columns=["seq", "itemid", "date", "itemsoldcntshow", "price",
                                         "previous_price", "previous_sold"])
    days = pd.date_range(df["date"].min(), df["date"].max()).date
    out = []
    for itemid, part in df.groupby("itemid"):
        grid = pd.DataFrame({"date": days, "itemid": itemid})
        merged = grid.merge(part, on=["date", "itemid"], how="left")
        merged = merged.sort_values(["date", "seq"], na_position="first")
        cols = ["itemsoldcntshow", "price", "previous_price", "previous_sold"]
        merged[cols] = merged[cols].ffill().bfill()
        out.append(merged)
    full = pd.concat(out)
    rows = []
    for r in full.itertuples(index=False):
        vals = [None if pd.isna(v) else float(v) for v in (r.itemsoldcntshow, r.price,
                                                           r.previous_price, r.previous_sold)]
        rows.append((int(r.itemid), r.date, *vals, None if pd.isna(r.seq) else int(r.seq)))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("seed", range(3))
def test_panel_matches_pandas_fill(spark, seed):
    rnd = random.Random(100 + seed)
    log_rows, seq = [], 0
    for _ in range(40):
        seq += 1
        day = dt.date(2024, 1, rnd.randint(1, 9))
        price = rnd.choice([5.0, 7.5, None])
        log_rows.append((seq, rnd.choice([1, 1, 2, 3]), day, rnd.randint(0, 50), price,
                         rnd.choice([5.0, None]), rnd.randint(0, 50)))
    cat = catalog(spark, [(1, "a", "x", 1.0, 0), (2, "b", "y", 1.0, 0)])
    want = pandas_panel(log_rows)
    for width in (2, 1 << 20):
        got = pn.build_panel(changes(spark, log_rows), cat, bucket_width=width).select(
            "itemid", "date", "itemsoldcntshow", "price", "previous_price", "previous_sold", "seq").collect()
        norm = sorted(((r[0], r[1], *[None if v is None else float(v) for v in r[2:6]], r[6]) for r in got),
                      key=repr)
        assert norm == want


def test_generic_fill_gaps_matches_pandas(spark):
    from shelfwatch.operators.sequence import fill_gaps, seq_bucket
    rnd = random.Random(7)
    rows = [(k, i, rnd.choice([None, None, rnd.randint(0, 9)])) for k in (1, 2, 3) for i in range(30)]
    df = spark.createDataFrame(rows, "k bigint, i bigint, v bigint").withColumn("g", seq_bucket("i", 4))
    got = sorted(tuple(r) for r in fill_gaps(df, "k", ["g"], ["i"], ["v"]).select("k", "i", "v").collect())
    pdf = pd.DataFrame(rows, columns=["k", "i", "v"]).sort_values(["k", "i"])
    pdf["v"] = pdf.groupby("k")["v"].transform(lambda s: s.ffill().bfill())
    want = sorted((int(k), int(i), None if pd.isna(v) else int(v)) for k, i, v in pdf.itertuples(index=False))
    assert got == want
