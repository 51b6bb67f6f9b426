"""Input that is legal but rare: each item is read or rejected, and no item stops a run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwatch.functions import cleaning as cl
from shelfwatch.operators.ranking import global_row_number
from shelfwatch.schemas import PAGE_RESPONSES
from shelfwatch.sources import responses as rs


@pytest.mark.parametrize("body, outcome", [
    ('{"mods":{"listItems":[]}} xyz', "bad_json"),
    ('{"mods":{"listItems":[]}}}', "bad_json"),
    ('{"mods":{"listItems":[]},"a":1,"a":2}', "ok"),
    ('  {"mods":{"listItems":[]}}\n', "ok"),
    ("null", "bad_shape"),
    ("", "bad_json"),
])
def test_json_validity(spark, body, outcome):
    row = (1, dt.date(2024, 1, 1), None, 1, "books", 1, "u", 200, "application/json", body, None)
    assert rs.triage(spark.createDataFrame([row], PAGE_RESPONSES)).first()["outcome"] == outcome


def test_counts_too_large_are_no_counts(spark):
    texts = ["99999999999999999999 sold", "9" * 40 + "K sold", "9999999999999999M sold", "1.5K sold"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(cl.sold_count(F.col("t"))).collect()] == [None, None, None, 1500]


def test_mean_has_double_precision(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (2.0,)], "p double")
    assert df.select(cl.money_mean("p")).first()[0] == 4 / 3


def test_global_ranks_of_many_wide_rows(spark):
    n = 2_000_000
    rows = spark.range(n).select(F.xxhash64("id").alias("key"), "id", F.repeat(F.md5(F.col("id").cast("string")), 3).alias("wide"))
    ranked = global_row_number(rows, [F.col("key"), F.col("id")])
    found = ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank"), F.max(F.length("wide"))).first()
    assert tuple(found)[:3] == (n, 1, n)
