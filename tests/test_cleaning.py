from pyspark.sql import functions as F

from shelfwatch.functions import cleaning as cl
from shelfwatch.functions.text import figure_text, form_encode


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_sold_count_corrected(spark):
    got = _eval(spark, ["87 sold", "1.2K sold", "5K sold", "1.25K sold", "2.1M sold", "", None,
                        "12 Sold", "1.2345K sold"], cl.sold_count)
    assert got == [87, 1200, 5000, 1250, 2100000, None, None, None, 1235]


def test_sold_count_legacy(spark):
    got = _eval(spark, ["87 sold", "1.2K sold", "5K sold", "1.25K sold", "1.2M sold", "", None],
                cl.sold_count_legacy)
    assert got == [87, 1200, 500, 12500, None, None, None]


def test_discount(spark):
    assert _eval(spark, ["35% Off", "5% Off", "", "35%", None], cl.discount_pct) == [35, 5, None, None, None]


def test_numbers(spark):
    assert _eval(spark, ["1.5", "2879.00", "", "abc", " 12 ", "np.float64(4.4)"], cl.number) == \
        [1.5, 2879.0, None, None, 12.0, None]
    assert _eval(spark, ["12", "-3", "1.0", "", "x"], cl.integer) == [12, -3, None, None, None]


def test_empty_as_zero(spark):
    got = _eval(spark, ["", None, "7"], lambda c: cl.empty_as_zero(c, cl.integer(c)))
    assert got == [0, None, 7]


def test_form_encode_matches_html_form_rules(spark):
    import urllib.parse
    words = ["wireless earbuds", "café mugs", "USB Hubs", "a*b~c", "x&y=z", "100% cotton/blend"]
    got = _eval(spark, words, form_encode)
    assert got == [urllib.parse.quote_plus(w, safe="-_.~") for w in words]


def test_figure_text(spark):
    df = spark.createDataFrame([(1234567.891,), (-1234.5,), (None,), (0.0,)], "v double")
    got = [r[0] for r in df.select(figure_text(F.col("v"))).collect()]
    assert got == ["1,234,567.89", "-1,234.50", "Not Available", "0.00"]
