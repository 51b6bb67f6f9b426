import datetime as dt

from shelfwatch import schemas
from shelfwatch.operators import listings as ls
from shelfwatch.sources import responses as rs

D = dt.date(2024, 4, 1)
T = dt.datetime(2024, 4, 1, 8)


def _responses(spark, rows):
    data = [(i, D, T, 1, "books", 1, "u", status, ctype, body, err)
            for i, (status, ctype, body, err) in enumerate(rows, start=1)]
    return spark.createDataFrame(data, schemas.PAGE_RESPONSES)


def test_triage_outcomes(spark):
    # Made-up responses covering every outcome.
    rows = [
        (200, "application/json", '{"mods":{"listItems":[{"itemId":7,"price":"1.5"},{"itemId":"8"}]}}', None),
        (200, "application/json", '{"mods":{"listItems":[]}}', None),
        (200, "text/html; charset=utf-8", "<html>", None),
        (200, "application/json", "{bad", None),
        (200, "application/json", '{"x":1}', None),
        (503, "text/html", "oops", None),
        (None, None, None, "timeout"),
        (200, None, '{"mods":{"listItems":[]}}', None),
        (200, "application/json", '[{"mods":1}]', None),
        (200, "application/json", '{"mods":{"listItems":null}}', None),
        (200, "application/json", None, None),
    ]
    got = [(r.outcome, r.n_items) for r in rs.triage(_responses(spark, rows)).orderBy("response_id").collect()]
    assert got == [("ok", 2), ("ok", 0), ("rate_limited", None), ("bad_json", None),
                   ("bad_shape", None), ("http_error", None), ("request_error", None),
                   ("no_content_type", None), ("bad_shape", None), ("bad_shape", None),
                   ("bad_json", None)]


def test_only_one_valid_json_value_is_usable(spark):
    # Made-up bodies: a usable one with text around it that only a lenient reader would accept.
    page = '{"mods":{"listItems":[]}}'
    good = [page, f" {page} ", '{"mods":{"listItems":[],"listItems":[]}}']
    bad = [f'{page},"x":2', f'{page},"end":1}} xyz', f"{page}] junk", f"{page},1", f"{page}, 1] 2", f"{page} {page}", "", " ", ","]
    rows = [(200, "application/json", body, None) for body in good + bad]
    got = [r.outcome for r in rs.triage(_responses(spark, rows)).orderBy("response_id").collect()]
    assert got == ["ok"] * len(good) + ["bad_json"] * len(bad)


def test_bodies_are_parsed_below_the_explode(spark):
    elements = rs.item_elements(_responses(spark, [(200, "application/json", "{}", None)]), every=True)
    plan = ls.typed_items(elements)._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Generate posexplode", 1)
    assert "parseJson" not in above and below.count("parseJson") == 1


def test_items_cleaned_and_rejected(spark):
    # Made-up list items: one clean, each reject reason once, absent fields.
    items = ('[{"itemId":"1","price":"10","itemSoldCntShow":"1.2K sold","discount":"35% Off",'
             '"ratingScore":"","review":""},'
             '{"itemId":null,"price":"1","review":"1"},'
             '{"itemId":"3","price":"","review":"1"},'
             '{"itemId":"4","itemSoldCntShow":"","review":"1"},'
             '{"itemId":"5","discount":"","review":"1"},'
             '{"itemId":6},'
             '{"itemId":7,"review":"2","name":"  x  ","inStock":false}]')
    body = '{"mods":{"listItems":' + items + '}}'
    typed = ls.typed_items(rs.item_elements(_responses(spark, [(200, "application/json", body, None)])))
    clean = {r.itemid: r for r in ls.listings(typed).collect()}
    assert sorted(clean) == [1, 7]
    one = clean[1]
    assert (one.price, one.itemsoldcntshow, one.discount, one.ratingscore, one.review) == (10.0, 1200, 35, 0.0, 0)
    seven = clean[7]
    assert (seven.price, seven.itemsoldcntshow, seven.discount, seven.ratingscore, seven.review,
            seven.name, seven.instock, seven.slot) == (None, 0, 0, None, 2, "  x  ", False, 6)
    rejected = sorted((r.slot, r.reason, r.raw) for r in ls.rejects(typed).collect())
    assert rejected == [(1, "missing_itemid", "null"), (2, "bad_price", '""'), (3, "bad_sold", '""'),
                        (4, "bad_discount", '""'), (5, "missing_review", None)]


def test_response_stored_twice_yields_rows_twice(spark):
    body = '{"mods":{"listItems":[{"itemId":"1","review":"1"}]}}'
    df = _responses(spark, [(200, "application/json", body, None)])
    twice = df.unionByName(df)
    assert ls.listings(ls.typed_items(rs.item_elements(twice))).count() == 2
