"""Market views match their SQL on regular and on irregular tables."""

import os

import pytest

from shelfwatch.plans import market
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["price_drop_events", "stock_share_by_category", "recrawl_plan", "same_product_offers"])
def test_market_view(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    found = getattr(market, name)(spark, base)
    if name == "recrawl_plan":
        assert found.filter("url is null").isEmpty()
        found = found.drop("url")
    assert_same_rows(found, getattr(market, f"{name.upper()}_SQL"), base)
