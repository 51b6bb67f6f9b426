"""Every job with an SQL statement of its result returns the same rows as that SQL (run by DuckDB)."""

import os

import pytest

from shelfwatch.plans import forecasting, ingest, reporting, tracking, watchlist
from shelfwatch.streaming import changes as change_stream
from tests.compare import assert_same_rows

MODULES = [ingest, tracking, reporting, forecasting, watchlist]


def _cases():
    out = []
    for mod in MODULES:
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if hasattr(mod, name):
                    out.append(pytest.param(mod, name, id=f"{mod.__name__.rsplit('.', 1)[1]}.{name}"))
    return out


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("mod,name", _cases())
def test_job_matches_sql(spark, data_root, dataset, mod, name):
    base = os.path.join(data_root, dataset)
    df = getattr(mod, name)(spark, base)
    assert_same_rows(df, getattr(mod, name.upper() + "_SQL"), base)


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_change_stream_matches_sql(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    assert_same_rows(change_stream.track_changes_stream(spark, base),
                     change_stream.TRACK_CHANGES_STREAM_SQL, base)


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_ingest_stream_matches_batch_sql(spark, data_root, dataset):
    from shelfwatch.streaming.ingest import ingest_pages_stream
    base = os.path.join(data_root, dataset)
    assert_same_rows(ingest_pages_stream(spark, base), ingest.INGEST_LISTING_PAGES_SQL, base)
