"""shelfwatch: a Spark-native tracker for marketplace listings.

Landed search-result pages become typed daily listing snapshots; snapshots are
diffed against a product catalog into an append-only change log of price and
cumulative sold count; the change log feeds sales reports, a gap-filled daily
panel and moving-average forecasts.  Every job is a DataFrame plan that Spark
partitions and shuffles; nothing is collected to the driver except bounded
scalars (a date range, a handful of recent dates).
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
