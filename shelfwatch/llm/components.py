"""Connected components of a link table, by repeated contraction.

Every node points to the neighbour that comes first in a fixed pseudo-random
order; links are rewritten between the nodes pointed to, and the step repeats
until none is left.  A star takes two steps whatever its size, a chain a number of
steps that grows with the logarithm of its length.  All steps are joins and
partially aggregated minima, so a node with very many links is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.session import StoredCopy


def _ranked(column: str):
    return F.struct(F.xxhash64(column).alias("rank"), F.col(column).alias("id"))


def components(links: DataFrame) -> StoredCopy:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Links may come in any direction and repeatedly; rows with a null end are ignored.
    """
    pairs = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b")
    left = StoredCopy(pairs.union(pairs.select("b", "a")).distinct(), "links")
    steps: list[StoredCopy] = []
    while True:
        nearest = left.df.groupBy("a").agg(F.min(_ranked("b")).alias("near"))
        steps.append(StoredCopy(nearest.select(
            F.col("a").alias("node"), F.least("near", _ranked("a"))["id"].alias("to")), "step"))
        one = steps[-1].df.select(F.col("node").alias("a"), F.col("to").alias("c"))
        two = steps[-1].df.select(F.col("node").alias("b"), F.col("to").alias("d"))
        moved = StoredCopy(left.df.join(one, "a").join(two, "b").where("c <> d")
                           .select(F.col("c").alias("a"), F.col("d").alias("b")).distinct(), "links")
        left.drop()
        left = moved
        if left.df.isEmpty():
            break
    found = steps[0].df
    for step in steps[1:]:
        further = step.df.select(F.col("node").alias("to"), F.col("to").alias("next"))
        found = found.join(further, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
    smallest = found.groupBy("to").agg(F.min("node").alias("component"))
    out = StoredCopy(found.join(smallest, "to").select("node", "component"), "components")
    for copy in (left, *steps):
        copy.drop()
    return out
