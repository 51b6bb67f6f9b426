"""Rankings: per-group top-k and a distributed global row number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.session import checkpointed

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1..k.

    ``row_number() <= k`` is planned as a WindowGroupLimit: each task keeps
    only its local top k per group before the shuffle, so a huge group
    sends k rows per task, not all of its rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def global_row_number(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` without a single-task window.

    The rows are range-partitioned and sorted, each row gets its position in
    its partition, and a per-partition offset (one row per partition, so
    bounded by the partition count and broadcast) turns it into a global
    position.  The sorted rows are stored with their positions, and offsets
    and ranks are both read from that copy: sorting twice could draw the
    borders between partitions differently.  ``order`` must be a total order.
    """
    ordered = checkpointed(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    offsets = (ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_n").over(Window.orderBy("_part")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select("_part", "_offset"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (ordered.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, (F.col("_offset") + local + 1).cast("int"))
            .drop("_mid", "_part", "_offset"))
