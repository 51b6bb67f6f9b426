"""Ordered per-key operators that stay balanced when one key is huge.

Change capture compares every listing row with the row before it of the same
item, and the daily panel fills gaps from neighbouring rows of the same item.
Both are "previous row in order" problems.  A plain window partitioned by the
item would put every row of a hot item (a sponsored listing can hold a tenth
of the snapshot) into one task.  Here rows are split into *groups*: the key
plus a coarse order prefix (for instance the date and a range of sequence
numbers).  Work inside a group is a window over that group only; what crosses
group borders is computed on a per-group summary, which is small (at most one
row per group) and is the only thing ordered per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sequence numbers per group when rows are grouped by a range of ``seq``.
# A group then never holds more than this many rows of one key, and a key
# has at most (rows / width) groups in its per-key summary.
DEFAULT_BUCKET_WIDTH = 1 << 20


def seq_bucket(seq: str, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """The range of sequence numbers a row falls into (exact integer division)."""
    return F.expr(f"`{seq}` div {int(width)}")


def chain_previous(rows: DataFrame, key: str, group_order: Sequence[str],
                   within_order: Sequence[str], state_cols: Sequence[str],
                   seed: DataFrame | None = None, seed_col: str = "_seed",
                   keep_unseeded: bool = False, out_col: str = "_prev") -> DataFrame:
    """Attach to every row the state (``state_cols``) of the row before it.

    Rows of one ``key`` are ordered by ``group_order`` then ``within_order``.
    The first row of a key takes the seed state (a struct column ``seed_col``
    of ``seed``, one row per key) or null when there is no seed.  With a seed
    frame, keys without a seed row are dropped unless ``keep_unseeded``.
    Rows equal in the whole order must be identical copies.
    """
    gkeys = [key, *group_order]
    state = F.struct(*[F.col(c) for c in state_cols])
    within = _order_value(within_order)

    # Rows equal in order are identical copies, so taking each state column's
    # last value separately gives the last row's state.
    summary = (rows.groupBy(*gkeys)
               .agg(*[F.max_by(F.col(c), within).alias(f"_l_{c}") for c in state_cols])
               .select(*gkeys, F.struct(*[F.col(f"_l_{c}").alias(c) for c in state_cols]).alias("_last")))
    by_key = Window.partitionBy(key).orderBy(*[F.col(c) for c in group_order])
    summary = summary.withColumn("_entry", F.lag("_last").over(by_key))
    if seed is not None:
        how = "left" if keep_unseeded else "inner"
        summary = (summary.join(seed.select(key, seed_col), key, how)
                   .withColumn("_entry", F.coalesce(F.col("_entry"), F.col(seed_col))))
    summary = summary.select(*gkeys, "_entry")

    in_group = Window.partitionBy(*gkeys).orderBy(*[F.col(c) for c in within_order])
    return (rows.join(summary, gkeys, "inner")
            .withColumn(out_col, F.coalesce(F.lag(state).over(in_group), F.col("_entry")))
            .drop("_entry"))


def _order_value(within_order: Sequence[str]) -> Column:
    """The in-group order as one value: the column itself when there is one.

    A scalar ordering keeps max_by/min_by buffers fixed-width, so Spark can
    use hash aggregation instead of sorting the rows.
    """
    if len(within_order) == 1:
        return F.col(within_order[0])
    return F.struct(*[F.col(c) for c in within_order])


def group_fill_summary(rows: DataFrame, key: str, group_order: Sequence[str],
                       within_order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per group: the last and the first non-null value of every column."""
    within = _order_value(within_order)
    aggs = []
    for c in cols:
        present = F.when(F.col(c).isNotNull(), within)
        aggs.append(F.max_by(F.col(c), present).alias(f"_last_{c}"))
        aggs.append(F.min_by(F.col(c), present).alias(f"_first_{c}"))
    return rows.groupBy(key, *group_order).agg(*aggs)


def carry_across_groups(groups: DataFrame, key: str, group_order: Sequence[str],
                        cols: Sequence[str]) -> DataFrame:
    """For every group: the last non-null value before it and the key's first non-null.

    ``groups`` has the ``_last_<c>``/``_first_<c>`` columns of
    :func:`group_fill_summary` (null for groups without rows of their own).
    Adds ``_carry_<c>`` and ``_head_<c>``.
    """
    ordered = Window.partitionBy(key).orderBy(*[F.col(c) for c in group_order])
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = groups
    for c in cols:
        out = (out.withColumn(f"_carry_{c}", F.last(f"_last_{c}", ignorenulls=True).over(before))
               .withColumn(f"_head_{c}", F.first(f"_first_{c}", ignorenulls=True).over(whole)))
    return out


def fill_within_groups(rows: DataFrame, carried: DataFrame, key: str,
                       group_order: Sequence[str], within_order: Sequence[str],
                       cols: Sequence[str], extra: Sequence[str] = (),
                       keep_empty_groups: bool = False) -> DataFrame:
    """Forward fill inside each group, then from earlier groups, then backward.

    A null takes the last non-null value before it in order (inside the group
    first, then ``_carry_<c>`` from earlier groups); failing that the key's
    first non-null value (``_head_<c>``).  ``extra`` columns of ``carried``
    (group-level attributes) are attached to the rows as well.  With
    ``keep_empty_groups`` a group of ``carried`` without rows (for instance a
    calendar day with no observation) yields one row of its own, filled from
    the carried values.
    """
    gkeys = [key, *group_order]
    keep = [*gkeys, *extra] + [f"_carry_{c}" for c in cols] + [f"_head_{c}" for c in cols]
    upto = (Window.partitionBy(*gkeys).orderBy(*[F.col(c) for c in within_order])
            .rowsBetween(Window.unboundedPreceding, 0))
    if keep_empty_groups:
        out = carried.select(*keep).join(rows, gkeys, "left")
    else:
        out = rows.join(carried.select(*keep), gkeys, "inner")
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.last(c, ignorenulls=True).over(upto),
                                           F.col(f"_carry_{c}"), F.col(f"_head_{c}")))
    return out.drop(*[f"_carry_{c}" for c in cols], *[f"_head_{c}" for c in cols])


def fill_gaps(rows: DataFrame, key: str, group_order: Sequence[str],
              within_order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Forward- then backward-fill ``cols`` per key in order, without hot-key tasks."""
    summary = group_fill_summary(rows, key, group_order, within_order, cols)
    carried = carry_across_groups(summary, key, group_order, cols)
    return fill_within_groups(rows, carried, key, group_order, within_order, cols)
