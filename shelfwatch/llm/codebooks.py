"""Compress vectors to short codes: product quantisation by dual-tree Lloyd iterations.

Vectors are cut into equal parts; each part position has a codebook of a few entries, and a
vector's code names the nearest entry of each.  Codebooks come from Lloyd's iterations, which
assign every part to its nearest entry and then move each entry to the mean of its parts.

Parts of a block of vectors stand in a tree that halves them along their widest dimension, and
every node keeps their box, count and sum.  The entries stand in a tree too.  A box far from a
group of entries rules out the whole group; a box in which one entry is nearest everywhere is
assigned at once, by its stored sum.  Only the leaves that stay open are compared part by part.
All of it is integer arithmetic, so bounds and ties are exact and any split of the data gives
the same codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.vectors import as_matrix, whole_vectors
from shelfwatch.session import StoredCopy
from shelfwatch.sources.tables import table_path

SCALE, PARTS, ENTRIES, ROUNDS = 4096, 8, 16, 6
#: Vectors per tree, and parts in a leaf.
BLOCK, LEAF = 1024, 16
#: Salts that spread the rows of one label over tasks.
SALTS = 32


def grow(points: np.ndarray, count: np.ndarray, leaf: int = LEAF) -> tuple[np.ndarray, list[tuple]]:
    """Trees over ``points`` (tree, point, dimension), of which the first ``count`` are real.

    Returns each tree's order of points, and per level, from the root down, each node's lower
    and upper corner, number of real points and their sum.
    """
    trees, size, dims = points.shape
    order = np.broadcast_to(np.arange(size), (trees, size)).copy()
    width = size
    while width > leaf and width % 2 == 0:
        held = np.take_along_axis(points, order[:, :, None], 1).reshape(-1, width, dims)
        widest = np.argmax(held.max(1) - held.min(1), 1)
        rank = np.argsort(np.take_along_axis(held, widest[:, None, None], 2)[:, :, 0], 1, kind="stable")
        order = np.take_along_axis(order.reshape(-1, width), rank, 1).reshape(trees, size)
        width //= 2
    held = np.take_along_axis(points, order[:, :, None], 1).reshape(trees, size // width, width, dims)
    real = (order < count[:, None]).reshape(trees, size // width, width)
    levels = [(held.min(2), held.max(2), real.sum(2), (held * real[..., None]).sum(2))]
    while levels[0][0].shape[1] > 1:
        low, high, number, total = (side.reshape(trees, -1, 2, *side.shape[2:]) for side in levels[0])
        levels.insert(0, (low.min(2), high.max(2), number.sum(2), total.sum(2)))
    return order, levels


def _squares(a: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", a, a)


def _open_entries(low: np.ndarray, high: np.ndarray, entries: np.ndarray, open_: np.ndarray) -> np.ndarray:
    """Which of the ``open_`` entries may be nearest to some point of each box.

    First whole groups of entries, the nodes of the entries' own tree, are ruled out where
    their box is farther everywhere than some entry is anywhere.  Then the entry nearest to the
    middle rules out each other one that it beats in every corner; of equals, the lower index.
    """
    farthest = _squares(np.maximum(np.abs(entries - low[:, None]), np.abs(entries - high[:, None])))
    bound = np.where(open_, farthest, np.iinfo(np.int64).max).min(1)
    order, levels = grow(entries, np.full(len(entries), entries.shape[1]), 4)
    for group_low, group_high, *_ in levels[1:]:
        gap = np.maximum(np.maximum(group_low - high[:, None], low[:, None] - group_high), 0)
        out = np.repeat(_squares(gap) > bound[:, None], entries.shape[1] // group_low.shape[1], 1)
        np.put_along_axis(open_, order, np.take_along_axis(open_, order, 1) & ~out, 1)
    middle = (low + high) >> 1
    best = np.where(open_, _squares(entries - middle[:, None]), np.iinfo(np.int64).max).argmin(1)
    winner = np.take_along_axis(entries, best[:, None, None], 1)
    # distance to the winner less that to another entry is linear in the point: largest in a corner
    slope = 2 * (entries - winner)
    lead = _squares(winner) - _squares(entries) + np.maximum(slope * low[:, None], slope * high[:, None]).sum(2)
    index = np.arange(entries.shape[1])
    beaten = (lead < 0) | (lead == 0) & (index > best[:, None])
    return open_ & ~beaten


def assign(points: np.ndarray, order: np.ndarray, levels: list[tuple], entries: np.ndarray,
           each: bool = False) -> tuple[np.ndarray, ...]:
    """Nearest of each tree's ``entries`` (tree, entry, dimension) for its points.

    Returns per tree and entry the number of points and their sum; with ``each`` instead per
    tree and point the index of its entry and the squared distance.
    """
    trees, size, dims = points.shape
    number, total = np.zeros(entries.shape[:2], np.int64), np.zeros(entries.shape, np.int64)
    chosen = np.zeros((trees, size), np.int64)
    tree, node, open_ = np.arange(trees), np.zeros(trees, np.int64), np.ones(entries.shape[:2], bool)
    for depth, (low, high, count, sums) in enumerate(levels):
        open_ = _open_entries(low[tree, node], high[tree, node], entries[tree], open_)
        settled = open_.sum(1) == 1
        at, where, own = tree[settled], node[settled], open_[settled].argmax(1)
        np.add.at(number, (at, own), count[at, where])
        np.add.at(total, (at, own), sums[at, where])
        if each:
            width = size // low.shape[1]
            span = where[:, None] * width + np.arange(width)
            chosen[at[:, None], order[at[:, None], span]] = own[:, None]
        tree, node, open_ = tree[~settled], node[~settled], open_[~settled]
        if depth + 1 < len(levels):
            tree, open_ = np.repeat(tree, 2), np.repeat(open_, 2, 0)
            node = np.repeat(2 * node, 2) + np.tile([0, 1], len(node))
    width = size // levels[-1][0].shape[1]
    place = order[tree[:, None], node[:, None] * width + np.arange(width)]
    held = points[tree[:, None], place]
    far = np.stack([_squares(held - entries[tree, e][:, None]) for e in range(entries.shape[1])], 2)
    own = np.where(open_[:, None], far, np.iinfo(np.int64).max).argmin(2)
    real = place < levels[0][2][tree]
    if each:
        chosen[tree[:, None], place] = own
        return chosen, _squares(points - np.take_along_axis(entries, chosen[:, :, None], 1))
    np.add.at(number, (tree[:, None], own), real)
    np.add.at(total, (tree[:, None], own), held * real[..., None])
    return number, total


def _packed(values: np.ndarray) -> pa.Array:
    """One row of bytes per first index."""
    return pa.array([row.tobytes() for row in np.ascontiguousarray(values)], pa.binary())


def _plant(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of vectors as rows: their ids, their parts, and the parts' trees."""
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                held, n = as_matrix(part.column("x")).astype(np.int64), part.num_rows
                size = max(LEAF, 1 << (n - 1).bit_length())
                held = np.concatenate([held, np.broadcast_to(held[-1], (size - n, held.shape[1]))])
                points = held.reshape(size, parts, -1).transpose(1, 0, 2)
                order, levels = grow(points, np.full(parts, n))
                nodes = [np.concatenate([side.reshape(parts, -1) for side in level], 1) for level in levels]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64())), _packed(points.astype(np.int32)[None]),
                     _packed(order.astype(np.int16)[None]), _packed(np.concatenate(nodes, 1)[None])],
                    ["ids", "points", "rank", "nodes"])

    return run


def _trees(row: pa.RecordBatch, at: int, parts: int) -> tuple[list, np.ndarray, np.ndarray, list[tuple]]:
    """The block in one row, as :func:`_plant` wrote it."""
    column = lambda name, kind: np.frombuffer(row.column(name)[at].as_buffer(), kind)
    order = column("rank", np.int16).reshape(parts, -1).astype(np.int64)
    points = column("points", np.int32).reshape(parts, order.shape[1], -1).astype(np.int64)
    nodes, dims = column("nodes", np.int64).reshape(parts, -1), points.shape[2]
    levels, start, width = [], 0, 1
    while start < nodes.shape[1]:
        sides = []
        for per_node in (dims, dims, 1, dims):
            side = nodes[:, start:start + width * per_node].reshape(parts, width, per_node)
            sides.append(side[..., 0] if per_node == 1 and len(sides) == 2 else side)
            start += width * per_node
        levels.append(tuple(sides))
        width *= 2
    return row.column("ids")[at].as_py(), points, order, levels


def _round(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number and sums of the parts nearest to each entry, over all blocks of the task."""
        number, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for at in range(batch.num_rows):
                _, points, order, levels = _trees(batch, at, len(books))
                found = assign(points, order, levels, books)
                number += found[0]
                total += found[1]
        cells = np.concatenate([number[..., None], total], 2).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "total"])

    return run


def _encode(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                ids, points, order, levels = _trees(batch, at, len(books))
                chosen, error = assign(points, order, levels, books, each=True)
                codes = [row.tobytes().hex() for row in np.ascontiguousarray(chosen.T[:len(ids)].astype(np.uint8))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(codes, pa.string()), pa.array(error.sum(0)[:len(ids)])],
                    ["vec_id", "code", "error"])

    return run


def fit_codebooks(vectors: DataFrame, blocks: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, dimension) from all vectors; the first entries are those of the smallest ids.

    An entry without parts stays as it is.  Fewer vectors than entries give as many entries.
    """
    first = vectors.select("vec_id").distinct().orderBy(F.col("vec_id").asc_nulls_last()).limit(entries)
    start = (vectors.join(F.broadcast(first), vectors.vec_id.eqNullSafe(first.vec_id), "left_semi")  # at most ``entries`` ids
             .groupBy("vec_id").agg(F.min("x").alias("x")).orderBy(F.col("vec_id").asc_nulls_last()).collect())
    books = np.array([row.x for row in start], np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        cells = (blocks.mapInArrow(_round(books), "cell long, total long").groupBy("cell")
                 .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
        sums = np.zeros(books.shape[0] * books.shape[1] * (books.shape[2] + 1), object)
        for row in cells:
            sums[row.cell] = int(row.total)
        sums = sums.reshape(*books.shape[:2], -1)
        number, total = sums[..., :1], sums[..., 1:]
        books = np.where(number > 0, total // np.maximum(number, 1), books).astype(np.int64)
    return books


def compress(vectors: DataFrame, scale: int = SCALE, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> DataFrame:
    """One row per usable vector of ``vectors`` (vec_id, embedding, label): its code and what is lost.

    ``code``: index of the nearest entry per part, two hex digits each; ``error``: squared
    distances summed over the parts; ``label_error``: errors summed over all vectors of the
    label; ``codebooks_sha256``: hash of all final entries, as decimal numbers.

    Vectors are left out as :func:`shelfwatch.llm.vectors.whole_vectors` says; their length must
    be a multiple of ``parts``.  Repeated rows count as often as they stand there; of one id with
    several vectors the smallest can begin a codebook.  Null ids and labels are values like
    others.  An empty table gives no rows.
    """
    whole = StoredCopy(whole_vectors(vectors, scale, keep=("label",)).withColumn("row", F.monotonically_increasing_id()), "vectors")
    used = whole.df.select("vec_id", "x")
    if used.isEmpty():
        return whole.df.selectExpr("vec_id", "'' AS code", "0L AS error", "0L AS label_error", "'' AS codebooks_sha256")
    numbered = whole.df.select(F.col("row").alias("vec_id"), "x")
    blocks = StoredCopy(numbered.mapInArrow(_plant(parts), "ids array<long>, points binary, rank binary, nodes binary"), "trees")
    books = fit_codebooks(used, blocks.df, parts, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = blocks.df.mapInArrow(_encode(books), "vec_id long, code string, error long").withColumnRenamed("vec_id", "row")
    coded = StoredCopy(whole.df.select("row", "vec_id", "label").join(codes, "row").drop("row"), "codes")
    whole.drop()
    blocks.drop()
    salt = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")
    labels = (coded.df.groupBy("label").agg(F.sum("error").alias("label_error"))
              .select(F.struct("label").alias("_label"), "label_error", salt))
    rows = coded.df.withColumn("_salt", F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)).cast("int")).withColumn("_label", F.struct("label"))
    return rows.join(labels, ["_label", "_salt"]).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """Codes of the ``embeddings`` table."""
    return compress(spark.read.parquet(table_path(base, "embeddings")))
