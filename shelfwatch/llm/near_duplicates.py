"""Near-duplicate documents by one-permutation MinHash.

1. One pass hashes each document's distinct five-word shingles once.  The hash
   picks a bin and the smallest per bin is kept; empty bins copy a filled bin chosen
   by a hash of the bin's number (optimal densification).  Bands of bins are buckets.
2. Documents with equal shingle sets form a class, of which one goes on.
3. Each bucket links its members to its smallest one: a star, never all pairs.  The
   connected groups of these stars hold every pair that shares a bucket.
4. Inside a group, documents are compared on their full shingle sets.  Large
   groups are cut into blocks that are compared two by two, each in its own task, and a
   task returns only links that join documents not yet joined.
5. Connected components of the confirmed links are the duplicate groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.components import components
from shelfwatch.llm.scan import BASE, Words, mix, shingles, slices
from shelfwatch.session import StoredCopy, settled
from shelfwatch.sources.tables import table_path

SHINGLE_WORDS = 5
#: With 40 bands of 8 bins, two sets of similarity 0.85 share no bucket with probability 3e-6;
#: for similarity 0.8 that is 6e-4, and 4e-7 with 80 bands.
BANDS = 40
ROWS = 8
#: Shingles per block of a large group; bounds the memory of a comparing task.
BLOCK_SHINGLES = 200_000
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_OTHER = np.uint64(0xD6E8FEB86659FD93)


def distinct_shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes, by text: hashes and bounds per text."""
    found, doc, _ = shingles(words, SHINGLE_WORDS)
    _, index = np.unique(mix(found ^ mix(doc.astype(np.uint64) + BASE)), return_index=True)
    index = index[np.argsort(doc[index].astype(np.uint16), kind="stable")]
    return found[index], np.searchsorted(doc[index], np.arange(words.size + 1))


def signatures(found: np.ndarray, first: np.ndarray, bins: int = BANDS * ROWS) -> np.ndarray:
    """One-permutation MinHash of sets with at least one shingle each: a row of bins per set."""
    sets = len(first) - 1
    which = (((found >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)).astype(np.int64)
    own = np.repeat(np.arange(sets), np.diff(first))
    out = np.full(sets * bins, _NONE)
    np.minimum.at(out, own * bins + which, mix(found ^ _OTHER) >> np.uint64(1))
    out = out.reshape(sets, bins)
    filled = out != _NONE
    row, column = np.nonzero(~filled)
    attempt = 0
    while len(row):
        attempt += 1
        source = (mix(column.astype(np.uint64) * BASE + np.uint64(attempt)) % np.uint64(bins)).astype(np.int64)
        hit = filled[row, source]
        out[row[hit], column[hit]] = out[row[hit], source[hit]]
        row, column = row[~hit], column[~hit]
    return out


def _describe(count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part.column("text"), lower=True)
            found, first = distinct_shingles(words)
            size = np.diff(first)
            some = np.flatnonzero(size)
            sums = [np.zeros(words.size, np.uint64) for _ in range(2)]
            bands = np.zeros((0, count), np.uint64)
            if len(some):
                sums[0][some] = np.add.reduceat(found, first[some])
                sums[1][some] = np.add.reduceat(mix(found ^ BASE), first[some])
                held = signatures(found, np.append(first[some], len(found)), count * ROWS).reshape(len(some), count, ROWS)
                bands = np.zeros((len(some), count), np.uint64) + np.arange(count, dtype=np.uint64)
                for i in range(ROWS):
                    bands = mix(bands * BASE + held[:, :, i])
            ends = np.cumsum(np.concatenate([[0], np.where(size > 0, count, 0)])).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(size.astype(np.int64)),
                pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.reshape(-1).view(np.int64))),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return run


def _joined(ids: list[int], sets: list[np.ndarray], left: int, percent: int) -> list[tuple[int, int]]:
    """Links that connect what is linked: the first ``left`` sets against all after them.

    ``left`` of all sets compares every two; else only the first ``left`` with the others.
    """
    size = np.array([len(x) for x in sets])
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.cumsum(size) - size
    root = np.arange(len(ids))
    held = np.zeros(len(names), bool)
    links = []
    for i in range(left):
        after = i + 1 if left == len(ids) else left
        if after >= len(ids):
            break
        own = flat[first[i]:first[i] + size[i]]
        held[own] = True
        common = np.add.reduceat(held[flat[first[after]:]].astype(np.int64), first[after:] - first[after])
        held[own] = False
        for j in np.flatnonzero(100 * common >= percent * (size[i] + size[after:] - common)) + after:
            if root[i] != root[j]:
                root[root == root[j]] = root[i]
                links.append((ids[i], ids[j]))
        if left == len(ids) and (root == root[0]).all():
            break
    return links


def _compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members = None, []

        def links() -> pa.RecordBatch:
            members.sort(key=lambda m: m[0] != key[1])
            left = sum(m[0] == key[1] for m in members)
            found = _joined([m[1] for m in members], [m[2] for m in members], left, percent) if left else []
            return pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

        for part in slices(batches):
            found, first = distinct_shingles(Words(part.column("text"), lower=True))
            keys = zip(*(part.column(c).to_pylist() for c in ("cluster", "one", "two")))
            blocks, ids = part.column("block").to_pylist(), part.column("doc_id").to_pylist()
            for i, now in enumerate(keys):
                if now != key:
                    if len(members) > 1:
                        yield links()
                    key, members = now, []
                members.append((blocks[i], ids[i], found[first[i]:first[i + 1]]))
        if len(members) > 1:
            yield links()

    return run


def _confirmed_links(docs: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links inside ``clusters`` (doc_id, n_shingles, cluster) that the full sets confirm."""
    blocks = clusters.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    pair = F.expr("explode(transform(sequence(0, blocks - 1), i -> struct(least(i, block) as one, greatest(i, block) as two)))")
    placed = (clusters.join(blocks, "cluster")
              .withColumn("block", F.expr("cast(pmod(xxhash64(doc_id), blocks) as int)")))
    return (docs.join(placed, "doc_id").select("doc_id", "text", "cluster", "block", pair.alias("pair"))
            .select("doc_id", "text", "cluster", "block", "pair.one", "pair.two")
            .repartition("cluster", "one", "two").sortWithinPartitions("cluster", "one", "two")
            .mapInArrow(_compare(percent), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, percent: int = 85, bands: int = BANDS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked if 100 * common shingles >= ``percent`` * all shingles of the
    two; ``component_id`` is the smallest doc_id reachable over links and ``kept`` marks
    that document.  A text of fewer than five words is one shingle; a null, empty or
    blank one has none and is linked with nothing.  Rows that repeat a doc_id share
    its group.  A null doc_id is a document of its own: null component, kept.  A lower
    ``percent`` needs more ``bands`` to find all pairs: 80 for 80.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = StoredCopy(docs.mapInArrow(
        _describe(bands), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sets")
    sets = described.df.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "set_a", "set_b"]
    classes = StoredCopy(sets.groupBy(*same).agg(F.min("doc_id").alias("first_id")), "classes")

    chosen = sets.join(classes.df.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    members = chosen.select("doc_id", F.explode("bands").alias("bucket"))
    hubs = (members.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
            .where("hub < last").select("bucket", "hub"))
    stars = members.join(hubs, "bucket").where("doc_id <> hub").select(
        F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    near = components(stars)
    clusters = (near.df.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
                .join(chosen.select("doc_id", "n_shingles").distinct(), "doc_id"))
    groups = components(_confirmed_links(docs, clusters, percent))

    first = classes.df.join(groups.df.withColumnRenamed("node", "first_id"), "first_id", "left")
    first = first.select(*same, F.coalesce("component", "first_id").alias("component_id"))
    out = (described.df.select("doc_id", *same).join(first, same, "left")
           .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
           .select("doc_id", "n_shingles", "component_id",
                   F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
    return settled(out, described, classes, near, groups)


def document_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(table_path(base, "documents")))
