"""Pack documents into training sequences of a fixed number of tokens.

Spark tokenises the texts and counts pieces per length.  The packing itself is decided on
those counts, at most one per length, so its cost does not depend on the number of
documents (linear grouping): large lengths are cut into groups of equal
cardinality and rounded up to the longest of their group; the few sizes left are
combined into configurations that fill a sequence best; the pieces' own lengths then
take the rounded ones' places, and small pieces fill the room by best fit.  Pieces find
their places by their rank among the pieces of their length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.scan import slices
from shelfwatch.session import StoredCopy, settled
from shelfwatch.sources.tables import table_path

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
#: Pieces from this share of a sequence on are large.
LARGE_SHARE = 8
GROUPS = 256

#: How the byte-level vocabulary splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's own mark for the end of a text; its id follows those of the rank file.
SPECIAL_TOKEN = "<|endoftext|>"
_ENCODERS: dict[str, tiktoken.Encoding] = {}


def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file: a base64 token and its id per line."""
    key = str(zlib.crc32(ranks))
    if key not in _ENCODERS:
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {b64decode(a): int(b) for a, b in pairs}
        _ENCODERS[key] = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=merges,
                                           special_tokens={SPECIAL_TOKEN: max(merges.values()) + 1})
    return _ENCODERS[key]


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a text; the special token, where a text holds it, is one id."""
    return encoding.encode(text, allowed_special="all", disallowed_special=())


def _pieces(ranks, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(ranks.value)
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        for part in slices(batches):
            rows, known = [], {}
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                text = text or ""
                if text not in known:
                    ids = array("I", token_ids(encoding, text))
                    ids.append(END_OF_TEXT)
                    data, found = memoryview(ids.tobytes()), []
                    start, end = 0, len(ids) % size or size
                    while start < len(ids):
                        found.append((len(found), start, end - start, zlib.crc32(data[4 * start:4 * end])))
                        start, end = end, end + size
                    known[text] = found
                for piece in known[text]:
                    rows.append((doc, *piece, task, seen[piece[2]]))
                    seen[piece[2]] += 1
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(),
                                                          pa.int32(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"])

    return run


def token_pieces(docs: DataFrame, ranks: bytes, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents as pieces of at most ``size`` tokens, with the id 0 after each text.

    Longer documents are cut into full pieces, of which the first may be shorter.  ``task``
    and ``place`` number the pieces of each length within their task.
    """
    held = docs.sparkSession.sparkContext.broadcast(ranks)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _pieces(held, size), "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long")


def _best_configuration(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """Sizes (by index, largest first) whose sum comes closest to ``capacity``; bit sets of reachable sums."""
    first = next(i for i, n in enumerate(left) if n)
    room = capacity - sizes[first]
    usable = [i for i, n in enumerate(left) if n - (i == first) > 0 and sizes[i] <= room]
    reach, full = [1], (1 << (room + 1)) - 1
    while usable and len(reach) <= room // sizes[usable[-1]]:
        now = reach[-1]
        for i in usable:
            now |= (reach[-1] << sizes[i]) & full
        if now == reach[-1]:
            break
        reach.append(now)
        if now >> room:
            break
    total, chosen = reach[-1].bit_length() - 1, [first]
    level = next(k for k, sums in enumerate(reach) if sums >> total & 1)
    while total:
        level -= 1
        step = next(i for i in usable if total >= sizes[i] and reach[level] >> (total - sizes[i]) & 1)
        chosen.append(step)
        total -= sizes[step]
    return chosen


class _Plan:
    """Where runs of pieces go: (length, first rank, count, first sequence, offset)."""

    def __init__(self, capacity: int):
        self.capacity, self.rows, self.used = capacity, [], defaultdict(int)
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.sequences = 0

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def put(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.rows.append((length, self.used[length], count, sequence, offset))
        self.used[length] += count


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Places for ``counts`` pieces of each length, as rows (length, first rank, count, sequence, offset)."""
    plan = _Plan(capacity)
    large = sorted((n for n in counts if n * LARGE_SHARE >= capacity), reverse=True)
    total = sum(counts[n] for n in large)
    groups: list[list[list[int]]] = []
    per_group, filled = max(1, -(-total // GROUPS)), 0
    for n in large:
        rest = counts[n]
        while rest:
            if not groups or filled == per_group:
                groups.append([])
                filled = 0
            take = min(rest, per_group - filled)
            groups[-1].append([n, take])
            filled, rest = filled + take, rest - take
    sizes = [g[0][0] for g in groups]
    left = [sum(run[1] for run in g) for g in groups]
    while any(left):
        chosen = _best_configuration(sizes, left, capacity)
        wanted = defaultdict(int)
        for i in chosen:
            wanted[i] += 1
        if any(n > left[i] for i, n in wanted.items()):
            chosen = _within(chosen, left)
            wanted = defaultdict(int)
            for i in chosen:
                wanted[i] += 1
        times = min(left[i] // n for i, n in wanted.items())
        for i, n in wanted.items():
            left[i] -= times * n
        _substitute(plan, [groups[i] for i in chosen], times)
    for n in sorted((n for n in counts if n * LARGE_SHARE < capacity), reverse=True):
        _best_fit(plan, n, counts[n])
    return np.array(plan.rows, np.int64).reshape(-1, 5)


def _within(chosen: list[int], left: list[int]) -> list[int]:
    """``chosen`` without the repeats that are no longer there."""
    out: list[int] = []
    for i in chosen:
        if out.count(i) < left[i]:
            out.append(i)
    return out


def _substitute(plan: _Plan, slots: list[list[list[int]]], times: int) -> None:
    """Fill ``times`` sequences of one configuration with the next real pieces of each slot's group."""
    runs = []
    for group in slots:
        own, need = [], times
        while need:
            take = min(need, group[0][1])
            own.append((group[0][0], take))
            group[0][1] -= take
            need -= take
            if not group[0][1]:
                group.pop(0)
        runs.append(own)
    first = plan.open(times)
    ends = sorted({int(e) for own in runs for e in np.cumsum([n for _, n in own])})
    at = [0] * len(runs)
    gone = [0] * len(runs)
    start = 0
    for end in ends:
        offset = 0
        for k, own in enumerate(runs):
            length, n = own[at[k]]
            plan.put(length, end - start, first + start, offset)
            offset += length
            gone[k] += end - start
            if gone[k] == n:
                at[k], gone[k] = at[k] + 1, 0
        if offset < plan.capacity:
            plan.room[plan.capacity - offset].append((first + start, end - start))
        start = end


def _best_fit(plan: _Plan, length: int, count: int) -> None:
    while count:
        fitting = [r for r, held in plan.room.items() if r >= length and held]
        if not fitting:
            new = -(-count // (plan.capacity // length))
            plan.room[plan.capacity].append((plan.open(new), new))
            continue
        room = min(fitting)
        sequence, n = plan.room[room].pop()
        take = min(n, count)
        plan.put(length, take, sequence, plan.capacity - room)
        if take < n:
            plan.room[room].append((sequence + take, n - take))
        if room > length:
            plan.room[room - length].append((sequence, take))
        count -= take


def _place(plan):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = plan.value
        key = rows[:, 0] << np.int64(44) | rows[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(key, length << np.int64(44) | rank, side="right") - 1
            sequence = rows[at, 3] + rank - rows[at, 1]
            keep = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(sequence), pa.array(rows[at, 4])],
                [*keep, "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, ranks: bytes, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of ``docs`` (doc_id, text) with its sequence and offset in it.

    Every row is packed, repeated ones too; a null or empty text is the closing id alone.
    The packing plan that is broadcast has a bound set by ``size`` and the number of groups.
    """
    pieces = StoredCopy(token_pieces(docs, ranks, size), "pieces")
    by_task = pieces.df.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    ranked = pieces.df.join(by_task.select("length", "task", before.alias("before")), ["length", "task"])
    counts = {r["length"]: r["n"] for r in pieces.df.groupBy("length").agg(F.count("*").alias("n")).collect()}
    rows = plan_packing(counts, size)
    plan = docs.sparkSession.sparkContext.broadcast(rows[np.lexsort((rows[:, 1], rows[:, 0]))])
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    out = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("rank"))
    return settled(out.mapInArrow(_place(plan), f"{columns}, sequence_id long, offset long"), pieces)


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The vocabulary's rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(table_path(base, "documents")), read_ranks())
