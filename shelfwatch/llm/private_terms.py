"""Find personal data, and the words that give it away.

Addresses, numbers and the like are found by their form.  The corpus then tells which words
reveal them: a word that stands near one address in several different contexts, and is hardly
used in texts without that address, carries as much as the address itself.  Such words are
removed, and words that narrow a value down less are generalised.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.scan import NO_LETTER, Words, mix, slices
from shelfwatch.session import StoredCopy, settled
from shelfwatch.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone", "revealing", "hinting")
#: Words looked at on either side of a value.
NEARBY = 4
#: Differently worded contexts in which a word must stand with the same value.
MIN_CONTEXTS = 3
#: Share of the texts with a word that also hold one value: from here on it is removed, or generalised.
REMOVE_SHARE = 0.5
GENERALISE_SHARE = 0.2

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]+")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find_personal(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all personal data in ``text``, by kind and then start."""
    found, last = [], 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            last = match.end()
            found.append((0, start, last))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match.group().split(".")):
            found.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in match.group()) <= 15:
            found.append((3, *match.span()))
    return found


def _term_hashes(words: list[str]) -> np.ndarray:
    return Words(pa.array(words, pa.string()), lower=True, between=NO_LETTER).hashes().view(np.int64)


def _nearby(text: str, start: int, end: int) -> list[str]:
    """Words of letters around a value; 40 characters per word are enough to find them."""
    before = _WORD.findall(text[max(0, start - 40 * NEARBY):start])[-NEARBY:]
    return before + _WORD.findall(text[end:end + 40 * NEARBY])[:NEARBY]


_SPANS = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
_CONTEXTS = pa.list_(pa.struct([("value", pa.int64()), ("context", pa.int64()), ("term", pa.int64())]))
_SPAN_TYPE = "array<struct<kind: int, start: int, end: int>>"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        spans, contexts = [], []
        for text in part.column("text").to_pylist():
            found, near = find_personal(text or ""), []
            for kind, start, end in found:
                words = _nearby(text, start, end)
                if words:
                    terms = _term_hashes(words)
                    value = hash_text(f"{KINDS[kind]}:{text[start:end].lower()}")
                    near += [{"value": value, "context": int(np.bitwise_xor.reduce(mix(
                        terms.view(np.uint64) + np.arange(len(terms), dtype=np.uint64))).view(np.int64)), "term": int(t)}
                        for t in set(terms.tolist())]
            spans.append([dict(zip(("kind", "start", "end"), f)) for f in found])
            contexts.append(near)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("text_key"), pa.array(spans, _SPANS), pa.array(contexts, _CONTEXTS)],
            ["doc_id", "text_key", "spans", "contexts"])


def hash_text(text: str) -> int:
    return int(Words(pa.array([text]), between=np.zeros(256, bool)).hashes().view(np.int64)[0])


class TermFilter:
    """Tells which words may be in a set of terms; of all other words it lets about one in eight pass at most.

    One bit per slot, eight to sixteen slots per term and 32 MB at most; beyond 30 million terms
    more words pass, so those who use it still join with the terms themselves.
    """

    def __init__(self, terms: DataFrame):
        count = terms.count()
        self.slots = 1 << min(max(8 * count, 1 << 16).bit_length(), 28)
        slot = F.col("term").bitwiseAND(F.lit(self.slots - 1)) + 1
        parts = terms.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
        self.bits = np.zeros(self.slots >> 3, np.uint8)
        for part, bits in parts:
            self.bits[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
        self.empty = not count

    def may_hold(self, terms: np.ndarray) -> np.ndarray:
        slot = terms & (self.slots - 1)
        return (self.bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _term_filter(terms: DataFrame):
    return terms.sparkSession.sparkContext.broadcast(TermFilter(terms))


def _texts_with(wanted):
    """In how many texts each word that may be wanted occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not wanted.value.empty:
            for part in slices(batches):
                own, terms = _held(part, wanted.value)
                found, n = np.unique(terms, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["term", "n"])

    return run


def _terms_of(wanted):
    """The texts in which each word that may be wanted occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not wanted.value.empty:
            for part in slices(batches):
                own, terms = _held(part, wanted.value)
                yield pa.RecordBatch.from_arrays([part.column("text_key").take(pa.array(own)), pa.array(terms)], ["text_key", "term"])

    return run


def _held(part: pa.RecordBatch, wanted: TermFilter) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words of each text that may be wanted: the text's place in the slice, and the word."""
    words = Words(part.column("text"), lower=True, between=NO_LETTER)
    terms = words.hashes().view(np.int64)
    at = np.flatnonzero(wanted.may_hold(terms))
    own, terms = words.doc[at], terms[at]
    order = np.lexsort((terms, own))
    own, terms = own[order], terms[order]
    first = np.ones(len(own), bool)
    first[1:] = (own[1:] != own[:-1]) | (terms[1:] != terms[:-1])
    return own[first], terms[first]


def _places(wanted):
    """Where the words that may be wanted stand, in code points."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not wanted.value.empty:
            for part in slices(batches):
                words = Words(part.column("text"), lower=True, between=NO_LETTER)
                terms = words.hashes().view(np.int64)
                at = np.flatnonzero(wanted.value.may_hold(terms))
                points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                begin = points[words.offsets[words.doc[at]]]
                keys = [part.column(c).take(pa.array(words.doc[at])) for c in ("doc_id", "text_key")]
                yield pa.RecordBatch.from_arrays(
                    [*keys, pa.array(terms[at]), pa.array((points[words.start[at]] - begin).astype(np.int32)),
                     pa.array((points[words.end[at]] - begin).astype(np.int32))],
                    ["doc_id", "text_key", "term", "start", "end"])

    return run


def revealing_terms(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Words that reveal a value: term and the kind of span they become.

    ``found`` has the ``contexts`` of values; copies of a context count as one wording.  A word is
    looked into if it stands near the value in enough wordings.  What counts then is the share
    of the texts with the word that hold the value too, anywhere and however often.  Only
    values found in enough texts can reach that share, which leaves out common words early.
    """
    near = found.select("text_key", F.explode("contexts").alias("c")).select("text_key", "c.*")
    holders = StoredCopy(near.select("text_key", "value").distinct(), "holders")
    copies = found.groupBy("text_key").agg(F.count("*").alias("copies"))
    values = holders.df.join(copies, "text_key").groupBy("value").agg(F.sum("copies").alias("held"))
    pairs = StoredCopy(near.select("value", "term", "context").distinct().groupBy("value", "term").count()
                       .where(F.col("count") >= MIN_CONTEXTS).select("value", "term").join(values, "value"), "pairs")
    uses = texts.mapInArrow(_texts_with(_term_filter(pairs.df.select("term").distinct())), "term long, n long")
    likely = StoredCopy(pairs.df.join(uses.groupBy("term").agg(F.sum("n").alias("uses")), "term")
                        .where(F.col("held") >= GENERALISE_SHARE * F.col("uses")).select("value", "term", "uses"), "likely")
    places = texts.mapInArrow(_terms_of(_term_filter(likely.df.select("term").distinct())), "text_key long, term long")
    both = (places.groupBy("text_key", "term").agg(F.count("*").alias("n")).join(likely.df, "term")
            .join(holders.df, ["text_key", "value"], "left_semi")
            .groupBy("term", "value").agg((F.sum("n") / F.first("uses")).alias("share")))
    kind = F.when(F.col("share") >= REMOVE_SHARE, 4).otherwise(5)
    return settled(both.groupBy("term").agg(F.max("share").alias("share"))
                   .where(F.col("share") >= GENERALISE_SHARE).select("term", kind.alias("kind")), holders, pairs, likely)


def personal_spans(docs: DataFrame) -> DataFrame:
    """One row per distinct (doc_id, text) of ``docs``: doc_id, text_key and ``spans``.

    ``spans`` holds (kind, start, end) in code points by kind and start; kinds count through
    ``KINDS``.  Null and empty texts have none.  ``text_key`` is Spark's xxhash64 of the text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("text_key", F.xxhash64("text"))
    found = StoredCopy(texts.mapInArrow(
        _find, f"doc_id long, text_key long, spans {_SPAN_TYPE}, "
               "contexts array<struct<value: long, context: long, term: long>>"), "personal")
    terms = revealing_terms(found.df, texts)
    places = texts.mapInArrow(_places(_term_filter(terms)), "doc_id long, text_key long, term long, start int, end int")
    more = places.join(terms, "term").groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_set(F.struct("kind", "start", "end"))).alias("more"))
    more = more.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    base = found.df.select("doc_id", "text_key", "spans").distinct()
    return settled(base.join(more, same, "left").select(
        "doc_id", "text_key", F.concat("spans", F.coalesce("more", F.array().cast(_SPAN_TYPE))).alias("spans")), found)


def _masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
    marked = pc.greater(pc.fill_null(pc.list_value_length(spans), 0), 0)
    out = []
    for text, own in zip(texts.filter(marked).to_pylist(), spans.filter(marked).to_pylist()):
        parts, at = [], 0
        for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in own):
            if start >= at:
                parts += [text[at:start], "" if KINDS[kind] == "revealing" else f"[{'term' if kind == 5 else KINDS[kind]}]"]
            at = max(at, end)
        out.append("".join(parts) + text[at:])
    return pc.replace_with_mask(texts, marked, pa.array(out, texts.type))


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind and revealing words taken out.

    All rows and columns stay.  Only texts with something to mask have a row on the joined
    side, which Spark broadcasts if it is small and shuffles if not.
    """
    masks = StoredCopy(personal_spans(docs).where(F.size("spans") > 0), "masks")
    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("held"))  # no column name can clash
    same = F.col("row.doc_id").cast("long").eqNullSafe(F.col("doc_id")) & (F.xxhash64("held") == F.col("text_key"))
    mask = F.arrow_udf(_masked, "string")
    return rows.join(masks.df, same, "left").withColumn("clean", mask("held", "spans")).select(
        *((F.col("clean") if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in the ``documents`` table: counts per kind, a digest of the spans and the spans."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    plain = F.filter("spans", lambda s: s["kind"] < 4)
    return personal_spans(spark.read.parquet(table_path(base, "documents"))).select(
        "doc_id", *(count(k).alias(f"n_{KINDS[k]}") for k in range(4)),
        F.sha2(F.encode(listed(plain), "utf-8"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
