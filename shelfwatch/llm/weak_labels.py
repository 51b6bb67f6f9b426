"""A quality classifier from rough tests instead of quality labels.

Several rough tests each vote against texts that look unfit for training: noise, tables,
shouting, repetition, abuse.  Which words are abuse, in any language, is learnt from a bounded
sample of texts labelled toxic or not.  The tests overlap, so expectation-maximisation can estimate how
often each is right from how their votes coincide.  The resulting probabilities label a
bounded sample, on which a linear scorer of hashed words and character pairs is trained;
the scorer then judges every text, also those that no test speaks about.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.perplexity import text_counts, window_codes
from shelfwatch.llm.scan import NO_LETTER, Words, range_hashes, slices
from shelfwatch.sources.tables import table_path

#: Labelled texts that abusive words are learnt from, at most (in expectation; chosen by a hash of their ids).
LABELLED_TEXTS = 20_000
#: Beginnings of words, in bytes, that are looked at, so that inflected forms count together.
STEMS = (4, 6)
#: A stem stands out in a text if one in so many words has it, and two at least.
STANDS_OUT = 80
#: Texts labelled toxic in which an abusive word must occur, or an abusive stem stand out, and their share of all such texts.
MIN_TOXIC, MIN_TOXIC_SHARE = 5, 0.95

LABELLERS = ("repeated windows", "repeated words", "many symbols", "signs in words", "capitals",
             "exclamations", "columns", "abuse")
#: The tests are strict: none accuses a larger share of the fit texts.
MAX_ALARM = 0.001
#: Texts that the scorer is trained on, at most (in expectation; chosen by a hash of their content).
TRAINING_TEXTS = 10_000
_WORD_BITS, _PAIR_BITS = 17, 12
FEATURES = (1 << _WORD_BITS) + (1 << _PAIR_BITS)


_BYTES = np.arange(256)
#: Numbers of whole words begin here, those of stems end.
WHOLE = 1 << 49
_SIGN = (_BYTES >= 33) & (_BYTES <= 47) | (_BYTES == 124)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_SMALL = (_BYTES >= 97) & (_BYTES <= 122)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _WORD_BITS)).astype(np.int64)


def telling_terms(letters: Words, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text and stems that stand out in it, of those ``known`` if given: the text's place and the term's number.

    Numbers from ``WHOLE`` on are words.
    """
    found = []
    for size in (*STEMS, 0):
        long = np.flatnonzero(letters.end - letters.start >= size)
        end = letters.start[long] + size if size else letters.end[long]
        terms = (range_hashes(letters.data, letters.start[long], end) >> np.uint64(15)).astype(np.int64) + (0 if size else WHOLE)
        held = slice(None) if known is None else np.isin(terms, known)
        found.append((letters.doc[long][held] << 50) + terms[held])
    keys, n = np.unique(np.concatenate(found), return_counts=True)
    keys = keys[(keys & WHOLE > 0) | (n >= np.maximum(2, letters.count[keys >> 50] / STANDS_OUT))]
    return keys >> 50, keys & (2 * WHOLE - 1)


def abused(letters: Words, abuse: np.ndarray) -> np.ndarray:
    """Whether each text has an abusive stem that stands out, or two different abusive words; a single one may be quoted."""
    if not len(abuse):
        return np.zeros(letters.size, bool)
    doc, terms = telling_terms(letters, abuse)
    return np.bincount(doc, np.where(terms < WHOLE, 2, 1), letters.size) >= 2


def _terms_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        doc, terms = telling_terms(Words(part.column("text"), lower=True, between=NO_LETTER))
        found, at, n = np.unique(terms, return_inverse=True, return_counts=True)
        toxic = np.bincount(at, part.column("toxic").to_numpy(zero_copy_only=False)[doc], len(found)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n), pa.array(toxic)], ["term", "n", "toxic"])


def abusive_terms(docs: DataFrame, labels: DataFrame, labelled_texts: int = LABELLED_TEXTS) -> np.ndarray:
    """Words and stems that tell toxic texts from others, as numbers in order (see :func:`telling_terms`).

    ``labels``: doc_id and toxic; rows with nulls are passed over, of several for one document the
    largest counts, and copies of a text count once.
    """
    known = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    part = int(min(1, labelled_texts / max(known.count(), 1)) * (1 << 30))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < part).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(drawn), "doc_id")
    sample = sample.groupBy(F.xxhash64("text")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")).select("text", "toxic")
    terms = (sample.mapInArrow(_terms_by_label, "term long, n long, toxic long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
             .where((F.col("toxic") >= MIN_TOXIC) & (F.col("toxic") >= MIN_TOXIC_SHARE * F.col("n"))).select("term").toPandas())
    return np.sort(terms["term"].to_numpy(np.int64))


def _describe(part: pa.RecordBatch, abuse: np.ndarray, features: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Votes per text as bits, and its distinct features: slots and bounds per text."""
    words = Words(part.column("text"))
    counts, data, size = text_counts(words), words.data, words.size
    n = np.maximum(counts["n_words"], 1)
    inside = lambda flags: np.diff(np.searchsorted(np.flatnonzero(flags), words.offsets))
    hashes = words.hashes()
    same = np.zeros(len(hashes), np.int64)
    same[1:] = (hashes[1:] == hashes[:-1]) & (words.doc[1:] == words.doc[:-1])
    letters = Words(part.column("text"), lower=True, between=NO_LETTER)
    tests = [
        5 * counts["n_repeat_words"] > n,
        10 * np.bincount(words.doc, same, size) > n,
        10 * counts["n_symbols"] > n,
        4 * inside(_SIGN[data]) > 3 * n,
        inside(_CAPITAL[data]) > inside(_SMALL[data]),
        10 * inside(data == ord("!")) > n,
        20 * inside(data == ord("|")) > n,
        abused(letters, abuse),
    ]
    votes = sum(test.astype(np.int64) << i for i, test in enumerate(tests))
    if not features:
        return votes, np.zeros(0, np.int64), np.zeros(size + 1, np.int64)
    pairs = np.zeros(size << _PAIR_BITS, bool)
    of_byte = np.repeat(np.arange(size) << _PAIR_BITS, np.diff(words.offsets))
    pairs[of_byte + (window_codes(words.data, words.offsets) & np.uint32((1 << _PAIR_BITS) - 1))] = True
    pairs = np.flatnonzero(pairs)
    pairs = (pairs >> _PAIR_BITS) * FEATURES + (pairs & ((1 << _PAIR_BITS) - 1)) + (1 << _WORD_BITS)
    found = np.sort(np.concatenate([np.unique(letters.doc * FEATURES + _slots(letters.hashes())), pairs]))
    return votes, found % FEATURES, np.searchsorted(found, np.arange(size + 1) * FEATURES)


def estimate_labellers(votes: np.ndarray, n: np.ndarray, labellers: int, steps: int = 300) -> np.ndarray:
    """Probability that a text with each pattern of ``votes`` is unfit, ``n`` texts having it.

    A mixture of fit and unfit texts, in which labellers vote independently, is fitted by
    expectation-maximisation; what is found are each labeller's hit and false alarm rates.
    """
    bits = (votes[:, None] >> np.arange(labellers) & 1).astype(float)
    share, hit, alarm = 0.2, np.full(labellers, 0.3), np.full(labellers, 0.01)
    for _ in range(steps):
        odds = (np.log(share / (1 - share)) + bits @ np.log(hit / alarm) + (1 - bits) @ np.log((1 - hit) / (1 - alarm)))
        unfit = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        bad, good = unfit * n, (1 - unfit) * n
        share = np.clip(bad.sum() / max(n.sum(), 1), 1e-3, 0.5)
        hit = np.clip((bad @ bits + 0.5) / (bad.sum() + 1), 1e-3, 0.999)
        alarm = np.clip((good @ bits + 0.05) / (good.sum() + 1), 1e-5, MAX_ALARM)
    return unfit


def train_scorer(slots: np.ndarray, first: np.ndarray, target: np.ndarray, epochs: int = 15) -> np.ndarray:
    """Logistic regression on sets of features by adaptive gradient steps; the last weight is the bias."""
    weight, seen = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-3)
    order, size = np.random.default_rng(0), 128
    count = np.diff(first)
    for _ in range(epochs):
        for rows in np.array_split(order.permutation(len(count)), max(1, len(count) // size)):
            at = np.concatenate([np.arange(first[i], first[i + 1]) for i in rows]) if len(rows) else np.zeros(0, int)
            own = np.repeat(np.arange(len(rows)), count[rows])
            root = np.sqrt(np.maximum(count[rows], 1))
            z = np.bincount(own, weight[slots[at]], len(rows)) / root + weight[-1]
            error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - target[rows]
            step = np.append(np.bincount(slots[at], (error / root)[own], FEATURES), error.sum())
            seen += step ** 2
            weight -= 0.3 * step / np.sqrt(seen)
    return weight


def _vote(abuse: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            votes, n = np.unique(_describe(part, abuse, features=False)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(votes), pa.array(n)], ["votes", "n"])

    return run


def _examples(abuse: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            votes, slots, first = _describe(part, abuse)
            yield pa.RecordBatch.from_arrays(
                [pa.array(votes), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(slots.astype(np.int32)))],
                ["votes", "slots"])

    return run


def _score(weights, abuse: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = weights.value
        for part in slices(batches):
            votes, slots, first = _describe(part, abuse)
            count = np.diff(first)
            own = np.repeat(np.arange(len(count)), count)
            z = np.bincount(own, weight[slots], len(count)) / np.sqrt(np.maximum(count, 1)) + weight[-1]
            score = np.where(count > 0, 1 / (1 + np.exp(np.clip(z, -30, 30))), 0.0)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score), pa.array(votes)],
                                             ["doc_id", "score", "votes"])

    return run


def quality_scores(docs: DataFrame, labels: DataFrame | None = None, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, score, votes and ``kept``.

    ``score``: probability that the text is fit for training, ``kept`` from 0.5 on; ``votes``: the
    tests against it as bits, in the order of ``LABELLERS``.  Null and empty texts score 0.
    ``labels`` (doc_id, toxic) teach the test for abuse, which is silent without them.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    context = docs.sparkSession.sparkContext
    abuse = np.zeros(0, np.int64) if labels is None else abusive_terms(docs, labels)
    patterns = texts.select("text").mapInArrow(_vote(abuse), "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n")).toPandas()
    votes, n = patterns["votes"].to_numpy(np.int64), patterns["n"].to_numpy(float)
    unfit = estimate_labellers(votes, n, len(LABELLERS))
    part = int(min(1, training_texts / max(n.sum(), 1)) * (1 << 30))
    sample = (texts.select("text").where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < part)
              .mapInArrow(_examples(abuse), "votes long, slots array<int>").toPandas())
    slots = np.concatenate([np.zeros(0, np.int64), *sample["slots"]]).astype(np.int64)
    first = np.concatenate([[0], np.cumsum([len(s) for s in sample["slots"]])]).astype(np.int64)
    order = np.argsort(votes)
    target = unfit[order][np.searchsorted(votes[order], sample["votes"].to_numpy(np.int64))] if len(sample) else np.zeros(0)
    weights = context.broadcast(train_scorer(slots, first, target))
    return texts.mapInArrow(_score(weights, abuse), "doc_id long, score double, votes long").withColumn("kept", F.col("score") >= 0.5)


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality scores of the ``documents`` table; toxic texts are learnt from ``labels``, but for a fifth of the ids."""
    taught = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) != 0
    return quality_scores(spark.read.parquet(table_path(base, "documents")), spark.read.parquet(table_path(base, "labels")).where(taught))
