"""Score texts for toxicity, also when their words are disguised.

Abuse is often written so that word lists miss it: ``1d10t``, ``i d i o t``, ``idiooot``.  Such
words are read as the output of a noisy channel.  The characters that each sign may stand for
form a lattice, and the likeliest way through it, under a language model of letters counted over
all texts, restores the word (Viterbi).  A linear model, trained on labelled texts in their
restored form, then scores every text by the words and word beginnings it uses and how often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.scan import NO_LETTER, Words, range_hashes, slices, text_bytes
from shelfwatch.sources.tables import table_path

#: Letters that a sign is used for.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}

#: Symbols of the language model: 0 between words, a-z, and one for all other letters.
SYMBOLS, ORDER = 28, 4
CONTEXTS = SYMBOLS ** (ORDER - 1)
#: Log probabilities of the channel: a sign for a letter, a sign that is one, a letter kept or
#: dropped in a pair and in a longer run, a separator dropped or kept in spaced and other words.
SIGN_AS_LETTER, SIGN_AS_SIGN = -1.0, -7.0
PAIR_KEPT, PAIR_DROPPED, RUN_KEPT, RUN_DROPPED = 0.0, -3.0, -3.0, -0.2
SPACED_DROPPED, SPACED_KEPT, OTHER_DROPPED, OTHER_KEPT = -0.3, -3.0, -7.0, 0.0

#: Labelled texts that the scorer is fitted on, at most (in expectation; chosen by a hash of their ids).
TRAINING_TEXTS = 20_000
#: Features of the scorer, those that tell toxic from other texts best.
FEATURES = 1024
#: Word beginnings of so many bytes count, and whole words.
BEGINNINGS = (3, 4, 5, 6, 7, 8)
#: Shares of a text's words from which a word or beginning counts again; short texts count as ``LEAST_WORDS``.
SHARES, LEAST_WORDS = np.array([0, 0.0025, 0.005, 0.01, 0.02]), 20
_SLOT_BITS = 22

_BYTES = np.arange(256)
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[65:91] = _SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[0xC2:] = SYMBOLS - 1
_LATER = (_BYTES >= 0x80) & (_BYTES < 0xC0)  # second and later bytes of a character
_SMALL = np.where((_BYTES >= 65) & (_BYTES < 91), _BYTES + 32, _BYTES).astype(np.uint8)
_SIGN = np.zeros(256, bool)
_SIGN[[ord(sign) for sign in STANDS_FOR]] = True
_CLOSING = np.zeros(256, bool)
_CLOSING[[ord(sign) for sign in "!|+("]] = True


def letter_windows(texts: pa.Array) -> np.ndarray:
    """Codes of all windows of ``ORDER`` symbols, each text between word borders."""
    data, offsets = text_bytes(texts)
    symbols = np.insert(_SYMBOL[data], offsets, 0)
    own = np.insert(~_LATER[data], offsets, True)
    symbols = symbols[own]
    symbols = symbols[np.append(True, (symbols[1:] > 0) | (symbols[:-1] > 0))]
    padded = np.concatenate([np.zeros(ORDER - 1, np.int64), symbols])
    return sum(padded[i:i + len(symbols)] * SYMBOLS ** (ORDER - 1 - i) for i in range(ORDER))


def letter_model(counts: np.ndarray, weight: float = 5.0) -> np.ndarray:
    """Log probability of each window's last symbol after the others; short contexts fill in for rare ones."""
    lower = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        own = counts.reshape(-1, SYMBOLS ** order).sum(0).reshape(-1, SYMBOLS).astype(float)
        lower = (own + weight * lower.reshape(-1, SYMBOLS)[np.arange(len(own)) % max(len(own) // SYMBOLS, 1)]) / (
            own.sum(1, keepdims=True) + weight)
    return np.log(lower).ravel().astype(np.float32)


def lattice(word: str) -> list[list[tuple[str, float]]]:
    """What each character of a disguised word may stand for, with log probabilities.

    An empty string drops the character and a blank ends a word.
    """
    letters = [c.isalpha() or c in STANDS_FOR for c in word]
    pieces = "".join(c if is_letter else " " for c, is_letter in zip(word, letters)).split()
    spaced = len(pieces) > 2 and sum(map(len, pieces)) < 2 * len(pieces)
    columns, at = [], 0
    while at < len(word):
        c, end = word[at].lower(), at + 1
        while end < len(word) and word[end].lower() == c:
            end += 1
        if not letters[at]:
            own = [("", SPACED_DROPPED), (" ", SPACED_KEPT)] if spaced else [("", OTHER_DROPPED), (" ", OTHER_KEPT)]
        elif c in STANDS_FOR:
            own = [(letter, SIGN_AS_LETTER) for letter in STANDS_FOR[c]] + [(" ", SIGN_AS_SIGN)]
        else:
            own = [(c, 0.0)]
        kept, dropped = (PAIR_KEPT, PAIR_DROPPED) if end - at == 2 else (RUN_KEPT, RUN_DROPPED)
        again = [(to, cost + kept) for to, cost in own] + [("", dropped)] if letters[at] else own
        columns += [own] + [again] * (end - at - 1)
        at = end
    return columns


def symbol(letter: str) -> int:
    return 0 if letter == " " else ord(letter) - 96 if "a" <= letter <= "z" else SYMBOLS - 1


def restore(word: str, model) -> str:
    """The likeliest reading of ``word`` (see :func:`lattice`) under the letter ``model``: Viterbi over its last symbols."""
    paths = {0: (0.0, None)}
    for column in lattice(word):
        ahead: dict[int, tuple] = {}
        for context, (score, path) in paths.items():
            for letter, cost in column:
                if not letter or letter == " " and context % SYMBOLS == 0:
                    to, total, way = context, score + cost, path
                else:
                    window = context * SYMBOLS + symbol(letter)
                    to, total, way = window % CONTEXTS, score + cost + model[window], (path, letter)
                if to not in ahead or total > ahead[to][0]:
                    ahead[to] = total, way
        paths = ahead
    _, path = max(((score + (model[context * SYMBOLS] if context % SYMBOLS else 0.0), path) for context, (score, path) in paths.items()),
                  key=lambda found: found[0])
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters)).strip()


def disguised(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges that may hold disguised words, and the text of each.

    These are words in which a sign takes the place of a letter, a letter stands three times in
    a row or three letters stand twice, and letters set apart: three or more single ones, or
    one word with a separator after each.
    """
    data = words.data
    size = words.end - words.start
    if not len(size):
        return words.start, words.end, words.doc
    letter = ~NO_LETTER[data]
    total = lambda flags: np.diff(np.append(0, np.cumsum(flags))[np.stack([words.start, words.end])], axis=0)[0]
    same = np.zeros(len(data), bool)
    same[1:] = letter[1:] & (_SMALL[data[1:]] == _SMALL[data[:-1]]) & (data[1:] < 0x80)
    thrice = same.copy()
    thrice[1:] &= same[:-1]
    same[words.start] = thrice[words.start] = False
    thrice[np.minimum(words.start + 1, len(data) - 1)] = False
    letters, signs = total(letter), total(_SIGN[data])
    last = words.end - 1
    at_end = signs - total(_SIGN[data] & ~_CLOSING[data])  # signs that also close a sentence
    closing = np.where(_CLOSING[data[last]] & (at_end == signs) & ~letter[last], 1, 0)
    follows = np.zeros(len(data), bool)
    follows[:-1] = _SIGN[data[:-1]] & letter[1:]
    follows[last] = False
    found = (letters > 0) & ((signs > 0) & ((closing == 0) | (total(follows) > 0)) | (total(thrice) > 0) | (total(same) > 2)
                             | (letters > 2) & (size - letters >= letters - 1) & (total(data >= 0x80) == 0))
    ends = ~letter[last] & (_CLOSING[data[last]] | ~_SIGN[data[last]])  # a mark behind the letter, as in "n!"
    single = (letter[words.start] | _SIGN[data[words.start]]) & ((size == 1) | (size == 2) & ends)
    first = np.append(True, ~single[1:] | ~single[:-1] | (words.doc[1:] != words.doc[:-1]))
    run = np.cumsum(first) - 1
    opens = np.flatnonzero(first)
    closes = np.append(opens[1:], len(first)) - 1
    together = (closes - opens >= 2) & (np.bincount(run, letters) > 0)
    alone = found & ~together[run]
    starts = np.concatenate([words.start[alone], words.start[opens[together]]])
    order = np.argsort(starts, kind="stable")
    return (starts[order], np.concatenate([words.end[alone], words.end[closes[together]]])[order],
            np.concatenate([words.doc[alone], words.doc[opens[together]]])[order])


def restored_words(texts: pa.Array, model) -> tuple[list[tuple[Words, np.ndarray, np.ndarray]], np.ndarray]:
    """All words of the texts, disguised ones restored, as (words, which of them count, text of each); and how many per text."""
    start, end, doc = disguised(Words(texts))
    plain = Words(texts, lower=True, between=NO_LETTER)
    inside = np.searchsorted(start, plain.start, side="right") - 1
    apart = (inside < 0) | (plain.start >= end[inside]) if len(start) else np.ones(len(plain.start), bool)
    raw = text_bytes(texts)[0].tobytes()
    known: dict[bytes, str] = {}
    for a, b in zip(start.tolist(), end.tolist()):
        if raw[a:b] not in known:
            known[raw[a:b]] = restore(raw[a:b].decode(), model)
    again = Words(pa.array([known[raw[a:b]] for a, b in zip(start.tolist(), end.tolist())], pa.string()), between=NO_LETTER)
    parts = [(plain, apart, plain.doc), (again, np.ones(len(again.start), bool), doc[again.doc])]
    return parts, sum(np.bincount(of[use], minlength=len(texts)) for _, use, of in parts)


def text_features(texts: pa.Array, model) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text, as its place and the feature's number, in order of both."""
    parts, count = restored_words(texts, model)
    found = []
    for words, use, doc in parts:
        length = words.end - words.start
        for size in (*BEGINNINGS, 0):
            long = use & (length >= size)
            end = words.start[long] + size if size else words.end[long]
            hashes = range_hashes(words.data, words.start[long], end) ^ np.uint64(0 if size else 1 << 63)
            found.append((doc[long] << _SLOT_BITS) + (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64))
    slots, uses = np.unique(np.concatenate(found), return_counts=True)
    doc = slots >> _SLOT_BITS
    level = np.searchsorted(SHARES, uses / np.maximum(count[doc], LEAST_WORDS), side="right")
    rows = np.repeat(np.arange(len(slots)), level)
    step = np.arange(len(rows)) - np.repeat(np.cumsum(level) - level, level)
    return doc[rows], (slots[rows] & ((1 << _SLOT_BITS) - 1)) * len(SHARES) + step


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SYMBOLS ** ORDER, np.int64)
    for part in slices(batches):
        counts += np.bincount(letter_windows(part.column("text")), minlength=len(counts))
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["code", "n"])


def _evidence(model: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts and toxic texts with each feature."""
        for part in slices(batches):
            doc, feature = text_features(part.column("text"), memoryview(model.value))
            features, at, n = np.unique(feature, return_inverse=True, return_counts=True)
            toxic = np.bincount(at, part.column("toxic").to_numpy(zero_copy_only=False)[doc], len(features)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(features), pa.array(n), pa.array(toxic)], ["feature", "n", "toxic"])

    return run


def _chosen(texts: pa.Array, model, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the texts and of their features in the sorted array ``chosen``."""
    doc, feature = text_features(texts, model)
    at = np.minimum(np.searchsorted(chosen, feature), max(len(chosen) - 1, 0))
    held = chosen[at] == feature if len(chosen) else np.zeros(len(feature), bool)
    return doc[held], at[held]


def _examples(model: Broadcast, chosen: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            doc, at = _chosen(part.column("text"), memoryview(model.value), chosen)
            first = np.searchsorted(doc, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("toxic"), pa.ListArray.from_arrays(pa.array(first), pa.array(at.astype(np.int32)))], ["toxic", "features"])

    return run


def fit_scorer(features: np.ndarray, toxic: np.ndarray, steps: int = 600, shrink: float = 1.0) -> np.ndarray:
    """Logistic regression on 0/1 features (text, feature), by gradient steps; the last weight is the bias."""
    held = np.column_stack([features, np.ones(len(features), np.float32)]).astype(np.float32)
    weight, mean, square = np.zeros((3, held.shape[1]))
    keep = np.append(np.full(features.shape[1], shrink), 0) / max(len(toxic), 1)
    for step in range(1, steps + 1):
        slope = held.T @ (1 / (1 + np.exp(-held @ weight.astype(np.float32))) - toxic) / len(toxic) + keep * weight
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weight -= 0.05 * (1 - step / steps) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weight


def _score(model: Broadcast, chosen: np.ndarray, weight: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            doc, at = _chosen(part.column("text"), memoryview(model.value), chosen)
            z = np.bincount(doc, weight[at], part.num_rows) + weight[-1]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))],
                                             ["doc_id", "score"])

    return run


def letter_counts(texts: DataFrame) -> np.ndarray:
    """How often each window of letters occurs in the column ``text``: at most 28**4 numbers, however many texts."""
    counts = np.zeros(SYMBOLS ** ORDER, np.int64)
    rows = texts.select("text").mapInArrow(_count_letters, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    counts[rows["code"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def distinctive_features(evidence: DataFrame, texts: int, toxic: int, count: int = FEATURES) -> np.ndarray:
    """The features whose presence says most about ``toxic`` (by likelihood ratio), sorted."""
    def fit(of, n):
        return F.when((of > 0) & (of < n), of * F.log(of / n) + (n - of) * F.log((n - of) / n)).otherwise(0.0)

    own = fit(F.col("toxic"), F.col("n"))
    rest = fit(F.lit(toxic) - F.col("toxic"), F.lit(texts) - F.col("n"))
    best = (evidence.groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
            .select("feature", (own + rest).alias("gain")).orderBy(F.desc("gain"), "feature").limit(count).collect())
    return np.array(sorted(row.feature for row in best), np.int64)


def toxicity_scores(docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id and score, the probability that it is toxic.

    ``labels`` (doc_id, toxic) are learnt from; of more than ``training_texts`` a part is drawn.
    Letters are counted over all texts of ``docs``.  Null and empty texts score like a text
    without any telling word.  Without labels, or with one kind only, all texts score the same.
    Labels that are null are passed over; of several for one document the largest counts.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    part = int(min(1, training_texts / max(known.count(), 1)) * (1 << 30))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < part).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = texts.join(F.broadcast(drawn), "doc_id").select("text", "toxic")  # about training_texts short rows
    context = docs.sparkSession.sparkContext
    model = context.broadcast(letter_model(letter_counts(texts)))
    total = drawn.join(texts.select("doc_id"), "doc_id").agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    chosen = np.zeros(0, np.int64)
    weight = np.array([np.log((total.toxic + 0.5) / (total.n - total.toxic + 0.5)) if total.n else -3.0])
    if 0 < total.toxic < total.n:
        evidence = sample.mapInArrow(_evidence(model), "feature long, n long, toxic long")
        chosen = distinctive_features(evidence, total.n, total.toxic)
        rows = sample.mapInArrow(_examples(model, chosen), "toxic int, features array<int>").toPandas()
        held = np.zeros((len(rows), len(chosen)), np.float32)
        counts = rows["features"].map(len).to_numpy(np.int64)
        held[np.repeat(np.arange(len(rows)), counts), np.concatenate([np.zeros(0, np.int64), *rows["features"]]).astype(np.int64)] = 1
        weight = fit_scorer(held, rows["toxic"].to_numpy(np.float32))
    return texts.mapInArrow(_score(model, chosen, weight), "doc_id long, score double")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of the ``documents`` table; a fifth of the ids, ``held_out``, teaches nothing."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    scores = toxicity_scores(spark.read.parquet(table_path(base, "documents")),
                             spark.read.parquet(table_path(base, "labels")).where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
