"""Quality rules: counts that fail a text outright, and language-specific perplexity bands.

Spark counts every word and every window of four characters of the corpus.  A word's
probability comes from how often the other texts use it, and backs off, with modified
Kneser-Ney discounts, to the probability of its spelling.  The spelling model has at most
64**4 windows, kept as sorted arrays of window codes, and is broadcast.  The word counts
grow with the corpus: words that make up at least ``FREQUENT`` of it, which are at most
1 / ``FREQUENT``, are broadcast as a sorted hash array, and all others are joined.  Text far
below its language's usual perplexity is repetitive or shouted, text far above it is noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.scan import SPACE, Words, mix, per_text, range_hashes, shingles, slices
from shelfwatch.session import StoredCopy, settled
from shelfwatch.sources.tables import table_path

ORDER = 4
_BITS = 6
_LINE_END = 29
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Share of all words from which a word counts as frequent.
FREQUENT = 2.0 ** -20
#: Half the width of a band, in standard deviations as the quartiles give them.
BAND_WIDTH = 4.5
#: Texts of so many bytes have twice the variance of long ones, and a band to match.
SHORT_BYTES = 500
#: A language of so many texts has a band of twice the variance, and half of its spread is that of other languages.
FEW_TEXTS = 20
#: Distance of a quartile from the median, at least; where most texts are copies it would be nothing but rounding.
LEAST_SPREAD = 0.02


def _classes() -> np.ndarray:
    """64 character classes: a-z apart, A-Z, digits, space, line end, 16 of signs, 18 of other bytes."""
    out = np.zeros(256, np.uint32)
    for byte in range(256):
        char = chr(byte)
        out[byte] = (byte - ord("a") if "a" <= char <= "z" else 26 if "A" <= char <= "Z"
                     else 27 if "0" <= char <= "9" else _LINE_END if char == "\n" else 28 if byte <= 32
                     else 30 + byte % 16 if byte < 128 else 46 + byte % 18)
    return out


_CLASS = _classes()


def window_codes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per byte, the classes of it and the three before it in its run (line ends before the start); runs begin at ``offsets``."""
    own = _CLASS[data]
    out = own.copy()
    for back in range(1, ORDER):
        before = np.full(len(own), _LINE_END, np.uint32)
        before[back:] = own[:-back]
        for i in range(back):
            at = offsets[:-1] + i
            before[at[at < offsets[1:]]] = _LINE_END
        out |= before << np.uint32(_BITS * back)
    return out


def spelling(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Window codes of all bytes in words, and where each word begins among them (one more at the end)."""
    bounds = np.concatenate([[0], np.cumsum(words.end - words.start)]).astype(np.int64)
    return window_codes(words.data[~SPACE[words.data]], bounds), bounds


def discounts(of: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 0, 1, 2 and more, given how many entries occur 1 to 4 times."""
    of = [max(int(x), 1) for x in of]
    y = of[0] / (of[0] + 2 * of[1])
    return np.clip([0, *(k - (k + 1) * y * of[k] / of[k - 1] for k in (1, 2, 3))], 0, [0, 0.95, 1.9, 2.8])


class WindowModel:
    """Interpolated modified Kneser-Ney probabilities of windows, as sorted arrays per order."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        """``codes``: distinct windows of the highest order; ``counts``: how often each occurs."""
        tables = {}
        order = np.argsort(codes)
        codes, counts = codes[order].astype(np.uint32), counts[order].astype(np.float64)
        for n in range(ORDER, 0, -1):
            tables[n] = codes, counts
            codes, counts = np.unique(codes & self._mask(n - 1), return_counts=True)
        self.keys, self.log, self.contexts, self.rest = {}, {}, {}, {}
        lower = np.full(1, 1 / 2 ** _BITS)
        below = np.zeros(1, np.uint32)
        for n in range(1, ORDER + 1):
            codes, counts = tables[n]
            cut = discounts([(counts == k).sum() for k in range(1, 5)])
            taken = np.minimum(cut[np.minimum(counts, 3).astype(int)], counts)
            contexts, at = np.unique(codes >> np.uint32(_BITS), return_inverse=True)
            total = np.bincount(at, counts)
            rest = np.bincount(at, taken) / total
            own = (counts - taken) / total[at] + rest[at] * lower[np.searchsorted(below, codes & self._mask(n - 1))]
            self.keys[n], self.log[n] = codes, np.log(np.maximum(own, 1e-12)).astype(np.float32)
            self.contexts[n], self.rest[n] = contexts, np.log(np.maximum(rest, 1e-12)).astype(np.float32)
            lower, below = own, codes
        self.direct = None

    @staticmethod
    def _mask(n: int) -> np.uint32:
        return np.uint32((1 << (_BITS * n)) - 1)

    def log_probability(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of each window's last character after the ones before it."""
        if self.direct is None:  # unpacked once per worker: a lookup is faster than a search
            self.direct = np.full(1 << (_BITS * ORDER), np.nan, np.float32)
            self.direct[self.keys[ORDER]] = self.log[ORDER]
        out = self.direct[codes]
        new = np.flatnonzero(np.isnan(out))
        out[new] = self._search(codes[new], ORDER)
        return out

    def _search(self, codes: np.ndarray, n: int) -> np.ndarray:
        if not n or not len(self.keys[n]):
            return np.full(len(codes), -_BITS * np.log(2), np.float32)
        at = np.minimum(np.searchsorted(self.keys[n], codes), len(self.keys[n]) - 1)
        out = self.log[n][at]
        new = np.flatnonzero(self.keys[n][at] != codes)
        if len(new):
            before = codes[new] >> np.uint32(_BITS)
            at = np.minimum(np.searchsorted(self.contexts[n], before), len(self.contexts[n]) - 1)
            known = self.contexts[n][at] == before
            out[new] = np.where(known, self.rest[n][at], 0) + self._search(codes[new] & self._mask(n - 1), n - 1)
        return out


def _word_codes(words: Words) -> np.ndarray:
    """Word hashes as negative numbers, so that they share a column with window codes.

    47 bits tell words apart; the zero bytes below them take no room in compressed shuffles.
    """
    return (words.hashes() >> np.uint64(16) << np.uint64(16) | np.uint64(1 << 63)).view(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        codes, at = np.unique(np.concatenate([x[0] for x in held]), return_inverse=True)
        return codes, np.bincount(at, np.concatenate([x[1] for x in held])).astype(np.int64)

    def rows() -> Iterator[pa.RecordBatch]:
        codes, counts = merged()
        for at in range(0, len(codes), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(codes[at:at + 100_000]), pa.array(counts[at:at + 100_000])], ["code", "n"])

    for part in slices(batches):
        words = Words(part.column("text"))
        held += [np.unique(codes, return_counts=True) for codes in (_word_codes(words), spelling(words)[0].astype(np.int64))]
        if sum(len(x[0]) for x in held) > 2_000_000:
            held = [merged()]
            if len(held[0][0]) > 1_000_000:
                yield from rows()
                held = []
    if held:
        yield from rows()


class WordModel:
    """What every task holds to score words: spelling windows, frequent words and discounts."""

    def __init__(self, windows: WindowModel, codes: np.ndarray, counts: np.ndarray, total: int, of: list[int], words: int):
        """``of``: how many words occur 1 to 4 times; ``total`` and ``words``: all words, and different ones."""
        order = np.argsort(codes)
        self.windows, self.codes, self.counts, self.total = windows, codes[order], counts[order], max(total, 1)
        self.cut = discounts(of)
        taken = self.cut[1] * of[0] + self.cut[2] * of[1] + self.cut[3] * (words - of[0] - of[1])
        self.rest = float(np.log(min(max(taken / self.total, 1e-9), 1)))

    def frequent(self, codes: np.ndarray) -> np.ndarray:
        """Counts of frequent words, 0 for others."""
        if not len(self.codes):
            return np.zeros(len(codes), np.int64)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.counts[at], 0)

    def log_probability(self, counts: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """Log probability of words that occur ``counts`` times, the occurrence at hand left out."""
        others = np.maximum(counts - 1, 0)
        own = (others - self.cut[np.minimum(others, 3)]) / self.total
        return np.logaddexp(np.log(np.maximum(own, 1e-300)), self.rest + spelled)


def train_model(counts: DataFrame) -> WordModel:
    """The model from ``counts`` (code, n); at most 64**4 windows and 1 / ``FREQUENT`` words reach the driver."""
    windows = counts.where("code >= 0").toPandas()
    words = counts.where("code < 0")
    total, different, *of = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), *(F.count_if(F.col("n") == k) for k in range(1, 5))).first()
    often = words.where(F.col("n") >= max(total * FREQUENT, 2)).toPandas()
    return WordModel(WindowModel(windows["code"].to_numpy(np.int64), windows["n"].to_numpy(np.int64)),
                     often["code"].to_numpy(np.int64), often["n"].to_numpy(np.int64), total, of, different)


_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def text_counts(words: Words) -> dict[str, np.ndarray]:
    """Per text: characters in words, symbols, repeated lines and words in repeated windows."""
    data, offsets = words.data, words.offsets
    starts = (data & 0xC0) != 0x80
    spaces = SPACE[data]
    breaks = np.flatnonzero(data == 0x0A)
    bounds = np.union1d(np.union1d(offsets[:-1], breaks + 1), [len(data)])
    begin, end = bounds[:-1], bounds[1:].copy()
    if len(data):
        end -= data[end - 1] == 0x0A
    full = np.searchsorted(words.start, end) > np.searchsorted(words.start, begin)
    begin, end = begin[full], end[full]
    of_line = np.searchsorted(offsets, begin, side="right") - 1
    _, once = np.unique(mix(range_hashes(data, begin, end) ^ mix(of_line.astype(np.uint64))), return_index=True)

    runs, doc, at = shingles(words, 5, short=False)
    _, which, often = np.unique(mix(runs ^ mix(doc.astype(np.uint64))), return_inverse=True, return_counts=True)
    again = at[often[which] > 1]
    cover = np.bincount(again, minlength=len(words.start) + 1) - np.bincount(again + 5, minlength=len(words.start) + 1)[:len(words.start) + 1]
    return {
        "n_words": words.count,
        "word_chars": per_text((starts & ~spaces).astype(np.int32), offsets),
        "n_symbols": np.diff(np.searchsorted(np.flatnonzero(_SYMBOL[data]), offsets)),
        "n_dup_lines": np.bincount(of_line, minlength=words.size) - np.bincount(of_line[once], minlength=words.size),
        "n_repeat_words": per_text((np.cumsum(cover)[:len(words.start)] > 0).astype(np.int32), words.first),
    }


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _score(model):
    """Counts per text, the log probability of its frequent words, and its other words with their spelling's."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for part in slices(batches):
            words = Words(part.column("text"))
            counts = text_counts(words)
            codes, (windows, bounds) = _word_codes(words), spelling(words)
            spelled = per_text(model.value.windows.log_probability(windows).astype(np.float64), bounds)
            often = model.value.frequent(codes)
            log = np.where(often > 0, model.value.log_probability(often, spelled), 0)
            rare = np.flatnonzero(often == 0)
            lists = pa.array(np.searchsorted(rare, words.first).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + part.num_rows)), part.column("doc_id"), part.column("lang"),
                 *(pa.array(counts[c].astype(np.int64)) for c in COUNTS), pa.array(np.diff(bounds[words.first])),
                 pa.array(per_text(log, words.first)), pa.ListArray.from_arrays(lists, pa.array(codes[rare])),
                 pa.ListArray.from_arrays(lists, pa.array(spelled[rare].astype(np.float32)))],
                ["row", "doc_id", "lang", *COUNTS, "n_bytes", "log", "rare", "spelled"])
            row += part.num_rows

    return run


def _rare_words(scored: DataFrame, counts: DataFrame, model: WordModel) -> DataFrame:
    """Per ``row``, the log probability of its words that are not frequent; those found nowhere else are only spelled."""
    found = (scored.select("row", F.explode(F.arrays_zip("rare", "spelled")).alias("w")).select("row", "w.rare", "w.spelled")
             .join(counts.where("code < 0 and n > 1").select(F.col("code").alias("rare"), "n"), "rare", "left"))
    others = F.coalesce(F.col("n") - 1, F.lit(0))
    cut = F.when(others == 1, model.cut[1]).when(others == 2, model.cut[2]).otherwise(model.cut[3])
    spelled = F.col("spelled").cast("double") + model.rest
    log = F.when(others == 0, spelled).otherwise(F.log((others - cut) / model.total + F.exp(spelled)))
    return found.groupBy("row").agg(F.sum(log).alias("rare_log"))


def quality_rules(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang): counts, perplexity and ``kept``.

    ``base_failed``: under ten words, or over a fifth of the words in five-word
    windows that recur in the text.  ``kept``: not so, and the text's log perplexity per
    byte lies in its language's band.  The band reaches from the language's own median by
    ``BAND_WIDTH`` deviations either way, wider for short texts and, without a step, for
    languages of few texts.  A null, empty or blank text has no words and fails; a null
    language uses the band of all texts.  Repeated rows are each judged, and no row is dropped.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    counts = StoredCopy(docs.select("text").mapInArrow(_count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")), "counts")
    model = train_model(counts.df)
    schema = ", ".join(["row long, doc_id long, lang string", *(f"{c} long" for c in COUNTS),
                        "n_bytes long, log double, rare array<long>, spelled array<float>"])
    words = StoredCopy(docs.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(model)), schema), "words")
    log = F.col("log") + F.coalesce("rare_log", F.lit(0.0))
    scored = StoredCopy(words.df.drop("rare", "spelled").join(_rare_words(words.df, counts.df, model), "row", "left")
                        .select("doc_id", "lang", *COUNTS, "n_bytes", (-log / F.greatest("n_bytes", F.lit(1))).alias("log_perplexity")), "perplexity")
    words.drop()
    counts.drop()
    usual = scored.df.where(f"n_words >= {MIN_WORDS}")
    quartiles = [F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10_000).alias("q"), F.count("*").alias("n")]
    every = usual.agg(*quartiles).first()
    overall = [float(x) for x in every["q"] or [0, 0, 0]]
    bands = StoredCopy(usual.where("lang is not null").groupBy("lang").agg(*quartiles), "bands")
    within = bands.df.agg(*(F.sum(F.col("n") * (F.col("q")[i + 1] - F.col("q")[i])) / F.sum("n") for i in (0, 1))).first()
    typical = [overall[i + 1] - overall[i] if within[i] is None else within[i] for i in (0, 1)]
    q = F.coalesce("q", F.array(*map(F.lit, overall)))
    few = FEW_TEXTS / F.greatest(F.coalesce("n", F.lit(every["n"])), F.lit(1))
    wide = BAND_WIDTH / 0.6745 * F.sqrt((1 + SHORT_BYTES / F.greatest("n_bytes", F.lit(1))) * (1 + few))
    below, above = (F.greatest((q[i + 1] - q[i] + few * typical[i]) / (1 + few), F.lit(LEAST_SPREAD)) for i in (0, 1))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    out = scored.df.join(bands.df, "lang", "left").select(
        "doc_id", *COUNTS, failed.alias("base_failed"), "log_perplexity",
        (q[1] - wide * below).alias("lower"), (q[1] + wide * above).alias("upper"))
    out = out.withColumn("kept", ~F.col("base_failed") & F.col("log_perplexity").between(F.col("lower"), F.col("upper")))
    return settled(out, scored, bands)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality rules over the ``documents`` table."""
    found = quality_rules(spark.read.parquet(table_path(base, "documents")))
    return found.select("doc_id", *COUNTS, "base_failed", "kept", "log_perplexity", "lower", "upper")
