"""Language identification of mixed-language text, word by word.

Every word gets a score per language from hashed character windows; the word's script
rules out languages that don't use it.  Viterbi then labels the words, paying a penalty
for each switch, so a text falls into spans of one language each.  The
text's own language is the one that covers most of its letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.scan import NO_LETTER, Words, slices
from shelfwatch.sources.tables import table_path

WINDOWS = (2, 4)
SLOTS = 1 << 18
SWITCH_PENALTY = 12.0
#: A language takes part in a script if at least this share of its words are in it.
SCRIPT_SHARE = 0.01
_RULED_OUT = -1e3
#: Slices whose words are labelled together.
_TOGETHER = 20

#: Scripts by the first UTF-8 byte of their letters: Greek, Cyrillic, Hebrew and
#: Armenian, Arabic and Syriac, South and South-East Asian, East Asian, Hangul.
_SCRIPTS = np.zeros(256, np.int8)
for _script, (_from, _to) in enumerate(
        [(0xCD, 0xCF), (0xD0, 0xD3), (0xD4, 0xD7), (0xD8, 0xDF), (0xE0, 0xE1), (0xE3, 0xE9), (0xEA, 0xED)], 1):
    _SCRIPTS[_from:_to + 1] = _script
N_SCRIPTS = 8


def _slots(words: Words) -> Iterator[np.ndarray]:
    """Per byte and window size, the slot of the bytes that end there, cut at the word's start."""
    data = np.where(NO_LETTER[words.data], 0, words.data).astype(np.uint32)
    code, before, held = data, data, {}
    for back in range(1, max(WINDOWS)):
        earlier = np.zeros(len(data), np.uint32)
        earlier[1:] = before[:-1]
        earlier[words.start] = 0
        code, before = code | earlier << np.uint32(8 * back), earlier
        held[back + 1] = code
    for size in WINDOWS:
        yield (held[size] + np.uint32(size)) * np.uint32(0x9E3779B1) >> np.uint32(32 - 18)


def _word_scripts(words: Words) -> np.ndarray:
    return np.maximum.reduceat(_SCRIPTS[words.data], words.start) if len(words.start) else np.zeros(0, np.int8)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, how often each slot and (after the slots) each script occurs."""
    held: dict[str, np.ndarray] = {}
    for part in slices(batches):
        words = Words(part.column("text"), lower=True, between=NO_LETTER)
        lang = part.column("lang").dictionary_encode()
        of_doc = lang.indices.to_numpy(zero_copy_only=False)
        letters = ~NO_LETTER[words.data]
        of_byte = np.repeat(of_doc, np.diff(words.offsets))
        slots, scripts = list(_slots(words)), _word_scripts(words)
        for i, name in enumerate(lang.dictionary.to_pylist()):
            own = held.setdefault(name, np.zeros(SLOTS + N_SCRIPTS, np.int64))
            inside = letters & (of_byte == i)
            for slot in slots:
                own[:SLOTS] += np.bincount(slot[inside], minlength=SLOTS)
            own[SLOTS:] += np.bincount(scripts[of_doc[words.doc] == i], minlength=N_SCRIPTS)
    for name, counts in held.items():
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(at)), pa.array(at.astype(np.int32)), pa.array(counts[at])], ["lang", "slot", "n"])


class LanguageModel:
    """Log probabilities of slots and scripts in use, per language."""

    def __init__(self, names: list[str], counts: np.ndarray):
        """``counts``: a row per language, a column per slot and then per script."""
        self.names = names
        windows, scripts = counts[:, :SLOTS] + 0.5, counts[:, SLOTS:]
        log = np.log(windows / windows.sum(axis=1, keepdims=True))
        self.log = (log - log.mean(axis=0)).astype(np.float32) if names else log
        used = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
        self.out = np.where(used | ~used.any(axis=0), 0, _RULED_OUT).T.astype(np.float32)

    def word_scores(self, words: Words) -> np.ndarray:
        if not len(words.start):
            return np.zeros((0, len(self.names)), np.float32)
        total = self.out[_word_scripts(words)]
        letters = np.flatnonzero(~NO_LETTER[words.data])
        first = np.searchsorted(letters, words.start)
        slots = [slot[letters] for slot in _slots(words)]
        for i, log in enumerate(self.log):
            total[:, i] += np.add.reduceat(sum(log[slot] for slot in slots), first)
        return total


def train_languages(docs: DataFrame) -> LanguageModel:
    """A model of the languages named in ``docs`` (text, lang); rows without either teach nothing."""
    found = (docs.where("text is not null and lang is not null")
             .select(F.col("text").cast("string"), F.col("lang").cast("string"))
             .mapInArrow(_count, "lang string, slot int, n long")
             .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(found["lang"].unique())
    counts = np.zeros((len(names), SLOTS + N_SCRIPTS))
    counts[np.searchsorted(names, found["lang"].to_numpy(str)) if names else [], found["slot"]] = found["n"]
    return LanguageModel(names, counts)


def label_words(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best label of each word by Viterbi, for all texts side by side.

    ``scores``: words by languages; ``first``: index of each text's first word, one
    more at the end.
    """
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    start, count = first[:-1][order], count[order]
    out = np.zeros(len(scores), np.int16)
    if not len(scores):
        return out
    live = np.searchsorted(-count, -np.arange(count[0]), side="left")
    total = scores[start[:live[0]]]
    moved = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), np.int16)
    for t in range(1, count[0]):
        n = live[t]
        total = total[:n]
        at = start[:n] + t
        best = total.argmax(axis=1)
        switched = (total[np.arange(n), best] - penalty)[:, None]
        moved[at], source[at] = switched > total, best
        total = np.maximum(total, switched) + scores[at]
        done = live[t + 1] if t + 1 < count[0] else 0
        out[at[done:]] = total[done:].argmax(axis=1)
    single = start[count == 1]
    out[single] = scores[single].argmax(axis=1)
    for t in range(count[0] - 1, 0, -1):
        at = start[:live[t]] + t
        label = out[at]
        out[at - 1] = np.where(moved[at, label], source[at], label)
    return out


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held = model.value.names, []

        def labelled() -> pa.RecordBatch:
            count = np.concatenate([x[1] for x in held])
            first = np.concatenate([[0], np.cumsum(count)])
            label = label_words(np.concatenate([x[2] for x in held]), first)
            width, doc = np.concatenate([x[3] for x in held]), np.repeat(np.arange(len(count)), count)
            share = np.bincount(doc * len(names) + label, width, len(count) * len(names)).reshape(len(count), -1)
            best = share.argmax(axis=1)
            score = share[np.arange(len(count)), best] / np.maximum(share.sum(axis=1), 1)
            some = np.concatenate([x[4] for x in held])
            text = [names[b] if s else "und" for b, s in zip(best, some)]
            opens = np.ones(len(label), bool)
            opens[1:] = (label[1:] != label[:-1]) | (doc[1:] != doc[:-1])
            at = np.flatnonzero(opens)
            spans = pa.StructArray.from_arrays(
                [pa.array(at - first[doc[at]]), pa.array(np.diff(at, append=len(label))),
                 pa.array([names[i] for i in label[at]], pa.string())], ["first_word", "n_words", "lang"])
            ends = np.searchsorted(at, first).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays([x[0] for x in held]), pa.array(text, pa.string()),
                 pa.array(np.where(some, score, 0.0)), pa.ListArray.from_arrays(pa.array(ends), spans)],
                ["doc_id", "lang_pred", "score", "spans"])

        for part in slices(batches):
            texts = part.column("text")
            if not names:
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(["und"] * len(texts)), pa.array(np.zeros(len(texts))),
                     pa.array([[]] * len(texts), SPANS)], ["doc_id", "lang_pred", "score", "spans"])
                continue
            words = Words(texts, lower=True, between=NO_LETTER)
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            held.append((part.column("doc_id"), words.count, model.value.word_scores(words),
                         words.end - words.start, letters & (words.count > 0)))
            if len(held) == _TOGETHER:
                yield labelled()
                held.clear()
        if held:
            yield labelled()

    return run


SPANS = pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64()), ("lang", pa.string())]))


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): lang_pred, score and labelled spans of words.

    ``lang_pred`` covers most bytes of the text's words, ``score`` is its share of them.
    Null texts and texts without a letter are ``und`` with score 0, as is every text if
    the model knows no language.  Of languages with equal shares the first by name wins.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _predict(held), "doc_id long, lang_pred string, score double, "
                        "spans array<struct<first_word: long, n_words: long, lang: string>>")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them.

    A quarter, by a checksum of the id, is held out of training to measure accuracy on.
    """
    docs = spark.read.parquet(table_path(base, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_languages(docs.where(~held_out))
    return language_spans(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
