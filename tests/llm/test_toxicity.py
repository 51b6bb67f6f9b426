"""Restoring disguised words against a search of all readings, and scores on made-up labelled texts."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm import toxicity as tx
from shelfwatch.llm.scan import Words

CLEAN = "the river runs past old stone houses and green fields where children play after school every summer evening".split()
#: Mild words that stand for abuse in these tests.
ABUSE = ["idiot", "moron", "clown"]


def some_texts(n, seed=0):
    """Made-up texts of common words; every third holds abuse."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice(CLEAN) for _ in range(rng.randrange(20, 60))]
        toxic = i % 3 == 0
        for _ in range(4 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(ABUSE))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def model_of(texts):
    return tx.letter_model(np.bincount(tx.letter_windows(pa.array(texts)), minlength=tx.SYMBOLS ** tx.ORDER))


def test_windows_cover_every_letter():
    model = model_of(["Ab é", None, "", "a"])
    assert np.exp(model.reshape(-1, tx.SYMBOLS)).sum(1) == pytest.approx(1, abs=1e-5)
    codes = tx.letter_windows(pa.array(["Ab é", None, "", "a"]))
    assert (codes % tx.SYMBOLS).tolist() == [0, 1, 2, 0, tx.SYMBOLS - 1, 0, 1, 0]


def all_readings(word, model):
    """The best reading by trying every way through the lattice."""
    best = None
    for way in itertools.product(*tx.lattice(word)):
        context, score, letters = 0, 0.0, []
        for letter, cost in way:
            score += cost
            if letter and not (letter == " " and context % tx.SYMBOLS == 0):
                window = context * tx.SYMBOLS + tx.symbol(letter)
                score, context = score + model[window], window % tx.CONTEXTS
                letters.append(letter)
        score += model[context * tx.SYMBOLS] if context % tx.SYMBOLS else 0.0
        if best is None or score > best[0] + 1e-6:
            best = score, "".join(letters).strip()
    return best[1]


@pytest.mark.parametrize("word", ["1d10t", "m0r0n", "i d i o t", "c.l.o.w.n", "idiooot", "clo0wn", "(1own", "$0+", "a1!1", "x7x7"])
def test_restored_word_is_the_likeliest(word):
    model = model_of([text for _, text, _ in some_texts(60)])
    assert tx.restore(word, model) == all_readings(word, model)


def test_disguises_are_seen_through():
    model = memoryview(model_of([text for _, text, _ in some_texts(300)]))
    for word, wanted in {"1d10t": "idiot", "M0R0N": "moron", "i d i o t": "idiot", "c-l-o-w-n": "clown", "cl0wwwn": "clown"}.items():
        assert tx.restore(word, model) == wanted
    found = Words(pa.array(["you 1d10t and c l o w n!", "plain words, a 2nd one! OK!!", None, "", "é"]))
    start, end, doc = tx.disguised(found)
    raw = "you 1d10t and c l o w n!plain words, a 2nd one! OK!!é".encode()
    assert [raw[a:b].decode() for a, b in zip(start, end)] == ["1d10t", "c l o w n!", "2nd"]
    assert doc.tolist() == [0, 0, 1]


def scores(spark, rows, labels):
    docs = spark.createDataFrame([(i, t, 0.5, 1, "x") for i, t in rows], "doc_id long, text string, score double, toxic int, feature string")
    marks = spark.createDataFrame([(i, q, t) for i, t, q in labels], "doc_id long, quality int, toxic int")
    return {r.doc_id: r.score for r in tx.toxicity_scores(docs, marks).collect()}


def test_scores_of_unseen_and_disguised_texts(spark):
    rows = some_texts(300)
    probes = {1000: "the old river " * 8 + "you 1d10t and m0r0n you idiooot c l o w n", 1001: "the old river runs past green fields " * 3,
              1002: None, 1003: "", 1004: "é " * 5, 1005: "idiot moron " * 20_000, 1006: "123 !!! $$$"}
    known = [(i, toxic, 1) for i, _, toxic in rows if i % 5]
    found = scores(spark, [(i, t) for i, t, _ in rows] + list(probes.items()), known + [(7, None, 1), (None, 1, 1)])
    assert len(found) == len(rows) + len(probes)
    assert all(found[i] < 0.5 for i, _, toxic in rows if not toxic)
    assert sum(found[i] < 0.5 for i, _, toxic in rows if toxic) <= 3  # a fifth of them were not learnt from
    assert found[1000] >= 0.5 and found[1005] >= 0.5
    assert all(found[i] < 0.5 for i in (1001, 1002, 1003, 1004, 1006))


def test_scores_without_labels_or_texts(spark):
    assert len(set(scores(spark, [(1, "a b"), (2, None), (2, None)], []).values())) == 1
    assert scores(spark, [], [(1, 0, 1)]) == {}
