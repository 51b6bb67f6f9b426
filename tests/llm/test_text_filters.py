"""Near duplicates, quality rules, classifier and languages against plain versions on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from shelfwatch.llm import perplexity
from shelfwatch.llm.components import components
from shelfwatch.llm.language import language_spans, train_languages
from shelfwatch.llm.near_duplicates import near_duplicate_groups
from shelfwatch.llm.perplexity import quality_rules
from shelfwatch.llm.weak_labels import LABELLERS, quality_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Null, empty, blank, one-word, non-ASCII and very long texts.
ODD = [None, "", " \n\t", "one", "é", "a b c d", "A B c D", "x" * 5000, "w w w", "word " * 20000]


def texts(spark, rows):
    """Documents with clashing extra columns."""
    return spark.createDataFrame([(i, t, "en", 0, True) for i, t in rows],
                                 "doc_id long, text string, lang string, n_words int, kept boolean")


def some_words(rng, n, words=400):
    return [f"w{rng.randrange(words)}" for _ in range(n)]


def shingle_set(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def plain_groups(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    rng, rows = random.Random(1), []
    for family in range(12):
        base = some_words(rng, rng.choice([6, 30, 120, 300]))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append(" ".join(copy))
    rng.shuffle(rows)
    rows = list(enumerate(rows + ODD, 1))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(texts(spark, rows)).collect()}
    assert found == plain_groups(rows)


def test_near_duplicates_of_nothing_and_of_repeats(spark):
    assert near_duplicate_groups(texts(spark, [])).count() == 0
    rows = near_duplicate_groups(texts(spark, [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (5, 5, True), (5, 5, True)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 3)]
    copy = components(spark.createDataFrame(links, "a long, b long"))
    found = {r.node: r.component for r in copy.df.collect()}
    assert found == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 160)}
    copy.drop()


def plain_counts(text):
    text = text or ""
    words, seen, repeated = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    again = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(again))


def test_quality_rules_counts_and_bands(spark):
    rng = random.Random(2)
    normal = [" ".join(rng.choice("the cat sat on a warm mat while rain fell over green hills".split())
                       for _ in range(200)) for _ in range(300)]
    noise = "".join(rng.choice("#$%&*ZQX019 ") for _ in range(1500))
    rows = list(enumerate([*normal, noise, "a b\na b\n\n a b\n#<x>|", "é ü x " * 30, *ODD]))
    found = {r.doc_id: r for r in quality_rules(texts(spark, rows)).collect()}
    for i, text in rows:
        r, want = found[i], plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
    assert not found[300].kept
    assert sum(found[i].kept for i in range(300) if not found[i].base_failed) == sum(not found[i].base_failed for i in range(300))


@pytest.mark.parametrize("few", [3, 20])
def test_rare_language_has_its_own_band(spark, few):
    """Made-up texts in a main language, a rare one with other letters, and noise said to be in the rare one."""
    rng = random.Random(7)
    speak = lambda sounds: " ".join("".join(rng.choice(sounds) for _ in range(rng.randint(2, 4))) for _ in range(200))
    main = [speak("the cat sat on warm mat rain fell".split()) for _ in range(300)]
    rare = [speak("ж щи ку zq ör ßa ñe xw vy já кто где сло во па ри му та ne ko".split()) for _ in range(few)]
    noise = "".join(rng.choice("#$%&*ZQX019~^{}=+ ") for _ in range(1500))
    rows = [(i, t, "aa" if i < 300 else "bb") for i, t in enumerate([*main, *rare, noise])]
    kept = {r.doc_id: r.kept for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(kept[i] for i in range(300 + few))
    assert few < 20 or not kept[300 + few]


def test_joined_and_broadcast_words_score_alike(spark, monkeypatch):
    rng = random.Random(6)
    rows = list(enumerate([" ".join(some_words(rng, rng.choice([3, 40, 300]), 900)) for _ in range(80)] + ODD))
    found = []
    for share in (0, 2 ** -9, 2):  # all repeated words are broadcast, some are, none is
        monkeypatch.setattr(perplexity, "FREQUENT", share)
        found.append({r.doc_id: r.log_perplexity for r in quality_rules(texts(spark, rows)).collect()})
    assert found[0] == pytest.approx(found[1], rel=1e-5)
    assert found[0] == pytest.approx(found[2], rel=1e-5)


def test_filters_of_empty_tables(spark):
    for judge in (quality_rules, quality_scores):
        assert judge(texts(spark, [])).count() == 0
        assert judge(texts(spark, [(1, None)])).first().kept is False


def test_classifier_learns_from_votes(spark):
    rng = random.Random(3)
    words = "river stone cloud paper window garden letter music winter bread".split()
    good = [" ".join(rng.choice(words) + str(rng.randrange(300)) for _ in range(80)) for _ in range(400)]
    shouted = [" ".join(w.upper() + "!!" for w in t.split()) for t in good[:60]]
    rows = list(enumerate(good + shouted))
    kept = {r.doc_id: r.kept for r in quality_scores(texts(spark, rows)).collect()}
    assert sum(kept[i] for i in range(400)) >= 396
    assert not any(kept[i] for i in range(400, 460))


def test_classifier_learns_abuse_from_labels(spark):
    """Made-up texts: in one language abuse is several mild words, in the other one stem in many forms."""
    rng = random.Random(9)
    speak = lambda sounds, n: ["".join(rng.choice(sounds) for _ in range(3)) for _ in range(n)]
    rows = []
    for i in range(400):
        words = speak("ka lo mi ta ru ne so".split() if i % 2 else "sch ung ber ein ost ach".split(), 90)
        if i % 10 < 2:
            words[::18] = rng.sample(["idiot", "clown", "moron", "loser", "trash", "scum"], 5) if i % 2 else [
                "grobian" + end for end in rng.sample(["", "e", "en", "er", "isch", "s"], 5)]
        elif i % 10 == 3:
            words[5] = "idiot"  # quoted once
        rows.append((i, " ".join(words), int(i % 10 < 2)))
    table = spark.createDataFrame(rows + [(None, None, None), (900, "", 1)], "doc_id long, text string, toxic int")
    judged = quality_scores(table.drop("toxic"), table.where("doc_id < 300").select("doc_id", "toxic")).where("doc_id < 400").collect()
    abuse = {r.doc_id for r in judged if r.votes >> LABELLERS.index("abuse") & 1}
    assert abuse == {i for i, _, toxic in rows if toxic}
    assert quality_scores(table.drop("toxic").limit(0), table.select("doc_id", "toxic").limit(0)).count() == 0


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(4)
    sounds = {"aa": "ka lo mi ta ru".split(), "bb": "sch ung ber ein ost".split(), "cc": "да не ла по ве".split()}
    speak = lambda lang, n: " ".join("".join(rng.choice(sounds[lang]) for _ in range(rng.randint(2, 4))) for _ in range(n))
    rows = [(speak(lang, 60), lang) for lang in sounds for _ in range(30)] + [("ignored", None), (None, "aa")]
    return speak, train_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_languages_and_switches(spark, languages):
    speak, model = languages
    mixed = speak("aa", 30) + " " + speak("bb", 12) + " " + speak("cc", 10)
    rows = [(1, speak("aa", 20)), (2, speak("bb", 1)), (3, speak("cc", 50)), (4, mixed), (5, None), (6, "123 — !"), (7, "")]
    found = {r.doc_id: r for r in language_spans(texts(spark, rows), model).collect()}
    assert [found[i].lang_pred for i in range(1, 8)] == ["aa", "bb", "cc", "aa", "und", "und", "und"]
    assert [(s.lang, s.n_words) for s in found[4].spans] == [("aa", 30), ("bb", 12), ("cc", 10)]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_no_language_known(spark):
    model = train_languages(spark.createDataFrame([], "text string, lang string"))
    assert language_spans(texts(spark, [(1, "some words")]), model).first().lang_pred == "und"
