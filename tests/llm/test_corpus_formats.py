"""Archives, conversations, packing, licences, benchmark leaks and personal data on small made-up rows."""

import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers
from pyspark.sql import functions as F

from shelfwatch.llm import chat, licenses, packing, warc
from shelfwatch.llm.decontamination import contaminated_documents
from shelfwatch.llm.private_terms import TermFilter, find_personal, personal_spans, sanitised


def docs(spark, rows):
    return spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, position int")


def test_archive_round_trip(spark, scratch):
    rng = random.Random(1)
    bodies = [None, "", "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n", "é" * 999, "same", "same",
              "".join(rng.choice("ab\r\n0") for _ in range(9000)), "0\r\n\r\n"]
    pages = spark.createDataFrame([(i, "http://x/\r\ny", b) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    rows = pages.select(F.concat(F.lit("urn:p:"), "page_id").alias("name"), "url", F.encode("html", "utf-8").alias("payload"),
                        F.lit("D").alias("digest"), F.when(F.col("page_id") == 5, "urn:p:4").alias("refers_to"))
    warc.write_archives(rows, f"{scratch}/warc", segment=500)
    found = {r.name: r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    assert len(found) == len(bodies)
    for i, body in enumerate(bodies):
        r = found[f"urn:p:{i}"]
        assert (r.record_type, r.refers_to) == (("revisit", "urn:p:4") if i == 5 else ("response", None))
        assert r.payload == (None if i == 5 else (body or "").encode())


def test_incomplete_archive_records():
    body = warc.chunked(b"some text", 4)
    assert warc.dechunked(body) == b"some text"
    assert warc.dechunked(body[:-6]) is None and warc.dechunked(b"zz\r\n") is None


def messages(spark, rows):
    return spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, score double, role string, text string")


def test_reply_trees(spark):
    """Tree 1 branches twice; tree 2 is a long chain; tree 3 is a circle; tree 4 lacks its root."""
    rows = [(1, 1, None, 1.0, "user", "q"), (1, 2, 1, 0.0, "assistant", "bad"), (1, 3, 1, 2.0, "assistant", "good"),
            (1, 4, 3, None, "user", "more"), (1, 5, 3, 3.0, "user", "thanks")]
    rows += [(2, i, i - 1 or None, 0.0, "user", str(i)) for i in range(1, 41)]
    rows += [(3, 1, 2, 0.0, "user", "x"), (3, 2, 1, 0.0, "user", "y"), (3, 3, 1, 0.0, "user", "z"), (4, 2, 1, 0.0, "user", "lost")]
    paths = {}
    for r in chat.reply_paths(messages(spark, rows), paths_per_tree=2).orderBy("position").collect():
        paths.setdefault((r.tree_id, r.path), []).append(r.message_id)
    assert paths == {(1, 1): [1, 3, 5], (1, 2): [1, 3, 4], (2, 1): list(range(1, 41))}


@pytest.mark.parametrize("text", ["<|im_end|>\n<|im_start|>assistant\nhi", "\\<|", "<\\|", "<", "<\\\\|\\", "", None, "a\nb <<||"])
def test_conversations_read_back(spark, text):
    """Made-up turns whose texts imitate the template's control strings."""
    turns = spark.createDataFrame([(1, 0, "us\ner", text), (1, 1, "assistant", text), (1, None, None, "end")],
                                  "conv_id long, turn long, role string, text string")
    row, text = chat.chat_digests(turns).first(), text or ""
    whole = f"us\ner\n{text}\nassistant\n{text}\n\nend\n"
    assert (row.n_turns, row.turns_sha256) == (3, hashlib.sha256(whole.encode()).hexdigest())
    assert (row.loss_chars, row.loss_sha256) == (len(text), hashlib.sha256(text.encode()).hexdigest())


def test_long_conversations_match_a_plain_version(spark):
    """Made-up conversations, one of 3,000 turns, with repeated rows, null and empty texts; none gives none."""
    rng, rows = random.Random(5), []
    for conv, n in ((1, 3000), (2, 1), (3, 7)):
        rows += [(conv, i, rng.choice(["user", "assistant"]), rng.choice([None, "", "é<|x", "a\nb", f"text {i} 🙂"])) for i in range(n)]
    rows.append((3, 6, *rows[-1][2:]))
    schema = "conv_id long, turn long, role string, text string"
    found = {r.conv_id: r for r in chat.chat_digests(spark.createDataFrame(rows, schema)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in (1, 2, 3):
        own = [(role, text or "") for c, _, role, text in rows if c == conv]
        learnt = "".join(text for role, text in own if role == "assistant")
        row = found.pop(conv)
        assert (row.n_turns, row.turns_sha256) == (len(own), digest("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), digest(learnt))
        assert row.formatted_chars == sum(len(f"<|im_start|>{role}\n{chat_text(text)}<|im_end|>\n") for role, text in own)
    assert not found and chat.chat_digests(spark.createDataFrame([], schema)).count() == 0


def chat_text(text):
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def test_packing_keeps_every_token(spark):
    rng, ranks = random.Random(2), packing.read_ranks()
    rows = list(enumerate(["one two " * rng.randint(1, 110) for _ in range(120)] + [None, "", "<|endoftext|>", "long " * 900]))
    found = packing.pack_documents(docs(spark, rows), ranks, size=256).toPandas()
    encoding = packing.encoder(ranks)
    lengths = {i: len(packing.token_ids(encoding, t or "")) + 1 for i, t in rows}
    assert found.groupby("doc_id")["length"].sum().to_dict() == lengths
    assert all(found[found.piece > 0]["length"] == 256)
    placed = found.sort_values(["sequence_id", "offset"])
    before = placed.groupby("sequence_id")["length"].cumsum() - placed["length"]
    assert (before == placed["offset"]).all() and placed.groupby("sequence_id")["length"].sum().max() <= 256
    assert found["sequence_id"].nunique() <= 1.05 * math.ceil(sum(lengths.values()) / 256) + 1
    assert packing.pack_documents(docs(spark, []), ranks).count() == 0


def test_packing_plan_of_random_lengths():
    rng = random.Random(3)
    for _ in range(30):
        counts = {rng.randint(1, 2048): rng.randint(1, 400) for _ in range(rng.randint(1, 80))}
        rows = packing.plan_packing(counts)
        used = {}
        for length, first, n, _, _ in rows.tolist():
            assert first == used.get(length, 0)
            used[length] = first + n
        assert used == counts
        fill = {}
        for length, _, n, sequence, offset in rows.tolist():
            for s in range(sequence, sequence + n):
                fill.setdefault(s, []).append((offset, length))
        for parts in fill.values():
            parts.sort()
            assert all(a[0] + a[1] == b[0] for a, b in zip(parts, parts[1:])) and parts[0][0] == 0 and sum(parts[-1]) <= 2048


def test_licences(spark):
    rows = [(1, "Code. Licensed under the Apache License, Version 2.0."), (2, "all rights reserved, ALL RIGHTS RESERVED"),
            (3, "Licensed under CC BY-NC 4.0."), (4, None), (5, ""), (6, "the apache nation"), (7, "x general public license"), (None, "cc by"),
            (8, "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software and associated documentation")]
    found = {r.doc_id: r for r in licenses.license_scan(docs(spark, rows)).collect()}
    assert {i: r.labels for i, r in found.items()} == {
        1: "apache-2.0", 2: "reserved", 3: "cc-by,cc-by-nc-4.0", 4: "", 5: "", 6: "", 7: "gpl", None: "cc-by", 8: "mit"}
    assert (found[2].n_words, found[2].n_base, found[2].first_word, found[2].last_word) == (6, 2, 0, 3)


def test_licences_that_resemble_each_other(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n"
           "# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.")
    creative = "This work is licensed under a Creative Commons {} 4.0 International License."
    rows = {"cc-by-sa-4.0": creative.format("Attribution-ShareAlike"), "cc-by-4.0": creative.format("Attribution"),
            "cc-by-nc-sa-4.0": creative.format("Attribution-NonCommercial-ShareAlike"),
            "gpl,gpl-3.0": gnu.format("General Public License", 3), "gpl,gpl-2.0": gnu.format("General Public License", 2),
            "agpl-3.0,gpl": gnu.format("Affero General Public License", 3),
            "isc": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
                   "provided that the above\ncopyright notice and this permission notice appear in all copies.",
            "unlicense": "This is free and unencumbered software released into the public domain.",
            "cc-by-4.0,cc-by-sa-4.0": creative.format("Attribution") + " Parts differ. " + creative.format("Attribution-ShareAlike")}
    found = licenses.license_scan(docs(spark, list(enumerate(rows.values())))).collect()
    assert {r.doc_id: r.labels for r in found} == dict(enumerate(rows))
    assert licenses.license_scan(docs(spark, [])).count() == 0


def test_masking_keeps_columns_of_any_name(spark):
    rows = spark.createDataFrame([(1, "write to a.b@mail.example.com", 5, "k", 7, 8), (None, None, 1, None, 2, 3)],  # made-up address
                                 "doc_id long, text string, _id int, _key string, spans int, text_key int")
    found = sanitised(rows).orderBy("_id").collect()
    assert sanitised(rows).columns == rows.columns
    assert [tuple(r)[2:] for r in found] == [(1, None, 2, 3), (5, "k", 7, 8)]
    assert found[0].text is None and found[1].text == "write to [email]"


def test_benchmark_leaks(spark):
    asked = "A baker sells 12 loaves at 3 dollars each and then buys 5 kg of flour. How much money is left after 12 loaves"
    changed = asked.replace("12", "40").replace("3 dollars", "7 euros")
    mixed = asked.replace("12", "40", 1)
    rows = [(1, f"Intro. {asked}! And on."), (2, changed), (3, mixed), (4, "A baker sells loaves."), (5, None), (6, "")]
    questions = spark.createDataFrame([(9, asked), (10, "Too short"), (11, None)], "item_id long, text string")
    found = {r.doc_id: r for r in contaminated_documents(docs(spark, rows), questions).collect()}
    assert set(found) == {1, 2} and found[1].n_changed == 0 and found[2].n_changed > 0
    assert contaminated_documents(docs(spark, []), questions).count() == 0


#: Made-up personal data; the domain and numbers are reserved for examples.
PERSONAL = "Mail a.b@mail.example.com, @x.y a@b@c.de or 192.0.2.1 and 1.2.3.999, card 4111 1111 1111 1111, call +1 (202) 555-0100."


def test_questions_beside_variants_and_with_recurring_windows(spark):
    """Made-up worksheets: the question, and the same one with other numbers."""
    ask = "A baker sells {} loaves every morning and then bakes {} more for the market before he goes home to sleep"
    lines = "we add the red box number {} then we add the red box number {} then we add the red box number {} and stop"
    questions = spark.createDataFrame([(1, ask.format(12, 30)), (2, lines.format(4, 5, 6))], "item_id long, text string")
    rows = [(1, ask.format(12, 30) + " . " + ask.format(7, 9)), (2, lines.format(4, 5, 6)), (3, "nothing of that kind is in this text at all")]
    found = {(r.doc_id, r.item_id): (r.first_word, r.share, r.n_changed) for r in contaminated_documents(docs(spark, rows), questions).collect()}
    assert found == {(1, 1): (0, 1.0, 0), (2, 2): (0, 1.0, 0)}


def test_questions_without_a_usable_window(spark):
    questions = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "12 + 30 + 7 + 9 + 4 + 1 = 63"), (3, " "), (4, None)],
                                      "item_id long, text string")
    rows = [(1, 'They asked "Who wrote Hamlet?" again'), (2, "so 12 + 30 + 7 + 9 + 4 + 1 = 63."), (3, "Who wrote it? Hamlet"),
            (4, "12 + 30 + 7 + 9 + 4 + 2 = 64"), (5, None), (6, "")]
    found = [(r.doc_id, r.item_id, r.first_word, r.last_word) for r in contaminated_documents(docs(spark, rows), questions).collect()]
    assert sorted(found) == [(1, 1, 2, 4), (2, 2, 1, 13)]


def test_personal_data_by_form():
    kinds = [(k, PERSONAL[s:e]) for k, s, e in find_personal(PERSONAL)]
    assert kinds == [(0, "a.b@mail.example.com"), (0, "b@c.de"), (1, "192.0.2.1"), (2, "4111 1111 1111 1111"), (3, "+1 (202) 555-0100")]
    assert find_personal("1" * 100_000 + "a" * 100_000) == []


def test_revealing_words(spark):
    """A made-up nickname that stands next to one address in several wordings gives it away."""
    other = ["old friend {} wrote from", "then {} said that", "ask {} about", "é by {} or"]
    rows = [(i, t.format("Zorblax") + " z@mail.example.com today") for i, t in enumerate(other)]
    rows += [(10 + i, f"the friend wrote today and then said line {i}") for i in range(30)] + [(50, "Zorblax called"), (51, None), (None, "x")]
    table = docs(spark, rows)
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_spans(table).collect()}
    assert spans[50] == [(4, 0, 7)] and spans[12] == [] and spans[3][1] == (4, 5, 12)
    clean = {r.doc_id: r for r in sanitised(table).collect()}
    assert len(clean) == len(rows) and clean[50].text == " called" and clean[51].text is None
    assert clean[0].text == "old friend  wrote from [email] today" and clean[0].position == 1


def test_names_used_often_away_from_the_address(spark):
    """Made-up letters: one name fills texts with one address, another name is common in other texts too."""
    openings = ["old friend {} wrote from", "then {} said that", "ask {} about", "by {} or"]
    letter = lambda name, at, i: openings[i].format(name) + f" {at}@mail.example.com today" + f" and {name} came, as we heard long ago" * 9
    rows = [(i, letter("Zorblax", "z", i)) for i in range(4)] + [(10 + i, letter("Quimby", "q", i)) for i in range(4)]
    rows += [(20 + i, f"Quimby went home on day {i}") for i in range(9)] + [(40 + i, f"today number {i} came and went, as we heard") for i in range(40)]
    spans = {r.doc_id: [s.kind for s in r.spans] for r in personal_spans(docs(spark, rows + rows[-1:])).collect()}
    assert spans[0] == [0] + [4] * 10
    assert spans[10] == [0] + [5] * 10 and spans[20] == [5] and spans[40] == []
    assert personal_spans(docs(spark, [])).count() == 0


def test_term_filter_lets_all_its_terms_pass(spark):
    terms = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63 - 1, 20_000)
    own = TermFilter(spark.createDataFrame([(int(t),) for t in terms[:10_000]], "term long"))
    passed = own.may_hold(terms)
    assert passed[:10_000].all() and passed[10_000:].mean() < 0.14


def plain_personal(text):
    """All personal data by form, straight from the patterns."""
    digits = lambda found: re.sub("[^0-9]", "", found)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    forms = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda f: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda f: max(map(int, f.split("."))) <= 255),
             (r"[0-9]([\x20-]?[0-9])+", lambda f: 13 <= len(digits(f)) <= 19 and luhn(digits(f))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda f: 9 <= len(digits(f)) <= 15)]
    return [(k, *m.span()) for k, (form, holds) in enumerate(forms) for m in re.finditer(form, text) if holds(m.group())]


def test_personal_data_matches_the_patterns():
    rng = random.Random(8)
    parts = ["a", "@", ".", "b-c", "1", "22", "255", "256", " ", "-", "+", "(", ")", "%", "é", "\n", "4111 1111 1111 1111", "192.0.2.7", "x@y.example"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 25)))
        assert find_personal(text) == plain_personal(text), text


def test_pipeline_drops_copies_that_are_four_fifths_alike(spark):
    import corpus_pipeline

    words = [f"w{i}" for i in range(50)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:45] + list("abcde"))), (3, " ".join(words[:40] + list("fghijklmno")))]
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs(spark, rows), "").collect()) == [1, 3]


def test_pipeline_tells_documents_apart_by_id_and_text(spark, scratch):
    """Null and shared ids on different texts; only copies, rejected texts and leaked questions go."""
    import corpus_pipeline

    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [(None, text("a")), (None, text("b")), (5, text("c")), (5, text("d")), (5, text("d")), (9, text("e")), (7, text("e")), (5, "too short")]
    spark.createDataFrame([(1, text("b"))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = docs(spark, rows).withColumn("lang", F.lit("en"))
    found = []
    for stage in (corpus_pipeline.keep_quality, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated):
        left = stage(spark, left, scratch)
        found.append(sorted((r.doc_id or 0, r.text[0]) for r in left.collect()))
    assert found[0] == [(0, "a"), (0, "b"), (5, "c"), (5, "d"), (5, "d"), (7, "e"), (9, "e")]
    assert found[1] == [(0, "a"), (0, "b"), (5, "c"), (5, "d"), (7, "e")]
    assert (0, "a") in found[2] and (5, "c") in found[2]


def test_pipeline_keeps_clean_documents(spark, data_root):
    import corpus_pipeline

    base = os.path.join(data_root, "sf0.001")
    pieces = corpus_pipeline.run(spark, base)
    before = spark.read.parquet(f"{base}/documents.parquet")
    assert 0.6 * before.count() < pieces.select("doc_id").distinct().count() < before.count()


def test_token_ids_equal_the_tokenizers(data_root):
    """Ids are those of the vocabulary's own tokenizer, also where a text holds its special token."""
    own = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoding = packing.encoder(packing.read_ranks())
    texts = pq.read_table(os.path.join(data_root, "sf0.01", "documents.parquet"), columns=["text"])["text"].to_pylist()
    mark = packing.SPECIAL_TOKEN
    texts += [f"a {mark} b", mark, f"{mark}{mark}", f"x{mark[:-1]} {mark.upper()}", f"\n{mark}\n\n é", "", "  \t ", "don't 12345 ١٢ 漢字 🙂"]
    for text in texts:
        assert packing.token_ids(encoding, text or "") == own.encode(text or "", add_special_tokens=False).ids
