"""Find licence notices in texts by diagonal voting, with built-in functions only.

All windows of a text's words are joined by hash to the places where they stand in known
notices.  Words of a text that follow a notice keep the same offset to it, a diagonal;
matches are counted by diagonal, diagonals next to each other are merged to allow for
missing or added words, and a span counts if it covers enough of the notice.  Notices that
resemble each other match the same words; each word goes to the one that is matched most, and
a span stays if it keeps half of its words.
Short phrases that name a licence by themselves are looked for at every word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.windows import word_windows
from shelfwatch.sources.tables import table_path

WINDOW = 3
#: Diagonals at most so far apart belong to one match.
SLACK = 3
MIN_SHARE = 0.6

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_GNU = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
        "the Free Software Foundation, either version {2} of the License, or (at your option) any later version")
_CC = "This work is licensed under a Creative Commons {} 4.0 International License"
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met")

#: Public licence notices by the label they carry.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "gpl-2.0": [_GNU.format("program", "General Public License", "2")],
    "gpl-3.0": ["This work is licensed under the GNU General Public License, version 3",
                _GNU.format("program", "General Public License", "3")],
    "lgpl-2.1": [_GNU.format("library", "Lesser General Public License", "2.1")],
    "lgpl-3.0": [_GNU.format("program", "Lesser General Public License", "3")],
    "agpl-3.0": [_GNU.format("program", "Affero General Public License", "3")],
    "mit": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "bsd": [_BSD],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "epl-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "bsl-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "cc-by-4.0": [_CC.format("Attribution")],
    "cc-by-sa-4.0": [_CC.format("Attribution-ShareAlike"), "Licensed under CC BY-SA 4.0"],
    "cc-by-nd-4.0": [_CC.format("Attribution-NoDerivatives"), "Licensed under CC BY-ND 4.0"],
    "cc-by-nc-4.0": [_CC.format("Attribution-NonCommercial"), "Licensed under CC BY-NC 4.0"],
    "cc-by-nc-sa-4.0": [_CC.format("Attribution-NonCommercial-ShareAlike"), "Licensed under CC BY-NC-SA 4.0"],
    "cc-by-nc-nd-4.0": [_CC.format("Attribution-NonCommercial-NoDerivatives"), "Licensed under CC BY-NC-ND 4.0"],
}


def license_words(text):
    """Words of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _notices(spark: SparkSession) -> DataFrame:
    """Windows of all notices: gram, label, notice, place and the notice's number of windows."""
    rows = [(label, i, text) for label, texts in NOTICES.items() for i, text in enumerate(texts)]
    texts = spark.createDataFrame(rows, "label string, notice int, text string")
    words = texts.select("label", "notice", license_words(F.col("text")).alias("words"))
    held = words.select("label", "notice", "words", (F.size("words") - WINDOW + 1).alias("windows"))
    return word_windows(held, WINDOW, F.col("words")).select(
        "gram", "label", "notice", "windows", F.col("position").alias("place"),
        *(F.col(f"w{i}").alias(f"n{i}") for i in range(WINDOW)))


def license_scan(docs: DataFrame) -> DataFrame:
    """One row per distinct (doc_id, text) of ``docs``: words, phrase places and licence labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where phrases stand;
    ``labels`` adds the notices found; ``score`` is 1 for a phrase, else the largest share of
    a notice found.  Null and empty texts have no words and no label.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    keyed = texts.select("doc_id", F.xxhash64("text").alias("text_key"), license_words(F.col("text")).alias("words"))
    key = ["doc_id", "text_key"]

    phrase = F.lit(None).cast("string")
    for text, label in PHRASES.items():
        same = F.lit(True)
        for i, word in enumerate(text.split()):
            same = same & (F.col(f"w{i}") == word)
        phrase = F.when(same, label).otherwise(phrase)
    # The notices are a fixed list of a few hundred windows.
    rows = (word_windows(keyed, WINDOW, F.col("words"), pad=True).drop("words").withColumn("phrase", phrase)
            .join(F.broadcast(_notices(docs.sparkSession)), "gram", "left")
            .where("phrase is not null or label is not null"))
    equal = F.lit(True)
    for i in range(WINDOW):
        equal = equal & (F.col(f"w{i}") == F.col(f"n{i}"))
    notice = [*key, "label", "notice"]
    votes = (rows.where(equal).groupBy(*notice, "windows", (F.col("position") - F.col("place")).alias("diagonal"))
             .agg(F.collect_set("place").alias("places")))
    by_diagonal = Window.partitionBy(*notice).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > SLACK, F.lit(True))
    spans = (votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(by_diagonal))
             .withColumn("at", F.transform("places", lambda place: place + F.col("diagonal")))
             .groupBy(*notice, "windows", "span").agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n"),
                                                      F.array_distinct(F.flatten(F.collect_list("at"))).alias("at"))
             .withColumn("share", F.col("n") / F.col("windows")).where(F.col("share") >= MIN_SHARE))
    claim = F.struct("n", "share", "label", "notice", "span", F.size("at").alias("words"))
    spans = (spans.select(*key, claim.alias("claim"), F.explode("at").alias("position"))
             .groupBy(*key, "position").agg(F.max("claim").alias("claim")).groupBy(*key, "claim").agg(F.count("*").alias("won"))
             .where("2 * won >= claim.words").select(*key, "claim.label", "claim.share"))
    phrases = rows.where("phrase is not null").select(*key, F.col("position").cast("long"), F.col("phrase").alias("base"))
    marks = phrases.distinct().select("*", F.lit(None).cast("string").alias("label"), F.lit(1.0).alias("share")).union(
        spans.select(*key, F.lit(None).cast("long"), F.lit(None).cast("string"), "label", "share"))
    found = marks.groupBy(*key).agg(
        F.count("position").alias("n_base"), F.min("position").alias("first_word"), F.max("position").alias("last_word"),
        F.array_sort(F.collect_set("base")).alias("base"), F.collect_set("label").alias("more"), F.max("share").alias("score"))
    none = F.array().cast("array<string>")
    return keyed.select(*key, F.size("words").cast("long").alias("n_words")).distinct().join(
        found.withColumnsRenamed({k: f"_{k}" for k in key}),
        F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_key") == F.col("_text_key")), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.array_join(F.coalesce("base", none), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(F.coalesce("base", none), F.coalesce("more", none))), ",").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence labels of the ``documents`` table."""
    return license_scan(spark.read.parquet(table_path(base, "documents")))
