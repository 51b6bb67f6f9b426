"""Find benchmark questions in documents, reworded in numbers, names or units too.

Numbers, names and units become typed placeholders in both texts; windows of the
resulting words are joined by hash.  A window's position in the document less its place in
the question is the same for all of one occurrence, its diagonal; neighbouring diagonals
are merged to allow for missing or added words.  A document holds a question if one
occurrence has enough of the question's windows and its slots are consistent: a value of the
question always stands for the same value there.  Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.windows import word_windows
from shelfwatch.session import StoredCopy
from shelfwatch.sources.tables import table_path

WINDOW = 8
#: Words of a window that must be words, not placeholders.
MIN_PLAIN = 5
#: Share of a question's windows that a document must hold.
MIN_SHARE = 0.5
#: Diagonals at most so far apart belong to one occurrence.
SLACK = 3

NAME, NUMBER, UNIT = "\x01", "\x02", "\x03"
_UNITS = ("mm cm m km in ft yd mi mg g kg lb oz ml l gal s sec min h hr hours minutes seconds days weeks months years "
          "meters metres kilometers miles feet inches grams kilograms pounds liters litres dollars euros cents percent")


def template_words(text: Column) -> Column:
    """Lower-cased words of ``text`` with typed placeholders; one per run of non-blanks, as in the text."""
    text = F.regexp_replace(text, rf"(?<=[0-9] )(?:{'|'.join(_UNITS.split())})(?![\p{{L}}0-9])", UNIT)
    text = F.regexp_replace(text, r"[0-9]+(?:[.,:/][0-9]+)*", NUMBER)
    text = F.regexp_replace(text, r"(?<=\p{Ll},? )\p{Lu}\p{Ll}+", NAME)
    text = F.regexp_replace(text, r"(?<=[\p{L}\x01-\x03])\p{Punct}+(?=\s|$)", "")
    return F.split(F.lower(text), r"\s+")


def _windows(texts: DataFrame, key: str) -> DataFrame:
    text = F.trim(F.coalesce("text", F.lit("")))
    held = texts.select(F.col(key).cast("long"), text.alias("text"))
    return word_windows(held.select(key, template_words(F.col("text")).alias("words"), F.split("text", r"\s+").alias("raw")),
                        WINDOW, F.col("words"), F.col("raw")).drop("words", "raw")


def _occurrences(hits: DataFrame) -> DataFrame:
    """Per occurrence of a question in a document, and per document as a whole: n, first_word, last_word, slots.

    The whole document counts as well because a question may be cut apart by other text.  A
    window that recurs in the question is found on several diagonals; each place of the
    question takes the one on which most places were found.
    """
    key = ["doc_id", "item_id"]
    diagonals = hits.groupBy(*key, (F.col("position") - F.col("place")).alias("diagonal")).agg(
        F.collect_set(F.struct("place", "ends")).alias("held")).withColumn("votes", F.size("held"))
    by_diagonal = Window.partitionBy(*key).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > SLACK, F.lit(True)).cast("int")
    spans = diagonals.withColumn("apart", apart).withColumn("span", F.sum("apart").over(by_diagonal))
    places = (spans.withColumn("span", F.explode(F.array("span", F.lit(0).cast("long"))))
              .select(*key, "span", "diagonal", "votes", F.explode("held").alias("hit"))
              .groupBy(*key, "span", F.col("hit.place").alias("place"))
              .agg(F.max(F.struct("votes", (-F.col("diagonal")).alias("back"), F.col("hit.ends").alias("ends"))).alias("best")))
    position = F.col("place") - F.col("best.back")
    return places.groupBy(*key, "span").agg(
        F.count("*").alias("n"), F.min(position).cast("long").alias("first_word"),
        (F.max(position) + WINDOW - 1).cast("long").alias("last_word"),
        F.filter(F.array_distinct(F.flatten(F.collect_set("best.ends"))), lambda s: s["asked"].isNotNull()).alias("slots"))


def _exact_words(text: Column) -> Column:
    """Lower-cased words without the quotes, brackets, commas and stops around them."""
    text = F.regexp_replace(F.trim(F.coalesce(text, F.lit(""))), r"""(?<!\S)["'“”‘’«»(\[{]+(?=[^\s"'“”‘’«»(\[{])""", "")
    text = F.regexp_replace(text, r"""(?<=[^\s"'“”‘’«»)\]}.,;:])["'“”‘’«»)\]}.,;:]+(?!\S)""", "")
    return F.split(F.lower(text), r"\s+")


def _verbatim(docs: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """Where questions without a usable window stand word for word; None if there is no such question."""
    plain = F.transform(template_words(F.trim("text")), lambda w: (~w.isin(NAME, NUMBER, UNIT)).cast("int"))
    usable = F.exists(F.sequence(F.lit(1), F.greatest(F.size("plain") - WINDOW + 1, F.lit(1))), lambda i: F.aggregate(
        F.slice("plain", i, WINDOW), F.lit(0), lambda total, one: total + one) >= MIN_PLAIN)
    short = StoredCopy(benchmark.where("item_id is not null and trim(text) <> ''")
                       .select(F.col("item_id").cast("long"), plain.alias("plain"), _exact_words(F.col("text")).alias("words"))
                       .where((F.size("plain") < WINDOW) | ~usable)
                       .select("item_id", F.size("words").alias("size"), F.xxhash64("words").alias("run")).distinct(), "short")
    sizes = [r["size"] for r in short.df.select("size").distinct().collect()]
    if not sizes:
        return None
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1),
                       lambda i: F.xxhash64(F.slice("words", i, F.col("size"))))
    found = (docs.select(F.col("doc_id").cast("long"), _exact_words(F.col("text")).alias("words"))
             .select("doc_id", "words", F.explode(F.array(*map(F.lit, sizes))).alias("size"))
             .where(F.size("words") >= F.col("size")).select("doc_id", "size", F.posexplode(runs).alias("position", "run")))
    return found.join(short.df, ["size", "run"]).select(
        "doc_id", "item_id", F.col("position").cast("long").alias("first_word"),
        (F.col("position") + F.col("size") - 1).cast("long").alias("last_word"), F.lit(1.0).alias("share"), F.lit(0).alias("n_changed"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark question: doc_id, item_id, first_word, last_word, share, n_changed.

    ``docs``: doc_id, text; ``benchmark``: item_id, text.  ``share`` is the part of the question's
    windows found, ``n_changed`` the number of slots with another value than in the question,
    both for the occurrence that is most complete and, of these, least changed.  Other
    documents have no row.  Null and empty texts hold nothing.  Questions of under eight
    words, or of hardly any but placeholders, are found word for word only.  Repeated rows of
    either table count once.
    """
    marks = [NAME, NUMBER, UNIT]
    plain = sum((~F.col(f"w{i}").isin(marks)).cast("int") for i in range(WINDOW))
    slot = lambda word, value: F.when(F.col(word).isin(marks), F.regexp_replace(value, r"\p{Punct}+$", ""))
    questions = StoredCopy(_windows(benchmark, "item_id").where(plain >= MIN_PLAIN).select(
        "item_id", "gram", F.col("position").alias("place"), slot("w0", "first0").alias("first_slot"),
        slot(f"w{WINDOW - 1}", "last0").alias("last_slot")).distinct(), "questions")
    grams = StoredCopy(questions.df.select("gram").distinct(), "grams")
    found = _windows(docs, "doc_id").select("doc_id", "gram", "position", "first0", "last0").join(grams.df, "gram", "left_semi")
    ends = F.array(*(F.struct(F.col(s).alias("asked"), F.regexp_replace(v, r"\p{Punct}+$", "").alias("found"))
                     for s, v in (("first_slot", "first0"), ("last_slot", "last0"))))
    hits = found.join(questions.df, "gram").select("doc_id", "item_id", "position", "place", ends.alias("ends"))
    totals = questions.df.groupBy("item_id").agg(F.count_distinct("place").alias("windows"))
    asked = F.transform("slots", lambda s: s["asked"])
    leaks = (_occurrences(hits).join(totals, "item_id").withColumn("share", F.col("n") / F.col("windows"))
             .where((F.col("share") >= MIN_SHARE) & (F.size(F.array_distinct(asked)) == F.size("slots")))
             .select("doc_id", "item_id", "first_word", "last_word", "share",
                     F.size(F.filter("slots", lambda s: s["asked"] != s["found"])).alias("n_changed")))
    verbatim = _verbatim(docs, benchmark)
    leaks = leaks if verbatim is None else leaks.union(verbatim)
    best = F.min_by(F.struct("first_word", "last_word", "share", "n_changed"), F.struct(-F.col("share"), "n_changed", "first_word", "last_word"))
    return leaks.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def leaked_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """Documents of the ``documents`` table that hold questions of the ``benchmark`` table."""
    return contaminated_documents(*(spark.read.parquet(table_path(base, t)) for t in ("documents", "benchmark")))
