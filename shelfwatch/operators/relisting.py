"""Match items to catalogued products by the words of their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.facts import first_catalog_row
from shelfwatch.session import checkpointed

#: Commonest words, which come last when a name's words are put in order.
COMMON_WORDS = 256


def name_words(name: Column) -> Column:
    """The distinct words of a name, lower-cased; they are the parts between spaces."""
    return F.array_distinct(F.array_remove(F.split(F.lower(name), " "), ""))


def _pairs_of(hashes: Column) -> Column:
    """Every two of ``hashes`` as one number."""
    return F.flatten(F.transform(hashes, lambda x, i: F.transform(
        F.slice(hashes, i + 2, F.size(hashes)), lambda y: x.bitwiseXOR(y))))


def match_keys(names: DataFrame, percent: int, common: DataFrame, of_new: bool) -> DataFrame:
    """(id, key) for each of ``names`` (id, words): alike names of two tables share a key.

    Two names of few words lack at most two of each other's.  They are filed under what is
    left without those, once per size the other name can have, so only alike names meet.
    Longer names have too many such rests.  Of their words, put in order with common ones
    last, alike names share two among the first few; every two of these make a key.
    """
    short = 299 // max(100 - percent, 1)  # words of the longest name that lacks at most two
    n, least = F.size("words"), F.ceil(F.size("words") * percent / 100).cast("int")
    capped = lambda size: F.least(size, F.lit(short + 1)).cast("int")  # longer names count as one size
    ranked = F.array_sort(F.transform("words", lambda w: F.struct(F.coalesce(F.col("_common")[w], F.lit(0)).alias("n"), w.alias("w"))))
    most = F.floor(n * 100 / percent)
    sized = (names.crossJoin(F.broadcast(common))
             .withColumn("_ones", F.transform("words", lambda w: F.xxhash64(w)))
             .withColumn("_first", F.when(most > short, F.transform(F.slice(ranked, 1, n - least + 2), lambda r: F.xxhash64(r["w"]))))
             .select("id", "_ones", capped(n).alias("_own"),
                     F.aggregate("_ones", F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x)).alias("_all"),
                     F.when(n <= short, _pairs_of(F.col("_ones"))).alias("_twos"), _pairs_of(F.col("_first")).alias("_first"),
                     F.explode(F.sequence(capped(least), capped(most))).alias("_other")))
    long = F.greatest("_own", "_other") > short
    total = F.col("_own") + F.col("_other")
    lacking = F.col("_own") - F.ceil(total * percent / (100 + percent))
    part = (F.when(long, F.col("_first")).when(lacking == 0, F.array(F.lit(0).cast("long")))
            .when(lacking == 1, F.col("_ones")).otherwise(F.col("_twos")))
    sizes = ["_own", "_other"] if of_new else ["_other", "_own"]
    return (sized.select("id", "_all", "_own", "_other", F.explode(part).alias("_part"))
            .select("id", F.xxhash64(*sizes, F.when(long, F.col("_part")).otherwise(F.col("_all").bitwiseXOR(F.col("_part")))).alias("key")))


def relisted_items(snapshot: DataFrame, catalog: DataFrame, percent: int = 75) -> DataFrame:
    """Listed items that the catalog lacks, each with the catalogued item of the most similar name.

    Similarity is the share of common words among all words of both names, ``percent`` (more
    than 25) or more.  Items whose names have the same words are compared once, and names
    are compared only if they share a key that all alike names share.
    """
    if not 25 < percent <= 100:
        raise ValueError("percent must be above 25 and at most 100")
    known = first_catalog_row(catalog, ["category", "name"])
    listed = (snapshot.join(catalog.select("itemid").distinct(), "itemid", "left_anti").groupBy("itemid")
              .agg(F.min_by("name", F.when(F.col("name").isNotNull(), F.col("seq"))).alias("name")))
    new = listed.withColumn("words", F.array_sort(name_words(F.col("name")))).filter(F.size("words") > 0)
    old = checkpointed(
        known.withColumn("words", F.array_sort(name_words(F.col("name")))).filter(F.size("words") > 0)
        .groupBy("words").agg(F.count(F.lit(1)).alias("n"), F.min_by(F.struct("itemid", "name", "category"), "itemid").alias("match")))

    common = (old.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.desc("n"), "word").limit(COMMON_WORDS)
              .agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("_common")))  # one row

    fresh = new.select("words").distinct().withColumn("id", F.xxhash64("words"))
    stored = old.withColumn("id", F.xxhash64("words"))
    met = (match_keys(fresh, percent, common, True).withColumnRenamed("id", "new_id")
           .join(match_keys(stored.select("id", "words"), percent, common, False).withColumnRenamed("id", "old_id"), "key")
           .select("new_id", "old_id").distinct())
    both = F.size(F.array_intersect("words", "_words"))
    pairs = (met.join(fresh.withColumnRenamed("id", "new_id"), "new_id")
             .join(stored.select(F.col("id").alias("old_id"), F.col("words").alias("_words"), "n", "match"), "old_id")
             .withColumn("_both", both).withColumn("_all", F.size("words") + F.size("_words") - F.col("_both"))
             .filter(100 * F.col("_both") >= percent * F.col("_all"))
             .withColumn("similarity", F.col("_both") / F.col("_all")))
    best = pairs.groupBy("words").agg(
        F.sum("n").alias("candidates"), F.max("similarity").alias("similarity"),
        F.min_by("match", F.struct(-F.col("similarity"), F.col("match.itemid"))).alias("match"))
    return new.join(best, "words").select(
        "itemid", "name", F.col("match.itemid").alias("matched_itemid"), F.col("match.name").alias("matched_name"),
        "match.category", "similarity", "candidates")
