"""Turn the documents table into packed training sequences, stage by stage.

Each stage takes (spark, docs, base) and returns the documents it leaves, with their columns;
the last returns their pieces and places in the training sequences.  ``base`` is the folder of
the other tables.  A stage's result is stored before the next one starts, so lost work is
never more than a stage.  A document is its doc_id together with its text: a null doc_id, or
one that stands on several texts, loses nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.decontamination import contaminated_documents
from shelfwatch.llm.near_duplicates import near_duplicate_groups
from shelfwatch.llm.packing import pack_documents, read_ranks
from shelfwatch.llm.perplexity import quality_rules
from shelfwatch.llm.private_terms import sanitised
from shelfwatch.session import StoredCopy
from shelfwatch.sources.tables import table_path


def _key() -> Column:
    """One number for a doc_id, which may be null, and its text."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", _key())


def _rows(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as one value, ``row``, beside its ``key``: no column name can clash."""
    return docs.select(F.struct("*").alias("row"), _key().alias("key"))


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` but for the keys in ``gone``; that list is stored, so Spark knows if it is small enough to broadcast."""
    keys = StoredCopy(gone.select(F.col("doc_id").alias("key")).distinct(), "gone").df
    return _rows(docs).join(keys, "key", "left_anti").select("row.*")


def keep_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts don't."""
    return _without(docs, quality_rules(_keyed(docs)).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest id of each group of texts that are 80 % alike, once if its row is repeated.

    Null and empty texts are alike to none and stay.
    """
    groups = near_duplicate_groups(_keyed(docs), percent=80, bands=80).where("not kept")
    others = StoredCopy(groups.select(F.col("doc_id").alias("_key"), "component_id").distinct(), "near").df
    members = others.union(others.select(F.col("component_id").alias("_key"), "component_id").distinct())
    named = StoredCopy(members.join(docs.select(_key().alias("_key"), F.col("doc_id").cast("long").alias("id")).distinct(), "_key"), "members").df
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "_key")).alias("first"))
    left = _without(docs, named.join(first.select("first._key"), "_key", "left_anti").select(F.col("_key").alias("doc_id")))
    repeated = StoredCopy(docs.groupBy(_key().alias("key")).agg(F.count("*").alias("n")).where("n > 1").select("key"), "repeated")
    once = _rows(left).join(repeated.df, "key", "left_semi").dropDuplicates(["key"])
    return _rows(left).join(repeated.df, "key", "left_anti").union(once).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no question of the ``benchmark`` table; null and empty texts hold none."""
    return _without(docs, contaminated_documents(_keyed(docs), spark.read.parquet(table_path(base, "benchmark"))))


def mask_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with personal data masked; ``n_chars`` follows the new text.  Null and empty texts stay as they are."""
    masked = sanitised(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pieces of the documents with their places in sequences of 2048 tokens; a null or empty text is its end mark."""
    return pack_documents(docs, read_ranks())


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table under ``base``."""
    docs, before = spark.read.parquet(table_path(base, "documents")), None
    for name, stage in STAGES:
        stored = StoredCopy(stage(spark, docs, base), name.replace(" ", "-"))
        if before:
            before.drop()
        docs, before = stored.df, stored
    return docs
