"""Exact duplicates, merged in steps that no hot group can overload.

Texts are equal when they match after white space is removed.  Copies are first
combined inside each input partition, then inside salted digest groups, then
across salts.  Every step groups by the full text as well as by its digest, so
two texts are never merged on a digest alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SALTS = 64


def _rank(n_points: Column, doc_id: Column) -> Column:
    """One number that is highest for the longest text, then for the smallest id.

    Unlike a struct, a decimal keeps the aggregation hashed and combined before the shuffle.
    """
    return n_points.cast("decimal(10,0)") * F.expr("18446744073709551616BD") + (
        F.expr("9223372036854775807BD") - doc_id.cast("decimal(20,0)")
    )


def _doc_id(rank: Column) -> Column:
    return (F.expr("9223372036854775807BD") - rank % F.expr("18446744073709551616BD")).cast("long")


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): which copy of its text stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  The copy with the most
    code points stays, then the one with the smallest id.  A null text counts as
    empty, and all empty texts form one group.  A row repeated with its id counts as one more
    copy, and every such row gets a result.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.length(text).alias("n_points"),
        F.regexp_replace(text, WHITE_SPACE, "").alias("content"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"),
    ).withColumn("digest", F.sha2("content", 256))
    salted = keyed.groupBy("digest", "salt", "content").agg(
        F.max(_rank(F.col("n_points"), F.col("doc_id"))).alias("best"), F.count("*").alias("size")
    )
    # Dealt by digest alone, so that the last grouping needs no further shuffle.
    winners = (
        salted.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.max("best").alias("best"), F.sum("size").alias("size"))
        .groupBy("digest")
        .agg(F.max("best").alias("best"), F.sum("size").alias("group_size"), F.count("*").alias("texts"))
        .select(
            "digest",
            "group_size",
            F.when(F.col("texts") == 1, _doc_id(F.col("best")))
            .otherwise(F.raise_error(F.lit("different texts share a SHA-256 digest")).cast("long"))
            .alias("keep_id"),
        )
    )
    # Members meet their winner by digest and salt, so a hot group is spread over the salts.
    members = keyed.select("doc_id", "digest", "salt")
    by_salt = members.select("digest", "salt").distinct().join(winners, "digest")
    return members.join(by_salt, ["digest", "salt"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The copies among the whole ``documents`` table."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
