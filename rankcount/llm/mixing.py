"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent and normalised; an
exponent below 1 lifts small sources.  The exponent is found by bisection, and the
weights are realised by passes over each source's documents, in an order of permuted
blocks that keeps the weights in every stretch of the mix.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankcount.functions.lineage import cut

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_TOKENS = 1_000_000
FEW_SOURCES = 100_000


@dataclass
class Mix:
    """``budget`` is in tokens; the most repeated source is read ``repeats`` times."""

    exponent: float
    budget: float
    repeats: float
    entropy: float


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_tokens(docs: DataFrame, tokens: Column) -> DataFrame:
    return docs.groupBy("source").agg(F.sum(tokens).alias("tokens"))


def _tried(shares: DataFrame, exponents: list[float]) -> list[Mix]:
    """The mix that each exponent gives, all in one pass over the sources.

    The budget is the least that uses every document once: the source with the lowest weight per
    token is read exactly once.
    """
    lifted = F.pow("share", F.col("exponent"))
    per_token = F.pow("share", F.col("exponent") - 1)
    rows = (
        shares.select("share", "total", F.explode(F.array(*map(F.lit, exponents))).alias("exponent"))
        .groupBy("exponent")
        .agg(
            F.sum(lifted).alias("norm"),
            F.sum(lifted * F.log("share")).alias("logs"),
            F.max(per_token).alias("most"),
            F.min(per_token).alias("least"),
            F.max("total").alias("total"),
        )
        .collect()
    )
    return sorted(
        (
            Mix(r.exponent, r.total * r.norm / r.least, r.most / r.least, math.log(r.norm) - r.exponent * r.logs / r.norm)
            for r in rows
        ),
        key=lambda m: m.exponent,
    )


def find_mix(sources: DataFrame, most_repeats: float, least_entropy: float | None = None) -> Mix | None:
    """The flattest mix that reads no source more than ``most_repeats`` times.

    With ``least_entropy`` (in nats), the mix closest to the sources' own shares that reaches it, as far as the
    repetition limit allows.  Each round tests 63 exponents at once, which is six steps of
    bisection.  None if no source has a token.
    """
    total = sources.agg(F.sum("tokens")).first()[0]
    if not total:
        return None
    shares = sources.filter("tokens > 0").select((F.col("tokens") / F.lit(total)).alias("share"), F.lit(float(total)).alias("total"))

    def flattest(fits) -> Mix:
        low, high = 0.0, 1.0
        for _ in range(3):
            grid = _tried(shares, [low + (high - low) * k / 64 for k in range(65)])
            good = next(k for k, mix in enumerate(grid) if fits(mix) or k == 64)
            if good == 0:
                return grid[0]
            low, high = grid[good - 1].exponent, grid[good].exponent
        return grid[good]

    limit = flattest(lambda mix: mix.repeats <= most_repeats)
    if least_entropy is None:
        return limit
    plain = flattest(lambda mix: mix.entropy < least_entropy)
    return max(limit, plain, key=lambda mix: mix.exponent)


def mix_sources(docs: DataFrame, most_repeats: float = 2.0, least_entropy: float | None = None, seed: int = 0) -> DataFrame:
    """``docs`` (``doc_id, text, source``) as often as the mix wants them, with ``mix_pass`` and ``mix_order``.

    Every row appears at least once; rows of lifted sources appear again in later passes until
    their source has its tokens, to within a document.  Sorting by ``mix_order`` (0 to 1)
    gives the mix.  A null source is a source of its own; sources without a word are read
    once.  Repeated rows count like others.  Existing columns of the two names are replaced.
    """
    docs = docs.drop("mix_pass", "mix_order")
    kept = docs.columns
    sources = cut(source_tokens(docs, n_words(F.col("text"))))
    mix = find_mix(sources, most_repeats, least_entropy)
    exponent, budget = (mix.exponent, mix.budget) if mix else (1.0, 0.0)
    lifted = F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(exponent)))
    norm = sources.agg(F.sum(lifted)).first()[0] or 1.0
    quotas = sources.select(
        F.col("source").alias("_source"),
        F.coalesce(F.greatest(lifted / norm * budget / F.col("tokens"), F.lit(1.0)), F.lit(1.0)).alias("_repeats"),
        F.greatest(F.ceil(F.col("tokens") / BLOCK_TOKENS), F.lit(1)).alias("_blocks"),
    )
    if sources.count() <= FEW_SOURCES:
        quotas = F.broadcast(quotas)
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    blocked = (
        docs.join(quotas, same_source)
        .withColumn("_tokens", n_words(F.col("text")))
        .withColumn("_block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("_blocks")))
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.ceil(F.round("_repeats", 9)).cast("int") - 1)))
    )
    # Where each block begins in its source's pass, and how much of it the last pass still takes.
    shuffled = Window.partitionBy("_source", "mix_pass").orderBy(F.xxhash64("_block", "mix_pass", F.lit(seed)), "_block")
    blocks = (
        blocked.groupBy("_source", "mix_pass", "_block")
        .agg(F.sum("_tokens").alias("_size"), F.first("_repeats").alias("_repeats"))
        .withColumn("_begin", F.sum("_size").over(shuffled) - F.col("_size"))
        .withColumn("_all", F.sum("_size").over(Window.partitionBy("_source", "mix_pass")))
        .withColumn("_take", F.least(F.lit(1.0), F.col("_repeats") - F.col("mix_pass")) * F.col("_all") - F.col("_begin"))
        .filter((F.col("_take") > 0) | (F.col("mix_pass") == 0))
        .drop("_repeats")
        .withColumnsRenamed({"_source": "_s", "mix_pass": "_p", "_block": "_b"})
    )
    placed = blocked.join(
        blocks, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("mix_pass") == F.col("_p")) & (F.col("_block") == F.col("_b"))
    )
    within = F.pmod(F.xxhash64("doc_id", "mix_pass", F.lit(seed + 1)), F.lit(1 << 30)) / float(1 << 30)
    whole = (F.col("_take") >= F.col("_size")) | (F.col("mix_pass") == 0)
    in_block = Window.partitionBy("_source", "mix_pass", "_block").orderBy(within, "doc_id")
    partly = placed.filter(~whole).withColumn("_before", F.sum("_tokens").over(in_block) - F.col("_tokens"))
    taken = placed.filter(whole).unionByName(partly.filter("_before < _take").drop("_before"))
    at = (F.col("_begin") + within * F.col("_size")) / F.greatest(F.col("_all"), F.lit(1))
    return taken.withColumn("mix_order", (F.col("mix_pass") + at) / F.col("_repeats")).select(*kept, "mix_pass", "mix_order")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: which are read, in which pass and where."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "source", "mix_pass", "mix_order")
