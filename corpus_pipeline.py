"""From raw documents to packed token ids, in five stages.

Each stage takes all documents that the one before kept, and its result is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcount.functions.lineage import scratch_dir
from rankcount.llm.decontaminate import find_leaks
from rankcount.llm.language import UNDETERMINED, fit_languages, identify_languages
from rankcount.llm.mixing import mix_sources
from rankcount.llm.similar import similar_documents
from rankcount.llm.tokens import default_tokenizer, token_blocks

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language; name the language where none was given.

    If no document has a language to learn from, it stays null, and only those without a letter are dropped.
    """
    model = fit_languages(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    known = identify_languages(docs.select(*COLUMNS), model).filter(F.col("lang_pred") != UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles.

    Of rows with the same ``doc_id`` and text, one stays.
    """
    groups = similar_documents(docs, width=5, likeness=80)
    first = docs.join(groups.filter("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi")
    return first.dropDuplicates(["doc_id", "text"]).select(*COLUMNS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    leaks = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources until the sources have their target weights; ``mix_order`` sorts the mix."""
    return mix_sources(docs).select(*COLUMNS, "mix_order")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as blocks of token ids, in the order of the mix."""
    return token_blocks(docs, default_tokenizer(), order="mix_order")


STAGES = [
    ("known_language", known_language),
    ("one_of_similar", one_of_similar),
    ("without_benchmarks", without_benchmarks),
    ("mixed", mixed),
    ("packed", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` in ``folder``; returns the blocks of token ids."""
    store = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{store}/{name}")
        docs = spark.read.parquet(f"{store}/{name}")
    return docs
