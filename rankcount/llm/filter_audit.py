"""How quality filters overlap, and what each removes in every order of applying them.

Each filter keeps sorted lists of the ids that fail it, one for every part of the data and range of ids.  The
sizes of all unions of these lists, added up over the ranges, answer every question: what a filter
removes after others is the growth of the union, and what it removes alone is what the others' union lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcount.functions.lineage import store
from rankcount.llm.groups import join_group

FEWEST_WORDS = 200
FEWEST_DISTINCT = 50
MOST_CAPITALS = 2
CAPITALS = bytes(range(65, 91))
MARKS = b"#$%&*|"
#: Ids in one list at most; a part with many documents has many lists.
RANGE_IDS = 1 << 16
SALTS = 64
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def judge(text: str | None) -> tuple[bool, bool, bool, bool]:
    """Whether a text is short, repeats its words, is full of capitals, or holds one of ``MARKS``."""
    raw = (text or "").encode()
    words = raw.split()
    return (
        len(words) < FEWEST_WORDS,
        100 * len(set(words)) < FEWEST_DISTINCT * len(words),
        100 * (len(raw) - len(raw.translate(None, CAPITALS))) > MOST_CAPITALS * len(text or ""),
        len(raw.translate(None, MARKS)) < len(raw),
    )


def _judged(docs: DataFrame) -> DataFrame:
    """``doc_id, part, digest`` and the failures ``A`` to ``D`` of every row."""

    def to_failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, failures = [], []
            for value in batch.column("text"):
                text = value.as_py()
                digests.append(sha256((text or "").encode()).digest())
                failures.append(judge(text))
            flags = np.array(failures, bool).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(digests, pa.binary()), *map(pa.array, flags)],
                ["doc_id", "part", "digest", *"ABCD"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), "text")
    return rows.mapInArrow(to_failures, "doc_id long, part string, digest binary, A boolean, B boolean, C boolean, D boolean")


def failing_ids(docs: DataFrame, labels: DataFrame, range_ids: int = RANGE_IDS) -> DataFrame:
    """Sorted id lists of every ``part`` and range of ids.

    Takes documents (``doc_id, text, source``) and ``labels`` (``doc_id, quality, toxic``).  Returns ``part, id_range``, the
    lists ``A`` to ``E`` of failing ids, ``good`` and ``toxic`` for labelled ones, and ``ids`` of all.  ``E`` holds
    texts that a document with a smaller id has as well, anywhere in the table.
    """
    rows = store(_judged(docs))
    copied = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    salted = rows.select("doc_id", "part", "digest").withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    copies = join_group(salted, copied, ["digest"], "salt").filter("doc_id > first")
    judged = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    no = F.lit(False)
    flags = [*"ABCDE", "good", "toxic", "ids"]
    own = rows.select("part", "doc_id", *"ABCD", no.alias("E"), no.alias("good"), no.alias("toxic"), F.lit(True).alias("ids"))
    repeated = copies.select("part", "doc_id", *(F.lit(f == "E").alias(f) for f in flags))
    marked = rows.select("part", "doc_id").join(judged, "doc_id").select(
        "part", "doc_id", *(F.col(f) if f in ("good", "toxic") else no.alias(f) for f in flags)
    )
    return (
        own.unionByName(repeated)
        .unionByName(marked)
        .groupBy("part", F.floor(F.col("doc_id") / range_ids).alias("id_range"))
        .agg(*(F.sort_array(F.collect_set(F.when(F.col(f), F.col("doc_id")))).alias(f) for f in flags))
    )


def held(ids: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which of the sorted ``ids`` the sorted list ``among`` has; each is sought from where the last one was."""
    at = np.searchsorted(among, ids)
    inside = at < len(among)
    inside[inside] = among[at[inside]] == ids[inside]
    return inside


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of two sorted id lists; the shorter one's ids are sought in the longer."""
    if len(a) < len(b):
        a, b = b, a
    new = b[~held(b, a)]
    return np.insert(a, np.searchsorted(a, new), new)


def union_sizes(lists: list[np.ndarray]) -> np.ndarray:
    """Sizes of the unions of all subsets of ``lists``; bit f of a subset's number stands for list f."""
    unions = [np.zeros(0, np.int64)]
    for ids in lists:
        unions += [merge(union, ids) for union in unions]
    return np.array([len(union) for union in unions])


def _sizes(lists: DataFrame) -> DataFrame:
    """How many documents, good ones and toxic ones of a ``part`` fail at least one filter of each ``subset``."""

    def to_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = {name: batch.column(name)[row].values.to_numpy() for name in [*"ABCDE", "good", "toxic", "ids"]}
                failing = [ids[f] for f in "ABCDE"]
                sizes = [union_sizes(failing), *(union_sizes([x[held(x, ids[c])] for x in failing]) for c in ("good", "toxic"))]
                n = len(sizes[0])
                columns = [pa.array([batch.column("part")[row].as_py()] * n, pa.string()), pa.array(range(n), pa.int32()), *map(pa.array, sizes)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([len(ids["ids"])] * n)], ["part", "subset", "failing", "good", "toxic", "documents"])

    found = lists.mapInArrow(to_sizes, "part string, subset int, failing long, good long, toxic long, documents long")
    return found.groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in ("failing", "good", "toxic", "documents")))


def audit_filters(docs: DataFrame, labels: DataFrame, range_ids: int = RANGE_IDS) -> DataFrame:
    """What each of five filters removes from every part of ``docs``, for each order of applying them.

    Takes documents (``doc_id, text, source``) and ``labels`` (``doc_id, quality, toxic``).  A filter fails a text if it
    has under 200 words (A), under half of its words are distinct (B), over 2 percent are capitals (C), it holds
    one of ``#$%&*|`` (D), or a smaller ``doc_id`` has the same text (E).

    Returns ``part, filter_order, step`` and document counts: ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing, but removed before), ``unique_fails`` (failing this filter only), ``good_lost`` and ``toxic_lost`` among the
    removed, and ``shapley``, what the filter removes over all orders together.

    A null text is empty, and a null ``source`` is the part ''.  Rows that share part and ``doc_id`` are one document, which fails
    what any of them fails; rows without a ``doc_id`` are left out.  A document counts as good or toxic if any of its labels says so.
    No documents give no rows.  Other columns are ignored.
    """
    orders = ["".join(order) for order in permutations("ABCDE")]
    place = np.array([["ABCDE".index(f) for f in order] for order in orders])
    after = np.cumsum(1 << place, axis=1).ravel()
    place, bit = place.ravel(), (1 << place).ravel()
    before = after - bit
    names, steps = np.repeat(orders, 5), np.tile(np.arange(1, 6, dtype=np.int32), len(orders))

    def to_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                failing, good, toxic, documents = (
                    np.array([s[c] for s in sorted(row["sizes"], key=lambda s: s["subset"])]) for c in ("failing", "good", "toxic", "documents")
                )
                removed = failing[after] - failing[before]
                counts = [
                    documents[0] - failing[after],
                    removed,
                    failing[bit] - removed,
                    failing[-1] - failing[31 - bit],
                    good[after] - good[before],
                    toxic[after] - toxic[before],
                    np.bincount(place, removed).astype(np.int64)[place],
                ]
                part = pa.array([row["part"]] * len(names), pa.string())
                yield pa.RecordBatch.from_arrays([part, pa.array(names), pa.array(steps), *map(pa.array, counts)], ["part", "filter_order", "step", *COUNTS])

    known = docs.filter(F.col("doc_id").isNotNull())
    sizes = _sizes(failing_ids(known, labels, range_ids)).groupBy("part").agg(
        F.collect_list(F.struct("subset", "failing", "good", "toxic", "documents")).alias("sizes")
    )
    return sizes.mapInArrow(to_steps, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The filters' effects on all documents, by source."""
    return audit_filters(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
