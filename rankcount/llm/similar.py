"""Groups of documents with nearly the same word shingles.

Exact at every size: documents link when the overlap of their shingle sets is at least a given share
of the union, and groups are what links connect.

1. Documents with equal sets form a class; one of each class goes on.
2. Sets whose sizes allow a link differ in a bounded number of shingles.  Cut by hash into one part
   more than that, two linked sets agree in a whole part.  Documents that share a part are gathered in clusters; most
   documents share none and are done.  Large clusters are cut again by other hashes, which separates what only shares phrases.
3. Inside a cluster the links are found by T-occurrence search.  Clusters too large for a task are split into blocks
   that share one document; what that does not connect is searched against all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankcount.functions.lineage import store
from rankcount.llm.groups import components, join_group, likely
from rankcount.llm.overlap_search import LIKENESS, connect
from rankcount.llm.words import LOWER, gram_hashes, mix, pieces, text_bytes, word_hashes

SHINGLE = 3
BLOCK_SHINGLES = 1_000_000
SALTS = 64
#: Sets cut into so many parts have enough larger ones to do without those of one shingle.
MANY_PARTS = 32
#: Text whose shingles are made at a time.
PIECE_BYTES = 1 << 20


def shingle_sets(column: pa.Array, width: int = SHINGLE) -> Iterator[tuple[int, np.ndarray]]:
    """The row number and the sorted distinct shingles of each text; a shorter text is one shingle."""
    data, offsets = text_bytes(column)
    for a, b in pieces(offsets, PIECE_BYTES):
        words, first = word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], LOWER)
        grams = gram_hashes(words, width)
        for row, (start, end) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True), a):
            if end - start >= width:
                yield row, np.unique(grams[start : end - width + 1])
            elif end > start:
                yield row, gram_hashes(words[start:end], end - start) + np.uint64(end - start)
            else:
                yield row, np.zeros(0, np.uint64)


@lru_cache
def _levels(likeness: int) -> np.ndarray:
    """First sizes of levels: a set and any partner of at most its size are in one level or in neighbours."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // likeness + 1)
    return np.array(starts)


def part_keys(shingles: np.ndarray, likeness: int = LIKENESS, seed: int = 0) -> np.ndarray:
    """Hashes of the set's parts, for links with smaller and with larger sets; linked sets have one in common.

    At 90 percent, a set of n shingles differs from a larger partner in at most n / 9, and is cut into one part more.  Parts without
    shingles say nothing, and a part of one shingle ties all documents with a common phrase together, so sets of many parts do not give
    those either.  If two linked sets agree in e such parts only, all others differ, and fewer than e of them in more than
    one shingle.  So a set with e such parts also gives its first e parts of three or more shingles with each shingle left out.
    Each ``seed`` cuts the sets in another way.
    """
    if seed:
        shingles = np.sort(mix(shingles + np.uint64(seed)))
    levels = _levels(likeness)
    own = int(np.searchsorted(levels, len(shingles), side="right")) - 1
    mixed = mix(shingles + np.uint64(7))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed)])
    keys = [np.zeros(0, np.uint64)]
    for level in (own - 1, own):
        parts = int(levels[level + 1] - 1) * (100 - likeness) // likeness + 1 if level >= 0 else 1
        if parts == 1:
            continue  # only equal sets could link here
        part = (((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
        cuts = np.searchsorted(part, np.arange(parts + 1))
        sizes = np.diff(cuts)
        held = sums[cuts[1:]] - sums[cuts[:-1]]
        names = mix(np.arange(parts, dtype=np.uint64) + np.uint64(level << 40))
        telling = sizes > (1 if parts >= MANY_PARTS else 0)
        keys.append(mix(held + names)[telling])
        others = int((~telling).sum())
        if others:
            thick = np.flatnonzero(sizes >= 3)
            inside = np.isin(part, thick[:others])
            keys.append(mix(held[part[inside]] - mixed[inside] + names[part[inside]]))
            if len(thick) < others:
                keys.append(mix(np.array([(level << 40) + (1 << 39)], np.uint64)))
    return np.concatenate(keys)


def _described(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, the size of its set, and a 128-bit digest of it."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (len(s), int(np.sum(mix(s)).astype(np.int64)), int(np.sum(mix(s ^ np.uint64(0x5555))).astype(np.int64)))
                for _, s in shingle_sets(batch.column("text"), width)
            ]
            columns = list(zip(*rows, strict=True)) if rows else [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "n_shingles", "k1", "k2"]
            )

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, k1 long, k2 long")


def _shared_parts(docs: DataFrame, width: int, likeness: int, seed: int = 0) -> DataFrame:
    """Edges ``a, b`` that connect all documents of a ``cluster`` with a common part."""

    def to_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            clusters = mix(batch.column("cluster").to_numpy().astype(np.uint64))
            keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for row, shingles in shingle_sets(batch.column("text"), width):
                if len(shingles):
                    keys.append(part_keys(shingles, likeness, seed) ^ clusters[row])
                    owners.append(np.full(len(keys[-1]), ids[row]))
            # Within the batch, only a part's first document goes on; the others are tied to it here.
            distinct, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
            owner = np.concatenate(owners)
            tied = np.unique(np.stack([owner, owner[first][which]], axis=1), axis=0)
            tied = tied[tied[:, 0] != tied[:, 1]]
            alone = mix(tied[:, 0].astype(np.uint64) + mix(tied[:, 1].astype(np.uint64)))  # a part that only the two share
            part, member = np.concatenate([distinct, alone, alone]), np.concatenate([owner[first], tied[:, 0], tied[:, 1]])
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int64)), pa.array(member)], ["part", "a"])

    rows = docs.mapInArrow(to_parts, "part long, a long")
    return rows.select("a", F.min("a").over(Window.partitionBy("part")).alias("b")).filter("a <> b").distinct()


def _clusters(docs: DataFrame, firsts: DataFrame, width: int, likeness: int, block_shingles: int) -> DataFrame:
    """``doc_id, n_shingles, cluster`` of those of ``firsts`` that share parts with other documents; links stay within clusters.

    Clusters of more than ``block_shingles`` are cut again, among their own documents, as long as that halves what is in such clusters.
    """

    def gathered(texts: DataFrame, seed: int) -> DataFrame:
        return components(_shared_parts(texts, width, likeness, seed)).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))

    members = store(firsts.join(gathered(docs.withColumn("cluster", F.lit(0).cast("long")), 0), "doc_id"))
    seed, before = 0, None
    while True:
        # Each has a block of shingles or more, so they are few.
        large = F.broadcast(members.groupBy("cluster").agg(F.sum("n_shingles").alias("held")).filter(F.col("held") > block_shingles).select("cluster"))
        inside = store(members.join(large, "cluster", "left_semi"))
        held = inside.agg(F.sum("n_shingles")).first()[0]
        if held is None or (before is not None and 2 * held > before):
            return members
        seed, before = seed + 1, held
        texts = likely(docs, inside, "doc_id").join(inside.select("doc_id", "cluster").distinct(), "doc_id")
        again = inside.drop("cluster").join(gathered(texts, seed), "doc_id")
        members = store(members.join(large, "cluster", "left_anti").unionByName(again))


def _parts(rows: DataFrame, width: int, likeness: int) -> DataFrame:
    """``doc_id, cluster, block, chunk, part`` for every part of every document."""
    kept = ["doc_id", "cluster", "block", "chunk"]

    def to_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shingles in shingle_sets(batch.column("text"), width):
                if len(shingles):
                    keys = pa.array(part_keys(shingles, likeness).astype(np.int64))
                    own = [pa.repeat(batch.column(name)[row], len(keys)) for name in kept]
                    yield pa.RecordBatch.from_arrays([*own, keys], [*kept, "part"])

    return rows.mapInArrow(to_parts, "doc_id long, cluster long, block long, chunk long, part long")


def _links(rows: DataFrame, width: int, likeness: int) -> DataFrame:
    """Links ``a, b`` within each group of ``rows`` (``cluster, block, chunk, doc_id, text, query``).

    Where ``query`` is set for some rows, only links with those are sought.
    """

    def connected(ids: list[int], sets: list[np.ndarray], queries: list[bool]) -> pa.RecordBatch:
        roots = connect(sets, np.array(queries) if any(queries) else None, likeness)
        own = np.array(ids, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(own), pa.array(own[roots])], ["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, sets, queries = None, [], [], []
        for batch in batches:
            groups = list(zip(*(batch.column(c).to_pylist() for c in ("cluster", "block", "chunk", "doc_id", "query")), strict=True))
            for row, shingles in shingle_sets(batch.column("text"), width):
                *group, doc_id, query = groups[row]
                if group != current and ids:
                    yield connected(ids, sets, queries)
                    ids, sets, queries = [], [], []
                current = group
                ids.append(doc_id)
                sets.append(shingles)
                queries.append(query)
        if ids:
            yield connected(ids, sets, queries)

    key = ["cluster", "block", "chunk"]
    return rows.repartition(*key).sortWithinPartitions(*key, "doc_id").mapInArrow(search, "a long, b long").filter("a <> b")


def similar_documents(
    docs: DataFrame, width: int = SHINGLE, likeness: int = LIKENESS, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """For each row of ``docs`` (``doc_id, text``): ``doc_id, n_shingles, component_id``.

    Documents link when their sets of ``width``-word shingles overlap in at least ``likeness`` percent of the union.
    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own included.  A null text or one without
    words has no shingles and no links.  Rows that share a ``doc_id`` are one document to the links.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = store(_described(docs, width)).withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    key = ["n_shingles", "k1", "k2"]
    filled = described.filter("n_shingles > 0")
    classes = store(filled.groupBy(*key).agg(F.min("doc_id").alias("first")))
    firsts = classes.select(F.col("first").alias("doc_id"), "n_shingles").distinct()
    members = _clusters(docs, firsts, width, likeness, block_shingles)
    sizes = (
        members.groupBy("cluster")
        .agg(F.count("*").alias("sets"), F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"))
        .filter("sets > 1")
    )
    placed = store(
        join_group(members.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))), sizes, ["cluster"], "salt").select(
            "doc_id", "cluster", "blocks", "n_shingles", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks")).alias("block")
        )
    )
    # The first document of a cluster is in all of its blocks, so that what it links is one group.
    everywhere = F.when(F.col("doc_id") == F.col("cluster"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    shown = placed.withColumn("block", F.explode(F.coalesce(everywhere, F.array("block"))))
    # Most documents are in no cluster; their texts stay where they are.
    texts = likely(docs, placed, "doc_id").join(shown, "doc_id").withColumns({"chunk": F.lit(0).cast("long"), "query": F.lit(False)})
    links = store(_links(texts, width, likeness))
    large = placed.filter("blocks > 1")
    if not large.isEmpty():
        links = links.unionByName(_links_between_blocks(docs, large, links, width, likeness, block_shingles))
    groups = components(links).select(F.col("node").alias("first"), "component")
    of_class = store(classes.join(groups, "first", "left").select(*key, F.coalesce("component", "first").alias("component_id")))
    linked = join_group(filled, of_class, key, "salt").select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(described.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def _links_between_blocks(
    docs: DataFrame, large: DataFrame, links: DataFrame, width: int, likeness: int, block_shingles: int
) -> DataFrame:
    """Links of the documents outside their cluster's main group with all blocks of the cluster."""
    groups = components(links).select(F.col("node").alias("doc_id"), "component")
    grouped = large.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    counts = grouped.groupBy("cluster", "component").agg(F.count("*").alias("size"))
    main = counts.groupBy("cluster").agg(F.max_by("component", F.struct("size", "component")).alias("main"))
    apart = store(grouped.join(main, "cluster").filter("component <> main"))
    chunks = apart.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("chunks"))
    dealt = apart.join(chunks, "cluster").select("doc_id", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("chunks")).alias("chunk"))
    # Texts meet their blocks before they are cut, so that only whole documents are joined.
    texts = likely(docs, large, "doc_id").join(large.select("doc_id", "cluster", "block").join(dealt, "doc_id", "left"), "doc_id")
    held = store(_parts(texts, width, likeness).withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))))
    # Links need a common part, so a text goes only where another block's documents have one of its parts.
    asked = F.when(F.col("chunk").isNotNull(), F.struct("chunk", "low", "high"))
    by_part = store(
        held.groupBy("part", "chunk")
        .agg(F.min("block").alias("low"), F.max("block").alias("high"), F.collect_set("block").alias("blocks"))
        .groupBy("part")
        .agg(F.collect_list(asked).alias("asked"), F.array_distinct(F.flatten(F.collect_list("blocks"))).alias("blocks"))
        .filter((F.size("blocks") > 1) & (F.size("asked") > 0))
    )
    met = store(join_group(held, by_part, ["part"], "salt"))
    elsewhere = F.filter("asked", lambda a: (a["low"] != F.col("block")) | (a["high"] != F.col("block")))
    targets = met.select("doc_id", "cluster", "block", F.explode(elsewhere["chunk"]).alias("chunk"), F.lit(False).alias("query"))
    queries = met.filter("chunk IS NOT NULL").select(
        "doc_id", "cluster", F.explode(F.array_remove("blocks", F.col("block"))).alias("block"), "chunk", F.lit(True).alias("query")
    )
    rows = likely(docs, large, "doc_id").join(store(queries.unionByName(targets).distinct()), "doc_id")
    return store(_links(rows, width, likeness))


def document_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal documents in the whole ``documents`` table."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
