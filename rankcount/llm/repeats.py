"""Long passages that occur again, removed from all but their first place.

Every run of 20 words is an edge of a de Bruijn graph.  Edges travel in paths: neighbouring
edges whose rarest-ranked 8-word anchor is the same go together, since equal edges
have equal anchors.  Where paths meet, each repeated edge learns its first source; edges next to
each other with sources next to each other compact into spans.  A span's words are compared with those at its source
before they are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankcount.functions.lineage import store
from rankcount.llm.words import SPACE, gram_hashes, mix, pieces, text_bytes, word_hashes

WINDOW = 20
ANCHOR = 8
BUCKET_CHARS = 4 << 20
BATCH_BYTES = 3 << 20
OFTEN = 64
PRINT_BYTES = 5
COLUMNS = ["anchors", "docs", "places", "offsets", "counts", "prints"]
KINDS = [np.uint64, np.int64, np.uint32, np.uint8, np.uint8]


def _anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """Index of the smallest of each ``width`` neighbouring hashes, the leftmost if equal."""

    def smaller(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(grams[b] < grams[a], b, a)

    best, size = np.arange(len(grams)), 1
    while 2 * size <= width:
        best = smaller(best[:-size], best[size:])
        size *= 2
    rest = width - size
    return smaller(best[: len(best) - rest], best[rest:]) if rest else best


def paths(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Paths of edges that share an anchor, over all texts.

    Gives each path's anchor hash, text, first word, the anchor's distance from it, and number
    of edges; then the hashes of all edges.
    """
    words, first = word_hashes(data, offsets)
    if len(words) < WINDOW:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 4, np.zeros(0, np.uint64))
    grams, edges = gram_hashes(words, ANCHOR), gram_hashes(words, WINDOW)
    anchor = _anchors(grams, WINDOW - ANCHOR + 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(edges)]
    whole = np.flatnonzero(np.arange(len(edges)) + WINDOW <= first[text + 1])
    if not len(whole):
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 4, np.zeros(0, np.uint64))
    anchor, text, edges = anchor[whole], text[whole], edges[whole]
    heads = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    counts = np.diff(heads, append=len(whole))
    at = anchor[heads]
    return grams[at], text[heads], whole[heads] - first[text[heads]], at - whole[heads], counts, edges


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, bytes and offsets of documents, in runs of bounded size."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        ids = batch.column("doc_id").to_numpy()
        for a, b in pieces(offsets, BATCH_BYTES):
            yield ids[a:b], data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]


def _frequent_anchors(docs: DataFrame) -> np.ndarray:
    """Anchors that occur often; their edges are dealt out singly."""

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in _batches(batches):
            found, counts = np.unique(paths(data, offsets)[0], return_counts=True)
            more = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(found[more].astype(np.int64)), pa.array(counts[more])], ["anchor", "n"])

    # What is frequent anywhere is there twice in some batch, so single ones need not be sent.
    rows = docs.mapInArrow(again, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).filter(F.col("n") >= OFTEN)
    # The most common ones of all are enough to keep tasks even.
    top = rows.orderBy(F.desc("n"), "anchor").limit(1 << 17).select("anchor").toPandas()["anchor"]
    return np.sort(top.to_numpy(np.int64).astype(np.uint64))


def _dealt_paths(docs: DataFrame, frequent: np.ndarray, bits: int) -> DataFrame:
    """All paths, packed by the bucket that their anchor falls in."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, offsets in _batches(batches):
            anchors, texts, places, distance, counts, edges = paths(data, offsets)
            if not len(anchors):
                continue
            path = np.repeat(np.arange(len(anchors)), counts)
            nth = np.arange(len(edges)) - np.repeat(np.cumsum(counts) - counts, counts)
            single = np.isin(anchors, frequent)
            alone = single[path]
            # Edges of a frequent anchor become paths of one edge, with a key of their own.
            own = path[alone]
            keys = np.concatenate([anchors[~single], mix(anchors[own] ^ mix(edges[alone]))])
            doc = np.concatenate([ids[texts[~single]], ids[texts[own]]])
            place = np.concatenate([places[~single], places[own] + nth[alone]]).astype(np.uint32)
            offset = np.concatenate([distance[~single], distance[own] - nth[alone]]).astype(np.uint8)
            number = np.concatenate([counts[~single], np.ones(len(own), np.int64)]).astype(np.uint8)
            prints = np.concatenate([edges[~alone], edges[alone]]).astype("<u8")
            bucket = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
            order = np.argsort(bucket, kind="stable")
            starts = np.cumsum(number, dtype=np.int64) - number
            sorted_counts = number[order].astype(np.int64)
            ends = np.cumsum(sorted_counts)
            cells = np.repeat(starts[order] - (ends - sorted_counts), sorted_counts) + np.arange(len(prints))
            packed = prints[cells].view(np.uint8).reshape(-1, 8)[:, :PRINT_BYTES]
            cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            fields = [f[order] for f in (keys, doc, place, offset, number)]
            for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(order)], strict=True):
                blobs = [f[a:b].tobytes() for f in fields]
                blobs.append(packed[ends[a] - sorted_counts[a] : ends[b - 1]].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(bucket[order[a]])]), *(pa.array([x], pa.binary()) for x in blobs)], ["bucket", *COLUMNS]
                )

    return docs.mapInArrow(deal, "bucket long, " + ", ".join(f"{c} binary" for c in COLUMNS))


def _meet(blobs: list[dict]) -> pa.RecordBatch:
    """Spans of edges that have an earlier source, within one bucket."""
    anchors, docs, places, offsets, counts = (
        np.concatenate([np.frombuffer(b[c], kind) for b in blobs]) for c, kind in zip(COLUMNS, KINDS, strict=False)
    )
    prints = np.zeros((int(counts.sum(dtype=np.int64)), 8), np.uint8)
    prints[:, :PRINT_BYTES] = np.frombuffer(b"".join(b["prints"] for b in blobs), np.uint8).reshape(-1, PRINT_BYTES)
    counts = counts.astype(np.int64)
    path = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(path)) - np.repeat(np.cumsum(counts) - counts, counts)
    offset = (offsets[path].astype(np.int64) - nth).astype(np.uint64)
    key = mix(anchors[path] + offset * np.uint64(0xD6E8FEB86659FD93)) ^ mix(prints.view("<u8")[:, 0])
    order = np.argsort(key)
    same = np.diff(key[order]) == 0
    order = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
    place = places[path[order]].astype(np.int64) + nth[order]
    doc = docs[path[order]]
    by_source = np.lexsort([place, doc, key[order]])
    key, doc, place = key[order][by_source], doc[by_source], place[by_source]
    heads = np.flatnonzero(np.diff(key, prepend=~key[:1]) != 0)
    source = np.repeat(heads, np.diff(heads, append=len(key)))
    later = np.flatnonzero((doc != doc[source]) | (place != place[source]))
    doc, place, from_doc, from_place = doc[later], place[later], doc[source[later]], place[source[later]]
    by_place = np.lexsort([place, doc])
    doc, place, from_doc, from_place = (x[by_place] for x in (doc, place, from_doc, from_place))
    joined = (np.diff(doc) == 0) & (np.diff(place) == 1) & (np.diff(from_doc) == 0) & (np.diff(from_place) == 1)
    starts = np.flatnonzero(np.insert(~joined, 0, True)) if len(doc) else np.zeros(0, np.int64)
    ends = np.append(starts[1:], len(doc)) - 1 if len(doc) else starts
    columns = [doc[starts], place[starts], place[ends] + WINDOW, from_doc[starts], from_place[starts]]
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["doc_id", "start", "end", "source_id", "source_start"])


def repeated_spans(docs: DataFrame, bucket_chars: int = BUCKET_CHARS) -> DataFrame:
    """Spans of words in ``docs`` (``doc_id, text``) that repeat an earlier passage of 20 words or more.

    Returns ``doc_id, start, end, source_id, source_start``, in words.  A passage may come as several spans that
    touch or overlap.  Earlier means a smaller ``doc_id``, or an earlier word of the same text.
    Rows that share a ``doc_id`` do not repeat each other at equal places.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = max(0, int(chars // bucket_chars).bit_length())
    dealt = _dealt_paths(docs, _frequent_anchors(docs), bits)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] != bucket and held:
                    yield _meet(held)
                    held = []
                bucket = row["bucket"]
                held.append(row)
        if held:
            yield _meet(held)

    schema = "doc_id long, start long, end long, source_id long, source_start long"
    return dealt.repartition(1 << bits, "bucket").sortWithinPartitions("bucket").mapInArrow(meet, schema)


def compacted(spans: DataFrame) -> DataFrame:
    """``spans`` with those joined that touch or overlap, and whose sources lie equally far apart.

    Each bucket gives short stretches of a path; joined, they are the whole path up to its next branch.
    """
    shift = F.col("source_start") - F.col("start")
    path = Window.partitionBy("doc_id", "source_id", "shift").orderBy("start", "end")
    reached = F.max("end").over(path.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("start") > reached).cast("int"), F.lit(1))
    return (
        spans.withColumn("shift", shift)
        .withColumn("begins", begins)
        .withColumn("nth", F.sum("begins").over(path))
        .groupBy("doc_id", "source_id", "shift", "nth")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("doc_id", "start", "end", "source_id", (F.col("start") + F.col("shift")).alias("source_start"))
    )


def _word_bounds(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, and the byte behind it."""
    solid = np.zeros(len(text) + 2, bool)
    solid[1:-1] = ~SPACE[text]
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    return edges[::2], edges[1::2]


def _passages(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``digest`` of the words at each of ``places`` (``doc_id, start, end, label``), with its ``label``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = pa.RecordBatch.from_struct_array(batch.column("asked").flatten())
            spans = zip(places.column("start").to_pylist(), places.column("end").to_pylist(), strict=True)
            digests = []
            for text, number in zip(batch.column("text"), batch.column("asked").value_lengths().to_pylist(), strict=True):
                text = (text.as_py() or "").encode()
                first, behind = _word_bounds(np.frombuffer(text, np.uint8))
                for start, end in islice(spans, number):
                    words = text[first[start] : behind[end - 1]].split() if end <= len(first) else []
                    digests.append(sha256(b" ".join(words)).digest())
            yield pa.RecordBatch.from_arrays([places.column("label"), pa.array(digests, pa.binary())], ["label", "digest"])

    asked = places.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end", "label")).alias("asked"))
    label = places.schema["label"].dataType.simpleString()
    return docs.join(asked, "doc_id").select("text", "asked").mapInArrow(read, f"label {label}, digest binary")


def verified(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The places in ``spans`` whose words really occur earlier: ``doc_id, start, end``.

    The words of each span are compared with those at its source.  Where they differ, hashes have clashed; every run of 20 words
    there is then compared with all others that the clash brought together, so true repeats among them stay.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    source = F.struct("source_id", "source_start", (F.col("end") - F.col("start")).alias("words"))
    at_source = F.col("source_start") + F.col("end") - F.col("start")
    both = spans.select("doc_id", "start", "end", source.alias("label")).unionByName(
        spans.select(F.col("source_id").alias("doc_id"), F.col("source_start").alias("start"), at_source.alias("end"), source.alias("label")).distinct()
    )
    # Copies of one passage meet as two digests each task, however many there are.
    differ = store(_passages(docs, both).groupBy("label").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).filter("a <> b").select("label.*"))
    if differ.isEmpty():
        return spans.select("doc_id", "start", "end")
    key = ["source_id", "source_start", "words"]
    sized = spans.withColumn("words", F.col("end") - F.col("start"))
    clashed = sized.join(differ, key, "left_semi")
    runs = clashed.select("doc_id", "start", "words").unionByName(
        clashed.select(F.col("source_id").alias("doc_id"), F.col("source_start").alias("start"), "words")
    )
    windows = runs.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("words") - WINDOW)).alias("start")).distinct()
    read = store(
        _passages(docs, windows.select("doc_id", "start", (F.col("start") + WINDOW).alias("end"), F.struct("doc_id", "start").alias("label")))
    )
    first = read.groupBy("digest").agg(F.min("label").alias("first"))
    again = read.join(first, "digest").filter(F.col("label") > F.col("first")).select("label.*")
    return sized.join(differ, key, "left_anti").select("doc_id", "start", "end").unionByName(
        again.select("doc_id", "start", (F.col("start") + WINDOW).alias("end"))
    )


def _without(text: bytes, spans: list[dict]) -> tuple[int, int, bytes]:
    """Number of words, number of words in ``spans``, and the other words joined by single spaces."""
    data = np.frombuffer(text, np.uint8)
    first, behind = _word_bounds(data)
    stays = np.ones(len(first), bool)
    for span in spans:
        stays[span["start"] : span["end"]] = False
    line = np.append(data, np.uint8(32))
    line[behind] = 32
    # Each word that stays is taken with the byte behind it.
    turns = np.zeros(len(line) + 1, np.int8)
    turns[first[stays]] += 1
    turns[behind[stays] + 1] -= 1
    kept = line[np.cumsum(turns[:-1], dtype=np.int8) > 0]
    return len(first), len(first) - int(stays.sum()), kept[:-1].tobytes()


def remove_repeats(docs: DataFrame, bucket_chars: int = BUCKET_CHARS) -> DataFrame:
    """``docs`` (``doc_id, text``) without repeated passages: ``doc_id, n_words, n_removed, kept``.

    ``kept`` has the words that stay, joined by single spaces.  A null text has no words.  Other columns are ignored.
    """
    spans = verified(docs, store(compacted(repeated_spans(docs, bucket_chars))))
    removed = store(spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ((text.as_py() or "").encode() for text in batch.column("text"))
            rows = [_without(text, spans or []) for text, spans in zip(texts, batch.column("spans").to_pylist(), strict=True)]
            sizes, gone, kept = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    joined = docs.select(F.col("doc_id").cast("long"), "text").join(removed, "doc_id", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(without, "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
