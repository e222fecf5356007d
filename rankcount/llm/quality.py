"""Text quality from a small convolutional network over bytes.

A text is read in overlapping chunks that cover it whole.  Learned filters slide over the bytes
of each chunk and are max-pooled; the chunks' maxima are combined by their mean and their
maximum into one probability.  Bytes are marked with how many of the words around them
merely repeat the word before, which no short filter could see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcount.llm.samples import held_out, pick_per_class
from rankcount.llm.words import SPACE, pieces, text_bytes, word_hashes

CHUNK, TAPS, FILTERS, DEPTH = 512, 6, 12, 8
OVERLAP = 32
PAD = 3 * 256
KEEP_FROM = 0.7


def symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte, plus 256 or 512 if two or more than two of the last eight words repeat their neighbour."""
    words, first = word_hashes(data, offsets)
    if not len(words):
        return data.astype(np.uint16)
    echo = np.zeros(len(words) + 1, np.int64)
    echo[1:-1] = words[1:] == words[:-1]
    echo[first[:-1]] = 0
    total = np.concatenate([[0], np.cumsum(echo[:-1])])
    recent = total[1:] - total[np.maximum(np.arange(len(words)) - 7, 0)]
    level = np.clip(recent - 1, 0, 2).astype(np.uint16)
    solid = ~SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    starts = offsets[:-1][offsets[:-1] < len(data)]
    begins[starts] = solid[starts]
    word = np.maximum(np.cumsum(begins) - 1, 0)
    return data + np.uint16(256) * level[word]


def chunks(line: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All chunks as rows of symbols, and the text that each belongs to; an empty text has one."""
    step = CHUNK - OVERLAP
    sizes = np.diff(offsets)
    number = np.maximum(1, -(-(sizes - OVERLAP) // step))
    owner = np.repeat(np.arange(len(sizes)), number)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    at = offsets[owner] + nth * step
    cells = at[:, None] + np.arange(CHUNK)
    inside = cells < offsets[owner + 1][:, None]
    padded = np.append(line, np.uint16(PAD))
    return np.where(inside, padded[np.minimum(cells, len(line))], np.uint16(PAD)), owner


@dataclass
class ByteNetwork:
    """``embed`` gives each symbol a vector, ``taps`` the filters' weights by distance."""

    embed: np.ndarray
    taps: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @staticmethod
    def fresh(seed: int = 0) -> ByteNetwork:
        r = np.random.default_rng(seed)

        def shape(scale: float, *n: int) -> np.ndarray:
            return (r.standard_normal(n) * scale).astype(np.float32)

        return ByteNetwork(
            shape(0.5, PAD + 1, DEPTH), shape(0.3, TAPS, DEPTH, FILTERS), shape(0, FILTERS), shape(0.3, 2 * FILTERS), shape(0, 1)
        )

    def parts(self) -> list[np.ndarray]:
        return [self.embed, self.taps, self.bias, self.out, self.out_bias]

    def pooled(self, rows: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's maximum in each chunk, and its place if asked for."""
        wide = CHUNK - TAPS + 1
        tables = [self.embed @ tap for tap in self.taps]
        tables[0] = tables[0] + self.bias
        seen = tables[0][rows[:, :wide]]
        for k in range(1, TAPS):
            seen += tables[k][rows[:, k : k + wide]]
        return np.maximum(seen.max(axis=1), 0), seen.argmax(axis=1) if where else None

    def features(self, pooled: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """``owner`` ascends and names every text."""
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        number = np.diff(starts, append=len(owner))[:, None]
        return np.hstack([np.add.reduceat(pooled, starts) / number, np.maximum.reduceat(pooled, starts)])

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        rows, owner = chunks(symbols(data, offsets), offsets)
        pooled = np.concatenate([self.pooled(rows[i : i + 64])[0] for i in range(0, len(rows), 64)])
        return _chance(self.features(pooled, owner) @ self.out + self.out_bias)


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_network(texts: list[np.ndarray], good: np.ndarray, epochs: int = 25, batch: int = 32, rate: float = 0.01) -> ByteNetwork:
    """Train on the chunks of each text by gradient descent with adaptive steps; both labels weigh the same."""
    net = ByteNetwork.fresh()
    weight = np.where(good, 0.5 / max(good.mean(), 1e-6), 0.5 / max(1 - good.mean(), 1e-6))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parts()]
    order, step = np.random.default_rng(1), 0
    for _ in range(epochs):
        shuffled = order.permutation(len(texts))
        for at in range(0, len(texts), batch):
            picked = shuffled[at : at + batch]
            rows = np.concatenate([texts[i] for i in picked])
            number = np.array([len(texts[i]) for i in picked])
            owner = np.repeat(np.arange(len(picked)), number)
            pooled, place = net.pooled(rows, where=True)
            features = net.features(pooled, owner)
            error = (_chance(features @ net.out + net.out_bias) - good[picked]) * weight[picked] / len(picked)
            error = error.astype(np.float32)
            of_mean, of_max = np.outer(error, net.out[:FILTERS]), np.outer(error, net.out[FILTERS:])
            top = pooled == features[owner, FILTERS:]
            back = (of_mean / number[:, None])[owner] + of_max[owner] * top
            back *= pooled > 0
            grads = [np.zeros_like(p) for p in net.parts()]
            for k in range(TAPS):
                seen = rows[np.arange(len(rows))[:, None], place + k]
                grads[1][k] = np.einsum("cfd,cf->df", net.embed[seen], back)
                np.add.at(grads[0], seen, back[:, :, None] * net.taps[k].T)
            grads[2], grads[3], grads[4] = back.sum(axis=0), error @ features + 1e-4 * net.out, error.sum(keepdims=True)
            step += 1
            for p, g, (m, v) in zip(net.parts(), grads, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 600, most_chunks: int = 8) -> ByteNetwork:
    """Learn from at most ``per_label`` documents of each ``quality`` in ``labels``.

    Evenly spaced chunks, at most ``most_chunks`` a document, reach the driver, so what it holds
    does not depend on the table.  Without any labelled text the network stays untrained.
    """
    chosen = pick_per_class(labels.select("doc_id", "quality"), "quality", per_label)

    def to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for each in batches:
            data, offsets = text_bytes(each.column("text"))
            for i in range(each.num_rows):
                own = np.array([0, offsets[i + 1] - offsets[i]])
                rows, _ = chunks(symbols(data[offsets[i] : offsets[i + 1]], own), own)
                rows = rows[np.unique(np.linspace(0, len(rows) - 1, most_chunks).astype(int))]
                yield pa.RecordBatch.from_arrays([each.column("quality").slice(i, 1), pa.array([rows.tobytes()], pa.binary())], ["quality", "rows"])

    labelled = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("quality").cast("int"))
    )
    rows = sorted(labelled.mapInArrow(to_chunks, "quality int, rows binary").collect(), key=lambda row: row.rows)
    texts = [np.frombuffer(row.rows, np.uint16).reshape(-1, CHUNK) for row in rows]
    return fit_network(texts, np.array([row.quality == 1 for row in rows], bool)) if texts else ByteNetwork.fresh()


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id`` and ``score``, the chance that the whole ``text`` is good; null counts as empty."""

    def to_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            scores = np.zeros(batch.num_rows)
            for a, b in pieces(offsets, 1 << 20):
                for c in range(a, b, 1024):
                    d = min(c + 1024, b)
                    scores[c:d] = network.score(data[offsets[c] : offsets[d]], offsets[c : d + 1] - offsets[c])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(to_scores, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from the labels that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out(F.col("doc_id")))
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"),
    )
