"""Language identification in two steps: the family first, then the language within it.

Both steps decide by one-versus-one linear support vector machines over hashed byte trigrams of
the whole text.  A step's winner is the class whose least certain duel is the most
certain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcount.llm.samples import held_out, pick_per_class
from rankcount.llm.words import LOWER, pieces, text_bytes

#: Families of ISO 639-1 codes; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNDETERMINED = "und"
WIDTH = 4096

_FOLD = LOWER.copy()
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _cell(code: np.ndarray) -> np.ndarray:
    return (code * np.uint32(2654435761)) >> np.uint32(20)


def trigram_vectors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of length 1 for each text: damped counts of its hashed byte trigrams, and a constant."""
    rows = len(offsets) - 1
    spaced = np.full(len(data) + 2 * rows + 2, 32, np.uint8)  # two spaces before each text
    owner = np.repeat(np.arange(rows), np.diff(offsets))
    spaced[np.arange(len(data)) + 2 * (owner + 1)] = _FOLD[data]
    wide = spaced.astype(np.uint32)
    code = (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]
    cell = _cell(code)
    owners = np.repeat(np.arange(rows), np.diff(offsets) + 2)
    counts = np.bincount(owners * WIDTH + cell[: len(owners)], minlength=rows * WIDTH).reshape(rows, WIDTH)
    counts[:, _cell(np.array([0x202020], np.uint32))] = 0
    vectors = np.sqrt(counts, dtype=np.float32)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return np.hstack([vectors, np.full((rows, 1), 0.3, np.float32)])


def fit_machine(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, epochs: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine, by dual coordinate descent."""
    y = np.where(positive, 1.0, -1.0)
    limit = cost * len(y) / (2 * np.where(positive, positive.sum(), (~positive).sum()))
    gram = (x @ x.T).astype(np.float64)
    alpha, margin = np.zeros(len(y)), np.zeros(len(y))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(y)):
            new = min(max(alpha[i] - (y[i] * margin[i] - 1) / gram[i, i], 0.0), limit[i])
            if new != alpha[i]:
                margin += (new - alpha[i]) * y[i] * gram[i]
                alpha[i] = new
    return ((alpha * y) @ x).astype(np.float32)


@dataclass
class Duels:
    """One machine for each pair of classes."""

    classes: list[str]
    weights: np.ndarray

    @staticmethod
    def fit(x: np.ndarray, labels: np.ndarray) -> Duels:
        classes = sorted(set(labels))
        weights = [np.zeros(x.shape[1], np.float32)]
        for a, b in combinations(classes, 2):
            own = (labels == a) | (labels == b)
            weights.append(fit_machine(x[own], labels[own] == a))
        return Duels(classes, np.array(weights))

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's class index, and how sure its least certain duel is."""
        least = np.ones((len(x), len(self.classes)))
        chance = 1 / (1 + np.exp(-3.0 * (x @ self.weights[1:].T)))
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            least[:, a] = np.minimum(least[:, a], chance[:, k])
            least[:, b] = np.minimum(least[:, b], 1 - chance[:, k])
        winner = least.argmax(axis=1)
        return winner, least[np.arange(len(x)), winner]


@dataclass
class LanguageModel:
    families: Duels
    languages: dict[str, Duels]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, sure = self.families.decide(x)
        names = np.empty(len(x), object)
        for k, name in enumerate(self.families.classes):
            rows = np.flatnonzero(family == k)
            if len(rows):
                within = self.languages[name]
                language, surer = within.decide(x[rows])
                names[rows] = np.array(within.classes, object)[language]
                sure[rows] *= surer
        return names, sure


def _vectors_of(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
    data, offsets = text_bytes(batch.column("text"))
    for first, last in pieces(offsets, 2 << 20):
        for a in range(first, last, 512):
            b = min(a + 512, last)
            yield a, b, trigram_vectors(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])


def fit_languages(docs: DataFrame, per_language: int = 400) -> LanguageModel | None:
    """Learn from at most ``per_language`` rows of each ``lang`` in ``docs`` (``doc_id, text, lang``).

    Only vectors of fixed width reach the driver.  Rows without a letter teach nothing; with no
    other rows there is no model, and every text is undetermined.
    """
    chosen = pick_per_class(docs.select("doc_id", "lang"), "lang", per_language)
    texts = docs.select("doc_id", "text").filter(F.col("text").rlike(r"\p{L}"))

    def to_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, x in _vectors_of(batch):
                rows = [row.astype(np.float16).tobytes() for row in x]
                yield pa.RecordBatch.from_arrays([batch.column("lang").slice(a, b - a), pa.array(rows, pa.binary())], ["lang", "x"])

    # The chosen rows are few whatever the table's size, so they may be broadcast.
    rows = texts.join(F.broadcast(chosen), "doc_id").select("text", "lang").mapInArrow(to_vectors, "lang string, x binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda row: (row.lang, row.x))
    x = np.array([np.frombuffer(row.x, np.float16) for row in rows]).astype(np.float32)
    labels = np.array([row.lang for row in rows], object)
    families = np.array([FAMILY_OF.get(label, label) for label in labels], object)
    return LanguageModel(
        Duels.fit(x, families), {f: Duels.fit(x[families == f], labels[families == f]) for f in sorted(set(families))}
    )


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the whole ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0.  All other columns pass through;
    existing columns of these two names are replaced.
    """

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def language(text: pa.Array) -> pa.Array:
        names = np.full(len(text), UNDETERMINED, object)
        sure = np.zeros(len(text))
        if model is not None:
            for a, b, x in _vectors_of(pa.RecordBatch.from_arrays([text], ["text"])):
                names[a:b], sure[a:b] = model.predict(x)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(sure)], ["lang_pred", "score"])

    # Only the texts go to Python, and only the answers come back.
    found = language("text")
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    told = F.when(lettered, found).otherwise(F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")))
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, F.inline(F.array(told)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the rows that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_languages(docs.filter(~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
