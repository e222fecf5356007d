"""Documents as token ids in a compact table.

A row of the table is a block of whole documents: their ids in one packed stream
(see ``packed_ids``), with the offsets that find a document in it.  Blocks follow
each other in ascending ``doc_id`` order, or in another that the caller names.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rankcount.functions.lineage import scratch_dir
from rankcount.llm.packed_ids import pack, unpack

END_ID = 1
BLOCK_IDS = 1 << 17
#: Words that a Python worker remembers, about 80 MB.
KNOWN_WORDS = 300_000
BLOCKS = (
    "part int, block int, before long, doc_ids array<long>, sizes array<long>, "
    "words binary, escaped array<long>, escapes array<long>"
)
BLOCK_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("block", pa.int32()),
        ("before", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("sizes", pa.list_(pa.int64())),
        ("words", pa.binary()),
        ("escaped", pa.list_(pa.int64())),
        ("escapes", pa.list_(pa.int64())),
    ]
)


def pack_ids(*ids: int) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level models use for each byte: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + k) for k, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


def as_byte_letters(word: str) -> str:
    return word.encode().decode("latin-1").translate(BYTE_LETTERS)


class TextEncoder:
    """Token ids of texts as little-endian 32-bit bytes.

    Where white space does nothing but separate, a text's ids are those of its words one after
    another, so each word is encoded once and remembered.  Other tokenizers get whole texts.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        ids = self._ids
        self.by_word = ids("B a\n\tb .") == ids("b") + ids("a") + ids("b") + ids(".")
        self.stops = {
            stop.encode(): np.array(ids(stop), "<u4").tobytes() for stop in ".," if ids("ab" + stop) == ids("ab") + ids(stop)
        }
        plain = "abcdefghijklmnopqrstuvwxyzßàçéñöü"
        normal, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.plain_is_one = bool(
            normal
            and cut
            and normal.normalize_str(plain.upper().replace("SS", "ß")) == plain
            and [p for p, _ in cut.pre_tokenize_str(plain)] == [as_byte_letters(plain)]
        )
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _plain(self, word: bytes) -> bytes | None:
        """Ids of a word of Latin letters, whose form for the model is known; else None."""
        letters = word.decode()
        if not letters.isalpha() or max(letters) >= "\u0130":
            return None
        ids = self.known.get(word)
        if ids is None:
            letters = letters if letters.isascii() else as_byte_letters(letters.lower())
            ids = pack_ids(*[t.id for t in self.model.tokenize(letters)])
        return ids

    def _learn(self, words: set[bytes]) -> None:
        rest = []
        for word in words:
            stop = self.stops.get(word[-1:])
            ids = self._plain(word if stop is None else word[:-1]) if self.plain_is_one else None
            if ids is None:
                rest.append(word)
            else:
                self.known[word] = ids + (stop or b"")
        found = self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)
        self.known.update((w, pack_ids(*f.ids)) for w, f in zip(rest, found, strict=True))

    def encode(self, text: bytes) -> bytes:
        """The ids of a text in UTF-8."""
        # In lower case, a text could turn into one of the tokenizer's control tokens.
        if not self.by_word or b"<|" in text:
            return np.array(self._ids(text.decode()), "<u4").tobytes()
        words = text.lower().split()
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            missing = {word for word in set(words) if word not in self.known}
            if len(self.known) + len(missing) > KNOWN_WORDS:
                self.known.clear()
                missing = set(words)
            self._learn(missing)
            return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker, so that known words outlive a task."""
    return TextEncoder(definition)


def token_blocks(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID, order: str = "doc_id") -> DataFrame:
    """Blocks of the token ids of every whole ``text`` in ``docs``, each text followed by ``end_id``.

    Texts are dealt by ranges of the column ``order`` and encoded in its order, then by ``doc_id``; a null text is empty.
    Documents equal in both follow each other in any order.  Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    end = np.array([end_id], "<u4").tobytes()

    def block(part: int, number: int, before: int, ids: list[bytes], doc_ids: list[int]) -> pa.RecordBatch:
        words, escaped, escapes = pack(np.frombuffer(b"".join(ids), "<u4"))
        row = {
            "part": part,
            "block": number,
            "before": before,
            "doc_ids": doc_ids,
            "sizes": [len(x) // 4 for x in ids],
            "words": words.astype("<u8").tobytes(),
            "escaped": escaped.tolist(),
            "escapes": escapes.tolist(),
        }
        return pa.RecordBatch.from_pylist([row], schema=BLOCK_ARROW)

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(definition), TaskContext.get().partitionId()
        number = before = held = 0
        ids: list[bytes] = []
        doc_ids: list[int] = []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                ids.append(encoder.encode(text or b"") + end)
                doc_ids.append(doc_id)
                held += len(ids[-1]) // 4
                if held >= BLOCK_IDS:
                    yield block(part, number, before, ids, doc_ids)
                    number, before, held, ids, doc_ids = number + 1, before + held, 0, [], []
        if ids:
            yield block(part, number, before, ids, doc_ids)

    keys = list(dict.fromkeys([order, "doc_id"]))
    ordered = docs.withColumn("doc_id", F.col("doc_id").cast("long")).select(*keys, "text").repartitionByRange(*keys).sortWithinPartitions(*keys)
    return ordered.select("doc_id", "text").mapInArrow(to_blocks, BLOCKS)


def read_tokens(blocks: DataFrame) -> DataFrame:
    """What the stored ``blocks`` hold of each document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum covers the ids as
    little-endian unsigned 32-bit integers.
    """
    in_part = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size)
    parts = blocks.groupBy("part").agg(F.sum(in_part).alias("ids"))
    offsets = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("offset"))

    def to_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(np.frombuffer(row["words"], "<u8"), np.array(row["escaped"], np.int64), np.array(row["escapes"], np.uint64))
                data = memoryview(ids.astype("<u4")).cast("B")
                sizes = np.array(row["sizes"], np.int64)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), row["sizes"], strict=True)]
                columns = [row["doc_ids"], row["offset"] + row["before"] + ends - sizes, sizes, sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row for each partition that wrote blocks, whatever the documents' number.
    return blocks.join(F.broadcast(offsets), "part").mapInArrow(to_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids and return what is read back from the files."""
    path = scratch_dir(spark, "tokens")
    token_blocks(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer()).write.parquet(path)
    return read_tokens(spark.read.parquet(path))
