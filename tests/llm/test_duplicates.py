"""Exact, near and partial duplicates against plain versions on small made-up texts."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankcount.llm.exact_dedup import exact_duplicates
from rankcount.llm.groups import likely
from rankcount.llm.repeats import remove_repeats, verified
from rankcount.llm.similar import part_keys, similar_documents

SCHEMA = "doc_id long, text string, salt string"
VOCABULARY = [f"w{i}" for i in range(60)]


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    base = [r.choice(VOCABULARY) for _ in range(80)]

    def edited(n):
        words = list(base)
        for _ in range(n):
            words[r.randrange(len(words))] = r.choice(VOCABULARY)
        return " ".join(words)

    near = [edited(r.randint(0, 4)) for _ in range(120)]
    short = [" ".join(r.choice("abc") for _ in range(r.randint(0, 14))) for _ in range(80)]
    odd = [None, "", " \n", near[0], near[0].replace(" ", "\n\t"), near[0].upper(), "a " * 300, "é" * 5000]
    return [(i, text, None) for i, text in enumerate(near + short + odd)]


def test_exact_duplicates(spark, rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups["".join((text or "").split())].append((-len(text or ""), doc_id))
    want = {
        (doc_id, min(g)[1], len(g), doc_id == min(g)[1], hashlib.sha256(key.encode()).hexdigest())
        for key, g in groups.items()
        for _, doc_id in g
    }
    assert {tuple(r) for r in exact_duplicates(spark.createDataFrame(rows, SCHEMA), salts=4).collect()} == want


def linked(rows, width, likeness):
    sets = {}
    for doc_id, text, _ in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    group = {d: d for d in sets}
    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and x and 100 * len(x & y) >= likeness * len(x | y) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return {(d, len(s), group[d]) for d, s in sets.items()}


@pytest.mark.parametrize(("width", "likeness", "block"), [(3, 90, 1_000_000), (5, 80, 900)])
def test_similar_documents(spark, rows, width, likeness, block):
    found = similar_documents(spark.createDataFrame(rows, SCHEMA), width, likeness, block)
    assert {tuple(r) for r in found.collect()} == linked(rows, width, likeness)


def test_remove_repeats(spark, rows):
    first, want = {}, set()
    for doc_id, text, _ in rows:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - 19):
            if first.setdefault(tuple(words[i : i + 20]), (doc_id, i)) != (doc_id, i):
                gone.update(range(i, i + 20))
        want.add((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    kept = remove_repeats(spark.createDataFrame(rows, SCHEMA), bucket_chars=5000)
    assert {tuple(r) for r in kept.collect()} == want


def test_clashing_hashes_remove_nothing(spark):
    """Spans as a clash of hashes would give them: texts 2 and 3 are alike, but not like their source."""
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in ("x", "y", "y", "z")]
    docs = spark.createDataFrame([(i + 1, text, None) for i, text in enumerate(texts)], SCHEMA)
    spans = spark.createDataFrame(
        [(2, 0, 30, 1, 0), (3, 0, 30, 1, 0), (4, 5, 25, 1, 5)], "doc_id long, start long, end long, source_id long, source_start long"
    )
    left = {(r.doc_id, word) for r in verified(docs, spans).collect() for word in range(r.start, r.end)}
    assert left == {(3, word) for word in range(30)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(none).count() == 0
    assert similar_documents(none).count() == 0
    assert remove_repeats(none).count() == 0


def test_repeated_rows_keep_their_number(spark):
    twice = spark.createDataFrame([(1, "one two three", "x"), (1, "one two three", "x")], SCHEMA)
    assert exact_duplicates(twice).count() == 2
    assert remove_repeats(twice).agg(F.sum("n_removed")).first()[0] == 0


def test_likely_rows_keep_every_match(spark):
    rows = spark.range(-500, 5000).withColumnRenamed("id", "doc_id")
    ids = rows.filter("doc_id % 100 = 0")
    for bits in (64, 1 << 20):
        left = likely(rows, ids, "doc_id", bits)
        assert left.join(ids, "doc_id", "left_semi").count() == ids.count()
    assert left.count() < 80 and likely(rows, ids.limit(0), "doc_id").count() == 0


@pytest.mark.parametrize("likeness", [80, 90])
def test_linked_sets_share_a_part(likeness):
    """Even where every part with shingles has one fewer in the partner, so that only empty parts agree."""
    r = np.random.default_rng(likeness)
    tried = 0
    for _ in range(4000):
        whole = np.unique(r.integers(0, 2**63, r.integers(4, 120), np.uint64) << np.uint64(1))
        changes = len(whole) * (100 - likeness) // 100
        parts = len(whole) * (100 - likeness) // likeness + 1
        part = ((whole >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        gone = r.permutation(np.unique(part, return_index=True)[1])[:changes]
        if len(gone):
            tried += 1
            assert len(np.intersect1d(part_keys(whole, likeness), part_keys(np.delete(whole, gone), likeness)))
    assert tried > 1000


@pytest.mark.parametrize(("likeness", "seed"), [(80, 0), (80, 3), (90, 0)])
def test_large_linked_sets_share_a_part(likeness, seed):
    """Where each set lacks some shingles of the other, spread over as many parts as possible."""
    r = np.random.default_rng(likeness + seed)
    for _ in range(1500):
        whole = np.unique(r.integers(0, 2**63, r.integers(120, 900), np.uint64) << np.uint64(1))
        parts = len(whole) * (100 - likeness) // likeness + 1
        part = ((whole >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        gone = r.permutation(np.unique(part, return_index=True)[1])[: len(whole) * (100 - likeness) // 100]
        left, right = np.delete(whole, gone[::2]), np.delete(whole, gone[1::2])
        assert len(np.intersect1d(part_keys(left, likeness, seed), part_keys(right, likeness, seed)))


def test_a_common_phrase_is_seldom_a_part():
    r = np.random.default_rng(5)
    phrase = r.integers(0, 2**64, 10, np.uint64)
    keys = [np.unique(part_keys(np.unique(np.concatenate([phrase, r.integers(0, 2**64, 400, np.uint64)])), 80)) for _ in range(300)]
    shared = {k for k, n in zip(*np.unique(np.concatenate(keys), return_counts=True), strict=True) if n > 1}
    assert sum(not shared.isdisjoint(k.tolist()) for k in keys) < 60
