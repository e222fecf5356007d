"""Secrets by format, and other strings that are as random as only secrets are.

Assignments to names like ``token``, access keys and long hexadecimal strings are found by their format.  Any other long string
is tested in the alphabet of its encoding.  A random string uses all characters equally often (chi-squared), changes between
capitals, small letters, digits and signs as often as chance has it (runs), and its neighbouring characters
say nothing about each other (serial correlation).  Strings that pass must also be hard to explain as ordinary words or names of
their length, with a bound on the share of false finds for strings of about the same length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankcount.functions.lineage import store
from rankcount.llm.spans import apart_from, find_spans, listed

KINDS = ["assign", "access", "hex", "random"]
#: Possessive repeats and starts at the edge of a run match the same places in linear time.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?+\x20*+[:=]\x20*+["']?+[A-Za-z0-9+/_.=-]++""",
    "access": r"AKIA[A-Z0-9]++",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+",
    "random": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}",
}
#: What every text with a match has.
MAYBE = r"(?i:pass|secret|token|api)|[A-Za-z0-9+/_-]{16}"
VALUE = r"""^[A-Za-z_]++["']?+\x20*+[:=]\x20*+["']?+([A-Za-z0-9+/_.=-]++)"""

#: Encodings in the order they are tried: name, what its strings look like, and its characters.
ENCODINGS = [
    ("number", "^[0-9]+$", "0123456789"),
    ("hex", "^[0-9a-f]+$", "0123456789abcdef"),
    ("capital_hex", "^[0-9A-F]+$", "0123456789ABCDEF"),
    ("base32", "^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", "^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base62", "^[0-9A-Za-z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("base64", "^[0-9A-Za-z+/]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/"),
    ("base64url", "", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-_"),
]
RUNS = "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"
#: Characters at even places of their group; all vowels are there, so words change sides more often than chance has it.
EVEN = "02468ACEGIKMOQSUWYacegikmoqsuwy+-"
#: Deviation, in standard deviations, that a random string exceeds in one of three tests about once in a thousand times.
LARGEST_DEVIATION = 3.5
#: Ordinary strings: how often the group of characters changes, two characters are equal, and three are.
CHANGES, PAIRS, TRIPLES = 0.25, 0.06, 0.006
#: Share of ordinary characters that are hexadecimal digits.
IN_HEX = 0.4


def _changes(alphabet: str) -> float:
    """How often neighbouring characters of a random string are from different groups."""
    groups = [sum(test(c) for c in alphabet) for test in (str.islower, str.isupper, str.isdigit, lambda c: not c.isalnum())]
    return 1 - sum((g / len(alphabet)) ** 2 for g in groups)


def _even(alphabet: str) -> float:
    share = sum(c in EVEN for c in alphabet) / len(alphabet)
    return 2 * share * (1 - share)


def _by_encoding(value: Column, of) -> Column:
    """``of(name, alphabet)`` for the first encoding that ``value`` fits."""
    *some, last = ENCODINGS
    found = F.lit(of(last[0], last[2]))
    for name, pattern, alphabet in reversed(some):
        found = F.when(value.rlike(pattern), F.lit(of(name, alphabet))).otherwise(found)
    return found


def battery(strings: DataFrame) -> DataFrame:
    """``strings`` with what the tests make of their column ``value``.

    ``encoding`` is the smallest alphabet that holds the string, ``deviation`` the largest of the three tests' results in standard
    deviations, and ``surprise`` the decibels by which an ordinary string of the same length is unlikely to look like it.
    """
    body = F.regexp_replace("value", "=+$", "")
    symbols = F.array(*(F.lit(c) for c in ENCODINGS[-2][2] + "-_"))
    steps = F.col("n") - 1

    def spread(share: Column, trials: Column) -> Column:
        return F.sqrt(share * (1 - share) * trials)

    described = strings.withColumn("body", body).withColumns(
        {
            "n": F.length("body").cast("double"),
            "encoding": _by_encoding(F.col("body"), lambda name, _: name),
            "k": _by_encoding(F.col("body"), lambda _, alphabet: float(len(alphabet))),
            "by_chance": _by_encoding(F.col("body"), lambda _, alphabet: _changes(alphabet)),
            "sides": _by_encoding(F.col("body"), lambda _, alphabet: _even(alphabet)),
            "squares": F.aggregate(
                F.transform(symbols, lambda s: F.length("body") - F.length(F.replace(F.col("body"), s, F.lit("")))),
                F.lit(0.0),
                lambda total, count: total + count.cast("double") * count,
            ),
            "changed": F.regexp_count("body", F.lit(RUNS)).cast("double") - 1,
            "crossed": F.regexp_count("body", F.lit(f"[{EVEN}]+|[^{EVEN}]+")).cast("double") - 1,
        }
    )
    n = F.col("n")
    uniform = (F.col("k") * F.col("squares") / n - n - (F.col("k") - 1)) / F.sqrt(2 * (F.col("k") - 1))
    runs = F.when(
        F.col("by_chance") > 0, F.abs(F.col("changed") - F.col("by_chance") * steps) / spread(F.col("by_chance"), steps)
    ).otherwise(0.0)
    serial = F.abs(F.col("crossed") - F.col("sides") * steps) / spread(F.col("sides"), steps)
    pairs = n * steps / 2
    equal = (F.col("squares") - n) / 2
    usual = F.sqrt(pairs * PAIRS * (1 - PAIRS) + pairs * (n - 2) * 2 * (TRIPLES - PAIRS**2))
    changes = (F.col("changed") - CHANGES * steps) / spread(F.lit(CHANGES), steps)
    unlike = F.greatest((changes + (PAIRS * pairs - equal) / usual) / F.sqrt(F.lit(2.0)), F.lit(0.0))
    in_hex = F.when(F.col("encoding").isin("hex", "capital_hex"), n).otherwise(0.0)
    # Half of exp(-z² / 2) is never below the tail of the normal distribution.
    decibels = 10 * (F.log10(F.lit(2.0)) + unlike * unlike / 2 * F.log10(F.exp(F.lit(1.0))) - in_hex * F.log10(F.lit(IN_HEX)))
    return described.withColumns({"deviation": F.greatest(uniform, runs, serial), "surprise": F.floor(F.least(decibels, F.lit(1000.0))).cast("int")}).drop(
        "body", "n", "k", "by_chance", "sides", "squares", "changed", "crossed"
    )


def least_surprise(tested: DataFrame, false_share: float) -> DataFrame:
    """For strings of about each ``length``, the ``least`` surprise of finds of which at most ``false_share`` are ordinary.

    Takes ``length, surprise`` of distinct strings.  This is the procedure of Benjamini and Hochberg on counts: of m strings, m * p
    ordinary ones are expected beyond a surprise of probability p.
    """
    counts = tested.groupBy("length", "surprise").agg(F.count("*").alias("n"))
    beyond = F.sum("n").over(Window.partitionBy("length").orderBy(F.desc("surprise")))
    expected = F.sum("n").over(Window.partitionBy("length")) * F.pow(F.lit(10.0), -F.col("surprise") / 10)
    return (
        counts.withColumns({"beyond": beyond, "expected": expected})
        .filter(F.col("expected") <= false_share * F.col("beyond"))
        .groupBy("length")
        .agg(F.min("surprise").alias("least"))
    )


def find_secrets(docs: DataFrame, false_share: float = 0.02) -> DataFrame:
    """Secrets in every whole ``text`` of ``docs`` (``doc_id, text``), as code point spans.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.  The counts and the digest cover matches by format; ``spans``
    lists those and, as ``random``, further strings of 16 or more characters that look random, by start and then kind.  Of
    these, about ``false_share`` may be ordinary.  They never overlap a match by format, and are never plain numbers.  A
    null text is empty.  Rows that share a ``doc_id`` each get their own result.  Other columns are ignored.
    """
    value = F.regexp_extract("value", VALUE, 1)
    holds = (
        F.when(F.col("kind") == "assign", F.length(value) >= 6).when(F.col("kind") == "access", F.length("value") >= 20).otherwise(True)
    )
    known = F.col("kind") != "random"
    found = find_spans(docs, PATTERNS, F.col("text").rlike(MAYBE)).filter(holds)
    found = store(found.withColumn("apart", apart_from(known)).filter(known | F.col("apart")).drop("apart"))
    length = F.floor(2 * F.log2(F.length("value"))).cast("int")
    passed = (F.col("encoding") != "number") & (F.col("deviation") <= LARGEST_DEVIATION)
    tested = store(battery(found.filter(~known)).filter(passed).withColumn("length", length))
    bars = least_surprise(tested.select("length", "surprise", F.sha2("value", 256)).distinct(), false_share)
    # At most two rows for each doubling of the length.
    more = tested.join(F.broadcast(bars), "length").filter("surprise >= least")
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    columns = ["doc_id", "text_key", "kind", "start", "end"]
    by_text = (
        found.filter(known)
        .select(*columns)
        .unionByName(more.select(*columns))
        .groupBy("doc_id", "text_key")
        .agg(
            F.collect_list(F.when(known, F.struct("start", place.alias("place"), "end"))).alias("base"),
            F.collect_list(F.struct("start", place.alias("place"), "end")).alias("spans"),
            *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in KINDS[:3]),
        )
    )
    by_text = by_text.withColumnsRenamed({"doc_id": "of_id", "text_key": "of_text"})
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_key"))
        .join(by_text, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_text")), "left")
        .select(
            "doc_id",
            *(F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS[:3]),
            F.sha2(F.coalesce(listed(F.col("base"), KINDS), F.lit("")), 256).alias("base_sha256"),
            F.coalesce(listed(F.col("spans"), KINDS), F.lit("")).alias("spans"),
        )
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    return find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
