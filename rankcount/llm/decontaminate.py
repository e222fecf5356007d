"""Benchmark questions in documents, also with other numbers, names or units.

Texts are reduced to templates: numbers, capitalised words and units become typed
placeholders.  Windows of template words, and of the words themselves in lower case, are joined by hash.  Slots must be filled
consistently: what stood for one value in the question stands for one value in the document.
Where a value was changed in two ways, the windows around it do not count, and what is left
counts only in long unbroken runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WIDTH = 8
LITERALS = 4
ENOUGH_WORDS = 13
#: Questions of fewer words say too little to be recognised inside other text.
TELLING_WORDS = 5
FEW_WINDOWS = 500_000

WORD = r"[^\x20\x09-\x0D]+"
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
#: Abbreviations and words for units of measure and money.
UNITS = (
    "mm cm m km in ft yd mi mg g kg lb oz ml l s sec min h hr ms percent dollars dollar cents cent euros euro pounds pound "
    "meters meter metres metre kilometers kilometres miles mile inches inch feet foot grams gram kilograms liters litres "
    "seconds minutes hours days weeks months years"
)
_UNIT_PATTERN = r"(?<=[0-9] )(?:" + "|".join(UNITS.split()) + r"|[%$€£])(?![^\x20\x09-\x0D.,;:!?])"


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def _folded_words(text: Column) -> Column:
    return words_of(F.lower(text))


def _width() -> Column:
    """A question's window; a short question is one window."""
    return F.least(F.lit(WIDTH), F.col("item_size"))


def template_of(text: Column) -> Column:
    """One template word for each word of ``text``."""
    typed = F.regexp_replace(F.coalesce(text, F.lit("")), _UNIT_PATTERN, UNIT)
    typed = F.regexp_replace(typed, r"(?<![^\x20\x09-\x0D])[$€£(]?[0-9][0-9.,:/%]*(?![^\x20\x09-\x0D;!?)])", NUMBER)
    typed = F.regexp_replace(typed, r"(?<![^\x20\x09-\x0D(])\p{Lu}[\p{L}'-]*", NAME)
    return F.regexp_extract_all(typed, F.lit(WORD), F.lit(0))


def _hashed(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _windows(hashes: Column, width: int | Column = WIDTH) -> Column:
    """Hash of the ``width`` words from each place on."""
    last = F.size(hashes) - width
    return F.when(last >= 0, F.transform(F.sequence(F.lit(1), last + 1), lambda at: F.xxhash64(F.slice(hashes, at, width))))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document (``doc_id, text``) and a question (``item_id, text``) that it holds.

    Returns ``doc_id, item_id, n_words, share``: how many words of the question's windows were found in one
    stretch of the document, at most about twice as long as the question, and their share.  A pair counts from ``ENOUGH_WORDS`` words on, or from the whole of a shorter question.
    Windows with fewer than ``LITERALS`` plain words, and questions of fewer than ``WIDTH`` words, match only
    word for word, in any case of letters.  A question of fewer than ``TELLING_WORDS`` words is found only
    where it is the document's whole text.  A null text matches nothing.  Repeated rows do not change the result.  Other columns are ignored.
    """
    items = (
        benchmark.select("item_id", template_of(F.col("text")).alias("template"), _folded_words(F.col("text")).alias("item_words"))
        .filter(F.size("template") > 0)
        .withColumn("item_size", F.size("template"))
    )
    key = ["item_id", "item_size"]
    alike = (
        items.select(*key, "template", _hashed(F.col("template")).alias("hashes"))
        .select(*key, "template", F.posexplode(_windows(F.col("hashes"))).alias("item_at", "window"))
        .filter(
            F.size(F.filter(F.slice("template", F.col("item_at") + 1, WIDTH), lambda w: ~F.rlike(w, F.lit("<(number|name|unit)>"))))
            >= LITERALS
        )
    )
    equal = items.select(*key, _hashed(F.col("item_words")).alias("hashes")).select(
        *key, F.posexplode(_windows(F.col("hashes"), _width())).alias("item_at", "window")
    )
    questions = alike.select(*equal.columns).unionByName(equal).distinct()
    # A benchmark is small beside a corpus; one that is not is joined by a shuffle.
    if questions.count() <= FEW_WINDOWS:
        questions = F.broadcast(questions)
    short = sorted(row.item_size for row in items.filter(F.col("item_size") < WIDTH).select("item_size").distinct().collect())
    windows = [_windows(F.col("alike")), *(_windows(F.col("equal"), width) for width in [WIDTH, *short])]
    found = (
        docs.select(
            "doc_id", _hashed(template_of(F.col("text"))).alias("alike"), _hashed(_folded_words(F.col("text"))).alias("equal")
        )
        .select("doc_id", F.size("equal").alias("doc_size"), F.explode(F.array(*windows)).alias("windows"))
        .select("doc_id", "doc_size", F.posexplode("windows").alias("doc_at", "window"))
        .join(questions, "window")
        .filter((F.col("item_size") >= TELLING_WORDS) | (F.col("item_size") == F.col("doc_size")))
        .select("doc_id", "item_id", "item_size", "item_at", "doc_at", (F.col("doc_at") - F.col("item_at")).alias("shift"))
    )
    likely = found.groupBy("doc_id", "item_id", "item_size", "shift").agg(F.collect_set("item_at").alias("places"))
    # Slots are compared where question and document lie side by side.
    doc_words = docs.select("doc_id", _folded_words(F.col("text")).alias("doc_words"))
    sides = (
        likely.join(items.select("item_id", "item_words", "template").distinct(), "item_id")
        .join(doc_words, "doc_id")
        .withColumn("slots", F.array_distinct(F.flatten(F.transform("places", _slots_at))))
        .withColumn("clashes", _clashes(F.col("slots")))
        .withColumn("fits", _covered(F.filter("places", lambda at: ~F.exists("clashes", lambda c: c.between(at, at + _width() - 1)))))
        .withColumn("words", F.when(F.size("clashes") == 0, F.col("fits")).otherwise(_long_runs(F.col("fits"))))
    )
    # A stretch is four steps of half a question; parts that span at most three always share one.
    step = F.ceil(F.col("item_size") / 2)
    first, last = (F.floor((F.col("shift") + edge("words")) / step) for edge in (F.array_min, F.array_max))
    filled = F.transform(
        F.filter("slots", lambda s: F.array_contains("words", s["at"])), lambda s: F.struct(s["asked"].alias("asked"), s["found"].alias("found"))
    )
    changed = F.exists("slots", lambda s: s["asked"] != s["found"])
    part = F.struct(changed.alias("changed"), (-F.size("words")).alias("size"), F.col("words"), filled.alias("slots"))
    return (
        sides.select("doc_id", "item_id", "item_size", part.alias("part"), F.explode(F.sequence(last - 3, first)).alias("stretch"))
        .groupBy("doc_id", "item_id", "item_size", "stretch")
        .agg(F.size(_agreeing_words(F.array_sort(F.collect_set("part")))).alias("n_words"))
        .groupBy("doc_id", "item_id", "item_size")
        .agg(F.max("n_words").alias("n_words"))
        .filter(F.col("n_words") >= F.least(F.lit(ENOUGH_WORDS), F.col("item_size")))
        .select("doc_id", "item_id", "n_words", (F.col("n_words") / F.col("item_size")).alias("share"))
    )


def _covered(places: Column) -> Column:
    """The question's words, by number, in the windows at ``places``."""
    return F.array_sort(F.array_distinct(F.flatten(F.transform(places, lambda at: F.sequence(at, at + _width() - 1)))))


def _slots_at(at: Column) -> Column:
    """The question's and the document's fillings of one window's placeholders."""
    places = F.filter(
        F.sequence(at, at + _width() - 1), lambda i: F.rlike(F.get(F.col("template"), i), F.lit("<(number|name|unit)>"))
    )
    return F.transform(
        places,
        lambda i: F.struct(
            i.alias("at"), F.get(F.col("item_words"), i).alias("asked"), F.get(F.col("doc_words"), i + F.col("shift")).alias("found")
        ),
    )


def _clashes(slots: Column) -> Column:
    """Where a changed value is filled in another way elsewhere; an unchanged value is never wrong."""
    wrong = F.filter(
        slots,
        lambda s: (s["asked"] != s["found"])
        & F.exists(slots, lambda other: (other["asked"] == s["asked"]) & (other["found"] != s["found"])),
    )
    return F.transform(wrong, lambda s: s["at"])


def _agreeing_words(parts: Column) -> Column:
    """The question's words in ``parts``, without parts that fill a slot in another way than those before them."""

    def add(held: Column, part: Column) -> Column:
        clash = F.exists(
            part["slots"],
            lambda s: (s["asked"] != s["found"])
            & F.exists(held["slots"], lambda other: (other["asked"] == s["asked"]) & (other["found"] != s["found"])),
        )
        both = F.struct(
            F.array_union(held["words"], part["words"]).alias("words"), F.array_union(held["slots"], part["slots"]).alias("slots")
        )
        return F.when(clash, held).otherwise(both)

    none = F.struct(
        F.array().cast("array<int>").alias("words"), F.array().cast("array<struct<asked:string,found:string>>").alias("slots")
    )
    return F.aggregate(parts, none, add, lambda held: held["words"])


def _long_runs(words: Column) -> Column:
    """Those of the sorted ``words`` that stand in unbroken runs of ``ENOUGH_WORDS`` or more."""
    firsts = F.filter(words, lambda i: ~F.array_contains(words, i - 1))
    lasts = F.filter(words, lambda i: ~F.array_contains(words, i + 1))
    runs = F.filter(F.zip_with(firsts, lasts, lambda a, b: F.sequence(a, b)), lambda run: F.size(run) >= ENOUGH_WORDS)
    return F.flatten(runs)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark question in every document."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
