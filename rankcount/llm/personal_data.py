"""Personal identifiers by format, and by the phrases that usually surround them.

E-mail addresses, IP addresses, card and phone numbers are found by their format.  These seeds
then teach patterns: the words before an identifier, the words after it, and a name that it is given to.  Long
strings of letters and digits are seeds for keys, but are reported only where a trusted pattern surrounds them.  Patterns
and the values they surround form a graph that is scored in turns: a pattern is as
good as the values it surrounds, a value as its patterns.  Values that only
trusted patterns surround are reported as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankcount.functions.lineage import cut

KINDS = ["email", "ip", "card", "phone"]
#: Possessive repeats and starts at the edge of a run match the same places in linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Other words with a digit, which may be identifiers if the words around them say so.
CANDIDATE = r"(?<![A-Za-z0-9_-])[A-Za-z_-]*+[0-9][A-Za-z0-9_-]{5,}+"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
VALID_IP = rf"^{_PART}(?:\.{_PART}){{3}}$"
CONTEXT = 60
LETTERS = r"\p{L}+"
#: A name and the mark that gives it a value, as in ``token = "``.
NAMED = r"""(\p{L}[\p{L}_]*["']?\x20?[=:#(\[]\x20?["']?)$"""
#: Long strings of letters and digits: keys, if they often stand in one place.
PRESUMED_KEY = "^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9_-]{32,}$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d.cast("int") > 4, F.lit(9)).otherwise(F.lit(0))
        ),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """Whether a match of the kind's format is one; a failed match is dropped."""
    n = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(VALID_IP)
    if kind == "card":
        return n.between(14, 19) & _passes_luhn(_digits(value))
    if kind == "phone":
        return n.between(10, 15)
    return F.lit(True)


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Each match with the text since the match before it, whose lengths give its place."""
    gaps = F.split(text, pattern, -1)
    # Zipped first, since a lambda would split the text again for each match.
    beside = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), gaps, F.slice(gaps, 2, 1 << 30))
    return F.transform(
        F.filter(beside.cast("array<struct<value:string,gap:string,next:string>>"), lambda m: m["value"].isNotNull()),
        lambda m, nth: F.struct(
            F.lit(kind).alias("kind"),
            nth.alias("nth"),
            m["value"].alias("value"),
            F.length(m["gap"]).cast("long").alias("gap"),
            F.right(m["gap"], F.lit(CONTEXT)).alias("before"),
            F.left(m["next"], F.lit(CONTEXT)).alias("after"),
        ),
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Every match of a format in ``docs``, and every other word with a digit (kind ``other``).

    Returns ``doc_id, text_key, kind, start, end, value, before, after``; ``text_key`` tells apart rows
    that share a ``doc_id``.
    """
    text = F.col("text")
    found = F.concat(
        *(_matches(text, kind, pattern) for kind, pattern in PATTERNS.items()), _matches(text, "other", CANDIDATE)
    )
    rows = (
        docs.filter(text.rlike("[0-9@]"))
        # Hashed before the matches become rows; beside them, the whole text would be hashed for each.
        .select("doc_id", "text", F.xxhash64("text").alias("text_key"))
        .select("doc_id", "text_key", F.inline(found))
        .dropDuplicates(["doc_id", "text_key", "kind", "nth"])
    )
    in_text = Window.partitionBy("doc_id", "text_key", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.length("value")).over(in_text)
    placed = rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
    holds = F.lit(True)
    for kind in KINDS:
        holds = F.when(F.col("kind") == kind, _holds(kind, F.col("value"))).otherwise(holds)
    # A word that overlaps an identifier is part of it.
    in_text = Window.partitionBy("doc_id", "text_key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.col("kind") != "other"
    reached = F.max(F.when(known, F.col("end"))).over(in_text.orderBy("start"))
    following = F.min(F.when(known, F.col("start"))).over(in_text.orderBy(F.desc("start")))
    return (
        placed.filter(holds)
        .withColumn("apart", (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.coalesce(following, "end") >= F.col("end")))
        .filter(known | F.col("apart"))
        .drop("nth", "gap", "apart")
    )


def _with_patterns(mentions: DataFrame) -> DataFrame:
    """Distinct pairs of a value and a pattern: two words before, two after, one on each side, or a name with its mark."""
    before = F.regexp_extract_all(F.lower("before"), F.lit(LETTERS), F.lit(0))
    after = F.regexp_extract_all(F.lower("after"), F.lit(LETTERS), F.lit(0))
    near, far = F.try_element_at(before, F.lit(-1)), F.try_element_at(before, F.lit(-2))
    first, second = F.get(after, F.lit(0)), F.get(after, F.lit(1))
    named = F.nullif(F.regexp_extract(F.lower("before"), NAMED, 1), F.lit(""))
    patterns = F.array(F.concat(named, F.lit("_")), F.concat(far, F.lit(" "), near, F.lit(" _")), F.concat(F.lit("_ "), first, F.lit(" "), second), F.concat(near, F.lit(" _ "), first))
    return mentions.select("value", F.explode(F.array_compact(patterns)).alias("pattern")).distinct()


def discover(mentions: DataFrame, least_seeds: int = 5, trust: float = 0.8) -> DataFrame:
    """Values of unknown format that patterns learnt from known identifiers surround: ``value, kind``.

    A pattern is trusted for a kind if it surrounds at least ``least_seeds`` accepted values and
    the mean score of all values that it surrounds reaches ``trust``.  Values are accepted at the same
    score, and count as seeds in the next round; so are presumed keys (kind ``key``).  Rounds go on until one adds no value; accepted values stay.
    """
    edges = cut(_with_patterns(mentions))
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("values"))
    known = cut(mentions.filter("kind <> 'other'").select("value", "kind").distinct())
    keys = mentions.filter((F.col("kind") == "other") & F.col("value").rlike(PRESUMED_KEY)).select("value", F.lit("key").alias("kind")).distinct()
    accepted = cut(known.unionByName(keys).select("value", "kind", F.lit(1.0).alias("score"), F.lit(False).alias("found")))
    before, now = -1, 0
    while now > before:
        trusted = (
            edges.join(accepted, "value")
            .groupBy("pattern", "kind")
            .agg(F.sum("score").alias("mass"), F.count("*").alias("support"))
            .filter(F.col("support") >= least_seeds)
            .join(sizes, "pattern")
            .withColumn("worth", F.col("mass") / F.col("values"))
            .filter(F.col("worth") >= trust)
        )
        misses = F.exp(F.sum(F.log(F.greatest(1 - F.col("worth"), F.lit(1e-9)))))
        scored = cut(
            edges.join(trusted.select("pattern", "kind", "worth"), "pattern")
            .join(known.select("value"), "value", "left_anti")
            .groupBy("value", "kind")
            .agg((1 - misses).alias("score"))
            .groupBy("value")
            .agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"), F.max("score").alias("score"))
            .filter(F.col("score") >= trust)
            .withColumn("found", F.lit(True))
        )
        accepted = cut(accepted.join(scored.select("value"), "value", "left_anti").unionByName(scored))
        before, now = now, accepted.filter("found").count()
    return accepted.filter("found").select("value", "kind")


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, [*KINDS, "key"]))
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["place"]), s["start"], s["end"])), ","
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Identifiers in every whole ``text`` of ``docs`` (``doc_id, text``), as code point spans.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.  The counts and the digest cover matches by
    format; ``spans`` lists those and the discovered ones, by start and then kind.  A discovered span
    never overlaps one found by format.  A null text is empty.  Rows that share a ``doc_id`` each
    get their own result.  Other columns are ignored.
    """
    mentions = cut(find_mentions(docs))
    place = F.array_position(F.array(*map(F.lit, [*KINDS, "key"])), F.col("kind")).cast("int") - 1
    span = F.struct("start", place.alias("place"), "end")
    key = ["doc_id", "text_key"]
    base = mentions.filter("kind <> 'other'").groupBy(*key).agg(
        F.collect_list(span).alias("base"), *(F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k}") for k in KINDS)
    )
    found = mentions.filter("kind = 'other'").drop("kind").join(discover(mentions), "value")
    more = found.groupBy(*key).agg(F.collect_list(span).alias("more"))
    none = F.array().cast("array<struct<start:bigint,place:int,end:bigint>>")
    both = (
        base.join(more, key, "full")
        .withColumn("base", F.coalesce("base", none))
        .withColumn("more", F.coalesce("more", none))
        .select(*key, *(f"n_{k}" for k in KINDS), _listed(F.col("base")).alias("base"), _listed(F.concat("base", "more")).alias("spans"))
    )
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_key"))
        .join(both, key, "left")
        .select(
            "doc_id",
            *(F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS),
            F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
            F.coalesce("spans", F.lit("")).alias("spans"),
        )
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document."""
    return find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
