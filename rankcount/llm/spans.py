"""Places of pattern matches in long text columns, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Each match with the length of the text since the match before it."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    # Zipped first, since a lambda would search the text again for each match.
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), gaps).cast("array<struct<value:string,gap:int>>")
    return F.transform(
        F.filter(pairs, lambda m: m["value"].isNotNull()),
        lambda m, nth: F.struct(F.lit(kind).alias("kind"), nth.alias("nth"), m["value"].alias("value"), m["gap"].cast("long").alias("gap")),
    )


def find_spans(docs: DataFrame, patterns: dict[str, str], where: Column) -> DataFrame:
    """Leftmost matches of each pattern in the whole ``text`` of ``docs``, those of one kind apart from each other.

    Returns ``doc_id, text_key, kind, start, end, value`` in code points; ``text_key`` tells apart rows that share a ``doc_id``.
    Equal rows give one set of spans.  ``where`` is true for every text with a match.
    """
    found = F.concat(*(_matches(F.col("text"), kind, pattern) for kind, pattern in patterns.items()))
    rows = (
        docs.filter(where)
        .select("doc_id", "text", F.xxhash64("text").alias("text_key"))
        .select("doc_id", "text_key", F.inline(found))
        .dropDuplicates(["doc_id", "text_key", "kind", "nth"])
    )
    in_text = Window.partitionBy("doc_id", "text_key", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.length("value")).over(in_text)
    return rows.withColumn("end", end).select("doc_id", "text_key", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value")


def apart_from(known: Column) -> Column:
    """True for spans that do not overlap any of the ``known`` ones in the same text."""
    in_text = Window.partitionBy("doc_id", "text_key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.max(F.when(known, F.col("end"))).over(in_text.orderBy("start"))
    following = F.min(F.when(known, F.col("start"))).over(in_text.orderBy(F.desc("start")))
    return (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.coalesce(following, F.col("end")) >= F.col("end"))


def listed(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of structs ``start, place, end``, joined by commas; ``place`` is the kind's place in ``kinds``."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["place"]), s["start"], s["end"])), ",")
