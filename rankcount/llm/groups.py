"""Joins and components that hold up when one group has a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcount.functions.lineage import store


def join_group(rows: DataFrame, groups: DataFrame, key: list[str], salt: str) -> DataFrame:
    """``rows`` with the columns of ``groups``, which has one row for each ``key``.

    Rows meet their group by key and ``salt``, a column of ``rows``, so a large group is spread
    over as many tasks as it has salts.  Groups grow with the input, so they are never broadcast.
    """
    by_salt = rows.select(*key, salt).distinct().join(groups.hint("merge"), key)
    return rows.join(by_salt.hint("merge"), [*key, salt])


def likely(rows: DataFrame, ids: DataFrame, key: str, bits: int = 1 << 26) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``ids``, found without moving them.

    Every id sets one of ``bits`` bits, which are broadcast: 8 MB at most, whatever the number of ids. Rows whose bit is
    not set have no match; the others still need a join.
    """
    place = F.pmod(F.xxhash64(key), F.lit(bits)) + 1
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = ids.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    held = F.pmod(F.floor(byte / F.pow(F.lit(2), bit % 8)), F.lit(2))
    return rows.join(F.broadcast(marks), (part == F.col("_part")) & (held == 1), "left_semi")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for all nodes of ``edges`` (``a``, ``b``).

    Each round hangs every node below its smallest neighbour, follows the pointers to their roots, and goes on
    with the edges between roots, so long chains take few rounds.  Pointers grow with the input, so they are
    never broadcast.  Rounds are stored as tables, since a checkpoint passes on what the optimizer knew of
    its rows, which grows from round to round.
    """
    left = store(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    found = None
    while not left.isEmpty():
        up = store(left.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node"))
        while True:
            above = up.select(F.col("node").alias("root"), F.col("root").alias("higher"))
            higher = store(up.join(above.hint("merge"), "root", "left").select("node", F.coalesce("higher", "root").alias("root"), F.col("higher").isNotNull().alias("moved")))
            up = higher.drop("moved")
            if higher.filter("moved").isEmpty():
                break
        at_a = up.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        at_b = up.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        ends = (
            left.join(at_a.hint("merge"), "a", "left")
            .join(at_b.hint("merge"), "b", "left")
            .select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b"))
        )
        left = store(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
        if found is None:
            found = up
        else:
            moved = up.select(F.col("node").alias("root"), F.col("root").alias("higher"))
            kept = found.join(moved.hint("merge"), "root", "left").select("node", F.coalesce("higher", "root").alias("root"))
            found = store(kept.unionByName(up.join(found.select("node"), "node", "left_anti")))
    if found is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    below = found.withColumnRenamed("root", "component")
    return below.unionByName(below.select(F.col("component").alias("node"), "component").distinct())
