"""Counting malformed rankings with join-based arithmetic.

This mode counts as a tally does that joins the marks at each rank 2..11 to
the marks at rank 1 of the same ballot and contest, then takes the first
non-eliminated mark of each joined row.  Without refusing anything, that gives:

* a ballot and contest with a rank-1 mark: let m[j] be its marks at rank j
  and e[j] the eliminated ones, over the ranks present.  A continuing mark at
  rank r earns prod(e[j], j < r) * prod(m[j], j > r) votes, and the contest
  total gains prod(m[j]);
* without a rank 1 (or with a NULL ballot id), every continuing mark at
  ranks 2..11 earns one vote and adds nothing to the total.  A rank-1 mark
  with a NULL ballot id stands alone, as a one-mark ballot.

No self-join is needed: each (ballot, contest) becomes a list of rank groups,
and equal lists are profiles with a weight, as in the standard count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcount.functions.lineage import store
from rankcount.sources.schemas import MAX_RANK


def _long_product(arr):
    return F.aggregate(arr, F.lit(1).cast("long"), lambda acc, x: acc * x.cast("long"))


def reference_profiles(data, slates: DataFrame, max_rank: int | None = MAX_RANK) -> tuple[DataFrame, DataFrame]:
    """(profiles, loose) for the slates' contests.

    profiles: oie_id, groups array<array<bigint>>, sizes, fanout, weight.
    loose: oie_id, coie, weight -- marks that vote alone and add no total.
    """
    top = max_rank if max_rank is not None else 2**31 - 1
    cands = slates.select(F.col("id").alias("candidate_oie_id"), "oie_id")
    m = (
        data.ballot_pref.where(
            F.col("candidate_oie_id").isNotNull()
            & F.col("preference_num").between(1, top)
        )
        .select("id", "ballot_id", "preference_num", "candidate_oie_id")
        .join(cands, "candidate_oie_id")
    )
    with_ballot = m.where(F.col("ballot_id").isNotNull())
    grouped = with_ballot.groupBy("ballot_id", "oie_id").agg(
        F.collect_set(F.struct(F.col("preference_num").alias("rank"), F.col("candidate_oie_id").alias("coie"), "id")).alias("marks")
    )
    has_one = F.exists("marks", lambda x: x["rank"] == 1)
    ranks = F.array_sort(F.array_distinct(F.transform("marks", lambda x: x["rank"])))
    groups = F.transform(
        ranks,
        lambda k: F.array_sort(F.transform(F.filter("marks", lambda x: x["rank"] == k), lambda x: x["coie"])),
    )
    based = grouped.where(has_one).select("oie_id", groups.alias("groups"))
    orphan = grouped.where(~has_one).select("oie_id", F.explode("marks").alias("x")).select(
        "oie_id", F.col("x.coie").alias("coie")
    )
    # Marks with a NULL ballot id: copies count once, each mark stands alone.
    nullb = m.where(F.col("ballot_id").isNull()).dropDuplicates(["id"])
    based = based.unionByName(
        nullb.where(F.col("preference_num") == 1).select(
            "oie_id", F.array(F.array(F.col("candidate_oie_id"))).alias("groups")
        )
    )
    orphan = orphan.unionByName(
        nullb.where(F.col("preference_num") > 1).select("oie_id", F.col("candidate_oie_id").alias("coie"))
    )
    profiles = based.groupBy("oie_id", "groups").agg(F.count(F.lit(1)).alias("weight"))
    profiles = profiles.withColumn("sizes", F.transform("groups", lambda g: F.size(g))).withColumn(
        "fanout", _long_product(F.col("sizes"))
    )
    loose = orphan.groupBy("oie_id", "coie").agg(F.count(F.lit(1)).alias("weight"))
    return store(profiles), store(loose)


def reference_votes(profiles: DataFrame, loose: DataFrame):
    def votes(state: DataFrame) -> DataFrame:
        s = state.select("oie_id", "continuing")
        p = profiles.join(s, "oie_id").select(
            "oie_id",
            "weight",
            "sizes",
            "continuing",
            F.transform(
                "groups", lambda g: F.size(F.filter(g, lambda x: ~F.array_contains(F.col("continuing"), x)))
            ).alias("elim"),
            F.posexplode("groups").alias("i", "g"),
        )
        p = p.select(
            "oie_id",
            "continuing",
            (
                F.col("weight").cast("long")
                * _long_product(F.slice("elim", F.lit(1), F.col("i")))
                * _long_product(F.slice("sizes", F.col("i") + 2, F.greatest(F.size("sizes") - F.col("i") - 1, F.lit(0))))
            ).alias("v"),
            F.explode("g").alias("coie_id"),
        ).where(F.array_contains(F.col("continuing"), F.col("coie_id")))
        lo = loose.join(s, "oie_id").where(F.array_contains(F.col("continuing"), F.col("coie"))).select(
            "oie_id", F.col("coie").alias("coie_id"), F.col("weight").cast("long").alias("v")
        )
        return (
            p.select("oie_id", "coie_id", "v")
            .unionByName(lo)
            .groupBy("oie_id", "coie_id")
            .agg(F.sum("v").cast("long").alias("votes"))
            .where(F.col("votes") > 0)
        )

    return votes
