"""Stored counts of a contest: how each differs from the one before, and the latest one's results.

A contest may have been counted any number of times, so counts are numbered over all contests
at once by range partitions; no contest's counts have to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcount.functions.ids import assign_consecutive

CELL = ["count_run_id", "voting_round", "candidate_oie_id"]


def recorded_results(results: DataFrame) -> DataFrame:
    """One row per count, round and candidacy: that of the highest id. NULL candidacies are left out."""
    newest = F.max(F.struct("id", "votesreceived", "pctvotesforoffice")).alias("_r")
    return (
        results.where(F.col("candidate_oie_id").isNotNull())
        .groupBy(*CELL)
        .agg(newest)
        .select(*CELL, "_r.votesreceived", "_r.pctvotesforoffice")
    )


def count_leaders(recorded: DataFrame) -> DataFrame:
    """Per count, the sorted candidacies with the most votes in its last recorded round.

    Columns: count_run_id, leaders. NULL votes never lead, so ``leaders`` may be NULL.
    """
    tied = recorded.groupBy("count_run_id", "voting_round", "votesreceived").agg(
        F.array_sort(F.collect_list("candidate_oie_id")).alias("tied")
    )
    # NULL sorts lowest within a struct, so votes that are NULL win only a round without any others.
    top = tied.groupBy("count_run_id").agg(F.max(F.struct("voting_round", "votesreceived", "tied")).alias("_t"))
    return top.select("count_run_id", F.when(F.col("_t.votesreceived").isNotNull(), F.col("_t.tied")).alias("leaders"))


def results_history(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Each count's votes beside those of the contest's previous count.

    One row per count, round and candidacy recorded in either of the two. ``outcome_changed``
    tells whether the count's leaders differ from the previous count's; it is NULL for the first.
    A count without results has no leaders, and still is the previous count of the next.
    """
    recorded = recorded_results(results)
    order = [F.col("oie_id"), F.col("counted_at").asc_nulls_first(), F.col("id")]
    placed = assign_consecutive(runs.select("id", "oie_id", "counted_at"), order, 1, "place")
    firsts = placed.groupBy("oie_id").agg(F.min("place").alias("first_place"))
    led = placed.join(count_leaders(recorded).withColumnRenamed("count_run_id", "id"), "id", "left").select(
        "id", "oie_id", "place", F.coalesce("leaders", F.array().cast("array<bigint>")).alias("leaders")
    )
    before = led.select(
        "oie_id", (F.col("place") + 1).alias("place"), F.col("id").alias("previous_id"), F.col("leaders").alias("led_before")
    )
    counts = (
        led.join(before, ["oie_id", "place"], "left")
        .join(firsts, "oie_id")
        .select(
            F.col("id").alias("count_run_id"),
            "oie_id",
            (F.col("place") - F.col("first_place") + 1).cast("int").alias("count_no"),
            "previous_id",
            (F.col("leaders") != F.col("led_before")).alias("outcome_changed"),
        )
    )
    own = recorded.select(*CELL, "votesreceived", F.lit(None).cast("long").alias("previous_votes"))
    following = counts.where(F.col("previous_id").isNotNull()).select(
        F.col("previous_id").alias("count_run_id"), F.col("count_run_id").alias("next_id")
    )
    carried = recorded.join(following, "count_run_id").select(
        F.col("next_id").alias("count_run_id"),
        "voting_round",
        "candidate_oie_id",
        F.lit(None).cast("long").alias("votesreceived"),
        F.col("votesreceived").alias("previous_votes"),
    )
    cells = own.unionByName(carried).groupBy(*CELL).agg(
        F.max("votesreceived").alias("votesreceived"), F.max("previous_votes").alias("previous_votes")
    )
    return cells.join(counts, "count_run_id").select(
        "oie_id",
        "count_no",
        "count_run_id",
        "voting_round",
        "candidate_oie_id",
        "votesreceived",
        "previous_votes",
        "outcome_changed",
    )


def latest_results(runs: DataFrame, results: DataFrame, candidacies: DataFrame) -> DataFrame:
    """Results of each contest's latest count, for the contest's own candidacies only.

    The latest count has the latest time (NULL is earliest), then the highest id. If it stored
    no results, the contest has none.
    """
    latest = runs.groupBy("oie_id").agg(F.max(F.struct("counted_at", "id")).alias("_l")).select(
        "oie_id", F.col("_l.id").alias("count_run_id")
    )
    slates = candidacies.select(F.col("id").alias("candidate_oie_id"), "oie_id")
    return (
        recorded_results(results.join(latest.select("count_run_id"), "count_run_id", "left_semi"))
        .join(latest, "count_run_id")
        .join(slates, ["candidate_oie_id", "oie_id"])
        .select("candidate_oie_id", "voting_round", "votesreceived", "pctvotesforoffice")
    )
