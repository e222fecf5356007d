"""Filling all seats of contests that elect several people.

The first count is the usual one. While seats are left, the contest is counted again without
those already seated; the ranking profiles are built once and serve every count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcount.functions.lineage import scratch_dir, store
from rankcount.plans.tabulate import closed_contests, run_rounds, slates_of, standard_profiles
from rankcount.plans.transfers import Transfers
from rankcount.sources.schemas import MAX_RANK
from rankcount.sources.store import SnapshotStore
from rankcount.sources.tables import ElectionData


def contest_seats(contests: DataFrame, offices: DataFrame) -> DataFrame:
    """Seats per contest (oie_id, seats): its quantity, else its office's positions, else 1."""
    positions = offices.select(F.col("id").alias("office_id"), "positions_num")
    seats = F.when(F.col("quantity") >= 1, F.col("quantity")).when(F.col("positions_num") >= 1, F.col("positions_num"))
    return contests.join(positions, "office_id", "left").select(
        F.col("id").alias("oie_id"), F.coalesce(seats, F.lit(1)).alias("seats")
    )


def contest_seat_counts(data: ElectionData, max_rank: int | None = MAX_RANK) -> DataFrame:
    """Every count, round and candidacy until the seats of all closed contests are filled.

    A count's final leaders are seated together if enough seats are left for all of them;
    otherwise the contest ends, as it does when no ranking supports anyone unseated. Totals stay
    those of the first count.
    """
    contests = closed_contests(data).select("id")
    slates = store(slates_of(data, contests))
    profiles = standard_profiles(data, slates, max_rank)
    totals = store(profiles.groupBy("oie_id").agg(F.sum("weight").alias("office_total_votes")))
    spark = contests.sparkSession
    left = store(contest_seats(data.office_in_election.join(contests, "id", "left_semi"), data.office))
    counts = []
    while not counts or not left.isEmpty():
        book = SnapshotStore(spark, scratch_dir(spark, "seats"))
        rounds, _ = run_rounds(Transfers(book, "count_held", profiles), totals, slates, left.select(F.col("oie_id").alias("id")), book)
        last = rounds.groupBy("oie_id").agg(F.max("voting_round").alias("voting_round"))
        leaders = rounds.where(F.col("votes") == F.col("top")).join(last, ["oie_id", "voting_round"])
        needed = leaders.groupBy("oie_id").agg(F.count(F.lit(1)).alias("needed"))
        outcome = store(left.join(needed, "oie_id").where(F.col("needed") <= F.col("seats")))
        seated = store(leaders.join(outcome, "oie_id", "left_semi").select("coie_id", "voting_round"))
        counts.append(
            rounds.join(seated.withColumn("seated", F.lit(True)), ["coie_id", "voting_round"], "left").select(
                "oie_id",
                F.lit(len(counts) + 1).alias("count_no"),
                "voting_round",
                F.col("coie_id").alias("candidate_oie_id"),
                F.col("votes").alias("votesreceived"),
                F.col("pct").alias("pctvotesforoffice"),
                F.coalesce("seated", F.lit(False)).alias("seated"),
            )
        )
        slates = store(slates.join(seated.select(F.col("coie_id").alias("id")), "id", "left_anti"))
        left = outcome.where(F.col("seats") > F.col("needed")).select("oie_id", (F.col("seats") - F.col("needed")).alias("seats"))
    return reduce(DataFrame.unionByName, counts)
