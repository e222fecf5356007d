"""Random ballots for an open election, to rehearse intake, counting and reports at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcount.functions.expressions import drawn


def random_marks(candidacies: DataFrame, contests: DataFrame, num_votes: int, seed: int) -> DataFrame:
    """``num_votes`` ballots that each rank every candidacy of the contests (``oie_id``) in a random order.

    Columns: nth (the ballot, from 1), oie_id, candidate_oie_id, preference_num, and place, the mark's place on its ballot from
    1. The order is drawn by a hash of seed, ballot and candidacy, so it does not depend on how Spark divides or repeats the work.
    """
    own = candidacies.join(contests.select("oie_id").distinct(), "oie_id", "left_semi").where(F.col("id").isNotNull())
    # One ballot paper: all contests with their slates, small enough for voters to read.
    slates = own.groupBy("oie_id").agg(F.array_sort(F.collect_set("id")).alias("slate")).orderBy("oie_id").collect()
    paper, before = [], 0
    for row in slates:
        order = F.array_sort(F.transform(F.array(*map(F.lit, row.slate)), lambda c: F.struct(drawn(seed, F.col("nth"), c).alias("draw"), c.cast("long").alias("coie"))))
        paper.append(F.struct(F.lit(row.oie_id).cast("long").alias("oie_id"), F.lit(before).alias("before"), order.alias("ranking")))
        before += len(row.slate)
    ballots = candidacies.sparkSession.range(1, num_votes + 1).withColumnRenamed("id", "nth")
    ranked = ballots.select("nth", F.inline(F.array(*paper))).select("nth", "oie_id", "before", F.posexplode("ranking").alias("pos", "choice"))
    return ranked.select(
        "nth",
        "oie_id",
        F.col("choice.coie").alias("candidate_oie_id"),
        (F.col("pos") + 1).alias("preference_num"),
        (F.col("before") + F.col("pos") + 1).cast("long").alias("place"),
    )
