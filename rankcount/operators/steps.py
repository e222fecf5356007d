"""One step of a count at a time, under the stored elimination flags.

These are the decisions the round loop makes, exposed separately so that an
operator can inspect or drive a count step by step.  Each works on the tally
(one row per candidacy with votes), which is small next to the ballots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankcount.functions.expressions import share


def eliminate_unsupported(candidacies: DataFrame, tally: DataFrame, oie_ids: DataFrame) -> DataFrame:
    """(id, eliminated_tf): continuing candidacies of the requested contests
    with no tally row become eliminated; all other flags stay.

    Sets derived from the tally have at most one row per candidacy, so the
    candidacy table's size bounds them for broadcasting.
    """
    req = oie_ids.select(F.col("oie_id").alias("_oie")).distinct().withColumn("_req", F.lit(True))
    voted = tally.select(F.col("coie_id").alias("id")).distinct().withColumn("_voted", F.lit(True))
    j = candidacies.select("id", "oie_id", "eliminated_tf").join(
        req, F.col("oie_id") == F.col("_oie"), "left"
    ).join(voted, "id", "left")
    hit = F.col("_req").isNotNull() & ~F.col("eliminated_tf").eqNullSafe(True) & F.col("_voted").isNull()
    return j.select("id", F.when(hit, F.lit(True)).otherwise(F.col("eliminated_tf")).alias("eliminated_tf"))


def leader_share(tally: DataFrame) -> DataFrame:
    """Per contest: the top share and whether twice the top votes reach the total."""
    return tally.groupBy("oie_id").agg(
        F.max("pcteffectiveballots").alias("largest_pct"),
        (F.max("numvotes") * 2 >= F.first("office_total_votes")).alias("threshold_met"),
    )


def last_place(tally: DataFrame) -> DataFrame:
    """Per contest: fewest votes, field size, ties for last, and whether
    eliminating them leaves two or more."""
    w = Window.partitionBy("oie_id")
    t = tally.withColumn("_low", F.min("numvotes").over(w))
    return t.groupBy("oie_id").agg(
        F.first("_low").alias("lowest_votes"),
        F.count(F.lit(1)).alias("n_active"),
        F.count_if(F.col("numvotes") == F.col("_low")).cast("long").alias("n_lowest"),
    ).withColumn("can_eliminate", (F.col("n_active") - F.col("n_lowest")) >= 2)


def eliminate_last(candidacies: DataFrame, tally: DataFrame) -> DataFrame:
    """(id, eliminated_tf): everyone tied for last goes where two or more remain."""
    lp = last_place(tally).where(F.col("can_eliminate")).select("oie_id", "lowest_votes")
    losers = (
        tally.join(lp, "oie_id")
        .where(F.col("numvotes") == F.col("lowest_votes"))
        .select(F.col("coie_id").alias("id"), F.lit(True).alias("_lose"))
    )
    j = candidacies.select("id", "eliminated_tf").join(losers, "id", "left")
    return j.select("id", F.when(F.col("_lose"), F.lit(True)).otherwise(F.col("eliminated_tf")).alias("eliminated_tf"))


def round_snapshot(tally: DataFrame, round_no: int, counted_contests: DataFrame | None = None) -> DataFrame:
    """The tally as one numbered round of stored results."""
    t = tally
    if counted_contests is not None:
        ids = counted_contests.select(F.col("id").alias("oie_id")).distinct()
        t = t.join(ids, "oie_id")
    return t.select(
        F.col("coie_id").alias("candidate_oie_id"),
        F.lit(round_no).cast("int").alias("voting_round"),
        F.col("numvotes").alias("votesreceived"),
        share("numvotes", "office_total_votes").alias("pctvotesforoffice"),
    )
