"""Stored counts that no correct count can have left, found from their result rows alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def audit_stored_counts(runs: DataFrame, results: DataFrame, candidacies: DataFrame) -> DataFrame:
    """The rules that each stored count breaks: ``count_run_id, rule``.

    ``unknown_count``, ``damaged_row`` and ``missing_round`` leave nothing to compare, so the first of them is a count's only row.
    Otherwise: ``wrong_end`` (stopped too early or went on too long), ``wrong_field`` (a round without exactly those above
    the lowest votes of the round before), ``votes_fell``, and ``wrong_share`` (no total gives all of the shares).
    """
    rows = results.dropDuplicates(["id"]).where(F.col("count_run_id").isNotNull())
    known = runs.groupBy(F.col("id").alias("count_run_id")).agg(F.max("oie_id").alias("counted_oie"), F.lit(True).alias("known"))
    standing = candidacies.groupBy(F.col("id").alias("candidate_oie_id")).agg(F.max("oie_id").alias("standing_oie"))
    cell = Window.partitionBy("count_run_id", "voting_round", "candidate_oie_id")
    damaged = (
        ~F.col("standing_oie").eqNullSafe(F.col("counted_oie"))
        | F.col("standing_oie").isNull()
        | F.col("votesreceived").isNull()
        | F.col("pctvotesforoffice").isNull()
        | (F.col("votesreceived") < 1)
        | (F.count(F.lit(1)).over(cell) > 1)
    )
    whole = Window.partitionBy("count_run_id")
    field = Window.partitionBy("count_run_id", "voting_round")
    steps = Window.partitionBy("count_run_id", "candidate_oie_id").orderBy("voting_round")
    r, votes, above = F.col("voting_round"), F.col("votesreceived"), F.col("above")
    placed = (
        rows.join(known, "count_run_id", "left")
        .join(standing, "candidate_oie_id", "left")
        .withColumn("damaged", F.coalesce(damaged, F.lit(True)))
        .withColumn("last", F.max("voting_round").over(whole))
        .withColumn("above", votes > F.min("votesreceived").over(field))
        .withColumn("before", F.lag(F.struct("voting_round", "votesreceived", "above")).over(steps))
        .withColumn("after", F.lead("voting_round").over(steps))
    )
    follows = F.coalesce(F.col("before.voting_round") == r - 1, F.lit(False))
    misplaced = ((r > 0) & ~(follows & F.col("before.above"))) | ((r < F.col("last")) & above & ~(F.col("after").eqNullSafe(r + 1)))
    # A share of s hundred-thousandths comes from totals between 2e7 * votes / (2s + 1) and 2e7 * votes / (2s - 1).
    twice = (F.col("pctvotesforoffice") * 200_000).cast("decimal(20,0)")
    scaled = votes.cast("decimal(20,0)") * F.lit(20_000_000)
    least = F.when(twice >= 0, F.floor(scaled / (twice + 1)) + 1)
    most = F.when(twice > 0, F.floor(scaled / (twice - 1))).when(twice < 0, F.lit(0))
    by_round = placed.groupBy("count_run_id", "voting_round").agg(
        F.first("known").alias("known"),
        F.max("last").alias("last"),
        F.max("damaged").alias("damaged"),
        ((F.max("pctvotesforoffice") < 50) & (F.count_if(above) > 1)).alias("goes_on"),
        F.max(misplaced).alias("misplaced"),
        F.max(follows & (votes < F.col("before.votesreceived"))).alias("fell"),
        F.greatest(F.max(least), F.sum("votesreceived")).alias("least"),
        F.min(most).alias("most"),
    )
    by_count = by_round.groupBy("count_run_id").agg(
        F.first("known").isNull().alias("unknown_count"),
        F.max("damaged").alias("damaged_row"),
        F.coalesce((F.count_if(r.isNull()) > 0) | (F.min("voting_round") != 0) | (F.count("voting_round") != F.max("last") + 1), F.lit(True)).alias("missing_round"),
        F.max(F.col("goes_on") == (r == F.col("last"))).alias("wrong_end"),
        F.max("misplaced").alias("wrong_field"),
        F.max("fell").alias("votes_fell"),
        (F.max("least") > F.min("most")).alias("wrong_share"),
    )

    def broken(*rules: str) -> list:
        return [F.when(F.col(rule), F.lit(rule)) for rule in rules]

    unreadable = F.coalesce(*broken("unknown_count", "damaged_row", "missing_round"))
    comparable = F.array_compact(F.array(*broken("wrong_end", "wrong_field", "votes_fell", "wrong_share")))
    rules = F.when(unreadable.isNotNull(), F.array(unreadable)).otherwise(comparable)
    return by_count.select("count_run_id", F.explode(rules).alias("rule"))
