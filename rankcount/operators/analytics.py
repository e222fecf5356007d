"""Operational reports over ballots and rankings.

Distinct counts per a coarse key (an election, a precinct, a voter id) are
written as two aggregations: first distinct (key, id), which shuffles on both
columns and so spreads a hot key over many tasks, then a count per key, which
partial aggregation collapses map-side.  A single ``count(distinct)`` would
send every id of a hot key to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _distinct_count(df: DataFrame, keys: list[str], item: str, name: str) -> DataFrame:
    return df.select(*keys, item).where(F.col(item).isNotNull()).distinct().groupBy(*keys).agg(
        F.count(F.lit(1)).alias(name)
    )


def first_choice_by_precinct(rankings: DataFrame, ballots: DataFrame) -> DataFrame:
    """First choices per contest and precinct (exact stored text, NULL a group)."""
    firsts = rankings.select("ballot_id", "oie_id", F.get("ranking", 0).alias("candidate_oie_id"))
    b = ballots.select(F.col("id").alias("ballot_id"), "precinctinfo")
    return (
        firsts.join(b, "ballot_id")
        .groupBy("oie_id", "precinctinfo", "candidate_oie_id")
        .agg(F.count(F.lit(1)).alias("n_ballots"))
    )


def turnout_by_precinct_day(ballots: DataFrame) -> DataFrame:
    """Ballots per precinct and calendar day of casting; blank ballots count."""
    b = ballots.select("id", "precinctinfo", F.to_date("cast_timestamp").alias("cast_date"))
    return _distinct_count(b, ["precinctinfo", "cast_date"], "id", "n_ballots")


def ballot_elections(rankings: DataFrame, contests: DataFrame) -> DataFrame:
    """Distinct (ballot_id, election_id) for ballots with a counted ranking."""
    c = contests.select(F.col("id").alias("oie_id"), "election_id")
    return rankings.select("ballot_id", "oie_id").join(c, "oie_id").select("ballot_id", "election_id").distinct()


def late_ballots(rankings: DataFrame, contests: DataFrame, elections: DataFrame, ballots: DataFrame) -> DataFrame:
    """Ballots cast after their election's poll date (late) or before early voting (early)."""
    be = ballot_elections(rankings, contests)
    e = elections.select(F.col("id").alias("election_id"), "poll_date", "earlyvotingbegin")
    b = ballots.select(F.col("id").alias("ballot_id"), "cast_timestamp")
    j = be.join(b, "ballot_id").join(e, "election_id")
    day = F.to_date("cast_timestamp")
    status = F.when(day > F.col("poll_date"), "late").when(day < F.col("earlyvotingbegin"), "early")
    return j.select("ballot_id", "election_id", "cast_timestamp", status.alias("status")).where(
        F.col("status").isNotNull()
    )


def repeat_voters(ballots: DataFrame) -> DataFrame:
    """Non-NULL voter ids on two or more distinct ballots, with the smallest ballot id."""
    pairs = ballots.where(F.col("voter_id").isNotNull() & F.col("id").isNotNull()).select("voter_id", "id").distinct()
    return (
        pairs.groupBy("voter_id")
        .agg(F.count(F.lit(1)).alias("n_ballots"), F.min("id").alias("first_ballot_id"))
        .where(F.col("n_ballots") >= 2)
    )


def blank_ballots(ballots: DataFrame, marks: DataFrame) -> DataFrame:
    """Ballot rows whose id is the ballot_id of no mark."""
    marked = marks.where(F.col("ballot_id").isNotNull()).select(F.col("ballot_id").alias("id")).distinct()
    return ballots.join(marked, "id", "left_anti").select("id", "precinctinfo", "cast_timestamp")


def ranking_depth(rankings: DataFrame, candidacies: DataFrame) -> DataFrame:
    """Distribution of counted ranking lengths per contest, with the slate size."""
    slate = candidacies.where(F.col("oie_id").isNotNull()).groupBy("oie_id").agg(
        F.count(F.lit(1)).alias("slate_size")
    )
    depth = rankings.groupBy("oie_id", F.size("ranking").cast("int").alias("n_ranked")).agg(
        F.count(F.lit(1)).alias("n_rankings")
    )
    return depth.join(slate, "oie_id", "left").select(
        "oie_id", "n_ranked", "n_rankings", F.coalesce("slate_size", F.lit(0)).cast("long").alias("slate_size")
    )


def election_summary(
    elections: DataFrame,
    contests: DataFrame,
    candidacies: DataFrame,
    rankings: DataFrame,
    malformed: DataFrame,
) -> DataFrame:
    """Per election: status, contests, candidacies, ballots, rankings, refused rankings."""
    c = contests.select(F.col("id").alias("oie_id"), "election_id")
    n_contests = contests.groupBy("election_id").agg(F.count(F.lit(1)).alias("n_contests"))
    n_cands = (
        candidacies.select("oie_id").join(c, "oie_id").groupBy("election_id").agg(F.count(F.lit(1)).alias("n_candidacies"))
    )
    per_contest = rankings.groupBy("oie_id").agg(F.count(F.lit(1)).alias("n"))
    n_rankings = per_contest.join(c, "oie_id").groupBy("election_id").agg(F.sum("n").alias("n_rankings"))
    n_ballots = _distinct_count(ballot_elections(rankings, contests), ["election_id"], "ballot_id", "n_ballots")
    refused = malformed.groupBy("oie_id").agg(F.count(F.lit(1)).alias("n"))
    n_refused = refused.join(c, "oie_id").groupBy("election_id").agg(F.sum("n").alias("n_refused"))
    out = elections.select(F.col("id").alias("election_id"), "ballotingclosed")
    for part in [n_contests, n_cands, n_ballots, n_rankings, n_refused]:
        out = out.join(part, "election_id", "left")
    return out.select(
        "election_id",
        "ballotingclosed",
        *[
            F.coalesce(c_, F.lit(0)).cast("long").alias(c_)
            for c_ in ["n_contests", "n_candidacies", "n_ballots", "n_rankings", "n_refused"]
        ],
    )


def approx_distinct_voters(rankings: DataFrame, contests: DataFrame, ballots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL voter ids per election (HyperLogLog++).

    The sketch merges map-side, so a hot election costs no more than a
    small one.  ``rsd`` is the sketch's relative standard deviation.
    """
    be = ballot_elections(rankings, contests)
    b = ballots.select(F.col("id").alias("ballot_id"), "voter_id")
    j = be.join(b, "ballot_id")
    voters = j.groupBy("election_id").agg(F.approx_count_distinct("voter_id", rsd).cast("double").alias("approx_voters"))
    return be.select("election_id").distinct().join(voters, "election_id", "left").select(
        "election_id", F.coalesce("approx_voters", F.lit(0.0)).alias("approx_voters")
    )


def unmarked_contests(contests: DataFrame, candidacies: DataFrame, rankings: DataFrame) -> DataFrame:
    """Contests with candidacies but no counted ranking."""
    slate = candidacies.where(F.col("oie_id").isNotNull()).groupBy("oie_id").agg(
        F.count(F.lit(1)).alias("n_candidacies")
    )
    counted = rankings.select("oie_id").distinct()
    c = contests.select(F.col("id").alias("oie_id"), "election_id")
    return (
        c.join(slate, "oie_id")
        .join(counted, "oie_id", "left_anti")
        .select("oie_id", "election_id", "n_candidacies")
    )
