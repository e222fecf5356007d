"""Election lifecycle: when ballots may be taken, when counting may start,
preparing a recount, and closing an election."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def tabulation_readiness(elections: DataFrame, contests: DataFrame, requests: DataFrame) -> DataFrame:
    """Whether counting may start for requested (oie_id, election_id) pairs.

    Status, the first that applies: unknown_election, open_election (not
    closed), wrong_contest (no contest row has both ids), ok.
    """
    req = requests.select("oie_id", "election_id").distinct()
    e = elections.select(F.col("id").alias("election_id"), F.col("ballotingclosed").alias("_closed"), F.lit(True).alias("_known"))
    c = contests.select(F.col("id").alias("oie_id"), "election_id", F.lit(True).alias("_owns")).distinct()
    j = req.join(e, "election_id", "left").join(c, ["oie_id", "election_id"], "left")
    status = (
        F.when(F.col("_known").isNull(), "unknown_election")
        .when(~F.col("_closed").eqNullSafe(True), "open_election")
        .when(F.col("_owns").isNull(), "wrong_contest")
        .otherwise("ok")
    )
    return j.select("oie_id", "election_id", status.alias("status"))


def intake_readiness(elections: DataFrame, contests: DataFrame, candidacies: DataFrame) -> DataFrame:
    """Per election: closed, no_candidacies, or ok for taking ballots."""
    has = (
        candidacies.select(F.col("oie_id").alias("id"))
        .join(contests.select("id", "election_id"), "id")
        .select(F.col("election_id").alias("id"))
        .distinct()
        .withColumn("_has", F.lit(True))
    )
    j = elections.where(F.col("id").isNotNull()).select("id", "ballotingclosed").join(has, "id", "left")
    status = (
        F.when(F.col("ballotingclosed").eqNullSafe(True), "closed")
        .when(F.col("_has").isNull(), "no_candidacies")
        .otherwise("ok")
    )
    return j.select(F.col("id").alias("election_id"), status.alias("status"))


def check_intake_allowed(elections: DataFrame, contests: DataFrame, candidacies: DataFrame, election_id: int) -> None:
    """Raise unless the election exists, is open and has a candidacy."""
    row = intake_readiness(elections, contests, candidacies).where(F.col("election_id") == election_id).first()
    status = "unknown" if row is None else row["status"]
    if status != "ok":
        raise ValueError(f"election {election_id} takes no ballots: {status}")


def reset_flags(candidacies: DataFrame, oie_ids: DataFrame) -> DataFrame:
    """Candidacies with the requested contests' flags set back to false."""
    ids = oie_ids.select(F.col("oie_id").alias("_oie")).distinct().withColumn("_hit", F.lit(True))
    j = candidacies.join(ids, candidacies["oie_id"] == F.col("_oie"), "left")
    return j.select(
        *[
            F.when(F.col("_hit"), F.lit(False)).otherwise(F.col("eliminated_tf")).alias("eliminated_tf")
            if c == "eliminated_tf"
            else candidacies[c]
            for c in candidacies.columns
        ]
    )


def drop_results(results: DataFrame, candidacies: DataFrame, oie_ids: DataFrame) -> DataFrame:
    """Stored results without the rows of the requested contests' candidacies."""
    ids = oie_ids.select(F.col("oie_id")).distinct()
    coies = candidacies.select(F.col("id").alias("candidate_oie_id"), "oie_id").join(ids, "oie_id")
    return results.join(coies.select("candidate_oie_id"), "candidate_oie_id", "left_anti")


def close_election(elections: DataFrame, election_id: int) -> DataFrame:
    """The election table with ``ballotingclosed`` set for ``election_id``."""
    return elections.select(
        *[
            F.when(F.col("id") == F.lit(election_id), F.lit(True)).otherwise(F.col(c)).alias(c)
            if c == "ballotingclosed"
            else F.col(c)
            for c in elections.columns
        ]
    )
