"""A count's rounds broken down by precinct.

Marks are read once: rankings are grouped by contest, precinct and order of candidacies, and
the count's own profiles are sums over those groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcount.functions.expressions import first_continuing
from rankcount.functions.lineage import store
from rankcount.operators.rankings import ballot_rankings
from rankcount.plans.tabulate import closed_contests, count_contests, slates_of
from rankcount.sources.tables import ElectionData


def precinct_canvass(data: ElectionData) -> DataFrame:
    """Per contest, round, precinct and candidacy, the rankings that vote for it.

    Precincts are the ballots' texts exactly as stored, NULL where a ballot is missing. Rankings
    that support no continuing candidacy have a NULL candidacy.
    """
    contests = closed_contests(data)
    precincts = data.ballot.select(F.col("id").alias("ballot_id"), "precinctinfo")
    by_precinct = store(
        ballot_rankings(data.ballot_pref, slates_of(data, contests))
        .join(precincts, "ballot_id", "left")
        .groupBy("oie_id", "precinctinfo", "ranking")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    profiles = store(by_precinct.groupBy("oie_id", "ranking").agg(F.sum("weight").alias("weight")))
    count = count_contests(data, contests, profiles=profiles)
    fields = count.rounds.groupBy("oie_id", "voting_round").agg(F.collect_list("coie_id").alias("recorded"))
    return (
        by_precinct.join(fields, "oie_id")
        .select(
            "oie_id",
            "voting_round",
            "precinctinfo",
            first_continuing("ranking", "recorded").alias("candidate_oie_id"),
            "weight",
        )
        .groupBy("oie_id", "voting_round", "precinctinfo", "candidate_oie_id")
        .agg(F.sum("weight").alias("n_ballots"))
    )
