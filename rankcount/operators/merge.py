"""Merging ballots that were recorded elsewhere, with their ids, into the stored ones.

Only stored rows within the delivered ids' range can clash with them, and Parquet's statistics skip the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = ["ballot_id", "preference_num", "candidate_oie_id"]
BALLOT = ["voter_id", "precinctinfo", "cast_timestamp"]


def _same(columns: list[str]) -> Column:
    """Whether the delivered row equals the stored one, whose columns start with ``_``; NULL equals NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])


def _near(stored: DataFrame, rows: DataFrame, column: str, key: str) -> DataFrame:
    """Rows of ``stored`` whose ``column`` lies between the least and the greatest ``key`` of ``rows``."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    return stored.where(F.col(column).between(F.lit(low), F.lit(high)))


def judge_delivery(
    ballots: DataFrame, marks: DataFrame, stored_ballots: DataFrame, stored_marks: DataFrame, candidacies: DataFrame
) -> DataFrame:
    """What becomes of every delivered ballot: ``ballot_id, n_marks, status``.

    ``invalid``: a mark names an unknown candidacy, or two marks the same one. ``known``: stored already, with equal marks.
    ``clash``: its id, or that of a mark, is stored with other content. ``added``: all others. Marks repeated with one id are
    copies and count once; ``marks`` and ``ballots`` hold each id once.
    """
    twins = _near(stored_marks, marks, "id", "id").dropDuplicates(["id"])
    compared = marks.join(twins.select("id", *(F.col(c).alias(f"_{c}") for c in MARK), F.lit(True).alias("_held")), "id", "left")
    compared = compared.join(candidacies.select(F.col("id").alias("candidate_oie_id"), F.lit(True).alias("_real")).distinct(), "candidate_oie_id", "left")
    named = F.col("candidate_oie_id").isNotNull()
    per_candidacy = compared.groupBy("ballot_id", "candidate_oie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_held")).alias("held"),
        F.count_if(F.col("_held") & _same(MARK)).alias("same"),
        F.count_if(named & F.col("_real").isNull()).alias("unknown"),
    )
    per_ballot = per_candidacy.groupBy(F.col("ballot_id").alias("id")).agg(
        F.sum("n").alias("n_marks"),
        F.sum("held").alias("held"),
        F.sum("same").alias("same"),
        F.max((F.col("unknown") > 0) | (named & (F.col("n") > 1))).alias("broken"),
    )
    own = _near(stored_marks, ballots, "ballot_id", "id").join(ballots.select(F.col("id").alias("ballot_id")), "ballot_id", "left_semi")
    missing = own.join(marks.select("id"), "id", "left_anti").groupBy(F.col("ballot_id").alias("id")).agg(F.count(F.lit(1)).alias("missing"))
    rows = _near(stored_ballots, ballots, "id", "id").dropDuplicates(["id"]).select("id", *(F.col(c).alias(f"_{c}") for c in BALLOT), F.lit(True).alias("_held"))
    none = F.lit(0).cast("long")
    judged = ballots.join(rows, "id", "left").join(per_ballot, "id", "left").join(missing, "id", "left")
    n_marks = F.coalesce("n_marks", none)
    known = F.col("_held") & _same(BALLOT) & (n_marks == F.coalesce("same", none)) & F.col("missing").isNull()
    status = (
        F.when(F.col("broken"), "invalid")
        .when(known, "known")
        .when(F.col("_held") | (F.coalesce("held", none) > F.coalesce("same", none)), "clash")
        .otherwise("added")
    )
    return judged.select(F.col("id").alias("ballot_id"), n_marks.alias("n_marks"), status.alias("status"))
