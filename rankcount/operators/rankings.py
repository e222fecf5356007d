"""From marks to rankings, and from rankings to the current tally.

A *mark* is one ``ballot_pref`` row.  A *ranking* is the marks of one
``ballot_id`` whose candidacies belong to one contest (``oie_id``); the
(ballot, contest) pair is what gets counted.  Rankings are built with a
single shuffle of the marks, keyed on (ballot_id, oie_id):

* marks are joined to the candidacy dimension (broadcast after a size
  check) to learn their contest; marks with a NULL ballot, a NULL or
  unknown candidacy belong to no ranking;
* marks repeated with one id are copies and count once.  ``collect_set``
  drops them map-side, so a hot group of copies never reaches one task;
* a ranking is refused (``malformed``) if a rank is NULL or below 1, a
  candidacy or rank repeats, or rank 1 is missing;
* a counted ranking becomes the list of its candidacies at ranks 1 to
  ``max_rank`` in rank order, gaps closed up.

Counting then works on *profiles*: distinct (contest, ranking) with their
number of ballots, which is much smaller than the marks and is all that a
round needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcount.functions.expressions import first_continuing, share
from rankcount.functions.lineage import store
from rankcount.sources.schemas import MAX_RANK

#: A ballot with more marks than this is reduced before its rankings are built.
MANY_MARKS = 10_000

# Reasons a ranking is refused, in the order they are tested.
MALFORMED_REASONS = ["bad_rank", "repeated_candidacy", "repeated_rank", "no_rank_one"]


def candidacy_contests(candidacies: DataFrame) -> DataFrame:
    """Candidacy id to contest id, for candidacies that name a contest."""
    return candidacies.where(F.col("id").isNotNull() & F.col("oie_id").isNotNull()).select(
        F.col("id").alias("candidate_oie_id"), "oie_id"
    )


def contest_marks(marks: DataFrame, candidacies: DataFrame) -> DataFrame:
    """Marks that belong to a ranking, with their contest.

    Columns: id, ballot_id, oie_id, preference_num, candidate_oie_id, and ``left_out`` where ``marks`` has it.
    Copies of a mark are still present here.
    """
    cands = candidacy_contests(candidacies)
    return (
        marks.where(F.col("ballot_id").isNotNull() & F.col("candidate_oie_id").isNotNull())
        .select("id", "ballot_id", "preference_num", "candidate_oie_id", *[c for c in marks.columns if c == "left_out"])
        .join(cands, "candidate_oie_id")
    )


def thin_marks(marks: DataFrame, many: int = MANY_MARKS) -> DataFrame:
    """``marks`` without those that cannot change a ranking, for ballots that hold more than ``many``.

    Such a ballot marks some candidacy again and again. Of its marks for one candidacy, the ones with the smallest and the
    largest id stay, and one with a bad rank; they show whether the ranking is refused and why. ``left_out``
    counts the others. So no row ever gathers more than ``many`` marks. Without such ballots ``marks`` come back as they are.
    """
    per_ballot = marks.where(F.col("ballot_id").isNotNull()).groupBy("ballot_id").agg(F.count(F.lit(1)).alias("n"))
    crowded = store(per_ballot.where(F.col("n") > many).select("ballot_id"))
    if crowded.isEmpty():
        return marks
    mark = F.struct("id", "preference_num")
    bad = F.col("preference_num").isNull() | (F.col("preference_num") < 1)
    kept = F.array_distinct(F.array_compact(F.array("low", "high", "bad")))
    thinned = (
        marks.join(crowded, "ballot_id", "left_semi")
        .groupBy("ballot_id", "candidate_oie_id")
        .agg(F.min(mark).alias("low"), F.max(mark).alias("high"), F.min(F.when(bad, mark)).alias("bad"), F.count_distinct("id").alias("n"))
        .select("ballot_id", "candidate_oie_id", F.posexplode(kept), (F.col("n") - F.size(kept)).alias("rest"))
    )
    columns = ["id", "ballot_id", "preference_num", "candidate_oie_id"]
    others = marks.join(crowded, "ballot_id", "left_anti").select(*columns, F.lit(0).cast("long").alias("left_out"))
    return others.unionByName(
        thinned.select(
            "col.id", "ballot_id", "col.preference_num", "candidate_oie_id", F.when(F.col("pos") == 0, F.col("rest")).otherwise(0).alias("left_out")
        )
    )


def _reason(m: Column) -> Column:
    n = F.size(m)
    bad_rank = F.exists(m, lambda x: x["rank"].isNull() | (x["rank"] < 1))
    repeated_candidacy = F.size(F.array_distinct(F.transform(m, lambda x: x["coie"]))) < n
    repeated_rank = F.size(F.array_distinct(F.transform(m, lambda x: x["rank"]))) < n
    no_rank_one = ~F.exists(m, lambda x: x["rank"] == 1)
    return (
        F.when(bad_rank, "bad_rank")
        .when(repeated_candidacy, "repeated_candidacy")
        .when(repeated_rank, "repeated_rank")
        .when(no_rank_one, "no_rank_one")
    )


def ranking_marks(marks: DataFrame, candidacies: DataFrame) -> DataFrame:
    """One row per (ballot_id, oie_id) with its distinct marks and validity.

    Columns: ballot_id, oie_id, marks array<struct<rank, coie, id>>,
    n_marks, reason (NULL for a counted ranking).
    """
    m = contest_marks(marks, candidacies)
    thinned = "left_out" in m.columns
    grouped = m.groupBy("ballot_id", "oie_id").agg(
        F.collect_set(
            F.struct(
                F.col("preference_num").alias("rank"),
                F.col("candidate_oie_id").alias("coie"),
                F.col("id").alias("id"),
            )
        ).alias("marks"),
        *([F.sum("left_out").alias("left_out")] if thinned else []),
    )
    n_marks = F.size(F.array_distinct(F.transform("marks", lambda x: x["id"]))).cast("long")
    return grouped.select(
        "ballot_id",
        "oie_id",
        "marks",
        (n_marks + F.col("left_out") if thinned else n_marks).alias("n_marks"),
        _reason(F.col("marks")).alias("reason"),
    )


def _ranking_list(m: Column, max_rank: int | None) -> Column:
    ordered = F.array_sort(m)
    if max_rank is not None:
        ordered = F.filter(ordered, lambda x: x["rank"] <= max_rank)
    return F.transform(ordered, lambda x: x["coie"])


def ballot_rankings(marks: DataFrame, candidacies: DataFrame, max_rank: int | None = MAX_RANK) -> DataFrame:
    """Each counted ranking as the ordered list of its candidacies.

    Columns: ballot_id, oie_id, ranking array<bigint>.  ``max_rank=None``
    keeps every rank.
    """
    r = ranking_marks(marks, candidacies).where(F.col("reason").isNull())
    return r.select("ballot_id", "oie_id", _ranking_list(F.col("marks"), max_rank).alias("ranking"))


def malformed_rankings(marks: DataFrame, candidacies: DataFrame) -> DataFrame:
    """Rankings that counting refuses, with the first reason that applies.

    Columns: ballot_id, oie_id, n_marks, reason.
    """
    return (
        ranking_marks(marks, candidacies)
        .where(F.col("reason").isNotNull())
        .select("ballot_id", "oie_id", "n_marks", "reason")
    )


def ranking_profiles(rankings: DataFrame) -> DataFrame:
    """Distinct rankings per contest with the number of ballots casting each.

    Columns: oie_id, ranking, weight.  Partial aggregation collapses equal
    rankings before the shuffle, so a contest holding most ballots still
    spreads over many tasks (the key includes the ranking).
    """
    return rankings.groupBy("oie_id", "ranking").agg(F.count(F.lit(1)).alias("weight"))


def judged_profiles(marks: DataFrame, candidacies: DataFrame, max_rank: int | None = MAX_RANK) -> DataFrame:
    """Ranking profiles and refused rankings, from one pass over the marks.

    Columns: oie_id, ranking, weight, reason, ballot_id, n_marks. A counted ranking's profile has only the first three;
    a refused ranking has a row of its own without ``ranking``.
    """
    refused = F.col("reason").isNotNull()
    rows = ranking_marks(thin_marks(marks), candidacies).select(
        "oie_id",
        F.when(~refused, _ranking_list(F.col("marks"), max_rank)).alias("ranking"),
        "reason",
        F.when(refused, F.col("ballot_id")).alias("ballot_id"),
        F.when(refused, F.col("n_marks")).alias("n_marks"),
    )
    return rows.groupBy("oie_id", "ranking", "reason", "ballot_id", "n_marks").agg(F.count(F.lit(1)).alias("weight"))


def contest_totals(rankings: DataFrame) -> DataFrame:
    """Counted rankings per contest, exhausted ones included.

    Columns: oie_id, office_total_votes.  Works on rankings or on profiles
    (a ``weight`` column is summed when present).
    """
    n = F.sum("weight") if "weight" in rankings.columns else F.count(F.lit(1))
    return rankings.groupBy("oie_id").agg(n.cast("long").alias("office_total_votes"))


def stored_continuing(candidacies: DataFrame) -> DataFrame:
    """Per contest, the array of candidacies not eliminated as stored."""
    return (
        candidacies.where(F.col("oie_id").isNotNull() & ~F.coalesce(F.col("eliminated_tf"), F.lit(False)))
        .groupBy("oie_id")
        .agg(F.array_sort(F.collect_set("id")).alias("continuing"))
    )


def effective_ballots(rankings: DataFrame, candidacies: DataFrame) -> DataFrame:
    """Best-ranked continuing candidacy of each counted ranking, under stored flags.

    Columns: ballot_id, oie_id, effective_coie_id (NULL when exhausted).  A
    contest with no continuing candidacy exhausts all its rankings.
    """
    cont = stored_continuing(candidacies)
    return rankings.join(cont, "oie_id", "left").select(
        "ballot_id",
        "oie_id",
        F.when(
            F.col("continuing").isNotNull(), first_continuing("ranking", "continuing")
        ).alias("effective_coie_id"),
    )


def tally(
    effective: DataFrame, totals: DataFrame, candidacies: DataFrame, contests: DataFrame
) -> DataFrame:
    """Current votes and share per candidacy with at least one vote.

    Columns: election_id, coie_id, oie_id, candidate_id, numvotes,
    pcteffectiveballots, office_total_votes.  ``effective`` may carry a
    ``weight`` column (profiles) instead of one row per ballot.
    """
    n = F.sum("weight") if "weight" in effective.columns else F.count(F.lit(1))
    votes = (
        effective.where(F.col("effective_coie_id").isNotNull())
        .groupBy("oie_id", F.col("effective_coie_id").alias("coie_id"))
        .agg(n.cast("long").alias("numvotes"))
    )
    cands = candidacies.select(F.col("id").alias("coie_id"), "candidate_id")
    cont = contests.select(F.col("id").alias("oie_id"), "election_id")
    return (
        votes.join(totals, "oie_id")
        .join(cands, "coie_id", "left")
        .join(cont, "oie_id", "left")
        .select(
            "election_id",
            "coie_id",
            "oie_id",
            "candidate_id",
            "numvotes",
            share("numvotes", "office_total_votes").alias("pcteffectiveballots"),
            "office_total_votes",
        )
    )


def current_tally(data, max_rank: int | None = MAX_RANK) -> DataFrame:
    """The tally of every contest under the stored flags, from an ElectionData."""
    rankings = ballot_rankings(thin_marks(data.ballot_pref), data.candidate_oie, max_rank)
    profiles = ranking_profiles(rankings)
    cont = stored_continuing(data.candidate_oie)
    eff = profiles.join(cont, "oie_id", "left").select(
        "oie_id",
        "weight",
        F.when(F.col("continuing").isNotNull(), first_continuing("ranking", "continuing")).alias(
            "effective_coie_id"
        ),
    )
    return tally(eff, contest_totals(profiles), data.candidate_oie, data.office_in_election)
