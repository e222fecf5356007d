"""Counts of contests as they might have been: after each day of voting, and without one candidacy.

Every such case is counted as a contest of its own, all of them together round by round. Marks are read
once; a case's rankings are sums over the contest's distinct rankings. The days of a contest share its rankings: a round
looks at them once for each set of candidacies still continuing on some day, and adds up the votes of the days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankcount.functions.expressions import first_continuing
from rankcount.functions.ids import assign_consecutive
from rankcount.functions.lineage import store
from rankcount.functions.tasks import tasks_for
from rankcount.operators.rankings import ballot_rankings, thin_marks
from rankcount.plans.tabulate import VoteFunction, closed_contests, contest_outcomes, count_contests, slates_of, standard_profiles
from rankcount.sources.schemas import MAX_RANK
from rankcount.sources.tables import ElectionData

#: Distinct rankings of a day that one task holds. A round looks at each of them several times.
FIELD_ROWS = 50_000


def count_cases(
    data: ElectionData, cases: DataFrame, slates: DataFrame, profiles: DataFrame, votes: VoteFunction | None = None
) -> DataFrame:
    """Outcomes of made-up contests: ``case_id, n_rounds, stop_reason, leaders, leader_votes, office_total_votes``.

    ``cases`` has a ``case_id`` for each, ``slates`` the candidacies (``id, case_id``) and ``profiles`` the weighted rankings
    (``case_id, ranking, weight``). A case that no ranking supports anyone in is missing. With ``votes``, which tallies the
    cases' rounds, ``profiles`` need no ``ranking``.
    """
    contests = cases.select(F.col("case_id").alias("id"), F.lit(None).cast("long").alias("election_id"))
    slates = slates.withColumnRenamed("case_id", "oie_id")
    profiles = profiles.withColumnRenamed("case_id", "oie_id")
    count = count_contests(data.replace(candidate_oie=slates), contests, profiles=profiles, votes=votes)
    outcomes = contest_outcomes(count).where("n_rounds > 0")
    return outcomes.select(F.col("oie_id").alias("case_id"), "n_rounds", "stop_reason", "leaders", "leader_votes", "office_total_votes")


def votes_so_far(profiles: DataFrame, cases: DataFrame) -> VoteFunction:
    """Tallies for cases (``case_id, oie_id``) that each count their contest's rankings up to their own.

    ``profiles`` (``oie_id, case_id, ranking, weight``) name the first case that a ranking counts in; it counts in all later
    ones of the contest too. Cases with the same continuing candidacies, a field, give a ranking to the same one. So each
    ranking is looked at once for a field, and only the votes are added up from case to case.
    """

    def votes(state: DataFrame) -> DataFrame:
        going = state.select(F.col("oie_id").alias("case_id"), "continuing").join(cases.select("case_id", "oie_id"), "case_id")
        # No two fields share a case, so its last case names a field.
        fields = going.groupBy("oie_id", "continuing").agg(F.max("case_id").alias("field"))
        new = (
            profiles.join(F.broadcast(fields), "oie_id")
            .where(F.col("case_id") <= F.col("field"))
            .select("field", "case_id", first_continuing("ranking", "continuing").alias("coie_id"), "weight")
            .groupBy("field", "case_id", "coie_id")
            .agg(F.sum("weight").alias("new"))
        )
        field = F.max("case_id").over(Window.partitionBy("oie_id", "continuing"))
        wanted = going.select(field.alias("field"), "case_id", F.explode("continuing").alias("coie_id"), F.lit(True).alias("wanted"))
        so_far = F.sum("new").over(Window.partitionBy("field", "coie_id").orderBy("case_id"))
        return (
            wanted.join(new, ["field", "case_id", "coie_id"], "full")
            .select("case_id", "coie_id", "wanted", so_far.alias("votes"))
            .where("wanted AND votes > 0")
            .select(F.col("case_id").alias("oie_id"), "coie_id", "votes")
        )

    return votes


def results_by_day(data: ElectionData) -> DataFrame:
    """Each closed contest counted over the rankings cast up to each of its days.

    Columns: oie_id, cast_date, office_total_votes, n_rounds, stop_reason, leaders, leader_votes, settled. Rankings of ballots
    without a date come in last, as a count with a NULL date. ``settled`` tells that the leaders no longer change.
    """
    slates = store(slates_of(data, closed_contests(data)).distinct())
    dates = data.ballot.groupBy(F.col("id").alias("ballot_id")).agg(F.to_date(F.max("cast_timestamp")).alias("cast_date"))
    by_day = store(
        ballot_rankings(thin_marks(data.ballot_pref), slates)
        .join(dates, "ballot_id", "left")
        .groupBy("oie_id", "cast_date", "ranking")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    days = by_day.groupBy("oie_id", "cast_date").agg(F.sum("weight").alias("new"))
    cases = store(assign_consecutive(days, [F.col("oie_id"), F.col("cast_date").asc_nulls_last()], 1, "case_id"))
    own = cases.select(F.col("oie_id").alias("oie"), F.col("cast_date").alias("day"), "case_id")
    same_day = (F.col("oie_id") == F.col("oie")) & F.col("cast_date").eqNullSafe(F.col("day"))
    profiles = by_day.join(own, same_day).select("oie_id", "case_id", "ranking", "weight")
    profiles = store(profiles.repartition(tasks_for(by_day, task_rows=FIELD_ROWS)))
    so_far = F.sum("new").over(Window.partitionBy("oie_id").orderBy("case_id"))
    totals = cases.select("case_id", so_far.alias("weight"))
    fields = slates.join(cases, "oie_id").select("id", "case_id")
    later = Window.partitionBy("oie_id").orderBy(F.desc("case_id"))
    final = F.first("leaders").over(later)
    return (
        count_cases(data, cases, fields, totals, votes_so_far(profiles, cases))
        .join(cases, "case_id")
        .withColumn("as_final", F.col("leaders") == final)
        .select(
            "oie_id",
            "cast_date",
            "office_total_votes",
            "n_rounds",
            "stop_reason",
            "leaders",
            "leader_votes",
            F.min("as_final").over(later).alias("settled"),
        )
    )


def withdrawal_effects(data: ElectionData) -> DataFrame:
    """Each closed contest counted without each of its candidacies in turn.

    Columns: oie_id, withdrawn_coie_id, led, n_rounds, stop_reason, leaders, outcome_changed. Rankings pass over the withdrawn
    candidacy and stay in the total. Only a candidacy that some ranking puts first can change anything, so
    the others take the contest's own outcome.
    """
    contests = store(closed_contests(data).distinct())
    slates = store(slates_of(data, contests).distinct())
    profiles = standard_profiles(data, slates, MAX_RANK)
    own = store(contest_outcomes(count_contests(data, contests, profiles=profiles)).select("oie_id", "n_rounds", "stop_reason", "leaders"))
    cases = store(profiles.select("oie_id", F.get("ranking", F.lit(0)).alias("case_id")).where("case_id IS NOT NULL").distinct())
    without = store(
        profiles.join(cases, "oie_id")
        .select("case_id", F.array_remove("ranking", F.col("case_id")).alias("ranking"), "weight")
        .groupBy("case_id", "ranking")
        .agg(F.sum("weight").alias("weight"))
    )
    fields = slates.join(cases, "oie_id").where("id <> case_id").select("id", "case_id")
    counted = count_cases(data, cases, fields, without).select(
        F.col("case_id").alias("id"), F.struct("n_rounds", "stop_reason", "leaders").alias("counted")
    )
    nobody = F.struct(
        F.lit(0).alias("n_rounds"), F.lit("no_ballots").alias("stop_reason"), F.array().cast("array<bigint>").alias("leaders")
    )
    result = F.when(F.col("first"), F.coalesce("counted", nobody)).otherwise(F.struct("n_rounds", "stop_reason", "leaders"))
    return (
        slates.join(own, "oie_id")
        .join(cases.select(F.col("case_id").alias("id"), F.lit(True).alias("first")), "id", "left")
        .join(counted, "id", "left")
        .select("oie_id", F.col("id").alias("withdrawn_coie_id"), F.array_contains("leaders", F.col("id")).alias("led"), "leaders", result.alias("new"))
        .select("oie_id", "withdrawn_coie_id", "led", "new.n_rounds", "new.stop_reason", "new.leaders", (F.col("new.leaders") != F.col("leaders")).alias("outcome_changed"))
    )
