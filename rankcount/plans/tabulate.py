"""Round-by-round counting of many contests at once.

Each round, per contest:

1. every counted ranking votes for its best-ranked continuing candidacy;
2. continuing candidacies with no votes are eliminated without a row;
3. every other continuing candidacy is recorded with its votes and share;
4. the count stops (``threshold``) if twice the top votes reach the total;
5. otherwise, if removing everyone tied for fewest votes leaves two or
   more, they are removed and the next round starts; else it stops
   (``no_majority``).

A contest with no counted ranking stops at once (``no_ballots``).  Totals
include exhausted rankings and are fixed across rounds.

Execution: profiles (distinct rankings with weights) are built once.  Every round then moves only the
rankings of the candidacies eliminated before it (:mod:`rankcount.plans.transfers`) and decides with window functions
over the tally, which has one row per candidacy.  A round's tally, its decisions and the rankings that moved are
published together in a snapshot store before the next round starts.  So the plan of round r does not contain rounds
0 to r-1, anyone can follow a count by reading the store, and a count that was stopped goes on with its next round.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from rankcount.functions.expressions import first_continuing, share
from rankcount.functions.lineage import scratch_dir, store
from rankcount.operators.rankings import (
    ballot_rankings,
    contest_marks,
    contest_totals,
    judged_profiles,
    ranking_profiles,
    thin_marks,
)
from rankcount.plans.transfers import Transfers
from rankcount.sources.schemas import MAX_RANK
from rankcount.sources.store import SnapshotStore
from rankcount.sources.tables import ElectionData

log = logging.getLogger(__name__)

RESULT_COLUMNS = ["candidate_oie_id", "voting_round", "votesreceived", "pctvotesforoffice"]

# Votes of one round: given the state (oie_id, continuing), return
# (oie_id, coie_id, votes) for candidacies with at least one vote.
VoteFunction = Callable[[DataFrame], DataFrame]

START = "oie_id bigint, continuing array<bigint>, n_slate bigint, total bigint"
ROUNDS = (
    "oie_id bigint, coie_id bigint, voting_round int, votes bigint, total bigint, top bigint, pct decimal(8,5), "
    "largest_pct decimal(8,5), n_unsupported bigint, eliminated boolean, stop_reason string, "
    "next_continuing array<bigint>, n_eliminated bigint, contest_row boolean"
)
PROFILES = "oie_id bigint, ranking array<bigint>, reason string, ballot_id bigint, n_marks bigint, weight bigint"
CONTESTS = "id bigint, election_id bigint"
SLATES = "id bigint, oie_id bigint"


@dataclass(frozen=True)
class CountResult:
    """Everything a count produces.

    ``rounds``: one row per recorded candidacy and round, with the contest's
    decision columns.  ``results``: the stored result rows.  ``log``: one row
    per contest and round taken.  ``final_flags``: (id, eliminated_tf) for
    the candidacies of counted contests as the count ended.  ``malformed``: refused
    rankings (ballot_id, oie_id, n_marks, reason), where the count built the rankings itself.
    """

    rounds: DataFrame
    results: DataFrame
    log: DataFrame
    final_flags: DataFrame
    contests: DataFrame
    slates: DataFrame
    totals: DataFrame
    profiles: DataFrame | None
    malformed: DataFrame | None = None


def closed_contests(data: ElectionData) -> DataFrame:
    """Contests (id, election_id) whose election exists and is closed."""
    closed = data.election.where(F.col("ballotingclosed").eqNullSafe(True)).select(
        F.col("id").alias("election_id")
    )
    return data.office_in_election.select("id", "election_id").join(closed, "election_id").select(
        "id", "election_id"
    )


def slates_of(data: ElectionData, contests: DataFrame) -> DataFrame:
    """Candidacies (id, oie_id) of the given contests."""
    ids = contests.select(F.col("id").alias("oie_id")).distinct()
    return (
        data.candidate_oie.where(F.col("id").isNotNull())
        .select("id", "oie_id")
        .join(ids, "oie_id")
        .select("id", "oie_id")
    )


def standard_profiles(data: ElectionData, slates: DataFrame, max_rank: int | None) -> DataFrame:
    """Stored ranking profiles of the slates' contests."""
    rankings = ballot_rankings(thin_marks(data.ballot_pref), slates, max_rank)
    return store(ranking_profiles(rankings))


def standard_votes(profiles: DataFrame) -> VoteFunction:
    def votes(state: DataFrame) -> DataFrame:
        eff = profiles.join(state.select("oie_id", "continuing"), "oie_id")
        eff = eff.select("oie_id", "weight", first_continuing("ranking", "continuing").alias("coie_id"))
        return (
            eff.where(F.col("coie_id").isNotNull())
            .groupBy("oie_id", "coie_id")
            .agg(F.sum("weight").cast("long").alias("votes"))
        )

    return votes


def _decide(votes: DataFrame, state: DataFrame, round_no: int) -> DataFrame:
    """Decision columns for one round's tally, per contest.

    Besides the per-candidacy decision, each contest's first row (by
    candidacy id) carries the contest's continuing set for the next round,
    so the next state is a filter of this table, not another aggregation.
    """
    w = Window.partitionBy("oie_id")
    t = votes.join(state.select("oie_id", "total", "n_continuing"), "oie_id")
    t = (
        t.withColumn("top", F.max("votes").over(w))
        .withColumn("low", F.min("votes").over(w))
        .withColumn("n_active", F.count(F.lit(1)).over(w))
        .withColumn("n_low", F.sum(F.when(F.col("votes") == F.col("low"), 1).otherwise(0)).over(w))
    )
    threshold = F.col("top") * 2 >= F.col("total")
    can_eliminate = (F.col("n_active") - F.col("n_low")) >= 2
    t = t.select(
        "oie_id",
        "coie_id",
        F.lit(round_no).cast("int").alias("voting_round"),
        "votes",
        "total",
        "top",
        share("votes", "total").alias("pct"),
        share("top", "total").alias("largest_pct"),
        (F.col("n_continuing") - F.col("n_active")).cast("long").alias("n_unsupported"),
        (~threshold & can_eliminate & (F.col("votes") == F.col("low"))).alias("eliminated"),
        F.when(threshold, "threshold").when(~can_eliminate, "no_majority").alias("stop_reason"),
    )
    stays = F.when(F.col("stop_reason").isNull() & ~F.col("eliminated"), F.col("coie_id"))
    first = Window.partitionBy("oie_id").orderBy("coie_id")
    return t.withColumns(
        {
            "next_continuing": F.array_sort(F.collect_list(stays).over(w)),
            "n_eliminated": F.count_if("eliminated").over(w),
            "contest_row": F.row_number().over(first) == 1,
        }
    )


def starting_state(totals: DataFrame, slates: DataFrame, contests: DataFrame) -> DataFrame:
    """Per contest: all its candidacies, how many there are, and its counted rankings."""
    slate_arrays = slates.groupBy("oie_id").agg(
        F.array_sort(F.collect_set("id")).alias("continuing"),
        F.count(F.lit(1)).alias("n_slate"),
    )
    cids = contests.select(F.col("id").alias("oie_id")).distinct()
    return (
        cids.join(slate_arrays, "oie_id", "left")
        .join(totals, "oie_id", "left")
        .select(
            "oie_id",
            F.coalesce("continuing", F.array().cast("array<bigint>")).alias("continuing"),
            F.coalesce("n_slate", F.lit(0)).cast("long").alias("n_slate"),
            F.coalesce("office_total_votes", F.lit(0)).cast("long").alias("total"),
        )
    )


def _outcome(shelf: Column) -> list[Column]:
    """What a round's rows tell about the next round."""
    going = F.col("stop_reason").isNull()
    return [
        F.count_if("contest_row").alias("counted"),
        F.count_if(F.col("contest_row") & going).alias("going"),
        F.count_if("eliminated").alias("eliminated"),
        F.collect_set(F.when(going & F.col("eliminated"), shelf)).alias("shelves"),
    ]


def run_rounds(
    votes: Transfers | VoteFunction,
    totals: DataFrame,
    slates: DataFrame,
    contests: DataFrame,
    book: SnapshotStore | None = None,
    name: str = "count",
) -> tuple[DataFrame, DataFrame]:
    """Run rounds until every contest has stopped.

    Returns (rounds, no_ballots): rounds as described in ``CountResult``,
    and the contests (oie_id, n_slate) that had no counted ranking.

    Each round is published in ``book`` as it ends, together with its number. If ``book`` has rounds of a count called ``name``,
    the count goes on from there. A round's totals are observed while it is written, so no further job asks whether to go on.
    """
    spark = totals.sparkSession
    book = book or SnapshotStore(spark, scratch_dir(spark, "rounds"))
    start_table, table = f"{name}_start", f"{name}_rounds"
    if book.committed_epoch(name) < 0:
        book.publish(replace={start_table: starting_state(totals, slates, contests)}, epoch=(name, 0))
    round_no = book.committed_epoch(name)
    start = book.read(start_table, schema=START)
    empty = (F.col("total") == 0) | (F.col("n_slate") == 0)
    shelf = votes.shelf("coie_id") if isinstance(votes, Transfers) else F.lit(0)
    if round_no == 0:
        state = start.where(~empty).select("oie_id", "continuing", "total", F.size("continuing").cast("long").alias("n_continuing"))
        going, shelves, before = not state.isEmpty(), [], None
    else:
        before = book.read(table, schema=ROUNDS).where(F.col("voting_round") == round_no - 1)
        seen = before.agg(*_outcome(shelf)).first()
        going, shelves = seen["going"], seen["shelves"]
    while going:
        if before is not None:
            state = before.where(F.col("contest_row") & F.col("stop_reason").isNull()).select(
                "oie_id", F.col("next_continuing").alias("continuing"), "total", F.size("next_continuing").cast("long").alias("n_continuing")
            )
        moved = {}
        if isinstance(votes, Transfers):
            folder, tally = votes.first(state) if before is None else votes.next(before, shelves)
            moved = {votes.name: folder}
        else:
            tally = votes(state)
        watch = Observation()
        folder = book.write(table, _decide(tally, state, round_no).observe(watch, *_outcome(shelf)))
        book.publish(append={table: folder, **moved}, epoch=(name, round_no + 1))
        seen = watch.get
        log.info("round %s: %s contests, %s eliminations, %s contests go on", round_no, *(seen[k] for k in ("counted", "eliminated", "going")))
        going, shelves = seen["going"], seen["shelves"]
        before = spark.read.schema(ROUNDS).parquet(folder)
        round_no += 1
    rounds = book.read(table, schema=ROUNDS)
    return spark.createDataFrame([], ROUNDS) if rounds is None else rounds, start.where(empty).select("oie_id", "n_slate")


def results_of(rounds: DataFrame) -> DataFrame:
    """Stored result rows from the round table."""
    return rounds.select(
        F.col("coie_id").alias("candidate_oie_id"),
        "voting_round",
        F.col("votes").alias("votesreceived"),
        F.col("pct").alias("pctvotesforoffice"),
    )


def log_of(rounds: DataFrame, no_ballots: DataFrame) -> DataFrame:
    """One row per contest and round: leading share, drops, stop reason."""
    per_round = rounds.where("contest_row").select(
        "oie_id", "voting_round", "largest_pct", "n_unsupported", "n_eliminated", "stop_reason"
    )
    empty = no_ballots.select(
        "oie_id",
        F.lit(0).cast("int").alias("voting_round"),
        F.lit(None).cast("decimal(8,5)").alias("largest_pct"),
        F.col("n_slate").cast("long").alias("n_unsupported"),
        F.lit(0).cast("long").alias("n_eliminated"),
        F.lit("no_ballots").alias("stop_reason"),
    )
    return per_round.unionByName(empty)


def final_flags_of(rounds: DataFrame, slates: DataFrame) -> DataFrame:
    """(id, eliminated_tf) for the slates' candidacies as the count ended.

    A candidacy is still continuing if it was recorded in its contest's final
    round; every other candidacy of a counted contest is eliminated.
    """
    last = rounds.groupBy("oie_id").agg(F.max("voting_round").alias("voting_round"))
    alive = rounds.join(last, ["oie_id", "voting_round"]).select(F.col("coie_id").alias("id"), F.lit(True).alias("alive"))
    return slates.join(alive, "id", "left").select(
        "id", F.col("alive").isNull().alias("eliminated_tf")
    )


def count_contests(
    data: ElectionData,
    contests: DataFrame,
    max_rank: int | None = MAX_RANK,
    mode: str = "standard",
    profiles: DataFrame | None = None,
    book: SnapshotStore | None = None,
    name: str = "count",
    votes: VoteFunction | None = None,
) -> CountResult:
    """Count the given contests (id, election_id) round by round.

    ``profiles`` are the contests' stored ranking profiles, where the caller has them already. With ``votes``, which tallies
    each round of a standard count in the caller's way, they need only ``oie_id`` and ``weight``.

    ``mode='standard'`` refuses malformed rankings; ``mode='reference'``
    counts them with join-based arithmetic (repeated ranks fan out), see
    :mod:`rankcount.plans.reference_mode`.

    The rounds go to ``book``. If that holds an unfinished standard count called ``name``, it is continued with the contests and
    rankings that it started with.
    """
    spark = contests.sparkSession
    book = book or SnapshotStore(spark, scratch_dir(spark, "count"))
    malformed = None
    if mode == "reference":
        from rankcount.plans.reference_mode import reference_profiles, reference_votes

        contests = store(contests.select("id", "election_id").distinct())
        slates = store(slates_of(data, contests))
        profiles, loose = reference_profiles(data, slates, max_rank)
        totals = store(profiles.groupBy("oie_id").agg(F.sum(F.col("weight") * F.col("fanout")).cast("long").alias("office_total_votes")))
        votes = reference_votes(profiles, loose)
    elif mode == "standard":
        given = profiles
        tables = {kind: f"{name}_{kind}" for kind in ("contests", "slates", "profiles")}
        if book.committed_epoch(name) < 0:
            folders = {tables["contests"]: book.write(tables["contests"], contests.select("id", "election_id").distinct())}
            contests = spark.read.schema(CONTESTS).parquet(folders[tables["contests"]])
            folders[tables["slates"]] = book.write(tables["slates"], slates_of(data, contests))
            slates = spark.read.schema(SLATES).parquet(folders[tables["slates"]])
            if given is None:
                folders[tables["profiles"]] = book.write(tables["profiles"], judged_profiles(data.ballot_pref, slates, max_rank))
                given = spark.read.schema(PROFILES).parquet(folders[tables["profiles"]]).where("reason IS NULL")
            first = starting_state(contest_totals(given), slates, contests)
            book.publish(replace={**folders, f"{name}_start": first}, epoch=(name, 0), drop=[f"{name}_rounds", f"{name}_held"])
        contests = book.read(tables["contests"], schema=CONTESTS)
        slates = book.read(tables["slates"], schema=SLATES)
        judged = book.read(tables["profiles"], schema=PROFILES)
        profiles = given if judged is None else judged.where("reason IS NULL").select("oie_id", "ranking", "weight")
        malformed = None if judged is None else judged.where("reason IS NOT NULL").select("ballot_id", "oie_id", "n_marks", "reason")
        totals = book.read(f"{name}_start", schema=START).where("total > 0").select("oie_id", F.col("total").alias("office_total_votes"))
        votes = votes or Transfers(book, f"{name}_held", profiles)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    rounds, no_ballots = run_rounds(votes, totals, slates, contests, book, name)
    return CountResult(
        rounds=rounds,
        results=results_of(rounds),
        log=log_of(rounds, no_ballots),
        final_flags=final_flags_of(rounds, slates),
        contests=contests,
        slates=slates,
        totals=totals,
        profiles=profiles,
        malformed=malformed,
    )


def end_count(book: SnapshotStore, name: str, **tables) -> None:
    """Publish ``tables`` and forget the loop state of the count called ``name``, so that the next one starts anew."""
    kinds = ["contests", "slates", "profiles", "start", "rounds", "held"]
    book.publish(replace=tables, epoch=(name, -1), drop=[f"{name}_{kind}" for kind in kinds])


def check_counting_allowed(data: ElectionData, election_id: int, oie_id: int | None = None) -> None:
    """Raise unless the election exists and is closed (and owns the contest)."""
    from rankcount.operators.lifecycle import tabulation_readiness

    spark = data.election.sparkSession
    if oie_id is None:
        e = data.election.where(F.col("id") == F.lit(election_id)).select("ballotingclosed").limit(1).collect()
        if not e:
            raise ValueError(f"election {election_id} does not exist")
        if e[0][0] is not True:
            raise ValueError(f"election {election_id} is open; close it before counting")
        return
    req = spark.createDataFrame([(oie_id, election_id)], "oie_id bigint, election_id bigint")
    status = tabulation_readiness(data.election, data.office_in_election, req).collect()[0]["status"]
    if status != "ok":
        raise ValueError(f"cannot count contest {oie_id} of election {election_id}: {status}")


def tabulate_all_elections(
    data: ElectionData, max_rank: int | None = MAX_RANK, mode: str = "standard", book: SnapshotStore | None = None, name: str = "count"
) -> CountResult:
    """Count every contest of every closed election."""
    return count_contests(data, closed_contests(data), max_rank, mode, book=book, name=name)


def tabulate_election(data: ElectionData, election_id: int = 1, book: SnapshotStore | None = None, name: str = "count") -> CountResult:
    """Count all contests of one closed election; fails for an open or unknown one."""
    check_counting_allowed(data, election_id)
    contests = data.office_in_election.where(F.col("election_id") == F.lit(election_id)).select("id", "election_id")
    return count_contests(data, contests, book=book, name=name)


def tabulate_contest(
    data: ElectionData, oie_id: int = 1, election_id: int = 1, book: SnapshotStore | None = None, name: str = "count"
) -> CountResult:
    """Count one contest of one closed election from round 0."""
    check_counting_allowed(data, election_id, oie_id)
    contests = data.office_in_election.where(
        (F.col("id") == F.lit(oie_id)) & (F.col("election_id") == F.lit(election_id))
    ).select("id", "election_id")
    return count_contests(data, contests, book=book, name=name)


def exhausted_by_round(count: CountResult) -> DataFrame:
    """Per contest and recorded round: total and rankings supporting no one."""
    return count.rounds.groupBy("oie_id", "voting_round").agg(
        F.first("total").alias("office_total_votes"),
        (F.first("total") - F.sum("votes")).cast("long").alias("exhausted"),
    )


def round_log(count: CountResult) -> DataFrame:
    return count.log


def contest_outcomes(count: CountResult) -> DataFrame:
    """Per counted contest: final leaders, their votes, rounds, stop reason, margin."""
    last = count.rounds.groupBy("oie_id").agg(F.max("voting_round").alias("voting_round"))
    final = count.rounds.join(last, ["oie_id", "voting_round"])
    leaders = final.groupBy("oie_id").agg(
        (F.max("voting_round") + 1).cast("int").alias("n_rounds"),
        F.first("stop_reason", ignorenulls=True).alias("stop_reason"),
        F.max("votes").alias("leader_votes"),
        F.first("total").alias("office_total_votes"),
        F.array_sort(
            F.collect_list(F.when(F.col("votes") == F.col("top"), F.col("coie_id")))
        ).alias("leaders"),
        F.max(F.when(F.col("votes") < F.col("top"), F.col("votes"))).alias("second_votes"),
    )
    log0 = count.log.where(F.col("stop_reason") == "no_ballots").select(
        "oie_id",
        F.lit(0).cast("int").alias("n_rounds"),
        F.lit("no_ballots").alias("stop_reason"),
        F.lit(None).cast("long").alias("leader_votes"),
        F.lit(0).cast("long").alias("office_total_votes"),
        F.array().cast("array<bigint>").alias("leaders"),
        F.lit(None).cast("long").alias("second_votes"),
    )
    both = leaders.unionByName(log0)
    return both.join(count.contests.select(F.col("id").alias("oie_id"), "election_id"), "oie_id").select(
        "oie_id",
        "election_id",
        "n_rounds",
        "stop_reason",
        "leaders",
        "leader_votes",
        "office_total_votes",
        (F.col("leader_votes") - F.col("second_votes")).alias("margin"),
    )


def round_transfers(count: CountResult) -> DataFrame:
    """Where the rankings of candidacies eliminated as last went next round.

    For each contest and round r >= 1: rankings whose round r-1 vote went to
    a candidacy eliminated after round r-1, grouped by that candidacy and by
    the one holding the ranking in round r (NULL when exhausted).
    """
    if count.profiles is None or "ranking" not in count.profiles.columns:
        raise ValueError("transfers need standard-mode profiles")
    sets = count.rounds.groupBy("oie_id", "voting_round").agg(
        F.array_sort(F.collect_list("coie_id")).alias("recorded"),
        F.array_sort(F.collect_list(F.when(F.col("eliminated"), F.col("coie_id")))).alias("losers"),
    )
    nxt = sets.select(
        "oie_id",
        (F.col("voting_round") - 1).alias("voting_round"),
        F.col("recorded").alias("next_recorded"),
    )
    steps = sets.join(nxt, ["oie_id", "voting_round"]).where(F.size("losers") > 0)
    steps = steps.select(
        "oie_id",
        (F.col("voting_round") + 1).cast("int").alias("voting_round"),
        "recorded",
        "losers",
        "next_recorded",
    )
    moved = count.profiles.join(steps, "oie_id").select(
        "oie_id",
        "voting_round",
        "weight",
        "losers",
        first_continuing("ranking", "recorded").alias("from_coie_id"),
        first_continuing("ranking", "next_recorded").alias("to_coie_id"),
    )
    return (
        moved.where(F.array_contains("losers", F.col("from_coie_id")))
        .groupBy("oie_id", "voting_round", "from_coie_id", "to_coie_id")
        .agg(F.sum("weight").cast("long").alias("n_ballots"))
    )


def apply_flags(candidacies: DataFrame, flags: DataFrame) -> DataFrame:
    """Candidacies with ``eliminated_tf`` replaced where ``flags`` names them."""
    f = flags.select("id", F.col("eliminated_tf").alias("_new"))
    return candidacies.join(f, "id", "left").select(
        *[
            F.coalesce("_new", "eliminated_tf").alias("eliminated_tf") if c == "eliminated_tf" else F.col(c)
            for c in candidacies.columns
        ]
    )


__all__ = [
    "CountResult",
    "apply_flags",
    "closed_contests",
    "contest_marks",
    "contest_outcomes",
    "count_contests",
    "exhausted_by_round",
    "round_log",
    "round_transfers",
    "tabulate_all_elections",
    "tabulate_contest",
    "tabulate_election",
]
