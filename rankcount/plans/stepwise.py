"""A count taken one stored step at a time.

The first step resets the closed elections' contests. Then each round takes four steps: drop
candidacies without votes, record the tally, end contests whose leader has enough, and drop
those tied for last. A step reads what earlier steps stored and publishes its own tables and its
number together, so a stopped count goes on with the next step and repeats none.

Besides the candidacies and results, the store holds ``count_profiles`` (distinct rankings),
``count_open`` (contests still being counted) and ``count_tally`` (the current round's votes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcount.functions.expressions import share
from rankcount.functions.ids import assign_consecutive
from rankcount.functions.lineage import store as keep
from rankcount.operators import lifecycle, steps
from rankcount.operators.rankings import contest_totals, stored_continuing
from rankcount.plans.tabulate import RESULT_COLUMNS, apply_flags, closed_contests, slates_of, standard_profiles, standard_votes
from rankcount.sources.schemas import MAX_RANK, RESULT_SCHEMA
from rankcount.sources.store import SnapshotStore
from rankcount.sources.tables import ElectionData

COUNT = "count_steps"


def number_results(store: SnapshotStore, rows: DataFrame) -> DataFrame:
    """Result rows with ids above the largest that the store holds."""
    stored = store.read("tabulationresult")
    top = 0 if stored is None else stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    return assign_consecutive(rows, [F.col("candidate_oie_id")], int(top) + 1, "id").select("id", *RESULT_COLUMNS)


def reset(store: SnapshotStore, data: ElectionData) -> None:
    """Open every contest of a closed election: flags cleared, earlier results removed."""
    contests = closed_contests(data)
    ids = contests.select(F.col("id").alias("oie_id"))
    profiles = standard_profiles(data, slates_of(data, contests), MAX_RANK)
    totals = ids.join(contest_totals(profiles), "oie_id", "left")
    results = store.read("tabulationresult")
    if results is None:
        results = store.spark.createDataFrame([], RESULT_SCHEMA)
    store.publish(
        replace={
            "candidate_oie": lifecycle.reset_flags(data.candidate_oie, ids),
            "tabulationresult": lifecycle.drop_results(results, data.candidate_oie, ids).select("id", *RESULT_COLUMNS),
            "count_profiles": profiles,
            "count_open": totals.select("oie_id", F.coalesce("office_total_votes", F.lit(0)).alias("office_total_votes")),
        },
        epoch=(COUNT, 0),
    )


def drop_unsupported(store: SnapshotStore, step: int) -> None:
    """Tally the open contests and eliminate their candidacies without votes."""
    candidacies, contests = store.read("candidate_oie"), store.read("count_open")
    votes = standard_votes(store.read("count_profiles"))
    state = stored_continuing(candidacies).join(contests.select("oie_id"), "oie_id", "left_semi")
    tally = keep(
        votes(state)
        .join(contests, "oie_id")
        .select(
            "oie_id",
            "coie_id",
            F.col("votes").alias("numvotes"),
            share("votes", "office_total_votes").alias("pcteffectiveballots"),
            "office_total_votes",
        )
    )
    flags = steps.eliminate_unsupported(candidacies, tally, contests)
    store.publish(replace={"candidate_oie": apply_flags(candidacies, flags), "count_tally": tally}, epoch=(COUNT, step))


def record_round(store: SnapshotStore, step: int, round_no: int) -> None:
    """Add the tally to the stored results."""
    rows = number_results(store, steps.round_snapshot(store.read("count_tally"), round_no))
    store.publish(append={"tabulationresult": rows}, epoch=(COUNT, step))


def end_decided(store: SnapshotStore, step: int) -> None:
    """Close contests whose leader reaches the threshold, or in which nobody has votes."""
    undecided = steps.leader_share(store.read("count_tally")).where(~F.col("threshold_met"))
    store.publish(replace={"count_open": store.read("count_open").join(undecided, "oie_id", "left_semi")}, epoch=(COUNT, step))


def drop_last(store: SnapshotStore, step: int) -> None:
    """Eliminate those tied for last; close contests where fewer than two would remain."""
    candidacies, contests = store.read("candidate_oie"), store.read("count_open")
    tally = store.read("count_tally").join(contests, "oie_id", "left_semi")
    going = steps.last_place(tally).where("can_eliminate")
    store.publish(
        replace={
            "candidate_oie": apply_flags(candidacies, steps.eliminate_last(candidacies, tally)),
            "count_open": contests.join(going, "oie_id", "left_semi"),
        },
        epoch=(COUNT, step),
    )


def take_step(store: SnapshotStore, data: ElectionData) -> bool:
    """Take the count's next step; returns False, and does nothing, once every contest has ended."""
    step = store.committed_epoch(COUNT) + 1
    if step == 0:
        reset(store, data)
        return True
    if store.read("count_open").isEmpty():
        return False
    round_no, part = divmod(step - 1, 4)
    if part == 0:
        drop_unsupported(store, step)
    elif part == 1:
        record_round(store, step, round_no)
    elif part == 2:
        end_decided(store, step)
    else:
        drop_last(store, step)
    return True


def counted_candidacies(store: SnapshotStore) -> DataFrame:
    """Candidacies as stored, with the last round recorded for each and its votes there."""
    last = store.read("tabulationresult").groupBy(F.col("candidate_oie_id").alias("id")).agg(
        F.max(F.struct("voting_round", "votesreceived")).alias("_last")
    )
    return store.read("candidate_oie").join(last, "id", "left").select(
        "id", "eliminated_tf", F.col("_last.voting_round").alias("last_round"), F.col("_last.votesreceived").alias("last_votes")
    )
