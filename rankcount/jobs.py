"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Every function here reads the stored tables below ``folder`` and returns a
DataFrame; none collects rows to the driver.  Jobs that publish something
(results, flags, ballots) also take a ``store_root`` naming the snapshot store
to publish to; without one they publish to a fresh folder below the session's
checkpoint folder, which is shared storage on a cluster.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcount.functions.ids import assign_consecutive
from rankcount.functions.lineage import cut, scratch_dir
from rankcount.functions.lineage import store as store_table
from rankcount.operators import analytics, count_audit, extract, history, integrity, intake, lifecycle, merge, rankings, rehearsal, reports, steps
from rankcount.operators import head_to_head as pairs
from rankcount.operators.batches import append_batch, seed_store
from rankcount.plans import canvass, seats, stepwise, views, what_if
from rankcount.plans import tabulate as tab
from rankcount.sources.schemas import FIRST_VOTER_ID, MAX_RANK, SCHEMAS, STORED_TABLES
from rankcount.sources.store import SnapshotStore
from rankcount.sources.tables import ElectionData, load_election_data, load_feed, load_stored_counts, publish_folder, table_path


def _data(spark: SparkSession, folder: str, store: SnapshotStore | None = None) -> ElectionData:
    """The tables of ``folder``, each replaced by the store's current one where the store holds it."""
    d = load_election_data(spark, folder)
    if store is None:
        return d
    m = store.manifest()
    return d.replace(**{name: store.read(name, m) for name in STORED_TABLES if name in m.tables})


def _rankings(d: ElectionData, max_rank: int | None = MAX_RANK) -> DataFrame:
    return rankings.ballot_rankings(rankings.thin_marks(d.ballot_pref), d.candidate_oie, max_rank)


def _store(spark: SparkSession, store_root: str | None, name: str) -> SnapshotStore:
    return SnapshotStore(spark, store_root or scratch_dir(spark, name))


def _election_contests(d: ElectionData, election_id: int) -> DataFrame:
    return d.office_in_election.where(F.col("election_id") == F.lit(election_id)).select(F.col("id").alias("oie_id"))


def _publish_flags(store: SnapshotStore, d: ElectionData, flags: DataFrame) -> DataFrame:
    """Publish the candidacies with new elimination flags; return ids and flags as stored."""
    table = d.candidate_oie.drop("eliminated_tf").join(flags, "id", "left").select(*d.candidate_oie.columns)
    store.publish(replace={"candidate_oie": table})
    return store.read("candidate_oie").select("id", "eliminated_tf")


def _publish_table(store: SnapshotStore, name: str, rows: DataFrame) -> DataFrame:
    store.publish(replace={name: rows})
    return store.read(name)


# -- counting -----------------------------------------------------------------


def publish_count(store: SnapshotStore, d: ElectionData, count: tab.CountResult, name: str = "count") -> None:
    """Replace the counted contests' stored results and flags, in one publish.

    Rows of other contests are kept as stored; new rows get ids above the
    largest stored id. Refused rankings are published beside them, and the count called ``name`` is over.
    """
    stored = store.read("tabulationresult")
    counted = count.contests.select(F.col("id").alias("oie_id"))
    new = count.results
    if stored is None:
        keep = None
        base = 0
    else:
        keep = lifecycle.drop_results(stored, d.candidate_oie, counted)
        base = stored.agg(F.coalesce(F.max("id"), F.lit(0))).collect()[0][0]
    numbered = assign_consecutive(new, [F.col("candidate_oie_id"), F.col("voting_round")], int(base) + 1, "id")
    rows = numbered.select("id", *tab.RESULT_COLUMNS)
    table = rows if keep is None else keep.select("id", *tab.RESULT_COLUMNS).unionByName(rows)
    cands = store.read("candidate_oie")
    cands = d.candidate_oie if cands is None else cands
    flags = cut(tab.apply_flags(cands, count.final_flags))
    refused = {}
    if count.malformed is not None:
        earlier = store.read("malformed_rankings")
        others = [] if earlier is None else [earlier.join(counted, "oie_id", "left_anti")]
        refused = {"malformed_rankings": reduce(DataFrame.unionByName, others, count.malformed)}
    tab.end_count(store, name, tabulationresult=table, candidate_oie=flags, **refused)


def tabulate_all_elections(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Count every contest of every closed election and publish the results.

    If ``store_root`` has a count of all elections that was stopped, this one goes on with its next round.
    """
    store, name = _store(spark, store_root, "count"), "count_of_all"
    d = _data(spark, folder, store)
    count = tab.tabulate_all_elections(d, book=store, name=name)
    publish_count(store, d, count, name)
    return count.results


def tabulate_election(spark: SparkSession, folder: str, election_id: int = 1, store_root: str | None = None) -> DataFrame:
    """Count all contests of one closed election, going on with a stopped count; fails for an open or unknown one."""
    store, name = _store(spark, store_root, "count"), f"count_of_election_{election_id}"
    d = _data(spark, folder, store)
    count = tab.tabulate_election(d, election_id, store, name)
    publish_count(store, d, count, name)
    return count.results


def tabulate_contest(
    spark: SparkSession, folder: str, oie_id: int = 1, election_id: int = 1, store_root: str | None = None
) -> DataFrame:
    """Count one contest of one closed election from round 0, or go on with a stopped count of it."""
    store, name = _store(spark, store_root, "count"), f"count_of_contest_{oie_id}"
    d = _data(spark, folder, store)
    count = tab.tabulate_contest(d, oie_id, election_id, store, name)
    publish_count(store, d, count, name)
    return count.results


def tabulate_reference_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Count closed elections, counting malformed rankings with join-based arithmetic."""
    return tab.tabulate_all_elections(_data(spark, folder), MAX_RANK, "reference").results


def tabulate_uncapped(spark: SparkSession, folder: str) -> DataFrame:
    """Count closed elections reading every rank."""
    return tab.tabulate_all_elections(_data(spark, folder), None).results


def round_log(spark: SparkSession, folder: str) -> DataFrame:
    return tab.tabulate_all_elections(_data(spark, folder)).log


def exhausted_by_round(spark: SparkSession, folder: str) -> DataFrame:
    return tab.exhausted_by_round(tab.tabulate_all_elections(_data(spark, folder)))


def round_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return tab.round_transfers(tab.tabulate_all_elections(_data(spark, folder)))


def contest_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return tab.contest_outcomes(tab.tabulate_all_elections(_data(spark, folder)))


def recount_contests(
    spark: SparkSession, folder: str, oie_ids: list[int] | None = None, store_root: str | None = None
) -> DataFrame:
    """Count everything, then recount the listed contests (default: odd ids of
    election 1) from stale flags, and return the whole stored result."""
    store = _store(spark, store_root, "recount")
    d = _data(spark, folder, store)
    if store.read("tabulationresult") is None:
        publish_count(store, d, tab.tabulate_all_elections(d))
    if oie_ids is None:
        contests = d.office_in_election.where((F.col("election_id") == 1) & (F.col("id") % 2 == 1)).select(
            "id", "election_id"
        )
    else:
        contests = d.office_in_election.where(F.col("id").isin(list(oie_ids))).select("id", "election_id")
    stale = d.replace(candidate_oie=store.read("candidate_oie"))
    recount = tab.count_contests(stale, tab.closed_contests(stale).join(contests.select("id"), "id"))
    publish_count(store, stale, recount)
    return store.read("tabulationresult").select(*tab.RESULT_COLUMNS)


def contest_seat_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fill every seat of closed elections' contests, counting again without those already seated."""
    return seats.contest_seat_counts(_data(spark, folder))


def count_in_steps(
    spark: SparkSession, folder: str, max_steps: int | None = None, store_root: str | None = None
) -> DataFrame:
    """Count closed elections in stored steps, from wherever the store's count stopped.

    Stops after ``max_steps`` if given. Returns the candidacies as stored, with the last round
    recorded for each.
    """
    store = _store(spark, store_root, "steps")
    d = _data(spark, folder, store)
    taken = 0
    while taken != max_steps and stepwise.take_step(store, d):
        taken += 1
    return stepwise.counted_candidacies(store)


def precinct_canvass(spark: SparkSession, folder: str) -> DataFrame:
    """Every round of every count by precinct, exhausted ballots included."""
    return canvass.precinct_canvass(_data(spark, folder))


def results_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Every contest as it stood after each day of voting, and since when its outcome was settled."""
    return what_if.results_by_day(_data(spark, folder))


def withdrawal_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Who would have led each contest if one of its candidacies had withdrawn."""
    return what_if.withdrawal_effects(_data(spark, folder))


# -- current tally under stored flags --------------------------------------------


def effective_ballots(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return rankings.effective_ballots(_rankings(d), d.candidate_oie)


def contest_totals(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.contest_totals(_rankings(_data(spark, folder)))


def tally(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Current votes per candidacy under the stored flags, those of the store if one is given."""
    store = None if store_root is None else SnapshotStore(spark, store_root)
    return rankings.current_tally(_data(spark, folder, store))


def eliminate_unsupported(
    spark: SparkSession, folder: str, oie_ids: list[int] | None = None, store_root: str | None = None
) -> DataFrame:
    """Eliminate candidacies without votes and publish the flags."""
    store = _store(spark, store_root, "flags")
    d = _data(spark, folder, store)
    req = _election_contests(d, 1) if oie_ids is None else spark.createDataFrame([(i,) for i in oie_ids], "oie_id bigint")
    return _publish_flags(store, d, steps.eliminate_unsupported(d.candidate_oie, rankings.current_tally(d), req))


def leader_share(spark: SparkSession, folder: str) -> DataFrame:
    return steps.leader_share(rankings.current_tally(_data(spark, folder)))


def last_place(spark: SparkSession, folder: str) -> DataFrame:
    return steps.last_place(rankings.current_tally(_data(spark, folder)))


def eliminate_last(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Eliminate everyone tied for last where two or more remain and publish the flags."""
    store = _store(spark, store_root, "flags")
    d = _data(spark, folder, store)
    return _publish_flags(store, d, steps.eliminate_last(d.candidate_oie, rankings.current_tally(d)))


def round_snapshot(spark: SparkSession, folder: str, round_no: int = 0, store_root: str | None = None) -> DataFrame:
    """Append the current tally to the stored results as round ``round_no``."""
    store = _store(spark, store_root, "rounds")
    d = _data(spark, folder, store)
    rows = cut(steps.round_snapshot(rankings.current_tally(d), round_no, tab.closed_contests(d)))
    store.publish(append={"tabulationresult": stepwise.number_results(store, rows)})
    return rows


def tabulation_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Readiness of each contest paired with its own election and with the next id."""
    d = _data(spark, folder)
    c = d.office_in_election.where(F.col("id").isNotNull() & F.col("election_id").isNotNull())
    req = c.select(F.col("id").alias("oie_id"), "election_id").unionByName(
        c.select(F.col("id").alias("oie_id"), (F.col("election_id") + 1).alias("election_id"))
    )
    return lifecycle.tabulation_readiness(d.election, d.office_in_election, req)


def reset_contests(
    spark: SparkSession, folder: str, oie_ids: list[int] | None = None, store_root: str | None = None
) -> DataFrame:
    """Reinstate the contests' candidacies and drop their stored results, in one publish."""
    store = _store(spark, store_root, "flags")
    d = _data(spark, folder, store)
    req = _election_contests(d, 1) if oie_ids is None else spark.createDataFrame([(i,) for i in oie_ids], "oie_id bigint")
    tables = {"candidate_oie": lifecycle.reset_flags(d.candidate_oie, req)}
    stored = store.read("tabulationresult")
    if stored is not None:
        tables["tabulationresult"] = lifecycle.drop_results(stored, d.candidate_oie, req).select("id", *tab.RESULT_COLUMNS)
    store.publish(replace=tables)
    return store.read("candidate_oie").select("id", "eliminated_tf")


# -- rankings -----------------------------------------------------------------


def ballot_rankings(spark: SparkSession, folder: str) -> DataFrame:
    return _rankings(_data(spark, folder))


def ranking_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.ranking_profiles(_rankings(_data(spark, folder)))


def malformed_rankings(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The rankings that counting refuses, written to a quarantine table."""
    store = _store(spark, store_root, "quarantine")
    d = _data(spark, folder, store)
    return _publish_table(store, "malformed_rankings", rankings.malformed_rankings(rankings.thin_marks(d.ballot_pref), d.candidate_oie))


def ranking_depth(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return analytics.ranking_depth(_rankings(d), d.candidate_oie)


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Every two candidacies of a contest by how many voters prefer each."""
    d = _data(spark, folder)
    return pairs.head_to_head(store_table(rankings.ranking_profiles(_rankings(d))), d.candidate_oie)


def unmarked_contests(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return analytics.unmarked_contests(d.office_in_election, d.candidate_oie, _rankings(d))


# -- reports ------------------------------------------------------------------


def contest_slates(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return reports.contest_slates(d.office, d.office_in_election, d.candidate_oie, d.candidate)


def office_localities(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return reports.office_localities(d.office, d.city, d.county, d.state_area)


def results_pivot(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return reports.results_pivot(d, tab.tabulate_all_elections(d).results)


def results_pivot_all_rounds(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return reports.results_pivot(d, tab.tabulate_all_elections(d).results, rounds=None)


def election_results(
    spark: SparkSession, folder: str, election_id: int = 1, store_root: str | None = None
) -> DataFrame:
    """One election's rounds side by side: the stored results if the store holds any, else a fresh count."""
    store = _store(spark, store_root, "report")
    d = _data(spark, folder, store)
    stored = store.read("tabulationresult")
    results = tab.tabulate_all_elections(d).results if stored is None else stored.select(*tab.RESULT_COLUMNS)
    return reports.election_results(reports.results_pivot(d, results), election_id)


def stored_results_report(spark: SparkSession, folder: str) -> DataFrame:
    """The latest stored count of every contest, rounds side by side, without counting again."""
    d = _data(spark, folder)
    return reports.results_pivot(d, history.latest_results(*load_stored_counts(spark, folder), d.candidate_oie))


def results_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored count beside the one before it, and whether its outcome changed."""
    return history.results_history(*load_stored_counts(spark, folder))


def audit_stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored counts that break the counting rules, found without ballots."""
    return count_audit.audit_stored_counts(*load_stored_counts(spark, folder), _data(spark, folder).candidate_oie)


def candidate_standings(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    count = tab.tabulate_all_elections(d)
    return reports.candidate_standings(d, tab.contest_outcomes(count), tab.closed_contests(d))


# -- ballots ------------------------------------------------------------------


def first_choice_by_precinct(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return analytics.first_choice_by_precinct(_rankings(d), d.ballot)


def turnout_by_precinct_day(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.turnout_by_precinct_day(_data(spark, folder).ballot)


def late_ballots(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return analytics.late_ballots(_rankings(d), d.office_in_election, d.election, d.ballot)


def repeat_voters(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.repeat_voters(_data(spark, folder).ballot)


def blank_ballots(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return analytics.blank_ballots(d.ballot, d.ballot_pref)


def election_summary(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return analytics.election_summary(
        d.election,
        d.office_in_election,
        d.candidate_oie,
        _rankings(d),
        rankings.malformed_rankings(rankings.thin_marks(d.ballot_pref), d.candidate_oie),
    )


def approx_distinct_voters(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return analytics.approx_distinct_voters(_rankings(d), d.office_in_election, d.ballot)


# -- integrity ----------------------------------------------------------------


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return _data(spark, folder).tables()


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_primary_keys(_tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_foreign_keys(_tables(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_unique_keys(_tables(spark, folder))


def check_office_locality(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_office_locality(_data(spark, folder).office)


def check_candidate_type(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_candidate_type(_data(spark, folder).candidate_oie)


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_required(_tables(spark, folder))


def check_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_lengths(_tables(spark, folder))


def integrity_report(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Every violation of the current tables, written as a table."""
    store = _store(spark, store_root, "integrity")
    return _publish_table(store, "integrity_violations", integrity.integrity_report(_data(spark, folder, store).tables()))


def load_election_data_job(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Load every table under its schema and defaults, validate, publish a snapshot.

    Rows repeated exactly are kept once. Returns per table its kept rows and how many of them
    break an integrity rule. Those stay in the snapshot; violations are written beside it.
    """
    store = _store(spark, store_root, "snapshot")
    folders = {name: store.write(name, df.dropDuplicates()) for name, df in _data(spark, folder).tables().items()}
    tables = {name: spark.read.schema(SCHEMAS[name]).parquet(path) for name, path in folders.items()}
    store.publish(replace={**folders, "integrity_violations": integrity.integrity_report(tables)})
    violations = store.read("integrity_violations")
    return reduce(DataFrame.unionByName, [integrity.violating_rows(name, rows, violations) for name, rows in tables.items()])


def list_cities(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the city table as JSON lines and return it read back."""
    d = _data(spark, folder)
    target = out or scratch_dir(spark, "cities")
    d.city.write.mode("errorifexists").option("ignoreNullFields", "false").json(target)
    return spark.read.schema(SCHEMAS["city"]).json(target)


def close_election(spark: SparkSession, folder: str, election_id: int = 2, store_root: str | None = None) -> DataFrame:
    """Close an election to intake and publish the election table."""
    store = _store(spark, store_root, "elections")
    return _publish_table(store, "election", lifecycle.close_election(_data(spark, folder, store).election, election_id))


def extract_election(spark: SparkSession, folder: str, election_id: int = 1, target: str | None = None) -> DataFrame:
    """Write one election with all that belongs to it to the new folder ``target``; return ``table_name, id`` of its rows.

    The folder is a complete smaller database: every job can run on it. It appears complete or not at all.
    """
    d = load_election_data(spark, folder)
    if d.election.where(F.col("id") == F.lit(election_id)).isEmpty():
        raise ValueError(f"no election {election_id}")
    runs, results = load_stored_counts(spark, folder)
    tables = extract.extract_election(d.tables() | {"count_run": runs, "count_result": results}, election_id)
    target = target or scratch_dir(spark, "extract")
    publish_folder(spark, tables, target)
    ids = (spark.read.schema("id long").parquet(table_path(target, name)).select(F.lit(name).alias("table_name"), "id") for name in tables)
    return reduce(DataFrame.unionByName, ids)


# -- intake -------------------------------------------------------------------


def _feed_status(spark: SparkSession, folder: str, store: SnapshotStore | None = None):
    d = _data(spark, folder, store)
    feed = intake.dedupe_ballot_feed(intake.with_feed_order(load_feed(spark, folder)))
    status = intake.contest_intake_status(d.election, d.office_in_election, d.candidate_oie)
    return d, feed, status


def intake_readiness(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return lifecycle.intake_readiness(d.election, d.office_in_election, d.candidate_oie)


def rank_preferences(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return intake.rank_preferences(d.ballot_pref, d.candidate_oie)


def dedupe_ballot_feed(spark: SparkSession, folder: str) -> DataFrame:
    return intake.dedupe_ballot_feed(intake.with_feed_order(load_feed(spark, folder)))


def feed_rejections(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The feed's refused records, written to a quarantine table."""
    store = _store(spark, store_root, "quarantine")
    _, feed, status = _feed_status(spark, folder, store)
    return _publish_table(store, "refused_feed_records", intake.feed_rejections(feed, status))


def _take_in(
    spark: SparkSession,
    folder: str,
    store: SnapshotStore,
    precinct: str | None = None,
    stamp: dt.datetime | None = None,
    election_id: int | None = None,
) -> None:
    """Append the feed's accepted records that the store has not taken before, of one election if given."""
    d, feed, status = _feed_status(spark, folder, store)
    if election_id is not None:
        feed = feed.join(_election_contests(d, election_id), "oie_id", "left_semi")
    taken = store.read("intake_marks")
    if taken is not None:
        keys = taken.select(F.col("feed_ballot_id").alias("ballot_id"), "oie_id").distinct()
        feed = feed.join(keys, ["ballot_id", "oie_id"], "left_anti")
    append_batch(store, d, folder, feed, status, precinct, stamp)


def record_ballots(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Take in the feed, each ballot with its own precinct and time.

    Returns the marks taken in: feed ballot, contest, candidacy, position.
    """
    store = _store(spark, store_root, "ballots")
    _take_in(spark, folder, store)
    return store.read("intake_marks")


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    d, feed, status = _feed_status(spark, folder)
    return intake.assign_ids(intake.accepted_records(feed, status), d.ballot)


def append_ballots(
    spark: SparkSession,
    folder: str,
    precinct: str = "Precinct 031-A",
    stamp: dt.datetime = dt.datetime(2026, 12, 15, 20, 0, 0),
    store_root: str | None = None,
) -> DataFrame:
    """Append the feed's accepted ballots and marks; return the ballot table after."""
    store = _store(spark, store_root, "ballots")
    _take_in(spark, folder, store, precinct, stamp)
    return store.read("ballot")


def merge_ballots(store: SnapshotStore, d: ElectionData, ballots: DataFrame, marks: DataFrame) -> DataFrame:
    """Merge delivered ballots and marks, ids included, into those of ``store``; return what became of each ballot.

    Ballots are added with all their marks or not at all, and stored rows never change. Refused ballots and marks go to
    ``refused_delivery`` with the reason. A second delivery adds nothing.
    """
    ballots, marks = (store_table(rows.dropDuplicates(["id"])) for rows in (ballots, marks))
    held = {name: store.read(name) for name in ("ballot", "ballot_pref")}
    judged = store_table(merge.judge_delivery(ballots, marks, held["ballot"], held["ballot_pref"], d.candidate_oie))
    added = judged.where("status = 'added'").select(F.col("ballot_id"))
    orphans = marks.join(judged.select("ballot_id"), "ballot_id", "left_anti")
    refused = judged.where("status IN ('invalid', 'clash')").select("ballot_id", "status")
    new_marks = marks.join(added, "ballot_id", "left_semi").join(held["ballot_pref"].select("id"), "id", "left_anti")
    reasons = [
        refused.select("ballot_id", F.lit(None).cast("long").alias("mark_id"), F.col("status").alias("reason")),
        marks.join(refused, "ballot_id").select("ballot_id", F.col("id").alias("mark_id"), F.col("status").alias("reason")),
        orphans.select("ballot_id", F.col("id").alias("mark_id"), F.lit("no_ballot").alias("reason")),
    ]
    store.publish(
        append={
            "ballot": ballots.join(added.withColumnRenamed("ballot_id", "id"), "id", "left_semi").select(*SCHEMAS["ballot"].names),
            "ballot_pref": new_marks.select(*SCHEMAS["ballot_pref"].names),
            "refused_delivery": reduce(DataFrame.unionByName, reasons),
        }
    )
    return judged


def simulate_ballots(
    spark: SparkSession,
    folder: str,
    election_id: int = 2,
    num_votes: int = 20_000,
    precinct: str = "precinct A",
    seed: int = 1,
    stamp: dt.datetime | None = None,
    store_root: str | None = None,
) -> DataFrame:
    """Append random ballots for an open election, to rehearse intake and counting; return their marks.

    Every ballot ranks all candidacies of the election. ``stamp`` is the ballots' cast time, by default the current time. Fails, and
    writes nothing, unless ``num_votes`` is 1 or more and the election exists, is open and has a candidacy.
    """
    if num_votes is None or num_votes < 1:
        raise ValueError("num_votes must be 1 or more")
    store = _store(spark, store_root, "rehearsal")
    d = _data(spark, folder, store)
    lifecycle.check_intake_allowed(d.election, d.office_in_election, d.candidate_oie, election_id)
    seed_store(store, folder)
    ballot = store.top("ballot", ["id", "voter_id"])
    mark = store.top("ballot_pref", ["id", "ballot_id"])
    first = max(ballot["id"], mark.get("ballot_id", 0))
    marks = rehearsal.random_marks(d.candidate_oie, _election_contests(d, election_id), num_votes, seed)
    per_ballot = marks.where("nth = 1").agg(F.max("place")).first()[0]
    ids = marks.select(
        ((F.col("nth") - 1) * per_ballot + F.col("place") + mark["id"]).alias("id"),
        (F.col("nth") + first).alias("ballot_id"),
        "oie_id",
        "candidate_oie_id",
        "preference_num",
    )
    voter = max(ballot["voter_id"], FIRST_VOTER_ID - 1)
    time = F.localtimestamp() if stamp is None else F.lit(stamp).cast("timestamp_ntz")
    ballots = spark.range(1, num_votes + 1).select(
        (F.col("id") + first).alias("id"), (F.col("id") + voter).alias("voter_id"), F.lit(precinct).alias("precinctinfo"), time.alias("cast_timestamp")
    )
    store.publish(
        append={"ballot": ballots, "ballot_pref": ids.select("id", "ballot_id", "preference_num", "candidate_oie_id")},
        tops={"ballot": {"id": first + num_votes, "voter_id": voter + num_votes}, "ballot_pref": {"id": mark["id"] + num_votes * per_ballot}},
    )
    return ids.drop("id")


def election_views(
    spark: SparkSession, folder: str, query: str = views.VOTES_BESIDE_REPORT_SQL, store_root: str | None = None
) -> DataFrame:
    """Count closed elections, then answer a ``SELECT`` over the tables and the views ``vEffectiveBallot`` and ``vResultsPivot``.

    The names stay in the session, for further queries with ``spark.sql``.
    """
    store = _store(spark, store_root, "views")
    tabulate_all_elections(spark, folder, store.root)
    views.create_views(_data(spark, folder, store), store.read("tabulationresult").select(*tab.RESULT_COLUMNS))
    return spark.sql(query)


def run_election(spark: SparkSession, folder: str, election_id: int = 2, store_root: str | None = None) -> DataFrame:
    """Take in an election's arriving ballots, close it, count all its ballots and report the rounds.

    Fails, and writes nothing, unless the election exists, is open and has a candidacy.
    """
    store = _store(spark, store_root, "election")
    d = _data(spark, folder, store)
    lifecycle.check_intake_allowed(d.election, d.office_in_election, d.candidate_oie, election_id)
    _take_in(spark, folder, store, election_id=election_id)
    close_election(spark, folder, election_id, store.root)
    tabulate_election(spark, folder, election_id, store.root)
    return election_results(spark, folder, election_id, store.root)
