"""Counts by seat, by precinct and by stored step, and an election run from intake to report."""

import os

import pytest
from pyspark.sql import functions as F

from builders import election_data, repeat
from rankcount import jobs
from rankcount.operators import rankings
from rankcount.operators.lifecycle import check_intake_allowed
from rankcount.plans import canvass, seats, stepwise
from rankcount.plans import tabulate as tab
from rankcount.sources.schemas import SCHEMAS
from rankcount.sources.store import SnapshotStore


def with_seats(spark, data, quantity):
    return data.replace(office_in_election=spark.createDataFrame([(1, 1, 1, quantity)], SCHEMAS["office_in_election"]))


def seat_rows(spark, ballots, quantity, letters="ABC"):
    data, ids = election_data(spark, {1: list(letters)}, ballots)
    names = {v: k[1] for k, v in ids.items()}
    rows = seats.contest_seat_counts(with_seats(spark, data, quantity)).collect()
    return {(r["count_no"], r["voting_round"], names[r["candidate_oie_id"]]): (r["votesreceived"], r["seated"]) for r in rows}


def test_second_seat_is_counted_without_the_first(spark):
    ballots = repeat(6, "AB", 1) + repeat(2, "B", 10) + repeat(3, "C", 20)
    assert seat_rows(spark, ballots, 2) == {
        (1, 0, "A"): (6, True),
        (1, 0, "B"): (2, False),
        (1, 0, "C"): (3, False),
        (2, 0, "B"): (8, True),
        (2, 0, "C"): (3, False),
    }


def test_tied_leaders_need_seats_for_all(spark):
    ballots = repeat(3, "A", 1) + repeat(3, "B", 10)
    assert seat_rows(spark, ballots, 1) == {(1, 0, "A"): (3, False), (1, 0, "B"): (3, False)}
    assert seat_rows(spark, ballots, 3) == {(1, 0, "A"): (3, True), (1, 0, "B"): (3, True)}  # nobody supports C


def test_seats_fall_back_to_positions_and_one(spark):
    contests = spark.createDataFrame([(1, 1, 1, None), (2, 2, 1, 0), (3, 9, 1, None), (4, 1, 1, 2)], SCHEMAS["office_in_election"])
    offices = spark.createDataFrame([(1, "a", None, None, 1, 3, None), (2, "b", None, None, 1, 0, None)], SCHEMAS["office"])
    assert dict(seats.contest_seats(contests, offices).collect()) == {1: 3, 2: 1, 3: 1, 4: 2}


def test_precincts_add_up_to_the_count(spark):
    data, _ = election_data(spark, {1: ["A", "B", "C"]}, repeat(4, "AB", 1) + repeat(3, "BA", 10) + repeat(2, "C", 20))
    missing = data.ballot.where("id <> 20").withColumn("precinctinfo", F.when(F.col("id") > 2, "p ").otherwise("P"))
    rows = canvass.precinct_canvass(data.replace(ballot=missing)).collect()
    got = {(r["voting_round"], r["precinctinfo"], r["candidate_oie_id"]): r["n_ballots"] for r in rows}
    assert got == {
        (0, "P", 101): 2,
        (0, "p ", 101): 2,
        (0, "p ", 102): 3,
        (0, "p ", 103): 1,
        (0, None, 103): 1,
        (1, "P", 101): 2,
        (1, "p ", 101): 2,
        (1, "p ", 102): 3,
        (1, "p ", None): 1,
        (1, None, None): 1,
    }


def test_stopped_count_goes_on_at_the_next_step(spark, scratch):
    contests = {1: ["A", "B", "C", "D"], 2: ["X", "Y"]}
    data, ids = election_data(spark, contests, repeat(4, "ABC", 1) + repeat(3, "BCA", 10) + repeat(2, "CBA", 20))
    stale = data.replace(candidate_oie=data.candidate_oie.withColumn("eliminated_tf", F.lit(True)))
    steps = 0
    while stepwise.take_step(SnapshotStore(spark, scratch), stale):  # a new store object each time, as after a restart
        steps += 1
    assert steps == 1 + 4 + 3
    store = SnapshotStore(spark, scratch)
    stored = store.read("tabulationresult").select(*tab.RESULT_COLUMNS).collect()
    assert sorted(stored) == sorted(tab.tabulate_all_elections(data).results.collect())
    rows = {r["id"]: tuple(r)[1:] for r in stepwise.counted_candidacies(store).collect()}
    a, b, c, d = (ids[(1, x)] for x in "ABCD")
    assert rows == {
        a: (False, 1, 4),
        b: (False, 1, 5),
        c: (True, 0, 2),
        d: (True, None, None),
        ids[(2, "X")]: (True, None, None),
        ids[(2, "Y")]: (True, None, None),
    }


@pytest.mark.parametrize("closed, election, reason", [(True, 1, "closed"), (False, 7, "unknown")])
def test_election_that_takes_no_ballots_is_not_run(spark, closed, election, reason):
    data, _ = election_data(spark, {1: ["A"]}, repeat(1, "A", 1), closed=closed)
    with pytest.raises(ValueError, match=reason):
        check_intake_allowed(data.election, data.office_in_election, data.candidate_oie, election)


def test_run_election_counts_old_and_new_ballots(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    report = jobs.run_election(spark, folder, 2, scratch)
    store = SnapshotStore(spark, scratch)
    old = jobs.ballot_rankings(spark, folder).groupBy("oie_id").count()
    new = store.read("intake_marks").where("preference_num = 1").groupBy("oie_id").count()
    assert new.count() > 0
    contests = spark.read.parquet(os.path.join(folder, "office_in_election.parquet"))
    assert new.join(contests.where("election_id = 2"), new["oie_id"] == contests["id"], "left_anti").isEmpty()
    expected = {r[0]: r[1] for r in old.unionByName(new).groupBy("oie_id").agg(F.sum("count")).collect()}
    candidacies = spark.read.parquet(os.path.join(folder, "candidate_oie.parquet"))
    after = rankings.ballot_rankings(store.read("ballot_pref"), candidacies).groupBy("oie_id").count()
    assert {r[0]: r[1] for r in after.collect()} == expected
    assert store.read("election").where("id = 2").first()["ballotingclosed"]
    assert report.where("initialroundvotes IS NOT NULL").count() > 0
    with pytest.raises(ValueError, match="closed"):
        jobs.run_election(spark, folder, 2, scratch)
