"""Ballots that come from elsewhere or are drawn at random, numbers kept in the store, and SQL over the counted tables."""

import datetime as dt
import os
from collections import Counter

import pytest

from builders import election_data, repeat
from rankcount import jobs
from rankcount.functions.expressions import drawn
from rankcount.operators.rehearsal import random_marks
from rankcount.sources.schemas import SCHEMAS
from rankcount.sources.store import SnapshotStore

T = dt.datetime(2024, 11, 5, 9)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def store(spark, scratch):
    return SnapshotStore(spark, os.path.join(scratch, "store"))


def test_merging_delivered_ballots(spark, store):
    data, _ = election_data(spark, {1: ["A", "B", "C"]}, [])

    def tables(ballots, marks):
        return spark.createDataFrame(ballots, SCHEMAS["ballot"]), spark.createDataFrame(marks, SCHEMAS["ballot_pref"])

    held = tables(
        [(i, i, None if i == 2 else "P", T) for i in (1, 2, 3, 4, 5)],
        [(10, 1, 1, 101), (20, 2, 1, None), (30, 3, 1, 101), (31, 3, 2, 102), (40, 4, 1, 101), (50, 5, 1, 101), (50, 5, 1, 101), (90, 99, 1, 101)],
    )
    store.publish(replace=dict(zip(("ballot", "ballot_pref"), held, strict=True)))
    delivered = tables(
        [(1, 1, "P", T), (2, 2, None, T), (3, 3, "P", T), (4, 4, "other", T), (5, 5, "P", T), *[(i, i, "P", None) for i in range(6, 12)]],
        [
            *[(10, 1, 1, 101), (10, 1, 1, 101), (20, 2, 1, None), (30, 3, 1, 101), (40, 4, 1, 101), (50, 5, 2, 101)],  # 3 lacks a mark, 5 has another rank
            *[(60, 6, 1, 101), (61, 6, 2, 102), (62, 6, 3, None), (63, 6, 4, None)],
            *[(70, 7, 1, 999)],  # unknown candidacy
            *[(80, 8, 1, 103), (81, 8, 2, 103)],  # one candidacy twice
            *[(90, 9, 1, 101)],  # a mark id that another ballot has
            *[(100, 10, 1, 102)],
            *[(500, 77, 1, 101), (501, None, 1, 101)],  # no such ballot
        ],
    )
    want = {1: (1, "known"), 2: (1, "known"), 3: (1, "clash"), 4: (1, "clash"), 5: (1, "clash"), 6: (4, "added"), 7: (1, "invalid"), 8: (2, "invalid"), 9: (1, "clash"), 10: (1, "added"), 11: (0, "added")}
    judged = jobs.merge_ballots(store, data, *delivered)
    assert {r.ballot_id: (r.n_marks, r.status) for r in judged.collect()} == want
    assert rows(store.read("ballot")) == rows(held[0].union(delivered[0].where("id IN (6, 10, 11)")))
    assert rows(store.read("ballot_pref")) == rows(held[1].union(delivered[1].where("ballot_id IN (6, 10)")))
    refused = store.read("refused_delivery")
    assert {r.reason for r in refused.where("mark_id >= 500").collect()} == {"no_ballot"}
    assert refused.where("mark_id IS NULL").count() == 6
    again = jobs.merge_ballots(store, data, *delivered)
    assert {r.ballot_id for r in again.where("status = 'known'").collect()} == {1, 2, 6, 10, 11}
    assert store.read("ballot").count() == 8
    assert jobs.merge_ballots(store, data, delivered[0].limit(0), delivered[1].limit(0)).count() == 0


def test_random_ballots_are_complete_and_even(spark):
    data, _ = election_data(spark, {1: ["A", "B", "C", "D"], 2: ["X"], 3: []}, [])
    contests = data.office_in_election.selectExpr("id AS oie_id")
    marks = random_marks(data.candidate_oie, contests, 20_000, 1)
    got = marks.collect()
    assert len(got) == 100_000 and sorted(m.place for m in got if m.nth == 7) == [1, 2, 3, 4, 5]
    ranks = Counter((m.candidate_oie_id, m.preference_num) for m in got if m.oie_id == 1)
    assert len(ranks) == 16 and all(abs(n / 20_000 - 1 / 4) < 0.02 for n in ranks.values())
    assert rows(marks.repartition(7).where("nth < 50")) == rows(random_marks(data.candidate_oie, contests, 49, 1))
    assert rows(marks.where("nth < 50")) != rows(random_marks(data.candidate_oie, contests, 49, 2))


def test_random_ballots_are_appended(spark, data_root, scratch):
    folder, root = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "store")
    before = spark.read.parquet(f"{folder}/ballot.parquet")
    for bad in ({"num_votes": 0}, {"num_votes": None}, {"election_id": 1}, {"election_id": -5}):
        with pytest.raises(ValueError):
            jobs.simulate_ballots(spark, folder, store_root=root, **bad)
    one, two = (jobs.simulate_ballots(spark, folder, num_votes=30, store_root=root) for _ in range(2))
    assert one.select("ballot_id").intersect(two.select("ballot_id")).count() == 0
    store = SnapshotStore(spark, root)
    ballots, marks = store.read("ballot"), store.read("ballot_pref")
    assert ballots.count() == before.count() + 60 and ballots.select("id").distinct().count() == ballots.count()
    assert ballots.where("precinctinfo = 'precinct A'").select("voter_id").distinct().count() == 60
    new = marks.join(ballots.where("precinctinfo = 'precinct A'").selectExpr("id AS ballot_id"), "ballot_id")
    assert new.select("id").distinct().count() == new.count() == one.count() + two.count()
    # Kept beside the tables, and equal to what they hold.
    assert store.manifest().tops["ballot"] == {"id": ballots.agg({"id": "max"}).first()[0], "voter_id": ballots.agg({"voter_id": "max"}).first()[0]}
    assert store.manifest().tops["ballot_pref"] == {"id": marks.agg({"id": "max"}).first()[0]}


def test_views_answer_sql(spark, data_root, scratch):
    folder, root = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "store")
    joined = jobs.election_views(spark, folder, store_root=root)
    assert joined.count() > 0
    # The names answer in any letter case.
    assert rows(spark.sql("SELECT * FROM VRESULTSPIVOT")) == rows(jobs.results_pivot(spark, folder))
    closed = "SELECT v.coie_id, v.numvotes FROM veffectiveballot v JOIN election e ON e.id = v.election_id WHERE e.ballotingclosed"
    last = {}
    for r in SnapshotStore(spark, root).read("tabulationresult").orderBy("voting_round").collect():
        last[r.candidate_oie_id] = (r.voting_round, r.votesreceived)
    got = {r.coie_id: r.numvotes for r in spark.sql(closed).collect()}
    assert got and all(last[c][1] == n for c, n in got.items())
    assert rows(spark.sql("SELECT election_id, coie_id, numvotes FROM vEffectiveBallot")) == rows(
        jobs.tally(spark, folder, store_root=root).select("election_id", "coie_id", "numvotes")
    )
