"""A count's rounds: going on after a stop, moving only losers' rankings, and refusing overfull ballots."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from builders import election_data, explicit, repeat
from rankcount.operators.rankings import malformed_rankings, ranking_marks, thin_marks
from rankcount.plans import tabulate as tab
from rankcount.plans.transfers import Transfers
from rankcount.sources.store import SnapshotStore

BALLOTS = [
    *repeat(9, "AB", 100),
    *repeat(8, "BA", 200),
    *repeat(6, "CAB", 300),
    *repeat(4, "DCB", 400),
    *repeat(3, "EDB", 500),
    *repeat(2, "FEDCA", 600),
    *repeat(5, "XY", 700, oie=2),
    *explicit(1, [(2, "A")], 800),
]
SLATES = {1: ["A", "B", "C", "D", "E", "F"], 2: ["X", "Y"], 3: ["U", "V"]}


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


class Stopped(Exception):
    pass


@pytest.mark.parametrize("rounds", [0, 1, 3])
def test_stopped_count_goes_on(spark, scratch, monkeypatch, rounds):
    data, _ = election_data(spark, SLATES, BALLOTS)
    whole = tab.tabulate_all_elections(data)
    book = SnapshotStore(spark, f"{scratch}/store")
    publish = SnapshotStore.publish

    def until(self, *args, epoch=None, **more):
        if epoch and epoch[1] > rounds:
            raise Stopped
        return publish(self, *args, epoch=epoch, **more)

    monkeypatch.setattr(SnapshotStore, "publish", until)
    with pytest.raises(Stopped):
        tab.tabulate_all_elections(data, book=book, name="c")
    monkeypatch.undo()
    assert book.committed_epoch("c") == rounds
    # The rankings are not read again.
    rest = tab.tabulate_all_elections(data.replace(ballot_pref=data.ballot_pref.limit(0)), book=book, name="c")
    assert rows(rest.results) == rows(whole.results)
    assert rows(rest.log) == rows(whole.log)
    assert rows(rest.malformed) == [(800, 1, 1, "no_rank_one")]
    tab.end_count(book, "c", tabulationresult=rest.results)
    assert list(book.manifest().tables) == ["tabulationresult"] and book.committed_epoch("c") == -1


def test_round_opens_only_shelves_of_losers(spark, scratch):
    data, ids = election_data(spark, SLATES, BALLOTS)
    profiles = tab.standard_profiles(data, data.candidate_oie, None)
    book = SnapshotStore(spark, f"{scratch}/store")
    votes = Transfers(book, "held", profiles, shelf_rows=1)
    assert votes.shelves == profiles.count()
    state = data.candidate_oie.groupBy("oie_id").agg(F.collect_list("id").alias("continuing"))
    folder, tally = votes.first(state)
    book.publish(append={"held": folder})
    assert {r["coie_id"]: r["votes"] for r in tally.collect()}[ids[(1, "F")]] == 2
    loser = spark.createDataFrame([(1, ids[(1, "F")])], "oie_id bigint, holder bigint")
    shelf = loser.select(votes.shelf("holder")).first()[0]
    moved = votes.held_by(loser, [shelf])
    assert [(r["following"], r["weight"]) for r in moved.collect()] == [([ids[(1, c)] for c in "EDCA"], 2)]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        moved.explain("formatted")
    assert "PartitionFilters" in plan.getvalue() and "shelf" in plan.getvalue()


def test_overfull_ballots_never_gather_in_one_row(spark):
    # Made-up marks: every ballot but the last holds more than the limit of 6.
    marks = [(1, k, 1 + k % 3, 101 + k % 2) for k in range(40)]  # repeated candidacies
    marks += [(2, 100, 1, 101)] * 30 + [(2, 101, 2, 102)] * 3  # copies of a good ranking
    marks += [(3, 200 + k, 1 if k else None, 101) for k in range(20)]  # a missing rank
    marks += [(4, 300, 1, 101), (4, 301, 1, 102), *[(4, 302, 5, 103)] * 9]  # a repeated rank
    marks += [(5, 400, 1, 102), (None, 500, 1, 101), (5, 401, 1, None)]
    table = spark.createDataFrame([(i, b, r, c) for b, i, r, c in marks], "id bigint, ballot_id bigint, preference_num int, candidate_oie_id bigint")
    slate = spark.createDataFrame([(101, 1), (102, 1), (103, 1)], "id bigint, oie_id bigint")
    thinned = thin_marks(table, many=6)
    built = ranking_marks(thinned, slate)
    assert built.agg(F.max(F.size("marks"))).first()[0] <= 6
    assert rows(malformed_rankings(thinned, slate)) == rows(malformed_rankings(table, slate))
    assert rows(built.select("ballot_id", "n_marks", "reason")) == rows(ranking_marks(table, slate).select("ballot_id", "n_marks", "reason"))
    assert thin_marks(table, many=50) is table
