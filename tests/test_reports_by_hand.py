"""Reports over one small made-up election, with rows worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import election_data, explicit, repeat
from rankcount import jobs
from rankcount.operators import analytics, rankings
from rankcount.sources.schemas import SCHEMAS
from rankcount.sources.store import SnapshotStore
from rankcount.streaming import feed

DAY = dt.datetime(2024, 11, 5, 9)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def election(spark):
    """Contest 1 with candidacies 101 to 103, contest 2 with 201 and 202, contest 3 with 301 and no ballots."""
    votes = repeat(3, "AB", 1) + repeat(1, "BA", 10) + repeat(2, "C", 20) + repeat(2, "XY", 1, oie=2) + explicit(1, [(2, "A")], 30)
    ballots = [(i, v, p, t) for i, v, p, t in [
        (1, 7, "P1", DAY), (2, 7, "P1", DAY + dt.timedelta(days=1)), (3, 8, None, DAY - dt.timedelta(days=40)),
        (10, None, "p1", None), (20, 9, "P1", DAY), (30, 10, "P1", DAY + dt.timedelta(days=1)),
    ]]  # ballot 21 is missing
    over = {
        "ballot": spark.createDataFrame(ballots, SCHEMAS["ballot"]),
        "election": spark.createDataFrame([(1, dt.date(2024, 10, 20), None, dt.date(2024, 11, 5), True), (2, None, None, None, None)], "id long, earlyvotingbegin date, earlyvotingend date, poll_date date, ballotingclosed boolean"),
    }
    data, _ = election_data(spark, {1: ["A", "B", "C"], 2: ["X", "Y"], 3: ["Z"]}, votes, **over)
    stale = F.col("id").isin(101, 201, 202)  # flags left by an earlier count
    return data.replace(candidate_oie=data.candidate_oie.withColumn("eliminated_tf", stale))


@pytest.fixture(scope="module")
def ranked(election):
    return rankings.ballot_rankings(election.ballot_pref, election.candidate_oie)


def test_effective_ballots(election, ranked):
    want = [(1, 1, 102), (2, 1, 102), (3, 1, 102), (10, 1, 102), (20, 1, 103), (21, 1, 103), (1, 2, None), (2, 2, None)]
    assert rows(rankings.effective_ballots(ranked, election.candidate_oie)) == sorted(want, key=str)


def test_ranking_profiles(ranked):
    want = [(1, [101, 102], 3), (1, [102, 101], 1), (1, [103], 2), (2, [201, 202], 2)]
    assert rows(rankings.ranking_profiles(ranked)) == want


def test_ranking_depth(election, ranked):
    assert rows(analytics.ranking_depth(ranked, election.candidate_oie)) == [(1, 1, 2, 3), (1, 2, 4, 3), (2, 2, 2, 2)]


def test_unmarked_contests(election, ranked):
    assert rows(analytics.unmarked_contests(election.office_in_election, election.candidate_oie, ranked)) == [(3, 1, 1)]


def test_first_choice_by_precinct(election, ranked):
    want = [(1, "P1", 101, 2), (1, None, 101, 1), (1, "p1", 102, 1), (1, "P1", 103, 1), (2, "P1", 201, 2)]
    assert rows(analytics.first_choice_by_precinct(ranked, election.ballot)) == sorted(want, key=str)


def test_late_ballots(election, ranked):
    found = analytics.late_ballots(ranked, election.office_in_election, election.election, election.ballot)
    assert rows(found.select("ballot_id", "election_id", "status")) == [(2, 1, "late"), (3, 1, "early")]


def test_election_summary(election, ranked):
    refused = rankings.malformed_rankings(election.ballot_pref, election.candidate_oie)
    found = analytics.election_summary(election.election, election.office_in_election, election.candidate_oie, ranked, refused)
    assert rows(found) == [(1, True, 3, 6, 6, 8, 1), (2, None, 0, 0, 0, 0, 0)]


def test_approx_distinct_voters(election, ranked):
    assert rows(analytics.approx_distinct_voters(ranked, election.office_in_election, election.ballot)) == [(1, 3.0)]


def test_listed_cities_come_back(spark, scratch):
    cities = [(1, " Ünder  City ", "", None, "A. Name", None, "+1 (2) 3"), (2, "Line\nbreak \"x\"", None, None, None, None, None)]
    data, _ = election_data(spark, {1: ["A"]}, [], city=spark.createDataFrame(cities, SCHEMAS["city"]))
    for name, table in data.tables().items():
        table.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert rows(jobs.list_cities(spark, scratch, os.path.join(scratch, "out"))) == cities


def test_live_turnout(spark, scratch):
    data, _ = election_data(spark, {1: ["A", "B"]}, [], closed=False)
    store = SnapshotStore(spark, os.path.join(scratch, "store"))
    take = feed.FeedProcessor(store, data, scratch, intake_ballots=False)
    columns = "ballot_id long, oie_id long, ranking array<long>, precinctinfo string, cast_timestamp timestamp_ntz, feed_file string, feed_row long"
    first = [(1, 1, [101], "P", DAY, "a", 0), (1, 1, [102], "Q", DAY, "a", 1), (2, 1, [999], "P", DAY, "a", 2), (3, 1, [102], None, None, "a", 3)]
    take(spark.createDataFrame(first, columns), 0)
    take(spark.createDataFrame([(1, 1, [102], "P", DAY, "b", 0), (4, 1, [102, 101], "P", DAY, "b", 1)], columns), 1)
    assert rows(feed.live_turnout_of(store)) == [(1, "P", 2), (1, None, 1)]
    assert rows(feed.live_tally_of(store).select("candidate_oie_id", "numvotes")) == [(101, 1), (102, 2)]
