"""One store from intake to report: new ballots are counted, and every step is written."""

import os

import pytest
from pyspark.sql import functions as F

from rankcount import jobs
from rankcount.sources.store import SnapshotStore


@pytest.fixture()
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_new_ballots_are_counted_after_closing(spark, folder, scratch):
    root = os.path.join(scratch, "store")
    before = spark.read.parquet(os.path.join(folder, "ballot.parquet")).count()
    marks = jobs.record_ballots(spark, folder, store_root=root)
    taken = marks.select("feed_ballot_id").distinct().count()
    assert taken > 0
    assert jobs.append_ballots(spark, folder, store_root=root).count() == before + taken  # nothing is taken twice
    closed = jobs.close_election(spark, folder, 2, store_root=root)
    assert closed.where("id = 2").first()["ballotingclosed"]

    jobs.tabulate_election(spark, folder, 2, store_root=root)
    stored = SnapshotStore(spark, root).read("tabulationresult").where("voting_round = 0")
    contests = spark.read.parquet(os.path.join(folder, "office_in_election.parquet")).where("election_id = 2")
    own = marks.join(contests.select(F.col("id").alias("oie_id")), "oie_id")
    first = own.where("preference_num = 1").groupBy("candidate_oie_id").count()
    assert first.count() > 0
    counted = first.join(stored, "candidate_oie_id", "left")
    assert counted.where("votesreceived IS NULL OR votesreceived < count").count() == 0
    assert jobs.election_results(spark, folder, 2, store_root=root).count() > 0


def test_steps_follow_one_another(spark, folder, scratch):
    root = os.path.join(scratch, "store")
    recorded = jobs.round_snapshot(spark, folder, 0, store_root=root).count()
    flags = {r["id"]: r["eliminated_tf"] for r in jobs.eliminate_last(spark, folder, store_root=root).collect()}
    store = SnapshotStore(spark, root)
    assert {r["id"]: r["eliminated_tf"] for r in store.read("candidate_oie").collect()} == flags
    assert store.read("tabulationresult").count() == recorded
    jobs.reset_contests(spark, folder, store_root=root)
    contests = spark.read.parquet(os.path.join(folder, "office_in_election.parquet")).where("election_id = 1")
    own = store.read("candidate_oie").join(contests.select(F.col("id").alias("oie_id")), "oie_id")
    assert own.where("eliminated_tf").count() == 0
    assert store.read("tabulationresult").join(own.select(F.col("id").alias("candidate_oie_id")), "candidate_oie_id").count() == 0
