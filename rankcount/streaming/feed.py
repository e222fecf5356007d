"""Ballot intake and live tallies over the arriving feed, as a stream.

The feed is read with Structured Streaming's file source.  Each micro-batch
is handled in ``foreachBatch`` by :class:`FeedProcessor`:

1. the first record per (ballot_id, oie_id) within the batch is taken by
   stored order (file, row) -- a redelivered copy or a later distinct record
   for the same key loses;
2. keys taken in earlier batches are dropped (anti-join with the kept keys of the
   batch's own buckets of ballot ids);
3. records are classified (accepted, or rejected with a reason);
4. the live tally (votes per candidacy) and live turnout (ballots per
   contest and precinct) are updated by adding this batch's counts, and
   accepted ballots and marks are appended;
5. all of it is published by one manifest of the snapshot store that also
   records the batch id.

The streaming checkpoint replays a batch that was not finished; the batch id
in the manifest makes the replay a no-op if it had in fact been published.
No watermark is set, so no late record is ever dropped; arrival order and
batch boundaries change nothing because counts are sums over kept records.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcount.functions.expressions import share
from rankcount.functions.lineage import cut, scratch_dir
from rankcount.operators import intake
from rankcount.operators.batches import add_taken, append_batch, buckets_of, read_taken, seed_store
from rankcount.sources.schemas import FEED_SCHEMA, MAX_RANK
from rankcount.sources.store import SnapshotStore
from rankcount.sources.tables import ElectionData, load_election_data

KEYS = ["ballot_id", "oie_id"]
TAKEN = "ballot_id bigint, oie_id bigint"


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a streaming DataFrame with its stored order columns.

    ``source`` is a folder (or glob) where feed files arrive.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return intake.with_feed_order(reader.parquet(source))


class FeedProcessor:
    """``foreachBatch`` handler that keeps, classifies and publishes feed records."""

    def __init__(
        self,
        store: SnapshotStore,
        data: ElectionData,
        folder: str,
        name: str = "feed",
        intake_ballots: bool = True,
        max_rank: int | None = MAX_RANK,
    ):
        self.store = store
        self.data = data
        self.folder = folder
        self.name = name
        self.intake_ballots = intake_ballots
        self.max_rank = max_rank
        self.status = cut(intake.contest_intake_status(data.election, data.office_in_election, data.candidate_oie))

    def _sum_into(self, table: str, delta: DataFrame, keys: list[str], value: str) -> DataFrame:
        old = self.store.read(table)
        both = delta if old is None else old.unionByName(delta)
        return both.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.committed_epoch(self.name) >= batch_id:
            return
        first = intake.dedupe_ballot_feed(batch)
        kept = read_taken(self.store, "feed_keys", TAKEN, buckets_of(first))
        new = first if kept is None else first.join(kept, KEYS, "left_anti")
        new = cut(new)
        classified = cut(intake.classify_feed(new, self.status))
        ok = classified.where(F.col("reason").isNull())
        votes = ok.groupBy("oie_id", F.get("ranking", 0).alias("candidate_oie_id")).agg(
            F.count(F.lit(1)).cast("long").alias("numvotes")
        )
        turnout = ok.groupBy("oie_id", "precinctinfo").agg(F.count(F.lit(1)).cast("long").alias("n_ballots"))
        replace = {
            "live_votes": cut(self._sum_into("live_votes", votes, ["oie_id", "candidate_oie_id"], "numvotes")),
            "live_turnout": cut(self._sum_into("live_turnout", turnout, ["oie_id", "precinctinfo"], "n_ballots")),
        }
        way, keys = add_taken(self.store, "feed_keys", TAKEN, new.select(*KEYS), "ballot_id")
        ways = {"append": {}, "replace": replace}
        ways[way] |= keys
        if self.intake_ballots:
            append_batch(
                self.store,
                self.data,
                self.folder,
                new,
                self.status,
                None,
                None,
                epoch=(self.name, batch_id),
                extra_append=ways["append"],
                extra_replace=ways["replace"],
            )
        else:
            self.store.publish(**ways, epoch=(self.name, batch_id))


def run_feed(
    spark: SparkSession,
    folder: str,
    source: str | None = None,
    store_root: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    intake_ballots: bool = True,
) -> SnapshotStore:
    """Process every feed file available now, then stop; restartable.

    Run again with the same ``store_root`` and ``checkpoint`` to pick up
    files that arrived since, or to finish after a stop.
    """
    store = SnapshotStore(spark, store_root or scratch_dir(spark, "feed"))
    ckpt = checkpoint or f"{store.root}/_stream_checkpoint"
    data = load_election_data(spark, folder)
    seed_store(store, folder)
    src = source or os.path.join(folder, "ballot_feed*.parquet")
    proc = FeedProcessor(store, data, folder, intake_ballots=intake_ballots)
    q = (
        feed_stream(spark, src, max_files_per_trigger)
        .writeStream.foreachBatch(proc)
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return store


def live_tally_of(store: SnapshotStore) -> DataFrame:
    """First-choice votes and shares per candidacy from the published live counts."""
    v = store.read("live_votes")
    if v is None:
        return store.spark.createDataFrame(
            [], "oie_id bigint, candidate_oie_id bigint, numvotes bigint, pcteffectiveballots decimal(8,5), office_total_votes bigint"
        )
    totals = v.groupBy("oie_id").agg(F.sum("numvotes").cast("long").alias("office_total_votes"))
    return v.join(totals, "oie_id").select(
        "oie_id",
        "candidate_oie_id",
        "numvotes",
        share("numvotes", "office_total_votes").alias("pcteffectiveballots"),
        "office_total_votes",
    )


def live_turnout_of(store: SnapshotStore) -> DataFrame:
    t = store.read("live_turnout")
    if t is None:
        return store.spark.createDataFrame([], "oie_id bigint, precinctinfo string, n_ballots bigint")
    return t.select("oie_id", "precinctinfo", "n_ballots")


def intake_marks_of(store: SnapshotStore) -> DataFrame:
    m = store.read("intake_marks")
    if m is None:
        return store.spark.createDataFrame(
            [], "feed_ballot_id bigint, oie_id bigint, candidate_oie_id bigint, preference_num int"
        )
    return m.select("feed_ballot_id", "oie_id", "candidate_oie_id", "preference_num")


def live_tally(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    return live_tally_of(run_feed(spark, folder, store_root=store_root, intake_ballots=False))


def live_turnout(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    return live_turnout_of(run_feed(spark, folder, store_root=store_root, intake_ballots=False))


def stream_ballot_intake(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    return intake_marks_of(run_feed(spark, folder, store_root=store_root, intake_ballots=True))
