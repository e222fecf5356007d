"""Votes of each round, by moving only the rankings whose candidacy was eliminated.

In a count's first round every distinct ranking goes to its best continuing candidacy, its holder, and is stored with
what follows the holder in it.  Later rounds read the rankings of the candidacies just eliminated, pass them on,
and add them to the votes that the others have.  Holders are dealt to numbered shelves, which are
folders of the stored table, so a round opens the shelves of its losers and no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcount.functions.expressions import first_continuing
from rankcount.sources.store import SnapshotStore

#: Distinct rankings on a shelf, on average.
SHELF_ROWS = 2_000_000
HELD = "oie_id bigint, holder bigint, following array<bigint>, weight bigint, shelf int"


class Transfers:
    """The rankings of one count and who holds them, in the table ``name`` of ``store``."""

    def __init__(self, store: SnapshotStore, name: str, profiles: DataFrame, shelf_rows: int = SHELF_ROWS):
        self.store = store
        self.name = name
        self.profiles = profiles
        self.shelves = -(-profiles.count() // shelf_rows) or 1

    def shelf(self, holder: str) -> Column:
        return F.pmod(F.xxhash64(holder), F.lit(self.shelves)).cast("int")

    def _put(self, rows: DataFrame) -> tuple[str, DataFrame]:
        """Store rankings (``oie_id, ranking, weight, holder``); return their folder and the votes they bring."""
        after = F.slice("ranking", F.array_position("ranking", F.col("holder")).cast("int") + 1, F.size("ranking"))
        held = rows.where(F.col("holder").isNotNull()).select(
            "oie_id", "holder", after.alias("following"), F.col("weight").cast("long").alias("weight"), self.shelf("holder").alias("shelf")
        )
        if self.shelves > 1:
            held = held.hint("rebalance", F.col("shelf"))  # about one file for each shelf
        folder = self.store.write(self.name, held, partition_by=["shelf"])
        votes = self.store.spark.read.schema(HELD).parquet(folder).groupBy("oie_id", F.col("holder").alias("coie_id"))
        return folder, votes.agg(F.sum("weight").alias("votes"))

    def first(self, state: DataFrame) -> tuple[str, DataFrame]:
        """Give every ranking to its best candidacy in ``state`` (``oie_id, continuing``)."""
        rows = self.profiles.join(state.select("oie_id", "continuing"), "oie_id")
        return self._put(rows.select("oie_id", "ranking", "weight", first_continuing("ranking", "continuing").alias("holder")))

    def held_by(self, losers: DataFrame, shelves: list[int]) -> DataFrame:
        """Rankings that ``losers`` (``oie_id, holder``) hold, read from their ``shelves``."""
        folders = self.store.manifest().tables[self.name]
        held = self.store.spark.read.schema(HELD).option("basePath", f"{self.store.root}/{self.name}").parquet(*folders)
        return held.where(F.col("shelf").isin(shelves)).join(losers, ["oie_id", "holder"])

    def next(self, before: DataFrame, shelves: list[int]) -> tuple[str, DataFrame]:
        """Pass on the rankings of those eliminated in the round ``before``; return all votes of the next round."""
        going = before.where(F.col("stop_reason").isNull())
        losers = going.where("eliminated").select("oie_id", F.col("coie_id").alias("holder"), "next_continuing")
        moved = self.held_by(losers, shelves).select(
            "oie_id", F.col("following").alias("ranking"), "weight", first_continuing("following", "next_continuing").alias("holder")
        )
        folder, more = self._put(moved)
        both = going.where("NOT eliminated").select("oie_id", "coie_id", "votes").unionByName(more)
        return folder, both.groupBy("oie_id", "coie_id").agg(F.sum("votes").alias("votes"))
