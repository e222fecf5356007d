"""Small election tables built in the tests, with hand-checkable answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from rankcount.sources.schemas import SCHEMAS
from rankcount.sources.tables import ElectionData


def _df(spark: SparkSession, name: str, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def election_data(spark: SparkSession, contests: dict[int, list[str]], ballots: list[tuple], closed=True, **over):
    """Tables for one election (id 1) whose contests hold lettered candidacies.

    ``contests`` maps a contest id to its candidacy letters; candidacy ids
    are contest id * 100 + position.  ``ballots`` are (ballot_id, contest,
    [(rank, letter), ...]).
    """
    ids = {}
    cand_rows = []
    person_rows = []
    for oie, letters in contests.items():
        for k, letter in enumerate(letters, start=1):
            cid = oie * 100 + k
            ids[(oie, letter)] = cid
            cand_rows.append((cid, cid, oie, False, dt.date(2024, 1, 1), None, "printed"))
            person_rows.append((cid, f"Person {letter}{oie}", None, None, None))
    marks = []
    mid = 1
    for ballot_id, oie, ranks in ballots:
        for rank, letter in ranks:
            marks.append((mid, ballot_id, rank, ids[(oie, letter)]))
            mid += 1
    ballot_ids = sorted({b for b, _, _ in ballots})
    tables = dict(
        state_area=_df(spark, "state_area", [(1, "State One", None, None, None, None, None)]),
        county=_df(spark, "county", []),
        city=_df(spark, "city", []),
        party=_df(spark, "party", []),
        election=_df(spark, "election", [(1, None, None, dt.date(2024, 11, 5), closed)]),
        office=_df(spark, "office", [(oie, f"Office {oie}", None, None, 1, 1, None) for oie in contests]),
        office_in_election=_df(spark, "office_in_election", [(oie, oie, 1, 1) for oie in contests]),
        candidate=_df(spark, "candidate", person_rows),
        candidate_oie=_df(spark, "candidate_oie", cand_rows),
        ballot=_df(spark, "ballot", [(b, b, "P1", dt.datetime(2024, 11, 5, 9)) for b in ballot_ids]),
        ballot_pref=_df(spark, "ballot_pref", marks),
    )
    tables.update(over)
    return ElectionData(**tables), ids


def repeat(n: int, ranking: str, start: int, oie: int = 1):
    """``n`` ballots ranking the letters of ``ranking`` 1, 2, 3, ..."""
    return [(start + i, oie, [(r + 1, c) for r, c in enumerate(ranking)]) for i in range(n)]


def explicit(n: int, marks: list[tuple[int, str]], start: int, oie: int = 1):
    return [(start + i, oie, list(marks)) for i in range(n)]
