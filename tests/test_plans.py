"""Plan shape of the ranking build: one pruned scan of the marks, no Python."""

import contextlib
import io
import os

from rankcount.operators.rankings import ballot_rankings, ranking_profiles
from rankcount.plans import tabulate as tab
from rankcount.sources.tables import load_election_data


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_profiles_read_marks_once_with_pushdown(spark, data_root):
    d = load_election_data(spark, os.path.join(data_root, "sf0.001"))
    slates = tab.slates_of(d, tab.closed_contests(d))
    plan = _plan(ranking_profiles(ballot_rankings(d.ballot_pref, slates, 11)))
    assert plan.count("ballot_pref.parquet") == 1
    assert "PushedFilters: [IsNotNull(ballot_id), IsNotNull(candidate_oie_id)]" in plan
    assert "ReadSchema: struct<id:bigint,ballot_id:bigint,preference_num:int,candidate_oie_id:bigint>" in plan
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan
    # Partial aggregation before each exchange: copies and equal rankings
    # collapse map-side, so a hot contest or a hot group of copies spreads.
    assert plan.count("ObjectHashAggregate") >= 2
