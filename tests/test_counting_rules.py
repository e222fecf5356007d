"""Counting rules on small elections with hand-checkable answers."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import election_data, explicit, repeat
from rankcount.plans import tabulate as tab


def rounds_of(count, ids):
    """{round: {letter: votes}} and the stop reason of contest 1."""
    names = {v: k[1] for k, v in ids.items()}
    out = {}
    for r in count.results.collect():
        out.setdefault(r["voting_round"], {})[names[r["candidate_oie_id"]]] = r["votesreceived"]
    log = {r["voting_round"]: r["stop_reason"] for r in count.log.collect()}
    stop = log[max(log)] if log else None
    return out, stop


def run(spark, contests, ballots, mode="standard", max_rank=11):
    data, ids = election_data(spark, contests, ballots)
    count = tab.tabulate_all_elections(data, max_rank, mode)
    return count, ids


def test_first_round_majority(spark):
    count, ids = run(spark, {1: ["A", "B", "C"]}, repeat(6, "AB", 1) + repeat(3, "BA", 10) + repeat(1, "CB", 20))
    rounds, stop = rounds_of(count, ids)
    assert rounds == {0: {"A": 6, "B": 3, "C": 1}}
    assert stop == "threshold"


def test_transfer_changes_leader_and_share_rounding(spark):
    ballots = repeat(4, "ABC", 1) + repeat(3, "BCA", 10) + repeat(2, "CBA", 20)
    count, ids = run(spark, {1: ["A", "B", "C"]}, ballots)
    rounds, stop = rounds_of(count, ids)
    assert rounds == {0: {"A": 4, "B": 3, "C": 2}, 1: {"A": 4, "B": 5}}
    assert stop == "threshold"
    pct = {r["candidate_oie_id"]: r["pctvotesforoffice"] for r in count.results.where("voting_round = 1").collect()}
    assert pct[ids[(1, "B")]] == Decimal("55.55556")
    flags = {r["id"]: r["eliminated_tf"] for r in count.final_flags.collect()}
    assert flags == {ids[(1, "A")]: False, ids[(1, "B")]: False, ids[(1, "C")]: True}


def test_exactly_half_meets_threshold(spark):
    count, ids = run(spark, {1: ["A", "B", "C"]}, repeat(5, "A", 1) + repeat(3, "BC", 10) + repeat(2, "CB", 20))
    rounds, stop = rounds_of(count, ids)
    assert rounds == {0: {"A": 5, "B": 3, "C": 2}} and stop == "threshold"


def test_dead_heat_has_two_leaders(spark):
    count, ids = run(spark, {1: ["A", "B"]}, repeat(2, "AB", 1) + repeat(2, "BA", 10))
    rounds, stop = rounds_of(count, ids)
    assert rounds == {0: {"A": 2, "B": 2}} and stop == "threshold"
    out = tab.contest_outcomes(count).collect()[0]
    assert out["leaders"] == [ids[(1, "A")], ids[(1, "B")]]
    assert out["margin"] is None


def test_all_tied_for_last_go_together(spark):
    ballots = repeat(4, "A", 1) + repeat(3, "B", 10) + repeat(2, "CB", 20) + repeat(2, "DCB", 30)
    count, ids = run(spark, {1: ["A", "B", "C", "D"]}, ballots)
    rounds, stop = rounds_of(count, ids)
    assert rounds == {0: {"A": 4, "B": 3, "C": 2, "D": 2}, 1: {"A": 4, "B": 7}}
    assert stop == "threshold"


def test_no_first_choices_dropped_unrecorded(spark):
    ballots = repeat(4, "A", 1) + repeat(3, "B", 10) + repeat(2, "CDB", 20)
    count, ids = run(spark, {1: ["A", "B", "C", "D"]}, ballots)
    rounds, stop = rounds_of(count, ids)
    assert rounds == {0: {"A": 4, "B": 3, "C": 2}, 1: {"A": 4, "B": 5}}
    log0 = count.log.where("voting_round = 0").collect()[0]
    assert log0["n_unsupported"] == 1


def test_exhaustion_keeps_total_and_stops_without_majority(spark):
    count, ids = run(spark, {1: ["A", "B", "C"]}, repeat(4, "A", 1) + repeat(3, "B", 10) + repeat(2, "C", 20))
    rounds, stop = rounds_of(count, ids)
    assert rounds == {0: {"A": 4, "B": 3, "C": 2}, 1: {"A": 4, "B": 3}}
    assert stop == "no_majority"
    pct = count.results.where("voting_round = 1").where(F.col("candidate_oie_id") == ids[(1, "A")]).collect()[0]
    assert pct["pctvotesforoffice"] == Decimal("44.44444")
    ex = {r["voting_round"]: r["exhausted"] for r in tab.exhausted_by_round(count).collect()}
    assert ex == {0: 0, 1: 2}


def test_tie_blocks_elimination(spark):
    count, ids = run(spark, {1: ["A", "B", "C"]}, repeat(4, "A", 1) + repeat(3, "BC", 10) + repeat(3, "CB", 20))
    rounds, stop = rounds_of(count, ids)
    assert rounds == {0: {"A": 4, "B": 3, "C": 3}} and stop == "no_majority"


def test_empty_contest_stops_with_no_ballots(spark):
    count, ids = run(spark, {1: ["A", "B"], 2: ["X", "Y"]}, repeat(2, "AB", 1))
    log = {(r["oie_id"], r["voting_round"]): r for r in count.log.collect()}
    assert log[(2, 0)]["stop_reason"] == "no_ballots"
    assert log[(2, 0)]["n_unsupported"] == 2
    assert count.results.where(F.col("candidate_oie_id") >= 200).count() == 0
    out = {r["oie_id"]: r for r in tab.contest_outcomes(count).collect()}
    assert out[2]["leaders"] == [] and out[2]["office_total_votes"] == 0


def test_rank_cap_ignores_marks_above_eleven(spark):
    ballots = repeat(4, "A", 1) + repeat(3, "B", 10) + explicit(2, [(1, "C"), (12, "B")], 20)
    capped, ids = run(spark, {1: ["A", "B", "C"]}, ballots)
    rounds, stop = rounds_of(capped, ids)
    assert rounds == {0: {"A": 4, "B": 3, "C": 2}, 1: {"A": 4, "B": 3}} and stop == "no_majority"
    uncapped, ids = run(spark, {1: ["A", "B", "C"]}, ballots, max_rank=None)
    rounds, stop = rounds_of(uncapped, ids)
    assert rounds[1] == {"A": 4, "B": 5} and stop == "threshold"


def test_skipped_rank_is_read_through(spark):
    ballots = repeat(4, "A", 1) + repeat(3, "B", 10) + explicit(2, [(1, "C"), (3, "B")], 20)
    count, ids = run(spark, {1: ["A", "B", "C"]}, ballots)
    rounds, _ = rounds_of(count, ids)
    assert rounds[1] == {"A": 4, "B": 5}


def test_malformed_rankings_are_refused(spark):
    ballots = repeat(2, "A", 1) + repeat(1, "B", 10) + explicit(1, [(2, "B"), (3, "C")], 20)
    ballots += explicit(1, [(1, "A"), (1, "B")], 30) + explicit(1, [(1, "A"), (2, "A")], 40)
    ballots += explicit(1, [(0, "A")], 50)
    count, ids = run(spark, {1: ["A", "B", "C"]}, ballots)
    rounds, _ = rounds_of(count, ids)
    assert rounds[0] == {"A": 2, "B": 1}
    from rankcount.operators.rankings import malformed_rankings

    data, _ = election_data(spark, {1: ["A", "B", "C"]}, ballots)
    reasons = {r["ballot_id"]: r["reason"] for r in malformed_rankings(data.ballot_pref, data.candidate_oie).collect()}
    assert reasons == {20: "no_rank_one", 30: "repeated_rank", 40: "repeated_candidacy", 50: "bad_rank"}


def test_reference_mode_counts_rankings_without_rank_one(spark):
    ballots = repeat(2, "A", 1) + repeat(1, "B", 10) + explicit(1, [(2, "B"), (3, "C")], 20)
    count, ids = run(spark, {1: ["A", "B", "C"]}, ballots, mode="reference")
    rounds, stop = rounds_of(count, ids)
    assert rounds == {0: {"A": 2, "B": 2, "C": 1}} and stop == "threshold"
    assert count.totals.collect()[0]["office_total_votes"] == 3


def test_reference_mode_fans_out_repeated_ranks(spark):
    ballots = explicit(1, [(1, "A"), (1, "B")], 1) + explicit(1, [(1, "A"), (2, "B"), (2, "C")], 2)
    ballots += repeat(1, "C", 3)
    count, ids = run(spark, {1: ["A", "B", "C"]}, ballots, mode="reference")
    rounds, stop = rounds_of(count, ids)
    assert rounds == {0: {"A": 3, "B": 1, "C": 1}} and stop == "threshold"
    assert count.totals.collect()[0]["office_total_votes"] == 5


def test_recount_is_isolated_and_repeatable(spark):
    from rankcount.operators.lifecycle import reset_flags

    ballots = repeat(4, "ABC", 1) + repeat(3, "BCA", 10) + repeat(2, "CBA", 20)
    ballots += repeat(4, "X", 100, oie=2) + repeat(3, "Y", 110, oie=2) + repeat(2, "ZWY", 120, oie=2)
    data, ids = election_data(spark, {1: ["A", "B", "C"], 2: ["X", "Y", "Z", "W"]}, ballots)
    full = tab.tabulate_all_elections(data)
    stale = data.replace(candidate_oie=tab.apply_flags(data.candidate_oie, full.final_flags))
    one = spark.createDataFrame([(1, 1)], "id bigint, election_id bigint")
    again = tab.count_contests(stale, one)
    first = sorted(tuple(r) for r in full.results.where(F.col("candidate_oie_id") < 200).collect())
    assert sorted(tuple(r) for r in again.results.collect()) == first
    flags = tab.apply_flags(stale.candidate_oie, again.final_flags)
    other = {r["id"]: r["eliminated_tf"] for r in flags.where("oie_id = 2").collect()}
    assert other == {r["id"]: r["eliminated_tf"] for r in stale.candidate_oie.where("oie_id = 2").collect()}
    reset = reset_flags(stale.candidate_oie, spark.createDataFrame([(1,)], "oie_id bigint"))
    assert reset.where("oie_id = 1 AND eliminated_tf").count() == 0


def test_counting_refused_for_open_or_wrong_election(spark):
    data, _ = election_data(spark, {1: ["A", "B"]}, repeat(2, "AB", 1), closed=False)
    with pytest.raises(ValueError):
        tab.tabulate_election(data, 1)
    with pytest.raises(ValueError):
        tab.tabulate_election(data, 99)
    closed, _ = election_data(spark, {1: ["A", "B"]}, repeat(2, "AB", 1))
    with pytest.raises(ValueError):
        tab.tabulate_contest(closed, 1, 2)
    assert tab.tabulate_contest(closed, 1, 1).results.count() == 1


def test_transfers_account_for_eliminated_votes(spark):
    ballots = repeat(4, "ABC", 1) + repeat(4, "BCA", 10) + repeat(2, "CBA", 20) + repeat(1, "C", 30)
    count, ids = run(spark, {1: ["A", "B", "C"]}, ballots)
    rounds, stop = rounds_of(count, ids)
    assert rounds == {0: {"A": 4, "B": 4, "C": 3}, 1: {"A": 4, "B": 6}} and stop == "threshold"
    moves = {(r["from_coie_id"], r["to_coie_id"]): r["n_ballots"] for r in tab.round_transfers(count).collect()}
    assert moves == {(ids[(1, "C")], ids[(1, "B")]): 2, (ids[(1, "C")], None): 1}
