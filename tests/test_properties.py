"""The distributed count against a small independent counter on random ballots."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import election_data
from rankcount.plans import tabulate as tab


def brute_count(letters, rankings):
    """Plain-Python count of one contest by the same rules."""
    total = len(rankings)
    cont = set(letters)
    rounds = []
    while True:
        votes = {}
        for r in rankings:
            for c in r:
                if c in cont:
                    votes[c] = votes.get(c, 0) + 1
                    break
        cont = set(votes)
        rounds.append(dict(votes))
        top = max(votes.values())
        if 2 * top >= total:
            return rounds, "threshold"
        low = min(votes.values())
        losers = {c for c, v in votes.items() if v == low}
        if len(cont) - len(losers) < 2:
            return rounds, "no_majority"
        cont -= losers


ballot = st.permutations(["A", "B", "C", "D", "E"]).flatmap(lambda p: st.integers(1, 5).map(lambda k: p[:k]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ballot, min_size=1, max_size=40))
def test_count_matches_brute_force(spark, rankings):
    letters = ["A", "B", "C", "D", "E"]
    ballots = [(i + 1, 1, [(k + 1, c) for k, c in enumerate(r)]) for i, r in enumerate(rankings)]
    data, ids = election_data(spark, {1: letters}, ballots)
    count = tab.tabulate_all_elections(data)
    names = {v: k[1] for k, v in ids.items()}
    got = {}
    for r in count.results.collect():
        got.setdefault(r["voting_round"], {})[names[r["candidate_oie_id"]]] = r["votesreceived"]
    expected, stop = brute_count(letters, [list(r) for r in rankings])
    assert [got[i] for i in sorted(got)] == expected
    log = {r["voting_round"]: r["stop_reason"] for r in count.log.collect()}
    assert log[max(log)] == stop
    # Votes plus exhausted equal the total in every round.
    for row in tab.exhausted_by_round(count).collect():
        assert row["office_total_votes"] == len(rankings)
