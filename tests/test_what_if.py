"""Counts by day and without a candidacy against a plain counter, and the audit of stored counts."""

import datetime as dt
import itertools
import random
from decimal import Decimal

from builders import election_data
from pyspark.sql import functions as F

from rankcount.functions import lineage
from rankcount.operators.count_audit import audit_stored_counts
from rankcount.plans import what_if
from rankcount.sources.schemas import COUNT_RESULT_SCHEMA, COUNT_RUN_SCHEMA, SCHEMAS
from test_properties import brute_count

LETTERS = {1: "ABCDE", 2: "ABC", 3: "AB"}


def random_ballots():
    r = random.Random(5)
    ballots = {}
    for ballot in range(1, 90):
        oie = r.choice([1, 1, 2])
        ballots[ballot] = (oie, r.sample(LETTERS[oie], r.randint(1, len(LETTERS[oie]))))
    ballots[90] = (3, ["A"])
    return ballots


def outcome(oie, ids, rankings):
    """Rounds, stop reason and leaders by the plain counter."""
    if not any(rankings):
        return 0, "no_ballots", []
    rounds, stop = brute_count(LETTERS[oie], rankings)
    top = max(rounds[-1].values())
    return len(rounds), stop, sorted(ids[(oie, c)] for c, votes in rounds[-1].items() if votes == top)


def as_data(spark, ballots):
    rows = [(b, oie, list(enumerate(ranking, 1))) for b, (oie, ranking) in ballots.items()]
    return election_data(spark, {oie: list(letters) for oie, letters in LETTERS.items()}, rows)


def test_withdrawn_candidacies_are_passed_over(spark):
    ballots = random_ballots()
    data, ids = as_data(spark, ballots)
    want = set()
    for (oie, letter), coie in ids.items():
        rankings = [ranking for o, ranking in ballots.values() if o == oie]
        first = any(ranking[0] == letter for ranking in rankings)
        own = outcome(oie, ids, rankings)
        new = outcome(oie, ids, [[c for c in ranking if c != letter] for ranking in rankings]) if first else own
        want.add((oie, coie, coie in own[2], new[0], new[1], tuple(new[2]), new[2] != own[2]))
    got = what_if.withdrawal_effects(data).collect()
    assert {(*r[:5], tuple(r["leaders"]), r["outcome_changed"]) for r in got} == want
    assert len(got) == len(want)


def test_results_after_each_day(spark):
    ballots = random_ballots()
    data, ids = as_data(spark, ballots)
    # Every ninth ballot has no time, and ballot 5 no row.
    days = {b: None if b % 9 == 0 or b == 5 else dt.date(2024, 11, 1 + b % 4) for b in ballots}
    rows = [(b, b, "P1", day and dt.datetime(day.year, day.month, day.day, 9)) for b, day in days.items() if b != 5]
    data = data.replace(ballot=spark.createDataFrame(rows, SCHEMAS["ballot"]))
    want = {}
    for oie in LETTERS:
        counts = []
        own = {b: ranking for b, (o, ranking) in ballots.items() if o == oie}
        for day in sorted({days[b] for b in own}, key=lambda d: d or dt.date.max):
            so_far = [ranking for b, ranking in own.items() if day is None or (days[b] or dt.date.max) <= day]
            counts.append((day, len(so_far), *outcome(oie, ids, so_far)))
        for i, (day, total, n_rounds, stop, leaders) in enumerate(counts):
            want[(oie, day)] = (total, n_rounds, stop, leaders, all(c[4] == leaders for c in counts[i:]))
    got = what_if.results_by_day(data).collect()
    assert {(r.oie_id, r.cast_date): (r.office_total_votes, r.n_rounds, r.stop_reason, r.leaders, r.settled) for r in got} == want
    assert len(got) == len(want)


def test_days_share_the_rankings_of_a_contest(spark, monkeypatch):
    n_days, per_day = 30, 4
    orders = random.Random(8).sample(list(itertools.permutations("ABCDE")), n_days * per_day)
    ballots = {b: (1, list(order)) for b, order in enumerate(orders, 1)}
    data, ids = as_data(spark, ballots)
    days = {b: dt.datetime(2024, 11, 1 + (b - 1) // per_day, 9) for b in ballots}
    data = data.replace(ballot=spark.createDataFrame([(b, b, "P1", day) for b, day in days.items()], SCHEMAS["ballot"]))
    stored = []

    def counted_store(df):
        table = lineage.store(df)
        stored.append(table.count())
        return table

    monkeypatch.setattr(what_if, "store", counted_store)
    got = {r.cast_date.day: (r.office_total_votes, r.n_rounds, r.stop_reason, r.leaders) for r in what_if.results_by_day(data).collect()}
    rankings = [ranking for _, ranking in ballots.values()]
    assert got == {day: (day * per_day, *outcome(1, ids, rankings[: day * per_day])) for day in range(1, n_days + 1)}
    # All rankings differ. None is stored again for the days after its own.
    assert max(stored) == len(ballots)


def test_stored_counts_that_break_rules(spark):
    def rounds(*fields, total=None):
        total = total or sum(fields[0].values())
        return [
            (coie, n, votes, (Decimal(100 * votes) / total).quantize(Decimal("0.00001"), "ROUND_HALF_UP"))
            for n, field in enumerate(fields)
            for coie, votes in field.items()
        ]

    good = rounds({1: 4, 2: 3, 3: 2}, {1: 5, 2: 4})
    counts = {
        1: (good, set()),
        2: (rounds({1: 4, 2: 3, 3: 2}), {"wrong_end"}),  # stopped although two could go on
        3: (rounds({1: 5, 2: 3, 3: 1}, {1: 6, 2: 3}), {"wrong_end"}),  # went on after a majority
        4: (rounds({1: 4, 2: 3, 3: 2}, {1: 5, 3: 4}), {"wrong_field"}),
        5: (rounds({1: 4, 2: 3, 3: 2}, {1: 6, 2: 2}), {"votes_fell"}),
        6: ([*good[:-1], (*good[-1][:3], Decimal("44.40000"))], {"wrong_share"}),
        7: (rounds({1: 4, 2: 3, 3: 2}, total=8), {"wrong_share"}),  # more votes than ballots
        8: ([(c, n + n, *x) for c, n, *x in good], {"missing_round"}),
        9: ([*good, (9, 1, 1, Decimal(1))], {"damaged_row"}),  # stands in another contest
        10: ([*good, good[0]], {"damaged_row"}),
        11: (good, {"unknown_count"}),
        12: (rounds({1: 1}, total=3), set()),  # the others exhausted
        13: ([*good, (None, 7, 1, Decimal(1))], {"damaged_row"}),
    }
    rows = [(100 * count + i, count, coie, n, votes, pct) for count, (cells, _) in counts.items() for i, (coie, n, votes, pct) in enumerate(cells)]
    results = spark.createDataFrame([*rows, rows[0]], COUNT_RESULT_SCHEMA)
    runs = spark.createDataFrame([(count, 1) for count in counts if count != 11], "id long, oie_id long")
    runs = runs.select(*(F.col(c) if c in runs.columns else F.lit(None).cast(f).alias(c) for c, f in ((f.name, f.dataType) for f in COUNT_RUN_SCHEMA)))
    standing = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (9, 2)], "id long, oie_id long")
    got = {(r.count_run_id, r.rule) for r in audit_stored_counts(runs, results, standing).collect()}
    assert got == {(count, rule) for count, (_, rules) in counts.items() for rule in rules}
