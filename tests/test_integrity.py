"""One violating row per integrity rule, and the NULL cases that must pass."""

import datetime as dt

from builders import election_data
from rankcount.operators import integrity
from rankcount.sources.schemas import SCHEMAS, STORED_TABLES


def _tables(spark, **rows):
    return {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in STORED_TABLES}


def _found(df):
    return {(r["table_name"], r["rule"], r["key"], r["n_rows"]) for r in df.collect()}


def test_primary_keys(spark):
    t = _tables(
        spark,
        party=[(1, "Alpha", "A"), (1, "Alpha", "A"), (None, "Beta", "B")],
    )
    assert _found(integrity.check_primary_keys(t)) == {
        ("party", "pk_repeat", "1", 2),
        ("party", "pk_null", "NULL", 1),
    }


def test_foreign_keys_and_null_reference_passes(spark):
    t = _tables(
        spark,
        state_area=[(1, "S", None, None, None, None, None)],
        office=[(1, "Mayor", None, 7, None, 1, None), (2, "Governor", None, None, 1, 1, None), (3, "Clerk", None, None, None, 1, None)],
    )
    assert _found(integrity.check_foreign_keys(t)) == {("office", "fk_city_id", "7", 1)}


def test_unique_keys_ignore_null_and_copies(spark):
    t = _tables(
        spark,
        party=[(1, "Alpha", "A"), (2, "Other", "A"), (3, "Third", "a")],
        candidate_oie=[
            (1, None, 5, False, dt.date(2024, 1, 1), None, "printed"),
            (2, None, 5, False, dt.date(2024, 1, 1), None, "printed"),
        ],
        ballot_pref=[(1, 10, 1, 100), (1, 10, 1, 100), (2, 10, 2, 100)],
    )
    assert _found(integrity.check_unique_keys(t)) == {
        ("party", "uk_label", "A", 2),
        ("ballot_pref", "uk_mark", "10,100", 2),
    }


def test_office_locality(spark):
    offices = spark.createDataFrame(
        [(1, "None", None, None, None, 1, None), (2, "Two", 1, 1, None, 1, None), (3, "One", None, None, 1, 1, None)],
        SCHEMAS["office"],
    )
    assert _found(integrity.check_office_locality(offices)) == {
        ("office", "one_locality", "1", 1),
        ("office", "one_locality", "2", 1),
    }


def test_candidate_type_null_passes(spark):
    c = spark.createDataFrame(
        [
            (1, 1, 1, False, dt.date(2024, 1, 1), None, "printed"),
            (2, 1, 1, False, dt.date(2024, 1, 1), None, None),
            (3, 1, 1, False, dt.date(2024, 1, 1), None, "Write-In"),
            (4, 1, 1, False, dt.date(2024, 1, 1), None, "printed "),
        ],
        SCHEMAS["candidate_oie"],
    )
    assert _found(integrity.check_candidate_type(c)) == {
        ("candidate_oie", "candidate_type", "3", 1),
        ("candidate_oie", "candidate_type", "4", 1),
    }


def test_required_and_lengths(spark):
    t = _tables(
        spark,
        election=[(1, None, None, None, None)],
        party=[(1, "P" * 81, "L" * 20 + "   "), (2, "Q", "  " + "M" * 19)],
        candidate=[(1, "", None, None, None)],
    )
    assert _found(integrity.check_required(t)) == {("election", "required_ballotingclosed", "1", 1)}
    assert _found(integrity.check_lengths(t)) == {
        ("party", "length_party_name", "1", 1),
        ("party", "length_party_ballot_label", "2", 1),
    }


def test_report_is_the_union(spark):
    t = _tables(spark, party=[(1, "Alpha", "A"), (1, "Alpha", "A")], election=[(5, None, None, None, None)])
    rules = {r["rule"] for r in integrity.integrity_report(t).collect()}
    assert rules == {"pk_repeat", "required_ballotingclosed"}


def test_defaults_fill_only_missing_columns(spark):
    from rankcount.sources.tables import apply_defaults

    contests = spark.createDataFrame([(1, 1, 1, None)], SCHEMAS["office_in_election"])
    kept = apply_defaults(contests, "office_in_election").collect()[0]
    assert kept["quantity"] is None
    filled = apply_defaults(contests.drop("quantity"), "office_in_election").collect()[0]
    assert filled["quantity"] == 1


def test_rows_are_counted_once_however_many_rules_they_break(spark):
    marks = spark.createDataFrame(
        # The first two share ballot and candidacy, and the ballot is unknown; the third's candidacy is unknown.
        [(1, 9, 1, 101), (2, 9, 2, 101), (3, 1, 1, 999), (4, 1, 2, 101), (None, 1, 3, None)],
        SCHEMAS["ballot_pref"],
    )
    data, _ = election_data(spark, {1: ["A"]}, [(1, 1, [(1, "A")])], ballot_pref=marks)
    found = integrity.integrity_report(data.tables())
    assert tuple(integrity.violating_rows("ballot_pref", marks, found).first()) == ("ballot_pref", 5, 4)
    assert tuple(integrity.violating_rows("ballot", data.ballot, found).first()) == ("ballot", 1, 0)
