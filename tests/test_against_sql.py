"""Jobs compared with reference SQL run by DuckDB over the same tables."""

import os
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from rankcount import jobs
from rankcount.operators import extract_sql, history_sql, integrity_sql, reports_sql
from rankcount.plans import tabulate_sql
from rankcount.sources.schemas import STORED_TABLES

CASES = {
    "tabulate_all_elections": (jobs.tabulate_all_elections, tabulate_sql.TABULATE_ALL_ELECTIONS_SQL),
    "tabulate_uncapped": (jobs.tabulate_uncapped, tabulate_sql.TABULATE_UNCAPPED_SQL),
    "tabulate_election": (jobs.tabulate_election, tabulate_sql.TABULATE_ELECTION_SQL),
    "tabulate_contest": (jobs.tabulate_contest, tabulate_sql.TABULATE_CONTEST_SQL),
    "exhausted_by_round": (jobs.exhausted_by_round, tabulate_sql.EXHAUSTED_BY_ROUND_SQL),
    "check_primary_keys": (jobs.check_primary_keys, integrity_sql.CHECK_PRIMARY_KEYS_SQL),
    "check_foreign_keys": (jobs.check_foreign_keys, integrity_sql.CHECK_FOREIGN_KEYS_SQL),
    "check_office_locality": (jobs.check_office_locality, integrity_sql.CHECK_OFFICE_LOCALITY_SQL),
    "check_candidate_type": (jobs.check_candidate_type, integrity_sql.CHECK_CANDIDATE_TYPE_SQL),
    "check_required": (jobs.check_required, integrity_sql.CHECK_REQUIRED_SQL),
    "contest_slates": (jobs.contest_slates, reports_sql.CONTEST_SLATES_SQL),
    "office_localities": (jobs.office_localities, reports_sql.OFFICE_LOCALITIES_SQL),
    "repeat_voters": (jobs.repeat_voters, reports_sql.REPEAT_VOTERS_SQL),
    "blank_ballots": (jobs.blank_ballots, reports_sql.BLANK_BALLOTS_SQL),
    "turnout_by_precinct_day": (jobs.turnout_by_precinct_day, reports_sql.TURNOUT_BY_PRECINCT_DAY_SQL),
    "intake_readiness": (jobs.intake_readiness, reports_sql.INTAKE_READINESS_SQL),
    "ballot_rankings": (jobs.ballot_rankings, reports_sql.BALLOT_RANKINGS_SQL),
    "contest_totals": (jobs.contest_totals, reports_sql.CONTEST_TOTALS_SQL),
    "malformed_rankings": (jobs.malformed_rankings, reports_sql.MALFORMED_RANKINGS_SQL),
    "tally": (jobs.tally, reports_sql.TALLY_SQL),
    "head_to_head": (jobs.head_to_head, reports_sql.HEAD_TO_HEAD_SQL),
    "extract_election": (jobs.extract_election, extract_sql.EXTRACT_ELECTION_SQL),
    "results_history": (jobs.results_history, history_sql.RESULTS_HISTORY_SQL),
    "stored_results_report": (jobs.stored_results_report, history_sql.STORED_RESULTS_REPORT_SQL),
}


def _cell(x):
    if x is None:
        return None
    try:
        if pd.isna(x):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(x, (Decimal, float)):
        return str(Decimal(str(x)).normalize())
    if hasattr(x, "tolist"):
        x = x.tolist()
    if isinstance(x, (list, tuple)):
        return str([_cell(v) for v in x])
    if isinstance(x, pd.Timestamp):
        return str(x.to_pydatetime())
    return str(x)


def _rows(records, cols):
    return sorted((tuple(_cell(r[c]) for c in cols) for r in records), key=lambda t: tuple("" if v is None else v for v in t))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    con = duckdb.connect()
    for t in [*STORED_TABLES, "count_run", "count_result"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(sql).fetch_df()
    cols = list(expected.columns)
    got = job(spark, folder).select(*cols).collect()
    exp = expected.to_dict("records")
    if name == "turnout_by_precinct_day":
        for r in exp:
            r["cast_date"] = None if r["cast_date"] is None or r["cast_date"] != r["cast_date"] else r["cast_date"].date()
    assert _rows([r.asDict() for r in got], cols) == _rows(exp, cols)
