"""Reference SQL (DuckDB dialect) for reports and ranking jobs, used by the tests."""

from __future__ import annotations

from rankcount.plans.tabulate_sql import MARKS_SQL

# Every candidacy with its contest, office and person.
CONTEST_SLATES_SQL = """
SELECT c.election_id, k.oie_id, c.office_id, o.office_name, k.id AS coie_id, k.candidate_id,
       p.candidate_name, k.party_id, k.candidate_type
FROM candidate_oie k
JOIN office_in_election c ON c.id = k.oie_id
JOIN office o ON o.id = c.office_id
JOIN candidate p ON p.id = k.candidate_id
"""

# Names of each office's city, county or state.
OFFICE_LOCALITIES_SQL = """
SELECT o.id AS office_id, x.city_name AS locality FROM office o JOIN city x ON x.id = o.city_id
UNION
SELECT o.id, x.county_name FROM office o JOIN county x ON x.id = o.county_id
UNION
SELECT o.id, x.state_name FROM office o JOIN state_area x ON x.id = o.state_id
"""

# Voter ids on two or more distinct ballots.
REPEAT_VOTERS_SQL = """
SELECT voter_id, CAST(count(DISTINCT id) AS BIGINT) AS n_ballots, min(id) AS first_ballot_id
FROM ballot WHERE voter_id IS NOT NULL AND id IS NOT NULL
GROUP BY voter_id HAVING count(DISTINCT id) >= 2
"""

# Ballots no mark refers to.
BLANK_BALLOTS_SQL = """
SELECT id, precinctinfo, cast_timestamp FROM ballot b
WHERE NOT EXISTS (SELECT 1 FROM ballot_pref p WHERE p.ballot_id = b.id)
"""

# Ballots per precinct and day.
TURNOUT_BY_PRECINCT_DAY_SQL = """
SELECT precinctinfo, CAST(cast_timestamp AS DATE) AS cast_date, CAST(count(DISTINCT id) AS BIGINT) AS n_ballots
FROM ballot GROUP BY 1, 2
"""

# Per election: closed, no_candidacies or ok.
INTAKE_READINESS_SQL = """
SELECT e.id AS election_id,
       CASE WHEN e.ballotingclosed IS TRUE THEN 'closed'
            WHEN NOT EXISTS (SELECT 1 FROM candidate_oie k JOIN office_in_election c ON c.id = k.oie_id
                             WHERE c.election_id = e.id) THEN 'no_candidacies'
            ELSE 'ok' END AS status
FROM election e WHERE e.id IS NOT NULL
"""

# Counted rankings as ordered candidacy lists, ranks 1 to 11.
BALLOT_RANKINGS_SQL = (
    "WITH "
    + MARKS_SQL.strip()
    + """
SELECT m.ballot_id, m.oie_id, list(m.coie ORDER BY m.rnk) AS ranking
FROM m JOIN valid USING (ballot_id, oie_id) WHERE m.rnk <= 11
GROUP BY m.ballot_id, m.oie_id
"""
)

# Counted rankings per contest.
CONTEST_TOTALS_SQL = (
    "WITH " + MARKS_SQL.strip() + "\nSELECT oie_id, CAST(count(*) AS BIGINT) AS office_total_votes FROM valid GROUP BY oie_id"
)

# Refused rankings with the first reason that applies.
MALFORMED_RANKINGS_SQL = (
    "WITH "
    + MARKS_SQL.strip()
    + """
SELECT ballot_id, oie_id, CAST(n AS BIGINT) AS n_marks,
       CASE WHEN nn < n OR mn < 1 THEN 'bad_rank'
            WHEN nc < n THEN 'repeated_candidacy'
            WHEN nr < n THEN 'repeated_rank'
            ELSE 'no_rank_one' END AS reason
FROM r WHERE NOT (nn = n AND mn >= 1 AND nc = n AND nr = n AND n1 > 0)
"""
)

# Votes and shares per candidacy under the stored flags.
TALLY_SQL = (
    "WITH "
    + MARKS_SQL.strip()
    + """,
ranked AS (SELECT m.ballot_id, m.oie_id, m.coie, m.rnk FROM m JOIN valid USING (ballot_id, oie_id) WHERE m.rnk <= 11),
tot AS (SELECT oie_id, count(*) AS total FROM valid GROUP BY oie_id),
eff AS (SELECT r.ballot_id, r.oie_id, arg_min(r.coie, r.rnk) AS coie FROM ranked r
        JOIN candidate_oie k ON k.id = r.coie WHERE k.eliminated_tf IS NOT TRUE GROUP BY r.ballot_id, r.oie_id)
SELECT c.election_id, e.coie AS coie_id, e.oie_id, k.candidate_id, CAST(count(*) AS BIGINT) AS numvotes,
       CAST(CAST((2 * count(*) * 10000000 + t.total) // (2 * t.total) AS DECIMAL(18,0)) / 100000 AS DECIMAL(8,5))
         AS pcteffectiveballots,
       CAST(t.total AS BIGINT) AS office_total_votes
FROM eff e JOIN tot t USING (oie_id) JOIN candidate_oie k ON k.id = e.coie
LEFT JOIN office_in_election c ON c.id = e.oie_id
GROUP BY c.election_id, e.coie, e.oie_id, k.candidate_id, t.total
"""
)

# Rankings that prefer one candidacy of a counted contest to another.
HEAD_TO_HEAD_SQL = (
    "WITH "
    + MARKS_SQL.strip()
    + """,
ranked AS (SELECT m.ballot_id, m.oie_id, m.coie, m.rnk FROM m JOIN valid USING (ballot_id, oie_id) WHERE m.rnk <= 11),
pairs AS (SELECT a.oie_id, a.coie, b.coie AS rival FROM cand a JOIN cand b ON a.oie_id = b.oie_id AND a.coie <> b.coie
          WHERE a.oie_id IN (SELECT oie_id FROM valid)),
prefer AS (SELECT p.oie_id, p.coie, p.rival, count(a.ballot_id) FILTER (WHERE b.rnk IS NULL OR a.rnk < b.rnk) AS n
           FROM pairs p LEFT JOIN ranked a ON a.coie = p.coie
           LEFT JOIN ranked b ON b.coie = p.rival AND b.ballot_id = a.ballot_id GROUP BY ALL)
SELECT x.oie_id, x.coie AS coie_id, x.rival AS rival_coie_id, x.n AS n_prefer, x.n > y.n AS wins
FROM prefer x JOIN prefer y ON y.coie = x.rival AND y.rival = x.coie
"""
)
