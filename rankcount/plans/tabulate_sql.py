"""Reference SQL (DuckDB dialect) for the counting jobs.

Used by the tests as an independent statement of what the counts return.
Each query reads views named like the stored tables.  The round loop is
unrolled into ``ROUNDS`` groups of materialized CTEs, enough for the largest
slate the tables hold (a contest of k candidacies takes at most k - 1 rounds).
"""

from __future__ import annotations

ROUNDS = 24

# Counted rankings: distinct marks of known candidacies, grouped by ballot
# and contest, refusing bad ranks, repeats and a missing rank 1.
MARKS_SQL = """
cand AS (SELECT id AS coie, oie_id FROM candidate_oie WHERE id IS NOT NULL AND oie_id IS NOT NULL),
m AS (SELECT DISTINCT p.id, p.ballot_id, p.preference_num AS rnk, p.candidate_oie_id AS coie, c.oie_id
      FROM ballot_pref p JOIN cand c ON p.candidate_oie_id = c.coie
      WHERE p.ballot_id IS NOT NULL),
r AS (SELECT ballot_id, oie_id, count(*) AS n, count(DISTINCT coie) AS nc, count(DISTINCT rnk) AS nr,
             count(rnk) AS nn, min(rnk) AS mn, count(*) FILTER (WHERE rnk = 1) AS n1
      FROM m GROUP BY ballot_id, oie_id),
valid AS (SELECT ballot_id, oie_id FROM r WHERE nn = n AND mn >= 1 AND nc = n AND nr = n AND n1 > 0)
"""

CLOSED_CONTESTS_SQL = """
contests AS (SELECT o.id AS oie_id, o.election_id FROM office_in_election o
             JOIN election e ON e.id = o.election_id WHERE e.ballotingclosed IS TRUE)
"""


def rounds_sql(max_rank: int | None = 11, rounds: int = ROUNDS, contests_cte: str = CLOSED_CONTESTS_SQL) -> str:
    """SQL returning one row per recorded candidacy and round.

    Columns: oie_id, candidate_oie_id, voting_round, votesreceived,
    pctvotesforoffice, total, eliminated, stop_reason.
    """
    cap = "" if max_rank is None else f"WHERE m.rnk <= {max_rank}"
    parts = [
        "WITH " + MARKS_SQL.strip(),
        contests_cte.strip(),
        f"""ranked AS MATERIALIZED (SELECT m.ballot_id, m.oie_id, m.coie, m.rnk FROM m
              JOIN valid USING (ballot_id, oie_id) JOIN contests USING (oie_id) {cap})""",
        """tot AS MATERIALIZED (SELECT v.oie_id, count(*) AS total FROM valid v JOIN contests USING (oie_id) GROUP BY v.oie_id)""",
        """s0 AS MATERIALIZED (SELECT c.id AS coie, c.oie_id FROM candidate_oie c JOIN contests USING (oie_id)
              WHERE c.id IS NOT NULL)""",
    ]
    for i in range(rounds):
        parts.append(
            f"""e{i} AS MATERIALIZED (SELECT ballot_id, oie_id, arg_min(coie, rnk) AS coie
                  FROM ranked JOIN s{i} USING (oie_id, coie) GROUP BY ballot_id, oie_id)"""
        )
        parts.append(
            f"""v{i} AS MATERIALIZED (SELECT e.oie_id, e.coie, count(*) AS votes, t.total,
                  max(count(*)) OVER (PARTITION BY e.oie_id) AS top,
                  min(count(*)) OVER (PARTITION BY e.oie_id) AS low,
                  count(*) OVER (PARTITION BY e.oie_id) AS nact
                  FROM e{i} e JOIN tot t USING (oie_id) GROUP BY e.oie_id, e.coie, t.total)"""
        )
        parts.append(
            f"""d{i} AS MATERIALIZED (SELECT oie_id, coie, votes, total,
                  CASE WHEN 2 * top >= total THEN 'threshold'
                       WHEN nact - sum(CASE WHEN votes = low THEN 1 ELSE 0 END) OVER (PARTITION BY oie_id) < 2
                       THEN 'no_majority' END AS stop_reason,
                  votes = low AS is_low FROM v{i})"""
        )
        parts.append(
            f"""s{i + 1} AS MATERIALIZED (SELECT coie, oie_id FROM d{i}
                  WHERE stop_reason IS NULL AND NOT is_low)"""
        )
    union = "\nUNION ALL\n".join(
        f"""SELECT oie_id, coie AS candidate_oie_id, {i} AS voting_round, votes AS votesreceived,
                   CAST((2 * votes * 10000000 + total) // (2 * total) AS DECIMAL(18,0)) / 100000 AS pctvotesforoffice,
                   total, (stop_reason IS NULL AND is_low) AS eliminated, stop_reason
            FROM d{i}"""
        for i in range(rounds)
    )
    return ",\n".join(parts) + "\n" + union


def results_sql(max_rank: int | None = 11, contests_cte: str = CLOSED_CONTESTS_SQL) -> str:
    """The stored result columns of a count."""
    return (
        "SELECT candidate_oie_id, CAST(voting_round AS INTEGER) AS voting_round, "
        "CAST(votesreceived AS BIGINT) AS votesreceived, "
        "CAST(pctvotesforoffice AS DECIMAL(8,5)) AS pctvotesforoffice FROM ("
        + rounds_sql(max_rank, contests_cte=contests_cte)
        + ")"
    )


def election_contests_cte(election_id: int) -> str:
    return f"""
contests AS (SELECT o.id AS oie_id, o.election_id FROM office_in_election o
             JOIN election e ON e.id = o.election_id
             WHERE e.ballotingclosed IS TRUE AND o.election_id = {int(election_id)})
"""


def contest_cte(oie_id: int, election_id: int) -> str:
    return f"""
contests AS (SELECT o.id AS oie_id, o.election_id FROM office_in_election o
             JOIN election e ON e.id = o.election_id
             WHERE e.ballotingclosed IS TRUE AND o.election_id = {int(election_id)} AND o.id = {int(oie_id)})
"""


# Every contest of every closed election, ranks 1 to 11.
TABULATE_ALL_ELECTIONS_SQL = results_sql(11)

# The same count reading every rank.
TABULATE_UNCAPPED_SQL = results_sql(None)

# All contests of election 1.
TABULATE_ELECTION_SQL = results_sql(11, election_contests_cte(1))

# Contest 1 of election 1.
TABULATE_CONTEST_SQL = results_sql(11, contest_cte(1, 1))

# Per contest and recorded round: the fixed total and the exhausted rankings.
EXHAUSTED_BY_ROUND_SQL = (
    "SELECT oie_id, CAST(voting_round AS INTEGER) AS voting_round, CAST(total AS BIGINT) AS office_total_votes, "
    "CAST(total - sum(votesreceived) AS BIGINT) AS exhausted FROM ("
    + rounds_sql(11)
    + ") GROUP BY oie_id, voting_round, total"
)
