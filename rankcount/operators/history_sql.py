"""Reference SQL (DuckDB dialect) for reports on stored counts, used by the tests."""

from __future__ import annotations

# Results that hold: of several rows for one count, round and candidacy, the highest id.
RECORDED_SQL = """
recorded AS (
  SELECT count_run_id, voting_round, candidate_oie_id,
         arg_max(struct_pack(votes := votesreceived, share := pctvotesforoffice), id) AS cell
  FROM count_result WHERE candidate_oie_id IS NOT NULL GROUP BY ALL)
"""

# Every count beside the contest's previous one.
RESULTS_HISTORY_SQL = (
    "WITH "
    + RECORDED_SQL.strip()
    + """,
runs AS (
  SELECT id, oie_id, row_number() OVER w AS count_no, lag(id) OVER w AS previous_id
  FROM count_run WINDOW w AS (PARTITION BY oie_id ORDER BY counted_at NULLS FIRST, id)),
last_round AS (
  SELECT *, max(voting_round) OVER (PARTITION BY count_run_id) AS final FROM recorded),
field AS (
  SELECT *, max(cell.votes) OVER (PARTITION BY count_run_id) AS top FROM last_round WHERE voting_round = final),
leaders AS (
  SELECT count_run_id, string_agg(candidate_oie_id, ',' ORDER BY candidate_oie_id) AS who
  FROM field WHERE cell.votes = top GROUP BY count_run_id),
cells AS (
  SELECT r.id AS run, c.voting_round, c.candidate_oie_id FROM runs r JOIN recorded c ON c.count_run_id = r.id
  UNION
  SELECT r.id, c.voting_round, c.candidate_oie_id FROM runs r JOIN recorded c ON c.count_run_id = r.previous_id)
SELECT r.oie_id, CAST(r.count_no AS INT) AS count_no, r.id AS count_run_id, x.voting_round, x.candidate_oie_id,
       a.cell.votes AS votesreceived, b.cell.votes AS previous_votes,
       CASE WHEN r.previous_id IS NOT NULL THEN coalesce(la.who, '') <> coalesce(lb.who, '') END AS outcome_changed
FROM cells x JOIN runs r ON r.id = x.run
LEFT JOIN recorded a ON a.count_run_id = r.id AND a.voting_round = x.voting_round AND a.candidate_oie_id = x.candidate_oie_id
LEFT JOIN recorded b ON b.count_run_id = r.previous_id AND b.voting_round = x.voting_round
                    AND b.candidate_oie_id = x.candidate_oie_id
LEFT JOIN leaders la ON la.count_run_id = r.id
LEFT JOIN leaders lb ON lb.count_run_id = r.previous_id
"""
)

ROUND_CELLS_SQL = ",\n       ".join(
    f"max(s.cell.votes) FILTER (WHERE s.voting_round = {r}) AS {name}votes,\n       "
    f"CAST(trunc(max(s.cell.share) FILTER (WHERE s.voting_round = {r}) * 1000) / 1000 AS DECIMAL(8,3)) AS {name}pct"
    for r, name in enumerate(["initialround", *(f"round{i}" for i in range(1, 10))])
)

# The latest stored count of every contest, rounds side by side.
STORED_RESULTS_REPORT_SQL = (
    "WITH "
    + RECORDED_SQL.strip()
    + f""",
latest AS (
  SELECT id, oie_id FROM count_run
  QUALIFY row_number() OVER (PARTITION BY oie_id ORDER BY counted_at DESC NULLS LAST, id DESC) = 1),
places AS (
  SELECT o.id AS office_id, p.city_name AS locality FROM office o JOIN city p ON p.id = o.city_id
  UNION SELECT o.id, p.county_name FROM office o JOIN county p ON p.id = o.county_id
  UNION SELECT o.id, p.state_name FROM office o JOIN state_area p ON p.id = o.state_id)
SELECT c.election_id, o.office_name, o.id AS office_id, p.locality, n.candidate_name, n.id AS candidate_id,
       {ROUND_CELLS_SQL}
FROM candidate_oie k
JOIN office_in_election c ON c.id = k.oie_id
JOIN office o ON o.id = c.office_id
JOIN candidate n ON n.id = k.candidate_id
LEFT JOIN places p ON p.office_id = o.id
LEFT JOIN latest l ON l.oie_id = k.oie_id
LEFT JOIN recorded s ON s.count_run_id = l.id AND s.candidate_oie_id = k.id
GROUP BY k.id, c.election_id, o.office_name, o.id, p.locality, n.candidate_name, n.id
"""
)
