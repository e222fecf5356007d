"""The rows of one election's extract, in SQL."""

EXTRACT_ELECTION_SQL = """
WITH contest AS (SELECT * FROM office_in_election WHERE election_id = 1),
candidacy AS (SELECT * FROM candidate_oie WHERE oie_id IN (SELECT id FROM contest)),
mark AS (SELECT * FROM ballot_pref WHERE candidate_oie_id IN (SELECT id FROM candidacy)),
seat AS (SELECT * FROM office WHERE id IN (SELECT office_id FROM contest)),
run AS (SELECT * FROM count_run WHERE oie_id IN (SELECT id FROM contest))
SELECT 'state_area' AS table_name, id FROM state_area WHERE id IN (SELECT state_id FROM seat)
UNION SELECT 'county', id FROM county WHERE id IN (SELECT county_id FROM seat)
UNION SELECT 'city', id FROM city WHERE id IN (SELECT city_id FROM seat)
UNION SELECT 'party', id FROM party WHERE id IN (SELECT party_id FROM candidacy)
UNION SELECT 'election', id FROM election WHERE id = 1
UNION SELECT 'office', id FROM seat
UNION SELECT 'office_in_election', id FROM contest
UNION SELECT 'candidate', id FROM candidate WHERE id IN (SELECT candidate_id FROM candidacy)
UNION SELECT 'candidate_oie', id FROM candidacy
UNION SELECT 'ballot', id FROM ballot WHERE id IN (SELECT ballot_id FROM mark)
UNION SELECT 'ballot_pref', id FROM mark
UNION SELECT 'count_run', id FROM run
UNION SELECT 'count_result', id FROM count_result WHERE count_run_id IN (SELECT id FROM run)
"""
