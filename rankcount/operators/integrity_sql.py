"""Reference SQL (DuckDB dialect) for the integrity rules, used by the tests.

Each query reads views named like the stored tables and returns
(table_name, rule, key, n_rows).
"""

from __future__ import annotations

from rankcount.sources.schemas import FOREIGN_KEYS, REQUIRED_COLUMNS, STORED_TABLES


def _key(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), 'NULL')"


# ids that are NULL or held by two or more rows, in every stored table.
CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CASE WHEN id IS NULL THEN 'pk_null' ELSE 'pk_repeat' END AS rule,
           {_key('id')} AS key, CAST(count(*) AS BIGINT) AS n_rows
    FROM {t} GROUP BY id HAVING id IS NULL OR count(*) > 1"""
    for t in STORED_TABLES
)

# References to ids the target table lacks; NULL references pass.
CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, 'fk_{c}' AS rule, {_key(c)} AS key, CAST(count(*) AS BIGINT) AS n_rows
    FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {target} WHERE id IS NOT NULL)
    GROUP BY {c}"""
    for t, c, target in FOREIGN_KEYS
)

# Offices naming zero or several of county, city and state.
CHECK_OFFICE_LOCALITY_SQL = f"""
SELECT 'office' AS table_name, 'one_locality' AS rule, {_key('id')} AS key, CAST(count(*) AS BIGINT) AS n_rows
FROM office
WHERE (CAST(county_id IS NOT NULL AS INTEGER) + CAST(city_id IS NOT NULL AS INTEGER)
       + CAST(state_id IS NOT NULL AS INTEGER)) <> 1
GROUP BY id
"""

# Candidacy types that are set but not exactly printed or write-in.
CHECK_CANDIDATE_TYPE_SQL = f"""
SELECT 'candidate_oie' AS table_name, 'candidate_type' AS rule, {_key('id')} AS key,
       CAST(count(*) AS BIGINT) AS n_rows
FROM candidate_oie
WHERE candidate_type IS NOT NULL AND candidate_type NOT IN ('printed', 'write-in')
GROUP BY id
"""

# NULLs in the columns declared NOT NULL.
CHECK_REQUIRED_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, 'required_{c}' AS rule, {_key('id')} AS key, CAST(count(*) AS BIGINT) AS n_rows
    FROM {t} WHERE {c} IS NULL GROUP BY id"""
    for t, c in REQUIRED_COLUMNS
)
