"""One election with everything that belongs to it, as tables of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcount.functions.tasks import tasks_for


def extract_election(tables: dict[str, DataFrame], election_id: int) -> dict[str, DataFrame]:
    """The rows of each of ``tables`` that belong to the election, whole and as stored.

    These are its contests, their candidacies, all marks for those with the ballots that have such marks, the contests' counts
    with their results, and the offices, people, parties and places that these rows name. Copies with one id
    are kept once; a NULL or unknown reference adds nothing. Marks are never dropped for being malformed.
    """

    tasks = {name: tasks_for(rows) for name, rows in tables.items()}

    def named(name: str, rows: DataFrame, owner: str, column: str) -> DataFrame:
        n = max(tasks[name], tasks[owner])
        ids = rows.select(F.col(column).alias("id")).repartition(n, "id")
        return tables[name].repartition(n, "id").join(ids, "id", "left_semi").select(*tables[name].columns)

    def belonging(name: str, column: str, owners: DataFrame) -> DataFrame:
        ids = owners.select(F.col("id").alias(column))
        return tables[name].join(ids, column, "left_semi").select(*tables[name].columns)

    election = tables["election"].where(F.col("id") == F.lit(election_id))
    contests = belonging("office_in_election", "election_id", election)
    candidacies = belonging("candidate_oie", "oie_id", contests)
    marks = belonging("ballot_pref", "candidate_oie_id", candidacies)
    offices = named("office", contests, "office_in_election", "office_id")
    runs = belonging("count_run", "oie_id", contests)
    found = {
        "state_area": named("state_area", offices, "office", "state_id"),
        "county": named("county", offices, "office", "county_id"),
        "city": named("city", offices, "office", "city_id"),
        "party": named("party", candidacies, "candidate_oie", "party_id"),
        "election": election,
        "office": offices,
        "office_in_election": contests,
        "candidate": named("candidate", candidacies, "candidate_oie", "candidate_id"),
        "candidate_oie": candidacies,
        "ballot": named("ballot", marks, "ballot_pref", "ballot_id"),
        "ballot_pref": marks,
        "count_run": runs,
        "count_result": belonging("count_result", "count_run_id", runs),
    }
    return {name: rows.repartition(tasks[name], "id").dropDuplicates(["id"]) for name, rows in found.items()}
