"""A counted election database in SQL: the stored tables and two views over them, by name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rankcount.functions.lineage import store
from rankcount.operators.rankings import current_tally
from rankcount.operators.reports import results_pivot
from rankcount.sources.tables import ElectionData

#: Current votes of every candidacy beside its contest's report.
VOTES_BESIDE_REPORT_SQL = """
SELECT e.election_id, e.coie_id, r.office_name, r.locality, r.candidate_name, r.initialroundvotes, e.numvotes, e.pcteffectiveballots
FROM vEffectiveBallot e
JOIN office_in_election c ON c.id = e.oie_id
JOIN vResultsPivot r ON r.election_id = e.election_id AND r.candidate_id = e.candidate_id AND r.office_id = c.office_id
"""


def create_views(data: ElectionData, results: DataFrame) -> None:
    """Name the tables of ``data`` and the views ``vEffectiveBallot`` and ``vResultsPivot`` in its Spark session.

    The first view is the tally under the stored flags, kept so that queries do not read the marks again; the second shows
    ``results`` round by round. Views of the same names are replaced.
    """
    for name, table in data.tables().items():
        table.createOrReplaceTempView(name)
    store(current_tally(data)).createOrReplaceTempView("vEffectiveBallot")
    results_pivot(data, results).createOrReplaceTempView("vResultsPivot")
