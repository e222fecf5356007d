"""One election cut out of a database, counted and cut out again."""

import pytest

from rankcount import jobs


def test_extract_counts_alike_and_extracts_alike(spark, data_root, scratch):
    whole, first, second = f"{data_root}/odd", f"{scratch}/first", f"{scratch}/second"
    rows = jobs.extract_election(spark, whole, 1, first)
    again = jobs.extract_election(spark, first, 1, second)
    assert rows.count() == rows.distinct().count() > 0
    assert rows.exceptAll(again).isEmpty() and again.exceptAll(rows).isEmpty()
    counts = [jobs.tabulate_election(spark, folder, 1) for folder in (whole, first)]
    assert sorted(map(str, counts[0].collect())) == sorted(map(str, counts[1].collect()))
    with pytest.raises(ValueError, match="exists"):
        jobs.extract_election(spark, whole, 1, first)
    with pytest.raises(ValueError, match="no election"):
        jobs.extract_election(spark, whole, -5)
