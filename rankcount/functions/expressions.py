"""Column expressions shared by the counting and reporting jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

SHARE_TYPE = DecimalType(8, 5)
REPORT_SHARE_TYPE = DecimalType(8, 3)


def share(votes: str, total: str) -> Column:
    """100 x votes / total, rounded half up to 5 places, as decimal(8,5).

    Worked in integers so that no floating point or decimal precision limit
    is involved: the share in units of 0.00001 is
    ``(2 * votes * 10^7 + total) div (2 * total)``, exact for up to about
    4 x 10^11 votes.  NULL when total is 0 or NULL, and when
    repeated marks make the share 1000 or more, which the type cannot hold.  Takes column names.
    """
    v = f"CAST(`{votes}` AS BIGINT)"
    t = f"CAST(`{total}` AS BIGINT)"
    units = F.expr(f"CASE WHEN {t} > 0 THEN (2 * {v} * 10000000 + {t}) div (2 * {t}) END")
    return (units.cast("decimal(20,0)") / F.lit(100000).cast("decimal(20,0)")).try_cast(SHARE_TYPE)


def truncate_share(pct: Column | str, places: int = 3) -> Column:
    """A stored share truncated (not rounded) to ``places`` places."""
    p = F.col(pct) if isinstance(pct, str) else pct
    factor = 10**places
    unit = F.lit(factor).cast("decimal(10,0)")
    truncated = F.when(
        p >= 0, F.floor(p * unit)
    ).otherwise(F.ceil(p * unit))
    return (truncated.cast("decimal(20,0)") / unit).cast(REPORT_SHARE_TYPE)


def first_continuing(ranking: Column | str, continuing: Column | str) -> Column:
    """First entry of ``ranking`` that is in the array ``continuing``, else NULL."""
    r = F.col(ranking) if isinstance(ranking, str) else ranking
    c = F.col(continuing) if isinstance(continuing, str) else continuing
    return F.get(F.array_intersect(r, c), 0)


def drawn(seed: int, *keys: Column | str) -> Column:
    """A number drawn for the ``keys``: the same for the same seed however often it is worked out, and evenly spread.

    Ordering a group by it shuffles the group.
    """
    return F.xxhash64(F.lit(seed), *keys)


def key_text(*cols: Column | str) -> Column:
    """Key values as text joined by ',', a NULL written as NULL."""
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("NULL"))
        for c in cols
    ]
    return F.concat_ws(",", *parts)


def file_order() -> list[Column]:
    """Columns giving the order of rows as stored: file, then row within it.

    Uses Parquet's hidden metadata columns, so the order is a property of
    the data, not of how a scan was split, and it is the same on a retry.
    """
    return [F.col("_metadata.file_path"), F.col("_metadata.row_index")]
