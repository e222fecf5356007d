"""Choosing bounded training rows the same way at every table size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def pick_per_class(rows: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` rows of each non-null ``label``, in an order fixed by a hash of ``doc_id``.

    Each input partition passes on no more than ``most`` rows a label.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    return (
        rows.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .withColumn("_place", F.row_number().over(order))
        .filter(F.col("_place") <= most)
        .drop("_place")
    )
