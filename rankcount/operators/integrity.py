"""Integrity rules of the stored tables.

Parquet enforces no key, reference or check, so each rule is a job that
returns its violations as rows ``(table_name, rule, key, n_rows)``.  ``key``
is the offending key as text, values joined by ',' and NULL written as
``NULL``.  Writers refuse a batch while any rule returns rows.

Checks over the large tables aggregate before they join: a reference check
on marks first counts marks per referenced id (partial aggregation collapses
a hot id map-side), then anti-joins those few rows with the target ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcount.functions.expressions import key_text
from rankcount.functions.tasks import tasks_for
from rankcount.sources.schemas import (
    CANDIDATE_TYPES,
    FOREIGN_KEYS,
    LENGTH_LIMITS,
    REQUIRED_COLUMNS,
    STORED_TABLES,
    UNIQUE_KEYS,
)

VIOLATION_SCHEMA = "table_name string, rule string, key string, n_rows bigint"


def _violations(df: DataFrame, table: str, rule, key) -> DataFrame:
    rule_col = F.lit(rule) if isinstance(rule, str) else rule
    return df.select(
        F.lit(table).alias("table_name"),
        rule_col.alias("rule"),
        key.alias("key"),
        F.col("n_rows").cast("long").alias("n_rows"),
    )


def _union(parts: list[DataFrame], spark) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], VIOLATION_SCHEMA)
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """ids that are NULL (pk_null) or held by two or more rows (pk_repeat)."""
    key = ["table_name", "id"]
    ids = reduce(DataFrame.unionByName, [tables[name].select(F.lit(name).alias("table_name"), "id") for name in STORED_TABLES])
    counts = ids.repartition(tasks_for(ids), *key).groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
    rule = F.when(F.col("id").isNull(), "pk_null").otherwise("pk_repeat")
    return counts.where(F.col("id").isNull() | (F.col("n_rows") > 1)).select(
        "table_name", rule.alias("rule"), key_text("id").alias("key"), "n_rows"
    )


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL references to ids that the target table does not hold."""
    parts = []
    for table, column, target in FOREIGN_KEYS:
        refs = (
            tables[table]
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("_ref"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
        ids = tables[target].where(F.col("id").isNotNull()).select(F.col("id").alias("_ref")).distinct()
        missing = refs.join(ids, "_ref", "left_anti")
        parts.append(_violations(missing, table, f"fk_{column}", key_text("_ref")))
    return _union(parts, next(iter(tables.values())).sparkSession)


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Values of a declared unique key held by two or more distinct ids."""
    parts = []
    for table, rule, cols in UNIQUE_KEYS:
        df = tables[table].dropna(subset=cols).select(*cols, "id")
        counts = df.repartition(tasks_for(tables[table]), *cols).groupBy(*cols).agg(F.count_distinct("id").alias("n_rows"))
        parts.append(_violations(counts.where(F.col("n_rows") > 1), table, rule, key_text(*cols)))
    return _union(parts, next(iter(tables.values())).sparkSession)


def check_office_locality(offices: DataFrame) -> DataFrame:
    """Offices naming zero or several of county, city and state."""
    n = sum(F.col(c).isNotNull().cast("int") for c in ["county_id", "city_id", "state_id"])
    bad = offices.where(n != 1).groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
    return _violations(bad, "office", "one_locality", key_text("id"))


def check_candidate_type(candidacies: DataFrame) -> DataFrame:
    """Candidacies whose type is set but is not exactly an allowed value."""
    bad = candidacies.where(
        F.col("candidate_type").isNotNull() & ~F.col("candidate_type").isin(CANDIDATE_TYPES)
    )
    bad = bad.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
    return _violations(bad, "candidate_oie", "candidate_type", key_text("id"))


def check_required(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs in columns declared NOT NULL."""
    parts = []
    for table, column in REQUIRED_COLUMNS:
        bad = tables[table].where(F.col(column).isNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(_violations(bad, table, f"required_{column}", key_text("id")))
    return _union(parts, next(iter(tables.values())).sparkSession)


def check_lengths(tables: dict[str, DataFrame]) -> DataFrame:
    """Text longer than its declared limit, trailing spaces not counted."""
    parts = []
    for table, column, limit in LENGTH_LIMITS:
        bad = (
            tables[table]
            .where(F.length(F.rtrim(F.col(column))) > limit)
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
        parts.append(_violations(bad, table, f"length_{column}", key_text("id")))
    return _union(parts, next(iter(tables.values())).sparkSession)


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of every rule, in one list."""
    return reduce(
        lambda a, b: a.unionByName(b),
        [
            check_primary_keys(tables),
            check_foreign_keys(tables),
            check_unique_keys(tables),
            check_office_locality(tables["office"]),
            check_candidate_type(tables["candidate_oie"]),
            check_required(tables),
            check_lengths(tables),
        ],
    )


def violating_rows(name: str, rows: DataFrame, violations: DataFrame) -> DataFrame:
    """How many of a table's rows there are, and how many of them break at least one rule.

    Columns: table_name, n_rows, n_violations. A row breaks a rule if it holds a key that the
    rule lists. Rules on single rows list ids; rows that share an id all break ``pk_repeat``, so
    matching those by id adds none.
    """
    keys = {f"fk_{column}": [column] for table, column, _ in FOREIGN_KEYS if table == name}
    keys |= {rule: columns for table, rule, columns in UNIQUE_KEYS if table == name}
    own = violations.where(F.col("table_name") == name)
    found = [(["id"], own.where(~F.col("rule").isin(list(keys))))]
    found += [(columns, own.where(F.col("rule") == rule)) for rule, columns in keys.items()]
    marked = rows.select(*{column for columns, _ in found for column in columns})
    for i, (columns, listed) in enumerate(found):
        listed = listed.select(F.col("key").alias(f"_key{i}")).distinct()
        marked = marked.join(listed, key_text(*columns) == F.col(f"_key{i}"), "left")
    broken = F.coalesce(*[f"_key{i}" for i in range(len(found))]).isNotNull()
    return marked.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(broken).alias("n_violations")).select(
        F.lit(name).alias("table_name"), "n_rows", "n_violations"
    )


def defaults_filled(contests: DataFrame, candidacies: DataFrame) -> DataFrame:
    """The defaulted columns' values per row, as text: what loading fills.

    Takes tables as loaded (after :func:`rankcount.sources.tables.apply_defaults`).
    """
    from rankcount.sources.tables import apply_defaults

    c = apply_defaults(contests, "office_in_election")
    k = apply_defaults(candidacies, "candidate_oie")
    return c.select(
        F.lit("office_in_election").alias("table_name"),
        "id",
        F.lit("quantity").alias("column_name"),
        F.col("quantity").cast("string").alias("value"),
    ).unionByName(
        k.select(
            F.lit("candidate_oie").alias("table_name"),
            "id",
            F.lit("candidate_type").alias("column_name"),
            F.col("candidate_type").cast("string").alias("value"),
        )
    )
