"""Reading the election tables.

``ElectionData`` holds one DataFrame per table.  Tables are read with their
declared schema, so a file whose columns cannot be read as the declared types
fails the read instead of being silently reinterpreted.
"""

from __future__ import annotations

import dataclasses
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcount.sources.schemas import (
    COUNT_RESULT_SCHEMA,
    COUNT_RUN_SCHEMA,
    DEFAULTS,
    FEED_SCHEMA,
    SCHEMAS,
    STORED_TABLES,
)


def table_path(folder: str, name: str) -> str:
    """Path of one table below ``folder``: ``name.parquet`` if present, else ``name``.

    Looked up through Hadoop's file systems, so any folder that Spark reads will do.
    """
    spark = SparkSession.active()
    candidate = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    files = candidate.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return f"{folder.rstrip('/')}/{name}" + (".parquet" if files.exists(candidate) else "")


def apply_defaults(df: DataFrame, name: str) -> DataFrame:
    """Add each declared default column that ``df`` lacks.

    A column that is present keeps its stored values, NULL included.
    """
    for table, column, value in DEFAULTS:
        if table == name and column not in df.columns:
            target = SCHEMAS[name][column].dataType
            df = df.withColumn(column, F.lit(value).cast(target))
    return df


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast ``df`` to the declared schema of ``name``, in declared column order."""
    schema = SCHEMAS[name]
    df = apply_defaults(df, name)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_table(spark: SparkSession, name: str, source: str, fmt: str = "parquet") -> DataFrame:
    """Load one table from ``source`` under its declared schema.

    Parquet is read with the declared schema minus any defaulted column the
    file lacks; other formats (json, csv) are read with the declared schema
    and their dates parsed by Spark.  Declared defaults are then filled.
    """
    schema = SCHEMAS[name]
    if fmt == "parquet":
        present = set(spark.read.parquet(source).columns)
        fields = [f for f in schema.fields if f.name in present]
        missing = [f.name for f in schema.fields if f.name not in present]
        defaulted = {c for t, c, _ in DEFAULTS if t == name}
        absent = [c for c in missing if c not in defaulted]
        if absent:
            raise ValueError(f"{name}: file lacks declared columns {absent}")
        from pyspark.sql.types import StructType

        df = spark.read.schema(StructType(fields)).parquet(source)
    else:
        reader = spark.read.schema(schema)
        if fmt == "csv":
            reader = reader.option("header", "true").option("dateFormat", "dd MMM yyyy")
        df = reader.format(fmt).load(source)
    return conform(df, name)


@dataclass(frozen=True)
class ElectionData:
    """One snapshot of the election tables, each as a lazy DataFrame."""

    state_area: DataFrame
    county: DataFrame
    city: DataFrame
    party: DataFrame
    election: DataFrame
    office: DataFrame
    office_in_election: DataFrame
    candidate: DataFrame
    candidate_oie: DataFrame
    ballot: DataFrame
    ballot_pref: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "ElectionData":
        """A copy with some tables swapped, e.g. new candidacy flags."""
        return dataclasses.replace(self, **tables)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STORED_TABLES}


def load_election_data(spark: SparkSession, folder: str, fmt: str = "parquet") -> ElectionData:
    """Load every stored table below ``folder`` under its declared schema."""
    return ElectionData(
        **{name: load_table(spark, name, table_path(folder, name), fmt) for name in STORED_TABLES}
    )


def load_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The arriving-ballot feed below ``folder`` as a batch DataFrame, in file order."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(folder, "ballot_feed"))


def load_stored_counts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Earlier counts below ``folder`` and the results they stored."""
    runs = spark.read.schema(COUNT_RUN_SCHEMA).parquet(table_path(folder, "count_run"))
    return runs, spark.read.schema(COUNT_RESULT_SCHEMA).parquet(table_path(folder, "count_result"))


def publish_folder(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> None:
    """Write ``tables`` as a new folder that every job can read.

    They are written beside ``target``, which gets its name only when all are complete. A ``target`` that exists is refused.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = target.rstrip("/")
    files = hadoop_path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(hadoop_path(target)):
        raise ValueError(f"{target} exists already")
    unfinished = f"{target}.unfinished-{uuid.uuid4().hex}"
    for name, rows in tables.items():
        rows.write.parquet(f"{unfinished}/{name}.parquet")
    if not files.rename(hadoop_path(unfinished), hadoop_path(target)):
        raise RuntimeError(f"{unfinished} is complete but could not be renamed to {target}")
