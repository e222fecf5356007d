"""Cutting lineage with reliable checkpoints.

Iterative jobs (the round loop) would otherwise carry every earlier round in
their plan.  Checkpoints go to the folder named by ``spark.checkpoint.dir``,
which on a cluster must be shared storage so that a lost executor does not
take checkpointed data with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the checkpoint folder and return it with a short plan."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A folder below the checkpoint folder for tables a job writes for itself."""
    import uuid

    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/rankcount-{name}-{uuid.uuid4().hex}"


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and return it as a table.

    Unlike a checkpoint, the table tells Spark its size, so joins with it are planned by
    bytes, and later reads take only the columns they need.
    """
    path = scratch_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
