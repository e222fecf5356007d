"""A folder of published table snapshots.

Parquet has no transactions, so every write goes to a fresh folder and
becomes visible only when a new manifest naming it is written, last.  A
manifest lists, per table, the folders that make up its current rows, so:

* replacing a table lists one new folder;
* appending adds a folder to the list;
* several tables (ballots and their marks, results and flags) are
  published together by one manifest, or not at all;
* a stream records its last committed batch id in the manifest, so a
  replayed batch after a restart is recognized and skipped;
* the largest ids of a table are kept beside it, so an append numbers its rows
  without reading those stored.  Whoever writes the table without naming them
  makes the store forget them.

Layout below ``root``: ``<table>/written=<uuid>/`` data folders and
``_manifests/<seq>.json``.  The highest sequence number is current.  Files go
through Hadoop's FileSystem API, so ``root`` may be any URI Spark can write.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankcount.sources.schemas import RESULT_SCHEMA, SCHEMAS


@dataclass
class Manifest:
    seq: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    epochs: dict[str, int] = field(default_factory=dict)
    tops: dict[str, dict[str, int]] = field(default_factory=dict)


class SnapshotStore:
    """Versioned tables below ``root`` with atomic, manifest-based publishing."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- manifests -------------------------------------------------------
    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifests"

    def manifest(self) -> Manifest:
        d = self._Path(self._manifest_dir())
        if not self._fs.exists(d):
            return Manifest()
        seqs = []
        for st in self._fs.listStatus(d):
            name = st.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                seqs.append(int(name[:-5]))
        if not seqs:
            return Manifest()
        top = max(seqs)
        stream = self._fs.open(self._Path(f"{self._manifest_dir()}/{top}.json"))
        try:
            raw = bytes(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
        finally:
            stream.close()
        body = json.loads(raw.decode("utf-8"))
        return Manifest(seq=top, tables=body.get("tables", {}), epochs=body.get("epochs", {}), tops=body.get("tops", {}))

    def _write_manifest(self, m: Manifest) -> None:
        body = json.dumps({"tables": m.tables, "epochs": m.epochs, "tops": m.tops}, sort_keys=True).encode("utf-8")
        tmp = self._Path(f"{self._manifest_dir()}/.{m.seq}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(body))
        finally:
            out.close()
        final = self._Path(f"{self._manifest_dir()}/{m.seq}.json")
        if not self._fs.rename(tmp, final):
            raise RuntimeError(f"manifest {m.seq} already published by another writer")

    # -- data ------------------------------------------------------------
    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` to a new folder of ``name``, which no reader sees until it is published.

        The folder is named like a partition, so Spark can read several partitioned ones as one table.
        """
        folder = f"{self.root}/{name}/written={uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(folder, partitionBy=partition_by)
        return folder

    def schema_of(self, name: str):
        if name == "tabulationresult":
            return RESULT_SCHEMA
        return SCHEMAS.get(name)

    def read(self, name: str, manifest: Manifest | None = None, schema: StructType | str | None = None) -> DataFrame | None:
        """Current rows of ``name``, or None if the store does not hold it.

        ``schema`` is needed only for tables without a declared one, and spares Spark a look into their files.
        """
        m = manifest or self.manifest()
        folders = m.tables.get(name)
        if folders is None:
            return None
        schema = schema or self.schema_of(name)
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*folders)

    def publish(
        self,
        replace: dict[str, DataFrame | str] | None = None,
        append: dict[str, DataFrame | str] | None = None,
        epoch: tuple[str, int] | None = None,
        drop: list[str] | None = None,
        tops: dict[str, dict[str, int]] | None = None,
    ) -> Manifest:
        """Write the given tables to new folders, then publish them together.

        A table may also be given as the folder that :meth:`write` returned for it. Tables in ``drop`` are no longer
        listed; their files stay for those who still read them. ``tops`` has the largest value of id columns, by table.
        """
        m = self.manifest()
        tables = {k: list(v) for k, v in m.tables.items() if k not in (drop or ())}
        for name, df in (replace or {}).items():
            tables[name] = [df if isinstance(df, str) else self.write(name, df)]
        for name, df in (append or {}).items():
            tables[name] = tables.get(name, []) + [df if isinstance(df, str) else self.write(name, df)]
        epochs = dict(m.epochs)
        if epoch is not None:
            epochs[epoch[0]] = epoch[1]
        written = {*(replace or {}), *(append or {}), *(drop or ())}
        known = {name: t for name, t in m.tops.items() if name not in written} | (tops or {})
        new = Manifest(seq=m.seq + 1, tables=tables, epochs=epochs, tops=known)
        self._write_manifest(new)
        return new

    def adopt(self, paths: dict[str, str]) -> Manifest:
        """Publish existing table paths as the current rows, without copying.

        Tables the store already holds are left as they are.
        """
        m = self.manifest()
        missing = {k: v for k, v in paths.items() if k not in m.tables}
        if not missing:
            return m
        tables = {k: list(v) for k, v in m.tables.items()}
        tables.update({k: [v] for k, v in missing.items()})
        new = Manifest(seq=m.seq + 1, tables=tables, epochs=dict(m.epochs), tops=dict(m.tops))
        self._write_manifest(new)
        return new

    def top(self, name: str, columns: list[str], manifest: Manifest | None = None) -> dict[str, int]:
        """The largest value of each id column of ``name``, 0 if there is none; read from the rows only where it is not kept."""
        m = manifest or self.manifest()
        if m.tops.get(name, {}).keys() >= set(columns):
            return m.tops[name]
        rows = self.read(name, m)
        if rows is None:
            return dict.fromkeys(columns, 0)
        return rows.agg(*(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in columns)).first().asDict()

    def committed_epoch(self, stream: str) -> int:
        return self.manifest().epochs.get(stream, -1)
