"""Exactly-once batch outputs for ``foreachBatch`` sinks.

A micro-batch may run again after a failure, with the same batch id and the
same input rows.  Each run writes to a fresh attempt folder
``<root>/<name>/batch=<id>/attempt=<random>``; Spark marks a finished write
with ``_SUCCESS``.  Readers take exactly one finished attempt per batch id, so
a batch that ran twice is still counted once, and an attempt cut off halfway
is never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.sources.tables import _jvm_fs

BATCH, ATTEMPT = "batch=", "attempt="


class BatchTable:
    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.base = f"{root.rstrip('/')}/{name}"

    def write(self, df: DataFrame, batch_id: int) -> str:
        path = f"{self.base}/{BATCH}{int(batch_id):020d}/{ATTEMPT}{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def committed(self) -> dict[int, str]:
        """One finished attempt per batch id (the first by name), by batch id."""
        fs, base, jvm = _jvm_fs(self.spark, self.base)
        out: dict[int, str] = {}
        if not fs.exists(base):
            return out
        for b in fs.listStatus(base):
            name = b.getPath().getName()
            if not (b.isDirectory() and name.startswith(BATCH)):
                continue
            done = sorted(a.getPath().toString() for a in fs.listStatus(b.getPath())
                          if a.getPath().getName().startswith(ATTEMPT)
                          and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")))
            if done:
                out[int(name[len(BATCH):])] = done[0]
        return out

    def read_all(self, schema=None) -> DataFrame | None:
        """Every committed batch, with its id in ``_batch``; None when nothing is committed yet."""
        paths = [p for _, p in sorted(self.committed().items())]
        if not paths:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        df = reader.parquet(*paths)
        batch = F.regexp_extract(F.col("_metadata.file_path"), r"batch=(\d+)", 1).cast("long")
        return df.withColumn("_batch", batch)

    def latest_before(self, batch_id: int) -> str | None:
        """The committed output of the greatest batch id below ``batch_id``."""
        earlier = [(b, p) for b, p in self.committed().items() if b < batch_id]
        return max(earlier)[1] if earlier else None

    def latest(self) -> str | None:
        done = self.committed()
        return done[max(done)] if done else None


class BucketTable:
    """A table that every batch merges into, writing anew only the buckets that the batch touches.

    ``bucket`` maps a row's key to a whole number, so that rows that change together share a bucket (recent days,
    say, or one part of the map).  Each batch leaves a small manifest that names the folder of every bucket; it
    starts as the manifest of the batch before, so a replayed batch gives the same table again.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, bucket: Column):
        self.spark = spark
        self.base = f"{root.rstrip('/')}/{name}"
        self.bucket = F.coalesce(bucket.cast("long"), F.lit(-1)).alias("_bucket")

    def _manifest(self, batch_id: int) -> str:
        return f"{self.base}/manifests/{int(batch_id):020d}.json"

    def _latest_before(self, batch_id: int | None) -> str | None:
        """The manifest of the batch before, which is nearly always there, or else the last one below ``batch_id``."""
        if batch_id:
            fs, path, _ = _jvm_fs(self.spark, self._manifest(batch_id - 1))
            if fs.exists(path):
                return path.toString()
        fs, folder, _ = _jvm_fs(self.spark, f"{self.base}/manifests")
        names = [f.getPath().toString() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        names = [n for n in names if n.endswith(".json") and (batch_id is None or int(n[-25:-5]) < batch_id)]
        return max(names, default=None)

    def _folders(self, manifest: str | None) -> dict[str, str]:
        if manifest is None:
            return {}
        fs, path, jvm = _jvm_fs(self.spark, manifest)
        stream = fs.open(path)
        try:
            return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, folders: dict[str, str], batch_id: int) -> None:
        """Write the manifest aside and move it into place; one that a run before has committed stays."""
        fs, path, jvm = _jvm_fs(self.spark, self._manifest(batch_id))
        aside = jvm.org.apache.hadoop.fs.Path(f"{self.base}/manifests/{uuid.uuid4().hex}.part")
        stream = fs.create(aside, False)
        try:
            stream.write(bytearray(json.dumps(folders).encode()))
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(aside, path):
            fs.delete(aside, False)

    def merge(self, changes: DataFrame, batch_id: int, combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> list[str]:
        """Replace the buckets of ``changes`` by ``combine(their rows so far, changes)``; gives the folders written."""
        before = self._folders(self._latest_before(batch_id))
        changes = changes.persist()
        try:
            touched = {str(r[0]) for r in changes.select(self.bucket).distinct().collect()}
            old = [before[b] for b in sorted(touched & before.keys())]
            merged = combine(self.spark.read.parquet(*old) if old else None, changes)
            attempt = f"{self.base}/{BATCH}{int(batch_id):020d}/{ATTEMPT}{uuid.uuid4().hex}"
            merged.select("*", self.bucket).hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(attempt)
        finally:
            changes.unpersist()
        fs, path, _ = _jvm_fs(self.spark, attempt)
        made = [f.getPath() for f in fs.listStatus(path) if f.isDirectory()]
        kept = {b: p for b, p in before.items() if b not in touched}
        if not made and not kept:  # no row has arrived yet; an empty file carries the columns
            merged.limit(0).write.mode("append").parquet(attempt)
            kept = {"-1": attempt}
        written = {p.getName().partition("=")[2]: p.toString() for p in made}
        self._commit({**kept, **written}, batch_id)
        return list(written.values())

    def read(self, batch_id: int | None = None) -> DataFrame:
        """The table after batch ``batch_id``, or after the last one."""
        manifest = self._latest_before(None if batch_id is None else batch_id + 1)
        if manifest is None:
            raise RuntimeError(f"no committed batch under {self.base}")
        return self.spark.read.parquet(*sorted(self._folders(manifest).values()))
