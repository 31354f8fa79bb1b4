"""Outputs of an analysis that goes on where a stopped run of it ended.

A run is known by its input files and its settings.  Each of its tables is
written aside and moved into the run's folder when it is complete, so the folder
never holds part of a table.  A rerun takes up the tables that are there and
makes the others.  If an input file or a setting changes, it is another run.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.sources import tables


def input_state(spark: SparkSession, paths: Sequence[str]) -> str:
    """A digest of the names, sizes and times of all files in ``paths``; their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.sum("length")).first()
    return hashlib.sha256(repr(tuple(state)).encode()).hexdigest()


class Run:
    """The tables of one run under ``root``; ``settings`` are told apart by how they print."""

    def __init__(self, spark: SparkSession, root: str, name: str, inputs: Sequence[str], settings: object):
        self.spark = spark
        self.root = root.rstrip("/")
        key = hashlib.sha256(f"{input_state(spark, inputs)} {settings!r}".encode()).hexdigest()[:16]
        self.folder = f"{self.root}/{name}/run={key}"

    def table(self, name: str, make: Callable[[], DataFrame], text: bool = False) -> DataFrame:
        """Table ``name`` of the run, read back; ``make`` is asked for it if it isn't there yet.

        ``text`` saves delimited text with a header instead of Parquet; ``make`` is then asked each time, for the types.
        """
        path = f"{self.folder}/{name}"
        fs, target, jvm = tables._jvm_fs(self.spark, path)
        df = make() if text or not fs.exists(target) else None
        if not fs.exists(target):
            aside = f"{self.root}/_unfinished/{uuid.uuid4().hex}"
            made = jvm.org.apache.hadoop.fs.Path(aside)
            try:
                df.write.format("csv" if text else "parquet").options(**(tables.CSV_EXACT if text else {})).save(aside)
                fs.mkdirs(target.getParent())
                if not fs.rename(made, target):
                    raise OSError(f"could not move {aside} to {path}")
            finally:
                fs.delete(made, True)  # what this call wrote aside, if it is still there
        return tables.read_csv(self.spark, path, df.schema) if text else self.spark.read.parquet(path)
