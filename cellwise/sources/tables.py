"""Writing and re-reading job outputs safely under a shared folder.

A job never deletes or overwrites in place.  Each write goes to a new
version folder ``<root>/<name>/v=<time>-<random>``; Spark's committer writes
``_SUCCESS`` only after every task's output is committed, and readers take
the newest version that has it.  A run stopped halfway therefore leaves an
incomplete folder that no reader ever sees, and a rerun simply publishes a
newer complete version: the visible table is always whole.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PREFIX = "v="


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def new_version(root: str, name: str) -> str:
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{root.rstrip('/')}/{name}/{VERSION_PREFIX}{stamp}"


def committed_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Complete versions of a table, oldest first."""
    fs, base, jvm = _jvm_fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(base):
        return []
    out = []
    for st in fs.listStatus(base):
        p = st.getPath()
        if st.isDirectory() and p.getName().startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                out.append(p.toString())
    return sorted(out)


def latest_version(spark: SparkSession, root: str, name: str) -> str:
    versions = committed_versions(spark, root, name)
    if not versions:
        raise FileNotFoundError(f"no complete version of {name} under {root}")
    return versions[-1]


def write_table(df: DataFrame, root: str, name: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version of table ``name`` and return its folder."""
    path = new_version(root, name)
    df.write.format(fmt).options(**options).mode("errorifexists").save(path)
    return path


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               schema: StructType | None = None, **options) -> DataFrame:
    """The newest complete version of table ``name``; ``schema`` fixes the types of text formats."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(latest_version(spark, root, name))


# CSV options that keep text exactly: quoted newlines, doubled quotes and surrounding spaces.
# Null is written as an empty field and empty text as "", so every text comes back as it was.
CSV_EXACT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, root: str, name: str, compression: str | None = None, sep: str = ",") -> str:
    options = dict(CSV_EXACT, sep=sep)
    if compression:
        options["compression"] = compression
    return write_table(df, root, name, "csv", **options)


def read_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read a folder written by :func:`write_csv` with an explicit schema (bound by position)."""
    # The reader marks an empty field with its null text, which no value may equal: a fresh one each time.
    options = dict(CSV_EXACT, sep=sep, emptyValue="", nullValue=uuid.uuid4().hex)
    return spark.read.format("csv").options(**options).schema(schema).load(path)
