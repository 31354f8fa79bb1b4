"""Readers for the four raw event tables.

The raw tables arrive either as delimited text with a header (tab-separated
permits, comma-separated others) or already staged as Parquet with every
value kept as text.  Both readers bind columns by header name and never
infer types; parsing happens later, in the cleaning expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.config import SOURCES, SourceSpec
from cellwise.sources.records import read_delimited_records

# Text tokens that delimited exports use for a missing value.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN",
               "None", "n/a", "nan", "null")


def read_delimited(spark: SparkSession, path: str, sep: str = ",", null_tokens=NULL_TOKENS,
                   multiline: bool = True) -> DataFrame:
    """A delimited file with a header, every column as nullable text.

    Quoted fields may span lines and contain doubled quotes; an uncompressed
    file is still read by many tasks.  ``multiline=False`` saves a pass over files
    without line breaks in fields.  Values equal to
    one of ``null_tokens`` become null, as a spreadsheet-style reader would
    treat them; pass ``null_tokens=()`` to keep the text as written.
    """
    if multiline:
        df = read_delimited_records(spark, path, sep)
    else:
        df = (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    if not null_tokens:
        return df
    tokens = list(null_tokens)
    return df.select([F.when(F.col(f"`{c}`").isin(tokens), None).otherwise(F.col(f"`{c}`")).alias(c)
                      for c in df.columns])


# Integer ids keep their type when read from text exports.
ID_COLUMNS = {"ROWNUM": "bigint", "CASEID": "bigint", "TicketID": "bigint", "ticket_id": "bigint"}


def source_path(tables_dir: str, spec: SourceSpec, fmt: str = "parquet") -> str:
    """Where a raw table lies: ``<table>.parquet``, or its text export, ``<table>.tsv`` or ``<table>.csv`` by its separator."""
    if fmt not in ("parquet", "delimited"):
        raise ValueError(f"unknown raw format {fmt!r}")
    text = "tsv" if spec.delimiter == "\t" else "csv"
    return f"{tables_dir.rstrip('/')}/{spec.table}.{text if fmt == 'delimited' else fmt}"


def read_source(spark: SparkSession, tables_dir: str, spec: SourceSpec, fmt: str = "parquet") -> DataFrame:
    """One raw table of ``tables_dir``, a file or a folder of part files, compressed or not.

    ``parquet`` reads staged tables as they are; ``delimited`` reads the original exports, casting the integer ids.
    """
    path = source_path(tables_dir, spec, fmt)
    if fmt == "parquet":
        return spark.read.parquet(path)
    df = read_delimited(spark, path, sep=spec.delimiter)
    return df.select([F.col(f"`{c}`").try_cast(ID_COLUMNS[c]).alias(c) if c in ID_COLUMNS else F.col(f"`{c}`") for c in df.columns])


@dataclass
class RawTables:
    """The four raw event tables of one data set."""

    permits: DataFrame
    crimes: DataFrame
    violations: DataFrame
    issues: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(n, self.get(n)) for n in ("permits", "crimes", "violations", "issues")]


def read_raw_tables(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> RawTables:
    return RawTables(**{name: read_source(spark, tables_dir, spec, fmt) for name, spec in SOURCES.items()})
