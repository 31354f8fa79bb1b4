"""Records of large delimited text files, read by many tasks although quoted fields may span lines.

Whether a line break ends a record depends on whether a quoted field is open,
which depends on all quotes before it.  Spark's own reader therefore gives such
a file to one task.  Here a first pass counts the quotes of every file split,
which tells for each split whether it begins inside a quoted field.  A second
pass joins lines to records, each split on its own.  Only the records that run
across splits are put together afterwards: at most two pieces from each split.

Quotes have to come in pairs: a field that holds one is quoted and doubles it,
as programs write such files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WHOLE, REST, OPEN = 0, 1, 2  # a record; lines of one that began in an earlier split; the beginning of one that goes on


def _joined(lines: pa.Array, starts: np.ndarray) -> pa.Array:
    """Lines put together from each start to the next; the last start is the end."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), lines), "\n")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each split, which come in order; ``inside`` says whether it begins in a quoted field."""
    split, kept = None, None  # kept: the kind and the lines of a record that is not at its end

    def rows(split: tuple, kinds: list[int], values: pa.Array) -> pa.RecordBatch:
        n = len(values)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, split[0])), pa.array(np.full(n, split[1])), pa.array(kinds, pa.int32()), values], ["file", "start", "kind", "value"])

    for batch in batches:
        file, start = batch.column("file").to_numpy(), batch.column("start").to_numpy()
        cuts = np.flatnonzero((file[1:] != file[:-1]) | (start[1:] != start[:-1])) + 1
        for a, b in zip([0, *cuts], [*cuts, len(file)]):
            if a == b:
                continue
            if split != (file[a], start[a]):
                if kept:
                    yield rows(split, [kept[0]], _joined(pa.array(kept[1], pa.string()), np.array([0, len(kept[1])])))
                split = (file[a], start[a])
                kept = (REST, []) if batch.column("inside")[a].as_py() else None
            lines = batch.column("value").slice(a, b - a)
            odd = batch.column("quotes").slice(a, b - a).to_numpy() % 2
            if not kept and not odd.any():
                yield rows(split, [WHOLE] * len(lines), lines)
                continue
            # A record ends with each line after which no field is open.
            ends = np.flatnonzero((np.cumsum(odd) + bool(kept)) % 2 == 0) + 1
            kind, before = kept or (WHOLE, [])
            if len(ends):
                values = _joined(pa.concat_arrays([pa.array(before, pa.string()), lines]), np.concatenate([[0], ends + len(before)]))
                yield rows(split, [REST if kind == REST else WHOLE] + [WHOLE] * (len(ends) - 1), values)
                kind, before = OPEN, []
            rest = lines.slice(ends[-1] if len(ends) else 0).to_pylist()
            kept = (OPEN if kind == WHOLE else kind, before + rest) if before or rest else None
    if kept:
        yield rows(split, [kept[0]], _joined(pa.array(kept[1], pa.string()), np.array([0, len(kept[1])])))


def read_records(spark: SparkSession, path: str, quote: str = '"') -> DataFrame:
    """``file, start, value``: one row for each record of the text files in ``path``, without parsing its fields.

    ``start`` is the byte at which the record's file split begins.  Lines end with a line feed, with or without a
    carriage return before it.  Empty lines between records are left out.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value",
                        (F.length("value") - F.length(F.replace("value", F.lit(quote), F.lit("")))).alias("quotes"))
    in_file = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "start").agg(F.sum("quotes").alias("n"))
    splits = splits.select("file", "start", (F.coalesce(F.sum("n").over(in_file), F.lit(0)) % 2 == 1).alias("inside"))
    # One row for each file split, whatever its size; the lines stay where they are, in order.
    pieces = lines.join(F.broadcast(splits), ["file", "start"]).select("file", "start", "inside", "quotes", "value").mapInArrow(
        _records, "file long, start long, kind int, value string")

    order = Window.partitionBy("file").orderBy("start", "kind")
    cut = pieces.where(F.col("kind") != WHOLE).withColumn("record", F.count_if(F.col("kind") == OPEN).over(order))
    cut = cut.groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "value"))).alias("parts"))
    mended = cut.select("file", F.col("parts")[0]["start"].alias("start"), F.array_join("parts.value", "\n").alias("value"))
    records = pieces.where(F.col("kind") == WHOLE).select("file", "start", "value").unionByName(mended)
    return records.withColumn("value", F.regexp_replace("value", r"\r\z", "")).where("value != ''")


def read_delimited_records(spark: SparkSession, path: str, sep: str = ",", quote: str = '"') -> DataFrame:
    """Delimited text files with a header, every field as text, bound by the header's names.

    In the first split of each file, records equal to the header are taken for it.
    """
    options = {"sep": sep, "quote": quote, "escape": quote, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    header = spark.read.options(**options, header="true", multiLine="true").csv(path).schema
    names = F.lit(sep.join(quote + c.replace(quote, quote * 2) + quote for c in header.names))
    rows = read_records(spark, path).select("start", *[F.from_csv(text, header.toDDL(), options).alias(c) for text, c in ((F.col("value"), "row"), (names, "names"))])
    return rows.where((F.col("start") > 0) | (F.col("row") != F.col("names"))).select("row.*")
