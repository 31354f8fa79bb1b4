"""Removal of lines that repeat across documents, kept up to date as documents come and go.

:class:`LineIndex` holds exact reference counts of lines: which documents hold
a line, under a 128-bit hash of it.  Lines held by enough documents also lie
in cuckoo filters, one set per shard of the hash space.  A filter is some
twenty times smaller than the exact table and supports deletion, so rewriting
a document first asks the filters, and only lines they let through are looked
up exactly.  Removing documents takes their references away again, which
brings back lines that are no longer repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.llm.texts import blocks, same, saved

BLANKS = b" \t\n\x0b\x0c\r"
SLOTS = 4
FIRST_BUCKETS = 256
MAX_KICKS = 200
FILTER_SCHEMA = "shard int, layer int, mask long, slots array<short>"


def line_key(line: bytes, min_chars: int) -> int | None:
    """128-bit hash of a line without outer blanks and A-Z lower-cased; None if it is too short to count."""
    line = line.strip(BLANKS).lower()
    if len(line) < min_chars or not line.isascii() and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_intdigest(line)


def _halves(keys: list[int]) -> tuple[pa.Array, pa.Array]:
    raw = np.frombuffer(b"".join(k.to_bytes(16, "little") for k in keys), dtype=np.int64).reshape(-1, 2)
    return pa.array(raw[:, 1]), pa.array(raw[:, 0])


def line_references(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """``doc, hi, lo``: one row for each document and different line that it holds."""

    def references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            keys, counts = [], []
            data = block.data.tobytes()
            for begin, end in zip(block.offsets[:-1], block.offsets[1:]):
                own = {line_key(line, min_chars) for line in data[begin:end].split(b"\n")} - {None}
                keys.extend(own)
                counts.append(len(own))
            ids = block.rows.column("doc").take(pa.array(np.repeat(np.arange(len(counts)), counts)))
            yield pa.RecordBatch.from_arrays([ids, *_halves(keys)], ["doc", "hi", "lo"])

    own = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    schema = T.StructType([own.schema["doc"], T.StructField("hi", T.LongType()), T.StructField("lo", T.LongType())])
    return own.mapInArrow(references, schema)


class CuckooLayer:
    """A cuckoo filter with four 14-bit fingerprints a bucket; a full one refuses and stays as it was."""

    def __init__(self, mask: int, slots: np.ndarray | None = None):
        self.mask = mask
        self.slots = np.zeros((mask + 1) * SLOTS, np.int16) if slots is None else np.array(slots, np.int16)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1 & self.mask)

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        for i in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
            if self.slots[i] == old:
                self.slots[i] = new
                return True
        return False

    def insert(self, lo: int, mark: int) -> bool:
        bucket = lo & self.mask
        if self._replace(bucket, 0, mark) or self._replace(self._other(bucket, mark), 0, mark):
            return True
        moved = []
        for kick in range(MAX_KICKS):
            at = bucket * SLOTS + kick % SLOTS
            moved.append((at, self.slots[at]))
            self.slots[at], mark = mark, int(self.slots[at])
            bucket = self._other(bucket, mark)
            if self._replace(bucket, 0, mark):
                return True
        for at, before in reversed(moved):
            self.slots[at] = before
        return False

    def delete(self, lo: int, mark: int) -> bool:
        bucket = lo & self.mask
        return self._replace(bucket, mark, 0) or self._replace(self._other(bucket, mark), mark, 0)


def update_shard(changes: pd.DataFrame, layers: pd.DataFrame) -> pd.DataFrame:
    """Apply insertions and deletions to one shard's filter; a full filter gets another layer of twice the size."""
    if changes.empty:
        return layers
    held = [CuckooLayer(m, s) for _, m, s in sorted(zip(layers.layer, layers["mask"], layers.slots), key=lambda x: x[0])]
    held = held or [CuckooLayer(FIRST_BUCKETS - 1)]
    for lo, mark, added in zip(changes.lo.tolist(), changes.mark.tolist(), changes.added.tolist()):
        if not added:
            any(layer.delete(lo, mark) for layer in held)
        elif not any(layer.insert(lo, mark) for layer in held[-1:]):
            held.append(CuckooLayer(held[-1].mask * 2 + 1))
            held[-1].insert(lo, mark)
    return pd.DataFrame({"shard": changes.shard.iloc[0], "layer": range(len(held)), "mask": [x.mask for x in held], "slots": [x.slots for x in held]})


def _mark() -> Column:
    return F.shiftrightunsigned("hi", 40).bitwiseAND(0x3FFF) + 1


def _may_hold(keys: DataFrame, filters: DataFrame) -> Column:
    """Whether a filter's two buckets for a key have its fingerprint."""
    bucket = keys.lo.bitwiseAND(filters["mask"])
    other = bucket.bitwiseXOR((keys.mark * 0x5BD1).bitwiseAND(filters["mask"]))
    slot = [F.get(filters.slots, (b * SLOTS + i).cast("int")) == keys.mark for b in (bucket, other) for i in range(SLOTS)]
    return reduce(Column.__or__, slot)


class LineIndex:
    """Which lines at least ``min_docs`` documents hold, and the largest document id holding each.

    Lines count without outer blanks, A-Z lower-cased, from ``min_chars`` characters on.  Rows with
    the same id are one document; a null id is an id of its own, smaller than all others, and a null
    text is an empty one.  A document is in the index while it was added more often than removed.
    All tables lie in the cluster's shared folder.  ``shards`` bounds the keys that one task
    handles while it updates filters: a thousandth of the repeated lines by default.
    """

    def __init__(self, spark: SparkSession, min_docs: int = 3, min_chars: int = 20, shards: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text"):
        self.min_docs, self.min_chars, self.shards, self.id_col, self.text_col = min_docs, min_chars, shards, id_col, text_col
        self._references: list[DataFrame] = []
        self._filters = spark.createDataFrame([], FILTER_SCHEMA)
        self.repeated: DataFrame | None = None

    def add(self, docs: DataFrame) -> None:
        self._change(docs, 1)

    def remove(self, docs: DataFrame) -> None:
        """Take out documents that were added with the same texts."""
        self._change(docs, -1)

    def _change(self, docs: DataFrame, by: int) -> None:
        key = ["hi", "lo"]
        new = saved(line_references(docs, self.id_col, self.text_col, self.min_chars).withColumn("n", F.lit(by)), "line-references")
        rows = new.withColumn("before", F.lit(0))
        if self._references:
            past = reduce(DataFrame.unionByName, self._references)
            rows = rows.unionByName(past.join(new.select(*key).distinct(), key, "left_semi").withColumn("before", F.col("n")))
        holders = rows.groupBy(*key, "doc").agg((F.sum("n") > 0).alias("holds"), (F.sum("before") > 0).alias("held"))
        counts = holders.groupBy(*key).agg(
            F.count_if("holds").alias("n_docs"), F.count_if("held").alias("n_before"), F.max(F.when(F.col("holds"), F.col("doc"))).alias("keeper"))
        is_in, was_in = F.col("n_docs") >= self.min_docs, F.col("n_before") >= self.min_docs
        counts = saved(counts.where(is_in | was_in), "line-counts")
        repeated = counts.where(is_in).select(*key, "n_docs", "keeper")
        if self.repeated is not None:
            repeated = repeated.unionByName(self.repeated.join(new.select(*key).distinct(), key, "left_anti"))
            repeated = saved(repeated, "repeated-lines")
        changes = counts.where(is_in != was_in).select(self._shard().alias("shard"), "lo", _mark().alias("mark"), is_in.alias("added"))
        filters = self._filters
        if by < 0:
            # With several layers it isn't known which one holds a line, so such a shard is filled anew.
            stale = changes.where(~F.col("added")).join(filters.where("layer > 0"), "shard", "left_semi").select("shard").distinct()
            held = repeated.select(self._shard().alias("shard"), "lo", _mark().alias("mark"), F.lit(True).alias("added"))
            changes = changes.join(stale, "shard", "left_anti").unionByName(held.join(stale, "shard", "left_semi"))
            filters = filters.join(stale, "shard", "left_anti")
        self._filters = saved(changes.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(update_shard, FILTER_SCHEMA), "line-filters")
        self._references.append(new)
        self.repeated = repeated

    def _shard(self) -> Column:
        return F.pmod("hi", F.lit(self.shards)).cast("int")

    def rewrite(self, docs: DataFrame) -> DataFrame:
        """``docs`` without repeated lines, each of which stays in the document with the largest id that holds it.

        All columns stay; ``n_lines`` (before) and ``n_dropped`` are added, or replaced if there.  An empty
        or null text has one empty line and comes back empty.
        """
        id_col, text_col = self.id_col, self.text_col
        docs = docs.drop("n_lines", "n_dropped")
        keys = line_references(docs, id_col, text_col, self.min_chars).withColumns({"shard": self._shard(), "mark": _mark()})
        passed = keys.join(self._filters, (keys.shard == self._filters.shard) & _may_hold(keys, self._filters), "left_semi")
        lost = (passed.select("doc", "hi", "lo").join(self.repeated, ["hi", "lo"]).where(~same(F.col("keeper"), F.col("doc")))
                .groupBy(F.col("doc").alias("__doc")).agg(F.collect_set("lo").alias("__lost")))
        names = docs.columns

        def drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, text_col):
                data, texts, n_lines, n_dropped = block.data.tobytes(), [], [], []
                for begin, end, lost in zip(block.offsets[:-1], block.offsets[1:], block.rows.column("__lost").to_pylist()):
                    text = data[begin:end]
                    lines = text.split(b"\n")
                    kept = lines
                    if lost:
                        # In one text the lower half of a key tells its lines apart.
                        lost = {x & 0xFFFFFFFFFFFFFFFF for x in lost}
                        kept = [x for x in lines if (k := line_key(x, self_min)) is None or k & 0xFFFFFFFFFFFFFFFF not in lost]
                        text = b"\n".join(kept)
                    texts.append(text)
                    n_lines.append(len(lines))
                    n_dropped.append(len(lines) - len(kept))
                columns = [pa.array(texts, pa.binary()).cast(pa.string()) if c == text_col else block.rows.column(c) for c in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(n_lines), pa.array(n_dropped)], [*names, "n_lines", "n_dropped"])

        self_min = self.min_chars
        schema = T.StructType([*docs.schema, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
        joined = docs.join(lost, same(docs[id_col], lost["__doc"]), "left").drop("__doc")
        return joined.mapInArrow(drop_lines, schema)


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Index all of ``docs`` and rewrite them; see :class:`LineIndex`."""
    index = LineIndex(docs.sparkSession, min_docs, min_chars)
    index.add(docs)
    return index.rewrite(docs)


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses, and the digest of what stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
