"""Exact duplicates of texts, looked up in a history of all texts seen before.

The history holds one entry for each different text: its SHA-256 digest, how
many documents had it, and which one stays.  Entries are dealt into shards by
digest, and each shard has a minimal perfect hash: a function from its digests
to the numbers 0, 1, 2, ... without gaps or collisions, kept as a few small
numbers.  The slot it gives holds the full digest, so one comparison tells
whether a text was seen before.  Arriving texts that were are added to their
entries; only the others are grouped among themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.texts import LOWER, blocks, read_table, saved

DIGEST = ["d0", "d1", "d2", "d3"]  # a digest as four signed longs
SHARD_KEYS = 1024  # on average
KEEPER = "struct<doc:bigint,row:bigint>"
SHARD_SCHEMA = f"shard long, seeds array<int>, {', '.join(f'{d} array<long>' for d in DIGEST)}, keeper array<{KEEPER}>, n array<long>"


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc, row`` and the digest of each text with A-Z lower-cased; ``row`` tells apart rows with one id."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data = LOWER[block.data].tobytes()
            raw = b"".join(hashlib.sha256(data[a:b]).digest() for a, b in zip(block.offsets[:-1], block.offsets[1:]))
            parts = np.frombuffer(raw, dtype=">i8").astype(np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([block.rows.column("doc"), *map(pa.array, parts)], ["doc", *DIGEST])

    own = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    digests = own.mapInArrow(digest, f"doc long, {', '.join(f'{d} long' for d in DIGEST)}")
    return digests.withColumn("row", F.monotonically_increasing_id())


def _spread(part, seed, factor: int):
    """Mix 31 bits of a digest with a seed; numpy arrays and Spark columns give the same, without overflow."""
    mask = seed * 0x61C88647 % 0x7FFFFFFF
    return (part.bitwiseXOR(mask) if isinstance(part, Column) else part ^ mask) * factor


def _slot(d2, d3, seed, size):
    """Where a digest lies in a shard of ``size`` entries, for the seed of its bucket."""
    return (_spread(d2, seed, 0x2C1B3C6D) % 0x7FFFFFFF + _spread(d3, seed, 0x297A2D39) % 0x7FFFFFFF) % size


def place(d1: np.ndarray, d2: np.ndarray, d3: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of a minimal perfect hash over a shard's digests, and the slot of each.

    Digests fall into as many buckets as there are digests.  Buckets with several, largest first, try one seed
    after another until all of theirs fall on free slots.  Each of the rest takes a free slot, which its bucket
    names by a negative seed.
    """
    size = len(d1)
    bucket = d1 % size
    seeds, slots, taken = np.zeros(size, np.int32), np.full(size, -1), np.zeros(size, bool)
    order = np.argsort(bucket, kind="stable")
    own, first, count = np.unique(bucket[order], return_index=True, return_counts=True)
    for i in np.argsort(-count, kind="stable"):
        if count[i] == 1:
            break
        keys, seed = order[first[i]: first[i] + count[i]], 1
        while taken[at := _slot(d2[keys], d3[keys], seed, size)].any() or len(set(at.tolist())) < len(at):
            seed += 1
        seeds[own[i]], slots[keys] = seed, at
        taken[at] = True
    single = order[first[count == 1]]
    slots[single] = np.flatnonzero(~taken)
    seeds[bucket[single]] = -1 - slots[single]
    return seeds, slots


def _low(column: Column) -> Column:
    """31 bits of a digest's part, so that products stay exact."""
    return column.bitwiseAND(0x7FFFFFFF)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = None
    for batch in batches:
        lists = {c: batch.column(c) for c in (*DIGEST, "keeper", "n")}
        offsets = lists["n"].offsets.to_numpy()
        seeds, slots = [], []
        d1, d2, d3 = (lists[d].values.to_numpy() & 0x7FFFFFFF for d in DIGEST[1:])
        for a, b in zip(offsets[:-1], offsets[1:]):
            own, at = place(d1[a:b], d2[a:b], d3[a:b])
            seeds.append(own)
            back = np.empty(b - a, np.int64)
            back[at] = np.arange(a, b)
            slots.append(back)
        take = pa.array(np.concatenate(slots) if slots else np.zeros(0, np.int64))
        ends = pa.array((offsets - offsets[0]).astype(np.int32))
        moved = [pa.ListArray.from_arrays(ends, x.values.take(take)) for x in lists.values()]
        held = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(seeds) if seeds else np.zeros(0, np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column("shard"), held, *moved], ["shard", "seeds", *lists])


class TextHistory:
    """All texts seen so far, each with its number of documents and the document that stays.

    Texts are equal if they are so after lower-casing A-Z; null counts as empty.  Of the rows with one text the
    one with the largest id stays, a null id counting as the smallest; of rows with the same id and text, just one.
    Tables lie in the cluster's shared folder.  Digests are some 50 bytes for each different text, and adding
    documents writes them anew, so small arrivals are best gathered before.
    """

    def __init__(self, spark: SparkSession, shard_keys: int = SHARD_KEYS):
        self.shard_keys = shard_keys
        self.n_shards = 1
        self.shards = spark.createDataFrame([], SHARD_SCHEMA)

    def look_up(self, digests: DataFrame) -> DataFrame:
        """``digests`` with ``keeper`` and ``n`` of the history's entry, both null for a text not seen before."""
        asked = digests.withColumn("shard", F.pmod("d0", F.lit(self.n_shards)))
        held = self.shards.select("shard", *[F.col(c).alias(f"_{c}") for c in self.shards.columns[1:]])
        size = F.size("_seeds")
        seed = F.get("_seeds", (_low(F.col("d1")) % size).cast("int")).cast("long")
        slot = F.when(seed < 0, -1 - seed).otherwise(_slot(_low(F.col("d2")), _low(F.col("d3")), seed, size)).cast("int")
        found = asked.join(held, "shard", "left").withColumn("slot", slot)
        same = F.lit(True)
        for d in DIGEST:
            same &= F.get(f"_{d}", F.col("slot")) == F.col(d)
        return found.select(*digests.columns, *[F.when(same, F.get(f"_{c}", F.col("slot"))).alias(c) for c in ("keeper", "n")])

    def add(self, digests: DataFrame) -> DataFrame:
        """Take in documents by their :func:`text_digests`; gives what :func:`look_up` said of them before."""
        before = saved(self.look_up(digests), "looked-up-texts")
        own = F.struct("doc", "row")
        known, fresh = before.where("n is not null"), before.where("n is null")
        # Entries of known texts change in place; fresh texts are grouped on their own.
        changes = known.groupBy(*DIGEST).agg(F.greatest(F.max(own), F.max("keeper")).alias("keeper"), (F.count(F.lit(1)) + F.max("n")).alias("n"))
        new = fresh.groupBy(*DIGEST).agg(F.max(own).alias("keeper"), F.count(F.lit(1)).alias("n"))
        entries = self.entries().join(changes.select(*DIGEST), DIGEST, "left_anti").unionByName(changes).unionByName(new)
        entries = saved(entries, "text-entries")
        self.n_shards = max(1, entries.count() // self.shard_keys)
        shard = F.pmod("d0", F.lit(self.n_shards))
        lists = entries.withColumn("entry", F.struct(*DIGEST, "keeper", "n")).groupBy(shard.alias("shard")).agg(F.collect_list("entry").alias("e"))
        lists = lists.select("shard", *[F.col(f"e.{c}").alias(c) for c in (*DIGEST, "keeper", "n")])
        self.shards = saved(lists.mapInArrow(_shards, SHARD_SCHEMA), "text-history")
        return before

    def entries(self) -> DataFrame:
        """One row for each different text."""
        return self.shards.select(F.inline(F.arrays_zip(*DIGEST, "keeper", "n")))


def exact_groups(docs: DataFrame, arrivals: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, keep_id, group_size, kept, text_sha256`` for each row of ``docs``; see :class:`TextHistory`.

    Documents enter the history in order of id, in this many parts, so that all but the first part meet one.
    ``group_size`` counts rows with the same text, ``keep_id`` is the id of the one that stays.
    """
    digests = saved(text_digests(docs, id_col, text_col), "text-digests")
    history = TextHistory(docs.sparkSession)
    cuts = digests.approxQuantile("doc", [i / arrivals for i in range(1, arrivals)], 0.1 / arrivals) if arrivals > 1 else []
    part = F.lit(0)
    for cut in cuts:
        part += F.coalesce(F.col("doc") > cut, F.lit(False)).cast("int")
    for i in range(len(cuts) + 1):
        history.add(digests.where(part == i))
    sha256 = F.lower(F.concat(*[F.lpad(F.hex(d), 16, "0") for d in DIGEST]))
    return history.look_up(digests).select(
        F.col("doc").alias(id_col), F.col("keeper.doc").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("keeper.row") == F.col("row")).alias("kept"), sha256.alias("text_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each text, and how many have it."""
    return exact_groups(read_table(spark, tables_dir, "documents"))
