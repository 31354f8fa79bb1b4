"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two 64-bit fingerprints at most ``PARTS + 1`` bits apart differ by at most one
bit in one of ``PARTS`` parts of them.  In each part the anchors are the words
of a covering code: 15 bits of a Hamming code, which has a word within one bit
of anything, and the part's remaining bits as they are.  A fingerprint is at
home at its nearest anchor and also visits every anchor within the covering
radius plus one bit.  So near fingerprints always meet at the home of either,
and only those that meet are compared.

Different fingerprints are compared, never documents, so exact copies cost
nothing.  An anchor with very many visitors is dealt out in blocks, and every
task reports a spanning forest of the links it finds instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.llm.texts import blocks, read_table, same, saved, signed
from cellwise.operators.clusters import connected_components

PARTS = 3
MAX_BITS = 4
SHINGLE = 4
SEED = 42
STRIDE = 1 << 15  # shingles hashed at a time
CROWD = 1 << 14  # rows of one anchor that one task compares
PAIRS = 1 << 21  # comparisons at a time


def fingerprint(text: bytes) -> int:
    """Bits set in more than half of the hashes of a text's word shingles; 0 without words."""
    words = text.lower().split()
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64) - 1
    starts = np.concatenate(([0], ends + 1))[: max(1, len(words) - SHINGLE + 1)].tolist()
    ends = ends[SHINGLE - 1:].tolist() or [len(joined)]
    if not words:
        return 0
    counts = np.zeros(64, np.int64)
    for i in range(0, len(ends), STRIDE):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[i: i + STRIDE], ends[i: i + STRIDE])]
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, mark``: every row's fingerprint as a signed long; a null text has none of the words and gets 0."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data = block.data.tobytes()
            marks = np.array([fingerprint(data[a:b]) for a, b in zip(block.offsets[:-1], block.offsets[1:])], np.uint64)
            yield pa.RecordBatch.from_arrays([block.rows.column("id"), signed(marks)], ["id", "mark"])

    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return own.mapInArrow(rows, T.StructType([own.schema["id"], T.StructField("mark", T.LongType())]))


def _hamming() -> np.ndarray:
    """The nearest word of the Hamming code for each value of 15 bits."""
    values = np.arange(1 << 15)
    wrong = np.zeros(1 << 15, np.int64)
    for place in range(1, 16):
        wrong ^= place * (values >> (place - 1) & 1)
    return np.where(wrong > 0, values ^ (1 << np.maximum(wrong, 1) - 1), values)


def anchors(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, index of the fingerprint and whether it is at home there, for every home and every visit."""
    nearest = _hamming()
    out = []
    for part in range(PARTS):
        low, high = 64 * part // PARTS, 64 * (part + 1) // PARTS
        value = (marks >> np.uint64(low)).astype(np.int64) & ((1 << high - low) - 1)
        flips = np.array([0, *(1 << i for i in range(high - low))])
        near = value[:, None] ^ flips
        found = np.sort(near >> 15 << 15 | nearest[near & 0x7FFF], axis=1)
        index, at = np.nonzero(np.concatenate([np.ones((len(marks), 1), bool), found[:, 1:] != found[:, :-1]], axis=1))
        home = value >> 15 << 15 | nearest[value & 0x7FFF]
        out.append((home | part << 32, np.arange(len(marks)), np.ones(len(marks), bool)))
        out.append((found[index, at] | part << 32, index, np.zeros(len(index), bool)))
    return tuple(np.concatenate(x) for x in zip(*out))


def spanning_forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every value to the smallest one it is connected with."""
    values, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left):]
    root = np.arange(len(values))
    while len(a):
        lowest = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], lowest)
        np.minimum.at(root, root[b], lowest)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    moved = root != np.arange(len(values))
    return values[moved], values[root[moved]]


def _near(group: np.ndarray, mark: np.ndarray, home: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a visitor and an occupant of the same group that differ in 1 to ``most`` bits; sorted by group."""
    at_home, visits = np.flatnonzero(home), np.flatnonzero(~home)
    low = np.searchsorted(group[at_home], group[visits])
    size = np.searchsorted(group[at_home], group[visits], side="right") - low
    total = np.concatenate(([0], np.cumsum(size)))
    begin = 0
    while begin < len(visits):
        end = max(begin + 1, int(np.searchsorted(total, total[begin] + PAIRS, side="right")) - 1)
        own = size[begin:end]
        within = np.arange(total[end] - total[begin]) - np.repeat(total[begin:end] - total[begin], own)
        a = np.repeat(mark[visits[begin:end]], own)
        b = mark[at_home[np.repeat(low[begin:end], own) + within]]
        near = np.flatnonzero((a != b) & (np.bitwise_count(a ^ b) <= most))
        yield a[near], b[near]
        begin = end


def near_links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``src, dst``: links that connect all fingerprints ``mark`` at most ``max_bits`` (up to four) apart."""
    if not 0 <= max_bits <= PARTS + 1:
        raise ValueError(f"the anchors cover distances up to {PARTS + 1}")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_marks = batch.column("mark").to_numpy(zero_copy_only=False)
            for i in range(0, len(all_marks), 4096):
                own = all_marks[i: i + 4096]
                anchor, index, home = anchors(own.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(own[index]), pa.array(home)], ["anchor", "mark", "home"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "own", "other"]
        rest = None
        links = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))

        def within(table: pa.Table) -> None:
            nonlocal links
            keys = [table[n].to_numpy() for n in names]
            new = np.concatenate(([False], np.any([k[1:] != k[:-1] for k in keys], axis=0)))
            found = list(_near(np.cumsum(new), table["mark"].to_numpy().view(np.uint64), table["home"].to_numpy(), max_bits))
            for a, b in found:
                links = spanning_forest(np.concatenate([links[0], a]), np.concatenate([links[1], b])) if len(a) else links

        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            last = np.all([(k := table[n].to_numpy()) == k[-1] for n in names], axis=0) if len(table) else np.zeros(0, bool)
            cut = int(np.argmax(last)) if len(table) else 0
            if cut:
                within(table.slice(0, cut))
            rest = table.slice(cut)
        if rest is not None and len(rest):
            within(rest)
        yield pa.RecordBatch.from_arrays([signed(x) for x in links], ["src", "dst"])

    placed = marks.select("mark").distinct().mapInArrow(place, "anchor long, mark long, home boolean")
    crowded = placed.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor", F.ceil(F.col("count") / CROWD).alias("blocks"))
    dealt = placed.join(crowded, "anchor", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("mark"), "blocks")
    dealt = (dealt.select("anchor", "mark", "home", own.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("each"))
             .select("anchor", F.when(F.col("home"), F.col("block")).otherwise(F.col("each")).alias("own"),
                     F.when(F.col("home"), F.col("each")).otherwise(F.col("block")).alias("other"), "mark", "home"))
    keys = ["anchor", "own", "other"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "src long, dst long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bits: int = MAX_BITS) -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row of ``docs``.

    Rows whose fingerprints are linked directly or through others share a component, named by its smallest id.
    Texts without words (null and empty ones too) have fingerprint zero and are linked like any other.
    """
    marks = saved(fingerprints(docs, id_col, text_col), "simhash")
    links = saved(near_links(marks, max_bits), "simhash-links")
    ends = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    groups = connected_components(ends, links).select(F.col("id").alias("mark"), F.col("component"))
    # One row for each fingerprint, however many documents have it; only the last join sees them all.
    smallest = marks.groupBy("mark").agg(F.min("id").alias("smallest")).join(groups, "mark", "left").withColumn("component", F.coalesce("component", "mark"))
    named = smallest.join(smallest.groupBy("component").agg(F.min("smallest").alias("component_id")), "component").select("mark", "component_id")
    return marks.join(named, "mark").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Of every group of near duplicates the document with the smallest id."""
    others = near_duplicates(docs).where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("__other"))
    return docs.join(others, same(docs.doc_id, others["__other"]), "left_anti")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
