"""Document fingerprints made of spots: content words that follow very common words.

A common word (article, preposition, form of "to be") is an anchor.  The next
``CHAIN`` words after it that are not common themselves form a signature.
Navigation bars and tables have few such words, so signatures mostly come from
running text, and an edit only changes the signatures next to it.

A fingerprint is the set of a text's signatures.  Sets are compared by
Jaccard likeness, exactly for stated pairs.  A search over a whole corpus cuts
sets into classes by length: two sets whose lengths differ too much cannot be
alike, so only neighbouring classes meet, and only at their rarest signatures.

Large groups of similar texts are not compared pair by pair.  All sets that
meet at a signature are first compared with one of them; only those that this
leaves in different groups are then compared with each other.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.llm.texts import blocks, gram_hashes, mix, saved, split_words, word_hash
from cellwise.operators.clusters import connected_components

CHAIN = 3
ALIKE = 0.8
RARITY_BITS = 16  # signatures are counted in so many groups by their first bits, whatever the size of the corpus

# Function words of English, German, French and Spanish.
COMMON = """
the a an and or of to in is was are be been for on with that this it as by at from
der die das und oder ein eine einen zu den dem des ist war sind mit von für auf im sich nicht
le la les un une et ou du dans est sont que qui pour sur avec par au ce il elle en de
el los las una y o del es son por para con se su no lo al
"""


def _signature_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and 32-bit signatures of a text column, without repeats and in order.

    Where no anchor has a full chain after it, every run of ``CHAIN`` words is a signature, and a shorter text is one.
    """
    common = np.array(sorted(word_hash(COMMON)), np.uint64)
    rows, marks, done = [], [], 0
    for block in blocks(iter([pa.record_batch({"text": column})])):
        words = split_words(block.data, block.offsets)
        text, n = words.text, len(words.counts)
        at = np.minimum(np.searchsorted(common, words.hashes), len(common) - 1)
        anchor = common[at] == words.hashes
        content = np.flatnonzero(~anchor)
        chains = gram_hashes(words.hashes[content], CHAIN)
        follows = np.cumsum(~anchor)[anchor]  # the first content word after each anchor
        anchors = np.flatnonzero(anchor)[follows < len(chains)]
        follows = follows[follows < len(chains)]
        inside = text[content[follows + CHAIN - 1]] == text[anchors] if len(follows) else np.zeros(0, bool)
        row, mark = text[anchors[inside]], mix(chains[follows[inside]] ^ words.hashes[anchors[inside]])
        bare = np.bincount(row, minlength=n) == 0
        runs = gram_hashes(words.hashes, CHAIN)
        whole = np.flatnonzero(bare[text[: len(runs)]] & (text[: len(runs)] == text[CHAIN - 1:][: len(runs)]))
        short = np.flatnonzero((words.counts > 0) & (words.counts < CHAIN))
        ends = words.first[short] + words.counts[short] - 1
        row = np.concatenate([row, text[whole], short])
        mark = np.concatenate([mark, runs[whole], mix(words.hashes[words.first[short]] + np.uint64(3) * words.hashes[ends])])
        keys = np.unique(row.astype(np.uint64) << np.uint64(32) | mark >> np.uint64(32))
        rows.append((keys >> np.uint64(32)).astype(np.int64) + done)
        marks.append((keys & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        done += n
    return (np.concatenate(rows), np.concatenate(marks)) if rows else (np.zeros(0, np.int64), np.zeros(0, np.uint32))


def encode(column: pa.Array) -> pa.Array:
    """Each text's signatures in base64; empty for null and for texts without words."""
    rows, marks = _signature_sets(column)
    ends = np.searchsorted(rows, np.arange(len(column) + 1))
    return pa.array([base64.b64encode(marks[a:b].tobytes()).decode() for a, b in zip(ends[:-1], ends[1:])], pa.string())


def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Jaccard likeness of fingerprints from 0 to 1; two empty ones are alike."""
    sets = [[np.frombuffer(base64.b64decode(x), np.uint32) for x in side.to_pylist()] for side in (left, right)]
    sizes = np.array([[len(x) for x in side] for side in sets]).reshape(2, -1)
    small, large = sizes.min(axis=0), sizes.max(axis=0)
    out = np.where(large == 0, 1.0, 0.0)
    comparable = np.flatnonzero(small > 0)
    length_class = np.frexp(large[comparable])[1]
    for length in np.unique(length_class):
        own = comparable[length_class == length]
        keys = [np.repeat(own.astype(np.uint64) << np.uint64(32), sizes[i, own]) | np.concatenate([sets[i][k] for k in own]) for i in (0, 1)]
        shared = np.bincount((np.intersect1d(*keys, assume_unique=True) >> np.uint64(32)).astype(np.int64), minlength=len(out))[own]
        out[own] = shared / (small[own] + large[own] - shared)
    return pa.array(out, pa.float64())


def compare_versions(texts: DataFrame, text_col: str = "text", edited_col: str = "edited", next_col: str = "next") -> DataFrame:
    """Fingerprints of a text, an edited version of it and another text, and how near the first is to the others.

    ``fingerprint, edited_fingerprint, near_edited, near_next`` take the place of the three text columns and of any
    columns of those names; all other columns stay.
    """
    added = {"fingerprint": T.StringType(), "edited_fingerprint": T.StringType(), "near_edited": T.DoubleType(), "near_next": T.DoubleType()}
    kept = [f for f in texts.schema if f.name not in {text_col, edited_col, next_col, *added}]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text_col):
            own, edited, following = (encode(block.rows.column(c)) for c in (text_col, edited_col, next_col))
            yield pa.RecordBatch.from_arrays(
                [*(block.rows.column(f.name) for f in kept), own, edited, likeness(own, edited), likeness(own, following)], [*(f.name for f in kept), *added])

    return texts.mapInArrow(compare, T.StructType([*kept, *(T.StructField(n, t) for n, t in added.items())]))


def _rarity(sets: DataFrame) -> np.ndarray:
    """How many signatures of all sets begin with the same ``RARITY_BITS`` bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in batches:
            for text in batch.column("fingerprint").to_pylist():
                total += np.bincount(np.frombuffer(base64.b64decode(text), np.uint32) >> (32 - RARITY_BITS), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "n"])

    rows = sets.select("fingerprint").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << RARITY_BITS, np.int64)
    out[rows["place"].to_numpy()] = rows["n"].to_numpy()
    return out


def _meetings(sets: DataFrame, least: float) -> DataFrame:
    """``length_class, mark, key, size, rest``: where each set can meet sets alike.

    In one order of all signatures, rare ones first, two sets alike share one of the first ``(1 - least) * size + 1`` of
    each.  ``rest`` counts the signatures from there on, which bounds how many two sets that first meet there can share.
    A set also visits the next class of lengths, where the longer sets are that it may be like.
    """
    rarity = sets.sparkSession.sparkContext.broadcast(_rarity(sets))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("fingerprint").to_pylist()):
                marks = np.frombuffer(base64.b64decode(text), np.uint32)
                size = len(marks)
                if size:
                    first = np.lexsort((marks, rarity.value[marks >> (32 - RARITY_BITS)]))[: size - int(np.ceil(least * size - 1e-9)) + 1]
                    own = int(np.log(size) / -np.log(least) + 1e-9) if least < 1 else size
                    n = len(first)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat([own, own + 1], n), pa.int64()), pa.array(np.tile(marks[first], 2).astype(np.int64)),
                        pa.array([key] * (2 * n), pa.string()), pa.array(np.full(2 * n, size)), pa.array(np.tile(size - np.arange(n), 2))],
                        ["length_class", "mark", "key", "size", "rest"])

    return sets.select("key", "fingerprint").mapInArrow(place, "length_class long, mark long, key string, size long, rest long")


def _alike(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Those of the pairs ``src, dst`` whose sets have at least the likeness ``least``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = likeness(batch.column("left"), batch.column("right")).to_numpy() >= least
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(near)) for c in ("src", "dst")], ["src", "dst"])

    left = sets.select(F.col("key").alias("src"), F.col("fingerprint").alias("left"))
    right = sets.select(F.col("key").alias("dst"), F.col("fingerprint").alias("right"))
    return pairs.distinct().join(left, "src").join(right, "dst").select("src", "dst", "left", "right").mapInArrow(compare, "src string, dst string")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = ALIKE) -> DataFrame:
    """``id_col, fingerprint, class_id`` for every row of ``docs``.

    Rows whose fingerprints have at least the likeness ``least`` (above 0), directly or through others, share a class, named by its
    smallest id.  No such link is missed.  Texts without words, null ones too, are alike and like no other.
    """
    if not 0 < least <= 1:
        raise ValueError("the least likeness must be above 0 and at most 1")

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays([block.rows.column("id"), encode(block.rows.column("text"))], ["id", "fingerprint"])

    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = saved(own.mapInArrow(fingerprint, T.StructType([own.schema["id"], T.StructField("fingerprint", T.StringType())]))
                   .withColumn("key", F.md5(F.col("fingerprint").cast("binary"))), "spots")
    # Equal sets are one from here on, however many texts have them.
    sets = saved(prints.groupBy("key").agg(F.first("fingerprint").alias("fingerprint"), F.min("id").alias("lowest")), "spot-sets")
    meetings = saved(_meetings(sets, least), "spot-meetings")
    at = ["length_class", "mark"]

    centres = meetings.groupBy(at).agg(F.min("key").alias("dst"), F.max("key").alias("last")).where("dst < last").drop("last")
    links = saved(_alike(meetings.join(centres, at).where("key > dst").select(F.col("key").alias("src"), "dst"), sets, least), "spot-links")
    groups = connected_components(sets.select("key"), links, "key")

    grouped = meetings.join(groups, "key")
    open_ = grouped.groupBy(at).agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select(at)
    grouped = saved(grouped.join(open_, at), "spot-open-meetings")
    others = grouped.select(*at, *[F.col(c).alias(f"other_{c}") for c in ("key", "size", "rest", "component")])
    enough = F.least("rest", "other_rest") * (1 + least) >= least * (F.col("size") + F.col("other_size")) - 1e-6
    pairs = grouped.join(others, at).where((F.col("component") < F.col("other_component")) & enough)
    more = saved(_alike(pairs.select(F.col("key").alias("src"), F.col("other_key").alias("dst")), sets, least), "spot-links")

    groups = connected_components(sets.select("key"), links.unionByName(more), "key").join(sets.select("key", "lowest"), "key")
    names = groups.groupBy("component").agg(F.min("lowest").alias("class_id"))
    classes = groups.join(names, "component").select("key", "class_id")
    return prints.join(classes, "key").select(F.col("id").alias(id_col), "fingerprint", "class_id")
