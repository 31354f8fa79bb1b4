"""Finding passages of benchmark items in a corpus by winnowing.

Of every ``WINDOW`` consecutive word k-grams the one with the smallest hash is
kept, in documents and items alike.  Two texts that share ``SPAN`` words
therefore share a kept k-gram within them.  Every kept k-gram is extended to
each whole span around it, and documents are joined with items on the k-gram and
the span together.  A stock phrase that many items and documents contain so
meets nothing unless a whole span around it is shared, and then it meets one row,
which lists the items.

A filter of fixed size over the items' hashes drops most k-grams and spans where
they are made.  It is the only thing broadcast; the join after it is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.llm.texts import Words, blocks, gram_hashes, mix, read_table, same, saved, signed, split_words

SPAN = 13
GRAM = 7
WINDOW = SPAN - GRAM + 1
FILTER_BITS = 26  # 8 MB, whatever the number of items
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


class Spans(NamedTuple):
    """Runs of words: the first word's index in the block, their number, a k-gram's hash in them, and their own."""

    at: np.ndarray
    length: np.ndarray
    gram: np.ndarray
    span: np.ndarray


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every run of ``width`` values."""
    out = values[: max(0, len(values) - width + 1)].copy()
    for i in range(1, width):
        pick(out, values[i: i + len(out)], out=out)
    return out


def winnow(grams: np.ndarray) -> np.ndarray:
    """Positions of the hashes that are the least of some window, all of them on a tie; NONE never is."""
    padded = np.concatenate([grams, np.full(max(0, WINDOW - len(grams)), NONE)])
    edge = np.zeros(WINDOW - 1, np.uint64)
    highest = _sliding(np.concatenate([edge, _sliding(padded, WINDOW, np.minimum), edge]), WINDOW, np.maximum)
    return np.flatnonzero((highest[: len(grams)] == grams) & (grams != NONE))


def _grams(words: Words, length: int) -> np.ndarray:
    """The hash of the k-gram that begins at each word, NONE where the text ends before it."""
    out = np.full(len(words.hashes), NONE)
    h = gram_hashes(words.hashes, length)
    out[: len(h)] = h
    out[words.position + length > np.repeat(words.counts, words.counts)] = NONE
    return out


def _extended(words: Words, kept: np.ndarray, grams: np.ndarray) -> Spans:
    """Every whole span around each kept k-gram."""
    begin = kept[:, None] - np.arange(WINDOW)
    row, before = np.nonzero(begin >= words.first[words.text[kept]][:, None])
    begin, whole = begin[row, before], _grams(words, SPAN)
    inside = whole[begin] != NONE
    begin = begin[inside]
    return Spans(begin, np.full(len(begin), SPAN), grams[kept[row[inside]]], whole[begin])


def _joined(parts: list[Spans]) -> Spans:
    return Spans(*map(np.concatenate, zip(*parts)))


def _spans(texts: DataFrame, choose: Callable[[Words], Spans]) -> DataFrame:
    """``id, n_words, gram, span, start, end`` of the spans that ``choose`` names, and a row for each text.

    The row for a text has the number of its words, arbitrary hashes and no ``end``.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = split_words(block.data, block.offsets)
            found = choose(words)
            text, every = words.text[found.at], np.arange(len(words.counts))
            start = found.at - words.first[text]
            ids, any_hash, none = block.rows.column("id"), mix(every.astype(np.uint64)), pa.nulls(len(every), pa.int64())
            yield pa.RecordBatch.from_arrays([ids, pa.array(words.counts), signed(any_hash), signed(any_hash), none, none], names)
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(text)), pa.array(words.counts[text]), signed(found.gram), signed(found.span),
                pa.array(start), pa.array(start + found.length)], names)

    names = ["id", "n_words", "gram", "span", "start", "end"]
    return texts.mapInArrow(rows, T.StructType([texts.schema["id"], *(T.StructField(n, T.LongType()) for n in names[1:])]))


def _item_spans(words: Words) -> Spans:
    """Spans around the winnowed k-grams of items; an item shorter than a span is one k-gram and span as a whole."""
    grams = _grams(words, GRAM)
    found = [_extended(words, winnow(grams), grams)]
    for size in range(1, SPAN):
        whole = words.first[:-1][words.counts == size]
        gram = _grams(words, size)[whole]
        found.append(Spans(whole, np.full(len(whole), size), gram, gram))
    return _joined(found)


def _filter(items: DataFrame) -> np.ndarray:
    """One bit for each hash of a k-gram or span that an item has, as words of 64 bits."""
    hashes = items.select(F.explode(F.array("gram", "span")).alias("hash"))
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    rows = (hashes.groupBy(F.shiftright(place, 6).alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toArrow())
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    out[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return out


def _document_spans(held: Broadcast, short: list[int]) -> Callable[[Words], Spans]:
    def may_be_held(hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - FILTER_BITS)
        return (held.value[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1

    def choose(words: Words) -> Spans:
        grams = _grams(words, GRAM)
        kept = winnow(grams)
        spans = _extended(words, kept[may_be_held(grams[kept])], grams)
        found = [Spans(*(column[may_be_held(spans.span)] for column in spans))]
        for size in short:
            grams = _grams(words, size)
            kept = np.flatnonzero((grams != NONE) & may_be_held(grams))
            found.append(Spans(kept, np.full(len(kept), size), grams[kept], grams[kept]))
        return _joined(found)

    return choose


def _covered(spans: Column) -> Column:
    """How many words lie in at least one of some sorted spans."""
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(spans, nothing, lambda had, s: F.struct(
        (had["n"] + F.greatest(s["end"] - F.greatest(s["start"], had["upto"]), F.lit(0))).alias("n"), F.greatest(had["upto"], s["end"]).alias("upto")))["n"]


def benchmark_hits(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Which words of each document lie in passages that a benchmark item also has.

    A passage is ``SPAN`` consecutive words, or a whole item if that has fewer (but not none).  Gives
    ``id_col, n_words, n_hit, spans, items``: ``spans`` are the passages' word ranges ``start, end`` (exclusive)
    in order, and may overlap; ``items`` are the ids as sorted texts.  Null and wordless texts have no words and
    no hits; rows with one id are one document; items with null id count as hits without being listed.
    """
    own_items = items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"))
    held_items = saved(
        _spans(own_items, _item_spans).where("end is not null").groupBy("gram", "span")
        .agg(F.max(F.col("end") - F.col("start")).alias("length"), F.collect_set(F.col("id").cast("string")).alias("ids")), "benchmark-spans")
    short = sorted(r[0] for r in held_items.where(F.col("length") < SPAN).select("length").distinct().collect())  # fewer than SPAN
    held = docs.sparkSession.sparkContext.broadcast(_filter(held_items))

    own = _spans(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), _document_spans(held, short))
    hit = F.col("ids").isNotNull() & F.col("end").isNotNull()
    found = own.join(held_items.select("gram", "span", "ids"), ["gram", "span"], "left").groupBy("id").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.collect_set(F.when(hit, F.struct("start", "end")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(hit, F.col("ids")))))).alias("items"))
    return found.select(F.col("id").alias(id_col), "n_words", _covered(F.col("spans")).alias("n_hit"), "spans", "items")


def contaminated(share: int = 20) -> Column:
    """At least one word in ``share`` is hit."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without documents that hold too much of the benchmark."""
    bad = benchmark_hits(docs, items).where(contaminated()).select(F.col("doc_id").alias("__bad"))
    return docs.join(bad, same(docs.doc_id, bad["__bad"]), "left_anti")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    hits = benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), contaminated().alias("contaminated"))
