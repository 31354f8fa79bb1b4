"""Ranked lexical search with the roles reversed: documents run past an index of the items.

A search engine indexes documents and looks up queries.  Here the items that
are searched for are few and known, and the documents are many and read once,
so the inverted index is built over the items' terms and broadcast.  Every
task streams its documents through it and keeps, for each item, a bounded heap
of the best ones; the heaps of all tasks are merged in two steps.  No document
text crosses the network.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.llm.texts import blocks, read_table, signed, split_words

MAX_POSTINGS = 2_000_000  # of items searched for at a time: some 60 MB broadcast
CELLS = 4_000_000  # scores of documents by items that a task holds at once
MERGE_WAYS = 64


@dataclass
class ItemIndex:
    """Which items have a term, and how often; postings of ``terms[i]`` lie at ``first[i]:first[i + 1]``."""

    ids: pa.Array
    terms: np.ndarray
    first: np.ndarray
    item: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> ItemIndex:
        rows = rows.combine_chunks()
        ids = rows["id"].combine_chunks().dictionary_encode("encode")
        term, repeats = rows["term"].to_numpy().view(np.uint64), rows["n"].to_numpy()
        order = np.argsort(term, kind="stable")
        terms, first = np.unique(term[order], return_index=True)
        item = ids.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        return cls(ids.dictionary, terms, np.append(first, len(term)), item[order], repeats[order])

    def counts(self, block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of terms of each text; then text, term and occurrences of each indexed term it has, in order of text."""
        words = split_words(block.data, block.offsets)
        at = np.searchsorted(self.terms, words.hashes)
        at[at == len(self.terms)] = 0
        held = self.terms[at] == words.hashes
        pairs, tf = np.unique(words.text[held] * len(self.terms) + at[held], return_counts=True)
        return words.counts, pairs // len(self.terms), pairs % len(self.terms), tf


def item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, term, n``: how often each item has each of its terms, a term being its 64-bit hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = split_words(block.data, block.offsets)
            yield pa.RecordBatch.from_arrays([block.rows.column("id").take(pa.array(words.text)), signed(words.hashes)], ["id", "term"])

    own = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).distinct()
    words = own.mapInArrow(count, T.StructType([own.schema["id"], T.StructField("term", T.LongType())]))
    return words.groupBy("id", "term").agg(F.count(F.lit(1)).alias("n"))


def _corpus_counts(docs: DataFrame, index) -> tuple[int, int, np.ndarray]:
    """Documents with terms, their terms with repeats, and how many documents have each indexed term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(index.value.terms)
        total = np.zeros(size + 2, np.int64)
        for block in blocks(batches):
            n_terms, _, term, _ = index.value.counts(block)
            total[:size] += np.bincount(term, minlength=size)
            total[size:] += np.count_nonzero(n_terms), n_terms.sum()
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["place", "n"])

    rows = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(index.value.terms) + 2, np.int64)
    total[rows["place"].to_numpy()] = rows["n"].to_numpy()
    return int(total[-2]), int(total[-1]), total[:-2]


class Heaps:
    """The ``size`` best documents of each item so far: highest score first, then smallest id, null ids last."""

    def __init__(self, n_items: int, size: int):
        self.size = size
        self.least = np.ones(n_items, np.int64)  # no lower score can enter
        self.rows = np.zeros((0, 4), np.int64)  # item, -score, id is null, id

    def update(self, scores: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        """Take in a block of documents by items."""
        least = self.least
        if len(scores) > self.size:
            least = np.maximum(least, np.partition(scores, len(scores) - self.size, axis=0)[len(scores) - self.size])
        doc, item = np.nonzero(scores >= least)
        if not len(doc):
            return
        rows = np.concatenate([self.rows, np.stack([item, -scores[doc, item], missing[doc], ids[doc]], axis=1)])
        rows = rows[np.lexsort(rows.T[::-1])]
        rank = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.rows = rows[rank < self.size]
        full = rows[rank == self.size - 1]
        self.least[full[:, 0]] = -full[:, 1]


def _score(index: ItemIndex, term: np.ndarray, doc: np.ndarray, value: np.ndarray, n_docs: int) -> np.ndarray:
    """Add the value of every term that a document has to all items with that term."""
    scores = np.zeros(n_docs * len(index.ids), np.int64)
    length = index.first[term + 1] - index.first[term]
    ends = np.cumsum(length)
    begin = 0
    while begin < len(term):
        end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + CELLS // 4)))
        n = length[begin:end]
        posting = np.repeat(index.first[term[begin:end]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        np.add.at(scores, np.repeat(doc[begin:end] * len(index.ids), n) + index.item[posting], np.repeat(value[begin:end], n) * index.repeats[posting])
        begin = end
    return scores.reshape(n_docs, len(index.ids))


def _best_of_tasks(docs: DataFrame, index, n_docs: int, n_terms: int, weights, best: int, id_type: T.DataType) -> DataFrame:
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        heaps, step = Heaps(len(own.ids), best), max(1, CELLS // len(own.ids))
        for block in blocks(batches):
            lengths, doc, term, tf = own.counts(block)
            norm = 100 - 25 + (25 * lengths * n_docs) // n_terms
            value = weights.value[term] * ((1_000_000_000 * tf) // (1000 * tf + 12 * norm[doc]))
            ids = block.rows.column("doc")
            missing, ids = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            for begin in range(0, len(ids), step):
                end = min(begin + step, len(ids))
                a, b = np.searchsorted(doc, (begin, end))
                heaps.update(_score(own, term[a:b], doc[a:b] - begin, value[a:b], end - begin), ids[begin:end], missing[begin:end])
        item, score, missing, ids = heaps.rows.T
        yield pa.RecordBatch.from_arrays([own.ids.take(pa.array(item)), pa.array(ids, mask=missing.astype(bool)), pa.array(-score)], ["item", "doc", "score"])

    schema = T.StructType([T.StructField("item", id_type), T.StructField("doc", T.LongType()), T.StructField("score", T.LongType())])
    return docs.mapInArrow(stream, schema)


def search(docs: DataFrame, items: DataFrame, best: int = 20, id_col: str = "doc_id", text_col: str = "text",
           item_id_col: str = "item_id", item_text_col: str = "text", max_postings: int = MAX_POSTINGS) -> DataFrame:
    """The ``best`` documents for each item: ``item_id_col, rank, id_col, score``.

    Terms are runs of letters, digits and characters outside ASCII, with A-Z lower-cased.  A term counts more the
    fewer documents have it, and the more often a document has it, less so in long documents.  Scores are whole
    numbers, so they don't depend on the order of addition.  Equal scores rank by id, null ids last.

    Every row of ``docs`` is a document; null texts have no terms.  Rows of ``items`` with one id are one item,
    repeated rows counting once.  Items without terms, or whose terms no document has, have no rows.

    Items are searched for in groups of about ``max_postings`` different terms each, which bounds what is
    broadcast; each group reads the documents twice, first to count them and their terms.
    """
    context = docs.sparkSession.sparkContext
    own = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    terms = item_terms(items, item_id_col, item_text_col)
    id_type = terms.schema["id"].dataType
    groups = -(-terms.count() // max_postings)
    found = docs.sparkSession.createDataFrame([], T.StructType([T.StructField("item", id_type), T.StructField("doc", T.LongType()), T.StructField("score", T.LongType())]))
    for group in range(groups):
        index = context.broadcast(ItemIndex.of(terms.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toArrow()))
        if not len(index.value.terms):
            continue
        n_docs, n_terms, df = _corpus_counts(own, index)
        if not n_docs:
            break
        weights = context.broadcast(np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64))
        found = found.unionByName(_best_of_tasks(own, index, n_docs, n_terms, weights, best, id_type))

    order = [F.desc("score"), F.asc_nulls_last("doc")]
    some = found.withColumn("way", F.spark_partition_id() % MERGE_WAYS)
    some = some.withColumn("rank", F.row_number().over(W.partitionBy("item", "way").orderBy(*order))).where(F.col("rank") <= best)
    rank = F.row_number().over(W.partitionBy("item").orderBy(*order))
    return (some.withColumn("rank", rank).where(F.col("rank") <= best)
            .select(F.col("item").alias(item_id_col), "rank", F.col("doc").alias(id_col), "score"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
