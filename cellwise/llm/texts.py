"""Words and word hashes of whole Arrow columns of text, computed with numpy.

The operators that look at every word of a corpus run inside ``mapInArrow``
and share these helpers.  Texts are handled as UTF-8 bytes in blocks of a few
megabytes, so memory follows the block (or the longest single text), not the
Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cellwise.session import shared_dir
from cellwise.sources.tables import write_table

BLOCK_BYTES = 4 << 20

# A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Letters, digits and everything outside ASCII, after lower-casing.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the cluster's shared folder and read it from there.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_table(df, f"{shared_dir(spark)}/cellwise-llm", name))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Block:
    """Some rows of a batch with the bytes of their texts; ``offsets`` has one entry more than rows."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated UTF-8 bytes of a string column and where each text begins; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[at[0]: at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut Arrow batches into runs of rows with about ``size`` bytes of text, never splitting a text."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[begin] + size, side="right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield Block(batch.slice(begin, end - begin), data[offsets[begin]: offsets[end]], offsets[begin: end + 1] - offsets[begin])
            begin = end


@dataclass
class Words:
    """Words of a block in order: byte spans, hashes, and per text the index of its first word (one entry more)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Row number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    @property
    def position(self) -> np.ndarray:
        """Place of every word in its text, from 0."""
        return np.arange(len(self.starts)) - np.repeat(self.first[:-1], self.counts)


def split_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = ALPHANUMERIC) -> Words:
    """Maximal runs of ``letters`` in lower-cased texts."""
    data = LOWER[data]
    inside = np.concatenate(([False], letters[data], [False]))
    # A word never runs from one text into the next.
    fresh = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    begins = offsets[:-1][np.diff(offsets) > 0]
    fresh[begins] = inside[1:-1][begins]
    finals = offsets[1:][np.diff(offsets) > 0] - 1
    last[finals] = inside[1:-1][finals]
    starts, ends = np.flatnonzero(fresh), np.flatnonzero(last) + 1
    return Words(starts, ends, hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int = 1 << 18) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, from running sums of a polynomial."""
    out = np.empty(len(starts), dtype=np.uint64)
    begin = 0
    powers = inverses = np.ones(1, np.uint64)
    while begin < len(starts):
        end = max(begin + 1, int(np.searchsorted(ends, starts[begin] + size, side="right")))
        base = starts[begin]
        length = int(ends[end - 1] - base)
        if len(powers) < length:
            powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(max(length, size), _BASE))))
            inverses = np.cumprod(np.concatenate(([np.uint64(1)], np.full(max(length, size), _INVERSE))))
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum((data[base: base + length].astype(np.uint64) + np.uint64(1)) * powers[:length], out=sums[1:])
        s, e = starts[begin:end] - base, ends[begin:end] - base
        out[begin:end] = (sums[e] - sums[s]) * inverses[s]
        begin = end
    return mix(out)


def word_hash(text: str) -> list[int]:
    """Hashes of the words of one short text, as :func:`split_words` gives them."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return [int(h) for h in split_words(data, np.array([0, len(data)])).hashes]


def gram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words; the last ``length - 1`` words begin none."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * _BASE + words[i: i + n]
    return mix(out)


def signed(h: np.ndarray) -> pa.Array:
    """64-bit hashes as the signed longs that Spark has."""
    return pa.array(h.view(np.int64))


def same(left, right):
    """Equality that also pairs null ids."""
    return left.eqNullSafe(right)

