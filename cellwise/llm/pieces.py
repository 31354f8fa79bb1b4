"""SentencePiece segmentation of documents into the N best sequences of pieces, and back into text.

A text is a lattice in which every piece of the vocabulary that occurs is an
arc.  A forward Viterbi pass gives the best score of reaching each place.  The
N best paths come from an A* search backwards from the end, for which those
scores are exact estimates of what is left, so it never expands in vain.

No piece reaches past the end of a word, so the lattice falls apart into words.
The N best segmentations of a text differ from the best one only in the N - 1
words whose second choice costs least, and only those are searched.

The vocabulary comes from byte-pair merges, so its own scores are only the order
of the merges and don't add up along a path.  Pieces are scored by log-probabilities
instead, estimated from how often each one occurs in the corpus when the merges
are applied to it.
"""

from __future__ import annotations

import heapq
import math
import os
import re
import string
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.llm.texts import blocks, hash_spans, read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
N_BEST = 2
NEVER = -1e300
UNSEEN = 0.5  # added to the count of every piece, so that those that don't occur can still be used
COUNTED_BYTES = 16 << 20  # of text in which equal words are merged only once
REMEMBERED = 800_000  # words a worker keeps with their pieces; it starts anew when full


class PieceModel:
    """Pieces with their ids and scores; ``byte_ids`` stand for characters that no piece has."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        self.pieces, self.byte_ids = pieces, byte_ids
        self.unknown = min((score for _, score in pieces.values()), default=0.0) - 10
        self.longest = max(map(len, pieces), default=1)
        # Scores of pieces, and False for beginnings of pieces that are none themselves.
        self.table: dict[str, float | bool] = {p[:i]: False for p in pieces for i in range(1, len(p))} | {p: score for p, (_, score) in pieces.items()}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("a piece of this vocabulary reaches into the next word")
        # Words also end before punctuation that no piece has after a letter, and at line breaks if no piece joins them.
        after_letter = {b for p in pieces for a, b in zip(p, p[1:]) if a in string.ascii_letters}
        closing = re.escape("".join(sorted(set(string.punctuation) - after_letter)))
        line = "" if any("\n" in p for p in pieces if len(p) > 1) else "\n"
        plain = f"[A-Za-z]++(?=[{closing}])|" if closing else ""
        self.words = re.compile(f"{SPACE}*+(?:{plain}[^{SPACE}{line}]++)|{SPACE}++" + (line and f"|{line}"))
        self.text = {number: piece.replace(SPACE, " ").encode() for piece, (number, _) in pieces.items()} | {b: bytes([i]) for i, b in enumerate(byte_ids)}
        self.packed = {piece: np.int32(number).tobytes() for piece, (number, _) in pieces.items()}
        # The mark for a space can itself be in a text; None stands for it and is spelt in bytes.
        self.literal = self._packed_bytes(SPACE), 3 * self.unknown, float("inf")
        self.known: dict[str | None, tuple[bytes, float, float]] = {None: self.literal}

    @classmethod
    def of(cls, merges: sentencepiece.SentencePieceProcessor, counts: dict[int, int]) -> PieceModel:
        """The vocabulary of ``merges`` with log-probabilities from how often each id occurs."""
        n = merges.vocab_size()
        special = {i for i in range(n) if merges.is_control(i) or merges.is_unknown(i) or merges.is_byte(i) or merges.is_unused(i)}
        seen = {i: counts.get(i, 0) + UNSEEN for i in range(n) if i not in special}
        total = math.log(sum(seen.values()))
        pieces = {merges.id_to_piece(i): (i, math.log(count) - total) for i, count in seen.items()}
        return cls(pieces, [merges.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def _ids(self, piece: str) -> list[int]:
        known = self.pieces.get(piece)
        return [known[0]] if known else [self.byte_ids[b] for b in piece.encode()]

    def _packed_bytes(self, text: str) -> bytes:
        return np.array([self.byte_ids[b] for b in text.encode()], np.int32).tobytes()

    def forward(self, word: str) -> tuple[list[float], list[int], float]:
        """Best score and last arc's beginning for each place, and the score of the second-best path."""
        n, look_up, unknown = len(word), self.table.get, self.unknown
        best, second, back = [NEVER] * (n + 1), [NEVER] * (n + 1), [0] * (n + 1)
        best[0] = 0.0
        for i in range(n):
            here, other = best[i], second[i]
            lone = True  # nothing of one character found yet
            for j in range(i + 1, n + 1):
                score = look_up(word[i:j])
                if score is None:
                    if not lone:
                        break
                    score = unknown
                elif score is False:
                    if not lone:
                        continue
                    score = unknown
                lone = False
                total = here + score
                if total > best[j]:
                    second[j] = best[j] if best[j] > other + score else other + score
                    best[j], back[j] = total, i
                elif total > second[j]:
                    second[j] = total
        return best, back, second[n]

    def n_best(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The n best segmentations of a word by falling score."""
        best = self.forward(word)[0]
        agenda, order, found = [(-best[-1], 0, len(word), 0.0, None)], 1, []
        while agenda and len(found) < n:
            _, _, end, done, path = heapq.heappop(agenda)
            if end == 0:
                ids = []
                while path:
                    ids += self._ids(path[0])
                    path = path[1]
                found.append((done, ids))
                continue
            for begin in range(max(0, end - self.longest), end):
                piece = word[begin:end]
                known = self.pieces.get(piece)
                if known or end - begin == 1:
                    score = done + (known[1] if known else self.unknown)
                    heapq.heappush(agenda, (-(best[begin] + score), order, begin, score, (piece, path)))
                    order += 1
        return found

    def _best(self, word: str) -> tuple[bytes, float, float]:
        """Ids of the best segmentation as 32-bit integers, its score, and what the second-best one costs more."""
        best, back, second = self.forward(word)
        ids, end, packed = [], len(word), self.packed
        while end:
            piece = word[back[end]: end]
            ids.append(packed.get(piece) or self._packed_bytes(piece))
            end = back[end]
        if len(self.known) >= REMEMBERED:
            self.known.clear()
            self.known[None] = self.literal
        out = self.known[word] = b"".join(reversed(ids)), best[-1], best[-1] - second
        return out

    def encode(self, text: str, n: int = 1) -> tuple[bytes, list[float], list[tuple[int, list[int]]]]:
        """Best ids of a text, the scores of the n best segmentations, and where the second-best one differs.

        The difference is the number of the first id that changes, and the ids of that whole word in its place.
        """
        if not text:
            return b"", [], []
        known, words = self.known.get, []
        for i, part in enumerate(text.split(SPACE)):
            words += [None] * (i > 0) + self.words.findall((SPACE if i == 0 else "") + part.replace(" ", SPACE))
        ids, best, costs = zip(*[known(w) or self._best(w) for w in words])
        total = sum(best)
        gaps = [i for i in heapq.nsmallest(n - 1, range(len(words)), key=costs.__getitem__) if costs[i] < 1e200]
        scores, change = [total], []
        for i in gaps:
            choices = self.n_best(words[i], n)
            scores = heapq.nlargest(n, (s + c[0] - choices[0][0] for s in scores for c in choices))
        if gaps:
            at = gaps[0]
            change = [(sum(map(len, ids[:at])) // 4, self.n_best(words[at], 2)[1][1])]
        return b"".join(ids), scores, change

    def decode(self, ids: list[int]) -> str:
        text = self.text
        return b"".join([text[i] for i in ids])[1:].decode()


def encode_documents(docs: DataFrame, model: PieceModel, n_best: int = N_BEST, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids, n_pieces, scores, second_at, second_ids, exact`` for every row.

    ``ids`` is the best segmentation of the whole text and ``scores`` has those of the ``n_best`` best.  The second
    best has ``second_ids`` for the word that begins at piece ``second_at``.  ``exact`` says that the pieces decode to
    the text.  Null and empty texts have no pieces.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # as large as the vocabulary

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for block in blocks(batches):
            data = block.data.tobytes()
            texts = [data[a:b].decode() for a, b in zip(block.offsets[:-1], block.offsets[1:])]
            ids, scores, changes = zip(*(model.encode(t, n_best) for t in texts))
            numbers = np.frombuffer(b"".join(ids), np.int32)
            ends = [0, *accumulate(len(i) // 4 for i in ids)]
            exact = [model.decode(numbers[a:b].tolist()) == t for a, b, t in zip(ends[:-1], ends[1:], texts)]
            yield pa.RecordBatch.from_arrays([
                block.rows.column("id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers)), pa.array(np.diff(ends), pa.int64()),
                pa.array(scores, pa.list_(pa.float64())), pa.array([c[0][0] if c else None for c in changes], pa.int64()),
                pa.array([c[0][1] if c else None for c in changes], pa.list_(pa.int32())), pa.array(exact)], names)

    names = [id_col, "ids", "n_pieces", "scores", "second_at", "second_ids", "exact"]
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    types = [own.schema["id"].dataType, T.ArrayType(T.IntegerType()), T.LongType(), T.ArrayType(T.DoubleType()), T.LongType(), T.ArrayType(T.IntegerType()), T.BooleanType()]
    return own.mapInArrow(rows, T.StructType([T.StructField(n, t) for n, t in zip(names, types)]))


def count_pieces(docs: DataFrame, merges: sentencepiece.SentencePieceProcessor, text_col: str = "text") -> dict[int, int]:
    """How often each piece occurs when all texts are encoded by ``merges``; at most one entry for each piece."""
    sent = docs.sparkSession.sparkContext.broadcast(merges)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = sent.value
        total, lone_space = np.zeros(merges.vocab_size(), np.int64), [merges.piece_to_id(SPACE)]
        for block in blocks(batches, size=COUNTED_BYTES):
            # No piece reaches into the next word.  The encoder itself puts a space before each text, so words leave theirs out.
            space = block.data == ord(" ")
            fresh = space & ~np.concatenate(([False], space[:-1]))
            begins = block.offsets[:-1][np.diff(block.offsets) > 0]
            fresh[begins] = True
            starts = np.flatnonzero(fresh)
            ends = np.append(starts[1:], len(space))
            fresh[begins] = False
            starts += fresh[starts]
            word, _ = pd.factorize(hash_spans(block.data, starts, ends))  # numbered as they first appear
            first, times = np.flatnonzero(np.diff(np.maximum.accumulate(word), prepend=-1)), np.bincount(word)
            data = block.data.tobytes()
            ids = [i or lone_space for i in merges.encode([data[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())])]
            np.add.at(total, np.fromiter(chain.from_iterable(ids), np.int64), np.repeat(times, [len(i) for i in ids]))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "id long, n long")
    return {r.id: r.n for r in counts.groupBy("id").agg(F.sum("n").alias("n")).collect()}


def fitted_model(docs: DataFrame, text_col: str = "text") -> PieceModel:
    """The vocabulary in the folder that TOKENIZER_DIR names, read on the driver, with scores for these texts."""
    merges = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return PieceModel.of(merges, count_pieces(docs, merges, text_col))


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, checked by decoding them again."""
    docs = read_table(spark, tables_dir, "documents")
    return encode_documents(docs, fitted_model(docs))
