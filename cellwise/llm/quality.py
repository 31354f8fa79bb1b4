"""Document quality and toxicity from weak labels.

Several simple rules vote on each document and may abstain; human labels settle
the matter where there are any.  Expectation-maximisation over the counts of all
vote patterns in the corpus estimates how reliable each voter is, where the
truth isn't known.  The resulting probabilities are added up over all documents
for each hashed word and style mark, which tells how strongly it speaks for
good or toxic text.  A linear model starts from these sums, is fitted to the
labelled documents, and then scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.llm.texts import Block, Words, blocks, mix, read_table, same, saved, split_words, word_hash

HASH_BITS = 20
TRAINING_ROWS = 12_000  # labelled documents that the linear model is fitted on, about
STEPS = 400
RATE = 0.05
SHRINK = 1e-5
LEAST_DEVIATION = 3  # standard deviations by which a bucket must stand out to get a weight

# Insults that mark abuse in any context.
INSULTS = "idiot idiots moron morons stupid scum pathetic loser losers trash worthless disgusting"

QUALITY_RULES = ["calm_case", "few_symbols", "few_separators", "has_function_words", "normal_words", "sentences"]
TOXICITY_RULES = ["insults", "many_insults"]
FUNCTION_WORDS = "the a of and to in is that der die und das ist le la de et les est el los que en y un una"

LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True
CAPITALS = np.zeros(256, bool)
CAPITALS[65:91] = True
SYMBOLS = np.zeros(256, bool)
SYMBOLS[[*b"!#$%&*+<=>@^_`{|}~\\/"]] = True


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[offsets[1:]] - total[offsets[:-1]]


def _measures(block: Block, words: Words) -> dict[str, np.ndarray]:
    """Shares that describe the style of each text."""
    data, offsets = block.data, block.offsets
    size = np.maximum(np.diff(offsets), 1)
    letters = np.maximum(_per_text(LETTERS[data], offsets), 1)
    counts = np.maximum(words.counts, 1)
    row = words.text

    def held(text: str) -> np.ndarray:
        wanted = np.sort(np.array(word_hash(text), np.uint64))
        at = np.minimum(np.searchsorted(wanted, words.hashes), len(wanted) - 1)
        return np.bincount(row[wanted[at] == words.hashes], minlength=len(size))

    return {
        "capitals": _per_text(CAPITALS[data], offsets) / letters, "symbols": _per_text(SYMBOLS[data], offsets) / size,
        "bars": _per_text(data == ord("|"), offsets) / counts, "function_words": held(FUNCTION_WORDS) / counts,
        "word_length": np.bincount(row, words.ends - words.starts, len(size)) / counts,
        "stops": _per_text(data == ord("."), offsets) / counts, "insults": held(INSULTS).astype(float), "words": words.counts.astype(float),
    }


def _votes(m: dict[str, np.ndarray]) -> np.ndarray:
    """A column for each rule: 1 for good (or toxic), 0 for bad (or not), -1 to abstain."""
    def between(value: np.ndarray, bad_low: float, bad_high: float, good_low: float, good_high: float) -> np.ndarray:
        return np.where((value >= good_low) & (value <= good_high), 1, np.where((value < bad_low) | (value > bad_high), 0, -1))

    votes = [
        between(m["capitals"], 0, 0.3, 0, 0.15), between(m["symbols"], 0, 0.03, 0, 0.01), between(m["bars"], 0, 0.2, 0, 0.05),
        between(m["function_words"], 0.03, 1, 0.08, 0.7), between(m["word_length"], 2, 12, 3, 9), between(m["stops"], 0.003, 0.5, 0.01, 0.3),
        np.where(m["insults"] > 0, 1, 0), np.where(m["insults"] > 1, 1, -1),
    ]
    return np.where(m["words"] > 0, np.stack(votes), -1).astype(np.int8)


def _features(words: Words, m: dict[str, np.ndarray], used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash bucket of every different word and style mark, ordered by text; of words only ``used`` buckets."""
    n = len(words.counts)
    text, bucket = words.text.astype(np.uint64), words.hashes >> np.uint64(64 - HASH_BITS)
    if used is not None:
        text, bucket = text[used[bucket]], bucket[used[bucket]]
    buckets = [text << np.uint64(32) | bucket]
    for i, name in enumerate(("capitals", "symbols", "bars", "function_words", "stops")):
        level = np.minimum(m[name] * 20, 10).astype(np.uint64)
        buckets.append(np.arange(n).astype(np.uint64) << np.uint64(32) | mix(level + np.uint64(100 * i + 1)) >> np.uint64(64 - HASH_BITS))
    both = np.unique(np.concatenate(buckets))
    return (both >> np.uint64(32)).astype(np.int64), (both & np.uint64(0xFFFFFFFF)).astype(np.int64)


def estimate_accuracies(votes: np.ndarray, known: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray, np.ndarray]:
    """Share of positives, and of each voter how often it votes 1 on positives and on negatives.

    ``votes`` has a row for each pattern (1, 0, -1 for none), ``known`` what people say of it (likewise) and
    ``counts`` how often it occurs.  Voters are
    taken to be right more often than not at the start, which settles which side is which.
    """
    cast, yes = votes >= 0, votes == 1
    prior, hit, false = 0.5, np.full(votes.shape[1], 0.8), np.full(votes.shape[1], 0.2)
    for _ in range(rounds):
        p = posterior(votes, known, prior, hit, false)
        weight, other = counts * p, counts * (1 - p)
        prior = float(np.clip(weight.sum() / max(counts.sum(), 1), 0.001, 0.999))
        hit = (weight @ yes + 0.8) / (weight @ cast + 1)
        false = (other @ yes + 0.2) / (other @ cast + 1)
    return prior, hit, false


def posterior(votes: np.ndarray, known: np.ndarray, prior: float, hit: np.ndarray, false: np.ndarray) -> np.ndarray:
    """Probability of a positive for each pattern of votes; what people say decides."""
    def likely(rate: np.ndarray) -> np.ndarray:
        return np.where(votes == 1, np.log(rate), np.where(votes == 0, np.log(1 - rate), 0)).sum(axis=1)

    odds = np.log(prior / (1 - prior)) + likely(hit) - likely(false)
    return np.where(known >= 0, known, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def bucket_evidence(held: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Log-odds that each bucket adds to a document with it; 0 where its share of positives could be chance.

    ``held`` and ``positive`` count documents with each bucket, and last all documents.
    """
    n = max(held[-1], 1)
    prior = float(np.clip(positive[-1] / n, 0.5 / n, 1 - 0.5 / n))
    telling = np.abs(positive - held * prior) > LEAST_DEVIATION * np.sqrt(held * prior * (1 - prior) + 1)
    odds = np.log((positive + prior) / (held - positive + 1 - prior)) - np.log(prior / (1 - prior))
    return np.where(telling, odds, 0)


def fit_linear(text: np.ndarray, bucket: np.ndarray, target: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """Weights of a logistic model with soft targets; the last one is the constant.

    A bucket's weight is its ``evidence`` times a factor fitted for all buckets, and a part of its own where its
    share of positives among these documents can't be chance.
    """
    n = max(len(target), 1)
    prior = float(np.clip(target.sum() / n, 0.5 / n, 1 - 0.5 / n))
    held, positive = np.bincount(bucket, minlength=1 << HASH_BITS), np.bincount(bucket, target[text], 1 << HASH_BITS)
    telling = np.abs(positive - held * prior) > LEAST_DEVIATION * np.sqrt(held * prior * (1 - prior) + 1)
    total = np.bincount(text, evidence[bucket], len(target))
    scale = max(float(total.std()), 1e-6)
    total = total / scale
    text, bucket = text[telling[bucket]], (np.cumsum(telling) - 1)[bucket[telling[bucket]]]
    weights = np.concatenate([np.zeros(telling.sum() + 1), [np.log(prior / (1 - prior))]])
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        odds = np.bincount(text, weights[bucket], len(target)) + weights[-2] * total + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target
        slope = np.concatenate([np.bincount(bucket, error[text], len(weights) - 2), [error @ total, error.sum()]]) / n + SHRINK * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    out = np.append(evidence * (weights[-2] / scale), weights[-1])
    out[np.flatnonzero(telling)] += weights[:-2]
    return out.astype(np.float32)


class QualityModel:
    """``quality`` and ``toxicity`` of texts as probabilities."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``id_col, quality, toxicity`` for every row; a text without words has quality 0 and toxicity 0."""
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        used = docs.sparkSession.sparkContext.broadcast((self.weights[:, :-1] != 0).any(axis=0))

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                words = split_words(block.data, block.offsets)
                text, bucket = _features(words, _measures(block, words), used.value)
                scores = [1 / (1 + np.exp(-np.clip(np.bincount(text, w[bucket], len(words.counts)) + w[-1], -30, 30))) for w in weights.value]
                yield pa.RecordBatch.from_arrays([block.rows.column("id"), *(pa.array(np.where(words.counts > 0, s, 0.0)) for s in scores)], [id_col, "quality", "toxicity"])

        own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        schema = T.StructType([T.StructField(id_col, own.schema["id"].dataType), T.StructField("quality", T.DoubleType()), T.StructField("toxicity", T.DoubleType())])
        return own.mapInArrow(rows, schema)


def _vote_columns(rows: pa.RecordBatch, names: list[str]) -> np.ndarray:
    return np.stack([rows.column(c).to_numpy() for c in names], axis=1)


def corpus_evidence(docs: DataFrame, estimates: list) -> np.ndarray:
    """:func:`bucket_evidence` for quality and toxicity from what the rules make of all documents.

    Each task adds up its documents; the number of sums is bounded by the number of buckets.  Probabilities are
    added as millionths, so the sums are the same in any order.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, (1 << HASH_BITS) + 1), np.int64)
        for block in blocks(batches):
            words = split_words(block.data, block.offsets)
            measures = _measures(block, words)
            votes, (text, bucket) = _votes(measures), _features(words, measures)
            sums[0] += np.bincount(bucket, minlength=sums.shape[1])
            sums[0, -1] += len(words.counts)
            begin = 0
            for i, found in enumerate(estimates):
                own = votes[begin: begin + len(found[1])].T
                begin += len(found[1])
                p = np.rint(posterior(own, np.full(len(own), -1), *found) * 1e6)
                sums[i + 1] += np.bincount(bucket, p[text], sums.shape[1]).astype(np.int64)
                sums[i + 1, -1] += int(p.sum())
        held = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(held), *(pa.array(s[held]) for s in sums)], ["bucket", "n", "quality", "toxic"])

    names = ["n", "quality", "toxic"]
    rows = docs.select("text").mapInArrow(add_up, "bucket long, n long, quality long, toxic long").groupBy("bucket").agg(*(F.sum(c).alias(c) for c in names)).toArrow()
    sums = np.zeros((3, (1 << HASH_BITS) + 1))
    sums[:, rows["bucket"].to_numpy()] = [rows[c].to_numpy() for c in names]
    return np.stack([bucket_evidence(sums[0], s / 1e6)[:-1] for s in sums[1:]])


def fit_quality_model(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from the votes on all documents and from about ``training_rows`` labelled ones.

    ``labels`` has ``doc_id, quality, toxic`` with 1, 0 or null; a label counts for every document with its id.
    Without any label, about as many documents take their place with the rules' verdict.
    """
    names = QUALITY_RULES + TOXICITY_RULES

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            votes = _votes(_measures(block, split_words(block.data, block.offsets)))
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), *map(pa.array, votes)], ["doc_id", *names])

    own = docs.select("doc_id", "text")
    votes = own.mapInArrow(vote, T.StructType([own.schema["doc_id"], *(T.StructField(n, T.ByteType()) for n in names)]))
    known = labels.groupBy("doc_id").agg(*(F.coalesce(F.max(c), F.lit(-1)).cast("byte").alias(f"known_{c}") for c in ("quality", "toxic")))
    votes = votes.join(known, "doc_id", "left").fillna(-1, ["known_quality", "known_toxic"])
    every = [*names, "known_quality", "known_toxic"]
    votes = saved(votes, "quality-votes")
    patterns = votes.groupBy(*every).count().toPandas()  # at most three votes to the number of voters
    groups = [(QUALITY_RULES, "known_quality"), (TOXICITY_RULES, "known_toxic")]
    estimates = [estimate_accuracies(patterns[rules].to_numpy(), patterns[known].to_numpy(), patterns["count"].to_numpy()) for rules, known in groups]
    context = docs.sparkSession.sparkContext
    evidence = context.broadcast(corpus_evidence(docs, estimates))

    labelled = (F.col("known_quality") >= 0) | (F.col("known_toxic") >= 0)
    n_labelled = int(patterns.loc[(patterns.known_quality >= 0) | (patterns.known_toxic >= 0), "count"].sum())
    share = training_rows / max(n_labelled or int(patterns["count"].sum()), 1)
    chosen = votes.where(labelled if n_labelled else F.lit(True)).where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    chosen = chosen.withColumnRenamed("doc_id", "__id").dropDuplicates(["__id"])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = split_words(block.data, block.offsets)
            text, bucket = _features(words, _measures(block, words))
            ends = np.searchsorted(text, np.arange(len(words.counts) + 1)).astype(np.int32)
            targets = [posterior(_vote_columns(block.rows, rules), block.rows.column(known).to_numpy(), *found) for (rules, known), found in zip(groups, estimates)]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(bucket.astype(np.int32))), *map(pa.array, targets)], ["buckets", "quality", "toxic"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("buckets", pa.list_(pa.int32())), ("quality", pa.float64()), ("toxic", pa.float64())])).combine_chunks()
        lists = rows["buckets"].combine_chunks()
        text = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
        bucket = lists.flatten().to_numpy().astype(np.int64)
        for i, target in enumerate(("quality", "toxic")):
            weights = fit_linear(text, bucket, rows[target].to_numpy(), evidence.value[i])
            yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([weights.tobytes()], pa.binary())], ["target", "weights"])

    # The ids chosen are bounded by the number of training rows; the texts stay where they are.
    sample = own.join(F.broadcast(chosen), same(own.doc_id, chosen["__id"])).mapInArrow(features, "buckets array<int>, quality double, toxic double")
    fitted = sample.repartition(1).mapInArrow(fit, "target long, weights binary").orderBy("target").collect()
    if not fitted:  # there are no documents
        return QualityModel(np.zeros((2, (1 << HASH_BITS) + 1), np.float32))
    return QualityModel(np.stack([np.frombuffer(r.weights, np.float32) for r in fitted]))


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, quality, toxicity, kept`` for every document; kept are those that are probably good and probably not toxic."""
    scores = fit_quality_model(docs, labels).score(docs)
    return scores.withColumn("kept", (F.col("quality") >= 0.5) & (F.col("toxicity") < 0.5))


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that :func:`judged_documents` doesn't keep; of rows with one id all stay if one is kept."""
    kept = judged_documents(docs, labels).where("kept").select(F.col("doc_id").alias("__kept"))
    return docs.join(kept, same(docs.doc_id, kept["__kept"]), "left_semi")


def quality_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality and toxicity of every document, and whether it passes."""
    return judged_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
