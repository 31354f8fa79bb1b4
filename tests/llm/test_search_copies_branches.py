"""Ranked search, exact duplicates and common beginnings against brute-force versions on small rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cellwise.llm import branches, copies, search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Texts made up for these tests: nulls, empty and wordless ones, copies in other letters, ties and long runs.
TEXTS = [None, "", " \n", "...", "Red fox", "red FOX", "red fox", "a red fox and a red hen", "É red", "é red", "hen " * 2000, "x" * 30_000, "fox-hen_fox", "grey goose"]
DOCS = [(i, text) for i, text in enumerate(TEXTS * 3)] + [(None, "red fox"), (None, "only here"), (7, "a red fox and a red hen")]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns with names that operators use themselves.
    return spark.createDataFrame([(i, t, 1, "y", 2) for i, t in DOCS], "doc_id long, text string, doc int, row string, n int").repartition(3)


def terms(text):
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))


def ranked(items, best):
    """Score every document for every item, one at a time."""
    held = [(i, terms(t)) for i, t in DOCS]
    df = Counter(t for _, own in held for t in own)
    n_docs, n_terms = sum(1 for _, own in held if own), sum(own.total() for _, own in held)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    rows = []
    for item, asked in items.items():
        found = []
        for i, own in held:
            norm = 75 + 25 * own.total() * n_docs // n_terms
            score = sum(n * weight[t] * (10**9 * own[t] // (1000 * own[t] + 12 * norm)) for t, n in asked.items() if own[t])
            if score > 0:
                found.append((-score, i is None, i))
        found.sort(key=lambda x: (x[0], x[1], x[2] or 0))
        rows += [(item, k, i, -score) for k, (score, _, i) in enumerate(found[:best], 1)]
    return rows


@pytest.mark.parametrize("max_postings", [1_000, 3])
def test_search_finds_what_scoring_every_document_finds(spark, docs, max_postings):
    # Items made up for the test: a repeated row, one id with two texts, a null id, and items that find nothing.
    rows = [("a", "red fox"), ("a", "red fox"), ("b", "hen hen goose"), ("b", "É"), ("c", None), ("d", "nowhere"), (None, "fox"), ("e", "--")]
    asked = defaultdict(Counter)
    for item, text in set(rows):
        asked[item] += terms(text)
    items = spark.createDataFrame([(*r, 1) for r in rows], "item_id string, text string, doc int")
    got = search.search(docs, items, best=5, max_postings=max_postings).collect()
    assert sorted(map(tuple, got), key=str) == sorted(ranked(asked, 5), key=str)


def test_search_of_nothing_finds_nothing(spark, docs):
    items = spark.createDataFrame([("a", "red fox")], "item_id string, text string")
    assert search.search(docs.limit(0), items).count() == search.search(docs, items.limit(0)).count() == 0
    assert search.search(docs.where("text = '...'"), items).count() == 0


def test_heaps_keep_the_best_of_many_blocks():
    rng = np.random.default_rng(1)
    scores, ids = rng.integers(0, 9, (300, 4)), rng.permutation(300)
    heaps = search.Heaps(4, 7)
    for a in range(0, 300, 11):
        heaps.update(scores[a:a + 11], ids[a:a + 11], np.zeros(len(ids[a:a + 11]), bool))
    for item in range(4):
        best = sorted((-s, i) for s, i in zip(scores[:, item].tolist(), ids.tolist()) if s)[:7]
        assert [(s, i) for own, s, _, i in heaps.rows.tolist() if own == item] == best


@pytest.mark.parametrize("arrivals", [1, 3])
def test_exact_groups_equal_a_grouping_of_whole_texts(docs, arrivals):
    groups = defaultdict(list)
    for i, text in DOCS:
        groups[(text or "").translate(LOWER)].append(i)
    got = copies.exact_groups(docs, arrivals).collect()
    expected = []
    for i, text in DOCS:
        own = groups[(text or "").translate(LOWER)]
        expected.append((i, max((x for x in own if x is not None), default=None), len(own), hashlib.sha256((text or "").translate(LOWER).encode()).hexdigest()))
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == sorted(expected, key=str)
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)  # one row of each text, of repeated rows too
    assert copies.exact_groups(docs.limit(0)).count() == 0


def test_a_history_knows_its_texts_and_no_others(spark):
    both = spark.range(6_000).selectExpr("id doc_id", "concat('text ', id % 4000) text")
    digests = copies.saved(copies.text_digests(both), "test")
    history = copies.TextHistory(spark, shard_keys=500)
    assert history.add(digests.where("doc < 3000")).where("n is not null").count() == 0
    before = {r.doc: (r.keeper, r.n) for r in history.add(digests.where("doc >= 3000")).collect()}
    assert all((keeper.doc, n) == (i - 4_000, 1) if i >= 4_000 and i < 7_000 else n is None for i, (keeper, n) in before.items())
    after = {r.doc: (r.keeper.doc, r.n) for r in history.look_up(digests).collect()}
    assert after == {i: (i % 4_000 + 4_000 if i % 4_000 < 2_000 else i, 2 if i % 4_000 < 2_000 else 1) for i in range(6_000)}
    assert history.entries().count() == 4_000


def test_minimal_perfect_hash_fills_every_slot_once():
    rng = np.random.default_rng(2)
    for size in [1, 2, 3, 7, 1_000]:
        parts = rng.integers(0, 1 << 31, (3, size))
        seeds, slots = copies.place(*parts)
        assert sorted(slots.tolist()) == list(range(size)) and len(seeds) == size


def tree(conversations):
    """Every beginning with all conversations that have it, and its numbers by definition."""
    nodes = defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes[turns[:depth]].append(i)
    children = Counter(path[:-1] for path in nodes if path)
    leaves, saved = Counter(), Counter()
    for path, members in nodes.items():
        words = (len(members) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            saved[path[:depth]] += words
            leaves[path[:depth]] += not children[path]
    return sorted((
        min(members), len(path), min(nodes[path[:-1]]) if path else -1, len(members), children[path], leaves[path], saved[path],
        hashlib.sha256(",".join(str(i) for i in sorted(members) if len(conversations[i]) == len(path)).encode()).hexdigest()) for path, members in nodes.items())


@pytest.mark.parametrize("block_turns", [1, 2, 4])
def test_common_beginnings_equal_a_tree_of_all_conversations(spark, block_turns):
    # Conversations made up for the test: few different turns, so that they part and end in and between blocks.
    rng = random.Random(3)
    made = {i: tuple((rng.choice(["user", "assistant"]), rng.choice(["", "one", "two  words"])) for _ in range(rng.choice([0, 1, 2, 3, 4, 5, 9]))) for i in range(150)}
    made |= {i: made[7] for i in range(200, 260)} | {300: (("user", "alone"),) * 40}
    table = spark.createDataFrame([(i, list(t), 1) for i, t in made.items()] + [(None, [("user", "one")], 1)], "conv_id long, turns array<struct<role:string,text:string>>, node int")
    got = branches.common_beginnings(table.repartition(3), block_turns=block_turns).fillna(-1).collect()
    assert sorted(map(tuple, got)) == tree(made)


def test_common_beginnings_of_odd_tables(spark):
    empty = spark.createDataFrame([], "conv_id long, turns array<struct<role:string,text:string>>")
    assert branches.common_beginnings(empty).count() == 0
    silent = spark.createDataFrame([(5, None), (4, [])], empty.schema)
    assert [tuple(r)[:7] for r in branches.common_beginnings(silent).collect()] == [(4, 0, None, 2, 0, 1, 0)]


def test_turns_are_put_in_order(spark):
    # Turns made up for the test: out of order, unnumbered, with nulls and a repeated row.
    rows = [(1, 2, "assistant", "b"), (1, None, "user", None), (1, 1, None, "a"), (1, 2, "assistant", "b"), (2, 0, "user", "c")]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in branches.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: [("user", ""), ("", "a"), ("assistant", "b"), ("assistant", "b")], 2: [("user", "c")]}
