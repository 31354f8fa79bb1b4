"""The tree of common beginnings of conversations, and what sharing them saves.

Conversations that begin with the same turns can share the work on these turns,
such as a model's cache.  Turns are digested, and digests are joined in blocks
of several turns.  Conversations are grouped by successive blocks first, which
brings many copies down to one row a block.  Only where different blocks follow
the same beginning are these blocks cut into turns, to find the turn at which
they part; a block that has no rival is a plain chain.

What a node says of its whole subtree is a sum over the conversations in it, so
the number of passes doesn't depend on the depth of the tree.  A turn that
several conversations share belongs to the smallest of them; each conversation
owns the last turns of its own, from some turn on, and shares the ones before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwise.llm.texts import saved

BLOCK_TURNS = 4
ROOT = b""
WORD = r"[^\x20\x09-\x0D]+"
NODE = ["node", "parent", "depth", "words_before"]


def ordered_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``id_col, turns``: one row for each conversation with its turns in order, as an array of ``role, text``.

    A null role or text is an empty one.  Turns without number come first; turns with one number follow each
    other by role and text, and repeated rows are repeated turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in (role_col, text_col))
    turn = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    whole = turns.groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.select(id_col, F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _next_node(node: Column, turns: Column) -> Column:
    """The node that some turns lead to."""
    return F.when(F.size(turns) == 0, node).otherwise(_digest(node, F.aggregate(turns, F.lit(ROOT), lambda joined, t: F.concat(joined, t["digest"]))))


def _words(turns: Column, before: Column) -> Column:
    return F.aggregate(turns, before, lambda n, t: n + t["n_words"])


def _in_blocks(conversations: DataFrame, id_col: str, size: int) -> DataFrame:
    """``conv, n_turns, n_words, end, blocks``: digests of turns in blocks; ``end`` is the node where the conversation ends."""

    def turn(t: Column) -> Column:
        role, text = (F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
        length = F.concat(F.octet_length(role).cast("string"), F.lit(":"))  # keeps role and text apart
        return F.struct(_digest(F.concat(length, role, text).cast("binary")).alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"))

    own = conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv"), F.transform("turns", turn).alias("turns"))
    own = own.withColumn("n_turns", F.coalesce(F.array_size("turns"), F.lit(0)))
    n_blocks = F.ceil(F.col("n_turns") / size).cast("int")
    cut = F.transform(F.slice(F.sequence(F.lit(0), n_blocks), 1, n_blocks), lambda i: F.slice("turns", i * size + 1, size))
    start = F.struct(F.lit(ROOT).alias("start"), F.lit(0).cast("long").alias("words_before"))
    path = F.aggregate(cut, F.array(start), lambda done, block: F.concat(done, F.array(F.struct(
        _next_node(F.element_at(done, -1)["start"], block).alias("start"), _words(block, F.element_at(done, -1)["words_before"]).alias("words_before")))))
    own = own.select("conv", "n_turns", cut.alias("cut"), path.alias("path"))
    blocks = F.transform(F.arrays_zip("cut", "path"), lambda b, i: F.struct(
        b["path"]["start"].alias("start"), (i * size).alias("depth"), b["path"]["words_before"].alias("words_before"), b["cut"].alias("turns")))
    last = F.element_at("path", -1)
    return own.select("conv", "n_turns", last["words_before"].alias("n_words"), last["start"].alias("end"), F.slice(blocks, 1, F.size("cut")).alias("blocks"))


def _nodes(convs: DataFrame, totals: dict[str, Callable[[str], Column]]) -> DataFrame:
    """``NODE`` and totals of the conversations through each node but the root.

    ``totals`` names columns of ``convs`` and how to add them up, for conversations as well as for such totals.
    """
    add_up = [add(c).alias(c) for c, add in totals.items()]
    blocks = convs.select(*totals, F.inline("blocks")).groupBy("start", "depth", "words_before", "turns").agg(*add_up)
    blocks = saved(blocks, "turn-blocks")

    def node(i: Column) -> Column:
        before = F.slice("turns", 1, i - 1)
        return F.struct(
            _next_node(F.col("start"), F.slice("turns", 1, i)).alias("node"), _next_node(F.col("start"), before).alias("parent"),
            (F.col("depth") + i).alias("depth"), _words(before, F.col("words_before")).alias("words_before"))

    rivals = blocks.groupBy("start").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("start", F.lit(True).alias("rival"))
    marked = blocks.join(rivals, "start", "left").withColumn("nodes", F.transform(F.sequence(F.lit(1), F.size("turns")), node))
    turns = marked.select("rival", *totals, F.inline("nodes"))
    parted = turns.where("rival").groupBy(*NODE).agg(*add_up)
    return turns.where("rival is null").select(*NODE, *totals).unionByName(parted)


def _end_digests(convs: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the ids of the conversations that end at a node, in order, joined by commas.

    Ids are sorted and joined by many tasks; what is left for one task is to digest the pieces of a node in turn.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("end").to_pylist(), batch.column("conv").to_pylist())
            pieces = [(node, [conv for _, conv in own]) for node, own in groupby(rows, key=itemgetter(0))]
            yield pa.RecordBatch.from_pylist([{"node": node, "first": own[0], "ids": ",".join(map(str, own))} for node, own in pieces], pieces_schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if own == node:
                    sha.update(b",")
                else:
                    if sha:
                        done.append({"node": node, "ends_sha256": sha.hexdigest()})
                    node, sha = own, hashlib.sha256()
                sha.update(ids.encode())
            yield pa.RecordBatch.from_pylist(done, digests_schema)
        if sha:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": sha.hexdigest()}], digests_schema)

    digests_schema = pa.schema({"node": pa.binary(), "ends_sha256": pa.string()})
    pieces_schema = pa.schema({"node": pa.binary(), "first": pa.int64(), "ids": pa.string()})
    own = convs.select("end", "conv")
    pieces = own.repartitionByRange("end", "conv").sortWithinPartitions("end", "conv").mapInArrow(join_ids, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def common_beginnings(conversations: DataFrame, id_col: str = "conv_id", block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each different beginning of conversations, from the empty one on.

    ``conversations`` has one row for each conversation, with ``turns`` as :func:`ordered_turns` gives them; rows
    without id are left out, and null turns are none.  No row comes from an empty table.

    A beginning goes by ``id_col``, the smallest conversation that has it, and ``depth``, its number of turns;
    ``parent_<id_col>`` is the smallest one of the beginning that is a turn shorter.  ``n_convs`` conversations have
    it, ``n_children`` different turns follow it, and ``n_leaves`` of all that goes on from it is followed by
    nothing.  ``saved_tokens`` counts the words that need no further work from its last turn on if every shared
    turn is worked on once.  ``ends_sha256`` digests the ids of conversations that end there.
    """
    convs = saved(_in_blocks(conversations, id_col, block_turns), "conversation-blocks")
    owners = _nodes(convs.withColumn("longest", F.col("n_turns")), {"conv": F.min, "longest": F.max})
    owned = owners.groupBy("conv").agg(F.min("words_before").alias("shared"), F.max((F.col("longest") == F.col("depth")).cast("long")).alias("n_leaves"))

    shared = F.coalesce("shared", "n_words")  # a copy of a smaller conversation owns no turn
    convs = convs.join(owned, "conv", "left").withColumns({
        "shared": shared, "first": F.struct("conv", shared.alias("shared")), "n_convs": F.lit(1).cast("long"), "n_leaves": F.coalesce("n_leaves", F.lit(0).cast("long"))})
    totals = {"first": F.min, "n_convs": F.sum, "n_leaves": F.sum, "shared": F.sum}
    root = convs.agg(*[add(c).alias(c) for c, add in totals.items()]).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).alias("depth"), F.lit(0).cast("long").alias("words_before"), *totals)
    nodes = saved(_nodes(convs, totals).unionByName(root), "conversation-tree")

    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("first.conv").alias("parent_conv"))
    rest = F.col("shared") - F.col("first.shared") - (F.col("n_convs") - 1) * F.col("words_before")
    return (nodes.join(children, "node", "left").join(_end_digests(convs), "node", "left").join(parents, "parent", "left").select(
        F.col("first.conv").alias(id_col), F.col("depth").cast("long").alias("depth"), F.col("parent_conv").alias(f"parent_{id_col}"), "n_convs",
        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), F.greatest("n_leaves", F.lit(1).cast("long")).alias("n_leaves"),
        rest.alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
