r"""Conversations as training text with turn markers, a loss mask, and a way back.

Each turn is ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a
line break.  A turn is written plainly and parsed again; if what comes back
differs from its source, because it contains control strings itself, its text
is escaped: every ``<|`` gets a backslash in between, and every ``<\|`` one
more.  No control string is left inside then, and the parser takes the
backslashes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
BREAK = "<|br|>"  # stands for a line break in a role
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def _parse_turn(turn: Column) -> Column:
    """Role and text of what follows a start marker; null if anything but a line break follows the first end marker."""
    role = F.substring_index(turn, "\n", 1)
    body = F.substr(turn, F.char_length(role) + 2)
    text = F.substring_index(body, END, 1)
    whole = F.concat(role, F.lit("\n"), text, F.lit(END + "\n")) == turn
    return F.when(whole, F.struct(unescape(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text")))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text``."""
    turns = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(turns, 2, F.greatest(F.size(turns) - 1, F.lit(0))), _parse_turn)


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``id_col, formatted, turns`` for each conversation.

    ``turns`` says of each turn where its text starts in ``formatted`` (from 0), how many characters it has
    there, and whether it counts for the loss, which assistants' texts do.  A null role or text is an empty
    one.  Turns with one number follow each other by role and text, repeated rows are repeated turns, and turns
    without number come first.  Rows without conversation id are one conversation.
    """
    own = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                       F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    plain = _render(F.col("role"), F.col("text"))
    back = parse(plain)
    unchanged = (F.size(back) == 1) & back[0].eqNullSafe(F.struct("role", "text"))
    safe_role = F.when(unchanged, F.col("role")).otherwise(F.replace(escape(F.col("role")), F.lit("\n"), F.lit(BREAK)))
    safe_text = F.when(unchanged, F.col("text")).otherwise(escape(F.col("text")))
    own = own.select("id", "turn", "role", "text", safe_role.alias("safe_role"), safe_text.alias("safe_text"))
    own = own.withColumns({"rendered": _render(F.col("safe_role"), F.col("safe_text")), "length": F.char_length("safe_text").cast("long")})
    order = W.partitionBy("id").orderBy("turn", "role", "text")
    end = F.sum(F.char_length("rendered")).over(order.rowsBetween(W.unboundedPreceding, 0))
    placed = own.select("id", "rendered", F.row_number().over(order).alias("place"), F.struct(
        (end - len(END) - 1 - F.col("length")).alias("start"), "length", (F.col("role") == TRAINED_ROLE).alias("trained")).alias("mask"))
    whole = placed.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "rendered", "mask"))).alias("turns"))
    return whole.select(F.col("id").alias(id_col), F.array_join("turns.rendered", "").alias("formatted"), F.col("turns.mask").alias("turns"))


def read_back(formatted: DataFrame) -> DataFrame:
    """``conv_id, place, role, text, loss, formatted_chars`` of every turn in the result of :func:`format_conversations`.

    ``loss`` is what the loss mask names in the formatted text, without escapes, and null for turns that don't
    count.  It is cut out by position, so a mask that is out of place shows.
    """
    marked = F.slice(F.split("formatted", r"<\|im_start\|>", -1), 2, F.size("turns"))
    turns = formatted.select("conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"),
                             F.posexplode(F.arrays_zip(marked.alias("turn"), F.col("turns").alias("mask"))).alias("place", "at"))
    turns = turns.select("conv_id", "formatted_chars", "place", "at.turn", "at.mask")
    order = W.partitionBy("conv_id").orderBy("place").rowsBetween(W.unboundedPreceding, 0)
    begins = F.sum(F.char_length("turn") + len(START)).over(order) - F.char_length("turn")
    turns = turns.withColumns({"begins": begins, "read": _parse_turn(F.col("turn"))})
    masked = F.substr("turn", (F.col("mask.start") - F.col("begins") + 1).cast("int"), F.col("mask.length").cast("int"))
    return turns.select("conv_id", "place", "read.role", "read.text", F.when(F.col("mask.trained"), unescape(masked)).alias("loss"), "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what can be read back: all turns, and the text under the loss mask."""
    line = F.concat("role", F.lit("\n"), "text", F.lit("\n"))
    back = read_back(format_conversations(turns)).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", line.alias("line"), "loss"))).alias("turns"), F.max("formatted_chars").alias("formatted_chars"))
    back = back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.line", "").alias("lines"),
                       F.array_join("turns.loss", "").alias("loss"), "formatted_chars")
    return back.select(
        "conv_id", "n_turns", F.sha2(F.col("lines").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
