"""Copies and latest states: exact duplicate groups and newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def duplicate_groups(df: DataFrame, id_column: str | None = None) -> DataFrame:
    """Groups of rows equal in every column (null equals null) with two or more members.

    Returns ``row_id`` (``id_column``, default the first column, as text) and
    ``copies``.  Rows are grouped by a SHA-256 digest of all their values, so
    each is read once and only digest, id and count cross the network, one
    partial row per group and task.
    """
    row_id = _q(id_column or df.columns[0]).cast("string")
    # Lengths keep neighbouring values apart, and null apart from empty text.
    values = [F.coalesce(F.concat(F.octet_length(_q(c).cast("string")).cast("string"), F.lit(":"), _q(c).cast("string")), F.lit("-")) for c in df.columns]
    digest = F.unhex(F.sha2(F.concat(*values).cast("binary"), 256))
    groups = df.groupBy(digest.alias("digest")).agg(F.min(row_id).alias("row_id"), F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select("row_id", "copies")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple; all input columns kept.

    Runs as ``max_by`` with partial aggregation on the map
    side, so a key with very many versions reaches its reducer as one partial
    row per map task.
    """
    value = F.struct(*[_q(c) for c in df.columns])
    rank = F.struct(*order)
    agg = df.groupBy(*[_q(k) for k in keys]).agg(F.max_by(value, rank).alias("_latest"))
    return agg.select([F.col("_latest")[c].alias(c) for c in df.columns])
