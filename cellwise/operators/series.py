"""Totals by day or by label of everything in the box around each anchor.

A box holds thousands of cells and each cell has thousands of days, so a row for
each anchor, cell and day would be far too many.  Anchors are dealt to buckets
of the map, one box tall and wide, and every source cell is copied to the (at
most four) buckets whose anchors may reach it.  A bucket then has all that its
anchors need, and one matrix product adds up its cells for many anchors at
once.  Its size is bounded by the grid and the number of days or labels,
however many events there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwise.config import Reach
from cellwise.operators.cells import coordinate_parts, mean_of_parts

BLOCK = 512  # anchors multiplied at a time
LABELS = 256  # labels multiplied at a time
SLACK = 1e-9  # degrees; more than rounding moves a bound


def cells_by_label(events: DataFrame, label: Column) -> DataFrame:
    """``lat, lon, labels, counts``: for each cell its mean position and how many events it has of each label."""
    parts = {f"{c}_{i}": part for c in ("GEO_LAT", "GEO_LON") for i, part in enumerate(coordinate_parts(F.col(c)))}
    counts = events.groupBy("GEO_INDEX", label.alias("label")).agg(F.count(F.lit(1)).alias("n"), *[F.sum(part).alias(name) for name, part in parts.items()])
    lat, lon = (mean_of_parts(F.sum(f"{c}_0"), F.sum(f"{c}_1"), F.sum("n")) for c in ("GEO_LAT", "GEO_LON"))
    cells = counts.groupBy("GEO_INDEX").agg(lat.alias("lat"), lon.alias("lon"), F.collect_list(F.struct("label", "n")).alias("held"))
    return cells.select("lat", "lon", F.col("held.label").alias("labels"), F.col("held.n").alias("counts"))


def by_bucket(anchors: DataFrame, sources: DataFrame, reach: Reach, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``work`` on the anchors of each bucket and all sources in their reach; both sides have ``lat`` and ``lon``."""
    height, width = reach.south + reach.north, reach.west + reach.east

    def reached(position: str, low: float, high: float, size: float) -> Column:
        return F.explode(F.sequence(F.floor((F.col(position) - (low + SLACK)) / size), F.floor((F.col(position) + (high + SLACK)) / size)))

    dealt = anchors.withColumns({"row": F.floor(F.col("lat") / height), "column": F.floor(F.col("lon") / width)})
    placed = sources.withColumn("row", reached("lat", reach.north, reach.south, height)).withColumn("column", reached("lon", reach.east, reach.west, width))
    return dealt.groupBy("row", "column").cogroup(placed.groupBy("row", "column")).applyInArrow(work, schema)


def inside_boxes(anchors: pa.Table, sources: pa.Table, reach: Reach) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For neighbouring anchors at a time: their rows, the rows of the sources near them, and which source is in which box."""
    (lat, lon), (at_lat, at_lon) = ((t["lat"].to_numpy(), t["lon"].to_numpy()) for t in (anchors, sources))
    order = np.lexsort((lon, np.floor(4 * lat / (reach.south + reach.north))))
    for begin in range(0, len(order), BLOCK):
        rows = order[begin: begin + BLOCK]
        south, north, west, east = lat[rows] - reach.south, lat[rows] + reach.north, lon[rows] - reach.west, lon[rows] + reach.east
        near = np.flatnonzero((at_lat > south.min()) & (at_lat < north.max()) & (at_lon > west.min()) & (at_lon < east.max()))
        y, x = at_lat[near], at_lon[near]
        yield rows, near, (y > south[:, None]) & (y < north[:, None]) & (x > west[:, None]) & (x < east[:, None])


def running_by_day(sources: pa.Table, n_days: int) -> np.ndarray:
    """For each source how many events it had before each day, from 0 to ``n_days``; its labels are days."""
    days, counts = (sources[c].combine_chunks() for c in ("labels", "counts"))
    running = np.zeros((len(sources), n_days + 1))  # whole numbers, exact up to 2 ** 53
    running[np.repeat(np.arange(len(sources)), days.value_lengths()), days.flatten().to_numpy() + 1] = counts.flatten().to_numpy()
    return np.cumsum(running, axis=1, out=running)


def _around_days(anchors: pa.Table, sources: pa.Table, reach: Reach, n_days: int, days: int) -> pa.Table:
    running, day = running_by_day(sources, n_days), anchors["day"].to_numpy()
    found = np.zeros((2, len(anchors)), np.int64)
    for rows, near, inside in inside_boxes(anchors, sources, reach):
        first, middle, last = (running[near[:, None], np.clip(day[rows] + n, 0, n_days)] for n in (-days, 0, days))
        found[:, rows] = [np.einsum("as,sa->a", inside, part) for part in (middle - first, last - middle)]
    return pa.table({"key": anchors["key"], "day": anchors["day"], "before": found[0], "after": found[1]})


def counts_around_days(anchors: DataFrame, sources: DataFrame, reach: Reach, n_days: int, days: int) -> DataFrame:
    """``key, day, before, after``: how much lies in an anchor's box in the ``days`` before its ``day`` and from it on.

    ``anchors`` has ``key, day, lat, lon``; ``sources`` is made by :func:`cells_by_label` with days from 0 to ``n_days - 1``.
    """
    return by_bucket(anchors, sources, reach, lambda a, s: _around_days(a, s, reach, n_days, days),
                     f"key {anchors.schema['key'].dataType.simpleString()}, day int, before long, after long")


def _by_label(anchors: pa.Table, sources: pa.Table, reach: Reach) -> pa.Table:
    held = sources["labels"].combine_chunks()
    coded = held.flatten().dictionary_encode(null_encoding="encode")
    code, row = coded.indices.to_numpy(), np.repeat(np.arange(len(sources)), held.value_lengths())
    counts = sources["counts"].combine_chunks().flatten().to_numpy()
    keys, labels, totals = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for begin in range(0, len(coded.dictionary) if len(anchors) else 0, LABELS):
        some = (code >= begin) & (code < begin + LABELS)
        table = np.zeros((len(sources), min(LABELS, len(coded.dictionary) - begin)))
        table[row[some], code[some] - begin] = counts[some]
        for rows, near, inside in inside_boxes(anchors, sources, reach):
            sums = inside.astype(float) @ table[near]
            anchor, label = np.nonzero(sums)
            keys.append(rows[anchor])
            labels.append(label + begin)
            totals.append(sums[anchor, label].astype(np.int64))
    return pa.table({"key": anchors["key"].take(pa.array(np.concatenate(keys))), "label": coded.dictionary.take(pa.array(np.concatenate(labels))),
                     "total": np.concatenate(totals)})


def sums_by_label(anchors: DataFrame, sources: DataFrame, reach: Reach) -> DataFrame:
    """``key, label, total`` for every label with something in the anchor's box; null is a label.

    ``anchors`` has ``key, lat, lon``, each key once; ``sources`` is made by :func:`cells_by_label`.
    """
    return by_bucket(anchors, sources, reach, lambda a, s: _by_label(a, s, reach), f"key {anchors.schema['key'].dataType.simpleString()}, "
                     f"label {sources.schema['labels'].dataType.elementType.simpleString()}, total long")
