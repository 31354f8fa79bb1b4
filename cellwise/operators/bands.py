"""Neighbourhood sums from sums over bands of the map, for dense grids.

Comparing every anchor with every source cell in its box costs as many rows as
a box has cells.  Here the map is cut into a fine lattice of rows and columns,
``LINES`` of each to a box.  Per row, and per ``BAND`` rows taken together,
running totals along the row are kept.  Rows and columns that lie wholly inside
an anchor's box then cost two look-ups a band, and only cells in the first and
last row and column are compared one by one with the exact strict bounds.

A source is put into the lattice by its own position, and division and rounding
down keep order, so a source in a row strictly between the rows of the two
bounds lies strictly between the bounds.  The sums are those of a comparison
with every cell; they need totals whose addition can be undone exactly, which
whole numbers and decimals have and floating-point numbers don't.

Each anchor asks for some dozens of lines, so the questions outgrow the map.
They are streamed past a hash table of the map's lines, which the grid bounds,
instead of being sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.config import Reach

LINES = 64
BAND = 8

_TOTALS = "_total_{}"


def exact(sources: DataFrame, totals: Mapping[str, Column]) -> bool:
    """Whether all totals are whole numbers or decimals."""
    kinds = [f.dataType for f in sources.select(*[c.alias(n) for n, c in totals.items()]).schema]
    return all(isinstance(k, (T.IntegralType, T.DecimalType)) for k in kinds)


def _between(first: Column, last: Column) -> Column:
    """All whole numbers from ``first`` to ``last``, none if ``last`` is smaller."""
    return F.filter(F.sequence(first, F.greatest(first, last)), lambda i: i <= last)


def place_anchors(anchors: DataFrame, reach: Reach, anchor_key: str = "GEO_INDEX", lat: str = "GEO_LAT", lon: str = "GEO_LON", by: Sequence[str] = ()) -> DataFrame:
    """Anchors with the bounds of their boxes and the lattice rows and columns these fall in."""
    height, width = _pitch(reach)
    bounds = {"lo_lat": F.col(lat) - F.lit(reach.south), "hi_lat": F.col(lat) + F.lit(reach.north),
              "lo_lon": F.col(lon) - F.lit(reach.west), "hi_lon": F.col(lon) + F.lit(reach.east)}
    return anchors.select(*by, F.col(anchor_key).alias("key"), *[c.alias(n) for n, c in bounds.items()]).withColumns({
        "bottom": F.floor(F.col("lo_lat") / height), "top": F.floor(F.col("hi_lat") / height),
        "left": F.floor(F.col("lo_lon") / width), "right": F.floor(F.col("hi_lon") / width)})


def lattice(sources: DataFrame, reach: Reach, totals: Mapping[str, Column], lat: str = "GEO_LAT", lon: str = "GEO_LON", by: Sequence[str] = ()) -> DataFrame:
    """Sources with their ``totals`` and their lattice row and column."""
    height, width = _pitch(reach)
    cells = sources.select(*by, F.col(lat).alias("lat"), F.col(lon).alias("lon"), *[c.alias(n) for n, c in totals.items()])
    return cells.where("lat is not null and lon is not null").withColumns({"row": F.floor(F.col("lat") / height), "column": F.floor(F.col("lon") / width)})


def _pitch(reach: Reach) -> tuple[float, float]:
    return (reach.north + reach.south) / LINES, (reach.west + reach.east) / LINES


def _stretch(line: Column) -> Column:
    """Lattice lines are kept in stretches of ``LINES``, so that none grows with the map."""
    return F.floor(line / LINES)


def running_total(held: str, name: str, kind: T.DataType) -> Column:
    """From an array of structs with ``place`` (from 0, rising) and ``name``: the sum before each place, up to the last one."""

    def extend(done: Column, at: Column) -> Column:
        last = F.element_at(done, -1)
        return F.concat(done, F.array_repeat(last, at["place"] + 1 - F.size(done)), F.array((last + F.coalesce(at[name], F.lit(0))).cast(kind)))

    return F.aggregate(held, F.array(F.lit(0).cast(kind)), extend)


def total_before(running: str, place: Column) -> Column:
    """The sum before ``place``, which may lie outside the array of :func:`running_total`."""
    return F.get(running, F.least(F.greatest(place, F.lit(0)), F.size(running) - 1).cast("int"))


def running_totals(cells: DataFrame, by: Sequence[str], names: Sequence[str]) -> DataFrame:
    """``level, line, stretch`` and for each total an array: its sum over the columns before each place of the stretch."""
    levels = F.array(F.struct(F.lit(0).alias("level"), F.col("row").alias("line")),
                     F.struct(F.lit(1).alias("level"), F.floor(F.col("row") / BAND).alias("line")))
    key = [*by, "level", "line", "stretch"]
    rows = cells.select(*by, F.inline(levels), _stretch(F.col("column")).alias("stretch"), F.pmod("column", F.lit(LINES)).cast("int").alias("place"), *names)
    sums = rows.repartition(*key).groupBy(*key, "place").agg(*[F.sum(n).alias(n) for n in names])
    lists = sums.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("place", *names))).alias("held"))

    return lists.select(*key, *[running_total("held", n, sums.schema[n].dataType).alias(n) for n in names])


def inner_sums(places: DataFrame, bands: DataFrame, by: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Sums over what lies in rows and columns strictly between those of the bounds."""
    first, last = F.col("bottom") + 1, F.col("top") - 1
    first_band, last_band = F.ceil(first / BAND), F.floor((last + 1) / BAND) - 1
    single = F.filter(_between(first, last), lambda r: (r < first_band * BAND) | (r >= (last_band + 1) * BAND))
    lines = F.concat(F.transform(single, lambda r: F.struct(F.lit(0).alias("level"), r.alias("line"))),
                     F.transform(_between(first_band, last_band), lambda b: F.struct(F.lit(1).alias("level"), b.alias("line"))))
    begin, end = F.col("left") + 1, F.col("right")
    asked = places.select("*", F.explode(_between(_stretch(begin), _stretch(end - 1))).alias("stretch")).select("*", F.inline(lines))
    found = asked.join(bands.hint("shuffle_hash"), [*by, "level", "line", "stretch"])

    first_place, end_place = (column - F.col("stretch") * LINES for column in (begin, end))
    return found.select(*by, "key", *[(total_before(n, end_place) - total_before(n, first_place)).alias(n) for n in names])


def rim_sums(places: DataFrame, cells: DataFrame, by: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Totals of the cells inside the box that share a row or column with one of its bounds."""

    def lines(kind: int, ends: Sequence[str], across: Sequence[str]) -> Column:
        stretches = _between(_stretch(F.col(across[0])), _stretch(F.col(across[1])))
        return F.flatten(F.transform(F.array_distinct(F.array(*ends)), lambda line: F.transform(
            stretches, lambda s: F.struct(F.lit(kind).alias("kind"), line.alias("line"), s.alias("stretch")))))

    asked = places.select("*", F.inline(F.concat(lines(0, ("bottom", "top"), ("left", "right")), lines(1, ("left", "right"), ("bottom", "top")))))
    held = cells.select("*", F.inline(F.array(
        F.struct(F.lit(0).alias("kind"), F.col("row").alias("line"), _stretch(F.col("column")).alias("stretch")),
        F.struct(F.lit(1).alias("kind"), F.col("column").alias("line"), _stretch(F.col("row")).alias("stretch")))))
    inside = ((F.col("lat") > F.col("lo_lat")) & (F.col("lat") < F.col("hi_lat")) & (F.col("lon") > F.col("lo_lon")) & (F.col("lon") < F.col("hi_lon")))
    once = (F.col("kind") == 0) | ((F.col("row") > F.col("bottom")) & (F.col("row") < F.col("top")))
    return asked.join(held.hint("shuffle_hash"), [*by, "kind", "line", "stretch"]).where(inside & once).select(*by, "key", *names)


def banded_sums(anchors: DataFrame, sources: DataFrame, reach: Reach, totals: Mapping[str, Column], *,
                anchor_key: str = "GEO_INDEX", lat: str = "GEO_LAT", lon: str = "GEO_LON", by: Sequence[str] = ()) -> DataFrame:
    """``*by, anchor_key, *totals``: sums over the sources inside each anchor's box; anchors without any are left out.

    ``totals`` maps names to expressions over source columns that are whole numbers or decimals; null adds nothing.
    """
    inner = {_TOTALS.format(i): c for i, c in enumerate(totals.values())}  # names that clash with no other column
    cells, places = lattice(sources, reach, inner, lat, lon, by), place_anchors(anchors, reach, anchor_key, lat, lon, by)
    parts = inner_sums(places, running_totals(cells, by, list(inner)), by, list(inner)).unionByName(rim_sums(places, cells, by, list(inner)))
    sums = parts.groupBy(*by, "key").agg(*[F.sum(n).alias(n) for n in inner])
    return sums.select(*by, F.col("key").alias(anchor_key), *[F.col(n).alias(t) for n, t in zip(inner, totals)])
