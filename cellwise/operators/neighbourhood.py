"""Neighbourhood box join: which source cells lie inside the box around each anchor.

A pure range condition (``a.lat - s < b.lat < a.lat + n`` and the same on
longitude) plans in Spark as a nested-loop or Cartesian join, whose cost is
anchors x sources.  This operator turns it into an equi-join:

1. Space is cut into private buckets exactly one box tall and one box wide.
2. Every source row lands in the single bucket holding its position.
3. Every anchor is expanded, with ``explode(sequence(..))``, to the buckets its
   box touches: at most two per axis, so at most four rows.
4. Anchors and sources are equi-joined on the bucket pair with the four strict
   inequalities as a residual condition of the same join, so anchors without
   neighbours survive an outer join.

Each source sits in one bucket and each anchor's buckets are distinct, so no
pair is produced twice.  The bucket of a point is computed from the same
bound expressions the residual compares, and floating-point division is
monotone, so a pair that satisfies the inequalities is never bucketed apart.

Scale: the inputs are cell tables (one row per grid cell), so a bucket holds
at most ``(box height / cell height) x (box width / cell width)`` rows per
source, however many events fall there; heavy cells and placeholder geocodes
were already collapsed by the cell aggregation.  The join is on the bucket pair;
adaptive execution broadcasts a side that it measures as small.

Sums over a dense map take another way: :mod:`cellwise.operators.bands` adds up
whole bands of the box and compares only the cells at its rim.  It needs more
steps, so it is taken where the sources come from much data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwise.config import Reach
from cellwise.operators import bands

# Estimated size of the tables behind the sources from which their cells are taken to be dense.
DENSE_BYTES = 256 << 20

A_KEY, A_LAT, A_LON = "_a_key", "_a_lat", "_a_lon"
S_LAT, S_LON = "_s_lat", "_s_lon"
_LO_LAT, _HI_LAT, _LO_LON, _HI_LON = "_lo_lat", "_hi_lat", "_lo_lon", "_hi_lon"
_BY, _BX = "_by", "_bx"


def _expanded_anchors(anchors: DataFrame, reach: Reach, height: float, width: float) -> DataFrame:
    a = anchors.withColumns({
        _LO_LAT: F.col(A_LAT) - F.lit(reach.south),
        _HI_LAT: F.col(A_LAT) + F.lit(reach.north),
        _LO_LON: F.col(A_LON) - F.lit(reach.west),
        _HI_LON: F.col(A_LON) + F.lit(reach.east),
    })
    return a.withColumns({
        _BY: F.explode(F.sequence(F.floor(F.col(_LO_LAT) / height), F.floor(F.col(_HI_LAT) / height))),
    }).withColumns({
        _BX: F.explode(F.sequence(F.floor(F.col(_LO_LON) / width), F.floor(F.col(_HI_LON) / width))),
    })


def box_join(anchors: DataFrame, sources: DataFrame, reach: Reach, *, how: str = "inner",
             anchor_key: str = "GEO_INDEX", lat: str = "GEO_LAT", lon: str = "GEO_LON",
             by: Sequence[str] = (),
             carry: Sequence[str] = ()) -> DataFrame:
    """Pairs of anchor and source rows with the source strictly inside the anchor's box.

    ``by`` names columns present on both sides that must also be equal (for
    instance a year, to run one join for many yearly feature tables); they
    join the bucket pair as equi-join keys and appear once in the output.

    The anchor side contributes ``_a_key``, ``_a_lat`` and ``_a_lon``; the source
    side contributes ``_s_lat``, ``_s_lon`` and all its other columns unchanged.
    ``how="left"`` keeps every anchor (possibly more than once, with null
    source columns) and is meant for sums.  ``carry`` names further anchor
    columns to bring along, prefixed ``_a_``.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    height = reach.north + reach.south
    width = reach.west + reach.east
    if height <= 0 or width <= 0:
        raise ValueError("the box must have positive height and width")

    a = anchors.select(*[F.col(k) for k in by], F.col(anchor_key).alias(A_KEY), F.col(lat).alias(A_LAT),
                       F.col(lon).alias(A_LON), *[F.col(f"`{c}`").alias(f"_a_{c}") for c in carry])
    a = _expanded_anchors(a, reach, height, width)
    for k in by:
        a = a.withColumnRenamed(k, f"_a_{k}")

    others = [c for c in sources.columns if c not in (lat, lon)]
    s = sources.select(F.col(lat).alias(S_LAT), F.col(lon).alias(S_LON), *[F.col(f"`{c}`") for c in others])
    s = s.where(F.col(S_LAT).isNotNull() & F.col(S_LON).isNotNull()).withColumns({
        "_s_by": F.floor(F.col(S_LAT) / height),
        "_s_bx": F.floor(F.col(S_LON) / width),
    })

    cond = ((F.col(_BY) == F.col("_s_by")) & (F.col(_BX) == F.col("_s_bx"))
            & (F.col(S_LAT) > F.col(_LO_LAT)) & (F.col(S_LAT) < F.col(_HI_LAT))
            & (F.col(S_LON) > F.col(_LO_LON)) & (F.col(S_LON) < F.col(_HI_LON)))
    for k in by:
        cond = cond & (F.col(f"_a_{k}") == F.col(k))
    joined = a.join(s, cond, how)
    for k in by:
        joined = joined.drop(k).withColumnRenamed(f"_a_{k}", k)
    return joined.drop(_LO_LAT, _HI_LAT, _LO_LON, _HI_LON, _BY, _BX, "_s_by", "_s_bx")


def use_bands(sources: DataFrame, totals: Mapping[str, Column], dense: bool | None = None) -> bool:
    """Whether to add up bands of the map; ``dense`` says whether the sources fill it, None estimates it."""
    if dense is None:
        dense = int(str(sources._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) >= DENSE_BYTES
    return dense and bands.exact(sources, totals)


def neighbourhood_sums(anchors: DataFrame, sources: DataFrame, reach: Reach, totals: Mapping[str, Column], *,
                       anchor_key: str = "GEO_INDEX", lat: str = "GEO_LAT", lon: str = "GEO_LON",
                       by: Sequence[str] = (), dense: bool | None = None) -> DataFrame:
    """One row per anchor key with ``totals``: sums over the sources inside its box, 0 when none.

    ``totals`` maps an output name to an expression over source columns, for
    instance ``{"CRIMES": F.when(F.col("source") == "crimes", F.col("events"))}``.
    The sum of each is coalesced to 0 so an anchor with no neighbour keeps its row.
    ``dense`` chooses the way (see :func:`use_bands`), never the result.
    """
    if use_bands(sources, totals, dense):
        sums = bands.banded_sums(anchors, sources, reach, totals, anchor_key=anchor_key, lat=lat, lon=lon, by=by)
        return attach(anchors.select(*by, anchor_key), sums, totals, anchor_key, by)
    pairs = box_join(anchors, sources, reach, how="left", anchor_key=anchor_key, lat=lat, lon=lon, by=by)
    sums = pairs.groupBy(*by, A_KEY).agg(*[F.sum(expr).alias(name) for name, expr in totals.items()])
    return sums.select(*by, F.col(A_KEY).alias(anchor_key),
                       *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in totals])


def anchors_with_sums(anchors: DataFrame, sources: DataFrame, reach: Reach, totals: Mapping[str, Column], *,
                      anchor_key: str = "GEO_INDEX", lat: str = "GEO_LAT", lon: str = "GEO_LON", dense: bool | None = None) -> DataFrame:
    """Every anchor row, all its columns, followed by ``totals`` (0 when nothing counts).

    In the pair join the anchor columns ride through the join and the per-anchor
    aggregation, so the anchor table is computed once and no join back is needed.
    Anchors must be unique on ``anchor_key``.
    """
    if use_bands(sources, totals, dense):
        return attach(anchors, bands.banded_sums(anchors, sources, reach, totals, anchor_key=anchor_key, lat=lat, lon=lon), totals, anchor_key)
    carry = [c for c in anchors.columns if c not in (anchor_key, lat, lon)]
    pairs = box_join(anchors, sources, reach, how="left", anchor_key=anchor_key, lat=lat, lon=lon, carry=carry)
    first = {c: F.first(f"_a_{c}").alias(c) for c in carry}
    agg = pairs.groupBy(A_KEY).agg(F.first(A_LAT).alias(lat), F.first(A_LON).alias(lon), *first.values(),
                                   *[F.sum(expr).alias(f"_t_{name}") for name, expr in totals.items()])
    cols = [F.col(A_KEY).alias(anchor_key) if c == anchor_key else F.col(f"`{c}`") for c in anchors.columns]
    return agg.select(*cols, *[F.coalesce(F.col(f"_t_{n}"), F.lit(0)).alias(n) for n in totals])


def attach(anchors: DataFrame, sums: DataFrame, names, key: str = "GEO_INDEX", by: Sequence[str] = ()) -> DataFrame:
    """Anchors with the named sum columns of ``sums``; an anchor without a sum gets 0."""
    joined = anchors.join(sums, [*by, key], "left")
    return joined.select(*[F.col(f"`{c}`") for c in anchors.columns],
                         *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in names])
