"""Grid cell expressions: integer tile coordinates and the combined cell id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellwise.config import BoundingBox, GridSpec


def cell_x(lon: Column, grid: GridSpec) -> Column:
    if grid.mode == "origin":
        return F.floor((lon - F.lit(grid.box.west)) / F.lit(grid.dlon)).cast("long")
    # Step mode: subtract one step (not the box origin) and truncate toward zero.
    return ((lon - F.lit(grid.dlon)) / F.lit(grid.dlon)).cast("long")


def cell_y(lat: Column, grid: GridSpec) -> Column:
    if grid.mode == "origin":
        return F.floor((lat - F.lit(grid.box.south)) / F.lit(grid.dlat)).cast("long")
    return ((lat - F.lit(grid.dlat)) / F.lit(grid.dlat)).cast("long")


def cell_id(x: Column, y: Column, grid: GridSpec) -> Column:
    return x + y * F.lit(grid.stride).cast("long")


def within_box(lat: Column, lon: Column, box: BoundingBox) -> Column:
    """Strictly inside the box; null or NaN coordinates are outside."""
    inside = (lat > box.south) & (lat < box.north) & (lon > box.west) & (lon < box.east)
    return F.coalesce(inside & ~F.isnan(lat) & ~F.isnan(lon), F.lit(False))


def within_window(ts: Column, start, end) -> Column:
    """``start <= ts <= end``, both instants; a null time is outside."""
    s = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    e = F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return F.coalesce((ts >= s) & (ts <= e), F.lit(False))
