"""Did crime fall around demolished buildings more than around ticketed places left standing?

Every permit is compared with the ticketed cells that had the most similar
number of crimes around them in the year before it, out of all cells without a
demolition whose surroundings don't overlap those of the permit.  What happened
around these in the following year is what would have happened anyway.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.config import Profile, Reach
from cellwise.operators.series import SLACK, by_bucket, cells_by_label, inside_boxes, running_by_day

SPAN = 16  # days that are compared in one group


def _candidates(places: pa.Table, sources: pa.Table, reach: Reach, n_days: int, dates: Sequence[int], days: int) -> pa.Table:
    """The places of one bucket with their crimes before and after each date, a row for each span of dates."""
    running, day = running_by_day(sources, n_days), np.array(dates, np.int64)
    first, middle, last = (running[:, np.clip(day + n, 0, n_days)] for n in (-days, 0, days))
    periods = np.concatenate([middle - first, last - middle], axis=1)
    if running[:, -1].sum() < 1 << 24:  # such whole numbers are exact in single precision, too
        periods = periods.astype(np.float32)
    counts = np.zeros((2 * len(day), len(places)), np.int64)
    for rows, near, inside in inside_boxes(places, sources, reach):
        counts[:, rows] = (inside.astype(periods.dtype) @ periods[near]).T
    lat, lon = places["lat"].to_numpy(), places["lon"].to_numpy()
    spans = [np.flatnonzero(day // SPAN == s) for s in np.unique(day // SPAN)] if len(places) else []
    kinds = {"span": pa.int32(), "dates": pa.list_(pa.int32()), "lat": pa.list_(pa.float64()), "lon": pa.list_(pa.float64()),
             "before": pa.list_(pa.int64()), "after": pa.list_(pa.int64())}
    found = [(day[at[0]] // SPAN, day[at], lat, lon, counts[at].ravel(), counts[at + len(day)].ravel()) for at in spans]
    return pa.table({name: pa.array([f[i] for f in found], kind) for i, (name, kind) in enumerate(kinds.items())})


class _Day:
    """Candidates of one day in order of their crimes before, then of latitude, in which they are given."""

    def __init__(self, lat: np.ndarray, lon: np.ndarray, before: np.ndarray, after: np.ndarray):
        order = np.argsort(before, kind="stable")
        self.lat, self.lon, self.after = lat[order], lon[order], after[order]
        self.values, first = np.unique(before[order], return_index=True)
        self.ends = np.append(first, len(order))
        self.sums = np.concatenate([[0], np.cumsum(self.after)])

    def apart(self, i: int, lat: float, lon: float, height: float, width: float) -> np.ndarray:
        """Number and crimes of the candidates with the ``i``-th value whose surroundings don't overlap those of a place."""
        begin, end = self.ends[i], self.ends[i + 1]
        low, high = begin + np.searchsorted(self.lat[begin:end], (lat - height - SLACK, lat + height + SLACK))
        overlap = (np.abs(self.lat[low:high] - lat) < height) & (np.abs(self.lon[low:high] - lon) < width)
        n = end - begin - np.count_nonzero(overlap)
        return np.array([n, n * self.values[i], self.sums[end] - self.sums[begin] - self.after[low:high][overlap].sum()])

    def closest(self, own: int, lat: float, lon: float, height: float, width: float) -> np.ndarray:
        """The same for the candidates apart from a place whose value lies closest to ``own``, ties included."""
        right = np.searchsorted(self.values, own)
        left = right - 1
        found = np.zeros(3, np.int64)
        while not found[0] and (left >= 0 or right < len(self.values)):
            below = own - self.values[left] if left >= 0 else np.inf
            above = self.values[right] - own if right < len(self.values) else np.inf
            if below <= above:
                found = found + self.apart(left, lat, lon, height, width)
                left -= 1
            if above <= below:
                found = found + self.apart(right, lat, lon, height, width)
                right += 1
        return found


def _closest_controls(sites: pa.Table, candidates: pa.Table, reach: Reach) -> pa.Table:
    """For the permits of a span of dates the number and crimes of the candidates with the nearest number of crimes before."""
    totals = np.zeros((len(sites), 3), np.int64)
    if len(sites) and len(candidates):
        lat, lon = (candidates[c].combine_chunks().flatten().to_numpy() for c in ("lat", "lon"))
        dates = candidates["dates"][0].values.to_numpy()
        before, after = (np.concatenate([part.values.to_numpy().reshape(len(dates), -1) for part in candidates[c]], axis=1) for c in ("before", "after"))
        order = np.argsort(lat)
        day, own, own_lat, own_lon = (sites[c].to_numpy() for c in ("day", "crimes_before", "lat", "lon"))
        for i, date in enumerate(dates):
            known = _Day(lat[order], lon[order], before[i][order], after[i][order])
            for site in np.flatnonzero(day == date):
                totals[site] = known.closest(own[site], own_lat[site], own_lon[site], reach.south + reach.north, reach.west + reach.east)
    return pa.table({"GEO_INDEX": sites["GEO_INDEX"], "day": sites["day"],
                     **{name: totals[:, i] for i, name in enumerate(("controls", "control_before", "control_after"))}})


def demolition_effect(changes: DataFrame, permit_cells: DataFrame, ticket_cells: DataFrame, crimes: DataFrame,
                      profile: Profile, days: int = 365) -> DataFrame:
    """``PERMIT_NO, crimes_before, crimes_after, controls, control_before, control_after, effect``.

    ``changes`` has each permit's ``GEO_INDEX``, ``DATE`` and crimes in the ``days`` before and after it.
    ``effect`` is the change around the permit less the mean change around its ``controls``; below 0, crime fell more
    where a building went.  Without any candidate it is null and the totals are 0.
    """
    reach, n_days = profile.reach, profile.n_days
    position = F.col("GEO_LAT").alias("lat"), F.col("GEO_LON").alias("lon")

    def day(date: str):
        return F.date_diff(F.to_date(date), F.lit(profile.start.date()))

    changes = changes.withColumn("day", day("DATE")).checkpoint()
    dates = sorted(r.day for r in changes.select("day").distinct().collect())  # no more than the study has days
    standing = ticket_cells.join(permit_cells.select("GEO_INDEX"), "GEO_INDEX", "left_anti").select(*position)
    candidates = by_bucket(standing, cells_by_label(crimes, day("DATE")), reach, lambda p, s: _candidates(p, s, reach, n_days, dates, days),
                           "span int, dates array<int>, lat array<double>, lon array<double>, before array<long>, after array<long>")
    # Permits of one cell and day have the same controls, so a group is bounded by the grid and the days of a span on both sides.
    sites = changes.select("GEO_INDEX", "day", "crimes_before").distinct().join(permit_cells.select("GEO_INDEX", *position), "GEO_INDEX")
    cell = changes.schema["GEO_INDEX"].dataType.simpleString()
    controls = sites.withColumn("span", F.floor(F.col("day") / SPAN).cast("int")).groupBy("span").cogroup(candidates.groupBy("span")).applyInArrow(
        lambda s, c: _closest_controls(s, c, reach), f"GEO_INDEX {cell}, day int, controls long, control_before long, control_after long")
    change = F.col("crimes_after") - F.col("crimes_before")
    expected = F.try_divide(F.col("control_after") - F.col("control_before"), F.col("controls"))
    return changes.join(controls, ["GEO_INDEX", "day"]).select(
        "PERMIT_NO", "crimes_before", "crimes_after", "controls", "control_before", "control_after", (change - expected).alias("effect"))
