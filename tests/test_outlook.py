"""Forecast, demolition risk and seed stability: labels and features against brute force, laws of the results."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from cellwise import jobs
from cellwise.config import NOTEBOOK, ForestSpec
from cellwise.plans import features
from cellwise.sources.raw import read_raw_tables

from conftest import data

FOLDERS = [data("sf0.01"), data("odd")]
SMALL = ForestSpec(num_trees=10, max_depth=5)
CUTOFF = dt.datetime(2015, 1, 1)


def cells_of(rows):
    """Count and mean position per cell."""
    points = defaultdict(list)
    for r in rows:
        points[r.GEO_INDEX].append((r.GEO_LAT, r.GEO_LON))
    return {cell: (len(p), *(math.fsum(x) / len(p) for x in zip(*p))) for cell, p in points.items()}


def count_near(cells, lat, lon):
    reach = NOTEBOOK.reach
    return sum(n for n, y, x in cells.values()
               if lat - reach.south < y < lat + reach.north and lon - reach.west < x < lon + reach.east)


@pytest.mark.parametrize("folder", FOLDERS)
def test_next_year_crimes_of_every_permit_cell(spark, folder):
    crimes = jobs.clean_crimes(spark, folder).collect()
    by_year = {y: cells_of(r for r in crimes if r.DATE.year == y) for y in range(2013, 2017)}
    raw = read_raw_tables(spark, folder)
    rows = features.yearly_feature_table(raw, NOTEBOOK, next_crimes=True).collect()
    assert rows
    for r in rows:
        want = count_near(by_year[r.year + 1], r.GEO_LAT, r.GEO_LON) if r.year < 2016 else None
        assert r.CRIMES_NEXT == want and r.CRIMES == count_near(by_year[r.year], r.GEO_LAT, r.GEO_LON)
    plain = features.yearly_feature_table(raw, NOTEBOOK)
    assert sorted(tuple(r) for r in plain.collect()) == sorted(tuple(r)[:-1] for r in rows)


def yearly(spark, rows):
    names = "year int, GEO_INDEX long, PERMITS long, GEO_LAT double, GEO_LON double, PARCEL_SIZE double, PARCEL_GROUND_AREA double, "
    return spark.createDataFrame([(y, i, 1, 42.3, -83.0, 0.0, 0.0, crimes, 0, 0, following) for i, (y, crimes, following) in enumerate(rows)],
                                 names + "CRIMES long, ISSUES long, VIOLATIONS long, CRIMES_NEXT long")
