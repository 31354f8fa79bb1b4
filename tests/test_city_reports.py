"""Reports on permits, their surroundings and their addresses, against brute force."""

import datetime as dt
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cellwise import jobs
from cellwise.config import NOTEBOOK, SOURCES
from cellwise.plans import cleaning, effect
from cellwise.sources.raw import read_source
from cellwise.sources.tables import read_table

from conftest import data

FOLDERS = [data("sf0.01"), data("odd")]


def nearby_cells(spark, folder):
    """Crime cells inside the box of every permit cell."""
    reach = NOTEBOOK.reach
    cells = jobs.crime_cells(spark, folder).collect()
    return {a.GEO_INDEX: [c.GEO_INDEX for c in cells
                          if a.GEO_LAT - reach.south < c.GEO_LAT < a.GEO_LAT + reach.north
                          and a.GEO_LON - reach.west < c.GEO_LON < a.GEO_LON + reach.east]
            for a in jobs.permit_cells(spark, folder).collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_crimes_before_and_after_each_permit(spark, folder):
    dates, year = defaultdict(list), dt.timedelta(days=365)
    for r in jobs.clean_crimes(spark, folder).select("GEO_INDEX", "DATE").collect():
        dates[r.GEO_INDEX].append(r.DATE)
    near = nearby_cells(spark, folder)
    raw = read_source(spark, folder, SOURCES["permits"])
    want = {}
    for r in cleaning.clean_permits(raw, NOTEBOOK, extra=("PERMIT_NO",)).collect():
        if dt.datetime(2014, 1, 1) <= r.DATE <= dt.datetime(2016, 1, 1):
            found = [d for c in near[r.GEO_INDEX] for d in dates[c]]
            want[r.PERMIT_NO] = (r.GEO_INDEX, r.DATE, sum(r.DATE - year <= d < r.DATE for d in found),
                                 sum(r.DATE <= d < r.DATE + year for d in found))
    got = jobs.crimes_before_after_permit(spark, folder).collect()
    assert len(got) == len(want) > 0
    assert {r.PERMIT_NO: tuple(r)[1:] for r in got} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_change_of_crime_beside_that_of_standing_buildings(spark, folder, out_dir):
    reach, year = NOTEBOOK.reach, dt.timedelta(days=365)
    means = {r.GEO_INDEX: (r.GEO_LAT, r.GEO_LON) for r in jobs.crime_cells(spark, folder).collect()}
    crimes = sorted((r.DATE, *means[r.GEO_INDEX]) for r in jobs.clean_crimes(spark, folder).select("GEO_INDEX", "DATE").collect())
    dates, lat, lon = np.array([d for d, _, _ in crimes], "datetime64[us]"), *np.array([at for _, *at in crimes]).T
    permits = {r.GEO_INDEX: r for r in jobs.permit_cells(spark, folder).collect()}
    standing = [(c, dates[(lat > c.GEO_LAT - reach.south) & (lat < c.GEO_LAT + reach.north) & (lon > c.GEO_LON - reach.west) & (lon < c.GEO_LON + reach.east)])
                for c in jobs.violation_cells(spark, folder).collect() if c.GEO_INDEX not in permits]
    got = {r.PERMIT_NO: r for r in jobs.demolition_crime_effect(spark, folder, out_dir).collect()}
    changes = jobs.crimes_before_after_permit(spark, folder).collect()
    assert len(got) == len(changes) > 0
    for r in changes[:40]:
        own, found = permits[r.GEO_INDEX], defaultdict(list)
        for c, near in standing:
            if abs(c.GEO_LAT - own.GEO_LAT) >= 2 * reach.north or abs(c.GEO_LON - own.GEO_LON) >= reach.west + reach.east:
                first, middle, last = np.searchsorted(near, np.array([r.DATE - year, r.DATE, r.DATE + year], "datetime64[us]"))
                found[abs(middle - first - r.crimes_before)].append((middle - first, last - middle))
        before, after = map(sum, zip(*found[min(found)]))
        n = len(found[min(found)])
        assert tuple(got[r.PERMIT_NO])[1:6] == (r.crimes_before, r.crimes_after, n, before, after)
        assert got[r.PERMIT_NO].effect == pytest.approx(r.crimes_after - r.crimes_before - (after - before) / n)
    mean = read_table(spark, out_dir, "demolition_effect/mean").first()
    assert mean.permits == len(got) and mean.mean_effect == pytest.approx(np.mean([r.effect for r in got.values()]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_nearby_crimes_by_category(spark, folder):
    by_cell = defaultdict(Counter)
    for r in jobs.crime_category_cells(spark, folder).collect():
        by_cell[r.GEO_INDEX][r.CATEGORY] += r.CRIMES
    want = Counter()
    for anchor, cells in nearby_cells(spark, folder).items():
        for c in cells:
            for category, n in by_cell[c].items():
                want[anchor, category] += n
    got = jobs.neighbourhood_crime_categories(spark, folder).collect()
    assert {(r.GEO_INDEX, r.CATEGORY): r.CRIMES for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_of_every_address(spark, folder):
    parts = {"permits": ("PERMIT_NO", ["SITE_ADDRESS"]), "issues": ("ticket_id", ["address"]),
             "violations": ("TicketID", ["ViolationStreetNumber", "ViolationStreetName"])}
    want = defaultdict(lambda: {name: set() for name in parts})
    for name, (number, columns) in parts.items():
        for r in read_source(spark, folder, SOURCES[name]).select(number, *columns).collect():
            if None not in r[1:]:
                address = re.sub(r"[ \t-\r]+", " ", " ".join(r[1:]).upper()).strip(" ")
                if address:
                    want[address][name] |= {r[0]} - {None}
    got = jobs.property_history(spark, folder).collect()
    assert len(got) == len(want) > 0
    assert {r.address: (r.permits, r.tickets, r.requests) for r in got} == {
        a: tuple(len(w[n]) for n in ("permits", "violations", "issues")) for a, w in want.items()}
    assert all(r.first_ticket is None or r.tickets for r in got)
    assert any(r.first_ticket for r in got) and any(r.first_permit for r in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_positions_recovered_from_addresses(spark, folder):
    def number(text):
        return float(text) if text and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text) else None

    def pair(text):
        found = re.search(r"(\d+\.\d+),\s(-\d+\.\d+)", text or "")
        return (float(found[1]), float(found[2])) if found else (None, None)

    parts = {"permits": (["SITE_ADDRESS"], lambda r: pair(r.site_location)), "crimes": (["ADDRESS"], lambda r: (number(r.LAT), number(r.LON))),
             "violations": (["ViolationStreetNumber", "ViolationStreetName"], lambda r: pair(r.ViolationAddress)),
             "issues": (["address"], lambda r: (number(r.lat), number(r.lng)))}
    unplaced, known = [], defaultdict(Counter)
    for name, (columns, position) in parts.items():
        for r in read_source(spark, folder, SOURCES[name]).collect():
            words = [r[c] for c in columns]
            address = None if None in words else re.sub(r"[ \t-\r]+", " ", " ".join(words).upper()).strip(" ") or None
            at = position(r)
            if None in at or at == (0, 0):
                unplaced.append((name, str(r[0]), address))
            elif address and 42.25 < at[0] < 42.47 and -83.3 < at[1] < -82.9:
                known[address][at] += 1
    best = {a: min(c, key=lambda at: (-c[at], at)) for a, c in known.items()}
    got = jobs.recover_missing_positions(spark, folder).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((*r, *best.get(r[2], (None, None))) for r in unplaced), key=str)
    assert any(r.GEO_LAT for r in got)


def test_permits_without_anything_to_compare_them_with(spark):
    cells = "GEO_INDEX long, GEO_LAT double, GEO_LON double"
    own = spark.createDataFrame([(1, 42.3, -83.0)], cells)
    change = spark.createDataFrame([("P1", 1, dt.datetime(2015, 1, 1), 5, 3)], "PERMIT_NO string, GEO_INDEX long, DATE timestamp_ntz, crimes_before long, crimes_after long")
    crimes = spark.createDataFrame([(1, 42.3, -83.0, dt.datetime(2014, 12, 1))], f"{cells}, DATE timestamp_ntz")
    # Its own cell, one whose surroundings overlap, and then one far away without any crime nearby.
    near = spark.createDataFrame([(1, 42.3, -83.0), (2, 42.3001, -83.0)], cells)
    assert effect.demolition_effect(change, own, near, crimes, NOTEBOOK).collect() == [("P1", 5, 3, 0, 0, 0, None)]
    assert effect.demolition_effect(change, own, near.limit(0), crimes, NOTEBOOK).collect() == [("P1", 5, 3, 0, 0, 0, None)]
    far = near.unionByName(spark.createDataFrame([(3, 42.45, -83.0)], cells))
    assert effect.demolition_effect(change, own, far, crimes, NOTEBOOK).collect() == [("P1", 5, 3, 1, 0, 0, -2.0)]
    assert effect.demolition_effect(change.limit(0), own, far, crimes.limit(0), NOTEBOOK).count() == 0
