"""Sites chosen in parallel are those of a choice one by one."""

import random

import pytest

from cellwise import jobs
from cellwise.config import NOTEBOOK, GridSpec, Reach
from cellwise.operators.cover import best_sites

from conftest import data


def one_by_one(cells, reach, k):
    left, rows, total = {c[0]: c[3] for c in cells}, [], 0
    boxes = {i: [j for j, y, x, _ in cells if lat - reach.south < y < lat + reach.north and lon - reach.west < x < lon + reach.east] for i, lat, lon, _ in cells}
    while len(rows) < k:
        site = min(boxes, key=lambda i: (-sum(left[j] for j in boxes[i]), i))
        reached = sum(left[j] for j in boxes[site])
        if not reached:
            break
        total += reached
        rows.append((len(rows) + 1, site, reached, total))
        left.update(dict.fromkeys(boxes[site], 0))
    return rows


@pytest.mark.parametrize("k", [4, 1_000])
def test_sites_equal_a_choice_one_by_one(spark, k):
    rng, reach = random.Random(11), Reach.around(GridSpec(tile=30), 8)
    # Small whole numbers, so that many sites tie.
    cells = [(i, 42.3 + rng.random() * 0.05, -83.1 + rng.random() * 0.05, rng.randint(1, 3)) for i in range(160)]
    df = spark.createDataFrame(cells, "GEO_INDEX long, GEO_LAT double, GEO_LON double, VIOLATIONS long")
    assert list(map(tuple, best_sites(df, reach, k).collect())) == one_by_one(cells, reach, k)
    assert best_sites(df.limit(0), reach, k).count() == 0


def test_intervention_sites_of_the_city(spark):
    folder = data("sf0.001")
    permits = {r.GEO_INDEX for r in jobs.permit_cells(spark, folder).collect()}
    cells = [(r.GEO_INDEX, r.GEO_LAT, r.GEO_LON, r.VIOLATIONS) for r in jobs.violation_cells(spark, folder).collect() if r.GEO_INDEX not in permits]
    assert list(map(tuple, jobs.intervention_sites(spark, folder, 12).collect())) == one_by_one(cells, NOTEBOOK.reach, 12)
