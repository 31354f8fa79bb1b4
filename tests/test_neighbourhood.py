"""The bucketed box join against a brute-force check, and the shape of its plan."""

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from cellwise import jobs
from cellwise.config import NOTEBOOK, GridSpec, Reach
from cellwise.operators import bands, neighbourhood, series
from cellwise.operators.neighbourhood import box_join, neighbourhood_sums

from conftest import data


def _brute(anchors, sources, r):
    out = {}
    for k, alat, alon in anchors:
        total = 0
        for slat, slon, w in sources:
            if alat - r.south < slat < alat + r.north and alon - r.west < slon < alon + r.east:
                total += w
        out[k] = total
    return out


def _random_cells(rng, n, spread=0.02):
    return [(42.36 + rng.uniform(-spread, spread), -83.1 + rng.uniform(-spread, spread)) for _ in range(n)]


def test_sums_equal_brute_force_and_survive_repartitioning(spark):
    rng = random.Random(3)
    r = Reach.around(GridSpec(tile=30), 25)
    anchors = [(i, lat, lon) for i, (lat, lon) in enumerate(_random_cells(rng, 60))]
    sources = [(lat, lon, rng.randint(1, 9)) for lat, lon in _random_cells(rng, 400)]
    # Cells exactly on a bound, at an anchor, and east and west of it.
    a0 = anchors[0]
    sources += [(a0[1] + r.north, a0[2], 100), (a0[1], a0[2], 1000), (a0[1], a0[2] + 0.8 * r.east, 10000),
                (a0[1], a0[2] - 0.8 * r.east, 100000)]
    adf = spark.createDataFrame(anchors, "GEO_INDEX long, GEO_LAT double, GEO_LON double")
    sdf = spark.createDataFrame(sources, "GEO_LAT double, GEO_LON double, w long")
    want = _brute(anchors, sources, r)
    for parts, dense in ((1, False), (7, False), (7, True)):
        got = neighbourhood_sums(adf.repartition(parts), sdf.repartition(parts), r, {"W": F.col("w")}, dense=dense).collect()
        assert {row.GEO_INDEX: row.W for row in got} == want
    assert want[0] % 1000000 // 100000 == 0 and want[0] % 100000 // 10000 == 1 and want[0] % 10000 // 1000 == 1
    sym = Reach.around(GridSpec(tile=30), 25, symmetric=True)
    assert _brute(anchors, sources, sym)[0] % 1000000 // 100000 == 1


@pytest.mark.parametrize("dense", [False, True])
def test_anchor_without_neighbours_keeps_a_zero_row(spark, dense):
    r = Reach.around(GridSpec(tile=30), 25)
    adf = spark.createDataFrame([(1, 42.3, -83.0), (2, 42.45, -82.95)], "GEO_INDEX long, GEO_LAT double, GEO_LON double")
    sdf = spark.createDataFrame([(42.3001, -83.0001, 5)], "GEO_LAT double, GEO_LON double, w long")
    got = {r.GEO_INDEX: r.W for r in neighbourhood_sums(adf, sdf, r, {"W": F.col("w")}, dense=dense).collect()}
    assert got == {1: 5, 2: 0}
    empty = sdf.limit(0)
    assert {r.GEO_INDEX: r.W for r in neighbourhood_sums(adf, empty, r, {"W": F.col("w")}, dense=dense).collect()} == {1: 0, 2: 0}


def test_pairs_have_no_duplicates(spark):
    rng = random.Random(5)
    r = Reach.around(GridSpec(tile=30), 10)
    adf = spark.createDataFrame([(i, lat, lon) for i, (lat, lon) in enumerate(_random_cells(rng, 30))],
                                "GEO_INDEX long, GEO_LAT double, GEO_LON double")
    sdf = spark.createDataFrame([(i, lat, lon) for i, (lat, lon) in enumerate(_random_cells(rng, 200))],
                                "cell long, GEO_LAT double, GEO_LON double")
    pairs = box_join(adf, sdf, r).select("_a_key", "cell")
    assert pairs.count() == pairs.distinct().count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_nested_loop_or_python(spark):
    for threshold in ("10485760", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        try:
            plan = _plan(jobs.feature_table(spark, data("sf0.001")))
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        assert "NestedLoop" not in plan and "Cartesian" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_feature_table_laws(spark):
    folder = data("sf0.01")
    ft = jobs.feature_table(spark, folder)
    rows = ft.collect()
    assert len(rows) == len({r.GEO_INDEX for r in rows}) == jobs.permit_cells(spark, folder).count()
    assert sum(r.PERMITS for r in rows) == jobs.clean_permits(spark, folder).count()
    sym = {r.GEO_INDEX: r for r in jobs.feature_table_symmetric(spark, folder).collect()}
    assert all(sym[r.GEO_INDEX].CRIMES >= r.CRIMES and sym[r.GEO_INDEX].ISSUES >= r.ISSUES for r in rows)
    pairs = jobs.anchor_neighbour_pairs(spark, folder).groupBy("GEO_INDEX").pivot("source").sum("events")
    by = {r.GEO_INDEX: r for r in pairs.collect()}
    assert all((by[r.GEO_INDEX]["crimes"] or 0) == r.CRIMES for r in rows if r.GEO_INDEX in by)


def test_reach_sweep_is_monotone_and_matches_feature_table(spark):
    folder = data("sf0.01")
    sweep = jobs.reach_factor_sweep(spark, folder).collect()
    by = {}
    for r in sweep:
        by.setdefault(r.GEO_INDEX, {})[r.factor] = (r.CRIMES, r.ISSUES, r.VIOLATIONS)
    for totals in by.values():
        seq = [totals[f] for f in (5, 10, 25, 50)]
        assert all(all(a <= b for a, b in zip(x, y)) for x, y in zip(seq, seq[1:]))
    ft = {r.GEO_INDEX: (r.CRIMES, r.ISSUES, r.VIOLATIONS) for r in jobs.feature_table(spark, folder).collect()}
    assert {k: v[25] for k, v in by.items()} == ft


def test_yearly_tables_cover_each_year_of_permits(spark):
    folder = data("sf0.01")
    yearly = jobs.yearly_feature_tables(spark, folder)
    permits = (jobs.clean_permits(spark, folder).withColumn("year", F.year("DATE"))
               .where(F.col("year").between(2013, 2016)).groupBy("year").count())
    got = {r.year: r.n for r in yearly.groupBy("year").agg(F.sum("PERMITS").alias("n")).collect()}
    assert got == {r.year: r["count"] for r in permits.collect()}
    assert NOTEBOOK.grid.max_cells > 0


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(north=st.floats(1e-4, 0.03), south=st.floats(1e-4, 0.03), west=st.floats(1e-4, 0.03),
       east=st.floats(1e-4, 0.03), seed=st.integers(0, 10_000))
def test_any_box_equals_brute_force(spark, north, south, west, east, seed):
    rng = random.Random(seed)
    r = Reach(north=north, south=south, west=west, east=east)
    anchors = [(i, lat, lon) for i, (lat, lon) in enumerate(_random_cells(rng, 15))]
    sources = [(lat, lon, rng.randint(1, 5)) for lat, lon in _random_cells(rng, 80)]
    # Sources exactly on each bound of the first anchor never count.
    a = anchors[0]
    sources += [(a[1] + north, a[2], 7), (a[1] - south, a[2], 7), (a[1], a[2] - west, 7), (a[1], a[2] + east, 7)]
    adf = spark.createDataFrame(anchors, "GEO_INDEX long, GEO_LAT double, GEO_LON double")
    sdf = spark.createDataFrame(sources, "GEO_LAT double, GEO_LON double, w long")
    for dense in (False, True):
        got = {row.GEO_INDEX: row.W for row in neighbourhood_sums(adf, sdf, r, {"W": F.col("w")}, dense=dense).collect()}
        assert got == _brute(anchors, sources, r)


def _dense_grid(spark, side: int):
    """A source with a known weight in every cell of a square of the map, at any place in its cell."""
    g = GridSpec(tile=30)
    return spark.range(side * side).select(
        (F.lit(42.3) + (F.floor(F.col("id") / side) + F.pmod(F.xxhash64("id"), F.lit(997)) / 997) * g.dlat).alias("GEO_LAT"),
        (F.lit(-83.1) + (F.col("id") % side + F.pmod(F.xxhash64("id"), F.lit(991)) / 991) * g.dlon).alias("GEO_LON"),
        F.when(F.col("id") % 7 > 0, F.pmod("id", F.lit(5))).alias("n"), (F.col("id") / 100).cast("decimal(18,2)").alias("fee"))


def test_bands_of_a_dense_map_equal_the_pair_join(spark):
    cells = _dense_grid(spark, 70)
    anchors = cells.where("n = 3").withColumn("GEO_INDEX", F.monotonically_increasing_id())
    totals = {"n": F.col("n"), "fee": F.col("fee")}
    for r in (Reach.around(GridSpec(tile=30), 12), Reach(north=0.004, south=0.0001, west=0.0002, east=0.009)):
        dense, plain = (neighbourhood_sums(anchors, cells, r, totals, dense=d) for d in (True, False))
        assert dense.exceptAll(plain).count() == plain.exceptAll(dense).count() == 0 and dense.agg(F.max("n")).first()[0] > 20


def test_bands_join_far_fewer_rows(spark):
    cells = _dense_grid(spark, 100)
    anchor = spark.createDataFrame([(1, 42.3 + 50 * GridSpec(30).dlat, -83.1 + 50 * GridSpec(30).dlon)], "GEO_INDEX long, GEO_LAT double, GEO_LON double")
    r = Reach.around(GridSpec(tile=30), 25)
    places = bands.place_anchors(anchor, r)
    lattice = bands.lattice(cells, r, {"n": F.col("n")})
    joined = bands.inner_sums(places, bands.running_totals(lattice, [], ["n"]), [], ["n"]).count() + bands.rim_sums(places, lattice, [], ["n"]).count()
    assert box_join(anchor, cells, r).count() > 1900 and joined < 250


def test_lookups_in_bands_are_not_sorted(spark):
    # Anchors ask for dozens of lines each; sorting what they ask takes memory that grows with their number.
    cells, r = _dense_grid(spark, 20), Reach.around(GridSpec(tile=30), 5)
    anchors = cells.withColumn("GEO_INDEX", F.monotonically_increasing_id())
    plan = _final_plan(bands.banded_sums(anchors, cells, r, {"n": F.col("n")}))
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan


def test_sums_that_cannot_be_undone_take_the_pair_join(spark):
    cells = _dense_grid(spark, 5)
    assert bands.exact(cells, {"n": F.col("n"), "fee": F.col("fee")}) and not bands.exact(cells, {"x": F.col("GEO_LAT")})


def test_feature_and_sweep_tables_are_the_same_from_bands(spark, monkeypatch):
    folder = data("sf0.01")
    plain = [f(spark, folder) for f in (jobs.feature_table, jobs.reach_factor_sweep, jobs.neighbourhood_fee_totals, jobs.yearly_feature_tables)]
    monkeypatch.setattr(neighbourhood, "DENSE_BYTES", 0)
    for f, want in zip((jobs.feature_table, jobs.reach_factor_sweep, jobs.neighbourhood_fee_totals, jobs.yearly_feature_tables), plain):
        got = f(spark, folder)
        assert got.schema.simpleString() == want.schema.simpleString() and "SortAggregate" not in _plan(got)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    # The permits, by far the smallest table, are read once for the boxes and once for their own columns.
    scans = re.findall(r"FileScan parquet \[([^\]]*)", _final_plan(jobs.feature_table(spark, data("sf0.001"))))
    assert len(scans) == 5 and sum("PERMIT_APPLIED" in s for s in scans) == 2


def _final_plan(df) -> str:
    df.collect()
    return _plan(df).split("Initial Plan")[0]


def test_flagship_scans_each_raw_table_once(spark):
    plan = _final_plan(jobs.feature_table(spark, data("sf0.001")))
    assert plan.count("FileScan parquet") == 4


def test_reach_sweep_runs_one_join(spark):
    plan = _final_plan(jobs.reach_factor_sweep(spark, data("sf0.001")))
    assert len(re.findall(r"(BroadcastHashJoin|SortMergeJoin|ShuffledHashJoin)", plan)) == 1


def test_crimes_around_dates_make_no_row_for_a_pair_of_cells(spark):
    # A join of places with nearby cells would carry the history of every cell, and broadcast all of them at once.
    plan = _final_plan(jobs.crimes_before_after_permit(spark, data("sf0.001")))
    assert "FlatMapCoGroupsInArrow" in plan and not re.search(r"Join .*[<>]", plan)


def test_sums_by_label_make_no_row_for_a_pair_of_cells(spark):
    plan = _final_plan(jobs.neighbourhood_crime_categories(spark, data("sf0.001")))
    assert "FlatMapCoGroupsInArrow" in plan and not re.search(r"Join .*[<>]", plan)


def test_sums_by_many_labels_and_null(spark, monkeypatch):
    monkeypatch.setattr(series, "LABELS", 2)
    events = spark.createDataFrame([(1, 42.3, -83.0, x) for x in ("a", "b", "c", "d", "e", None, None)] + [(2, 42.3001, -83.0, "e"), (3, 42.4, -83.0, "f")],
                                   "GEO_INDEX long, GEO_LAT double, GEO_LON double, kind string")
    anchors = spark.createDataFrame([(7, 42.3, -83.0), (8, 42.35, -83.0)], "key long, lat double, lon double")
    got = series.sums_by_label(anchors, series.cells_by_label(events, F.col("kind")), NOTEBOOK.reach).collect()
    assert {(r.key, r.label, r.total) for r in got} == {(7, "a", 1), (7, "b", 1), (7, "c", 1), (7, "d", 1), (7, "e", 2), (7, None, 2)} and len(got) == 6
