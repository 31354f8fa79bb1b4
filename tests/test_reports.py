"""Laws of the reports, and brute-force checks of the graph and duplicate operators."""

import random

from pyspark.sql import functions as F

from cellwise import jobs
from cellwise.operators.clusters import connected_components
from cellwise.operators.dedup import duplicate_groups

from conftest import data

FOLDER = data("sf0.01")


def test_quality_report_accounts_for_every_row(spark):
    report = {(r.source, r.reason): r.rows for r in jobs.load_quality_report(spark, FOLDER).collect()}
    raw = {"permits": "demolition_permits", "crimes": "crime_incidents", "violations": "blight_violations",
           "issues": "service_requests"}
    for source, table in raw.items():
        n = spark.read.parquet(f"{FOLDER}/{table}.parquet").count()
        assert sum(v for (s, _), v in report.items() if s == source) == n
        assert report[(source, "kept")] == getattr(jobs, f"clean_{source}")(spark, FOLDER).count()


def test_quarantine_matches_report(spark, out_dir):
    q = jobs.quarantine_rejected_rows(spark, FOLDER, out_dir)
    got = {(r.source, r.reason): r["count"] for r in q.groupBy("source", "reason").count().collect()}
    report = {(r.source, r.reason): r.rows for r in jobs.load_quality_report(spark, FOLDER).collect()
              if r.reason != "kept"}
    assert got == report


def test_cell_count_laws(spark):
    cells = {r.GEO_INDEX: r for r in jobs.all_source_cells(spark, FOLDER).collect()}
    assert all(r.PERMITS + r.CRIMES + r.ISSUES + r.VIOLATIONS > 0 for r in cells.values())
    assert sum(r.CRIMES for r in cells.values()) == jobs.clean_crimes(spark, FOLDER).count()
    cat = jobs.crime_category_cells(spark, FOLDER).groupBy("GEO_INDEX").agg(F.sum("CRIMES").alias("n"))
    assert {r.GEO_INDEX: r.n for r in cat.collect()} == {k: v.CRIMES for k, v in cells.items() if v.CRIMES}


def test_neighbourhood_categories_sum_to_totals(spark):
    cats = jobs.neighbourhood_crime_categories(spark, FOLDER).groupBy("GEO_INDEX").agg(F.sum("CRIMES").alias("n"))
    totals = {r.GEO_INDEX: r.CRIMES for r in jobs.neighbourhood_crimes(spark, FOLDER).collect()}
    got = {r.GEO_INDEX: r.n for r in cats.collect()}
    assert all(got.get(k, 0) == v for k, v in totals.items())


def test_connected_components_equal_union_find(spark):
    rng = random.Random(11)
    nodes = list(range(200))
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(50, 90)]
    parent = list(nodes)

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    ndf = spark.createDataFrame([(n,) for n in nodes], "id long")
    edf = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.component for r in connected_components(ndf, edf).collect()}
    assert got == want


def test_dense_clusters_are_consistent(spark):
    rows = jobs.dense_cell_clusters(spark, FOLDER, min_crimes=3).collect()
    by = {}
    for r in rows:
        by.setdefault(r.cluster, []).append(r)
    for cluster, members in by.items():
        assert min(m.GEO_INDEX for m in members) == cluster
        assert all(m.cluster_cells == len(members) for m in members)


def test_duplicate_groups_equal_exact_grouping(spark):
    # Made-up rows with nulls, copies and near copies for the test.
    rows = [(1, "a", None), (1, "a", None), (1, "a", ""), (2, None, "x"), (2, None, "x"), (2, None, "x"),
            (3, "b", "y"), (None, "a", None), (None, "a", None)]
    df = spark.createDataFrame(rows, "k long, s string, t string")
    got = sorted(((r.row_id, r.copies) for r in duplicate_groups(df).collect()), key=str)
    assert got == sorted([(None, 2), ("1", 2), ("2", 3)], key=str)


def test_latest_state_and_backlog(spark):
    latest = jobs.latest_service_requests(spark, FOLDER)
    raw = spark.read.parquet(f"{FOLDER}/service_requests.parquet")
    assert latest.count() == raw.select("ticket_id").distinct().count()
    upserted = jobs.upsert_service_requests(spark, FOLDER)
    assert sorted(map(tuple, upserted.collect()), key=str) == sorted(map(tuple, latest.collect()), key=str)
    backlog = jobs.open_ticket_backlog(spark, FOLDER).agg(F.sum("tickets")).collect()[0][0]
    assert backlog == latest.where(F.col("ticket_status").isin("Open", "Acknowledged")).count()


def test_approximate_answers_within_bounds(spark):
    events = jobs.unified_events(spark, FOLDER)
    month = F.trunc(F.col("DATE").cast("date"), "month")
    exact = {(r.source, r.month): r.n for r in events.groupBy("source", month.alias("month"))
             .agg(F.countDistinct("GEO_INDEX").alias("n")).collect()}
    approx = {(r.source, r.month): r.cells for r in jobs.approx_distinct_cells_by_month(spark, FOLDER).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    counts = sorted(r.CRIMES for r in jobs.crime_cells(spark, FOLDER).collect())
    n = len(counts)
    for r in jobs.approx_cell_count_quantiles(spark, FOLDER).where("source = 'crimes'").collect():
        import math
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, c in enumerate(counts) if c == r.value]
        assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n) or \
            (min(ranks) <= target <= max(ranks))
    total = jobs.clean_crimes(spark, FOLDER).count()
    heavy = {r.GEO_INDEX for r in jobs.approx_heavy_crime_cells(spark, FOLDER).collect()}
    cells = {r.GEO_INDEX: r.CRIMES for r in jobs.crime_cells(spark, FOLDER).collect()}
    assert {k for k, v in cells.items() if v >= 0.01 * total} <= heavy
    assert all(cells[k] >= 0.009 * total for k in heavy)


def test_cleaning_refuses_tables_without_required_columns(spark):
    import pytest
    from cellwise.config import NOTEBOOK
    from cellwise.plans import cleaning
    raw = spark.read.parquet(f"{FOLDER}/crime_incidents.parquet").drop("LAT")
    with pytest.raises(ValueError, match="LAT"):
        cleaning.clean_crimes(raw, NOTEBOOK)
    report = {(r.table, r.column): (r.present, r.nulls) for r in jobs.validate_raw_inputs(spark, FOLDER).collect()}
    assert all(p for p, _ in report.values()) and len(report) == 22


def test_upsert_resumes_and_reapplying_changes_nothing(spark, out_dir):
    first = jobs.upsert_service_requests(spark, FOLDER, out_dir)
    again = jobs.upsert_service_requests(spark, FOLDER, out_dir)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    from cellwise.plans import reports
    raw = spark.read.parquet(f"{FOLDER}/service_requests.parquet")
    twice = reports.merge_latest(first, raw)
    assert twice.exceptAll(first).count() == 0 and first.exceptAll(twice).count() == 0


def test_sampled_estimate_meets_its_bound(spark):
    exact = {r.GEO_INDEX: r.CRIMES for r in jobs.neighbourhood_crimes(spark, data("sf0.1")).collect()}
    est = {r.GEO_INDEX: r.CRIMES_est for r in jobs.sampled_neighbourhood_crimes(spark, data("sf0.1")).collect()}
    assert est.keys() == exact.keys()
    big = [k for k, v in exact.items() if v >= 1000]
    assert len(big) >= 20
    close = [k for k in big if abs(est[k] - exact[k]) <= 0.25 * exact[k]]
    assert len(close) >= 0.95 * len(big)
