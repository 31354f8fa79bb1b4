"""Streaming jobs end equal to their batch counterparts, and reruns neither lose nor double rows."""

import shutil

import pytest

from cellwise import jobs

from conftest import data


@pytest.fixture()
def landing(tmp_path):
    # A landing folder that receives the crime and request files in two arrivals.
    src = data("sf0.01")
    folder = tmp_path / "landing"
    folder.mkdir()
    for t in ("crime_incidents", "service_requests", "blight_violations", "demolition_permits"):
        shutil.copy(f"{src}/{t}.parquet", folder / f"{t}.parquet")
    return str(folder)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_crime_cells_equal_batch_and_rerun_is_idempotent(spark, landing, out_dir):
    batch = jobs.crime_cells(spark, landing)
    first = jobs.streaming_crime_cells(spark, landing, out_dir)
    assert _rows(first, ["GEO_INDEX", "CRIMES"]) == _rows(batch, ["GEO_INDEX", "CRIMES"])
    again = jobs.streaming_crime_cells(spark, landing, out_dir)
    assert _rows(again, ["GEO_INDEX", "CRIMES"]) == _rows(batch, ["GEO_INDEX", "CRIMES"])


def test_late_files_are_counted(spark, landing, out_dir):
    jobs.streaming_crime_cells(spark, landing, out_dir)
    shutil.copy(f"{landing}/crime_incidents.parquet", f"{landing}/crime_incidents_late.parquet")
    doubled = jobs.streaming_crime_cells(spark, landing, out_dir)
    batch = {r.GEO_INDEX: r.CRIMES for r in jobs.crime_cells(spark, data("sf0.01")).collect()}
    assert {r.GEO_INDEX: r.CRIMES for r in doubled.collect()} == {k: 2 * v for k, v in batch.items()}


def test_ticket_state_equals_latest(spark, landing, out_dir):
    got = jobs.streaming_service_request_state(spark, landing, out_dir)
    want = jobs.latest_service_requests(spark, landing)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_violation_ingest_lands_each_row_once(spark, landing, out_dir):
    from cellwise.streaming import jobs as streaming
    cleaned, quarantine = streaming.violation_ingest(spark, landing, out_dir)
    want = jobs.clean_violations(spark, landing)
    assert cleaned.exceptAll(want).count() == 0 and want.exceptAll(cleaned).count() == 0
    raw = spark.read.parquet(f"{landing}/blight_violations.parquet").count()
    assert cleaned.count() + quarantine.count() == raw
    report = {r.reason: r.rows for r in jobs.load_quality_report(spark, landing).collect() if r.source == "violations"}
    got = {r.reason: r["count"] for r in quarantine.groupBy("reason").count().collect()}
    assert got == {k: v for k, v in report.items() if k != "kept"}


def test_feature_refresh_equals_batch(spark, landing, out_dir):
    got = jobs.streaming_feature_refresh(spark, landing, out_dir)
    want = jobs.feature_table(spark, landing)
    cols = ["GEO_INDEX", "PERMITS", "CRIMES", "ISSUES", "VIOLATIONS"]
    assert _rows(got, cols) == _rows(want, cols)


def test_daily_counts_equal_batch(spark, landing, out_dir):
    from pyspark.sql import functions as F
    got = jobs.streaming_daily_issue_counts(spark, landing, out_dir)
    want = (jobs.clean_issues(spark, landing).groupBy("GEO_INDEX", F.to_date("DATE").alias("day"))
            .agg(F.count(F.lit(1)).alias("ISSUES")))
    assert _rows(got, ["GEO_INDEX", "day", "ISSUES"]) == _rows(want, ["GEO_INDEX", "day", "ISSUES"])


def test_tables_in_folders_stream_like_single_files(spark, tmp_path, out_dir):
    landing = str(tmp_path / "landing")
    for table in ("crime_incidents", "service_requests", "blight_violations", "demolition_permits"):
        spark.read.parquet(f"{data('sf0.01')}/{table}.parquet").repartition(3).write.parquet(f"{landing}/{table}.parquet")
    batch = jobs.crime_cells(spark, landing)
    assert _rows(jobs.streaming_crime_cells(spark, landing, out_dir), ["GEO_INDEX", "CRIMES"]) == _rows(batch, ["GEO_INDEX", "CRIMES"])
    daily = jobs.streaming_daily_issue_counts(spark, landing, out_dir)
    assert sum(r.ISSUES for r in daily.collect()) == jobs.clean_issues(spark, landing).count()


def test_upsert_takes_up_tickets_that_arrive_between_runs(spark, tmp_path, out_dir):
    landing = str(tmp_path / "landing")
    raw = spark.read.parquet(f"{data('sf0.01')}/service_requests.parquet")
    columns = ["ticket_id", "ticket_last_updated_date_time", "ticket_status"]
    for remainder in (0, 1):
        raw.where(f"ticket_id % 2 = {remainder}").write.mode("append").parquet(f"{landing}/service_requests.parquet")
        expected = _rows(jobs.latest_service_requests(spark, landing), columns)
        for _ in range(2):
            assert _rows(jobs.upsert_service_requests(spark, landing, out_dir), columns) == expected
