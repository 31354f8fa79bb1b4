"""Jobs on a city of a few rows, made up for these tests, with answers worked out by hand."""

from decimal import Decimal

import pytest

from cellwise import jobs

from conftest import data

TABLES = ("demolition_permits", "crime_incidents", "blight_violations", "service_requests")


def at(lat, lon):
    return f"1 A ST\nMETRO CITY\n({lat}, {lon})"


def ticket(number, code, day, fine, late, judgment, lat=42.3005, lon=-83.001):
    return {"TicketID": number, "ViolationCode": code, "TicketIssuedDT": f"{day} 10:00:00 AM", "ViolationAddress": at(lat, lon), "FineAmt": fine,
            "AdminFee": "$20.00", "LateFee": late, "StateFee": "$10.00", "CleanUpCost": "$0.00", "JudgmentAmt": judgment}


def request(number, created, acknowledged, kind="Potholes"):
    return {"ticket_id": number, "ticket_created_date_time": created, "acknowledged_at": acknowledged, "issue_type": kind, "lat": "42.3005", "lng": "-83.001",
            "ticket_last_updated_date_time": acknowledged or created, "ticket_status": "Acknowledged"}


ROWS = {
    "demolition_permits": [{"PERMIT_NO": f"P{i}", "PERMIT_APPLIED": "03/01/14", "site_location": at(round(42.44 - i * 0.02, 4), -83.001), "PARCEL_SIZE": "100",
                            "PARCEL_GROUND_AREA": "0"} for i in range(7)] + [{"PERMIT_NO": "near", "PERMIT_APPLIED": "03/01/14", "site_location": at(42.3006, -83.0011)}],
    "crime_incidents": [{"ROWNUM": i, "CASEID": i, "CATEGORY": "ARSON", "INCIDENTDATE": "05/01/2015 12:00:00 AM", "LAT": "42.3005", "LON": "-83.001" if i else "-83.2001"}
                        for i in range(4)],
    "blight_violations": [ticket(1, "9-1-1", "01/02/2014", "$100.00", "$10.00", "$1.00"), ticket(2, " 9-1-1 ", "06/02/2014", "$1,050.10", None, "$2.00"),
                          ticket(3, "9-1-1", "01/02/2015", "$50.00", "$5.00", "$3.00"), ticket(4, "22-2", "01/02/2015", "$7.00", "$0.10", "$9.00", 42.46, -82.95)],
    "service_requests": [request(1, "05/01/2015 08:00:00 AM", "05/01/2015 10:00:00 AM"), request(2, "05/01/2015 11:00:00 PM", "05/02/2015 03:00:00 AM", "potholes "),
                         request(3, "05/01/2015 08:00:00 AM", None), request(4, "05/01/2015 08:00:00 AM", "05/01/2015 08:30:00 AM", "Trees")],
}


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("city"))
    for table in TABLES:
        schema = spark.read.parquet(f"{data('sf0.001')}/{table}.parquet").schema
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in ROWS[table]], schema).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_fee_sums_of_a_cell(spark, city):
    got, other = sorted(jobs.violation_cells(spark, city).collect(), key=lambda r: -r.VIOLATIONS)
    # The fine with a thousands separator is no plain amount, so its ticket is left out; a missing fee would count as 0.
    assert (got.VIOLATIONS, got.FineAmt, got.AdminFee, got.LateFee, got.JudgmentAmt) == (2, Decimal("150.00"), Decimal("40.00"), Decimal("15.00"), Decimal("4.00"))
    assert (other.VIOLATIONS, other.FineAmt, other.LateFee) == (1, Decimal("7.00"), Decimal("0.10"))


def test_fees_by_code_and_year(spark, city):
    got = {(r.ViolationCode, r.year): (r.tickets, r.FineAmt, r.LateFee) for r in jobs.violation_fee_summary(spark, city).collect()}
    assert got[("9-1-1", 2015)] == (1, Decimal("50.00"), Decimal("5.00")) and got[("22-2", 2015)] == (1, Decimal("7.00"), Decimal("0.10"))
    quantiles = {r.ViolationCode: (r.tickets, float(r.median), float(r.p90)) for r in jobs.approx_fee_quantiles(spark, city).collect()}
    assert quantiles["22-2"] == (1, 9.0, 9.0) and quantiles["9-1-1"][2] == 3.0


def test_fees_around_permits(spark, city):
    totals = sorted(r.LateFee for r in jobs.neighbourhood_fee_totals(spark, city).collect())
    assert totals[0] == 0 and totals[-1] == Decimal("15.00")


def test_preview_is_the_first_rows_by_cell(spark, city):
    every = sorted(r.GEO_INDEX for r in jobs.feature_table(spark, city).collect())
    got = [r.GEO_INDEX for r in jobs.preview_feature_table(spark, city).collect()]
    assert len(every) == 8 and got == every[:5]


def test_points_per_map_bin(spark, city):
    got = {(r.source, r.lon_bin, r.lat_bin): r.points for r in jobs.point_density(spark, city).collect() if r.source in ("crimes", "issues")}
    assert got == {("crimes", -20751, 21150): 3, ("crimes", -20801, 21150): 1, ("issues", -20751, 21150): 3}


def test_positions_shared_by_many_crimes(spark, city):
    got = jobs.shared_position_report(spark, city, 0.5).collect()
    assert [(r.GEO_LAT, r.GEO_LON, r.rows, r.share) for r in got] == [(42.3005, -83.001, 3, 0.75)]


def test_hours_until_requests_are_acknowledged(spark, city):
    got = {r.issue_type: (r.tickets, r.mean_hours, r.max_hours) for r in jobs.issue_response_times(spark, city).collect()}
    assert got == {"POTHOLES": (2, 3.0, 4.0), "TREES": (1, 0.5, 0.5)}
