"""Edge cases of the column expressions and of per-source cleaning, on rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cellwise.config import CITY_BOX, NOTEBOOK, SCRIPT, GridSpec
from cellwise.functions.dates import parse_lenient, parse_short_date, parse_us_12h, US_TIMESTAMP_PREFIX
from cellwise.functions.grid import cell_id, cell_x, cell_y, within_box, within_window
from cellwise.functions.values import extract_coordinates, money_error, parse_money, to_double
from cellwise.plans import cleaning
from hypothesis import HealthCheck, given, settings, strategies as st


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_window_bounds_are_inclusive_instants(spark):
    df = spark.createDataFrame([("2013-01-01 00:00:00",), ("2017-01-01 00:00:00",), ("2017-01-01 00:00:01",),
                                (None,)], "s string")
    got = [r[0] for r in df.select(within_window(F.col("s").cast("timestamp_ntz"), NOTEBOOK.start,
                                                 NOTEBOOK.end)).collect()]
    assert got == [True, True, False, False]


def test_box_is_open_and_rejects_missing_and_nan(spark):
    rows = [(42.25, -83.0), (42.47, -83.0), (42.3, -83.3), (42.3, -82.9), (0.0, 0.0), (None, -83.0),
            (float("nan"), -83.0), (42.3, -83.0)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    got = [r[0] for r in df.select(within_box(F.col("lat"), F.col("lon"), CITY_BOX)).collect()]
    assert got == [False] * 7 + [True]


def test_short_dates_whole_text_and_century(spark):
    got = _one_col(spark, ["12/19/14", "12/19/2014", "1/9/14", None, "01/01/68", "01/01/69", "13/45/14",
                           "02/29/16", "02/29/15"], parse_short_date)
    assert got == [dt.datetime(2014, 12, 19), None, None, None, dt.datetime(2068, 1, 1), dt.datetime(1969, 1, 1),
                   None, dt.datetime(2016, 2, 29), None]


def test_twelve_hour_times(spark):
    got = _one_col(spark, ["06/03/2015 12:00:00 AM", "06/03/2015 12:00:00 PM", "06/03/2015 01:30:05 PM",
                           "06/03/2015 13:00:00", "06/03/2015 00:10:00 AM", "unknown", "12/12/20151 12:00:00 AM"],
                   parse_us_12h)
    assert got == [dt.datetime(2015, 6, 3), dt.datetime(2015, 6, 3, 12), dt.datetime(2015, 6, 3, 13, 30, 5),
                   None, None, None, None]


def test_lenient_layouts_in_order(spark):
    got = _one_col(spark, ["06/03/2015 01:00:00 PM", "06/03/2015 13:00:00", "06/03/2015", "2015-06-03 13:00:00",
                           "June 3 2015"], parse_lenient)
    assert got == [dt.datetime(2015, 6, 3, 13)] * 2 + [dt.datetime(2015, 6, 3)] + [dt.datetime(2015, 6, 3, 13), None]


def test_ticket_prefix_shape(spark):
    got = _one_col(spark, ["01/09/2013 12:00:00 AM", "01/09/2013 12:00:00", "01/09/20131 12:00:00 AM",
                           "01/09/13 12:00:00 AM"], lambda c: c.rlike(US_TIMESTAMP_PREFIX))
    assert got == [True, True, False, False]


def test_coordinates_first_pair_and_strict_pattern(spark):
    df = spark.createDataFrame([("A\nB\n(42.3, -83.1)",), ("42.3,-83.1",), ("42.3, 83.1",),
                                ("(42.3, -83.1) (42.4, -83.2)",), (None,), ("",)], "s string")
    lat, lon = extract_coordinates(F.col("s"))
    got = [tuple(r) for r in df.select(lat, lon).collect()]
    assert got == [(42.3, -83.1), (None, None), (None, None), (42.3, -83.1), (None, None), (None, None)]


def test_money_text(spark):
    vals = ["$100.00", "-$5.50", None, "$1,000.00", "$17000.00"]
    assert _one_col(spark, vals, parse_money) == [Decimal("100.00"), Decimal("-5.50"), None, None,
                                                  Decimal("17000.00")]
    assert _one_col(spark, vals, money_error) == [False, False, False, True, False]


def test_numbers_treat_nan_and_words_as_missing(spark):
    assert _one_col(spark, ["42.5", "NaN", "N/A", None, "0"], to_double) == [42.5, None, None, None, 0.0]


def test_published_cell_ids(spark):
    # Positions and cell ids shown in the published analysis (tile 30).
    rows = [(42.404182, -82.988822, 148007437), (42.394451, -83.123028, 147972940),
            (42.418207, -82.971459, 148056587), (42.331681, -83.047996, 147753854),
            (42.3678, -83.1221, 147879980), (42.3724, -83.2035, 147895587), (42.4338, -83.0241, 148110845),
            (42.3496, -83.1381, 147815923), (42.3481, -83.0692, 147810813), (42.387481, -83.176853, 147948266),
            (42.384741, -83.176734, 147938619), (42.385158, -83.176818, 147940373),
            (42.386708, -83.175247, 147945638), (42.385398, -83.173928, 147941256),
            (42.383998, -83.161039, 147936022), (42.440471, -83.080919, 148133523),
            (42.445244, -82.962038, 148150446), (42.421043, -83.166194, 148065807),
            (42.402033, -83.162874, 147999162), (42.288789, -83.149756, 147603664),
            (42.290677, -83.144212, 147609815), (42.291378, -83.128821, 147612480),
            (42.302566, -83.133601, 147651934), (42.302684, -83.128960, 147651945)]
    g = GridSpec(tile=30)
    df = spark.createDataFrame(rows, "lat double, lon double, want long")
    got = df.select(cell_id(cell_x(F.col("lon"), g), cell_y(F.col("lat"), g), g).alias("id"), "want").collect()
    assert all(r.id == r.want for r in got)


def test_origin_grid_is_non_negative(spark):
    g = GridSpec(tile=40, mode="origin")
    df = spark.createDataFrame([(42.2501, -83.2999), (42.4699, -82.9001)], "lat double, lon double")
    got = df.select(cell_x(F.col("lon"), g).alias("x"), cell_y(F.col("lat"), g).alias("y")).collect()
    assert got[0].x == 0 and got[0].y == 0 and got[1].x >= 0 and got[1].y >= 0


def _violation(ticket, fee_late="$10.00", code="9-1-36(a)", judgment="$140.00"):
    # Made-up violation ticket row for the test.
    return (ticket, "01/09/2015 12:00:00 AM", code, "$100.00", "$20.00", fee_late, "$10.00", "$0.00", judgment,
            "1 OAK ST\nMETRO CITY\n(42.387481, -83.176853)")


VIOLATION_SCHEMA = ("TicketID long, TicketIssuedDT string, ViolationCode string, FineAmt string, AdminFee string, "
                    "LateFee string, StateFee string, CleanUpCost string, JudgmentAmt string, ViolationAddress string")


def test_violation_profiles_differ_on_missing_values(spark):
    raw = spark.createDataFrame([_violation(1), _violation(2, fee_late=None), _violation(3, code=None),
                                 _violation(4, judgment="$1,250.00")], VIOLATION_SCHEMA)
    nb = {r.GEO_LAT and r["LateFee"] for r in cleaning.clean_violations(raw, NOTEBOOK).collect()}
    assert Decimal("0.00") in nb and len(cleaning.clean_violations(raw, NOTEBOOK).collect()) == 3
    assert cleaning.clean_violations(raw, SCRIPT.with_(start=NOTEBOOK.start, end=NOTEBOOK.end)).count() == 1
    reasons = {r[0]: r[1] for r in cleaning.prepare_violations(raw, NOTEBOOK)
               .select("TicketID", cleaning.REASON).collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: "bad_amount"}


def test_permit_copies_both_count(spark):
    # Two identical made-up permits in one cell count twice, with summed parcels.
    row = ("BLD2014-0000001", "12/19/14", "3877", "792", "1 MAIN ST\nMETRO CITY\n(42.418207, -82.971459)")
    raw = spark.createDataFrame([row, row], "PERMIT_NO string, PERMIT_APPLIED string, PARCEL_SIZE string, "
                                            "PARCEL_GROUND_AREA string, site_location string")
    from cellwise.plans.features import cell_table
    cells = cell_table("permits", cleaning.clean_permits(raw, NOTEBOOK)).collect()
    assert len(cells) == 1
    c = cells[0]
    assert (c.GEO_INDEX, c.PERMITS, c.PARCEL_SIZE, c.PARCEL_GROUND_AREA) == (148056587, 2, 7754.0, 1584.0)


FIELDS = st.tuples(st.integers(0, 13), st.integers(0, 32), st.integers(1990, 2030), st.integers(0, 13),
                   st.integers(0, 60), st.integers(0, 60), st.sampled_from(["AM", "PM", "XM"]))


def _python_12h(m, d, y, h, mi, s, ap):
    text = f"{m:02d}/{d:02d}/{y:04d} {h:02d}:{mi:02d}:{s:02d} {ap}"
    try:
        return text, dt.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
    except ValueError:
        return text, None


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(FIELDS, min_size=20, max_size=60))
def test_twelve_hour_parser_agrees_with_python(spark, fields):
    cases = [_python_12h(*f) for f in fields]
    got = _one_col(spark, [t for t, _ in cases], parse_us_12h)
    assert got == [want for _, want in cases]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 13), st.integers(0, 32), st.integers(0, 99)), min_size=20, max_size=60))
def test_short_date_parser_agrees_with_python(spark, fields):
    texts = [f"{m:02d}/{d:02d}/{y:02d}" for m, d, y in fields]
    want = []
    for t in texts:
        try:
            want.append(dt.datetime.strptime(t, "%m/%d/%y"))
        except ValueError:
            want.append(None)
    assert _one_col(spark, texts, parse_short_date) == want


AMOUNTS = st.tuples(st.integers(0, 2_000_000), st.sampled_from(["", "0", "05", "5", "50"]),
                    st.sampled_from(["$", "-$", "$-", "", "-"]), st.booleans())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(AMOUNTS, min_size=20, max_size=60))
def test_money_parser_agrees_with_decimal(spark, amounts):
    texts, want = [], []
    for whole, cents, prefix, grouped in amounts:
        digits = f"{whole:,}" if grouped else str(whole)
        text = prefix + digits + (f".{cents}" if cents else "")
        texts.append(text)
        plain = text.replace("$", "")
        want.append(None if "," in plain else Decimal(plain).quantize(Decimal("0.01")))
    assert _one_col(spark, texts, parse_money) == want


def test_whole_texts_and_plain_numbers_only(spark):
    from cellwise.functions import dates, values
    # Made-up texts that nearly have the right form.
    rows = [("12/19/14\n", "12d", "THEFT\t"), ("12/19/14", " 7.5 ", "\n theft"), ("1/9/14", "7f", "THEFT"), ("", "Infinity", "Theft ")]
    df = spark.createDataFrame(rows, "d string, n string, l string")
    got = df.select(dates.parse_short_date(F.col("d")).isNotNull(), values.to_double(F.col("n")), values.number_error(F.col("n")), values.norm_label(F.col("l"))).collect()
    assert [tuple(r) for r in got] == [(False, None, True, "THEFT"), (True, 7.5, False, "THEFT"), (False, None, True, "THEFT"), (False, None, True, "THEFT")]


def test_twelve_hour_times_without_leading_zeros(spark):
    from cellwise.functions.dates import parse_us_12h
    df = spark.createDataFrame([("6/3/2015 1:00:00 AM",), ("06/03/2015 01:00:00 AM",), ("6/3/2015 1:00:00 AM\n",), ("6/3/2015 13:00:00 AM",)], "t string")
    got = [r[0] for r in df.select(parse_us_12h(F.col("t")).cast("string")).collect()]
    assert got == ["2015-06-03 01:00:00", "2015-06-03 01:00:00", None, None]
