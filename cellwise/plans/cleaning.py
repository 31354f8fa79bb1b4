"""Cleaning of the four raw event tables into positioned, dated, gridded rows.

Each source is first *prepared*: every raw row gets its parsed position,
event time and measures, plus a ``reason`` column naming the first check it
fails (null when the row is kept).  Cleaning keeps the rows without a
reason; the load-quality report and the quarantine group or keep the others.
Because all three read the same expression, their counts always agree.

Everything is a narrow, per-row projection and filter: no shuffle, and at
scale the work splits across as many tasks as the input has splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwise.config import FEES, PARCELS, Profile
from cellwise.functions.dates import US_TIMESTAMP_PREFIX, parse_event_time, parse_short_date
from cellwise.functions.grid import cell_id, cell_x, cell_y, within_box, within_window
from cellwise.functions.values import (
    extract_coordinates,
    money_error,
    number_error,
    parse_money,
    parse_money_or_zero,
    to_double,
    to_double_or_zero,
)

# Rejection reasons, in the order they are tested.
REASONS = ("bad_date", "no_position", "outside_box", "outside_window", "bad_amount", "missing_value")

# Prepared rows carry these helper columns next to the raw ones.
DATE, LAT, LON, REASON = "_date", "_lat", "_lon", "_reason"


# Raw columns each source's cleaning reads; all are text except the ticket id.
REQUIRED_COLUMNS = {
    "permits": ("PERMIT_APPLIED", "PARCEL_SIZE", "PARCEL_GROUND_AREA", "site_location"),
    "crimes": ("LAT", "LON", "INCIDENTDATE", "CATEGORY"),
    "violations": ("TicketID", "TicketIssuedDT", "ViolationAddress", "ViolationCode", *FEES),
    "issues": ("issue_type", "acknowledged_at", "lat", "lng"),
}


def column_type(column: str) -> str:
    return "bigint" if column == "TicketID" else "string"


def require_columns(name: str, raw: DataFrame) -> None:
    """Refuse to clean a table that lacks a required column or holds it with another type."""
    types = dict(raw.dtypes)
    bad = [c for c in REQUIRED_COLUMNS[name] if types.get(c) != column_type(c)]
    if bad:
        raise ValueError(f"{name}: missing or mistyped required columns {bad}")


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


def _reason(profile: Profile, amount_error: Column | None = None, missing: Column | None = None) -> Column:
    d, lat, lon = F.col(DATE), F.col(LAT), F.col(LON)
    r = (F.when(d.isNull(), "bad_date")
         .when(lat.isNull() | lon.isNull(), "no_position")
         .when(~within_box(lat, lon, profile.grid.box), "outside_box")
         .when(~within_window(d, profile.start, profile.end), "outside_window"))
    if amount_error is not None:
        r = r.when(amount_error, "bad_amount")
    if missing is not None:
        r = r.when(missing, "missing_value")
    return r


def _any(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def prepare_permits(raw: DataFrame, profile: Profile) -> DataFrame:
    """Permit date from PERMIT_APPLIED (whole text MM/dd/yy), position from site_location."""
    lat, lon = extract_coordinates(_col("site_location"))
    df = raw.withColumns({
        DATE: parse_short_date(_col("PERMIT_APPLIED")),
        LAT: lat,
        LON: lon,
        "_parcel_size": to_double_or_zero(_col("PARCEL_SIZE")),
        "_parcel_ground_area": to_double_or_zero(_col("PARCEL_GROUND_AREA")),
    })
    bad = _any([number_error(_col(c)) for c in PARCELS])
    return df.withColumn(REASON, _reason(profile, amount_error=bad))


def prepare_crimes(raw: DataFrame, profile: Profile) -> DataFrame:
    """Crime date from INCIDENTDATE, position from the LAT and LON text."""
    return raw.withColumns({
        DATE: parse_event_time(_col("INCIDENTDATE"), profile.lenient_dates),
        LAT: to_double(_col("LAT")),
        LON: to_double(_col("LON")),
    }).withColumn(REASON, _reason(profile))


def prepare_violations(raw: DataFrame, profile: Profile) -> DataFrame:
    """Ticket date from TicketIssuedDT (must start dd/dd/dddd dd:dd:dd), position from ViolationAddress.

    Fees lose every '$' and become decimal(18,2).  The notebook profile reads a
    missing fee as 0; the script profile drops rows missing a fee or a code.
    """
    issued = _col("TicketIssuedDT")
    lat, lon = extract_coordinates(_col("ViolationAddress"))
    fees = {f"_{f}": (parse_money_or_zero(_col(f)) if profile.zero_fill_fees else parse_money(_col(f)))
            for f in FEES}
    df = raw.withColumns({
        DATE: F.when(issued.rlike(US_TIMESTAMP_PREFIX), parse_event_time(issued, profile.lenient_dates)),
        LAT: lat,
        LON: lon,
        **fees,
    })
    bad = _any([money_error(_col(f)) for f in FEES])
    missing = None
    if not profile.zero_fill_fees:
        missing = _any([_col(f).isNull() for f in FEES] + [_col("ViolationCode").isNull()])
    return df.withColumn(REASON, _reason(profile, amount_error=bad, missing=missing))


def prepare_issues(raw: DataFrame, profile: Profile) -> DataFrame:
    """Service-request date from acknowledged_at, position from lat and lng."""
    return raw.withColumns({
        DATE: parse_event_time(_col("acknowledged_at"), profile.lenient_dates),
        LAT: to_double(_col("lat")),
        LON: to_double(_col("lng")),
    }).withColumn(REASON, _reason(profile))


PREPARE = {
    "permits": prepare_permits,
    "crimes": prepare_crimes,
    "violations": prepare_violations,
    "issues": prepare_issues,
}


def prepare(name: str, raw: DataFrame, profile: Profile) -> DataFrame:
    require_columns(name, raw)
    return PREPARE[name](raw, profile)


def _kept(prepared: DataFrame, raw_columns: list[str], carry) -> DataFrame:
    """Rows without a rejection reason: the parsed helper columns plus the ``carry`` raw columns.

    Catalyst would inline the parsing expressions into the filter, where they
    are evaluated once per use (no common-subexpression elimination in
    filters).  Passing the parsed row through a one-row ``inline`` generator
    makes the projection below it evaluate every expression exactly once; the
    filter then reads plain columns.  Only the named columns enter the row, so
    column pruning still reaches the scan.
    """
    raw = set(raw_columns)
    helpers = [c for c in prepared.columns if c not in raw]
    names = helpers + [c for c in carry if c not in helpers]
    row = F.struct(*[_col(c) for c in names])
    return prepared.select(F.inline(F.array(row))).where(F.col(REASON).isNull())


def _gridded(prepared: DataFrame, profile: Profile, raw_columns: list[str], carry=()) -> DataFrame:
    """Kept rows with GEO_LAT, GEO_LON, DATE, x, y and GEO_INDEX."""
    g = profile.grid
    kept = _kept(prepared, raw_columns, carry)
    x, y = cell_x(F.col(LON), g), cell_y(F.col(LAT), g)
    return kept.withColumns({"x": x, "y": y}).withColumns({
        "GEO_INDEX": cell_id(F.col("x"), F.col("y"), g),
        "GEO_LAT": F.col(LAT),
        "GEO_LON": F.col(LON),
        "DATE": F.col(DATE),
    })


def _extra(extra) -> list[Column]:
    return [_col(c) for c in extra]


def clean_permits(raw: DataFrame, profile: Profile, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned permits; ``extra`` raw columns are appended to the narrow layout."""
    carry = raw.columns if profile.keep_raw_columns else list(extra)
    df = _gridded(prepare("permits", raw, profile), profile, raw.columns, carry)
    if profile.keep_raw_columns:
        cols = [F.col("_parcel_size").alias(c) if c == "PARCEL_SIZE"
                else F.col("_parcel_ground_area").alias(c) if c == "PARCEL_GROUND_AREA"
                else _col(c) for c in raw.columns]
        return df.select(*cols, "DATE", "GEO_LAT", "GEO_LON", "x", "y", "GEO_INDEX")
    return df.select("GEO_INDEX", "GEO_LAT", "GEO_LON", "DATE",
                     F.col("_parcel_size").alias("PARCEL_SIZE"),
                     F.col("_parcel_ground_area").alias("PARCEL_GROUND_AREA"), *_extra(extra))


def clean_crimes(raw: DataFrame, profile: Profile, extra: tuple[str, ...] = ()) -> DataFrame:
    carry = raw.columns if profile.keep_raw_columns else ["CATEGORY", *extra]
    df = _gridded(prepare("crimes", raw, profile), profile, raw.columns, carry)
    if profile.keep_raw_columns:
        return df.select(*[_col(c) for c in raw.columns], "GEO_LON", "GEO_LAT", "DATE", "x", "y", "GEO_INDEX")
    return df.select("GEO_INDEX", "GEO_LON", "GEO_LAT", "CATEGORY", "DATE", *_extra(extra))


def clean_violations(raw: DataFrame, profile: Profile, extra: tuple[str, ...] = ()) -> DataFrame:
    carry = ["ViolationCode"] if profile.keep_raw_columns else list(extra)
    df = _gridded(prepare("violations", raw, profile), profile, raw.columns, carry)
    fees = [F.col(f"_{f}").alias(f) for f in FEES]
    if profile.keep_raw_columns:
        return df.select(_col("ViolationCode").alias("VIOLATIONS"), "DATE", "GEO_LAT", "GEO_LON", *fees,
                         "x", "y", "GEO_INDEX")
    return df.select("GEO_INDEX", "GEO_LAT", "GEO_LON", "DATE", *fees, *_extra(extra))


def clean_issues(raw: DataFrame, profile: Profile, extra: tuple[str, ...] = ()) -> DataFrame:
    carry = raw.columns if profile.keep_raw_columns else ["issue_type", *extra]
    df = _gridded(prepare("issues", raw, profile), profile, raw.columns, carry)
    if profile.keep_raw_columns:
        return df.select(*[_col(c) for c in raw.columns], "DATE", "GEO_LAT", "GEO_LON", "x", "y", "GEO_INDEX")
    return df.select("GEO_INDEX", "GEO_LAT", "GEO_LON", "DATE", "issue_type", *_extra(extra))


CLEAN = {
    "permits": clean_permits,
    "crimes": clean_crimes,
    "violations": clean_violations,
    "issues": clean_issues,
}


def clean(name: str, raw: DataFrame, profile: Profile) -> DataFrame:
    return CLEAN[name](raw, profile)


def kept_rows(name: str, raw: DataFrame, profile: Profile, extra: tuple[str, ...] = ()) -> DataFrame:
    """Kept, gridded rows of a source: GEO_INDEX, x, y, GEO_LAT, GEO_LON, DATE and chosen raw columns."""
    df = _gridded(prepare(name, raw, profile), profile, raw.columns, list(extra))
    return df.select("GEO_INDEX", "x", "y", "GEO_LAT", "GEO_LON", "DATE", *[_col(c) for c in extra])
