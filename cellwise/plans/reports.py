"""Reports over cleaned and raw event tables.

Every report is one or two aggregations with map-side partial aggregation, so
a skewed key (a placeholder address holding a tenth of all crimes, a dominant
category) reaches its reducer as one partial row per map task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwise.config import COUNT_COLUMN, FEES, SOURCES, Profile
from cellwise.functions.dates import parse_us_12h
from cellwise.functions.grid import within_box
from cellwise.functions.values import extract_coordinates, money_error, norm_label, parse_money, strip_blanks, to_double
from cellwise.operators.cells import aggregate_cells
from cellwise.operators.clusters import connected_components
from cellwise.operators.dedup import duplicate_groups, latest_per_key
from cellwise.operators.series import cells_by_label, counts_around_days, sums_by_label
from cellwise.plans import cleaning
from cellwise.sources.raw import RawTables

SOURCE_ORDER = ("permits", "crimes", "violations", "issues")


def _row_id(df: DataFrame) -> F.Column:
    return F.col(f"`{df.columns[0]}`").cast("string")


def unified_events(raw: RawTables, profile: Profile) -> DataFrame:
    """The four cleaned sources stacked: ``source, GEO_INDEX, GEO_LAT, GEO_LON, DATE``."""
    parts = [cleaning.kept_rows(n, raw.get(n), profile)
             .select(F.lit(n).alias("source"), "GEO_INDEX", "GEO_LAT", "GEO_LON", "DATE")
             for n in SOURCE_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def labelled_cells(raw: DataFrame, name: str, profile: Profile, label: str, count_as: str,
                   normalise: bool = True) -> DataFrame:
    """Cleaned rows of one source counted per cell and label (trimmed and upper-cased by default)."""
    rows = cleaning.kept_rows(name, raw, profile, extra=(label,))
    lab = norm_label(F.col(f"`{label}`")) if normalise else strip_blanks(F.col(f"`{label}`"))
    return rows.groupBy("GEO_INDEX", lab.alias(label)).agg(F.count(F.lit(1)).alias(count_as))


def monthly_cell_counts(events: DataFrame) -> DataFrame:
    month = F.trunc(F.col("DATE").cast("date"), "month")
    return events.groupBy("source", "GEO_INDEX", month.alias("month")).agg(F.count(F.lit(1)).alias("events"))


def all_source_cells(events: DataFrame) -> DataFrame:
    """One row per active cell with all four counts: one conditional aggregation, no outer joins."""
    return events.groupBy("GEO_INDEX").agg(*[
        F.count(F.when(F.col("source") == n, 1)).alias(COUNT_COLUMN[n])
        for n in ("permits", "crimes", "issues", "violations")])


def point_density(events: DataFrame, width: float = 0.004, height: float = 0.002) -> DataFrame:
    return events.groupBy(
        "source",
        F.floor(F.col("GEO_LON") / F.lit(float(width))).cast("long").alias("lon_bin"),
        F.floor(F.col("GEO_LAT") / F.lit(float(height))).cast("long").alias("lat_bin"),
    ).agg(F.count(F.lit(1)).alias("points"))


def top_cells(cells: DataFrame, count_column: str, n: int = 100) -> DataFrame:
    """The ``n`` cells with the highest count (ties by smaller cell id), numbered by ``rank``.

    The limit runs as a per-partition top-n and a merge of at most ``n`` rows per
    partition; only those ``n`` rows are then numbered.
    """
    order = [F.col(count_column).desc(), F.col("GEO_INDEX").asc()]
    top = cells.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select("rank", *cells.columns)


def shared_positions(crimes_clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Exact positions holding at least ``min_share`` of all cleaned crimes."""
    total = crimes_clean.agg(F.count(F.lit(1)))
    grouped = crimes_clean.groupBy("GEO_LAT", "GEO_LON").agg(
        F.min("GEO_INDEX").alias("GEO_INDEX"), F.count(F.lit(1)).alias("rows"))
    n = total.scalar()
    return (grouped.where(F.col("rows") >= F.lit(min_share) * n)
            .select("GEO_LAT", "GEO_LON", "GEO_INDEX", "rows", (F.col("rows") / n).alias("share")))


def permit_use_summary(raw_permits: DataFrame, profile: Profile) -> DataFrame:
    df = cleaning.clean_permits(raw_permits, profile.with_(keep_raw_columns=False), extra=("LEGAL_USE",))
    return df.groupBy(strip_blanks(F.col("LEGAL_USE")).alias("LEGAL_USE")).agg(
        F.count(F.lit(1)).alias("permits"),
        F.countDistinct("GEO_INDEX").alias("cells"),
        F.sum("PARCEL_SIZE").alias("PARCEL_SIZE"),
        F.sum("PARCEL_GROUND_AREA").alias("PARCEL_GROUND_AREA"),
    )


def violation_fee_summary(raw_violations: DataFrame, profile: Profile) -> DataFrame:
    """Tickets and fee totals per violation code (trimmed) and calendar year of the ticket."""
    df = cleaning.clean_violations(raw_violations, profile.with_(keep_raw_columns=False), extra=("ViolationCode",))
    return df.groupBy(strip_blanks(F.col("ViolationCode")).alias("ViolationCode"),
                      F.year("DATE").alias("year")).agg(
        F.count(F.lit(1)).alias("tickets"), *[F.sum(f).alias(f) for f in FEES])


def fee_quantiles(raw_violations: DataFrame, profile: Profile, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of judgment amounts per violation code, from a quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group, so a code with a
    third of all tickets costs no more memory than a rare one; with the default
    accuracy the rank error is at most ``n / 10000``.
    """
    df = cleaning.clean_violations(raw_violations, profile.with_(keep_raw_columns=False), extra=("ViolationCode",))
    q = F.percentile_approx("JudgmentAmt", [0.5, 0.9], accuracy)
    agg = df.groupBy(strip_blanks(F.col("ViolationCode")).alias("ViolationCode")).agg(
        F.count(F.lit(1)).alias("tickets"), q.alias("_q"))
    return agg.select("ViolationCode", "tickets", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90"))


def cell_count_quantiles(cells: dict[str, DataFrame], qs: Sequence[float] = (0.5, 0.9, 0.99),
                         accuracy: int = 10000) -> DataFrame:
    parts = []
    for n in ("permits", "crimes", "issues", "violations"):
        agg = cells[n].agg(F.percentile_approx(COUNT_COLUMN[n], list(qs), accuracy).alias("_v"))
        parts.append(agg.select(F.lit(n).alias("source"), F.posexplode("_v").alias("_i", "value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    q = F.element_at(F.array(*[F.lit(float(x)) for x in qs]), F.col("_i") + 1)
    return out.select("source", q.alias("q"), F.col("value").cast("long").alias("value"))


def distinct_cells_by_month(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cells per source and month (relative standard error ``rsd``)."""
    month = F.trunc(F.col("DATE").cast("date"), "month")
    return events.groupBy("source", month.alias("month")).agg(
        F.approx_count_distinct("GEO_INDEX", rsd).alias("cells"))


def heavy_cells(crimes_clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Cells holding at least ``share`` of all cleaned crimes.

    Counting per cell is one partially aggregated shuffle of at most one row
    per cell and map task, so the counts here are exact; exact counts meet any
    heavy-hitter error bound.
    """
    cells = crimes_clean.groupBy("GEO_INDEX").agg(F.count(F.lit(1)).alias("CRIMES_est"))
    n = crimes_clean.agg(F.count(F.lit(1))).scalar()
    return cells.where(F.col("CRIMES_est") >= F.lit(share) * n)


def dense_clusters(crime_rows: DataFrame, min_crimes: int = 20) -> DataFrame:
    """Connected groups of adjacent dense cells (8-neighbourhood on the integer grid)."""
    cells = crime_rows.groupBy("GEO_INDEX").agg(
        F.count(F.lit(1)).alias("CRIMES"), F.min("x").alias("x"), F.min("y").alias("y"))
    dense = cells.where(F.col("CRIMES") >= min_crimes)
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)])
    probes = dense.select(F.col("GEO_INDEX").alias("src"), "x", "y", F.explode(offsets).alias("o")).select(
        "src", (F.col("x") + F.col("o.dx")).alias("x"), (F.col("y") + F.col("o.dy")).alias("y"))
    targets = dense.select(F.col("GEO_INDEX").alias("dst"), "x", "y")
    edges = probes.join(targets, ["x", "y"]).select("src", "dst")
    comp = connected_components(dense.select(F.col("GEO_INDEX").alias("id")), edges)
    members = dense.join(comp.withColumnRenamed("id", "GEO_INDEX"), "GEO_INDEX")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_cells"),
                                             F.sum("CRIMES").alias("cluster_crimes"))
    return members.join(sizes, "component").select(
        "GEO_INDEX", F.col("component").alias("cluster"), "cluster_cells", "cluster_crimes")


# ---------------------------------------------------------------- raw-row reports

def parse_addresses(raw: RawTables) -> DataFrame:
    parts = []
    for name, col in (("permits", "site_location"), ("violations", "ViolationAddress")):
        df = raw.get(name)
        lat, lon = extract_coordinates(F.col(col))
        parts.append(df.select(F.lit(name).alias("source"), _row_id(df).alias("row_id"),
                               lat.alias("GEO_LAT"), lon.alias("GEO_LON")))
    return parts[0].unionByName(parts[1])


def parse_fee_amounts(raw_violations: DataFrame) -> DataFrame:
    bad = F.lit(False)
    for f in FEES:
        bad = bad | money_error(F.col(f))
    return raw_violations.select(F.col("TicketID"), *[parse_money(F.col(f)).alias(f) for f in FEES],
                                 bad.alias("fee_error"))


def parse_event_dates(raw: RawTables, profile: Profile) -> DataFrame:
    """The event date of every raw row as the profile's cleaning reads it, without any window."""
    parts = []
    for name in SOURCE_ORDER:
        df = cleaning.prepare(name, raw.get(name), profile)
        col = SOURCES[name].date_column
        parts.append(df.select(F.lit(name).alias("source"), _row_id(raw.get(name)).alias("row_id"),
                               F.col(col).alias("raw"), F.col(cleaning.DATE).alias("DATE")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejection_reasons(raw: RawTables, profile: Profile) -> DataFrame:
    """``source, row_id, reason`` for every raw row; kept rows have reason ``kept``."""
    parts = []
    for name in SOURCE_ORDER:
        df = cleaning.prepare(name, raw.get(name), profile)
        parts.append(df.select(F.lit(name).alias("source"), _row_id(raw.get(name)).alias("row_id"),
                               F.coalesce(F.col(cleaning.REASON), F.lit("kept")).alias("reason")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_quality_report(raw: RawTables, profile: Profile) -> DataFrame:
    return rejection_reasons(raw, profile).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows"))


def quarantine_rows(raw: RawTables, profile: Profile) -> DataFrame:
    return rejection_reasons(raw, profile).where(F.col("reason") != "kept")


def validate_raw_inputs(raw: RawTables) -> DataFrame:
    """``table, column, present, rows, nulls`` for every column the cleaning needs.

    One single-pass aggregate per table; a column that is missing, or not of
    its expected type, is reported as absent with 0 nulls.
    """
    parts = []
    for name in SOURCE_ORDER:
        df = raw.get(name)
        types = dict(df.dtypes)
        need = cleaning.REQUIRED_COLUMNS[name]
        present = {c: types.get(c) == cleaning.column_type(c) for c in need}
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(need) if present[c]]
        agg = df.agg(*aggs)
        entries = [F.struct(F.lit(c).alias("column"), F.lit(present[c]).alias("present"),
                            (F.col(f"_n{i}") if present[c] else F.lit(0).cast("long")).alias("nulls"))
                   for i, c in enumerate(need)]
        parts.append(agg.select(F.lit(SOURCES[name].table).alias("table"), F.col("_rows").alias("rows"),
                                F.explode(F.array(*entries)).alias("_e")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table", F.col("_e.column").alias("column"), F.col("_e.present").alias("present"),
                      "rows", F.col("_e.nulls").alias("nulls"))


def duplicate_event_report(raw: RawTables) -> DataFrame:
    parts = [duplicate_groups(raw.get(n)).select(F.lit(n).alias("source"), "row_id", "copies")
             for n in SOURCE_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- service-request state

def update_order(df: DataFrame):
    """Ordering of service-request versions: parsed update time, unparsable below all, then text."""
    t = parse_us_12h(F.col("ticket_last_updated_date_time"))
    return [t.isNotNull(), t, F.col("ticket_last_updated_date_time")]


def latest_service_requests(raw_issues: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The newest state of each ticket; ``columns`` limits what is read and carried to those of use."""
    rows = raw_issues.select("ticket_id", "ticket_last_updated_date_time", *columns) if columns else raw_issues
    return latest_per_key(rows, ["ticket_id"], update_order(rows))


def open_ticket_backlog(latest: DataFrame) -> DataFrame:
    return (latest.where(F.col("ticket_status").isin("Open", "Acknowledged"))
            .groupBy(norm_label(F.col("issue_type")).alias("issue_type"), "ticket_status")
            .agg(F.count(F.lit(1)).alias("tickets")))


def issue_response_times(latest: DataFrame) -> DataFrame:
    created = parse_us_12h(F.col("ticket_created_date_time"))
    acked = parse_us_12h(F.col("acknowledged_at"))
    # Whole seconds are summed exactly; hours come from one division at the end.
    seconds = F.timestamp_diff("SECOND", created, acked)
    rows = latest.select(norm_label(F.col("issue_type")).alias("issue_type"), seconds.alias("seconds"))
    return (rows.where(F.col("seconds").isNotNull()).groupBy("issue_type")
            .agg(F.count(F.lit(1)).alias("tickets"), (F.avg("seconds") / F.lit(3600.0)).alias("mean_hours"),
                 (F.max("seconds") / F.lit(3600.0)).alias("max_hours")))


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of exports into a ticket table: per ticket, the newest state wins."""
    rows = batch if current is None else current.unionByName(batch)
    return latest_service_requests(rows)


def crimes_by_category(raw_crimes: DataFrame, permit_cells: DataFrame, profile: Profile) -> DataFrame:
    """Nearby crimes per permit cell and category, from one pass over the crimes."""
    rows = cleaning.kept_rows("crimes", raw_crimes, profile, extra=("CATEGORY",))
    anchors = permit_cells.select(F.col("GEO_INDEX").alias("key"), F.col("GEO_LAT").alias("lat"), F.col("GEO_LON").alias("lon"))
    sums = sums_by_label(anchors, cells_by_label(rows, norm_label(F.col("CATEGORY"))), profile.reach)
    return sums.select(F.col("key").alias("GEO_INDEX"), F.col("label").alias("CATEGORY"), F.col("total").alias("CRIMES"))


def crimes_before_after(permits: DataFrame, crimes: DataFrame, profile: Profile, first: dt.datetime,
                        last: dt.datetime, days: int = 365) -> DataFrame:
    """Nearby crimes in the ``days`` before and after every permit dated from ``first`` to ``last``.

    Permits are dated to the day.  Those of one cell and day share their counts; a permit
    number that occurs more than once gives one row.
    """
    day = F.date_diff(F.to_date("DATE"), F.lit(profile.start.date()))
    dated = (permits.where(F.col("DATE").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")))
             .select("PERMIT_NO", "GEO_INDEX", "DATE").dropDuplicates(["PERMIT_NO"]).withColumn("day", day))
    # The box lies around the mean position of all permits of the cell, dated in the period or not.
    anchors = dated.select("GEO_INDEX", "day").distinct().join(aggregate_cells(permits, "PERMITS"), "GEO_INDEX").select(
        F.col("GEO_INDEX").alias("key"), "day", F.col("GEO_LAT").alias("lat"), F.col("GEO_LON").alias("lon"))
    counts = counts_around_days(anchors, cells_by_label(crimes, day), profile.reach, profile.n_days, days)
    return dated.join(counts.withColumnRenamed("key", "GEO_INDEX"), ["GEO_INDEX", "day"]).select(
        "PERMIT_NO", "GEO_INDEX", "DATE", F.col("before").alias("crimes_before"), F.col("after").alias("crimes_after"))


def _address(name: str) -> F.Column:
    """The address of a raw row in capitals with single spaces; null if there is none."""
    text = {"permits": F.col("SITE_ADDRESS"), "crimes": F.col("ADDRESS"), "issues": F.col("address"),
            "violations": F.concat("ViolationStreetNumber", F.lit(" "), "ViolationStreetName")}[name]
    return F.nullif(strip_blanks(F.regexp_replace(F.upper(text), r"\s+", " ")), F.lit(""))


def _position(name: str) -> tuple[F.Column, F.Column]:
    """Latitude and longitude of a raw row; null if missing or no numbers."""
    if name in ("permits", "violations"):
        return extract_coordinates(F.col("site_location" if name == "permits" else "ViolationAddress"))
    return tuple(to_double(F.col(c)) for c in (("LAT", "LON") if name == "crimes" else ("lat", "lng")))


def recovered_positions(raw: RawTables, profile: Profile) -> DataFrame:
    """``source, row_id, address, GEO_LAT, GEO_LON`` for every raw row without coordinates.

    It gets the position that most rows of any source with its address have, if they lie in the study box; of equally
    frequent ones the southernmost, then the westernmost.  Without such a row, or without an address, it stays null.
    """
    rows = None
    for name in SOURCE_ORDER:
        lat, lon = _position(name)
        part = raw.get(name).select(F.lit(name).alias("source"), _row_id(raw.get(name)).alias("row_id"), _address(name).alias("address"),
                                    lat.alias("GEO_LAT"), lon.alias("GEO_LON"))
        rows = part if rows is None else rows.unionByName(part)
    missing = F.col("GEO_LAT").isNull() | F.col("GEO_LON").isNull() | ((F.col("GEO_LAT") == 0) & (F.col("GEO_LON") == 0))
    known = (rows.where(~missing & within_box(F.col("GEO_LAT"), F.col("GEO_LON"), profile.grid.box) & F.col("address").isNotNull())
             .groupBy("address", "GEO_LAT", "GEO_LON").agg(F.count(F.lit(1)).alias("n")))
    best = known.groupBy("address").agg(F.min(F.struct((-F.col("n")).alias("n"), "GEO_LAT", "GEO_LON")).alias("at"))
    unplaced = rows.where(missing).select("source", "row_id", "address")
    # Rows without an address can't find a position and don't take part in the join, where they would meet in one task.
    found = unplaced.where("address is not null").join(best, "address", "left").select("source", "row_id", "address", "at.GEO_LAT", "at.GEO_LON")
    nowhere = [F.lit(None).cast("double").alias(c) for c in ("GEO_LAT", "GEO_LON")]
    return found.unionByName(unplaced.where("address is null").select("*", *nowhere))


def property_history(raw: RawTables, profile: Profile) -> DataFrame:
    """Permits, violation tickets and service requests of every address, whatever its case and spacing.

    Rows without an address are left out.  Each number counts once per
    address, so the copies are merged before an address is brought together.
    """
    rows = None
    for name in ("permits", "issues", "violations"):
        part = cleaning.prepare(name, raw.get(name), profile).select(
            _address(name).alias("address"), F.lit(name).alias("source"),
            F.col(SOURCES[name].id_column).cast("string").alias("id"), F.col(cleaning.DATE).alias("date"))
        rows = part if rows is None else rows.unionByName(part)
    once = rows.where(F.col("address").isNotNull()).groupBy("address", "source", "id").agg(F.min("date").alias("date"))

    def of(name: str, column: str):
        return F.when(F.col("source") == name, F.col(column))

    return once.groupBy("address").agg(
        F.count(of("permits", "id")).alias("permits"), F.count(of("violations", "id")).alias("tickets"),
        F.count(of("issues", "id")).alias("requests"), F.min(of("violations", "date")).alias("first_ticket"),
        F.min(of("permits", "date")).alias("first_permit"))
