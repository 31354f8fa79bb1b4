"""DuckDB statements that state what the cleaning and neighbourhood jobs return.

They are written independently of the Spark plans (brute-force correlated
range sums instead of the bucketed join, ``strptime`` instead of positional
date assembly) so that tests can compare the two.  ``with_clean_tables``
prefixes a final ``SELECT`` with the cleaned tables, cell tables and the
feature table of a profile as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

from cellwise.config import FEES, Profile, Reach

_TEMPLATE = (Path(__file__).with_name("clean_tables.sql")).read_text()

_SHAPE_12H = r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)"


def _guarded(col: str, shape: str, fmt: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{shape}') THEN try_strptime({col}, '{fmt}') END"


def event_time_sql(col: str, lenient: bool) -> str:
    strict = _guarded(col, _SHAPE_12H, "%m/%d/%Y %I:%M:%S %p")
    if not lenient:
        return strict
    return ("coalesce(" + ", ".join([
        strict,
        _guarded(col, r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}", "%m/%d/%Y %H:%M:%S"),
        _guarded(col, r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y"),
        _guarded(col, r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
    ]) + ")")


def cell_id_sql(profile: Profile, lat: str = "_lat", lon: str = "_lon") -> str:
    g = profile.grid
    if g.mode == "origin":
        x = f"CAST(floor(({lon} - ({g.box.west!r})) / {g.dlon!r}) AS BIGINT)"
        y = f"CAST(floor(({lat} - {g.box.south!r}) / {g.dlat!r}) AS BIGINT)"
    else:
        x = f"CAST(trunc(({lon} - {g.dlon!r}) / {g.dlon!r}) AS BIGINT)"
        y = f"CAST(trunc(({lat} - {g.dlat!r}) / {g.dlat!r}) AS BIGINT)"
    return f"({x} + {y} * {g.stride})"


def render_clean_tables(profile: Profile, reach: Reach | None = None, extra_kept: str = "") -> str:
    reach = reach or profile.reach
    b = profile.grid.box
    kept = (f"_date IS NOT NULL AND _lat IS NOT NULL AND _lon IS NOT NULL"
            f" AND _lat > {b.south!r} AND _lat < {b.north!r} AND _lon > ({b.west!r}) AND _lon < ({b.east!r})"
            f" AND _date >= TIMESTAMP '{profile.start:%Y-%m-%d %H:%M:%S}'"
            f" AND _date <= TIMESTAMP '{profile.end:%Y-%m-%d %H:%M:%S}' AND NOT _bad{extra_kept}")
    missing = "false"
    if not profile.zero_fill_fees:
        missing = "(" + " OR ".join([f"{f} IS NULL" for f in FEES] + ["ViolationCode IS NULL"]) + ")"
    values = {
        "crime_date": event_time_sql("INCIDENTDATE", profile.lenient_dates),
        "violation_date": event_time_sql("TicketIssuedDT", profile.lenient_dates),
        "issue_date": event_time_sql("acknowledged_at", profile.lenient_dates),
        "violation_missing": missing,
        "kept": kept,
        "cell_id": cell_id_sql(profile),
        "south": repr(reach.south), "north": repr(reach.north),
        "west": repr(reach.west), "east": repr(reach.east),
    }
    for f in FEES:
        values[f"fee_{f}"] = f"coalesce(_{f}, CAST(0 AS DECIMAL(18,2)))" if profile.zero_fill_fees else f"_{f}"
    out = _TEMPLATE
    for k, v in values.items():
        out = out.replace(f"@{k}@", v)
    return "\n".join(line for line in out.splitlines() if not line.lstrip().startswith("--"))


def with_clean_tables(profile: Profile, select: str, reach: Reach | None = None) -> str:
    return "WITH " + render_clean_tables(profile, reach) + "\n" + select


def _box_sql(profile: Profile) -> str:
    b = profile.grid.box
    return f"(_lat > {b.south!r} AND _lat < {b.north!r} AND _lon > ({b.west!r}) AND _lon < ({b.east!r}))"


def _window_sql(profile: Profile) -> str:
    return (f"(_date >= TIMESTAMP '{profile.start:%Y-%m-%d %H:%M:%S}'"
            f" AND _date <= TIMESTAMP '{profile.end:%Y-%m-%d %H:%M:%S}')")


def reason_sql(profile: Profile, missing: str = "false") -> str:
    return (f"CASE WHEN _date IS NULL THEN 'bad_date' WHEN _lat IS NULL OR _lon IS NULL THEN 'no_position'"
            f" WHEN NOT {_box_sql(profile)} THEN 'outside_box' WHEN NOT {_window_sql(profile)} THEN 'outside_window'"
            f" WHEN _bad THEN 'bad_amount' WHEN {missing} THEN 'missing_value' ELSE 'kept' END")


_SOURCES_UNION = """
    SELECT 'permits' AS source, GEO_INDEX, GEO_LAT, GEO_LON, DATE FROM clean_permits
    UNION ALL SELECT 'crimes', GEO_INDEX, GEO_LAT, GEO_LON, DATE FROM clean_crimes
    UNION ALL SELECT 'violations', GEO_INDEX, GEO_LAT, GEO_LON, DATE FROM clean_violations
    UNION ALL SELECT 'issues', GEO_INDEX, GEO_LAT, GEO_LON, DATE FROM clean_issues"""


def _in_box(profile: Profile, reach: Reach | None = None) -> str:
    r = reach or profile.reach
    return (f"s.GEO_LAT > a.GEO_LAT - {r.south!r} AND s.GEO_LAT < a.GEO_LAT + {r.north!r}"
            f" AND s.GEO_LON > a.GEO_LON - {r.west!r} AND s.GEO_LON < a.GEO_LON + {r.east!r}")


def oracle_statements() -> dict[str, str]:
    """DuckDB statements, over views named after the raw tables, for the exactly stated jobs."""
    from cellwise.config import NOTEBOOK, SCRIPT, GridSpec

    nb, sc = NOTEBOOK, SCRIPT

    def w(select: str, profile: Profile = nb, reach: Reach | None = None) -> str:
        return with_clean_tables(profile, select, reach)

    sx = f"CAST(trunc((_lon - {sc.grid.dlon!r}) / {sc.grid.dlon!r}) AS BIGINT)"
    sy = f"CAST(trunc((_lat - {sc.grid.dlat!r}) / {sc.grid.dlat!r}) AS BIGINT)"
    script_tail = f"{sx} AS x, {sy} AS y, {cell_id_sql(sc)} AS GEO_INDEX"
    reasons = {
        "permits": ("p_parsed", "PERMIT_NO", "PERMIT_APPLIED", "false"),
        "crimes": ("c_parsed", "CAST(ROWNUM AS VARCHAR)", "INCIDENTDATE", "false"),
        "violations": ("v_checked", "CAST(TicketID AS VARCHAR)", "TicketIssuedDT", "false"),
        "issues": ("i_parsed", "CAST(ticket_id AS VARCHAR)", "acknowledged_at", "false"),
    }
    reason_union = " UNION ALL ".join(
        f"SELECT '{s}' AS source, {rid} AS row_id, {reason_sql(nb, miss)} AS reason FROM {cte}"
        for s, (cte, rid, _, miss) in reasons.items())
    latest = """latest AS (
        SELECT * EXCLUDE (_t, _rk) FROM (
            SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY (_t IS NOT NULL) DESC, _t DESC,
                   ticket_last_updated_date_time DESC) AS _rk
            FROM (SELECT *, CASE WHEN regexp_full_match(ticket_last_updated_date_time,
                   '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}:\\d{2} (AM|PM)')
                   THEN try_strptime(ticket_last_updated_date_time, '%m/%d/%Y %I:%M:%S %p') END AS _t
                  FROM service_requests)) WHERE _rk = 1)"""
    out = {
        "clean_permits": w("SELECT * FROM clean_permits"),
        "clean_crimes": w("SELECT * FROM clean_crimes"),
        "clean_violations": w("SELECT * EXCLUDE (ViolationCode) FROM clean_violations"),
        "clean_issues": w("SELECT * FROM clean_issues"),
        "clean_permits_script": w(
            "SELECT * EXCLUDE (_date, _lat, _lon, _ps, _pg, _bad) REPLACE (_ps AS PARCEL_SIZE, "
            f"_pg AS PARCEL_GROUND_AREA), _date AS DATE, _lat AS GEO_LAT, _lon AS GEO_LON, {script_tail} "
            "FROM p_kept", sc),
        "clean_crimes_script": w(
            "SELECT * EXCLUDE (_date, _lat, _lon, _bad), _lon AS GEO_LON, _lat AS GEO_LAT, _date AS DATE, "
            f"{script_tail} FROM c_kept", sc),
        "clean_violations_script": w(
            f"SELECT ViolationCode AS VIOLATIONS, _date AS DATE, _lat AS GEO_LAT, _lon AS GEO_LON, "
            + ", ".join(f"_{f} AS {f}" for f in FEES) + f", {script_tail} FROM v_kept", sc),
        "clean_issues_script": w(
            "SELECT * EXCLUDE (_date, _lat, _lon, _bad), _date AS DATE, _lat AS GEO_LAT, _lon AS GEO_LON, "
            f"{script_tail} FROM i_kept", sc),
        "permit_cells": w("SELECT * FROM permit_cells"),
        "crime_cells": w("SELECT * FROM crime_cells"),
        "issue_cells": w("SELECT * FROM issue_cells"),
        "violation_cells": w("SELECT * FROM violation_cells"),
        "neighbourhood_crimes": w("SELECT GEO_INDEX, CRIMES FROM neighbourhood"),
        "neighbourhood_issues": w("SELECT GEO_INDEX, ISSUES FROM neighbourhood"),
        "neighbourhood_violations": w("SELECT GEO_INDEX, VIOLATIONS FROM neighbourhood"),
        "feature_table": w("SELECT * FROM feature_table"),
        "feature_export": w("SELECT * FROM feature_table"),
        "feature_table_script": w("SELECT * FROM feature_table", sc),
        "feature_table_symmetric": w("SELECT * FROM feature_table", nb, Reach.around(nb.grid, 25, True)),
        "feature_table_origin_grid": w("SELECT * FROM feature_table",
                                       nb.with_(grid=GridSpec(tile=30, mode="origin"))),
        "preview_feature_table": w("SELECT * FROM feature_table ORDER BY GEO_INDEX LIMIT 5"),
        "unified_events": w(_SOURCES_UNION),
        "monthly_cell_counts": w(
            f"SELECT source, GEO_INDEX, CAST(date_trunc('month', DATE) AS DATE) AS month, "
            f"CAST(count(*) AS BIGINT) AS events FROM ({_SOURCES_UNION}) GROUP BY ALL"),
        "all_source_cells": w(
            "SELECT GEO_INDEX, " + ", ".join(
                f"CAST(count(*) FILTER (WHERE source = '{s}') AS BIGINT) AS {c}"
                for s, c in (("permits", "PERMITS"), ("crimes", "CRIMES"), ("issues", "ISSUES"),
                             ("violations", "VIOLATIONS"))) + f" FROM ({_SOURCES_UNION}) GROUP BY GEO_INDEX"),
        "point_density": w(
            "SELECT source, CAST(floor(GEO_LON / 0.004) AS BIGINT) AS lon_bin, "
            "CAST(floor(GEO_LAT / 0.002) AS BIGINT) AS lat_bin, CAST(count(*) AS BIGINT) AS points "
            f"FROM ({_SOURCES_UNION}) GROUP BY ALL"),
        "crime_category_cells": w("SELECT GEO_INDEX, upper(trim(CATEGORY)) AS CATEGORY, "
                                  "CAST(count(*) AS BIGINT) AS CRIMES FROM clean_crimes GROUP BY ALL"),
        "issue_type_cells": w("SELECT GEO_INDEX, upper(trim(issue_type)) AS issue_type, "
                              "CAST(count(*) AS BIGINT) AS ISSUES FROM clean_issues GROUP BY ALL"),
        "violation_code_cells": w("SELECT GEO_INDEX, trim(ViolationCode) AS ViolationCode, "
                                  "CAST(count(*) AS BIGINT) AS VIOLATIONS FROM clean_violations GROUP BY ALL"),
        "top_crime_cells": w("SELECT CAST(row_number() OVER (ORDER BY CRIMES DESC, GEO_INDEX) AS BIGINT) AS rank, * "
                             "FROM crime_cells ORDER BY CRIMES DESC, GEO_INDEX LIMIT 100"),
        "tile_size_sweep": " UNION ALL ".join(
            f"SELECT * FROM (WITH {render_clean_tables(nb.with_(grid=GridSpec(tile=t)))} SELECT {t} AS tile, "
            "CAST(count(*) AS BIGINT) AS cells, CAST(sum(PERMITS) AS BIGINT) AS permits, "
            "CAST(sum(CRIMES) AS BIGINT) AS crimes, CAST(sum(ISSUES) AS BIGINT) AS issues, "
            "CAST(sum(VIOLATIONS) AS BIGINT) AS violations FROM feature_table)" for t in (25, 30, 50, 100)),
        "yearly_feature_tables": " UNION ALL ".join(
            f"SELECT * FROM (WITH {render_clean_tables(nb, extra_kept=f' AND year(_date) = {y}')} "
            f"SELECT {y} AS year, * FROM feature_table)" for y in range(2013, 2017)),
        "validate_raw_inputs": " UNION ALL ".join(
            f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", true AS present, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) - count({c}) AS BIGINT) AS nulls FROM {t}"
            for t, cols in (("demolition_permits", ("PERMIT_APPLIED", "PARCEL_SIZE", "PARCEL_GROUND_AREA",
                                                    "site_location")),
                            ("crime_incidents", ("LAT", "LON", "INCIDENTDATE", "CATEGORY")),
                            ("blight_violations", ("TicketID", "TicketIssuedDT", "ViolationAddress", "ViolationCode",
                                                   *FEES)),
                            ("service_requests", ("issue_type", "acknowledged_at", "lat", "lng")))
            for c in cols),
        "shared_position_report": w(
            "SELECT GEO_LAT, GEO_LON, min(GEO_INDEX) AS GEO_INDEX, CAST(count(*) AS BIGINT) AS rows, "
            "count(*) / (SELECT count(*) FROM clean_crimes) AS share FROM clean_crimes GROUP BY GEO_LAT, GEO_LON "
            "HAVING count(*) >= 0.01 * (SELECT count(*) FROM clean_crimes)"),
        "permit_use_summary": w(
            f"SELECT trim(LEGAL_USE) AS LEGAL_USE, CAST(count(*) AS BIGINT) AS permits, "
            f"CAST(count(DISTINCT {cell_id_sql(nb)}) AS BIGINT) AS cells, sum(_ps) AS PARCEL_SIZE, "
            f"sum(_pg) AS PARCEL_GROUND_AREA FROM p_kept GROUP BY ALL"),
        "violation_fee_summary": w(
            "SELECT trim(ViolationCode) AS ViolationCode, year(DATE) AS year, CAST(count(*) AS BIGINT) AS tickets, "
            + ", ".join(f"sum({f}) AS {f}" for f in FEES) + " FROM clean_violations GROUP BY ALL"),
        "neighbourhood_fee_totals": w(
            "SELECT a.GEO_INDEX, " + ", ".join(
                f"(SELECT CAST(coalesce(sum(s.{f}), 0) AS DECIMAL(38,2)) FROM violation_cells s WHERE {_in_box(nb)}) "
                f"AS {f}" for f in FEES) + " FROM permit_cells a"),
        "neighbourhood_crime_categories": w(
            "SELECT a.GEO_INDEX, s.CATEGORY, CAST(sum(s.n) AS BIGINT) AS CRIMES FROM permit_cells a JOIN ("
            "SELECT k.GEO_INDEX, k.CATEGORY, k.n, c.GEO_LAT, c.GEO_LON FROM (SELECT GEO_INDEX, "
            "upper(trim(CATEGORY)) AS CATEGORY, count(*) AS n FROM clean_crimes GROUP BY ALL) k "
            f"JOIN crime_cells c USING (GEO_INDEX)) s ON {_in_box(nb)} GROUP BY a.GEO_INDEX, s.CATEGORY"),
        "anchor_neighbour_pairs": w(
            "SELECT a.GEO_INDEX, s.source, s.cell, s.events FROM permit_cells a JOIN ("
            "SELECT 'crimes' AS source, GEO_INDEX AS cell, GEO_LAT, GEO_LON, CRIMES AS events FROM crime_cells "
            "UNION ALL SELECT 'issues', GEO_INDEX, GEO_LAT, GEO_LON, ISSUES FROM issue_cells "
            "UNION ALL SELECT 'violations', GEO_INDEX, GEO_LAT, GEO_LON, VIOLATIONS FROM violation_cells) s "
            f"ON {_in_box(nb)}"),
        "reach_factor_sweep": w(
            "SELECT f.factor, a.GEO_INDEX, " + ", ".join(
                f"CAST((SELECT coalesce(sum(s.{c}), 0) FROM {t} s WHERE "
                f"s.GEO_LAT > a.GEO_LAT - {nb.grid.dlat!r} * (f.factor + 0.5) "
                f"AND s.GEO_LAT < a.GEO_LAT + {nb.grid.dlat!r} * (f.factor + 0.5) "
                f"AND s.GEO_LON > a.GEO_LON - {nb.grid.dlat!r} * (f.factor + 0.5) "
                f"AND s.GEO_LON < a.GEO_LON + {nb.grid.dlon!r} * (f.factor + 0.5)) AS BIGINT) AS {c}"
                for c, t in (("CRIMES", "crime_cells"), ("ISSUES", "issue_cells"),
                             ("VIOLATIONS", "violation_cells")))
            + " FROM permit_cells a, (SELECT CAST(unnest([5, 10, 25, 50]) AS INTEGER) AS factor) f"),
        "parse_addresses": (
            "SELECT 'permits' AS source, PERMIT_NO AS row_id, "
            "CAST(NULLIF(regexp_extract(site_location, '(\\d+\\.\\d+),\\s(-\\d+\\.\\d+)', 1), '') AS DOUBLE) AS GEO_LAT, "
            "CAST(NULLIF(regexp_extract(site_location, '(\\d+\\.\\d+),\\s(-\\d+\\.\\d+)', 2), '') AS DOUBLE) AS GEO_LON "
            "FROM demolition_permits UNION ALL "
            "SELECT 'violations', CAST(TicketID AS VARCHAR), "
            "CAST(NULLIF(regexp_extract(ViolationAddress, '(\\d+\\.\\d+),\\s(-\\d+\\.\\d+)', 1), '') AS DOUBLE), "
            "CAST(NULLIF(regexp_extract(ViolationAddress, '(\\d+\\.\\d+),\\s(-\\d+\\.\\d+)', 2), '') AS DOUBLE) "
            "FROM blight_violations"),
        "parse_fee_amounts": (
            "SELECT TicketID, " + ", ".join(f"try_cast(replace({f}, '$', '') AS DECIMAL(18,2)) AS {f}" for f in FEES)
            + ", (" + " OR ".join(f"({f} IS NOT NULL AND try_cast(replace({f}, '$', '') AS DECIMAL(18,2)) IS NULL)"
                                  for f in FEES) + ") AS fee_error FROM blight_violations"),
        "parse_event_dates": w(" UNION ALL ".join(
            f"SELECT '{s}' AS source, {rid} AS row_id, {raw} AS raw, _date AS DATE FROM {cte}"
            for s, (cte, rid, raw, _) in reasons.items())),
        "load_quality_report": w(
            f"SELECT source, reason, CAST(count(*) AS BIGINT) AS rows FROM ({reason_union}) GROUP BY ALL"),
        "quarantine_rejected_rows": w(f"SELECT * FROM ({reason_union}) WHERE reason <> 'kept'"),
        "latest_service_requests": f"WITH {latest} SELECT * FROM latest",
        "upsert_service_requests": f"WITH {latest} SELECT * FROM latest",
        "open_ticket_backlog": (
            f"WITH {latest} SELECT upper(trim(issue_type)) AS issue_type, ticket_status, "
            "CAST(count(*) AS BIGINT) AS tickets FROM latest WHERE ticket_status IN ('Open', 'Acknowledged') "
            "GROUP BY ALL"),
        "issue_response_times": (
            f"WITH {latest}, h AS (SELECT upper(trim(issue_type)) AS issue_type, "
            "CAST(epoch(" + event_time_sql("acknowledged_at", False) + ") - epoch("
            + event_time_sql("ticket_created_date_time", False) + ") AS BIGINT) AS s FROM latest) "
            "SELECT issue_type, CAST(count(*) AS BIGINT) AS tickets, "
            "CAST(sum(s) AS DOUBLE) / count(*) / 3600.0 AS mean_hours, "
            "max(s) / 3600.0 AS max_hours FROM h WHERE s IS NOT NULL GROUP BY issue_type"),
    }
    return out
