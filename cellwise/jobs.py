"""Runnable jobs: each reads the raw tables of one folder and returns a DataFrame.

Every function here takes ``(spark, tables_dir)`` plus optional parameters.
``tables_dir`` holds ``demolition_permits``, ``crime_incidents``,
``blight_violations`` and ``service_requests`` as Parquet (or, for the jobs
taking ``fmt="delimited"``, as their original tab/comma-separated exports).  Jobs that write tables put them under the
session's shared checkpoint folder unless given ``out_dir``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.config import FEES, NOTEBOOK, SCRIPT, SOURCES, GridSpec, Profile, Reach
from cellwise.operators.cover import best_sites
from cellwise.operators.neighbourhood import neighbourhood_sums
from cellwise.operators.split import split_flags
from cellwise.plans import cleaning, effect, features, model, outlook, reports
from cellwise.session import shared_dir
from cellwise.sources import tables
from cellwise.sources.raw import read_raw_tables, read_source, source_path
from cellwise.sources.runs import Run


def _root(spark: SparkSession, out_dir: str | None) -> str:
    return (out_dir or f"{shared_dir(spark)}/cellwise").rstrip("/")


def _input_key(tables_dir: str) -> str:
    """A short name for an input folder, which keeps the outputs of different inputs apart."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def _raw(spark: SparkSession, tables_dir: str, fmt: str = "parquet"):
    return read_raw_tables(spark, tables_dir, fmt)


def _clean(spark, tables_dir, name, profile, fmt="parquet") -> DataFrame:
    return cleaning.clean(name, read_source(spark, tables_dir, SOURCES[name], fmt), profile)


# ---------------------------------------------------------------- cleaning

def clean_permits(spark: SparkSession, tables_dir: str, profile: Profile = NOTEBOOK,
                  fmt: str = "parquet") -> DataFrame:
    """Demolition permits as positioned, dated, gridded rows with parcel measures."""
    return _clean(spark, tables_dir, "permits", profile, fmt)


def clean_crimes(spark: SparkSession, tables_dir: str, profile: Profile = NOTEBOOK,
                  fmt: str = "parquet") -> DataFrame:
    """Crime incidents as positioned, dated, gridded rows with their category."""
    return _clean(spark, tables_dir, "crimes", profile, fmt)


def clean_violations(spark: SparkSession, tables_dir: str, profile: Profile = NOTEBOOK,
                  fmt: str = "parquet") -> DataFrame:
    """Blight violations as positioned, dated, gridded rows with six parsed fees."""
    return _clean(spark, tables_dir, "violations", profile, fmt)


def clean_issues(spark: SparkSession, tables_dir: str, profile: Profile = NOTEBOOK,
                  fmt: str = "parquet") -> DataFrame:
    """Acknowledged service requests as positioned, dated, gridded rows."""
    return _clean(spark, tables_dir, "issues", profile, fmt)


# ---------------------------------------------------------------- cells

def _cells(spark, tables_dir, name, profile=NOTEBOOK) -> DataFrame:
    return features.cell_table(name, _clean(spark, tables_dir, name, profile))


def permit_cells(spark: SparkSession, tables_dir: str, profile: Profile = NOTEBOOK) -> DataFrame:
    """Permits per grid cell with mean position and parcel totals."""
    return _cells(spark, tables_dir, "permits", profile)


def crime_cells(spark: SparkSession, tables_dir: str, profile: Profile = NOTEBOOK) -> DataFrame:
    """Crimes per grid cell with mean position."""
    return _cells(spark, tables_dir, "crimes", profile)


def issue_cells(spark: SparkSession, tables_dir: str, profile: Profile = NOTEBOOK) -> DataFrame:
    """Acknowledged service requests per grid cell with mean position."""
    return _cells(spark, tables_dir, "issues", profile)


def violation_cells(spark: SparkSession, tables_dir: str, profile: Profile = NOTEBOOK) -> DataFrame:
    """Violations per grid cell with mean position and fee totals."""
    return _cells(spark, tables_dir, "violations", profile)


# ---------------------------------------------------------------- neighbourhood

def _neighbourhood_one(spark, tables_dir, name, profile=NOTEBOOK) -> DataFrame:
    cells = {"permits": _cells(spark, tables_dir, "permits", profile),
             name: _cells(spark, tables_dir, name, profile)}
    return features.neighbourhood_counts(cells, profile.reach, profile, names=(name,))


def neighbourhood_crimes(spark: SparkSession, tables_dir: str, profile: Profile = NOTEBOOK) -> DataFrame:
    """Crimes whose cell mean lies in the box around every permit cell."""
    return _neighbourhood_one(spark, tables_dir, "crimes", profile)


def neighbourhood_issues(spark: SparkSession, tables_dir: str, profile: Profile = NOTEBOOK) -> DataFrame:
    """Acknowledged service requests in the box around every permit cell."""
    return _neighbourhood_one(spark, tables_dir, "issues", profile)


def neighbourhood_violations(spark: SparkSession, tables_dir: str, profile: Profile = NOTEBOOK) -> DataFrame:
    """Blight violations in the box around every permit cell."""
    return _neighbourhood_one(spark, tables_dir, "violations", profile)


# ---------------------------------------------------------------- feature tables

def feature_table(spark: SparkSession, tables_dir: str, profile: Profile = NOTEBOOK,
                  fmt: str = "parquet") -> DataFrame:
    """One row per permit cell with nearby crime, request and violation totals."""
    return features.feature_table(_raw(spark, tables_dir, fmt), profile)


def feature_table_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table under the batch-script profile."""
    return features.feature_table(_raw(spark, tables_dir), SCRIPT)


def feature_table_symmetric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table with the corrected, symmetric neighbourhood box."""
    return features.feature_table(_raw(spark, tables_dir), NOTEBOOK.with_(symmetric=True))


def feature_table_origin_grid(spark: SparkSession, tables_dir: str, tile: int = 30) -> DataFrame:
    """The feature table on a grid counted from the box's south-west corner."""
    grid = GridSpec(tile=tile, mode="origin")
    return features.feature_table(_raw(spark, tables_dir), NOTEBOOK.with_(grid=grid))


def preview_feature_table(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` feature rows in ascending cell id (a top-n, not a full sort)."""
    return feature_table(spark, tables_dir).orderBy("GEO_INDEX").limit(n)


def reach_factor_sweep(spark: SparkSession, tables_dir: str, factors=(5, 10, 25, 50)) -> DataFrame:
    """Neighbourhood totals of every permit cell for several box sizes.

    The boxes are nested, so one box join with the largest one yields every
    pair any of them needs; each factor is then a conditional sum in a single
    aggregation.
    """
    profile = NOTEBOOK
    cells = features.cell_tables(_raw(spark, tables_dir), profile)
    reaches = {int(f): Reach.around(profile.grid, f) for f in factors}
    return features.nested_reach_counts(cells, reaches, profile)


def anchor_neighbour_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every permit cell and source cell pair inside the box, for audits of the totals."""
    cells = features.cell_tables(_raw(spark, tables_dir), NOTEBOOK)
    return features.neighbour_pairs(cells, NOTEBOOK.reach, NOTEBOOK)


def neighbourhood_fee_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact sums of the six violation fees over the violation cells in each permit cell's box."""
    p = NOTEBOOK
    anchors = _cells(spark, tables_dir, "permits", p)
    sources = _cells(spark, tables_dir, "violations", p)
    return neighbourhood_sums(anchors, sources, p.reach, {f: F.col(f) for f in FEES})


def neighbourhood_crime_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearby crimes per permit cell and offence category (only nonzero totals)."""
    raw = read_source(spark, tables_dir, SOURCES["crimes"])
    return reports.crimes_by_category(raw, permit_cells(spark, tables_dir), NOTEBOOK)


def crimes_before_after_permit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearby crimes in the year before and the year after every permit that has both years on record."""
    permits = cleaning.clean_permits(read_source(spark, tables_dir, SOURCES["permits"]), NOTEBOOK, extra=("PERMIT_NO",))
    return reports.crimes_before_after(permits, clean_crimes(spark, tables_dir), NOTEBOOK,
                                       dt.datetime(2014, 1, 1), dt.datetime(2016, 1, 1))


def demolition_crime_effect(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether crime fell more around demolished buildings than around ticketed ones left standing; the mean effect is saved."""
    rows = effect.demolition_effect(crimes_before_after_permit(spark, tables_dir), permit_cells(spark, tables_dir),
                                    violation_cells(spark, tables_dir), clean_crimes(spark, tables_dir), NOTEBOOK)
    rows = spark.read.parquet(tables.write_table(rows, _root(spark, out_dir), "demolition_effect/rows"))
    mean = rows.agg(F.count("effect").alias("permits"), F.avg("effect").alias("mean_effect"))
    tables.write_table(mean, _root(spark, out_dir), "demolition_effect/mean")
    return rows


def yearly_feature_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table rebuilt for each calendar year, all years in one join."""
    return features.yearly_feature_table(_raw(spark, tables_dir), NOTEBOOK)


def tile_size_sweep(spark: SparkSession, tables_dir: str, tiles=(25, 30, 50, 100)) -> DataFrame:
    """Feature-table totals per tile size, with the published cell-id formula and box of each tile.

    Where a tile size makes two grid columns share an id they form one cell,
    exactly as the id formula says.  The raw tables are cleaned once for all
    tiles; each tile adds one box join over its cell tables.
    """
    return features.tile_sweep(_raw(spark, tables_dir), NOTEBOOK, tiles)


# ---------------------------------------------------------------- script-profile cleaning with saved tables

def _save_and_reload_csv(spark, df: DataFrame, root: str, name: str) -> DataFrame:
    path = tables.write_csv(df, root, name)
    return tables.read_csv(spark, path, df.schema)


def clean_permits_script(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         fmt: str = "parquet") -> DataFrame:
    """Batch-script permit cleaning; the cleaned table is saved with a header and read back."""
    df = _clean(spark, tables_dir, "permits", SCRIPT, fmt)
    return _save_and_reload_csv(spark, df, _root(spark, out_dir), "script/demolition_permits_clean")


def clean_crimes_script(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        fmt: str = "parquet") -> DataFrame:
    """Batch-script crime cleaning with lenient dates; the cleaned table is saved and read back."""
    df = _clean(spark, tables_dir, "crimes", SCRIPT, fmt)
    return _save_and_reload_csv(spark, df, _root(spark, out_dir), "script/crime_incidents_clean")


def clean_violations_script(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            fmt: str = "parquet") -> DataFrame:
    """Batch-script violation cleaning, dropping rows missing a fee or code; saved and read back."""
    df = _clean(spark, tables_dir, "violations", SCRIPT, fmt)
    return _save_and_reload_csv(spark, df, _root(spark, out_dir), "script/blight_violations_clean")


def clean_issues_script(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        fmt: str = "parquet") -> DataFrame:
    """Batch-script service-request cleaning; the cleaned table is saved and read back."""
    df = _clean(spark, tables_dir, "issues", SCRIPT, fmt)
    return _save_and_reload_csv(spark, df, _root(spark, out_dir), "script/service_requests_clean")


def stage_clean_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four cleaned tables as Parquet once and read them back with their types."""
    root = _root(spark, out_dir)
    out = None
    for name in ("permits", "crimes", "violations", "issues"):
        path = tables.write_table(_clean(spark, tables_dir, name, NOTEBOOK), root, f"staged/{_input_key(tables_dir)}/{name}")
        back = spark.read.parquet(path)
        part = back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def staged_table(spark: SparkSession, tables_dir: str, name: str, out_dir: str | None = None) -> DataFrame:
    """The newest staged cleaned table that :func:`stage_clean_tables` wrote for ``tables_dir``."""
    return tables.read_table(spark, _root(spark, out_dir), f"staged/{_input_key(tables_dir)}/{name}")


def feature_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """Save the feature table (cell id first) and return the table read back."""
    ft = feature_table(spark, tables_dir, fmt=fmt)
    path = tables.write_table(ft.select(*features.FEATURE_COLUMNS), _root(spark, out_dir), "feature_table")
    return spark.read.parquet(path)


# ---------------------------------------------------------------- reports

def unified_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four cleaned sources stacked into one positioned, dated event table tagged by source."""
    return reports.unified_events(_raw(spark, tables_dir), NOTEBOOK)


def violation_code_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned violations per grid cell and violation code (trimmed, case kept)."""
    raw = read_source(spark, tables_dir, SOURCES["violations"])
    return reports.labelled_cells(raw, "violations", NOTEBOOK, "ViolationCode", "VIOLATIONS", normalise=False)


def crime_category_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned crimes per grid cell and offence category (trimmed, upper-cased)."""
    raw = read_source(spark, tables_dir, SOURCES["crimes"])
    return reports.labelled_cells(raw, "crimes", NOTEBOOK, "CATEGORY", "CRIMES")


def issue_type_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acknowledged service requests per grid cell and issue type (trimmed, upper-cased)."""
    raw = read_source(spark, tables_dir, SOURCES["issues"])
    return reports.labelled_cells(raw, "issues", NOTEBOOK, "issue_type", "ISSUES")


def monthly_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned events per source, grid cell and calendar month."""
    return reports.monthly_cell_counts(unified_events(spark, tables_dir))


def all_source_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per active grid cell with its permit, crime, request and violation counts side by side."""
    return reports.all_source_cells(unified_events(spark, tables_dir))


def point_density(spark: SparkSession, tables_dir: str, width: float = 0.004, height: float = 0.002) -> DataFrame:
    """Cleaned events counted per source and small map bin, the data behind a point map."""
    return reports.point_density(unified_events(spark, tables_dir), width, height)


def top_crime_cells(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` grid cells with the most cleaned crimes."""
    return reports.top_cells(crime_cells(spark, tables_dir), "CRIMES", n)


def violation_fee_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets and fee totals per violation code and year."""
    return reports.violation_fee_summary(read_source(spark, tables_dir, SOURCES["violations"]), NOTEBOOK)


def shared_position_report(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Exact positions shared by a large share of cleaned crimes (placeholder geocodes)."""
    return reports.shared_positions(clean_crimes(spark, tables_dir), min_share)


def permit_use_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permits, cells and parcel totals per legal use of the property."""
    return reports.permit_use_summary(read_source(spark, tables_dir, SOURCES["permits"]), NOTEBOOK)


def dense_cell_clusters(spark: SparkSession, tables_dir: str, min_crimes: int = 20) -> DataFrame:
    """Connected hot zones of adjacent crime-dense grid cells."""
    raw = read_source(spark, tables_dir, SOURCES["crimes"])
    return reports.dense_clusters(cleaning.kept_rows("crimes", raw, NOTEBOOK), min_crimes)


def parse_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates extracted from every free-text permit and violation address."""
    return reports.parse_addresses(_raw(spark, tables_dir))


def parse_fee_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six parsed money columns of every violation, flagging text that is no amount."""
    return reports.parse_fee_amounts(read_source(spark, tables_dir, SOURCES["violations"]))


def parse_event_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event date of every raw row as the cleaning reads it."""
    return reports.parse_event_dates(_raw(spark, tables_dir), NOTEBOOK)


def validate_raw_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each raw table carries the columns the cleaning needs, with their null counts."""
    return reports.validate_raw_inputs(_raw(spark, tables_dir))


def load_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many raw rows each cleaning check rejected, per source and reason."""
    return reports.load_quality_report(_raw(spark, tables_dir), NOTEBOOK)


def quarantine_rejected_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every rejected raw row with its reason to a quarantine table and return it."""
    path = tables.write_table(reports.quarantine_rows(_raw(spark, tables_dir), NOTEBOOK),
                              _root(spark, out_dir), "quarantine")
    return spark.read.parquet(path)


def property_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The permits, violation tickets and service requests of every address, with its first ticket and permit."""
    return reports.property_history(_raw(spark, tables_dir), NOTEBOOK)


def recover_missing_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows without coordinates, with the position that other events give for their address."""
    return reports.recovered_positions(_raw(spark, tables_dir), NOTEBOOK)


def intervention_sites(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` places from which interventions reach the most violation tickets on buildings still standing."""
    standing = violation_cells(spark, tables_dir).join(permit_cells(spark, tables_dir).select("GEO_INDEX"), "GEO_INDEX", "left_anti")
    return best_sites(standing, NOTEBOOK.reach, k)


def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows occurring more than once per source, with their number of copies."""
    return reports.duplicate_event_report(_raw(spark, tables_dir))


def latest_service_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest exported state of every service-request ticket."""
    return reports.latest_service_requests(read_source(spark, tables_dir, SOURCES["issues"]))


def open_ticket_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets whose latest state is still open or only acknowledged, per issue type."""
    raw = read_source(spark, tables_dir, SOURCES["issues"])
    return reports.open_ticket_backlog(reports.latest_service_requests(raw, ["ticket_status", "issue_type"]))


def issue_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from creation to acknowledgement of service requests, per issue type."""
    raw = read_source(spark, tables_dir, SOURCES["issues"])
    columns = ["ticket_created_date_time", "acknowledged_at", "issue_type"]
    return reports.issue_response_times(reports.latest_service_requests(raw, columns))


def upsert_service_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge export files into a saved ticket table keyed by ticket; the newest state wins.

    Each input file is merged once, in batches of files that have arrived since
    the run before.  However the exports are split and ordered, the table
    equals the latest state of all tickets that arrived.
    """
    from cellwise.streaming import jobs as streaming
    return streaming.service_request_state(spark, tables_dir, _stream_root(spark, tables_dir, "tickets_upsert", out_dir))


# ---------------------------------------------------------------- approximate answers

def approx_distinct_cells_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct grid cells each source touches per month."""
    return reports.distinct_cells_by_month(unified_events(spark, tables_dir))


def approx_cell_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-cell event counts for each source."""
    return reports.cell_count_quantiles(features.cell_tables(_raw(spark, tables_dir), NOTEBOOK))


def approx_fee_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of judgment amounts per violation code."""
    return reports.fee_quantiles(read_source(spark, tables_dir, SOURCES["violations"]), NOTEBOOK)


def approx_heavy_crime_cells(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Grid cells holding at least a given share (default 1%) of all cleaned crimes."""
    return reports.heavy_cells(clean_crimes(spark, tables_dir), share)


def sampled_neighbourhood_crimes(spark: SparkSession, tables_dir: str, p: float = 0.1, seed: int = 7) -> DataFrame:
    """Nearby crimes per permit cell estimated from a Bernoulli sample of crime rows, scaled by 1/p."""
    prof = NOTEBOOK
    crimes = clean_crimes(spark, tables_dir).sample(withReplacement=False, fraction=p, seed=seed)
    cells = {"permits": _cells(spark, tables_dir, "permits", prof), "crimes": features.cell_table("crimes", crimes)}
    sums = features.neighbourhood_counts(cells, prof.reach, prof, names=("crimes",))
    return sums.select("GEO_INDEX", (F.col("CRIMES") / F.lit(float(p))).alias("CRIMES_est"))


# ---------------------------------------------------------------- model

def train_test_split(spark: SparkSession, tables_dir: str, share: float = 0.2, seed: int = 0) -> DataFrame:
    """Which permit cells are held out for testing: exactly one fifth, stable under any partitioning."""
    from cellwise.operators.split import split_flags
    return split_flags(feature_table(spark, tables_dir), "GEO_INDEX", share, seed).select("GEO_INDEX", "is_test")


def forest_train_evaluate(spark: SparkSession, tables_dir: str, profile: Profile = NOTEBOOK) -> DataFrame:
    """Held-out MSE, MAE and R² of the random forest predicting nearby crimes."""
    return model.evaluate(feature_table(spark, tables_dir), profile)


def forest_train_evaluate_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out metrics of the batch-script forest, where the cell id is also a feature."""
    return model.evaluate(feature_table(spark, tables_dir, SCRIPT), SCRIPT)


def forest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True and predicted nearby crimes for the held-out permit cells."""
    return model.predictions(feature_table(spark, tables_dir), NOTEBOOK)


def forest_scores_all_permit_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest predictions for every permit cell, flagging the held-out ones."""
    return model.scores_all(feature_table(spark, tables_dir), NOTEBOOK)


def forest_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each input contributes to the fitted forest's splits (notebook profile)."""
    return model.feature_importance(feature_table(spark, tables_dir), NOTEBOOK)


def forest_spatial_holdout(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The forest tried on parts of the city that it hasn't seen, beside the random split; the errors of both are saved."""
    scored = model.spatial_holdout(feature_table(spark, tables_dir), NOTEBOOK)
    scored = spark.read.parquet(tables.write_table(scored, _root(spark, out_dir), "spatial_holdout/rows"))
    _save_metrics(spark, model.metrics_by_split(scored), out_dir, "spatial_holdout/metrics")
    return scored


def predicted_vs_actual(spark: SparkSession, tables_dir: str, width: float = 10.0) -> DataFrame:
    """Held-out rows counted per bin of true and predicted nearby crimes."""
    return model.binned_predictions(forest_predictions(spark, tables_dir), width)


def forest_profile_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out quality of the notebook and batch-script forest settings side by side; both forests are fitted at the same time."""

    def quality(prof: Profile) -> DataFrame:
        part = model.evaluate_with_counts(feature_table(spark, tables_dir, prof), prof)
        return part.select(F.lit(prof.name).alias("profile"), "rows_train", "rows_test", "mse", "mae", "r2")

    with ThreadPoolExecutor(model.FORESTS) as pool:
        notebook, script = pool.map(quality, (NOTEBOOK, SCRIPT))
    return notebook.unionByName(script)


def forest_seed_stability(spark: SparkSession, tables_dir: str, seeds=range(10), out_dir: str | None = None) -> DataFrame:
    """Held-out forest metrics under several split seeds; their mean and spread are saved beside them."""
    root = _root(spark, out_dir)
    by_seed = model.metrics_by_split_seed(feature_table(spark, tables_dir), NOTEBOOK, seeds)
    by_seed = spark.read.parquet(tables.write_table(by_seed, root, "seed_stability/by_seed"))
    tables.write_table(model.metric_spread(by_seed), root, "seed_stability/spread")
    return by_seed


def next_year_crime_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Next year's crimes around every permit cell, forecast from this year's activity by a forest fitted to earlier years.

    The metrics of 2015, the one forecast year whose next year is on record, are saved.
    """
    yearly = features.yearly_feature_table(_raw(spark, tables_dir), NOTEBOOK, next_crimes=True)
    forecast = outlook.next_year_crimes(yearly, NOTEBOOK.forest, fit_years=(2013, 2014))
    _save_metrics(spark, model.regression_metrics(forecast.where("year = 2015"), "CRIMES_NEXT"), out_dir, "crime_forecast/metrics")
    return forecast


def demolition_risk_cells(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The risk that a ticketed cell without a demolition permit gets one from 2015 on, judged by what happened before.

    The errors on the held-out cells are saved; their ``mse`` is the Brier score.
    """
    risk = outlook.demolition_risk(_raw(spark, tables_dir), NOTEBOOK, dt.datetime(2015, 1, 1))
    _save_metrics(spark, model.regression_metrics(risk.where("is_test"), "demolished", "risk"), out_dir, "demolition_risk/metrics")
    return risk


def blighted_buildings_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly demolitions in each of a hundred parts of the city, with a forecast for the last year on record and the next.

    The forecast's mean error is saved, beside that of repeating the year before.
    """
    permits = cleaning.clean_permits(read_source(spark, tables_dir, SOURCES["permits"]), NOTEBOOK, extra=("PERMIT_NO",))
    monthly = outlook.monthly_demolitions(permits, NOTEBOOK, parts=10, last_year=NOTEBOOK.end.year)
    forecast = outlook.demolition_forecast(monthly, NOTEBOOK.start.year)
    _save_metrics(spark, outlook.forecast_errors(forecast), out_dir, "demolition_forecast/metrics")
    return forecast


def _save_metrics(spark, metrics: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    return spark.read.parquet(tables.write_table(metrics, _root(spark, out_dir), name))


def _run(spark, tables_dir: str, out_dir: str | None, fmt: str, profile: Profile) -> Run:
    paths = [source_path(tables_dir, spec, fmt) for spec in SOURCES.values()]
    return Run(spark, _root(spark, out_dir), f"end_to_end/{profile.name}", paths, (fmt, profile))


def _saved_features(spark, tables_dir: str, fmt: str, run: Run) -> DataFrame:
    return run.table("feature_table", lambda: feature_table(spark, tables_dir, fmt=fmt).select(*features.FEATURE_COLUMNS))


def _saved_features_script(spark, tables_dir: str, fmt: str, run: Run) -> DataFrame:
    """Clean and save the four tables, reload them, and save and reload the batch script's feature table."""
    cleaned = {name: run.table(f"{spec.table}_clean", partial(_clean, spark, tables_dir, name, SCRIPT, fmt), text=True) for name, spec in SOURCES.items()}
    return run.table("feature_table", lambda: features.features_from_clean(cleaned, SCRIPT).select(*features.FEATURE_COLUMNS), text=True)


def end_to_end(spark: SparkSession, tables_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Raw tables to a saved feature table and saved forest metrics, notebook profile.

    A rerun after a stop goes on from the last complete table; see :mod:`cellwise.sources.runs`.
    """
    run = _run(spark, tables_dir, out_dir, fmt, NOTEBOOK)
    saved = _saved_features(spark, tables_dir, fmt, run)
    return run.table("metrics", lambda: model.evaluate(saved, NOTEBOOK))


def end_to_end_script(spark: SparkSession, tables_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """The batch script: clean and save, reload, build and save features, reload, fit and evaluate; resumes like :func:`end_to_end`."""
    run = _run(spark, tables_dir, out_dir, fmt, SCRIPT)
    saved = _saved_features_script(spark, tables_dir, fmt, run)
    return run.table("metrics", lambda: model.evaluate(saved, SCRIPT))


def end_to_end_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Both profiles from raw tables to saved forest metrics; returns the saved feature tables, tagged by profile."""
    end_to_end(spark, tables_dir, out_dir, fmt)
    end_to_end_script(spark, tables_dir, out_dir, fmt)
    notebook = _saved_features(spark, tables_dir, fmt, _run(spark, tables_dir, out_dir, fmt, NOTEBOOK))
    script = _saved_features_script(spark, tables_dir, fmt, _run(spark, tables_dir, out_dir, fmt, SCRIPT))
    return notebook.select(F.lit(NOTEBOOK.name).alias("profile"), "*").unionByName(script.select(F.lit(SCRIPT.name).alias("profile"), "*"))


# ---------------------------------------------------------------- compression

def _as_text(df: DataFrame) -> DataFrame:
    return df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def compress_tables(spark: SparkSession, tables_dir: str, codec: str = "gzip", out_dir: str | None = None) -> DataFrame:
    """Write each raw table as compressed delimited text with a header, one folder per table."""
    root = _root(spark, out_dir)
    out = None
    for name, spec in SOURCES.items():
        raw = _as_text(read_source(spark, tables_dir, spec))
        path = tables.write_csv(raw, root, f"compressed/{_input_key(tables_dir)}/{spec.table}", compression=codec, sep=spec.delimiter)
        schema = T.StructType([T.StructField(c, T.StringType()) for c in raw.columns])
        back = tables.read_csv(spark, path, schema, sep=spec.delimiter)
        part = back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(spec.table).alias("table"), F.lit(codec).alias("codec"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def decompress_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Restore the newest compressed outputs of ``tables_dir`` to plain delimited text, making them first if there are none."""
    root = _root(spark, out_dir)
    folder = f"compressed/{_input_key(tables_dir)}"
    if not all(tables.committed_versions(spark, root, f"{folder}/{spec.table}") for spec in SOURCES.values()):
        compress_tables(spark, tables_dir, out_dir=out_dir)
    out = None
    for name, spec in SOURCES.items():
        cols = read_source(spark, tables_dir, spec).columns
        schema = T.StructType([T.StructField(c, T.StringType()) for c in cols])
        src = tables.read_csv(spark, tables.latest_version(spark, root, f"{folder}/{spec.table}"), schema,
                              sep=spec.delimiter)
        path = tables.write_csv(src, root, f"plain/{_input_key(tables_dir)}/{spec.table}", compression="none", sep=spec.delimiter)
        back = tables.read_csv(spark, path, schema, sep=spec.delimiter)
        part = back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(spec.table).alias("table"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- streaming

# Bumped whenever a stateful job's plan changes, so a new plan never resumes an old checkpoint.
STATE_VERSION = 4


def _stream_root(spark: SparkSession, tables_dir: str, name: str, out_dir: str | None) -> str:
    """A stable folder per job, plan version and landing folder, so a rerun resumes from its checkpoint."""
    return f"{_root(spark, out_dir)}/streaming/{name}/v{STATE_VERSION}/{_input_key(tables_dir)}"


def streaming_crime_cells(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-cell crime counts and mean positions maintained from a stream of crime rows."""
    from cellwise.streaming import jobs as streaming
    return streaming.crime_cells(spark, tables_dir, _stream_root(spark, tables_dir, "crime_cells", out_dir))


def streaming_daily_issue_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily acknowledged requests per cell from a stream, late rows included."""
    from cellwise.streaming import jobs as streaming
    return streaming.daily_issue_counts(spark, tables_dir, _stream_root(spark, tables_dir, "daily_issues", out_dir))


def streaming_late_issue_windows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily acknowledged requests per cell from a stream, with a watermark dropping late rows."""
    from cellwise.streaming import jobs as streaming
    return streaming.late_issue_windows(spark, tables_dir,
                                        _stream_root(spark, tables_dir, "late_issue_windows", out_dir))


def streaming_violation_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw violations ingested exactly once into the cleaned table; rejects go to a quarantine."""
    from cellwise.streaming import jobs as streaming
    cleaned, _ = streaming.violation_ingest(spark, tables_dir,
                                            _stream_root(spark, tables_dir, "violation_ingest", out_dir))
    return cleaned


def streaming_service_request_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest state of every service-request ticket, merged from a stream of exports."""
    from cellwise.streaming import jobs as streaming
    return streaming.service_request_state(spark, tables_dir, _stream_root(spark, tables_dir, "tickets", out_dir))


def streaming_feature_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The permit-cell feature table kept current while all four sources stream in."""
    from cellwise.streaming import jobs as streaming
    return streaming.feature_refresh(spark, tables_dir, _stream_root(spark, tables_dir, "feature_refresh", out_dir))
