"""Structured Streaming versions of the cleaning, cell and feature jobs.

Raw rows arrive as Parquet files in a landing folder (one table's files are
picked by name).  Each job cleans rows with the same expressions as the batch
jobs, keeps state in Spark's state store, and hands every micro-batch to a
``foreachBatch`` sink that writes an exactly-once batch output (see
:mod:`cellwise.streaming.sink`).  Offsets and state are checkpointed under the
shared folder, so a restarted job resumes where it stopped without losing or
double-counting rows.  The jobs run with an ``availableNow`` trigger: they
process everything that has arrived and stop; a long-running deployment
uses a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.config import COUNT_COLUMN, NOTEBOOK, PARCELS, SOURCES, Profile, SourceSpec
from cellwise.operators.cells import aggregate_cells
from cellwise.plans import cleaning, features, reports
from cellwise.streaming.sink import BatchTable, BucketTable


def stream_source(spark: SparkSession, landing_dir: str, spec: SourceSpec, files_per_batch: int = 1000) -> DataFrame:
    """An append-only stream of one raw table, arriving in ``landing_dir`` as Parquet files or folders of them.

    ``files_per_batch`` bounds each micro-batch, so a backlog of many files is
    worked off in several bounded batches rather than one unbounded one.
    """
    path = f"{landing_dir.rstrip('/')}/{spec.table}*.parquet"
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _start(df: DataFrame, batch_fn, checkpoint: str, output_mode: str = "update") -> None:
    q = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(batch_fn).trigger(availableNow=True).start())
    q.awaitTermination()
    exc = q.exception()
    if exc is not None:
        raise RuntimeError(str(exc))


def _replace_keys(keys: list[str]):
    """Merge an update-mode aggregate, which has the new value of every key that a batch touched."""
    def combine(current: DataFrame | None, changes: DataFrame) -> DataFrame:
        return changes if current is None else current.join(changes.select(*keys), keys, "left_anti").unionByName(changes)
    return combine


def _map_band(profile: Profile):
    """The band of sixteen grid rows that a cell lies in."""
    return F.floor(F.col("GEO_INDEX") / (profile.grid.stride * 16))


def _month(day: str):
    return F.year(day) * 12 + F.month(day)


def _run_into(spark: SparkSession, df: DataFrame, table: BucketTable, keys: list[str], checkpoint: str) -> DataFrame:
    _start(df, lambda batch, bid: table.merge(batch, bid, _replace_keys(keys)) and None, checkpoint)
    return table.read()


def _result(spark: SparkSession, table: BatchTable) -> DataFrame:
    latest = table.latest()
    if latest is None:
        raise RuntimeError(f"no committed batch under {table.base}")
    return spark.read.parquet(latest)


# ---------------------------------------------------------------- crime cells

def crime_cells(spark: SparkSession, landing_dir: str, root: str, profile: Profile = NOTEBOOK) -> DataFrame:
    """Per-cell crime counts and mean positions, kept current as crime rows stream in.

    The streaming aggregate has no watermark, so rows count whatever their lateness;
    its state holds one entry per non-empty cell, bounded by the grid.
    """
    raw = stream_source(spark, landing_dir, SOURCES["crimes"])
    rows = cleaning.clean_crimes(raw, profile)
    cells = aggregate_cells(rows, "CRIMES")
    table = BucketTable(spark, root, "crime_cells", _map_band(profile))
    return _run_into(spark, cells, table, ["GEO_INDEX"], f"{root}/_checkpoints/crime_cells")


# ---------------------------------------------------------------- daily issue counts

def daily_issue_counts(spark: SparkSession, landing_dir: str, root: str, profile: Profile = NOTEBOOK) -> DataFrame:
    """Acknowledged service requests per cell and day; no row is dropped for arriving late."""
    raw = stream_source(spark, landing_dir, SOURCES["issues"])
    rows = cleaning.clean_issues(raw, profile)
    counts = rows.groupBy("GEO_INDEX", F.to_date("DATE").alias("day")).agg(F.count(F.lit(1)).alias("ISSUES"))
    table = BucketTable(spark, root, "daily_issues", _month("day"))
    return _run_into(spark, counts, table, ["GEO_INDEX", "day"], f"{root}/_checkpoints/daily_issues")


def late_issue_windows(spark: SparkSession, landing_dir: str, root: str, lateness: str = "7 days",
                       profile: Profile = NOTEBOOK) -> DataFrame:
    """Daily acknowledged requests per cell with a watermark: rows later than ``lateness`` are dropped.

    Old day windows leave the state store once the watermark passes them, so
    state stays bounded however long the stream runs.
    """
    raw = stream_source(spark, landing_dir, SOURCES["issues"])
    rows = cleaning.clean_issues(raw, profile)
    # The event time as an instant whose UTC wall clock equals the local acknowledgement time.
    event = F.timestamp_seconds(F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                                 F.col("DATE")))
    counts = (rows.withColumn("_event", event).withWatermark("_event", lateness)
              .groupBy("GEO_INDEX", F.window("_event", "1 day").alias("w"))
              .agg(F.count(F.lit(1)).alias("ISSUES")))
    counts = counts.select("GEO_INDEX", F.date_from_unix_date(
        F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int")).alias("day"), "ISSUES")
    table = BucketTable(spark, root, "late_issue_windows", _month("day"))
    return _run_into(spark, counts, table, ["GEO_INDEX", "day"], f"{root}/_checkpoints/late_issue_windows")


# ---------------------------------------------------------------- violation ingest

def violation_ingest(spark: SparkSession, landing_dir: str, root: str, profile: Profile = NOTEBOOK):
    """Each raw violation lands once: cleaned rows in one table, rejects with a reason in a quarantine.

    Returns ``(cleaned, quarantine)`` as read back from the committed batches.
    """
    raw = stream_source(spark, landing_dir, SOURCES["violations"])
    clean_log = BatchTable(spark, root, "violations_clean")
    quarantine_log = BatchTable(spark, root, "violations_quarantine")

    def handle(batch: DataFrame, bid: int) -> None:
        # Both outputs come from the same raw rows: read and parse the batch's files once.
        batch = batch.persist()
        try:
            kept = cleaning.clean_violations(batch, profile)
            rejected = cleaning.prepare_violations(batch, profile).where(F.col(cleaning.REASON).isNotNull()).select(
                F.lit("violations").alias("source"), F.col("TicketID").cast("string").alias("row_id"),
                F.col(cleaning.REASON).alias("reason"))
            clean_log.write(kept, bid)
            quarantine_log.write(rejected, bid)
        finally:
            batch.unpersist()

    _start(raw, handle, f"{root}/_checkpoints/violation_ingest", output_mode="append")
    cleaned = clean_log.read_all()
    quarantine = quarantine_log.read_all()
    return cleaned.drop("_batch"), (quarantine.drop("_batch") if quarantine is not None else None)


# ---------------------------------------------------------------- service-request state

def service_request_state(spark: SparkSession, landing_dir: str, root: str, tickets_per_bucket: int = 1 << 16) -> DataFrame:
    """The latest state of every ticket, merged into a ticket table after every batch.

    An older state arriving late never replaces a newer one because the merge keeps the newest version.  Tickets
    are numbered as they are opened and change while they are young, so a batch touches the last buckets mostly.
    """
    raw = stream_source(spark, landing_dir, SOURCES["issues"])
    table = BucketTable(spark, root, "tickets", F.floor(F.col("ticket_id") / tickets_per_bucket))
    _start(raw, lambda batch, bid: table.merge(batch, bid, reports.merge_latest) and None, f"{root}/_checkpoints/tickets", output_mode="append")
    return table.read()


# ---------------------------------------------------------------- feature refresh

def _cell_rows(raw: DataFrame, name: str, profile: Profile) -> DataFrame:
    """Cleaned rows of one source in the common layout of the feature stream (parcels 0 for non-permits)."""
    rows = cleaning.clean(name, raw, profile.with_(keep_raw_columns=False))
    parcels = [(F.col(c) if name == "permits" else F.lit(0.0)).alias(c) for c in PARCELS]
    return rows.select(F.lit(name).alias("source"), "GEO_INDEX", "GEO_LAT", "GEO_LON", *parcels)


def feature_refresh(spark: SparkSession, landing_dir: str, root: str, profile: Profile = NOTEBOOK) -> DataFrame:
    """The permit-cell feature table, rebuilt after every batch from the current cell states.

    The four streams are cleaned, projected to one layout and unioned; one
    streaming aggregate keeps count, mean position and parcel sums per source
    and cell.  After every batch the changed cells are merged into a committed
    cell snapshot and the feature table is recomputed from it, so anchors gain
    or lose neighbours as cell means move.  Both are bounded by the grid.
    """
    streams = [_cell_rows(stream_source(spark, landing_dir, SOURCES[n]), n, profile)
               for n in ("permits", "crimes", "violations", "issues")]
    rows = streams[0]
    for s in streams[1:]:
        rows = rows.unionByName(s)
    cells = aggregate_cells(rows, "events", PARCELS, by=["source"])
    cell_state = BucketTable(spark, root, "feature_cells", _map_band(profile))
    table = BatchTable(spark, root, "feature_table")

    def handle(batch: DataFrame, bid: int) -> None:
        cell_state.merge(batch, bid, _replace_keys(["source", "GEO_INDEX"]))
        state = cell_state.read(bid)
        cell_tables = {}
        for n in ("permits", "crimes", "violations", "issues"):
            part = state.where(F.col("source") == n)
            extra = [F.col(s) for s in PARCELS] if n == "permits" else []
            cell_tables[n] = part.select("GEO_INDEX", F.col("events").alias(COUNT_COLUMN[n]), "GEO_LAT", "GEO_LON",
                                         *extra)
        ft = features.features_from_cells(cell_tables, profile).select(*features.FEATURE_COLUMNS)
        table.write(ft, bid)

    _start(cells, handle, f"{root}/_checkpoints/feature_refresh")
    return _result(spark, table)
