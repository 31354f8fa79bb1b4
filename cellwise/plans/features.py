"""Cell tables and the permit-cell feature table.

The feature table has one row per grid cell holding a demolition permit: the
permit count, mean position and parcel totals of the cell, followed by the
number of crimes, acknowledged service requests and blight violations whose
*cells* lie inside the neighbourhood box around it.

Plan shape: four narrow cleaning scans (each raw table read once), four
partial+final cell aggregates (one shuffle each, keyed on the cell id), then a
single bucketed box join of the permit cells against the union of the three
source cell tables and one grouping by anchor that carries the permit-cell
columns along.  No nested-loop join, no join back, no Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.config import COUNT_COLUMN, FEES, PARCELS, Profile, Reach
from cellwise.operators.cells import aggregate_cells
from cellwise.operators.neighbourhood import anchors_with_sums, attach, box_join, neighbourhood_sums, use_bands
from cellwise.plans.cleaning import clean
from cellwise.sources.raw import RawTables

SOURCE_NAMES = ("crimes", "issues", "violations")
FEATURE_COLUMNS = ("GEO_INDEX", "PERMITS", "GEO_LAT", "GEO_LON", "PARCEL_SIZE", "PARCEL_GROUND_AREA",
                   "CRIMES", "ISSUES", "VIOLATIONS")


def cell_table(name: str, cleaned: DataFrame) -> DataFrame:
    """Cell table of one cleaned source: count, mean position and the source's sums."""
    sums = {"permits": PARCELS, "violations": FEES}.get(name, ())
    return aggregate_cells(cleaned, COUNT_COLUMN[name], sums)


def cell_tables(raw: RawTables, profile: Profile) -> dict[str, DataFrame]:
    narrow = profile.with_(keep_raw_columns=False)  # only the columns that cleaning needs are read
    return {name: cell_table(name, clean(name, df, narrow)) for name, df in raw.items()}


def tagged_sources(cells: dict[str, DataFrame], names=SOURCE_NAMES) -> DataFrame:
    """The source cell tables stacked as ``source, cell, GEO_LAT, GEO_LON, events``."""
    parts = [cells[n].select(F.lit(n).alias("source"), F.col("GEO_INDEX").alias("cell"), "GEO_LAT", "GEO_LON",
                             F.col(COUNT_COLUMN[n]).alias("events"))
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def neighbourhood_counts(cells: dict[str, DataFrame], reach: Reach, profile: Profile,
                         names=SOURCE_NAMES) -> DataFrame:
    """``GEO_INDEX`` of every permit cell with one neighbourhood total per named source."""
    totals = {COUNT_COLUMN[n]: F.when(F.col("source") == n, F.col("events")) for n in names}
    return neighbourhood_sums(cells["permits"], tagged_sources(cells, names), reach, totals)


def features_from_cells(cells: dict[str, DataFrame], profile: Profile, reach: Reach | None = None) -> DataFrame:
    """Permit cells with their neighbourhood totals; the permit cells are computed once."""
    reach = reach or profile.reach
    totals = {COUNT_COLUMN[n]: F.when(F.col("source") == n, F.col("events")) for n in SOURCE_NAMES}
    return anchors_with_sums(cells["permits"], tagged_sources(cells), reach, totals)


def feature_table(raw: RawTables, profile: Profile, reach: Reach | None = None) -> DataFrame:
    """One row per permit cell with its nearby crime, request and violation totals."""
    return features_from_cells(cell_tables(raw, profile), profile, reach)


def features_from_clean(cleaned: dict[str, DataFrame], profile: Profile) -> DataFrame:
    """The feature table from already cleaned (for instance, staged and reloaded) tables."""
    cells = {name: cell_table(name, df) for name, df in cleaned.items()}
    return features_from_cells(cells, profile)


def neighbour_pairs(cells: dict[str, DataFrame], reach: Reach, profile: Profile) -> DataFrame:
    """Every (permit cell, source cell) pair inside the box: ``GEO_INDEX, source, cell, events``."""
    pairs = box_join(cells["permits"], tagged_sources(cells), reach, how="inner")
    return pairs.select(F.col("_a_key").alias("GEO_INDEX"), "source", "cell", "events")


def yearly_feature_table(raw: RawTables, profile: Profile, years=range(2013, 2017), next_crimes: bool = False) -> DataFrame:
    """The feature table rebuilt for each calendar year in ``years``, in one plan.

    Every cleaned row is tagged with the year of its date and kept when that
    year is listed; cells are grouped per year and cell, and the year joins
    the bucket pair as an extra equi-join key, so all years share one box join
    instead of one join per year.

    ``next_crimes`` adds ``CRIMES_NEXT``, the following year's crimes in the same
    box: its crime cells simply count for the year before as well.  It is null
    in the last year.
    """
    wanted = [int(y) for y in years]

    def yearly_cells(name: str) -> DataFrame:
        rows = clean(name, raw.get(name), profile.with_(keep_raw_columns=False))
        rows = rows.withColumn("year", F.year("DATE")).where(F.col("year").isin(wanted))
        sums = {"permits": PARCELS, "violations": FEES}.get(name, ())
        return aggregate_cells(rows, COUNT_COLUMN[name], sums, by=["year"])

    cells = {name: yearly_cells(name) for name in ("permits", *SOURCE_NAMES)}
    parts = [cells[n].select("year", F.lit(n).alias("source"), F.col("GEO_INDEX").alias("cell"), "GEO_LAT",
                             "GEO_LON", F.col(COUNT_COLUMN[n]).alias("events")) for n in SOURCE_NAMES]
    totals = {COUNT_COLUMN[n]: F.when(F.col("source") == n, F.col("events")) for n in SOURCE_NAMES}
    if next_crimes:
        uses = F.array(F.struct(F.lit("crimes").alias("source"), "year"), F.struct(F.lit("next").alias("source"), (F.col("year") - 1).alias("year")))
        parts[0] = parts[0].select(F.inline(uses), "cell", "GEO_LAT", "GEO_LON", "events")
        totals["CRIMES_NEXT"] = F.when(F.col("source") == "next", F.col("events"))
    sources = parts[0].unionByName(parts[1]).unionByName(parts[2])
    sums = neighbourhood_sums(cells["permits"], sources, profile.reach, totals, by=["year"])
    out = attach(cells["permits"], sums, list(totals), by=["year"])
    if next_crimes:
        return out.select("year", *FEATURE_COLUMNS, F.when(F.col("year") < max(wanted), F.col("CRIMES_NEXT")).alias("CRIMES_NEXT"))
    return out.select("year", *FEATURE_COLUMNS)


def multi_tile_cell_tables(raw: RawTables, profile: Profile, tiles) -> dict[str, DataFrame]:
    """Cell tables of every source for several tile sizes from one cleaning pass.

    Each kept row is repeated once per tile (a short literal array), its cell
    id computed with that tile's steps, and all tiles aggregated together
    keyed by ``(tile, GEO_INDEX)``; partial aggregation collapses the repeats
    on the map side.  The raw tables are scanned and cleaned once whatever
    the number of tiles.
    """
    grids = [replace_grid(profile, t).grid for t in tiles]
    spec = F.array(*[F.struct(F.lit(int(g.tile)).alias("tile"), F.lit(g.dlat).alias("dlat"),
                              F.lit(g.dlon).alias("dlon"), F.lit(g.stride).cast("long").alias("stride"),
                              F.lit(g.box.south).alias("south"), F.lit(g.box.west).alias("west"))
                     for g in grids])
    mode = profile.grid.mode
    out = {}
    for name, df in raw.items():
        rows = clean(name, df, profile.with_(keep_raw_columns=False)).select(
            "GEO_LAT", "GEO_LON", *[c for c in PARCELS if name == "permits"], F.explode(spec).alias("_g"))
        lat, lon, g = F.col("GEO_LAT"), F.col("GEO_LON"), F.col("_g")
        if mode == "origin":
            x = F.floor((lon - g.west) / g.dlon).cast("long")
            y = F.floor((lat - g.south) / g.dlat).cast("long")
        else:
            x = ((lon - g.dlon) / g.dlon).cast("long")
            y = ((lat - g.dlat) / g.dlat).cast("long")
        rows = rows.withColumns({"tile": g.tile, "GEO_INDEX": x + y * g.stride})
        sums = PARCELS if name == "permits" else ()
        out[name] = aggregate_cells(rows, COUNT_COLUMN[name], sums, by=["tile"])
    return out


def replace_grid(profile: Profile, tile: int) -> Profile:
    from dataclasses import replace as _replace
    return profile.with_(grid=_replace(profile.grid, tile=int(tile)))


def tile_sweep(raw: RawTables, profile: Profile, tiles) -> DataFrame:
    """Feature-table totals per tile: one cleaning pass, one box join per tile over small cell tables.

    The multi-tile cell tables are checkpointed (grid-bounded, so small)
    before the per-tile joins; otherwise the optimiser pushes each tile's
    filter below the shared aggregate and every tile rescans the raw tables.
    """
    cells = {n: c.checkpoint() for n, c in multi_tile_cell_tables(raw, profile, tiles).items()}
    out = None
    for t in tiles:
        prof = replace_grid(profile, t)
        per_tile = {n: c.where(F.col("tile") == int(t)).drop("tile") for n, c in cells.items()}
        ft = features_from_cells(per_tile, prof)
        part = ft.agg(F.count(F.lit(1)).alias("cells"), F.sum("PERMITS").alias("permits"),
                      F.sum("CRIMES").alias("crimes"), F.sum("ISSUES").alias("issues"),
                      F.sum("VIOLATIONS").alias("violations")).select(F.lit(int(t)).alias("tile"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def nested_reach_counts(cells: dict[str, DataFrame], reaches: dict[int, Reach], profile: Profile,
                        names=SOURCE_NAMES, dense: bool | None = None) -> DataFrame:
    """``factor, GEO_INDEX`` and one total per source for several nested boxes.

    On a dense map every box is summed on its own, from bands.  Else the pairs
    of the largest box are produced once; each smaller box is a
    conditional sum over them, testing the same strict bounds a join with that
    box alone would test.  Every box must lie inside the largest one.
    """
    sources, totals = tagged_sources(cells, names), {COUNT_COLUMN[n]: F.when(F.col("source") == n, F.col("events")) for n in names}
    if use_bands(sources, totals, dense):
        parts = [neighbourhood_sums(cells["permits"], sources, r, totals, dense=True).select(F.lit(int(f)).alias("factor"), "GEO_INDEX", *totals)
                 for f, r in reaches.items()]
        return reduce(DataFrame.unionByName, parts)
    big = max(reaches.values(), key=lambda r: (r.north, r.south, r.west, r.east))
    for r in reaches.values():
        if not (r.north <= big.north and r.south <= big.south and r.west <= big.west and r.east <= big.east):
            raise ValueError("the boxes must be nested")
    pairs = box_join(cells["permits"], sources, big, how="left")
    alat, alon, slat, slon = F.col("_a_lat"), F.col("_a_lon"), F.col("_s_lat"), F.col("_s_lon")
    sums = []
    for f, r in reaches.items():
        inside = ((slat > alat - F.lit(r.south)) & (slat < alat + F.lit(r.north))
                  & (slon > alon - F.lit(r.west)) & (slon < alon + F.lit(r.east)))
        for n in names:
            sums.append(F.coalesce(F.sum(F.when(inside & (F.col("source") == n), F.col("events"))), F.lit(0))
                        .alias(f"{COUNT_COLUMN[n]}_{f}"))
    agg = pairs.groupBy(F.col("_a_key").alias("GEO_INDEX")).agg(*sums)
    rows = F.array(*[F.struct(F.lit(int(f)).alias("factor"),
                              *[F.col(f"{COUNT_COLUMN[n]}_{f}").alias(COUNT_COLUMN[n]) for n in names])
                     for f in reaches])
    return agg.select("GEO_INDEX", F.inline(rows)).select("factor", "GEO_INDEX",
                                                          *[COUNT_COLUMN[n] for n in names])
