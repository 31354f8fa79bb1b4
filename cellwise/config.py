"""Analysis settings: study region, grid, neighbourhood box, sources and profiles.

Every operator takes these as plain frozen dataclasses, so one code path serves
both analysis profiles and any other region or tile size.  Values derived from
them (degree steps, the row stride of the cell id) are computed here once, as
Python floats and ints, and reach Spark as literals.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class BoundingBox:
    """An open latitude/longitude box; points on an edge are outside."""

    south: float
    north: float
    west: float
    east: float


# The study region and the nominal number of grid steps across it.
CITY_BOX = BoundingBox(south=42.25, north=42.47, west=-83.3, east=-82.9)
NOMINAL_EXTENT = 26300


@dataclass(frozen=True)
class GridSpec:
    """A square-tile grid over a bounding box.

    ``mode="step"`` reproduces the published cell ids: the coordinate minus one
    step, divided by the step, truncated toward zero.  ``mode="origin"`` counts
    cells with ``floor`` from the south-west corner, so ids are non-negative
    and adjacent for any tile size.
    """

    tile: int = 30
    box: BoundingBox = CITY_BOX
    extent: int = NOMINAL_EXTENT
    mode: str = "step"

    def __post_init__(self) -> None:
        if self.tile <= 0:
            raise ValueError("tile must be positive")
        if self.mode not in ("step", "origin"):
            raise ValueError("mode must be 'step' or 'origin'")

    @property
    def dlat(self) -> float:
        return (self.box.north - self.box.south) * self.tile / self.extent

    @property
    def dlon(self) -> float:
        return (self.box.east - self.box.west) * self.tile / self.extent

    @property
    def stride(self) -> int:
        return int(self.extent / self.tile) + 1

    @property
    def max_cells(self) -> int:
        """Upper bound on the number of distinct cells of points inside the box."""
        rows = math.ceil((self.box.north - self.box.south) / self.dlat) + 2
        cols = math.ceil((self.box.east - self.box.west) / self.dlon) + 2
        return rows * cols


@dataclass(frozen=True)
class Reach:
    """Reaches of the neighbourhood box around an anchor, in degrees.

    A source point ``s`` counts for anchor ``a`` when
    ``a.lat - south < s.lat < a.lat + north`` and
    ``a.lon - west < s.lon < a.lon + east``.
    """

    north: float
    south: float
    west: float
    east: float

    @classmethod
    def around(cls, grid: GridSpec, factor: float = 25, symmetric: bool = False) -> "Reach":
        """The box of ``factor + 0.5`` cells each way.

        By default the western reach uses the latitude radius, as the published
        analysis does; ``symmetric=True`` uses the longitude radius instead.
        """
        ry = grid.dlat * (factor + 0.5)
        rx = grid.dlon * (factor + 0.5)
        return cls(north=ry, south=ry, west=rx if symmetric else ry, east=rx)


@dataclass(frozen=True)
class ForestSpec:
    num_trees: int
    max_depth: int
    seed: int = 0
    max_bins: int = 32
    test_share: float = 0.2
    split_seed: int = 0


@dataclass(frozen=True)
class Profile:
    """One complete set of analysis choices."""

    name: str
    start: dt.datetime
    end: dt.datetime
    grid: GridSpec
    lenient_dates: bool
    zero_fill_fees: bool
    keep_raw_columns: bool
    cell_id_is_feature: bool
    forest: ForestSpec
    factor: float = 25
    symmetric: bool = False
    fill_zero: bool = True

    @property
    def reach(self) -> Reach:
        return Reach.around(self.grid, self.factor, self.symmetric)

    @property
    def n_days(self) -> int:
        """Days of the study window, the last one included."""
        return (self.end.date() - self.start.date()).days + 1

    def with_(self, **changes) -> "Profile":
        return replace(self, **changes)


# The interactive analysis: the profile behind every published number.
NOTEBOOK = Profile(
    name="notebook",
    start=dt.datetime(2013, 1, 1),
    end=dt.datetime(2017, 1, 1),
    grid=GridSpec(tile=30),
    lenient_dates=False,
    zero_fill_fees=True,
    keep_raw_columns=False,
    cell_id_is_feature=False,
    forest=ForestSpec(num_trees=300, max_depth=13),
)

# The batch script: narrower window, finer tiles, strict violation cleaning.
SCRIPT = Profile(
    name="script",
    start=dt.datetime(2014, 1, 1),
    end=dt.datetime(2016, 1, 1),
    grid=GridSpec(tile=25),
    lenient_dates=True,
    zero_fill_fees=False,
    keep_raw_columns=True,
    cell_id_is_feature=True,
    forest=ForestSpec(num_trees=150, max_depth=15),
)

PROFILES = {p.name: p for p in (NOTEBOOK, SCRIPT)}


@dataclass(frozen=True)
class SourceSpec:
    """Where one raw event table lives and which of its columns carry what."""

    name: str
    table: str
    delimiter: str = ","
    id_column: str = ""
    date_column: str = ""
    extra: dict = field(default_factory=dict)


# The four raw event tables and the columns the cleaning reads.
PERMITS = SourceSpec("permits", "demolition_permits", "\t", "PERMIT_NO", "PERMIT_APPLIED")
CRIMES = SourceSpec("crimes", "crime_incidents", ",", "ROWNUM", "INCIDENTDATE")
VIOLATIONS = SourceSpec("violations", "blight_violations", ",", "TicketID", "TicketIssuedDT")
ISSUES = SourceSpec("issues", "service_requests", ",", "ticket_id", "acknowledged_at")
SOURCES = {s.name: s for s in (PERMITS, CRIMES, VIOLATIONS, ISSUES)}

# The six money columns of a violation ticket.
FEES = ("FineAmt", "AdminFee", "LateFee", "StateFee", "CleanUpCost", "JudgmentAmt")
# The two parcel measures of a permit.
PARCELS = ("PARCEL_SIZE", "PARCEL_GROUND_AREA")
# Count column of each source's cell table.
COUNT_COLUMN = {"permits": "PERMITS", "crimes": "CRIMES", "violations": "VIOLATIONS", "issues": "ISSUES"}
