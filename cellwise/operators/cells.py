"""Per-cell aggregation of cleaned event rows.

A cell table has one row per non-empty cell: the number of rows (copies count
each time), the mean position of the cell's *events* (not the cell centre),
and optional sums.  Spark runs it as a partial hash aggregate on every map
task followed by one shuffle on the cell id, so a cell holding a third of all
rows (a placeholder geocode, say) reaches its reducer as one partial row per
map task, never as the raw rows.

Floating-point sums depend on the order of addition, and neighbourhoods compare
mean positions with strict bounds, so positions are added up as whole numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# A coordinate is added up as two whole numbers: its multiple of 2**-20 degrees, and the rest in multiples of 2**-47.
# Every coordinate between 32 and 128 degrees is such a pair exactly, and 2**36 of them still fit into long sums.
COARSE, FINE = 1 << 20, 1 << 27


def coordinate_parts(degrees: Column) -> tuple[Column, Column]:
    scaled = degrees * F.lit(float(COARSE))
    coarse = F.floor(scaled)
    return coarse, F.round((scaled - coarse) * F.lit(float(FINE))).cast("long")


def mean_of_parts(coarse: Column, fine: Column, n: Column) -> Column:
    """Mean degrees from sums of :func:`coordinate_parts` over ``n`` coordinates."""
    whole, rest = F.call_function("div", coarse, n), coarse % n
    return (whole + (rest * F.lit(FINE) + fine) / (n * F.lit(float(FINE)))) / F.lit(float(COARSE))


def exact_mean(degrees: str) -> Column:
    """The mean of coordinates, the same to the last bit however rows are partitioned and in whatever order they come."""
    coarse, fine = (F.sum(part) for part in coordinate_parts(F.col(degrees)))
    return mean_of_parts(coarse, fine, F.count(degrees))


def exact_sum(measure: str) -> Column:
    """The sum of a column; of floating-point numbers below 10**15 to ten decimals, in any order."""
    c = F.col(measure)
    plain = F.abs(c) < 1e15
    exact = F.sum(F.when(plain, c).cast("decimal(27,10)")).cast("double")
    return F.when(F.count(c) > 0, F.coalesce(exact, F.lit(0.0)) + F.coalesce(F.sum(F.when(~plain, c)), F.lit(0.0)))


def aggregate_cells(df: DataFrame, count_as: str, sums: Sequence[str] = (), key: str = "GEO_INDEX",
                    lat: str = "GEO_LAT", lon: str = "GEO_LON", by: Sequence[str] = ()) -> DataFrame:
    """``*by, key, count_as, lat, lon, *sums`` with one row per non-empty cell."""
    return df.groupBy(*by, key).agg(
        F.count(F.lit(1)).alias(count_as),
        exact_mean(lat).alias(lat),
        exact_mean(lon).alias(lon),
        *[(exact_sum(s) if df.schema[s].dataType == T.DoubleType() else F.sum(s)).alias(s) for s in sums],
    )
