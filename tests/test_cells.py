"""Cell tables are the same to the last bit, however rows are ordered and partitioned."""

import random
from fractions import Fraction

from pyspark.sql import functions as F

from cellwise import jobs
from cellwise.operators.cells import aggregate_cells

from conftest import data


def test_means_are_exact_in_any_order(spark):
    rng = random.Random(5)
    rows = [(i % 3, round(rng.uniform(42.25, 42.47), 6), rng.uniform(-83.3, -82.9), rng.choice([0.1, 2.7, 1e16, None])) for i in range(3_000)]
    df = spark.createDataFrame(rows, "GEO_INDEX long, GEO_LAT double, GEO_LON double, size double")
    results = {tuple(sorted(aggregate_cells(df.repartition(n).orderBy(F.rand(n)), "n", ["size"]).collect())) for n in (1, 7)}
    assert len(results) == 1
    for cell, n, lat, lon, size in results.pop():
        own = [r for r in rows if r[0] == cell]
        for mean, column in ((lat, 1), (lon, 2)):
            exact = sum(Fraction(r[column]) for r in own) / n
            assert abs(Fraction(mean) - exact) <= Fraction(1, 1 << 46)
        assert abs(size - sum(r[3] or 0 for r in own)) <= 1e-9 * size


def test_one_position_is_its_own_mean(spark):
    lat, lon = 42.3316784, -83.0472345
    df = spark.range(10_007).select(F.lit(1).alias("GEO_INDEX"), F.lit(lat).alias("GEO_LAT"), F.lit(lon).alias("GEO_LON"))
    assert tuple(aggregate_cells(df, "n").first()) == (1, 10_007, lat, lon)


def test_stream_and_batch_cells_are_bit_equal(spark, out_dir):
    batch, stream = jobs.crime_cells(spark, data("sf0.01")), jobs.streaming_crime_cells(spark, data("sf0.01"), out_dir)
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, stream.select(batch.columns).collect()))
