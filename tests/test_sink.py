"""Batch outputs count a replayed batch once and never read an unfinished attempt."""

import os

from pyspark.sql import functions as F

from cellwise.streaming.jobs import _replace_keys
from cellwise.streaming.sink import ATTEMPT, BATCH, BatchTable, BucketTable


def _pairs(df):
    return sorted(((r["k"], r["v"]) for r in df.collect()), key=repr)


def test_replayed_batch_is_read_once(spark, out_dir):
    table = BatchTable(spark, out_dir, "log")
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    table.write(rows, 0)
    table.write(rows, 0)
    table.write(spark.createDataFrame([("c", 4)], "k string, v int"), 1)
    assert sorted(table.committed()) == [0, 1]
    assert _pairs(table.read_all()) == [("a", 1), ("b", 2), ("c", 4), (None, 3)]


def test_unfinished_attempt_is_ignored(spark, out_dir):
    table = BatchTable(spark, out_dir, "log")
    table.write(spark.createDataFrame([("a", 1)], "k string, v int"), 0)
    # An attempt cut off before Spark marked it finished: a folder with no _SUCCESS file.
    cut = os.path.join(out_dir, "log", f"{BATCH}{1:020d}", f"{ATTEMPT}cutoff")
    os.makedirs(cut)
    open(os.path.join(cut, "part-00000.parquet"), "wb").close()
    assert sorted(table.committed()) == [0]
    assert table.latest() == table.committed()[0]


def test_merge_replaces_changed_keys_and_replays_exactly(spark, out_dir):
    table = BucketTable(spark, out_dir, "snapshot", F.ascii("k"))
    schema, combine = "k string, v int", _replace_keys(["k"])
    table.merge(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0, combine)
    second = spark.createDataFrame([("b", 5), ("c", 3), (None, 4)], schema)
    table.merge(second, 1, combine)
    first_run = _pairs(table.read())
    assert first_run == [("a", 1), ("b", 5), ("c", 3), (None, 4)]
    # The same batch again after a failure: built from the table after batch 0, not from its own output.
    table.merge(second, 1, combine)
    assert _pairs(table.read()) == _pairs(table.read(1)) == first_run and _pairs(table.read(0)) == [("a", 1), ("b", 2)]
    assert not [f for f in os.listdir(f"{out_dir}/snapshot/manifests") if "part" in f]


def test_a_batch_writes_only_what_it_touches(spark, out_dir):
    table = BucketTable(spark, out_dir, "big", F.floor(F.col("k") / 1000))
    table.merge(spark.range(20_000).selectExpr("id k", "0 v"), 0, _replace_keys(["k"]))
    written = table.merge(spark.range(5_100, 5_110).selectExpr("id k", "1 v"), 1, _replace_keys(["k"]))
    assert [os.path.basename(f) for f in written] == ["_bucket=5"] and spark.read.parquet(*written).count() == 1_000
    assert table.read().count() == 20_000 and table.read().where("v = 1").count() == 10
    # Batches without rows, or before any row has arrived, leave the table readable.
    assert table.merge(spark.range(0).selectExpr("id k", "1 v"), 2, _replace_keys(["k"])) == [] and table.read().count() == 20_000
    empty = BucketTable(spark, out_dir, "empty", F.col("k"))
    empty.merge(spark.range(0).selectExpr("id k", "1 v"), 0, _replace_keys(["k"]))
    assert empty.read().count() == 0 and empty.read().columns == ["k", "v"]
