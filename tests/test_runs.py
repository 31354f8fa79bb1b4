"""A stopped analysis goes on from its last complete table and leaves no part of one."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from cellwise.sources.runs import Run

from conftest import data


def files_below(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def test_a_table_cut_off_while_it_is_written_leaves_nothing(spark, out_dir):
    source = os.path.join(out_dir, "in")
    spark.range(100).write.parquet(source)
    run = Run(spark, f"{out_dir}/out", "job", [source], "settings")
    with pytest.raises(Exception, match="made to fail"):
        run.table("t", lambda: spark.range(100).repartition(4).select(F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("made to fail")).cast("long")).alias("id")))
    assert not [f for f in files_below(f"{out_dir}/out")] and not os.path.exists(f"{run.folder}/t")
    assert run.table("t", lambda: spark.range(3)).count() == 3


def test_other_inputs_and_settings_are_other_runs(spark, out_dir):
    source = os.path.join(out_dir, "in.parquet")
    shutil.copytree(shutil.copytree(data("sf0.001"), f"{out_dir}/all"), source)
    first = Run(spark, out_dir, "job", [source], "a").folder
    assert first == Run(spark, out_dir, "job", [source], "a").folder != Run(spark, out_dir, "job", [source], "b").folder
    os.utime(f"{source}/crime_incidents.parquet", (1, 1))
    assert first != Run(spark, out_dir, "job", [source], "a").folder
