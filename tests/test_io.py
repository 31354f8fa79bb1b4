"""Compressed and plain text copies of the raw tables read back to the same rows."""

import csv
import random

import pytest
from pyspark.sql import types as T

from cellwise import jobs
from cellwise.config import SOURCES
from cellwise.sources import tables
from cellwise.sources.raw import read_delimited

from conftest import data


def _text_rows(df):
    return sorted((tuple(None if v is None else str(v) for v in r) for r in df.collect()), key=repr)


def test_round_trip_keeps_awkward_text(spark, out_dir):
    # Made-up rows with newlines, quotes, tabs, spaces, non-ASCII text, empty text and nulls.
    rows = [("a\nb", 'say "hi"', " lead", "trail ", "tab\there"), ("é ü ñ", "", None, "x,y", '"'), ("\\N", "", None, "null", None)]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "abcde"])
    df = spark.createDataFrame(rows, schema)
    for codec, sep in (("gzip", ","), ("bzip2", "\t"), (None, ",")):
        path = tables.write_csv(df, out_dir, f"t_{codec}_{ord(sep)}", compression=codec, sep=sep)
        back = tables.read_csv(spark, path, schema, sep=sep)
        assert _text_rows(back) == _text_rows(df)


def test_compress_then_decompress_keeps_every_table(spark, out_dir):
    folder = data("odd")
    counts = {r.table: r.rows for r in jobs.compress_tables(spark, folder, "gzip", out_dir).collect()}
    plain = {r.table: r.rows for r in jobs.decompress_tables(spark, folder, out_dir).collect()}
    for spec in SOURCES.values():
        raw = spark.read.parquet(f"{folder}/{spec.table}.parquet")
        assert counts[spec.table] == plain[spec.table] == raw.count()
        schema = T.StructType([T.StructField(c, T.StringType()) for c in raw.columns])
        back = tables.read_csv(spark, tables.latest_version(spark, out_dir, f"plain/{jobs._input_key(folder)}/{spec.table}"), schema,
                               sep=spec.delimiter)
        assert _text_rows(back) == _text_rows(raw)


def test_decompress_works_alone_and_keeps_inputs_apart(spark, out_dir):
    jobs.compress_tables(spark, data("sf0.01"), out_dir=out_dir)
    folder = data("odd")
    plain = {r.table: r.rows for r in jobs.decompress_tables(spark, folder, out_dir).collect()}
    assert plain == {s.table: spark.read.parquet(f"{folder}/{s.table}.parquet").count() for s in SOURCES.values()}


def test_staged_tables_keep_types(spark, out_dir):
    folder = data("sf0.01")
    staged = {r.table: r.rows for r in jobs.stage_clean_tables(spark, folder, out_dir).collect()}
    for name in ("permits", "crimes", "violations", "issues"):
        clean = getattr(jobs, f"clean_{name}")(spark, folder)
        back = jobs.staged_table(spark, folder, name, out_dir)
        assert back.schema.simpleString() == clean.schema.simpleString()
        assert staged[name] == clean.count()
        assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0


def test_feature_export_equals_feature_table(spark, out_dir):
    folder = data("sf0.01")
    back = jobs.feature_export(spark, folder, out_dir)
    ft = jobs.feature_table(spark, folder)
    assert back.columns[0] == "GEO_INDEX" and back.schema.simpleString() == ft.schema.simpleString()
    assert back.exceptAll(ft).count() == 0 and ft.exceptAll(back).count() == 0
    again = jobs.feature_export(spark, folder, out_dir)
    assert len(tables.committed_versions(spark, out_dir, "feature_table")) == 2
    assert again.exceptAll(ft).count() == 0


def test_delimited_exports_bind_by_name_and_map_missing_tokens(spark, out_dir):
    from cellwise.config import NOTEBOOK
    from cellwise.plans import cleaning
    # A made-up tab-separated permit export: an extra leading column, a quoted multi-line address,
    # a doubled quote inside a description and an N/A parcel size.
    text = ('EXTRA\tPERMIT_NO\tPERMIT_APPLIED\tPARCEL_SIZE\tPARCEL_GROUND_AREA\tPERMIT_DESCRIPTION\tsite_location\n'
            'x\tBLD2015-0000001\t12/19/14\tN/A\t792\t"remove ""garage"""\t"1 MAIN ST\nMETRO CITY\n(42.418207, -82.971459)"\n')
    path = f"{out_dir}/permits.tsv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    df = read_delimited(spark, path, sep="\t")
    rows = df.collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.PARCEL_SIZE is None and r.PERMIT_DESCRIPTION == 'remove "garage"'
    assert r.site_location.endswith("(42.418207, -82.971459)") and "\n" in r.site_location
    clean = cleaning.clean_permits(df, NOTEBOOK).collect()[0]
    assert clean.GEO_INDEX == 148056587 and clean.PARCEL_SIZE == 0.0 and clean.PARCEL_GROUND_AREA == 792.0


def test_feature_table_from_delimited_exports(spark, out_dir):
    from cellwise.config import SOURCES
    folder = data("sf0.01")
    for spec in SOURCES.values():
        ext = "tsv" if spec.delimiter == "\t" else "csv"
        (spark.read.parquet(f"{folder}/{spec.table}.parquet").write.option("header", True)
         .option("sep", spec.delimiter).option("quote", '"').option("escape", '"')
         .option("compression", "gzip").csv(f"{out_dir}/{spec.table}.{ext}"))
    from_text = jobs.feature_table(spark, out_dir, fmt="delimited")
    from_parquet = jobs.feature_table(spark, folder)
    assert from_text.exceptAll(from_parquet).count() == 0 and from_parquet.exceptAll(from_text).count() == 0


@pytest.mark.parametrize("split", ["64b", "1k", "128m"])
def test_one_file_with_line_breaks_in_fields_is_read_by_many_tasks(spark, out_dir, split):
    # Text made up for the test: fields over one and many lines, doubled quotes at line ends, empty lines and fields, carriage returns.
    rng = random.Random(4)
    pieces = ["", "plain", "a\nb", '"', '\n"\n', '"\n\n', "x,y", "long line " * 9, "\n".join("deep" for _ in range(60)), "é\r\nü", " "]
    rows = [(str(i), rng.choice(pieces), rng.choice(pieces) + rng.choice(pieces)) for i in range(120)]
    for name, end in (("a", "\n"), ("b", "\r\n")):
        with open(f"{out_dir}/{name}.csv", "w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator=end, quoting=csv.QUOTE_ALL).writerows([("id", "first, one", "second"), *rows])
            file.write(end)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = read_delimited(spark, out_dir, null_tokens=())
        assert df.columns == ["id", "first, one", "second"]
        got = sorted(tuple(v or "" for v in r) for r in df.collect())
        tasks = spark.read.text(out_dir).rdd.getNumPartitions()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == sorted(rows + rows) and (split == "128m" or tasks > 8)
