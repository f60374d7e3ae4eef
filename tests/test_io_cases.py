"""Sources, sinks and stage failures on small files the tests write."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from ordermart.plans import pipeline
from ordermart.sources import files
from ordermart.sources.csv import read_csv, write_csv
from ordermart.sources.tables import list_layer_tables, overwrite_table, read_table


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_csv_reader_rules(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    # Made-up rows covering every reader rule; the file has no final newline.
    _write(path, '\ufeffa,b,c\n1,,x\n2,"",y\n3,z\n4,p,q,extra\n\n5,"m,n",o')
    df = read_csv(spark, path)
    assert df.columns == ["a", "b", "c"]
    assert all(t == "string" for _, t in df.dtypes)
    rows = {r.a: (r.b, r.c) for r in df.collect()}
    assert rows["1"] == (None, "x")
    assert rows["3"] == ("z", None)
    assert rows["4"] == ("p", "q")
    assert rows["5"] == ("m,n", "o")
    assert set(rows) == {"1", "2", "3", "4", "5"}


def test_csv_missing_file_raises(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, os.path.join(scratch, "missing.csv"))


def test_csv_sink_headerless_and_refuses_existing(spark, scratch):
    df = spark.createDataFrame([("1", " padded ", None), ("2", "a,b", "q\"uote")], "x string, y string, z string")
    out = os.path.join(scratch, "out")
    write_csv(df, out)
    back = spark.read.option("escape", '"').csv(out).toDF("x", "y", "z")
    assert sorted(tuple(r) for r in back.collect()) == [("1", " padded ", None), ("2", "a,b", 'q"uote')]
    with pytest.raises(Exception):
        write_csv(df, out)


def test_csv_sink_keeps_instants(spark, scratch):
    df = spark.sql("SELECT TIMESTAMP '2024-03-01 12:34:56.123456' AS ts")
    out = os.path.join(scratch, "ts")
    write_csv(df, out)
    back = spark.read.schema("ts timestamp").csv(out)
    assert back.first().ts == df.first().ts


def test_overwrite_replaces_rows(spark, scratch):
    path = os.path.join(scratch, "lake", "bronze", "t")
    overwrite_table(spark.range(5), path)
    overwrite_table(spark.range(3), path)
    assert read_table(spark, path).count() == 3


def test_failed_overwrite_keeps_old_table(spark, scratch):
    path = os.path.join(scratch, "lake", "bronze", "t")
    overwrite_table(spark.range(4), path)
    bad = spark.range(10).select(
        F.when(F.col("id") == 7, F.raise_error(F.lit("stopped midway"))).otherwise(F.col("id"))
        .alias("id"))
    with pytest.raises(Exception):
        overwrite_table(bad, path)
    assert read_table(spark, path).count() == 4


def test_interrupted_swap_is_recovered(spark, scratch):
    path = os.path.join(scratch, "lake", "bronze", "t")
    overwrite_table(spark.range(4), path)
    # Simulate a stop after the old table was moved aside.
    files.rename(spark, path, os.path.join(scratch, "lake", "bronze", ".t.previous-abc"))
    assert read_table(spark, path).count() == 4


def test_schema_change_needs_opt_in(spark, scratch):
    path = os.path.join(scratch, "lake", "bronze", "t")
    overwrite_table(spark.range(2), path)
    with pytest.raises(ValueError):
        overwrite_table(spark.range(2).withColumn("x", F.lit("a")), path)
    overwrite_table(spark.range(2).withColumn("x", F.lit("a")), path, overwrite_schema=True)
    assert read_table(spark, path).columns == ["id", "x"]


def test_publish_from_nested_root_skips_strays(spark, scratch):
    root = os.path.join(scratch, "bucket", "lake")
    for name in ("alpha", "beta"):
        overwrite_table(spark.range(3), os.path.join(root, "gold", name))
    os.makedirs(os.path.join(root, "gold", "_staging"))
    os.makedirs(os.path.join(root, "gold", ".hidden"))
    _write(os.path.join(root, "gold", "stray.txt"), "x")
    assert list_layer_tables(spark, root, "gold") == ["alpha", "beta"]
    project = f"p{uuid.uuid4().hex[:8]}"
    for _ in range(2):
        rows = pipeline.publish_layer(spark, root, "gold", project,
                                      location_root=os.path.join(scratch, "wh")).collect()
    assert sorted((r.table_name, r.target_name, r.row_count) for r in rows) == [
        ("alpha", f"{project}.gold.alpha", 3), ("beta", f"{project}.gold.beta", 3)]


def test_publish_empty_layer_fails(spark, scratch):
    with pytest.raises(ValueError):
        pipeline.publish_layer(spark, os.path.join(scratch, "lake"), "gold", "p")


def test_full_refresh_stops_at_missing_raw_file(spark, scratch):
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    # Made-up lookup files; the entity files are missing.
    _write(os.path.join(raw, "order_status_lookup.csv"), "order_status_lookup_id,order_status\n1,Placed")
    _write(os.path.join(raw, "order_item_status_lookup.csv"),
           "order_item_status_lookup_id,order_item_status\n1,Placed")
    lake = os.path.join(scratch, "lake")
    with pytest.raises(FileNotFoundError, match="address.csv|order.csv"):
        pipeline.full_refresh(spark, raw, lake, "p", as_of="2025-01-15")
    assert files.exists(spark, os.path.join(lake, "setup", "order_status_lookup"))
    assert not files.exists(spark, os.path.join(lake, "silver"))
