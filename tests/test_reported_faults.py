"""Single rows that each once gave a wrong result."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordermart.functions.parsing import parse_number, written_date
from ordermart.operators.graph import connected_components
from ordermart.sources import files, tables


def test_impossible_offset_has_no_date(spark):
    rows = spark.createDataFrame([("2023-01-01T00:00:00+99:00",), ("2023-01-01T00:00:00-05:00",)], "t string")
    assert [r[0] and str(r[0]) for r in rows.select(written_date("t")).collect()] == [None, "2023-01-01"]


def test_very_large_whole_quantity(spark):
    q = parse_number(F.lit("1e30"))
    assert spark.range(1).select((q >= 1) & (q % 1 == 0)).first()[0]


def test_components_with_odd_edges(spark):
    edges = spark.createDataFrame([(5, 3), (3, 5), (3, 9), (7, 7), (None, 1), (11, 10)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(3, 3), (5, 3), (9, 3), (10, 10), (11, 10)}
    assert connected_components(edges.limit(0)).count() == 0


def test_two_stops_never_bring_back_older_rows(spark, tmp_path):
    path = f"{tmp_path}/t"
    for version in (1, 2):
        tables.overwrite_table(spark.range(version, version + 1), path)
        # As if the run had stopped right after moving the table aside.
        aside = f"{tmp_path}/.t.previous-{tables.swap_token()}"
        files.rename(spark, path, aside)
        assert tables.read_table(spark, path).first()[0] == version
        tables.recover_table(spark, path)
        # As if the next run had stopped before clearing its old copy.
        spark.range(version, version + 1).write.parquet(f"{tmp_path}/.t.previous-{tables.swap_token()}")
    files.rename(spark, path, f"{tmp_path}/.t.previous-{tables.swap_token()}")
    tables.recover_table(spark, path)
    assert tables.read_table(spark, path).first()[0] == 2
