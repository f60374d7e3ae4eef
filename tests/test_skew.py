"""Skew handling gives exactly the plain join's rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordermart.operators import silver
from ordermart.operators.common import frequent_keys, left_join_dimension, left_join_salted
from ordermart.plans import marts
from tests.conftest import assert_same_rows


def _fact_dim(spark):
    # Made-up rows: key 1 holds most rows, key 9 has no dimension row, NULL keys repeat.
    fact = spark.createDataFrame(
        [(i, 1 if i % 3 else (None if i % 7 == 0 else i % 5)) for i in range(600)],
        "row_id long, k long")
    dim = spark.createDataFrame([(1, "a"), (1, "a2"), (2, "b"), (3, "c"), (4, "d"), (0, "z")],
                                "dk long, v string")
    return fact, dim


def test_frequent_keys_finds_the_hot_key(spark):
    fact, _ = _fact_dim(spark)
    assert frequent_keys(fact, "k", 0.3) == [1]


def test_salted_join_equals_plain_join(spark):
    fact, dim = _fact_dim(spark)
    plain = fact.join(dim, fact["k"] == dim["dk"], "left")
    salted = left_join_salted(fact, dim, "k", "dk", [1], salt_from="row_id", salts=8)
    assert_same_rows(salted, plain.collect())


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_dimension_join_without_broadcast_equals_plain(spark, no_broadcast):
    fact, dim = _fact_dim(spark)
    plain = fact.join(dim, fact["k"] == dim["dk"], "left")
    shuffled = left_join_dimension(fact, dim, "k", "dk", salt_from="row_id", hot_share=0.2)
    assert "_salt" in shuffled._jdf.queryExecution().analyzed().toString()
    assert_same_rows(shuffled, plain.collect())


def test_products_join_alike_with_and_without_broadcast(spark, odd, request):
    t = marts.silver_inputs(spark, odd)
    joined = silver.attach_products(t["order_item"], t["product"])
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().sparkPlan().toString()
    rows = joined.collect()
    request.getfixturevalue("no_broadcast")
    shuffled = silver.attach_products(t["order_item"], t["product"])
    assert "SortMergeJoin" in shuffled._jdf.queryExecution().sparkPlan().toString()
    assert_same_rows(shuffled, rows)


def test_silver_with_salted_products_equals_silver(spark, sf001):
    t = marts.silver_inputs(spark, sf001)
    hot = frequent_keys(t["order_item"], "product_id", 0.01)
    assert hot
    salted = silver.order_item_silver(**t, sort=False, hot_products=hot)
    assert_same_rows(salted, marts.order_item_silver(spark, sf001, sort=False).collect())
    assert salted.where(F.col("product_id").isin(hot)).count() > 0


def test_rank_lowest_ties_matches_brute_force(spark):
    from ordermart.operators.common import rank_lowest_ties

    # Made-up values: one value shared by half the rows, many small ties.
    vals = [(i, 1.0 if i % 2 else (i % 37) * 1.5) for i in range(1000)]
    df = spark.createDataFrame(vals, "id long, v double")
    for ascending in (True, False):
        got = {r.id: r.r for r in rank_lowest_ties(df, "v", "r", ascending=ascending, buckets=7).collect()}
        for i, v in vals:
            smaller = sum(1 for _, w in vals if (w < v if ascending else w > v))
            assert got[i] == 1 + smaller


def test_silver_with_salted_orders_equals_silver(spark, sf001):
    t = marts.silver_inputs(spark, sf001)
    hot = frequent_keys(t["order_item"], "order_id", 0.001)
    assert hot
    salted = silver.order_item_silver(**t, sort=True, hot_orders=hot)
    plain = marts.order_item_silver(spark, sf001, sort=True)
    assert_same_rows(salted, plain.collect())
    first = [r.order_item_id for r in salted.limit(20).collect()]
    assert first == [r.order_item_id for r in plain.limit(20).collect()]
