"""Basket analysis against brute force, sketches against their error bounds,
models against held-out quality."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter

import numpy as np
import pytest

from ordermart.functions.parsing import kept_code_sql, latest_sql, order_instant_sql, parse_number_sql
from ordermart.plans import analytics
from ordermart.sources.tables import read_source_table
from tests.conftest import duck


def _baskets(source_dir):
    rows = duck(source_dir).execute("""
        SELECT DISTINCT i.order_id, i.product_id FROM order_item i
        WHERE i.product_id IS NOT NULL
          AND i.order_id IN (SELECT order_id FROM order_header)""").fetchall()
    b = {}
    for o, p in rows:
        b.setdefault(o, set()).add(p)
    return b


def _itemset_counts(baskets, size):
    c = Counter()
    for items in baskets.values():
        for combo in itertools.combinations(sorted(items), size):
            c[combo] += 1
    return c


@pytest.fixture(scope="module")
def baskets01(sf01):
    return _baskets(sf01)


def test_pair_copurchase_brute_force(spark, sf01, baskets01):
    got = {(r.product_a, r.product_b): r.orders
           for r in analytics.product_pair_copurchase(spark, sf01, 5).collect()}
    want = {k: v for k, v in _itemset_counts(baskets01, 2).items() if v >= 5}
    assert got == want


def test_frequent_sets_brute_force(spark, sf01, baskets01):
    got = {tuple(r["items"]): (r["size"], r["orders"])
           for r in analytics.frequent_product_sets(spark, sf01, 20).collect()}
    want = {}
    for size in (1, 2, 3):
        for k, v in _itemset_counts(baskets01, size).items():
            if v >= 20:
                want[k] = (size, v)
    assert got == want
    assert any(s == 2 for s, _ in got.values())


def test_association_rules_brute_force(spark, sf01, baskets01):
    n = len(baskets01)
    singles = _itemset_counts(baskets01, 1)
    pairs = _itemset_counts(baskets01, 2)
    want = {}
    for (a, b), nab in pairs.items():
        if nab < 5:
            continue
        for x, y in ((a, b), (b, a)):
            conf = nab / singles[(x,)]
            if conf >= 0.05:
                want[(x, y)] = (nab, nab / n, conf, conf / (singles[(y,)] / n))
    got = {(r.antecedent, r.consequent): (r.orders, r.support, r.confidence, r.lift)
           for r in analytics.product_association_rules(spark, sf01, 5, 0.05).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k][0] == v[0] and all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got[k][1:], v[1:]))


def test_copurchase_rank_solves_pagerank(spark, sf001):
    baskets = _baskets(sf001)
    pairs = _itemset_counts(baskets, 2)
    nodes = sorted({p for pair in pairs for p in pair})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), c in pairs.items():
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = c
    m = w / w.sum(axis=0, keepdims=True)
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {r.product_id: r["rank"] for r in analytics.product_copurchase_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    for p in nodes:
        assert math.isclose(got[p], exact[idx[p]], rel_tol=1e-6)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)


def test_approx_distinct_within_five_percent(spark, sf01):
    exact = dict(duck(sf01).execute(f"""
        SELECT CAST({order_instant_sql('order_date')} AS DATE) d, count(DISTINCT customer_id)
        FROM order_header WHERE customer_id IS NOT NULL AND {order_instant_sql('order_date')} IS NOT NULL
        GROUP BY 1""").fetchall())
    got = {r.order_date: r.est_customers
           for r in analytics.approx_distinct_customers_by_day(spark, sf01).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles_rank_error(spark, sf01):
    rows = duck(sf01).execute(f"""
        SELECT upper(trim(currency)), {parse_number_sql('order_amount')} AS a
        FROM {latest_sql('order_header', 'order_id')} x
        WHERE upper(trim(currency)) IS NOT NULL AND {parse_number_sql('order_amount')} IS NOT NULL
    """).fetchall()
    by = {}
    for c, a in rows:
        by.setdefault(c, []).append(a)
    got = {r.currency: r for r in analytics.approx_order_amount_quantiles(spark, sf01).collect()}
    assert set(got) == set(by)
    for c, vals in by.items():
        vals = sorted(vals)
        n = len(vals)
        for q, v in ((0.5, got[c].p50), (0.9, got[c].p90), (0.99, got[c].p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters_bounds(spark, sf01):
    counts = dict(duck(sf01).execute(
        "SELECT product_id, count(*) FROM order_item WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.product_id: r.est_rows for r in analytics.approx_heavy_hitter_products(spark, sf01).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, e in got.items():
        assert abs(e - counts[p]) <= 0.001 * n


def test_heavy_hitters_with_many_partitions(spark, sf01):
    from ordermart.operators import sketches
    items = read_source_table(spark, sf01, "order_item").repartition(16)
    counts = dict(duck(sf01).execute(
        "SELECT product_id, count(*) FROM order_item WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.product_id: r.est_rows
           for r in sketches.approx_heavy_hitter_products(items, error=0.0005).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got and abs(got[p] - c) <= 0.001 * n


def _auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_cancellation_model_auc(spark, sf01):
    got = {r.order_id: r.cancel_probability
           for r in analytics.order_cancellation_model(spark, sf01).collect()}
    labels = dict(duck(sf01).execute(f"""
        SELECT order_id, CAST(TRY_CAST(NULLIF(regexp_extract(status, '^\\s*([+-]?\\d+)(\\.\\d+)?\\s*$', 1), '') AS INTEGER) = 2 AS INTEGER)
        FROM {latest_sql('order_header', 'order_id')} x
        WHERE order_id % 5 = 0
          AND TRY_CAST(NULLIF(regexp_extract(status, '^\\s*([+-]?\\d+)(\\.\\d+)?\\s*$', 1), '') AS INTEGER) IS NOT NULL
    """).fetchall())
    assert set(got) == set(labels)
    assert all(0.0 <= p <= 1.0 for p in got.values())
    keys = sorted(labels)
    assert _auc([labels[k] for k in keys], [got[k] for k in keys]) >= 0.70


def test_reorder_model_auc(spark, sf01):
    cutoff = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
    found = {r[0]: r[1] for r in analytics.customer_reorder_model(spark, sf01, cutoff).collect()}
    labels = dict(duck(sf01).execute(f"""
        SELECT customer_id, CAST(bool_or(ts >= '2024-10-01' AND ts < TIMESTAMP '2024-10-01' + INTERVAL 90 DAY) AS INTEGER)
        FROM (SELECT *, {order_instant_sql('order_date')} AS ts FROM {latest_sql('order_header', 'order_id')})
        WHERE customer_id % 5 = 0 AND ts IS NOT NULL AND {kept_code_sql('status')}
        GROUP BY 1 HAVING min(ts) < '2024-10-01'""").fetchall())
    assert found.keys() == labels.keys() and all(0 <= p <= 1 for p in found.values())
    assert _auc([labels[k] for k in found], list(found.values())) >= 0.75


def test_kmeans_segments_cover_customers(spark, sf01):
    df = analytics.customer_segments_kmeans(spark, sf01, as_of="2025-01-01 00:00:00")
    rows = df.collect()
    n = duck(sf01).execute(f"""
        SELECT count(DISTINCT customer_id) FROM {latest_sql('order_header', 'order_id')} o
        WHERE customer_id IS NOT NULL AND {kept_code_sql('status')}
          AND {order_instant_sql('order_date')} IS NOT NULL""").fetchone()[0]
    assert len(rows) == n == len({r.customer_id for r in rows})
    assert {r.segment for r in rows} <= set(range(5))


def test_everybody_gets_ten_unbought_products(spark, sf01):
    df = analytics.product_recommendations(spark, sf01)
    rows = df.collect()
    assert rows and all(1 <= r["rank"] <= 10 for r in rows)
    bought = set(duck(sf01).execute(f"""
        SELECT DISTINCT o.customer_id, i.product_id
        FROM {latest_sql('order_item', 'order_item_id')} i
        JOIN {latest_sql('order_header', 'order_id')} o USING (order_id)
        WHERE {kept_code_sql('o.status')} AND {order_instant_sql('o.order_date')} IS NOT NULL
          AND {parse_number_sql('i.quantity')} > 0""").fetchall())
    bought = {(c, p) for c, p in bought if c is not None and p is not None}
    assert not any((r.customer_id, r.product_id) in bought for r in rows)
    products = len({p for _, p in bought})
    owned, got = Counter(c for c, _ in bought), Counter(r.customer_id for r in rows)
    assert got == {c: min(10, products - n) for c, n in owned.items() if n < products}


@pytest.mark.parametrize("job", [analytics.frequent_product_sets, analytics.product_association_rules])
def test_baskets_are_not_joined_with_themselves(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "order_id" in line]


def test_recommendations_meet_once_by_customer(spark, sf001):
    plan = analytics.product_recommendations(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(customer_id" in line]
    assert "LeftAnti" not in plan and not [line for line in shuffles if "product_id" in line.split("), ")[0]]


def test_cancellation_features_are_built_once(spark, sf001):
    plan = analytics.order_cancellation_model(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "parquet" not in plan.lower()
