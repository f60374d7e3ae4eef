"""Jobs that store intermediates give the same results when the session
names no checkpoint folder and they make one."""

from __future__ import annotations

import pytest

from ordermart.plans import analytics


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("name", ["customer_household_components", "product_copurchase_rank",
                                  "frequent_product_sets"])
def test_same_result_without_checkpoint_folder(spark, sf001, monkeypatch, name):
    with_folder = _rows(getattr(analytics, name)(spark, sf001))
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    without = _rows(getattr(analytics, name)(spark, sf001))
    if name == "product_copurchase_rank":
        assert [r[0] for r in with_folder] == [r[0] for r in without]
        assert all(abs(a[1] - b[1]) <= 1e-9 * a[1] for a, b in zip(with_folder, without))
    else:
        assert with_folder == without


def test_rfm_without_checkpoint_folder(spark, sf001, monkeypatch):
    as_of = "2025-01-01 00:00:00"
    with_folder = _rows(analytics.customer_rfm_segments(spark, sf001, as_of=as_of))
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert _rows(analytics.customer_rfm_segments(spark, sf001, as_of=as_of)) == with_folder
