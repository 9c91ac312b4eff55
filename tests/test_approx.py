"""Approximate and learned queries checked against brute-force answers."""

import math

import pytest
from pyspark.sql import functions as F

from kirana.plans import analytics
from kirana.sources import Tables


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def tables(spark, request):
    from tests.conftest import DATA
    return Tables(spark, f"{DATA}/{request.param}")


def _invoice_lines(t):
    heads = t.billing_docs.where(F.col("doctype") == "Sales Invoice").select(
        F.col("name").alias("parent"), "customer", "docstatus", "is_return")
    return t.billing_lines.join(heads, "parent")


def test_distinct_stores_within_five_percent(tables):
    exact = {r.item_code: r.n for r in _invoice_lines(tables).groupBy("item_code")
             .agg(F.countDistinct("customer").alias("n")).collect()}
    est = {r.item_code: r.stores_estimate for r in
           analytics.approx_distinct_stores_per_item(tables.billing_docs, tables.billing_lines).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_rate_quantiles_within_rank_bounds(tables):
    got = {r.item_code: r for r in
           analytics.approx_rate_quantiles_per_item(tables.billing_docs, tables.billing_lines).collect()}
    lines = _invoice_lines(tables).where((F.col("docstatus") == 1) & (F.col("is_return") == 0))
    rates = {}
    for r in lines.select("item_code", "rate").collect():
        rates.setdefault(r.item_code, []).append(r.rate)
    assert set(got) == set(rates)
    for item, rs in rates.items():
        n = len(rs)
        assert got[item].n == n
        for q, v in ((0.5, got[item].p50), (0.9, got[item].p90)):
            below = sum(1 for x in rs if x < v)
            at_or_below = sum(1 for x in rs if x <= v)
            assert below <= math.ceil(q * n) + 0.01 * n
            assert at_or_below >= math.ceil(q * n) - 0.01 * n


def test_heavy_hitters_complete_and_exact(tables):
    n = tables.billing_lines.count()
    counts = {r.item_code: r["count"] for r in tables.billing_lines.groupBy("item_code").count().collect()}
    got = {r.item_code: r.lines_estimate for r in analytics.heavy_hitter_items(tables.billing_lines).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())


def test_forecast_not_worse_than_last_week(tables):
    t = tables
    fc = analytics.weekly_demand_forecast(t.billing_docs, t.billing_lines, t.erp_items)
    rows = fc.collect()
    assert rows and all(r.forecast_qty >= 0 for r in rows)
    assert len({r.week_start for r in rows}) == 8
    q = analytics.forecast_quality(t.billing_docs, t.billing_lines, t.erp_items, fc).collect()[0]
    assert q.forecast_ratio <= q.naive_ratio + 1e-9
