"""Laws every report must keep, checked on the sf0.01 tables and the table copy with
nulls and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxlens.operators import categories, geo, overview, stock, temporal
from rxlens.plans.sales import load_sales


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sales(request, spark, data_root):
    return load_sales(spark, f"{data_root}/{request.param}").cache()


def test_shares_sum_to_100(sales):
    total = sum(r.share_pct for r in stock.market_share(sales).collect())
    assert total == pytest.approx(100.0)
    by_month = (temporal.monthly_market_share(sales).groupBy("month")
                .agg(F.sum("share_pct").alias("s")).collect())
    assert all(r.s is None or r.s == pytest.approx(100.0) for r in by_month)


def test_adjustments_sum_to_zero(sales):
    sums = (stock.regional_adjustments(sales).groupBy("category")
            .agg(F.sum("share_pct").alias("share"), F.sum("adjustment").alias("adj")).collect())
    for r in sums:
        assert r.share == pytest.approx(100.0) and r.adj == pytest.approx(0.0, abs=1e-9)


def test_correlation_is_symmetric_with_unit_diagonal(sales):
    corr = {(r.category_a, r.category_b): r.corr
            for r in categories.category_correlation(sales).collect()}
    assert len(corr) == 64
    for (a, b), v in corr.items():
        assert corr[(b, a)] == pytest.approx(v) if v is not None else corr[(b, a)] is None
        if a == b:
            assert v in (None, 1.0)


def test_grid_has_every_cell(sales):
    assert temporal.day_hour_grid(sales).count() == 168
    assert temporal.day_hour_pivot(sales).count() == 7


def test_monthly_revenue_adds_up_to_total(sales):
    months = sum(r.total_sales for r in temporal.monthly_sales(sales).collect())
    assert months == pytest.approx(overview.sales_overview(sales).first().total_sales)


def test_each_state_leads_exactly_once(sales):
    rows = geo.category_leading_states(sales).where("state IS NOT NULL").collect()
    states = [r.state for r in rows]
    assert len(states) == len(set(states)) == geo.state_top_category(sales).count()


def test_results_do_not_depend_on_partitioning(sales):
    one = sorted(stock.stock_report(sales.coalesce(1)).collect())
    many = sorted(stock.stock_report(sales.repartition(7)).collect())
    assert len(one) == len(many) == 8
    for a, b in zip(one, many):
        assert a.category == b.category and a.action == b.action and a.top_state == b.top_state
        assert a.share_pct == pytest.approx(b.share_pct)
        assert a.growth_pct == pytest.approx(b.growth_pct)
