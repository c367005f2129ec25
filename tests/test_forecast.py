"""Demand forecasts: better than last year's month, blind to later sales, and right on a series worked by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxlens.catalog import CATEGORY_NAMES
from rxlens.operators.forecast import demand_forecast, month_factors
from rxlens.plans.sales import load_sales


@pytest.fixture(scope="module")
def sales(spark, data_root):
    return load_sales(spark, f"{data_root}/sf0.01").cache()


def by_key(rows):
    return {(r.location, r.category, r.month): r for r in rows}


def test_trial_errs_less_than_the_same_month_a_year_before(sales):
    rows = by_key(demand_forecast(sales).collect())
    stores = {r.location for r in rows.values()}
    assert len(rows) == len(stores) * len(CATEGORY_NAMES) * 12 == sales.where("location is not null").select("location").distinct().count() * 96
    assert all(r.forecast >= 0 for r in rows.values())
    trial = {k: r for k, r in rows.items() if r.actual is not None}
    assert len(trial) == len(rows) // 2
    units = sales.where("location is not null").groupBy("location", F.date_format(F.add_months("datum", 12), "yyyy-MM").alias("month")).agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in CATEGORY_NAMES]).collect()
    year_before = {(r.location, c, r.month): r[c] for r in units for c in CATEGORY_NAMES}
    assert sum(abs(r.actual - r.forecast) for r in trial.values()) < 0.95 * sum(abs(r.actual - year_before.get(k, 0)) for k, r in trial.items())


def test_later_sales_leave_the_trial_forecast_as_it_was(sales):
    last = sales.agg(F.max("datum")).first()[0]
    start = F.lit(f"{last:%Y-%m}-01").cast("date")
    changed = sales.withColumn("n02be", F.when(F.col("datum") >= F.add_months(start, -5), F.col("n02be") * 9 + 1).otherwise(F.col("n02be")))
    before, after = (by_key(demand_forecast(s).collect()) for s in (sales, changed))
    for key, row in before.items():
        if row.actual is not None:
            assert after[key].forecast == pytest.approx(row.forecast)
    assert any(after[k].forecast != pytest.approx(r.forecast) for k, r in before.items() if r.actual is None)


def test_a_steady_season_is_carried_on():
    # Ten units in most months and forty in December, two years long.
    totals = {m: 40.0 if m % 12 == 11 else 10.0 for m in range(24)}
    factors = month_factors(totals, 23, 12)
    assert [round(factors[m] * 150 / 12, 6) for m in range(24, 36)] == [10] * 11 + [40]
    grown = {m: 2.0 ** (m / 12) for m in range(36)}
    assert month_factors(grown, 35, 6)[41] * sum(grown[m] for m in range(24, 36)) / 12 == pytest.approx(2.0 ** (41 / 12), rel=0.05)
    assert set(month_factors({5: 3.0}, 5, 3).values()) == {1.0} and set(month_factors({}, 0, 2).values()) == {1.0}


def test_no_sales_give_no_forecast(sales):
    assert demand_forecast(sales.where("false")).count() == 0
