"""Approximate summaries against exact answers, the CSV export round trip, and the
quality report on made-up rows."""

from __future__ import annotations

import datetime as dt
import glob
import math

import pytest
from pyspark.sql import functions as F

from rxlens.operators import approx, quality
from rxlens.plans.sales import load_sales


@pytest.fixture(scope="module")
def sales(spark, data_root):
    return load_sales(spark, f"{data_root}/sf0.01").cache()


def test_monthly_store_counts_within_five_percent(sales):
    got = {r.month: r for r in approx.approx_monthly_location_counts(sales).collect()}
    exact = {r.month: r for r in sales.groupBy(F.date_format("datum", "yyyy-MM").alias("month"))
             .agg(F.count_distinct("location").alias("n"), F.count(F.lit(1)).alias("t")).collect()}
    assert got.keys() == exact.keys()
    for m, r in exact.items():
        assert abs(got[m].locations - r.n) <= 0.05 * r.n
        assert got[m].transactions == r.t


def test_daily_revenue_quantiles_within_rank_error(sales):
    daily = sorted(r.v for r in sales.groupBy(F.to_date("datum"))
                   .agg(F.coalesce(F.sum("total_cost"), F.lit(0.0)).alias("v")).collect())
    n = len(daily)
    for r in approx.daily_revenue_quantiles(sales).collect():
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(daily) if v == r.daily_revenue]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_top_locations_are_exact(sales):
    got = [(r.location, r.rows) for r in approx.top_locations(sales).collect()]
    exact = (sales.where("location IS NOT NULL").groupBy("location").count()
             .orderBy(F.desc("count"), "location").limit(10).collect())
    assert got == [(r.location, r["count"]) for r in exact]


def test_quality_report_counts(spark):
    # Made-up raw till rows with one problem each, plus an exact repeat and a re-sent id.
    cols = ["sale_id", "datum", "state", "city", "location", "anti_inflammatory_acetic_acid",
            "anti_inflammatory_propionic_acid", "salicylic_acid_analgesics", "n02be",
            "anxiolytics", "hypnotics_sedatives", "airway_disease_medications", "antihistamines",
            "received_at"]
    t = dt.datetime(2024, 1, 1)
    base = [1.0] * 8
    rows = [
        (1, "2024-01-01 10:00:00", "TX", "Austin", "L1", *base, t),
        (1, "2024-01-01 10:00:00", "TX", "Austin", "L1", *base, t),
        (1, "2024-01-01 10:00:00", "TX", "Austin", "L1", *base, dt.datetime(2024, 2, 1)),
        (2, None, "tx", None, None, None, float("nan"), -1.0, *base[3:], t),
        (3, "31.12.2023", "XX", "Dallas", "L2", *base, t),
    ]
    raw = spark.createDataFrame(rows, cols)
    centroids = spark.createDataFrame([("TX", 31.0, -99.0)], "state STRING, lat DOUBLE, lon DOUBLE")
    got = {(r.column, r.issue): r.rows for r in quality.sales_quality_report(raw, centroids).collect()}
    assert len(got) == 6 + 8 * 3 + 2
    assert got[("datum", "null")] == 1 and got[("datum", "unparseable")] == 1
    assert got[("state", "unknown")] == 2 and got[("state", "null")] == 0
    assert got[("city", "null")] == 1 and got[("location", "null")] == 1
    assert got[("anti_inflammatory_acetic_acid", "null")] == 1
    assert got[("anti_inflammatory_propionic_acid", "nan")] == 1
    assert got[("anti_inflammatory_propionic_acid", "null")] == 0
    assert got[("salicylic_acid_analgesics", "negative")] == 1
    assert got[("*", "repeated_row")] == 1
    assert got[("sale_id", "conflicting_id")] == 1
