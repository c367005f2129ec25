"""Moving averages and momentum on series where instant i carries i units."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxlens.catalog import CATEGORY_NAMES
from rxlens.operators import trend

CASES = [  # n, baseline, recent, growth, trend
    (6, None, None, 0.0, "Downward"),
    (7, None, 4.0, 0.0, "Downward"),
    (8, 5.0, 4.5, -10.0, "Downward"),
    (14, 8.0, 8.0, 0.0, "Downward"),
    (21, 8.0, 15.0, 87.5, "Upward"),
    (28, 8.0, 22.0, 175.0, "Upward"),
]


def _series(spark, n, keys=()):
    start = dt.datetime(2024, 1, 1)
    rows = [(start + dt.timedelta(minutes=i), float(i)) for i in range(1, n + 1)]
    df = spark.createDataFrame(rows, "datum TIMESTAMP_NTZ, n02be DOUBLE")
    others = [F.lit(0.0).alias(c) for c in CATEGORY_NAMES if c != "n02be"]
    return df.select("datum", "n02be", *others, F.lit("S1").alias("state"))


@pytest.mark.parametrize("n,baseline,recent,growth,direction", CASES)
def test_market_trend(spark, n, baseline, recent, growth, direction):
    row = trend.market_trend(_series(spark, n)).first()
    assert row.baseline_avg == pytest.approx(baseline) if baseline is not None else row.baseline_avg is None
    assert row.recent_avg == pytest.approx(recent) if recent is not None else row.recent_avg is None
    assert row.trend == direction


@pytest.mark.parametrize("n,baseline,recent,growth,direction", CASES)
def test_momentum_per_group_matches(spark, n, baseline, recent, growth, direction):
    got = {r.category: r for r in trend.category_momentum(_series(spark, n), ["state"]).collect()}
    assert got["n02be"].growth_pct == pytest.approx(growth)
    assert got["antihistamines"].growth_pct == 0.0


@pytest.mark.parametrize("block_size", [7, 8, 13, 1 << 20])
def test_moving_average_matches_brute_force(spark, block_size):
    n = 40
    df = _series(spark, n)
    got = {(r.series, r.datum): r.ma for r in trend.moving_average(df, block_size=block_size).collect()}
    start = dt.datetime(2024, 1, 1)
    for i in range(1, n + 1):
        want = None if i < 7 else sum(range(i - 6, i + 1)) / 7
        ma = got[("n02be", start + dt.timedelta(minutes=i))]
        assert (ma is None and want is None) or ma == pytest.approx(want)
        assert got[("all", start + dt.timedelta(minutes=i))] == ma
    assert len(got) == n * 9


def test_moving_average_same_result_with_more_partitions(spark):
    df = _series(spark, 60).repartition(5)
    a = sorted(trend.moving_average(df, block_size=9).collect())
    b = sorted(trend.moving_average(_series(spark, 60).coalesce(1)).collect())
    assert a == b


def test_previous_baseline(spark):
    row = trend.market_trend(_series(spark, 28), baseline="previous").first()
    assert row.baseline_avg == pytest.approx(15.0) and row.recent_avg == pytest.approx(22.0)
    got = {r.category: r for r in trend.category_momentum(_series(spark, 28),
                                                           baseline="previous").collect()}
    assert got["n02be"].growth_pct == pytest.approx(46.6667, abs=1e-4)


def test_day_grain_pools_instants_of_a_day(spark):
    df = _series(spark, 30)
    points = trend.instant_points(df, (), None, "day").collect()
    assert len(points) == 1 and points[0]["n02be"] == sum(range(1, 31))
