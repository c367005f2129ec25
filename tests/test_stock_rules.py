"""Stock rules over a grid that reaches every row, boundary and cap of the rule table,
checked against a plain-Python statement of the same rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxlens.operators.stock import apply_stock_rules

SHARES = [10, 15, 16, 20, 21, 30, 31]
GROWTHS = [-40, -15, -12, -10, -7, -5, 0, 5, 6, 15, 16, 25, 40]


def expected(share, g):
    if share is None:
        return None, None, None
    if share > 30:
        if g > 5:
            return "Strong Growth", "increase_leader", min(20, g)
        if g > -5:
            return "Stable with High Market Share", "hold_safety_buffer", None
        if g > -10:
            return "Slight Volume Adjustment", "hold_safety_buffer", None
        return "Slight Volume Adjustment", "minor_adjustment", None
    if g > 15:
        return "Strong Growth", "increase", min(30, g)
    if g > 5:
        return "Moderate Growth", "increase_gradually", min(15, g)
    if g > -5:
        return "Stable", "hold_monitor" if share > 20 else "hold_spike_buffer", None
    if share > 15:
        return "Declining", "review_reduce", min(10, -g)
    return "Declining", "reduce", min(15, -g)


def test_rule_grid(spark):
    rows = [(float(s), float(g)) for s in SHARES for g in GROWTHS] + [(None, 3.0), (None, 20.0)]
    df = spark.createDataFrame(rows, "share_pct DOUBLE, growth_pct DOUBLE")
    got = apply_stock_rules(df).collect()
    assert len(got) == len(rows)
    actions = set()
    for r in got:
        traj, action, change = expected(r.share_pct, r.growth_pct)
        assert (r.trajectory, r.action, r.change_pct) == (traj, action, change), r
        assert r.seasonal_flag == (abs(r.growth_pct) > 15)
        actions.add(action)
    assert actions - {None} == {"increase_leader", "hold_safety_buffer", "minor_adjustment",
                                "increase", "increase_gradually", "hold_monitor",
                                "hold_spike_buffer", "review_reduce", "reduce"}


@pytest.mark.parametrize("adjustment,band", [(10.0, "neutral"), (-10.0, "neutral"),
                                             (10.01, "up"), (-10.01, "down"), (None, "neutral")])
def test_adjustment_bands(spark, adjustment, band):
    from rxlens.operators import stock

    # Two made-up states whose share of one category gives the wanted adjustment.
    share = 50.0 + (adjustment or 0.0)
    rows = [("AA", "2024-01-01 10:00:00", share), ("BB", "2024-01-01 11:00:00", 100.0 - share)]
    if adjustment is None:
        rows = [("AA", "2024-01-01 10:00:00", 0.0), ("BB", "2024-01-01 11:00:00", 0.0)]
    df = spark.createDataFrame(rows, "state STRING, datum STRING, n02be DOUBLE").select(
        "state", F.col("datum").cast("timestamp_ntz").alias("datum"), "n02be",
        *[F.lit(0.0).alias(c) for c in ["anti_inflammatory_acetic_acid",
                                        "anti_inflammatory_propionic_acid",
                                        "salicylic_acid_analgesics", "anxiolytics",
                                        "hypnotics_sedatives", "airway_disease_medications",
                                        "antihistamines"]])
    got = {r.state: r for r in stock.ranked_adjustments(df).where("category = 'n02be'").collect()}
    assert got["AA"].band == band
    if adjustment is None:
        assert [got["AA"].rank, got["BB"].rank] == [1, 2]


@pytest.mark.parametrize("units,level", [(80.0, "Medium"), (50.0, "Low"), (81.0, "High"),
                                         (51.0, "Medium")])
def test_volume_tier_boundaries(spark, units, level):
    from rxlens.operators import geo

    # Made-up places: the best sells 100 units, the other the tested amount.
    cols = ["state", "city", "datum", "n02be"]
    rows = [("TX", "Alpha", "2024-01-01 10:00:00", 100.0), ("TX", "Beta", "2024-01-01 11:00:00", units)]
    df = spark.createDataFrame(rows, cols).withColumn("datum", F.col("datum").cast("timestamp_ntz"))
    centroids = spark.createDataFrame([("TX", 31.0, -99.0)], "state STRING, lat DOUBLE, lon DOUBLE")
    got = {r.city: r for r in geo.category_volume_tiers(df, centroids).collect()}
    assert got["Beta"].level == level
    assert got["Alpha"].level == "High" and got["Alpha"].radius == 30.0
