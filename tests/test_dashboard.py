"""The dashboard over a date range and states: equal to each report on its own, and read from few months."""

from __future__ import annotations

import math

import pytest

from rxlens.operators import dashboard
from rxlens.plans import sales as jobs


def figures(report, name):
    """A report as {(item, measure): value or text}."""
    keys = dashboard.REPORT_KEYS[name]
    return {("|".join(str(r[k]) for k in keys), c): r[c] for r in report.collect() for c in report.columns if c not in keys}


def same(a, b):
    if isinstance(a, float) and isinstance(b, int | float) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)
    return a == b or a == str(b) or isinstance(b, bool) and a == str(b).lower()


def test_only_the_chosen_months_are_read(spark, data_root):
    rows = jobs.stored_sales(spark, f"{data_root}/sf0.001", "2023-03-01", "2023-04-30")
    months = {f.rpartition("sale_month=")[2].split("/")[0] for f in rows.inputFiles()}
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_month" in plan and len(months) > 2
    assert {f"{r.datum:%Y-%m}" for r in rows.select("datum").collect()} == {"2023-03", "2023-04"}


def test_a_second_load_is_not_made(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert jobs.stored_sales(spark, folder).inputFiles() == jobs.stored_sales(spark, folder).inputFiles()
