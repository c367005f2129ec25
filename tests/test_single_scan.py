"""Reports with several parts read the sales table once, however many files it has."""

from __future__ import annotations

import os

import pytest

from rxlens.plans import sales as jobs


@pytest.mark.parametrize("job", [
    jobs.stock_report, jobs.state_stock_reports, jobs.location_stock_reports, jobs.market_leaders,
    jobs.top_city_trends, jobs.category_highlights,
], ids=lambda job: job.__name__)
def test_parts_come_from_one_stored_aggregate(spark, tmp_path, job):
    table = "pharmacy_sales.parquet"
    rows = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/{table}")
    rows.repartition(16).write.parquet(str(tmp_path / table))
    report = job(spark, str(tmp_path))
    assert report.count() > 0
    assert not [f for f in report.inputFiles() if table in f]
