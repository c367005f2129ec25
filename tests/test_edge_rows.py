"""Hand-checked edge rows: nulls, mixed time formats, empty groups and constant columns.

The rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from rxlens.operators import categories, geo, overview, rankings, temporal
from rxlens.sources.csv import read_sales_csv
from rxlens.sources.ingest import enrich_sales, readable_rows, unreadable_rows

EDGE_CSV = """\
datum,state,city,location,anti_inflammatory_acetic_acid,anti_inflammatory_propionic_acid,salicylic_acid_analgesics,n02be,anxiolytics,hypnotics_sedatives,airway_disease_medications,antihistamines
2023-08-31 10:00:00,TX,Austin,L1,1,0,0,2,0,0,0,0
8/31/2023 15:00,TX,Austin,L1,2,0,0,2,0,0,0,0
12/1/2023,OR,Portland,L2,0,0,0,0,0,0,0,0
2024-02-29 10:00:00,ME,Portland,L3,0,0,0,5,0,0,0,1
2024-02-29 10:00:01,WA,Seattle,L4,,0,0,10,0,0,0,0
2024-04-01 09:00:00,,Boise,L5,0,0,0,0,0,0,0,3
2024-04-02 09:00:00,DC,Washington,,0,0,0.5,9,0,0,0,0
"""


@pytest.fixture(scope="module")
def edge_sales(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    (folder / "sales.csv").write_text(EDGE_CSV)
    return enrich_sales(read_sales_csv(spark, str(folder / "sales.csv"))).cache()


def _approx(a, b):
    return a is None and b is None or (a is not None and b is not None and abs(a - b) < 1e-4)


def test_row_totals_and_price(edge_sales):
    rows = edge_sales.orderBy("datum").collect()
    assert [r.total_units for r in rows] == [3, 4, 0, 6, 10, 3, 9.5]
    assert [r.total_cost for r in rows] == [17, 22, 0, 40, None, 30, 55.5]
    for got, want in zip([r.avg_price_per_unit for r in rows],
                         [5.6667, 5.5, 0, 6.6667, 0, 10, 5.8421]):
        assert _approx(got, want)


def test_overview_figures(edge_sales):
    row = overview.sales_overview(edge_sales).first()
    assert (row.transactions, row.locations) == (7, 5)
    assert row.total_sales == 164.5 and _approx(row.avg_daily_sales, 32.9)
    assert _approx(row.mom_growth, 113.75)
    assert (row.first_date, row.last_date) == (dt.date(2023, 8, 31), dt.date(2024, 4, 2))


def test_monthly_sales(edge_sales):
    got = {r.month: r.total_sales for r in temporal.monthly_sales(edge_sales).collect()}
    assert got == {"2023-08": 39, "2023-12": 0, "2024-02": 40, "2024-04": 85.5}


def test_six_month_window_keeps_time_of_day(edge_sales):
    kept = overview.first_months(edge_sales, 6).collect()
    assert len(kept) == 4
    row = overview.six_month_summary(edge_sales).first()
    assert row.window_end == dt.datetime(2024, 2, 29, 10, 0)
    assert row.total_sales == 17 + 22 + 0 + 40


def test_city_revenue_ranking(edge_sales):
    got = [(r.city, r.total_cost) for r in rankings.top_cities_by_revenue(edge_sales, 10).collect()]
    assert got == [("Washington", 55.5), ("Portland", 40.0), ("Austin", 39.0), ("Boise", 30.0),
                   ("Seattle", 0.0)]


def test_all_zero_place_leads_with_first_category(edge_sales):
    got = {r.state: r.top_medication for r in geo.state_top_category(edge_sales).collect()}
    assert got["OR"] == "anti_inflammatory_acetic_acid"
    assert None not in got


def test_constant_column_has_no_correlation(edge_sales):
    corr = categories.category_correlation(edge_sales).collect()
    assert len(corr) == 64
    assert all(r.corr is None for r in corr if "anxiolytics" in (r.category_a, r.category_b))
    for r in corr:
        assert r.corr is None or -1.0 <= r.corr <= 1.0


def test_unreadable_times_are_quarantined(spark):
    # Made-up sale times covering every accepted form and typical junk.
    texts = ["2024-02-29 10:00:00", "2024-02-29T10:00:00", "2024-02-29", " 2024-2-9 7:05:09 ",
             "2/29/2024 10:00:00", "2/29/2024 10:00", "2/29/2024", "29/02/2024 10:00",
             "01/02/2024 10:00", "", "N/A", "null", "2023-02-30 10:00:00", "31.12.2023",
             "13/45/2022", "0000-00-00 00:00:00", "2024-02-29 24:00:00", "2024-02-29 10:00:60",
             "29/02/2024", None]
    df = spark.createDataFrame([(t,) for t in texts], "datum STRING")
    parsed = {r.datum for r in readable_rows(df).collect()}
    assert parsed == {dt.datetime(2024, 2, 29, 10), dt.datetime(2024, 2, 29),
                      dt.datetime(2024, 2, 9, 7, 5, 9), dt.datetime(2024, 1, 2, 10)}
    assert readable_rows(df).count() == 9
    reasons = {(r.datum, r.reason) for r in unreadable_rows(df).collect()}
    assert (None, "datum_missing") in reasons
    assert ("31.12.2023", "datum_unreadable") in reasons
    assert len(reasons) == 11


def test_supplied_totals_are_kept(spark):
    from rxlens.sources.ingest import enrich_archived_sales

    # Made-up archived export lines with supplied totals, one of them missing.
    cols = ["export_id", "note", "datum", "state", "city", "location",
            "anti_inflammatory_acetic_acid", "anti_inflammatory_propionic_acid",
            "salicylic_acid_analgesics", "n02be", "anxiolytics", "hypnotics_sedatives",
            "airway_disease_medications", "antihistamines", "total_units", "calculated_cost",
            "total_cost"]
    rows = [(1, "x", "9/17/2021 11:43", "CA", "A", "L", 1.0, 0.0, 0.0, 2.0, 0.0, 0.0, 0.0, 0.0,
             None, 17.0, 19.5),
            (2, None, "9/18/2021", None, "B", "M", 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0,
             1.0, None, None)]
    out = enrich_archived_sales(spark.createDataFrame(rows, cols)).orderBy("export_id").collect()
    assert [(r.total_units, r.calculated_cost, r.total_cost) for r in out] == [
        (None, 17.0, 19.5), (1.0, None, None)]
    assert [r.avg_price_per_unit for r in out] == [0.0, 0.0]
    assert out[0].n02be_cost == 12.0


def test_missing_required_column_fails_before_reading(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("datum,state,city\n2024-01-01,TX,Austin\n")
    with pytest.raises(ValueError, match="missing required columns"):
        read_sales_csv(spark, str(tmp_path / "bad.csv"))


def test_header_only_file_gives_no_rows(spark, tmp_path):
    (tmp_path / "empty.csv").write_text(EDGE_CSV.splitlines()[0] + "\n")
    sales = enrich_sales(read_sales_csv(spark, str(tmp_path / "empty.csv")))
    assert sales.count() == 0
    row = overview.sales_overview(sales).first()
    assert row.transactions == 0 and row.total_sales == 0.0 and row.mom_growth == 0.0


def test_na_tokens_and_extra_columns(spark, tmp_path):
    text = ("extra,antihistamines,datum,state,city,location,anti_inflammatory_acetic_acid,"
            "anti_inflammatory_propionic_acid,salicylic_acid_analgesics,n02be,anxiolytics,"
            "hypnotics_sedatives,airway_disease_medications\n"
            "keep me,NA,2024-01-05 10:00:00,TX,Austin,L1,1,0,0,2,0,0,0\n")
    (tmp_path / "odd.csv").write_text(text)
    row = enrich_sales(read_sales_csv(spark, str(tmp_path / "odd.csv"))).first()
    assert row.extra == "keep me" and row.antihistamines is None
    assert row.total_units == 3 and row.total_cost is None


def test_environment_names_data_root():
    assert os.environ["TEST_DATA_DIR"]


def test_single_figure_operators_agree_with_overview(edge_sales):
    row = overview.sales_overview(edge_sales).first()
    assert overview.record_counts(edge_sales).first().asDict() == {
        "transactions": row.transactions, "locations": row.locations}
    bounds = overview.date_bounds(edge_sales).first()
    assert (bounds.min_date, bounds.max_date) == (row.first_date, row.last_date)
    assert overview.total_sales(edge_sales).first().total_sales == row.total_sales
    assert _approx(overview.avg_daily_sales(edge_sales).first().avg_daily_sales, row.avg_daily_sales)
    assert overview.top_category(edge_sales).first().top_category == row.top_category
    assert _approx(overview.mom_growth(edge_sales).first().mom_growth, row.mom_growth)


def test_row_steps_compose_to_enrichment(spark, edge_sales, tmp_path):
    from rxlens.sources.ingest import (
        readable_rows,
        row_avg_price,
        row_category_costs,
        row_total_cost,
        row_total_units,
        tag_season,
    )

    (tmp_path / "s.csv").write_text(EDGE_CSV)
    steps = (readable_rows(read_sales_csv(spark, str(tmp_path / "s.csv")))
             .transform(row_category_costs).transform(row_total_units)
             .transform(row_total_cost).transform(row_avg_price))
    assert steps.select(*edge_sales.columns).exceptAll(edge_sales).count() == 0
    seasons = {r.season for r in tag_season(edge_sales).collect()}
    assert seasons == {"Summer", "Winter", "Spring"}
