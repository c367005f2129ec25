"""A folder of CSV files with differing headers, made up for the test, loaded into one table."""

from __future__ import annotations

import os

import pytest

from rxlens.catalog import CATEGORY_NAMES, UNIT_PRICES
from rxlens.sources.csv import ingest_sales_csv
from rxlens.sources.ingest import read_enriched


def write(folder, name, lines, end="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as file:
        file.write(end.join(lines) + end)


@pytest.fixture()
def folder(scratch_dir):
    units = list(CATEGORY_NAMES)
    write(f"{scratch_dir}/in", "a.csv", [
        ",".join(["sale_id", "datum", "state", "city", "location", *units, "received_at"]),
        '1,2024-02-29 10:00:00,TX, Austin ,"PH-1 ""Main"", north",1,1,1,1,1,1,1,1,2024-03-01 00:00:00.000001',
        '2,2/29/2024,NA,null,"two\nlines",2,,nan,many,1.5d,1e1,NULL,-1,',
        "3,2023-02-30 10:00:00,TX,Austin,PH-1,1,1,1,1,1,1,1,1,"])
    write(f"{scratch_dir}/in/old", "b 1.csv", [
        ",".join(["export_id", "location", "datum", "city", "state", *reversed(units), "total_units", "calculated_cost", "total_cost", "till_note"]),
        "7,PH-2,9/17/2021 11:43,Boston,MA,8,7,6,5,4,3,2,1,99,,50,N/A "], end="\r\n")
    write(f"{scratch_dir}/in/old", "c.csv", [",".join(["datum", "location", "city", "state", *units, "total_units"]), "2021-01-05,PH-3,,,1,1,1,1,1,1,1,1,4"])
    return scratch_dir


def test_columns_are_bound_by_name_in_each_file(spark, folder):
    result = ingest_sales_csv(spark, f"{folder}/in", f"{folder}/out")
    assert (result.tables.read_rows, result.tables.written_rows, result.tables.quarantined_rows, result.not_numbers) == (5, 4, 1, 2)
    rows = {r.location: r for r in read_enriched(spark, result.tables.enriched_path).collect()}
    one, two, old, part = rows['PH-1 "Main", north'], rows["two\nlines"], rows["PH-2"], rows["PH-3"]
    assert (one.sale_id, one.city, one.received_at.microsecond, one.total_cost, one.total_units) == (1, " Austin ", 1, sum(UNIT_PRICES.values()), 8)
    assert [two[c] for c in CATEGORY_NAMES] == [2, None, None, None, None, 10, None, -1]
    assert (two.state, two.city, two.received_at, two.total_units, two.total_cost, f"{two.datum}") == (None, None, None, 11, None, "2024-02-29 00:00:00")
    assert [old[c] for c in CATEGORY_NAMES] == [1, 2, 3, 4, 5, 6, 7, 8]
    assert (old.export_id, old.sale_id, old.total_units, old.calculated_cost, old.total_cost, old.avg_price_per_unit) == (7, None, 99, None, 50, 50 / 99)
    assert old.till_note == "N/A "
    assert (part.total_units, part.total_cost) == (4, sum(UNIT_PRICES.values()))
    assert spark.read.parquet(result.tables.quarantine_path).first().datum == "2023-02-30 10:00:00"


def test_a_file_without_a_required_column_is_named(spark, folder):
    write(f"{folder}/in", "bad.csv", ["datum,state", "2024-01-01,TX"])
    with pytest.raises(ValueError, match="bad.csv is missing required columns: city, location"):
        ingest_sales_csv(spark, f"{folder}/in", f"{folder}/out")
    assert not os.path.exists(f"{folder}/out")
