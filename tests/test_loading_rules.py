"""Rules for CSV files, category choices and symptom names, on made-up rows."""

from __future__ import annotations

import csv
import glob

import pytest

from rxlens.catalog import CATEGORY_NAMES
from rxlens.operators.diagnosis import encode_symptoms, train_disease_model, vocabulary_from_columns
from rxlens.sources.csv import read_sales_csv
from rxlens.sources.ingest import row_total_units

ODD_TEXT = 'PH-1 "Main", second\nfloor'


def test_only_files_with_line_breaks_are_read_whole(spark, scratch_dir):
    names = ["datum", "location", "city", "state", *CATEGORY_NAMES]
    places = ['"PH-1 ""Main"", second"', "PH-2", '""', '"a ""b"""'] * 50
    lines = [f"2024-01-02 03:04:05,{place},Austin,TX{',1.0' * len(CATEGORY_NAMES)}" for place in places]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        for name, last, split in (("plain", "PH-3", True), ("breaks", '"second\nfloor"', False), ("stray", 'PH "3', False)):
            path = f"{scratch_dir}/{name}.csv"
            with open(path, "w") as file:
                file.write("\n".join([",".join(names), *lines, lines[1].replace("PH-2", last)]) + "\n")
            got = read_sales_csv(spark, path)
            assert (got.rdd.getNumPartitions() > 1) == split, name
            assert sorted(map(str, got.collect())) == sorted(map(str, read_sales_csv(spark, path, multi_line=True).collect()))
            assert got.count() == len(lines) + 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_chosen_categories_override_supplied_totals(spark):
    rows = spark.createDataFrame([dict.fromkeys(CATEGORY_NAMES, 2.0) | {"total_units": 16.0}])
    assert row_total_units(rows).first().total_units == 16.0
    assert row_total_units(rows, ["n02be"]).first().total_units == 2.0


def test_symptom_names_are_trimmed_of_all_white_space(spark):
    cases = spark.createDataFrame([(1, ["cough\t", "\n fever", "cough"])], "case_id long, symptoms array<string>")
    row = encode_symptoms(cases, ["cough", "fever"]).first()
    assert (row.features, row.n_symptoms, row.n_unknown) == ([1, 1], 2, 0)


def test_a_symptom_column_may_hold_a_dot(spark):
    rows = spark.createDataFrame([(1, 0, "a"), (0, 1, "b")], "`x.1` int, y int, prognosis string")
    assert train_disease_model(rows).vocabulary == ["x.1", "y"]


def test_a_doubled_label_column_is_refused():
    with pytest.raises(ValueError, match="2 'prognosis' columns"):
        vocabulary_from_columns(["cough", "prognosis", "prognosis "])
