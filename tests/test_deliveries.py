"""Deliveries merged into one stored table: any order, any split, repeats and broken loads give the same table."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rxlens.sources import deliveries
from rxlens.sources.deliveries import merge_delivery, read_deliveries
from rxlens.sources.ingest import enrich_sales
from rxlens.sources.tables import read_table


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.001", "pharmacy_sales").where("datum like '%2023%' or datum is null or sale_id % 50 = 0")


def rows_of(table):
    return Counter(map(tuple, table.select(sorted(table.columns)).collect()))


@pytest.fixture(scope="module")
def expected(raw):
    """The table by a dictionary of the enriched rows."""
    arrivals, names = defaultdict(list), None
    for r in enrich_sales(raw).collect():
        values = r.asDict()
        at = values.pop("received_at")
        arrivals[tuple(sorted(values.items()))].append(at)
    return Counter(tuple(v for _, v in sorted([*key, ("received_at", min(at)), ("last_received_at", max(at))])) for key, at in arrivals.items())


def test_order_split_and_repeats_of_deliveries_do_not_matter(spark, raw, expected, scratch_dir):
    early = raw.where("received_at < timestamp_ntz '2023-09-01'")
    late = raw.where("received_at >= timestamp_ntz '2023-09-01'")
    for name, loads in {"in order": [early, late], "reversed, twice": [late, early, late], "mixed": [raw.where("sale_id % 3 = 1"), raw]}.items():
        for part in loads:
            merge_delivery(part, f"{scratch_dir}/{name}")
        assert rows_of(read_deliveries(spark, f"{scratch_dir}/{name}")) == expected, name
    assert sum(expected.values()) < enrich_sales(raw).count()


def test_a_broken_load_leaves_the_table_as_it_was(spark, raw, scratch_dir, monkeypatch):
    first, second = raw.where("sale_id % 2 = 0"), raw.where("sale_id % 2 = 1")
    merge_delivery(first, scratch_dir)
    before = rows_of(read_deliveries(spark, scratch_dir))

    def stop(*_):
        raise RuntimeError("the machine stopped")

    monkeypatch.setattr(deliveries, "remove_own", stop)
    with pytest.raises(RuntimeError):
        merge_delivery(second, scratch_dir)
    assert rows_of(read_deliveries(spark, scratch_dir)) == before
    monkeypatch.undo()
    merge_delivery(second, scratch_dir)
    merge_delivery(raw, f"{scratch_dir}/whole")
    assert rows_of(read_deliveries(spark, scratch_dir)) == rows_of(read_deliveries(spark, f"{scratch_dir}/whole"))


def test_only_touched_months_are_written_again(spark, raw, scratch_dir):
    merge_delivery(raw, scratch_dir)
    one = enrich_sales(raw).where("datum < timestamp_ntz '2023-06-01' and datum >= timestamp_ntz '2023-05-01'").select("sale_id").distinct()
    merge_delivery(raw.join(one, "sale_id").where("datum like '2023-05%'").withColumn("sale_id", F.col("sale_id") + 10**9), scratch_dir)
    folders = defaultdict(set)
    for file in read_deliveries(spark, scratch_dir).inputFiles():
        folders[file.split("/months/")[1].split("/")[0]].add(file.split("sale_month=")[1].split("/")[0])
    assert {"2023-05"} in folders.values() and len(folders) == 2
    may = read_deliveries(spark, scratch_dir, "2023-05", "2023-05")
    assert {f"{r.datum:%Y-%m}" for r in may.select("datum").collect()} == {"2023-05"}
    assert read_deliveries(spark, scratch_dir, "1999-01", "1999-02").count() == 0


def test_a_delivery_without_readable_rows(spark, raw, scratch_dir):
    with pytest.raises(ValueError, match="no delivery"):
        read_deliveries(spark, scratch_dir)
    result = merge_delivery(raw.where("datum is null").limit(3), scratch_dir)
    assert (result.read_rows, result.written_rows, result.quarantined_rows) == (3, 0, 3)
    assert spark.read.parquet(result.quarantine_path).count() == 3


def test_one_shuffle_merges_and_deals_out_months(raw, monkeypatch):
    monkeypatch.setattr(deliveries, "SHARE_ROWS", 100)
    rows = enrich_sales(raw).withColumn("last_received_at", F.col("received_at"))
    merged = deliveries._single_sales(rows)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(sale_month") == plan.count("Exchange ") == 1
    assert merged.count() == rows.drop("received_at", "last_received_at").distinct().count()
