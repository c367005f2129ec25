"""Streaming jobs stopped and restarted over a landing folder: nothing lost or doubled.

The landing folders are built from the small test tables, split into files in arrival
order; the late-row case uses made-up rows.
"""

from __future__ import annotations

import datetime as dt

import pyarrow.compute as pc
import pyarrow.parquet as pq

from rxlens.catalog import CATEGORY_NAMES
from rxlens.operators.diagnosis import predict_disease, train_disease_model
from rxlens.sources.ingest import enrich_sales, unreadable_rows
from rxlens.streaming import cases as case_jobs
from rxlens.streaming import sales as sales_jobs
from rxlens.streaming.sources import case_stream, till_stream


def _land(src: str, folder, prefix: str, order: str, parts: int):
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, [(order, "ascending")]))
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = folder / f"{prefix}-{i:03d}.parquet"
        files.append((path, chunk))
    return files


def _write(files):
    for path, chunk in files:
        pq.write_table(chunk, path)


def test_ingest_restart_neither_loses_nor_doubles(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.001/pharmacy_sales.parquet"
    landing = tmp_path / "landing"
    landing.mkdir()
    files = _land(src, landing, "pharmacy_sales", "received_at", 4)
    paths = sales_jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "ck"))
    _write(files[:2])
    sales_jobs.start_sales_ingest(till_stream(spark, str(landing), max_files_per_trigger=1),
                                  paths).awaitTermination()
    _write(files[2:])
    sales_jobs.start_sales_ingest(till_stream(spark, str(landing), max_files_per_trigger=1),
                                  paths).awaitTermination()
    got = sales_jobs.read_batches(spark, f"{paths.output}/enriched")
    raw = spark.read.parquet(src)
    want = enrich_sales(raw)
    assert got.columns == want.columns
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    quarantined = sales_jobs.read_batches(spark, f"{paths.output}/quarantine")
    assert quarantined.count() == unreadable_rows(raw).count()


def test_running_daily_totals_survive_restart(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.001/pharmacy_sales.parquet"
    landing = tmp_path / "landing"
    landing.mkdir()
    files = _land(src, landing, "pharmacy_sales", "received_at", 3)
    paths = sales_jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "ck"))
    _write(files[:1])
    sales_jobs.start_daily_revenue(till_stream(spark, str(landing)), paths).awaitTermination()
    _write(files[1:])
    sales_jobs.start_daily_revenue(till_stream(spark, str(landing), max_files_per_trigger=1),
                                   paths).awaitTermination()
    got = {r.date: r for r in sales_jobs.latest_version(spark, paths.output).collect()}
    want = {r.date: r for r in
            sales_jobs.daily_revenue_totals(enrich_sales(spark.read.parquet(src))).collect()}
    assert got.keys() == want.keys()
    for d, r in want.items():
        assert got[d].transactions == r.transactions
        assert abs(got[d].total_sales - r.total_sales) < 1e-6


def test_case_scoring_scores_each_case_once(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    model = train_disease_model(spark.read.parquet(f"{base}/symptom_training.parquet"))
    landing = tmp_path / "landing"
    landing.mkdir()
    files = _land(f"{base}/symptom_cases.parquet", landing, "symptom_cases", "submitted_at", 2)
    # The second file also re-sends the first file's cases, as exact copies.
    files[1] = (files[1][0], pq.read_table(f"{base}/symptom_cases.parquet"))
    paths = sales_jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "ck"))
    _write(files[:1])
    case_jobs.start_case_scoring(case_stream(spark, str(landing)), model, paths).awaitTermination()
    _write(files[1:])
    case_jobs.start_case_scoring(case_stream(spark, str(landing)), model, paths).awaitTermination()
    got = spark.read.parquet(paths.output)
    want = predict_disease(spark.read.parquet(f"{base}/symptom_cases.parquet"), model)
    assert got.count() == want.count() == got.select("case_id").distinct().count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_hourly_windows_drop_rows_later_than_the_allowance(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    schema = "sale_id BIGINT, datum STRING, state STRING, city STRING, location STRING, " + \
        ", ".join(f"{c} DOUBLE" for c in ["anti_inflammatory_acetic_acid",
                                           "anti_inflammatory_propionic_acid",
                                           "salicylic_acid_analgesics", "n02be", "anxiolytics",
                                           "hypnotics_sedatives", "airway_disease_medications",
                                           "antihistamines"]) + ", received_at TIMESTAMP_NTZ"

    def rows(times):
        # Made-up till rows, one unit of n02be each.
        return [(i, t, "TX", "Austin", "L1", 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0,
                 dt.datetime(2024, 1, 10)) for i, t in enumerate(times)]

    paths = sales_jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "ck"))
    first = ["2024-01-05 10:15:00", "2024-01-05 10:45:00", "2024-01-08 09:00:00"]
    spark.createDataFrame(rows(first), schema).toPandas().to_parquet(
        landing / "pharmacy_sales-000.parquet", coerce_timestamps="us")
    sales_jobs.start_hourly_windows(till_stream(spark, str(landing)), paths,
                                    lateness="1 day").awaitTermination()
    # The second batch also has a time after its arrival, which must not move the watermark.
    late = ["2024-01-05 10:30:00", "2024-01-08 09:30:00", "2024-10-01 00:00:00"]
    spark.createDataFrame(rows(late), schema).toPandas().to_parquet(
        landing / "pharmacy_sales-001.parquet", coerce_timestamps="us")
    sales_jobs.start_hourly_windows(till_stream(spark, str(landing)), paths,
                                    lateness="1 day").awaitTermination()
    got = {r.window_start: r.transactions for r in spark.read.parquet(paths.output).collect()}
    # The 10:00 window of Jan 5 closed before the late row came; it keeps two rows.
    assert got[dt.datetime(2024, 1, 5, 10)] == 2
    assert dt.datetime(2024, 1, 8, 9) not in got


def test_times_after_arrival_go_to_a_table_of_their_own(spark, tmp_path):
    schema = ", ".join(["datum STRING", "received_at TIMESTAMP_NTZ", *[f"{c} DOUBLE" for c in CATEGORY_NAMES]])
    # Made-up till rows: the second time lies months after its arrival.
    rows = [(t, dt.datetime(2024, 4, 11), *[1.0] * len(CATEGORY_NAMES)) for t in ("2024-04-10 10:00:00", "2024-10-04 10:00:00")]
    table = tmp_path / "pharmacy_sales.parquet"
    spark.createDataFrame(rows, schema).repartition(2).write.parquet(str(table))
    paths = sales_jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "ck"))
    sales_jobs.start_early_arrivals(till_stream(spark, str(tmp_path)), paths).awaitTermination()
    assert [r.datum for r in spark.read.parquet(paths.output).collect()] == [dt.datetime(2024, 10, 4, 10)]


def test_ingest_does_not_cache_its_batches(spark, data_root, tmp_path, monkeypatch):
    def refuse(*_):
        raise AssertionError("a batch may not fit in memory")

    stream = till_stream(spark, f"{data_root}/sf0.001")
    monkeypatch.setattr(type(stream), "persist", refuse)
    paths = sales_jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    sales_jobs.start_sales_ingest(stream, paths).awaitTermination()
    assert sales_jobs.read_batches(spark, f"{paths.output}/enriched").count() > 0
