"""Repaired sales, stock levels, regional alerts and follow-up questions: reference SQL, plain Python and rows worked by hand."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rxlens.catalog import CATEGORY_NAMES
from rxlens.operators import diagnosis
from rxlens.operators.demand import REGIONAL_DEMAND_ALERTS_SQL, regional_demand_alerts, reorder_levels
from rxlens.operators.followup import next_symptoms
from rxlens.operators.repair import each_sale_once, repair_sales
from rxlens.plans import sales
from rxlens.sources.tables import read_table
from tests.compare import assert_same_rows, duck_rows

RAW = ("sale_id long, datum string, state string, city string, location string, received_at timestamp_ntz, "
       + ", ".join(f"{c} double" for c in CATEGORY_NAMES))


@pytest.fixture(scope="module")
def till(spark):
    """Builds raw till rows, made up for the test, from (id, time, state, city, location, arrival, units of the first category)."""
    return lambda rows: spark.createDataFrame([(*r[:5], r[5], r[6], *[0.0] * 7) for r in rows], RAW)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_match_reference_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same_rows(sales.regional_demand_alerts(spark, base), *duck_rows(base, REGIONAL_DEMAND_ALERTS_SQL))


def test_times_and_places_are_mended(till):
    day = lambda m, d: dt.datetime(2023, m, d, 12)
    got = {r.sale_id: r for r in repair_sales(till([
        (1, "3/4/2023 9:30", "TX", "Austin", " S1 till 2", day(4, 3), 1.0),    # arrives on 3 April: day first
        (2, "3/4/2023 9:30", "TX", "Austin", "S1", day(3, 5), 1.0),            # arrives before 3 April: month first
        (3, "3/4/2023 9:30", "TX", "Asutin", "S1", day(1, 1), 1.0),            # both lie after the arrival
        (4, "25/4/2023 9:30", None, None, "S1 x", day(5, 1), 1.0),             # fits day first only
        (5, "2023-03-04 09:30:00", "OR", "Salem", "  ", day(5, 1), 1.0),       # no store
        (6, "2023-03-04", None, "Salem", "S2", day(5, 1), 1.0),                # a store without a whole place
        (7, "2023-03-04", "WA", "Yakima", "S3", day(5, 1), 1.0), (8, "2023-03-04", "WA", "Kent", "S3", day(5, 1), 1.0),
        (7, "2023-03-04", "WA", "Yakima", "S3", day(5, 2), 1.0),               # a repeat doesn't outvote
        (9, "no date", "WA", "Kent", "S3", day(5, 1), 1.0)])).collect()}
    figures = {k: (r.datum.month, r.state, r.city, r.store, r.datum_repaired, r.place_repaired) for k, r in got.items()}
    assert figures == {
        1: (4, "TX", "Austin", "S1", True, False), 2: (3, "TX", "Austin", "S1", False, False), 3: (3, "TX", "Austin", "S1", False, True),
        4: (4, "TX", "Austin", "S1", False, True), 5: (3, "OR", "Salem", None, False, False), 6: (3, None, "Salem", "S2", False, False),
        7: (3, "WA", "Kent", "S3", False, True), 8: (3, "WA", "Kent", "S3", False, False)}


def test_reorder_levels_match_a_scan_of_all_weeks(spark, data_root):
    repaired = repair_sales(read_table(spark, f"{data_root}/sf0.001", "pharmacy_sales")).cache()
    units, stores = defaultdict(float), defaultdict(set)
    for r in {tuple(r[c] for c in repaired.columns if c != "received_at"): r for r in repaired.where("store is not null").collect()}.values():
        stores[r.store].add(r.datum.date())
        for c in CATEGORY_NAMES:
            units[r.store, c, r.datum.date()] += r[c] or 0.0
    seasons = ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Fall"] * 3 + ["Winter"]
    demands = defaultdict(list)
    for store, dates in stores.items():
        for k in range((max(dates) - min(dates)).days - 5):
            start = min(dates) + dt.timedelta(k)
            for c in CATEGORY_NAMES:
                demands[store, seasons[start.month - 1], c].append(sum(units.get((store, c, start + dt.timedelta(i)), 0.0) for i in range(7)))
    expected = [(*key, len(d), sum(d) / len(d), max(0.0, sorted(d)[math.ceil(95 * len(d) / 100) - 1])) for key, d in demands.items()]
    assert_same_rows(reorder_levels(repaired), ["store", "season", "category", "periods", "mean_demand", "level"], expected)
    assert_same_rows(reorder_levels(repaired.union(repaired)), ["store", "season", "category", "periods", "mean_demand", "level"], expected)


def test_an_unusual_week_raises_one_alert(till):
    start, rows = dt.datetime(2023, 1, 2, 10), []
    for week in range(54):
        for state, n in (("TX", 30 if week == 53 else 4), ("OR", 4)):
            rows += [(len(rows) + i, f"{start + dt.timedelta(7 * week):%Y-%m-%d %H:%M:%S}", state, state, f"{state}{i}", dt.datetime(2025, 1, 1), 2.0) for i in range(n)]
    repaired = repair_sales(till(rows))
    got = regional_demand_alerts(repaired).where(F.col("category") == CATEGORY_NAMES[0]).collect()
    assert {(r.state, str(r.week), r.sales, r.expected) for r in got} == {
        ("TX", "2024-01-01", 4, 4.0), ("OR", "2024-01-01", 4, 4.0), ("TX", "2024-01-08", 30, 17.0), ("OR", "2024-01-08", 4, 17.0)}
    assert [r.state for r in got if r.score > 2] == ["TX"]
    for empty in (repaired.where("false"), repaired.where("datum < '2023-06-01'")):
        assert regional_demand_alerts(empty).count() == 0
    assert reorder_levels(repaired.where("false")).count() == 0


def test_questions_match_a_plain_search(spark):
    # Made-up records: three diseases and four symptoms.
    training = spark.createDataFrame([(1, 1, 0, 0, "flu"), (1, 0, 1, 0, "flu"), (0, 1, 1, 0, "cold"), (0, 0, 1, 1, "cold"), (1, 0, 0, 1, "ache")],
                                     "fever int, cough int, sneeze int, pain int, prognosis string")
    model = diagnosis.train_disease_model(training)
    table = {(r.prognosis, r.symptom): (r.prior, r.p_present) for r in diagnosis.model_parameters(model, training).collect()}
    names, symptoms = sorted({d for d, _ in table}), model.vocabulary
    cases = {1: ["fever"], 2: [" cough ", "fever", "fever", None], 3: None, 4: [], 5: ["unheard of"], 6: list(symptoms), 7: ["a", "b", "c", "d", "e"]}
    got = {r.case_id: r for r in next_symptoms(spark.createDataFrame(list(cases.items()), "case_id long, symptoms array<string>"), model).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    for case, entries in list(cases.items())[:6]:
        present = {e.strip() for e in entries or [] if e} & set(symptoms)
        scaled = lambda w: [x / sum(w) for x in w]
        chance = scaled([table[d, symptoms[0]][0] * math.prod(table[d, s][1] for s in present) for d in names])
        entropy = lambda w: -sum(x * math.log(x) for x in scaled(w))
        left = {}
        for s in symptoms:
            yes = [c * table[d, s][1] for c, d in zip(chance, names, strict=True)]
            no = [c - y for c, y in zip(chance, yes, strict=True)]
            if s not in present:
                left[s] = sum(yes) * entropy(yes) + sum(no) * entropy(no)
        best = next((s for s in symptoms if s in left and left[s] <= min(left.values()) + 1e-9), None)
        assert (got[case].disease, got[case].next_symptom) == (next(d for d, c in zip(names, chance, strict=True) if c >= max(chance) - 1e-9), best)
        assert got[case].chance == pytest.approx(max(chance))
        assert got[case].uncertainty == (pytest.approx(left[best]) if best else None)


def test_hot_ids_count_once_per_place(till):
    arrival = dt.datetime(2024, 1, 1)
    rows = [(1, "2023-05-01", "TX", "Waco", "S1", arrival, 1.0)] * 5 + [(k, "2023-05-01", "TX", "Tyler", "S1", arrival, 1.0) for k in (2, 3)]
    assert Counter((r.city, r.place_repaired) for r in repair_sales(till(rows)).collect()) == {("Tyler", True): 5, ("Tyler", False): 2}


def test_a_busy_store_is_not_gathered_in_one_task(spark, till):
    raw = till([(1, "2023-05-01", "TX", "Waco", "S1", dt.datetime(2024, 1, 1), 1.0)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = repair_sales(raw)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_sales_are_dealt_out_before_repeats_are_dropped(till):
    at = dt.datetime(2024, 1, 1)
    once = each_sale_once(repair_sales(till([(1, "2023-05-01", "TX", "Waco", "S1", at, 1.0), (1, "2023-05-01", "TX", "Waco", "S1", at + dt.timedelta(1), 1.0),
                                             (1, "2023-05-01", "TX", "Waco", "S1", at, 2.0), (1, "1/5/2023 0:00", "TX", "Waco", "S1", at, 1.0)])))
    assert once.count() == 3
    plan = once._jdf.queryExecution().executedPlan().toString()
    after = plan[:plan.index("REPARTITION_BY_COL")]  # the last steps come first
    assert after.count("HashAggregate") == 2 and after.count("Exchange") == 1
