"""Cross-validation and the link to sales, against plain versions on small made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from rxlens.catalog import CATEGORIES, CATEGORY_NAMES
from rxlens.operators import diagnosis
from rxlens.plans import diagnosis as jobs
from rxlens.plans.sales import category_totals


def plain_confusion(rows, n_symptoms, folds=5):
    out = Counter()
    fold = lambda x: sum(i for i, v in enumerate(x) if v == 1) % folds
    for x, label in rows:
        seen = [(y, other) for y, other in rows if fold(y) != fold(x)]
        classes = Counter(other for _, other in seen)
        scores = {}
        for name, n in classes.items():
            score = math.log((n + 1) / (len(seen) + len(classes)))
            for i in range(n_symptoms):
                p = (sum(y[i] == 1 for y, other in seen if other == name) + 1) / (n + 2)
                score += math.log(p if x[i] == 1 else 1 - p)
            scores[name] = score
        best = max(scores.values())
        out[label, min(name for name, s in scores.items() if s >= best - 1e-9)] += 1
    return out


def test_confusion_matches_a_plain_version(spark):
    draw = random.Random(4)
    rows = []
    for _ in range(150):
        label = draw.choice(["flu", "cold", "gout"])
        rows.append(([draw.choice([0, 1, None]) if draw.random() < 0.3 else int((i + len(label)) % 3 == 0) for i in range(6)], label))
    rows += rows[:20]
    table = spark.createDataFrame([(*x, label) for x, label in [*rows, ([1] * 6, None)]], ", ".join(f"`s.{i}` int" for i in range(6)) + ", prognosis string")
    got = {(r.prognosis, r.predicted): r.rows for r in diagnosis.cross_validation(table.repartition(3)).collect()}
    assert got == plain_confusion(rows, 6)
    accuracy = diagnosis.overall_accuracy(diagnosis.cross_validation(table)).first()
    assert accuracy.rows == len(rows) and accuracy.accuracy == pytest.approx(sum(n for (a, b), n in got.items() if a == b) / len(rows))


def test_every_labelled_row_is_predicted_once(spark, data_root):
    folder = f"{data_root}/sf0.01"
    before = jobs.model_path(spark, folder)
    rows = Counter()
    for r in jobs.disease_cross_validation(spark, folder).collect():
        rows[r.prognosis] += r.rows
    labels = spark.read.parquet(f"{folder}/symptom_training.parquet").where("prognosis is not null").groupBy("prognosis").count().collect()
    assert rows == {r.prognosis: r["count"] for r in labels} and jobs.model_path(spark, folder) == before


def test_cases_count_for_each_related_category_once(spark):
    labels = {c.name: c.label for c in CATEGORIES}
    predictions = spark.createDataFrame([(1, True, "flu"), (2, True, "flu"), (3, True, "gout"), (4, False, None), (5, True, "rare")],
                                        "case_id long, is_valid boolean, disease string")
    cases = spark.sql("select * from values (1, timestamp_ntz '2024-01-31 23:59:59'), (1, timestamp_ntz '2024-01-31 23:59:59'), "
                      "(2, timestamp_ntz '2024-03-01'), (3, timestamp_ntz '2024-01-01'), (4, timestamp_ntz '2024-05-01'), "
                      "(5, timestamp_ntz '2024-06-01') as t(case_id, submitted_at)")
    rules = spark.createDataFrame([("flu", [labels["n02be"], labels["n02be"], "Tea"]), ("gout", [labels["n02be"], labels["anxiolytics"].upper(), labels["antihistamines"]])],
                                  "disease string, categories array<string>")
    sales = spark.sql("select timestamp_ntz '2024-02-02' as datum, " + ", ".join(f"{'cast(null as double)' if c == 'anxiolytics' else '2.5D'} as {c}" for c in CATEGORY_NAMES))
    got = {(r.month, r.category): (r.cases, r.units) for r in diagnosis.symptom_demand(predictions, cases, rules, sales).collect()}
    assert {m for m, _ in got} == {"2024-01", "2024-02", "2024-03", "2024-06"} and len(got) == 32
    assert {k: v for k, v in got.items() if v != (0, 0)} == {
        ("2024-01", "n02be"): (2, 0), ("2024-01", "antihistamines"): (1, 0), ("2024-03", "n02be"): (1, 0),
        **{("2024-02", c): (0, 2.5) for c in CATEGORY_NAMES if c != "anxiolytics"}}


def test_linked_units_add_up_to_category_totals(spark, data_root):
    folder, units = f"{data_root}/sf0.001", defaultdict(float)
    for r in jobs.symptom_demand_link(spark, folder).collect():
        units[r.category] += r.units
    assert units == pytest.approx({r.category: r.units for r in category_totals(spark, folder).collect()})
