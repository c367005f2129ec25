"""Symptom classifier: vocabulary rules, case encoding, a brute-force Naive Bayes check
and the stored-model round trip. All symptom rows here are made up for the test."""

from __future__ import annotations

import itertools
import math

import pytest

from rxlens.operators import diagnosis


def test_vocabulary_skips_label_and_empty_names():
    cols = ["  itching ", "prognosis", "cough", "", "fever"]
    assert diagnosis.vocabulary_from_columns(cols) == [
        ("  itching ", "itching"), ("cough", "cough"), ("fever", "fever")]


def test_vocabulary_collision_and_missing_label_fail():
    with pytest.raises(ValueError, match="both read"):
        diagnosis.vocabulary_from_columns(["cough", " cough", "prognosis"])
    with pytest.raises(ValueError, match="no 'prognosis'"):
        diagnosis.vocabulary_from_columns(["cough", "fever"])


VOCAB = ["a_sym", "b_sym", "c_sym", "d_sym", "e_sym", "f_sym"]


def test_encoding_counts_and_gate(spark):
    cases = spark.createDataFrame([
        (1, ["a_sym", "b_sym", "c_sym", "d_sym"]),
        (2, ["a_sym", "b_sym", "c_sym", "d_sym", "e_sym"]),
        (3, ["a_sym", "b_sym", "c_sym", "d_sym", "e_sym", "f_sym"]),
        (4, [" a_sym", "a_sym ", "b_sym", "c_sym", "d_sym", "e_sym"]),
        (5, ["A_SYM", "b sym", "c_sym", "d_sym", "e_sym"]),
        (6, []),
        (7, None),
        (7, None),
        (8, ["a_sym", None, "b_sym", "c_sym", "d_sym", "e_sym"]),
    ], "case_id BIGINT, symptoms ARRAY<STRING>")
    got = {r.case_id: r for r in diagnosis.encode_symptoms(cases, VOCAB).collect()}
    assert len(got) == 8
    assert [got[i].n_symptoms for i in range(1, 9)] == [4, 5, 6, 5, 5, 0, 0, 5]
    assert [got[i].n_unknown for i in range(1, 9)] == [0, 0, 0, 0, 2, 0, 0, 0]
    assert got[4].features == [1, 1, 1, 1, 1, 0]
    assert got[5].features == [0, 0, 1, 1, 1, 0]
    assert got[7].features == [0] * 6


def _training(spark):
    rows = []
    # Made-up records: class "Alpha" leans to the first symptoms, "Beta" to the last.
    for i, bits in enumerate(itertools.product([0, 1], repeat=6)):
        label = "Alpha" if sum(bits[:3]) >= sum(bits[3:]) else "Beta"
        rows.append((*bits, label))
        if i % 5 == 0:
            rows.append((*bits, label))
    rows.append((None, 1, 0, 0, 0, 0, "Gamma"))
    rows.append((1, 1, 1, 0, 0, 0, None))
    schema = ", ".join(f"{v} INT" for v in VOCAB) + ", prognosis STRING"
    return spark.createDataFrame(rows, schema), rows


def _brute_force(rows, x):
    kept = [r for r in rows if r[-1] is not None]
    classes = sorted({r[-1] for r in kept})
    best = None
    for c in classes:
        members = [r for r in kept if r[-1] == c]
        score = math.log((len(members) + 1) / (len(kept) + len(classes)))
        for j in range(len(VOCAB)):
            p = (sum(1 for r in members if r[j] == 1) + 1) / (len(members) + 2)
            score += math.log(p if x[j] == 1 else 1 - p)
        if best is None or score > best[0] + 1e-12:
            best = (score, c)
    return best[1]


def test_model_parameters_and_predictions_match_brute_force(spark, scratch_dir):
    training, rows = _training(spark)
    model = diagnosis.train_disease_model(training)
    params = {(r.prognosis, r.symptom): r for r in
              diagnosis.model_parameters(model, training).collect()}
    kept = [r for r in rows if r[-1] is not None]
    gamma = [r for r in kept if r[-1] == "Gamma"]
    assert params[("Gamma", "a_sym")].p_present == pytest.approx(1 / 3)
    assert params[("Gamma", "b_sym")].p_present == pytest.approx(2 / 3)
    assert params[("Gamma", "a_sym")].class_rows == len(gamma)
    assert params[("Alpha", "a_sym")].prior == pytest.approx(
        (sum(1 for r in kept if r[-1] == "Alpha") + 1) / (len(kept) + 3))
    assert params[("Beta", "a_sym")].class_index == 1

    vectors = list(itertools.product([0, 1], repeat=6))
    cases = spark.createDataFrame(
        [(i, [v for v, b in zip(VOCAB, bits) if b] + ["x", "y", "z", "w", "q"][:5 - sum(bits)])
         for i, bits in enumerate(vectors)], "case_id BIGINT, symptoms ARRAY<STRING>")
    path = f"{scratch_dir}/model"
    model.save(path)
    reloaded = diagnosis.DiseaseModel.load(path)
    assert reloaded.vocabulary == VOCAB and reloaded.labels == ["Alpha", "Beta", "Gamma"]
    first = {r.case_id: r for r in diagnosis.predict_disease(cases, model).collect()}
    again = {r.case_id: r.disease for r in diagnosis.predict_disease(cases, reloaded).collect()}
    for i, bits in enumerate(vectors):
        row = first[i]
        if sum(bits) <= 5:
            assert row.is_valid and row.n_symptoms == 5
            assert row.disease == _brute_force(rows, bits)
        else:
            assert not row.is_valid and row.disease is None
        assert again[i] == row.disease


def test_recommendations_with_and_without_rule(spark):
    predictions = spark.createDataFrame(
        [(1, True, "Alpha"), (2, True, "Beta"), (3, False, None)],
        "case_id BIGINT, is_valid BOOLEAN, disease STRING")
    # Made-up advice rules.
    rules = spark.createDataFrame(
        [("Alpha", ["m1", "m2"], []), ("Delta", ["m9"], ["c9"])],
        "disease STRING, medications ARRAY<STRING>, categories ARRAY<STRING>")
    got = sorted((r.case_id, r.kind, r.pos, r.item) for r in
                 diagnosis.recommend_medications(predictions, rules).collect())
    assert got == [(1, "medication", 0, "m1"), (1, "medication", 1, "m2"),
                   (2, "category", 0, "Varies based on diagnosis"),
                   (2, "medication", 0, "Consult with a healthcare professional for specific medications")]
