"""Symptom-checker jobs against reference SQL computed by DuckDB from the same tables."""

from __future__ import annotations

import pytest

from rxlens.operators import diagnosis
from rxlens.plans import diagnosis as jobs
from tests.compare import assert_same_rows, duck_rows

REPORTS = {
    "symptom_vocabulary": diagnosis.SYMPTOM_VOCABULARY_SQL,
    "encode_symptoms": diagnosis.ENCODE_SYMPTOMS_SQL,
    "disease_model_training": diagnosis.DISEASE_MODEL_TRAINING_SQL,
    "disease_batch_prediction": diagnosis.DISEASE_BATCH_PREDICTION_SQL,
    "medication_recommendations": diagnosis.MEDICATION_RECOMMENDATIONS_SQL,
    "disease_model_fit_report": diagnosis.DISEASE_MODEL_FIT_REPORT_SQL,
    "unknown_symptoms": diagnosis.UNKNOWN_SYMPTOMS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_diagnosis_matches_reference_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    result = getattr(jobs, name)(spark, base)
    cols, rows = duck_rows(base, REPORTS[name])
    assert_same_rows(result, cols, rows)
