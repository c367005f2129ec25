"""The next question for a case with too few symptoms. For education only, not medical advice.

With the stored classifier, every disease has a chance given the symptoms named so far. The best question is the one
whose answer, yes or no, is expected to leave the least uncertainty (entropy) about the disease.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rxlens.catalog import REQUIRED_SYMPTOMS
from rxlens.operators.diagnosis import DiseaseModel, encode_symptoms

#: Values this close count as equal.
TIE = 1e-9
#: Cases whose questions are rated together.
_RUN = 256


def disease_chances(present: np.ndarray, log_prior: np.ndarray, log_present: np.ndarray) -> np.ndarray:
    """Chance of each disease per case (rows of 0/1 symptoms), from the symptoms that are present alone."""
    logs = log_prior + present @ log_present.T
    chances = np.exp(logs - logs.max(axis=1, keepdims=True))
    return chances / chances.sum(axis=1, keepdims=True)


def answer_uncertainty(chances: np.ndarray, p_present: np.ndarray) -> np.ndarray:
    """Mean entropy over diseases after the answer about each symptom, per case."""
    def part(p_answer: np.ndarray) -> np.ndarray:
        joint = chances[:, :, None] * p_answer
        total = joint.sum(axis=1)
        x_log_x = lambda x: x * np.log(np.where(x > 0, x, 1.0))
        return x_log_x(total) - x_log_x(joint).sum(axis=1)
    return part(p_present) + part(1 - p_present)


def next_symptoms(cases: DataFrame, model: DiseaseModel, required: int = REQUIRED_SYMPTOMS) -> DataFrame:
    """For each case with fewer than ``required`` names: the likeliest disease and the symptom to ask about next.

    Names the model doesn't know are ignored, and a case without any starts from the diseases' own frequencies.
    Ties go to the smaller disease name and the earlier symptom. When every symptom is present, there is none to ask for (NULL).
    """
    # Diseases times symptoms: as small as the model itself.
    log_prior, log_present = model.classifier.pi.toArray(), model.classifier.theta.toArray()
    labels, vocabulary = np.array(model.labels, object), np.array(model.vocabulary, object)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _RUN):
                part = batch.slice(at, _RUN)
                present = np.array(part.column(1).to_pylist(), float).reshape(part.num_rows, len(vocabulary))
                chances = disease_chances(present, log_prior, log_present)
                left = np.where(present > 0, np.inf, answer_uncertainty(chances, np.exp(log_present)))
                row = np.arange(part.num_rows)
                disease = (chances >= chances.max(axis=1, keepdims=True) - TIE).argmax(axis=1)
                ask = (left <= left.min(axis=1, keepdims=True) + TIE).argmax(axis=1)
                none = np.isinf(left[row, ask])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(labels[disease], pa.string()), pa.array(chances[row, disease]),
                     pa.array(vocabulary[ask], pa.string(), mask=none), pa.array(left[row, ask], mask=none)],
                    ["case_id", "disease", "chance", "next_symptom", "uncertainty"])

    short = encode_symptoms(cases, model.vocabulary).where(f"n_symptoms < {int(required)}").select("case_id", "features")
    kind = short.schema["case_id"].dataType.simpleString()
    return short.mapInArrow(rate, f"case_id {kind}, disease string, chance double, next_symptom string, uncertainty double")
