"""Symptom cases scored as they are submitted, with the stored classifier.

For education only, not medical advice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rxlens.operators.diagnosis import DiseaseModel, predict_disease
from rxlens.streaming.sales import StreamPaths, _start


def start_case_scoring(stream: DataFrame, model: DiseaseModel, paths: StreamPaths,
                       available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Score each new case id once and append the prediction to a Parquet table.

    A case id seen before (an exact copy, in the same or a later batch) adds nothing: the
    ids already scored are kept in the checkpointed state store. The file sink commits
    each batch once, so restarts neither lose nor repeat predictions.
    """
    scored = predict_disease(stream, model)
    writer = scored.writeStream.outputMode("append").format("parquet").option("path", paths.output)
    return _start(writer, paths, available_now, processing_time)
