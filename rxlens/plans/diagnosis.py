"""Symptom-checker jobs: vocabulary, encoding, training, batch scoring and advice.

For education only, not medical advice.

Models are stored under ``<checkpoint dir>/rxlens/models``; scoring jobs load the stored
model and fit only when none is stored for that training table yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxlens.operators import diagnosis, followup
from rxlens.operators.diagnosis import DiseaseModel
from rxlens.plans.sales import load_sales
from rxlens.session import checkpoint_root, matching_paths, run_folder
from rxlens.sources.tables import read_table, table_version

TRAINING_TABLE = "symptom_training"
CASES_TABLE = "symptom_cases"
RULES_TABLE = "medication_rules"

# Written beside a model once all of it is stored.
STORED_MARK = "stored"

# Models already loaded by this application, by storage path: loading a pipeline runs
# several small jobs, and jobs of one application share the stored model.
_loaded: dict[tuple[str, str], DiseaseModel] = {}


def model_path(spark: SparkSession, base_dir: str) -> str:
    """Where the classifier trained on ``base_dir``'s training table is stored.

    A table whose files have changed gets another path, and so a new fit.
    """
    return f"{checkpoint_root(spark)}/rxlens/models/disease_nb-{table_version(spark, base_dir, TRAINING_TABLE)}"


def fit_and_store_model(spark: SparkSession, base_dir: str) -> str:
    """Fit the classifier on the whole training table and store it; returns its path."""
    model = diagnosis.train_disease_model(read_table(spark, base_dir, TRAINING_TABLE))
    path = model_path(spark, base_dir)
    model.save(path)
    spark.range(1).write.parquet(f"{path}/{STORED_MARK}")
    _loaded.pop((spark.sparkContext.applicationId, path), None)
    return path


def stored_model(spark: SparkSession, base_dir: str) -> DiseaseModel:
    """Load the stored classifier, fitting and storing it first if there is none."""
    path = model_path(spark, base_dir)
    key = (spark.sparkContext.applicationId, path)
    if key not in _loaded:
        if not matching_paths(spark, f"{path}/{STORED_MARK}/_SUCCESS"):
            fit_and_store_model(spark, base_dir)
        _loaded[key] = DiseaseModel.load(path)
    return _loaded[key]


def symptom_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ordered symptom features ``(pos, symptom)`` read from the training columns."""
    return diagnosis.symptom_vocabulary(read_table(spark, base_dir, TRAINING_TABLE))


def encode_symptoms(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct case: 0/1 vector over the vocabulary and name counts."""
    training = read_table(spark, base_dir, TRAINING_TABLE)
    vocab = [name for _, name in diagnosis.vocabulary_from_columns(training.columns)]
    return diagnosis.encode_symptoms(read_table(spark, base_dir, CASES_TABLE), vocab)


def disease_model_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and store the classifier; return its parameters per class and symptom."""
    path = fit_and_store_model(spark, base_dir)
    return diagnosis.model_parameters(DiseaseModel.load(path),
                                      read_table(spark, base_dir, TRAINING_TABLE))


def disease_batch_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every distinct case; only cases with exactly ``required`` names get a disease."""
    return diagnosis.predict_disease(read_table(spark, base_dir, CASES_TABLE),
                                     stored_model(spark, base_dir))


def unknown_symptoms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submitted symptom names the stored model does not know, with case counts."""
    return diagnosis.unknown_symptoms(read_table(spark, base_dir, CASES_TABLE),
                                      stored_model(spark, base_dir).vocabulary)


def symptom_followup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The symptom to ask about next for every case that names too few, by the stored model."""
    return followup.next_symptoms(read_table(spark, base_dir, CASES_TABLE), stored_model(spark, base_dir))


def medication_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Advised medications and related categories for every valid predicted case."""
    predictions = disease_batch_prediction(spark, base_dir)
    return diagnosis.recommend_medications(predictions, read_table(spark, base_dir, RULES_TABLE))


def disease_model_fit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the model reproduces the training labels, per class."""
    return diagnosis.fit_report(read_table(spark, base_dir, TRAINING_TABLE),
                                stored_model(spark, base_dir))


def disease_cross_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion table of models that have not seen the records they predict; the stored model is not touched.

    The table ``accuracy`` beside the stored result has the overall figures.
    """
    folder = run_folder(spark, "cross_validation")
    diagnosis.cross_validation(read_table(spark, base_dir, TRAINING_TABLE)).write.parquet(f"{folder}/confusion")
    confusion = spark.read.parquet(f"{folder}/confusion")
    diagnosis.overall_accuracy(confusion).write.parquet(f"{folder}/accuracy")
    return confusion


def symptom_demand_link(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted cases per month and related sales category, beside the units sold."""
    cases = read_table(spark, base_dir, CASES_TABLE)
    return diagnosis.symptom_demand(disease_batch_prediction(spark, base_dir), cases, read_table(spark, base_dir, RULES_TABLE),
                                    load_sales(spark, base_dir))
