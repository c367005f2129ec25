"""Symptom checker: vocabulary, case encoding, Naive Bayes training, scoring and advice.

For education only, not medical advice: the model reproduces patterns in its training
table and knows nothing else.

Training is one distributed MLlib fit (a per-class sum of the 0/1 symptom columns).
Scoring applies the fitted model row by row inside the JVM; cases are never gathered.
The stored model is an MLlib ``PipelineModel``: a label indexer (alphabetical classes),
a vector assembler whose input columns are the vocabulary, and a Bernoulli Naive Bayes
model with additive smoothing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.catalog import (
    CATEGORY_NAMES,
    FALLBACK_CATEGORY,
    FALLBACK_MEDICATION,
    LABEL_COLUMN,
    REQUIRED_SYMPTOMS,
)
from rxlens.functions.expressions import month_text
from rxlens.operators.common import catalog_frame, to_long, unit_sums
from rxlens.session import stored


def vocabulary_from_columns(columns: list[str], label: str = LABEL_COLUMN) -> list[tuple[str, str]]:
    """``(source column, symptom)`` pairs in table order.

    Every column except ``label`` is a symptom, wherever the label stands. Names are
    trimmed; empty names are skipped; two columns with the same trimmed name fail.
    """
    labels = [c for c in columns if c.strip() == label]
    if len(labels) != 1:
        raise ValueError(f"training table has {len(labels) or 'no'} '{label}' column{'s' * (len(labels) > 1)}")
    pairs: list[tuple[str, str]] = []
    seen: dict[str, str] = {}
    for c in columns:
        name = c.strip()
        if name == label or not name:
            continue
        if name in seen:
            raise ValueError(f"symptom columns '{seen[name]}' and '{c}' both read '{name}'")
        seen[name] = c
        pairs.append((c, name))
    return pairs


def symptom_vocabulary(training: DataFrame, label: str = LABEL_COLUMN) -> DataFrame:
    """The ordered symptom features ``(pos, symptom)`` read from the training columns."""
    pairs = vocabulary_from_columns(training.columns, label)
    rows = [(i, name) for i, (_, name) in enumerate(pairs)]
    return training.sparkSession.createDataFrame(rows, "pos INT, symptom STRING")


def _label_source(columns: list[str], label: str) -> str:
    return next(c for c in columns if c.strip() == label)


def training_rows(training: DataFrame, label: str = LABEL_COLUMN) -> DataFrame:
    """Labelled 0/1 rows: NULL labels dropped, a NULL or non-1 symptom value counts as 0."""
    pairs = vocabulary_from_columns(training.columns, label)
    src = _label_source(training.columns, label)
    return training.where(F.col(f"`{src}`").isNotNull()).select(
        F.col(f"`{src}`").alias(LABEL_COLUMN),
        *[F.when(F.col(f"`{c}`") == 1, 1.0).otherwise(0.0).alias(name) for c, name in pairs])


def _column_of(symptom: str) -> str:
    """A column name for a symptom; the assembler reads a dot as a field of a struct."""
    return symptom.replace("%", "%25").replace(".", "%2E")


def _symptom_of(column: str) -> str:
    return column.replace("%2E", ".").replace("%25", "%")


@dataclass(frozen=True)
class DiseaseModel:
    """A fitted classifier with its class labels and symptom vocabulary."""

    pipeline: PipelineModel

    @property
    def labels(self) -> list[str]:
        indexer = self.pipeline.stages[0]
        assert isinstance(indexer, StringIndexerModel)
        return list(indexer.labels)

    @property
    def vocabulary(self) -> list[str]:
        return [_symptom_of(c) for c in self.pipeline.stages[1].getInputCols()]

    @property
    def classifier(self) -> NaiveBayesModel:
        return self.pipeline.stages[2]

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(path)

    @staticmethod
    def load(path: str) -> "DiseaseModel":
        return DiseaseModel(PipelineModel.load(path))


def train_disease_model(training: DataFrame, smoothing: float = 1.0,
                        label: str = LABEL_COLUMN) -> DiseaseModel:
    """Fit Bernoulli Naive Bayes on the labelled symptom rows (repeats all count).

    Classes are indexed in ascending name order, so prediction ties go to the smaller
    name. Priors are smoothed too: (n_c + s) / (N + K s).
    """
    rows = training_rows(training, label)
    vocab = [_column_of(c) for c in rows.columns if c != LABEL_COLUMN]
    rows = rows.toDF(*[c if c == LABEL_COLUMN else _column_of(c) for c in rows.columns])
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol=LABEL_COLUMN, outputCol="label", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=vocab, outputCol="features"),
        NaiveBayes(modelType="bernoulli", smoothing=smoothing, featuresCol="features",
                   labelCol="label", predictionCol="class_index", probabilityCol="",
                   rawPredictionCol="raw_score"),
    ])
    return DiseaseModel(pipeline.fit(rows))


def model_parameters(model: DiseaseModel, training: DataFrame,
                     label: str = LABEL_COLUMN) -> DataFrame:
    """The fitted parameters: one row per class and symptom with the class row count,
    smoothed prior and smoothed probability of the symptom being present."""
    spark = training.sparkSession
    nb = model.classifier
    pi = nb.pi.toArray()
    theta = nb.theta.toArray()
    params = [(lab, i, sym, math.exp(float(pi[i])), math.exp(float(theta[i][j])))
              for i, lab in enumerate(model.labels) for j, sym in enumerate(model.vocabulary)]
    table = spark.createDataFrame(
        params, "prognosis STRING, class_index INT, symptom STRING, prior DOUBLE, p_present DOUBLE")
    counts = (training_rows(training, label).groupBy(LABEL_COLUMN)
              .agg(F.count(F.lit(1)).cast("bigint").alias("class_rows")))
    return table.join(counts, LABEL_COLUMN).select(
        "prognosis", "class_index", "symptom", "class_rows", "prior", "p_present")


def _trimmed_entries(symptoms: Column) -> Column:
    trimmed = F.transform(symptoms, lambda s: F.regexp_replace(s, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(trimmed, lambda s: s.isNotNull()))


def encode_symptoms(cases: DataFrame, vocabulary: list[str]) -> DataFrame:
    """One row per distinct case: 0/1 vector over the vocabulary and name counts.

    Names are trimmed and matched exactly (case and underscores matter). ``n_symptoms``
    counts distinct names, known or not; ``n_unknown`` those outside the vocabulary.
    """
    vocab = F.array(*[F.lit(v) for v in vocabulary])
    entries = F.col("entries")
    distinct = (cases.select("case_id", "symptoms").dropDuplicates(["case_id"])
                .select("case_id", _trimmed_entries(F.col("symptoms")).alias("entries")))
    return distinct.select(
        "case_id",
        F.transform(vocab, lambda v: F.when(F.array_contains(entries, v), 1).otherwise(0))
        .alias("features"),
        F.coalesce(F.size(entries), F.lit(0)).cast("int").alias("n_symptoms"),
        F.coalesce(F.size(F.array_except(entries, vocab)), F.lit(0)).cast("int")
        .alias("n_unknown"))


def validate_cases(cases: DataFrame, vocabulary: list[str],
                   required: int = REQUIRED_SYMPTOMS) -> DataFrame:
    """Per distinct case: name counts and whether it carries exactly ``required`` names."""
    encoded = encode_symptoms(cases, vocabulary)
    return encoded.select("case_id", "n_symptoms", "n_unknown",
                          (F.col("n_symptoms") == required).alias("is_valid"))


def unknown_symptoms(cases: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Distinct submitted names outside the vocabulary, with how many cases used each."""
    vocab = F.array(*[F.lit(v) for v in vocabulary])
    distinct = cases.select("case_id", "symptoms").dropDuplicates(["case_id"])
    names = distinct.select(F.explode(F.array_except(_trimmed_entries(F.col("symptoms")), vocab))
                            .alias("symptom"))
    return names.groupBy("symptom").agg(F.count(F.lit(1)).cast("bigint").alias("cases"))


def score_encoded(encoded: DataFrame, model: DiseaseModel,
                  required: int = REQUIRED_SYMPTOMS) -> DataFrame:
    """Add ``is_valid`` (exactly ``required`` names) and the predicted ``disease``."""
    labels = F.array(*[F.lit(v) for v in model.labels])
    vectors = encoded.withColumn(
        "_features", array_to_vector(F.transform("features", lambda x: x.cast("double"))))
    nb = model.classifier.copy({})
    nb.setFeaturesCol("_features").setPredictionCol("_class").setRawPredictionCol("_raw")
    scored = nb.transform(vectors)
    valid = F.col("n_symptoms") == required
    return scored.select(
        "case_id", "n_symptoms", "n_unknown", valid.alias("is_valid"),
        F.when(valid, F.element_at(labels, F.col("_class").cast("int") + 1)).alias("disease"))


def predict_disease(cases: DataFrame, model: DiseaseModel,
                    required: int = REQUIRED_SYMPTOMS) -> DataFrame:
    """Score every distinct case; only cases with exactly ``required`` names get a disease."""
    return score_encoded(encode_symptoms(cases, model.vocabulary), model, required)


_ADVICE_TYPE = "array<struct<kind:string,pos:int,item:string>>"


def recommend_medications(predictions: DataFrame, rules: DataFrame) -> DataFrame:
    """Advised medications and related categories for every valid predicted case.

    A rule matches on the exact disease name. Without one, the case gets a fallback
    medication line and a fallback category line.
    """
    valid = predictions.where(F.col("is_valid")).select("case_id", "disease")
    r = rules.select(F.col("disease").alias("_rule"), "medications", "categories")
    joined = valid.join(r, valid["disease"] == r["_rule"], "left")

    def items(kind: str, arr: str) -> Column:
        return F.transform(F.col(arr), lambda x, i: F.struct(
            F.lit(kind).alias("kind"), i.cast("int").alias("pos"), x.alias("item")))

    fallback = F.array(
        F.struct(F.lit("medication").alias("kind"), F.lit(0).alias("pos"),
                 F.lit(FALLBACK_MEDICATION).alias("item")),
        F.struct(F.lit("category").alias("kind"), F.lit(0).alias("pos"),
                 F.lit(FALLBACK_CATEGORY).alias("item")))
    empty = F.array().cast(_ADVICE_TYPE)
    advice = F.when(F.col("_rule").isNull(), fallback).otherwise(
        F.concat(F.coalesce(items("medication", "medications"), empty),
                 F.coalesce(items("category", "categories"), empty)))
    return joined.select("case_id", "disease", F.inline(advice))


def fit_report(training: DataFrame, model: DiseaseModel, label: str = LABEL_COLUMN) -> DataFrame:
    """How well the model reproduces the training labels, per class."""
    rows = training_rows(training, label)
    labels = F.array(*[F.lit(v) for v in model.labels])
    scored = model.pipeline.transform(rows).select(
        LABEL_COLUMN, F.element_at(labels, F.col("class_index").cast("int") + 1).alias("_pred"))
    actual = scored.groupBy(LABEL_COLUMN).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(F.col("_pred") == F.col(LABEL_COLUMN), 1)).cast("bigint").alias("correct"))
    predicted = scored.groupBy(F.col("_pred").alias(LABEL_COLUMN)).agg(
        F.count(F.lit(1)).cast("bigint").alias("predicted_rows"))
    return (actual.join(predicted, LABEL_COLUMN, "left")
            .select(LABEL_COLUMN, "rows", "correct",
                    (F.col("correct") / F.col("rows")).alias("accuracy"),
                    F.coalesce(F.col("predicted_rows"), F.lit(0).cast("bigint"))
                    .alias("predicted_rows")))


# Scores this close to the best count as equal to it; the class first in the alphabet then wins.
TIED = 1e-9


def cross_validation(training: DataFrame, folds: int = 5, smoothing: float = 1.0, label: str = LABEL_COLUMN) -> DataFrame:
    """Confusion table ``(prognosis, predicted, rows)`` of models that have not seen the rows they predict.

    A row's fold follows from its symptoms, so that equal records share one. One pass counts rows and present symptoms per
    fold and class; the model for a fold is made from the counts of all others. Equal records of a class are
    scored once. Classes that only one fold has are never predicted there.
    """
    rows = training_rows(training, label)
    symptoms = [c for c in rows.columns if c != LABEL_COLUMN]
    present = F.filter(F.array(*[F.when(F.col(f"`{c}`") == 1, i) for i, c in enumerate(symptoms)]), lambda i: i.isNotNull())
    fold = F.aggregate("present", F.lit(0), lambda a, i: a + i) % folds
    records = stored(rows.select(LABEL_COLUMN, present.alias("present")).groupBy(LABEL_COLUMN, "present").agg(F.count(F.lit(1)).alias("rows"))
                     .withColumn("fold", fold), "symptom-records")
    # One row per fold and class, like the fitted model itself.
    has = [F.sum(F.when(F.array_contains("present", i), F.col("rows")).otherwise(0)).alias(str(i)) for i in range(len(symptoms))]
    counts = {(r.fold, r[LABEL_COLUMN]): (r.rows, [r[str(i)] for i in range(len(symptoms))])
              for r in records.groupBy("fold", LABEL_COLUMN).agg(F.sum("rows").alias("rows"), *has).collect()}
    models = []
    for held in range(folds):
        own = {}
        for (fold_, name), (n, with_symptom) in counts.items():
            if fold_ != held:
                before, sums = own.get(name, (0, [0] * len(symptoms)))
                own[name] = before + n, [a + b for a, b in zip(sums, with_symptom, strict=True)]
        total = sum(n for n, _ in own.values()) + smoothing * len(own)
        for name, (n, with_symptom) in own.items():
            chances = [(c + smoothing) / (n + 2 * smoothing) for c in with_symptom]
            models.append((held, name, math.log((n + smoothing) / total) + sum(math.log(1 - p) for p in chances),
                           [math.log(p / (1 - p)) for p in chances]))
    table = training.sparkSession.createDataFrame(models, "fold int, disease string, base double, weights array<double>")
    table = table.groupBy("fold").agg(F.collect_list(F.struct("disease", "base", "weights")).alias("model"))
    scores = F.transform("model", lambda m: F.struct(m.disease.alias("disease"), F.aggregate(
        "present", m.base, lambda a, i: a + F.get(m.weights, i)).alias("score")))
    scored = records.join(F.broadcast(table), "fold", "left").select(LABEL_COLUMN, "rows", scores.alias("scores"))
    best = F.array_max(F.transform("scores", lambda s: s.score))
    tied = F.filter("scores", lambda s: s.score >= F.col("best") - TIED)
    predicted = F.array_min(F.transform(tied, lambda s: s.disease))
    return (scored.withColumn("best", best).select(LABEL_COLUMN, predicted.alias("predicted"), "rows")
            .groupBy(LABEL_COLUMN, "predicted").agg(F.sum("rows").alias("rows")))


def overall_accuracy(confusion: DataFrame) -> DataFrame:
    """One row: ``rows``, ``correct`` and ``accuracy`` of a confusion table."""
    sums = confusion.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
                         F.coalesce(F.sum(F.when(F.col(LABEL_COLUMN) == F.col("predicted"), F.col("rows"))), F.lit(0)).alias("correct"))
    return sums.withColumn("accuracy", F.try_divide("correct", "rows"))


def symptom_demand(predictions: DataFrame, cases: DataFrame, rules: DataFrame, sales: DataFrame) -> DataFrame:
    """Predicted cases beside sales, per calendar month and category: ``(month, category, cases, units)``.

    A valid case counts for every category whose label its disease's rule lists, once each. Months are those with a valid case
    or a sale; each has all categories.
    """
    months = cases.dropDuplicates(["case_id"]).select("case_id", month_text(F.col("submitted_at")).alias("month"))
    diseases = predictions.where("is_valid").join(months, "case_id").groupBy("month", "disease").agg(F.count(F.lit(1)).alias("cases"))
    related = rules.select("disease", F.explode(F.array_distinct("categories")).alias("label"))
    catalog = catalog_frame(sales.sparkSession)
    per_category = diseases.join(related, "disease").join(F.broadcast(catalog), "label").groupBy("month", "category").agg(F.sum("cases").alias("cases"))
    sold = sales.groupBy(month_text(F.col("datum")).alias("month")).agg(*unit_sums())
    grid = (diseases.select("month").union(sold.select("month")).distinct()
            .select("month", F.explode(F.array(*[F.lit(c) for c in CATEGORY_NAMES])).alias("category")))
    units = to_long(sold, ["month"], [(c, F.col(c)) for c in CATEGORY_NAMES])
    return grid.join(per_category, ["month", "category"], "left").join(units, ["month", "category"], "left").select(
        "month", "category", F.coalesce("cases", F.lit(0)).alias("cases"), F.coalesce("units", F.lit(0.0)).alias("units"))


def vocabulary_of(spark: SparkSession, model: DiseaseModel) -> DataFrame:
    """The stored model's vocabulary as ``(pos, symptom)``."""
    return spark.createDataFrame(list(enumerate(model.vocabulary)), "pos INT, symptom STRING")


# Reference SQL: the ordered vocabulary from the training table's columns.
_VOCAB_SQL = """vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY ordinal_position) - 1 AS INTEGER) AS pos,
         trim(column_name) AS symptom
  FROM information_schema.columns
  WHERE table_name = 'symptom_training' AND trim(column_name) NOT IN ('prognosis', ''))"""

SYMPTOM_VOCABULARY_SQL = f"WITH {_VOCAB_SQL}\nSELECT pos, symptom FROM vocab"

_CASES_SQL = f"""{_VOCAB_SQL},
vl AS (SELECT list(symptom ORDER BY pos) AS vocab_list FROM vocab),
cases AS (SELECT case_id, list_distinct(list_filter(list_transform(symptoms, lambda s: trim(s)),
                                                    lambda s: s IS NOT NULL)) AS entries
          FROM (SELECT DISTINCT ON (case_id) case_id, symptoms FROM symptom_cases)),
encoded AS (
  SELECT case_id,
    list_transform(vocab_list,
                   lambda v: CASE WHEN list_contains(entries, v) THEN 1 ELSE 0 END) AS features,
    CAST(COALESCE(len(entries), 0) AS INTEGER) AS n_symptoms,
    CAST(COALESCE(len(list_filter(entries, lambda e: NOT list_contains(vocab_list, e))), 0)
         AS INTEGER) AS n_unknown
  FROM cases CROSS JOIN vl)"""

# Reference SQL: 0/1 vectors and name counts of every distinct case.
ENCODE_SYMPTOMS_SQL = f"WITH {_CASES_SQL}\nSELECT case_id, features, n_symptoms, n_unknown FROM encoded"

_MODEL_BODY_SQL = f"""t AS (SELECT * FROM symptom_training WHERE prognosis IS NOT NULL),
classes AS (SELECT prognosis, COUNT(*) AS n_c,
              CAST(row_number() OVER (ORDER BY prognosis) - 1 AS INTEGER) AS class_index
            FROM t GROUP BY 1),
present AS (SELECT prognosis, symptom, COUNT(*) AS n_s
            FROM (UNPIVOT t ON COLUMNS(* EXCLUDE (prognosis)) INTO NAME symptom VALUE v)
            WHERE v = 1 GROUP BY 1, 2),
model AS (
  SELECT c.prognosis, c.class_index, v.pos, v.symptom, CAST(c.n_c AS BIGINT) AS class_rows,
    (c.n_c + 1.0) / ((SELECT COUNT(*) FROM t) + (SELECT COUNT(*) FROM classes)) AS prior,
    (COALESCE(p.n_s, 0) + 1.0) / (c.n_c + 2.0) AS p_present
  FROM classes c CROSS JOIN vocab v
  LEFT JOIN present p ON p.prognosis = c.prognosis AND p.symptom = v.symptom)"""
_MODEL_SQL = f"{_VOCAB_SQL},\n{_MODEL_BODY_SQL}"

# Reference SQL: Bernoulli Naive Bayes parameters per class and symptom.
DISEASE_MODEL_TRAINING_SQL = f"""WITH {_MODEL_SQL}
SELECT prognosis, class_index, symptom, class_rows, prior, p_present FROM model"""


def _scores_sql(vectors: str) -> str:
    """Best class per vector id of ``vectors(id, pos, x)`` under the model's rule."""
    return f"""scores AS (
  SELECT vec.id, m.prognosis,
    ln(any_value(m.prior)) + SUM(CASE WHEN vec.x = 1 THEN ln(m.p_present)
                                      ELSE ln(1 - m.p_present) END) AS score
  FROM ({vectors}) vec JOIN model m ON m.pos = vec.pos GROUP BY 1, 2),
best AS (SELECT id, prognosis AS predicted FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, prognosis) AS r FROM scores)
  WHERE r = 1)"""


_PREDICTION_SQL = f"""{_CASES_SQL},
{_MODEL_BODY_SQL},
{_scores_sql("SELECT case_id AS id, CAST(g.i - 1 AS INTEGER) AS pos, features[g.i] AS x "
             "FROM encoded, LATERAL (SELECT unnest(generate_series(1, len(features))) AS i) g "
             "WHERE n_symptoms = 5")},
predictions AS (
  SELECT e.case_id, e.n_symptoms, e.n_unknown, e.n_symptoms = 5 AS is_valid,
    CASE WHEN e.n_symptoms = 5 THEN b.predicted END AS disease
  FROM encoded e LEFT JOIN best b ON b.id = e.case_id)"""

# Reference SQL: every distinct case scored, five-name gate.
DISEASE_BATCH_PREDICTION_SQL = f"WITH {_PREDICTION_SQL}\nSELECT * FROM predictions"

# Reference SQL: advice lines for every valid predicted case.
MEDICATION_RECOMMENDATIONS_SQL = f"""WITH {_PREDICTION_SQL},
valid AS (SELECT p.case_id, p.disease, r.disease AS rule, r.medications, r.categories
          FROM predictions p LEFT JOIN medication_rules r ON r.disease = p.disease
          WHERE p.is_valid)
SELECT case_id, disease, 'medication' AS kind, CAST(g.i - 1 AS INTEGER) AS pos, medications[g.i] AS item
FROM valid, LATERAL (SELECT unnest(generate_series(1, len(medications))) AS i) g WHERE rule IS NOT NULL
UNION ALL
SELECT case_id, disease, 'category', CAST(g.i - 1 AS INTEGER), categories[g.i]
FROM valid, LATERAL (SELECT unnest(generate_series(1, len(categories))) AS i) g WHERE rule IS NOT NULL
UNION ALL
SELECT case_id, disease, 'medication', 0, '{FALLBACK_MEDICATION}' FROM valid WHERE rule IS NULL
UNION ALL
SELECT case_id, disease, 'category', 0, '{FALLBACK_CATEGORY}' FROM valid WHERE rule IS NULL"""

# Reference SQL: training labels reproduced by the model, per class.
DISEASE_MODEL_FIT_REPORT_SQL = f"""WITH {_MODEL_SQL},
rows AS (SELECT row_number() OVER () AS id, * FROM t),
{_scores_sql("SELECT r.id, v.pos, CASE WHEN u.v = 1 THEN 1 ELSE 0 END AS x "
             "FROM rows r CROSS JOIN vocab v LEFT JOIN (UNPIVOT rows ON COLUMNS(* EXCLUDE "
             "(prognosis, id)) INTO NAME symptom VALUE v) u ON u.id = r.id AND u.symptom = v.symptom")},
labelled AS (SELECT r.prognosis, b.predicted FROM rows r JOIN best b ON b.id = r.id)
SELECT c.prognosis, CAST(COUNT(*) FILTER (WHERE l.prognosis = c.prognosis) AS BIGINT) AS rows,
  CAST(COUNT(*) FILTER (WHERE l.prognosis = c.prognosis AND l.predicted = c.prognosis) AS BIGINT)
    AS correct,
  COUNT(*) FILTER (WHERE l.prognosis = c.prognosis AND l.predicted = c.prognosis) * 1.0
    / COUNT(*) FILTER (WHERE l.prognosis = c.prognosis) AS accuracy,
  CAST(COUNT(*) FILTER (WHERE l.predicted = c.prognosis) AS BIGINT) AS predicted_rows
FROM classes c CROSS JOIN labelled l GROUP BY c.prognosis"""

# Reference SQL: submitted names outside the vocabulary, with the cases that used them.
UNKNOWN_SYMPTOMS_SQL = f"""WITH {_CASES_SQL}
SELECT symptom, CAST(COUNT(*) AS BIGINT) AS cases
FROM (SELECT unnest(list_filter(entries, lambda e: NOT list_contains(vocab_list, e))) AS symptom
      FROM cases CROSS JOIN vl)
GROUP BY symptom"""
