"""Train the linear classifier and run inference with the model saved in the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.functions.arrays import string_array_literal
from threatlens.functions.iocs import format_iocs
from threatlens.functions.labels import known_labels, margins_to_probabilities
from threatlens.jobs.training import (
    HELD_OUT_PREDICTIONS,
    read_evaluation,
    train_and_save,
)
from threatlens.ml.classifier import TfidfClassifier
from threatlens.ml.model import TfidfModel
from threatlens.ml.split import split_holdout
from threatlens.ml.tuning import cross_validate
from threatlens.operators.annotate import analyze
from threatlens.operators.scaling import repartition_if_small
from threatlens.operators.validation import accepted_reports
from threatlens.plans.common import (
    read_delivery_texts,
    read_deliveries,
    flat_prediction_columns,
    explode_by_category,
)
from threatlens.session import new_workspace_path
from threatlens.sources.lookups import read_categories, read_dictionary
from threatlens.sources.store import Store
from threatlens.sources.tables import read_table
from threatlens.taxonomy import SUBTYPE_TO_GROUP, IOC_GROUP


def score_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin and probability for each delivery and category."""
    model = TfidfModel.load(data_dir, spark)
    scores = F.arrays_zip(
        string_array_literal(model.categories),
        "margins",
        margins_to_probabilities("margins"),
    )
    scored = model.with_margins(read_delivery_texts(spark, data_dir))
    return scored.select(
        "delivery_id", F.inline(scores).alias("category", "margin", "probability")
    )


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the labels, top category and confidence for each delivery."""
    predictions = TfidfModel.load(data_dir, spark).transform(
        read_delivery_texts(spark, data_dir)
    )
    return predictions.select("delivery_id", *flat_prediction_columns())


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five terms that contribute most to each delivery's top category."""
    explanations = TfidfModel.load(data_dir, spark).with_reasons(
        read_delivery_texts(spark, data_dir)
    )
    return explanations.select("delivery_id", F.inline_outer("reasons")).filter(
        "place IS NOT NULL"
    )


def analyze_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities, IOCs, predicted labels and full category ranking for each delivery."""

    def join_or_null(values: Column, name: str) -> Column:
        return F.nullif(F.array_join(values, ", "), F.lit("")).alias(name)

    model = TfidfModel.load(data_dir, spark)
    entities = F.col("entities")
    return analyze(
        read_deliveries(spark, data_dir), read_dictionary(spark, data_dir), model
    ).select(
        "delivery_id",
        *[join_or_null(entities[group], group) for group in SUBTYPE_TO_GROUP.values()],
        join_or_null(entities[IOC_GROUP], "entity_iocs"),
        join_or_null(format_iocs("iocs"), "indicators"),
        F.array_join("predicted_labels", ",").alias("predicted_labels"),
        F.col("prediction_confidence").alias("confidence"),
        F.array_join("ranking", ",").alias("ranking"),
    )


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the classifier, then score each holdout report per category."""
    reports = Store(spark, data_dir).reports()
    model_path = new_workspace_path(spark, "model")
    train_and_save(reports, _build_classifier(spark, data_dir), model_path)
    return explode_by_category(read_table(spark, model_path, HELD_OUT_PREDICTIONS))


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier and return holdout precision, recall and F1, per label and averaged."""
    model_path = new_workspace_path(spark, "model")
    train_and_save(
        Store(spark, data_dir).reports(), _build_classifier(spark, data_dir), model_path
    )
    return read_evaluation(spark, model_path)


def fit_label_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier and return the term weights and intercept for each category."""
    model = _build_classifier(spark, data_dir).fit(
        _read_training_reports(spark, data_dir)
    )
    weights = F.inline(F.arrays_zip(string_array_literal(model.categories), "weights"))
    term_weights = model.terms.select("term", weights.alias("category", "weight"))
    return term_weights.select("category", "term", "weight")


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare n-gram ranges and vocabulary sizes by cross-validation on the training reports."""
    return cross_validate(
        _build_classifier(spark, data_dir), _read_training_reports(spark, data_dir)
    )


def backtest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all stored reports and predict labels for accepted reports not yet in the store."""
    stored = Store(spark, data_dir).reports()
    model = _build_classifier(spark, data_dir).fit(stored)
    unseen = accepted_reports(read_deliveries(spark, data_dir)).join(
        stored, "report_id", "left_anti"
    )
    actual = F.array_join(known_labels("labels", model.categories), ",").alias(
        "actual_labels"
    )
    return model.transform(repartition_if_small(unseen)).select(
        "report_id", actual, *flat_prediction_columns()
    )


def _build_classifier(spark: SparkSession, data_dir: str) -> TfidfClassifier:
    return TfidfClassifier(read_categories(spark, data_dir))


def _read_training_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = Store(spark, data_dir).reports()
    return reports.filter(~split_holdout(reports).is_test)
