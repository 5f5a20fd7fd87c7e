"""Evaluation metrics for stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from threatlens.operators import evaluation
from threatlens.operators.history import get_latest_predictions
from threatlens.operators.runs import compute_metrics_trend
from threatlens.sources.lookups import read_categories
from threatlens.sources.store import Store


def label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's precision, recall and F1 per category, plus four averages."""
    categories = read_categories(spark, data_dir)
    return evaluation.label_report(
        _get_latest_outcomes(spark, data_dir), categories, "classifier_type"
    )


def f1_scores_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 scores for each run's predictions against the current labels."""
    store = Store(spark, data_dir)
    outcomes = evaluation.compute_outcomes(store.predictions(), store.reports())
    return evaluation.compute_f1_scores(
        outcomes, read_categories(spark, data_dir), "run_id"
    )


def category_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's confusion matrix of actual and predicted categories."""
    return evaluation.category_confusion(_get_latest_outcomes(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classifier's confidence with its observed accuracy."""
    return evaluation.calibration_table(_get_latest_outcomes(spark, data_dir))


def tune_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score threshold that maximizes F1 per classifier and category."""
    categories = read_categories(spark, data_dir)
    return evaluation.tune_thresholds(_get_latest_outcomes(spark, data_dir), categories)


def label_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC per classifier and category."""
    return evaluation.compute_label_auc(
        _get_latest_outcomes(spark, data_dir), read_categories(spark, data_dir)
    )


def classifier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the linear and transformer classifiers on reports both labeled."""
    predictions = Store(spark, data_dir).predictions()
    return evaluation.compute_classifier_agreement(
        predictions, read_categories(spark, data_dir)
    )


def run_metrics_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track recorded quality metrics and duration across runs to detect regressions."""
    return compute_metrics_trend(Store(spark, data_dir).runs())


def _get_latest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Store(spark, data_dir)
    return evaluation.compute_outcomes(
        get_latest_predictions(store.predictions()), store.reports()
    )
