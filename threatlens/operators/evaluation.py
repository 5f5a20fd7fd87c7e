"""Metrics that evaluate predictions against analyst labels or against another classifier.

An *outcome* is a prediction joined with the ``labels`` and ``category`` of its report. Precision,
recall and F1 are 0 when their denominator is 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.functions.arrays import string_array_literal
from threatlens.functions.labels import has_label
from threatlens.operators.history import get_latest_predictions, join_reports
from threatlens.operators.ordering import with_preceding_sums
from threatlens.operators.scaling import join_skewed
from threatlens.operators.summaries import confidence_bin
from threatlens.taxonomy import LINEAR_CLASSIFIER, TRANSFORMER_CLASSIFIER

_METRIC_COLUMNS = ("precision_score", "recall_score", "f1")
_CURVE_KEYS = ["classifier_type", "category"]


def compute_outcomes(predictions: DataFrame, reports: DataFrame) -> DataFrame:
    """Join predictions with their report's ground truth, dropping those with no stored report."""
    return join_reports(predictions, reports, "labels", "category")


def label_report(
    outcomes: DataFrame, categories: Sequence[str], *group_cols: str
) -> DataFrame:
    """Compute precision, recall, F1 and support per category, plus the four standard averages."""
    per_label = F.collect_list(F.struct("label", *_METRIC_COLUMNS, "support"))
    averages = [
        F.struct(
            F.lit(f"{average_type} avg").alias("label"),
            *[value.alias(metric) for metric, value in zip(_METRIC_COLUMNS, values)],
            F.sum("support").alias("support"),
        )
        for average_type, values in _average_aggregates().items()
    ]
    return (
        _compute_label_metrics(outcomes, categories, group_cols)
        .groupBy(*group_cols)
        .agg(F.concat(per_label, F.array(*averages)).alias("lines"))
        .select(*group_cols, F.inline("lines"))
        .fillna(0, [*_METRIC_COLUMNS, "support"])
    )


def compute_f1_scores(
    outcomes: DataFrame, categories: Sequence[str], *group_cols: str
) -> DataFrame:
    """Compute micro, macro and weighted F1. Macro F1 includes categories that never occur."""
    averages = _average_aggregates()
    scores = [
        F.zeroifnull(averages[average_type][-1]).alias(f"f1_{average_type}")
        for average_type in ("micro", "macro", "weighted")
    ]
    grouped = _compute_label_metrics(outcomes, categories, group_cols).groupBy(
        *group_cols
    )
    return grouped.agg(F.zeroifnull(F.max("n")).alias("n_predictions"), *scores)


def category_confusion(outcomes: DataFrame) -> DataFrame:
    """Compute each classifier's confusion matrix, with counts and shares per true category."""
    counts = outcomes.groupBy(*_CURVE_KEYS, "top_category").agg(F.count("*").alias("n"))
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy(*_CURVE_KEYS))
    )


def calibration_table(outcomes: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute how often the top category is a true label, per classifier and confidence bin."""
    is_hit = has_label("labels", F.col("top_category"))
    return outcomes.groupBy("classifier_type", confidence_bin(n_bins)).agg(
        F.count("*").alias("n"),
        F.avg("prediction_confidence").alias("mean_confidence"),
        F.avg(is_hit.cast("int")).alias("hit_rate"),
    )


def tune_thresholds(outcomes: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Find the decision threshold that maximizes F1 for each classifier and category.

    Every distinct score is evaluated, and ties go to the highest threshold.
    """
    curve = _build_score_curve(outcomes, categories)
    positive_counts = curve.groupBy(*_CURVE_KEYS).agg(
        F.sum("positives").alias("n_positive")
    )
    n_flagged = F.expr("positives_above + negatives_above + positives + negatives")
    f1 = (
        2
        * (F.col("positives_above") + F.col("positives"))
        / (n_flagged + F.col("n_positive"))
    )
    candidate = F.struct(
        f1.alias("f1"), F.col("score").alias("threshold"), n_flagged.alias("n_flagged")
    )
    return (
        join_skewed(curve, positive_counts, _CURVE_KEYS)
        .groupBy(*_CURVE_KEYS, "n_positive")
        .agg(F.max(candidate).alias("best"))
        .select(
            *_CURVE_KEYS, "best.threshold", "best.f1", "best.n_flagged", "n_positive"
        )
    )


def compute_label_auc(outcomes: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per classifier and category, counting tied pairs as one half."""
    concordant_pairs = F.sum(
        F.col("negatives") * (F.col("positives_above") + F.col("positives") / 2)
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return (
        _build_score_curve(outcomes, categories)
        .groupBy(*_CURVE_KEYS)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            F.try_divide(concordant_pairs, total_pairs).alias("auc"),
        )
    )


def compute_classifier_agreement(
    predictions: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Compute Cohen's kappa per category between the latest linear and transformer predictions."""

    def get_predicted_labels(classifier_type: str) -> Column:
        return F.max(
            F.when(
                F.col("classifier_type") == classifier_type, F.col("predicted_labels")
            )
        )

    category = F.explode(string_array_literal(categories)).alias("category")
    in_linear, in_transformer = (
        has_label(name, F.col("category")) for name in ("linear", "transformer")
    )
    counts = (
        get_latest_predictions(predictions)
        .groupBy("report_id")
        .agg(
            get_predicted_labels(LINEAR_CLASSIFIER).alias("linear"),
            get_predicted_labels(TRANSFORMER_CLASSIFIER).alias("transformer"),
        )
        .dropna()
        .select("*", category)
        .groupBy("category")
        .agg(
            F.count_if(in_linear & in_transformer).alias("n_both"),
            F.count_if(in_linear & ~in_transformer).alias("n_linear_only"),
            F.count_if(~in_linear & in_transformer).alias("n_transformer_only"),
            F.count_if(~in_linear & ~in_transformer).alias("n_neither"),
        )
    )
    both, linear_only, transformer_only, neither = (
        F.col(name).cast("double") for name in counts.columns[1:]
    )
    kappa = F.try_divide(
        2 * (both * neither - linear_only * transformer_only),
        (both + linear_only) * (linear_only + neither)
        + (both + transformer_only) * (transformer_only + neither),
    )
    all_categories = predictions.sparkSession.range(0, 1, 1, 1).select(category)
    return (
        all_categories.join(counts, "category", "left")
        .fillna(0)
        .withColumn("kappa", kappa)
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _precision_recall_f1(
    tp: Column, n_predicted: Column, n_actual: Column
) -> list[Column]:
    """Compute the ``_METRIC_COLUMNS`` values from true positive, predicted and actual counts."""
    return [
        _safe_divide(tp, n_predicted),
        _safe_divide(tp, n_actual),
        _safe_divide(2 * tp, n_predicted + n_actual),
    ]


def _compute_label_metrics(
    outcomes: DataFrame, categories: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute counts and metrics per group and label, plus each group's sample-averaged metrics."""
    all_labels = string_array_literal(categories)
    label_sets = outcomes.select(
        *group_cols,
        F.array_intersect(all_labels, F.coalesce("predicted_labels", F.array())).alias(
            "predicted"
        ),
        F.array_intersect(all_labels, F.coalesce("labels", F.array())).alias("actual"),
    )
    tp = F.size(F.array_intersect("predicted", "actual"))
    sample_metrics = F.array(
        *_precision_recall_f1(tp, F.size("predicted"), F.size("actual"))
    )
    is_predicted, is_actual = (
        F.array_contains(name, F.col("label")) for name in ("predicted", "actual")
    )
    counts = (
        label_sets.withColumn("of_report", sample_metrics)
        .withColumn("label", F.explode(all_labels))
        .groupBy(*group_cols, "label")
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_predicted & is_actual).alias("hits"),
            F.count_if(is_predicted).alias("flagged"),
            F.count_if(is_actual).alias("support"),
            *[
                F.avg(F.get("of_report", i)).alias(f"mean_{metric}")
                for i, metric in enumerate(_METRIC_COLUMNS)
            ],
        )
    )
    label_metrics = _precision_recall_f1(
        F.col("hits"), F.col("flagged"), F.col("support")
    )
    return counts.withColumns(dict(zip(_METRIC_COLUMNS, label_metrics)))


def _average_aggregates() -> dict[str, list[Column]]:
    """Return expressions that average ``_compute_label_metrics`` over labels, by average type."""
    support = F.sum("support")
    return {
        "micro": _precision_recall_f1(F.sum("hits"), F.sum("flagged"), support),
        "macro": [F.avg(name) for name in _METRIC_COLUMNS],
        "weighted": [
            _safe_divide(F.expr(f"sum({name} * support)"), support)
            for name in _METRIC_COLUMNS
        ],
        "samples": [F.max(f"mean_{name}") for name in _METRIC_COLUMNS],
    }


def _build_score_curve(outcomes: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Count positives and negatives at and above each distinct score, per classifier and category."""
    scores = F.explode(F.from_json("probabilities", "map<string,double>"))
    is_positive = has_label("labels", F.col("category"))
    score_counts = (
        outcomes.select("classifier_type", "labels", scores.alias("category", "score"))
        .filter(F.col("category").isin(*categories))
        .groupBy(*_CURVE_KEYS, "score")
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
    )
    return with_preceding_sums(
        score_counts,
        _CURVE_KEYS,
        [F.desc("score")],
        positives_above=F.col("positives"),
        negatives_above=F.col("negatives"),
    )
