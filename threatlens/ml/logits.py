"""Conversion of raw language model logits to predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.functions.arrays import string_array_literal
from threatlens.functions.labels import (
    is_score_vector,
    prediction_columns,
    sigmoid,
    softmax,
    threshold_labels,
)

ZERO_SHOT, FINE_TUNED = "zero-shot", "fine-tuned"
# Minimum score for assigning a category, by mode.
THRESHOLDS = {ZERO_SHOT: 0.3, FINE_TUNED: 0.5}

_KEY_COLUMNS = ["delivery_id", "model_mode"]


def entailment_scores(entailment: Column | str, contradiction: Column | str) -> Column:
    """Return the probability of entailment versus contradiction, independently per category."""
    return sigmoid(
        F.zip_with(entailment, contradiction, lambda entail, contra: entail - contra)
    )


def model_settings(
    name: str, mode: str, categories: Sequence[str], threshold: float
) -> dict:
    """Return the language model metadata recorded with a run to make predictions traceable."""
    return {
        "model_name": name,
        "mode": mode,
        "threshold": threshold,
        "categories": [*categories],
    }


def logit_decisions(model_logits: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Return ``logit_predictions`` without the per-category probabilities."""
    predictions_df = logit_predictions(model_logits, categories).drop("probabilities")
    return predictions_df.withColumnRenamed("prediction_confidence", "confidence")


def logit_predictions(model_logits: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Return one prediction per delivery and mode. Invalid rows get an error ``status`` instead."""
    is_zero_shot = F.col("model_mode") == ZERO_SHOT
    has_valid_logits = is_score_vector("logits", len(categories)) & (
        ~is_zero_shot | is_score_vector("contra_logits", len(categories))
    )
    status = (
        F.when(~F.col("model_mode").isin(*THRESHOLDS), "bad_mode")
        .when(~has_valid_logits, "bad_logits")
        .otherwise("ok")
    )
    zero_shot_scores = F.when(
        is_zero_shot, entailment_scores("logits", "contra_logits")
    )
    scores = F.col("scores")
    is_ok = F.col("status") == "ok"
    labels = F.when(
        is_zero_shot,
        threshold_labels(scores, categories, THRESHOLDS[ZERO_SHOT], best_first=True),
    ).otherwise(threshold_labels(scores, categories, THRESHOLDS[FINE_TUNED]))
    return (
        model_logits.dropDuplicates(_KEY_COLUMNS)
        .withColumn("status", status)
        .withColumn(
            "scores", F.when(is_ok, zero_shot_scores.otherwise(sigmoid("logits")))
        )
        .select(*_KEY_COLUMNS, "status", "scores")
        .withColumns(prediction_columns(F.when(is_ok, labels), scores, categories))
        .drop("scores")
    )


def softmax_scores(model_logits: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Apply softmax to valid zero-shot logits and return one row per delivery and category."""
    is_valid = (F.col("model_mode") == ZERO_SHOT) & is_score_vector(
        "logits", len(categories)
    )
    scores = F.col("scores")
    return (
        model_logits.filter(is_valid)
        .dropDuplicates(_KEY_COLUMNS)
        .select("delivery_id", softmax("logits").alias("scores"))
        .withColumn(
            "chosen", threshold_labels(scores, categories, THRESHOLDS[ZERO_SHOT])
        )
        .withColumn(
            "scores", F.map_from_arrays(string_array_literal(categories), scores)
        )
        .selectExpr(
            "delivery_id", "chosen", "explode_outer(scores) AS (category, score)"
        )
        .withColumn("predicted", F.array_contains("chosen", F.col("category")))
        .drop("chosen")
    )
