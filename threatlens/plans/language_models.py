"""Language model classification and predictions from stored logits.

Plans that run a model take a model loader as their third argument. They default to baseline
models that need no downloaded weights.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threatlens.ml import language_models
from threatlens.ml.baselines import HashingEncoder, WordOverlapModel
from threatlens.ml.language_models import (
    Encoder,
    EncoderClassifier,
    EntailmentModel,
    LinearHead,
    create_language_model_classifier,
)
from threatlens.ml.logits import FINE_TUNED, ZERO_SHOT, softmax_scores, logit_decisions
from threatlens.ml.split import split_holdout
from threatlens.operators.scaling import repartition_if_small
from threatlens.plans.common import (
    join_array_columns,
    read_delivery_texts,
    flat_prediction_columns,
    explode_by_category,
)
from threatlens.session import new_workspace_path
from threatlens.sources.lookups import read_categories, read_category_descriptions
from threatlens.sources.store import Store
from threatlens.sources.tables import read_table


def threshold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict labels from stored zero-shot and fine-tuned logits using each mode's decision rule."""
    logits = read_table(spark, data_dir, "model_logits")
    return join_array_columns(
        logit_decisions(logits, read_categories(spark, data_dir)), "predicted_labels"
    )


def single_label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply softmax to stored zero-shot logits to get category scores that sum to 1."""
    logits = read_table(spark, data_dir, "model_logits")
    return softmax_scores(logits, read_categories(spark, data_dir))


def zero_shot_classify(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], EntailmentModel] = WordOverlapModel,
) -> DataFrame:
    """Classify each delivery's text by its entailment score for each category description."""
    return _classify_feed(spark, data_dir, ZERO_SHOT, load_model)


def encoder_classify(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], Encoder] = HashingEncoder,
    head_location: str | None = None,
) -> DataFrame:
    """Classify each delivery's text with a fine-tuned encoder (inference only).

    Logits come from the encoder itself or from the head saved at ``head_location`` by
    ``train_encoder_head``. The baseline has no logits and falls back to the category descriptions.
    """
    head = None
    if head_location is not None:
        head = LinearHead.load(spark, head_location)
    elif load_model is HashingEncoder:
        descriptions = read_category_descriptions(spark, data_dir)
        head = LinearHead.from_descriptions(load_model(), descriptions)
    return _classify_feed(spark, data_dir, FINE_TUNED, load_model, head=head)


def train_encoder_head(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], Encoder] = HashingEncoder,
    head_location: str | None = None,
) -> DataFrame:
    """Train and save a classification head, then score each holdout report per category."""
    categories = read_categories(spark, data_dir)
    reports = Store(spark, data_dir).reports()
    is_test = split_holdout(reports).is_test
    location = head_location or new_workspace_path(spark, "encoder")
    head = language_models.train_encoder_head(
        reports.filter(~is_test), load_model, categories
    )
    head.save(spark, location)
    classifier = EncoderClassifier(
        load_model, categories, LinearHead.load(spark, location)
    )
    return explode_by_category(
        classifier.transform(repartition_if_small(reports.filter(is_test)))
    )


def _classify_feed(
    spark: SparkSession,
    data_dir: str,
    mode: str,
    load_model: Callable,
    **settings: object
) -> DataFrame:
    descriptions = read_category_descriptions(spark, data_dir)
    classifier = create_language_model_classifier(
        mode, load_model, descriptions, **settings
    )
    predictions = classifier.transform(read_delivery_texts(spark, data_dir))
    return predictions.select("delivery_id", *flat_prediction_columns())
