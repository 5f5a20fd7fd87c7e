"""Train the classifier, evaluate it on held-out reports, and save it with its metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.ml.classifier import TfidfClassifier
from threatlens.ml.model import TfidfModel
from threatlens.ml.split import (
    DEFAULT_SEED,
    DEFAULT_TEST_SHARE,
    HoldoutSplit,
    split_holdout,
)
from threatlens.operators.evaluation import label_report
from threatlens.operators.scaling import repartition_if_small
from threatlens.sources.tables import Table, overwrite_table

HELD_OUT_PREDICTIONS = "held_out_predictions"

_EVALUATION_SCHEMA = (
    "label string, precision_score double, recall_score double, f1 double, support bigint, "
    "n_train bigint, n_test bigint"
)


def train_and_save(
    reports: DataFrame,
    classifier: TfidfClassifier,
    location: str,
    test_share: float = DEFAULT_TEST_SHARE,
    key_column: str = "report_id",
    seed: int = DEFAULT_SEED,
) -> HoldoutSplit:
    """Train and save the model with ``held_out_predictions`` and ``evaluation``; return the split.

    Held-out reports influence neither the vocabulary nor the weights. They are scored once, using
    the model reloaded from ``location``. The evaluation is written last and marks completion.
    """
    spark = reports.sparkSession
    split = split_holdout(reports, key_column, test_share, seed)
    classifier.fit_counted(reports.filter(~split.is_test), split.n_train).save(location)
    model = TfidfModel.load(location, spark)
    held_out = reports.filter(split.is_test).withColumn(
        "labels", F.col(classifier.getLabelCol())
    )
    split_sizes = {"n_train": F.lit(split.n_train), "n_test": F.lit(split.n_test)}
    scored = model.transform(repartition_if_small(held_out))
    predictions = scored.select(
        key_column, "labels", "predicted_labels", "probabilities"
    )
    saved_predictions = overwrite_table(predictions, location, HELD_OUT_PREDICTIONS)
    evaluation = label_report(saved_predictions, model.categories).withColumns(
        split_sizes
    )
    _evaluation_table(spark, location).replace(evaluation)
    return split


def is_trained(spark: SparkSession, location: str) -> bool:
    """Check whether ``train_and_save`` has completed at ``location``."""
    return _evaluation_table(spark, location).is_written()


def read_evaluation(spark: SparkSession, location: str) -> DataFrame:
    """Read a saved model's holdout precision, recall and F1, per label and averaged."""
    return _evaluation_table(spark, location).read()


def read_metrics(spark: SparkSession, location: str) -> dict:
    """Read a saved model's split sizes, micro/macro/weighted F1 and ``per_label`` metrics."""
    rows_by_label = {
        row["label"]: row.asDict() for row in read_evaluation(spark, location).collect()
    }
    metric_names = ("precision_score", "recall_score", "f1", "support")
    return {
        **{
            column: rows_by_label["micro avg"][column]
            for column in ("n_train", "n_test")
        },
        **{
            f"f1_{average}": rows_by_label[f"{average} avg"]["f1"]
            for average in ("micro", "macro", "weighted")
        },
        "per_label": {
            label: {m: row[m] for m in metric_names}
            for label, row in rows_by_label.items()
        },
    }


def _evaluation_table(spark: SparkSession, location: str) -> Table:
    return Table(spark, location, "evaluation", _EVALUATION_SCHEMA)
