"""Feature engineering for the classifier: targets, holdout split, terms, vocabulary and vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.functions import labels
from threatlens.ml import classifier, features
from threatlens.ml.clustering import cluster_texts
from threatlens.ml.split import split_holdout
from threatlens.operators.scaling import repartition_if_small
from threatlens.sources.lookups import read_categories
from threatlens.sources.store import Store


def binarize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode each stored report's labels in category order, then decode them to names."""
    categories = read_categories(spark, data_dir)
    reports = Store(spark, data_dir).reports()
    return reports.withColumn(
        "bits", labels.binarize_labels("labels", categories)
    ).select(
        "report_id",
        F.array_join(F.col("bits").cast("array<string>"), "").alias("label_bits"),
        F.array_join(labels.flags_to_labels(F.col("bits"), categories), ",").alias(
            "known_labels"
        ),
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign 20% of the stored reports to ``test`` and the rest to ``train``."""
    reports = Store(spark, data_dir).reports()
    subset = F.when(split_holdout(reports).is_test, "test").otherwise("train")
    return reports.select("report_id", subset.alias("subset"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-category weights that balance positive and negative training examples."""
    reports = Store(spark, data_dir).reports()
    training_reports = reports.filter(~split_holdout(reports).is_test)
    return classifier.class_weights(training_reports, read_categories(spark, data_dir))


def report_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the word unigrams, bigrams and trigrams in each stored report."""
    reports = repartition_if_small(Store(spark, data_dir).reports())
    return reports.select("report_id", F.inline(features.term_counts("text")))


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 10,000-term vocabulary with IDF weights from the training reports."""
    reports = Store(spark, data_dir).reports()
    split = split_holdout(reports)
    return features.build_vocabulary(reports.filter(~split.is_test), split.n_train)


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2-normalized TF-IDF vector of each stored report, with one row per term."""
    weights = _collect_vocabulary(spark, data_dir).term_weights("text")
    return repartition_if_small(Store(spark, data_dir).reports()).select(
        "report_id", F.inline(weights)
    )


def cluster_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reports into ten clusters by text alone, alongside the analyst-assigned categories."""
    reports = Store(spark, data_dir).reports().select("report_id", "category", "text")
    return cluster_texts(reports, _collect_vocabulary(spark, data_dir))


def _collect_vocabulary(spark: SparkSession, data_dir: str) -> features.Vocabulary:
    return features.Vocabulary(
        build_vocabulary(spark, data_dir).select("term", "idf").toArrow()
    )
