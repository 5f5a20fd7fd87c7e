"""Input readers and output formatting helpers shared across plans."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.functions.labels import has_label
from threatlens.operators.scaling import repartition_if_small
from threatlens.operators.stix import current_objects
from threatlens.operators.validation import accepted_reports
from threatlens.session import new_workspace_path
from threatlens.sources.store import Store
from threatlens.sources.tables import read_table


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_feed")


def read_delivery_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text of every delivery, valid or not, partitioned for per-row processing."""
    return repartition_if_small(read_deliveries(spark, data_dir)).select(
        "delivery_id", "text"
    )


def read_accepted_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accepted reports from the feed, partitioned for per-row processing."""
    return repartition_if_small(accepted_reports(read_deliveries(spark, data_dir)))


def read_current_stix_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_objects(read_table(spark, data_dir, "stix_bundles"))


def create_working_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a writable copy of the store in ``data_dir``."""
    return Store.create(spark, new_workspace_path(spark, "store"), seed=data_dir)


def join_array_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Convert arrays to comma-separated strings, skipping null elements. Null arrays stay null."""
    return df.withColumns({name: F.array_join(name, ",") for name in columns})


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Join ``labels`` into a string and rename ``timestamp`` to ``reported_at``."""
    return join_array_columns(reports, "labels").withColumnRenamed(
        "timestamp", "reported_at"
    )


def flat_prediction_columns() -> list[Column]:
    """Return columns for a prediction's comma-separated labels, top category and confidence."""
    return [
        F.array_join("predicted_labels", ",").alias("predicted_labels"),
        F.col("top_category"),
        F.col("prediction_confidence").alias("confidence"),
    ]


def explode_by_category(predictions: DataFrame) -> DataFrame:
    """Return one row per report and category with its probability and actual/predicted flags."""
    category = F.col("category")
    scores = F.explode_outer("probabilities").alias("category", "probability")
    return predictions.select("report_id", "labels", "predicted_labels", scores).select(
        "report_id",
        category,
        has_label("labels", category).alias("actual"),
        "probability",
        has_label("predicted_labels", category).alias("predicted"),
    )
