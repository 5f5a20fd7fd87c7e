"""Validation, deduplication and data quality metrics for report feed deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.functions.arrays import string_array_literal
from threatlens.functions.text import is_blank
from threatlens.functions.times import parse_report_time
from threatlens.taxonomy import SEVERITIES, SOURCES, TLP_MARKERS


def accepted_reports(deliveries: DataFrame) -> DataFrame:
    """Return the latest valid delivery of each report, with ``timestamp`` parsed.

    Each task shuffles only its latest delivery per report, so frequently revised reports do not
    cause skew. The result is partitioned by ``report_id`` and can be joined to the stored
    reports without another shuffle.
    """
    rank = F.rank().over(Window.partitionBy("report_id").orderBy(F.desc("delivery_id")))
    valid_deliveries = filter_valid_deliveries(deliveries).filter(
        "delivery_id IS NOT NULL"
    )
    return (
        valid_deliveries.withColumn("_place", rank).filter("_place = 1").drop("_place")
    )


def filter_valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return all valid deliveries, including superseded ones, with ``timestamp`` parsed."""
    valid_deliveries = deliveries.filter(_rejection_reason().isNull())
    return valid_deliveries.withColumn("timestamp", parse_report_time("timestamp"))


def rejected_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return invalid deliveries with all their columns and a rejection ``reason``."""
    return deliveries.withColumn("reason", _rejection_reason()).filter(
        "reason IS NOT NULL"
    )


def get_delivery_statuses(deliveries: DataFrame) -> DataFrame:
    """Mark each delivery as ``missing_id``, ``bad_timestamp``, ``superseded`` or ``accepted``."""
    accepted_ids = _get_latest_delivery_ids(deliveries).withColumn(
        "outcome", F.lit("accepted")
    )
    return deliveries.join(accepted_ids, "delivery_id", "left").select(
        "delivery_id",
        "report_id",
        parse_report_time("timestamp").alias("reported_at"),
        F.coalesce("outcome", _rejection_reason(), F.lit("superseded")).alias("status"),
    )


def compute_feed_quality(deliveries: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Count null and invalid values per arrival day and field."""
    unknown_labels = F.array_except("labels", string_array_literal(categories))
    invalid_conditions = {
        "timestamp": parse_report_time("timestamp").isNull(),
        "text": is_blank(F.col("text")),
        "category": ~F.col("category").isin(*categories),
        "labels": (F.size("labels") == 0) | (F.size(unknown_labels) > 0),
        "confidence": ~F.col("confidence").between(0, 1),
        "severity": ~F.col("severity").isin(*SEVERITIES),
        "source": ~F.col("source").isin(*SOURCES),
        "tlp": ~F.col("tlp").isin(*TLP_MARKERS),
    }
    field_metrics = [
        F.struct(
            F.lit(name).alias("field"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(name)).alias("n_null"),
            F.count_if(F.isnotnull(name) & is_invalid).alias("n_invalid"),
        )
        for name, is_invalid in invalid_conditions.items()
    ]
    by_day = deliveries.groupBy(F.to_date("received_at").alias("day"))
    return by_day.agg(F.array(*field_metrics).alias("fields")).select(
        "day", F.inline("fields")
    )


def _rejection_reason() -> Column:
    is_unparseable = F.isnotnull("timestamp") & parse_report_time("timestamp").isNull()
    return F.when(F.isnull("report_id"), "missing_id").when(
        is_unparseable, "bad_timestamp"
    )


def _get_latest_delivery_ids(deliveries: DataFrame) -> DataFrame:
    by_report = filter_valid_deliveries(deliveries).groupBy("report_id")
    return by_report.agg(F.max("delivery_id").alias("delivery_id")).drop("report_id")
