"""Data quality and integrity checks for the report feed and the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.operators import integrity, validation
from threatlens.operators.runs import START_EVENT
from threatlens.operators.summaries import union_with_label
from threatlens.plans.common import read_deliveries
from threatlens.schemas import REPORT_FIELDS
from threatlens.sources.lookups import read_categories
from threatlens.sources.store import Store


def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and invalid values in each report field by arrival date."""
    return validation.compute_feed_quality(
        read_deliveries(spark, data_dir), read_categories(spark, data_dir)
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate report and run IDs, distinguishing exact duplicates from conflicts."""
    start_events = (
        Store(spark, data_dir).run_events().filter(F.col("event_type") == START_EVENT)
    )
    deliveries = read_deliveries(spark, data_dir)
    return union_with_label(
        "table_name",
        report_feed=integrity.find_duplicate_keys(
            deliveries, "report_id", REPORT_FIELDS
        ),
        run_events=integrity.find_duplicate_keys(
            start_events, "run_id", start_events.columns
        ),
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored mentions and predictions that reference a missing report."""
    store = Store(spark, data_dir)
    reports = store.reports()
    output_columns = ["id", "run_id", "report_id"]
    return union_with_label(
        "table_name",
        extracted_entities=integrity.orphan_rows(
            store.mentions().select(*output_columns), reports
        ),
        classifications=integrity.orphan_rows(
            store.predictions().select(*output_columns), reports
        ),
    )


def stale_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored mentions whose offsets no longer match because the report text was updated."""
    store = Store(spark, data_dir)
    return integrity.find_stale_mentions(store.mentions(), store.reports())


def reconcile_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's reported and stored row counts to detect interrupted or incomplete runs."""
    store = Store(spark, data_dir)
    return integrity.reconcile_runs(store.runs(), store.mentions(), store.predictions())
