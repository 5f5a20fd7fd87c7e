"""Counts, timelines and top-N rankings over the store and the incoming batch."""

from pyspark.sql import DataFrame, SparkSession

from threatlens.jobs import reporting
from threatlens.operators import sketches, summaries
from threatlens.operators.annotate import annotate
from threatlens.operators.history import get_latest_mentions
from threatlens.plans.common import read_accepted_batch, flatten_reports
from threatlens.schemas import REPORT_FIELDS
from threatlens.session import new_workspace_path
from threatlens.sources.lookups import read_dictionary
from threatlens.sources.store import Store


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored reports, predictions, mentions and runs."""
    return reporting.get_table_counts(Store(spark, data_dir))


def store_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table row counts, the ten latest runs and prediction counts per category."""
    return reporting.get_store_status(spark, data_dir)


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dashboard tables and return their union under a common schema."""
    panels = reporting.write_dashboard(
        spark, data_dir, new_workspace_path(spark, "dashboard")
    )
    column_mapping = dict.fromkeys(
        ("top_category", "severity", "category", "entity_value"), "name"
    )
    column_mapping["occurrences"] = "n"
    renamed = {
        panel: df.withColumnsRenamed(column_mapping) for panel, df in panels.items()
    }
    combined = summaries.union_with_label("panel", **renamed)
    return combined.select("panel", "day", "entity_type", "name", "n", "avg_confidence")


def classification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean confidence of all stored predictions per top category."""
    return summaries.classification_summary(Store(spark, data_dir).predictions())


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket all stored predictions into 30 equal-width confidence bins."""
    return summaries.confidence_histogram(Store(spark, data_dir).predictions())


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored reports per severity."""
    return summaries.severity_distribution(Store(spark, data_dir).reports())


def severity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored reports per severity, with ranks and percentages."""
    return summaries.severity_share(Store(spark, data_dir).reports())


def timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored reports per day and category."""
    return summaries.timeline(Store(spark, data_dir).reports())


def stacked_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts for every category, with cumulative totals for a stacked area chart."""
    return summaries.stacked_timeline(Store(spark, data_dir).reports())


def latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 latest stored reports."""
    latest = summaries.get_latest_reports(Store(spark, data_dir).reports())
    return flatten_reports(
        latest.select("report_id", "place", *REPORT_FIELDS[1:], "created_at")
    )


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most mentioned actors, malware, techniques and indicators."""
    return summaries.top_entities(Store(spark, data_dir).mentions())


def entity_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most mentioned values per subtype, counting only each report's latest run."""
    return summaries.entity_leaderboard(
        get_latest_mentions(Store(spark, data_dir).mentions())
    )


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute report, indicator and mention counts and the mean token count for the incoming batch."""
    return summaries.summarize_batch(_annotate_accepted_batch(spark, data_dir))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute report counts and totals per primary category for the incoming batch."""
    return summaries.category_distribution(_annotate_accepted_batch(spark, data_dir))


def approx_distinct_iocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of stored indicators per type."""
    return sketches.estimate_distinct_iocs_by_week(Store(spark, data_dir).mentions())


def approx_frequent_iocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent indicators (heavy hitters), with approximate counts."""
    return sketches.estimate_frequent_iocs(Store(spark, data_dir).mentions())


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly confidence quantiles per classifier for drift monitoring."""
    return sketches.estimate_confidence_quantiles(Store(spark, data_dir).predictions())


def _annotate_accepted_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotate(
        read_accepted_batch(spark, data_dir), read_dictionary(spark, data_dir)
    )
