"""Jobs that ingest reports from the delivery feed or from a folder of JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.functions.times import utc_now
from threatlens.operators.validation import accepted_reports, rejected_deliveries
from threatlens.schemas import REJECTED_DELIVERY_SCHEMA
from threatlens.session import run_concurrently
from threatlens.sources.report_json import read_report_files
from threatlens.sources.tables import Table, overwrite_table


def quarantine(spark: SparkSession, output: str) -> Table:
    """Return the table that holds each rejected delivery in full, with its rejection reason."""
    return Table(spark, output, "rejected_deliveries", REJECTED_DELIVERY_SCHEMA)


def route_deliveries(deliveries: DataFrame, output: str) -> DataFrame:
    """Quarantine rejected deliveries, and write and return the ``accepted_reports`` table."""
    spark = deliveries.sparkSession
    accepted, _ = run_concurrently(
        spark,
        lambda: overwrite_table(
            accepted_reports(deliveries), output, "accepted_reports"
        ),
        lambda: quarantine(spark, output).append(rejected_deliveries(deliveries)),
    )
    return accepted


def import_report_files(
    spark: SparkSession, folder: str, output: str
) -> list[DataFrame]:
    """Load a folder of JSON files into the ``imported_reports`` and ``bad_files`` tables."""
    reports, bad_files = read_report_files(spark, folder)
    return run_concurrently(
        spark,
        lambda: overwrite_table(reports, output, "imported_reports"),
        lambda: overwrite_table(bad_files, output, "bad_files"),
    )


def append_to_report_feed(reports: DataFrame, feed_location: str) -> None:
    """Append rows in the report schema to ``report_feed`` for the next run to ingest.

    If several rows share an id, the last one in DataFrame order is treated as the latest.
    """
    iso_timestamp = F.translate(F.col("timestamp").cast("string"), " ", "T")
    deliveries = reports.withColumns(
        {"timestamp": iso_timestamp, "received_at": utc_now()}
    )
    feed_table = Table(reports.sparkSession, feed_location, "report_feed")
    feed_table.append(deliveries, id_column="delivery_id")
