"""Plans that run the streaming jobs by replaying the feeds in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.ml.model import TfidfModel
from threatlens.plans.common import flat_prediction_columns, create_working_store
from threatlens.session import new_workspace_path
from threatlens.sources.lookups import read_dictionary
from threatlens.sources.tables import read_table
from threatlens.streaming.indicators import (
    GraphUpdateJob,
    IndicatorAlertJob,
    IndicatorRegistryJob,
)
from threatlens.streaming.job import StreamJob
from threatlens.streaming.replay import replay_as_stream
from threatlens.streaming.reports import (
    DailyTimelineJob,
    EnrichReportsJob,
    UpsertReportsJob,
)


def stream_enrich_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, annotate and classify reports as they arrive, and append the results to a table."""
    dictionary = read_dictionary(spark, data_dir)
    model = TfidfModel.load(data_dir, spark)
    job = EnrichReportsJob(
        spark, new_workspace_path(spark, "enriched"), dictionary, model
    )
    return _replay_tables(job, data_dir, "report_feed").select(
        "delivery_id",
        "report_id",
        "token_count",
        "ioc_count",
        F.size("mentions").alias("n_mentions"),
        *flat_prediction_columns(),
    )


def stream_upsert_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of new, redelivered and revised reports into the store."""
    job = UpsertReportsJob(spark, create_working_store(spark, data_dir).location)
    return _replay_tables(job, data_dir, "report_feed").selectExpr(
        "report_id",
        "delivery_id",
        "timestamp AS reported_at",
        "category",
        "severity",
        "text",
    )


def stream_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts per category, adjusting for late-arriving and revised reports."""
    return _replay_tables(
        DailyTimelineJob(spark, new_workspace_path(spark, "timeline")),
        data_dir,
        "report_feed",
    )


def stream_first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a registry of every indicator in the stream, with its first and last sighting."""
    job = IndicatorRegistryJob(spark, new_workspace_path(spark, "register"))
    return _replay_tables(job, data_dir, "report_feed")


def stream_stix_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the threat graph's node and edge tables as bundles arrive."""
    objects = _replay_tables(
        GraphUpdateJob(spark, new_workspace_path(spark, "graph")),
        data_dir,
        "stix_bundles",
    )
    output_columns = [
        "object_id",
        "object_type",
        "name",
        "description",
        "fetch_id",
        "n_bundles",
    ]
    return objects.select(*output_columns)


def stream_indicator_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a report contains an indicator seen in the STIX feed in the preceding 30 days."""
    job = IndicatorAlertJob(spark, new_workspace_path(spark, "alerts"))
    return _replay_tables(job, data_dir, "report_feed", "stix_bundles")


def _replay_tables(job: StreamJob, data_dir: str, *names: str) -> DataFrame:
    return replay_as_stream(
        job, {name: read_table(job.spark, data_dir, name) for name in names}
    )
