"""Streaming jobs over the feed of report deliveries."""

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.jobs.ingestion import quarantine
from threatlens.operators.annotate import annotate
from threatlens.operators.entities import EntityDictionary
from threatlens.operators.preprocess import preprocess
from threatlens.operators.validation import (
    accepted_reports,
    rejected_deliveries,
    filter_valid_deliveries,
)
from threatlens.schemas import ANNOTATIONS_SCHEMA, DELIVERY_SCHEMA, PREDICTION_SCHEMA
from threatlens.session import cached, run_concurrently
from threatlens.sources.store import Store
from threatlens.sources.tables import Table
from threatlens.streaming.job import StreamJob


class EnrichReportsJob(StreamJob):
    """Appends every delivery with its cleaned text, indicators, mentions and prediction."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        dictionary: EntityDictionary,
        model: Transformer,
    ):
        super().__init__(spark, location)
        self.dictionary = dictionary
        self.model = model
        self.table = Table(
            spark,
            location,
            "enriched_reports",
            f"{DELIVERY_SCHEMA}, {ANNOTATIONS_SCHEMA}, {PREDICTION_SCHEMA}",
        )

    def merge(self, batch: DataFrame, tag: str) -> None:
        self.table.append(self.model.transform(annotate(batch, self.dictionary)), tag)

    def result(self) -> DataFrame:
        return self.table.read()


class UpsertReportsJob(StreamJob):
    """Upserts deliveries into the store at ``location``, keeping each report's highest delivery id."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.store = Store.create(spark, location)
        self.quarantine = quarantine(spark, location)

    def merge(self, batch: DataFrame, tag: str) -> None:
        with cached(batch):
            cleaned_reports = preprocess(accepted_reports(batch))
            run_concurrently(
                self.spark,
                lambda: self.store.upsert_accepted(
                    cleaned_reports, tag, only_newer=True
                ),
                lambda: self.quarantine.append(rejected_deliveries(batch), tag),
            )

    def result(self) -> DataFrame:
        return self.store.reports()


class DailyTimelineJob(StreamJob):
    """Maintains report counts per day and category, using the latest version of each report.

    A narrow state table tracks each report's day and category. A revision decrements the old
    group and increments the new one, so a batch upserts only the affected counts.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        group_schema = "day date, category string"
        state_schema = f"report_id string, delivery_id bigint, {group_schema}"
        self.placements = Table(
            spark, location, "report_days", state_schema, key=["report_id"]
        )
        count_schema = f"{group_schema}, n bigint"
        self.counts = Table(
            spark, location, "daily_counts", count_schema, key=["day", "category"]
        )

    def merge(self, batch: DataFrame, tag: str) -> None:
        deliveries = filter_valid_deliveries(batch).withColumn(
            "day", F.to_date("timestamp")
        )
        version = F.struct("delivery_id", "day", "category")
        stored_versions = self.placements.matching(deliveries, before=tag).select(
            "report_id", version, version
        )
        changed_reports = (
            stored_versions.toDF("report_id", "new", "old")
            .union(deliveries.select("report_id", version, F.lit(None)))
            .groupBy("report_id")
            .agg(F.max("new").alias("new"), F.max("old").alias("old"))
            .filter("new IS DISTINCT FROM old")
        )
        with cached(changed_reports):
            delta_expr = F.expr(
                "stack(2, new.day, new.category, 1L, old.day, old.category, -1L)"
            )
            deltas = changed_reports.select(
                delta_expr.alias("day", "category", "n")
            ).filter("day IS NOT NULL")
            deltas_and_counts = deltas.union(self.counts.matching(deltas, before=tag))
            updated_counts = deltas_and_counts.groupBy("day", "category").agg(
                F.sum("n").alias("n")
            )
            run_concurrently(
                self.spark,
                lambda: self.counts.upsert(updated_counts, tag),
                lambda: self.placements.upsert(
                    changed_reports.select("report_id", "new.*"), tag
                ),
            )

    def result(self) -> DataFrame:
        return self.counts.read().filter("n > 0")
