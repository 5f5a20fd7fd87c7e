"""Streaming jobs for the indicator registry, threat graph updates and indicator alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.functions.patterns import IOC_TYPES
from threatlens.functions.times import hours_interval, time_bucket
from threatlens.operators import stix
from threatlens.operators.preprocess import extract_ioc_rows
from threatlens.operators.scaling import join_skewed
from threatlens.session import cached, run_concurrently
from threatlens.sources.tables import Table
from threatlens.sources.threat_graph import ThreatGraph
from threatlens.streaming.job import StreamJob
from threatlens.taxonomy import TECHNIQUE

_IOC_KEY_COLUMNS = ["ioc_type", "ioc_value"]
_SIGHTING_SCHEMA = (
    "delivery_id bigint, ioc_type string, ioc_value string, report_id string, "
    "received_at timestamp_ntz"
)


class IndicatorRegistryJob(StreamJob):
    """Tracks the first and last sighting of every indicator. Entries never expire.

    Running aggregates are kept in Spark's state store, and only updated rows are upserted.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = (
            "ioc_type string, ioc_value string, n_deliveries bigint, "
            "first_received_at timestamp_ntz, last_received_at timestamp_ntz, "
            "first_delivery_id bigint"
        )
        self.table = Table(
            spark, location, "indicator_register", schema, key=_IOC_KEY_COLUMNS
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        [deliveries] = streams
        first_sighting = F.min(F.struct("received_at", "delivery_id"))
        return (
            _extract_sightings(
                deliveries, [name for name in IOC_TYPES if name != TECHNIQUE]
            )
            .groupBy(*_IOC_KEY_COLUMNS)
            .agg(
                F.count("*").alias("n_deliveries"),
                first_sighting["received_at"].alias("first_received_at"),
                F.max("received_at").alias("last_received_at"),
                first_sighting["delivery_id"].alias("first_delivery_id"),
            )
        )

    def merge(self, batch: DataFrame, tag: str) -> None:
        # State is committed only if every partition is read, even when the write is skipped.
        with cached(batch):
            batch.count()
            self.table.upsert(batch, tag)

    def result(self) -> DataFrame:
        return self.table.read()


class GraphUpdateJob(StreamJob):
    """Merges incoming STIX bundles into the threat graph at ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.graph = ThreatGraph(spark, location)

    def merge(self, batch: DataFrame, tag: str) -> None:
        self.graph.merge(batch, tag)

    def result(self) -> DataFrame:
        return self.graph.objects()


class IndicatorAlertJob(StreamJob):
    """Alerts once per delivery and indicator listed in the STIX feed within the lookback window.

    The input streams are deliveries and bundles. All sightings are retained, since a late-arriving
    bundle may still match them. Listings are aggregated to their min and max timestamp per
    window-sized time bucket. A listing covers the rest of its own bucket and the start of the
    next, so a sighting joins to at most one row, however often its indicator was listed.
    """

    def __init__(self, spark: SparkSession, location: str, window_hours: int = 720):
        super().__init__(spark, location)
        self.window_hours = window_hours
        listing_schema = "ioc_type string, ioc_value string, fetched_at timestamp_ntz"
        self.listings = Table(
            spark, location, "listings", listing_schema, time_column="fetched_at"
        )
        self.sightings = Table(
            spark, location, "sightings", _SIGHTING_SCHEMA, time_column="received_at"
        )
        self.alerts = Table(spark, location, "alerts", _SIGHTING_SCHEMA)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        deliveries, bundles = streams
        listings = (
            stix.indicators(stix.parse_object_versions(bundles), "fetched_at")
            .filter("ioc_type IS NOT NULL")
            .selectExpr("ioc_type", "lower(ioc_value) AS ioc_value", "fetched_at")
        )
        sightings = _extract_sightings(deliveries, list(stix.PATTERN_TYPES.values()))
        return sightings.unionByName(listings, allowMissingColumns=True)

    def merge(self, batch: DataFrame, tag: str) -> None:
        with cached(batch):
            sightings = batch.filter("delivery_id IS NOT NULL").select(
                *self.sightings.schema.names
            )
            listings = batch.filter("delivery_id IS NULL").select(
                *self.listings.schema.names
            )
            alerts = self._new_alerts(sightings, listings, *self._history(batch, tag))
            run_concurrently(
                self.spark,
                lambda: self.alerts.append(alerts, tag),
                lambda: self.sightings.append(sightings, tag),
                lambda: self.listings.append(listings, tag),
            )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _history(self, batch: DataFrame, tag: str) -> tuple[DataFrame, DataFrame]:
        """Read the earlier sightings and listings that are recent enough to match this batch."""
        min_time = F.min(F.coalesce("received_at", "fetched_at"))
        lower_bounds = [
            ts.cast("string")
            for ts in (min_time, min_time - hours_interval(self.window_hours))
        ]
        seen_since, listed_since = batch.select(*lower_bounds).first()
        return self.sightings.read(tag, seen_since), self.listings.read(
            tag, listed_since
        )

    def _new_alerts(
        self,
        new_sightings: DataFrame,
        new_listings: DataFrame,
        old_sightings: DataFrame,
        old_listings: DataFrame,
    ) -> DataFrame:
        """Return the new or previously unmatched sightings that now match a listing."""
        new_listing_keys = new_listings.select(*_IOC_KEY_COLUMNS).distinct()
        affected_sightings = join_skewed(
            old_sightings, new_listing_keys, _IOC_KEY_COLUMNS, "left_semi"
        )
        candidates = _union_old_and_new(affected_sightings, new_sightings).withColumn(
            "slot", time_bucket(F.col("received_at"), self.window_hours)
        )
        coverage = self._reach(_union_old_and_new(old_listings, new_listings))
        is_covered = "received_at >= covered_from OR received_at <= covered_until"
        was_covered = "received_at >= old_from OR received_at <= old_until"
        return join_skewed(candidates, coverage, [*_IOC_KEY_COLUMNS, "slot"]).filter(
            f"({is_covered}) AND (is_old AND ({was_covered})) IS NOT TRUE"
        )

    def _reach(self, listings: DataFrame) -> DataFrame:
        """Compute coverage bounds per indicator and time bucket, for all listings and old ones."""
        fetched_at = F.col("fetched_at")
        bucket = time_bucket(fetched_at, self.window_hours)
        null_bound = F.lit(None)
        expires_at = fetched_at + hours_interval(self.window_hours)
        intervals = F.stack(
            F.lit(2), bucket, fetched_at, null_bound, bucket + 1, null_bound, expires_at
        )
        return (
            listings.select(
                *_IOC_KEY_COLUMNS, "is_old", intervals.alias("slot", "since", "until")
            )
            .groupBy(*_IOC_KEY_COLUMNS, "slot")
            .agg(
                F.expr("min(since) AS covered_from"),
                F.expr("max(until) AS covered_until"),
                F.expr("min(since) FILTER (WHERE is_old) AS old_from"),
                F.expr("max(until) FILTER (WHERE is_old) AS old_until"),
            )
        )


def _extract_sightings(deliveries: DataFrame, ioc_types: Sequence[str]) -> DataFrame:
    passthrough_columns = ["delivery_id", "report_id", "received_at"]
    return extract_ioc_rows(
        deliveries, passthrough_columns, types=ioc_types, fold_case=True
    ).drop("n_hits")


def _union_old_and_new(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return old_df.withColumn("is_old", F.lit(True)).unionByName(
        new_df.withColumn("is_old", F.lit(False))
    )
