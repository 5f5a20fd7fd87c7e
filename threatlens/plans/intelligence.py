"""Indicator, actor and campaign analytics over stored mentions."""

from pyspark.sql import DataFrame, SparkSession

from threatlens.operators import actors, campaigns, indicators, stix
from threatlens.operators.entities import explode_mentions
from threatlens.plans.common import read_accepted_batch, read_current_stix_objects
from threatlens.sources.lookups import read_dictionary
from threatlens.sources.store import Store
from threatlens.sources.tables import read_table
from threatlens.taxonomy import IOC_SUBTYPES


def ioc_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stored indicator with its sighting times, prevalence and sharing restrictions."""
    store = Store(spark, data_dir)
    return indicators.ioc_catalog(store.mentions(), store.reports())


def new_iocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indicators in the incoming batch that are not yet in the store."""
    batch = read_accepted_batch(spark, data_dir)
    annotated = read_dictionary(spark, data_dir).with_mentions(
        batch, subtypes=IOC_SUBTYPES
    )
    incoming_mentions = explode_mentions(annotated, ["report_id", "received_at"])
    return indicators.new_iocs(incoming_mentions, Store(spark, data_dir).mentions())


def ioc_activity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the sightings of each address and domain, splitting on gaps longer than a week."""
    store = Store(spark, data_dir)
    return indicators.sessionize_sightings(store.mentions(), store.reports())


def cve_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank CVEs for patching by their high-severity reports and associated actors."""
    store = Store(spark, data_dir)
    return indicators.cve_priorities(store.mentions(), store.reports())


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report-level co-occurrence graph of actors, malware and techniques."""
    return actors.entity_cooccurrence(Store(spark, data_dir).mentions())


def entity_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per week for each actor, malware family and technique, and flag spikes."""
    store = Store(spark, data_dir)
    return actors.compute_entity_trends(store.mentions(), store.reports())


def actor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each actor's activity period, malware, techniques, indicators and top category."""
    store = Store(spark, data_dir)
    return actors.actor_profiles(store.mentions(), store.reports())


def actor_technique_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the actor-technique matrix, with sub-techniques rolled up to their parent."""
    techniques = read_table(spark, data_dir, "techniques")
    return actors.actor_technique_matrix(Store(spark, data_dir).mentions(), techniques)


def similar_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actors by shared malware and techniques to suggest aliases and splinter groups."""
    return actors.similar_actors(Store(spark, data_dir).mentions())


def related_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report pairs that share at least three indicators, suggesting a common campaign."""
    return campaigns.find_related_reports(Store(spark, data_dir).mentions())


def campaign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reports into campaigns using connected components over shared indicators."""
    store = Store(spark, data_dir)
    return campaigns.campaign_clusters(store.mentions(), store.reports())


def pivot_distances(
    spark: SparkSession, data_dir: str, actor: str | None = None
) -> DataFrame:
    """Compute each report's hop distance from ``actor`` (default: the most reported actor)."""
    store = Store(spark, data_dir)
    return campaigns.compute_pivot_distances(store.mentions(), store.reports(), actor)


def indicator_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from STIX feed indicators to indicators in the same reports."""
    feed_indicators = stix.indicators(read_current_stix_objects(spark, data_dir))
    return campaigns.propagate_risk_scores(
        Store(spark, data_dir).mentions(), feed_indicators
    )
