"""Build a threat graph from the STIX feed and correlate it with stored reports."""

from pyspark.sql import DataFrame, SparkSession

from threatlens.jobs import reporting
from threatlens.operators import attribution, indicators, stix
from threatlens.operators.entities import explode_mentions
from threatlens.operators.scaling import repartition_if_small
from threatlens.operators.stix_export import flatten_bundles
from threatlens.plans.common import join_array_columns, read_current_stix_objects
from threatlens.session import new_workspace_path
from threatlens.sources.lookups import read_dictionary
from threatlens.sources.store import Store
from threatlens.sources.tables import read_table
from threatlens.sources.threat_graph import ThreatGraph

_NODE_COLUMNS = (
    "object_id",
    "object_type",
    "name",
    "description",
    "created_by_ref",
    "modified",
    "subtypes",
    "sophistication",
    "resource_level",
    "primary_motivation",
    "is_family",
    "first_seen",
    "goals",
    "technique_id",
)


def ingest_stix_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the threat graph's node and edge tables and return a summary of each bundle."""
    graph = ThreatGraph(spark, new_workspace_path(spark, "graph"))
    graph.merge(read_table(spark, data_dir, "stix_bundles"))
    return graph.bundle_summary()


def export_stix_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each stored report's mentions as a STIX bundle and return the flattened bundles."""
    output_dir = new_workspace_path(spark, "bundles")
    return flatten_bundles(reporting.export_stix_bundles(spark, data_dir, output_dir))


def stix_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of every STIX node in a single typed table."""
    nodes = stix.nodes(read_current_stix_objects(spark, data_dir))
    return join_array_columns(nodes.select(*_NODE_COLUMNS), "subtypes", "goals")


def stix_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse current STIX indicator patterns into values that can be matched against reports."""
    return stix.indicators(read_current_stix_objects(spark, data_dir))


def stix_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return threat graph edges with the type and name of their source and target nodes."""
    return stix.resolve_relationships(read_current_stix_objects(spark, data_dir))


def stix_description_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract mentions from STIX node descriptions using the same logic as for reports."""
    nodes = repartition_if_small(stix.nodes(read_current_stix_objects(spark, data_dir)))
    annotated = read_dictionary(spark, data_dir).with_mentions(nodes, "description")
    return explode_mentions(annotated, ["object_id", "object_type"]).select(
        "object_id",
        "object_type",
        "entity_subtype",
        "start_pos",
        "end_pos",
        "entity_value",
    )


def indicator_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sighting counts and times for each feed indicator across stored reports."""
    store = Store(spark, data_dir)
    feed_indicators = stix_indicators(spark, data_dir)
    return indicators.count_indicator_sightings(
        feed_indicators, store.mentions(), store.reports()
    )


def indicator_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each indicator to the actor most often reported to use the malware it indicates."""
    return attribution.attribute_indicators(stix_relationships(spark, data_dir))


def corroborate_actor_malware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's actor-malware relationships with co-occurrences in reports."""
    mentions = Store(spark, data_dir).mentions()
    return attribution.corroborate_actor_malware(
        stix_relationships(spark, data_dir), mentions
    )
