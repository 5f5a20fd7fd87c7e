"""Threat actor attribution based on the resolved relationships in the STIX feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.operators.actors import actors_per_report, count_reports_by_actor
from threatlens.operators.history import distinct_per_report
from threatlens.operators.scaling import join_many_to_many, join_skewed, most_frequent
from threatlens.session import checkpoint
from threatlens.taxonomy import MALWARE

_ACTOR_USES_FILTER = "relationship_type = 'uses' AND source_type = 'threat-actor' AND source_name IS NOT NULL"
_INDICATES_FILTER = "relationship_type = 'indicates' AND source_type = 'indicator'"
_MALWARE_TARGET_FILTER = "target_type = 'malware' AND target_name IS NOT NULL"


def count_malware_usage(relationships: DataFrame) -> DataFrame:
    """Count ``uses`` edges per lowercased actor name and malware name."""
    return (
        relationships.filter(f"{_ACTOR_USES_FILTER} AND {_MALWARE_TARGET_FILTER}")
        .groupBy(
            F.lower("source_name").alias("actor"),
            F.lower("target_name").alias("malware"),
        )
        .agg(F.count("*").alias("n_edges"))
    )


def attribute_indicators(relationships: DataFrame) -> DataFrame:
    """Attribute each indicator to the actors that use the malware it indicates.

    Nearly all indicators point to one or two malware families. Those with the same one or two
    families share a ``profile`` key, and actor weights are aggregated once per profile. This avoids
    an indicator-by-actor join explosion on popular families.
    """
    edges = checkpoint(
        relationships.filter(
            f"(({_ACTOR_USES_FILTER}) OR ({_INDICATES_FILTER})) AND {_MALWARE_TARGET_FILTER}"
        )
    )
    indicator_families = (
        edges.filter(_INDICATES_FILTER)
        .selectExpr("source_ref AS indicator_id", "lower(target_name) AS malware")
        .distinct()
    )
    profiles = checkpoint(
        indicator_families.groupBy("indicator_id").agg(
            F.count("*").alias("n_families"),
            F.struct(
                F.min("malware").alias("first"),
                F.max("malware").alias("last"),
                F.when(F.count("*") > 2, F.col("indicator_id")).alias("owner"),
            ).alias("profile"),
        )
    )
    profile_families = join_skewed(indicator_families, profiles, "indicator_id").select(
        "profile", "malware"
    )
    actor_stats = (
        join_many_to_many(
            count_malware_usage(edges), profile_families.distinct(), "malware"
        )
        .groupBy("profile", "actor")
        .agg(F.sum("n_edges").alias("weight"))
        .groupBy("profile")
        .agg(
            F.count("*").alias("n_actors"),
            most_frequent(F.col("actor"), "weight").alias("top_actor"),
            F.max("weight").alias("top_weight"),
        )
    )
    attributed = join_skewed(profiles, actor_stats, "profile", "left")
    return attributed.drop("profile").fillna(0, ["n_actors", "top_weight"])


def corroborate_actor_malware(
    relationships: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Label each actor-malware pair by its source of evidence: the feed, the reports or both."""
    is_malware = F.col("entity_subtype") == MALWARE
    malware = distinct_per_report(mentions, is_malware, malware=F.lower("entity_value"))
    report_counts = count_reports_by_actor(malware, actors_per_report(mentions))
    evidence = (
        F.when(F.isnull("n_reports"), "feed_only")
        .when(F.isnull("n_edges"), "reports_only")
        .otherwise("both")
    )
    joined = count_malware_usage(relationships).join(
        report_counts, ["actor", "malware"], "full"
    )
    return joined.withColumn("evidence", evidence).fillna(0, ["n_edges", "n_reports"])
