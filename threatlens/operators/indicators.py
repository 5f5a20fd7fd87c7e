"""Per-indicator and per-vulnerability aggregations over the stored reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.functions.arrays import string_array_literal
from threatlens.functions.times import hours_interval, time_bucket
from threatlens.operators.actors import actors_per_report
from threatlens.operators.history import distinct_per_report, join_reports
from threatlens.operators.ordering import with_preceding_sums
from threatlens.operators.scaling import join_many_to_many, join_skewed
from threatlens.operators.stix import PATTERN_TYPES
from threatlens.session import checkpoint
from threatlens.taxonomy import IOC_GROUP, IOC_PREFIX, SEVERITIES, TLP_MARKERS

# An indicator is identified by its subtype and lowercased value.
INDICATOR_KEYS = ["entity_subtype", "ioc_value"]
_HIGH_SEVERITIES = ("critical", "high")


def indicators_per_report(
    mentions: DataFrame, condition: Column | str = "true"
) -> DataFrame:
    """Return each report's distinct indicators from the mentions that match ``condition``."""
    return distinct_per_report(
        mentions.filter(F.col("entity_type") == IOC_GROUP),
        condition,
        entity_subtype=F.col("entity_subtype"),
        ioc_value=F.lower("entity_value"),
    )


def stix_indicator_key() -> list[Column]:
    """Build the ``INDICATOR_KEYS`` columns for a STIX indicator row."""
    subtype = F.concat(F.lit(IOC_PREFIX), "ioc_type")
    return [subtype.alias("entity_subtype"), F.lower("ioc_value").alias("ioc_value")]


def ioc_catalog(mentions: DataFrame, reports: DataFrame) -> DataFrame:
    """Summarize each indicator: counts, first and last seen, worst severity and strictest TLP."""
    sightings = join_reports(
        indicators_per_report(mentions),
        reports,
        "timestamp",
        "source",
        "severity",
        "tlp",
    )
    return sightings.groupBy(*INDICATOR_KEYS).agg(
        F.count("*").alias("n_reports"),
        F.count_distinct("source").alias("n_sources"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        _highest_ranked("severity", SEVERITIES).alias("worst_severity"),
        _highest_ranked("tlp", TLP_MARKERS[::-1]).alias("strictest_tlp"),
    )


def new_iocs(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the indicators in ``incoming`` mentions that are not in ``stored``, ignoring case."""
    keys = ["entity_subtype", F.lower("entity_value").alias("ioc_value")]
    incoming_iocs = incoming.groupBy(*keys).agg(
        F.count_distinct("report_id").alias("n_reports"),
        F.min("received_at").alias("first_received_at"),
    )
    stored_iocs = (
        stored.filter(F.col("entity_type") == IOC_GROUP).select(*keys).distinct()
    )
    return incoming_iocs.join(stored_iocs, INDICATOR_KEYS, "left_anti")


def count_indicator_sightings(
    indicators: DataFrame, mentions: DataFrame, reports: DataFrame
) -> DataFrame:
    """Count the reports that mention each parsed STIX indicator, in total and since ``valid_from``.

    The indicators and sightings of a value are unioned into one timeline, newest first. Each
    indicator gets its count from a running sum, which avoids a join to individual sightings.
    """
    listing = F.struct("indicator_id", "ioc_type", "ioc_value").alias("listing")
    parsed = checkpoint(
        indicators.filter("ioc_type IS NOT NULL").select(
            *stix_indicator_key(), F.col("valid_from").alias("timestamp"), listing
        )
    )
    subtypes = [IOC_PREFIX + ioc_type for ioc_type in PATTERN_TYPES.values()]
    mentioned = indicators_per_report(mentions, F.col("entity_subtype").isin(*subtypes))
    matched = join_skewed(
        mentioned,
        parsed.select(*INDICATOR_KEYS).distinct(),
        INDICATOR_KEYS,
        "left_semi",
    )
    sightings = (
        join_reports(matched, reports, "timestamp")
        .groupBy(*INDICATOR_KEYS, "timestamp")
        .count()
    )
    timeline = with_preceding_sums(
        sightings.unionByName(parsed, allowMissingColumns=True),
        INDICATOR_KEYS,
        [F.desc_nulls_last("timestamp"), F.asc_nulls_first("listing")],
        newer=F.col("count"),
    )
    totals = (
        timeline.filter("listing IS NULL")
        .groupBy(*INDICATOR_KEYS)
        .agg(
            F.sum("count").alias("n_reports"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    indicator_counts = timeline.filter("listing IS NOT NULL")
    return join_skewed(indicator_counts, totals, INDICATOR_KEYS, "left").selectExpr(
        "listing.*",
        "coalesce(n_reports, 0) AS n_reports",
        "if(timestamp IS NULL, 0, newer) AS n_since_valid",
        "first_seen",
        "last_seen",
    )


def sessionize_sightings(
    mentions: DataFrame, reports: DataFrame, gap_hours: int = 168
) -> DataFrame:
    """Sessionize sightings per IPv4 address and domain, splitting on gaps over ``gap_hours``.

    Such a gap cannot occur within a time bucket of ``gap_hours``, so sightings are pre-aggregated
    by bucket. The window gets one row per bucket, however often an indicator was reported.
    """
    hosts = indicators_per_report(
        mentions, "entity_subtype IN ('ioc_ipv4', 'ioc_domain')"
    )
    buckets = (
        join_reports(hosts, reports.filter("timestamp IS NOT NULL"), "timestamp")
        .groupBy(
            *INDICATOR_KEYS, time_bucket(F.col("timestamp"), gap_hours).alias("slot")
        )
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("n_reports"),
        )
    )
    window = Window.partitionBy(*INDICATOR_KEYS).orderBy("slot")
    same_session = F.col("started_at") - F.lag("ended_at").over(
        window
    ) <= hours_interval(gap_hours)
    return (
        buckets.withColumn("opens", F.when(same_session, 0).otherwise(1))
        .withColumn("period_no", F.sum("opens").over(window).cast("int"))
        .groupBy(*INDICATOR_KEYS, "period_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_reports").alias("n_reports"),
        )
    )


def cve_priorities(mentions: DataFrame, reports: DataFrame) -> DataFrame:
    """Rank CVEs by severe report count, then actor count, then report count. Ties share a rank."""
    cves = distinct_per_report(
        mentions, "entity_subtype = 'ioc_cve'", cve=F.upper("entity_value")
    )
    report_stats = (
        join_reports(cves, reports, "timestamp", "severity")
        .groupBy("cve")
        .agg(
            F.count("*").alias("n_reports"),
            F.count_if(F.col("severity").isin(*_HIGH_SEVERITIES)).alias("n_severe"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    actor_counts = (
        join_many_to_many(
            cves, join_reports(actors_per_report(mentions), reports), "report_id"
        )
        .groupBy("cve")
        .agg(F.count_distinct("actor").alias("n_actors"))
    )
    cve_stats = checkpoint(
        report_stats.join(actor_counts, "cve", "left").fillna(0, ["n_actors"])
    )

    rank_cols = ["n_severe", "n_actors", "n_reports"]
    tie_counts = cve_stats.groupBy(*rank_cols).count()
    order = [F.desc(name) for name in rank_cols]
    ranks = with_preceding_sums(tie_counts, [], order, ahead=F.col("count"))
    return join_skewed(cve_stats, ranks, rank_cols).selectExpr(
        "cve", "n_reports", "n_severe", "n_actors", "last_seen", "ahead + 1 AS priority"
    )


def _highest_ranked(column: str, ranking: Sequence[str]) -> Column:
    """Aggregate ``column`` to the value that comes first in ``ranking``, or null if none match."""
    position = F.nullif(
        F.array_position(string_array_literal(ranking), F.col(column)), F.lit(0)
    )
    return F.element_at(string_array_literal(ranking), F.min(position).cast("int"))
