"""Co-occurrence and trend analytics for threat actors, malware and techniques.

Names are lowercased and counted once per report, even if several runs stored the same mention.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.functions.times import week_start
from threatlens.operators.history import distinct_per_report, join_reports
from threatlens.operators.scaling import join_many_to_many, join_skewed, most_frequent
from threatlens.session import checkpoint
from threatlens.taxonomy import (
    ACTOR,
    SUBTYPE_TO_GROUP,
    IOC_GROUP,
    MALWARE,
    TECHNIQUE,
    UNKNOWN_TECHNIQUE,
)

_PARENT_ID_LENGTH = len("T0000")


def actors_per_report(mentions: DataFrame) -> DataFrame:
    """Return distinct (``report_id``, ``actor``) pairs."""
    return distinct_per_report(
        mentions, F.col("entity_subtype") == ACTOR, actor=F.lower("entity_value")
    )


def count_reports_by_actor(items: DataFrame, actors: DataFrame) -> DataFrame:
    """Count the reports in which each actor co-occurs with each distinct item in ``items``."""
    item_cols = [name for name in items.columns if name != "report_id"]
    cooccurrences = join_many_to_many(items, actors, "report_id")
    return cooccurrences.groupBy("actor", *item_cols).agg(
        F.count("*").alias("n_reports")
    )


def actor_profiles(mentions: DataFrame, reports: DataFrame) -> DataFrame:
    """Summarize each actor's activity period, co-occurring entities and most frequent category."""
    entity_type = F.col("entity_type")
    distinct_entities = distinct_per_report(
        mentions, "true", entity_type=entity_type, value=F.lower("entity_value")
    )
    entities = checkpoint(distinct_entities)
    is_actor = entity_type == SUBTYPE_TO_GROUP[ACTOR]
    actor_mentions = entities.filter(is_actor).selectExpr("report_id", "value AS actor")
    actors = checkpoint(join_reports(actor_mentions, reports, "timestamp", "category"))
    activity = (
        actors.groupBy("actor", "category")
        .agg(
            F.count("*").alias("n"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
        .groupBy("actor")
        .agg(
            F.sum("n").alias("n_reports"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
            most_frequent(F.col("category"), "n").alias("top_category"),
        )
    )
    non_actors = entities.filter(~is_actor)
    is_malware = entity_type == SUBTYPE_TO_GROUP[MALWARE]
    entity_stats = (
        count_reports_by_actor(non_actors, actors.select("report_id", "actor"))
        .groupBy("actor")
        .agg(
            F.count_if(is_malware).alias("n_malware"),
            F.count_if(entity_type == SUBTYPE_TO_GROUP[TECHNIQUE]).alias(
                "n_techniques"
            ),
            F.count_if(entity_type == IOC_GROUP).alias("n_iocs"),
            most_frequent(F.when(is_malware, F.col("value")), "n_reports").alias(
                "top_malware"
            ),
        )
    )
    count_cols = ["n_malware", "n_techniques", "n_iocs"]
    profiles = activity.join(entity_stats, "actor", "left").fillna(0, count_cols)
    return profiles.select(
        "actor",
        "n_reports",
        "first_seen",
        "last_seen",
        *count_cols,
        "top_malware",
        "top_category",
    )


def actor_technique_matrix(mentions: DataFrame, techniques: DataFrame) -> DataFrame:
    """Compute the share of each actor's reports that mention a technique or its sub-techniques."""
    actors = actors_per_report(mentions)
    parent_id = F.substring("entity_value", 1, _PARENT_ID_LENGTH)
    report_techniques = distinct_per_report(
        mentions, F.col("entity_subtype") == TECHNIQUE, technique_id=parent_id
    )
    pair_counts = join_skewed(
        count_reports_by_actor(report_techniques, actors),
        actors.groupBy("actor").count(),
        "actor",
    )
    return join_skewed(pair_counts, techniques, "technique_id", "left").select(
        "actor",
        "technique_id",
        F.coalesce("name", F.lit(UNKNOWN_TECHNIQUE)).alias("technique_name"),
        "n_reports",
        (F.col("n_reports") / F.col("count")).alias("share"),
    )


def similar_actors(mentions: DataFrame) -> DataFrame:
    """Compute the cosine similarity between actors that share a trait (malware or technique).

    Report counts are aggregated into one weight per actor and trait before the self-join, so the
    join scales with the number of distinct names rather than the number of reports.
    """
    trait = F.concat_ws(":", "entity_subtype", F.lower("entity_value"))
    traits = distinct_per_report(
        mentions, F.col("entity_subtype").isin(MALWARE, TECHNIQUE), trait=trait
    )
    weights = checkpoint(count_reports_by_actor(traits, actors_per_report(mentions)))
    norms = weights.groupBy("actor").agg(
        F.sqrt(F.sum(F.pow("n_reports", 2))).alias("length")
    )
    left = weights.selectExpr(
        "trait", "actor AS actor_a", "double(n_reports) AS weight_a"
    )
    right = weights.selectExpr(
        "trait", "actor AS actor_b", "double(n_reports) AS weight_b"
    )
    pairs = (
        join_many_to_many(left, right, "trait")
        .filter("actor_a < actor_b")
        .groupBy("actor_a", "actor_b")
        .agg(
            F.count("*").alias("n_shared"),
            F.expr("sum(weight_a * weight_b) AS product"),
        )
    )
    for side in "ab":
        pairs = join_skewed(
            pairs, norms.toDF(f"actor_{side}", f"length_{side}"), f"actor_{side}"
        )
    return pairs.selectExpr(
        "actor_a",
        "actor_b",
        "n_shared",
        "least(product / (length_a * length_b), 1D) AS similarity",
    )


def entity_cooccurrence(mentions: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of actors, malware and techniques.

    Every pair within a report appears in the result, so the self-join does no wasted work.
    Indicators are excluded, as a single report can list thousands.
    """
    entity = F.concat_ws(":", "entity_subtype", F.lower("entity_value"))
    entities = checkpoint(
        distinct_per_report(mentions, F.col("entity_type") != IOC_GROUP, entity=entity)
    )
    left, right = (entities.toDF("report_id", f"entity_{side}") for side in "ab")
    pairs = (
        join_many_to_many(left, right, "report_id")
        .filter("entity_a < entity_b")
        .groupBy("entity_a", "entity_b")
        .agg(F.count("*").alias("n_reports"))
    )
    doc_freqs = entities.groupBy("entity").agg(F.count("*").cast("double"))
    for side in "ab":
        pairs = join_skewed(
            pairs, doc_freqs.toDF(f"entity_{side}", f"reach_{side}"), f"entity_{side}"
        )
    total_reports = entities.agg(F.count_distinct("report_id").cast("double")).scalar()
    lift = F.col("n_reports") * total_reports / (F.col("reach_a") * F.col("reach_b"))
    return pairs.select("entity_a", "entity_b", "n_reports", lift.alias("lift"))


def compute_entity_trends(
    mentions: DataFrame,
    reports: DataFrame,
    baseline_weeks: int = 4,
    spike_factor: float = 3,
    min_spike_reports: int = 5,
) -> DataFrame:
    """Count weekly reports per actor, malware or technique and flag spikes over the trailing mean."""
    entities = distinct_per_report(
        mentions,
        F.col("entity_type") != IOC_GROUP,
        entity_subtype=F.col("entity_subtype"),
        entity=F.lower("entity_value"),
    )
    weekly_counts = (
        join_reports(entities, reports.filter("timestamp IS NOT NULL"), "timestamp")
        .groupBy(
            "entity_subtype", "entity", week_start("timestamp").alias("week_start")
        )
        .agg(F.count("*").alias("n_reports"))
    )
    baseline_window = (
        Window.partitionBy("entity_subtype", "entity")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -7)
    )
    n_reports = F.col("n_reports")
    baseline = F.zeroifnull(F.sum(n_reports).over(baseline_window)) / baseline_weeks
    is_spike = (n_reports >= min_spike_reports) & (
        n_reports > spike_factor * F.col("baseline")
    )
    return weekly_counts.withColumn("baseline", baseline).withColumn(
        "is_spike", is_spike
    )
