"""Graph analytics over reports linked by shared infrastructure indicators.

Addresses, domains, hashes and email addresses link reports. CVEs do not, because unrelated
attackers exploit the same vulnerabilities. High-frequency indicators are not filtered out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.operators.actors import actors_per_report
from threatlens.operators.graph import connected_components, compute_hop_distances
from threatlens.operators.history import join_reports
from threatlens.operators.indicators import (
    INDICATOR_KEYS,
    indicators_per_report,
    stix_indicator_key,
)
from threatlens.operators.scaling import (
    MAX_BROADCAST_ROWS,
    join_many_to_many,
    join_skewed,
    top_n_per_group,
)
from threatlens.session import checkpoint

_MAX_SMALL_GROUP_SIZE = 16


def find_related_reports(mentions: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return all report pairs sharing at least ``min_shared`` indicators, with their Jaccard index.

    Each pair from ``generate_candidate_pairs`` is verified by looking up the indicators of the
    smaller report in the larger one.
    """
    if min_shared < 2:
        raise ValueError(
            "Pairs need two or more shared indicators; see campaign_clusters for one."
        )
    edges = checkpoint(_get_report_indicator_edges(mentions))
    doc_freqs = (
        edges.groupBy("indicator").agg(F.count("*").alias("reach")).filter("reach > 1")
    )
    report_sizes = edges.groupBy("report_id").agg(F.count("*").alias("size"))
    edges_with_size = join_skewed(edges, report_sizes, "report_id")
    shared_items = checkpoint(
        join_skewed(
            edges_with_size.filter(F.col("size") >= min_shared), doc_freqs, "indicator"
        ).selectExpr(
            "struct(size, report_id) AS report", "struct(reach, indicator) AS item"
        )
    )
    candidates = checkpoint(
        generate_candidate_pairs(shared_items, min_shared).distinct()
    )
    probe_items = join_many_to_many(candidates, shared_items.toDF("one", "item"), "one")
    return (
        join_skewed(
            probe_items,
            shared_items.toDF("other", "item"),
            ["other", "item"],
            "left_semi",
        )
        .groupBy("one", "other")
        .agg(F.count("*").alias("n_shared"))
        .filter(F.col("n_shared") >= min_shared)
        .selectExpr(
            "least(one.report_id, other.report_id) AS report_a",
            "greatest(one.report_id, other.report_id) AS report_b",
            "n_shared",
            "n_shared / (one.size + other.size - n_shared) AS jaccard",
        )
    )


def generate_candidate_pairs(shared_items: DataFrame, min_shared: int) -> DataFrame:
    """Return a superset of the report pairs (``one`` < ``other``) sharing ``min_shared`` items.

    This is an exact prefix filter (Chaudhuri, Ganti and Kaushik, 2006), with items ordered rarest
    first. Two related reports are grouped by their first shared item, which cannot be among the
    last ``min_shared - 1`` items of either. Large groups are split by the second shared item, then
    the third, wherever that reduces the pair count, so that a frequent item alone does not
    generate pairs.
    """
    suffix_items = top_n_per_group(
        shared_items, ["report"], [F.desc("item")], min_shared - 1, "from_end"
    )
    ranked_items = shared_items.join(suffix_items, ["report", "item"], "left")
    items = checkpoint(ranked_items.fillna({"from_end": min_shared}))
    groups = items.filter(F.col("from_end") >= min_shared).withColumn(
        "group", F.xxhash64("item")
    )
    members = groups.limit(0).select("group", "report")
    for n_remaining in range(min_shared - 1, 0, -1):
        subgroups = checkpoint(
            _split_large_groups(groups, items.filter(F.col("from_end") >= n_remaining))
        )
        if subgroups.isEmpty():
            break
        split_group_ids = subgroups.select(F.col("parent").alias("group")).distinct()
        unsplit_groups = join_skewed(groups, split_group_ids, "group", "left_anti")
        members, groups = (
            members.union(unsplit_groups.select("group", "report")),
            subgroups,
        )
    members = checkpoint(members.union(groups.select("group", "report")))
    left, right = (members.toDF("group", side) for side in ("one", "other"))
    return (
        join_many_to_many(left, right, "group")
        .filter("one < other")
        .select("one", "other")
    )


def _split_large_groups(groups: DataFrame, items: DataFrame) -> DataFrame:
    """Split large groups by each member's subsequent items, unless that increases the pair count."""
    n = F.count("*").cast("double")
    large_groups = (
        groups.groupBy("group")
        .agg((n * (n - 1)).alias("pairs"), F.sum("report.size").alias("later_items"))
        .filter(
            F.col("pairs") >= F.greatest("later_items", F.lit(_MAX_SMALL_GROUP_SIZE**2))
        )
    )
    parents = join_skewed(groups, large_groups, "group").selectExpr(
        "group AS parent", "pairs", "report", "item AS earlier"
    )
    subgroups = checkpoint(
        join_many_to_many(parents, items.select("report", "item"), "report")
        .filter("item > earlier")
        .select(
            "parent",
            "pairs",
            F.xxhash64("parent", "item").alias("group"),
            "report",
            "item",
        )
    )
    parents_to_split = (
        subgroups.groupBy("parent", "pairs", "group")
        .agg((n * (n - 1)).alias("finer_pairs"))
        .groupBy("parent", "pairs")
        .agg(F.sum("finer_pairs").alias("finer_pairs"))
        .filter("finer_pairs <= pairs")
    )
    return join_skewed(
        subgroups.drop("pairs"),
        parents_to_split.select("parent"),
        "parent",
        "left_semi",
    )


def campaign_clusters(mentions: DataFrame, reports: DataFrame) -> DataFrame:
    """Label each report with the smallest report ID and the size of its connected component."""
    report_indicators = checkpoint(
        join_reports(_get_report_indicator_edges(mentions), reports)
    )
    # Linking reports to one hub per indicator gives the same components as linking every pair.
    hubs = report_indicators.groupBy("indicator").agg(F.min("report_id").alias("hub"))
    edges = join_skewed(report_indicators, hubs, "indicator").selectExpr(
        "report_id AS node", "hub"
    )
    components = connected_components(edges.filter("node != hub")).toDF(
        "report_id", "component"
    )
    clusters = components.groupBy("component").agg(
        F.min("report_id").alias("first_report"), F.count("*").alias("members")
    )
    clustered = join_skewed(components, clusters, "component")
    return (
        reports.select("report_id")
        .join(clustered, "report_id", "left")
        .selectExpr(
            "report_id",
            "coalesce(first_report, report_id) AS cluster_id",
            "coalesce(members, 1) AS cluster_size",
        )
    )


def compute_pivot_distances(
    mentions: DataFrame, reports: DataFrame, actor: str | None = None
) -> DataFrame:
    """Compute hops from the nearest report on ``actor`` (default: the most reported actor)."""
    actors = join_reports(actors_per_report(mentions), reports)
    if actor is None:
        top_actor_row = (
            actors.groupBy("actor").count().orderBy(F.desc("count"), "actor").first()
        )
        actor = top_actor_row["actor"] if top_actor_row else ""
    source_actor = F.lower(F.lit(actor))
    source_reports = actors.filter(F.col("actor") == source_actor).select("report_id")
    distances = compute_hop_distances(
        join_reports(_get_report_indicator_edges(mentions), reports), source_reports
    )
    return distances.select(
        F.col("node").alias("report_id"), source_actor.alias("actor"), "hops"
    )


def propagate_risk_scores(
    mentions: DataFrame,
    stix_indicators: DataFrame,
    steps: int = 10,
    damping: float = 0.85,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Propagate risk scores from ``stix_indicators`` to indicators that share reports with them.

    Indicators listed in the feed are seeds with a fixed score of 1. In each step, every report gets
    the mean score of its indicators, and every non-seed indicator gets ``damping`` times the mean
    score of its reports.

    Seed scores are constant, and a single-report indicator depends only on that report's score.
    Both are pre-aggregated to counts per report, so each step joins only the few remaining
    indicators that bridge reports.
    """
    if steps < 1:
        raise ValueError("Suspicion needs at least one step to spread.")
    report_indicators = _get_infrastructure_indicators(mentions)
    seeds = stix_indicators.select(
        *stix_indicator_key(), F.lit(True).alias("is_listed")
    ).distinct()
    indicator_stats = (
        report_indicators.groupBy(*INDICATOR_KEYS)
        .count()
        .join(seeds, INDICATOR_KEYS, "left")
        .fillna(False)
    )
    indexed_indicators = checkpoint(
        indicator_stats.withColumn("number", F.monotonically_increasing_id())
    )
    edges = checkpoint(
        join_skewed(report_indicators, indexed_indicators, INDICATOR_KEYS)
    )
    bridge_edges = checkpoint(
        edges.filter("count > 1 AND NOT is_listed").select("report_id", "number")
    )
    report_scores = checkpoint(
        edges.groupBy("report_id").agg(
            F.count("*").alias("size"),
            F.count_if("is_listed").alias("n_listed"),
            F.expr("count_if(count = 1 AND NOT is_listed) AS n_own"),
            F.avg(F.col("is_listed").cast("int")).alias("score"),
        )
    )
    n_rows = max(report_scores.count(), bridge_edges.count())

    def join_scores(
        edges_df: DataFrame, scores_df: DataFrame, join_key: str
    ) -> DataFrame:
        lookup_df = scores_df.select(join_key, "score")
        if n_rows <= max_broadcast_rows:
            lookup_df = F.broadcast(lookup_df)
        return join_skewed(edges_df, lookup_df, join_key)

    damped_mean = damping * F.avg("score")
    static_cols = ["size", "n_listed", "n_own"]
    local_contribution = F.col("n_listed") + damping * F.col("n_own") * F.col("score")
    agg_exprs = [F.max(name).alias(name) for name in static_cols]
    agg_exprs.append((F.sum("score") / F.max("size")).alias("score"))
    for _ in range(steps - 1):
        outgoing_scores = join_scores(bridge_edges, report_scores, "report_id")
        bridge_scores = outgoing_scores.groupBy("number").agg(
            damped_mean.alias("score")
        )
        incoming_scores = join_scores(bridge_edges, bridge_scores, "number").drop(
            "number"
        )
        contributions = report_scores.withColumn(
            "score", local_contribution
        ).unionByName(incoming_scores, allowMissingColumns=True)
        report_scores = checkpoint(contributions.groupBy("report_id").agg(*agg_exprs))
    score = F.when(F.col("is_listed"), 1.0).otherwise(damped_mean).alias("score")
    return (
        join_scores(edges, report_scores, "report_id")
        .groupBy(*INDICATOR_KEYS, "is_listed")
        .agg(score)
    )


def _get_infrastructure_indicators(mentions: DataFrame) -> DataFrame:
    return indicators_per_report(mentions, "entity_subtype != 'ioc_cve'")


def _get_report_indicator_edges(mentions: DataFrame) -> DataFrame:
    """Return distinct (``report_id``, ``indicator``) pairs, with indicators as ``subtype:value``."""
    indicator = F.concat_ws(":", *INDICATOR_KEYS).alias("indicator")
    return _get_infrastructure_indicators(mentions).select("report_id", indicator)
