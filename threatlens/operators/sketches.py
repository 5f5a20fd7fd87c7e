"""Monitoring metrics from mergeable sketches, which avoid shuffling the raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.functions.arrays import typed_literal
from threatlens.functions.times import week_start
from threatlens.taxonomy import IOC_GROUP

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# A frequent-items sketch that tracks k items has a maximum error of 2.7 / k of its row count.
_ITEMS_PER_TOLERANCE = 9
_PARTITIONS_PER_SKETCH = 16
_QUANTILE_ACCURACY = 2_000


def estimate_distinct_iocs_by_week(mentions: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct IOC counts per subtype and extraction week."""
    value_hash = F.xxhash64(F.lower("entity_value"))
    weekly = (
        mentions.filter(F.col("entity_type") == IOC_GROUP)
        .groupBy("entity_subtype", week_start("extracted_at").alias("week_start"))
        .agg(
            F.count("*").alias("n_mentions"),
            F.hll_sketch_agg(value_hash, _HLL_BITS).alias("sketch"),
        )
    )
    week_window = Window.partitionBy("entity_subtype").orderBy("week_start")
    cumulative_sketch = F.hll_union_agg("sketch").over(week_window)
    estimates = {
        "distinct_in_week": F.hll_sketch_estimate("sketch"),
        "distinct_to_date": F.hll_sketch_estimate(cumulative_sketch),
    }
    return weekly.withColumns(estimates).drop("sketch")


def estimate_frequent_iocs(mentions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the most frequent IOCs, with a count error of at most ``N / accuracy``.

    Given ``N`` IOC mentions, every IOC with a count of at least twice that tolerance is returned,
    and none with a count below the tolerance. Each group of input partitions builds its own sketch
    and only the frequent items are summed, so no single task has to merge all sketches. Relative
    to the tolerance for its own rows, a sketch overcounts by at most 0.3x and only omits items
    with a count of at most 0.6x. The cutoff lies between the resulting bounds.
    """
    iocs = mentions.filter(F.col("entity_type") == IOC_GROUP)
    max_items_tracked = _ITEMS_PER_TOLERANCE * accuracy
    tolerance = iocs.agg(F.count("*") / accuracy).scalar()
    return (
        iocs.select(
            F.floor(F.spark_partition_id() / _PARTITIONS_PER_SKETCH).alias("sketch"),
            F.concat_ws(":", "entity_subtype", F.lower("entity_value")).alias("item"),
        )
        .groupBy("sketch")
        .agg(
            F.expr(
                f"approx_top_k(item, {max_items_tracked:d}, {max_items_tracked:d}) AS standing_out"
            )
        )
        .select(F.inline("standing_out"))
        .groupBy("item")
        .agg(F.sum("count").alias("estimated_mentions"))
        .filter(F.col("estimated_mentions") >= 1.35 * tolerance)
        .selectExpr(
            "split(item, ':', 2)[0] AS entity_subtype",
            "split(item, ':', 2)[1] AS ioc_value",
            "estimated_mentions",
        )
    )


def estimate_confidence_quantiles(
    predictions: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate confidence percentiles per classifier and week, with at most 0.05% rank error."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        "prediction_confidence", fractions, _QUANTILE_ACCURACY
    )
    return (
        predictions.groupBy(
            "classifier_type", week_start("classified_at").alias("week_start")
        )
        .agg(F.count("*").alias("n"), quantiles.alias("values"))
        .select("*", F.posexplode("values").alias("i", "confidence"))
        .withColumn(
            "percentile", F.get(typed_literal(list(percentiles), "array<int>"), "i")
        )
        .select("classifier_type", "week_start", "percentile", "n", "confidence")
    )
