"""Counts, timelines and top-N aggregations for the status page and the dashboard."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.operators.ordering import with_row_number, with_distributed_row_number
from threatlens.operators.scaling import top_n_per_group
from threatlens.session import checkpoint

_GRID_SLOTS = 16


def count_table_rows(**tables: DataFrame) -> DataFrame:
    """Return one row per table with its ``name`` and row count ``n``."""
    counts = [
        table.agg(F.lit(name).alias("name"), F.count("*").alias("n"))
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def union_with_label(label: str, **dfs: DataFrame) -> DataFrame:
    """Union ``dfs``, with each DataFrame's name in ``label`` and nulls for missing columns."""
    labeled_dfs = [df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )


def classification_summary(predictions: DataFrame) -> DataFrame:
    """Count predictions per top category, with their mean confidence rounded to three decimals."""
    # Round to 12 decimals first so floating-point summation order cannot change how ties round.
    avg_confidence = F.round(F.round(F.avg("prediction_confidence"), 12), 3)
    counts = predictions.groupBy("top_category").agg(
        F.count("*").alias("n"), avg_confidence.alias("avg_confidence")
    )
    return with_row_number(counts, F.desc("n"), "top_category")


def confidence_histogram(predictions: DataFrame, bins: int = 30) -> DataFrame:
    """Count predictions in equal-width confidence bins from 0 to 1, including empty bins."""
    counts = predictions.groupBy(confidence_bin(bins)).agg(F.count("*").alias("n"))
    bin_edges = predictions.sparkSession.range(1, bins + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("bin"),
        ((F.col("id") - 1) / bins).alias("lower_edge"),
        (F.col("id") / bins).alias("upper_edge"),
    )
    return bin_edges.join(counts, "bin", "left").fillna(0, ["n"])


def confidence_bin(bins: int) -> Column:
    """Return a prediction's ``bin``, from 1 to ``bins``. The last includes a confidence of 1."""
    bin_number = F.floor(F.col("prediction_confidence") * bins) + 1
    return F.least(bin_number, F.lit(bins)).cast("int").alias("bin")


def severity_distribution(reports: DataFrame) -> DataFrame:
    """Count reports per severity, without normalizing the stored values."""
    return reports.groupBy("severity").agg(F.count("*").alias("n"))


def severity_share(reports: DataFrame) -> DataFrame:
    """Return the count and percentage of reports per severity, for a donut chart."""
    counts = checkpoint(severity_distribution(reports))
    n_severities, n_reports = counts.agg(F.count("*"), F.sum("n")).first()
    shares = counts.withColumn("percentage", 100 * F.col("n") / (n_reports or 1))
    order = F.desc("n"), F.asc_nulls_last("severity")
    return with_distributed_row_number(shares, *order, n_rows=n_severities)


def timeline(reports: DataFrame) -> DataFrame:
    """Count reports per calendar day and assigned category, omitting empty combinations."""
    day = F.to_date("timestamp").alias("day")
    return reports.groupBy(day, "category").agg(F.count("*").alias("n"))


def stacked_timeline(reports: DataFrame) -> DataFrame:
    """Zero-fill the timeline's day/category grid and add cumulative counts for a stacked chart."""
    counts = timeline(reports.filter("timestamp IS NOT NULL"))
    # The grid is as large as the result. A salted join distributes it without collecting either axis.
    all_slots = F.explode(F.sequence(F.lit(0), F.lit(_GRID_SLOTS - 1)))
    days = counts.select("day").distinct().withColumn("slot", all_slots)
    category_slot = F.pmod(F.hash("category"), F.lit(_GRID_SLOTS))
    categories = counts.select("category").distinct().withColumn("slot", category_slot)
    zero_counts = days.join(categories, "slot").select(
        "day", "category", F.lit(0).alias("n")
    )
    cumulative_window = Window.partitionBy("day").orderBy(F.asc_nulls_last("category"))
    return (
        counts.unionByName(zero_counts)
        .groupBy("day", "category")
        .agg(F.sum("n").alias("n"))
        .withColumn("stacked_n", F.sum("n").over(cumulative_window))
    )


def get_latest_reports(reports: DataFrame, n: int = 100) -> DataFrame:
    """Return the ``n`` latest reports, with null timestamps last.

    A first pass over only the timestamps finds a cutoff, so the scan can skip older reports' text.
    """
    timestamps = (
        reports.select("timestamp").dropna().orderBy(F.desc("timestamp")).limit(n)
    )
    n_timestamps, cutoff = timestamps.agg(
        F.count("*"), F.min("timestamp").cast("string")
    ).first()
    if n_timestamps == n:
        reports = reports.filter(
            F.col("timestamp") >= F.lit(cutoff).cast("timestamp_ntz")
        )
    order = [F.desc_nulls_last("timestamp"), "report_id"]
    return with_row_number(reports.orderBy(*order).limit(n), *order)


def top_entities(mentions: DataFrame, n: int = 50) -> DataFrame:
    """Return the top ``n`` values across all entity groups by mention count, not report count."""
    counts = mentions.groupBy("entity_type", "entity_value").agg(
        F.count("*").alias("occurrences")
    )
    order = [F.desc("occurrences"), "entity_type", "entity_value"]
    return with_row_number(counts.orderBy(*order).limit(n), *order)


def entity_leaderboard(
    mentions: DataFrame, n: int = 20, label_length: int = 40
) -> DataFrame:
    """Return the ``n`` most mentioned values per subtype, with labels truncated for chart axes."""
    counts = mentions.groupBy("entity_subtype", "entity_value").agg(
        F.substring("entity_value", 1, label_length).alias("short_label"),
        F.count("*").alias("occurrences"),
    )
    order = [F.desc("occurrences"), "entity_value"]
    return top_n_per_group(counts, ["entity_subtype"], order, n, place="place")


def summarize_batch(annotated: DataFrame, *group_columns: str) -> DataFrame:
    """Compute report, IOC and mention totals and the mean token count, overall or per group."""
    return annotated.groupBy(*group_columns).agg(
        F.count("*").alias("n_reports"),
        F.avg("token_count").alias("avg_token_count"),
        F.zeroifnull(F.sum("ioc_count")).alias("total_iocs"),
        F.zeroifnull(F.sum(F.size("mentions"))).alias("total_entities"),
    )


def category_distribution(annotated: DataFrame) -> DataFrame:
    """Summarize an annotated batch per primary category, ranked by descending report count."""
    totals = summarize_batch(annotated, "category")
    return with_distributed_row_number(
        totals, F.desc("n_reports"), F.asc_nulls_last("category")
    )
