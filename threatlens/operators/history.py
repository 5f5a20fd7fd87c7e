"""Latest-state and deduplicated views of mentions and predictions, which accumulate across runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.operators.scaling import join_skewed, top_n_per_group


def get_latest_runs(mentions: DataFrame) -> DataFrame:
    """Return the ``run_id`` of the mention with the highest id for each ``report_id``."""
    per_run = mentions.filter("report_id IS NOT NULL").groupBy("report_id", "run_id")
    return (
        per_run.agg(F.max("id").alias("last_id"))
        .groupBy("report_id")
        .agg(F.max_by("run_id", "last_id").alias("run_id"))
    )


def get_latest_mentions(mentions: DataFrame) -> DataFrame:
    """Return the mentions from each report's latest run, dropping null report ids."""
    latest = join_skewed(
        mentions, get_latest_runs(mentions), ["report_id", "run_id"], "left_semi"
    )
    return latest.select(*mentions.columns)


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction per report and classifier, dropping null report ids."""
    with_report_id = predictions.filter("report_id IS NOT NULL")
    return top_n_per_group(
        with_report_id, ["report_id", "classifier_type"], [F.desc("id")]
    )


def find_missing_mentions(extracted: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``extracted`` mentions with no stored match on report, subtype and offsets.

    Each is assigned the ``run_id`` of its report's latest run, if any. With a new run id, these few
    rows would become the latest run and hide the report's other current mentions.
    """
    join_keys = ["report_id", "entity_subtype", "start_pos", "end_pos"]
    missing = join_skewed(
        extracted, stored.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return join_skewed(missing, get_latest_runs(stored), "report_id", "left")


def distinct_per_report(
    mentions: DataFrame, condition: Column | str, **values: Column
) -> DataFrame:
    """Select distinct ``report_id`` and ``values`` from the mentions that match ``condition``.

    This deduplicates reruns and repeated mentions, and reduces the data before any join.
    """
    filtered = mentions.filter("report_id IS NOT NULL").filter(condition)
    columns = [value.alias(name) for name, value in values.items()]
    return filtered.select("report_id", *columns).distinct()


def join_reports(df: DataFrame, reports: DataFrame, *columns: str) -> DataFrame:
    """Keep the rows that match a stored report, and add the given report ``columns``."""
    how = "inner" if columns else "left_semi"
    return join_skewed(df, reports.select("report_id", *columns), "report_id", how)
