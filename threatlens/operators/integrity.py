"""Data integrity checks: query equivalents of primary and foreign key constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.functions.times import ISO_MICROS_FORMAT
from threatlens.operators.history import get_latest_mentions, join_reports
from threatlens.operators.scaling import join_skewed
from threatlens.taxonomy import TECHNIQUE

_PAGE_LENGTH = 1_024


def find_duplicate_keys(
    df: DataFrame, key: str, content_cols: Sequence[str]
) -> DataFrame:
    """Return null and duplicate keys, with their row count and number of distinct versions.

    Content is compared by SHA-256 hash, which keeps long texts out of the shuffle.
    """
    content_json = F.to_json(
        F.struct(*content_cols), {"timestampNTZFormat": ISO_MICROS_FORMAT}
    )
    return (
        df.groupBy(
            F.col(key).alias("key_value"), F.sha2(content_json, 256).alias("version")
        )
        .count()
        .groupBy("key_value")
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_versions"))
        .filter("key_value IS NULL OR n_rows > 1")
    )


def orphan_rows(child_df: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the rows whose non-null ``report_id`` has no match in ``reports``."""
    with_report_id = child_df.filter("report_id IS NOT NULL")
    orphans = join_skewed(
        with_report_id, reports.select("report_id"), "report_id", "left_anti"
    )
    return orphans.select(*child_df.columns)


def find_missing_reports(child_df: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each distinct ``report_id`` in ``orphan_rows``. Only distinct ids are shuffled."""
    referenced_ids = (
        child_df.select("report_id").filter("report_id IS NOT NULL").distinct()
    )
    return join_skewed(
        referenced_ids, reports.select("report_id"), "report_id", "left_anti"
    )


def find_stale_mentions(mentions: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the mentions that do not match the report's current text at their offsets.

    Seeking to a character offset in UTF-8 requires a linear scan. Long texts are therefore split
    into pages once, so each of their thousands of mentions scans only the pages it needs.
    """
    text = F.coalesce("text", F.lit(""))
    split_text = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_LENGTH}}}+"), 0)
    pages = F.when(F.octet_length(text) > _PAGE_LENGTH, split_text).otherwise(
        F.array(text)
    )

    value = F.col("entity_value")
    start = F.col("start_pos")
    length = F.col("end_pos") - start
    first_page = F.floor(start / _PAGE_LENGTH) + 1
    max_pages = F.floor(length / _PAGE_LENGTH) + 2
    mention_pages = F.slice("pages", first_page, max_pages)
    actual = F.substr(F.array_join(mention_pages, ""), start % _PAGE_LENGTH + 1, length)
    technique_id = F.when(
        F.col("entity_subtype") == TECHNIQUE, F.substring_index(value, " ", 1)
    )
    return (
        join_reports(mentions, reports.withColumn("pages", pages), "pages")
        .select(
            "id",
            "report_id",
            technique_id.otherwise(value).alias("expected"),
            actual.alias("found"),
        )
        .filter("expected != found")
    )


def check_report_health(
    reports: DataFrame, mentions: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return the ``mention_state`` and ``needs_prediction`` flag for each report.

    The state is ``missing`` if the report has no mentions, ``stale`` if any from its latest run do
    not match the text, and ``ok`` otherwise. It needs a prediction if it has none or is stale.
    """

    def flag_report_ids(df: DataFrame, flag_col: str) -> DataFrame:
        return df.select("report_id").distinct().withColumn(flag_col, F.lit(True))

    stale = find_stale_mentions(get_latest_mentions(mentions), reports)
    return (
        reports.join(flag_report_ids(mentions, "mentioned"), "report_id", "left")
        .join(flag_report_ids(stale, "stale"), "report_id", "left")
        .join(flag_report_ids(predictions, "predicted"), "report_id", "left")
        .selectExpr(
            "report_id",
            "if(stale, 'stale', if(mentioned, 'ok', 'missing')) AS mention_state",
            "stale IS NOT NULL OR predicted IS NULL AS needs_prediction",
        )
    )


def reconcile_runs(
    runs: DataFrame, mentions: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Compare each run's declared counts with its stored row counts.

    Backfilled mentions do not count toward any run.
    """
    run_mentions = mentions.filter("backfill_id IS NULL")
    mention_counts = run_mentions.groupBy("run_id").agg(
        F.count("*").alias("stored_entities")
    )
    prediction_counts = predictions.groupBy("run_id").agg(
        F.count("*").alias("stored_classified")
    )
    return (
        runs.join(mention_counts, "run_id", "full")
        .join(prediction_counts, "run_id", "full")
        .fillna({"status": "unlogged", "stored_entities": 0, "stored_classified": 0})
        .selectExpr(
            "run_id",
            "status",
            "n_entities AS declared_entities",
            "stored_entities",
            "n_classified AS declared_classified",
            "stored_classified",
            "status = 'completed' AND n_entities <=> stored_entities"
            " AND n_classified <=> stored_classified AS is_consistent",
        )
    )
