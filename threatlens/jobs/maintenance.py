"""Maintenance jobs for the stored history: compaction, migration and backfill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.operators.entities import EntityDictionary, explode_mentions
from threatlens.operators.history import (
    get_latest_mentions,
    get_latest_predictions,
    find_missing_mentions,
)
from threatlens.operators.runs import COMPLETE_EVENT, START_EVENT
from threatlens.operators.scaling import repartition_if_small
from threatlens.session import run_concurrently
from threatlens.sources.store import Store, new_run_id
from threatlens.taxonomy import NAME_SUBTYPES

_MIGRATION = "migration"


def compact_history(store: Store, output: str) -> Store:
    """Write each report's latest mentions and predictions to ``output``, leaving history intact."""
    compacted = Store(store.spark, output)
    run_concurrently(
        store.spark,
        lambda: compacted.mention_table.replace(get_latest_mentions(store.mentions())),
        lambda: compacted.prediction_table.replace(
            get_latest_predictions(store.predictions())
        ),
    )
    return compacted


def migrate_store(
    spark: SparkSession, source: str, target: str
) -> dict[str, tuple[int, int]]:
    """Copy the history at ``source`` to a new store, preserving ids and timestamps.

    Orphan rows are rejected. Returns the written and rejected row counts per table, with each run
    counted as one row. An interrupted migration can be resumed by rerunning it.
    """
    source_store = Store(spark, source)
    target_store = Store(spark, target, refuse_orphans=True)
    if (
        target_store.report_table.is_written()
        and not target_store.report_table.is_written(_MIGRATION)
    ):
        raise FileExistsError(f"There is a store at {target} already.")

    def copy_child_table(table_name: str, df: DataFrame) -> tuple[int, int]:
        n_written = target_store.append_children(
            table_name, df, _MIGRATION, new_ids=False
        )
        return n_written, target_store.quarantine(table_name).count_written_by(
            _MIGRATION
        )

    def append_events(event_type: str, df: DataFrame) -> int:
        events = df.withColumn("event_type", F.lit(event_type)).to(
            target_store.event_table.schema
        )
        return target_store.event_table.append(events, f"{_MIGRATION}-{event_type}")

    def copy_runs() -> tuple[int, int]:
        runs = source_store.runs()
        start_events = runs.selectExpr(
            "run_id", "started_at AS event_at", "classifier_type"
        )
        complete_events = runs.filter("status = 'completed'").withColumnRenamed(
            "completed_at", "event_at"
        )
        append_events(COMPLETE_EVENT, complete_events.drop("classifier_type"))
        return append_events(START_EVENT, start_events), 0

    n_reports = target_store.report_table.replace(
        source_store.report_table.read(), _MIGRATION
    )
    counts = run_concurrently(
        spark,
        lambda: copy_child_table("extracted_entities", source_store.mentions()),
        lambda: copy_child_table("classifications", source_store.predictions()),
        copy_runs,
    )
    table_names = "threat_reports", "extracted_entities", "classifications", "runs"
    return dict(zip(table_names, [(n_reports, 0), *counts]))


def backfill_names(store: Store, dictionary: EntityDictionary) -> DataFrame:
    """Rerun name matching on all stored reports, then append and return the missing mentions."""
    annotated = dictionary.with_mentions(
        repartition_if_small(store.reports()), subtypes=NAME_SUBTYPES
    )
    missing_mentions = find_missing_mentions(
        explode_mentions(annotated, ["report_id"]), store.mentions()
    )
    run_id = new_run_id()
    store.append_mentions(missing_mentions, run_id, backfill=True)
    return store.mention_table.written_by(run_id)
