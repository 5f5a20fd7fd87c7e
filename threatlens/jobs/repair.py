"""Repair a store after interrupted runs or report text updates, using only the stored reports."""

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.operators.entities import EntityDictionary, explode_mentions
from threatlens.operators.history import join_reports
from threatlens.operators.integrity import find_missing_reports, check_report_health
from threatlens.operators.scaling import (
    broadcast_if_small,
    join_skewed,
    repartition_if_small,
)
from threatlens.session import cached, run_concurrently
from threatlens.sources.store import MISSING_REPORT, Store, new_run_id
from threatlens.sources.tables import Table

REPLACED_TEXT = "replaced_text"

_FINDING_SCHEMA = (
    "run_id string, report_id string, mention_state string, needs_prediction boolean"
)


def repair_findings(store: Store) -> Table:
    """Return the table of pre-repair ``check_report_health`` results for unhealthy reports."""
    return Table(store.spark, store.location, "repair_findings", _FINDING_SCHEMA)


def repair_store(
    store: Store,
    dictionary: EntityDictionary,
    model: Transformer,
    run_id: str | None = None,
) -> str:
    """Recompute missing and stale mentions and predictions in one recorded run; return its id.

    Orphan rows, and all mentions of a report whose text has changed since extraction, are moved to
    the store's quarantine. A healthy store is left unchanged. Findings are written first and every
    write is tagged, so an interrupted repair can be resumed by rerunning with the same ``run_id``.
    """
    run_id = run_id or new_run_id()
    if store.is_completed(run_id):
        return run_id
    store.start_run(run_id, model.classifier_type)
    reports = store.reports()
    findings = repair_findings(store)

    def get_flagged_ids(condition: str) -> DataFrame:
        return broadcast_if_small(
            findings.written_by(run_id).filter(condition).select("report_id")
        )

    def find_orphans(child_rows: DataFrame, missing_reports: DataFrame) -> DataFrame:
        orphans = join_reports(child_rows, broadcast_if_small(missing_reports))
        return orphans.withColumn("reason", F.lit(MISSING_REPORT))

    def repair_mentions() -> tuple[int, int]:
        stored = store.mentions()
        stale = join_reports(stored, get_flagged_ids("mention_state = 'stale'"))
        stale = stale.withColumn("reason", F.lit(REPLACED_TEXT))
        with cached(find_missing_reports(stored, reports)) as missing_reports:
            invalid_rows = find_orphans(stored, missing_reports).unionByName(stale)
            store.quarantine("extracted_entities").append(
                invalid_rows, f"{run_id}-removal"
            )
        flagged_reports = repartition_if_small(
            join_reports(reports, get_flagged_ids("mention_state != 'ok'"))
        )
        recomputed = explode_mentions(
            dictionary.with_mentions(flagged_reports), ["report_id"]
        )
        return store.append_mentions(recomputed, run_id), _delete_quarantined_rows(
            store, "extracted_entities", run_id
        )

    def repair_predictions() -> tuple[int, int]:
        stored = store.predictions()
        with cached(find_missing_reports(stored, reports)) as missing_reports:
            invalid_rows = find_orphans(stored, missing_reports)
            store.quarantine("classifications").append(
                invalid_rows, f"{run_id}-removal"
            )
        recomputed = model.transform(
            repartition_if_small(
                join_reports(reports, get_flagged_ids("needs_prediction"))
            )
        )
        n_added = store.append_predictions(recomputed, run_id, model.classifier_type)
        return n_added, _delete_quarantined_rows(store, "classifications", run_id)

    try:
        health = check_report_health(reports, store.mentions(), store.predictions())
        unhealthy = health.filter("mention_state != 'ok' OR needs_prediction")
        n_reports = findings.append(
            unhealthy.withColumn("run_id", F.lit(run_id)), run_id
        )
        mention_counts, prediction_counts = run_concurrently(
            store.spark, repair_mentions, repair_predictions
        )
    except Exception as error:
        store.fail_run(run_id, error)
        raise
    removed_counts = {
        "removed_entities": mention_counts[1],
        "removed_classifications": prediction_counts[1],
    }
    metrics = {"model": model.describe(), **removed_counts}
    store.complete_run(
        run_id, n_reports, prediction_counts[0], mention_counts[0], metrics
    )
    return run_id


def _delete_quarantined_rows(store: Store, table_name: str, run_id: str) -> int:
    """Delete the rows quarantined by this run from a table and return their count.

    Call this after appending the new rows, so that they never reuse the id of a deleted row.
    """
    tag = f"{run_id}-removal"
    quarantine = store.quarantine(table_name)
    if n_rows := quarantine.count_written_by(tag):
        table = Table(store.spark, store.location, table_name)
        join_keys = ["report_id", "run_id"]
        quarantined_keys = broadcast_if_small(
            quarantine.written_by(tag).select(*join_keys).distinct()
        )
        table.replace(
            join_skewed(table.read(), quarantined_keys, join_keys, "left_anti"), tag
        )
    return n_rows
