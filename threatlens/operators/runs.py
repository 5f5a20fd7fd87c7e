"""Run status, history and metrics derived from the run event log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.functions.documents import field, parse_json_document
from threatlens.functions.times import seconds_between
from threatlens.operators.ordering import with_preceding_max, with_preceding_sums

START_EVENT = "start"
COMPLETE_EVENT = "complete"
FAIL_EVENT = "fail"


def aggregate_run_events(events: DataFrame, show_failures: bool = False) -> DataFrame:
    """Return one row per started run, using its earliest start and latest completion events.

    A run with no completion event is ``running``, or ``failed`` if ``show_failures`` is set and it
    has logged a failure.
    """
    event_type = F.col("event_type")
    start = F.struct(F.col("event_at").alias("started_at"), "classifier_type")
    end = F.struct("event_at", "n_reports", "n_classified", "n_entities", "metrics")
    runs = events.groupBy("run_id").agg(
        F.min(F.when(event_type == START_EVENT, start)).alias("start"),
        F.max(F.when(event_type == COMPLETE_EVENT, end)).alias("end"),
        F.bool_or(event_type == FAIL_EVENT).alias("has_failed"),
    )
    status = F.when(F.isnotnull("end"), "completed")
    if show_failures:
        status = status.when(F.col("has_failed"), "failed")
    return runs.filter(F.isnotnull("start")).select(
        "run_id",
        "start.started_at",
        F.col("end.event_at").alias("completed_at"),
        "start.classifier_type",
        status.otherwise("running").alias("status"),
        "end.n_reports",
        "end.n_classified",
        "end.n_entities",
        "end.metrics",
    )


def run_history(runs: DataFrame) -> DataFrame:
    """Add ``recency``, which numbers all runs from 1, newest first."""
    zero_indexed = with_preceding_sums(runs, [], _newest_first(), recency=F.lit(1))
    return zero_indexed.withColumn("recency", F.col("recency") + 1)


def get_most_recent_runs(runs: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most recently started runs."""
    return runs.orderBy(*_newest_first()).limit(n)


def compute_metrics_trend(runs: DataFrame) -> DataFrame:
    """Return each completed run's duration, micro F1 and change from its classifier's last F1."""
    duration = seconds_between(F.col("started_at"), F.col("completed_at"))
    run_metrics = runs.filter("status = 'completed'").select(
        "run_id",
        "classifier_type",
        "started_at",
        duration.cast("double").alias("duration_seconds"),
        field(parse_json_document("metrics"), "f1_micro", "double").alias("f1_micro"),
    )
    order = ["started_at", "run_id"]
    dated_f1 = F.when(F.isnotnull("f1_micro"), F.struct(*order, "f1_micro"))
    with_previous = with_preceding_max(
        run_metrics, ["classifier_type"], order, previous=dated_f1
    )
    return with_previous.selectExpr(
        "run_id",
        "classifier_type",
        "duration_seconds",
        "f1_micro",
        "previous.f1_micro AS previous_f1",
        "f1_micro - previous.f1_micro AS f1_change",
    )


def _newest_first() -> list[Column]:
    return [F.desc("started_at"), F.asc("run_id")]
