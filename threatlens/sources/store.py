"""Storage for reports, their mentions and predictions, and the run event log."""

import json
import uuid
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.functions.times import utc_now
from threatlens.operators.history import join_reports
from threatlens.operators.integrity import find_duplicate_keys, find_missing_reports
from threatlens.operators.runs import (
    COMPLETE_EVENT,
    FAIL_EVENT,
    START_EVENT,
    aggregate_run_events,
)
from threatlens.operators.scaling import broadcast_if_small, join_skewed
from threatlens.schemas import REPORT_FIELDS, TABLE_SCHEMAS
from threatlens.session import cached
from threatlens.sources.tables import Table

MISSING_REPORT = "missing_report"


def new_run_id() -> str:
    """Generate an id of the form ``run-YYYYMMDD-HHMMSS-<8 hex digits>``."""
    return f"run-{datetime.now(timezone.utc):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"


def conform_reports(reports: DataFrame) -> DataFrame:
    """Select the stored columns. Uncleaned reports default to their raw text and zero counts."""
    defaults = {
        "cleaned_text": "text",
        "token_count": "0",
        "ioc_count": "0",
        "created_at": "cast(null AS timestamp_ntz)",
        "delivery_id": "cast(null AS bigint)",
    }
    input_columns = set(reports.columns)
    default_exprs = [
        (
            f"coalesce({name}, {default}) AS {name}"
            if name in input_columns
            else f"{default} AS {name}"
        )
        for name, default in defaults.items()
    ]
    return reports.selectExpr(*REPORT_FIELDS, *default_exprs)


class Store:
    """Report, mention, prediction and event tables at ``location``. Missing tables read as empty.

    Writes are tagged with their run id, so a restarted run skips those already committed. Each
    returns the number of rows written. With ``refuse_orphans``, mentions and predictions that
    reference a missing report are quarantined instead, at the cost of a join.
    """

    def __init__(
        self, spark: SparkSession, location: str, refuse_orphans: bool = False
    ):
        self.spark = spark
        self.location = location
        self.refuse_orphans = refuse_orphans
        self.report_table = Table(spark, location, "threat_reports", key=["report_id"])
        self.mention_table = Table(spark, location, "extracted_entities")
        self.prediction_table = Table(spark, location, "classifications")
        self.event_table = Table(spark, location, "run_events")

    @classmethod
    def create(
        cls, spark: SparkSession, location: str, seed: str | None = None
    ) -> "Store":
        """Open a store and create its missing tables.

        With ``seed``, a new store starts as a shallow clone of the store or plain Parquet tables in
        that directory. No data is copied, and the source files are never modified.
        """
        store = cls(spark, location)
        for table in store._tables():
            table.create()
        if seed is not None:
            for table, source in zip(store._tables(), cls(spark, seed)._tables()):
                table.start_from(source)
        return store

    def quarantine(self, table_name: str) -> Table:
        """Return the quarantine table for ``table_name``: full rejected rows plus a ``reason``."""
        return Table(
            self.spark,
            self.location,
            f"refused_{table_name}",
            f"{TABLE_SCHEMAS[table_name]}, reason string",
        )

    def reports(self) -> DataFrame:
        return conform_reports(self.report_table.read())

    def mentions(self) -> DataFrame:
        return self.mention_table.read()

    def predictions(self) -> DataFrame:
        return self.prediction_table.read()

    def run_events(self) -> DataFrame:
        return self.event_table.read()

    def runs(self, show_failures: bool = False) -> DataFrame:
        return aggregate_run_events(self.run_events(), show_failures)

    def run_status(self, run_id: str) -> str | None:
        """Return ``running``, ``completed`` or ``failed``, or None if the run never started."""
        run = self.runs(show_failures=True).filter(F.col("run_id") == run_id).first()
        return run and run["status"]

    def is_completed(self, run_id: str) -> bool:
        """Return whether ``complete_run`` was called for this run, without scanning a table."""
        return self.event_table.is_written(f"{run_id}-end")

    def upsert_reports(self, reports: DataFrame, tag: str = "") -> int:
        """Upsert reports by id, preserving ``created_at``. Ids must be non-null and unique."""
        invalid_key = find_duplicate_keys(reports, "report_id", ["report_id"]).first()
        if invalid_key:
            raise ValueError(
                f"The report id {invalid_key['key_value']!r} is null or repeated."
            )
        return self.upsert_accepted(reports, tag)

    def upsert_accepted(
        self, reports: DataFrame, tag: str = "", only_newer: bool = False
    ) -> int:
        """Like ``upsert_reports``, for reports already validated and deduplicated by id.

        With ``only_newer``, an existing report is replaced only by a higher ``delivery_id``.
        """
        existing = self.report_table.matching(reports).selectExpr(
            "report_id",
            "created_at AS first_stored_at",
            "delivery_id AS stored_delivery_id",
        )
        merged = conform_reports(reports).join(existing, "report_id", "left")
        if only_newer:
            merged = merged.filter(
                "stored_delivery_id IS NULL OR delivery_id > stored_delivery_id"
            )
        created_at = F.coalesce("first_stored_at", utc_now())
        return self.report_table.upsert(
            merged.withColumn("created_at", created_at), tag
        )

    def append_mentions(
        self, mentions: DataFrame, run_id: str, backfill: bool = False
    ) -> int:
        """Append rows containing ``report_id`` and the mention fields.

        With ``backfill``, rows keep their original ``run_id``, if any, and the id of the backfill
        run is recorded in ``backfill_id``.
        """
        extra_columns = {
            "run_id": (
                F.coalesce("run_id", F.lit(run_id)) if backfill else F.lit(run_id)
            ),
            "backfill_id": F.lit(run_id if backfill else None),
            "confidence": F.lit(1.0),
            "extracted_at": utc_now(),
        }
        return self.append_children(
            "extracted_entities", mentions.withColumns(extra_columns), run_id
        )

    def append_predictions(
        self, predictions: DataFrame, run_id: str, classifier_type: str
    ) -> int:
        """Append rows containing ``report_id`` and the prediction fields."""
        extra_columns = {
            "run_id": F.lit(run_id),
            "classifier_type": F.lit(classifier_type),
            "probabilities": F.to_json("probabilities"),
            "classified_at": utc_now(),
        }
        return self.append_children(
            "classifications", predictions.withColumns(extra_columns), run_id
        )

    def append_children(
        self, table_name: str, df: DataFrame, tag: str, new_ids: bool = True
    ) -> int:
        """Append complete rows to ``extracted_entities`` or ``classifications``."""
        if new_ids:
            df = df.withColumn("id", F.lit(None))
        table = Table(self.spark, self.location, table_name)
        id_column = "id" if new_ids else None
        if not self.refuse_orphans:
            return table.append(df, tag, id_column)
        with cached(
            find_missing_reports(df, self.report_table.matching(df))
        ) as cached_ids:
            missing_ids = broadcast_if_small(cached_ids)
            orphans_df = join_reports(df, missing_ids).withColumn(
                "reason", F.lit(MISSING_REPORT)
            )
            self.quarantine(table_name).append(orphans_df, tag)
            valid_df = join_skewed(df, missing_ids, "report_id", "left_anti")
            return table.append(valid_df, tag, id_column)

    def start_run(self, run_id: str, classifier_type: str) -> None:
        """Record a run as running. This is idempotent."""
        self._log(
            run_id, START_EVENT, f"{run_id}-start", classifier_type=classifier_type
        )

    def complete_run(
        self,
        run_id: str,
        n_reports: int,
        n_classified: int,
        n_entities: int,
        metrics: Mapping,
    ) -> None:
        """Record a run as completed. It appears in ``runs`` only if it was also started."""
        counts = {
            "n_reports": n_reports,
            "n_classified": n_classified,
            "n_entities": n_entities,
        }
        self._log(
            run_id,
            COMPLETE_EVENT,
            f"{run_id}-end",
            metrics=json.dumps(metrics),
            **counts,
        )

    def fail_run(self, run_id: str, error: BaseException) -> None:
        """Record a run as failed. A restart can still complete it."""
        self._log(run_id, FAIL_EVENT, "", metrics=json.dumps({"error": repr(error)}))

    def _tables(self) -> list[Table]:
        return [
            self.report_table,
            self.mention_table,
            self.prediction_table,
            self.event_table,
        ]

    def _log(self, run_id: str, event_type: str, tag: str, **details: object) -> None:
        event = {
            "run_id": run_id,
            "event_type": event_type,
            "event_at": utc_now(),
            **details,
        }
        columns = [
            F.lit(event.get(name)).alias(name) for name in self.event_table.schema.names
        ]
        self.event_table.append(self.spark.range(0, 1, 1, 1).select(*columns), tag)
