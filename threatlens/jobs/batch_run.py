"""End-to-end batch pipeline, from delivered reports to a refreshed store and dashboard."""

from functools import cached_property

from pyspark.ml import Transformer
from pyspark.sql import SparkSession

from threatlens.jobs.ingestion import quarantine
from threatlens.jobs.reporting import write_dashboard
from threatlens.jobs.training import is_trained, read_metrics, train_and_save
from threatlens.ml.classifier import TfidfClassifier
from threatlens.ml.model import TfidfModel
from threatlens.operators.annotate import annotate
from threatlens.operators.entities import explode_mentions
from threatlens.operators.summaries import summarize_batch
from threatlens.operators.validation import accepted_reports, rejected_deliveries
from threatlens.schemas import ACCEPTED_DELIVERY_SCHEMA, ANNOTATIONS_SCHEMA
from threatlens.session import small_arrow_batches
from threatlens.sources.lookups import read_categories, read_dictionary
from threatlens.sources.store import Store, new_run_id
from threatlens.sources.tables import Table, read_table
from threatlens.taxonomy import LINEAR_CLASSIFIER


class BatchRun:
    """Validates, annotates, classifies and stores the ``report_feed`` at ``input_location``.

    Lookup tables are read from the same location. Unless a trained ``model`` is given, one is
    trained on the batch and saved under ``output``, alongside the annotated batch, the quarantine
    table and the dashboard tables.

    Writes are tagged with the run id and are idempotent, so an interrupted or failed run can be
    resumed by rerunning it with the same ``run_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_location: str,
        store_location: str,
        output: str,
        run_id: str | None = None,
        model: Transformer | None = None,
        dashboard: bool = True,
    ):
        self.spark = spark
        self.run_id = run_id or new_run_id()
        self.store = Store.create(spark, store_location)
        self.model_location = f"{output}/runs/{self.run_id}/model"
        self._input = input_location
        self._output = output
        self._model = model
        self._dashboard = dashboard
        self._batch = Table(
            spark,
            f"{output}/runs/{self.run_id}",
            "batch",
            f"{ACCEPTED_DELIVERY_SCHEMA}, {ANNOTATIONS_SCHEMA}",
        )

    def run(self, stop_after: str | None = None) -> None:
        """Run all pending steps, or only those up to and including ``stop_after``."""
        steps = {
            "annotate": self._annotate,
            "reports": self._store_reports,
            "mentions": self._store_mentions,
            "train": self._train,
            "predictions": self._store_predictions,
            "dashboard": self._write_dashboard,
            "complete": self._complete,
        }
        if stop_after not in (None, *steps):
            raise ValueError(
                f"There is no step {stop_after!r}; choose from {list(steps)}."
            )
        if self.store.is_completed(self.run_id):
            return
        self.store.start_run(self.run_id, self._classifier_type)
        try:
            for name, step in steps.items():
                with small_arrow_batches(self.spark):
                    step()
                if name == stop_after:
                    return
        except Exception as error:
            self.store.fail_run(self.run_id, error)
            raise

    @cached_property
    def totals(self) -> dict:
        """Summary counts for the run. Only valid once its predictions have been stored."""
        n_classified = self.store.prediction_table.count_written_by(self.run_id)
        return {
            **summarize_batch(self._batch.read()).first().asDict(),
            "n_classified": n_classified,
        }

    @cached_property
    def metrics(self) -> dict:
        """Holdout metrics of the model trained by this run, or a description of the given model."""
        if self._model:
            return {"model": self._model.describe()}
        return read_metrics(self.spark, self.model_location)

    @property
    def _classifier_type(self) -> str:
        return self._model.classifier_type if self._model else LINEAR_CLASSIFIER

    def _annotate(self) -> None:
        """Snapshot the annotated batch. Later steps and restarts read it instead of the feed."""
        if self._batch.is_written():
            return
        deliveries = read_table(self.spark, self._input, "report_feed")
        quarantine(self.spark, self._output).append(
            rejected_deliveries(deliveries), self.run_id
        )
        dictionary = read_dictionary(self.spark, self._input)
        self._batch.replace(annotate(accepted_reports(deliveries), dictionary))

    def _store_reports(self) -> None:
        self.store.upsert_accepted(self._batch.read(), self.run_id)

    def _store_mentions(self) -> None:
        self.store.append_mentions(
            explode_mentions(self._batch.read(), ["report_id"]), self.run_id
        )

    def _train(self) -> None:
        if self._model or is_trained(self.spark, self.model_location):
            return
        categories = read_categories(self.spark, self._input)
        train_and_save(
            self._batch.read(), TfidfClassifier(categories), self.model_location
        )

    def _store_predictions(self) -> None:
        model = self._model or TfidfModel.load(self.model_location, self.spark)
        predictions = model.transform(self._batch.read())
        self.store.append_predictions(predictions, self.run_id, self._classifier_type)

    def _write_dashboard(self) -> None:
        if self._dashboard:
            write_dashboard(self.spark, self.store.location, self._output)

    def _complete(self) -> None:
        counts = (
            self.totals[name]
            for name in ("n_reports", "n_classified", "total_entities")
        )
        self.store.complete_run(self.run_id, *counts, self.metrics)
