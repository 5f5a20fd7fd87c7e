import json

import pytest

from tests.builders import make_delivery, make_df
from tests.support import rows, create_duckdb_connection
from threatlens.jobs.batch_run import BatchRun
from threatlens.jobs.ingestion import quarantine
from threatlens.ml.baselines import WordOverlapModel
from threatlens.ml.language_models import ZeroShotClassifier
from threatlens.operators.integrity import reconcile_runs
from threatlens.plans.sql import load_sql
from threatlens.plans.storage import full_run
from threatlens.sources.store import Store
from threatlens.sources.tables import Table


def test_full_run_summary_matches_stored_row_counts(spark, data_dir):
    with create_duckdb_connection(data_dir) as connection:
        [totals] = connection.sql(load_sql("run_totals")).to_arrow_table().to_pylist()
        initial_counts = dict(connection.sql(load_sql("table_stats")).fetchall())
        n_merged_reports = len(connection.sql(load_sql("stream_upsert_reports")))
    [summary] = full_run(spark, data_dir).toArrow().to_pylist()
    assert (
        min(summary.pop(f"f1_{average}") for average in ("micro", "macro", "weighted"))
        > 0.75
    )
    n_reports = totals["n_reports"]
    n_test = (totals["n_reports"] + 4) // 5
    assert summary == pytest.approx(
        {
            **totals,
            "status": "completed",
            "n_classified": n_reports,
            "n_train": n_reports - n_test,
            "n_test": n_test,
            "stored_reports": n_merged_reports,
            "stored_entities": initial_counts["total_entities"]
            + totals["total_entities"],
            "stored_classifications": initial_counts["total_classifications"]
            + n_reports,
            "stored_runs": initial_counts["total_runs"] + 1,
        }
    )


def test_failed_run_resumes_from_original_batch_without_duplicates(
    spark, folder, monkeypatch
):
    feed = [
        make_delivery(1, "a", text="Moth sent a flood"),
        make_delivery(2, "b"),
        make_delivery(3, None),
    ]
    inputs = {
        "report_feed": feed,
        "entity_names": [("Moth", "threat_actor")],
        "techniques": [],
    }
    for name, records in inputs.items():
        Table(spark, folder, name).replace(make_df(spark, name, records))
    model = ZeroShotClassifier(WordOverlapModel, {"apt": "spying", "ddos": "flood"})

    def run_batch():
        BatchRun(
            spark, folder, f"{folder}/store", f"{folder}/out", "run-1", model
        ).run()

    def raise_connection_error(*_):
        raise ConnectionError("made up for the test")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Store, "append_predictions", raise_connection_error)
        run_batch()
    store = Store(spark, f"{folder}/store")
    assert store.run_status("run-1") == "failed"
    assert (store.mentions().count(), store.predictions().count()) == (1, 0)

    Table(spark, folder, "report_feed").append(
        make_df(spark, "report_feed", [make_delivery(4, "later")])
    )
    run_batch()
    run_batch()
    assert rows(
        store.predictions(), "report_id", "classifier_type", "top_category"
    ) == {
        ("a", "word_overlap", "ddos"),
        ("b", "word_overlap", "apt"),
    }
    assert quarantine(spark, f"{folder}/out").read().count() == 1
    reconciliation = reconcile_runs(store.runs(), store.mentions(), store.predictions())
    assert rows(reconciliation) == {("run-1", "completed", 1, 1, 2, 2, True)}
    model_metadata = json.loads(store.runs().first().metrics)["model"]
    assert (model_metadata["model_name"], model_metadata["mode"]) == (
        "WordOverlapModel",
        "zero-shot",
    )


def test_run_limits_python_batch_size_and_restores_session_conf(
    spark, folder, no_batch_limit, monkeypatch
):
    limits = []
    for step in (
        "_annotate",
        "_store_reports",
        "_store_mentions",
        "_train",
        "_store_predictions",
    ):
        monkeypatch.setattr(
            BatchRun, step, lambda _: limits.append(spark.conf.get(no_batch_limit))
        )
    BatchRun(spark, folder, f"{folder}/store", f"{folder}/output").run(
        stop_after="predictions"
    )
    assert limits == ["8m"] * 5
    assert spark.conf.get(no_batch_limit, None) is None
