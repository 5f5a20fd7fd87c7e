import json
import re

import pytest

from tests.builders import START, make_delivery, make_df, make_mentions_df
from tests.shuffles import track_shuffles_per_write
from tests.support import LARGE_DATA_CONF, rows, settings
from threatlens.jobs import maintenance, reporting
from threatlens.operators import scaling
from threatlens.operators.entities import EntityDictionary, explode_mentions
from threatlens.operators.history import get_latest_mentions
from threatlens.operators.integrity import reconcile_runs
from threatlens.operators.validation import accepted_reports
from threatlens.schemas import PREDICTION_SCHEMA, REPORT_SCHEMA
from threatlens.sources.store import Store, new_run_id
from threatlens.sources.tables import read_table


@pytest.fixture
def store(spark, folder):
    return Store.create(spark, f"{folder}/store")


def reports(spark, **texts):
    return make_df(
        spark,
        REPORT_SCHEMA,
        [{"report_id": report_id, "text": text} for report_id, text in texts.items()],
    )


def test_new_store_is_empty_and_skips_dashboard(spark, store, tmp_path):
    metric_names = (
        "total_reports",
        "total_classifications",
        "total_entities",
        "total_runs",
    )
    status_df = reporting.get_store_status(spark, str(tmp_path / "nowhere"))
    assert rows(status_df, "name", "n") == {(name, 0) for name in metric_names}
    reporting.write_dashboard(spark, store.location, str(tmp_path / "panels"))
    assert not (tmp_path / "panels").exists()


def test_upsert_into_seeded_store_preserves_created_at_and_leaves_seed_unchanged(
    spark, folder
):
    fields = {"text": "Old", "severity": "low", "created_at": START}
    seed_records = [{"report_id": report_id, **fields} for report_id in "ab"]
    seed_df = make_df(spark, f"{REPORT_SCHEMA}, created_at timestamp_ntz", seed_records)
    seed_df.write.parquet(f"{folder}/original/threat_reports.parquet")
    Store.create(spark, f"{folder}/copy", seed=f"{folder}/original")

    store = Store(spark, f"{folder}/copy")
    store.upsert_reports(reports(spark, b="New", c=None))
    actual_df = store.reports().selectExpr(
        "report_id",
        "cleaned_text",
        "severity",
        "token_count",
        "year(created_at) = 2025",
    )
    assert rows(actual_df) == {
        ("a", "Old", "low", 0, True),
        ("b", "New", None, 0, True),
        ("c", None, None, 0, False),
    }
    after_first_upsert = rows(store.reports())
    store.upsert_reports(reports(spark, b="New", c=None))
    assert rows(store.reports()) == after_first_upsert
    assert rows(Store(spark, f"{folder}/original").reports(), *seed_df.columns) == rows(
        seed_df
    )


def test_written_store_can_be_read_by_table_name_and_copied(spark, store, folder):
    assert store.upsert_reports(reports(spark, a="x", b="y")) == 2
    assert store.upsert_reports(reports(spark, b="z")) == 1
    store.append_mentions(make_mentions_df(spark, [("a", "malware", "Moth")]), "first")
    store_copy = Store.create(spark, f"{folder}/copy", seed=store.location)
    store.upsert_reports(reports(spark, c="later"))
    store_copy.append_mentions(
        make_mentions_df(spark, [("b", "malware", "Moth")]), "second"
    )

    stored_df = read_table(spark, store.location, "threat_reports")
    assert rows(stored_df, "text") == {("x",), ("z",), ("later",)}
    assert rows(store_copy.reports(), "text") == {("x",), ("z",)}
    assert (len(rows(store_copy.mentions(), "id")), store.mentions().count()) == (2, 1)


def test_refuse_orphans_quarantines_orphan_mentions_on_write(spark, folder):
    store = Store(spark, folder, refuse_orphans=True)
    store.upsert_reports(reports(spark, a="x"))
    mentions_df = make_mentions_df(
        spark, [(report_id, "malware", "Moth") for report_id in ("a", "A", None)]
    )
    assert [store.append_mentions(mentions_df, "run") for _ in range(2)] == [2, 2]
    assert rows(store.mentions(), "report_id") == {("a",), (None,)}
    quarantined_df = store.quarantine("extracted_entities").read()
    assert rows(quarantined_df, "report_id", "entity_value", "reason") == {
        ("A", "Moth", "missing_report")
    }
    with pytest.raises(FileExistsError):
        maintenance.migrate_store(spark, f"{folder}/other", folder)


@pytest.mark.parametrize("ids", [["a", "b", "a"], [None]])
def test_upsert_rejects_duplicate_and_null_report_ids(spark, store, ids):
    with pytest.raises(ValueError, match="null or repeated"):
        store.upsert_reports(
            make_df(spark, REPORT_SCHEMA, [(report_id,) for report_id in ids])
        )
    assert not store.report_table.is_written()


def test_appended_rows_get_unique_increasing_ids(spark, store):
    mentions_df = (
        make_mentions_df(spark, [("a", "malware", "Moth")] * 40)
        .drop("run_id")
        .repartition(4)
    )
    for run_id in ("first", "second", "second"):
        store.append_mentions(mentions_df, run_id)
    ordered_run_ids = [
        run_id for _, run_id in sorted(rows(store.mentions(), "id", "run_id"))
    ]
    assert ordered_run_ids == ["first"] * 40 + ["second"] * 40
    assert len(rows(store.mentions(), "id")) == 80


def test_predictions_are_stored_with_all_class_probabilities(spark, store):
    records = [("a", ["apt"], {"apt": 0.75, "ddos": 0.0}, "apt", 0.75)]
    predictions_df = make_df(spark, f"report_id string, {PREDICTION_SCHEMA}", records)
    store.append_predictions(predictions_df, "r", "kind")
    [stored_row] = store.predictions().collect()
    assert json.loads(stored_row.probabilities) == {"apt": 0.75, "ddos": 0.0}
    assert (stored_row.run_id, stored_row.classifier_type) == ("r", "kind")


def test_run_status_transitions_from_running_to_failed_to_completed(store):
    run_id = new_run_id()
    assert re.fullmatch(r"run-\d{8}-\d{6}-[0-9a-f]{8}", run_id)
    store.start_run(run_id, "tfidf_sgd")
    assert store.run_status(run_id) == "running"
    store.fail_run(run_id, OSError("disk"))
    assert store.run_status(run_id) == "failed"
    store.complete_run(run_id, 20, 20, 100, {"f1": 0.8})
    store.complete_run("never-started", 1, 1, 1, {})
    runs = rows(store.runs(), "run_id", "status", "n_entities", "metrics")
    assert runs == {(run_id, "completed", 100, '{"f1": 0.8}')}


def test_backfill_adds_only_missing_mentions_and_survives_compaction(spark, store):
    dictionary = EntityDictionary.well_known(spark)
    store.upsert_reports(reports(spark, a="Turla ran Ryuk", b="FIN7", c=None))
    annotated_df = dictionary.with_mentions(store.reports(), subtypes=["malware"])
    store.start_run("first", "tfidf_sgd")
    n_mentions = store.append_mentions(
        explode_mentions(annotated_df, ["report_id"]), "first"
    )
    store.complete_run("first", 3, 0, n_mentions, {})

    backfilled_df = maintenance.backfill_names(store, dictionary)
    assert rows(backfilled_df, "report_id", "entity_value") == {
        ("a", "Turla"),
        ("b", "FIN7"),
    }
    assert maintenance.backfill_names(store, dictionary).count() == 0
    assert get_latest_mentions(store.mentions()).count() == 3
    reconciled_df = reconcile_runs(store.runs(), store.mentions(), store.predictions())
    assert rows(reconciled_df, "run_id", "stored_entities", "is_consistent") == {
        ("first", 1, True)
    }


def test_dashboard_overwrites_previous_tables(spark, store, folder):
    for batch_df in (reports(spark, a="x"), reports(spark, b="y")):
        store.upsert_reports(batch_df)
        panels = reporting.write_dashboard(spark, store.location, f"{folder}/panels")
    assert rows(panels["severity"]) == {(None, 2)}
    assert rows(read_table(spark, f"{folder}/panels", "dashboard_timeline")) == {
        (None, None, 2)
    }


def test_upsert_shuffles_delivered_text_once_by_id_and_once_by_range(
    spark, store, monkeypatch
):
    store.upsert_reports(
        make_df(
            spark,
            REPORT_SCHEMA,
            [{"report_id": report_id, "text": "old"} for report_id in "ab"],
        )
    )
    deliveries = [
        make_delivery(i, report_id, text=f"version {i}")
        for i, report_id in enumerate("bcb")
    ]
    shuffles = track_shuffles_per_write(monkeypatch, "text")
    with settings(spark, LARGE_DATA_CONF):
        store.upsert_accepted(
            accepted_reports(make_df(spark, "report_feed", deliveries))
        )
    assert shuffles == {"threat_reports": [2, 1]}
    stored_rows = rows(store.reports(), "report_id", "text")
    assert stored_rows == {("a", "old"), ("b", "version 2"), ("c", "version 1")}


@pytest.mark.parametrize("many_orphans", [False, True])
def test_migration_shuffles_full_mention_rows_only_above_broadcast_limit(
    spark, store, folder, monkeypatch, many_orphans
):
    store.upsert_reports(make_df(spark, REPORT_SCHEMA, [("a",)]))
    mentions = [(report_id, "malware", "Sting") for report_id in ("a", "gone", None)]
    store.append_mentions(make_mentions_df(spark, mentions), "run")
    if many_orphans:
        monkeypatch.setattr(scaling, "MAX_BROADCAST_ROWS", 0)
    shuffles = track_shuffles_per_write(monkeypatch, "entity_value")
    with settings(spark, LARGE_DATA_CONF):
        counts = maintenance.migrate_store(spark, store.location, f"{folder}/new")
    assert counts["extracted_entities"] == (2, 1)
    assert rows(Store(spark, f"{folder}/new").mentions(), "report_id") == {
        ("a",),
        (None,),
    }
    for table_name in ("extracted_entities", "refused_extracted_entities"):
        assert shuffles[table_name] == [int(many_orphans)]
