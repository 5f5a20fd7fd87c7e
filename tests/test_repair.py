"""Repairing a store. Its reports and what is wrong with them are made up for the tests."""

import json

import pytest

from tests.builders import make_df
from tests.shuffles import track_shuffles_per_write
from tests.support import LARGE_DATA_CONF, rows, settings
from threatlens.cli import execute, parse_arguments
from threatlens.jobs.repair import repair_findings, repair_store
from threatlens.ml.model import TfidfModel
from threatlens.operators import scaling
from threatlens.operators.entities import EntityDictionary
from threatlens.operators.integrity import reconcile_runs
from threatlens.sources.store import Store
from threatlens.sources.tables import Table

TEXTS = {
    "sound": "Ryuk",
    "replaced": "now Turla",
    "redone": "Ryuk",
    "cut": "FIN7",
    "silent": None,
}
MENTIONS = [
    ("first", "sound", "Ryuk"),
    ("first", "replaced", "now"),
    ("second", "replaced", "Ryuk"),
    ("first", "redone", "Emotet"),
    ("second", "redone", "Ryuk"),
    ("second", None, "Ryuk"),
    ("second", "gone", "Ryuk"),
]
PREDICTED_REPORT_IDS = ["sound", "replaced", "silent", None, "gone"]


@pytest.fixture
def store(spark, folder):
    tables = {
        "threat_reports": [
            {"report_id": report_id, "text": text} for report_id, text in TEXTS.items()
        ],
        "extracted_entities": [
            (row_id, run_id, report_id, "malware", "malware", value, 0, len(value))
            for row_id, (run_id, report_id, value) in enumerate(MENTIONS)
        ],
        "classifications": [
            (row_id, "first", report_id)
            for row_id, report_id in enumerate(PREDICTED_REPORT_IDS)
        ],
    }
    for name, records in tables.items():
        make_df(spark, name, records).write.parquet(f"{folder}/{name}.parquet")
    return Store(spark, folder)


def test_repair_resumes_after_failure_and_is_idempotent(
    spark, store, tiny_data_dir, monkeypatch
):
    dictionary_and_model = EntityDictionary.well_known(spark), TfidfModel.load(
        tiny_data_dir, spark
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Table, "replace")
        repair_store(store, *dictionary_and_model, "repair")
    assert store.run_status("repair") == "failed"
    repair_store(store, *dictionary_and_model, "repair")

    assert rows(repair_findings(store).read().drop("run_id")) == {
        ("replaced", "stale", True),
        ("redone", "ok", True),
        ("cut", "missing", True),
        ("silent", "missing", False),
    }
    new_mentions = {("repair", "replaced", "Turla"), ("repair", "cut", "FIN7")}
    retained_mentions = {MENTIONS[i] for i in (0, 3, 4, 5)}
    columns = "run_id", "report_id", "entity_value"
    assert rows(store.mentions(), *columns) == retained_mentions | new_mentions
    assert (
        rows(store.mentions().filter(f"id >= {len(MENTIONS)}"), *columns)
        == new_mentions
    )
    assert rows(store.predictions(), "run_id", "report_id") == {
        *(("first", report_id) for report_id in PREDICTED_REPORT_IDS[:-1]),
        *(("repair", report_id) for report_id in ("replaced", "redone", "cut")),
    }
    assert rows(
        store.quarantine("extracted_entities").read(), "id", "entity_value", "reason"
    ) == {
        (1, "now", "replaced_text"),
        (2, "Ryuk", "replaced_text"),
        (6, "Ryuk", "missing_report"),
    }
    assert rows(store.quarantine("classifications").read(), "report_id") == {("gone",)}
    [(metrics,)] = rows(store.runs(), "metrics")
    assert json.loads(metrics)["removed_entities"] == 3
    reconciled_df = reconcile_runs(store.runs(), store.mentions(), store.predictions())
    assert rows(reconciled_df.filter("is_consistent"), "run_id") == {("repair",)}

    tables = store.report_table, store.mention_table, store.prediction_table
    paths_before = [table.current_paths() for table in tables]
    execute(spark, parse_arguments(["repair", store.location, tiny_data_dir]))
    assert [table.current_paths() for table in tables] == paths_before
    assert store.runs().filter("status = 'completed'").count() == 2


@pytest.mark.parametrize("many_faults", [False, True])
def test_repair_shuffles_full_mention_rows_only_above_broadcast_limit(
    spark, store, tiny_data_dir, monkeypatch, many_faults
):
    dictionary_and_model = EntityDictionary.well_known(spark), TfidfModel.load(
        tiny_data_dir, spark
    )
    if many_faults:
        monkeypatch.setattr(scaling, "MAX_BROADCAST_ROWS", 0)
    shuffles = track_shuffles_per_write(monkeypatch, "extracted_at")
    with settings(spark, LARGE_DATA_CONF):
        repair_store(store, *dictionary_and_model, "repair")
    assert any(shuffles["extracted_entities"]) == many_faults
    assert any(shuffles["refused_extracted_entities"]) == many_faults
    assert rows(store.mentions().filter("run_id != 'repair'"), "id") == {
        (0,),
        (3,),
        (4,),
        (5,),
    }
    quarantined = rows(store.quarantine("extracted_entities").read(), "id", "reason")
    assert quarantined == {
        (1, "replaced_text"),
        (2, "replaced_text"),
        (6, "missing_report"),
    }
