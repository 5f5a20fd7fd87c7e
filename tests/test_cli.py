import json
from datetime import datetime

import pytest

from tests.builders import make_df
from tests.support import rows
from threatlens.cli import execute, parse_arguments
from threatlens.ml.model import NotTrainedError
from threatlens.sources.store import Store


def test_plan_command_prints_result(spark, tiny_data_dir, capsys):
    execute(spark, parse_arguments(["plan", "table_stats", tiny_data_dir]))
    assert "total_reports" in capsys.readouterr().out


def test_plan_help_includes_plan_descriptions(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["plan", "--help"])
    assert "campaign_clusters: Campaigns" in capsys.readouterr().out


def test_analyze_table_accepts_custom_text_column(spark, tiny_data_dir, folder):
    # The input text is synthetic.
    make_df(spark, "note string", [("Turla used T1566 from 10.0.0.1",)]).write.parquet(
        f"{folder}/in"
    )
    command = [
        "analyze-table",
        f"{folder}/in",
        "--text-column",
        "note",
        "--save",
        f"{folder}/out",
    ]
    with pytest.raises(NotTrainedError):
        execute(spark, parse_arguments([*command, f"{folder}/no_model"]))

    execute(spark, parse_arguments([*command, tiny_data_dir]))
    [row] = spark.read.parquet(f"{folder}/out").collect()
    assert row.entities == {
        "threat_actors": ["Turla"],
        "mitre_techniques": ["T1566 (Phishing)"],
        "iocs": ["10.0.0.1"],
    }
    assert row.iocs == {"ipv4": ["10.0.0.1"], "mitre_technique": ["T1566"]}
    assert row.ranking[0] == row.top_category


def test_ingests_json_files_into_new_store_end_to_end(spark, tmp_path, capsys):
    # The reports are synthetic. The last one is an update to the first (same report_id).
    texts = {
        "ddos": "Turla sent a flood of traffic",
        "phishing": "A lure asked for a password",
    }
    reports = [
        {"report_id": f"r{i % 20}", "text": texts[category], "labels": [category]}
        for i, category in enumerate([*texts] * 10 + ["phishing"])
    ]
    reports[-1]["timestamp"] = "2025-03-09T02:30:00.25"
    source_dir, inbox_dir, store_dir, output_dir = (
        tmp_path / name for name in ("files", "in", "store", "out")
    )
    source_dir.mkdir()
    (source_dir / "reports.json").write_text(json.dumps(reports))

    for command in (
        ["init", inbox_dir],
        ["import-files", source_dir, inbox_dir, "--deliver"],
        [
            "run",
            inbox_dir,
            store_dir,
            output_dir,
            "--run-id",
            "first",
            "--no-dashboard",
        ],
        ["status", store_dir],
    ):
        execute(spark, parse_arguments([str(arg) for arg in command]))
    assert "completed" in capsys.readouterr().out
    store = Store(spark, str(store_dir))
    assert rows(store.mentions().groupBy("entity_value").count()) == {("Turla", 9)}
    updated_rows = rows(
        store.reports().filter("report_id = 'r0'"), "timestamp", "labels"
    )
    assert updated_rows == {(datetime(2025, 3, 9, 2, 30, 0, 250_000), ("phishing",))}

    execute(
        spark,
        parse_arguments(
            ["analyze-text", texts["ddos"], f"{output_dir}/runs/first/model"]
        ),
    )
    assert "[ddos]" in capsys.readouterr().out
