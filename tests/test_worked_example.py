"""Test the plans against a small synthetic dataset with hand-calculated expected results.

Report ``a`` was processed twice, report ``gone`` is no longer stored, and several counts are tied.
"""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    time_after_start,
    bundle,
    make_delivery,
    make_df,
    make_mentions_df,
    make_stix_object,
)
from threatlens.plans.catalog import PLANS

ACTOR = "threat_actor"
MALWARE = "malware"
TECHNIQUE = "mitre_technique"
LURE = "T1001 (Lure)"
SUB_LURE = "T1001.002 (" + "Very long name " * 3 + ")"
CVE = "CVE-2030-"
DAY, NEXT_DAY = date(2025, 3, 8), date(2025, 3, 9)

REPORT_COLUMNS = (
    "report_id",
    "timestamp",
    "category",
    "labels",
    "severity",
    "source",
    "tlp",
)
REPORTS = [
    ("a", time_after_start(1), "apt", ["apt"], "high", "OSINT", "GREEN"),
    ("b", time_after_start(30), "ddos", ["ddos", "apt"], "low", "osint", "RED"),
    ("c", time_after_start(2), None, None, None, None, "red"),
    ("d", None, "apt", [], "low", "OSINT", None),
]
FIRST_RUN_MENTIONS = [
    ("a", ACTOR, "Moth"),
    ("a", MALWARE, "Web"),
    ("b", ACTOR, "MOTH"),
    ("b", ACTOR, "Wasp"),
    ("b", MALWARE, "Sting"),
    ("b", "ioc_domain", "X.com"),
    ("b", "ioc_cve", CVE + "0001"),
    ("c", "ioc_cve", CVE + "0002"),
    ("d", "ioc_cve", CVE + "0003"),
    ("gone", ACTOR, "Wasp"),
    ("gone", TECHNIQUE, LURE),
    (None, ACTOR, "Wasp"),
]
SECOND_RUN_MENTIONS = [
    ("a", ACTOR, "Moth"),
    ("a", ACTOR, "Moth"),
    ("a", TECHNIQUE, SUB_LURE),
    ("a", "ioc_domain", "x.com"),
    ("a", "ioc_cve", CVE + "0001"),
]
PREDICTION_COLUMNS = (
    "id",
    "report_id",
    "classifier_type",
    "top_category",
    "prediction_confidence",
)
PREDICTIONS = [
    (1, "a", "linear", "ddos", 0.1),
    (2, "a", "linear", "apt", 1.0),
    (3, "a", "other", "ddos", 0.5),
    (4, "b", "linear", "apt", 0.25),
    (5, "c", "linear", "apt", 0.2),
    (6, "d", "linear", "ddos", 0.9),
    (7, "A", "linear", "apt", 0.0),
    (8, None, "linear", "apt", 0.0),
]
STIX_OBJECTS = [
    make_stix_object("moth", "threat-actor", name="Moth"),
    make_stix_object("nameless", "malware"),
]
STIX_OBJECTS += [
    make_stix_object(name, "malware", name=name) for name in ("STING", "Sting", "Fang")
]
STIX_OBJECTS += [
    make_stix_object(
        f"to {target}",
        "relationship",
        relationship_type="uses",
        source_ref="moth",
        target_ref=target,
    )
    for target in ("STING", "Sting", "Fang", "nameless", "nowhere")
]
TABLES = {
    "threat_reports": [dict(zip(REPORT_COLUMNS, row)) for row in REPORTS],
    "classifications": [
        dict(zip(PREDICTION_COLUMNS, row), run_id="r1") for row in PREDICTIONS
    ],
    "report_feed": [
        make_delivery(1, "n", category="ddos", text="superseded.com"),
        make_delivery(2, "n", category="apt", text="Moth spy flood X.com new.org"),
        make_delivery(3, "m", category="apt", text="NEW.org NEW.org"),
        make_delivery(4, "k"),
        make_delivery(5, "j", category="zero_day", text="T1001"),
        make_delivery(6, None, text="rejected.com"),
    ],
    "run_events": [
        ("r1", "start", time_after_start(2), "late"),
        ("r1", "start", time_after_start(1), "linear"),
        ("r1", "complete", time_after_start(3), None, 1, 1, 1, "{}"),
        ("r1", "complete", time_after_start(4), None, 4, 8, None, "cut"),
        ("r3", "start", time_after_start(5), "other"),
        ("r2", "start", time_after_start(5), "other"),
        ("unstarted", "complete", time_after_start(9)),
    ],
    "stix_bundles": [bundle(1, *STIX_OBJECTS), bundle(2, *STIX_OBJECTS)],
    "pages": [(7, "x.com", "<b>x.com X.com</b>"), (3, None, "x.com"), (9, None, None)],
    "entity_names": [("Moth", ACTOR)],
    "techniques": [("T1001", "Lure")],
    "categories": [("apt", 0), ("ddos", 1)],
    "model_terms": [
        ("<intercept>", 0, [0, 0]),
        ("spy", 2, [0.3, 0]),
        ("moth", 2, [0.3, 0]),
        ("flood", 1, [-0.3, 0.6]),
    ],
}

MOTH, WASP = f"{ACTOR}:moth", f"{ACTOR}:wasp"
EXPECTED = {
    "actor_profiles": [
        ("moth", 2, time_after_start(1), time_after_start(30), 2, 1, 2, "sting", "apt"),
        (
            "wasp",
            1,
            time_after_start(30),
            time_after_start(30),
            1,
            0,
            2,
            "sting",
            "ddos",
        ),
    ],
    "actor_technique_matrix": [
        (actor, "T1001", "Lure", 1, 0.5) for actor in ("moth", "wasp")
    ],
    "similar_actors": [("moth", "wasp", 1, 1 / (3 * 2) ** 0.5)],
    "entity_cooccurrence": [
        ("malware:web", MOTH, 1, 1.5),
        ("malware:web", f"{TECHNIQUE}:{SUB_LURE.lower()}", 1, 3.0),
        (f"{TECHNIQUE}:{SUB_LURE.lower()}", MOTH, 1, 1.5),
        ("malware:sting", MOTH, 1, 1.5),
        ("malware:sting", WASP, 1, 1.5),
        (MOTH, WASP, 1, 0.75),
        (f"{TECHNIQUE}:{LURE.lower()}", WASP, 1, 1.5),
    ],
    "cve_priorities": [
        (CVE + "0001", 2, 1, 2, time_after_start(30), 1),
        (CVE + "0002", 1, 0, 0, time_after_start(2), 2),
        (CVE + "0003", 1, 0, 0, None, 2),
    ],
    "ioc_catalog": [
        (
            "ioc_domain",
            "x.com",
            2,
            2,
            time_after_start(1),
            time_after_start(30),
            "high",
            "RED",
        ),
        (
            "ioc_cve",
            "cve-2030-0001",
            2,
            2,
            time_after_start(1),
            time_after_start(30),
            "high",
            "RED",
        ),
        (
            "ioc_cve",
            "cve-2030-0002",
            1,
            0,
            time_after_start(2),
            time_after_start(2),
            None,
            None,
        ),
        ("ioc_cve", "cve-2030-0003", 1, 1, None, None, "low", None),
    ],
    "new_iocs": [("ioc_domain", "new.org", 2, time_after_start(2))],
    "corroborate_actor_malware": [
        ("moth", "sting", 2, 1, "both"),
        ("moth", "fang", 1, 0, "feed_only"),
        ("moth", "web", 0, 1, "reports_only"),
        ("wasp", "sting", 0, 1, "reports_only"),
    ],
    "category_confusion": [
        ("linear", "apt", "apt", 1, 0.5),
        ("linear", "apt", "ddos", 1, 0.5),
        ("linear", "ddos", "apt", 1, 1.0),
        ("linear", None, "apt", 1, 1.0),
        ("other", "apt", "ddos", 1, 1.0),
    ],
    "calibration_table": [
        ("linear", 3, 2, 0.225, 0.5),
        ("linear", 10, 2, 0.95, 0.5),
        ("other", 6, 1, 0.5, 0.0),
    ],
    "explain_predictions": [(2, 1, "apt", "moth", 0.2), (2, 2, "apt", "spy", 0.2)],
    "top_entities": [
        ("threat_actors", "Moth", 3, 1),
        ("threat_actors", "Wasp", 3, 2),
        ("iocs", CVE + "0001", 2, 3),
        ("iocs", CVE + "0002", 1, 4),
        ("iocs", CVE + "0003", 1, 5),
        ("iocs", "X.com", 1, 6),
        ("iocs", "x.com", 1, 7),
        ("malware", "Sting", 1, 8),
        ("malware", "Web", 1, 9),
        ("mitre_techniques", LURE, 1, 10),
        ("mitre_techniques", SUB_LURE, 1, 11),
        ("threat_actors", "MOTH", 1, 12),
    ],
    "entity_leaderboard": [
        (subtype, value, value[:40], occurrences, rank)
        for subtype, counts in {
            ACTOR: {"Moth": 2, "Wasp": 2, "MOTH": 1},
            MALWARE: {"Sting": 1},
            TECHNIQUE: {LURE: 1, SUB_LURE: 1},
            "ioc_domain": {"X.com": 1, "x.com": 1},
            "ioc_cve": {CVE + "0001": 2, CVE + "0002": 1, CVE + "0003": 1},
        }.items()
        for rank, (value, occurrences) in enumerate(counts.items(), 1)
    ],
    "severity_share": [("low", 2, 50.0, 1), ("high", 1, 25.0, 2), (None, 1, 25.0, 3)],
    "stacked_timeline": [
        (DAY, "apt", 1, 1),
        (DAY, "ddos", 0, 1),
        (DAY, None, 1, 2),
        (NEXT_DAY, "apt", 0, 0),
        (NEXT_DAY, "ddos", 1, 1),
        (NEXT_DAY, None, 0, 1),
    ],
    "category_distribution": [
        ("apt", 2, 3.5, 3, 5, 1),
        ("zero_day", 1, 1.0, 1, 1, 2),
        (None, 1, 0.0, 0, 0, 3),
    ],
    "run_totals": [(4, 2.0, 4, 6)],
    "orphan_rows": [
        ("extracted_entities", 9, "r1", "gone"),
        ("extracted_entities", 10, "r1", "gone"),
        ("classifications", 7, "r1", "A"),
    ],
    "scan_pages_for_iocs": [("domain", "x.com", 2, 3, 3), ("domain", "X.com", 1, 1, 7)],
    "compact_history": [
        *(
            ("extracted_entities", n, "r1", FIRST_RUN_MENTIONS[n][0])
            for n in range(2, 11)
        ),
        *(("extracted_entities", n, "r2", "a") for n in range(12, 17)),
        *(
            ("classifications", n, "r1", report_id)
            for n, report_id in zip(range(2, 8), "aabcdA")
        ),
    ],
    "run_history": [
        (
            "r2",
            time_after_start(5),
            None,
            "other",
            "running",
            None,
            None,
            None,
            None,
            1,
        ),
        (
            "r3",
            time_after_start(5),
            None,
            "other",
            "running",
            None,
            None,
            None,
            None,
            2,
        ),
        (
            "r1",
            time_after_start(1),
            time_after_start(4),
            "linear",
            "completed",
            4,
            8,
            None,
            "cut",
            3,
        ),
    ],
    "migrate_store": [
        ("threat_reports", 4, 4, 0, 4, None, None),
        ("extracted_entities", 17, 15, 2, 15, 16, None),
        ("classifications", 8, 7, 1, 7, 8, None),
        ("runs", 3, 3, 0, 3, None, time_after_start(5)),
    ],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("example")
    mentions_df = make_mentions_df(
        spark, FIRST_RUN_MENTIONS + SECOND_RUN_MENTIONS
    ).drop("run_id")
    tables = {name: make_df(spark, name, records) for name, records in TABLES.items()}
    run_id_expr = f"if(id < {len(FIRST_RUN_MENTIONS)}, 'r1', 'r2') AS run_id"
    for name, df in {
        **tables,
        "extracted_entities": mentions_df.selectExpr("*", run_id_expr),
    }.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_plan_returns_expected_rows(spark, example_dir, name):
    def normalize_rows(records):
        rounded = [
            [round(v, 9) if isinstance(v, float) else v for v in row] for row in records
        ]
        return sorted(rounded, key=str)

    assert normalize_rows(PLANS[name](spark, example_dir).collect()) == normalize_rows(
        EXPECTED[name]
    )


def test_holdout_metrics_for_all_positive_and_all_negative_labels(spark, folder):
    reports = [
        {"report_id": str(n), "text": f"word{n % 2}", "labels": ["apt"]}
        for n in range(11)
    ]
    for name, records in {
        "threat_reports": reports,
        "categories": TABLES["categories"],
    }.items():
        make_df(spark, name, records).write.parquet(f"{folder}/{name}.parquet")
    metrics = {
        row[0]: row[1:] for row in PLANS["holdout_metrics"](spark, folder).collect()
    }
    perfect_score_labels = ("apt", "micro avg", "weighted avg", "samples avg")
    assert metrics == {
        **dict.fromkeys(perfect_score_labels, (1, 1, 1, 3, 8, 3)),
        "ddos": (0, 0, 0, 0, 8, 3),
        "macro avg": (0.5, 0.5, 0.5, 3, 8, 3),
    }
