"""STIX bundles. The objects and the broken bodies are made up for the tests."""

import json
import uuid
from datetime import datetime

import pytest

from tests.builders import (
    START,
    time_after_start,
    bundle,
    make_domain_indicator,
    make_df,
    make_mentions_df,
    make_stix_object,
)
from tests.shuffles import count_shuffles
from tests.support import LARGE_DATA_CONF, rows, settings
from threatlens.jobs.reporting import export_stix_bundles
from threatlens.operators import stix
from threatlens.operators.attribution import attribute_indicators
from threatlens.operators.indicators import count_indicator_sightings
from threatlens.operators.stix_export import flatten_bundles, build_report_bundles
from threatlens.session import checkpoint
from threatlens.sources.store import Store
from threatlens.sources.threat_graph import ThreatGraph


def get_current_objects(spark, *bundles):
    return stix.current_objects(make_df(spark, "stix_bundles", bundles))


def make_relationship(edge_id, source_ref, relationship_type, target_ref):
    refs = {"source_ref": source_ref, "target_ref": target_ref}
    return make_stix_object(
        edge_id, "relationship", relationship_type=relationship_type, **refs
    )


def test_current_version_is_chosen_by_modified_then_fetch_then_position(spark):
    def make_version(object_id, day, name):
        return make_stix_object(object_id, "malware", day, name=name)

    objects_df = get_current_objects(
        spark,
        bundle(
            1,
            make_version("time", 2, "wins"),
            make_version("fetch", 1, "loses"),
            make_version("undated", 1, "wins"),
        ),
        bundle(2, make_version("time", 1, "loses"), make_version("fetch", 1, "wins")),
        bundle(4, make_version("undated", None, "loses")),
        bundle(3, make_version("place", 1, "loses"), make_version("place", 1, "wins")),
    )
    assert rows(objects_df.groupBy("name").count()) == {("wins", 4)}


def test_mistyped_field_does_not_invalidate_object(spark):
    references = [{"source_name": "other", "external_id": "X"}, 5]
    references += [
        {"source_name": "mitre-attack", "external_id": t} for t in ("T1001", "T1002")
    ]
    fields = {
        "goals": "money",
        "is_family": [],
        "threat_actor_types": None,
        "malware_types": ["bot"],
    }
    objects_df = get_current_objects(
        spark,
        bundle(
            1, make_stix_object("a", "tool", external_references=references, **fields)
        ),
    )
    actual = rows(objects_df, "goals", "is_family", "subtypes", "technique_id")
    assert actual == {(None, None, ("bot",), "T1001")}


def test_duplicate_json_key_does_not_affect_bundle_parsing(spark, tiny_data_dir):
    flags = [True, False, "no", "true", 0, None]
    edge_cases = [
        make_stix_object(str(n), "malware", is_family=flag)
        for n, flag in enumerate(flags)
    ]
    edge_cases += [
        7,
        None,
        {"id": 12, "name": {"b": [1, "é"], "a": None}, "goals": [1.5, None, True]},
    ]
    sample_df = spark.read.parquet(f"{tiny_data_dir}/stix_bundles.parquet").distinct()
    bundles_df = sample_df.union(
        make_df(spark, "stix_bundles", [bundle(-1, *edge_cases)])
    )
    duplicate_key_expr = """regexp_replace(body, '^[{]', '{"x": 1, "x": 2, ') AS body"""
    entries_df = stix.bundle_entries(
        bundles_df.selectExpr("fetch_id", "fetched_at", duplicate_key_expr)
    )
    assert rows(entries_df.drop("bad_body")) == rows(
        stix.bundle_entries(bundles_df).drop("bad_body")
    )
    flagged_df = entries_df.filter("fetch_id = -1 AND is_family IS NOT NULL")
    parsed_flags = rows(flagged_df, "position", "is_family")
    assert parsed_flags == {(0, True), (1, False)}


@pytest.mark.parametrize(("n_objects", "n_chars"), [(1_400, 100_000), (1, 21_000_000)])
def test_parses_large_bundles_and_texts_without_truncation(
    spark, tmp_path, n_objects, n_chars
):
    objects = [
        make_stix_object(str(n), "tool", description="x" * n_chars)
        for n in range(n_objects)
    ]
    (tmp_path / "body.json").write_text(bundle(1, *objects)[2])
    file_df = spark.read.format("binaryFile").load(str(tmp_path))
    bundles_df = file_df.selectExpr(
        "1 AS fetch_id", "NULL AS fetched_at", "string(content) AS body"
    )
    versions_df = stix.parse_object_versions(bundles_df).selectExpr(
        "object_id", "length(description)"
    )
    assert rows(versions_df) == {(str(n), n_chars) for n in range(n_objects)}


def test_exported_bundles_are_valid_stix(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.upsert_reports(make_df(spark, "threat_reports", [("a",), ("silent",)]))
    entities = [
        ("threat_actor", "Moth"),
        ("threat_actor", "moth"),
        ("malware", "Sting"),
    ]
    entities += [
        ("mitre_technique", "T1566 (Phishing)"),
        ("ioc_domain", "A.com"),
        ("ioc_md5", "00"),
    ]
    mentions = [
        (report_id, *entity) for report_id in ("a", "gone") for entity in entities
    ]
    store.append_mentions(make_mentions_df(spark, mentions), "run")
    export_stix_bundles(spark, store.location, store.location, "Us")

    files = tmp_path.glob("stix_export/0*/*.json")
    [body] = [line for file in files for line in file.read_text().splitlines()]
    objects = {entry["id"]: entry for entry in json.loads(body)["objects"]}
    labels = {
        object_id: entry.get("name") or entry.get("pattern")
        for object_id, entry in objects.items()
    }
    for object_id, entry in objects.items():
        assert uuid.UUID(object_id.removeprefix(entry["type"] + "--")).version == 5
        assert (entry["spec_version"], entry["modified"]) == ("2.1", entry["created"])
        assert entry["type"] == "identity" or labels[entry["created_by_ref"]] == "Us"
    edges = [entry for entry in objects.values() if entry["type"] == "relationship"]
    triples = {
        (labels[e["source_ref"]], e["relationship_type"], e["target_ref"])
        for e in edges
    }
    assert {
        (source, relationship_type, labels[target])
        for source, relationship_type, target in triples
    } == {
        ("Moth", "uses", "Sting"),
        ("Moth", "uses", "Phishing"),
        ("[domain-name:value = 'a.com']", "indicates", "Sting"),
    }
    assert (
        get_current_objects(spark, (1, START, body))
        .filter("modified IS NOT NULL")
        .count()
        == 8
    )


def test_builds_and_flattens_bundles_without_shuffling_objects(spark):
    actors = [f"actor{n}" for n in range(17)]
    families = [f"family{n}" for n in range(16)]
    nodes = [("threat-actor", name) for name in actors] + [
        ("malware", name) for name in families
    ]
    mentions = [
        ("a", object_type.replace("-", "_"), name) for object_type, name in nodes
    ]
    mentions = make_mentions_df(spark, [*mentions, ("b", "malware", "Alone")])
    with settings(spark, LARGE_DATA_CONF):
        bundles_df = build_report_bundles(
            mentions, make_df(spark, "threat_reports", [("a",), ("b",)]), "Us"
        )
        flattened_df = flatten_bundles(checkpoint(bundles_df))
        assert (
            count_shuffles(bundles_df, "source_ref")
            == count_shuffles(flattened_df, "report_id")
            == 0
        )
    assert rows(flattened_df) == {
        ("b", "malware", "alone", None, None, None),
        *[("a", *node, None, None, None) for node in nodes],
        *[
            ("a", "threat-actor", actor, "uses", "malware", family)
            for actor in actors
            for family in families
        ],
    }
    publishers_df = bundles_df.selectExpr("inline(objects)").filter("type = 'identity'")
    assert (
        publishers_df.select("name", "identity_class").collect()
        == [("Us", "organization")] * 2
    )


def test_parses_only_single_equality_patterns(spark):
    patterns = {
        "[ipv4-addr:value = '10.0.0.1']": ("ipv4", "10.0.0.1", False),
        f"[file:hashes.'SHA-256' = '{'a' * 64}']": ("sha256", "a" * 64, False),
        "[file:hashes.'SHA-256' = 'abc']": ("sha256", "abc", True),
        "[domain-name:value != 'a.com']": (None, None, False),
        "[domain-name:value = 'a.com' OR ipv4-addr:value = '10.0.0.1']": (
            None,
            None,
            False,
        ),
        "[domain-name:value = 'a.com']\n": (None, None, False),
        "[domain-name:value = '']": (None, None, False),
        "[url:value = 'http://a.com']": (None, None, False),
        None: (None, None, False),
    }
    indicators = [
        make_stix_object(str(i), "indicator", pattern=pattern)
        for i, pattern in enumerate(patterns)
    ]
    parsed_df = stix.indicators(
        get_current_objects(spark, bundle(1, *indicators))
    ).drop("valid_from")
    assert rows(parsed_df) == {
        (str(i), *expected) for i, expected in enumerate(patterns.values())
    }


def test_merge_deduplicates_fetches_and_quarantines_malformed_bodies(spark, folder):
    invalid_entries = [{"type": "tool"}, 7, None]
    valid_bundle = bundle(
        1,
        make_stix_object("a", "tool"),
        *invalid_entries,
        make_relationship("e", "a", "uses", "b"),
    )
    bad_bodies = [
        None,
        valid_bundle[2][:-1],
        valid_bundle[2] + "}",
        '{"type": "error"}',
        f"[{valid_bundle[2]}]",
    ]
    bad_bundles = [(10 + i, START, body) for i, body in enumerate(bad_bodies)]
    empty_bundle = (2, START, '{"type": "bundle"}')
    bundles_df = make_df(
        spark,
        "stix_bundles",
        [valid_bundle, valid_bundle, empty_bundle, *bad_bundles, *bad_bundles],
    )
    graph = ThreatGraph(spark, folder)
    for _ in range(2):
        graph.merge(bundles_df)
    assert rows(graph.quarantine.read()) == set(bad_bundles)
    assert rows(graph.objects(), "object_id", "n_bundles") == {("a", 1), ("e", 1)}
    assert rows(graph.bundle_summary()) == {
        (1, "ok", 5, 3, 1, 1),
        (2, "ok", 0, 0, 0, 0),
        *((fetch_id, "bad_bundle", 0, 0, 0, 0) for fetch_id, _, _ in bad_bundles),
    }


def test_attribution_sums_edges_across_families_and_case_variants(spark):
    malware_names = {"m1": "Moth", "m2": "MOTH", "m3": "Wasp", "m4": "Gnat", "m5": None}
    objects = [
        make_stix_object(object_id, "malware", name=name)
        for object_id, name in malware_names.items()
    ]
    objects += [
        make_stix_object(object_id, "threat-actor", name=object_id.upper())
        for object_id in ("x", "y")
    ]
    objects += [
        make_stix_object(object_id, "indicator")
        for object_id in ("one", "three", "unused", "nameless")
    ]
    uses = ["x m1", "x m2", "y m1", "y m3", "y m3", "x m5", "gone m1"]
    indicates = [
        "one m1",
        "one m2",
        "three m1",
        "three m3",
        "three m4",
        "unused m4",
        "nameless m5",
    ]
    for relationship_type, pairs in (("uses", uses), ("indicates", indicates)):
        for i, (source, target) in enumerate(map(str.split, pairs)):
            objects.append(
                make_relationship(
                    f"{relationship_type}{i}", source, relationship_type, target
                )
            )
    edges_df = stix.resolve_relationships(
        get_current_objects(
            spark, bundle(1, *objects, make_relationship("e", "x", "uses", "uses0"))
        )
    )
    assert rows(edges_df.filter("is_dangling"), "relationship_id") == {
        ("uses6",),
        ("e",),
    }
    assert rows(attribute_indicators(edges_df)) == {
        ("one", 1, 2, "x", 2),
        ("three", 3, 2, "y", 3),
        ("unused", 1, 0, None, 0),
    }


def test_sighting_counts_treat_valid_from_as_inclusive(spark):
    valid_from_by_id = {
        "at": "2025-03-08T01:00:00Z",
        "past": "2025-03-08T01:00:00.000001Z",
        "none": "soon",
    }
    indicators = [
        make_domain_indicator(key, "A.com", valid_from=start)
        for key, start in valid_from_by_id.items()
    ]
    report_times = {
        "r0": time_after_start(0),
        "r1": time_after_start(1),
        "r2": time_after_start(1),
        "r3": None,
    }
    mentions = [
        (report_id, "ioc_domain", "a.COM")
        for report_id in [*report_times, "r0", "gone"]
    ]
    sightings_df = count_indicator_sightings(
        stix.indicators(
            get_current_objects(
                spark, bundle(1, *indicators, make_domain_indicator("unseen", "b.com"))
            )
        ),
        make_mentions_df(spark, mentions),
        make_df(
            spark, "report_id string, timestamp timestamp_ntz", report_times.items()
        ),
    )
    last_seen = datetime(2025, 3, 8, 1)
    assert rows(
        sightings_df, "indicator_id", "n_reports", "n_since_valid", "last_seen"
    ) == {
        ("at", 4, 2, last_seen),
        ("past", 4, 0, last_seen),
        ("none", 4, 0, last_seen),
        ("unseen", 0, 0, None),
    }
