"""Tests for streaming jobs with late data, restarts, and failures between the writes of a micro-batch."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    time_after_start,
    bundle,
    make_delivery,
    make_domain_indicator,
    make_df,
    make_stix_object,
)
from tests.support import rows
from threatlens.ml.model import TfidfModel
from threatlens.operators.entities import EntityDictionary
from threatlens.sources.tables import Table
from threatlens.streaming.indicators import (
    GraphUpdateJob,
    IndicatorAlertJob,
    IndicatorRegistryJob,
)
from threatlens.streaming.job import read_stream
from threatlens.streaming.reports import (
    DailyTimelineJob,
    EnrichReportsJob,
    UpsertReportsJob,
)


@pytest.fixture
def feed(spark, folder, monkeypatch):
    """Return a helper that appends input rows and runs a job to process them as one micro-batch.

    If ``fail_after_table`` is set, the first attempt fails right after committing that table
    and the job is restarted.
    """

    def run_batch(job, fail_after_table=None, **inputs):
        for name, records in inputs.items():
            make_df(spark, name, records).coalesce(1).write.parquet(
                f"{folder}/in/{name}", "append"
            )
        streams = [read_stream(spark, f"{folder}/in/{name}", name) for name in inputs]
        if fail_after_table:
            original_commit = Table._commit

            def commit_then_fail(table, *args):
                n_rows = original_commit(table, *args)
                if table.folder.endswith(fail_after_table):
                    raise ConnectionError("made up for the test")
                return n_rows

            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Table, "_commit", commit_then_fail)
                job.start(*streams).awaitTermination()
        job.start(*streams).awaitTermination()

    return run_batch


@pytest.mark.parametrize("limit", [1_000, 0], ids=["small_lookups", "large_lookups"])
def test_enriches_each_delivery_exactly_once(spark, folder, feed, limit):
    terms_df = make_df(spark, "model_terms", [("<intercept>", 0.0, [1.0])])
    model = TfidfModel(terms_df, ["apt"], max_broadcast_weights=limit)
    base_dictionary = EntityDictionary.well_known(spark)
    dictionary = EntityDictionary(
        base_dictionary.names, base_dictionary.techniques, limit, limit
    )
    job = EnrichReportsJob(spark, folder, dictionary, model)
    feed(
        job,
        "enriched_reports",
        report_feed=[make_delivery(1, "a", text="Turla, T1566 at 10.0.0.1")],
    )
    feed(job, report_feed=[make_delivery(2, None)])
    assert rows(
        job.result(), "delivery_id", "mentions.entity_value", "top_category"
    ) == {
        (1, ("Turla", "T1566 (Phishing)", "10.0.0.1"), "apt"),
        (2, (), "apt"),
    }
    stream_df = read_stream(spark, f"{folder}/in/report_feed", "report_feed")
    for transform in (dictionary.with_mentions, model.transform):
        with pytest.raises(ValueError, match="micro-batch"):
            transform(stream_df)


def test_upsert_keeps_highest_delivery_id_regardless_of_arrival_order(
    spark, folder, feed
):
    job = UpsertReportsJob(spark, folder)
    feed(
        job,
        report_feed=[
            make_delivery(5, "a", text="Newest"),
            make_delivery(1, "b", text="First"),
        ],
    )
    original_created_at = rows(job.result(), "report_id", "created_at")
    late_deliveries = [
        make_delivery(4, "a", text="Older"),
        make_delivery(2, "b"),
        make_delivery(9, "a", timestamp="never"),
    ]
    feed(job, "threat_reports", report_feed=late_deliveries)
    assert rows(job.result(), "delivery_id", "cleaned_text") == {(5, "newest"), (2, "")}
    assert rows(job.result(), "report_id", "created_at") == original_created_at
    assert rows(job.quarantine.read(), "delivery_id", "reason") == {
        (9, "bad_timestamp")
    }


def test_report_revisions_update_daily_timeline(spark, folder, feed):
    job = DailyTimelineJob(spark, folder)
    first_batch = [
        make_delivery(1, "moved", category="apt"),
        make_delivery(2, "undated"),
        make_delivery(9, "stays"),
    ]
    feed(job, report_feed=first_batch)
    revisions = [
        make_delivery(3, "moved", timestamp="2024-01-01T23:00:00"),
        make_delivery(4, "undated", timestamp=None),
        make_delivery(5, "stays", category="ddos"),
    ]
    feed(job, "report_days", report_feed=revisions)
    assert rows(job.result()) == {
        (date(2024, 1, 1), None, 1),
        (date(2025, 3, 1), None, 1),
    }


def test_indicator_registry_includes_late_sightings(spark, folder, feed):
    job = IndicatorRegistryJob(spark, folder)
    feed(
        job,
        "indicator_register",
        report_feed=[make_delivery(5, "a", text="A.com a.com T1566")],
    )
    late_deliveries = [
        make_delivery(i, None, text="a.com", received_at=time_after_start(-2_000))
        for i in (7, 6)
    ]
    feed(job, report_feed=late_deliveries)
    assert rows(job.result()) == {
        ("domain", "a.com", 3, time_after_start(-2_000), time_after_start(5), 6)
    }


def test_graph_update_ignores_stale_versions_and_duplicate_fetches(spark, folder, feed):
    job = GraphUpdateJob(spark, folder)
    first_bundle = bundle(
        1,
        make_stix_object("kept", "tool", 5, name="new"),
        make_stix_object("turns", "tool"),
    )
    feed(job, stix_bundles=[first_bundle])
    stale_version = make_stix_object("kept", "tool", name="old")
    second_bundle = bundle(2, stale_version, make_stix_object("turns", "relationship"))
    feed(
        job,
        "stix_nodes",
        stix_bundles=[first_bundle, second_bundle, (3, time_after_start(), "{")],
    )
    columns = "object_id", "name", "fetch_id", "n_bundles"
    assert rows(job.graph.nodes(), *columns) == {("kept", "new", 1, 2)}
    assert rows(job.graph.edges(), *columns) == {("turns", None, 2, 2)}
    assert job.graph.quarantine.read().count() == 1


def test_alerts_fire_once_within_inclusive_window_when_either_stream_is_late(
    spark, folder, feed
):
    def make_sighting(delivery_id, domain, *time_offset):
        return make_delivery(
            delivery_id,
            "r",
            text=f"at {domain}",
            received_at=time_after_start(*time_offset),
        )

    def make_listing(fetch_id, domain, hours):
        return bundle(
            fetch_id,
            make_domain_indicator("same id", domain),
            at=time_after_start(hours),
        )

    job = IndicatorAlertJob(spark, folder)
    boundary_sightings = [
        make_sighting(1, "a.com", 0, -1),
        make_sighting(2, "A.com", 0),
        make_sighting(3, "a.com", 720),
    ]
    boundary_sightings += [
        make_sighting(4, "a.com", 720, 1),
        make_sighting(5, "b.com", 10),
    ]
    feed(
        job,
        report_feed=boundary_sightings,
        stix_bundles=[make_listing(1, "B.COM", 0), make_listing(2, "b.com", 1)],
    )
    assert rows(job.result(), "delivery_id") == {(5,)}
    late_listings = [make_listing(3, "a.com", 0), make_listing(4, "b.com", 2)]
    feed(
        job,
        "listings",
        report_feed=[make_sighting(6, "b.com", 1), make_sighting(7, "c.com", 1)],
        stix_bundles=late_listings,
    )
    alerts = rows(job.result(), "delivery_id", "ioc_value")
    assert alerts == {(2, "a.com"), (3, "a.com"), (5, "b.com"), (6, "b.com")}
