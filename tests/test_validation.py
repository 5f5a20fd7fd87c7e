from datetime import date, datetime

from tests.builders import make_delivery, make_df
from tests.support import evaluate_expression, rows
from threatlens.functions.times import parse_report_time, parse_stix_time
from threatlens.jobs.ingestion import quarantine, route_deliveries
from threatlens.operators.integrity import find_duplicate_keys, find_stale_mentions
from threatlens.operators.validation import get_delivery_statuses, compute_feed_quality


def test_parses_only_valid_timestamps_in_exact_format(spark):
    valid = {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2024-02-29T23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500_000),
    }
    invalid = [
        *(
            "2025-02-29T00:00:00",
            "2025-01-01T24:00:00",
            "2025-01-01T23:59:60",
            "2025-01-01",
        ),
        *("2025-01-01 00:00:00", "2025-01-01T00:00:00Z", "2025-01-01T00:00:00.1234567"),
        *(
            "2025-01-01T00:00:00.",
            "2025-01-01T00:00:00\n",
            "0000-01-01T00:00:00",
            "",
            None,
        ),
    ]
    parsed = evaluate_expression(spark, parse_report_time("text"), [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]
    stix_inputs = ["2025-03-09T02:30:00Z", "2025-03-09T02:30:00", "soon"]
    assert evaluate_expression(spark, parse_stix_time("text"), stix_inputs) == [
        parsed[0],
        None,
        None,
    ]


def test_rejected_revision_does_not_supersede_valid_delivery(spark, folder):
    deliveries = [
        make_delivery(1, "a"),
        make_delivery(2, "a", timestamp=None, text="second"),
        make_delivery(3, "a", timestamp="", text="third"),
        make_delivery(4, None, timestamp="unknown"),
        make_delivery(5, "A "),
    ]
    feed_df = make_df(spark, "report_feed", deliveries)
    statuses = [
        row.status
        for row in get_delivery_statuses(feed_df).orderBy("delivery_id").collect()
    ]
    assert statuses == [
        "superseded",
        "accepted",
        "bad_timestamp",
        "missing_id",
        "accepted",
    ]
    assert rows(
        route_deliveries(feed_df, folder), "report_id", "timestamp", "text"
    ) == {
        ("a", None, "second"),
        ("A ", datetime(2025, 3, 1, 10), None),
    }
    quarantined = rows(quarantine(spark, folder).read(), "timestamp", "text", "reason")
    assert quarantined == {
        ("", "third", "bad_timestamp"),
        ("unknown", None, "missing_id"),
    }


def test_feed_quality_distinguishes_missing_from_invalid(spark):
    deliveries = [
        make_delivery(1, "a", labels=["apt", "apt"], confidence=1.0, text="x"),
        make_delivery(
            2, "b", labels=["apt", None], confidence=float("nan"), text="　\n"
        ),
        make_delivery(3, "c", labels=[], confidence=-0.1),
        make_delivery(4, "d"),
    ]
    quality_df = compute_feed_quality(
        make_df(spark, "report_feed", deliveries), ["apt"]
    )
    day = date(2025, 3, 8)
    assert rows(quality_df.filter("n_invalid > 0")) == {
        (day, "labels", 4, 1, 2),
        (day, "confidence", 4, 1, 2),
        (day, "text", 4, 2, 1),
    }


def test_duplicate_key_versions_distinguish_nulls_order_and_empty_values(spark):
    contents = [
        (None, None),
        ("", None),
        (None, []),
        (None, [None]),
        (None, ["x", "y"]),
    ]
    contents += [(None, ["y", "x"]), (None, ["x,y"]), (None, None)]
    records = [("a", *content) for content in contents] + [
        ("b", "", []),
        (None, "", []),
    ]
    df = make_df(spark, "k string, title string, labels array<string>", records)
    assert rows(find_duplicate_keys(df, "k", ["title", "labels"])) == {
        ("a", 8, 7),
        (None, 1, 1),
    }


def test_stale_mentions_match_python_slicing_on_long_texts(spark):
    text = "".join(f"😀{i}\n" for i in range(1_500))
    spans = [
        (0, 3),
        (1_020, 1_030),
        (1_024, 2_048),
        (1_000, 4_500),
        (len(text) - 2, 10**6),
    ]
    spans += [(10**6, 10**6 + 5)]
    schema = "id int, report_id string, entity_subtype string, entity_value string, "
    mentions_df = make_df(
        spark,
        schema + "start_pos int, end_pos int",
        [
            (i, report_id, "malware", "?", *span)
            for i, span in enumerate(spans)
            for report_id in "abc"
        ],
    )
    reports_df = make_df(
        spark, "report_id string, text string", [("a", text), ("b", None)]
    )
    assert rows(
        find_stale_mentions(mentions_df, reports_df), "id", "report_id", "found"
    ) == {
        (i, report_id, content[start:end])
        for i, (start, end) in enumerate(spans)
        for report_id, content in (("a", text), ("b", ""))
    }
