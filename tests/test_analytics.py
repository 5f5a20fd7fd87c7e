"""Edge-case tests for summaries, evaluation and timelines that the sample data rarely covers."""

from datetime import date

import pytest

from tests.builders import time_after_start, make_df, make_mentions_df
from tests.support import rows
from threatlens.operators import actors, evaluation, indicators, runs, summaries

REPORT_TIMES_SCHEMA = "report_id string, timestamp timestamp_ntz"


def test_mean_confidence_rounds_half_up_and_max_confidence_is_in_last_bin(spark):
    scores = [("apt", 0.5), ("apt", 0.501), ("ddos", 1.0), ("ddos", 0.0)]
    predictions = make_df(
        spark, "top_category string, prediction_confidence double", scores
    )
    summary = summaries.classification_summary(predictions)
    assert rows(summary) == {("apt", 2, 0.501, 1), ("ddos", 2, 0.5, 2)}
    counts = dict(rows(summaries.confidence_histogram(predictions), "bin", "n"))
    assert counts == {**dict.fromkeys(range(1, 31), 0), 1: 1, 16: 2, 30: 1}


@pytest.mark.parametrize(("n", "expected"), [(2, "ab"), (4, "abcd"), (9, "abcde")])
def test_latest_reports_break_ties_by_id_and_sort_nulls_last(spark, n, expected):
    timestamps = {
        "e": None,
        "d": None,
        "c": time_after_start(26.5, 1),
        "b": time_after_start(26.5, 1),
        "a": time_after_start(27),
    }
    latest_reports = summaries.get_latest_reports(
        make_df(spark, REPORT_TIMES_SCHEMA, timestamps.items()), n
    )
    assert rows(latest_reports, "place", "report_id") == set(enumerate(expected, 1))


def test_gap_of_exactly_one_week_does_not_end_session(spark):
    timestamps = {
        "a": time_after_start(0),
        "b": time_after_start(0),
        "c": time_after_start(168),
        "d": time_after_start(336, 1),
        "e": None,
    }
    mentions = make_mentions_df(
        spark, [(report_id, "ioc_ipv4", "10.0.0.1") for report_id in timestamps]
    )
    sessions = indicators.sessionize_sightings(
        mentions, make_df(spark, REPORT_TIMES_SCHEMA, timestamps.items())
    )
    assert rows(sessions, "period_no", "ended_at", "n_reports") == {
        (1, time_after_start(168), 3),
        (2, time_after_start(336, 1), 1),
    }


def test_weeks_without_mentions_count_as_zero_in_baseline(spark):
    weeks = [0] * 8 + [4] * 6 + [9] * 5
    timestamps = [
        (str(i), time_after_start(168 * week)) for i, week in enumerate(weeks)
    ]
    mentions = make_mentions_df(
        spark, [(report_id, "malware", "Moth") for report_id, _ in timestamps]
    )
    trends = actors.compute_entity_trends(
        mentions, make_df(spark, REPORT_TIMES_SCHEMA, timestamps)
    )
    assert rows(trends, "week_start", "baseline", "is_spike") == {
        (date(2025, 3, 3), 0.0, True),
        (date(2025, 3, 31), 2.0, False),
        (date(2025, 5, 5), 0.0, True),
    }


def test_f1_is_null_for_non_numeric_values_and_malformed_json(spark):
    metrics = [
        '{"f1_micro": 1}',
        '{"f1_micro": "0.9"}',
        '{"f1_micro": 0.9',
        '{"f1_micro": 5e-1}',
    ]
    events = [
        {
            "run_id": "unstarted",
            "event_type": "complete",
            "event_at": time_after_start(),
        }
    ]
    for i, metrics_json in enumerate(metrics):
        events.append(
            {"run_id": str(i), "event_type": "start", "event_at": time_after_start(i)}
        )
        complete_event = {
            "event_type": "complete",
            "event_at": time_after_start(i + 48, 1),
            "metrics": metrics_json,
        }
        events.append({"run_id": str(i), **complete_event})
    trend = runs.compute_metrics_trend(
        runs.aggregate_run_events(make_df(spark, "run_events", events * 2))
    )
    assert rows(trend.select("duration_seconds").distinct()) == {(172_800.000001,)}
    assert rows(trend, "run_id", "f1_micro", "previous_f1", "f1_change") == {
        ("0", 1.0, None, None),
        ("1", None, 1.0, None),
        ("2", None, 1.0, None),
        ("3", 0.5, 1.0, -0.5),
    }


def test_absent_labels_count_as_zero_in_f1_averages(spark):
    label_pairs = [(["a", "a"], ["a", "b", None]), (["unknown"], None)]
    results = make_df(
        spark, "predicted_labels array<string>, labels array<string>", label_pairs
    )
    f1 = dict(
        rows(evaluation.label_report(results, ["a", "b", "c", "d"]), "label", "f1")
    )
    averages = {
        "micro avg": 2 / 3,
        "macro avg": 1 / 4,
        "weighted avg": 1 / 2,
        "samples avg": 1 / 3,
    }
    assert f1 == pytest.approx({"a": 1, "b": 0, "c": 0, "d": 0, **averages})


def test_auc_and_thresholds_handle_tied_scores_and_single_class_labels(spark):
    labeled_scores = [(1, ["a"]), (0.5, ["a"]), (0.5, None), (0, [])]
    records = [
        ("kind", f'{{"b": {score}, "a": {score}}}', labels)
        for score, labels in labeled_scores
    ]
    schema = "classifier_type string, probabilities string, labels array<string>"
    results = make_df(spark, schema, records)
    auc_df = evaluation.compute_label_auc(results, ["a", "b"])
    assert rows(auc_df, "category", "auc") == {("a", 0.875), ("b", None)}
    best_thresholds = evaluation.tune_thresholds(results, ["a", "b"]).drop(
        "classifier_type"
    )
    assert rows(best_thresholds) == {("a", 0.5, 0.8, 3, 2), ("b", 1.0, 0.0, 1, 0)}


def test_kappa_is_null_when_classifiers_share_no_reports(spark):
    prediction = {
        "id": 1,
        "report_id": "r",
        "classifier_type": "tfidf_sgd",
        "predicted_labels": ["a"],
    }
    agreement = evaluation.compute_classifier_agreement(
        make_df(spark, "classifications", [prediction]), ["a"]
    )
    assert rows(agreement) == {("a", 0, 0, 0, 0, None)}
