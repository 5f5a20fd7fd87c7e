"""Tests comparing sketch estimates with exact results on synthetic data that exceeds sketch capacity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import rows
from threatlens.operators import sketches

N = 400_000


@pytest.fixture(scope="module")
def mentions(spark):
    """Return four weeks of mixed-case mentions with power-law value frequencies."""
    return spark.range(0, N, numPartitions=40).selectExpr(
        "'iocs' AS entity_type",
        "'ioc_ipv4' AS entity_subtype",
        "floor(pow(1e7, pmod(hash(id), 99991) / 99991)) AS number",
        "concat(if(id % 2 = 0, 'V:', 'v:'), number) AS entity_value",
        f"timestamp_ntz '2025-03-03' + make_dt_interval(int(id * 28 div {N})) AS extracted_at",
    )


def test_distinct_counts_are_within_five_percent(mentions):
    values = mentions.select(F.lower("entity_value")).toArrow()[0].to_pylist()
    weeks = (
        sketches.estimate_distinct_iocs_by_week(mentions)
        .orderBy("week_start")
        .collect()
    )
    assert [week.week_start.day for week in weeks] == [3, 10, 17, 24]
    for i, week in enumerate(weeks):
        start, end = i * N // 4, (i + 1) * N // 4
        assert week.n_mentions == N // 4
        assert week.distinct_in_week == pytest.approx(
            len(set(values[start:end])), rel=0.05
        )
        assert week.distinct_to_date == pytest.approx(len(set(values[:end])), rel=0.05)


@pytest.mark.parametrize("one_in", [300, 10_000])
def test_frequent_ioc_estimates_are_within_error_bounds(mentions, one_in):
    exact_counts = dict(
        rows(mentions.groupBy(F.lower("entity_value")).count().where("count > 9"))
    )
    estimates = dict(
        rows(sketches.estimate_frequent_iocs(mentions, one_in).drop("entity_subtype"))
    )
    tolerance = N / one_in
    required = {
        value for value, count in exact_counts.items() if count >= 2 * tolerance
    }
    allowed = {value for value, count in exact_counts.items() if count >= tolerance}
    assert required and required <= estimates.keys() <= allowed
    assert all(
        abs(estimates[value] - exact_counts[value]) <= tolerance for value in estimates
    )


def test_quantiles_are_input_values_within_rank_error(spark):
    predictions_df = spark.range(0, 100_001, numPartitions=7).selectExpr(
        "if(id = 0, 'lone', 'busy') AS classifier_type",
        "timestamp_ntz '2025-03-09 23:59:59' AS classified_at",
        "least(pmod(hash(id), 9973) / 8000, 1D) AS prediction_confidence",
    )
    pandas_df = predictions_df.toArrow().to_pandas()
    quantiles = sketches.estimate_confidence_quantiles(predictions_df).collect()
    assert len(quantiles) == 10
    for row in quantiles:
        values = np.sort(
            pandas_df.prediction_confidence[
                pandas_df.classifier_type == row.classifier_type
            ]
        )
        ranks = np.flatnonzero(values == row.confidence) + 1
        assert (row.n, row.week_start.day) == (len(values), 3)
        assert np.abs(ranks - row.n * row.percentile / 100).min() <= 0.01 * row.n + 1
