import math
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.builders import make_df
from tests.llm.samples import assert_columns_preserved, with_clashing_columns
from tests.support import get_executed_plan, rows
from threatlens.llm.centroids import CentroidModel, cluster_inertias
from threatlens.llm.orchard import OrchardIndex

VECTORS_SCHEMA = "vec_id long, embedding array<float>"
SMALL_GRID_POINTS = st.lists(
    st.tuples(*[st.integers(-3, 3)] * 2), min_size=1, max_size=25
).map(np.array)


def brute_force_nearest_centroids(vectors, centroids):
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    return distances.argmin(axis=1).tolist(), distances.min(axis=1).tolist()


def reference_k_means(records, n_clusters, rounds):
    valid_records = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in records
        if len(vector or ()) == 3
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    sort_keys = [
        "z" if n is None else sha256(f"1:{n}".encode()).hexdigest()
        for n, _ in valid_records
    ]
    points = np.array([point for _, point in valid_records])
    centroids = np.array(
        [point for _, point in sorted(zip(sort_keys, points.tolist()))[:n_clusters]]
    )
    for _ in range(rounds):
        labels = np.array(brute_force_nearest_centroids(points, centroids)[0])
        for cluster in set(labels):
            centroids[cluster] = points[labels == cluster].sum(axis=0) // sum(
                labels == cluster
            )
    return centroids, list(
        zip(
            (n for n, _ in valid_records),
            *brute_force_nearest_centroids(points, centroids),
        )
    )


@settings(deadline=None, max_examples=300)
@given(SMALL_GRID_POINTS, SMALL_GRID_POINTS)
def test_search_matches_brute_force_including_ties(vectors, centroids):
    result = OrchardIndex(centroids).nearest(vectors)
    assert (
        result.cluster.tolist(),
        result.distance.tolist(),
    ) == brute_force_nearest_centroids(vectors, centroids)


def test_search_finds_tie_at_exact_pruning_bound():
    result = OrchardIndex(np.array([[0], [10], [21]])).nearest(np.array([[5], [9]]))
    assert (result.cluster.tolist(), result.n_tried.tolist()) == ([0, 1], [2, 1])


def test_search_prunes_most_centroids():
    rng = np.random.default_rng(0)
    centroids = rng.integers(0, 1_000, (500, 3))
    vectors = rng.integers(0, 1_000, (2_000, 3))
    result = OrchardIndex(centroids).nearest(vectors)
    assert (
        result.cluster.tolist() == brute_force_nearest_centroids(vectors, centroids)[0]
    )
    assert result.n_tried.mean() < len(centroids) / 10


@pytest.mark.parametrize(("n_vectors", "clusters"), [(600, 7), (3, 16)])
def test_clusters_match_reference_k_means(spark, n_vectors, clusters):
    values = (
        np.random.default_rng(1)
        .normal(0, 0.1, (n_vectors, 3))
        .astype(np.float32)
        .tolist()
    )
    records = list(enumerate(values))
    records += [records[0]] * n_vectors + [(0, values[1]), (None, values[2])]
    invalid_vectors = [
        None,
        [],
        [0.5] * 4,
        *([0.5, x, 0.5] for x in (None, math.nan, -math.inf)),
    ]
    records += list(enumerate(invalid_vectors, -10))
    vectors_df = with_clashing_columns(make_df(spark, VECTORS_SCHEMA, records))

    model = CentroidModel.fit(
        vectors_df.repartition(5), dimensions=3, clusters=clusters
    )
    result_df = model.assign(vectors_df)
    actual = result_df.collect()
    centroids, expected = reference_k_means(records, clusters, rounds=3)
    assert rows(model.table(spark)) == set(enumerate(map(tuple, centroids.tolist())))
    assert [(row.vec_id, row.cluster, row.distance) for row in actual] == expected
    totals_df = (
        cluster_inertias(result_df).groupBy().sum("n_vectors", "cluster_inertia")
    )
    assert rows(totals_df) == {(len(expected), sum(row[2] for row in expected))}
    assert_columns_preserved(result_df, actual)
    assert "Exchange" not in get_executed_plan(result_df)


def test_input_without_valid_vectors_has_no_clusters(spark):
    vectors_df = make_df(spark, VECTORS_SCHEMA, [(1, None)])
    model = CentroidModel.fit(vectors_df, dimensions=3)
    assert model.table(spark).collect() == model.assign(vectors_df).collect() == []
    assert model.assign(vectors_df).dtypes[1:] == [
        ("cluster", "int"),
        ("distance", "bigint"),
    ]


def test_distance_overflow_raises_error(spark):
    vectors_df = make_df(spark, VECTORS_SCHEMA, [(1, [0.0]), (2, [-1e30])])
    with pytest.raises((ValueError, PySparkException), match="smaller scale"):
        CentroidModel.fit(vectors_df, dimensions=1, clusters=1)
