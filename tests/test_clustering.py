import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import make_text_df
from tests.support import rows, track_cached_partition_totals
from threatlens.ml import clustering
from threatlens.ml.clustering import cluster_texts
from threatlens.ml.features import Vocabulary
from threatlens.operators import scaling
from threatlens.plans import features

WORDS = [f"word{i}" for i in range(12)]
VOCABULARY = Vocabulary(pa.table({"term": WORDS, "idf": [1.0] * len(WORDS)}))


def squared_distances_to_means(vectors, groups):
    means = vectors.groupby(groups).transform("mean")
    return ((vectors - means) ** 2).sum(axis=1)


def test_clusters_explain_nearly_as_much_variance_as_categories(spark, data_dir):
    weights_pdf = features.tfidf_features(spark, data_dir).toArrow().to_pandas()
    vectors = weights_pdf.pivot(
        index="report_id", columns="term", values="weight"
    ).fillna(0)
    clusters_pdf = features.cluster_reports(spark, data_dir).toArrow().to_pandas()
    clusters_pdf = clusters_pdf.set_index("report_id").sort_index()
    assert clusters_pdf.index.equals(vectors.index)
    assert set(clusters_pdf.cluster_id) == set(range(10))
    assert np.allclose(
        clusters_pdf.distance,
        squared_distances_to_means(vectors, clusters_pdf.cluster_id),
    )
    centroids = vectors.groupby(clusters_pdf.cluster_id).mean()
    nearest_cluster = ((centroids**2).sum(axis=1) - 2 * vectors @ centroids.T).idxmin(
        axis=1
    )
    assert (nearest_cluster == clusters_pdf.cluster_id).all()

    total_sse = squared_distances_to_means(vectors, np.zeros(len(vectors))).sum()
    category_sse = squared_distances_to_means(
        vectors, clusters_pdf.category.fillna("none")
    ).sum()
    assert total_sse - clusters_pdf.distance.sum() >= 0.95 * (total_sse - category_sse)


@pytest.mark.parametrize("distinct", [0, 1, 3, 10])
def test_cluster_count_matches_distinct_vector_count(spark, distinct):
    texts = WORDS[:distinct] + WORDS[: min(distinct, 1)] * 500 + [None, "nothing known"]
    assignments = cluster_texts(make_text_df(spark, texts), VOCABULARY).collect()
    assert len(assignments) == len(texts) - 2
    assert {row.cluster_id for row in assignments} == set(range(distinct))
    assert all(row.distance == pytest.approx(0) for row in assignments)


def test_near_duplicates_missed_by_seeding_get_separate_clusters(spark):
    near_duplicates = [
        "word0 " * (1_000 + i) + "word1 " * 1_000 for i in range(0, 80, 10)
    ]
    texts = near_duplicates + ["word2", "word3"] * 300
    clustered_df = cluster_texts(make_text_df(spark, texts), VOCABULARY)
    assert len(rows(clustered_df.select("cluster_id").distinct())) == 10


@pytest.mark.parametrize("copies", [200, 400])
def test_partition_size_stays_constant_as_input_grows(spark, monkeypatch, copies):
    monkeypatch.setattr(scaling, "TASK_BYTES", 1_000)
    partition_counts = track_cached_partition_totals(monkeypatch, clustering, F.lit(1))
    text_df = spark.range(0, 2 * copies, 1, 1).selectExpr(
        "id", "concat('word', id % 2) AS text"
    )
    clustered_df = cluster_texts(text_df, VOCABULARY, k=2)
    assert rows(clustered_df.groupBy("cluster_id").count()) == {
        (0, copies),
        (1, copies),
    }
    assert sum(partition_counts) == 2 * copies and set(partition_counts) == {66, 67}
