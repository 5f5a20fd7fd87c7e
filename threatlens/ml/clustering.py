"""Topic discovery using k-means clustering of TF-IDF vectors."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from threatlens.ml import ngrams
from threatlens.ml.features import Vocabulary
from threatlens.ml.sparse import SparseRows
from threatlens.ml.split import DEFAULT_SEED
from threatlens.operators.scaling import repartition_by_size
from threatlens.session import cached, checkpoint

_OVERCLUSTERING_FACTOR = 4
_NO_ITERATION_LIMIT = 2**31 - 1
_DISTANCE_EPSILON = 1e-9
# A vector is about four times the size of its text. Underestimating this gives larger partitions,
# which is worthwhile because every task sends partial sums for all centers on each iteration.
_COUNT_BYTES_PER_TEXT_BYTE = 3


def cluster_texts(
    df: DataFrame,
    vocabulary: Vocabulary,
    k: int = 10,
    seed: int = DEFAULT_SEED,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Replace ``text`` with a ``cluster_id`` and the squared ``distance`` to the cluster mean.

    Rows with no vocabulary terms are dropped. All ``k`` clusters are used if there are that many
    distinct vectors. On sparse text, k-means with exactly ``k`` centers tends to waste some on
    outliers and conflate topics, so this overclusters first and then merges down to ``k``.
    Both before and after the merge, it iterates until no center moves more than ``tolerance``.
    """
    vectors_df = checkpoint(_vectorize(df, vocabulary))
    if vectors_df.isEmpty():
        return vectors_df.drop("features").withColumns(
            {"cluster_id": F.lit(0), "distance": F.lit(0.0)}
        )
    kmeans = KMeans(
        k=_OVERCLUSTERING_FACTOR * k,
        initMode="random",
        maxIter=_NO_ITERATION_LIMIT,
        tol=tolerance,
        seed=seed,
    )
    with cached(vectors_df):
        model = kmeans.fit(vectors_df)
        merged_centers = _merge_closest_clusters(
            model.clusterCenters(), model.summary.clusterSizes, k
        )
        centers, means = _refine_centers(vectors_df, merged_centers, k, tolerance)
    assigned_df = vectors_df.withColumn("nearest", _nearest_cluster(centers, means))
    return assigned_df.select("*", "nearest.*").drop("features", "nearest")


def _refine_centers(
    vectors_df: DataFrame, centers: np.ndarray, k: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the final centers and the means of their assigned points.

    Many duplicates can leave fewer than ``k`` non-empty clusters. The farthest point then seeds a
    new one.
    """
    while True:
        clusters = sorted(
            vectors_df.select(
                "features", _nearest_cluster(centers, centers).alias("nearest")
            )
            .groupBy("nearest.cluster_id")
            .agg(
                Summarizer.mean(F.col("features")).alias("mean"),
                F.max("nearest.distance").alias("radius"),
                F.max_by("features", "nearest.distance").alias("outlier"),
            )
            .collect()
        )
        centers = centers[[cluster["cluster_id"] for cluster in clusters]]
        means = np.array([cluster["mean"].toArray() for cluster in clusters])
        widest_cluster = max(clusters, key=lambda cluster: cluster["radius"])
        if len(clusters) < k and widest_cluster["radius"] >= _DISTANCE_EPSILON:
            centers = np.vstack([centers, widest_cluster["outlier"].toArray()])
        elif np.linalg.norm(means - centers, axis=1).max() > tolerance:
            centers = means
        else:
            return centers, means


def _merge_closest_clusters(
    centers: Sequence[np.ndarray], sizes: Sequence[int], k: int
) -> np.ndarray:
    """Merge down to ``k`` clusters using Ward linkage (smallest increase in squared error)."""
    means, weights = map(
        np.array, zip(*[pair for pair in zip(centers, sizes) if pair[1] > 0])
    )
    while len(means) > k:
        dot_products = means @ means.T
        squared_distances = (
            np.diag(dot_products)[:, None] + np.diag(dot_products) - 2 * dot_products
        )
        costs = squared_distances / np.add.outer(1 / weights, 1 / weights)
        np.fill_diagonal(costs, np.inf)
        pair = list(np.unravel_index(costs.argmin(), costs.shape))
        merged_mean = np.average(means[pair], axis=0, weights=weights[pair])
        means = np.vstack([np.delete(means, pair, axis=0), merged_mean])
        weights = np.append(np.delete(weights, pair), weights[pair].sum())
    return means


def _vectorize(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with a sparse Spark ML ``features`` vector and drop all-zero rows."""
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def to_vector_structs(vectors: SparseRows) -> pa.Array:
        offsets = vectors.offsets.astype(np.int32)
        indices = vectors.columns.astype(np.int32)
        field_arrays = [
            np.zeros(vectors.shape[0], np.int8),
            np.full(*vectors.shape, np.int32),
            pa.ListArray.from_arrays(offsets, indices, vector_type["indices"].type),
            pa.ListArray.from_arrays(
                offsets, vectors.values, vector_type["values"].type
            ),
        ]
        return pa.StructArray.from_arrays(field_arrays, fields=list(vector_type))

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in ngrams.slice_batches(batches):
            vectors = vocabulary.vectorize(batch["text"])
            output_batch = batch.drop_columns("text").append_column(
                "features", to_vector_structs(vectors)
            )
            yield output_batch.filter(vectors.sizes > 0)

    schema = StructType([*df.drop("text").schema, StructField("features", VectorUDT())])
    estimated_bytes = F.octet_length("text").cast("long") * _COUNT_BYTES_PER_TEXT_BYTE
    return repartition_by_size(df, estimated_bytes).mapInArrow(
        vectorize_batches, schema
    )


def _nearest_cluster(centers: np.ndarray, means: np.ndarray) -> Column:
    """Return the nearest center's ``cluster_id`` and the squared ``distance`` to its mean."""

    def squared_distances(vectors: SparseRows, points: np.ndarray) -> np.ndarray:
        return np.maximum(1 - 2 * (vectors @ points.T) + np.sum(points**2, axis=1), 0)

    @F.arrow_udf("struct<cluster_id:int,distance:double>")
    def nearest_center(indices: pa.Array, values: pa.Array) -> pa.Array:
        offsets = np.append(0, np.cumsum(indices.value_lengths()))
        columns = indices.flatten().to_numpy()
        weights = values.flatten().to_numpy()
        vectors = SparseRows(offsets, columns, weights, centers.shape[1])
        cluster_ids = squared_distances(vectors, centers).argmin(axis=1)
        distances = squared_distances(vectors, means)[
            np.arange(len(cluster_ids)), cluster_ids
        ]
        columns = [cluster_ids.astype(np.int32), distances]
        return pa.StructArray.from_arrays(columns, ["cluster_id", "distance"])

    vector = F.unwrap_udt("features")
    return nearest_center(vector["indices"], vector["values"])
