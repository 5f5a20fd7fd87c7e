"""K-means over integer-quantized embeddings, so that results do not depend on partitioning.

In each iteration, tasks assign their vectors with Orchard's algorithm and sum them per cluster.
Only these partial sums are shuffled, so uneven cluster sizes do not cause skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm.frames import (
    Arrays,
    Batches,
    row_struct,
    split_batches,
    map_batches,
    map_texts,
    unpack_rows,
)
from threatlens.llm.orchard import OrchardIndex
from threatlens.llm.texts import to_list_array
from threatlens.session import cached

MAX_CLUSTERS = 2048


@dataclass(frozen=True)
class CentroidModel:
    """One integer centroid per cluster, with each component ``x`` quantized to ``floor(scale * x)``.

    Only *valid* vectors are clustered: those that match the model's dimensionality and have no null
    or non-finite components. A vector large enough that a squared distance could overflow 64 bits
    raises an error.
    """

    centroids: np.ndarray
    scale: int

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        dimensions: int,
        clusters: int = 16,
        rounds: int = 3,
        scale: int = 64,
        seed: int = 1,
        id_column: str = "vec_id",
        column: str = "embedding",
    ) -> "CentroidModel":
        """Run up to ``rounds`` iterations of Lloyd's algorithm over all valid vectors.

        The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<id>``.
        Duplicate ids are ordered by vector and null ids sort last; duplicate rows are not removed.
        With fewer vectors than ``clusters``, there is one centroid per vector. Each centroid is
        updated to the floor of its cluster's mean, or left unchanged if the cluster is empty.
        """
        if not 0 < clusters <= MAX_CLUSTERS:
            raise ValueError(f"The neighbor lists allow 1 to {MAX_CLUSTERS} clusters.")
        id_hash = F.sha2(
            F.concat(F.lit(f"{seed}:"), vectors[id_column].cast("string")), 256
        )
        with cached(
            _quantize_vectors(vectors, column, dimensions, scale, id_hash.alias("draw"))
        ) as points:
            initial_points = (
                points.orderBy(F.asc_nulls_last("draw"), "point")
                .limit(clusters)
                .toArrow()
            )
            centroids = _to_matrix(initial_points["point"].combine_chunks(), dimensions)
            for _ in range(rounds if len(centroids) else 0):
                centroids, previous = (
                    _update_centroids(centroids, points.select("point")),
                    centroids,
                )
                if np.array_equal(centroids, previous):
                    break
        return cls(centroids, scale)

    def assign(self, vectors: DataFrame, column: str = "embedding") -> DataFrame:
        """Assign each row with a valid vector to its nearest centroid and drop the other rows.

        The vector column is replaced with ``cluster`` and the squared ``distance``. Ties go to the
        lowest cluster id. A model without centroids returns no rows.
        """
        dimensions = self.centroids.shape[1]
        points = _quantize_vectors(
            vectors, column, dimensions, self.scale, row_struct(vectors.drop(column))
        )
        if not len(self.centroids):
            return unpack_rows(
                points.limit(0), F.expr("0 AS cluster"), F.expr("0L AS distance")
            )
        index = vectors.sparkSession.sparkContext.broadcast(
            OrchardIndex(self.centroids)
        )

        def assign_clusters(chunk: pa.Array) -> Arrays:
            return index.value.nearest(_to_matrix(chunk, dimensions))[:2]

        assigned = map_texts(
            points, assign_clusters, "cluster int, distance long", column="point"
        )
        return unpack_rows(assigned, "cluster", "distance")

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of ``cluster`` and ``centroid``, with one row per cluster."""
        cluster_ids = pa.array(np.arange(len(self.centroids), dtype=np.int32))
        centroid_table = pa.table(
            {"cluster": cluster_ids, "centroid": _to_list_array(self.centroids)}
        )
        return spark.createDataFrame(
            centroid_table, "cluster int, centroid array<long>"
        )


def cluster_inertias(assigned: DataFrame) -> DataFrame:
    """Return ``n_vectors`` and ``cluster_inertia`` (summed ``distance``) per non-empty cluster."""
    return assigned.groupBy("cluster").agg(
        F.count("*").alias("n_vectors"), F.sum("distance").alias("cluster_inertia")
    )


def _quantize_vectors(
    vectors: DataFrame,
    column: str,
    dimensions: int,
    scale: int,
    passthrough_column: Column,
) -> DataFrame:
    values = vectors[column].cast("array<double>")
    is_valid = (F.size(values) == dimensions) & F.forall(
        values, lambda x: F.abs(x) < math.inf
    )
    point = F.transform(values, lambda x: F.floor(x * scale))
    return vectors.filter(is_valid).select(passthrough_column, point.alias("point"))


def _to_matrix(points: pa.Array, dimensions: int) -> np.ndarray:
    values = points.flatten().to_numpy()
    limit = math.isqrt(2**58 // dimensions)
    if len(values) and not -limit <= values.min() <= values.max() <= limit:
        raise ValueError(
            f"A scaled component lies beyond {limit}; choose a smaller scale."
        )
    return values.reshape(-1, dimensions)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _update_centroids(centroids: np.ndarray, points: DataFrame) -> np.ndarray:
    """Return the centroids after one iteration. The last column of ``sums`` is the vector count."""
    clusters, dimensions = centroids.shape
    index = points.sparkSession.sparkContext.broadcast(OrchardIndex(centroids))

    def sum_by_cluster(batches: Batches) -> Iterator[Arrays]:
        sums = np.zeros((clusters, dimensions + 1), np.int64)
        for chunk in split_batches(batches, column="point"):
            vectors = _to_matrix(chunk["point"], dimensions)
            vectors_with_count = np.pad(vectors, ((0, 0), (0, 1)), constant_values=1)
            np.add.at(sums, index.value.nearest(vectors).cluster, vectors_with_count)
        nonzero_indices = np.flatnonzero(sums)
        yield nonzero_indices, sums.flat[nonzero_indices]

    partial_sums = map_batches(points, sum_by_cluster, "cell long, value long")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros((clusters, dimensions + 1), np.int64)
    sums.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids)
