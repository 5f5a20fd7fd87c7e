"""Exact prefix filtering for texts that MinHash bands cannot separate, such as templated pages.

See Xiao and others, "Efficient similarity joins for near duplicate detection", WWW 2008. Shingles
are ordered globally by ascending frequency. Two near-duplicates overlap so much that their first
shared shingle falls in a short prefix of both. Template shingles sort last, so texts that share
nothing else never become a candidate pair.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.llm.frames import (
    Arrays,
    Batches,
    split_batches,
    map_batches,
    to_numpy_columns,
)
from threatlens.llm.minhash import MinHash
from threatlens.llm.texts import mix64
from threatlens.operators.scaling import join_skewed
from threatlens.session import checkpoint

# Tolerance that prevents floating-point rounding from making a bound too tight.
_SLACK = 0.01


def build_rare_shingle_buckets(
    texts: DataFrame, minhash: MinHash, *bucket_aggs: Column
) -> DataFrame:
    """Return ``node`` and ``bucket`` rows so that near-duplicates in a ``cluster`` share a bucket.

    The overlap of two texts is at most the number of shingles from their first shared one onward.
    This bounds the size of any text that can match through that shingle, so a text is excluded from
    buckets with no member small enough. The result also includes the other columns of ``texts``
    and the per-bucket aggregates ``bucket_aggs`` computed over them.
    """

    def explode_shingles(batches: Batches) -> Iterator[Arrays]:
        for chunk in split_batches(batches):
            nodes, clusters = to_numpy_columns(chunk, "node", "cluster")
            shingle_sets = minhash.shingle_sets(chunk["text"])
            sizes = np.array(list(map(len, shingle_sets)))
            buckets = np.concatenate(shingle_sets) + np.repeat(mix64(clusters), sizes)
            yield np.repeat(nodes, sizes), np.repeat(sizes, sizes), buckets.view(
                np.int64
            )

    threshold = float(minhash.threshold)
    size = F.col("size")
    remaining = F.col("remaining")
    shingle_input = texts.select("node", "cluster", "text")
    shingles = map_batches(
        shingle_input, explode_shingles, "node long, size int, bucket long"
    )
    shared_counts = shingles.groupBy("bucket").count().filter("count > 1")
    most_frequent_first = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    prefix_shingles = checkpoint(
        join_skewed(shingles, shared_counts, "bucket")
        .withColumn("remaining", F.row_number().over(most_frequent_first) + _SLACK)
        .filter(remaining >= threshold * size)
        .select(
            "node",
            "bucket",
            size,
            (remaining * (1 + 1 / threshold) - size).alias("limit"),
        )
        .join(texts.drop("cluster", "text"), "node")
    )
    bucket_stats = prefix_shingles.groupBy("bucket").agg(
        F.min("size").alias("least_size"),
        F.max("limit").alias("greatest_limit"),
        *bucket_aggs
    )
    size_filter = "least_size <= `limit` AND size <= greatest_limit"
    bucket_members = join_skewed(prefix_shingles, bucket_stats, "bucket").filter(
        size_filter
    )
    return bucket_members.drop("size", "limit", "least_size", "greatest_limit")
