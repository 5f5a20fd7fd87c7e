"""Joins and aggregations that stay balanced under data skew."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000
TASK_BYTES = 128 << 20
TEXT_DIGEST = "_text_digest"

_SMALL_INPUT_BYTES_PER_CORE = 16 << 20
_ROWS_PER_SALT = 256
_PAIRS_PER_SALT = 65_536
_MAX_SALTED_KEYS = 50_000
_MAX_PARTIAL_TOP_N_LISTS = 256


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A few compressed files yield fewer tasks than there are cores. Large inputs and streams are
    returned unchanged, so the shuffle is always small.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    is_small = estimated_bytes < cores * _SMALL_INPUT_BYTES_PER_CORE
    return df.repartition(cores) if is_small else df


def repartition_by_size(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Repartition evenly across all cores, targeting ``TASK_BYTES`` of ``row_bytes`` per task.

    Use this for rows that are about to grow and be materialized, such as texts being vectorized.
    Spark sizes partitions by compressed file size, which is a poor estimate in that case.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 1
    return df.repartition(cores * math.ceil(total_bytes / (cores * TASK_BYTES)))


def require_batch(df: DataFrame) -> None:
    """Reject streaming input for operations that fall back to a join on large lookup tables."""
    if df.isStreaming:
        raise ValueError(
            "Apply this to each micro-batch, with a StreamJob or foreachBatch."
        )


def collect_bounded(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect a lookup table to the driver, or return None if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a stored or cached DataFrame, and add a broadcast hint if it is small enough.

    Adaptive execution only detects this once it is already shuffling the other side of the join.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int = 1,
    place: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows per group, with a row number column named by ``place`` if given.

    Spark applies a limit of up to 1,000 in every map task before the shuffle, so even the largest
    group shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    top_rows = df.withColumn("_place", row_number).filter(f"_place <= {n:d}")
    return (
        top_rows.withColumnRenamed("_place", place)
        if place
        else top_rows.drop("_place")
    )


def top_n_rows(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows when ``n`` is too large for one task to merge all partial results.

    Each partition computes a local top ``n``, and these are merged in two stages.
    """
    row_id = F.monotonically_increasing_id()
    numbered = df.sortWithinPartitions(*order).withColumn("_number", row_id)
    partition_id = F.shiftright("_number", 33)
    row_index = F.col("_number") % (1 << 33)
    local_top_n = (
        numbered.filter(row_index < n)
        .repartition(partition_id % _MAX_PARTIAL_TOP_N_LISTS)
        .drop("_number")
    )
    return local_top_n.orderBy(*order).limit(n)


def join_skewed(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` many-to-one to ``lookup`` so that skewed partitions can be split.

    Adaptive execution splits a skewed partition only if both sides were shuffled for this join
    alone and nothing relies on its output partitioning. Adding the keys' hash to the join keys
    ensures both. The keys must have the same types on both sides.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left, right = (
        df.withColumn("_key_hash", F.hash(*join_keys)) for df in (facts, lookup)
    )
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")


def join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a salted inner join that stays balanced when a key has many rows on both sides.

    Adaptive execution measures a join's input size but not its output size. For keys that produce
    many pairs, the ``left`` rows are therefore salted and the ``right`` rows replicated per salt.
    Only the 50,000 hottest keys are salted, since every other key is a tiny share of the work.
    """
    n_left = F.count_if("is_left")
    n_right = F.count_if(~F.col("is_left"))
    n_pairs = n_left.cast("double") * n_right
    required_salts = F.ceil(
        F.greatest(n_left / _ROWS_PER_SALT, n_pairs / _PAIRS_PER_SALT)
    )
    hot_keys = F.broadcast(
        left.select(key, F.lit(True).alias("is_left"))
        .union(right.select(key, F.lit(False)))
        .groupBy(key)
        .agg(F.least(required_salts, n_left).alias("_salts"), n_pairs.alias("_pairs"))
        .filter("_salts > 1")
        .orderBy(F.desc("_pairs"), key)
        .limit(_MAX_SALTED_KEYS)
        .drop("_pairs")
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*left.columns), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted = left.join(hot_keys, key, "left").withColumn("_salt", row_salt)
    replicated = right.join(hot_keys, key, "left").withColumn("_salt", all_salts)
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"])
        .drop("_salt")
    )


def text_digest(text: str) -> Column:
    """Hash a text column into a surrogate key, for tables that have no key of their own."""
    return F.sha2(F.coalesce(text, F.lit("")), 256).alias(TEXT_DIGEST)


def join_by_text(df: DataFrame, text: str, lookup: DataFrame) -> DataFrame:
    """Left join ``lookup``, which must have at most one row per ``text_digest``."""
    keyed = df.select("*", text_digest(text))
    return join_skewed(keyed, lookup, TEXT_DIGEST, "left").drop(TEXT_DIGEST)


def most_frequent(value: Column, count_col: str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by code point."""
    sort_key = F.struct((-F.col(count_col)).alias("rarity"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]
