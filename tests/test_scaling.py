"""Tests that the skew-resistant operators match plain Spark results and split hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import LARGE_DATA_CONF, get_executed_plan, rows, settings
from threatlens.operators.ordering import (
    with_distributed_row_number,
    with_preceding_max,
    with_preceding_sums,
)
from threatlens.operators.scaling import (
    collect_bounded,
    join_many_to_many,
    join_skewed,
    repartition_if_small,
    top_n_per_group,
    top_n_rows,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def make_skewed_df(spark, n_rows):
    return spark.range(0, n_rows, numPartitions=16).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    facts_df = make_skewed_df(spark, 200_000).withColumn(
        "payload", F.sha1(F.col("id").cast("string"))
    )
    joined_df = join_skewed(facts_df, facts_df.groupBy("key").count(), "key")
    totals_df = (
        joined_df.groupBy("key")
        .agg(F.max("payload"), F.sum("count").alias("n"))
        .filter("n > 1")
    )
    assert [(row.key, row.n) for row in totals_df.collect()] == [(0, 100_000**2)]
    assert "skew=true" in get_executed_plan(totals_df)


def test_many_to_many_join_matches_plain_join_and_balances_partitions(spark):
    left_df = make_skewed_df(spark, 20_000)
    right_df = make_skewed_df(spark, 20).withColumnRenamed("id", "other")
    joined_df = join_many_to_many(left_df, right_df, "key")
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_many_to_many_join_balances_small_input_with_high_fanout(spark):
    left_df = spark.range(250).withColumn("key", F.col("id") * 0)
    right_df = spark.range(10_000).selectExpr("id AS other", "id * 0 AS key")
    with settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        joined_df = join_many_to_many(left_df, right_df, "key")
        partition_sizes = [
            n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 2_500_000 > 3 * max(partition_sizes)


def test_top_n_rows_preserves_aggregation_parallelism(spark):
    counts_df = spark.range(10_000).groupBy(F.floor(F.sqrt("id")).alias("root")).count()
    top_df = top_n_rows(counts_df, [F.desc("count")], 3)
    assert top_df.collect() == [(99, 199), (98, 197), (97, 195)]
    assert "Coalesce" not in get_executed_plan(top_df)


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        make_skewed_df(spark, 100), ["key"], [F.desc("id")], 2, "place"
    )
    assert rows(top_df.filter("key = 0")) == {(98, 0, 1), (96, 0, 2)}
    assert "2, Partial" in get_executed_plan(top_df)


@pytest.mark.parametrize("groups", [[], ["part"]])
def test_running_aggregates_match_window_functions(spark, groups):
    df = spark.range(3_000).selectExpr(
        "id",
        "nullif(id % 5 % 3, 0) AS part",
        "if(id % 700 = 3, hash(id), NULL) AS amount",
    )
    order, amount = [F.desc("id")], F.col("amount")
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_sums_df = df.withColumn(
        "total", F.zeroifnull(F.sum(amount).over(preceding_window))
    )
    assert rows(with_preceding_sums(df, groups, order, total=amount)) == rows(
        expected_sums_df
    )
    expected_max_df = df.withColumn("peak", F.max(amount).over(preceding_window))
    assert rows(with_preceding_max(df, groups, order, peak=amount)) == rows(
        expected_max_df
    )


@pytest.mark.parametrize("limit", [10, 500])
def test_row_numbers_match_for_single_task_and_range_partitioning(spark, limit):
    df = spark.range(500).selectExpr("id % 7 AS n", "nullif(id, 3) AS name")
    order = F.desc("n"), F.asc_nulls_last("name")
    numbered_df = with_distributed_row_number(df, *order, max_rows_in_one_task=limit)
    expected = sorted(rows(df), key=lambda row: (-row[0], row[1] is None, row[1]))
    assert rows(numbered_df) == {
        (*row, row_number) for row_number, row in enumerate(expected, 1)
    }
    assert numbered_df.dtypes[-1] == ("place", "int")


def test_repartitions_only_small_inputs(spark):
    small_df = spark.range(0, 10, numPartitions=1)
    large_df = spark.range(0, 10**12, numPartitions=1)
    assert (
        repartition_if_small(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_if_small(large_df) is large_df


def test_collect_bounded_returns_none_above_row_limit(spark):
    assert collect_bounded(spark.range(3), 3).num_rows == 3
    assert collect_bounded(spark.range(10**12), 3) is None
