"""Row numbers and running aggregates that avoid sorting a whole group in one task.

Rows are range-partitioned into partitions of roughly equal size. One window runs within each
partition, and a second, over one summary row per partition, carries the result across partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.session import checkpoint

SortOrder = Sequence[Column | str]

_MAX_ROWS_IN_ONE_TASK = 100_000


def with_row_number(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add the row number as ``place``, using a single partition.

    Use only for bounded inputs, such as a top-k list or a summary per enum value.
    """
    return df.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def with_distributed_row_number(
    df: DataFrame,
    *order: Column | str,
    n_rows: int | None = None,
    max_rows_in_one_task: int = _MAX_ROWS_IN_ONE_TASK,
) -> DataFrame:
    """Like ``with_row_number``, but for any input size, such as a high-cardinality summary."""
    if (df.count() if n_rows is None else n_rows) <= max_rows_in_one_task:
        return with_row_number(df, *order)
    zero_indexed = with_preceding_sums(df, [], order, place=F.lit(1))
    return zero_indexed.withColumn("place", (F.col("place") + 1).cast("int"))


def with_preceding_sums(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, **values: Column
) -> DataFrame:
    """Add a column per value with its sum over the group's preceding rows, or 0 if none."""

    def add(carry: Column, local: Column) -> Column:
        return F.zeroifnull(carry) + F.zeroifnull(local)

    return _aggregate_preceding(df, group_cols, order, values, F.sum, add)


def with_preceding_max(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, **values: Column
) -> DataFrame:
    """Add a column per value with its maximum over the group's preceding rows, or null if none."""
    return _aggregate_preceding(df, group_cols, order, values, F.max, F.greatest)


def _aggregate_preceding(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    values: dict[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range bounds are sampled, so checkpoint to keep the partitions identical across both uses.
    range_key = F.struct(*group_cols, F.spark_partition_id().alias("_number"))
    partitioned = df.repartitionByRange(*group_cols, *order)
    keyed = checkpoint(partitioned.withColumn("_range", range_key))

    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_ranges = preceding.partitionBy(
        *[f"_range.{name}" for name in group_cols]
    ).orderBy("_range")
    preceding_rows = preceding.partitionBy("_range").orderBy(*order)
    range_prefixes = (
        keyed.groupBy("_range")
        .agg(*[aggregate(value).alias(name) for name, value in values.items()])
        .select(
            "_range",
            *[aggregate(name).over(preceding_ranges).alias(name) for name in values],
        )
    )
    results = {
        name: combine(F.col(name), aggregate(value).over(preceding_rows))
        for name, value in values.items()
    }
    return keyed.join(range_prefixes, "_range").withColumns(results).drop("_range")
