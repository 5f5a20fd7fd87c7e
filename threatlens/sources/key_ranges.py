"""Range partitioning by key, so that key lookups benefit from Spark's partition pruning.

Each range is a partition directory whose name encodes its minimum and maximum key. With ids that
increase over time, such as report ids, a new batch does not overlap the existing ranges.
"""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threatlens.functions.arrays import search_sorted, string_array_literal

RANGE_ROWS = 200_000
WRITE = "_write"
RANGE = "_keys"
FOLDER = "_folder"

# Two hex-encoded key prefixes of this length still fit in a directory name.
_POSITION_BYTES = 56
_POSITION_CHAR_RANGE = "-G"

Bounds = tuple[str | None, str | None]


def position(key: Sequence[str]) -> Column:
    """Return the hex-encoded key prefix that orders rows across ranges."""
    key_string = F.concat_ws("\0", *[F.col(f"`{name}`").cast("string") for name in key])
    return F.hex(F.substring(key_string.cast("binary"), 1, _POSITION_BYTES))


def partition_by_key_range(
    df: DataFrame, key: Sequence[str], n_rows: int, without: DataFrame | None = None
) -> DataFrame:
    """Split about ``n_rows`` rows into sorted ranges of ``RANGE_ROWS``, named in column ``RANGE``.

    Bounds are computed from the keys alone, so full rows are shuffled only once. Rows whose key
    appears in ``without`` are excluded as part of the same shuffle.
    """
    key_prefix = position(key)
    range_id = F.col("_number")
    # The hash lets keys with an identical prefix spread across several ranges.
    sort_key = F.concat_ws("-", key_prefix, F.hex(F.xxhash64(*key)))
    ranges = _compute_range_bounds(
        df.select(sort_key.alias("order")), math.ceil(n_rows / RANGE_ROWS)
    )
    lower, upper = (
        F.get(
            string_array_literal([bounds[i].partition("-")[0] for bounds in ranges]),
            range_id,
        )
        for i in (0, 1)
    )
    # Non-deterministic keys may fall outside the bounds; use the full range so lookups find them.
    bounds_label = F.when(
        key_prefix.between(lower, upper), F.concat_ws("-", lower, upper)
    )
    range_name = F.concat_ws(
        "-", bounds_label.otherwise(_POSITION_CHAR_RANGE), range_id
    )

    if without is not None:
        tombstones = without.select(*key, F.lit(True).alias("_unwanted"))
        df = df.unionByName(tombstones, allowMissingColumns=True)
    partitioned_df = (
        df.withColumn(
            "_number",
            search_sorted(
                string_array_literal([start for start, _ in ranges]), sort_key
            ),
        )
        .repartitionById(len(ranges), range_id)
        .withColumn(RANGE, range_name)
    )
    if without is not None:
        n_tombstones = F.count("_unwanted").over(
            Window.partitionBy(RANGE, *key, range_id)
        )
        partitioned_df = (
            partitioned_df.withColumn("_unwanted", n_tombstones)
            .filter("_unwanted = 0")
            .drop("_unwanted")
        )
    return partitioned_df.drop("_number").sortWithinPartitions(RANGE, *key)


def compute_key_bounds(df: DataFrame, key: Sequence[str]) -> Bounds:
    return tuple(df.agg(F.min(position(key)), F.max(position(key))).first())


def get_partition_bounds(folders: Iterable[str]) -> Bounds:
    range_names = (folder.rpartition(f"/{RANGE}=")[2] for folder in folders)
    lower_bounds, upper_bounds, _ = zip(*(name.split("-") for name in range_names))
    return min(lower_bounds), max(upper_bounds)


def is_range_partition(folder: str) -> bool:
    return _get_table_path(folder) != folder


def read_overlapping_partitions(
    spark: SparkSession,
    folders: Iterable[str],
    schema: StructType,
    bounds: Bounds,
    **options: str,
) -> DataFrame:
    """Read the partitions whose key range overlaps ``bounds``, adding their path as ``FOLDER``.

    A directory that is not a range partition, such as a plain Parquet table, may contain any key.
    """
    lower, upper = (F.split_part(RANGE, F.lit("-"), F.lit(i)) for i in (1, 2))
    overlaps = (upper >= F.lit(bounds[0])) & (lower <= F.lit(bounds[1]))
    partitioned_schema = (
        StructType(list(schema)).add(WRITE, "string").add(RANGE, "string")
    )

    def scan_table(table_path: str, paths: list[str]) -> DataFrame:
        if paths == [table_path]:
            return spark.read.load(table_path, schema=schema, **options).withColumn(
                FOLDER, F.lit(table_path)
            )
        partition_path = F.concat(
            F.lit(f"{table_path}/{WRITE}="), WRITE, F.lit(f"/{RANGE}="), RANGE
        )
        df = spark.read.load(
            paths, schema=partitioned_schema, basePath=table_path, **options
        )
        return df.filter(overlaps).withColumn(FOLDER, partition_path).drop(WRITE, RANGE)

    paths_by_table = groupby(sorted(folders, key=_get_table_path), _get_table_path)
    return reduce(
        DataFrame.union,
        (scan_table(table_path, list(paths)) for table_path, paths in paths_by_table),
    )


def _compute_range_bounds(keys: DataFrame, n_ranges: int) -> list[tuple[str, str]]:
    """Return the min and max ``order`` of up to ``n_ranges`` evenly sized ranges (at least one)."""
    partitioned_df = keys.repartitionByRange(n_ranges, "order").withColumn(
        RANGE, F.spark_partition_id()
    )
    bounds_df = (
        partitioned_df.groupBy(RANGE).agg(F.min("order"), F.max("order")).drop(RANGE)
    )
    return sorted(map(tuple, bounds_df.collect())) or [("", "")]


def _get_table_path(folder: str) -> str:
    return folder.rpartition(f"/{WRITE}=")[0] or folder
