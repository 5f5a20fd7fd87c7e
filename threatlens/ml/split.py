"""Deterministic splits based on report ID hashes, independent of row order and partitioning."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42
DEFAULT_TEST_SHARE = 0.2
_DIGITS_PER_PASS = 3


@dataclass(frozen=True)
class HoldoutSplit:
    """A predicate that selects the test rows, along with the train and test row counts."""

    is_test: Column
    n_train: int
    n_test: int


def split_holdout(
    df: DataFrame,
    key: str = "report_id",
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> HoldoutSplit:
    """Hold out the ``test_share`` fraction of rows (rounded up) with the lowest key hashes.

    To avoid a global sort, a histogram of hash prefixes locates the bucket containing the cutoff,
    and each subsequent pass refines that bucket. The resulting split is a filter on the key alone,
    so rows with the same key always land in the same set.
    """
    if not 0 <= test_share < 1:
        raise ValueError(
            f"The test share must be at least 0 and below 1, not {test_share}."
        )
    sort_key = F.concat(_digest(key, seed), F.col(key).cast("string"))
    histogram = _prefix_histogram(df, sort_key, "")
    n_total = sum(count for _, count in histogram)
    n_target = math.ceil(n_total * Fraction(str(test_share)))
    if n_target == 0:
        return HoldoutSplit(F.lit(False), n_total, 0)

    cutoff_prefix, n_below = "", 0
    while True:
        for prefix, count in histogram:
            if n_below + count >= n_target:
                break
            n_below += count
        if n_below + count == n_target or prefix == cutoff_prefix:
            is_test = F.substring(sort_key, 1, len(prefix)) <= prefix
            return HoldoutSplit(is_test, n_total - n_below - count, n_below + count)
        cutoff_prefix = prefix
        histogram = _prefix_histogram(df, sort_key, cutoff_prefix)


def assign_fold(
    key: str = "report_id", folds: int = 3, seed: int = DEFAULT_SEED
) -> Column:
    """Assign a cross-validation fold from the hash suffix, which the holdout split rarely uses."""
    hash_suffix = F.conv(F.substring(_digest(key, seed), -8, 8), 16, 10).cast("long")
    return (hash_suffix % folds).cast("int")


def _digest(key: str, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def _prefix_histogram(
    df: DataFrame, sort_key: Column, prefix: str
) -> list[tuple[str, int]]:
    """Count rows whose ``sort_key`` starts with ``prefix`` in 4,096 buckets of the next digits."""
    bucket = F.substring(sort_key, 1, len(prefix) + _DIGITS_PER_PASS)
    counts_df = df.filter(sort_key.startswith(prefix)).groupBy(bucket).count()
    return sorted(map(tuple, counts_df.collect()))
