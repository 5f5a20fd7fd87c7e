"""Incrementally maintained token totals by source, language and tokenizer version.

Each change row has a ``sign``: 1 for an insert and -1 for a delete. An update is one of each.
Totals are additive, so a batch reads only its own texts and the small totals table, regardless of
corpus size. Partial aggregation before the shuffle keeps large sources from causing skew.
"""

from collections.abc import Callable, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm.bpe import BpeTokenizer
from threatlens.llm.frames import Arrays, map_texts, pack_rows, unpack_rows
from threatlens.llm.texts import Words
from threatlens.sources.tables import Table

TokenCounter = Callable[[DataFrame], DataFrame]
"""Adds ``n_tokens`` to a DataFrame with a ``text`` column, preserving the other columns."""

KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_tokens", "n_bytes")

_SCHEMA = ", ".join(
    [*(f"{key} string" for key in KEYS), *(f"{name} long" for name in MEASURES)]
)


def count_words(docs: DataFrame) -> DataFrame:
    """Add ``n_tokens``, the number of tokens after splitting on ASCII whitespace."""

    def count_batch(texts: pa.Array) -> Arrays:
        return [np.diff(Words(texts).offsets)]

    return unpack_rows(
        map_texts(pack_rows(docs, "text"), count_batch, "n_tokens long"), "n_tokens"
    )


def make_bpe_counter(tokenizer: BpeTokenizer) -> TokenCounter:
    return lambda docs: tokenizer.encode(docs).withColumn(
        "n_tokens", F.size("token_ids")
    )


def inserted(df: DataFrame) -> DataFrame:
    return df.withColumn("sign", F.lit(1))


def as_deletions(df: DataFrame) -> DataFrame:
    """Mark rows as deletes. They must have the same values as when they were counted."""
    return df.withColumn("sign", F.lit(-1))


def as_updates(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Express document or count updates as deletes plus inserts. Source and language may change."""
    return as_deletions(before_df).unionByName(inserted(after_df))


def compute_count_deltas(
    changes_df: DataFrame, counters: Mapping[str, TokenCounter]
) -> DataFrame:
    """Compute signed token and byte counts for each change row and tokenizer version.

    ``changes_df`` must have ``source``, ``lang``, ``text`` and ``sign`` columns.
    """
    n_bytes = F.zeroifnull(F.octet_length("text")).alias("n_bytes")
    texts_df = changes_df.select("source", "lang", "sign", "text", n_bytes)
    count_dfs = (
        counter(texts_df).withColumn("tokenizer_version", F.lit(version))
        for version, counter in counters.items()
    )
    columns = *KEYS, "sign", "n_tokens", "n_bytes"
    return reduce(DataFrame.union, (df.select(*columns) for df in count_dfs))


class TokenLedger:
    """Token totals stored at ``location``. Starts empty and supports one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = Table(spark, location, "token_totals", _SCHEMA)

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_tokens`` and ``n_bytes`` for each non-empty group."""
        return self._table.read()

    def commit(self, batch_id: str | int, counts_df: DataFrame) -> bool:
        """Atomically apply a batch from ``compute_count_deltas`` to the totals.

        Commits are idempotent: an already committed ``batch_id`` returns False without reading the
        batch, so retries and ``foreachBatch`` are safe. Null keys form their own groups, null signs
        and counts are treated as 0, duplicate rows are all counted, and extra columns are ignored.
        A batch that subtracts more than a group contains raises an error. IDs may contain letters,
        digits, ``_`` and ``-``; an integer ID is equivalent to its string form.
        """
        if batch_id in (None, ""):
            raise ValueError("A batch needs an id.")
        tag = str(batch_id)
        if self._table.is_written(tag):
            return False
        sign = F.col("sign").cast("long")
        delta_df = counts_df.select(
            *KEYS, sign, sign * F.col("n_tokens"), sign * F.col("n_bytes")
        )
        sums = [F.zeroifnull(F.sum(name)).alias(name) for name in MEASURES]
        totals_df = self.totals().union(delta_df).groupBy(*KEYS).agg(*sums)
        has_orphaned_counts = (F.col("n_docs") == 0) & (F.greatest(*MEASURES) > 0)
        is_invalid = (F.least(*MEASURES) < 0) | has_orphaned_counts
        group_json = F.to_json(F.struct(*totals_df.columns))
        message = F.concat(
            F.lit("The batch removes what was never counted: "), group_json
        )
        has_documents = F.when(is_invalid, F.raise_error(message)).otherwise(
            F.col("n_docs") > 0
        )
        self._table.replace(totals_df.filter(has_documents), tag)
        return True
