"""Term counting, vocabulary building and TF-IDF vectorization."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.ml import ngrams
from threatlens.ml.sparse import SparseRows
from threatlens.operators.scaling import repartition_if_small, top_n_rows

# Cap the vocabulary size because it is sent to every task.
MAX_FEATURES = 1_000_000


@dataclass(frozen=True)
class VocabularyConfig:
    """Settings for selecting the most frequent terms within document frequency bounds."""

    ngram_range: tuple[int, int] = (1, 3)
    max_features: int = 10_000
    min_doc_freq: int = 2
    max_doc_share: float = 0.95

    def __post_init__(self) -> None:
        if not 1 <= self.ngram_range[0] <= self.ngram_range[1]:
            raise ValueError(f"{self.ngram_range} is no range of n-gram lengths.")
        if not 1 <= self.max_features <= MAX_FEATURES:
            raise ValueError(f"max_features must be from 1 to {MAX_FEATURES}.")


class Vocabulary:
    """Terms in code point order, with their inverse document frequencies."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by("term")
        self.terms = self.table["term"].combine_chunks().cast(pa.string())
        self.idf = self.table["idf"].to_numpy()

    def __len__(self) -> int:
        return len(self.terms)

    def vectorize(self, texts: pa.Array) -> SparseRows:
        """Return L2-normalized TF-IDF vectors for a batch of texts."""
        return ngrams.tfidf(ngrams.count_known_terms(texts, self.terms), self.idf)

    def term_weights(self, text_col: Column | str) -> Column:
        """Return each text's TF-IDF vector as ``array<struct<term, weight>>``."""

        def compute_weights(texts: pa.Array) -> pa.Array:
            vectors = self.vectorize(texts)
            return vectors.to_lists(
                term=self.terms.take(vectors.columns), weight=vectors.values
            )

        @F.arrow_udf("array<struct<term:string,weight:double>>")
        def tfidf_weights(texts: pa.Array) -> pa.Array:
            return ngrams.map_slices(compute_weights, texts)

        return tfidf_weights(text_col)


def term_counts(
    text_col: Column | str, ngram_range: tuple[int, int] = (1, 3)
) -> Column:
    """Return each text's distinct terms as ``array<struct<term, n_words, tf>>``."""

    def compute_counts(texts: pa.Array) -> pa.Array:
        counts, terms = ngrams.count_terms(texts, ngram_range)
        return counts.to_lists(
            term=terms.take(counts.columns),
            n_words=ngrams.count_words_per_term(terms).take(counts.columns),
            tf=counts.values.astype(np.int32),
        )

    @F.arrow_udf("array<struct<term:string,n_words:int,tf:int>>")
    def count_terms(texts: pa.Array) -> pa.Array:
        return ngrams.map_slices(compute_counts, texts)

    return count_terms(text_col)


def compute_term_statistics(
    df: DataFrame, text_col: str, ngram_range: tuple[int, int], fold: Column | int = 0
) -> DataFrame:
    """Compute partial ``doc_freq`` and ``term_count`` aggregates per ``term`` and ``fold``.

    Each row covers one slice of the input, so callers must still sum them. Pre-aggregating produces
    far fewer rows than emitting every term of every text.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in ngrams.slice_batches(batches):
            folds = batch["fold"].to_numpy()
            for fold_id in np.unique(folds):
                fold_texts = batch["text"].filter(folds == fold_id)
                counts, terms = ngrams.count_terms(fold_texts, ngram_range)
                partial_stats = {
                    "term": terms,
                    "fold": np.full(len(terms), fold_id),
                    "doc_freq": np.bincount(counts.columns),
                    "term_count": np.bincount(counts.columns, counts.values).astype(
                        np.int64
                    ),
                }
                yield pa.record_batch(partial_stats)

    texts_df = df.select(F.col(text_col).alias("text"), F.lit(fold).alias("fold"))
    schema = "term string, fold int, doc_freq long, term_count long"
    return repartition_if_small(texts_df).mapInArrow(aggregate_batches, schema)


def select_vocabulary_terms(
    stats_df: DataFrame, n_texts: int, rules: VocabularyConfig
) -> DataFrame:
    """Select terms from ``compute_term_statistics`` of ``n_texts`` texts and add smoothed ``idf``."""
    max_doc_freq = int(n_texts * Fraction(str(rules.max_doc_share)))
    eligible_df = (
        stats_df.groupBy("term")
        .agg(
            F.sum("doc_freq").alias("doc_freq"), F.sum("term_count").alias("term_count")
        )
        .filter(F.col("doc_freq").between(rules.min_doc_freq, max_doc_freq))
    )
    terms_df = top_n_rows(
        eligible_df, [F.desc("term_count"), "term"], rules.max_features
    )
    return terms_df.withColumn(
        "idf", F.log((1 + n_texts) / (1 + F.col("doc_freq"))) + 1
    )


def build_vocabulary(
    df: DataFrame,
    n_texts: int,
    text_col: str = "text",
    rules: VocabularyConfig = VocabularyConfig(),
) -> DataFrame:
    """Build the vocabulary of a DataFrame with ``n_texts`` rows, indexed in code point order."""
    terms_df = select_vocabulary_terms(
        compute_term_statistics(df, text_col, rules.ngram_range), n_texts, rules
    )
    term_index = (F.row_number().over(Window.orderBy("term")) - 1).alias("term_index")
    return terms_df.select("term", term_index, "doc_freq", "term_count", "idf")
