"""Training of the multi-label TF-IDF classifier."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.param.shared import HasInputCol, HasLabelCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.functions.labels import binarize_labels, has_label
from threatlens.ml import ngrams
from threatlens.ml.blocks import (
    BLOCK_SCHEMA,
    matrix_to_list_array,
    to_matrix,
    pack_block,
)
from threatlens.ml.features import (
    Vocabulary,
    VocabularyConfig,
    select_vocabulary_terms,
    compute_term_statistics,
)
from threatlens.ml.linear import Objective, fit_linear_models
from threatlens.ml.model import INTERCEPT, NotTrainedError, TfidfModel
from threatlens.ml.sparse import SparseRows
from threatlens.operators.scaling import repartition_by_size
from threatlens.session import cached
from threatlens.taxonomy import CATEGORIES

# Approximate size of a text's packed n-gram features relative to the raw text.
_BLOCK_BYTES_PER_TEXT_BYTE = 3


class TfidfClassifier(Estimator, HasInputCol, HasLabelCol):
    """Fits a vocabulary and one linear model per category on multi-label texts."""

    def __init__(
        self,
        categories: Sequence[str] = CATEGORIES,
        rules: VocabularyConfig = VocabularyConfig(),
        objective: Objective = Objective(),
        inputCol: str = "text",
        labelCol: str = "labels",
    ):
        super().__init__()
        self._set(inputCol=inputCol, labelCol=labelCol)
        self.categories = list(categories)
        self.rules = rules
        self.objective = objective

    def transform(self, dataset: DataFrame) -> DataFrame:
        raise NotTrainedError(
            "Call fit first, and predict with the model that it returns."
        )

    def pack_examples(
        self,
        dataset: DataFrame,
        vectorize: Callable[[pa.Array], SparseRows],
        fold: Column | int = 0,
    ) -> DataFrame:
        """Pack features and targets into blocks in size-bounded partitions. ``set_no`` is the fold."""

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in ngrams.slice_batches(batches):
                folds = batch["fold"].to_numpy()
                for fold_id in np.unique(folds):
                    fold_batch = batch.filter(folds == fold_id)
                    yield pack_block(
                        fold_id,
                        vectorize(fold_batch["text"]),
                        to_matrix(fold_batch["targets"]),
                    )

        examples_df = dataset.select(
            F.col(self.getInputCol()).alias("text"),
            binarize_labels(self.getLabelCol(), self.categories).alias("targets"),
            F.lit(fold).alias("fold"),
        )
        packed_bytes = F.octet_length("text").cast("long") * _BLOCK_BYTES_PER_TEXT_BYTE
        return repartition_by_size(examples_df, packed_bytes).mapInArrow(
            to_blocks, BLOCK_SCHEMA
        )

    def _fit(self, dataset: DataFrame) -> TfidfModel:
        return self.fit_counted(dataset, dataset.count())

    def fit_counted(self, dataset: DataFrame, n_texts: int) -> TfidfModel:
        """Fit the model using a precomputed row count."""
        stats_df = compute_term_statistics(
            dataset, self.getInputCol(), self.rules.ngram_range
        )
        vocabulary = Vocabulary(
            select_vocabulary_terms(stats_df, n_texts, self.rules).toArrow()
        )
        with cached(self.pack_examples(dataset, vocabulary.vectorize)) as blocks_df:
            [weights] = fit_linear_models(
                blocks_df, [len(vocabulary)], len(self.categories), self.objective
            )
        model_columns = {
            "term": pa.concat_arrays([vocabulary.terms, pa.array([INTERCEPT])]),
            "idf": np.append(vocabulary.idf, 0),
            "weights": matrix_to_list_array(weights.T),
        }
        model_df = dataset.sparkSession.createDataFrame(pa.table(model_columns))
        return TfidfModel(model_df, self.categories, self.getInputCol())


def class_weights(
    df: DataFrame, categories: Sequence[str], label_col: str = "labels"
) -> DataFrame:
    """Compute balanced positive and negative class weights for each category."""
    n_rows = F.count("*")

    def count_classes(category: str) -> Column:
        n_positive = F.count_if(has_label(label_col, category))
        return F.struct(
            F.lit(category).alias("category"),
            n_positive.alias("n_positive"),
            (n_rows - n_positive).alias("n_negative"),
        )

    counts_df = df.agg(F.array(*map(count_classes, categories)).alias("counts"))
    return counts_df.select(F.inline("counts")).selectExpr(
        "*",
        "try_divide(n_positive + n_negative, 2 * n_positive) AS positive_weight",
        "try_divide(n_positive + n_negative, 2 * n_negative) AS negative_weight",
    )
