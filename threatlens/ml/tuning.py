"""Cross-validation of vocabulary configs, with all configs and folds fitted jointly."""

from collections.abc import Container, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.ml import ngrams
from threatlens.ml.blocks import Features, FeatureView, sum_over_blocks
from threatlens.ml.classifier import TfidfClassifier
from threatlens.ml.features import (
    Vocabulary,
    VocabularyConfig,
    select_vocabulary_terms,
    compute_term_statistics,
)
from threatlens.ml.linear import fit_linear_models
from threatlens.ml.sparse import SparseRows
from threatlens.ml.split import assign_fold
from threatlens.session import cached, checkpoint, run_concurrently

DEFAULT_GRID = tuple(
    VocabularyConfig((1, max_ngram), max_features)
    for max_ngram in (1, 3)
    for max_features in (1_000, 10_000)
)
_RESULT_SCHEMA = (
    "max_ngram int, max_features int, fold int, n_train bigint, n_valid bigint, f1_micro double, "
    "is_best boolean"
)


def cross_validate(
    classifier: TfidfClassifier,
    dataset: DataFrame,
    grid: Sequence[VocabularyConfig] = DEFAULT_GRID,
    n_folds: int = 3,
    key: str = "report_id",
) -> DataFrame:
    """Return the micro F1 of each config on each fold, training only on the other folds.

    ``is_best`` marks the config with the highest mean score; ties go to the first in ``grid``. Term
    counts are cached once per document, regardless of grid size. Each training pass applies every
    model's TF-IDF weights to them in turn, so one pass updates all models.
    """
    fold = assign_fold(key, n_folds)
    fold_sizes = dict.fromkeys(range(n_folds), 0) | dict(
        dataset.groupBy(fold).count().collect()
    )
    trials = [(config, held_out) for config in grid for held_out in fold_sizes]
    vocabularies = _build_trial_vocabularies(
        classifier, dataset, fold, trials, fold_sizes
    )
    all_terms = pc.unique(
        pa.concat_arrays([vocabulary.terms for vocabulary in vocabularies])
    )
    train_views, validation_views = [], []
    for vocabulary, (_, held_out) in zip(vocabularies, trials):
        train_views.append(
            _make_feature_view(all_terms, vocabulary, fold_sizes.keys() - {held_out})
        )
        validation_views.append(_make_feature_view(all_terms, vocabulary, {held_out}))

    count_terms = partial(ngrams.count_known_terms, vocabulary=all_terms)
    with cached(classifier.pack_examples(dataset, count_terms, fold)) as blocks:
        vocabulary_sizes = [len(vocabulary) for vocabulary in vocabularies]
        models = fit_linear_models(
            blocks,
            vocabulary_sizes,
            len(classifier.categories),
            classifier.objective,
            train_views,
        )
        scores = _micro_f1(blocks, models, validation_views)

    best_config = grid[np.reshape(scores, (len(grid), n_folds)).mean(axis=1).argmax()]
    rows = [
        {
            "max_ngram": config.ngram_range[1],
            "max_features": config.max_features,
            "fold": held_out,
            "n_train": sum(fold_sizes.values()) - fold_sizes[held_out],
            "n_valid": fold_sizes[held_out],
            "f1_micro": score,
            "is_best": config == best_config,
        }
        for (config, held_out), score in zip(trials, scores)
    ]
    return dataset.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows), _RESULT_SCHEMA
    )


def _build_trial_vocabularies(
    classifier: TfidfClassifier,
    dataset: DataFrame,
    fold: Column,
    trials: Sequence[tuple[VocabularyConfig, int]],
    fold_sizes: dict[int, int],
) -> list[Vocabulary]:
    """Build each trial's vocabulary from one shared set of per-fold term counts."""
    max_ngram = max(config.ngram_range[1] for config, _ in trials)
    min_doc_freq = min(config.min_doc_freq for config, _ in trials)

    def sum_excluding_each_fold(col_name: str) -> Column:
        sums = [
            F.expr(f"sum(if(fold = {fold_id:d}, 0, {col_name}))")
            for fold_id in fold_sizes
        ]
        return F.array(*sums).alias(f"{col_name}_without")

    term_counts = checkpoint(
        compute_term_statistics(dataset, classifier.getInputCol(), (1, max_ngram), fold)
        .groupBy("term")
        .agg(
            F.sum("doc_freq").alias("n_texts"),
            sum_excluding_each_fold("doc_freq"),
            sum_excluding_each_fold("term_count"),
        )
        .filter(F.col("n_texts") >= min_doc_freq)
    )

    def fit_vocabulary(config: VocabularyConfig, held_out: int) -> Vocabulary:
        train_stats = term_counts.filter(
            F.size(F.split("term", " ")).between(*config.ngram_range)
        ).select(
            "term",
            F.get("doc_freq_without", held_out).alias("doc_freq"),
            F.get("term_count_without", held_out).alias("term_count"),
        )
        n_train = sum(fold_sizes.values()) - fold_sizes[held_out]
        return Vocabulary(
            select_vocabulary_terms(train_stats, n_train, config).toArrow()
        )

    return run_concurrently(
        dataset.sparkSession, *[partial(fit_vocabulary, *trial) for trial in trials]
    )


def _make_feature_view(
    all_terms: pa.Array, vocabulary: Vocabulary, folds: Container[int]
) -> FeatureView:
    """Return a view that maps ``all_terms`` counts in ``folds`` to ``vocabulary`` TF-IDF vectors."""
    column_indices = pc.index_in(all_terms, vocabulary.terms).fill_null(-1).to_numpy()
    idf = vocabulary.idf

    def vectorize(fold: int, counts: SparseRows) -> SparseRows | None:
        if fold not in folds:
            return None
        weighted = ngrams.tfidf(counts.select(column_indices, len(idf)), idf)
        # Cast to float32 to match a standalone fit, whose blocks store single-precision vectors.
        return weighted.with_values(weighted.values.astype(np.float32))

    return vectorize


def _micro_f1(
    blocks: DataFrame, models: list[np.ndarray], views: Sequence[FeatureView]
) -> list[float]:
    broadcast_models = blocks.sparkSession.sparkContext.broadcast(models)

    def compute_f1_counts(
        model_index: int, features: Features, targets: np.ndarray
    ) -> np.ndarray:
        model = broadcast_models.value[model_index]
        predicted = features @ model[:, :-1].T + model[:, -1] > 0
        return np.array(
            [2 * np.sum(predicted & targets), predicted.sum() + targets.sum()]
        )

    sums = sum_over_blocks(blocks, compute_f1_counts, [(2,)] * len(models), views=views)
    broadcast_models.destroy()
    return [
        float(numerator / denominator) if denominator else 0.0
        for numerator, denominator in sums
    ]
