import inspect
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from tests.builders import make_df, make_text_df
from tests.support import (
    micro_f1,
    rows,
    create_duckdb_connection,
    track_cached_partition_totals,
)
from threatlens.jobs.training import read_metrics, train_and_save
from threatlens.ml import tuning
from threatlens.ml.blocks import BLOCK_SCHEMA, pack_block, sum_over_blocks
from threatlens.ml.classifier import TfidfClassifier
from threatlens.ml.features import VocabularyConfig
from threatlens.ml.model import NotTrainedError, TfidfModel
from threatlens.ml.split import assign_fold
from threatlens.ml.tuning import cross_validate
from threatlens.operators import scaling
from threatlens.operators.evaluation import compute_f1_scores
from threatlens.plans import classification
from threatlens.plans.features import holdout_split
from threatlens.plans.sql import load_sql
from threatlens.sources.lookups import read_category_descriptions, write_categories

CATEGORY_KEYWORDS = {
    "flood": "traffic packets outage",
    "lure": "inbox link password",
    "lock": "ransom key note",
}
L2_PENALTY = 1e-4


@pytest.fixture(scope="module")
def notes(spark):
    """Synthetic reports in three categories, with noise words and one null text."""
    rng = random.Random(1)
    records = [("odd1", None, ["lure", "all"]), ("odd2", "key", ["all"])]
    for i in range(150):
        category = rng.choice(list(CATEGORY_KEYWORDS))
        words = rng.choices(CATEGORY_KEYWORDS[category].split(), k=3)
        words += rng.choices(" ".join(CATEGORY_KEYWORDS.values()).split(), k=3)
        records.append((f"n{i}", " ".join(words), [category, "all"]))
    return make_df(spark, "report_id string, body string, tags array<string>", records)


def make_classifier(categories, **kwargs):
    return TfidfClassifier(categories, inputCol="body", labelCol="tags", **kwargs)


@pytest.fixture(scope="module")
def model(notes):
    return make_classifier([*CATEGORY_KEYWORDS, "all", "none"]).fit(notes)


def objective(scores, squared_norm, signs, sample_weights):
    z = signs * scores
    return (
        sample_weights @ np.where(z >= -1, np.maximum(1 - z, 0) ** 2, -4 * z)
        + L2_PENALTY / 2 * squared_norm
    )


def exact_min_objective(kernel, signs, sample_weights):
    """Return the exact minimum, re-solving until the active set (margin < 1) stops changing."""
    active = np.ones(len(signs), bool)
    while True:
        ridge = kernel[active][:, active] + np.diag(
            L2_PENALTY / (2 * sample_weights[active])
        )
        ones = np.ones((active.sum(), 1))
        system = np.block([[ridge, ones], [ones.T, 0]])
        *dual_coefs, intercept = np.linalg.solve(system, np.append(signs[active], 0))
        raw_scores = kernel[:, active] @ dual_coefs
        margins = signs * (raw_scores + intercept)
        if np.array_equal(margins < 1, active):
            assert margins.min() >= -1
            return objective(
                raw_scores + intercept,
                raw_scores[active] @ dual_coefs,
                signs,
                sample_weights,
            )
        active = margins < 1


def test_fitted_objective_is_close_to_exact_minimum(spark, data_dir):
    with create_duckdb_connection(data_dir) as connection:
        features = connection.sql(load_sql("tfidf_features")).df()
        split_sql = f"({load_sql('holdout_split')})"
        train_set = connection.sql(
            f"FROM threat_reports NATURAL JOIN {split_sql} WHERE subset = 'train'"
        )
        labels = dict(train_set.select("report_id, labels").fetchall())
    vectors = features.pivot(
        index="report_id", columns="term", values="weight"
    ).reindex(labels)
    x = vectors.fillna(0).to_numpy()
    fitted_pdf = classification.fit_label_weights(spark, data_dir).toArrow().to_pandas()
    assert len(fitted_pdf) == 10 * (x.shape[1] + 1)

    kernel = x @ x.T
    for category, group in fitted_pdf.set_index("term").groupby("category"):
        w = group["weight"][vectors.columns].to_numpy()
        intercept = group["weight"]["<intercept>"]
        is_positive = np.array(
            [category in (report_labels or []) for report_labels in labels.values()]
        )
        signs = np.where(is_positive, 1.0, -1.0)
        sample_weights = 0.5 / np.where(
            is_positive, is_positive.sum(), (~is_positive).sum()
        )
        fitted_objective = objective(x @ w + intercept, w @ w, signs, sample_weights)
        assert (
            0
            <= fitted_objective - exact_min_objective(kernel, signs, sample_weights)
            <= 0.02
        )


def test_holdout_f1_exceeds_threshold(spark, data_dir):
    scored_pdf = classification.train_classifier(spark, data_dir).toArrow().to_pandas()
    holdout_df = holdout_split(spark, data_dir).where("subset = 'test'")
    assert {(report_id,) for report_id in scored_pdf.report_id} == rows(
        holdout_df, "report_id"
    )
    assert (scored_pdf.predicted == (scored_pdf.probability > 0.5)).all()
    assert micro_f1(scored_pdf.predicted, scored_pdf.actual) > 0.8


def test_backtest_f1_on_unseen_reports_exceeds_threshold(spark, data_dir):
    results = classification.backtest_classifier(spark, data_dir).collect()
    predicted = {
        (r.report_id, label) for r in results for label in r.predicted_labels.split(",")
    }
    actual = {
        (r.report_id, label) for r in results for label in r.actual_labels.split(",")
    }
    assert 2 * len(predicted & actual) / (len(predicted) + len(actual)) > 0.75
    stored_ids = rows(
        spark.read.parquet(f"{data_dir}/threat_reports.parquet"), "report_id"
    )
    assert stored_ids.isdisjoint((r.report_id,) for r in results)


def test_constant_labels_get_constant_probabilities(spark, model):
    text_df = make_text_df(spark, ["Ransom NOTE, clé", None]).withColumnRenamed(
        "text", "body"
    )
    lock_row, null_row = model.transform(text_df).orderBy("id").collect()
    assert lock_row.predicted_labels == ["lock", "all"]
    for row in (lock_row, null_row):
        assert (row.probabilities["all"], row.probabilities["none"]) == (1.0, 0.0)


def test_save_and_load_preserves_predictions(spark, notes, model, folder):
    descriptions = {"other": "a category of the folder"}
    write_categories(spark, folder, descriptions)
    model.save(folder)
    loaded_model = TfidfModel.load(folder, spark)
    extra_column_df = notes.selectExpr("*", "'not the text to score' AS text")
    assert loaded_model.categories == model.categories
    assert rows(loaded_model.transform(extra_column_df)) == rows(
        model.transform(extra_column_df)
    )
    assert read_category_descriptions(spark, folder) == descriptions


def test_classifier_supports_ml_pipeline_fit_save_and_load(notes, folder):
    fitted_model = Pipeline(stages=[make_classifier(list(CATEGORY_KEYWORDS))]).fit(
        notes
    )
    fitted_model.save(f"{folder}/stages")
    loaded_model = PipelineModel.load(f"{folder}/stages")
    assert rows(loaded_model.transform(notes)) == rows(fitted_model.transform(notes))


def test_join_scoring_matches_broadcast_scoring(notes, model):
    join_model = TfidfModel(
        model.terms, model.categories, "body", max_broadcast_weights=0
    )
    assert rows(join_model.transform(notes)) == rows(model.transform(notes))
    assert rows(join_model.with_reasons(notes)) == rows(model.with_reasons(notes))


def test_ties_and_missing_labels_follow_category_order(spark):
    terms = [("<intercept>", 0, [-2, -1.5]), ("both", 1, [3.5, 9]), ("half", 2, [2, 0])]
    fixed_model = TfidfModel(make_df(spark, "model_terms", terms), ["first", "second"])
    predictions_df = fixed_model.transform(make_text_df(spark, [None, "BÓTH", "half"]))
    assert rows(
        predictions_df,
        "id",
        "predicted_labels",
        "top_category",
        "prediction_confidence",
    ) == {
        (0, ("unknown",), "first", 0.0),
        (1, ("first", "second"), "first", 1.0),
        (2, ("unknown",), "first", 0.5),
    }


def test_untrained_model_raises_not_trained_error(spark, notes, folder):
    with pytest.raises(NotTrainedError):
        TfidfClassifier().transform(notes)
    with pytest.raises(NotTrainedError, match="no saved model"):
        TfidfModel.load(folder, spark)


def test_holdout_data_does_not_leak_into_model(spark, notes, folder):
    split = train_and_save(
        notes, make_classifier(list(CATEGORY_KEYWORDS)), f"{folder}/a", test_share=0.5
    )
    altered_df = notes.withColumn(
        "body", F.when(split.is_test, "leak leak").otherwise(F.col("body"))
    )
    train_and_save(
        altered_df,
        make_classifier(list(CATEGORY_KEYWORDS)),
        f"{folder}/b",
        test_share=0.5,
    )
    terms_a, terms_b = (
        sorted(rows(TfidfModel.load(f"{folder}/{run}", spark).terms)) for run in "ab"
    )
    assert [row[:2] for row in terms_a] == [row[:2] for row in terms_b]
    assert np.allclose(
        [row[2] for row in terms_a], [row[2] for row in terms_b], atol=1e-4
    )
    metrics = read_metrics(spark, f"{folder}/a")
    assert (metrics["n_train"], metrics["n_test"]) == (76, 76)
    assert metrics["f1_micro"] > 0.8 > read_metrics(spark, f"{folder}/b")["f1_micro"]


def test_cross_validation_matches_fitting_fold_separately(notes):
    grid = [VocabularyConfig((1, 1), 2), VocabularyConfig((1, 2), 30)]
    results = cross_validate(
        make_classifier(list(CATEGORY_KEYWORDS)), notes, grid, n_folds=2
    ).collect()
    assert [row.is_best for row in results] == [False, False, True, True]

    is_validation = assign_fold(folds=2) == 1
    fold_model = make_classifier(list(CATEGORY_KEYWORDS), rules=grid[1]).fit(
        notes.where(~is_validation)
    )
    predictions_df = fold_model.transform(notes.where(is_validation)).withColumnRenamed(
        "tags", "labels"
    )
    scores_df = compute_f1_scores(predictions_df, list(CATEGORY_KEYWORDS))
    [(n_valid, f1)] = rows(scores_df, "n_predictions", "f1_micro")
    assert tuple(results[3]) == (
        2,
        30,
        1,
        152 - n_valid,
        n_valid,
        pytest.approx(f1),
        True,
    )


def test_cross_validation_caches_each_text_once_in_bounded_partitions(
    notes, monkeypatch
):
    grid = [VocabularyConfig((1, 1), 2), VocabularyConfig((1, 2), 30)]
    expected = rows(
        cross_validate(make_classifier(list(CATEGORY_KEYWORDS)), notes, grid, n_folds=2)
    )
    monkeypatch.setattr(scaling, "TASK_BYTES", 3_000)
    partition_counts = track_cached_partition_totals(
        monkeypatch, tuning, F.col("n_rows")
    )
    assert (
        rows(
            cross_validate(
                make_classifier(list(CATEGORY_KEYWORDS)), notes, grid, n_folds=2
            )
        )
        == expected
    )
    assert sum(partition_counts) == 152 and max(partition_counts) < 35


def test_tuning_selects_params_with_best_mean_f1(spark, data_dir):
    results_pdf = classification.tune_classifier(spark, data_dir).toArrow().to_pandas()
    mean_f1 = results_pdf.groupby(["max_ngram", "max_features"]).f1_micro.transform(
        "mean"
    )
    assert (len(results_pdf), results_pdf.is_best.sum()) == (12, 3)
    assert mean_f1[results_pdf.is_best].min() == mean_f1.max() > 0.75


def test_tree_aggregation_returns_correct_sums(spark):
    blocks = [
        pack_block(i % 2, np.full((1, 2), i), np.ones((1, 1))).to_pylist()[0]
        for i in range(9)
    ]
    blocks_df = make_df(spark, BLOCK_SCHEMA, blocks).repartition(7)
    sums = sum_over_blocks(
        blocks_df, lambda _, features, __: features, [(2,), (2,)], fan_in=2
    )
    assert np.array_equal(sums, [[20, 20], [16, 16]])


@pytest.mark.usefixtures("no_batch_limit")
def test_sum_over_blocks_bounds_batch_size_without_session_limit(spark):
    block = pack_block(0, np.ones((256, 1_024)), np.ones((256, 1))).to_pylist()
    blocks_df = spark.range(0, 60, 1, 1).crossJoin(
        F.broadcast(make_df(spark, BLOCK_SCHEMA, block))
    )

    def is_batch_small(*_):
        caller_locals = inspect.currentframe().f_back.f_locals.values()
        [batch] = [
            value for value in caller_locals if isinstance(value, pa.RecordBatch)
        ]
        return np.array([batch.nbytes < 16_000_000])

    assert sum_over_blocks(blocks_df.drop("id"), is_batch_small, [(1,)]) == [60]
