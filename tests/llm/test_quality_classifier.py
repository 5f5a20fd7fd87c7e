"""The learned quality score. The junk texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    make_text_generator,
    with_clashing_columns,
)
from tests.support import get_executed_plan
from threatlens.llm.byte_network import ECHO, PADDING, ByteNetwork
from threatlens.llm.quality_classifier import QualityClassifier

LABELS_SCHEMA = "doc_id long, quality int"
write = make_text_generator(0, "abcdefgé")
TEXTS = [
    "",
    "é",
    "ha " * 50,
    *(write(400)[:size] for size in (200, 255, 256, 257, 900)),
]


@pytest.fixture
def network():
    base_network = ByteNetwork.untrained(seed=0, filters=5, embedding=3, hidden=4)
    return base_network.with_weights(
        np.random.default_rng(3).normal(0, 0.3, len(base_network.flat()))
    )


def reference_probability(network, text):
    data = (text or "").encode()
    size = max(len(data), 256)
    padded = data.ljust(size + 8, bytes([PADDING]))
    symbols = list(padded)
    for i in range(len(data)):
        if padded[i : i + 8] in padded[max(i - 32, 0) : i + 7]:
            symbols[i] = ECHO
    windows = np.array(
        [network.embedding[symbols[i : i + 8]].ravel() for i in range(size)]
    )
    conv_outputs = windows @ network.filters + network.filter_bias
    starts = [min(start, size - 256) for start in range(0, size, 256)]
    chunks = np.array(
        [conv_outputs[start : start + 256].max(axis=0) for start in starts]
    )
    pooled = np.concatenate(
        [chunks.mean(axis=0), chunks.max(axis=0), chunks.min(axis=0)]
    )
    activations = np.maximum(pooled @ network.hidden + network.hidden_bias, 0)
    return 1 / (1 + np.exp(-activations @ network.output - network.output_bias[0]))


def generate_low_quality_text(rng, n_words):
    words = write(n_words).split()
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * n_words]
    )


def test_gradient_matches_finite_differences(network):
    texts = pa.array(TEXTS)
    labels = np.arange(len(TEXTS)) % 2
    perturbations = 1e-6 * np.eye(len(network.flat()))
    gradient = network.gradient(texts, labels)[1].flat()
    checked_indices = np.union1d(
        np.flatnonzero(gradient), np.arange(0, len(gradient), 20)
    )

    def compute_loss(delta):
        return network.with_weights(network.flat() + delta).gradient(texts, labels)[0]

    assert all(
        param_gradient.any() for param_gradient in network.with_weights(gradient)
    )
    expected = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in perturbations[checked_indices]
    ]
    assert gradient[checked_indices] == pytest.approx(expected, abs=1e-7)


def test_scores_match_reference_implementation(spark, network):
    texts = [*EDGE_CASE_TEXTS * 2, *TEXTS, write(100_000)]
    expected = np.array([reference_probability(network, text) for text in texts])
    docs = with_clashing_columns(documents(spark, texts))
    result = QualityClassifier(network).score(docs, threshold=float(expected.mean()))
    rows = result.collect()
    assert [row.score for row in rows] == pytest.approx(expected, rel=1e-9)
    assert [row.predicted for row in rows] == (expected >= expected.mean()).tolist()
    assert_columns_preserved(result, rows, "score")
    assert "Exchange" not in get_executed_plan(result)


def test_long_text_is_not_truncated(network):
    long_text = write(50_000)
    base_score, suffixed_score = network.probabilities(
        pa.array([long_text, long_text + " ###$$$%%%"])
    )
    assert base_score != pytest.approx(suffixed_score, rel=1e-9)


def test_separates_low_and_high_quality_held_out_texts(spark):
    rng = random.Random(0)
    labels = [int(rng.random() < 0.8) for _ in range(1_500)]
    texts = [
        write(rng.randint(5, 120)) if label else generate_low_quality_text(rng, 60)
        for label in labels
    ]
    docs = with_clashing_columns(documents(spark, texts))
    edge_case_labels = [(None, 0), (0, None), (9_999, 0), (1, labels[1])]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [*enumerate(labels[:1_200]), *edge_case_labels]
    )
    docs_with_duplicates = docs.union(docs.filter("doc_id < 3"))
    model = QualityClassifier.fit(
        docs_with_duplicates, labels_df, max_examples=700, rounds=3
    )
    predictions = [row.predicted for row in model.score(docs).collect()]
    assert np.mean(np.equal(predictions, labels)[1_200:]) > 0.98
    assert model.losses[-1] < model.losses[0] / 3

    refit_model = QualityClassifier.fit(
        docs.repartition(7), labels_df, max_examples=700, rounds=3
    )
    assert np.array_equal(refit_model.network.flat(), model.network.flat())


def test_scores_default_to_one_half_without_training_examples(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    model = QualityClassifier.fit(
        docs, make_df(spark, LABELS_SCHEMA, [(0, None), (99, 1)])
    )
    assert {row[1:] for row in model.score(docs).collect()} == {(0.5, 1)}
    assert model.score(documents(spark, [])).collect() == []


def test_training_includes_null_texts_and_conflicting_labels(spark):
    docs = documents(spark, [None, "good"])
    model = QualityClassifier.fit(
        docs, make_df(spark, LABELS_SCHEMA, [(0, 0), (1, 0), (1, 1)]), rounds=2
    )
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [0, 0.5], abs=0.05
    )
