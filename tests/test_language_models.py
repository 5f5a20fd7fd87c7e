"""Tests for inference jobs, using stub models whose outputs can be computed by hand."""

import math
import shutil
from functools import partial

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.builders import make_df, make_text_df
from tests.support import micro_f1, rows, track_cached_partition_totals
from threatlens.ml import language_models as encoders
from threatlens.ml.baselines import HashingEncoder, WordOverlapModel
from threatlens.ml.language_models import (
    EncoderClassifier,
    LinearHead,
    create_language_model_classifier,
)
from threatlens.ml.logits import softmax_scores, logit_decisions
from threatlens.ml.model import NotTrainedError
from threatlens.ml.onnx_models import OnnxEncoder, OnnxEntailmentModel
from threatlens.operators import scaling
from threatlens.plans import language_models

DESCRIPTIONS = {"flood": "traffic flood", "lure": "password lure"}


def sigmoid(logit):
    return 1 / (1 + math.exp(-logit))


def predictions(spark, classifier, *texts):
    return classifier.transform(make_text_df(spark, texts)).orderBy("id").collect()


def encode_protobuf_message(*fields):
    """Encode (field number, int or short bytes) pairs as a protobuf message for an ONNX file."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += bytes([field_number << 3, value])
        else:
            encoded += (
                bytes([field_number << 3 | 2, len(value) & 127 | 128, len(value) >> 7])
                + value
            )
    return encoded


@pytest.fixture
def onnx_folder(tmp_path):
    """Directory with an ONNX model that one-hot encodes each token as "flood", "lure" or other."""
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    word_level_model = tokenizers.models.WordLevel({"flood": 0, "lure": 1, "?": 2}, "?")
    tokenizer = tokenizers.Tokenizer(word_level_model)
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))

    def encode_value_info(name, element_type):
        return encode_protobuf_message(
            (1, name),
            (
                2,
                encode_protobuf_message(
                    (1, encode_protobuf_message((1, element_type)))
                ),
            ),
        )

    embedding_table = encode_protobuf_message(
        (1, 3), (1, 3), (2, 1), (8, b"table"), (9, np.eye(3, dtype="<f4").tobytes())
    )
    gather_node = encode_protobuf_message(
        (1, b"table"), (1, b"input_ids"), (2, b"out"), (4, b"Gather")
    )
    io_fields = (11, encode_value_info(b"input_ids", 7)), (
        12,
        encode_value_info(b"out", 1),
    )
    graph = encode_protobuf_message(
        (1, gather_node), (2, b"graph"), (5, embedding_table), *io_fields
    )
    (tmp_path / "model.onnx").write_bytes(
        encode_protobuf_message(
            (1, 8), (7, graph), (8, encode_protobuf_message((2, 13)))
        )
    )
    return str(tmp_path)


def test_zero_shot_scores_full_text_and_sorts_labels_by_score(spark):
    classifier = create_language_model_classifier(
        "zero-shot", WordOverlapModel, DESCRIPTIONS
    )
    long_row, null_row = predictions(
        spark, classifier, "traffic" + " x" * 3_000 + " password lures", None
    )
    assert long_row.predicted_labels == ["lure", "flood"]
    assert long_row.probabilities == pytest.approx(
        {"flood": sigmoid(1), "lure": sigmoid(4)}
    )
    assert (null_row.predicted_labels, null_row.prediction_confidence) == (
        ["flood"],
        sigmoid(-2),
    )


def test_single_label_mode_normalizes_scores_across_labels(spark):
    classifier = create_language_model_classifier(
        "zero-shot", WordOverlapModel, DESCRIPTIONS, multi_label=False, threshold=0.99
    )
    [row] = predictions(spark, classifier, "password")
    assert row.probabilities == pytest.approx(
        {"flood": sigmoid(-3), "lure": sigmoid(3)}
    )
    assert row.predicted_labels == ["lure"]
    assert classifier.describe()["threshold"] == 0.99


def test_encoder_receives_all_tokens_in_bounded_batches(spark):
    class CountingEncoder:
        def windows(self, text, max_tokens):
            token_ids = [int(word == "lure") for word in text.split()]
            return [
                token_ids[i : i + max_tokens]
                for i in range(0, len(token_ids), max_tokens)
            ]

        def encode(self, windows):
            if len(windows) > 16 or max(map(len, windows)) > 512:
                raise ValueError("The batch is too large.")
            return np.array([[-1.0, np.mean(window)] for window in windows])

    classifier = EncoderClassifier(CountingEncoder, list(DESCRIPTIONS))
    long_row, short_row = predictions(
        spark, classifier, "x " * 15_000 + "lure " * 5_000, "lure"
    )
    assert long_row.probabilities["lure"] == pytest.approx(sigmoid(0.25))
    assert (short_row.predicted_labels, short_row.top_category) == (["lure"], "lure")


def test_unknown_mode_and_untrained_encoder_raise_errors(spark, folder):
    with pytest.raises(ValueError, match="few-shot"):
        create_language_model_classifier("few-shot", HashingEncoder, DESCRIPTIONS)
    with pytest.raises(NotTrainedError):
        LinearHead.load(spark, folder)
    untrained_classifier = create_language_model_classifier(
        "fine-tuned", HashingEncoder, DESCRIPTIONS
    )
    with pytest.raises(PythonException, match="no output layer"):
        predictions(spark, untrained_classifier, "x")


def test_onnx_encoder_runs_on_spark_and_ignores_padding(spark, onnx_folder):
    classifier = EncoderClassifier(
        partial(OnnxEncoder, onnx_folder), ["flood", "lure", "other"]
    )
    text_df = make_text_df(spark, ["lure", "x " * 900 + "flood " * 300, None]).coalesce(
        1
    )
    short_row, long_row, null_row = classifier.transform(text_df).collect()
    assert short_row.probabilities == pytest.approx(
        {"flood": 0.5, "lure": sigmoid(1), "other": 0.5}
    )
    assert long_row.probabilities["flood"] == pytest.approx(sigmoid(0.25))
    assert null_row.prediction_confidence == 0.5


def test_onnx_entailment_model_encodes_premise_and_hypothesis(onnx_folder):
    model = OnnxEntailmentModel(onnx_folder, outputs=(1, 0), template="about {}")
    logits = model.logits(["lure lure", ""], ["flood", "lure"])
    assert np.allclose(logits, [[0.5, 0.25], [0.5, 0]])


def feed_accuracy(spark, data_dir, predictions_df):
    feed_df = spark.read.parquet(f"{data_dir}/report_feed.parquet")
    expected = rows(feed_df, "delivery_id", "category")
    predicted = rows(predictions_df, "delivery_id", "top_category")
    assert dict(predicted).keys() == dict(expected).keys()
    return len(predicted & expected) / len(expected)


def test_trained_head_classifies_holdout_and_new_reports(spark, data_dir, folder):
    scored_pdf = language_models.train_encoder_head(
        spark, data_dir, head_location=folder
    ).toPandas()
    assert micro_f1(scored_pdf.predicted, scored_pdf.actual) > 0.7
    predictions_df = language_models.encoder_classify(
        spark, data_dir, head_location=folder
    )
    assert feed_accuracy(spark, data_dir, predictions_df) > 0.75


@pytest.mark.parametrize(
    ("plan", "floor"),
    [
        (language_models.zero_shot_classify, 0.3),
        (language_models.encoder_classify, 0.2),
    ],
)
def test_untrained_baselines_beat_chance_accuracy(spark, data_dir, plan, floor):
    assert feed_accuracy(spark, data_dir, plan(spark, data_dir)) > floor


def test_encoder_classify_uses_logits_without_reading_stored_reports(
    spark, tiny_data_dir, tmp_path
):
    class ConstantDdosEncoder(HashingEncoder):
        def encode(self, windows):
            return np.tile([-9.0] * 7 + [9.0, -9.0, -9.0], (len(windows), 1))

    for name in ("report_feed", "categories"):
        shutil.copy(f"{tiny_data_dir}/{name}.parquet", tmp_path)
    (tmp_path / "threat_reports.parquet").write_text(
        "made up, and unreadable on purpose"
    )
    predictions_df = language_models.encoder_classify(
        spark, str(tmp_path), ConstantDdosEncoder
    )
    [row] = predictions_df.drop("delivery_id").distinct().collect()
    assert row == ("ddos", "ddos", pytest.approx(sigmoid(9)))


def test_windows_do_not_split_words(spark):
    classifier = create_language_model_classifier(
        "zero-shot", WordOverlapModel, DESCRIPTIONS
    )
    texts = [
        "x" * length + " password" for length in (1_014, 1_020, 1_023, 1_024, 3_000)
    ]
    scores = [
        row.probabilities["lure"] for row in predictions(spark, classifier, *texts)
    ]
    assert scores == pytest.approx([sigmoid(1)] * len(texts))


def test_classifier_exposes_type_and_model_name():
    onnx_classifier = EncoderClassifier(partial(OnnxEncoder, "models/v2"), ["apt"])
    assert (onnx_classifier.classifier_type, onnx_classifier.model_name) == (
        "transformer",
        "OnnxEncoder models/v2",
    )
    baseline = EncoderClassifier(HashingEncoder, ["apt"], model_name="floor")
    assert (baseline.classifier_type, baseline.describe()["model_name"]) == (
        "hashed_words",
        "floor",
    )


def test_invalid_logits_are_flagged_and_extreme_logits_give_finite_scores(spark):
    extreme_logits = [1e308, -1e308]
    records = [
        (1, "fine-tuned", [0.0, 800.0], None),
        (1, "fine-tuned", [0.0, 800.0], None),
        (2, "zero-shot", extreme_logits, extreme_logits[::-1]),
        (3, "zero-shot", [-9.0, -9.0], None),
        (4, "fine-tuned", [1.0, None], None),
        (5, "fine-tuned", [1.0, float("inf")], None),
        (6, "zero-shot", [1.0], [1.0]),
        (7, "Zero-Shot", [1.0, 2.0], [1.0, 2.0]),
    ]
    logits_df = make_df(spark, "model_logits", records)
    assert rows(logit_decisions(logits_df, ["a", "b"]).drop("model_mode")) == {
        (1, "ok", ("a", "b"), "b", 1.0),
        (2, "ok", ("a",), "a", 1.0),
        *((record_id, "bad_logits", None, None, None) for record_id in (3, 4, 5, 6)),
        (7, "bad_mode", None, None, None),
    }
    assert rows(softmax_scores(logits_df, ["a", "b"])) == {
        (2, "a", 1.0, True),
        (2, "b", 0.0, False),
        (3, "a", 0.5, True),
        (3, "b", 0.5, True),
    }


def test_embeddings_are_cached_in_bounded_partitions(spark, monkeypatch):
    records = [(text, [label]) for label, text in DESCRIPTIONS.items()] * 60
    train_df = make_df(spark, "text string, labels array<string>", records)
    expected = encoders.train_encoder_head(train_df, HashingEncoder, list(DESCRIPTIONS))
    monkeypatch.setattr(scaling, "TASK_BYTES", 100_000)
    partition_bytes = track_cached_partition_totals(
        monkeypatch, encoders, F.octet_length("values")
    )
    head = encoders.train_encoder_head(train_df, HashingEncoder, list(DESCRIPTIONS))
    assert sum(partition_bytes) == 120 * 768 * 4 and max(partition_bytes) < 100_000
    assert np.allclose(head.coefficients, expected.coefficients)
