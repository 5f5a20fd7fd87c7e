"""Batch inference with user-supplied language models.

A model is passed as a loader function, which each Python worker calls once. Texts that exceed the
model's input limit are split into windows that are all scored, so long reports are not truncated.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import predict_batch_udf
from pyspark.ml.param.shared import HasInputCol, HasThreshold
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from threatlens.functions.arrays import let
from threatlens.functions.labels import (
    binarize_labels,
    prediction_columns,
    sigmoid,
    softmax,
    threshold_labels,
)
from threatlens.ml.blocks import (
    BLOCK_SCHEMA,
    matrix_to_list_array,
    to_matrix,
    pack_block,
)
from threatlens.ml.linear import Objective, fit_linear_models, logistic
from threatlens.ml.logits import FINE_TUNED, THRESHOLDS, ZERO_SHOT, model_settings
from threatlens.ml.model import NotTrainedError
from threatlens.operators.scaling import repartition_by_size
from threatlens.session import cached, checkpoint
from threatlens.sources.tables import Table
from threatlens.taxonomy import TRANSFORMER_CLASSIFIER

BATCH_SIZE = 16
WINDOW_CHARACTERS = 1_024
WINDOW_TOKENS = 512
_TEXTS_PER_CALL = 1_024
# Partitions are sized before the model is loaded, so assume embeddings of about 1,000 dimensions.
_EMBEDDING_BYTES = 4_096
_WINDOW = re.compile(
    rf".{{1,{WINDOW_CHARACTERS}}}(?:(?<=\s)|(?!\S))|.{{{WINDOW_CHARACTERS}}}", re.DOTALL
)


class EntailmentModel(Protocol):
    """A natural language inference (NLI) model."""

    def logits(self, premises: Sequence[str], hypotheses: Sequence[str]) -> np.ndarray:
        """Return one row of (entailment, contradiction) logits per premise-hypothesis pair."""


class Encoder(Protocol):
    """A tokenizer paired with a network that maps token IDs to a vector."""

    def windows(self, text: str, max_tokens: int) -> list[list[int]]:
        """Tokenize the full text into one or more windows of at most ``max_tokens`` token IDs."""

    def encode(self, windows: Sequence[list[int]]) -> np.ndarray:
        """Return one embedding per window, or logits if the network has a classification head."""


class LinearHead:
    """A linear classification head with one row per category: weights, then the intercept."""

    SCHEMA = "category string, label_index int, intercept double, weights array<double>"

    def __init__(self, categories: Sequence[str], coefficients: np.ndarray):
        self.categories = list(categories)
        self.coefficients = coefficients

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "LinearHead":
        table = Table(spark, location, "encoder_head", cls.SCHEMA)
        if not table.is_written():
            raise NotTrainedError(
                f"There is no saved output layer in {location}; train one first."
            )
        rows = table.read().toArrow().sort_by("label_index")
        weights = to_matrix(rows["weights"].combine_chunks())
        return cls(
            rows["category"].to_pylist(), np.column_stack([weights, rows["intercept"]])
        )

    @classmethod
    def from_descriptions(
        cls, encoder: Encoder, descriptions: Mapping[str, str]
    ) -> "LinearHead":
        """Build an untrained head that scores texts by similarity to each category description."""
        prototypes = _embed(encoder, [text or "" for text in descriptions.values()])
        return cls(
            list(descriptions),
            np.column_stack([2 * prototypes, -np.sum(prototypes**2, axis=1)]),
        )

    def save(self, spark: SparkSession, location: str) -> None:
        columns = {
            "category": self.categories,
            "label_index": np.arange(len(self.categories), dtype=np.int32),
            "intercept": self.coefficients[:, -1],
            "weights": matrix_to_list_array(self.coefficients[:, :-1]),
        }
        df = spark.createDataFrame(pa.table(columns)).coalesce(1)
        Table(spark, location, "encoder_head", self.SCHEMA).replace(df)

    def logits(self, embeddings: np.ndarray) -> np.ndarray:
        """Return one logit per category. A head fitted on no examples returns its intercepts."""
        weights = self.coefficients[:, :-1]
        intercepts = self.coefficients[:, -1]
        if weights.size == 0:
            return np.tile(intercepts, (len(embeddings), 1))
        return embeddings @ weights.T + intercepts


class _LanguageModelClassifier(Transformer, HasInputCol, HasThreshold):
    """Assigns every category that meets the threshold, falling back to the top-scoring one.

    Predictions are tagged with the loader's ``classifier_type``, which defaults to
    ``TRANSFORMER_CLASSIFIER``. ``model_name`` defaults to the loader's name and arguments.
    """

    mode: str

    def __init__(
        self,
        load_model: Callable,
        categories: Sequence[str],
        threshold: float | None,
        inputCol: str,
        model_name: str | None,
    ):
        super().__init__()
        loader = partial(load_model)
        loader_args = [*loader.args, *loader.keywords.values()]
        loader_name = getattr(loader.func, "__name__", type(loader.func).__name__)
        self.load_model = load_model
        self.model_name = model_name or " ".join([loader_name, *map(str, loader_args)])
        self.classifier_type = getattr(
            loader.func, "classifier_type", TRANSFORMER_CLASSIFIER
        )
        self.categories = list(categories)
        self._setDefault(threshold=THRESHOLDS[self.mode])
        self._set(inputCol=inputCol)
        if threshold is not None:
            self._set(threshold=threshold)

    def describe(self) -> dict[str, object]:
        """Return the model settings for logs and run metadata."""
        return model_settings(
            self.model_name, self.mode, self.categories, self.getThreshold()
        )

    def _scores(self, text: Column) -> Column:
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text = F.coalesce(self.getInputCol(), F.lit(""))
        scores = F.col("_scores")
        best_first = self.mode == ZERO_SHOT
        labels = threshold_labels(
            scores, self.categories, self.getThreshold(), best_first
        )
        return (
            dataset.withColumn("_scores", self._scores(text))
            .withColumns(prediction_columns(labels, scores, self.categories))
            .drop("_scores")
        )


class ZeroShotClassifier(_LanguageModelClassifier):
    """Scores how strongly a text entails each category description. Requires no training.

    Each category's logit is max-pooled over the text's windows. Scores are independent with
    ``multi_label`` and sum to 1 otherwise. Labels are sorted by descending score.
    """

    mode = ZERO_SHOT

    def __init__(
        self,
        load_model: Callable[[], EntailmentModel],
        descriptions: Mapping[str, str],
        multi_label: bool = True,
        threshold: float | None = None,
        inputCol: str = "text",
        model_name: str | None = None,
    ):
        super().__init__(
            load_model, list(descriptions), threshold, inputCol, model_name
        )
        self.hypotheses = list(descriptions.values())
        self.multi_label = multi_label

    def _scores(self, text: Column) -> Column:
        hypotheses = self.hypotheses
        multi_label = self.multi_label

        def predict_logits(model: EntailmentModel, texts: Sequence[str]) -> np.ndarray:
            windows = [_split_character_windows(doc) for doc in texts]
            pairs = [
                (premise, hyp)
                for premises in windows
                for premise in premises
                for hyp in hypotheses
            ]
            logits = _run_in_batches(lambda batch: model.logits(*zip(*batch)), pairs)
            pair_logits = logits[:, 0] - logits[:, 1] if multi_label else logits[:, 0]
            return np.maximum.reduceat(
                pair_logits.reshape(-1, len(hypotheses)), _starts(windows)
            )

        logits = _make_model_udf(self.load_model, predict_logits)(text)
        return sigmoid(logits) if multi_label else let(logits, softmax)


class EncoderClassifier(_LanguageModelClassifier):
    """Scores texts with a fine-tuned encoder, averaging its output over each text's windows.

    If no ``head`` is given, the encoder itself must output one logit per category.
    """

    mode = FINE_TUNED

    def __init__(
        self,
        load_model: Callable[[], Encoder],
        categories: Sequence[str],
        head: LinearHead | None = None,
        threshold: float | None = None,
        inputCol: str = "text",
        model_name: str | None = None,
    ):
        super().__init__(load_model, categories, threshold, inputCol, model_name)
        if head is not None and head.categories != self.categories:
            raise ValueError("The output layer was trained for other categories.")
        self.head = head

    def _scores(self, text: Column) -> Column:
        head = self.head
        n_categories = len(self.categories)

        def predict_logits(encoder: Encoder, texts: Sequence[str]) -> np.ndarray:
            output = _embed(encoder, texts)
            if head is None and output.shape[1] != n_categories:
                raise NotTrainedError(
                    "The encoder has no output layer; see train_encoder_head."
                )
            return output if head is None else head.logits(output)

        return sigmoid(_make_model_udf(self.load_model, predict_logits)(text))


def create_language_model_classifier(
    mode: str, load_model: Callable, descriptions: Mapping[str, str], **kwargs: object
) -> ZeroShotClassifier | EncoderClassifier:
    """Create the classifier for the configured ``mode``."""
    if mode == ZERO_SHOT:
        return ZeroShotClassifier(load_model, descriptions, **kwargs)
    if mode == FINE_TUNED:
        return EncoderClassifier(load_model, list(descriptions), **kwargs)
    raise ValueError(f"The mode must be {ZERO_SHOT!r} or {FINE_TUNED!r}, not {mode!r}.")


def train_encoder_head(
    dataset: DataFrame,
    load_model: Callable[[], Encoder],
    categories: Sequence[str],
    text: str = "text",
    labels: str = "labels",
    objective: Objective = Objective(loss=logistic),
) -> LinearHead:
    """Fit a classification head on the embeddings of a frozen encoder.

    Embeddings are expensive to compute, so they are checkpointed to avoid recomputation.
    """

    def embed_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_model()
        for batch in batches:
            for start in range(0, len(batch), _TEXTS_PER_CALL):
                chunk = batch.slice(start, _TEXTS_PER_CALL)
                yield pack_block(
                    0,
                    _embed(encoder, chunk["text"].to_pylist()),
                    to_matrix(chunk["targets"]),
                )

    train_df = dataset.select(
        F.coalesce(text, F.lit("")).alias("text"),
        binarize_labels(labels, categories).alias("targets"),
    )
    train_df = repartition_by_size(
        train_df, F.octet_length("text").cast("long") + _EMBEDDING_BYTES
    )
    with cached(
        checkpoint(train_df.mapInArrow(embed_partition, BLOCK_SCHEMA))
    ) as blocks:
        embedding_dim = blocks.agg(F.max("width")).first()[0] or 0
        [coefficients] = fit_linear_models(
            blocks, [embedding_dim], len(categories), objective
        )
    return LinearHead(categories, coefficients)


def _make_model_udf(
    load_model: Callable, predict: Callable[..., np.ndarray]
) -> Callable[..., Column]:
    """Create a batch inference UDF that maps each text to its row of ``predict(model, texts)``."""

    def make_predict_fn() -> Callable[[np.ndarray], np.ndarray]:
        model = load_model()
        return lambda texts: predict(model, texts.tolist()).astype(np.float64)

    return_type = ArrayType(DoubleType())
    return predict_batch_udf(
        make_predict_fn, return_type=return_type, batch_size=_TEXTS_PER_CALL
    )


def _embed(encoder: Encoder, texts: Sequence[str]) -> np.ndarray:
    """Return the length-weighted mean of the encoder output over each text's windows."""
    windows = [encoder.windows(text, WINDOW_TOKENS) for text in texts]
    flat_windows = [window for text_windows in windows for window in text_windows]
    lengths = np.array([[max(len(window), 1)] for window in flat_windows])
    # Batch windows of similar length together to minimize padding.
    order = np.argsort(lengths[:, 0])
    outputs = _run_in_batches(encoder.encode, [flat_windows[i] for i in order])[
        np.argsort(order)
    ]
    offsets = _starts(windows)
    return np.add.reduceat(outputs * lengths, offsets) / np.add.reduceat(
        lengths, offsets
    )


def _split_character_windows(text: str) -> list[str]:
    """Split text into windows at whitespace, breaking a word only if it exceeds the window size."""
    return _WINDOW.findall(text) or [""]


def _starts(windows: Sequence[Sequence]) -> np.ndarray:
    return np.cumsum([0, *map(len, windows[:-1])])


def _run_in_batches(
    run: Callable[[Sequence], np.ndarray], inputs: Sequence
) -> np.ndarray:
    offsets = range(0, len(inputs), BATCH_SIZE)
    return np.concatenate(
        [run(inputs[start : start + BATCH_SIZE]) for start in offsets]
    )
