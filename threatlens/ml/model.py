"""Scoring, explanation and persistence for the trained TF-IDF classifier."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Model
from pyspark.ml.param.shared import HasInputCol
from pyspark.ml.util import DefaultParamsWriter, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.functions.arrays import string_array_literal
from threatlens.functions.labels import (
    margins_to_probabilities,
    positive_labels,
    prediction_columns,
)
from threatlens.ml import ngrams
from threatlens.ml.blocks import matrix_to_list_array
from threatlens.ml.features import Vocabulary, term_counts
from threatlens.ml.sparse import SparseRows
from threatlens.operators.scaling import (
    TEXT_DIGEST,
    collect_bounded,
    join_by_text,
    join_skewed,
    require_batch,
    text_digest,
)
from threatlens.sources.lookups import read_categories
from threatlens.sources.tables import Table
from threatlens.taxonomy import LINEAR_CLASSIFIER

INTERCEPT = "<intercept>"
MAX_BROADCAST_WEIGHTS = 10_000_000

_SETTINGS_SCHEMA = "categories array<string>, input_col string"


class NotTrainedError(RuntimeError):
    """Raised when using a model that has not been trained or saved."""


class _Scorer:
    """Scores texts within a task, holding all or a subset of the model's terms as arrays."""

    def __init__(self, terms: pa.Table, intercepts: np.ndarray):
        self.vocabulary = Vocabulary(terms)
        self.intercepts = intercepts
        weights = pc.list_flatten(self.vocabulary.table["weights"]).to_numpy()
        self.weights = np.asfortranarray(weights.reshape(-1, len(intercepts)))

    def margins(self, texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            self.vocabulary.vectorize(texts) @ self.weights + self.intercepts
        )

    def reasons(self, texts: pa.Array, n_terms: int, categories: pa.Array) -> pa.Array:
        vectors = self.vocabulary.vectorize(texts)
        probabilities = (
            np.clip(vectors @ self.weights + self.intercepts, -1, 1) + 1
        ) / 2
        top_labels = probabilities.argmax(axis=1)[vectors.rows]
        contributions = vectors.values * self.weights[vectors.columns, top_labels]
        # The sort is stable and entries are already in term order, so ties are broken by term.
        order = np.lexsort((-contributions, vectors.rows))
        ranks = np.arange(1, len(order) + 1) - vectors.offsets[vectors.rows]
        is_top_term = (ranks <= n_terms) & (contributions[order] > 0)
        indices = order[is_top_term]
        top_contributions = SparseRows.from_entries(
            vectors.rows[indices],
            vectors.columns[indices],
            contributions[indices],
            vectors.shape,
        )
        return top_contributions.to_lists(
            place=ranks[is_top_term].astype(np.int32),
            top_category=categories.take(top_labels[indices]),
            term=self.vocabulary.terms.take(top_contributions.columns),
            contribution=top_contributions.values,
        )


class _StageWriter(MLWriter):
    """Saves a model along with the metadata that ``PipelineModel`` needs to load it."""

    def __init__(self, model: "TfidfModel"):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.save(path)


class TfidfModel(Model, HasInputCol, MLWritable):
    """One linear model per category over TF-IDF vectors.

    ``terms`` has the columns ``term``, ``idf`` and ``weights`` (ordered like ``categories``). The
    ``<intercept>`` term holds the intercepts. A model with at most ``max_broadcast_weights``
    weights is broadcast, so scoring needs no shuffle. A larger model stays distributed, and each
    text is joined to the terms it contains.
    """

    classifier_type = LINEAR_CLASSIFIER

    def __init__(
        self,
        terms: DataFrame,
        categories: Sequence[str],
        inputCol: str = "text",
        max_broadcast_weights: int = MAX_BROADCAST_WEIGHTS,
    ):
        super().__init__()
        self._set(inputCol=inputCol)
        self.terms = terms.select("term", "idf", "weights")
        self.categories = list(categories)
        table = collect_bounded(
            self.terms, max_broadcast_weights // len(self.categories)
        )
        if table is None:
            self._broadcast = None
            table = self.terms.filter(F.col("term") == INTERCEPT).limit(1).toArrow()
        else:
            self._broadcast = terms.sparkSession.sparkContext.broadcast(table)
        intercept_row = table.filter(pc.field("term") == INTERCEPT)
        self._intercepts = pc.list_flatten(intercept_row["weights"]).to_numpy()
        if len(self._intercepts) != len(self.categories):
            raise NotTrainedError(
                f"The model lacks a row {INTERCEPT} with a weight per category."
            )

    @classmethod
    def is_saved(cls, spark: SparkSession, location: str) -> bool:
        return Table(spark, location, "model_terms").is_written()

    @classmethod
    def load(cls, location: str, spark: SparkSession | None = None) -> "TfidfModel":
        """Load a saved model.

        If ``model_settings`` is missing, fall back to the ``categories`` table in ``location``.
        """
        spark = spark or SparkSession.active()
        if not cls.is_saved(spark, location):
            raise NotTrainedError(
                f"There is no saved model in {location}; train one first."
            )
        terms = Table(spark, location, "model_terms").read()
        settings = Table(spark, location, "model_settings", _SETTINGS_SCHEMA)
        if settings.is_written():
            return cls(terms, *settings.read().first())
        return cls(terms, read_categories(spark, location))

    def save(self, location: str) -> None:
        """Write ``model_settings`` and ``model_terms``. The save is complete once both exist."""
        spark = self.terms.sparkSession
        settings = {
            "categories": string_array_literal(self.categories),
            "input_col": F.lit(self.getInputCol()),
        }
        settings_df = spark.range(0, 1, 1, 1).withColumns(settings)
        Table(spark, location, "model_settings", _SETTINGS_SCHEMA).replace(settings_df)
        Table(spark, location, "model_terms").replace(self.terms)

    def describe(self) -> dict[str, object]:
        """Return the model settings for logs and run metadata."""
        return {"model_name": self.classifier_type, "categories": self.categories}

    def write(self) -> MLWriter:
        return _StageWriter(self)

    def with_margins(self, df: DataFrame) -> DataFrame:
        """Add ``margins`` in category order. Texts with no vocabulary terms get the intercepts."""
        return self._apply(df, "margins", "array<double>", _Scorer.margins)

    def with_reasons(self, df: DataFrame, n_terms: int = 5) -> DataFrame:
        """Add ``reasons``, the terms that contribute most to each text's top category."""
        categories = pa.array(self.categories)
        data_type = "array<struct<place:int,top_category:string,term:string,contribution:double>>"

        def explain(scorer: _Scorer, texts: pa.Array) -> pa.Array:
            return scorer.reasons(texts, n_terms, categories)

        return self._apply(df, "reasons", data_type, explain)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.with_margins(dataset).withColumn(
            "_scores", margins_to_probabilities("margins")
        )
        labels = positive_labels("margins", self.categories)
        predictions = prediction_columns(labels, F.col("_scores"), self.categories)
        return scored_df.withColumns(predictions).drop("margins", "_scores")

    def _apply(
        self,
        df: DataFrame,
        output_col: str,
        data_type: str,
        score_fn: Callable[[_Scorer, pa.Array], pa.Array],
    ) -> DataFrame:
        require_batch(df)
        text_col = self.getInputCol()
        intercepts = self._intercepts
        broadcast = self._broadcast

        def score(texts: pa.Array, terms: pa.Table) -> pa.Array:
            scorer = _Scorer(terms, intercepts)
            return ngrams.map_slices(lambda chunk: score_fn(scorer, chunk), texts)

        def score_broadcast(texts: pa.Array) -> pa.Array:
            return score(texts, broadcast.value)

        def score_joined(texts: pa.Array, joined_terms: pa.Array) -> pa.Array:
            terms = pa.Table.from_struct_array(joined_terms.flatten())
            unique_indices = pc.index_in(
                pc.unique(terms["term"]), value_set=terms["term"]
            )
            return score(texts, terms.take(unique_indices))

        if broadcast is not None:
            return df.withColumn(
                output_col, F.arrow_udf(score_broadcast, data_type)(text_col)
            )
        text_terms = term_counts(text_col, self._ngram_range())["term"]
        exploded_df = df.select(text_digest(text_col), F.explode(text_terms))
        matched_df = join_skewed(
            exploded_df.toDF(TEXT_DIGEST, "term"), self.terms, "term"
        )
        terms_agg = F.collect_set(F.struct(*self.terms.columns)).alias("_terms")
        joined_df = join_by_text(
            df, text_col, matched_df.groupBy(TEXT_DIGEST).agg(terms_agg)
        )
        scored_df = joined_df.withColumn(
            output_col, F.arrow_udf(score_joined, data_type)(text_col, "_terms")
        )
        return scored_df.drop("_terms")

    def _ngram_range(self) -> tuple[int, int]:
        return 1, self.terms.agg(F.max(F.size(F.split("term", " ")))).first()[0]
