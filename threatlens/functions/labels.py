"""Column functions for label arrays, score vectors in category order, and label prediction."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatlens.functions.arrays import let, string_array_literal
from threatlens.taxonomy import NO_LABEL


def has_label(labels: Column | str, category: Column | str) -> Column:
    """Check whether ``labels`` contains this exact category. A null array gives false, not null."""
    return F.nvl(F.array_contains(labels, category), F.lit(False))


def binarize_labels(labels: Column | str, categories: Sequence[str]) -> Column:
    """Multi-hot encode labels as one 0 or 1 per category, ignoring unknown labels and nulls."""
    return F.transform(
        string_array_literal(categories),
        lambda name: has_label(labels, name).cast("int"),
    )


def flags_to_labels(flags: Column, categories: Sequence[str]) -> Column:
    """Return the categories whose flag is true or 1. This is the inverse of ``binarize_labels``."""
    return F.array_compact(
        F.zip_with(
            flags,
            string_array_literal(categories),
            lambda flag, name: F.when(flag.cast("boolean"), name),
        )
    )


def known_labels(labels: Column | str, categories: Sequence[str]) -> Column:
    """Return the categories present in ``labels``, deduplicated and in category order."""
    return F.filter(
        string_array_literal(categories), lambda name: has_label(labels, name)
    )


def is_score_vector(values: Column | str, size: int) -> Column:
    """Check whether an array consists of exactly ``size`` finite numbers."""
    all_finite = F.forall(values, lambda value: F.abs(value) < float("inf"))
    return F.nvl((F.size(values) == size) & all_finite, F.lit(False))


def margins_to_probabilities(margins: Column | str) -> Column:
    """Convert modified Huber margins to probability estimates, which need not sum to 1."""
    return F.transform(
        margins, lambda m: (F.greatest(F.least(m, F.lit(1.0)), F.lit(-1.0)) + 1) / 2
    )


def sigmoid(logits: Column | str) -> Column:
    """Apply the sigmoid element-wise, giving an independent score from 0 to 1 per logit."""
    return F.transform(logits, lambda logit: 1 / (1 + F.exp(-logit)))


def softmax(logits: Column | str) -> Column:
    """Convert logits to scores that sum to 1, subtracting the maximum first to avoid overflow."""

    def normalize(weights: Column) -> Column:
        total = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
        return let(
            total, lambda divisor: F.transform(weights, lambda weight: weight / divisor)
        )

    weights = let(
        F.array_max(logits),
        lambda max_logit: F.transform(logits, lambda x: F.exp(x - max_logit)),
    )
    return let(weights, normalize)


def top_category(scores: Column, categories: Sequence[str]) -> Column:
    """Return the highest-scoring category, breaking ties by category order."""
    position = F.array_position(scores, F.array_max(scores))
    return F.element_at(string_array_literal(categories), position.cast("int"))


def rank_categories(scores: Column, categories: Sequence[str]) -> Column:
    """Sort all categories by descending score, breaking ties by category order."""
    sort_keys = F.transform(
        scores, lambda score, i: F.struct((-score).alias("loss"), i.alias("i"))
    )
    return F.transform(
        F.sort_array(sort_keys),
        lambda key: F.get(string_array_literal(categories), key["i"]),
    )


def positive_labels(margins: Column | str, categories: Sequence[str]) -> Column:
    """Return the categories with a margin above 0, falling back to ``unknown`` if there are none."""
    positive = flags_to_labels(
        F.transform(margins, lambda margin: margin > 0), categories
    )
    return _default_if_empty(positive, F.lit(NO_LABEL))


def threshold_labels(
    scores: Column,
    categories: Sequence[str],
    threshold: float,
    best_first: bool = False,
) -> Column:
    """Return the categories scoring at least ``threshold``, or the top category if none does."""
    selected = flags_to_labels(
        F.transform(scores, lambda score: score >= threshold), categories
    )
    if best_first:
        selected = F.slice(rank_categories(scores, categories), 1, F.size(selected))
    return _default_if_empty(selected, top_category(scores, categories))


def prediction_columns(
    labels: Column, scores: Column, categories: Sequence[str]
) -> dict[str, Column]:
    """Build the four output columns shared by all classifiers."""
    return {
        "predicted_labels": labels,
        "probabilities": F.map_from_arrays(string_array_literal(categories), scores),
        "top_category": top_category(scores, categories),
        "prediction_confidence": F.array_max(scores),
    }


def _default_if_empty(labels: Column, fallback: Column) -> Column:
    return let(
        labels, lambda arr: F.when(F.size(arr) > 0, arr).otherwise(F.array(fallback))
    )
