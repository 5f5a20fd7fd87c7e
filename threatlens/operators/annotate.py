"""Single-pass text annotation: preprocessing, entity extraction and classification."""

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.functions.labels import rank_categories
from threatlens.functions.mentions import (
    extract_iocs_using_mentions,
    summarize_mentions,
)
from threatlens.operators.entities import EntityDictionary
from threatlens.operators.preprocess import preprocess
from threatlens.operators.scaling import repartition_if_small


def annotate(
    df: DataFrame, dictionary: EntityDictionary, text_col: str = "text"
) -> DataFrame:
    """Add the cleaned text, the indicators, their counts and all ``mentions``."""
    mentions_df = dictionary.with_mentions(repartition_if_small(df), text_col)
    return preprocess(
        mentions_df, text_col, iocs=extract_iocs_using_mentions(text_col, "mentions")
    )


def analyze(
    df: DataFrame,
    dictionary: EntityDictionary,
    model: Transformer,
    text_col: str = "text",
) -> DataFrame:
    """Add each text's distinct ``entities`` and ``iocs``, prediction and category ``ranking``."""
    mentions_df = dictionary.with_mentions(repartition_if_small(df), text_col)
    output_cols = {
        "entities": summarize_mentions(F.col("mentions")),
        "iocs": extract_iocs_using_mentions(text_col, "mentions"),
        "ranking": rank_categories(F.map_values("probabilities"), model.categories),
    }
    return (
        model.transform(mentions_df, {model.inputCol: text_col})
        .withColumns(output_cols)
        .drop("mentions")
    )
