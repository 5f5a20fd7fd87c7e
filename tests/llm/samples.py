"""Synthetic texts and DataFrames for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "Two words",
    "É é\x00\x1c\x85   😀 İ ẞ 漢字",
    "line\r\nline\r\nline\n \n \n#*$%&|<>",
]

# The operators' intermediate and output column names, plus two names that need quoting.
CONFLICTING_COLUMNS = (
    "row key digest weight node number list count word words start size id blank shingle "
    "signature component score kept n_words n_tokens n_bytes removed lang_pred token_ids a.b c`d"
).split()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_clashing_columns(table: DataFrame) -> DataFrame:
    return table.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    )


def assert_columns_preserved(
    result_df: DataFrame, rows: list, *replaced_columns: str
) -> None:
    """Assert that each conflicting column appears once and only ``replaced_columns`` changed."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    for name in CONFLICTING_COLUMNS:
        assert {row[name] == "mine" for row in rows} == {
            name not in replaced_columns
        }, name


def generate_random_text(
    rng: random.Random, n_words: int, letters: str = "abcdefghijklmnoprstué"
) -> str:
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = generate_random_text(rng, 1)
    return " ".join(words)


def make_text_generator(seed: int, letters: str):
    """Return a text generator for a synthetic language whose word frequencies follow Zipf's law."""
    rng = random.Random(seed)
    vocabulary = generate_random_text(rng, 300, letters).split()
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return lambda n_words: " ".join(rng.choices(vocabulary, weights, k=n_words))
