"""Cleaning and indicator extraction for any table with a text column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.functions.arrays import value_counts
from threatlens.functions.iocs import extract_iocs, ioc_count, find_ioc_matches
from threatlens.functions.patterns import IOC_TYPES
from threatlens.functions.text import CleaningOptions, clean_text, token_count


def preprocess(
    df: DataFrame,
    text: Column | str = "text",
    options: CleaningOptions = CleaningOptions(),
    iocs: Column | None = None,
) -> DataFrame:
    """Add ``cleaned_text`` and its ``token_count``, plus the raw text's ``iocs`` and ``ioc_count``.

    Pass ``iocs`` to replace the default indicator extraction with a cheaper expression.
    """
    iocs = extract_iocs(text) if iocs is None else iocs
    cleaned = df.withColumns({"cleaned_text": clean_text(text, options), "iocs": iocs})
    n_tokens = token_count("cleaned_text", only_spaces=options.collapse_whitespace)
    return cleaned.withColumns(
        {"token_count": n_tokens, "ioc_count": ioc_count("iocs")}
    )


def extract_ioc_rows(
    df: DataFrame,
    keep_cols: Sequence[str],
    text: Column | str = "text",
    types: Sequence[str] = IOC_TYPES,
    fold_case: bool = False,
) -> DataFrame:
    """Return ``ioc_type``, ``ioc_value`` and ``n_hits`` per input row and distinct indicator.

    ``fold_case`` lowercases all values except URLs, whose paths are case-sensitive. Hits are
    counted within each row, so no shuffle is needed.
    """
    matches = F.col("matches")
    if fold_case:
        lowercased = F.transform(matches, lambda match: F.lower(match))
        matches = F.when(F.col("ioc_type") == "url", matches).otherwise(lowercased)
    return (
        df.select(
            *keep_cols,
            F.explode(find_ioc_matches(text, types)).alias("ioc_type", "matches")
        )
        .filter("size(matches) > 0")
        .select(
            *keep_cols,
            "ioc_type",
            F.inline(value_counts(matches)).alias("ioc_value", "n_hits")
        )
    )


def scan_pages(pages: DataFrame) -> DataFrame:
    """Extract indicators from the URLs and raw HTML of web pages, with page and hit counts."""
    return (
        extract_ioc_rows(pages, ["page_id"], F.concat_ws(" ", "url", "html"))
        .groupBy("ioc_type", "ioc_value")
        .agg(
            F.count("*").alias("n_pages"),
            F.sum("n_hits").alias("n_hits"),
            F.min("page_id").alias("first_page_id"),
        )
    )
