"""Text cleaning, IOC extraction and entity extraction for feed deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.functions.text import (
    CleaningOptions,
    clean_text,
    strip_special_chars,
    token_count,
)
from threatlens.operators import entities
from threatlens.operators.preprocess import extract_ioc_rows, preprocess, scan_pages
from threatlens.operators.scaling import repartition_if_small
from threatlens.plans.common import read_delivery_texts
from threatlens.sources.lookups import read_dictionary
from threatlens.sources.tables import read_table
from threatlens.taxonomy import ALL_SUBTYPES, IOC_SUBTYPES, NAME_SUBTYPES, TECHNIQUE

_MENTION_COLUMNS = [
    "delivery_id",
    "entity_subtype",
    "start_pos",
    "end_pos",
    "entity_value",
]


def preprocess_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each delivery's text, preserving IOC case, and count its tokens and IOCs."""
    cleaned = preprocess(read_delivery_texts(spark, data_dir))
    return cleaned.select("delivery_id", "cleaned_text", "token_count", "ioc_count")


def clean_text_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each delivery's text with URLs masked, and add a version without special characters."""
    return (
        read_delivery_texts(spark, data_dir)
        .select(
            "delivery_id",
            clean_text("text", CleaningOptions(mask_urls=True)).alias("masked_text"),
        )
        .withColumn("stripped_text", F.trim(strip_special_chars("masked_text")))
        .withColumn("token_count", token_count("stripped_text", only_spaces=True))
    )


def extract_iocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct IOCs of all ten types from each delivery, with match counts."""
    return extract_ioc_rows(read_delivery_texts(spark, data_dir), ["delivery_id"])


def scan_pages_for_iocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract IOCs from the raw web pages and count the pages containing each one."""
    return scan_pages(repartition_if_small(read_table(spark, data_dir, "pages")))


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract mentions of all four entity groups from each delivery in a single scan."""
    return _extract_feed_mentions(spark, data_dir, ALL_SUBTYPES)


def name_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract mentions of known actors and malware families, with their positions."""
    return _extract_feed_mentions(spark, data_dir, NAME_SUBTYPES).select(
        *_MENTION_COLUMNS
    )


def ioc_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each CVE ID, IP address, SHA-256, MD5, domain and email address with its position."""
    return _extract_feed_mentions(spark, data_dir, IOC_SUBTYPES).select(
        *_MENTION_COLUMNS
    )


def technique_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ATT&CK technique IDs, with their positions and catalog names."""
    technique_id = F.substring_index("entity_value", " ", 1).alias("technique_id")
    mentions = _extract_feed_mentions(spark, data_dir, [TECHNIQUE])
    return mentions.select(
        "delivery_id", "start_pos", "end_pos", technique_id, "entity_value"
    )


def entity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct actors, malware, techniques and IOCs in each delivery."""
    annotated = read_dictionary(spark, data_dir).with_mentions(
        read_delivery_texts(spark, data_dir)
    )
    summary = entities.entity_summary(annotated, ["delivery_id"])
    return summary.withColumn("entity_values", F.array_join("entity_values", ", "))


def _extract_feed_mentions(
    spark: SparkSession, data_dir: str, subtypes: Sequence[str]
) -> DataFrame:
    texts = read_delivery_texts(spark, data_dir)
    annotated = read_dictionary(spark, data_dir).with_mentions(texts, subtypes=subtypes)
    return entities.explode_mentions(annotated, ["delivery_id"])
