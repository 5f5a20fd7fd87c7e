"""Lookup tables that configure extraction and classification."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import SparkSession

from threatlens.operators.entities import EntityDictionary
from threatlens.operators.scaling import collect_bounded
from threatlens.sources.tables import Table, read_table
from threatlens.taxonomy import CATEGORY_DESCRIPTIONS

MAX_CATEGORIES = 1_000


def read_dictionary(spark: SparkSession, root: str) -> EntityDictionary:
    """Load the entity dictionary from the ``entity_names`` and ``techniques`` tables."""
    return EntityDictionary(
        read_table(spark, root, "entity_names"), read_table(spark, root, "techniques")
    )


def read_category_descriptions(spark: SparkSession, root: str) -> dict[str, str]:
    """Return a mapping of category to description, ordered by ``label_index``."""
    categories = collect_bounded(read_table(spark, root, "categories"), MAX_CATEGORIES)
    if categories is None:
        raise ValueError(f"A classifier supports at most {MAX_CATEGORIES} categories.")
    return {
        row["category"]: row["description"]
        for row in categories.sort_by("label_index").to_pylist()
    }


def read_categories(spark: SparkSession, root: str) -> list[str]:
    """Return the category names, ordered by ``label_index``."""
    return list(read_category_descriptions(spark, root))


def write_categories(
    spark: SparkSession, root: str, descriptions: Mapping[str, str]
) -> None:
    """Overwrite the ``categories`` table, indexing labels in the order of ``descriptions``."""
    rows = [
        {"category": category, "label_index": index, "description": description}
        for index, (category, description) in enumerate(descriptions.items())
    ]
    table = Table(spark, root, "categories")
    table.replace(spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1))


def create_starter_lookups(spark: SparkSession, root: str) -> None:
    """Seed any lookup tables missing from ``root`` with the built-in entries."""
    defaults = EntityDictionary.well_known(spark)
    for name, df in (
        ("entity_names", defaults.names),
        ("techniques", defaults.techniques),
    ):
        table = Table(spark, root, name)
        if not table.is_written():
            table.replace(df.coalesce(1))
    if not Table(spark, root, "categories").is_written():
        write_categories(spark, root, CATEGORY_DESCRIPTIONS)
