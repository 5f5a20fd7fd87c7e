"""Test data builders. All reports, names and indicators are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threatlens.schemas import TABLE_SCHEMAS
from threatlens.taxonomy import SUBTYPE_TO_GROUP, IOC_GROUP

# One day before the daylight saving time transition in the test session's time zone.
START = datetime(2025, 3, 8)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from tuples or partial dicts, given a DDL schema or a table name."""
    struct = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_text_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "id int, text string", enumerate(texts))


def time_after_start(hours: float = 0, microseconds: int = 0) -> datetime:
    return START + timedelta(hours=hours, microseconds=microseconds)


def make_delivery(delivery_id: int, report_id: str | None, **fields: object) -> dict:
    defaults = {
        "received_at": time_after_start(delivery_id),
        "timestamp": "2025-03-01T10:00:00",
    }
    return {"delivery_id": delivery_id, "report_id": report_id, **defaults, **fields}


def make_mentions_df(
    spark: SparkSession, rows: Iterable[tuple[str | None, str, str]]
) -> DataFrame:
    """Build an ``extracted_entities`` DataFrame from (report id, subtype, value) tuples."""
    records = [
        {
            "id": mention_id,
            "run_id": "run-1",
            "report_id": report_id,
            "entity_type": SUBTYPE_TO_GROUP.get(subtype, IOC_GROUP),
            "entity_subtype": subtype,
            "entity_value": value,
        }
        for mention_id, (report_id, subtype, value) in enumerate(rows)
    ]
    return make_df(spark, "extracted_entities", records)


def bundle(fetch_id: int, *objects: object, at: datetime = START) -> tuple:
    return fetch_id, at, json.dumps({"type": "bundle", "objects": list(objects)})


def make_stix_object(
    object_id: str, object_type: str, day: int | None = 1, **fields: object
) -> dict:
    modified = {"modified": f"2025-01-{day:02d}T00:00:00.000Z"} if day else {}
    return {"id": object_id, "type": object_type, **modified, **fields}


def make_domain_indicator(object_id: str, domain: str, **fields: object) -> dict:
    pattern = f"[domain-name:value = '{domain}']"
    return make_stix_object(object_id, "indicator", pattern=pattern, **fields)
