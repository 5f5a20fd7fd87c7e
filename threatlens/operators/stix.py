"""Parse STIX 2.1 bundles into tables of objects, indicators and relationships."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.functions.arrays import typed_literal
from threatlens.functions.times import parse_stix_time
from threatlens.operators.json_records import (
    BOOLEAN,
    TEXT,
    RecordListParser,
    list_of,
    record_of,
)
from threatlens.operators.scaling import (
    join_skewed,
    repartition_if_small,
    top_n_per_group,
)
from threatlens.session import checkpoint

# Shared schema for all object types. Fields that do not apply to a type are null.
OBJECT_SCHEMA = (
    "object_id string, object_type string, name string, description string, "
    "created_by_ref string, created timestamp_ntz, modified timestamp_ntz, "
    "subtypes array<string>, identity_class string, sophistication string, resource_level string, "
    "primary_motivation string, is_family boolean, first_seen timestamp_ntz, goals array<string>, "
    "technique_id string, pattern string, pattern_type string, valid_from timestamp_ntz, "
    "relationship_type string, source_ref string, target_ref string, fetch_id bigint, position int"
)
_TEXT_FIELDS = (
    "name",
    "description",
    "created_by_ref",
    "identity_class",
    "sophistication",
    "resource_level",
    "primary_motivation",
    "pattern",
    "pattern_type",
    "relationship_type",
    "source_ref",
    "target_ref",
)
_TIME_FIELDS = ("created", "modified", "first_seen", "valid_from")
_SUBTYPE_FIELDS = ("threat_actor_types", "malware_types", "indicator_types")
_FIELDS = {
    **dict.fromkeys(("id", "type", *_TEXT_FIELDS, *_TIME_FIELDS), TEXT),
    **dict.fromkeys((*_SUBTYPE_FIELDS, "goals"), list_of(TEXT)),
    "is_family": BOOLEAN,
    "external_references": list_of(
        record_of({"source_name": TEXT, "external_id": TEXT})
    ),
}

# The current version of an object sorts highest by these columns; nulls sort lowest.
VERSION_ORDER = ("modified", "fetch_id", "position")
IS_USABLE = "object_id IS NOT NULL AND object_type IS NOT NULL"
IS_EDGE = "object_type = 'relationship'"

# Maps object paths to IOC types for the patterns that can be matched against reports.
PATTERN_TYPES = {
    "ipv4-addr:value": "ipv4",
    "domain-name:value": "domain",
    "file:hashes.'SHA-256'": "sha256",
}
_SINGLE_COMPARISON_PATTERN = r"\A\[([^ ]+) = '([^']+)'\]\z"
_SHA256_DIGITS = 64


def bundle_entries(bundles: DataFrame) -> DataFrame:
    """Explode each bundle's object list into one row per entry, in ``OBJECT_SCHEMA``.

    An empty bundle yields one row with a null ``position``. So does an invalid bundle, with
    ``is_bundle`` set to false and the raw body in ``bad_body``. Bodies are parsed a few entries
    at a time, so parsing needs little memory beyond the body itself.
    """
    bodies = repartition_if_small(bundles.select("fetch_id", "fetched_at", "body"))
    entries = RecordListParser(_FIELDS, document_type="bundle").explode(bodies, "body")
    return entries.select(
        "fetch_id",
        "fetched_at",
        F.col("is_good").alias("is_bundle"),
        F.col("body").alias("bad_body"),
        "position",
        *_object_fields(F.col("record")),
    )


def parse_object_versions(bundles: DataFrame) -> DataFrame:
    """Return every object version that has an ID and a type, including superseded versions."""
    return bundle_entries(bundles).filter(IS_USABLE).drop("is_bundle", "bad_body")


def current_objects(bundles: DataFrame) -> DataFrame:
    """Return the latest version of each object, including both nodes and edges."""
    newest_first = [F.desc_nulls_last(name) for name in VERSION_ORDER]
    return top_n_per_group(parse_object_versions(bundles), ["object_id"], newest_first)


def nodes(objects: DataFrame) -> DataFrame:
    """Return all non-relationship objects, including those of unknown types."""
    return objects.filter(f"NOT ({IS_EDGE})")


def indicators(objects: DataFrame, *extra_columns: str) -> DataFrame:
    """Return indicators with the IOC type and value parsed from their pattern.

    Both are null unless the pattern is a single equality on an IPv4 address, domain or SHA-256.
    """
    path, value = (
        F.regexp_extract("pattern", _SINGLE_COMPARISON_PATTERN, group)
        for group in (1, 2)
    )
    ioc_type = F.try_element_at(
        typed_literal(PATTERN_TYPES, "map<string,string>"), path
    )
    return objects.filter("object_type = 'indicator'").select(
        F.col("object_id").alias("indicator_id"),
        ioc_type.alias("ioc_type"),
        F.when(ioc_type.isNotNull(), value).alias("ioc_value"),
        (ioc_type.eqNullSafe("sha256") & (F.length(value) != _SHA256_DIGITS)).alias(
            "wrong_length"
        ),
        "valid_from",
        *extra_columns,
    )


def resolve_relationships(objects: DataFrame) -> DataFrame:
    """Add endpoint types and names to each edge; flag it as dangling if either node is missing."""
    edge_columns = ["relationship_type", "source_ref", "target_ref"]
    graph = checkpoint(
        objects.select("object_id", "object_type", "name", *edge_columns)
    )
    edges = graph.filter(IS_EDGE).selectExpr(
        "object_id AS relationship_id", *edge_columns
    )
    for side in ("source", "target"):
        endpoints = nodes(graph).selectExpr(
            f"object_id AS {side}_ref",
            f"object_type AS {side}_type",
            f"name AS {side}_name",
        )
        edges = join_skewed(edges, endpoints, f"{side}_ref", "left")
    return edges.selectExpr(
        "relationship_id",
        "relationship_type",
        *[
            f"{side}_{suffix}"
            for side in ("source", "target")
            for suffix in ("ref", "type", "name")
        ],
        "source_type IS NULL OR target_type IS NULL AS is_dangling",
    )


def _object_fields(entry: Column) -> list[Column]:
    references = entry["external_references"]
    mitre_references = F.filter(
        references, lambda ref: ref["source_name"] == "mitre-attack"
    )
    fields = {
        "object_id": entry["id"],
        "object_type": entry["type"],
        **{name: entry[name] for name in (*_TEXT_FIELDS, "is_family", "goals")},
        **{name: parse_stix_time(entry[name]) for name in _TIME_FIELDS},
        "subtypes": F.coalesce(*[entry[name] for name in _SUBTYPE_FIELDS]),
        "technique_id": F.get(mitre_references, 0)["external_id"],
    }
    return [value.alias(name) for name, value in fields.items()]
