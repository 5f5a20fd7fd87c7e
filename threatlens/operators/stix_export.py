"""Export report mentions as STIX 2.1 bundles, with content-based IDs for reproducibility."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.functions.arrays import typed_literal, let, search_sorted
from threatlens.functions.times import utc_now
from threatlens.operators.stix import PATTERN_TYPES
from threatlens.taxonomy import ACTOR, IOC_PREFIX, MALWARE, TECHNIQUE

_PATTERN_PATHS = {
    IOC_PREFIX + ioc_type: path for path, ioc_type in PATTERN_TYPES.items()
}
_OBJECT_TYPES = {
    ACTOR: "threat-actor",
    MALWARE: "malware",
    TECHNIQUE: "attack-pattern",
    **dict.fromkeys(_PATTERN_PATHS, "indicator"),
}
_RELATIONSHIPS = {
    "uses": (["threat-actor"], ["malware", "attack-pattern"]),
    "indicates": (["indicator"], ["malware"]),
}
_PROPERTIES = {
    "name": "string",
    "is_family": "boolean",
    "external_references": "array<struct<source_name string, external_id string>>",
    "pattern": "string",
    "pattern_type": "string",
    "valid_from": "string",
    "relationship_type": "string",
    "source_ref": "string",
    "target_ref": "string",
    "created_by_ref": "string",
    "identity_class": "string",
}


def build_report_bundles(
    mentions: DataFrame, reports: DataFrame, publisher: str
) -> DataFrame:
    """Build one bundle (``type``, ``id``, ``x_report_id``, ``objects``) per report with objects.

    Each actor, malware, technique, IP address, domain and SHA-256 in a report becomes one object,
    deduplicated case-insensitively. Every actor ``uses`` every malware and technique, and every
    indicator ``indicates`` every malware. Only labels are shuffled; the much larger objects are
    built within each bundle's row.
    """
    stored_at = F.coalesce(F.min("created_at"), utc_now())
    created = F.date_format(stored_at, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("created")
    identity = _build_stix_object(
        F.lit("identity"),
        F.col("identity"),
        name=publisher,
        identity_class="organization",
    )
    relationships = [
        _build_relationships(F.col("nodes"), name) for name in _RELATIONSHIPS
    ]
    return (
        _collect_labels(mentions)
        .join(reports.groupBy("report_id").agg(created), "report_id")
        .withColumn(
            "identity", _stix_id(F.lit("identity"), F.lit(publisher), "report_id")
        )
        .withColumn("nodes", F.transform("labels", _build_node))
        .select(
            F.lit("bundle").alias("type"),
            _stix_id(F.lit("bundle"), "report_id").alias("id"),
            F.col("report_id").alias("x_report_id"),
            F.sort_array(F.concat("nodes", *relationships, F.array(identity))).alias(
                "objects"
            ),
        )
    )


def flatten_bundles(bundles: DataFrame) -> DataFrame:
    """Flatten ``build_report_bundles`` output into object and relationship rows keyed by label.

    References never cross bundles, so they are resolved within each row without a shuffle.
    """

    def label_node(node: Column) -> Column:
        technique_id = F.get(node["external_references"], 0)["external_id"]
        label = F.coalesce(node["pattern"], technique_id, F.lower(node["name"]))
        return F.struct(
            node["id"].alias("id"), node["type"].alias("type"), label.alias("label")
        )

    def lookup_node(reference: Column) -> Column:
        candidate = F.get(
            "nodes", search_sorted(F.col("nodes"), reference, lambda node: node["id"])
        )
        return let(candidate, lambda node: F.when(node["id"] == reference, node))

    def build_entry(source: Column, name: Column, target: Column) -> Column:
        return F.struct(
            source.alias("source"), name.alias("name"), target.alias("target")
        )

    def resolve_edge(edge: Column) -> Column:
        source = lookup_node(edge["source_ref"])
        target = lookup_node(edge["target_ref"])
        return build_entry(source, edge["relationship_type"], target)

    nodes = F.filter(
        "objects", lambda obj: ~obj["type"].isin("identity", "relationship")
    )
    edges = F.transform(
        F.filter("objects", lambda obj: obj["source_ref"].isNotNull()), resolve_edge
    )
    entries = F.concat(
        F.transform("nodes", lambda node: build_entry(node, F.lit(None), F.lit(None))),
        F.filter(
            edges, lambda edge: edge["source"].isNotNull() & edge["target"].isNotNull()
        ),
    )
    return (
        bundles.withColumn("nodes", F.sort_array(F.transform(nodes, label_node)))
        .select("x_report_id", F.inline(entries))
        .selectExpr(
            "x_report_id AS report_id",
            "source.type AS object_type",
            "source.label",
            "name AS relationship_type",
            "target.type AS target_type",
            "target.label AS target_label",
        )
    )


def _collect_labels(mentions: DataFrame) -> DataFrame:
    """Collect distinct ``labels`` per report, each with its type and a raw value (``written``)."""
    subtype = F.col("entity_subtype")
    value = F.col("entity_value")
    path = F.try_element_at(
        typed_literal(_PATTERN_PATHS, "map<string,string>"), subtype
    )
    label = (
        F.when(subtype == TECHNIQUE, F.substring_index(value, " ", 1))
        .when(path.isNotNull(), F.format_string("[%s = '%s']", path, F.lower(value)))
        .otherwise(F.lower(value))
    )
    object_type = F.try_element_at(
        typed_literal(_OBJECT_TYPES, "map<string,string>"), subtype
    )
    return (
        mentions.filter(subtype.isin(*_OBJECT_TYPES) & value.isNotNull())
        .groupBy("report_id", object_type.alias("type"), label.alias("label"))
        .agg(F.min(value).alias("written"))
        .groupBy("report_id")
        .agg(F.collect_list(F.struct("type", "label", "written")).alias("labels"))
    )


def _build_node(found: Column) -> Column:
    object_type = found["type"]
    label = found["label"]
    raw_value = found["written"]
    technique_name = F.regexp_replace(raw_value, r"^\S+ \((.+)\)$", "$1")
    mitre_reference = F.struct(
        F.lit("mitre-attack").alias("source_name"), label.alias("external_id")
    )
    is_technique = object_type == "attack-pattern"
    is_indicator = object_type == "indicator"
    return _build_stix_object(
        object_type,
        _stix_id(object_type, "report_id", label),
        name=F.when(is_technique, technique_name).when(~is_indicator, raw_value),
        is_family=F.when(object_type == "malware", True),
        external_references=F.when(is_technique, F.array(mitre_reference)),
        pattern=F.when(is_indicator, label),
        pattern_type=F.when(is_indicator, "stix"),
        valid_from=F.when(is_indicator, F.col("created")),
        created_by_ref=F.col("identity"),
    )


def _build_relationships(nodes: Column, relationship_type: str) -> Column:
    def get_node_ids(types: list[str]) -> Column:
        return F.filter(nodes, lambda node: node["type"].isin(types))["id"]

    def build_edge(source: Column, target: Column) -> Column:
        return _build_stix_object(
            F.lit("relationship"),
            _stix_id(F.lit("relationship"), source, target),
            relationship_type=relationship_type,
            source_ref=source,
            target_ref=target,
            created_by_ref=F.col("identity"),
        )

    def build_edges_to(targets: Column) -> Column:
        return F.transform(
            source_ids,
            lambda src: F.transform(targets, lambda dst: build_edge(src, dst)),
        )

    source_ids, target_ids = map(get_node_ids, _RELATIONSHIPS[relationship_type])
    return F.flatten(let(target_ids, build_edges_to))


def _build_stix_object(
    object_type: Column, object_id: Column, **properties: Column | str
) -> Column:
    """Build a STIX object for this row's bundle. All types share a schema to fit in one array."""
    return F.struct(
        object_type.alias("type"),
        object_id.alias("id"),
        F.col("created").alias("created"),
        *[
            F.lit(properties.get(name)).cast(dtype).alias(name)
            for name, dtype in _PROPERTIES.items()
        ],
        F.lit("2.1").alias("spec_version"),
        F.col("created").alias("modified"),
    )


def _stix_id(object_type: Column, *parts: Column | str) -> Column:
    """Build an ``<object_type>--<UUID>`` identifier with a name-based (version 5) UUID."""
    name = F.to_json(F.array(object_type, *parts)).cast("binary")
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_OID.bytes), name))
    uuid_str = F.regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-5$3-8$4-$5"
    )
    return F.concat(object_type, F.lit("--"), uuid_str)
