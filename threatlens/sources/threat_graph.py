"""The threat graph: the current STIX objects, stored in a node table and an edge table."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.operators.scaling import join_skewed
from threatlens.operators.stix import (
    IS_EDGE,
    IS_USABLE,
    OBJECT_SCHEMA,
    VERSION_ORDER,
    bundle_entries,
)
from threatlens.schemas import TABLE_SCHEMAS
from threatlens.session import checkpoint, run_concurrently
from threatlens.sources.tables import Table

# If an object's new version belongs in the other table, a ``moved`` row remains as a tombstone.
_STORED_OBJECT_SCHEMA = f"{OBJECT_SCHEMA}, n_bundles bigint, moved boolean"
_LOADED_BUNDLE_SCHEMA = (
    "fetch_id bigint, status string, n_objects bigint, n_skipped bigint"
)


class ThreatGraph:
    """The graph at ``location``, with a ledger of loaded bundles and a quarantine for bad ones."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.node_table = Table(
            spark, location, "stix_nodes", _STORED_OBJECT_SCHEMA, key=["object_id"]
        )
        self.edge_table = Table(
            spark, location, "stix_edges", _STORED_OBJECT_SCHEMA, key=["object_id"]
        )
        self.ledger = Table(spark, location, "loaded_bundles", _LOADED_BUNDLE_SCHEMA)
        self.quarantine = Table(
            spark, location, "bad_bundles", TABLE_SCHEMAS["stix_bundles"]
        )

    def nodes(self) -> DataFrame:
        return _drop_moved_rows(self.node_table.read())

    def edges(self) -> DataFrame:
        return _drop_moved_rows(self.edge_table.read())

    def objects(self) -> DataFrame:
        return self.nodes().unionByName(self.edges())

    def merge(self, bundles: DataFrame, tag: str | None = None) -> None:
        """Load bundles with a new ``fetch_id``. An older object version never replaces a newer one.

        The ledger is written last, and all tables are read at their snapshot before ``tag``, so an
        interrupted merge can be completed by retrying it with the same tag.
        """
        tag = tag or uuid.uuid4().hex
        if self.ledger.is_written(tag):
            return
        new_bundles = join_skewed(
            bundles, self.ledger.read().select("fetch_id"), "fetch_id", "left_anti"
        )
        entries = checkpoint(bundle_entries(new_bundles))
        merged = checkpoint(self._newest_versions(entries.filter(IS_USABLE), tag))
        nodes = merged.filter("seen_as_node").withColumn("moved", F.expr(IS_EDGE))
        edges = merged.filter("seen_as_edge").withColumn("moved", ~F.expr(IS_EDGE))
        bad_bundles = entries.filter("NOT is_bundle").selectExpr(
            "fetch_id", "fetched_at", "bad_body body"
        )
        run_concurrently(
            self.spark,
            lambda: self.node_table.upsert(nodes, tag),
            lambda: self.edge_table.upsert(edges, tag),
            lambda: self.quarantine.append(bad_bundles.distinct(), tag),
        )
        self.ledger.append(_build_ledger_rows(entries), tag)

    def bundle_summary(self) -> DataFrame:
        """Return per-bundle counts of entries, skipped entries, and current nodes and edges."""
        object_counts = (
            self.objects()
            .groupBy("fetch_id")
            .agg(
                F.count_if(~F.expr(IS_EDGE)).alias("n_nodes"),
                F.count_if(F.expr(IS_EDGE)).alias("n_edges"),
            )
        )
        return (
            self.ledger.read()
            .join(object_counts, "fetch_id", "left")
            .fillna(0, ["n_nodes", "n_edges"])
        )

    def _newest_versions(self, incoming: DataFrame, tag: str) -> DataFrame:
        """Return the latest version of each object in ``incoming``, across new and stored rows."""
        stored_nodes = self.node_table.matching(incoming, before=tag)
        stored = _drop_moved_rows(
            stored_nodes.unionByName(self.edge_table.matching(incoming, before=tag))
        )
        columns = [name for name in stored.columns if name != "n_bundles"]
        versions = stored.unionByName(
            incoming.select(*columns), allowMissingColumns=True
        )
        n_new_bundles = F.count_distinct(
            F.when(F.isnull("n_bundles"), F.col("fetch_id"))
        )
        merged = versions.groupBy("object_id").agg(
            F.max_by(F.struct(*columns), F.struct(*VERSION_ORDER)).alias("newest"),
            (F.zeroifnull(F.max("n_bundles")) + n_new_bundles).alias("n_bundles"),
            F.bool_or(~F.expr(IS_EDGE)).alias("seen_as_node"),
            F.bool_or(F.expr(IS_EDGE)).alias("seen_as_edge"),
        )
        return merged.select("newest.*", "n_bundles", "seen_as_node", "seen_as_edge")


def _drop_moved_rows(df: DataFrame) -> DataFrame:
    return df.filter("NOT moved").drop("moved")


def _build_ledger_rows(entries: DataFrame) -> DataFrame:
    return entries.groupBy("fetch_id").agg(
        F.when(F.bool_or("is_bundle"), "ok").otherwise("bad_bundle").alias("status"),
        F.zeroifnull(F.max("position") + 1).alias("n_objects"),
        F.count_distinct(F.when(~F.expr(IS_USABLE), F.col("position"))).alias(
            "n_skipped"
        ),
    )
