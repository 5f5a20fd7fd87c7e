"""Connected components and hop distances in undirected graphs. Each iteration is checkpointed."""

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.operators.scaling import MAX_BROADCAST_ROWS, join_skewed
from threatlens.session import checkpoint

EDGES_PER_CHUNK = 1_000_000
_MAX_UNION_WIDTH = 32


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each endpoint of ``edges`` (node, hub) with a ``component``, identified by a member.

    Each iteration contracts the graph. Tasks first reduce bounded chunks of edges to star graphs.
    A node that belongs to several stars links their hubs, and only these hub-to-hub edges enter the
    next iteration. Hubs are chosen by hash, so even a long path shrinks by a constant fraction per
    iteration. The loop stops once the remaining edges fit in a single chunk.
    """
    parents_by_step = []
    for step in itertools.count():
        # This window gets only one row per node and chunk, regardless of the node's degree.
        by_rank = Window.partitionBy("node").orderBy(
            F.xxhash64("hub", F.lit(step)), "hub"
        )
        parent_cols = {
            "parent": F.first("hub").over(by_rank),
            "place": F.row_number().over(by_rank),
        }
        # Rebalancing co-locates a hub's edges, but splits partitions that are too large for a task.
        contracted = _contract_local_components(
            edges.hint("rebalance", "hub"), step, edges_per_chunk
        )
        stars = checkpoint(contracted.withColumns(parent_cols))
        parents_by_step.append(stars.filter("place = 1").select("node", "parent"))
        hub_edges = stars.filter("hub != parent").selectExpr(
            "hub AS node", "parent AS hub"
        )
        if (n_hub_edges := hub_edges.count()) <= edges_per_chunk:
            break
        edges = hub_edges.distinct()
    if n_hub_edges:
        roots = _contract_local_components(
            hub_edges.repartition(1), step + 1, edges_per_chunk
        ).toDF("node", "parent")
        parents_by_step.append(
            F.broadcast(roots) if 2 * n_hub_edges <= MAX_BROADCAST_ROWS else roots
        )

    def propagate_labels(components: DataFrame, parents: DataFrame) -> DataFrame:
        joined = join_skewed(
            parents, components.toDF("parent", "component"), "parent", "left"
        )
        return joined.select(
            "node", F.coalesce("component", "parent").alias("component")
        )

    components = reduce(propagate_labels, reversed(parents_by_step)).toDF(
        "node", "component"
    )
    return checkpoint(components) if len(parents_by_step) > 1 else components


def compute_hop_distances(
    memberships: DataFrame,
    start_nodes: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return each reachable ``node`` with its distance in ``hops`` from the nearest start node.

    ``memberships`` holds distinct (node, group) rows. Nodes in the same group are one hop apart,
    but the pairs are never materialized. The search is breadth-first. A hop can only revisit the
    last two levels, so the full visited set is not needed. The group sizes of a level give an upper
    bound on the next level; while that bound is small, memberships are scanned without a shuffle.
    """
    members = memberships.toDF("node", "group")
    edges = checkpoint(
        join_skewed(
            members, members.groupBy("group").count().filter("count > 1"), "group"
        )
    )
    sources = checkpoint(start_nodes.toDF("node").distinct())
    distances = [sources.withColumn("hops", F.lit(0))]
    previous = sources
    frontier = checkpoint(join_skewed(edges, sources, "node", "left_semi"))
    for hops in itertools.count(1):
        max_neighbors = frontier.agg(F.sum(F.col("count").cast("double"))).first()[0]
        if max_neighbors is None:
            break
        prepare_keys = (
            F.broadcast if max_neighbors <= max_broadcast_rows else DataFrame.distinct
        )
        neighbors = join_skewed(
            edges, prepare_keys(frontier.select("group")), "group", "left_semi"
        )
        visited = frontier.select("node").union(previous.select("node"))
        unvisited = _without(neighbors.select("node"), visited)
        next_frontier = join_skewed(edges, prepare_keys(unvisited), "node", "left_semi")
        previous = frontier
        frontier = checkpoint(next_frontier.hint("rebalance"))
        distances.append(frontier.select("node", F.lit(hops)))
        if len(distances) > _MAX_UNION_WIDTH:
            distances = [checkpoint(reduce(DataFrame.union, distances).distinct())]
    return reduce(DataFrame.union, distances).distinct()


def _without(nodes: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return distinct nodes not in ``excluded``, pre-aggregating both sides before the shuffle."""
    flagged = nodes.withColumn("keep", F.lit(True)).union(
        excluded.withColumn("keep", F.lit(False))
    )
    return (
        flagged.groupBy("node")
        .agg(F.bool_and("keep").alias("keep"))
        .filter("keep")
        .drop("keep")
    )


def _contract_local_components(
    edges: DataFrame, step: int, edges_per_chunk: int
) -> DataFrame:
    """Contract each chunk of edges to one (node, hub) row per node, including the hubs."""

    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, n_edges = [], 0
        for batch in batches:
            for offset in range(0, batch.num_rows, edges_per_chunk):
                chunk.append(batch.slice(offset, edges_per_chunk))
                n_edges += chunk[-1].num_rows
                if n_edges >= edges_per_chunk:
                    yield _to_star_edges(pa.concat_batches(chunk))
                    chunk, n_edges = [], 0
        if chunk:
            yield _to_star_edges(pa.concat_batches(chunk))

    endpoints = edges.select("node", "hub")
    ranks = [
        F.xxhash64(name, F.lit(step)).alias(f"{name}_rank")
        for name in endpoints.columns
    ]
    # Sort so that a retried task produces the same chunks, and therefore the same stars.
    ranked = endpoints.sortWithinPartitions("hub", "node").select("*", *ranks)
    return ranked.mapInArrow(contract_chunks, endpoints.schema.toNullable())


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node in the chunk to the lowest-ranked node in its connected component."""
    endpoints = pa.concat_arrays([edges["node"], edges["hub"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate([edges["node_rank"], edges["hub_rank"]])
    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    left, right = np.argsort(rank_order)[codes].reshape(2, -1)

    hubs = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(hubs, np.maximum(left, right), np.minimum(left, right))
        while (hubs[hubs] != hubs).any():
            hubs = hubs[hubs]
        left, right = hubs[left], hubs[right]
    return pa.record_batch({"node": nodes, "hub": nodes.take(hubs)})
