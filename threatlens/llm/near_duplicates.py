"""Near-duplicate document grouping using banded MinHash, Bayesian pruning and exact verification.

Candidate pairs are never materialized as rows. Exact duplicates are collapsed first. Texts that
share an LSH band, directly or transitively, form a *cluster*, which is partitioned into *blocks* of
bounded size. Each task processes a *tile* (the texts to compare from one or two blocks) and emits
only enough edges to connect them.

Most clusters fit in one block and need a single tile. In larger clusters, each text is first
compared with the two hubs it shares the most bands with, which connects a large set of
near-duplicates in linear time. If several components remain, the cluster is re-bucketed by its rare
shingles, so that a shared template does not inflate the buckets. Only the texts outside a bucket's
largest component are compared with its other members. Sketches are compared first, and the full
text is shuffled only to tiles in which one of its candidate pairs survived pruning.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.llm.frames import (
    Arrays,
    Batches,
    broadcast_if_small,
    group_offsets,
    map_batches,
    map_texts,
    to_numpy_columns,
    pack_rows,
    row_key,
    unpack_rows,
    rebatch_by_group,
)
from threatlens.llm.minhash import MinHash
from threatlens.llm.rare_shingles import build_rare_shingle_buckets
from threatlens.llm.texts import to_binary_array, to_byte_buffer
from threatlens.operators.graph import connected_components
from threatlens.operators.scaling import (
    MAX_BROADCAST_ROWS,
    join_many_to_many,
    join_skewed,
    top_n_per_group,
)
from threatlens.session import checkpoint

BLOCK_BYTES = 4 << 20
_TEXTS_PER_BLOCK = 1024
_MAX_HUBS_VISITED = 2
_LARGE_COMPONENT_MIN_BLOCKS = 0.125
_SKETCH_COLUMNS = ["node", "component", "n_shingles", "signature"]


def assign_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash | None = None,
    id_column: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. A text without words matches nothing. Rows are compared by text only,
    so rows with the same id may end up in different groups, and duplicate rows get the same result.
    A null id is chosen only if the group has no other id. ``block_bytes`` limits how much text a
    task compares at a time and does not affect the result.
    """
    rows = pack_rows(docs, text).withColumn("key", row_key(id_column))
    groups = _assign_groups(rows, minhash or MinHash(), block_bytes)
    return unpack_rows(groups, "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash | None = None,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows kept by ``assign_near_duplicate_groups``, unchanged, one per id and text.

    Among rows with the same id and text, keep the one that sorts first when cast to a string.
    """
    rows = pack_rows(docs, text, keep_text=True).withColumn("key", row_key(id_column))
    groups = _assign_groups(rows.drop("row"), minhash or MinHash(), BLOCK_BYTES)
    key_stats = groups.groupBy("key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")
    )
    duplicate_keys = checkpoint(key_stats.filter("NOT kept OR n > 1"))
    repeated_rows = rows.join(
        broadcast_if_small(duplicate_keys.filter("kept")), "key", "left_semi"
    )
    unique_rows = rows.join(broadcast_if_small(duplicate_keys), "key", "left_anti")
    return unpack_rows(
        unique_rows.union(
            top_n_per_group(repeated_rows, ["key"], [F.col("row").cast("string")])
        )
    )


def _assign_groups(rows: DataFrame, minhash: MinHash, block_bytes: int) -> DataFrame:
    def compute_sketches(texts: pa.Array) -> Arrays:
        set_sizes, signatures = minhash.sketch(texts)
        return set_sizes, to_binary_array(
            signatures.ravel(), np.arange(len(texts) + 1) * minhash.size
        )

    block_fraction = F.greatest(
        F.octet_length("text") / block_bytes, F.lit(1 / _TEXTS_PER_BLOCK)
    )
    weighted = rows.withColumns(
        {"digest": F.col("key.digest"), "weight": block_fraction}
    )
    sketches = checkpoint(
        map_texts(weighted, compute_sketches, "n_shingles long, signature binary")
    )
    nodes = checkpoint(
        top_n_per_group(
            sketches.filter("n_shingles > 0"), ["digest"], [F.asc_nulls_last("key.id")]
        )
        .select("key", "weight", "n_shingles", "signature")
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = _find_components(nodes, rows.select("key", "text"), minhash)

    labeled = nodes.join(broadcast_if_small(components), "node", "left").select(
        "key.*", F.coalesce("component", "node").alias("component")
    )
    min_ids = labeled.groupBy("component").agg(F.min("id").alias("smallest_id"))
    min_id_by_digest = join_skewed(labeled, min_ids, "component").select(
        "digest", "smallest_id"
    )
    component_id = F.coalesce("smallest_id", "key.id")
    return join_skewed(sketches, min_id_by_digest, "digest", "left").withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(F.col("key.id"))}
    )


def _find_components(nodes: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the ``component`` of each ``node`` that has a verified edge."""
    candidate_hubs = checkpoint(_find_candidate_hubs(nodes, minhash))
    clustered = checkpoint(
        connected_components(
            candidate_hubs.select("node", F.explode("hubs").alias("hub"))
        )
        .toDF("node", "cluster")
        .join(nodes, "node")
        .join(
            candidate_hubs.withColumn("hubs", F.slice("hubs", 1, _MAX_HUBS_VISITED)),
            "node",
            "left",
        )
        .transform(lambda df: join_skewed(texts, df, "key"))
        .dropDuplicates(["node"])
    )
    cluster_sizes = clustered.groupBy("cluster").agg(_n_blocks())
    split_clusters, n_split_clusters = _checkpoint_lookup(
        cluster_sizes.filter("n_blocks > 1")
    )
    singletons = join_skewed(
        clustered.selectExpr("*", "node component"), split_clusters, "cluster", "left"
    )
    components = connected_components(
        _find_verified_edges(_assign_initial_tiles(singletons), minhash)
    )
    if not n_split_clusters:
        return components

    members = checkpoint(
        join_skewed(clustered, split_clusters, "cluster", "left_semi")
        .join(broadcast_if_small(components), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    sketches = members.select(_SKETCH_COLUMNS)
    candidates = _build_outlier_candidates(members, minhash).join(sketches, "node")
    tile_assignments, _ = _checkpoint_lookup(
        _filter_candidates_by_sketch(candidates, minhash)
    )
    extra_edges = _find_verified_edges(members.join(tile_assignments, "node"), minhash)
    return connected_components(components.toDF("node", "hub").union(extra_edges))


def _find_candidate_hubs(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """List each node's hubs (the smallest node of each of its buckets), most frequent first.

    A node is never listed as its own hub.
    """
    band_size = minhash.band_size
    band = F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1))).alias("band")
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_size + 1, band_size)
    )
    node_buckets = nodes.select("node", "signature", band).select(
        "node", bucket.alias("bucket")
    )
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    ranked_hubs = F.sort_array(F.collect_list(F.struct(-F.col("count"), "hub")))
    return (
        join_skewed(
            node_buckets, bucket_stats.filter("size > 1").drop("size"), "bucket"
        )
        .filter("node != hub")
        .repartition("node")
        .groupBy("node", "hub")
        .count()
        .groupBy("node")
        .agg(ranked_hubs["hub"].alias("hubs"))
    )


def _checkpoint_lookup(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint and count a narrow lookup table. If small, broadcast it from one partition."""
    lookup = checkpoint(df)
    n_rows = lookup.count()
    return (
        F.broadcast(lookup.coalesce(1)) if n_rows <= MAX_BROADCAST_ROWS else lookup
    ), n_rows


def _total_weight() -> Column:
    """Sum the weights as decimals, so that row order and task retries cannot change the result."""
    return F.sum(F.col("weight").cast("decimal(18, 6)"))


def _n_blocks() -> Column:
    return F.ceil(_total_weight()).cast("long").alias("n_blocks")


def _block(group_key: Column, member_key: Column) -> Column:
    return F.xxhash64(group_key, F.pmod(F.xxhash64(member_key), "n_blocks"))


def _tile_id(block: Column, other_block: Column) -> Column:
    return F.xxhash64(
        F.least(block, other_block), F.greatest(block, other_block)
    ).alias("tile")


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile per single-block cluster, and otherwise one per node/hub block pair."""
    cluster = F.col("cluster")
    is_split = F.col("n_blocks") > 1
    hub_tile = _tile_id(_block(cluster, F.col("node")), _block(cluster, F.col("hub")))
    tile = F.when(is_split, hub_tile).otherwise(F.xxhash64(cluster))
    hub = F.explode(F.when(is_split, F.col("hubs")).otherwise(F.array("node")))
    node_rows = members.withColumn("hub", hub).withColumn("tile", tile)
    hub_assignments = (
        node_rows.filter(is_split).selectExpr("hub AS node", "tile").distinct()
    )
    hub_rows = join_skewed(hub_assignments, members.filter(is_split), "node")
    return node_rows.drop("hub").unionByName(hub_rows)


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign ``block`` and ``mass`` to the members of clusters that still have several components.

    ``mass`` is the id of a component large enough to get dedicated blocks. The cluster's smaller
    components are hash-partitioned into shared blocks without being split, and have a null ``mass``.
    """
    large_component = F.when(
        F.col("weight") >= _LARGE_COMPONENT_MIN_BLOCKS, F.col("component")
    ).alias("mass")
    block_groups = (
        members.groupBy("cluster", "component")
        .agg(_total_weight().alias("weight"))
        .groupBy("cluster", large_component)
        .agg(_n_blocks(), F.count("*").alias("parts"))
        .withColumn("parts", F.sum("parts").over(Window.partitionBy("cluster")))
    )
    block_groups, _ = _checkpoint_lookup(block_groups.filter("parts > 1"))
    dedicated = block_groups.selectExpr(
        "mass AS component", "mass", "n_blocks AS own_blocks"
    )
    shared = block_groups.filter("mass IS NULL").select("cluster", "n_blocks")
    partition_key = F.when(F.isnull("mass"), F.col("component")).otherwise(
        F.col("node")
    )
    return (
        join_skewed(
            join_skewed(members, dedicated, "component", "left"),
            shared,
            "cluster",
            "left",
        )
        .withColumn("n_blocks", F.coalesce("own_blocks", "n_blocks"))
        .filter("n_blocks IS NOT NULL")
        .withColumn("block", _block(F.xxhash64("cluster", "mass"), partition_key))
        .select("node", "cluster", "text", "block", "mass", "own_blocks")
    )


def _build_outlier_candidates(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign tiles so that each bucket's outliers are compared with all of its members.

    Outliers (``is_stray``) are the nodes outside the bucket's largest ``mass`` component.
    """
    largest_component = F.max(F.struct("own_blocks", "mass"))["mass"].alias("largest")
    node_buckets = checkpoint(
        build_rare_shingle_buckets(
            _assign_blocks(members), minhash, largest_component
        ).selectExpr(
            "bucket", "node", "block", "coalesce(mass != largest, true) AS is_stray"
        )
    )
    source_nodes = node_buckets.select(
        "node", "block", F.xxhash64("bucket", "is_stray").alias("meeting")
    )
    target_blocks = (
        node_buckets.groupBy("bucket", F.col("block").alias("host"))
        .agg(F.bool_or("is_stray").alias("has_stray"))
        .withColumn("for_strays", F.explode(F.array(F.lit(True), F.lit(False))))
        .filter("for_strays OR has_stray")
        .select("host", F.xxhash64("bucket", "for_strays").alias("meeting"))
    )
    node_block_pairs = join_many_to_many(source_nodes, target_blocks, "meeting")
    return node_block_pairs.select(
        "node", _tile_id(F.col("block"), F.col("host"))
    ).distinct()


def _filter_candidates_by_sketch(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep the (node, tile) assignments whose sketches indicate a possible match in the tile."""

    def prune(batches: Batches) -> Iterator[Arrays]:
        for batch in rebatch_by_group(batches, "tile"):
            masks = [
                minhash.promising(*sketches)
                for _, sketches in _iter_tiles(batch, minhash)
            ]
            yield batch.select(["node", "tile"]).filter(np.concatenate(masks)).columns

    return map_batches(_in_tiles(candidates), prune, "node long, tile long")


def _find_verified_edges(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return enough verified (node, hub) edges to connect the near-duplicates in each tile."""

    def verify(batches: Batches) -> Iterator[Arrays]:
        for batch in rebatch_by_group(batches, "tile"):
            nodes = batch["node"].to_numpy()
            edges = [
                nodes[tile][list(pair)]
                for tile, sketches in _iter_tiles(batch, minhash)
                for pair in minhash.links(batch["text"][tile], *sketches)
            ]
            yield np.array(edges, np.int64).reshape(-1, 2).T

    return map_batches(_in_tiles(texts, "text"), verify, "node long, hub long")


def _in_tiles(visitors: DataFrame, *also: str) -> DataFrame:
    tiles = visitors.select("tile", *_SKETCH_COLUMNS, *also).repartition("tile")
    return tiles.dropDuplicates(["tile", "node"]).sortWithinPartitions("tile", "node")


def _iter_tiles(
    batch: pa.RecordBatch, minhash: MinHash
) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """Yield each tile's row slice along with its signatures, set sizes and components."""
    signatures = to_byte_buffer(batch["signature"])[0].reshape(-1, minhash.size)
    tile_ids, *columns = to_numpy_columns(batch, "tile", "n_shingles", "component")
    offsets = group_offsets(tile_ids)
    for tile in map(slice, offsets[:-1], offsets[1:]):
        yield tile, [column[tile] for column in (signatures, *columns)]
