"""Packing of training examples into blocks, and tree aggregation over those blocks.

Training makes dozens of passes over the data, so examples are cached as one row of raw arrays per
few thousand examples, which avoids per-example deserialization. Several example *sets* can share a
DataFrame, or be *views* of the same blocks, so that a single pass serves multiple models.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threatlens.ml.sparse import SparseRows
from threatlens.session import small_arrow_batches

BLOCK_SCHEMA = (
    "set_no int, n_rows int, width int, "
    "offsets binary, columns binary, values binary, targets binary"
)
MAX_FAN_IN = 32
_MAX_VALUES_PER_REDUCER = 32_000_000

Features = SparseRows | np.ndarray
BlockFunction = Callable[[int, Features, np.ndarray], np.ndarray]
# Maps a block's ``set_no`` and features to one set's features, or None if the set excludes it.
FeatureView = Callable[[int, Features], Features | None]


def pack_block(set_no: int, features: Features, targets: np.ndarray) -> pa.RecordBatch:
    """Serialize sparse or dense features and a 0/1 target matrix into one ``BLOCK_SCHEMA`` row."""
    is_sparse = isinstance(features, SparseRows)
    arrays = {
        "offsets": features.offsets.astype(np.int64) if is_sparse else np.empty(0),
        "columns": features.columns.astype(np.int32) if is_sparse else np.empty(0),
        "values": (features.values if is_sparse else features).astype(np.float32),
        "targets": targets.astype(np.bool_),
    }
    metadata = {
        "set_no": set_no,
        "n_rows": features.shape[0],
        "width": features.shape[1],
    }
    return pa.record_batch(
        {name: pa.array([value], pa.int32()) for name, value in metadata.items()}
        | {
            name: pa.array([array.tobytes()], pa.binary())
            for name, array in arrays.items()
        }
    )


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list of doubles per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float64).ravel())


def sum_over_blocks(
    blocks_df: DataFrame,
    block_fn: BlockFunction,
    shapes: Sequence[tuple[int, ...]],
    fan_in: int = MAX_FAN_IN,
    views: Sequence[FeatureView] | None = None,
) -> list[np.ndarray]:
    """Sum ``block_fn(set_no, features, targets)`` over the blocks of each set.

    ``shapes`` gives the shape of each set's sum. Per-partition sums are merged by tree aggregation,
    so no process receives more than about ``fan_in`` partial sums, or fewer if they are large.
    If ``views`` is given (one per set), each view selects its set's features from every block.
    """
    offsets = np.cumsum([0, *map(math.prod, shapes)])
    fan_in = int(np.clip(_MAX_VALUES_PER_REDUCER // max(offsets[-1], 1), 2, fan_in))
    active_sets = np.flatnonzero(np.diff(offsets)).tolist()

    def select_features(
        set_no: int, block_set_no: int, features: Features
    ) -> Features | None:
        if views is not None:
            return views[set_no](block_set_no, features)
        return features if set_no == block_set_no else None

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(offsets[-1])
        for batch in batches:
            for block in _iter_blocks(batch):
                block_features, targets = _unpack_block(block)
                for set_no in active_sets:
                    if (
                        features := select_features(
                            set_no, block["set_no"], block_features
                        )
                    ) is not None:
                        set_total = total[offsets[set_no] : offsets[set_no + 1]]
                        set_total += block_fn(set_no, features, targets).ravel()
        yield pa.record_batch({"total": [total.tobytes()]})

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = (
            np.frombuffer(value.as_py())
            for batch in batches
            for value in batch["total"]
        )
        yield pa.record_batch(
            {"total": [sum(partial_sums, np.zeros(offsets[-1])).tobytes()]}
        )

    sums_df, n_partitions = (
        blocks_df.mapInArrow(sum_partition, "total binary"),
        blocks_df.rdd.getNumPartitions(),
    )
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        sums_df = sums_df.repartition(n_partitions).mapInArrow(
            merge_sums, "total binary"
        )
    with small_arrow_batches(blocks_df.sparkSession):
        total = sum(
            (np.frombuffer(row["total"]) for row in sums_df.collect()),
            np.zeros(offsets[-1]),
        )
    return [
        total[start:end].reshape(shape)
        for start, end, shape in zip(offsets, offsets[1:], shapes)
    ]


def _iter_blocks(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield each row of a batch as a dict, with its arrays as zero-copy buffers."""
    for row in batch.to_struct_array():
        yield {
            name: (
                value.as_py() if pa.types.is_integer(value.type) else value.as_buffer()
            )
            for name, value in row.items()
        }


def _unpack_block(block: dict) -> tuple[Features, np.ndarray]:
    values = np.frombuffer(block["values"], np.float32).astype(np.float64)
    targets = np.frombuffer(block["targets"], np.bool_).reshape(block["n_rows"], -1)
    if not block["offsets"]:
        return values.reshape(block["n_rows"], block["width"]), targets
    offsets = np.frombuffer(block["offsets"], np.int64)
    columns = np.frombuffer(block["columns"], np.int32)
    return SparseRows(offsets, columns, values, block["width"]), targets
