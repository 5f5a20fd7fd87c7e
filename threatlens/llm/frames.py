"""What the operators share on the Spark side: carrying columns, and feeding tasks in chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threatlens.llm.texts import sizes_to_offsets
from threatlens.operators.scaling import MAX_BROADCAST_ROWS

Batches = Iterable[pa.RecordBatch]
Arrays = Sequence[pa.Array | np.ndarray | list]

CHUNK_BYTES = 512 << 10
_MAX_CHUNK_ROWS = 2048
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """For the start of a job: send Python 8 MB at a time, unless the session has its own limit.

    Each task holds several copies of a batch outside the heap, which Spark's 64 MB may exhaust.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")


def pack_rows(frame: DataFrame, text: str, keep_text: bool = False) -> DataFrame:
    """Reduce a frame to ``text``, never null, and a struct ``row`` of its other columns.

    No working column of an operator can then clash with one of the caller's.
    """
    content = F.coalesce(F.make_valid_utf8(frame[text].cast("string")), F.lit(""))
    return frame.select(
        row_struct(frame if keep_text else frame.drop(text)), content.alias("text")
    )


def row_struct(frame: DataFrame) -> Column:
    """The struct ``row`` of all columns, after a filler that keeps it from being empty."""
    columns = [F.col("`" + name.replace("`", "``") + "`") for name in frame.columns]
    return F.struct(F.lit(True).alias(" "), *columns).alias("row")


def unpack_rows(frame: DataFrame, *results: Column | str) -> DataFrame:
    """The columns carried in ``row`` and then ``results``, which replace those of their name."""
    taken = {name.lower() for name in frame.select(*results).columns}
    names = [
        name
        for name in frame.schema["row"].dataType.names[1:]
        if name.lower() not in taken
    ]
    return frame.select(*[F.col("row")[name].alias(name) for name in names], *results)


def digest(text: Column) -> Column:
    """16 bytes that stand for a text in joins and groupings. They are never null."""
    return F.coalesce(F.unhex(F.substring(F.sha2(text, 256), 1, 32)), F.lit(b""))


def row_key(id_column: str) -> Column:
    """A join key for packed rows that tells them apart even if ids are null or repeated."""
    return F.struct(
        F.col("row")[id_column].alias("id"), digest(F.col("text")).alias("digest")
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count some checkpointed keys. If they are few, the texts need not move to meet them."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys


def map_batches(
    frame: DataFrame,
    function: Callable[[Batches], Iterable[Arrays]],
    schema: str | StructType,
) -> DataFrame:
    """``mapInArrow`` for a function that yields its columns as arrays, in the schema's order."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def typed(column: pa.Array | np.ndarray | list, kind: pa.DataType) -> pa.Array:
        return (
            column.cast(kind)
            if isinstance(column, pa.Array)
            else pa.array(column, kind)
        )

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.record_batch(
                list(map(typed, columns, arrow_schema.types)), arrow_schema
            )
        pa.default_memory_pool().release_unused()

    run.__name__ = function.__name__
    return frame.mapInArrow(run, schema)


def map_texts(
    packed: DataFrame,
    function: Callable[[pa.Array], Arrays],
    results: str,
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> DataFrame:
    """Replace ``column`` by the ``results`` that ``function`` gives for a chunk of its values."""
    others = packed.drop(column).schema

    def run(batches: Batches) -> Iterator[Arrays]:
        for chunk in split_batches(batches, chunk_bytes, column):
            yield [*chunk.drop_columns(column).columns, *function(chunk[column])]

    run.__name__ = function.__name__
    return map_batches(packed, run, StructType([*others, *StructType.fromDDL(results)]))


def split_batches(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches to at most ``chunk_bytes`` of text, or list elements, or else to a single row."""
    for batch in batches:
        values = batch[column]
        sizes = (
            values.value_lengths()
            if values.type.num_fields
            else pc.binary_length(values)
        )
        offsets = sizes_to_offsets(sizes.fill_null(0).to_numpy())
        start = 0
        while start < batch.num_rows:
            fitting = (
                np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")
                - 1
                - start
            )
            rows = min(max(fitting, 1), _MAX_CHUNK_ROWS)
            yield batch.slice(start, rows)
            start += rows


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """The rows as Python values, converted a few at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _MAX_CHUNK_ROWS):
            columns = batch.slice(start, _MAX_CHUNK_ROWS).columns
            yield from zip(*(column.to_pylist() for column in columns))


def rows_to_column_chunks(
    rows: Iterable[tuple], size_of: Callable[[tuple], int] = len
) -> Iterator[Arrays]:
    """The inverse of ``rows_of``, in chunks that are bounded in rows and by ``size_of`` them."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += size_of(row)
        if len(held) == _MAX_CHUNK_ROWS or size >= 8 * CHUNK_BYTES:
            yield list(zip(*held))
            held, size = [], 0
    if held:
        yield list(zip(*held))


def rebatch_by_group(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by the number ``key``, so that no group spans two of them."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = np.searchsorted(keys, keys[-1])
        if last_group or held and held[-1][key][0].as_py() != keys[0]:
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
    if held:
        yield pa.concat_batches(held)


def group_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that are equal in all ``keys``."""
    changes = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(keys[0])]])


def to_numpy_columns(
    rows: pa.RecordBatch | pa.StructArray, *names: str
) -> list[np.ndarray]:
    column = rows.field if isinstance(rows, pa.StructArray) else rows.column
    return [column(name).to_numpy(zero_copy_only=False) for name in names]


def sum_over_partitions(
    frame: DataFrame,
    summands: Callable[[Batches], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Add up the arrays of one ``shape`` that ``summands`` yields for each partition.

    Tasks add their own and Spark adds the rest cell by cell, so only one array is collected.
    """

    def partial_sum(batches: Batches) -> Iterator[Arrays]:
        cells = sum(summands(batches), np.zeros(shape)).ravel()
        filled = np.flatnonzero(cells)
        yield filled, cells[filled]

    partial = map_batches(frame, partial_sum, "cell long, value double")
    sums = partial.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total
