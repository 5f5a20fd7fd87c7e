"""Read directories of JSON array files, splitting large files across tasks.

A task cannot determine on its own whether a comma in the middle of a file separates two top-level
elements. Each split is therefore scanned for both possible initial states: outside a string and
inside one. Cumulative sums over the per-split summaries resolve the actual state and nesting depth,
giving up to one top-level comma per split. The *slices* between these commas are then validated and
counted, and a file is read only if all its slices are valid. Only offsets and counts are shuffled.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threatlens.functions.json_scanner import BLOCK_BYTES
from threatlens.operators.json_records import RecordListParser
from threatlens.session import checkpoint, default_setting, small_arrow_batches
from threatlens.sources.files import arrow_can_read, list_file_paths, open_arrow_file

SPLIT_BYTES = 8 << 20

_SPLITS_PER_TASK = 8
# Spark's default open cost adds 4 MB per file, which limits a task to 32 small files.
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes", "64k"
_SPLIT_SCHEMA = (
    "path string, length bigint, start bigint, quotes bigint, "
    "readings array<struct<depth_change bigint, comma bigint, comma_depth bigint>>"
)
_SLICE_SCHEMA = (
    "path string, length bigint, start bigint, stop bigint, n_entries bigint"
)
_STRUCTURAL_CHAR_MASK = bytes(byte in b'"[]{},' for byte in range(256))


def read_array_files(
    spark: SparkSession,
    directory: str,
    parser: RecordListParser,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Apply ``parser.explode`` to each file's ``content`` and add its ``file_name``.

    Files larger than ``split_bytes`` are read in byte ranges and have no size limit; if such a file
    is malformed, its ``content`` is null. Range reads require a file system that Arrow supports:
    local or mounted, HDFS, S3, GCS or Azure. Otherwise, one task reads each file, up to 2 GB.
    """
    files = spark.read.format("binaryFile").load(directory)
    file_name = F.substring_index("path", "/", -1).alias("file_name")
    with default_setting(spark, *_OPEN_COST_SETTING), small_arrow_batches(spark):
        parsed_df = _read_files(files, parser, split_bytes)
        parsed_df = checkpoint(
            parsed_df.select(file_name, "content", "is_good", "position", "record")
        )

    # Spark returns no row for an empty file, so add those files back.
    empty_files = (
        list_file_paths(files)
        .select(file_name, F.lit(b"").alias("content"), F.lit(False).alias("is_good"))
        .join(parsed_df.where("coalesce(position, 0) = 0"), "file_name", "left_anti")
    )
    return parsed_df.unionByName(empty_files, allowMissingColumns=True)


def _read_files(
    files: DataFrame, parser: RecordListParser, split_bytes: int
) -> DataFrame:
    large_files = files.where(F.col("length") > split_bytes).select("path", "length")
    large_bytes, sample_path = large_files.agg(F.sum("length"), F.min("path")).first()
    use_range_reads = sample_path is not None and arrow_can_read(sample_path)
    unsplit_files = (
        files.where(F.col("length") <= split_bytes) if use_range_reads else files
    )
    parsed_df = parser.explode(unsplit_files.select("path", "content"), "content")
    if not use_range_reads:
        return parsed_df
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    min_tasks = min(math.ceil(large_bytes / split_bytes), parallelism)
    n_tasks = max(min_tasks, large_bytes // (_SPLITS_PER_TASK * SPLIT_BYTES))
    slices = _compute_slices(large_files, split_bytes, n_tasks)
    return parsed_df.unionByName(
        _read_slices(slices, parser, n_tasks), allowMissingColumns=True
    )


def _compute_slices(files: DataFrame, split_bytes: int, n_tasks: int) -> DataFrame:
    """Compute ``[start, stop)`` byte ranges. All but a file's first start at a top-level comma."""
    schema = to_arrow_schema(StructType.fromDDL(_SPLIT_SCHEMA))

    def summarize_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            splits = [
                {**split, **_scan_split(split, split_bytes)}
                for split in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(splits, schema)

    split_offsets = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    )
    file_window = Window.partitionBy("path").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    in_string = (F.zeroifnull(F.sum("quotes").over(preceding_window)) % 2).cast("int")
    return (
        files.withColumn("start", split_offsets)
        .repartition(n_tasks)
        .mapInArrow(summarize_splits, _SPLIT_SCHEMA)
        .withColumn("reading", F.get("readings", in_string))
        .withColumn("depth", F.sum("reading.depth_change").over(preceding_window))
        .where("start = 0 OR depth + reading.comma_depth = 1")
        .selectExpr(
            "path", "length", "if(start = 0, 0, start + reading.comma) AS start"
        )
        .withColumn("stop", F.coalesce(F.lead("start").over(file_window), "length"))
    )


def _scan_split(split: dict, split_bytes: int) -> dict:
    """Return a split's quote count, plus its depth change and outermost comma per initial state."""
    with open_arrow_file(split["path"]) as file:
        raw = file.read_at(split_bytes, split["start"])
        if _is_escaped(file, split["start"]):
            raw = b"_" + raw[1:]
    raw = raw.replace(b"\\\\", b"__").replace(b'\\"', b"__")
    offsets = np.flatnonzero(np.frombuffer(raw.translate(_STRUCTURAL_CHAR_MASK), bool))
    tokens = np.frombuffer(raw, np.uint8)[offsets]
    is_quote = tokens == ord('"')
    quote_parity = np.logical_xor.accumulate(is_quote)
    depth_deltas = np.isin(tokens, list(b"[{")).astype(np.int8) - np.isin(
        tokens, list(b"]}")
    )
    summaries = []
    for outside_string in (~quote_parity, quote_parity):
        summary = {"depth_change": int(depth_deltas[outside_string].sum())}
        depths = np.cumsum(depth_deltas * outside_string, dtype=np.int32)
        if len(commas := np.flatnonzero((tokens == ord(",")) & outside_string)):
            outermost = commas[depths[commas].argmin()]
            summary |= {
                "comma": int(offsets[outermost]),
                "comma_depth": int(depths[outermost]),
            }
        summaries.append(summary)
    return {"quotes": int(is_quote.sum()), "readings": summaries}


def _is_escaped(file: pa.NativeFile, offset: int) -> bool:
    """Return whether an odd number of backslashes immediately precedes ``offset``."""
    start = offset
    while start:
        chunk = file.read_at(size := min(start, 4096), start - size)
        start -= size - len(stripped := chunk.rstrip(b"\\"))
        if stripped:
            break
    return (offset - start) % 2 == 1


def _read_slices(
    slices: DataFrame, parser: RecordListParser, n_tasks: int
) -> DataFrame:
    def count_slice_entries(file_slice: dict) -> int | None:
        """Count entries, or return None if malformed. An empty partial slice is a stray comma."""
        try:
            count = sum(
                len(chunk)
                for _, chunk in parser.runs(_iter_slice_as_json_array(file_slice))
            )
        except ValueError:
            return None
        return (
            count
            if count or file_slice["stop"] - file_slice["start"] == file_slice["length"]
            else None
        )

    def add_entry_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array(map(count_slice_entries, batch.to_pylist()), pa.int64())
            yield batch.append_column("n_entries", counts)

    def read_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_slice in (row for batch in batches for row in batch.to_pylist()):
            start_index = file_slice["n_earlier"]
            for _, chunk in parser.runs(_iter_slice_as_json_array(file_slice)):
                positions = pa.array(
                    range(start_index, start_index + len(chunk)), pa.int32()
                )
                columns = [
                    pa.repeat(file_slice["path"], len(chunk)),
                    positions,
                    parser.records(chunk),
                ]
                yield pa.record_batch(columns, ["path", "position", "record"])
                start_index += len(chunk)

    slice_counts = checkpoint(
        slices.repartition(n_tasks).mapInArrow(add_entry_counts, _SLICE_SCHEMA)
    )
    file_stats = slice_counts.groupBy("path").agg(
        F.every(F.isnotnull("n_entries")).alias("is_good"),
        F.sum("n_entries").alias("n_entries"),
    )
    running_total = F.sum("n_entries").over(Window.partitionBy("path").orderBy("start"))
    entry_schema = StructType.fromDDL("path string, position int").add(
        "record", parser.record_type
    )
    entries = (
        slice_counts.withColumn("n_earlier", running_total - F.col("n_entries"))
        .join(file_stats.where("is_good"), "path", "left_semi")
        .repartition(n_tasks)
        .mapInArrow(read_entries, entry_schema)
        .withColumn("is_good", F.lit(True))
    )
    invalid_or_empty_files = file_stats.where("NOT is_good OR n_entries = 0").drop(
        "n_entries"
    )
    return entries.unionByName(invalid_or_empty_files, allowMissingColumns=True)


def _iter_slice_as_json_array(file_slice: dict) -> Iterator[bytes]:
    """Yield a slice in blocks, replacing its boundary commas with brackets to form a JSON array."""
    start = file_slice["start"]
    stop = file_slice["stop"]
    if start:
        yield b"["
    with open_arrow_file(file_slice["path"]) as file:
        for offset in range(start + bool(start), stop, BLOCK_BYTES):
            yield file.read_at(min(BLOCK_BYTES, stop - offset), offset)
    if stop < file_slice["length"]:
        yield b"]"
