"""Exact substring deduplication: remove every repeated passage using prefix-free parsing.

A window is repeated if it equals a neighbor in the sorted order of all windows. Equal windows share
a block (see ``phrase_blocks``), so that order can be built one block at a time:

1. Each distinct text is parsed into *segments* (``stretch`` in column names): a phrase plus the
   following bytes that its windows cover. A segment that is alone in its block cannot have a
   duplicate, so its bytes are not shuffled to that block.
2. The remaining segments are partitioned by block. Duplicates are merged and counted, both before
   and after the shuffle.
3. Each task builds the dictionary and parse of its blocks, and combines their suffix arrays to
   sort all of their windows (see ``suffix_order``).
4. The repeated bytes of a segment are removed from every occurrence of that segment.

Hashes are only used to assign blocks. Window equality is always determined by comparing bytes.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.llm.frames import (
    Arrays,
    Batches,
    group_offsets,
    split_batches,
    map_batches,
    to_numpy_columns,
    pack_rows,
    row_key,
    unpack_rows,
    rebatch_by_group,
)
from threatlens.llm.phrase_blocks import PIECE_BYTES, PhraseBlocks
from threatlens.llm.prefix_free import PrefixFreeParser
from threatlens.llm.suffix_order import ParsedTexts
from threatlens.llm.texts import (
    to_binary_array,
    to_list_array,
    flatten_list_array,
    merge_spans,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    extract_spans,
    to_byte_buffer,
)
from threatlens.operators.scaling import join_skewed
from threatlens.session import checkpoint

BLOCK_PHRASES = 1024

_MAX_TRACKED_SEGMENTS = 100_000
_RUN_SCHEMA = "number long, start int, size int"
_RUN_FIELDS = ["number", "start", "size"]


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    whole_characters: bool = False,
    block_phrases: int = BLOCK_PHRASES,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    ``text_column`` is replaced with ``n_bytes`` (its UTF-8 size), ``removed`` (the maximal spans of
    removed bytes, as ``start`` and ``end``) and ``kept_bytes``. All occurrences are removed,
    including overlapping ones and those within a single text, so duplicate rows lose their entire
    text unless it is too short. Matches never cross text boundaries. With ``whole_characters``,
    spans are extended to character boundaries.

    Ids are only used to distribute duplicates across tasks and may be null or non-unique.
    ``block_phrases`` is the size above which a block is split; it does not affect the result.
    """
    parser = PrefixFreeParser(min_bytes)
    rows = pack_rows(docs, text_column).withColumn("key", row_key(id_column))
    key_counts = checkpoint(rows.groupBy("key").count()).withColumn(
        "digest", F.col("key.digest")
    )
    distinct_texts = checkpoint(
        key_counts.groupBy("digest")
        .agg(F.min("key.id").alias("id"), F.sum("count").alias("copies"))
        .withColumn("number", F.monotonically_increasing_id())
    )
    canonical_keys = distinct_texts.select(
        F.struct("id", "digest").alias("key"), "number", "copies"
    )

    # Every join reads the same columns of the rows, so Spark shuffles the texts only once.
    # Sorting makes retries deterministic: a rerun task builds the same pieces and output rows.
    def join_texts(metadata: DataFrame) -> DataFrame:
        return rows.join(metadata, "key", "left").sortWithinPartitions("key")

    def group_runs_by_text(runs: DataFrame) -> DataFrame:
        run_list = F.collect_list(F.struct("start", "size")).alias("list")
        return runs.repartition("number").groupBy("number").agg(run_list)

    estimated_blocks = PhraseBlocks.estimate(rows.select("text"), parser, block_phrases)
    blocks = docs.sparkSession.sparkContext.broadcast(estimated_blocks)
    candidate_runs = group_runs_by_text(
        _find_candidate_runs(join_texts(canonical_keys), blocks)
    )
    segments = _extract_segments(
        join_texts(candidate_runs.join(canonical_keys, "number")), blocks
    )
    repeats = group_runs_by_text(_find_repeated_runs(segments, parser)).join(
        distinct_texts, "number"
    )
    repeats_by_key = join_skewed(key_counts, repeats, "digest").select("key", "list")
    deduplicated = _remove_repeated_spans(
        join_texts(repeats_by_key), min_bytes, whole_characters
    )
    return unpack_rows(deduplicated, "n_bytes", "removed", "kept_bytes")


def drop_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove repeated passages from ``text_column`` at character boundaries, keeping all columns.

    Rows left with only whitespace after removal are dropped. Rows with no repeated passage are
    unchanged, including those with null or empty text.
    """
    packed = pack_rows(docs, text_column, keep_text=True).select(
        F.col("row")[id_column].alias("id"),
        F.col("row")
        .withField(f"`{text_column}`", F.substring(F.col("row")[text_column], 1, 0))
        .alias("blank"),
        "text",
    )
    deduplicated = remove_repeated_bytes(packed, min_bytes, "id", whole_characters=True)
    kept_text = F.col("kept_bytes").cast("string")
    row = F.col("blank").withField(
        f"`{text_column}`", F.concat(F.col("blank")[text_column], kept_text)
    )
    return unpack_rows(
        deduplicated.filter((F.size("removed") == 0) | kept_text.rlike(r"\S")).select(
            row.alias("row")
        )
    )


def _find_candidate_runs(numbered_texts: DataFrame, blocks: Broadcast) -> DataFrame:
    """Return runs (``number``, ``start``, ``size``) of windows whose block has multiple segments.

    If a block is frequent or has already appeared in the same piece, its segment is a known
    candidate and need not be shuffled to that block. Such segments are merged and spread across
    partitions. Segments of duplicated texts are also known candidates, but are still shuffled to
    their blocks so that other segments there can detect them.
    """

    def parse_texts(batches: Batches) -> Iterator[Arrays]:
        for chunk in _iter_numbered_chunks(batches):
            text_ids, copies = to_numpy_columns(chunk, "number", "copies")
            for _, offsets, (start, size, block) in blocks.value.in_pieces(
                chunk["text"]
            ):
                block_ids, first_idx, counts = np.unique(
                    block, return_index=True, return_counts=True
                )
                is_infrequent = ~blocks.value.is_frequent(block_ids)
                first_idx = first_idx[is_infrequent]
                is_known_candidate = (
                    counts[is_infrequent]
                    * _locate_positions(start[first_idx], offsets, copies)[0]
                    > 1
                )
                yield block[first_idx], *_locate_positions(
                    start[first_idx], offsets, text_ids
                ), size[first_idx], is_known_candidate

                begin, end = merge_spans(
                    np.delete(start, first_idx), np.delete(start + size, first_idx)
                )
                if len(begin):
                    text_id, start = _locate_positions(begin, offsets, text_ids)
                    is_known_candidate = np.ones(len(begin), bool)
                    yield _unique_block_ids(
                        text_id, start
                    ), text_id, start, end - begin, is_known_candidate

    segment_count = F.count("*").over(Window.partitionBy("block"))
    return (
        map_batches(
            numbered_texts, parse_texts, f"block long, {_RUN_SCHEMA}, is_sure boolean"
        )
        .withColumn("n_stretches", segment_count)
        .filter("is_sure OR n_stretches > 1")
        .select("number", "start", "size")
    )


def _iter_numbered_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
    return split_batches(batch.filter(batch["number"].is_valid()) for batch in batches)


def _locate_positions(
    positions: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label of the text containing each position, and the offset within that text."""
    text_idx = np.searchsorted(offsets, positions, "right") - 1
    return labels[text_idx], positions - offsets[text_idx]


def _unique_block_ids(text_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash each corpus position to its own block id."""
    return mix64(mix64(text_ids).view(np.int64) + starts).view(np.int64)


def _extract_segments(texts_with_runs: DataFrame, blocks: Broadcast) -> DataFrame:
    """Return each segment's bytes (``stretch``), ``block``, ``count`` and locations (``places``).

    A location is a run of positions that begins and ends at a start of the segment, so periodic
    text produces few locations as well as few segments. Once a task has sent a segment to a
    frequent block twice, further copies add no information. They are spread across partitions
    instead, as an empty segment with locations that span all of their windows.
    """

    def extract_excerpts(chunk: pa.RecordBatch, window_bytes: int) -> pa.RecordBatch:
        data, offsets = to_byte_buffer(chunk["text"])
        runs, run_offsets = flatten_list_array(chunk["list"])
        start, size = to_numpy_columns(runs, "start", "size")
        begin = offsets[parent_indices(run_offsets)] + start
        begin, end = merge_spans(begin, begin + size)
        n_pieces = -((begin - end) // PIECE_BYTES)
        begin = np.repeat(begin, n_pieces) + PIECE_BYTES * concat_ranges(
            np.zeros_like(n_pieces), n_pieces
        )
        sizes = (
            np.minimum(np.repeat(end, n_pieces) - begin, PIECE_BYTES) + window_bytes - 1
        )
        row_idx, start = _locate_positions(begin, offsets, np.arange(chunk.num_rows))
        metadata = (
            chunk.select(["number", "copies"])
            .take(row_idx)
            .append_column("start", start)
        )
        return metadata.append_column("text", extract_spans(data, begin, sizes))

    def emit_segments(batches: Batches) -> Iterator[Arrays]:
        window_bytes = blocks.value.parser.depth
        sent_counts = Counter()
        chunks = _iter_numbered_chunks(batches)
        for piece in split_batches(
            (extract_excerpts(chunk, window_bytes) for chunk in chunks), PIECE_BYTES
        ):
            data, offsets = to_byte_buffer(piece["text"])
            position, size, block = blocks.value.stretches(data, offsets)
            segments = extract_spans(
                data, position, size + window_bytes - 1
            ).dictionary_encode()
            order = np.lexsort([position, segments.indices])
            segment_id = segments.indices.to_numpy()[order]
            row_idx, relative_start = _locate_positions(
                position[order], offsets, np.arange(piece.num_rows)
            )
            text_id, start = (
                values[row_idx] for values in to_numpy_columns(piece, "number", "start")
            )
            start = start + relative_start

            segment_offsets = group_offsets(segment_id)
            block = block[order[segment_offsets[:-1]]]
            size = size[order[segment_offsets[:-1]]]
            counts = np.add.reduceat(
                piece["copies"].to_numpy()[row_idx], segment_offsets[:-1]
            )
            is_frequent = blocks.value.is_frequent(block)
            is_known_repeat = _check_and_count_repeats(
                sent_counts, segments.dictionary, counts, is_frequent
            )

            run_offsets = group_offsets(
                segment_id, row_idx, np.cumsum(np.diff(start, prepend=0) > window_bytes)
            )
            first = run_offsets[:-1]
            last = run_offsets[1:] - 1
            run_size = (
                start[last]
                - start[first]
                + np.where(is_known_repeat, size, 1)[segment_id[first]]
            )
            locations = pa.StructArray.from_arrays(
                [text_id[first], start[first], run_size], _RUN_FIELDS
            )
            yield (
                np.where(
                    is_known_repeat,
                    _unique_block_ids(
                        text_id[segment_offsets[:-1]], start[segment_offsets[:-1]]
                    ),
                    block,
                ),
                pc.if_else(is_known_repeat, b"", segments.dictionary),
                counts,
                to_list_array(locations, np.searchsorted(run_offsets, segment_offsets)),
            )

    schema = (
        f"block long, stretch binary, count long, places array<struct<{_RUN_SCHEMA}>>"
    )
    return map_batches(texts_with_runs, emit_segments, schema)


def _check_and_count_repeats(
    sent_counts: Counter, segments: pa.Array, counts: np.ndarray, is_tracked: np.ndarray
) -> np.ndarray:
    """Flag tracked segments already counted more than once, then update ``sent_counts``."""
    if len(sent_counts) > _MAX_TRACKED_SEGMENTS:
        sent_counts.clear()
    is_repeat = np.zeros(len(counts), bool)
    batch_counts = dict(
        zip(segments.filter(is_tracked).to_numpy(False), counts[is_tracked].tolist())
    )
    is_repeat[is_tracked] = [sent_counts[segment] > 1 for segment in batch_counts]
    sent_counts.update(batch_counts)
    return is_repeat


def _find_repeated_runs(segments: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Return runs of windows that together cover exactly the bytes of the repeated windows."""

    def find_repeats(batches: Batches) -> Iterator[Arrays]:
        for batch in rebatch_by_group(
            split_batches(batches, column="stretch"), "block"
        ):
            encoded = batch["stretch"].dictionary_encode()
            segment_id = encoded.indices.to_numpy()
            counts = np.bincount(segment_id, batch["count"].to_numpy())
            first, last = _find_repeat_bounds(encoded.dictionary, counts, parser)
            locations, location_offsets = flatten_list_array(batch["places"])
            segment_id = segment_id[parent_indices(location_offsets)]
            has_repeat = (first <= last)[segment_id]
            text_id, start, size = to_numpy_columns(
                locations.filter(has_repeat), *_RUN_FIELDS
            )
            yield text_id, start + first[segment_id[has_repeat]], size + (last - first)[
                segment_id[has_repeat]
            ]

    segments_by_block = segments.repartition("block").sortWithinPartitions("block")
    return map_batches(segments_by_block, find_repeats, _RUN_SCHEMA)


def _find_repeat_bounds(
    segments: pa.Array, counts: np.ndarray, parser: PrefixFreeParser
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of each segment's first and last repeated window (first > last if none).

    The windows of a segment overlap, so these two cover every window between them. Both offsets are
    0 for the empty segment, which leaves its locations unchanged.
    """
    data, offsets = to_byte_buffer(segments)
    first = np.diff(offsets)
    last = np.zeros(len(segments), np.int64)
    if len(data):
        windows = ParsedTexts(parser, data, offsets).sorted_windows()
        segment_id = parent_indices(offsets)[windows.starts]
        key_offsets = group_offsets(windows.keys)
        is_repeated = np.repeat(
            np.add.reduceat(counts[segment_id], key_offsets[:-1]) > 1,
            np.diff(key_offsets),
        )
        segment_id = segment_id[is_repeated]
        relative_starts = windows.starts[is_repeated] - offsets[segment_id]
        np.minimum.at(first, segment_id, relative_starts)
        np.maximum.at(last, segment_id, relative_starts)
    return first, last


def _remove_repeated_spans(
    texts_with_repeats: DataFrame, min_bytes: int, whole_characters: bool
) -> DataFrame:
    def remove_spans(batches: Batches) -> Iterator[Arrays]:
        for chunk in split_batches(batches):
            data, offsets = to_byte_buffer(chunk["text"])
            repeats, repeat_offsets = flatten_list_array(chunk["list"])
            text_idx = parent_indices(repeat_offsets)
            start, size = to_numpy_columns(repeats, "start", "size")
            begin = offsets[text_idx] + start
            end = begin + size + min_bytes - 1
            if whole_characters:
                is_continuation_byte = np.append(data >> 6 == 2, False)
                is_continuation_byte[offsets] = False
                for _ in range(3):
                    begin = begin - is_continuation_byte[begin]
                    end = end + is_continuation_byte[end]

            # Shift each text by its index so that spans of adjacent texts are not merged.
            shifted_offsets = offsets + np.arange(len(offsets))
            begin, end = merge_spans(begin + text_idx, end + text_idx)
            span_offsets = np.searchsorted(begin, shifted_offsets)
            text_idx = parent_indices(span_offsets)
            bounds = begin - shifted_offsets[text_idx], end - shifted_offsets[text_idx]
            spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
            boundaries = np.column_stack([begin - text_idx, end - text_idx]).ravel()
            run_lengths = np.diff(boundaries, prepend=0, append=len(data))
            kept_bytes = data[
                np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
            ]
            kept_offsets = offsets - sizes_to_offsets(end - begin)[span_offsets]
            removed_spans = to_list_array(spans, span_offsets)
            yield chunk["row"], np.diff(offsets), removed_spans, to_binary_array(
                kept_bytes, kept_offsets
            )

    output_template = texts_with_repeats.selectExpr(
        "row",
        "0L AS n_bytes",
        "array(named_struct('start', 0L, 'end', 0L)) AS removed",
        "X'' AS kept_bytes",
    )
    return map_batches(texts_with_repeats, remove_spans, output_template.schema)
