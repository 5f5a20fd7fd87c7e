"""Partition the windows of a corpus into bounded-size blocks, co-locating identical windows.

A window's block id is the hash of its first trigger. When many distinct phrases end in the same
trigger, as at the boundaries of a widely duplicated passage, the skewed block is split by each
window's distance from the trigger. Windows at similar distances share more bytes than just the
trigger, and these bytes are hashed into the new block id. The finest level hashes the whole window.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.frames import Arrays, Batches, split_batches, map_batches
from threatlens.llm.prefix_free import PrefixFreeParser
from threatlens.llm.texts import concat_ranges, hash_spans, to_byte_buffer
from threatlens.operators.scaling import top_n_rows
from threatlens.session import cached

PIECE_BYTES = 128 << 10

_BLOCK_SPACING_DIVISORS = (16, 4, 1)
_SAMPLES_PER_BLOCK = 32
_MAX_LISTED_BLOCKS = 100_000


class Segments(NamedTuple):
    """Runs of ``size`` windows beginning at ``start``, each within one phrase and one ``block``."""

    start: np.ndarray
    size: np.ndarray
    block: np.ndarray


@dataclass(frozen=True)
class PhraseBlocks:
    """Sorted ids of the oversized blocks to split (``crowded``) and of the ``frequent`` blocks.

    Like range partition bounds, both are estimated from a sample and only affect work distribution.
    """

    parser: PrefixFreeParser
    crowded: np.ndarray
    frequent: np.ndarray

    @classmethod
    def estimate(
        cls, texts: DataFrame, parser: PrefixFreeParser, size: int
    ) -> "PhraseBlocks":
        """Split blocks until each is expected to hold at most ``size`` distinct segments."""
        fraction = min(_SAMPLES_PER_BLOCK / size, 1.0)
        blocks = cls(parser, np.empty(0, np.int64), np.empty(0, np.int64))
        with cached(texts.sample(fraction, seed=0)) as sample:
            for _ in range(len(_BLOCK_SPACING_DIVISORS) + 1):
                block_stats = blocks._census(sample, fraction * size)
                frequent = block_stats["block"].to_numpy()
                oversized = frequent[
                    block_stats["n_distinct"].to_numpy() > fraction * size
                ]
                blocks = replace(blocks, crowded=np.union1d(blocks.crowded, oversized))
                if not len(oversized):
                    break
        return replace(blocks, frequent=np.sort(frequent))

    def stretches(self, data: np.ndarray, offsets: np.ndarray) -> Segments:
        """Split the texts in ``data`` into segments. Each window belongs to exactly one segment."""
        depth = self.parser.depth
        flank = self.parser.flank
        start, size, max_distance = self.parser.parse(data, offsets)
        phrases = np.array(
            [start + max_distance, max_distance - size + 1, max_distance]
        )
        segments = []
        for step in (
            flank + 1,
            *(step for step in _BLOCK_SPACING_DIVISORS if step <= flank),
        ):
            first_bin, last_bin = phrases[1:] // step
            low = concat_ranges(first_bin, last_bin - first_bin + 1) * step
            high = np.minimum(low + step - 1, flank)
            trigger, min_distance, max_distance = phrases = np.repeat(
                phrases, last_bin - first_bin + 1, axis=1
            )
            np.maximum(min_distance, low, out=min_distance)
            np.minimum(max_distance, high, out=max_distance)
            block = (
                hash_spans(data, trigger - low, depth - high + low).view(np.int64)
                + step
            )
            needs_split = _isin_sorted(block, self.crowded) & (step > 1)
            segments.append(
                np.array(
                    [trigger - max_distance, max_distance - min_distance + 1, block]
                )[:, ~needs_split]
            )
            if not (phrases := phrases[:, needs_split]).size:
                break
        return Segments(*np.hstack(segments))

    def in_pieces(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, Segments]]:
        """Yield overlapping byte chunks, each with its chunk-relative text offsets and segments."""
        data, offsets = to_byte_buffer(texts)
        for start in range(0, len(data), PIECE_BYTES):
            chunk = data[start : start + PIECE_BYTES + self.parser.depth - 1]
            relative_offsets = offsets - start
            yield chunk, relative_offsets, self.stretches(
                chunk, np.clip(relative_offsets, 0, len(chunk))
            )

    def is_frequent(self, blocks: np.ndarray) -> np.ndarray:
        return _isin_sorted(blocks, self.frequent)

    def _census(self, sample: DataFrame, threshold: float) -> pa.Table:
        """Count total and distinct segments for blocks with more than ``threshold`` segments."""

        def hash_segments(batches: Batches) -> Iterator[Arrays]:
            for batch in split_batches(batches):
                for chunk, _, (start, size, block) in self.in_pieces(batch["text"]):
                    hashes = hash_spans(chunk, start, size + self.parser.depth - 1)
                    yield block, hashes.view(np.int64)

        counts = (
            map_batches(sample, hash_segments, "block long, name long")
            .groupBy("block")
            .agg(F.count("*").alias("n"), F.count_distinct("name").alias("n_distinct"))
            .filter(F.col("n") > threshold)
        )
        priority_order = [F.desc(F.col("n_distinct") > threshold), F.desc("n"), "block"]
        return top_n_rows(counts, priority_order, _MAX_LISTED_BLOCKS).toArrow()


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values, "right") > np.searchsorted(
        sorted_values, values
    )
