"""Align the output of two tokenizers on the same texts and count overlapping token id pairs.

Each text is split into byte ranges. A task converts each range to a ``Fragment``, and a tree
reduction, with one shuffle per level, merges adjacent fragments until one covers the whole text.
Each range includes the full words at both of its boundaries so that it can be tokenized on its own.
Most texts fit in a single range and are aligned without a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threatlens.llm.bpe import BpeTokenizer
from threatlens.llm.fragments import Fragment, Tokens, fragments, links
from threatlens.llm.frames import (
    Arrays,
    Batches,
    digest,
    split_batches,
    map_batches,
    map_texts,
    to_numpy_columns,
    pack_rows,
    iter_rows,
    rows_to_column_chunks,
    unpack_rows,
)
from threatlens.llm.sentence_pieces import PieceTokenizer, find_word_offsets
from threatlens.llm.texts import (
    to_binary_array,
    flatten_list_array,
    sizes_to_offsets,
    parent_indices,
    to_byte_buffer,
)
from threatlens.operators.scaling import MAX_BROADCAST_ROWS, join_skewed, top_n_rows
from threatlens.session import checkpoint, new_workspace_path

RANGE_BYTES = 32 << 10

_CHUNK_BYTES = 1 << 20
_RANGE_KEY_SCHEMA = "digest binary, place int"
_FRAGMENT_SCHEMA = f"{_RANGE_KEY_SCHEMA}, prefix binary, closed binary, suffix binary, faithful boolean"
_COUNT_COLUMNS = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"


def align_tokens(
    docs: DataFrame,
    a: BpeTokenizer,
    b: PieceTokenizer,
    text: str = "text",
    range_bytes: int = RANGE_BYTES,
    fan_in: int = 16,
) -> "Alignment":
    """Tokenize each text once with both tokenizers and write its groups to the shared workspace.

    B prepends a space to each text, so the same space is added for A. Special token strings are
    treated as plain text. A text yields no tokens if it is null or empty, or if either side's
    tokens do not reproduce it exactly, e.g. when it contains U+2581. ``range_bytes`` and ``fan_in``
    (the number of fragments merged per step) are tuning parameters and do not affect the result.
    """
    if range_bytes < 1 or fan_in < 2:
        raise ValueError(
            "Ranges need a byte, and a step has to join at least two fragments."
        )
    spark = docs.sparkSession
    tokenizer_specs = [
        (a.spellings, a.encoder_factory(specials=False)),
        (b.spellings, b.encoder_factory()),
    ]
    tokenizers_bc = spark.sparkContext.broadcast(tokenizer_specs)
    prefixed_text = F.when(F.col("text") == "", "").otherwise(
        F.concat(F.lit(" "), "text")
    )
    packed_df = pack_rows(docs, text).withColumn("text", prefixed_text.cast("binary"))
    is_long = F.length("text") > range_bytes

    long_df = packed_df.filter(is_long).withColumn("digest", digest(F.col("text")))
    scripts_df = _align_long_texts(
        long_df.select("digest", "text"), tokenizers_bc, range_bytes, fan_in
    )
    aligned_df = _align_short_texts(packed_df.filter(~is_long), tokenizers_bc).union(
        join_skewed(long_df.drop("text"), scripts_df, "digest").select("row", "script")
    )
    output_path = new_workspace_path(spark, "alignment")
    aligned_df.write.parquet(output_path, compression="zstd")
    token_lengths = (
        pc.binary_length(vocab).to_numpy().astype(np.int64)
        for vocab, _ in tokenizer_specs
    )
    return Alignment(
        spark.read.schema(aligned_df.schema).parquet(output_path),
        _TokenByteLengths(*token_lengths),
    )


@dataclass(frozen=True)
class _TokenByteLengths:
    """Token lengths in bytes for tokenizers A and B, indexed by token id."""

    a: np.ndarray
    b: np.ndarray


@dataclass(frozen=True)
class Alignment:
    """An aligned corpus: the input rows, each with its token groups encoded in ``script``."""

    scripts: DataFrame
    sizes: _TokenByteLengths

    @cached_property
    def link_counts(self) -> DataFrame:
        """Return the corpus-wide ``count`` of byte overlaps for each (``a_id``, ``b_id``) pair.

        ``is_best`` is true if no other id of A overlaps this ``b_id`` more often.
        """
        token_lengths = self.sizes

        def count_links(batches: Batches) -> Iterator[Arrays]:
            for chunk in split_batches(batches, 4 * _CHUNK_BYTES, "script"):
                yield pa.array(
                    _ScriptBatch(chunk["script"], token_lengths).pairs
                ).value_counts().flatten()

        partial_df = map_batches(
            self.scripts.select("script"), count_links, "pair long, count long"
        )
        counts_df = checkpoint(
            partial_df.groupBy("pair").agg(F.sum("count").alias("count"))
        ).selectExpr(
            "int(shiftright(pair, 32)) AS a_id",
            "int(pair & 4294967295) AS b_id",
            "count",
        )
        max_counts_df = counts_df.groupBy("b_id").agg(F.max("count").alias("highest"))
        is_best = (F.col("count") == F.col("highest")).alias("is_best")
        return checkpoint(
            counts_df.join(F.broadcast(max_counts_df), "b_id").select(
                "a_id", "b_id", "count", is_best
            )
        )

    def per_document(self, max_broadcast_pairs: int = MAX_BROADCAST_ROWS) -> DataFrame:
        """Return the input rows with the text column replaced by alignment statistics.

        - ``groups``: the ids of A and B in each group, formatted as ``a1,a2|b1;a3|b2,b3``.
        - ``n_a``, ``n_b``, ``n_groups``: the number of A tokens, B tokens and groups.
        - ``n_links``: the number of links, i.e. token pairs whose bytes overlap.
        - ``n_best`` and ``count_sum``: the sums of ``is_best`` and ``count`` over those links.

        All are 0 or empty for a text without tokens. Counts for the ``max_broadcast_pairs`` most
        frequent pairs are broadcast; the rest are looked up with a join.
        """
        token_lengths = self.sizes
        counts_df = self.link_counts.select(
            _pair_key(), "count", F.col("is_best").cast("long")
        )
        top_pairs = top_n_rows(
            counts_df, [F.desc("count"), "pair"], max_broadcast_pairs
        ).toArrow()
        sorted_columns = [column.to_numpy() for column in top_pairs.sort_by("pair")]
        pair_counts_bc = self.scripts.sparkSession.sparkContext.broadcast(
            _PairCounts(*sorted_columns)
        )
        id_strings_bc = self.scripts.sparkSession.sparkContext.broadcast(
            _build_id_strings(token_lengths)
        )

        def compute_stats(chunk: pa.Array) -> Arrays:
            batch = _ScriptBatch(chunk, token_lengths)
            count, is_best = pair_counts_bc.value.of(batch.pairs)
            return (
                batch.written(id_strings_bc.value),
                np.diff(batch.a_offsets),
                np.diff(batch.offsets - batch.a_offsets),
                _segment_sums(batch.ends_run & (batch.codes < 0), batch.offsets),
                np.diff(batch.link_offsets),
                _segment_sums(is_best, batch.link_offsets),
                _segment_sums(count, batch.link_offsets),
            )

        if top_pairs.num_rows < max_broadcast_pairs:
            scripts_df = self.scripts.selectExpr(
                "*", "0L AS rare_best", "0L AS rare_sum"
            )
        else:
            scripts_df = _add_rare_link_sums(
                self.scripts, counts_df, pair_counts_bc, token_lengths
            )
        stats_schema = ", ".join(
            ["groups string", *(f"{name} long" for name in _COUNT_COLUMNS)]
        )
        stats_df = map_texts(
            scripts_df, compute_stats, stats_schema, _CHUNK_BYTES, "script"
        ).withColumns(
            {
                "n_best": F.expr("n_best + rare_best"),
                "count_sum": F.expr("count_sum + rare_sum"),
            }
        )
        return unpack_rows(stats_df, *_COUNT_COLUMNS, "groups")


class _RangeAligner:
    """Aligns byte ranges using task-local encoders for both tokenizers."""

    def __init__(self, tokenizers_bc: Broadcast):
        self._sides = [(vocab, factory()) for vocab, factory in tokenizers_bc.value]

    def fragments(
        self, contexts: pa.Array, begins: np.ndarray, ends: np.ndarray
    ) -> list[Fragment]:
        """Return a fragment for one byte range per context. Contexts must be whole words."""
        encoded = [(vocab, encoder.encode(contexts)) for vocab, encoder in self._sides]
        lossless_mask = np.logical_and(
            *(_tokens_match_texts(*encoding, contexts) for encoding in encoded)
        )
        a_tokens, b_tokens = (
            Tokens.of(
                ids.filter(lossless_mask).flatten().to_numpy(),
                np.diff(to_byte_buffer(vocab)[1]),
            )
            for vocab, ids in encoded
        )
        starts = to_byte_buffer(contexts.filter(lossless_mask))[1][:-1]
        fragment_iter = fragments(
            a_tokens,
            b_tokens,
            starts + begins[lossless_mask],
            starts + ends[lossless_mask],
        )
        return [
            next(fragment_iter) if is_lossless else Fragment(faithful=False)
            for is_lossless in lossless_mask
        ]


def _tokens_match_texts(
    vocab: pa.Array, id_lists: pa.Array, texts: pa.Array
) -> np.ndarray:
    ids, offsets = flatten_list_array(id_lists)
    data, token_offsets = to_byte_buffer(vocab.take(ids))
    return pc.equal(to_binary_array(data, token_offsets[offsets]), texts).to_numpy(
        False
    )


def _align_short_texts(packed_df: DataFrame, tokenizers_bc: Broadcast) -> DataFrame:
    def align_texts(batches: Batches) -> Iterator[Arrays]:
        aligner = None
        for chunk in split_batches(batches, _CHUNK_BYTES):
            aligner = aligner or _RangeAligner(tokenizers_bc)
            ends = np.diff(to_byte_buffer(chunk["text"])[1])
            text_fragments = aligner.fragments(chunk["text"], np.zeros_like(ends), ends)
            yield chunk["row"], [
                fragment.script().tobytes() for fragment in text_fragments
            ]

    return map_batches(
        packed_df,
        align_texts,
        StructType([packed_df.schema["row"]]).add("script", "binary"),
    )


def _align_long_texts(
    texts_df: DataFrame, tokenizers_bc: Broadcast, range_bytes: int, fan_in: int
) -> DataFrame:
    """Return the ``script`` for each ``digest``. Duplicate texts are aligned only once."""

    def split_text(text: bytes) -> Iterator[tuple[bytes, int, int]]:
        """Yield ``(context, begin, end)`` for each byte range of the text.

        A word longer than a range keeps only one boundary, so it is tokenized at most twice.
        """
        word_offsets = find_word_offsets(
            np.frombuffer(text, np.uint8), np.array([0, len(text)])
        )
        boundaries = np.arange(0, len(text), range_bytes)
        word_idx, first_idx = np.unique(
            np.searchsorted(word_offsets, boundaries, "right") - 1, return_index=True
        )
        begins = boundaries[first_idx]
        ends = np.append(boundaries[first_idx[1:]], len(text))
        context_begins = word_offsets[word_idx]
        context_ends = word_offsets[np.searchsorted(word_offsets, ends)]
        for context_begin, begin, end, context_end in zip(
            context_begins, begins, ends, context_ends
        ):
            yield text[
                context_begin:context_end
            ], begin - context_begin, end - context_begin

    def split_into_ranges(batches: Batches) -> Iterator[Arrays]:
        range_rows = (
            (key, range_idx, *text_range)
            for key, text in iter_rows(split_batches(batches))
            for range_idx, text_range in enumerate(split_text(text))
        )
        return rows_to_column_chunks(range_rows, lambda row: len(row[2]))

    def align_ranges(batches: Batches) -> Iterator[Arrays]:
        aligner = None
        for chunk in split_batches(batches, _CHUNK_BYTES):
            aligner = aligner or _RangeAligner(tokenizers_bc)
            range_fragments = aligner.fragments(
                chunk["text"], *to_numpy_columns(chunk, "begin", "end")
            )
            yield chunk["digest"], chunk["place"], *zip(
                *map(_fragment_to_row, range_fragments)
            )

    def merge_fragments(batches: Batches) -> Iterator[Arrays]:
        rows_by_parent = groupby(
            iter_rows(batches), lambda row: (row[0], row[1] // fan_in)
        )
        merged_rows = (
            (
                *parent_key,
                *_fragment_to_row(
                    reduce(
                        Fragment.then, (_fragment_from_row(row[2:]) for row in children)
                    )
                ),
            )
            for parent_key, children in rows_by_parent
        )
        return rows_to_column_chunks(
            merged_rows, lambda row: sum(len(part or b"") for part in row[2:5])
        )

    ranges_df = map_batches(
        texts_df,
        split_into_ranges,
        f"{_RANGE_KEY_SCHEMA}, text binary, begin int, end int",
    )
    fragments_df = map_batches(ranges_df.distinct(), align_ranges, _FRAGMENT_SCHEMA)
    max_text_bytes = texts_df.agg(F.max(F.length("text"))).first()[0] or 0
    covered_bytes = range_bytes
    while covered_bytes < max_text_bytes:
        partitioned_df = fragments_df.repartition(
            "digest", F.expr(f"place div {fan_in:d}")
        )
        sorted_df = partitioned_df.sortWithinPartitions("digest", "place")
        fragments_df = map_batches(sorted_df, merge_fragments, _FRAGMENT_SCHEMA)
        covered_bytes *= fan_in
    script = F.concat("prefix", F.coalesce("closed", F.lit(b"")))
    return fragments_df.select("digest", script.alias("script"))


def _fragment_to_row(fragment: Fragment) -> tuple:
    return (
        *(None if part is None else part.tobytes() for part in fragment[:3]),
        fragment.faithful,
    )


def _fragment_from_row(row: tuple) -> Fragment:
    parts = (
        None if part is None else np.frombuffer(part, np.int32) for part in row[:3]
    )
    return Fragment(*parts, faithful=row[3])


class _ScriptBatch:
    """The concatenated scripts of a batch of texts, with each link's ids packed into an int64."""

    def __init__(self, scripts: pa.Array, token_lengths: _TokenByteLengths):
        data, byte_offsets = to_byte_buffer(scripts)
        self.codes = data.view(np.int32)
        self.offsets = byte_offsets // 4
        is_a = self.codes >= 0
        a_tokens = Tokens.of(self.codes[is_a], token_lengths.a)
        b_tokens = Tokens.of(~self.codes[~is_a], token_lengths.b)
        a_indices, b_indices = links(a_tokens, b_tokens)
        self.pairs = (
            a_tokens.ids[a_indices].astype(np.int64) << 32 | b_tokens.ids[b_indices]
        )
        self.ends_run = is_a != np.append(is_a[1:], True)[: len(is_a)]
        self.a_offsets = sizes_to_offsets(is_a)[self.offsets]
        self.link_offsets = np.searchsorted(a_indices, self.a_offsets)

    def written(self, id_strings: pa.Array) -> pa.Array:
        is_b = self.codes < 0
        ids = np.where(is_b, ~self.codes, self.codes)
        string_indices = 3 * ids + self.ends_run + (self.ends_run & is_b)
        data, offsets = to_byte_buffer(id_strings.take(string_indices))
        return pc.binary_slice(
            to_binary_array(data, offsets[self.offsets]), 0, -1
        ).view(pa.string())


def _build_id_strings(token_lengths: _TokenByteLengths) -> pa.Array:
    """Build a lookup table of decimal id strings, with one entry per id and trailing separator."""
    n_ids = max(len(token_lengths.a), len(token_lengths.b))
    return pa.array(
        [f"{token_id}{separator}" for token_id in range(n_ids) for separator in ",|;"]
    )


class _PairCounts:
    """Lookup table of ``count`` and ``is_best``, sorted by pair key. Missing pairs return zeros."""

    def __init__(self, pairs: np.ndarray, *values: np.ndarray):
        self._pairs = np.append(pairs, np.iinfo(np.int64).max)
        self._values = [np.append(column, 0) for column in values]

    def of(self, pairs: np.ndarray) -> Iterable[np.ndarray]:
        encoded = pa.array(pairs).dictionary_encode()
        unique_pairs = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        positions = np.searchsorted(self._pairs, unique_pairs)
        positions[self._pairs[positions] != unique_pairs] = -1
        return [column[positions][indices] for column in self._values]


def _add_rare_link_sums(
    scripts_df: DataFrame,
    counts_df: DataFrame,
    pair_counts_bc: Broadcast,
    token_lengths: _TokenByteLengths,
) -> DataFrame:
    """Add ``rare_best`` and ``rare_sum``, summed over links missing from the broadcast table."""

    def count_rare_links(batches: Batches) -> Iterator[Arrays]:
        for chunk in split_batches(batches, _CHUNK_BYTES, "script"):
            batch = _ScriptBatch(chunk["script"], token_lengths)
            is_rare = pair_counts_bc.value.of(batch.pairs)[0] == 0
            rare_links = np.column_stack(
                [parent_indices(batch.link_offsets)[is_rare], batch.pairs[is_rare]]
            )
            unique_links, occurrences = np.unique(
                rare_links, axis=0, return_counts=True
            )
            yield chunk["digest"].take(unique_links[:, 0]), unique_links[
                :, 1
            ], occurrences

    keyed_df = scripts_df.withColumn("digest", digest(F.col("script")))
    schema = "digest binary, pair long, times long"
    rare_links_df = map_batches(
        keyed_df.drop("row"), count_rare_links, schema
    ).distinct()
    sums_df = (
        join_skewed(rare_links_df, counts_df, "pair")
        .groupBy("digest")
        .agg(
            F.expr("sum(times * is_best) AS rare_best"),
            F.expr("sum(times * count) AS rare_sum"),
        )
    )
    return join_skewed(keyed_df, sums_df, "digest", "left").fillna(
        0, ["rare_best", "rare_sum"]
    )


def _pair_key() -> Column:
    return (F.shiftleft(F.col("a_id").cast("long"), 32) + F.col("b_id")).alias("pair")


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[offsets])
