"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

See Chaudhuri, Ganti and Kaushik, ICDE 2006, and Xiao et al., WWW 2008. Each *window* of a benchmark
item is a set of word shingles with their positions. A document span that contains a given fraction
of them must contain one of the window's rarest shingles, its *prefix*; for full containment, the
prefix is the single rarest shingle. Only prefixes are joined with the corpus. A shingle's position
in the window determines the candidate span, which is filtered by length and position and then
verified word by word. Identical windows, such as those from an instruction that starts every item,
are deduplicated before the join and verification.

Neither side is collected to the driver. Tasks skip irrelevant shingles with a fixed-size Bloom
filter. Its false positive rate rises as the benchmark grows, but the results stay correct.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.llm.frames import (
    Arrays,
    Batches,
    broadcast_if_small,
    digest,
    split_batches,
    map_batches,
    map_texts,
    pack_rows,
    row_key,
    unpack_rows,
)
from threatlens.llm.texts import (
    Words,
    chain,
    to_list_array,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from threatlens.operators.scaling import join_many_to_many, join_skewed
from threatlens.session import checkpoint

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_BLOOM_FILTER_CELLS = 1 << 20
_BLOOM_FILTER_SHIFTS = (40, 46, 52)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
    shingle_words: int = 3,
    text: str = "text",
) -> DataFrame:
    """Replace ``text`` with columns that describe its overlap with ``benchmark``.

    ``benchmark`` has the columns ``item_id`` and ``text``. A window is ``window_words`` consecutive
    words of an item, or the whole item if it is shorter. It matches where a document contains at
    least the fraction ``containment`` of its shingles at the same relative positions. Matching is
    case-insensitive for ASCII letters, and texts without words never match. The result columns are:

    - ``n_words``: the word count; ``n_hit``: the number of words inside a match;
    - ``contaminated``: whether there is any match;
    - ``hit_spans``: the maximal runs of matched words (zero-based ``start``, exclusive ``end``);
    - ``item_ids``: the sorted ids of the matched items. A null id matches but is not listed.
    """
    windows = checkpoint(
        _build_benchmark_windows(benchmark, window_words, shingle_words, containment)
    )
    scanned, hits = _find_window_occurrences(
        pack_rows(docs, text), windows, window_words
    )
    hits = checkpoint(hits)
    matched_items = _collect_matched_items(hits, windows)
    annotated = scanned.join(_merge_matched_spans(hits), "number", "left").join(
        matched_items, "number", "left"
    )
    return unpack_rows(
        annotated,
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        F.col("n_hit").isNotNull().alias("contaminated"),
        F.coalesce("hit_spans", F.array()).alias("hit_spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
    shingle_words: int = 3,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The rows, unchanged, in which no window occurs. Ids may be null or repeated."""
    packed = pack_rows(docs, text, keep_text=True).withColumn("key", row_key(id_column))
    windows = checkpoint(
        _build_benchmark_windows(benchmark, window_words, shingle_words, containment)
    )
    scanned, hits = _find_window_occurrences(packed.drop("row"), windows, window_words)
    matched_rows = scanned.join(hits.select("number").distinct(), "number")
    contaminated_keys = checkpoint(matched_rows.select("key").distinct())
    return unpack_rows(
        packed.join(broadcast_if_small(contaminated_keys), "key", "left_anti")
    )


def _find_window_occurrences(
    packed: DataFrame, windows: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a unique ``number``, and each match's ``window``, ``start``, ``end``."""
    shingle_sizes = {row.size for row in windows.select("size").distinct().collect()}
    exploded_shingles = F.posexplode("shingles").alias("place", "shingle")
    window_shingles = (
        windows.drop("item_id")
        .distinct()
        .select("*", exploded_shingles)
        .drop("shingles")
    )
    frequencies = _count_shingle_frequencies(
        packed.select("text"), shingle_sizes, _build_bloom_filter(window_shingles)
    )
    by_frequency = Window.partitionBy("window").orderBy(
        F.zeroifnull("frequency"), "shingle", "place"
    )
    prefixes = checkpoint(
        join_skewed(window_shingles, frequencies, "shingle", "left")
        .withColumn("rank", F.row_number().over(by_frequency))
        .filter("rank <= n_shingles - needed + 1")
    )
    scanned = checkpoint(
        _scan(
            packed, shingle_sizes, _build_bloom_filter(prefixes), window_words - 1
        ).withColumn("number", F.monotonically_increasing_id())
    )
    candidates = scanned.select("number", "n_words", F.inline("candidates"))
    candidate_pairs = join_many_to_many(prefixes, candidates, "shingle")
    return scanned.drop("candidates"), _verify_candidates(candidate_pairs)


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int, containment: float
) -> DataFrame:
    """Return the sliding windows of each ``item_id``, keyed by ``window``, a digest of ``words``.

    Each row also has its ``shingles`` of ``size`` words and the number ``needed`` for a match.
    """
    if min(window_words, shingle_words) < 1 or not 0 < containment <= 1:
        raise ValueError(
            "Windows and shingles need a word, and containment is a share above 0."
        )

    def extract_windows(texts: pa.Array) -> Arrays:
        words = Words(texts, _SEPARATORS)
        word_counts = np.diff(words.offsets)
        windows_per_item = np.maximum(
            word_counts - window_words + 1, np.minimum(word_counts, 1)
        )
        starts = concat_ranges(words.offsets[:-1], windows_per_item)
        lengths = np.repeat(np.minimum(word_counts, window_words), windows_per_item)
        shingle_sizes = np.minimum(lengths, shingle_words)
        n_shingles = lengths - shingle_sizes + 1
        hashes_by_size = np.stack(
            [hashes for _, hashes in _hash_shingles(words, range(1, shingle_words + 1))]
        )
        hashes = hashes_by_size[
            np.repeat(shingle_sizes - 1, n_shingles), concat_ranges(starts, n_shingles)
        ]
        fields = {
            "size": pa.array(shingle_sizes),
            "words": _slice_words(words, starts, lengths),
            "shingles": to_list_array(hashes, sizes_to_offsets(n_shingles)),
        }
        windows = pa.StructArray.from_arrays(fields.values(), list(fields))
        return [to_list_array(windows, sizes_to_offsets(windows_per_item))]

    items = pack_rows(benchmark.select("item_id", "text").distinct(), "text")
    schema = (
        "windows array<struct<size int, words array<binary>, shingles array<long>>>"
    )
    numerator, denominator = Fraction(str(containment)).as_integer_ratio()
    min_overlap_expr = (
        f"(n_shingles * {numerator}L + {denominator - 1}L) DIV {denominator}L"
    )
    return (
        map_texts(items, extract_windows, schema)
        .select("row.item_id", F.inline("windows"))
        .withColumn(
            "window", digest(F.array_join(F.col("words").cast("array<string>"), " "))
        )
        .withColumn("n_shingles", F.size("shingles"))
        .withColumn("needed", F.expr(min_overlap_expr))
    )


def _slice_words(words: Words, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return to_list_array(
        words.binaries().take(concat_ranges(starts, lengths)), sizes_to_offsets(lengths)
    )


def _hash_shingles(
    words: Words, shingle_sizes: set[int] | range
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each size with the shingle hash at every word. Shingles may cross text boundaries."""
    max_size = max(shingle_sizes, default=0)
    word_hashes = np.concatenate([words.hashes(), np.zeros(max_size, np.uint64)])
    shingle_hashes = np.zeros(words.offsets[-1], np.uint64)
    for size in range(1, max_size + 1):
        shingle_hashes = chain(
            shingle_hashes, word_hashes[size - 1 :][: len(shingle_hashes)]
        )
        if size in shingle_sizes:
            yield size, mix64(shingle_hashes).view(np.int64)


def _build_bloom_filter(shingles: DataFrame) -> Broadcast:
    """Broadcast a blocked Bloom filter in which each ``shingle`` sets three bits of one cell."""
    bit_exprs = [
        f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    ]
    nonzero_cells = (
        shingles.groupBy(F.expr(f"shingle & {_BLOOM_FILTER_CELLS - 1} AS cell"))
        .agg(F.expr(f"bit_or({' | '.join(bit_exprs)}) AS bits"))
        .toArrow()
    )
    cells = np.zeros(_BLOOM_FILTER_CELLS, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(cells)


def _probe_bloom_filter(
    words: Words, shingle_sizes: set[int], cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted start positions and the hashes of shingles that pass the Bloom filter."""
    matches = [np.empty((2, 0), np.int64)]
    for size, hashes in _hash_shingles(words, shingle_sizes):
        bits = cells[hashes & _BLOOM_FILTER_CELLS - 1]
        starts = np.flatnonzero(bits)
        for shift in _BLOOM_FILTER_SHIFTS:
            starts = starts[bits[starts] >> (hashes[starts] >> shift & 63) & 1 == 1]
        text_ends = words.offsets[np.searchsorted(words.offsets, starts, "right")]
        starts = starts[starts + size <= text_ends]
        matches.append(np.stack([starts, hashes[starts]]))
    starts, hashes = np.concatenate(matches, axis=1)
    order = np.argsort(starts, kind="stable")
    return starts[order], hashes[order]


def _count_shingle_frequencies(
    texts: DataFrame, shingle_sizes: set[int], bloom_filter: Broadcast
) -> DataFrame:
    def count_shingles(batches: Batches) -> Iterator[Arrays]:
        for chunk in split_batches(batches):
            _, hashes = _probe_bloom_filter(
                Words(chunk["text"], _SEPARATORS), shingle_sizes, bloom_filter.value
            )
            yield np.unique(hashes, return_counts=True)

    partial_counts = map_batches(texts, count_shingles, "shingle long, frequency long")
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _scan(
    packed: DataFrame,
    shingle_sizes: set[int],
    bloom_filter: Broadcast,
    context_words: int,
) -> DataFrame:
    """Count each text's words and list its candidate shingles with ``context_words`` per side."""

    def find_candidates(texts: pa.Array) -> Arrays:
        words = Words(texts, _SEPARATORS)
        starts, hashes = _probe_bloom_filter(words, shingle_sizes, bloom_filter.value)
        offsets = np.searchsorted(starts, words.offsets)
        text_indices = parent_indices(offsets)
        context_starts = np.maximum(starts - context_words, words.offsets[text_indices])
        lengths = (
            np.minimum(starts + context_words + 1, words.offsets[text_indices + 1])
            - context_starts
        )
        fields = {
            "shingle": hashes,
            "position": starts - words.offsets[text_indices],
            "before": starts - context_starts,
            "context": _slice_words(words, context_starts, lengths),
        }
        candidates = pa.StructArray.from_arrays(fields.values(), list(fields))
        return np.diff(words.offsets), to_list_array(candidates, offsets)

    candidate_schema = "shingle long, position int, before int, context array<binary>"
    return map_texts(
        packed,
        find_candidates,
        f"n_words long, candidates array<struct<{candidate_schema}>>",
    )


def _verify_candidates(candidate_pairs: DataFrame) -> DataFrame:
    """Keep the (window, document shingle) pairs that meet the containment threshold."""
    window_start = F.col("position") - F.col("place")
    start = F.greatest(window_start, F.lit(0))
    end = F.least(window_start + F.size("words"), "n_words")
    length_filter = F.col("n_words") - F.col("size") + 1 >= F.col("needed")
    position_filter = end - start - F.col("size") + 1 >= F.col("needed")
    overlap_expr = """size(filter(
        sequence(0, n_shingles - 1),
        first -> forall(
            sequence(first, first + size - 1), i -> words[i] <=> get(context, before - place + i)
        )
    ))"""
    is_match = F.when(
        length_filter & position_filter, F.expr(overlap_expr) >= F.col("needed")
    )
    return candidate_pairs.filter(is_match).select(
        "number", "window", start.cast("long").alias("start"), end.alias("end")
    )


def _collect_matched_items(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the sorted ``item_ids`` of the windows matched in each row."""
    matched_windows = hits.select("number", "window").distinct()
    return (
        join_many_to_many(
            matched_windows, windows.select("window", "item_id").distinct(), "window"
        )
        .groupBy("number")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _merge_matched_spans(hits: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent matches into spans.

    Matches are first aggregated by ``start``, so the window functions see at most one per word.
    """
    by_start = Window.partitionBy("number").orderBy("start")
    previous_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hits.groupBy("number", "start")
        .agg(F.max("end").alias("end"))
        .withColumn(
            "opens_run", F.coalesce(F.col("start") > previous_max_end, F.lit(True))
        )
        .withColumn("run", F.count_if("opens_run").over(by_start))
        .groupBy("number", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("number")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("hit_spans"),
        )
    )
