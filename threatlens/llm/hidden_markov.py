"""A hidden Markov language model over the full vocabulary of a corpus.

Each text is tokenized into words, with A-Z lowercased, followed by an end token. The end token and
the most frequent words have dedicated symbols with their own emission probabilities. All other
words, plus one unknown word, share a single symbol whose probability is split in proportion to
their smoothed counts. This bounds the size of the model matrix, while the word counts remain a
table that grows with the corpus: its most frequent rows are broadcast and the rest are joined.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm import baum_welch
from threatlens.llm.frames import (
    Arrays,
    Batches,
    split_batches,
    map_batches,
    map_texts,
    pack_rows,
    sum_over_partitions,
    unpack_rows,
)
from threatlens.llm.texts import (
    Words,
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    to_byte_buffer,
)
from threatlens.operators.scaling import join_skewed
from threatlens.session import checkpoint

SMOOTHING = 0.5
END, OTHER, FIRST_WORD = 0, 1, 2

_CHUNK_BYTES = 9 << 20
_PIECE_BYTES = 2 << 20
_MAX_BROADCAST_WORD_BYTES = 48


@dataclass(frozen=True)
class Vocabulary:
    """Training token counts.

    ``counts`` covers every ``word``; ``frequent`` holds the top words by descending count.
    """

    counts: DataFrame
    frequent: pa.RecordBatch
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def of(cls, texts: DataFrame, max_frequent: int) -> "Vocabulary":
        def count_words(batches: Batches) -> Iterator[Arrays]:
            for chunk in split_batches(batches, _CHUNK_BYTES):
                yield Words(chunk["text"]).binaries().value_counts().flatten()
                yield [b""], [chunk.num_rows]

        partial_counts_df = map_batches(texts, count_words, "word binary, count long")
        counts_df = checkpoint(
            partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
        )

        # The end token is counted as the empty word. Words are bucketed into frequency tiers, and
        # each tier is broadcast either in full or not at all.
        word_length = F.length("word")
        tier = F.when(
            word_length.between(1, _MAX_BROADCAST_WORD_BYTES),
            F.floor(8 * F.log2("count")),
        )
        tier_stats = (
            counts_df.groupBy(
                F.coalesce(tier, F.lit(-1)).alias("tier"),
                (word_length == 0).alias("is_end"),
            )
            .agg(F.count("*").alias("words"), F.sum("count").alias("tokens"))
            .collect()
        )
        tier_stats.sort(reverse=True)
        cumulative_words = np.cumsum([row.words for row in tier_stats])
        broadcast_tiers = [
            row.tier
            for row, n_words in zip(tier_stats, cumulative_words)
            if n_words <= max_frequent
        ]
        frequent = counts_df.filter(tier.isin(broadcast_tiers)).toArrow()
        frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
        return cls(
            counts_df,
            pa.record_batch(
                [column.combine_chunks() for column in frequent], frequent.schema
            ),
            n_texts=sum(row.tokens for row in tier_stats if row.is_end),
            n_tokens=sum(row.tokens for row in tier_stats),
            n_distinct=sum(row.words for row in tier_stats),
        )

    def symbol_masses(self, n_word_symbols: int) -> np.ndarray:
        """Return smoothed symbol counts, giving the top ``n_word_symbols`` words a symbol each."""
        total = self.n_tokens + SMOOTHING * (self.n_distinct + 1)
        word_counts = self.frequent["count"].to_numpy()[:n_word_symbols] + SMOOTHING
        end_count = self.n_texts + SMOOTHING
        return np.concatenate(
            [
                [end_count, max(total - end_count - word_counts.sum(), SMOOTHING)],
                word_counts,
            ]
        )


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A fitted model. See ``baum_welch`` for the layout of ``matrix``.

    ``likelihoods`` holds the mean log10 probability per training symbol before each iteration.
    """

    vocabulary: Vocabulary
    own_symbols: int
    matrix: np.ndarray
    likelihoods: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        states: int = 8,
        max_symbols: int = 8192,
        min_symbol_count: int = 8,
        tolerance: float = 1e-3,
        iterations: int | None = None,
        start_tokens: int = 1 << 20,
        segment_tokens: int = baum_welch.SEGMENT_TOKENS,
        max_broadcast_words: int = 250_000,
        seed: int = 0,
    ) -> "HiddenMarkovModel":
        """Train on all rows with Baum-Welch until convergence, treating each text as one sequence.

        Training converges when the relative drop in perplexity is below ``tolerance`` for two
        consecutive iterations and is not increasing. ``iterations`` caps the number of iterations.
        To converge faster, training is warm-started from a matrix fitted on a sample of whole texts
        totaling about ``start_tokens`` tokens. Set it to 0 for random initialization.

        Up to ``max_symbols`` words with at least ``min_symbol_count`` occurrences get a dedicated
        symbol. ``segment_tokens`` only controls how the computation is split up. If the input is
        empty, all words are unknown.
        """
        if tolerance <= 0:
            raise ValueError("The tolerance has to be positive.")
        if max_symbols + FIRST_WORD > 1 << 16:
            raise ValueError("Symbols have to fit in 16 bits.")
        texts_df = pack_rows(docs, text).select("text")
        vocabulary = Vocabulary.of(texts_df, max_broadcast_words)
        n_eligible = np.count_nonzero(
            vocabulary.frequent["count"].to_numpy() >= min_symbol_count
        )
        n_word_symbols = min(int(n_eligible), max_symbols)
        symbol_words = vocabulary.frequent["word"].take(np.arange(n_word_symbols))

        def encode(chunk: pa.Array) -> Arrays:
            words = Words(chunk)
            ranks = _ranks(words.binaries(), symbol_words)
            symbols, offsets = _ranks_to_symbols(ranks, words.offsets, n_word_symbols)
            return [to_binary_array(symbols.view(np.uint8), 2 * offsets)]

        sequences = checkpoint(map_texts(texts_df, encode, "symbols binary"))
        smoothed_counts = vocabulary.symbol_masses(n_word_symbols)
        frequencies = smoothed_counts / smoothed_counts.sum()
        train = partial(baum_welch.train, frequencies, tolerance, iterations)
        random_matrix = baum_welch.initialize_model(frequencies, states, seed)
        hash_bucket = F.pmod(
            F.xxhash64("symbols", F.lit(seed)), F.lit(max(vocabulary.n_tokens, 1))
        )
        sample_df = sequences.filter(
            (hash_bucket < start_tokens) & (F.length("symbols") < 2 * start_tokens)
        )
        initial_matrix = _train_initial_matrix(
            sample_df.distinct(), random_matrix, train
        )

        scratch = docs.sparkSession.sparkContext.broadcast(baum_welch.ScratchBuffer())
        trained = train(
            initial_matrix,
            partial(_compute_expected_counts, sequences, segment_tokens, scratch),
        )
        scratch.destroy()
        return cls(vocabulary, n_word_symbols, *trained)

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace the ``text`` column with token counts and language model scores.

        - ``n_tokens``: number of words plus the end token, so 1 for an empty text.
        - ``n_known``: number of those tokens that were seen in training.
        - ``train_tokens``: total number of training tokens.
        - ``base_score``: log10 probability under a smoothed unigram baseline.
        - ``score``: exact log10 probability under the model.
        - ``perplexity``: per-token perplexity derived from ``score``.
        """
        vocabulary = self.vocabulary
        partial_scores_df = checkpoint(
            self._without_rare_words(pack_rows(docs, text)).withColumn(
                "number", F.monotonically_increasing_id()
            )
        )
        rare_words_df = partial_scores_df.select(
            "number", F.explode("rare_words").alias("word")
        )
        gain = F.log10((F.col("count") + SMOOTHING) / SMOOTHING)
        corrections_df = (
            join_skewed(rare_words_df, vocabulary.counts, "word")
            .groupBy("number")
            .agg(F.count("*").alias("n_found"), F.sum(gain).alias("gain"))
        )
        total = vocabulary.n_tokens + SMOOTHING * (vocabulary.n_distinct + 1)
        log_mass = F.col("log_mass") + F.zeroifnull("gain")
        base_score = log_mass - F.col("n_tokens") * math.log10(total)
        score = F.col("score") + F.zeroifnull("gain")
        return unpack_rows(
            partial_scores_df.join(corrections_df, "number", "left"),
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("n_found")).alias("n_known"),
            F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
        )

    def _without_rare_words(self, packed_df: DataFrame) -> DataFrame:
        """Score texts with non-broadcast words treated as unknown; list those in ``rare_words``."""
        matrix = self.matrix
        n_word_symbols = self.own_symbols
        broadcast_vocab = packed_df.sparkSession.sparkContext.broadcast(
            self.vocabulary.frequent
        )
        end_log_mass, other_log_mass = np.log10(
            self.vocabulary.symbol_masses(n_word_symbols)[:FIRST_WORD]
        )
        is_end_known = self.vocabulary.n_texts > 0

        def look_up_words(chunk: pa.Array) -> Arrays:
            frequent_words, counts = broadcast_vocab.value.columns
            words = Words(chunk)
            tokens = words.binaries()
            ranks = _ranks(tokens, frequent_words)
            log_masses = np.log10(np.append(counts.to_numpy(), 0) + SMOOTHING)[ranks]
            word_log_probs = np.where(
                ranks < n_word_symbols, 0, log_masses - other_log_mass
            )
            symbols, offsets = _ranks_to_symbols(ranks, words.offsets, n_word_symbols)
            rare_indices = np.flatnonzero(ranks == len(frequent_words))
            rare_offsets = np.searchsorted(rare_indices, words.offsets)
            text_indices = parent_indices(words.offsets)
            return (
                symbols,
                np.diff(offsets),
                np.diff(words.offsets - rare_offsets) + is_end_known,
                np.bincount(text_indices, log_masses, len(chunk)) + end_log_mass,
                np.bincount(text_indices, word_log_probs, len(chunk)),
                to_list_array(tokens.take(rare_indices), rare_offsets),
            )

        def score_chunk(chunk: pa.Array) -> Arrays:
            """Look up words in small batches, then run the forward algorithm on the whole chunk.

            The forward algorithm is more efficient when it processes many texts at once.
            """
            batches = split_batches([pa.record_batch({"text": chunk})], _PIECE_BYTES)
            *columns, rare_words = zip(
                *(look_up_words(batch["text"]) for batch in batches)
            )
            symbols, n_tokens, n_known, log_masses, word_log_probs = map(
                np.concatenate, columns
            )
            log_likelihoods = baum_welch.log10_likelihoods(
                matrix, symbols, sizes_to_offsets(n_tokens)
            )
            return (
                n_tokens,
                n_known,
                log_masses,
                word_log_probs + log_likelihoods,
                pa.concat_arrays(rare_words),
            )

        totals_schema = "n_tokens long, n_known long, log_mass double, score double"
        return map_texts(
            packed_df,
            score_chunk,
            f"{totals_schema}, rare_words array<binary>",
            _CHUNK_BYTES,
        )


def _ranks(words: pa.Array, ranked_words: pa.Array) -> np.ndarray:
    """Return each word's index in ``ranked_words``, or ``len(ranked_words)`` if it is absent."""
    return pc.index_in(words, ranked_words).fill_null(len(ranked_words)).to_numpy()


def _ranks_to_symbols(
    ranks: np.ndarray, offsets: np.ndarray, n_word_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    symbols = np.where(ranks < n_word_symbols, ranks + FIRST_WORD, OTHER).astype(
        np.uint16
    )
    return np.insert(symbols, offsets[1:], END), offsets + np.arange(len(offsets))


def _train_initial_matrix(
    sample_df: DataFrame, random_matrix: np.ndarray, train: Callable
) -> np.ndarray:
    """Train on a bounded sample in a single task, or return ``random_matrix`` if it is empty."""

    def train_partition(batches: Batches) -> Iterator[np.ndarray]:
        if symbol_arrays := [batch["symbols"] for batch in batches if batch.num_rows]:
            data, offsets = to_byte_buffer(pa.concat_arrays(symbol_arrays))
            flattened = (data.view(np.uint16), offsets // 2)
            scratch = baum_welch.ScratchBuffer()
            yield train(
                random_matrix,
                lambda m: baum_welch.compute_expected_counts(
                    m, *flattened, scratch=scratch
                ),
            )[0]

    single_partition_df = sample_df.repartition(1).sortWithinPartitions("symbols")
    trained_matrix = sum_over_partitions(
        single_partition_df, train_partition, random_matrix.shape
    )
    return trained_matrix if trained_matrix.any() else random_matrix


def _compute_expected_counts(
    sequences: DataFrame, segment_tokens: int, scratch: Broadcast, matrix: np.ndarray
) -> baum_welch.ExpectedCounts:
    """Run a distributed E-step. ``scratch`` is broadcast so that workers reuse it across tasks."""

    def compute_chunk_counts(batches: Batches) -> Iterator[np.ndarray]:
        for chunk in split_batches(batches, _PIECE_BYTES, "symbols"):
            data, offsets = to_byte_buffer(chunk["symbols"])
            flattened = data.view(np.uint16), offsets // 2
            yield np.append(
                *baum_welch.compute_expected_counts(
                    matrix, *flattened, segment_tokens, scratch.value
                )
            )

    totals = sum_over_partitions(sequences, compute_chunk_counts, (matrix.size + 1,))
    return baum_welch.ExpectedCounts(totals[:-1].reshape(matrix.shape), totals[-1])
