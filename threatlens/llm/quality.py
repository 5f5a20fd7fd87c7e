"""Quality filters that compare each text with a reference profile for its language, in Spark SQL.

Each text yields two histograms: one over character classes, and one over the language's common
words with a single bin for all other words. A text fails if the Jensen-Shannon distance between
either histogram and the reference is too large. Small samples are noisy, so histograms with too few
counts are skipped, and the threshold for the rest is adjusted for sampling noise.
"""

import math
from dataclasses import dataclass
from string import ascii_lowercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.functions.arrays import typed_literal, let
from threatlens.llm.frames import pack_rows, unpack_rows
from threatlens.operators.scaling import collect_bounded, top_n_per_group
from threatlens.session import cached

MAX_LANGUAGES = 1024
WINDOW_WORDS = 5

# Character classes in addition to whitespace, lowercase or caseless letters, and a catch-all class.
_SYMBOLS = "#*$%&|<>"
_MARKED_CLASSES = (r"[\p{Lu}\p{Lt}]", r"\p{N}", rf"[\p{{P}}&&[^{_SYMBOLS}!]]")
_N_CLASSES = len(_MARKED_CLASSES) + 3
_PLAIN_LETTERS = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"

_PROFILE_SCHEMA = "lang string, char_shares array<double>, words array<string>, word_shares array<double>"


@dataclass(frozen=True)
class QualityThresholds:
    """Quality filter thresholds. Distances use base-2 logarithms, so they range from 0 to 1."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.25
    max_word_distance: float = 0.25
    min_chars_to_judge: int = 60
    min_words_to_judge: int = 40
    noise_allowance: float = 3.0


@dataclass(frozen=True)
class LanguageReferences:
    """Per-language profiles of ``lang``, ``char_shares``, common ``words`` and ``word_shares``."""

    profiles: tuple[dict, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        lang: str = "lang",
        n_common_words: int = 24,
        max_word_chars: int = 5,
    ) -> "LanguageReferences":
        """Fit the profiles on all rows that have a language and at least one word.

        Character shares are medians across texts, which makes them robust to low-quality outliers.
        The common words are the most frequent short words, which are independent of the topic.
        """
        labeled = pack_rows(docs, text).withColumn(
            "lang", F.col("row")[lang].cast("string")
        )
        labeled = labeled.filter("lang IS NOT NULL")
        shares = F.transform(_normalize_counts(F.col("char_counts")), _quantize).alias(
            "shares"
        )
        medians = [F.median(F.col("shares")[i]) for i in range(_N_CLASSES)]
        char_profiles = (
            _with_char_stats(labeled)
            .select("lang", _evaluate_once(shares))
            .groupBy("lang")
            .agg(F.array(*medians).alias("char_shares"))
        )
        short_word = F.when(F.length("word") <= max_word_chars, F.lower("word")).alias(
            "word"
        )
        all_words = labeled.select("lang", F.explode(_words()).alias("word"))
        counts = all_words.groupBy("lang", short_word).count()
        order = [F.desc("count"), "word"]
        top_words = top_n_per_group(counts.dropna(), ["lang"], order, n_common_words)
        totals = counts.groupBy("lang").agg(F.sum("count").alias("n_words"))
        with cached(counts):
            languages = collect_bounded(
                char_profiles.join(totals, "lang"), MAX_LANGUAGES
            )
            words = collect_bounded(top_words, MAX_LANGUAGES * n_common_words)
        if languages is None:
            raise ValueError(f"{lang!r} has more than {MAX_LANGUAGES} values.")

        language_rows = languages.to_pylist()
        profiles = {
            row["lang"]: {**row, "words": [], "word_shares": []}
            for row in language_rows
        }
        for row in words.sort_by(
            [("count", "descending"), ("word", "ascending")]
        ).to_pylist():
            profile = profiles[row["lang"]]
            profile["words"].append(row["word"])
            profile["word_shares"].append(row["count"] / profile["n_words"])
        for profile in profiles.values():
            profile["word_shares"].append(max(1 - sum(profile["word_shares"]), 0))
        return cls(tuple(profiles[name] for name in sorted(profiles)))

    def judge(
        self,
        docs: DataFrame,
        thresholds: QualityThresholds = QualityThresholds(),
        text: str = "text",
        lang: str = "lang",
    ) -> DataFrame:
        """Replace ``text`` with quality metrics and a ``kept`` flag, without a shuffle.

        - ``n_words`` and ``word_chars``: the number of ASCII-whitespace-delimited words and their
          total length in code points.
        - ``n_symbols``: the number of characters from ``#*$%&|<>``.
        - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
        - ``n_repeat_words``: the number of words in five-word windows that occur more than once.
        - ``base_failed``: the text has too few words (e.g. it is empty) or too many repeated words.
        - ``reference_lang``: the row's language or, if that is null or unknown, the language with
          the largest common-word overlap. Ties go to the first profile.
        - ``char_distance`` and ``word_distance``: null if the text is too short or there is no
          reference profile. A null distance never fails the text.
        """
        analyzed = _with_char_stats(pack_rows(docs, text)).select(
            "*", _evaluate_once(_words().alias("words"))
        )
        reference = self._reference(F.col("row")[lang].cast("string"))
        metrics = analyzed.select(
            "row",
            "n_chars",
            F.size("words").cast("long").alias("n_words"),
            (F.col("n_chars") - F.col("n_spaces")).cast("long").alias("word_chars"),
            _count_matching_chars(F.col("marked"), f"[{_SYMBOLS}]")
            .cast("long")
            .alias("n_symbols"),
            count_duplicate_lines(F.col("text")).cast("long").alias("n_dup_lines"),
            count_repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
            F.inline_outer(F.array(let(reference, self._distances))),
        )
        n_words = F.col("n_words")
        n_chars = F.col("n_chars")
        base_failed = (n_words < thresholds.min_words) | (
            100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
        )
        char_distance = F.when(
            n_chars >= thresholds.min_chars_to_judge, F.col("char_distance")
        )
        word_distance = F.when(
            n_words >= thresholds.min_words_to_judge, F.col("word_distance")
        )

        def is_within_threshold(
            distance: Column, threshold: float, n_bins: Column | int, n_samples: Column
        ) -> Column:
            noise = F.try_divide(F.lit(n_bins - 1), 8 * math.log(2) * n_samples)
            adjusted_threshold = F.sqrt(
                threshold**2 + thresholds.noise_allowance * noise
            )
            return F.coalesce(distance <= adjusted_threshold, F.lit(True))

        kept = (
            ~base_failed
            & is_within_threshold(
                char_distance, thresholds.max_char_distance, _N_CLASSES, n_chars
            )
            & is_within_threshold(
                word_distance, thresholds.max_word_distance, F.col("word_bins"), n_words
            )
        )
        return unpack_rows(
            metrics,
            *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
            base_failed.alias("base_failed"),
            kept.alias("kept"),
            "reference_lang",
            char_distance.alias("char_distance"),
            word_distance.alias("word_distance"),
        )

    def _reference(self, lang: Column) -> Column:
        """Select each row's profile and add ``common``, the row's words found in any profile."""
        profiles = typed_literal(self.profiles, f"array<struct<{_PROFILE_SCHEMA}>>")
        vocabulary = sorted(
            {word for profile in self.profiles for word in profile["words"]}
        )

        def select_profile(common_words: Column) -> Column:
            declared_profile = F.get(
                F.filter(profiles, lambda profile: profile["lang"] == lang), 0
            )
            overlaps = F.transform(
                profiles, lambda p: F.size(F.array_intersect(common_words, p["words"]))
            )
            best_index = let(
                overlaps, lambda n: F.array_position(n, F.array_max(n)).cast("int") - 1
            )
            return F.coalesce(declared_profile, F.get(profiles, best_index)).withField(
                "common", common_words
            )

        common_words = F.filter("words", lambda word: F.lower(word).isin(vocabulary))
        return let(
            F.transform(common_words, lambda word: F.lower(word)), select_profile
        )

    @staticmethod
    def _distances(reference: Column) -> Column:
        word_distance = jensen_shannon_distance(
            _count_common_words(reference), reference["word_shares"]
        )
        return F.struct(
            reference["lang"].alias("reference_lang"),
            F.size(reference["word_shares"]).alias("word_bins"),
            jensen_shannon_distance(
                F.col("char_counts"), reference["char_shares"]
            ).alias("char_distance"),
            word_distance.alias("word_distance"),
        )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance between two histograms, or null if either is empty."""

    def bin_divergence(p: Column, q: Column) -> Column:
        def half_kl_term(share: Column) -> Column:
            return F.when(share == 0, 0.0).otherwise(
                share * F.log2(2 * share / (p + q)) / 2
            )

        return half_kl_term(p) + half_kl_term(q)

    divergence = _array_sum(
        F.zip_with(
            let(left, _normalize_counts), let(right, _normalize_counts), bin_divergence
        )
    )
    return F.sqrt(F.abs(divergence))


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return let(
        lines, lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank))
    )


def count_repeated_words(words: Column) -> Column:
    """Count the ``words`` covered by a window (word n-gram) that occurs more than once.

    Windows are compared by 64-bit hash. Most texts have no duplicate windows, which a hash set
    detects, so only the remaining texts need a sort.
    """

    def hash_windows(unigrams: Column) -> Column:
        def combine_hashes(heads: Column, tails: Column, offset: int) -> Column:
            right = F.slice(tails, offset + 1, F.size(tails))
            left = F.slice(heads, 1, F.greatest(F.size(tails) - offset, F.lit(0)))
            return F.zip_with(left, right, lambda head, tail: F.xxhash64(head, tail))

        fourgrams = let(
            combine_hashes(unigrams, unigrams, 1),
            lambda bigrams: combine_hashes(bigrams, bigrams, 2),
        )
        return combine_hashes(fourgrams, unigrams, 4)

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_windows, i + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == prev_hash) | (entry["window"] == next_hash)

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS))

        return _array_sum(F.transform(starts, count_newly_covered))

    def count_repeats(windows: Column) -> Column:
        indexed_windows = F.transform(
            windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
        )
        starts = let(F.sort_array(indexed_windows), find_duplicate_starts)
        all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_distinct, 0).otherwise(let(starts, count_covered_words))

    return let(
        let(F.transform(words, lambda word: F.xxhash64(word)), hash_windows),
        count_repeats,
    )


def _normalize_whitespace() -> Column:
    return F.regexp_replace("text", r"[\t-\r]", " ")


def _words() -> Column:
    return F.array_remove(F.split(_normalize_whitespace(), " "), "")


def _with_char_stats(packed: DataFrame) -> DataFrame:
    """Add ``n_chars``, ``n_spaces``, ``marked`` and ``char_counts`` columns.

    ``marked`` holds the few characters left after removing ASCII whitespace and plain letters.
    """
    # Listing the characters explicitly lets the regex drop most of them with a single table lookup.
    remaining_chars = F.regexp_replace("text", f"[{ascii_lowercase}{whitespace}]+", "")
    n_bytes = F.octet_length("text")
    n_non_space_bytes = F.octet_length(F.replace(_normalize_whitespace(), F.lit(" ")))
    base_stats = _evaluate_once(
        F.length("text").alias("n_chars"),
        (n_bytes - n_non_space_bytes).alias("n_spaces"),
        F.regexp_replace(remaining_chars, _PLAIN_LETTERS, "").alias("marked"),
    )
    n_chars = F.col("n_chars")
    n_spaces = F.col("n_spaces")
    marked = F.col("marked")

    def build_histogram(counts: Column) -> Column:
        n_plain = n_chars - n_spaces - F.length(marked)
        n_other = F.length(marked) - _array_sum(counts)
        return F.concat(F.array(n_plain, n_spaces, n_other), counts)

    counts = let(
        F.array(
            *[
                _count_matching_chars(marked, char_class)
                for char_class in _MARKED_CLASSES
            ]
        ),
        build_histogram,
    )
    return packed.select("*", base_stats).select(
        "*", _evaluate_once(counts.alias("char_counts"))
    )


def _evaluate_once(*columns: Column) -> Column:
    """Wrap named columns so that the optimizer cannot inline them into higher-order functions."""
    return F.inline_outer(F.array(F.struct(*columns)))


def _count_common_words(reference: Column) -> Column:
    """Build the word histogram by encoding each common word as one character and counting those."""
    positions = F.transform(
        reference["common"], lambda w: F.array_position(reference["words"], w)
    )

    def build_histogram(encoded: Column) -> Column:
        def count_occurrences(_: Column, i: Column) -> Column:
            return F.length(encoded) - F.length(F.replace(encoded, F.char(i + 1)))

        counts = F.transform(reference["words"], count_occurrences)
        return let(
            counts, lambda n: F.concat(n, F.array(F.size("words") - _array_sum(n)))
        )

    return let(
        F.array_join(F.transform(positions, lambda position: F.char(position)), ""),
        build_histogram,
    )


def _count_matching_chars(text: Column, char_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{char_class}+", ""))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalize_counts(counts: Column) -> Column:
    return let(
        _array_sum(counts),
        lambda total: F.transform(counts, lambda n: F.try_divide(n, total)),
    )


def _quantize(share: Column) -> Column:
    """Quantize to 10,001 levels, so that an exact median needs only a small frequency table."""
    return F.floor(share * 10_000 + 0.5)
