"""Quality rules. The prose and the deliberately corrupted texts are made up for the tests."""

import math
import random
import statistics
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_text_generator,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import get_executed_plan
from threatlens.llm.quality import LanguageReferences, jensen_shannon_distance

SCHEMA = "doc_id long, text string, lang string"
FIRST = make_text_generator(1, "aeioklmnst")
SECOND = make_text_generator(2, "абвгдежзик")
TRAINING_ROWS = [
    (generate_text(200), lang)
    for lang, generate_text in [("aa", FIRST), ("bb", SECOND)] * 20
]
LOW_QUALITY_ROWS = [
    ("$$$ %%% " * 20, "aa"),
    (None, "aa"),
    ("unlabeled", None),
    (" ", "blank"),
]


def table(spark, cases):
    return with_clashing_columns(
        make_df(spark, SCHEMA, [(n, *case) for n, case in enumerate(cases)])
    )


@pytest.fixture(scope="module")
def references(spark):
    return LanguageReferences.fit(table(spark, TRAINING_ROWS + LOW_QUALITY_ROWS))


def reference_js_distance(left, right):
    distributions = [
        [count / sum(histogram) for count in histogram] for histogram in (left, right)
    ]
    mixture = [(p + q) / 2 for p, q in zip(*distributions)]
    return math.sqrt(
        sum(
            p * math.log2(p / m) / 2
            for dist in distributions
            for p, m in zip(dist, mixture)
            if p
        )
    )


def reference_char_counts(text):
    """Count characters by class: non-capital letters, whitespace, other, capitals, digits, punctuation."""

    def classify_char(character):
        category = unicodedata.category(character)
        if character in " \t\n\v\f\r":
            return 1
        if character in "#*$%&|<>!":
            return 2
        if category in ("Lu", "Lt"):
            return 3
        return {"L": 0, "M": 0, "N": 4, "P": 5}.get(category[0], 2)

    counts = Counter(map(classify_char, text))
    return [counts[char_class] for char_class in range(6)]


def reference_quality_result(text, profile):
    """Return (char_distance, word_distance, kept). A distance is None if the text is too short."""
    n_words, *_, n_repeated = brute_force.text_measures(text)
    counts = Counter(word.lower() for word in brute_force.tokenize_lowercase(text))
    top_word_counts = [counts[word] for word in profile["words"]]
    histograms = [
        (reference_char_counts(text or ""), profile["char_shares"], 60),
        (
            [*top_word_counts, n_words - sum(top_word_counts)],
            profile["word_shares"],
            40,
        ),
    ]
    distances = []
    is_kept = n_words >= 10 and 5 * n_repeated <= n_words
    for observed, reference, min_count in histograms:
        distances.append(
            reference_js_distance(observed, reference)
            if sum(observed) >= min_count
            else None
        )
        if distances[-1] is not None:
            sampling_noise = (len(observed) - 1) / (8 * math.log(2) * sum(observed))
            is_kept &= distances[-1] ** 2 <= 0.25**2 + 3 * sampling_noise
    return *distances, is_kept


def test_js_distance_ranges_from_zero_for_equal_to_one_for_disjoint(spark):
    pairs = [
        ([1, 2], [2, 4]),
        ([1, 0], [0, 5]),
        ([3, 1, 0], [1, 1, 2]),
        ([0], [1]),
        ([1], None),
    ]
    histograms = make_df(spark, "a array<int>, b array<int>", pairs)
    distances = [
        d
        for (d,) in histograms.select(
            jensen_shannon_distance(F.col("a"), F.col("b"))
        ).collect()
    ]
    assert distances == pytest.approx(
        [0, 1, reference_js_distance(*pairs[2]), None, None]
    )


def test_metrics_match_brute_force_without_python_udfs_or_shuffle(spark, references):
    rng = random.Random(0)
    long_text = generate_random_text(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a " * 5,
        "a " * 6,
        "A b c d e a b c d e",
        f"{long_text} {long_text[:99]}",
    ]
    texts += [
        "".join(rng.choices(["a ", "b\t", "é#\n", "\n"], k=n)) for n in range(0, 120, 3)
    ]
    result = references.judge(table(spark, [(text, "aa") for text in texts]))
    rows = result.collect()
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    metrics = [tuple(row[column] for column in metric_columns) for row in rows]
    assert metrics == list(map(brute_force.text_measures, texts))
    for row in rows:
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert row.kept is False or row.kept is True and not row.base_failed
    assert_columns_preserved(result, rows, "kept", "n_words")
    assert not any(
        node in get_executed_plan(result) for node in ("Python", "Arrow", "Exchange")
    )


def test_keeps_clean_texts_and_rejects_corrupted_texts(spark, references):
    generators = {"aa": FIRST, "bb": SECOND}
    clean = [
        (generators[lang](size), lang)
        for lang in generators
        for size in (12, 45, 90, 3_000)
    ]
    corrupted = [
        FIRST(100).upper(),
        FIRST(100).replace(" ", "*** "),
        FIRST(100).replace(" ", " | "),
        " ".join(map(str, range(1_000, 1_100))),
        generate_random_text(random.Random(5), 100, "aeioklmnst"),
        SECOND(100),
    ]
    rows = references.judge(
        table(spark, clean + [(text, "aa") for text in corrupted])
    ).collect()
    assert [row.kept for row in rows] == [True] * len(clean) + [False] * len(corrupted)
    assert rows[0].word_distance is None

    profile = references.profiles[0]
    counts = Counter(clean[2][0].split())
    top_word_counts = [counts[word] for word in profile["words"]]
    expected = reference_js_distance(
        [*top_word_counts, 90 - sum(top_word_counts)], profile["word_shares"]
    )
    assert rows[2].word_distance == pytest.approx(expected)


def test_profiles_and_results_match_reference_implementation(spark, references):
    training_texts = [
        text for text, lang in TRAINING_ROWS + LOW_QUALITY_ROWS if lang == "aa" and text
    ]
    char_shares = [
        [count / len(text) for count in reference_char_counts(text)]
        for text in training_texts
    ]
    word_counts = Counter(" ".join(training_texts).split())
    top_words = sorted(
        (w for w in word_counts if len(w) <= 5), key=lambda w: (-word_counts[w], w)
    )[:24]
    profile = references.profiles[0]
    medians = [10_000 * statistics.median(column) for column in zip(*char_shares)]
    assert (profile["char_shares"], profile["words"]) == (
        pytest.approx(medians, abs=1),
        top_words,
    )

    rng = random.Random(1)
    corruptions = [
        str.upper,
        str.title,
        "{}!".format,
        "«{}»".format,
        "{}²1".format,
        "{}́€".format,
    ]
    texts = [*EDGE_CASE_TEXTS]
    for _ in range(300):
        corrupt, corruption_rate = rng.choice(corruptions), rng.random() ** 2
        words = FIRST(rng.randint(5, 120)).split()
        texts.append(
            " ".join(
                corrupt(word) if rng.random() < corruption_rate else word
                for word in words
            )
        )
    rows = references.judge(table(spark, [(text, "aa") for text in texts])).collect()
    for row, text in zip(rows, texts, strict=True):
        expected = reference_quality_result(text, profile)
        assert (row.char_distance, row.word_distance, row.kept) == pytest.approx(
            expected
        )
    assert 50 < sum(row.kept for row in rows) < 250


def test_unknown_language_falls_back_to_nearest_reference(spark, references):
    result = references.judge(
        table(spark, [(SECOND(80), None), (FIRST(80), "zz"), ("tie", None)])
    )
    assert [profile["lang"] for profile in references.profiles] == ["aa", "bb"]
    rows = result.select("reference_lang", "kept").collect()
    assert rows == [("bb", True), ("aa", True), ("aa", False)]


def test_only_base_rules_apply_without_references(spark):
    untrained = LanguageReferences.fit(table(spark, []))
    [row] = untrained.judge(table(spark, [(FIRST(80).upper(), "aa")])).collect()
    assert (row.kept, row.reference_lang, row.char_distance) == (True, None, None)
    assert untrained.judge(table(spark, [])).collect() == []
