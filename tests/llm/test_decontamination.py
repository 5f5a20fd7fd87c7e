"""Benchmark decontamination. The items are made up for the tests."""

import random

import pytest

from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    replace_random_words,
    generate_random_text,
    with_clashing_columns,
)
from threatlens.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = "What is the sum of 2 and 3, if both are Natural numbers?"


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_hits_match_brute_force_sliding_window(spark, containment):
    rng = random.Random(0)
    long_item = generate_random_text(rng, 25)
    words = long_item.split()
    items = [
        (10, long_item),
        (10, long_item),
        (9, " ".join(words[5:20])),
        (1, QUESTION),
        (2, "two WORDS"),
    ]
    items += [
        (3, "One"),
        (4, "la " * 12),
        (5, None),
        (6, "?!"),
        (None, "no id here at all"),
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            " ".join(words[start : start + size])
            for start in (0, 7, 15)
            for size in (8, 9, 10, 11)
        ),
        *(
            f"{generate_random_text(rng, 5)} {replace_random_words(rng, long_item, n)} {generate_random_text(rng, 5)}"
            for n in range(6)
        ),
        *(" ".join(reversed(words)), "two", "words", "la " * 9, "x " + "la " * 30),
        f"{QUESTION.upper().replace(' ', '_')} and again: {QUESTION} No id here, at all.",
        QUESTION.replace("sum", "sumé"),
    ]
    docs = documents(spark, texts)
    benchmark = make_df(spark, BENCHMARK_SCHEMA, items)
    result_df = find_contamination(
        *map(with_clashing_columns, (docs, benchmark)), 10, containment
    )
    actual = sorted(result_df.collect())
    for row, text in zip(actual, texts, strict=True):
        hit_positions = {
            position for start, end in row.hit_spans for position in range(start, end)
        }
        expected = brute_force.contamination(text, items, 10, containment)
        assert (row.n_words, hit_positions, row.item_ids) == expected
        assert (row.n_hit, row.contaminated) == (
            len(hit_positions),
            bool(hit_positions),
        )
        assert all(a.end < b.start for a, b in zip(row.hit_spans, row.hit_spans[1:]))
    assert_columns_preserved(result_df, actual, "n_words")


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    clean = [(1, "clean"), (2, None), (None, "twin"), (None, "twin")]
    contaminated = [
        (1, QUESTION),
        (1, QUESTION),
        (None, "filler " * 300_000 + QUESTION),
    ]
    docs = with_clashing_columns(
        make_df(spark, "doc_id long, text string", clean + contaminated)
    )
    result_df = drop_contaminated(
        docs, make_df(spark, BENCHMARK_SCHEMA, [(0, QUESTION)])
    )
    actual = result_df.collect()
    assert sorted((row[:2] for row in actual), key=str) == clean
    assert_columns_preserved(result_df, actual)


def test_deduplicates_windows_and_reports_all_item_ids(spark):
    # Without window deduplication, the repetitive text would produce 900 million matches.
    repetitive_text = "la " * 30_000
    shared_prefix = "Read the question below with care and pick one answer"
    items = [(n, f"{shared_prefix} case{n}") for n in range(300)] + [
        (300, repetitive_text)
    ]
    docs = documents(spark, [repetitive_text, f"So: {shared_prefix}", "la la"])
    actual = sorted(
        find_contamination(docs, make_df(spark, BENCHMARK_SCHEMA, items)).collect()
    )
    expected = [(30_000, [300]), (10, list(range(300))), (0, [])]
    assert [(row.n_hit, row.item_ids) for row in actual] == expected


def test_handles_empty_benchmark_or_corpus(spark):
    unmatched_df = find_contamination(
        documents(spark, ["a b"]), make_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert unmatched_df.collect() == [(0, 2, 0, False, [], [])]
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, [(0, "a")])
        ).collect()
        == []
    )
