import random
from collections import Counter
from dataclasses import replace
from operator import eq

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import support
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
from threatlens.llm.phrase_blocks import PhraseBlocks
from threatlens.llm.prefix_free import PrefixFreeParser
from threatlens.llm.repeated_passages import (
    drop_repeated_passages,
    remove_repeated_bytes,
)
from threatlens.llm.suffix_order import ParsedTexts
from threatlens.llm.texts import to_byte_buffer

SMALL_TEXTS = st.lists(st.text("ab\0é", max_size=60), max_size=4)


def window_starts(offsets, depth):
    return [
        i
        for begin, end in zip(offsets, offsets[1:])
        for i in range(begin, end - depth + 1)
    ]


@settings(deadline=None, max_examples=200)
@given(SMALL_TEXTS, st.integers(4, 20))
def test_parse_is_prefix_free_and_reconstructs_texts(texts, depth):
    parser = PrefixFreeParser(depth)
    data, offsets = to_byte_buffer(pa.array([*texts, "ab" * depth]))
    parsed = ParsedTexts(parser, data, offsets)
    raw = data.tobytes()
    dictionary = parsed.dictionary.to_pylist()
    assert dictionary == sorted(set(dictionary))
    overlaps = [0 if start in offsets else parser.width - 1 for start in parsed.starts]
    assert (
        b"".join(dictionary[rank][n:] for rank, n in zip(parsed.parse, overlaps)) == raw
    )

    phrase_suffixes = {
        raw[start + shift : start + trigger_offset + parser.width]
        for start, size, trigger_offset in zip(*parser.parse(data, offsets))
        for shift in range(size)
    }
    assert not any(
        a != b and b.startswith(a) for a in phrase_suffixes for b in phrase_suffixes
    )
    starts = parsed.starts[parsed.parse_suffix_array()]
    text_suffixes = [raw[start : offsets[offsets > start][0]] for start in starts]
    assert text_suffixes == sorted(text_suffixes)


def assert_order_matches_naive_sort(texts, depth):
    data, offsets = to_byte_buffer(pa.array(texts, pa.string()))
    result = ParsedTexts(PrefixFreeParser(depth), data, offsets).sorted_windows()
    windows = [data[start : start + depth].tobytes() for start in result.starts]
    assert sorted(result.starts) == window_starts(offsets, depth)
    assert windows == sorted(windows)
    assert (result.keys[1:] == result.keys[:-1]).tolist() == list(
        map(eq, windows, windows[1:])
    )


@settings(deadline=None, max_examples=300)
@given(SMALL_TEXTS, st.integers(4, 20))
def test_sorted_windows_match_naive_sort(texts, depth):
    assert_order_matches_naive_sort(texts + texts[:1], depth)


def test_sorted_windows_match_naive_sort_for_near_duplicates_at_full_depth():
    rng = random.Random(0)
    base = generate_random_text(rng, 400)
    near_duplicates = [
        replace_random_words(rng, base, rng.randint(0, 15))[rng.randint(0, 300) :]
        for _ in range(30)
    ]
    assert_order_matches_naive_sort([*near_duplicates, "a" * 700, "ha " * 300], 200)


@settings(deadline=None, max_examples=200)
@given(SMALL_TEXTS, st.integers(4, 45), st.randoms())
def test_equal_windows_stay_in_same_block_after_splits(texts, depth, rng):
    data, offsets = to_byte_buffer(pa.array([*texts, "".join(texts), "ab" * depth]))
    blocks = PhraseBlocks(
        PrefixFreeParser(depth), np.empty(0, np.int64), np.empty(0, np.int64)
    )
    for _ in range(5):
        spans = blocks.stretches(data, offsets)
        assignments = [
            (start + n, block)
            for start, size, block in zip(*spans)
            for n in range(size)
        ]
        assert sorted(start for start, _ in assignments) == window_starts(
            offsets, depth
        )
        pairs = {
            (data[start : start + depth].tobytes(), block)
            for start, block in assignments
        }
        assert len(pairs) == len(dict(pairs))
        blocks_to_split = spans.block[[rng.random() < 0.5 for _ in spans.block]]
        blocks = replace(blocks, crowded=np.union1d(blocks.crowded, blocks_to_split))


def test_passage_shared_by_all_texts_does_not_skew_blocks(spark):
    rng = random.Random(5)
    passage = generate_random_text(rng, 60)
    texts = [
        f"{generate_random_text(rng, 25)} {passage} {generate_random_text(rng, 25)}"
        for _ in range(3_000)
    ]
    blocks = PhraseBlocks.estimate(
        documents(spark, texts), PrefixFreeParser(200), size=128
    )
    data, offsets = to_byte_buffer(pa.array(texts))
    distinct_spans = {
        (block, data[start : start + size + 199].tobytes())
        for start, size, block in zip(*blocks.stretches(data, offsets))
    }
    assert max(Counter(block for block, _ in distinct_spans).values()) < 2 * 128


@pytest.mark.parametrize(
    ("min_bytes", "block_phrases"), [(200, 1024), (200, 4), (9, 4)]
)
def test_remove_repeated_bytes_matches_brute_force(spark, min_bytes, block_phrases):
    rng = random.Random(2)
    passage = generate_random_text(rng, 60)
    base = generate_random_text(rng, 300)
    long_text = generate_random_text(rng, 50_000)
    at_threshold, below_threshold, split_text = (
        generate_random_text(rng, 80, "vwxyz")[:size] for size in (200, 199, 200)
    )
    duplicate_text = generate_random_text(rng, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_random_text(rng, 30)} {passage[rng.randint(0, 250) :]} {generate_random_text(rng, 30)}"
            for _ in range(40)
        ),
        *(replace_random_words(rng, base, rng.randint(0, 12)) for _ in range(20)),
        *(
            f"{delimiter}{text}{delimiter}"
            for text in (at_threshold, below_threshold)
            for delimiter in "12"
        ),
        *(split_text, split_text[:100], split_text[100:]),
        *(duplicate_text, duplicate_text, f"1{duplicate_text[150:450]}2"),
        *("q" * 201, "w" * 200, "😀é " * 3_000, "\0" * 300 + "end"),
        *(long_text, long_text[124_000:128_000], long_text[-300:]),
    ]
    docs = with_clashing_columns(documents(spark, texts))
    result = remove_repeated_bytes(docs, min_bytes, block_phrases=block_phrases)
    actual = sorted(result.collect())
    expected = brute_force.remove_repeated_spans(texts, min_bytes)
    assert [(row.removed, row.kept_bytes) for row in actual] == expected
    assert [row.n_bytes for row in actual] == [
        len((text or "").encode()) for text in texts
    ]
    assert_columns_preserved(result, actual, "n_bytes", "removed")


def test_long_duplicates_and_periodic_runs_are_fully_removed(spark):
    long_text = generate_random_text(random.Random(6), 60_000)
    texts = [f"<{long_text}>", f"[{long_text}]", "(" + "z" * 400_000 + ")"]
    actual = sorted(remove_repeated_bytes(documents(spark, texts)).collect())
    assert [row.kept_bytes for row in actual] == [b"<>", b"[]", b"()"]


def test_trimmed_texts_stay_valid_utf8_and_emptied_documents_are_dropped(spark):
    rng = random.Random(3)
    shared_passage = generate_random_text(rng, 60, "abc")
    duplicate_text = generate_random_text(rng, 60)
    records = [
        (1, f"<é{shared_passage}é>"),
        (1, f"[ĩ{shared_passage}è]"),
        (None, duplicate_text),
        (None, duplicate_text),
    ]
    records += [(2, None), (3, ""), (None, "short"), (None, "short")]
    docs = with_clashing_columns(make_df(spark, "doc_id long, text string", records))
    result = drop_repeated_passages(docs)
    actual = result.collect()
    assert result.columns == docs.columns
    assert sorted((row[:2] for row in actual), key=str) == [
        (1, "<>"),
        (1, "[]"),
        *records[4:],
    ]
    assert_columns_preserved(result, actual)


def test_texts_are_shuffled_once(spark, folder):
    rng = random.Random(4)
    shared_passage = generate_random_text(rng, 100)
    documents(
        spark, [generate_random_text(rng, 50) + shared_passage for _ in range(3)]
    ).write.parquet(f"{folder}/docs")
    with support.settings(spark, support.LARGE_DATA_CONF):
        result = drop_repeated_passages(spark.read.parquet(f"{folder}/docs"))
        assert len(result.collect()) == 3
    assert support.get_executed_plan(result).count("FileScan parquet") == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
