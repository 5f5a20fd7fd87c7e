import random
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import rows
from threatlens.llm.alignment import align_tokens
from threatlens.llm.fragments import Fragment, Tokens, fragments
from threatlens.llm.queries import load_default_piece_tokenizer

FRAGMENTS = [*"'sx é漢1!😀\n\t\x00\x1c\x85\xa0   　", "  ", " the", "ing", "<s>"]
TOKEN_END_OFFSETS = st.sets(st.integers(1, 29)).map(
    lambda ends: np.array(sorted({*ends, 30}))
)


@pytest.fixture(scope="module")
def pieces(tokenizer_file):
    return load_default_piece_tokenizer()


def listed(fragment):
    return [None if part is None else part.tolist() for part in fragment[:3]]


@settings(deadline=None, max_examples=300)
@given(TOKEN_END_OFFSETS, TOKEN_END_OFFSETS, TOKEN_END_OFFSETS, st.randoms())
def test_fragment_merge_is_associative_and_matches_full_range(
    a_ends, b_ends, range_ends, rng
):
    a, b = (
        Tokens(np.arange(len(ends), dtype=np.int32), ends) for ends in (a_ends, b_ends)
    )
    parts = list(fragments(a, b, np.append(0, range_ends[:-1]), range_ends))
    parts.insert(rng.randint(0, len(parts)), Fragment())
    while len(parts) > 1:
        index = rng.randrange(len(parts) - 1)
        parts[index : index + 2] = [parts[index].then(parts[index + 1])]

    shared_ends = sorted({*a_ends} & {*b_ends})
    tokens = [
        (np.searchsorted(shared_ends, end), 0, n, n) for n, end in enumerate(a_ends)
    ]
    tokens += [
        (np.searchsorted(shared_ends, end), 1, n, ~n) for n, end in enumerate(b_ends)
    ]
    assert parts[0].script().tolist() == [token[-1] for token in sorted(tokens)]
    assert listed(parts[0]) == listed(*fragments(a, b, np.array([0]), np.array([30])))


def test_fragment_has_open_prefix_closed_groups_and_open_suffix():
    a = Tokens(np.arange(6, dtype=np.int32), np.array([2, 5, 7, 8, 10, 12]))
    b = Tokens(np.arange(4, dtype=np.int32), np.array([4, 5, 8, 12]))
    actual = list(fragments(a, b, np.array([0, 3, 11]), np.array([3, 11, 12])))
    assert list(map(listed, actual)) == [
        [[0], None, []],
        [[1, ~0, ~1], [2, 3, ~2], [4]],
        [[5, ~3], [], []],
    ]
    assert not len(
        reduce(Fragment.then, [actual[0], Fragment(faithful=False), actual[2]]).script()
    )


def test_per_word_encoding_matches_sentencepiece_on_full_texts(pieces, library_pieces):
    rng = random.Random(0)
    encoder = pieces.encoder_factory()()
    for _ in range(3):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(2_000)
        ]
        actual = encoder.encode(pa.array([f" {text}" for text in texts]))
        assert actual.to_pylist() == library_pieces.encode(texts)


@pytest.mark.parametrize(
    ("range_bytes", "fan_in", "max_pairs"),
    [(32 << 10, 16, 500_000), (37, 8, 50)],
    ids=["usual", "deep_tree_and_join"],
)
def test_alignment_matches_brute_force(
    spark,
    tokenizer,
    pieces,
    library_tokenizer,
    library_pieces,
    range_bytes,
    fan_in,
    max_pairs,
):
    rng = random.Random(1)
    long_text = generate_random_text(rng, 12_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 150))) for _ in range(150)),
        *(" ", "a ", " " * 300, "<|endoftext|> </s>", "low ▁ bar", "漢字" * 6_000),
        *(long_text, long_text, f"{long_text} ▁"),
    ]
    docs = with_clashing_columns(documents(spark, texts))
    alignment = align_tokens(
        docs, tokenizer, pieces, range_bytes=range_bytes, fan_in=fan_in
    )
    result_df = alignment.per_document(max_pairs)
    actual = sorted(result_df.collect())
    expected, counts = brute_force.token_alignments(
        texts, library_tokenizer, library_pieces
    )
    mismatched_ids = [
        row.doc_id
        for row, expected_row in zip(actual, expected, strict=True)
        if row[-7:] != expected_row
    ]
    assert mismatched_ids == []
    assert actual[0][-7:] == actual[-1][-7:] == (0, 0, 0, 0, 0, 0, "")
    assert rows(alignment.link_counts.drop("is_best")) == {
        (*pair, n) for pair, n in counts.items()
    }
    assert_columns_preserved(result_df, actual)


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no_rows", "no_tokens"])
def test_corpus_without_tokens_has_no_links(spark, tokenizer, pieces, texts):
    alignment = align_tokens(documents(spark, texts), tokenizer, pieces)
    assert alignment.link_counts.collect() == []
    assert [row.n_links for row in alignment.per_document().collect()] == [0] * len(
        texts
    )
