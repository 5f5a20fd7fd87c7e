import random
import unicodedata
from itertools import pairwise, product

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import get_executed_plan
from threatlens.llm.bpe import BpeTokenizer
from threatlens.llm.pretokenize import character_classes, find_piece_offsets
from threatlens.llm.texts import to_binary_array, to_byte_buffer

PRETOKENIZER_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
FRAGMENTS = [*"'sStrelvmd é漢1²!😀\n\t\x1c\x85 　́", "  ", "'ll", "'re"]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<s>", "<s", ">"])).map("".join),
        min_size=1,
    )
)
def test_pretokenizer_matches_reference_regex(texts):
    data, offsets = to_byte_buffer(pa.array(texts))
    piece_offsets = find_piece_offsets(data, offsets, [b"<s>"], character_classes())
    pieces = to_binary_array(data, piece_offsets).cast(pa.string())
    parts = [part for text in texts for part in regex.split("(<s>)", text)]
    expected = [
        [part] if part == "<s>" else PRETOKENIZER_PATTERN.findall(part)
        for part in parts
    ]
    assert pieces.to_pylist() == sum(expected, [])


def test_round_trip_matches_library_tokenizer(spark, tokenizer, library_tokenizer):
    rng = random.Random(0)
    vocabulary = library_tokenizer.decode_batch([[n] for n in range(50_257)], False)
    assigned_chars = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("".join(rng.choices(FRAGMENTS, k=40)) for _ in range(200)),
        *("".join(rng.choices(vocabulary, k=200)) for _ in range(200)),
        *(
            character * size
            for character in "a=.0 \n"
            for size in (2, 3, 5, 17, 100, 20_001)
        ),
        "".join(f"a{character}'s" for character in assigned_chars),
        " <|endoftext|>'s  <|endoftext|><|endoftext|> <|endoftext",
        generate_random_text(rng, 100_000),
    ]
    result_df = tokenizer.round_trip(with_clashing_columns(documents(spark, texts)))
    actual = result_df.collect()
    expected = library_tokenizer.encode_batch(
        [text or "" for text in texts], False, False
    )
    for row, text, encoding in zip(actual, texts, expected, strict=True):
        is_exact_match = row.token_ids == encoding.ids and row.decoded == (text or "")
        assert is_exact_match, row.doc_id
    assert_columns_preserved(result_df, actual, "token_ids")
    assert "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize("follower", ["'s", "a", "1", " "])
def test_encoding_matches_library_for_every_code_point(
    tokenizer, library_tokenizer, follower
):
    characters = [
        chr(code) + follower for code in range(0x110000) if not 0xD800 <= code < 0xE000
    ]
    texts = [
        "".join(characters[start : start + 256])
        for start in range(0, len(characters), 256)
    ]
    expected = library_tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    actual = tokenizer.encoder_factory()().encode(pa.array(texts)).to_pylist()
    assert [
        text[0]
        for text, ids, encoding in zip(texts, actual, expected)
        if ids != encoding.ids
    ] == []


def reference_bpe_merge(word, merges):
    parts = [bytes([byte]) for byte in word]
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(parts)) if pair in ranks
    ]:
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@pytest.mark.parametrize("seed", range(3))
def test_random_merge_rules_match_reference_bpe(spark, seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    vocabulary = [bytes([byte]) for byte in range(256)] + rng.sample(
        tokens[2:], len(merges)
    )
    custom_tokenizer = BpeTokenizer(
        {token: n for n, token in enumerate(vocabulary)}, merges
    )
    words = [
        "".join(letters) for size in range(11) for letters in product("ab", repeat=size)
    ]
    for word, row in zip(
        words, custom_tokenizer.encode(documents(spark, words)).collect(), strict=True
    ):
        assert [vocabulary[n] for n in row.token_ids] == reference_bpe_merge(
            word.encode(), merges
        )


def test_decoding_invalid_and_unknown_ids_matches_library(
    spark, tokenizer, library_tokenizer
):
    rng = random.Random(1)
    id_lists = [
        [],
        [50_256, 70_000, 11],
        *(rng.choices(range(300), k=12) for _ in range(300)),
    ]
    encoded_df = make_df(
        spark, "token_ids array<long>", zip([*id_lists, None, [None, -1, 0]])
    )
    expected = library_tokenizer.decode_batch(id_lists, skip_special_tokens=False)
    assert [row.text for row in tokenizer.decode(encoded_df).collect()] == [
        *expected,
        "",
        "!",
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).collect() == []


def test_rejects_non_byte_level_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        BpeTokenizer.from_file(tokenizer_file.replace("byte_bpe_50k", "word_bpe_49k"))
