import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from threatlens.llm.frames import split_batches, rebatch_by_group
from threatlens.llm.texts import Words, shingles

texts = st.lists(st.text("aAbÉ\x00😀 \n\v\x1c", max_size=30), min_size=1, max_size=5)


@settings(deadline=None)
@given(texts, st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_ngrams_are_equal(batch, size):
    words = Words(pa.array(["sliced away", *batch])[1:])
    expected_tokens = [brute_force.tokenize_lowercase(text) for text in batch]
    assert words.binaries().to_pylist() == [
        word.encode() for tokens in expected_tokens for word in tokens
    ]

    hashes, offsets = shingles(words.hashes(), words.offsets, size)
    ngrams_per_text = [
        brute_force.word_ngrams(tokens, size) for tokens in expected_tokens
    ]
    assert np.diff(offsets).tolist() == list(map(len, ngrams_per_text))
    all_ngrams = [ngram for ngrams in ngrams_per_text for ngram in ngrams]
    assert len(set(hashes)) == len(set(all_ngrams)) == len(set(zip(hashes, all_ngrams)))


@settings(deadline=None)
@given(texts, st.integers(1, 40))
def test_split_batches_preserves_rows_and_only_single_rows_exceed_limit(
    batch, max_bytes
):
    output_batches = split_batches([pa.record_batch({"text": batch})], max_bytes)
    chunks = [chunk["text"].to_pylist() for chunk in output_batches]
    assert sum(chunks, []) == batch
    assert all(
        len(chunk) == 1 or len("".join(chunk).encode()) <= max_bytes for chunk in chunks
    )


@settings(deadline=None)
@given(st.lists(st.integers(-3, 3), max_size=20), st.integers(1, 6))
def test_rebatch_by_group_keeps_each_group_in_one_batch(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = rebatch_by_group(table.to_batches(batch_size), "key")
    keys_per_batch = [batch["key"].to_pylist() for batch in batches]
    assert all(keys_per_batch) and sum(keys_per_batch, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))
