import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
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
from threatlens.llm import near_duplicates
from threatlens.llm.minhash import MinHash, link_posterior
from threatlens.llm.near_duplicates import (
    drop_near_duplicates,
    assign_near_duplicate_groups,
)
from threatlens.llm.rare_shingles import build_rare_shingle_buckets


def make_number_text(*bounds):
    return " ".join(map(str, range(*bounds)))


def test_link_posterior_matches_beta_tail_probability():
    rates = np.linspace(0, 1, 200_001)
    density = rates**24 * (1 - rates) ** 8
    expected = density[rates >= 0.8 + 0.2 / 256].sum() / density.sum()
    assert link_posterior(24, 32, 0.8) == pytest.approx(expected, rel=1e-3)


def test_lower_miss_probability_prunes_less():
    aggressive, conservative = (
        MinHash(miss_probability=probability) for probability in (1e-2, 1e-9)
    )
    assert all(map(int.__lt__, conservative.min_agreements, aggressive.min_agreements))
    assert (1 - 0.8**conservative.band_size) ** conservative.bands <= 1e-9 / 2
    with pytest.raises(ValueError, match="too few"):
        MinHash(threshold=0.01)


@pytest.mark.parametrize(
    ("shift", "surviving"), [(10, 500), (30, 0)], ids=["0.8", "0.5"]
)
def test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(shift, surviving):
    minhash = MinHash(shingle_words=1)
    starts = [1_000 * pair + offset for pair in range(500) for offset in (0, shift)]
    _, signatures = minhash.sketch(
        pa.array([make_number_text(start, start + 90) for start in starts])
    )
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    similarity = (90 - shift) / (90 + shift)
    assert agreement.mean() == pytest.approx(similarity, abs=0.006)
    assert agreement.var() < 1.25 * similarity * (1 - similarity) / minhash.size
    candidate_indices = np.arange(1, 1_000, 2)[:, None]
    retained = [
        minhash.survivors(signature, signatures, i)
        for signature, i in zip(signatures[::2], candidate_indices)
    ]
    assert sum(map(len, retained)) == surviving


@pytest.mark.parametrize(
    "block_bytes", [4 << 20, 4_000], ids=["one_block", "many_blocks"]
)
def test_groups_match_brute_force_pairwise_comparison(spark, block_bytes):
    rng = random.Random(1)
    base_text = generate_random_text(rng, 120)
    long_text = generate_random_text(rng, 100_000)
    chain = [make_number_text(start, start + 100) for start in range(0, 120, 6)]
    near_threshold = [
        make_number_text(500, 522),
        make_number_text(500, 519),
        make_number_text(600, 621),
        make_number_text(600, 618),
    ]
    variants = [
        replace_random_words(rng, base_text, rng.randint(0, 5)) for _ in range(120)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *variants,
        *chain,
        *near_threshold,
        long_text,
        long_text.upper() + " end",
    ]
    rng.shuffle(texts)

    docs = with_clashing_columns(documents(spark, texts))
    result = assign_near_duplicate_groups(
        docs, MinHash(3, 0.85), block_bytes=block_bytes
    )
    rows = sorted(result.collect())
    expected = brute_force.near_duplicates(texts, 3, 0.85)
    assert [(row.n_shingles, row.component_id) for row in rows] == expected
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    assert len({rows[texts.index(text)].component_id for text in chain}) == 1
    assert len({rows[texts.index(text)].component_id for text in near_threshold}) == 3
    assert_columns_preserved(result, rows, "kept")


@pytest.mark.parametrize("threshold", [0.5, 0.85, 1])
def test_similar_texts_always_share_a_rare_shingle_bucket(spark, threshold):
    rng = random.Random(2)
    word_sets = [set(rng.sample(range(22), rng.randint(1, 22))) for _ in range(300)]
    records = [
        (node, 7, " ".join(map(str, words))) for node, words in enumerate(word_sets)
    ]
    texts_df = make_df(spark, "node long, cluster long, text string", records)
    buckets = defaultdict(set)
    for bucket, node in build_rare_shingle_buckets(
        texts_df, MinHash(1, threshold)
    ).collect():
        buckets[node].add(bucket)
    similar_pairs = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(word_sets), 2)
        if 100 * len(a & b) >= round(100 * threshold) * len(a | b)
    ]
    assert similar_pairs and all(buckets[i] & buckets[j] for i, j in similar_pairs)


@pytest.mark.parametrize("own_words", [30, 10], ids=["0.49", "0.80"])
def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch, own_words):
    rng = random.Random(3)
    row_counts = []
    original_in_tiles = near_duplicates._in_tiles
    template = generate_random_text(rng, 90 - own_words)
    texts = [f"{template} {generate_random_text(rng, own_words)}" for _ in range(3_000)]
    texts += [f"{text} more" for text in texts[:40]]

    def spy_in_tiles(*args):
        tiles = original_in_tiles(*args)
        row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(near_duplicates, "_in_tiles", spy_in_tiles)
    # With about 80 blocks, an all-pairs comparison would replicate each text about 80 times.
    result = assign_near_duplicate_groups(
        documents(spark, texts), MinHash(3, 0.85), block_bytes=20_000
    )
    assert [row.component_id for row in sorted(result.collect())] == [
        *range(3_000),
        *range(40),
    ]
    n_hub_rows, n_sketch_rows, n_text_rows = row_counts
    assert (
        n_hub_rows < 4 * len(texts) and n_text_rows <= n_sketch_rows < len(texts) / 10
    )


@pytest.fixture
def odd_ids(spark):
    records = [
        (7, "a b"),
        (7, "a b"),
        (None, "A  B"),
        (9, "a b"),
        (9, "own"),
        (None, "x"),
    ]
    records.append((3, None))
    return make_df(spark, "doc_id long, text string", records)


def test_assigns_groups_for_null_and_duplicate_ids(odd_ids):
    rows = assign_near_duplicate_groups(odd_ids).drop("n_shingles").collect()
    expected = [(7, 7, True)] * 2 + [(None, 7, False), (9, 7, False), (9, 9, True)]
    expected += [(None, None, True), (3, 3, True)]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def test_deduplication_keeps_one_row_per_group(odd_ids):
    result = drop_near_duplicates(with_clashing_columns(odd_ids))
    rows = result.collect()
    expected = [(3, None), (7, "a b"), (9, "own"), (None, "x")]
    assert sorted((row[:2] for row in rows), key=str) == expected
    assert_columns_preserved(result, rows)


def test_ties_on_id_and_text_are_broken_by_remaining_columns(spark):
    records = [(1, "same text", source) for source in ("web", "books", None, "news")]
    docs = make_df(
        spark, "doc_id long, text string, source string", records
    ).repartition(3)
    assert drop_near_duplicates(docs).collect() == [(1, "same text", "books")]


def test_empty_input_returns_no_groups(spark):
    assert assign_near_duplicate_groups(documents(spark, [])).collect() == []
