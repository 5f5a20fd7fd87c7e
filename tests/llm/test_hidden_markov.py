import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    make_text_generator,
    with_clashing_columns,
)
from threatlens.llm import baum_welch
from threatlens.llm.hidden_markov import END, FIRST_WORD, OTHER, HiddenMarkovModel
from threatlens.llm.texts import sizes_to_offsets

FREQUENCIES = np.array([0.2, 0.3, 0.5])


def flat(sequences):
    return np.concatenate(sequences), sizes_to_offsets(list(map(len, sequences)))


@pytest.mark.parametrize("segment_tokens", [1, 2, 3, 1_024])
def test_likelihoods_and_expected_counts_equal_sums_over_all_paths(segment_tokens):
    model = baum_welch.reestimate(np.random.default_rng(0).random((3, 7)), FREQUENCIES)
    starts, transitions, emissions = baum_welch.parts(model)
    sequences = [[2], [0, 1, 1, 2, 0], [1, 0], [2, 2]]
    expected, likelihoods = np.zeros(model.shape), []
    for sequence in sequences:
        counts = np.zeros(model.shape)
        start_counts, transition_counts, emission_counts = baum_welch.parts(counts)
        for path in map(np.array, product(range(3), repeat=len(sequence))):
            path_prob = np.prod(
                [
                    starts[path[0]],
                    *transitions[path[:-1], path[1:]],
                    *emissions[path, sequence],
                ]
            )
            start_counts[path[0]] += path_prob
            np.add.at(transition_counts, (path[:-1], path[1:]), path_prob)
            np.add.at(emission_counts, (path, sequence), path_prob)
        likelihoods.append(math.log10(start_counts.sum()))
        expected += counts / start_counts.sum()
    args = model, *flat(sequences), segment_tokens
    assert np.allclose(baum_welch.log10_likelihoods(*args), likelihoods)
    assert np.allclose(baum_welch.compute_expected_counts(*args).counts, expected)
    assert np.isclose(
        baum_welch.compute_expected_counts(*args).log10_likelihood, sum(likelihoods)
    )


@pytest.mark.parametrize("segment_tokens", [7, 256])
def test_expected_counts_are_independent_of_segment_size(segment_tokens):
    rng = np.random.default_rng(1)
    model = baum_welch.reestimate(rng.random((4, 8)) ** 20 * 1e12, FREQUENCIES)
    sequences = flat([rng.integers(0, 3, size) for size in (5_000, 1, 256, 257, 700)])
    unsegmented = baum_welch.compute_expected_counts(
        model, *sequences, segment_tokens=5_000
    )
    segmented = baum_welch.compute_expected_counts(model, *sequences, segment_tokens)
    assert np.allclose(
        np.append(*segmented), np.append(*unsegmented), rtol=1e-9, atol=0
    )
    starts, transitions, _ = baum_welch.parts(segmented.counts)
    assert (starts.sum(), transitions.sum()) == pytest.approx(
        (5, len(sequences[0]) - 5)
    )


def test_training_increases_likelihood_and_learns_cyclic_sequence():
    cycles = flat([[0, 1, 2] * 30] * 20)
    model = baum_welch.initialize_model(np.ones(3) / 3, states=6, seed=0)
    likelihoods = []
    for _ in range(80):
        model = baum_welch.reestimate(
            baum_welch.compute_expected_counts(model, *cycles).counts, np.ones(3) / 3
        )
        likelihoods.append(baum_welch.log10_likelihoods(model, *cycles).mean() / 90)
    assert np.diff(likelihoods).min() > -1e-4
    assert likelihoods[0] < -0.4 and likelihoods[-1] > -0.01


def reference_score(model, counts, text):
    """Compute the log10 likelihood with a token-by-token forward pass and per-word emissions."""
    starts, transitions, emissions = baum_welch.parts(model.matrix)
    symbol_words = model.vocabulary.frequent["word"].to_pylist()[: model.own_symbols]
    symbols = {
        None: END,
        **{word.decode(): n for n, word in enumerate(symbol_words, FIRST_WORD)},
    }
    other_total = (
        sum(count + 0.5 for word, count in counts.items() if word not in symbols) + 0.5
    )
    state_probs, log_likelihood = starts, 0.0
    for token in [*brute_force.tokenize_lowercase(text), None]:
        word_prob = 1 if token in symbols else (counts[token] + 0.5) / other_total
        state_probs = state_probs * emissions[:, symbols.get(token, OTHER)] * word_prob
        log_likelihood += math.log10(state_probs.sum())
        state_probs = state_probs / state_probs.sum() @ transitions
    return log_likelihood


@pytest.mark.parametrize(
    "max_broadcast_words", [250_000, 40], ids=["broadcast", "joined"]
)
def test_scores_match_reference_implementation(spark, max_broadcast_words):
    generate_text = make_text_generator(0, "abcde")
    training = [*EDGE_CASE_TEXTS[:5], *(generate_text(100) for _ in range(10))] * 2
    texts = [*EDGE_CASE_TEXTS * 2, generate_text(50), generate_text(30_000)]
    model = HiddenMarkovModel.fit(
        with_clashing_columns(documents(spark, training)),
        iterations=1,
        max_broadcast_words=max_broadcast_words,
    )
    result = model.score(with_clashing_columns(documents(spark, texts)))
    rows = sorted(result.collect())
    assert model.vocabulary.frequent.num_rows <= max_broadcast_words
    baseline = [
        (row.n_tokens, row.n_known, row.train_tokens, row.base_score) for row in rows
    ]
    assert np.allclose(
        baseline, brute_force.unigram_scores(training, texts), rtol=1e-10
    )
    counts = Counter(
        word for text in training for word in brute_force.tokenize_lowercase(text)
    )
    expected = [reference_score(model, counts, text) for text in texts]
    assert [row.score for row in rows] == pytest.approx(expected, rel=1e-9)
    assert_columns_preserved(result, rows, "score", "n_tokens")


@pytest.mark.parametrize("start_tokens", [0, 4_000, 1 << 20])
def test_held_out_scores_beat_unigram_baseline_and_shuffled_text(spark, start_tokens):
    generators = make_text_generator(1, "abcde"), make_text_generator(2, "vwxyz")
    training = [generate_text(300) for generate_text in generators for _ in range(40)]
    held_out = [generate_text(100) for generate_text in generators]
    shuffled_text = " ".join(random.Random(0).sample(" ".join(held_out).split(), 100))
    model = HiddenMarkovModel.fit(
        documents(spark, training), states=4, start_tokens=start_tokens
    )
    *held_out_rows, shuffled_row = sorted(
        model.score(documents(spark, [*held_out, shuffled_text])).collect()
    )
    for row in held_out_rows:
        assert (row.score - row.base_score) / row.n_tokens > 0.8 * math.log10(2)
        assert row.perplexity < shuffled_row.perplexity / 2
    perplexity_ratios = 10 ** np.diff(model.likelihoods)
    assert perplexity_ratios[-2:].max() < 1.001
    assert (perplexity_ratios[0] > 1.001) == (start_tokens < model.vocabulary.n_tokens)


def test_empty_training_set_treats_all_words_as_unknown(spark):
    model = HiddenMarkovModel.fit(documents(spark, []), iterations=1)
    [row] = model.score(documents(spark, ["a b"])).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert (row.base_score, row.score) == pytest.approx((0, 3 * math.log10(0.5)))
    assert model.score(documents(spark, [])).collect() == []
