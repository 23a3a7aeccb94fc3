"""Tests for GRU gradients, language model log-likelihoods and unigram counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from lanescope.llm.gru import END_TOKEN, GruNetwork, ModelConfig, initialize_weights
from lanescope.llm.lm_scoring import score_documents, train_language_model
from lanescope.llm.queries import language_model_scores
from tests.llm.made_up import documents, make_edge_case_documents, prose, split_words
from tests.support import assert_same_rows

TINY_SHAPE = ModelConfig(hidden=4, classes=2, class_size=3, window=8)


def random_weights():
    return np.random.default_rng(0).normal(
        0, 0.6, len(initialize_weights(TINY_SHAPE, np.ones(TINY_SHAPE.rare + 1)))
    )


def test_gradient_matches_finite_differences():
    weights = random_weights()
    token_ids = np.array([1, 6, 4, END_TOKEN, 5, 2, 6, END_TOKEN])
    window = np.roll(token_ids, 1)[:, None], token_ids[:, None]
    gradient, _ = GruNetwork(TINY_SHAPE, weights).gradient(
        *window, np.zeros((TINY_SHAPE.hidden, 1), dtype=np.float32)
    )

    def loss(perturbed_weights):
        return -GruNetwork(TINY_SHAPE, perturbed_weights).log_likelihoods(
            token_ids
        ).sum() / len(token_ids)

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 0.02
        for step in 0.01 * np.eye(len(weights))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=2e-4)


def test_score_is_independent_of_window_size_and_other_documents():
    rng = np.random.default_rng(1)
    sequences = [
        np.append(rng.integers(1, TINY_SHAPE.rare + 1, length), END_TOKEN)
        for length in (0, 200, 7, 8, 9, 0, 31)
    ]
    full_window_model = GruNetwork(TINY_SHAPE._replace(window=256), random_weights())
    batched_scores = GruNetwork(
        TINY_SHAPE._replace(window=3), random_weights()
    ).log_likelihoods(np.concatenate(sequences))
    assert batched_scores == pytest.approx(
        [full_window_model.log_likelihoods(sequence)[0] for sequence in sequences],
        rel=1e-5,
    )


def test_counts_are_exact_and_untrained_network_matches_unigram_model(spark):
    train_rows = make_edge_case_documents() + [(n, prose(n)) for n in range(20)]
    rows = train_rows + [(50, prose(50)), (51, "never SEEN the")]
    counts = Counter(
        token
        for _, text in train_rows
        for token in [*split_words(text, lower=True), None]
    )
    expected = []
    for doc_id, text in rows:
        token_counts = [
            counts[token] for token in [*split_words(text, lower=True), None]
        ]
        score = math.fsum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), score)
        )

    model = train_language_model(
        documents(spark, train_rows),
        TINY_SHAPE,
        parts=1,
        learning_rate=0,
        copied_words=300,
    )
    assert (
        TINY_SHAPE.rare < len(model.vocabulary.words) <= 300
        and model.vocabulary.tokens == counts.total()
    )
    scored = score_documents(documents(spark, rows), model)
    assert_same_rows(scored.drop("score"), expected)
    assert scored.filter("NOT abs(score / base_score - 1) < 1e-5").isEmpty()


def test_model_learns_word_order_regardless_of_partitioning(spark):
    rng = random.Random(0)
    cycle = [f"w{n}" for n in range(30)]
    rows = [(n, " ".join((cycle * 9)[rng.randrange(30) :][:200])) for n in range(300)]
    model, repartitioned_model = (
        train_language_model(documents(spark, rows, num_partitions), parts=2)
        for num_partitions in (2, 5)
    )
    assert model.weights == pytest.approx(repartitioned_model.weights, abs=1e-5)
    eval_rows = enumerate([" ".join(cycle), " ".join(rng.sample(cycle, 30))])
    ordered, shuffled = sorted(
        score_documents(documents(spark, eval_rows), model).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 3 * ordered.score < 0


def test_scores_documents_with_empty_training_set(spark):
    model = train_language_model(documents(spark, []), parts=1)
    (row,) = score_documents(documents(spark, [(1, "two words")]), model).collect()
    assert row[:4] == (1, 3, 0, 0.0) and row.score == pytest.approx(3 * math.log10(0.5))
    assert score_documents(documents(spark, []), model).collect() == []


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = language_model_scores(spark, sample_dir).collect()
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert all(row.n_known == row.n_tokens for row in rows if not row.held_out)
    gains = [
        (row.score - row.base_score) / row.n_tokens for row in rows if row.held_out
    ]
    assert len(gains) > 100 and np.mean(gains) > 0.1
