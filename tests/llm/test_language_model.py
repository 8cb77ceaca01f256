"""Tests for language model scoring and the log-bilinear network against reference implementations."""

import math
import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from cartloom.llm.language_model import (
    END_TOKEN,
    SMOOTHING,
    TrainingConfig,
    score_documents,
    train_language_model,
)
from cartloom.llm.log_bilinear import LogBilinear
from cartloom.llm.queries import language_model_scores
from tests.helpers import collect_as_dict
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    VOCABULARY,
    make_documents_df,
    lowercase_words,
    make_document_rows,
    prose,
    with_conflicting_columns,
)


def reference_scores(network, context):
    predicted = sum(
        network.vectors[symbol] @ matrix
        for symbol, matrix in zip(context, network.positions)
    )
    return network.targets.astype(float) @ predicted + network.bias


def reference_log_probabilities(network, context):
    scores = reference_scores(network, context)
    return scores - np.log(np.exp(scores).sum())


@pytest.fixture
def network():
    initial_network = LogBilinear.initial(
        np.full(7, 1 / 7), context=3, dimensions=4, seed=0
    )
    return initial_network.with_flat(
        np.random.default_rng(1).normal(0, 0.5, initial_network.flat().size)
    )


def test_probabilities_are_normalised(network):
    contexts = np.random.default_rng(2).integers(7, size=(3, 400))
    log_probs = network.log_probabilities(
        np.repeat(contexts, 7, axis=1), np.tile(np.arange(7), 400)
    ).reshape(400, 7)
    assert np.exp(log_probs).sum(axis=1) == pytest.approx(1, abs=1e-5)
    assert log_probs[5] == pytest.approx(
        reference_log_probabilities(network, contexts[:, 5]), abs=1e-5
    )


def test_contrastive_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(3)
    contexts = rng.integers(7, size=(3, 20))
    candidates = rng.integers(7, size=(4, 20))
    log_noise = rng.random(7)

    def compute_loss(weights):
        scores = np.array(
            [
                reference_scores(network.with_flat(weights), context) - log_noise
                for context in contexts.T
            ]
        )
        logits = scores[np.arange(20), candidates]
        return (
            np.logaddexp(0, -logits[0]).sum() + np.logaddexp(0, logits[1:]).sum()
        ) / 20

    weights = network.flat()
    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 0.02
        for step in 0.01 * np.eye(len(weights))
    ]
    assert network.contrastive_gradient(
        contexts, candidates, log_noise
    ).flat() == pytest.approx(numerical_gradient, abs=1e-3)


@pytest.mark.parametrize(
    "common_share", [2**-20, 0.0009], ids=["broadcast_counts", "joined_counts"]
)
def test_handles_edge_case_rows_and_conflicting_columns(spark, common_share):
    input_rows = EDGE_CASE_DOCUMENTS + make_document_rows(
        ["never seen before", prose("new")]
    )
    with patch("cartloom.llm.language_model.COMMON_SHARE", common_share):
        model = train_language_model(
            with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS)),
            TrainingConfig(rounds=2),
        )
        scored_df = score_documents(
            with_conflicting_columns(make_documents_df(spark, input_rows)),
            model,
            ["doc_id", "text", "row", "score"],
        )
    counts = Counter(
        token
        for row in EDGE_CASE_DOCUMENTS
        for token in [*lowercase_words(row[1]), END_TOKEN]
    )
    assert (model.n_tokens, model.n_words) == (counts.total(), len(counts))
    oov_pseudocount = SMOOTHING * model.classes.n_endings
    assert model.class_counts.sum() == pytest.approx(
        counts.total() + SMOOTHING * len(counts) + oov_pseudocount
    )

    rows = scored_df.collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (*row[:2], "own") for row in input_rows
    )
    for row in rows:
        tokens = [*lowercase_words(row.text), END_TOKEN]
        smoothed_counts = np.array([counts[token] + SMOOTHING for token in tokens])
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.base_score == pytest.approx(
            np.log10(smoothed_counts / (model.n_tokens + 0.1 * (len(counts) + 1))).sum()
        )
        assert (
            row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
            and row.score < 0
        )
        if len(tokens) < 1000:
            classes = [0, 0, *model.classes.of(pa.array(tokens))]
            trigrams = zip(classes, classes[1:], classes[2:])
            class_log_prob = sum(
                reference_log_probabilities(model.network, (prev1, prev2))[target]
                for prev2, prev1, target in trigrams
            )
            within_class_log10_prob = np.log10(
                smoothed_counts / model.class_counts[classes[2:]]
            ).sum()
            assert row.score == pytest.approx(
                class_log_prob / math.log(10) + within_class_log10_prob, rel=1e-5
            )


def test_learns_word_order(spark):
    def sample_markov_chain(seed):
        rng, state = random.Random(seed), seed
        return [
            VOCABULARY[state := (7 * state + rng.randrange(2)) % 40] for _ in range(200)
        ]

    model = train_language_model(
        make_documents_df(
            spark,
            make_document_rows(
                " ".join(sample_markov_chain(seed)) for seed in range(1500)
            ),
        )
    )
    held_out = sample_markov_chain(9999)
    test_df = make_documents_df(
        spark,
        make_document_rows(
            [" ".join(held_out), " ".join(random.Random(0).sample(held_out, 200))]
        ),
    )
    scores = collect_as_dict(
        score_documents(test_df, model), "doc_id", "perplexity", "base_score"
    )
    assert scores[0][1] == pytest.approx(scores[1][1])
    assert scores[0][0] < 4 and scores[1][0] > 40


def test_model_trained_on_empty_corpus_scores_documents(spark):
    model = train_language_model(make_documents_df(spark, []), TrainingConfig(rounds=1))
    (row,) = score_documents(
        make_documents_df(spark, make_document_rows(["a b"])), model
    ).collect()
    assert (row.n_known, row.base_score, row.perplexity) == pytest.approx(
        (0, 0, len(model.classes)), rel=1e-5
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = language_model_scores(spark, sample_dir("0.01")).filter("held_out").collect()
    assert sum(row.score > row.base_score for row in rows) >= 0.95 * len(rows) > 0
